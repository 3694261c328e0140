"""Operators that turn a crawled text corpus into training data.

Each module holds one operator over a ``documents`` table (``doc_id``,
``text`` and any further columns); ``queries`` applies them to a folder of
tables. Nothing outside this package imports it.
"""
