"""Jobs over a folder of the library's Parquet tables.

Each job takes a Spark session and the folder holding ``ratings``,
``movies`` and the other tables, runs one analysis end to end and returns
its result as a DataFrame. Jobs that are defined by SQL in this package keep
that SQL beside them as a constant; it states the same result for DuckDB over
views named like the tables, and the tests compare the two.
"""
