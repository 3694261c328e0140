"""Structured Streaming jobs: the live rating feed and rating drop files landing in a folder."""
