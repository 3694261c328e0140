"""Fixtures of the corpus operator tests: the session, table folders and a builder of small tables."""

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from support import odd, sf001, sf01, spark

__all__ = ["documents", "odd", "sf001", "sf01", "spark"]


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from texts, or from (doc_id, text) pairs."""
    def build(rows):
        pairs = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        return spark.createDataFrame(pairs, "doc_id long, text string")
    return build
