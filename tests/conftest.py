"""Fixtures for the tests; the helpers live in ``support``."""

from support import odd, sf001, sf01, spark

__all__ = ["odd", "sf001", "sf01", "spark"]
