"""Epoch-second time features that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# Largest epoch second the TIMESTAMP type holds without overflow (year 294247).
MAX_EPOCH_SECONDS = 9_223_372_036_854


def epoch_to_timestamp(ts: Column) -> Column:
    """Epoch seconds as an instant; null for null or out-of-range input."""
    return F.when(F.abs(ts) <= MAX_EPOCH_SECONDS, F.timestamp_seconds(ts))


def utc_year(ts: Column) -> Column:
    """Calendar year in UTC of an epoch second, computed from the day number."""
    days = F.floor(ts / SECONDS_PER_DAY)
    return F.when(F.abs(ts) <= MAX_EPOCH_SECONDS, F.year(F.date_from_unix_date(days.cast("int"))))
