"""Lookup joins whose small side is broadcast only after its size is checked.

Catalog, effect and key tables are looked up by equality. A side is broadcast
when its row count is at most ``max_rows``; otherwise the join is left to a
shuffle join, where adaptive execution splits skewed partitions (a hot movie
holds a tenth of all ratings). Counting is cheap because the looked-up sides
are either Parquet tables or tables the job has just written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 2M rows of a few narrow columns stay well under 100 MB when broadcast.
BROADCAST_MAX_ROWS = 2_000_000


def small_side(table: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``table`` marked for broadcast if it has at most ``max_rows`` rows."""
    return F.broadcast(table) if table.count() <= max_rows else table


def lookup(facts: DataFrame, table: DataFrame, on: str | list[str], how: str = "left",
           max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Equi-join ``facts`` with a lookup ``table`` on ``on``; broadcast if small."""
    return facts.join(small_side(table, max_rows), on, how)


def lookup_null_safe(facts: DataFrame, table: DataFrame, key: str, how: str = "left",
                     max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Like ``lookup`` on one key, but a null key matches the null-key row."""
    other = small_side(table.withColumnRenamed(key, "_lookup_key"), max_rows)
    joined = facts.join(other, facts[key].eqNullSafe(other["_lookup_key"]), how)
    return joined.drop("_lookup_key")


def flag_membership(facts: DataFrame, keys: DataFrame, key: str, flag: str,
                    max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Add boolean ``flag``: whether the row's ``key`` occurs in ``keys``.

    ``keys`` must hold each key once.
    """
    marked = keys.select(key).withColumn(flag, F.lit(True))
    joined = lookup(facts, marked, key, "left", max_rows)
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
