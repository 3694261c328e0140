"""Equality joins that stay balanced when a few keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 1000


def join_counted(rows: DataFrame, table: DataFrame, keys: list[str], copies: str, hot_keys: int = HOT_KEYS) -> DataFrame:
    """Inner join of ``rows`` with ``table``, whose ``keys`` are unique and not null.

    Column ``copies`` of ``table`` says how many of ``rows`` hold the key; it is
    not returned. Fewer than ``hot_keys`` keys can each hold more than that
    fraction of all rows, so those are broadcast, whatever the size of the data.
    No other key is large enough to burden one task of the shuffled join. Pass
    written tables, since both are read twice.
    """
    total = table.agg(F.sum(copies)).first()[0] or 0
    hot = F.broadcast(table.where(F.col(copies) > total / hot_keys))
    rest = table.where(F.col(copies) <= total / hot_keys).drop(copies)
    return rows.join(hot.drop(copies), keys).unionByName(
        rows.join(hot.select(*keys), keys, "left_anti").join(rest, keys))
