"""Shared pieces of the jobs: loading tables and rounding for value comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halfstar.sources import read_table

# Doubles from sums that are not exact are rounded to this many decimals in
# job outputs, so results compare by value across engines and partitionings.
DIGITS = 9


def tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def rounded(df: DataFrame, columns: list[str] | None = None, digits: int = DIGITS) -> DataFrame:
    """Round double columns (all by default) and turn -0.0 into 0.0."""
    names = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    return df.withColumns({c: F.round(F.col(c), digits) + F.lit(0.0) for c in names})
