"""Fixed-width histograms with bins centred on multiples of the width.

A value x falls in bin k = ceil(x / w - 0.5), which covers ((k - 1/2)w,
(k + 1/2)w]. Counting is one grouped aggregate; the bins between the lowest
and highest occupied one are generated from their range and left-joined, so
empty bins count 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bin_of(x, width: float):
    return F.ceil(x / F.lit(width) - 0.5).cast("int")


def histogram(values: DataFrame, column: str, width: float) -> DataFrame:
    """``bin, lower, upper, n`` for the non-null values of ``column``."""
    x = F.col(column).cast("double")
    counts = values.where(x.isNotNull()).groupBy(bin_of(x, width).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))
    span = counts.agg(F.min("bin").alias("lo"), F.max("bin").alias("hi"))
    bins = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("bin"))
    return (bins.join(F.broadcast(counts), "bin", "left")
            .select("bin", ((F.col("bin") - 0.5) * width).alias("lower"),
                    ((F.col("bin") + 0.5) * width).alias("upper"),
                    F.coalesce(F.col("n"), F.lit(0)).alias("n")))


def log_count_histogram(counts: DataFrame, column: str = "n", width: float = 0.2) -> DataFrame:
    """Histogram of log10 of a count column."""
    return histogram(counts.select(F.log10(F.col(column)).alias("x")), "x", width)


def ten_bin_histogram(values: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Histogram with width (max - min) / (bins - 1); one bin 0 when all values are equal but for rounding."""
    stats = values.agg(F.min(column).alias("lo"), F.max(column).alias("hi"),
                       F.count(column).alias("n")).first()
    spark = values.sparkSession
    if stats["n"] == 0:
        return spark.createDataFrame([], "bin int, lower double, upper double, n bigint")
    width = (stats["hi"] - stats["lo"]) / (bins - 1)
    if width <= 1e-12 * max(abs(stats["lo"]), abs(stats["hi"])):
        return spark.createDataFrame([(0, float(stats["lo"]), float(stats["lo"]), stats["n"])],
                                     "bin int, lower double, upper double, n bigint")
    return histogram(values, column, width)
