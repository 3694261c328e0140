"""Spread a frame that arrives in too few partitions.

A table written as one Parquet row group is scanned by one task, which then
does all per-row work (hashing, exploding) alone. A frame with fewer
partitions than the cluster's default parallelism is repartitioned round
robin, which Spark makes deterministic by sorting before it partitions, so a
recomputed task yields the same rows. Frames that already arrive in many
partitions are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
