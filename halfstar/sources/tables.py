"""Read the library's Parquet tables from a folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` (ratings, movies, catalog_lines, rating_drops, rating_events)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))
