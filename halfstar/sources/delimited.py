"""Headerless '::'-delimited rating and catalog text.

Rating text is read by Spark's CSV reader with '::' as the separator and a
declared schema, so files split across tasks and malformed fields become
nulls. Catalog text is read as lines and cut into exactly three fields,
because titles themselves may hold '::'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halfstar.functions import (
    DECIMAL_TEXT,
    INTEGER_TEXT,
    field,
    parse_decimal,
    parse_integer,
    replace_delimiter,
    split_fields,
    strip_trailing_cr,
)
from halfstar.schemas import MOVIES, RATINGS

LINE = T.StructType([T.StructField("value", T.StringType())])


def parse_rating_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Lenient parse of raw rating lines, as a headerless delimited read does.

    Empty lines and lines starting with '#' are skipped. One trailing carriage
    return is removed, fields are split on '::' and trimmed of spaces; a
    missing field or one that is not a plain decimal number is null, and
    fields after the fourth are ignored. Other columns of ``lines`` are kept.
    """
    raw = F.col(line)
    parts = split_fields(strip_trailing_cr(raw))
    keep = [c for c in lines.columns if c != line]
    return lines.where((raw != "") & ~raw.startswith("#")).select(
        *keep,
        parse_integer(field(parts, 0), INTEGER_TEXT).alias("user_id"),
        parse_integer(field(parts, 1), INTEGER_TEXT).alias("movie_id"),
        parse_decimal(field(parts, 2), DECIMAL_TEXT).alias("rating"),
        parse_integer(field(parts, 3), INTEGER_TEXT).alias("ts"))


def lines_with_tabs(lines: DataFrame, line: str = "line") -> DataFrame:
    """Each line with every non-overlapping '::' turned into a tab."""
    return lines.withColumn(line, replace_delimiter(F.col(line)))


def read_rating_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Rating files ``user_id::movie_id::rating::ts``; empty or malformed fields are null."""
    return (spark.read.schema(RATINGS)
            .option("sep", "::").option("header", "false").option("quote", "\u0000")
            .option("mode", "PERMISSIVE")
            .csv(paths))


def read_catalog_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Catalog files ``movie_id::title::genres``, each line cut into exactly three fields."""
    lines = spark.read.schema(LINE).text(paths)
    parts = split_fields(F.col("value"), 3)
    return lines.select(
        parse_integer(field(parts, 0, ""), INTEGER_TEXT).alias("movie_id"),
        field(parts, 1, "").alias("title"),
        field(parts, 2, "").alias("genres")).select(*[F.col(f.name) for f in MOVIES.fields])
