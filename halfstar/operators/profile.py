"""Profiles of the enriched rating table: shape, per-column summary, distinct counts.

Exact statistics use map-side combined aggregates and the exact quantile
search of ``operators.quantiles``; the approximate variants use Spark's
HyperLogLog++ and Greenwald-Khanna sketches for a fixed, small state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halfstar.operators.explore import movie_grain, weighted_by_labels
from halfstar.operators.joins import lookup
from halfstar.operators.quantiles import exact_quantiles

SUMMARY_SCHEMA = ("column string, dtype string, n bigint, n_null bigint, min double, q1 double, "
                  "median double, q3 double, mean double, max double")


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` and ``n_cols``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("n_cols", F.lit(len(df.columns)))


def _mean(col: str, dtype: T.DataType):
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        # Sum integers exactly as decimals, then divide once.
        return F.try_divide(F.sum(F.col(col).cast("decimal(38,0)")).cast("double"), F.count(col))
    return F.avg(col)


def column_summary(df: DataFrame) -> DataFrame:
    """One row per column: type, rows, nulls, and for numbers min, quartiles, mean, max.

    Quartiles are exact, interpolated between order statistics at (N-1)p.
    """
    fields = df.schema.fields
    numeric = [f.name for f in fields if isinstance(f.dataType, T.NumericType)]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"{f.name}__null"))
        if f.name in numeric:
            aggs += [F.min(f.name).cast("double").alias(f"{f.name}__min"),
                     F.max(f.name).cast("double").alias(f"{f.name}__max"),
                     _mean(f.name, f.dataType).alias(f"{f.name}__mean")]
    row = df.agg(*aggs).first()
    quartiles = exact_quantiles(df, numeric, [0.25, 0.5, 0.75]) if numeric else {}
    out = []
    for f in fields:
        c = f.name
        if c in numeric:
            q = quartiles[c]
            out.append((c, f.dataType.simpleString(), row["__rows"], row[f"{c}__null"], row[f"{c}__min"],
                        q[0.25], q[0.5], q[0.75], row[f"{c}__mean"], row[f"{c}__max"]))
        else:
            out.append((c, f.dataType.simpleString(), row["__rows"], row[f"{c}__null"],
                        None, None, None, None, None, None))
    return df.sparkSession.createDataFrame(out, SUMMARY_SCHEMA)


def distinct_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct raters and distinct full titles (null counts once) among all ratings.

    Titles are counted over the distinct rated movies, so the catalog lookup
    sees one row per movie rather than one per rating.
    """
    users = ratings.agg(F.count_distinct("user_id").alias("n_users"))
    rated = ratings.select("movie_id").distinct()
    titles = lookup(rated, movies.select("movie_id", "title"), "movie_id").agg(
        F.count_distinct(F.struct("title")).alias("n_titles"))
    return _one_row(users, titles)


def _one_row(a: DataFrame, b: DataFrame) -> DataFrame:
    """Put two one-row aggregates side by side."""
    ra, rb = a.first(), b.first()
    schema = T.StructType(a.schema.fields + b.schema.fields)
    return a.sparkSession.createDataFrame([tuple(ra) + tuple(rb)], schema)


def approx_distinct_counts(ratings: DataFrame, movies: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct users and distinct full titles."""
    users = ratings.agg(F.approx_count_distinct("user_id", rsd).alias("n_users"))
    rated = ratings.select("movie_id").distinct()
    titled = lookup(rated, movies.select("movie_id", "title"), "movie_id")
    titles = titled.agg((F.approx_count_distinct("title", rsd)
                         + F.max(F.col("title").isNull().cast("int"))).cast("bigint").alias("n_titles"))
    return _one_row(users, titles)


def approx_quantiles(df: DataFrame, columns: list[str], probs: list[float], accuracy: int = 10_000) -> DataFrame:
    """``column, p, value`` with rank error about 1/accuracy, from one sketch per column."""
    sketches = df.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c)
                        for c in columns])
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("values")) for c in columns])
    per_column = sketches.select(F.inline(rows))
    return per_column.select("column", F.posexplode("values").alias("i", "value")).select(
        "column", F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"),
        "value")


def approx_activity_quantiles(activity: DataFrame, probs: list[float], accuracy: int = 10_000) -> DataFrame:
    """``p, value`` quantiles of the per-user counts ``n``."""
    q = approx_quantiles(activity, ["n"], probs, accuracy)
    return q.select("p", F.col("value").cast("bigint").alias("value"))


def approx_top_titles(ratings: DataFrame, movies: DataFrame, max_rows: int = 20,
                      share: float = 0.002) -> DataFrame:
    """Most rated title names with counts, at most ``max_rows``.

    Counts are reduced per movie before the catalog lookup, so they are exact
    and cheap; names below ``share`` of all rows are left out.
    """
    frame = weighted_by_labels(movie_grain(ratings), movies).where(F.col("title_name").isNotNull())
    counts = frame.groupBy("title_name").agg(F.sum(F.col("n") * F.col("w")).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return (counts.where(F.col("n") >= F.lit(share * total))
            .orderBy(F.col("n").desc(), F.col("title_name")).limit(max_rows))
