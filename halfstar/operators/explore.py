"""Exploratory aggregates at the analysis grain (one row per rating and genre label).

Counting a rating once per genre label does not need the exploded table:
each aggregate first reduces the ratings per movie (and per rating-level key
such as the rating value or the year rated), a map-side-combined group-by
whose output is tiny even when one movie holds a tenth of all rows. Those
partial sums are then joined to the per-movie features and weighted by the
movie's number of genre labels, or exploded over its labels when the key is
the genre. Sums of half-star ratings are exact in double precision, so the
weighted means equal the means over the exploded rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions import utc_year
from halfstar.operators.joins import lookup
from halfstar.operators.prepare import movie_weights



def null_labels():
    """The label list of a rating whose movie is not in the catalog."""
    return F.array(F.lit(None).cast("string"))


def movie_grain(ratings: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per (movie_id, *by): row count n, rating sum s and non-null rating count c."""
    frame = ratings
    if by and "rating_year" in by and "rating_year" not in ratings.columns:
        frame = frame.withColumn("rating_year", utc_year(F.col("ts")))
    return frame.groupBy("movie_id", *(by or [])).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"), F.count("rating").alias("c"))


def weighted_by_labels(grain: DataFrame, movies: DataFrame) -> DataFrame:
    """Join movie features; ``w`` is how many analysis rows each rating becomes."""
    joined = lookup(grain, movie_weights(movies), "movie_id")
    return joined.withColumn("w", F.coalesce(F.col("n_labels"), F.lit(1)))


def per_label(grain: DataFrame, movies: DataFrame) -> DataFrame:
    """Join movie features and explode over the genre labels (null for unknown movies)."""
    joined = lookup(grain, movie_weights(movies), "movie_id")
    return joined.withColumn("genre", F.explode(F.coalesce(F.col("genre_list"), null_labels()))) \
                 .withColumn("w", F.lit(1))


def _summarize(frame: DataFrame, keys: list[str], with_n: bool = True, with_mean: bool = True) -> DataFrame:
    cw = F.sum(F.col("c") * F.col("w"))
    aggs = []
    if with_n:
        aggs.append(F.sum(F.col("n") * F.col("w")).alias("n"))
    if with_mean:
        aggs.append(F.when(cw > 0, F.sum(F.col("s") * F.col("w")) / cw).alias("mean_rating"))
    return frame.groupBy(*keys).agg(*aggs)


def rating_distribution(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rows per rating value (null its own group): ``rating, n``."""
    frame = weighted_by_labels(movie_grain(ratings, ["rating"]), movies)
    return _summarize(frame, ["rating"], with_mean=False)


def mean_by_rating_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean rating per UTC year rated: ``rating_year, mean_rating``."""
    frame = weighted_by_labels(movie_grain(ratings, ["rating_year"]), movies)
    return _summarize(frame, ["rating_year"], with_n=False)


def mean_by_release_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean rating per release year read from the title: ``release_year, mean_rating``."""
    frame = weighted_by_labels(movie_grain(ratings), movies)
    return _summarize(frame, ["release_year"], with_n=False)


def count_by_release_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rows per release year: ``release_year, n``."""
    frame = weighted_by_labels(movie_grain(ratings), movies)
    return _summarize(frame, ["release_year"], with_mean=False)


def title_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean rating and rows per title name, remakes merged: ``title_name, mean_rating, n``."""
    frame = weighted_by_labels(movie_grain(ratings), movies)
    return _summarize(frame, ["title_name"]).select("title_name", "mean_rating", "n")


def genre_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rows per genre label, labels compared exactly: ``genre, n``."""
    return _summarize(per_label(movie_grain(ratings), movies), ["genre"], with_mean=False)


def genre_year_mean(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rows and mean rating per genre label and year rated."""
    frame = per_label(movie_grain(ratings, ["rating_year"]), movies)
    return _summarize(frame, ["genre", "rating_year"]).select("genre", "rating_year", "n", "mean_rating")


def user_activity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rows per user at the genre-exploded grain: ``user_id, n``.

    Each rating is weighted by its movie's label count from a lookup, then
    summed per user with a map-side partial aggregate.
    """
    weights = movie_weights(movies).select("movie_id", "n_labels")
    joined = lookup(ratings.select("user_id", "movie_id"), weights, "movie_id")
    return joined.groupBy("user_id").agg(F.sum(F.coalesce(F.col("n_labels"), F.lit(1))).alias("n"))


def with_share(counts: DataFrame) -> DataFrame:
    """Add ``share`` = n / total of n. ``counts`` is a small grouped table."""
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.withColumn("share", F.when(F.lit(total) > 0, F.col("n") / F.lit(float(total))))


def release_year_share(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Each release year's rows and share of all rows."""
    return with_share(count_by_release_year(ratings, movies))


def title_share(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Each title name's rows and share of all rows."""
    counts = title_stats(ratings, movies).select("title_name", "n")
    return with_share(counts)


def top_titles(stats: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` title names with most rows: ``rank, title_name, n``.

    Ties rank by name in code-point order; a null name is not a title. The
    top-k runs as a per-partition take-ordered, then a merge of k rows each.
    """
    top = (stats.where(F.col("title_name").isNotNull())
           .orderBy(F.col("n").desc(), F.col("title_name").asc()).limit(k))
    order = Window.orderBy(F.col("n").desc(), F.col("title_name").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "title_name", "n")


def top_rated_titles(ratings: DataFrame, movies: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most rated title names, ranked."""
    return top_titles(title_stats(ratings, movies), k)


def title_year_trend(ratings: DataFrame, movies: DataFrame, k: int = 5) -> DataFrame:
    """Mean rating per year rated for the ``k`` most rated title names."""
    names = top_rated_titles(ratings, movies, k).select("title_name")
    frame = weighted_by_labels(movie_grain(ratings, ["rating_year"]), movies)
    chosen = frame.join(F.broadcast(names), "title_name", "left_semi")
    return _summarize(chosen, ["title_name", "rating_year"], with_n=False)
