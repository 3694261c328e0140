"""Data-quality checks on the rating history, the catalog and the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions import release_year
from halfstar.operators.joins import flag_membership
from halfstar.operators.prepare import RATING_COLUMNS, genre_labels

MAX_TS = 2_000_000_000


def on_half_star_scale(rating):
    """Rating is one of 0.5, 1, 1.5, ..., 5."""
    twice = rating * 2
    return (twice >= 1) & (twice <= 10) & (twice == F.floor(twice))


def ts_in_range(ts):
    return (ts > 0) & (ts < MAX_TS)


def checked_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """History rows with the first ``reason`` that makes them invalid, or null.

    Reasons, in order: rating_null, rating_scale, ts_null, ts_range, orphan.
    """
    flagged = flag_membership(ratings.select(*RATING_COLUMNS), movies.select("movie_id").distinct(),
                              "movie_id", "_known")
    r, ts = F.col("rating"), F.col("ts")
    reason = (F.when(r.isNull(), "rating_null")
              .when(~on_half_star_scale(r), "rating_scale")
              .when(ts.isNull(), "ts_null")
              .when(~ts_in_range(ts), "ts_range")
              .when(~F.col("_known"), "orphan"))
    return flagged.select(*RATING_COLUMNS, reason.alias("reason"))


def validate_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Invalid history rows with their ``reason``."""
    return checked_ratings(ratings, movies).where(F.col("reason").isNotNull())


def valid_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """The history rows that break no rule."""
    return checked_ratings(ratings, movies).where(F.col("reason").isNull()).drop("reason")


FEED_COLUMNS = ["event_id", "user_id", "movie_id", "rating", "rated_at", "received_at"]


def feed_quality(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Live-feed events that break a rule, each once, with the first ``reason`` that applies.

    Reasons, in order: key_null (no event or user id), event_time_null,
    rating_scale (a rating off the half-star scale; a null rating is a
    withdrawal and valid), received_before_rated, orphan (no catalog movie).
    Redelivered copies are identical rows and count once; the distinct is a
    map-side combined aggregate, so a hot event repeated many times is
    reduced inside each task before the shuffle.
    """
    distinct = events.select(*FEED_COLUMNS).distinct()
    flagged = flag_membership(distinct, movies.select("movie_id").distinct(), "movie_id", "_known")
    r, rated, received = F.col("rating"), F.col("rated_at"), F.col("received_at")
    reason = (F.when(F.col("event_id").isNull() | F.col("user_id").isNull(), "key_null")
              .when(rated.isNull(), "event_time_null")
              .when(r.isNotNull() & ~on_half_star_scale(r), "rating_scale")
              .when(received < rated, "received_before_rated")
              .when(~F.col("_known"), "orphan"))
    return (flagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(*FEED_COLUMNS, "reason"))


def duplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Rows stored two or more times (nulls equal), with ``copies``."""
    return (ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating rows per movie id that has no catalog entry: ``movie_id, n``.

    Ratings are first reduced per movie, so only one row per movie meets the
    catalog in the anti-join.
    """
    per_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    known = movies.select("movie_id").distinct()
    return flag_membership(per_movie, known, "movie_id", "_known").where(~F.col("_known")).drop("_known")


def catalog_anomalies(movies: DataFrame) -> DataFrame:
    """Movies whose title or genres mislead the features, with their ``issues`` in fixed order."""
    shared = movies.groupBy("title").agg(F.count(F.lit(1)).alias("_same_title"))
    labels = genre_labels(F.col("genres"))
    joined = movies.join(shared, "title", "left")
    issues = F.array_compact(F.array(
        F.when(release_year(F.col("title")).isNull(), F.lit("no_year")),
        F.when(F.col("title").rlike(r"^\s|\s$"), F.lit("title_space")),
        F.when(F.col("genres").isin("", "(no genres listed)"), F.lit("no_genres")),
        F.when(F.size(F.array_distinct(labels)) < F.size(labels), F.lit("repeated_genre")),
        F.when(F.col("_same_title") > 1, F.lit("shared_title")),
    ))
    return (joined.select("movie_id", "title", "genres", issues.alias("issues"))
            .where(F.size("issues") > 0))
