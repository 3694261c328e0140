"""Enrich ratings with the catalog and derive the analysis features.

The analysis table has one row per rating and genre label: a rating of a
movie with four genres counts four times in every mean, count and error, as
in the analysis this library reproduces. Title features are computed once per
catalog movie, then joined to the ratings, so no string work runs per rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions import epoch_to_timestamp, release_year, title_name, utc_year
from halfstar.operators.joins import lookup

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]
ENRICHED_COLUMNS = RATING_COLUMNS + ["title", "genres"]
PREPARED_COLUMNS = RATING_COLUMNS + ["title", "rated_at", "release_year", "title_name",
                                     "rating_year", "genre"]


def genre_labels(genres):
    """The '|'-separated labels as an array; null genres give [null]."""
    return F.when(genres.isNull(), F.array(F.lit(None).cast("string"))).otherwise(
        F.split(genres, r"\|", -1))


def enrich_ratings(ratings: DataFrame, movies: DataFrame, *more: str) -> DataFrame:
    """Each rating with its movie's title, packed genres and ``more`` catalog columns; unmatched ratings keep nulls."""
    catalog = movies.select("movie_id", "title", "genres", *more)
    return lookup(ratings.select(*RATING_COLUMNS), catalog, "movie_id").select(*ENRICHED_COLUMNS, *more)


def explode_genres(movies: DataFrame) -> DataFrame:
    """One row per catalog movie and genre label, labels kept exactly as written."""
    return movies.select("movie_id", F.explode(genre_labels(F.col("genres"))).alias("genre"))


def with_time_features(ratings: DataFrame) -> DataFrame:
    """Add ``rated_at`` (UTC instant of ts) and ``rating_year`` (its UTC year)."""
    return ratings.withColumns({
        "rated_at": epoch_to_timestamp(F.col("ts")),
        "rating_year": utc_year(F.col("ts")),
    })


def catalog_title_features(movies: DataFrame, *more: str) -> DataFrame:
    """Each movie's ``release_year`` and ``title_name``, cut from its title by position; ``more`` columns pass through."""
    return movies.select(
        *more, "movie_id", "title",
        release_year(F.col("title")).alias("release_year"),
        title_name(F.col("title")).alias("title_name"),
    )


def catalog_features(movies: DataFrame) -> DataFrame:
    """Per movie: title, title features, the genre label array and its length."""
    labels = genre_labels(F.col("genres"))
    return movies.select(
        "movie_id", "title",
        release_year(F.col("title")).alias("release_year"),
        title_name(F.col("title")).alias("title_name"),
        labels.alias("genre_list"),
        F.size(labels).alias("n_labels"),
    )


def prepare_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """The analysis table: one row per rating and genre label.

    A rating whose movie is missing from the catalog keeps one row with null
    title, features and genre; no rating is dropped and repeats repeat.
    """
    features = catalog_features(movies).drop("n_labels")
    joined = lookup(ratings.select(*RATING_COLUMNS), features, "movie_id")
    labels = F.coalesce(F.col("genre_list"), F.array(F.lit(None).cast("string")))
    return with_time_features(joined).select(
        *RATING_COLUMNS, "title", "rated_at", "release_year", "title_name", "rating_year",
        F.explode(labels).alias("genre"),
    )


def explode_enriched(enriched: DataFrame) -> DataFrame:
    """One row per rating and genre label of rows that already carry title and genres; other columns pass through."""
    kept = [c for c in enriched.columns if c != "genres"]
    return enriched.select(*kept, F.explode(genre_labels(F.col("genres"))).alias("genre"))


def with_row_features(exploded: DataFrame) -> DataFrame:
    """Add the time and title features that ``prepare_ratings`` has, each cut from the row's own ts and title."""
    return with_time_features(exploded).withColumns({
        "release_year": release_year(F.col("title")),
        "title_name": title_name(F.col("title")),
    })


def movie_weights(movies: DataFrame) -> DataFrame:
    """Per catalog movie, its title features and how many rows each rating becomes."""
    return catalog_features(movies).select("movie_id", "title", "release_year", "title_name",
                                           "genre_list", "n_labels")
