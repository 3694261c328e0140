"""Profiling and exploration jobs over the whole ratings table.

Every aggregate counts a rating once per genre label of its movie, the grain
of the analysis table; means skip null ratings and off-scale ratings count as
values. The SQL constants state each result for DuckDB over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import explore, prepare
from halfstar.operators.partitioning import spread
from halfstar.plans.common import tables
from halfstar.workspace import Workspace

# DuckDB: the analysis table, one row per rating and genre label.
PREPARED_SQL = """
WITH m AS (
  SELECT movie_id, title, genres,
    CASE WHEN length(title) >= 5
          AND regexp_full_match(trim(substr(title, length(title) - 4, 4)), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(substr(title, length(title) - 4, 4)) AS INTEGER) END AS release_year,
    substr(title, 1, greatest(length(title) - 7, 0)) AS title_name
  FROM movies)
SELECT r.user_id, r.movie_id, r.rating, r.ts, m.title,
  make_timestamp(r.ts * 1000000) AS rated_at,
  m.release_year, m.title_name,
  year(DATE '1970-01-01' + CAST(floor(r.ts / 86400) AS INTEGER)) AS rating_year,
  unnest(CASE WHEN m.genres IS NULL THEN [NULL::VARCHAR] ELSE string_split(m.genres, '|') END) AS genre
FROM ratings r LEFT JOIN m USING (movie_id)
"""

RATING_DISTRIBUTION_SQL = f"SELECT rating, count(*) AS n FROM ({PREPARED_SQL}) GROUP BY rating"
MEAN_BY_RATING_YEAR_SQL = (f"SELECT rating_year, avg(rating) AS mean_rating FROM ({PREPARED_SQL}) "
                           "GROUP BY rating_year")
MEAN_BY_RELEASE_YEAR_SQL = (f"SELECT release_year, avg(rating) AS mean_rating FROM ({PREPARED_SQL}) "
                            "GROUP BY release_year")
COUNT_BY_RELEASE_YEAR_SQL = f"SELECT release_year, count(*) AS n FROM ({PREPARED_SQL}) GROUP BY release_year"
TITLE_STATS_SQL = (f"SELECT title_name, avg(rating) AS mean_rating, count(*) AS n FROM ({PREPARED_SQL}) "
                   "GROUP BY title_name")
GENRE_COUNTS_SQL = f"SELECT genre, count(*) AS n FROM ({PREPARED_SQL}) GROUP BY genre"
USER_ACTIVITY_SQL = f"SELECT user_id, count(*) AS n FROM ({PREPARED_SQL}) GROUP BY user_id"
GENRE_YEAR_MEAN_SQL = (f"SELECT genre, rating_year, count(*) AS n, avg(rating) AS mean_rating "
                       f"FROM ({PREPARED_SQL}) GROUP BY genre, rating_year")
RELEASE_YEAR_SHARE_SQL = (f"SELECT release_year, count(*) AS n, count(*) / sum(count(*)) OVER () AS share "
                          f"FROM ({PREPARED_SQL}) GROUP BY release_year")
TITLE_SHARE_SQL = (f"SELECT title_name, count(*) AS n, count(*) / sum(count(*)) OVER () AS share "
                   f"FROM ({PREPARED_SQL}) GROUP BY title_name")
TOP_RATED_TITLES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, title_name) AS INTEGER) AS rank, title_name, n
FROM (SELECT title_name, count(*) AS n FROM ({PREPARED_SQL}) WHERE title_name IS NOT NULL
      GROUP BY title_name ORDER BY n DESC, title_name LIMIT 5)
"""
TITLE_YEAR_TREND_SQL = f"""
WITH p AS ({PREPARED_SQL}),
top AS (SELECT title_name FROM p WHERE title_name IS NOT NULL GROUP BY title_name
        ORDER BY count(*) DESC, title_name LIMIT 5)
SELECT title_name, rating_year, avg(rating) AS mean_rating
FROM p WHERE title_name IN (SELECT title_name FROM top) GROUP BY title_name, rating_year
"""
ENRICH_RATINGS_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.ts, m.title, m.genres
FROM ratings r LEFT JOIN movies m USING (movie_id)
"""
PREPARE_RATINGS_SQL = PREPARED_SQL
EXPLODE_GENRES_SQL = """
SELECT movie_id, unnest(CASE WHEN genres IS NULL THEN [NULL::VARCHAR] ELSE string_split(genres, '|') END) AS genre
FROM movies
"""
RATING_TIME_FEATURES_SQL = """
SELECT user_id, movie_id, rating, ts, make_timestamp(ts * 1000000) AS rated_at,
  year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS rating_year
FROM ratings
"""
CATALOG_TITLE_FEATURES_SQL = """
SELECT movie_id, title,
  CASE WHEN length(title) >= 5
        AND regexp_full_match(trim(substr(title, length(title) - 4, 4)), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(substr(title, length(title) - 4, 4)) AS INTEGER) END AS release_year,
  substr(title, 1, greatest(length(title) - 7, 0)) AS title_name
FROM movies
"""


def _rm(spark: SparkSession, folder: str):
    return tables(spark, folder, "ratings", "movies")


def enrich_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the enriched ratings: each rating with title and genres."""
    ratings, movies = _rm(spark, folder)
    return Workspace(spark).save(prepare.enrich_ratings(spread(ratings), movies), "enriched")


def prepare_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the analysis table, one row per rating and genre label."""
    ratings, movies = _rm(spark, folder)
    return Workspace(spark).save(prepare.prepare_ratings(spread(ratings), movies), "prepared")


def explode_genres_job(spark: SparkSession, folder: str) -> DataFrame:
    (movies,) = tables(spark, folder, "movies")
    return prepare.explode_genres(movies)


def rating_time_features_job(spark: SparkSession, folder: str) -> DataFrame:
    (ratings,) = tables(spark, folder, "ratings")
    return prepare.with_time_features(ratings)


def catalog_title_features_job(spark: SparkSession, folder: str) -> DataFrame:
    (movies,) = tables(spark, folder, "movies")
    return prepare.catalog_title_features(movies)


def rating_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return explore.rating_distribution(*_rm(spark, folder))


def mean_by_rating_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return explore.mean_by_rating_year(*_rm(spark, folder))


def mean_by_release_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return explore.mean_by_release_year(*_rm(spark, folder))


def count_by_release_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return explore.count_by_release_year(*_rm(spark, folder))


def title_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return explore.title_stats(*_rm(spark, folder))


def top_rated_titles_job(spark: SparkSession, folder: str) -> DataFrame:
    return explore.top_rated_titles(*_rm(spark, folder))


def title_year_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return explore.title_year_trend(*_rm(spark, folder))


def release_year_share_job(spark: SparkSession, folder: str) -> DataFrame:
    return explore.release_year_share(*_rm(spark, folder))


def title_share_job(spark: SparkSession, folder: str) -> DataFrame:
    return explore.title_share(*_rm(spark, folder))


def genre_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return explore.genre_counts(*_rm(spark, folder))


def user_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    return explore.user_activity(*_rm(spark, folder))


def genre_year_mean_job(spark: SparkSession, folder: str) -> DataFrame:
    return explore.genre_year_mean(*_rm(spark, folder))
