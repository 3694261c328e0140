"""Ingest, validation and profiling jobs over the raw and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators import ingest, prepare, profile, quality
from halfstar.operators.partitioning import spread
from halfstar.plans.common import rounded, tables
from halfstar.sources import delimited
from halfstar.sources.archives import ENCODING, UNREADABLE, damaged_member_lines
from halfstar.workspace import Workspace

# ---------------------------------------------------------------- SQL statements
# DuckDB: a raw drop line split into trimmed fields.
_DROP_FIELDS = """
WITH b AS (
  SELECT drop_name, line_no, line,
    string_split(CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END, '::') AS parts
  FROM rating_drops WHERE NOT starts_with(line, '#')),
f AS (
  SELECT drop_name, line_no, line, len(parts) AS n_fields,
    CASE WHEN regexp_full_match(trim(parts[1]), '[0-9]+') THEN TRY_CAST(trim(parts[1]) AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(trim(parts[2]), '[0-9]+') THEN TRY_CAST(trim(parts[2]) AS BIGINT) END AS movie_id,
    CASE WHEN regexp_full_match(trim(parts[3]), '[+-]?[0-9]+(\\.[0-9]+)?')
         THEN TRY_CAST(trim(parts[3]) AS DOUBLE) END AS rating,
    CASE WHEN regexp_full_match(trim(parts[4]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[4]) AS BIGINT) END AS ts
  FROM b),
c AS (
  SELECT *,
    CASE WHEN n_fields <> 4 THEN 'fields'
         WHEN NOT coalesce(user_id > 0 AND movie_id > 0 AND rating IS NOT NULL AND ts IS NOT NULL, false)
           THEN 'number'
         WHEN NOT (rating * 2 >= 1 AND rating * 2 <= 10 AND rating * 2 = floor(rating * 2)
                   AND ts > 0 AND ts < 2000000000) THEN 'range' END AS reason
  FROM f)
"""
INGEST_RATING_DROPS_SQL = _DROP_FIELDS + """
SELECT drop_name, line_no, user_id, movie_id, rating, ts FROM c WHERE reason IS NULL"""
QUARANTINE_RATING_LINES_SQL = _DROP_FIELDS + """
SELECT drop_name, line_no, line, reason FROM c WHERE reason IS NOT NULL"""
DROP_INGEST_REPORT_SQL = _DROP_FIELDS + """
SELECT d.drop_name, count(*) AS n_lines,
  count(*) FILTER (WHERE starts_with(d.line, '#')) AS n_comment,
  count(*) FILTER (WHERE NOT starts_with(d.line, '#') AND c.reason IS NULL) AS n_valid,
  count(*) FILTER (WHERE c.reason = 'fields') AS n_fields,
  count(*) FILTER (WHERE c.reason = 'number') AS n_number,
  count(*) FILTER (WHERE c.reason = 'range') AS n_range
FROM rating_drops d LEFT JOIN c USING (drop_name, line_no) GROUP BY d.drop_name"""
MERGE_RATING_DROPS_SQL = _DROP_FIELDS + """
, u AS (
  SELECT user_id, movie_id, rating, ts FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL
  UNION ALL SELECT user_id, movie_id, rating, ts FROM c WHERE reason IS NULL)
SELECT user_id, movie_id, rating, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) AS rn FROM u)
WHERE rn = 1"""
PARSE_RATINGS_SQL = """
WITH b AS (
  SELECT drop_name, line_no,
    string_split(CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END, '::') AS parts
  FROM rating_drops WHERE line <> '' AND NOT starts_with(line, '#'))
SELECT drop_name, line_no,
  CASE WHEN regexp_full_match(trim(parts[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[1]) AS BIGINT) END AS user_id,
  CASE WHEN regexp_full_match(trim(parts[2]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[2]) AS BIGINT) END AS movie_id,
  CASE WHEN regexp_full_match(trim(parts[3]), '[+-]?[0-9]+(\\.[0-9]+)?')
       THEN TRY_CAST(trim(parts[3]) AS DOUBLE) END AS rating,
  CASE WHEN regexp_full_match(trim(parts[4]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[4]) AS BIGINT) END AS ts
FROM b"""
REPLACE_DELIMITER_SQL = "SELECT drop_name, line_no, replace(line, '::', chr(9)) AS line FROM rating_drops"
# DuckDB: a catalog line cut at its first two '::'.
_CATALOG_CUT = """
WITH a AS (SELECT export_name, line_no, line, position('::' IN line) AS p1 FROM catalog_lines),
b AS (SELECT *, CASE WHEN p1 = 0 THEN line ELSE substr(line, 1, p1 - 1) END AS f1,
             CASE WHEN p1 = 0 THEN NULL ELSE substr(line, p1 + 2) END AS rest FROM a),
c AS (SELECT *, position('::' IN rest) AS p2 FROM b),
cut AS (SELECT export_name, line_no, line, f1,
          CASE WHEN rest IS NULL THEN NULL WHEN p2 = 0 THEN rest ELSE substr(rest, 1, p2 - 1) END AS f2,
          CASE WHEN rest IS NULL OR p2 = 0 THEN NULL ELSE substr(rest, p2 + 2) END AS f3
        FROM c)
"""
PARSE_CATALOG_SQL = _CATALOG_CUT + """
SELECT export_name, line_no,
  CASE WHEN regexp_full_match(trim(f1), '[+-]?[0-9]+') THEN TRY_CAST(trim(f1) AS BIGINT) END AS movie_id,
  coalesce(f2, '') AS title, coalesce(f3, '') AS genres
FROM cut"""
INGEST_CATALOG_EXPORTS_SQL = _CATALOG_CUT + """
, v AS (
  SELECT CASE WHEN regexp_full_match(trim(f1), '[0-9]+') THEN TRY_CAST(trim(f1) AS BIGINT) END AS movie_id,
    f2 AS title, f3 AS genres, export_name, line_no
  FROM cut WHERE line <> '' AND NOT starts_with(line, '#') AND f3 IS NOT NULL),
latest AS (
  SELECT movie_id, title, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY export_name DESC, line_no DESC) AS rn
    FROM v WHERE movie_id > 0) WHERE rn = 1)
SELECT movie_id, title, genres FROM latest
UNION ALL SELECT movie_id, title, genres FROM movies WHERE movie_id NOT IN (SELECT movie_id FROM latest)"""
VALIDATE_RATINGS_SQL = """
SELECT user_id, movie_id, rating, ts, reason FROM (
  SELECT *, CASE WHEN rating IS NULL THEN 'rating_null'
      WHEN NOT (rating * 2 >= 1 AND rating * 2 <= 10 AND rating * 2 = floor(rating * 2)) THEN 'rating_scale'
      WHEN ts IS NULL THEN 'ts_null'
      WHEN NOT (ts > 0 AND ts < 2000000000) THEN 'ts_range'
      WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'orphan' END AS reason
  FROM ratings) WHERE reason IS NOT NULL"""
FEED_QUALITY_SQL = """
SELECT * FROM (
  SELECT *, CASE WHEN event_id IS NULL OR user_id IS NULL THEN 'key_null'
      WHEN rated_at IS NULL THEN 'event_time_null'
      WHEN rating IS NOT NULL AND NOT (rating * 2 >= 1 AND rating * 2 <= 10 AND rating * 2 = floor(rating * 2))
        THEN 'rating_scale'
      WHEN received_at < rated_at THEN 'received_before_rated'
      WHEN movie_id IS NULL OR movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL)
        THEN 'orphan' END AS reason
  FROM (SELECT DISTINCT event_id, user_id, movie_id, rating, rated_at, received_at FROM rating_events))
WHERE reason IS NOT NULL"""
DUPLICATE_RATINGS_SQL = """
SELECT user_id, movie_id, rating, ts, count(*) AS copies FROM ratings
GROUP BY user_id, movie_id, rating, ts HAVING count(*) >= 2"""
ORPHAN_RATINGS_SQL = """
SELECT movie_id, count(*) AS n FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies)
GROUP BY movie_id"""
CATALOG_ANOMALIES_SQL = """
WITH m AS (
  SELECT movie_id, title, genres, string_split(genres, '|') AS labels,
    count(*) OVER (PARTITION BY title) AS same_title,
    CASE WHEN length(title) >= 5
          AND regexp_full_match(trim(substr(title, length(title) - 4, 4)), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(substr(title, length(title) - 4, 4)) AS INTEGER) END AS release_year
  FROM movies),
i AS (
  SELECT movie_id, title, genres, list_filter([
    CASE WHEN release_year IS NULL THEN 'no_year' END,
    CASE WHEN regexp_matches(title, '^[ \\t\\n\\x0B\\f\\r]|[ \\t\\n\\x0B\\f\\r]$') THEN 'title_space' END,
    CASE WHEN genres IN ('', '(no genres listed)') THEN 'no_genres' END,
    CASE WHEN len(list_distinct(labels)) < len(labels) THEN 'repeated_genre' END,
    CASE WHEN same_title > 1 THEN 'shared_title' END], lambda x: x IS NOT NULL) AS issues
  FROM m)
SELECT * FROM i WHERE len(issues) > 0"""
_ENRICHED = "(SELECT r.*, m.title, m.genres FROM ratings r LEFT JOIN movies m USING (movie_id))"
TABLE_SHAPE_SQL = f"SELECT count(*) AS n_rows, CAST(6 AS INTEGER) AS n_cols FROM {_ENRICHED}"
DISTINCT_COUNTS_SQL = f"""
SELECT count(DISTINCT user_id) AS n_users,
  count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END) AS n_titles
FROM {_ENRICHED}"""


def _numeric_summary(col: str, dtype: str) -> str:
    return (f"SELECT '{col}' AS column, '{dtype}' AS dtype, count(*) AS n, count(*) - count({col}) AS n_null, "
            f"CAST(min({col}) AS DOUBLE) AS min, CAST(quantile_cont({col}, 0.25) AS DOUBLE) AS q1, "
            f"CAST(quantile_cont({col}, 0.5) AS DOUBLE) AS median, "
            f"CAST(quantile_cont({col}, 0.75) AS DOUBLE) AS q3, "
            f"CAST(avg({col}) AS DOUBLE) AS mean, CAST(max({col}) AS DOUBLE) AS max FROM e")


def _text_summary(col: str) -> str:
    return (f"SELECT '{col}', 'string', count(*), count(*) - count({col}), NULL::DOUBLE, NULL::DOUBLE, "
            f"NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM e")


COLUMN_SUMMARY_SQL = f"WITH e AS {_ENRICHED}\n" + "\nUNION ALL ".join(
    [_numeric_summary("user_id", "bigint"), _numeric_summary("movie_id", "bigint"),
     _numeric_summary("rating", "double"), _numeric_summary("ts", "bigint"),
     _text_summary("title"), _text_summary("genres")])


# ---------------------------------------------------------------- jobs
def ingest_rating_drops_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate drop lines; write valid ratings and the quarantine; return the ratings."""
    (drops,) = tables(spark, folder, "rating_drops")
    drops = spread(drops)
    ws = Workspace(spark)
    ws.save(ingest.quarantined_drop_lines(drops), "drop_quarantine")
    return ws.save(ingest.valid_drop_ratings(drops), "drop_ratings")


def ingest_drop_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the zip archives of a folder, of which some may be damaged; return the valid ratings.

    Writes the ratings, the quarantine (with reason 'encoding' for lines that
    are not UTF-8) and the list of archives that could not be read, none of
    whose lines is ingested. Only what is damaged is lost.
    """
    ws = Workspace(spark)
    lines = ws.save(damaged_member_lines(spark, folder), "archive_lines")
    ws.save(lines.where(F.col("problem") == UNREADABLE).select("archive"), "unreadable_archives")
    drops = lines.where(F.col("problem").isNull()).select(F.col("member").alias("drop_name"), "line_no", "line")
    undecodable = lines.where(F.col("problem") == ENCODING).select(
        F.col("member").alias("drop_name"), "line_no", "line", F.col("problem").alias("reason"))
    ws.save(ingest.quarantined_drop_lines(drops).unionByName(undecodable), "drop_quarantine")
    return ws.save(ingest.valid_drop_ratings(drops), "drop_ratings")


def quarantine_rating_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    (drops,) = tables(spark, folder, "rating_drops")
    return ingest.quarantined_drop_lines(drops)


def drop_ingest_report_job(spark: SparkSession, folder: str) -> DataFrame:
    (drops,) = tables(spark, folder, "rating_drops")
    return ingest.drop_ingest_report(drops)


def merge_rating_drops_job(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert valid drop ratings into the history; write and return the merged table."""
    ratings, drops = tables(spark, folder, "ratings", "rating_drops")
    merged = ingest.merge_ratings(ratings, ingest.valid_drop_ratings(drops))
    return Workspace(spark).save(merged, "ratings_merged")


def parse_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    (drops,) = tables(spark, folder, "rating_drops")
    return delimited.parse_rating_lines(drops)


def replace_delimiter_job(spark: SparkSession, folder: str) -> DataFrame:
    (drops,) = tables(spark, folder, "rating_drops")
    return delimited.lines_with_tabs(drops)


def parse_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    (lines,) = tables(spark, folder, "catalog_lines")
    return ingest.parse_catalog_lines(lines)


def ingest_catalog_exports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Apply catalog exports in name order; write the quarantine and the new catalog."""
    movies, lines = tables(spark, folder, "movies", "catalog_lines")
    ws = Workspace(spark)
    ws.save(ingest.quarantined_catalog_lines(lines), "catalog_quarantine")
    return ws.save(ingest.apply_catalog_exports(movies, lines), "catalog")


def validate_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the rating rows that fail validation, with their reason."""
    ratings, movies = tables(spark, folder, "ratings", "movies")
    return Workspace(spark).save(quality.validate_ratings(ratings, movies), "ratings_quarantine")


def feed_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the live-feed events that break a rule, with their reason."""
    events, movies = tables(spark, folder, "rating_events", "movies")
    return Workspace(spark).save(quality.feed_quality(events, movies), "feed_quarantine")


def duplicate_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    (ratings,) = tables(spark, folder, "ratings")
    return quality.duplicate_ratings(ratings)


def orphan_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    ratings, movies = tables(spark, folder, "ratings", "movies")
    return quality.orphan_ratings(ratings, movies)


def catalog_anomalies_job(spark: SparkSession, folder: str) -> DataFrame:
    (movies,) = tables(spark, folder, "movies")
    return quality.catalog_anomalies(movies)


def table_shape_job(spark: SparkSession, folder: str) -> DataFrame:
    ratings, movies = tables(spark, folder, "ratings", "movies")
    return profile.table_shape(prepare.enrich_ratings(ratings, movies))


def column_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the enriched table; it is written once so the quantile passes read it."""
    ratings, movies = tables(spark, folder, "ratings", "movies")
    enriched = Workspace(spark).save(prepare.enrich_ratings(spread(ratings), movies), "enriched")
    return rounded(profile.column_summary(enriched), ["mean"])


def distinct_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    ratings, movies = tables(spark, folder, "ratings", "movies")
    return profile.distinct_counts(ratings, movies)


def approx_distinct_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    ratings, movies = tables(spark, folder, "ratings", "movies")
    return profile.approx_distinct_counts(ratings, movies)


def approx_rating_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    (ratings,) = tables(spark, folder, "ratings")
    return profile.approx_quantiles(ratings, ["user_id", "movie_id", "rating", "ts"],
                                    [0.01, 0.25, 0.5, 0.75, 0.99])


def approx_user_activity_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    from halfstar.operators import explore
    ratings, movies = tables(spark, folder, "ratings", "movies")
    return profile.approx_activity_quantiles(explore.user_activity(ratings, movies), [0.5, 0.9, 0.99])


def approx_top_titles_job(spark: SparkSession, folder: str) -> DataFrame:
    ratings, movies = tables(spark, folder, "ratings", "movies")
    return profile.approx_top_titles(ratings, movies)

