"""Ingest, validation and profile jobs match their DuckDB statements."""

import pytest

from halfstar.plans import data_jobs as J
from support import assert_same_rows

CASES = [
    (J.ingest_rating_drops_job, J.INGEST_RATING_DROPS_SQL),
    (J.quarantine_rating_lines_job, J.QUARANTINE_RATING_LINES_SQL),
    (J.drop_ingest_report_job, J.DROP_INGEST_REPORT_SQL),
    (J.merge_rating_drops_job, J.MERGE_RATING_DROPS_SQL),
    (J.parse_ratings_job, J.PARSE_RATINGS_SQL),
    (J.replace_delimiter_job, J.REPLACE_DELIMITER_SQL),
    (J.parse_catalog_job, J.PARSE_CATALOG_SQL),
    (J.ingest_catalog_exports_job, J.INGEST_CATALOG_EXPORTS_SQL),
    (J.validate_ratings_job, J.VALIDATE_RATINGS_SQL),
    (J.feed_quality_job, J.FEED_QUALITY_SQL),
    (J.duplicate_ratings_job, J.DUPLICATE_RATINGS_SQL),
    (J.orphan_ratings_job, J.ORPHAN_RATINGS_SQL),
    (J.catalog_anomalies_job, J.CATALOG_ANOMALIES_SQL),
    (J.table_shape_job, J.TABLE_SHAPE_SQL),
    (J.distinct_counts_job, J.DISTINCT_COUNTS_SQL),
    (J.column_summary_job, J.COLUMN_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql, rel=1e-9)


def test_feed_quality_reasons(spark):
    """Made-up feed rows, one per rule, a redelivered copy and two valid events."""
    import datetime as dt

    from halfstar.operators import quality
    from halfstar.schemas import RATING_EVENTS

    t = dt.datetime(2009, 2, 1, 12, 0)
    later = t + dt.timedelta(minutes=5)
    events = spark.createDataFrame([
        (1, 10, 100, 4.0, t, later),         # valid
        (2, 10, 100, None, t, later),        # withdrawal, valid
        (3, None, 100, 4.0, t, later),       # no user
        (4, 10, 100, 4.0, None, later),      # no event time
        (5, 10, 100, 4.2, t, later),         # off the half-star scale
        (5, 10, 100, 4.2, t, later),         # redelivered copy of event 5
        (6, 10, 100, 0.0, t, later),         # below the scale
        (7, 10, 100, 3.0, later, t),         # received before it happened
        (8, 10, 999, 3.0, t, later),         # no catalog movie
        (9, 10, None, None, t, later),       # no movie id
    ], RATING_EVENTS)
    movies = spark.createDataFrame([(100, "A (1999)", "Drama")], "movie_id bigint, title string, genres string")
    got = sorted((r["event_id"], r["reason"]) for r in quality.feed_quality(events, movies).collect())
    assert got == [(3, "key_null"), (4, "event_time_null"), (5, "rating_scale"), (6, "rating_scale"),
                   (7, "received_before_rated"), (8, "orphan"), (9, "orphan")]
