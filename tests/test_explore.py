"""Exploration jobs match their DuckDB statements on the scale-0.01 and odd tables."""

import pytest

from halfstar.plans import explore_jobs as J
from support import assert_same_rows

CASES = [
    (J.rating_distribution_job, J.RATING_DISTRIBUTION_SQL),
    (J.mean_by_rating_year_job, J.MEAN_BY_RATING_YEAR_SQL),
    (J.mean_by_release_year_job, J.MEAN_BY_RELEASE_YEAR_SQL),
    (J.count_by_release_year_job, J.COUNT_BY_RELEASE_YEAR_SQL),
    (J.title_stats_job, J.TITLE_STATS_SQL),
    (J.genre_counts_job, J.GENRE_COUNTS_SQL),
    (J.user_activity_job, J.USER_ACTIVITY_SQL),
    (J.genre_year_mean_job, J.GENRE_YEAR_MEAN_SQL),
    (J.release_year_share_job, J.RELEASE_YEAR_SHARE_SQL),
    (J.title_share_job, J.TITLE_SHARE_SQL),
    (J.top_rated_titles_job, J.TOP_RATED_TITLES_SQL),
    (J.title_year_trend_job, J.TITLE_YEAR_TREND_SQL),
    (J.enrich_ratings_job, J.ENRICH_RATINGS_SQL),
    (J.prepare_ratings_job, J.PREPARE_RATINGS_SQL),
    (J.explode_genres_job, J.EXPLODE_GENRES_SQL),
    (J.rating_time_features_job, J.RATING_TIME_FEATURES_SQL),
    (J.catalog_title_features_job, J.CATALOG_TITLE_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)
