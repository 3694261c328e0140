"""Statistics behind the analysis charts, and the joint least-squares fit.

Histograms of user activity and of the fitted movie effects, LOESS trends of
the yearly means, a penalized spline of mean rating against popularity, and
the least-squares movie and user effects that the one-pass means approximate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import explore, histograms, least_squares, smoothing
from halfstar.plans.common import rounded, tables
from halfstar.plans.model_jobs import SPLITS_SQL, model_run
from halfstar.plans.explore_jobs import USER_ACTIVITY_SQL
from halfstar.workspace import Workspace

USER_ACTIVITY_HISTOGRAM_SQL = f"""
WITH a AS ({USER_ACTIVITY_SQL}),
b AS (SELECT CAST(ceil(log10(n) / 0.2 - 0.5) AS INTEGER) AS bin FROM a),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
r AS (SELECT unnest(range(min(bin), max(bin) + 1)) AS bin FROM c)
SELECT r.bin, round((r.bin - 0.5) * 0.2, 9) + 0.0 AS lower, round((r.bin + 0.5) * 0.2, 9) + 0.0 AS upper,
  coalesce(c.n, 0) AS n
FROM r LEFT JOIN c USING (bin)"""
ITEM_EFFECT_HISTOGRAM_SQL = SPLITS_SQL + """
, e AS (SELECT b_item AS x FROM item WHERE b_item IS NOT NULL),
w AS (SELECT (max(x) - min(x)) / 9 AS w, min(x) AS lo, count(*) AS cnt FROM e),
b AS (SELECT CAST(ceil(x / w - 0.5) AS INTEGER) AS bin FROM e, w WHERE w > 0),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
r AS (SELECT unnest(range(min(bin), max(bin) + 1)) AS bin FROM c)
SELECT r.bin, round((r.bin - 0.5) * w, 9) + 0.0 AS lower, round((r.bin + 0.5) * w, 9) + 0.0 AS upper,
  coalesce(c.n, 0) AS n
FROM r LEFT JOIN c USING (bin), w
UNION ALL SELECT 0, round(lo, 9) + 0.0, round(lo, 9) + 0.0, cnt FROM w WHERE w = 0"""


def user_activity_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    """Users binned by log10 of their rows at the genre-exploded grain, width 0.2."""
    ratings, movies = tables(spark, folder, "ratings", "movies")
    return rounded(histograms.log_count_histogram(explore.user_activity(ratings, movies)))


def item_effect_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted movie effects in ten bins."""
    items = model_run(spark, folder).model.item_effects
    return rounded(histograms.ten_bin_histogram(items, "b_item"))


def rating_year_smooth_job(spark: SparkSession, folder: str) -> DataFrame:
    ratings, movies = tables(spark, folder, "ratings", "movies")
    return smoothing.loess(explore.mean_by_rating_year(ratings, movies), "rating_year", "mean_rating")


def release_year_smooth_job(spark: SparkSession, folder: str) -> DataFrame:
    ratings, movies = tables(spark, folder, "ratings", "movies")
    return smoothing.loess(explore.mean_by_release_year(ratings, movies), "release_year", "mean_rating")


def popularity_smooth_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating of a title name against its row count, as a penalized spline."""
    ratings, movies = tables(spark, folder, "ratings", "movies")
    return smoothing.penalized_spline(explore.title_stats(ratings, movies), "n", "mean_rating")


def least_squares_effects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Joint least-squares movie and user effects on train, scored on train and test."""
    run = model_run(spark, folder)
    fit = least_squares.fit_least_squares(run.train, run.model.mu, Workspace(spark).save)
    return rounded(least_squares.least_squares_scores(run.train, run.test, run.model.mu, fit))
