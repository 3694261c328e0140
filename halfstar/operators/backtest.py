"""Test the movie-plus-user model forward in time: each year is predicted from the years before it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import lookup


def backtest_by_year(rows: DataFrame, save) -> DataFrame:
    """Per ``rating_year``: ``n_rows``, ``n_scored``, ``rmse`` and ``rmse_mean``.

    ``rows`` holds ``user_id``, ``movie_id``, ``rating``, ``rating_year`` (none null) and
    ``weight``, how often the row counts. Each year's model is fitted on all
    rows of earlier years. Rows whose movie and user both occur there are
    scored, against the model and against the earlier mean alone.

    No year is fitted by itself. Rows are reduced to totals per movie and year
    once, and the totals of all earlier years are carried to each later one. A
    user's effect needs the movie means as they were then, so a user's earlier
    rows are looked at again only for the years in which that user rated.
    """
    rows = save(rows.groupBy("user_id", "movie_id", "rating_year").agg(
        F.sum("weight").alias("n"), F.sum(F.col("weight") * F.col("rating")).alias("total"),
        F.sum(F.col("weight") * F.col("rating") * F.col("rating")).alias("squares")), "backtest_rows")
    years = sorted(r[0] for r in rows.select("rating_year").distinct().collect())
    later = F.filter(F.array(*map(F.lit, years)).cast("array<int>"), lambda y: y > F.col("rating_year"))
    carried = rows.groupBy("movie_id", "rating_year").agg(F.sum("n").alias("n"), F.sum("total").alias("total")) \
        .select("movie_id", "n", "total", F.explode(later).alias("year"))
    movies = save(carried.groupBy("movie_id", "year").agg(F.sum("n").alias("movie_n"), (F.sum("total") / F.sum("n")).alias("movie_mean")),
                  "backtest_movies")
    means = movies.groupBy("year").agg((F.sum(F.col("movie_n") * F.col("movie_mean")) / F.sum("movie_n")).alias("mu"))

    active = rows.groupBy("user_id").agg(F.collect_set("rating_year").alias("years"))
    earlier = rows.join(active, "user_id").select(
        "user_id", "movie_id", "n", "total", F.explode(F.filter("years", lambda y: y > F.col("rating_year"))).alias("year"))
    # rating - mu - b_item is rating - movie_mean, so mu is not needed here.
    users = lookup(earlier, movies.select("movie_id", "year", "movie_mean"), ["movie_id", "year"], "inner").groupBy("user_id", "year").agg(
        (F.sum(F.col("total") - F.col("n") * F.col("movie_mean")) / F.sum("n")).alias("b_user"))

    asked = rows.withColumnRenamed("rating_year", "year")
    known = lookup(asked, movies.select("movie_id", "year", "movie_mean"), ["movie_id", "year"]).join(users, ["user_id", "year"], "left") \
        .join(F.broadcast(means), "year", "left")
    predicted = F.col("movie_mean") + F.col("b_user")
    scored = predicted.isNotNull()

    def squared_errors(prediction):
        """Sum over a group's copies of (rating - prediction)^2."""
        return F.col("squares") - 2 * prediction * F.col("total") + F.col("n") * prediction * prediction

    n_scored = F.coalesce(F.sum(F.when(scored, F.col("n"))), F.lit(0))
    return known.groupBy(F.col("year").alias("rating_year")).agg(
        F.sum("n").alias("n_rows"), n_scored.alias("n_scored"),
        F.when(n_scored > 0, F.sqrt(F.sum(squared_errors(predicted)) / n_scored)).alias("rmse"),
        F.when(n_scored > 0, F.sqrt(F.sum(F.when(scored, squared_errors(F.col("mu")))) / n_scored)).alias("rmse_mean"))
