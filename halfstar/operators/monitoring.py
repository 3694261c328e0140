"""How a fitted rating model fares on new ratings, week by week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.time import SECONDS_PER_DAY


def utc_week(at: Column) -> Column:
    """The Monday of the UTC week that holds the instant ``at``, in any session time zone."""
    day = F.floor(F.unix_micros(at) / (SECONDS_PER_DAY * 1_000_000)).cast("int")
    # Day 0 was a Thursday.
    return F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))


def weekly_model_health(scored: DataFrame, learned: DataFrame) -> DataFrame:
    """Per ``week_start``: ``n_events``, ``n_scored``, ``rmse``, ``bias`` and ``drift``.

    ``scored`` holds ``rated_at``, a non-null ``rating`` and its ``prediction``,
    null where the model knows too little. ``drift`` is the share of the week's
    ratings that would have to change for their distribution to equal that of
    ``learned``, the ratings the model was fitted on; null without any. Rows
    without a time form a week of their own, with a null ``week_start``.
    Ratings are counted per week and value first, so no week burdens one task.
    """
    error = F.col("rating") - F.col("prediction")
    values = scored.groupBy(utc_week(F.col("rated_at")).alias("week_start"), "rating").agg(
        F.count("*").alias("n"), F.count("prediction").alias("scored"),
        F.sum(error * error).alias("squares"), F.sum(error).alias("errors"))
    known = learned.where("rating is not null").groupBy("rating").agg(F.count("*").alias("known"))
    total = known.agg(F.sum("known")).first()[0]
    share = F.coalesce("known", F.lit(0)) / F.lit(total)
    gap = F.abs(F.col("n") / F.sum("n").over(Window.partitionBy("week_start")) - share)
    # Values that the week lacks add their whole share.
    return (values.join(known, "rating", "left").withColumn("share", share).withColumn("gap", gap)
            .groupBy("week_start").agg(
                F.sum("n").alias("n_events"), F.sum("scored").alias("n_scored"),
                F.sqrt(F.sum("squares") / F.nullif(F.sum("scored"), F.lit(0))).alias("rmse"),
                (F.sum("errors") / F.nullif(F.sum("scored"), F.lit(0))).alias("bias"),
                ((F.sum("gap") + 1 - F.sum("share")) / 2).alias("drift")))
