"""What was known of a user and a movie just before each live rating, for training without looking ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EVENT = ["event_id", "user_id", "movie_id", "rating", "rated_at"]
DAY = 86_400_000_000


def history_features(events: DataFrame, ratings: DataFrame) -> DataFrame:
    """Distinct ``events`` with a rating, plus number and mean of earlier ratings of their user and of their movie.

    A row of ``ratings`` is known from ``ts`` on, an event from ``received_at``
    on; only what was known strictly before ``rated_at`` counts, and never the
    event itself. Copies of an event count once, repeated history rows each.
    Means are null where the number is 0.

    Known ratings and questions are put in one order of time. So that a movie with
    a large share of all rows does not end up in one task, totals are first taken per
    day and summed over the days before; only the rows of one day are ordered.
    What became known before the first day with a question only counts in those totals, as one day.
    """
    rated = events.where("rating is not null").select(*EVENT, "received_at").dropDuplicates(["event_id"])
    asked = F.unix_micros("rated_at")
    facts = ratings.select("user_id", "movie_id", "rating", (F.col("ts") * 1_000_000).alias("at")).unionByName(
        rated.select("user_id", "movie_id", "rating", F.unix_micros("received_at").alias("at")))
    first_day = F.lit(rated.agg(F.floor(F.min(asked) / DAY)).first()[0]).cast("long")
    no_event = F.lit(None).cast(rated.select(F.struct(*EVENT, "received_at").alias("e")).schema["e"].dataType)
    # At the same time questions come first, so that they do not see what becomes known just then.
    rows = facts.select("user_id", "movie_id", "at", F.lit(1).alias("known"), F.col("rating").alias("value"), no_event.alias("event")) \
        .unionByName(rated.select("user_id", "movie_id", asked.alias("at"), F.lit(0).alias("known"), F.lit(0.0).alias("value"),
                                  F.struct(*EVENT, "received_at").alias("event")))
    sides = F.array(F.struct(F.lit("user").alias("side"), F.col("user_id").alias("key")),
                    F.struct(F.lit("movie").alias("side"), F.col("movie_id").alias("key")))
    day = F.greatest(F.floor(F.col("at") / DAY), first_day - 1)
    rows = rows.select(F.inline(sides), "at", day.alias("day"), "known", "value", "event")

    days = rows.groupBy("side", "key", "day").agg(F.sum("known").alias("n"), F.sum("value").alias("total"))
    before = Window.partitionBy("side", "key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("side", "key", "day", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("n", "total")))
    today = Window.partitionBy("side", "key", "day").orderBy("at", "known").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.where(F.col("day") >= first_day).select("*", F.sum("known").over(today).alias("n"), F.sum("value").over(today).alias("total")) \
        .where("known = 0").join(days, ["side", "key", "day"])
    itself = F.col("event.received_at") < F.col("event.rated_at")
    found = found.select("event", "side", (F.col("n") + F.col("n_before") - itself.cast("int")).alias("n"),
                         (F.col("total") + F.col("total_before") - F.when(itself, F.col("event.rating")).otherwise(0.0)).alias("total"))
    per_side = [F.max(F.when(F.col("side") == side, F.col(c))).alias(f"{side}_{c}") for side in ("user", "movie") for c in ("n", "total")]
    joined = found.groupBy(*[F.col(f"event.{c}").alias(c) for c in EVENT]).agg(*per_side)
    return joined.select(*EVENT, *(c for side in ("user", "movie") for c in (
        F.col(f"{side}_n"), F.when(F.col(f"{side}_n") > 0, F.col(f"{side}_total") / F.col(f"{side}_n")).alias(f"{side}_mean"))))
