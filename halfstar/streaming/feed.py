"""Jobs over the live rating feed, read as a stream of Parquet files.

The feed is a folder of Parquet files of rating events, landing in
about ``received_at`` order. A redelivered event repeats its row exactly,
receipt time included, so a new batch is compared only with events landed
under the same receipt days. No event is too late for that: a file delivered
hours or weeks after its turn lands in full, and no state grows with the feed.

Every job checkpoints its progress and writes through a sink whose result is
exact after a stop and restart at any point: file sinks commit each batch
through their metadata log, and the ``foreachBatch`` sinks append rows that
the reader folds with an idempotent rule (latest by key, or the value of the
latest batch), so a replayed batch changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfstar.operators.joins import small_side
from halfstar.operators.prepare import genre_labels
from halfstar.schemas import RATING_EVENTS

DAY_MICROS = 86_400_000_000
LATENESS = "2 hours"
LATE_SECONDS = 600
CHANGE_SCHEMA = ("user_id bigint, movie_id bigint, "
                 "latest struct<rated_at: timestamp, event_id: bigint, rating: double>")


@dataclass(frozen=True)
class StreamTarget:
    """Where a stream job keeps its output table and its checkpoint."""
    output: str
    checkpoint: str


def read_feed(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed folder as a stream with the declared event schema."""
    reader = spark.readStream.schema(RATING_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()


def _file_sink(frame: DataFrame, target: StreamTarget, mode: str = "append", available_now: bool = True):
    writer = (frame.writeStream.outputMode(mode).format("parquet")
              .option("path", target.output).option("checkpointLocation", target.checkpoint))
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")


def _replace_partitions(rows: DataFrame, path: str, *by: str) -> None:
    """Write ``rows`` so that a replayed batch replaces what its first attempt wrote."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def _landed(spark: SparkSession, output: str, days: list[int] | None = None, batch_id: int | None = None) -> DataFrame | None:
    """The landed events with their ``received_day`` and ``batch_id``; None if there are none.

    Given ``days``, and perhaps a ``batch_id``, only their folders are listed,
    so a batch costs the same however much has landed before.
    """
    folder = f"{output}/events"
    if days is not None:
        folder += "/received_day={%s}" % ",".join(map(str, days))
        folder += "" if batch_id is None else f"/batch_id={batch_id}"
    return _read_or_none(spark, folder, f"{output}/events")


def _land(spark: SparkSession, feed: str, target: StreamTarget, max_files_per_trigger: int | None,
          reduce: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Land each new event once; ``reduce`` turns a batch's new events into rows of the results table."""
    output = target.output

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        day = F.floor(F.unix_micros("received_at") / DAY_MICROS).cast("int")
        new = batch.dropDuplicates(["event_id"]).withColumn("received_day", day)
        days = [r["received_day"] for r in batch.select(day.alias("received_day")).where("received_day is not null").distinct().collect()]
        earlier = _landed(session, output, days) if days else None
        if earlier is not None:
            new = new.join(earlier.where(F.col("batch_id") < batch_id).select("event_id"), "event_id", "left_anti")
        _replace_partitions(new.withColumn("batch_id", F.lit(batch_id)), f"{output}/events", "received_day", "batch_id")
        landed = _landed(session, output, days, batch_id) if reduce and days else None
        if landed is not None:
            rows = reduce(landed.select(*RATING_EVENTS.fieldNames()))
            _replace_partitions(rows.withColumn("batch_id", F.lit(batch_id)), f"{output}/results", "batch_id")

    _finish(read_feed(spark, feed, max_files_per_trigger).writeStream.foreachBatch(merge)
            .option("checkpointLocation", target.checkpoint).trigger(availableNow=True).start())


def _results(spark: SparkSession, target: StreamTarget, schema: str) -> DataFrame:
    found = _read_or_none(spark, f"{target.output}/results")
    return spark.createDataFrame([], schema) if found is None else found.drop("batch_id")


# ---------------------------------------------------------------- landing
def land_events(spark: SparkSession, feed: str, target: StreamTarget,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Land each event exactly once in a Parquet table; return the table."""
    _land(spark, feed, target, max_files_per_trigger)
    landed = _landed(spark, target.output)
    return spark.createDataFrame([], RATING_EVENTS) if landed is None else landed.select(*RATING_EVENTS.fieldNames())


# ---------------------------------------------------------------- current ratings
def current_ratings_changes(events: DataFrame) -> DataFrame:
    """Per batch, the latest event of each (user, movie) pair in that batch."""
    latest = F.max(F.struct("rated_at", "event_id", "rating")).alias("latest")
    return events.groupBy("user_id", "movie_id").agg(latest)


def fold_latest(changes: DataFrame) -> DataFrame:
    """Per (user, movie) pair, the change with the greatest (rated_at, event_id), withdrawals kept."""
    return changes.groupBy("user_id", "movie_id").agg(F.max("latest").alias("latest"))


def current_ratings_table(changes: DataFrame) -> DataFrame:
    """Fold the merged changes: latest by (rated_at, event_id); withdrawn pairs are absent."""
    latest = fold_latest(changes)
    return latest.where(F.col("latest.rating").isNotNull()).select(
        "user_id", "movie_id", F.col("latest.rating").alias("rating"),
        F.col("latest.rated_at").alias("rated_at"), F.col("latest.event_id").alias("event_id"))


def _read_or_none(spark: SparkSession, path: str, table: str | None = None) -> DataFrame | None:
    """The Parquet data at ``path``, part of the partitioned ``table``; None if nothing is there."""
    try:
        return spark.read.option("basePath", table or path).parquet(path)
    except AnalysisException:
        return None


def _latest_snapshot(spark: SparkSession, output: str) -> tuple[int, DataFrame | None]:
    """The newest committed snapshot: (last batch it covers, its rows), or (-1, None)."""
    manifest = _read_or_none(spark, f"{output}/manifest")
    if manifest is None:
        return -1, None
    row = manifest.agg(F.max_by("path", "upto").alias("path"), F.max("upto").alias("upto")).first()
    if row["upto"] is None:
        return -1, None
    return row["upto"], spark.read.parquet(row["path"])


def current_pairs(spark: SparkSession, output: str) -> DataFrame:
    """The pairs' latest changes: the newest snapshot plus the changes of later batches."""
    upto, snapshot = _latest_snapshot(spark, output)
    changes = _read_or_none(spark, f"{output}/changes")
    parts = []
    if snapshot is not None:
        parts.append(snapshot.select("user_id", "movie_id", "latest"))
    if changes is not None:
        parts.append(changes.where(F.col("batch_id") > upto).select("user_id", "movie_id", "latest"))
    if not parts:
        return spark.createDataFrame([], CHANGE_SCHEMA)
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    return merged


def compact(spark: SparkSession, output: str, batch_id: int) -> None:
    """Fold the newest snapshot and later changes up to ``batch_id`` into a new snapshot.

    The snapshot keeps withdrawn pairs, so an older event arriving later still
    loses to the withdrawal. Its manifest row is appended only after the
    snapshot is written, so a snapshot cut short by a failure is never read;
    a replayed batch writes another, equal snapshot.
    """
    path = f"{output}/snapshots/upto={batch_id}-{uuid.uuid4().hex}"
    fold_latest(current_pairs(spark, output)).write.parquet(path)
    spark.createDataFrame([(batch_id, path)], "upto long, path string").coalesce(1) \
        .write.mode("append").parquet(f"{output}/manifest")


def current_ratings(spark: SparkSession, feed: str, target: StreamTarget,
                    max_files_per_trigger: int | None = None, compact_every: int = 20) -> DataFrame:
    """Keep each user's current rating per movie, applying re-ratings and withdrawals.

    Each micro-batch is reduced to one row per pair and appended, tagged with
    its batch id, to the changes table; every ``compact_every`` batches the
    changes are folded into a snapshot, so a read touches one snapshot and
    the few batches after it rather than the whole history. Per pair the
    event with the greatest (rated_at, event_id) wins, so arrival order, late
    events and replays do not matter, and a withdrawal removes the pair.
    """
    events = read_feed(spark, feed, max_files_per_trigger)
    output = target.output

    def merge(batch: DataFrame, batch_id: int) -> None:
        current_ratings_changes(batch).withColumn("batch_id", F.lit(batch_id)) \
            .write.mode("append").partitionBy("batch_id").parquet(f"{output}/changes")
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, output, batch_id)

    query = (events.writeStream.foreachBatch(merge).option("checkpointLocation", target.checkpoint)
             .trigger(availableNow=True).start())
    _finish(query)
    return current_ratings_table(current_pairs(spark, output))


# ---------------------------------------------------------------- running counts
def genre_counts(spark: SparkSession, feed: str, movies: DataFrame, target: StreamTarget,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of rated events per genre label (copies once, re-ratings again)."""
    catalog = small_side(movies.select("movie_id", "genres"))

    def count(events: DataFrame) -> DataFrame:
        rated = events.where(F.col("rating").isNotNull()).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
        labels = rated.join(catalog, "movie_id", "left").select(F.explode(genre_labels(F.col("genres"))).alias("genre"), "n")
        return labels.groupBy("genre").agg(F.sum("n").alias("n"))

    _land(spark, feed, target, max_files_per_trigger, count)
    return _results(spark, target, "genre string, n bigint").groupBy("genre").agg(F.sum("n").alias("n"))


def movie_stats(spark: SparkSession, feed: str, target: StreamTarget,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-movie rating count, mean rating and withdrawals."""
    def count(events: DataFrame) -> DataFrame:
        return events.groupBy("movie_id").agg(
            F.count("rating").alias("n"), F.sum("rating").alias("total"),
            F.count_if(F.col("rating").isNull()).alias("withdrawn"))

    _land(spark, feed, target, max_files_per_trigger, count)
    parts = _results(spark, target, "movie_id bigint, n bigint, total double, withdrawn bigint")
    return parts.groupBy("movie_id").agg(
        F.sum("n").alias("n_ratings"), F.try_divide(F.sum("total"), F.sum("n")).alias("mean_rating"),
        F.sum("withdrawn").alias("n_withdrawn"))


# ---------------------------------------------------------------- event-time windows
def hourly_counts_stream(events: DataFrame) -> DataFrame:
    """Events per hour of ``rated_at``; a window is emitted once the 2-hour watermark passes it."""
    counted = (events.withWatermark("rated_at", LATENESS).dropDuplicatesWithinWatermark(["event_id"])
               .groupBy(F.window("rated_at", "1 hour").alias("window")).agg(F.count(F.lit(1)).alias("n_events")))
    return counted.select(F.col("window.start").alias("window_start"), "n_events")


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows still held in the aggregation state, not yet final when the feed ended."""
    operators = spark.read.format("state-metadata").load(checkpoint)
    agg_id = operators.where(F.col("operatorName") == "stateStoreSave").first()["operatorId"]
    state = spark.read.format("statestore").option("operatorId", agg_id).load(checkpoint)
    count_field = state.schema["value"].dataType.fieldNames()[0]
    return state.select(F.col("key.window.start").alias("window_start"),
                        F.col(f"value.{count_field}").cast("bigint").alias("n_events"))


def hourly_counts(spark: SparkSession, feed: str, target: StreamTarget,
                  max_files_per_trigger: int | None = None, close: bool = True) -> DataFrame:
    """Final hourly counts: windows emitted by the watermark, plus, with ``close``,
    the windows still open when the feed ended (read from the checkpointed state)."""
    _finish(_file_sink(hourly_counts_stream(read_feed(spark, feed, max_files_per_trigger)), target).start())
    final = spark.read.parquet(target.output)
    if not close:
        return final
    return final.unionByName(open_windows(spark, target.checkpoint))


def late_events(spark: SparkSession, feed: str, target: StreamTarget,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Events received more than ten minutes after they happened, with the delay in seconds."""
    micros = F.unix_micros("received_at") - F.unix_micros("rated_at")

    def late(events: DataFrame) -> DataFrame:
        return (events.where(micros > LATE_SECONDS * 1_000_000)
                .withColumn("delay_seconds", F.floor(micros / 1_000_000).cast("bigint"))
                .select("event_id", "movie_id", "rated_at", "received_at", "delay_seconds"))

    _land(spark, feed, target, max_files_per_trigger, late)
    return _results(spark, target, "event_id bigint, movie_id bigint, rated_at timestamp, received_at timestamp, "
                                   "delay_seconds bigint")
