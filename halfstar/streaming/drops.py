"""Ingest rating drop files as they land in a folder, exactly once across restarts.

Each file is read whole (the ``binaryFile`` source, decoded as UTF-8) so that
every line keeps its 1-based position as ``line_no``; the file name becomes
``drop_name``. Lines are
validated exactly as the batch ingest does. Valid ratings and quarantined
lines go to two Parquet tables through file sinks, each with its own
checkpoint: a batch is committed to a table's metadata log only once, so a
stop and restart at any moment neither loses nor repeats a line. A drop file
must fit in one task (at most 2 GB); deliveries are sharded by node and
sequence, so each file stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halfstar.operators.ingest import DROP_COLUMNS, QUARANTINE_COLUMNS, checked_drop_lines
from halfstar.streaming.feed import StreamTarget

# Files are small, so batches are bounded by size: the fixed work per batch then stays small beside its lines.
BATCH_BYTES = 4_000_000_000

WHOLE_FILE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def file_lines(files: DataFrame) -> DataFrame:
    """``drop_name, line_no, line`` from whole-file rows (``path``, ``content``).

    A final newline ends the last line rather than starting an empty one.
    Bytes that are not UTF-8 become the replacement character, so only their
    own line fails validation.
    """
    text = F.make_valid_utf8(F.col("content").cast("string"))
    parts = F.split(text, "\n")
    lines = (F.when(text == "", F.array().cast("array<string>"))
             .when(text.endswith("\n"), F.slice(parts, 1, F.size(parts) - 1))
             .otherwise(parts))
    return files.select(F.element_at(F.split(F.col("path"), "/"), -1).alias("drop_name"),
                        F.posexplode(lines).alias("pos", "line")) \
                .select("drop_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def read_drop_folder(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of the folder's files as a stream; a batch takes files of ``BATCH_BYTES`` unless their number is given."""
    reader = spark.readStream.format("binaryFile").schema(WHOLE_FILE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return file_lines(reader.load(folder))


def start_drop_ingest(spark: SparkSession, folder: str, ratings: StreamTarget, quarantine: StreamTarget,
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the two streams (valid ratings, quarantine); return their queries."""
    checked = checked_drop_lines(read_drop_folder(spark, folder, max_files_per_trigger))
    queries = []
    for target, rows in ((ratings, checked.where(F.col("reason").isNull()).select(*DROP_COLUMNS)),
                         (quarantine, checked.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS))):
        writer = (rows.writeStream.format("parquet").outputMode("append")
                  .option("path", target.output).option("checkpointLocation", target.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
        queries.append(writer.start())
    return queries


def ingest_drop_folder(spark: SparkSession, folder: str, ratings: StreamTarget, quarantine: StreamTarget,
                       max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Process every file present (resuming from the checkpoints); return both tables."""
    for q in start_drop_ingest(spark, folder, ratings, quarantine, max_files_per_trigger):
        q.awaitTermination()
    return spark.read.parquet(ratings.output), spark.read.parquet(quarantine.output)
