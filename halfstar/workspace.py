"""Where jobs write their tables.

Jobs cut long lineage by writing intermediate tables (the enriched ratings,
the splits, the fitted effects) to a shared folder, then reading them back.
The folder lives under the cluster's ``spark.checkpoint.dir`` so every
executor can reach it; each run takes a fresh, uniquely named subfolder and
never overwrites or deletes anything.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 8


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with the setting absent, a fresh folder under the
    system temp directory is made and registered as the checkpoint folder;
    on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        root = tempfile.mkdtemp(prefix="halfstar-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


class Workspace:
    """A run's folder of written tables."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or f"{shared_root(spark)}/halfstar-{uuid.uuid4().hex}"

    @contextmanager
    def _open_files(self, number: int) -> Iterator[None]:
        """Let a task write to ``number`` partitions at once; past that it sorts the rest of its rows."""
        before = self.spark.conf.get(OPEN_FILES_SETTING, None)
        if number:
            self.spark.conf.set(OPEN_FILES_SETTING, str(number))
        try:
            yield
        finally:
            if number:
                self.spark.conf.unset(OPEN_FILES_SETTING) if before is None else self.spark.conf.set(OPEN_FILES_SETTING, before)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as Parquet table ``name`` and return the table read back.

        ``partition_by`` is meant for columns of few values: each task keeps a
        file open for every value, instead of sorting all of its rows first.
        """
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with self._open_files(OPEN_FILES if partition_by else 0):
            writer.parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def load(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
