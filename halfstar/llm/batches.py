"""Add columns computed from a text column batch by batch, and draw bounded samples of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Compute = Callable[[pa.RecordBatch], dict[str, pa.Array]]


def one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``batches``, returning freed Arrow memory to the system after each, since workers live on between tasks."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def add_columns(df: DataFrame, added: str, start: Callable[[], Compute]) -> DataFrame:
    """``df`` with the columns of the DDL schema ``added``, replacing any of the same name.

    ``start`` runs once per task and returns the function that computes the
    added columns of a record batch; it holds what is costly to set up.
    """
    new = T.StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    kept = [f for f in df.schema if f.name.lower() not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in one_by_one(batches):
            columns = compute(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in kept] + [columns[f.name] for f in new],
                names=[f.name for f in kept] + new.names)

    return df.mapInArrow(run, T.StructType(kept + list(new)))


def sample_documents(df: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` rows with a ``doc_id``, the same ones each time.

    Ids are chosen before any text is read, so tasks send only the chosen texts.
    """
    place = F.xxhash64("doc_id")
    chosen = df.where("doc_id is not null").select("doc_id").orderBy(place, "doc_id").limit(limit).distinct()
    return df.join(F.broadcast(chosen), "doc_id", "left_semi").orderBy(place, "doc_id").limit(limit)
