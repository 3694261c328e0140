"""Tokenized documents as length-delimited binary records with a separate offset index.

One file per task, in ascending ``doc_id`` order over all files. A record is

    payload length   8 bytes, little-endian unsigned
    masked CRC-32    4 bytes, of the length field
    payload          the document's token ids, little-endian unsigned, 2 or 4 bytes each
    masked CRC-32    4 bytes, of the payload

Masking rotates a checksum and adds a constant, so that data which itself
holds checksums is still checked soundly. The index is a Parquet table naming
each record's file, place and length, so records can be read in any order.
Only files that the committed index names belong to the data set: a task that
is run again writes a new file.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.llm.batches import add_columns
from halfstar.llm.tokens import text_tokenizer

HEAD_BYTES, CHECK_BYTES = 12, 4
SHORT_IDS = 1 << 16
INDEX = "doc_id long, file string, shard int, position long, n_tokens long, shard_start long, id_bytes int"


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def record(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return length + struct.pack("<I", masked(length)) + payload + struct.pack("<I", masked(payload))


def payload_of(framed: bytes) -> bytes:
    """The payload of one framed record; raises ValueError if a length or checksum is wrong."""
    length, check = struct.unpack_from("<QI", framed)
    payload = framed[HEAD_BYTES:HEAD_BYTES + length]
    if check != masked(framed[:8]) or len(framed) != HEAD_BYTES + length + CHECK_BYTES \
            or struct.unpack_from("<I", framed, HEAD_BYTES + length)[0] != masked(payload):
        raise ValueError("damaged token record")
    return payload


def _write_files(folder: str, tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = text_tokenizer(tokenizer)
        kind = np.dtype("<u2" if max(tokens.tokenizer.get_vocab_size(), end_id + 1) <= SHORT_IDS else "<u4")
        shard, store = TaskContext.get().partitionId(), fs.FileSystem.from_uri(folder)
        path = f"{store[1]}/tokens-{shard:06d}-{uuid.uuid4().hex}.bin"
        position = total = 0
        out = None
        for batch in batches:
            for low in range(0, len(batch), 512):
                part = batch.slice(low, 512)
                ids, bounds = tokens.encode(part.column("text"))
                out = out or store[0].open_output_stream(path)
                places, counts, starts = [], [], []
                for a, b in zip(bounds[:-1], bounds[1:]):
                    framed = record(np.append(ids[a:b], end_id).astype(kind).tobytes())
                    out.write(framed)
                    places.append(position)
                    counts.append(int(b - a) + 1)
                    starts.append(total)
                    position += len(framed)
                    total += counts[-1]
                n = len(part)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array([path.rsplit("/", 1)[1]] * n, pa.string()),
                     pa.array([shard] * n, pa.int32()), pa.array(places, pa.int64()), pa.array(counts, pa.int64()),
                     pa.array(starts, pa.int64()), pa.array([kind.itemsize] * n, pa.int32())],
                    names=["doc_id", "file", "shard", "position", "n_tokens", "shard_start", "id_bytes"])
        if out:
            out.close()
    return run


def write_token_records(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> None:
    """Write the ids of every whole text, each ended by ``end_id``, and the index under the new folder ``folder``.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file that all executors
    can read; special tokens are not added. A null text has only its end id.
    Null ``doc_id`` values come first; rows repeating an id are all written.
    An empty table gives an empty index.
    """
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_write_files(folder, tokenizer, end_id), INDEX).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The offset index, with ``start``: the number of ids in all records before."""
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    before = F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select("shard", before.alias("before"))
    return index.join(F.broadcast(shards), "shard").withColumn("start", F.col("before") + F.col("shard_start")).drop("before")


def _read_ids(folder: str):
    def start():
        store, path = fs.FileSystem.from_uri(folder)
        opened: dict[str, pa.NativeFile] = {}

        def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
            found = []
            for name, position, n, size in zip(*(batch.column(c).to_pylist() for c in ("file", "position", "n_tokens", "id_bytes"))):
                if name not in opened:
                    for other in [*opened]:
                        opened.pop(other).close()
                    opened[name] = store.open_input_file(f"{path}/{name}")
                payload = payload_of(opened[name].read_at(HEAD_BYTES + n * size + CHECK_BYTES, position))
                found.append(np.frombuffer(payload, f"<u{size}").astype("<u4").tobytes())
            return {"ids": pa.array(found, pa.binary())}
        return compute
    return start


def read_token_records(index: DataFrame, folder: str) -> DataFrame:
    """``index`` rows, in any order or selection, with ``ids``: little-endian unsigned 32-bit token ids."""
    return add_columns(index, "ids binary", _read_ids(folder))
