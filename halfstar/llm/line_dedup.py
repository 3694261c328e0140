"""Remove lines that many documents repeat, keeping one occurrence.

Two Bloom filters separate the few repeated lines from the mass of unique
ones: every line sets its bits in the once-seen filter, and bits set again go
to the twice-seen filter. Tasks build both from their own documents and merge
them by filter segment. Only lines whose bits are all in the twice-seen filter
may repeat; of those, 16-byte digests are shuffled to count documents exactly
and to choose the occurrence that stays. The filters grow with the number of lines
up to 128 MB; past that more lines are suspected and shuffled, with the same
result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import add_columns, one_by_one
from halfstar.llm.hot_keys import join_counted
from halfstar.llm.words import WHITE_SPACE
from halfstar.workspace import Workspace

# Bounds of the filter's size in bits, and bits per line between them.
LEAST_BITS, MOST_BITS, LINE_BITS = 1 << 27, 1 << 30, 8
SEGMENT_BITS = 1 << 19
PROBES = 2
# Filter positions a task gathers before it writes them out as segments.
BUFFERED_POSITIONS = 1 << 20


def line_digest(line: bytes, min_chars: int) -> bytes | None:
    """Digest of the line's key (stripped, A-Z lower-cased), or None if the key is too short to count."""
    key = line.strip(WHITE_SPACE).lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


def _line_digests(text: str | None, min_chars: int) -> set[bytes]:
    return {d for line in (text or "").encode().split(b"\n") if (d := line_digest(line, min_chars))}


def filter_bits(lines: int) -> int:
    """Size of the filters for that many lines, a power of two."""
    return min(max(1 << (LINE_BITS * lines - 1).bit_length(), LEAST_BITS), MOST_BITS)


def _positions(digests: list[bytes], bits: int) -> np.ndarray:
    """The filter bits of each digest, one row per digest."""
    halves = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, PROBES)
    return (halves % np.uint64(bits)).astype(np.int64)


def _filter_parts(min_chars: int, size: int):
    """Once-seen and twice-seen bits of a task's documents, one row per touched segment."""
    def parts(digests: list[bytes]) -> pa.RecordBatch:
        bits, times = np.unique(_positions(digests, size), return_counts=True)
        firsts = np.flatnonzero(np.diff(bits // SEGMENT_BITS, prepend=-1))
        rows = []
        for low, high in zip(firsts, [*firsts[1:], len(bits)]):
            inside = (bits[low:high] % SEGMENT_BITS).astype(np.uint32)
            rows.append((int(bits[low] // SEGMENT_BITS), *map(_packed, (inside, inside[times[low:high] > 1]))))
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int32()), *(pa.array([r[i] for r in rows], pa.binary()) for i in (1, 2))],
            names=["segment", "once", "twice"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests: list[bytes] = []
        for batch in one_by_one(batches):
            for text in batch.column("text"):
                digests.extend(_line_digests(text.as_py(), min_chars))
                if len(digests) * PROBES >= BUFFERED_POSITIONS:
                    yield parts(digests)
                    digests = []
        if digests:
            yield parts(digests)
    return run


def _packed(positions: np.ndarray) -> bytes:
    """Positions as they are while that is smaller than the segment's bitmap."""
    if 4 * len(positions) < SEGMENT_BITS // 8:
        return positions.tobytes()
    return np.packbits(np.bincount(positions, minlength=SEGMENT_BITS).astype(bool)).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    """A segment's bits as booleans."""
    if len(data) == SEGMENT_BITS // 8:
        return np.unpackbits(np.frombuffer(data, np.uint8)).view(bool)
    bits = np.zeros(SEGMENT_BITS, dtype=bool)
    bits[np.frombuffer(data, np.uint32)] = True
    return bits


def _merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The twice-seen bitmap of each segment; a bit that two parts have seen once counts as twice-seen."""
    once = defaultdict(lambda: np.zeros(SEGMENT_BITS, dtype=bool))
    twice = defaultdict(lambda: np.zeros(SEGMENT_BITS, dtype=bool))
    for batch in batches:
        for segment, a, b in zip(*(batch.column(i).to_pylist() for i in range(3))):
            seen = _unpacked(a)
            twice[segment] |= _unpacked(b) | once[segment] & seen
            once[segment] |= seen
    yield pa.RecordBatch.from_arrays([pa.array(list(twice), pa.int32()),
                                      pa.array([np.packbits(b).tobytes() for b in twice.values()], pa.binary())],
                                     names=["segment", "twice"])


def _suspects(twice_seen, min_chars: int):
    """(line, doc_id) of each line whose bits are all twice-seen, once per document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.frombuffer(twice_seen.value, np.uint8)
        for batch in one_by_one(batches):
            lines, ids = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                found = list(_line_digests(text.as_py(), min_chars))
                lines += found
                ids += [doc_id] * len(found)
            if lines:
                at = _positions(lines, 8 * len(seen))
                likely = np.all(seen[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1, axis=1)
                lines, ids = pa.array(lines, pa.binary()), pa.array(ids, batch.schema.field("doc_id").type)
                yield pa.RecordBatch.from_arrays([lines, ids], names=["line", "doc_id"]).filter(pa.array(likely))
    return run


def _drop_lines(min_chars: int):
    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        texts, totals, dropped = [], [], []
        for text, repeated in zip(batch.column("text"), batch.column("repeated_lines")):
            lines = (text.as_py() or "").encode().split(b"\n")
            gone = set(repeated.as_py() or ())
            kept = [x for x in lines if line_digest(x, min_chars) not in gone] if gone else lines
            texts.append(b"\n".join(kept).decode())
            totals.append(len(lines))
            dropped.append(len(lines) - len(kept))
        return {"text": pa.array(texts, pa.string()), "n_lines": pa.array(totals, pa.int64()),
                "n_dropped": pa.array(dropped, pa.int64())}
    return lambda: compute


def drop_repeated_lines(documents: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """``documents`` with repeated lines taken out of ``text``, plus ``n_lines`` and ``n_dropped``.

    Lines are compared stripped of ASCII white space and with A-Z lower-cased.
    A line of at least ``min_chars`` characters found in at least
    ``min_documents`` (two or more) documents stays only in the one of the
    largest ``doc_id``. A null text counts as one empty line and becomes ''.
    Rows with a null ``doc_id`` are not counted and keep all lines; repeated
    rows count each. Columns ``n_lines`` and ``n_dropped`` are replaced, all
    others are kept.
    """
    spark, workspace = documents.sparkSession, Workspace(documents.sparkSession)
    texts = documents.where("doc_id is not null").select("doc_id", "text")
    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    bits = filter_bits(texts.agg(F.sum(breaks + 1)).first()[0] or 0)
    parts = texts.select("text").mapInArrow(_filter_parts(min_chars, bits), "segment int, once binary, twice binary")
    merged = parts.repartition("segment").mapInArrow(_merge_parts, "segment int, twice binary")
    twice_seen = bytearray(bits // 8)
    for row in merged.collect():
        low = row["segment"] * SEGMENT_BITS // 8
        twice_seen[low:low + SEGMENT_BITS // 8] = row["twice"]

    schema = f"line binary, doc_id {documents.schema['doc_id'].dataType.simpleString()}"
    suspects = workspace.save(
        texts.mapInArrow(_suspects(spark.sparkContext.broadcast(bytes(twice_seen)), min_chars), schema), "suspects")
    repeated = workspace.save(
        suspects.groupBy("line").agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("documents") >= min_documents), "repeated")
    drops = workspace.save(join_counted(suspects, repeated, ["line"], "documents").where("doc_id <> keeper")
                           .groupBy("doc_id").agg(F.collect_set("line").alias("repeated_lines")), "drops")
    kept = [c for c in documents.columns if c.lower() not in ("n_lines", "n_dropped", "repeated_lines")]
    # Both sides grow with the documents, so the join is a shuffled one at every size.
    return add_columns(documents.select(*kept).join(drops.hint("merge"), "doc_id", "left"),
                       "text string, n_lines long, n_dropped long", _drop_lines(min_chars)).drop("repeated_lines")
