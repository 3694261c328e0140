"""Pack tokenized documents into training sequences of bounded length by the sum-of-squares rule.

A piece goes to the open sequence, or to a new one, that makes the sum over
all residual gaps of (open sequences with that gap) squared smallest. Keeping
the gaps that varied leaves one of the right size for most pieces to come, so
few sequences stay unfilled. Pieces are dealt into groups of bounded size and
each group is packed by one task, longest first. Sequences that a group leaves
well short of full are taken apart and packed again across groups, until one
group holds all that is left. Some lengths never fill a sequence: pieces just
over half its size, for example, fit only one to a sequence. So if too many
pieces would be left, sequences more than half full stay as they are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halfstar.llm.batches import Compute, add_columns, one_by_one
from halfstar.llm.tokens import text_tokenizer
from halfstar.workspace import Workspace

GROUP_PIECES = 8192
# A round leaves at most this share of its pieces for the next, so that the rounds end.
MOST_LEFT = 0.75
PIECES = "doc_id long, piece int, start long, length long, ids binary"


def _pieces(tokenizer: str, end_id: int, limit: int, id_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = text_tokenizer(tokenizer)
        for batch in one_by_one(batches):
            for low in range(0, len(batch), 512):
                part = batch.slice(low, 512)
                ids, bounds = tokens.encode(part.column("text"))
                rows = []
                for doc_id, a, b in zip(part.column("doc_id").to_pylist(), bounds[:-1], bounds[1:]):
                    all_ids = np.append(ids[a:b], end_id).astype(f"<u{id_bytes}")
                    for n, at in enumerate(range(0, len(all_ids), limit)):
                        cut = all_ids[at:at + limit]
                        rows.append((doc_id, n, at, len(cut), cut.tobytes()))
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 names=["doc_id", "piece", "start", "length", "ids"])
    return run


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int = 1, max_tokens: int = 4096, id_bytes: int = 4) -> DataFrame:
    """Each document's ids and ``end_id``, cut after every ``max_tokens``: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``.

    ``ids`` holds little-endian unsigned ids of ``id_bytes`` bytes, 4 unless the vocabulary fits into 2. ``tokenizer`` is the path
    of a ``tokenizers`` JSON file; special tokens are not added. A null text
    has only its end id.
    """
    return documents.select("doc_id", "text").mapInArrow(_pieces(tokenizer, end_id, max_tokens, id_bytes), PIECES)


def _widened() -> Compute:
    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"ids": pa.array([np.frombuffer(ids, "<u2").astype("<u4").tobytes() for ids in batch.column("ids").to_pylist()], pa.binary())}
    return compute


def four_byte_ids(rows: DataFrame) -> DataFrame:
    """``rows`` whose ``ids`` of two bytes each take four."""
    return add_columns(rows, "ids binary", _widened).select(*rows.columns)


def place_pieces(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and offset of each piece, in the given order, by the sum-of-squares rule."""
    open_at = np.zeros(capacity + 1, dtype=np.int64)  # open sequences by residual gap
    by_gap: dict[int, list[int]] = defaultdict(list)
    sequences, offsets, made = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i, length in enumerate(lengths.tolist()):
        best, gap = (2 * open_at[capacity - length] + 1 if length < capacity else 0), capacity
        here = open_at[length:capacity]
        if len(here):
            change = 2 * (open_at[:capacity - length] - here) + 2
            change[0] = 1 - 2 * here[0]  # a full sequence leaves no gap behind
            change[here == 0] = np.iinfo(np.int64).max
            at = int(change.argmin())
            if here[at] and change[at] <= best:
                gap = length + at
        if gap == capacity:
            sequence, made = made, made + 1
        else:
            sequence = by_gap[gap].pop()
            open_at[gap] -= 1
        sequences[i], offsets[i] = sequence, capacity - gap
        if gap > length:
            by_gap[gap - length].append(sequence)
            open_at[gap - length] += 1
    return sequences, offsets


def _pack_group(first_id: int, group_pieces: int, capacity: int):
    """Pack one group; ``packing_fill`` is the number of ids in a piece's sequence."""
    def pack(rows: pa.Table) -> pa.Table:
        lengths = rows["length"].to_numpy()
        order = np.argsort(-lengths, kind="stable")
        sequence, offset = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        sequence[order], offset[order] = place_pieces(lengths[order], capacity)
        filled = np.bincount(sequence, weights=lengths)[sequence]
        first = first_id + rows["packing_group"][0].as_py() * 4 * group_pieces
        return (rows.drop_columns("packing_group").append_column("sequence_id", pa.array(first + sequence))
                .append_column("offset", pa.array(offset))
                .append_column("packing_fill", pa.array(filled.astype(np.int64))))
    return pack


def pack_pieces(pieces: DataFrame, max_tokens: int = 4096, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its place, gapless from 0 in each sequence.

    ``length`` must lie between 1 and ``max_tokens``. All rows are packed, also
    repeated ones and those with null ids; columns of the new names are
    replaced. Pass narrow rows: they are shuffled once, and a few once more.
    """
    workspace = Workspace(pieces.sparkSession)
    kept = [f for f in pieces.schema if f.name.lower() not in ("sequence_id", "offset", "packing_fill", "packing_group")]
    schema = T.StructType([*kept, *T.StructType.fromDDL("sequence_id long, offset long, packing_fill long")])
    waiting = workspace.save(pieces.select(*[f.name for f in kept]), "pieces")
    used, done, count = 0, [], waiting.count()
    while True:
        groups = max(-(-count // group_pieces), 1)
        dealt = waiting.withColumn("packing_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
        packed = workspace.save(dealt.groupBy("packing_group").applyInArrow(_pack_group(used, group_pieces, max_tokens), schema), f"packed-{len(done)}")
        for enough in (-(-max_tokens * 7 // 8), max_tokens // 2 + 1, 0) if groups > 1 else (0,):
            left = packed.where(F.col("packing_fill") < enough).count()
            if left <= MOST_LEFT * count:
                break
        done.append(packed.where(F.col("packing_fill") >= enough).drop("packing_fill"))
        if not left:
            break
        used, count = used + groups * 4 * group_pieces, left
        waiting = workspace.save(packed.where(F.col("packing_fill") < enough).drop("sequence_id", "offset", "packing_fill"), f"waiting-{len(done)}")
    placed = done[0]
    for more in done[1:]:
        placed = placed.unionByName(more)
    return placed


def sequence_tokens(packed: DataFrame) -> DataFrame:
    """One row per sequence: ``sequence_id``, its ``ids`` in order, and where each document's piece begins.

    ``packed`` holds the columns of ``token_pieces`` and ``pack_pieces``; a
    sequence is at most ``max_tokens`` ids, so each group is small.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "ids")))
    ids = F.aggregate("parts", F.lit(b""), lambda all_ids, p: F.concat(all_ids, p["ids"]))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", ids.alias("ids"), F.transform("parts", lambda p: p.dropFields("ids")).alias("pieces"))
