"""Near-duplicate documents by MinHash bands and odd sketches.

A document's set holds its distinct runs of ``shingle_words`` words. Each set
yields MinHash samples; groups of samples form band keys, and texts sharing a
band key are compared. The samples are also folded into a small parity bitmap
(an odd sketch): flipping one bit per sample makes equal samples cancel when
two bitmaps are XORed, so the number of set bits tells how many samples
differ. That estimate is precise for high similarities and costs a few
instructions, so most false candidates end there; the rest are confirmed on
their full shingle sets.

Copies never multiply. Documents with equal sets form one class, and only
class representatives are compared. Within a band bucket every member is
compared with the bucket's smallest and largest id. Once the links found
are merged, most buckets lie in one component. The members of the others are
dealt into blocks of bounded size and compared on their full sets, block by
block inside tasks, which return only links that join components. So no link
between bucket members is lost, and no table of their pairs is made.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import add_columns
from halfstar.llm.components import connected_components
from halfstar.llm.words import NOT_SPACE, hash_windows, hash_words, mix, text_buffer
from halfstar.workspace import Workspace

BANDS, ROWS = 32, 6
SKETCH_WORDS = 8
SAMPLES = BANDS * ROWS
# A pair at similarity 0.8 differs in 38 of 192 samples (standard deviation 5.5) and so flips up to 77
# bits; this many set bits stand for about 70 differing samples, nearly six deviations more.
MAX_SKETCH_BITS = 122
BLOCK_DOCUMENTS = 512

_random = np.random.Generator(np.random.PCG64(11))
_XOR = _random.integers(0, 1 << 32, SAMPLES, dtype=np.uint64).astype(np.uint32)
_FACTOR = (_random.integers(0, 1 << 32, SAMPLES, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its ``size``-word runs; a shorter text is one run."""
    words = hash_words(*text_buffer(column), NOT_SPACE)
    runs = hash_windows(words.hashes, size)
    sets = []
    for low, high in zip(words.bounds[:-1], words.bounds[1:]):
        if high - low >= size:
            sets.append(np.unique(runs[low:high - size + 1]))
        elif high > low:
            sets.append(hash_windows(words.hashes[low:high], int(high - low)))
        else:
            sets.append(runs[:0])
    return sets


def min_samples(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash samples, one row per set and one column per hash function; all sets are non-empty."""
    sizes = np.array([len(s) for s in sets])
    items = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    firsts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    out = np.empty((len(sets), SAMPLES), dtype=np.uint32)
    for j in range(SAMPLES):
        out[:, j] = np.minimum.reduceat((items ^ _XOR[j]) * _FACTOR[j], firsts)
    return out


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps: each (function, sample) pair flips one of 64 * SKETCH_WORDS bits."""
    bits = mix(samples.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)))
    bits = (bits % np.uint64(64 * SKETCH_WORDS)).astype(np.int64)
    flips = np.bincount((bits + np.arange(len(samples))[:, None] * 64 * SKETCH_WORDS).ravel(),
                        minlength=len(samples) * 64 * SKETCH_WORDS)
    packed = np.packbits((flips & 1).astype(np.uint8).reshape(len(samples), -1), axis=1)
    return packed.view(np.int64)


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One key per band, from its ROWS samples and its number."""
    rows = samples.astype(np.uint64).reshape(len(samples), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2]).copy()
    for r in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, r])
    return keys.view(np.int64)


def _lists(values: np.ndarray, rows: np.ndarray, total: int) -> pa.Array:
    """A list column: ``values`` at ``rows``, empty lists elsewhere."""
    sizes = np.zeros(total, dtype=np.int64)
    sizes[rows] = values.shape[1]
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))


def _features(size: int):
    def features(column: pa.Array) -> dict[str, pa.Array]:
        sets = shingle_sets(column, size)
        rows = np.flatnonzero([len(s) for s in sets])
        samples = min_samples([sets[i] for i in rows]) if len(rows) else np.zeros((0, SAMPLES), np.uint32)
        return {"n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_digest": pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                "sketch": _lists(odd_sketches(samples), rows, len(sets)), "bands": _lists(band_keys(samples), rows, len(sets))}

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        parts = [features(batch.column("text").slice(low, 256)) for low in range(0, max(len(batch), 1), 256)]
        return {name: pa.concat_arrays([p[name] for p in parts]) for name in parts[0]}
    return lambda: compute


def _only_sets(size: int):
    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"items": pa.array([s.tobytes() for low in range(0, len(batch), 256) for s in
                                   shingle_sets(batch.column("text").slice(low, 256), size)], pa.binary())}
    return lambda: compute


def _confirm(percent: int):
    """Similarity test on two sorted hash sets: 100 * shared >= percent * united."""
    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        linked = []
        for a, b in zip(batch.column("items_a"), batch.column("items_b")):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            at = np.minimum(np.searchsorted(b, a), len(b) - 1)
            shared = int(np.count_nonzero(b[at] == a))
            linked.append(100 * shared >= percent * (len(a) + len(b) - shared))
        return {"linked": pa.array(linked, pa.bool_())}
    return lambda: compute


def _compare_blocks(percent: int):
    """For one pair of blocks, one link for each two components that are linked."""
    def compare(rows: pa.Table) -> pa.Table:
        block, ids, component = (rows[c].to_numpy() for c in ("block", "doc_id", "component"))
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["items"]]
        sizes = np.array([len(s) for s in sets])
        left = block == rows["x"][0].as_py()
        right = block == rows["y"][0].as_py()
        place = np.where(left, np.cumsum(left), np.cumsum(right)) - 1
        items, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(items, kind="stable")
        items, owners = items[order], owners[order]
        shared = np.zeros((left.sum(), right.sum()), dtype=np.int32)
        firsts = np.flatnonzero(np.append(True, items[1:] != items[:-1]))
        ends = np.append(firsts[1:], len(items))
        for low, high in zip(firsts[ends - firsts > 1].tolist(), ends[ends - firsts > 1].tolist()):
            holders = owners[low:high]
            shared[np.ix_(place[holders[left[holders]]], place[holders[right[holders]]])] += 1
        united = sizes[left][:, None] + sizes[right][None, :] - shared
        a, b = np.nonzero((100 * shared >= percent * united) & (component[left][:, None] != component[right][None, :]))
        _, once = np.unique(np.stack([component[left][a], component[right][b]]), axis=1, return_index=True)
        return pa.table({"a": ids[left][a[once]], "b": ids[right][b[once]]})
    return compare


def _differing_bits(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)


class _Comparison:
    """Compares pairs of class representatives and keeps the confirmed links."""

    def __init__(self, workspace: Workspace, documents: DataFrame, features: DataFrame, size: int, percent: int):
        self.workspace, self.documents, self.size, self.percent = workspace, documents, size, percent
        self.sketches = features.select("doc_id", "sketch")

    def sets(self, ids: DataFrame, name: str) -> DataFrame:
        """``doc_id`` and full shingle set (``items``) of the documents in ``ids``."""
        texts = self.documents.join(self.workspace.save(ids.distinct(), f"{name}-involved"), "doc_id", "left_semi")
        sets = add_columns(texts.dropDuplicates(["doc_id"]), "items binary", _only_sets(self.size))
        return self.workspace.save(sets.select("doc_id", "items"), f"{name}-sets")

    def links(self, pairs: DataFrame, name: str) -> DataFrame:
        """The distinct ``pairs`` (a, b) whose full sets are similar enough."""
        save, sketches = self.workspace.save, self.sketches
        close = (save(pairs.distinct(), f"{name}-pairs")
                 .join(sketches.select(F.col("doc_id").alias("a"), F.col("sketch").alias("sketch_a")), "a")
                 .join(sketches.select(F.col("doc_id").alias("b"), F.col("sketch").alias("sketch_b")), "b")
                 .where(_differing_bits(F.col("sketch_a"), F.col("sketch_b")) <= MAX_SKETCH_BITS)
                 .select("a", "b"))
        close = save(close, f"{name}-close")
        sets = self.sets(close.select(F.explode(F.array("a", "b")).alias("doc_id")), name)
        both = (close.join(sets.select(F.col("doc_id").alias("a"), F.col("items").alias("items_a")), "a")
                .join(sets.select(F.col("doc_id").alias("b"), F.col("items").alias("items_b")), "b"))
        return save(add_columns(both, "linked boolean", _confirm(self.percent)).where("linked").select("a", "b"),
                    f"{name}-links")

    def links_across(self, unsettled: DataFrame) -> DataFrame:
        """Links between different components among documents that share buckets, directly or over others.

        ``unsettled`` holds ``doc_id``, its ``component`` and the ``first``
        document of each shared bucket. Documents so connected are dealt into
        blocks, and each pair of blocks is compared in one task.
        """
        save = self.workspace.save
        near = save(connected_components(self.workspace, unsettled.select(F.col("doc_id").alias("a"), F.col("first").alias("b")),
                                         "near"), "near")
        near = near.select(F.col("node").alias("doc_id"), F.col("component").alias("near"))
        sizes = save(near.groupBy("near").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).alias("blocks")), "near-sizes")
        sets = self.sets(near.select("doc_id"), "near")
        rows = (sets.join(near, "doc_id").join(unsettled.select("doc_id", "component").distinct(), "doc_id").join(sizes, "near")
                .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .select("near", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"),
                        "block", "doc_id", "component", "items"))
        return save(rows.groupBy("near", "x", "y").applyInArrow(_compare_blocks(self.percent), "a long, b long"), "near-links")


def near_duplicates(documents: DataFrame, shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when their sets' similarity is at least
    ``min_percent`` percent. ``component_id`` is the smallest ``doc_id``
    reachable over links; ``kept`` marks that document. Words are split at
    ASCII white space and A-Z counts as a-z. A document of fewer words is one
    shingle; one without words (or with a null text) is linked with nothing
    and kept. So is a row with a null ``doc_id``, whose component is null.
    Rows repeating a ``doc_id`` count as copies of one document. An empty
    table gives an empty result; further columns are ignored.
    """
    workspace = Workspace(documents.sparkSession)
    save = workspace.save
    documents = documents.select("doc_id", "text")
    added = "n_shingles long, set_digest binary, sketch array<long>, bands array<long>"
    features = save(add_columns(documents, added, _features(shingle_words)).drop("text"), "features")

    full = features.where("n_shingles > 0 and doc_id is not null")
    classes = save(full.groupBy("set_digest").agg(F.min("doc_id").alias("class_id")), "classes")
    first = full.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    banded = save(first.select("doc_id", F.explode("bands").alias("band")), "banded")
    buckets = save(banded.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                              F.count("*").alias("members")).where("members > 1"), "buckets")

    compare = _Comparison(workspace, documents, features.dropDuplicates(["doc_id"]), shingle_words, min_percent)
    members = banded.join(buckets, "band")
    pairs = members.select(F.explode(F.array(F.struct(F.col("doc_id").alias("a"), F.col("low").alias("b")),
                                             F.struct(F.col("high").alias("a"), F.col("doc_id").alias("b")))).alias("pair"))
    edges = compare.links(pairs.select("pair.*").where("a > b"), "star")
    components = save(connected_components(workspace, edges, "star-components"), "components-0")

    # Buckets of more than three may hold links that touch neither end of the bucket.
    placed = save(members.where("members > 3").join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                  .select("band", "doc_id", F.coalesce("component", "doc_id").alias("component")), "placed")
    mixed = save(placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y"),
                                            F.min("doc_id").alias("first")).where("x < y").select("band", "first"), "mixed")
    unsettled = save(placed.join(mixed, "band"), "unsettled")
    if not unsettled.isEmpty():
        edges = save(edges.union(compare.links_across(unsettled)), "edges")
        components = save(connected_components(workspace, edges, "all-components"), "components-1")

    merged = (features.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("set_digest"))
                              .alias("set_digest"))
              .join(classes, "set_digest", "left")
              .join(components.withColumnRenamed("node", "class_id"), "class_id", "left"))
    component = F.coalesce("component", "class_id", "doc_id")
    return merged.select("doc_id", "n_shingles", component.alias("component_id"),
                         component.eqNullSafe(F.col("doc_id")).alias("kept"))
