"""Exact search for the largest inner products, pruned by vector length.

Vectors are rotated onto the principal axes of the table, so that the first
coordinates carry most of each product. Queries are dealt into blocks and vectors
into slices, and each block meets each slice in a task, which goes through the slice from the longest to the shortest: it sums the first rotated coordinates,
bounds the rest by Cauchy-Schwarz (length of one remainder times length of the
other), and works out the exact integer product only where that bound reaches
a query's k-th best score so far. Once a query's length times the next
vector's falls below that score, nothing further can enter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
LEADING = 16
# Queries and vectors that meet in one task, on average.
QUERY_BLOCK, VECTOR_SLICE = 4096, 16_384
CHUNK = 512
RESULT = "query_id long, vec_id long, score long"


def integer_vectors(ids: pa.Array, vectors: pa.Array, dims: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids and floor(SCALE * x) of usable vectors; shorter ones are filled up with zeros.

    Rows with a null id, vector or component, or one that is not finite, are left out.
    """
    kept_ids, rows = [], []
    for i, v in zip(ids.to_pylist(), vectors):
        values = v.values
        if i is not None and values is not None and not values.null_count:
            x = values.to_numpy().astype(np.float64)
            if np.isfinite(x).all():
                kept_ids.append(i)
                rows.append(np.floor(SCALE * x))
    dims = dims or max(map(len, rows), default=0)
    out = np.zeros((len(rows), dims))
    for i, x in enumerate(rows):
        out[i, :len(x)] = x[:dims]
    return np.array(kept_ids, np.int64), out


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of x x' over a task's vectors, as one row per entry."""
    total = np.zeros((0, 0))
    for batch in batches:
        _, x = integer_vectors(batch.column("vec_id"), batch.column("embedding"))
        if x.shape[1] > len(total):
            total = np.pad(total, (0, x.shape[1] - len(total)))
        total[:x.shape[1], :x.shape[1]] += x.T @ x
    i, j = np.indices(total.shape).reshape(2, -1)
    yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel())], names=["i", "j", "total"])


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Rotation onto the axes of largest inner products first, by singular value decomposition.

    Spark adds up the tasks' matrices; the driver gets one, whose size depends on the dimensions alone.
    """
    sums = vectors.mapInArrow(_moments, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).toArrow()
    i, j, values = (sums[c].to_numpy() for c in ("i", "j", "total"))
    total = np.zeros((int(i.max(initial=-1)) + 1,) * 2)
    total[i, j] = values
    return np.linalg.svd(total / max(np.abs(total).max(initial=0), 1))[0] if len(total) else total


def _exact(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Products of paired rows, in floating point where that is exact, else in 64-bit integers."""
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if largest < 2 ** 53:
        return np.einsum("ij,ij->i", queries, vectors).astype(np.int64)
    return np.einsum("ij,ij->i", queries.astype(np.int64), vectors.astype(np.int64))


class Best:
    """Each query's k best (score, smaller id) so far."""

    def __init__(self, n: int, k: int):
        self.k = k
        self.query, self.vector, self.score = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.full(n, -np.inf)

    def add(self, query: np.ndarray, vector: np.ndarray, score: np.ndarray) -> None:
        query, vector, score = (np.concatenate(x) for x in ((self.query, query), (self.vector, vector), (self.score, score)))
        order = np.lexsort((vector, -score, query))
        query, vector, score = query[order], vector[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.query, self.vector, self.score = (x[rank < self.k] for x in (query, vector, score))
        last = rank == self.k - 1
        self.least[query[last]] = score[last]


def _search(shared, k: int):
    def search(rows: pa.Table) -> pa.Table:
        axes = shared.value
        (query_ids, queries), (ids, vectors) = (
            integer_vectors(part["vec_id"].combine_chunks(), part["embedding"].combine_chunks(), len(axes))
            for part in (rows.filter(pc.field("is_query") == asked) for asked in (True, False)))
        rotated = queries @ axes
        lengths, rest = np.linalg.norm(queries, axis=1), np.linalg.norm(rotated[:, LEADING:], axis=1)
        best = Best(len(query_ids), k)
        norms = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-norms, kind="stable")
        ids, vectors, norms = ids[order], vectors[order], norms[order]
        for low in range(0, len(ids), CHUNK):
            slack = 1e-6 * (1 + lengths * norms[low])
            alive = np.flatnonzero(lengths * norms[low] + slack >= best.least)
            if not len(alive):
                break
            part = vectors[low:low + CHUNK]
            turned = part @ axes
            bound = rotated[alive, :LEADING] @ turned[:, :LEADING].T + rest[alive, None] * np.linalg.norm(turned[:, LEADING:], axis=1)
            q, v = np.nonzero(bound + slack[alive, None] >= best.least[alive, None])
            for at in range(0, len(q), 1 << 17):
                a, b = alive[q[at:at + (1 << 17)]], v[at:at + (1 << 17)]
                other = query_ids[a] != ids[low + b]
                a, b = a[other], b[other]
                best.add(a, ids[low + b], _exact(queries[a], part[b]))
        return pa.table({"query_id": query_ids[best.query], "vec_id": best.vector, "score": best.score})
    return search


def largest_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each query the ``k`` other vectors of the largest inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``; further columns are
    ignored. Components count as floor(1024 * x), products must fit 64 bits,
    and ties go to the smaller ``vec_id``. A query is not compared with rows of
    its own id. Vectors that are null or hold null or non-finite components
    take no part; shorter ones count as filled up with zeros. An empty table gives an
    empty result. No vector passes through the driver, and a task returns at
    most ``k`` rows per query.
    """
    spark = vectors.sparkSession
    vectors, queries = (t.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding") for t in (vectors, queries))
    blocks, slices = (max(1, -(-t.count() // size)) for t, size in ((queries, QUERY_BLOCK), (vectors, VECTOR_SLICE)))

    def numbers(n: int):
        return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))

    def place(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n))
    asked = queries.select(F.lit(True).alias("is_query"), "*", place(blocks).alias("block"), F.explode(numbers(slices)).alias("slice"))
    offered = vectors.select(F.lit(False).alias("is_query"), "*", F.explode(numbers(blocks)).alias("block"), place(slices).alias("slice"))
    found = asked.union(offered).groupBy("block", "slice").applyInArrow(_search(spark.sparkContext.broadcast(principal_axes(vectors)), k), RESULT)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
