"""Connected components of an edge table, without gathering them anywhere.

Alternating star contraction: every node links its larger neighbours to the
smallest node around it (large star), then its smaller neighbours to the
smallest of them (small star), until each component is a star around its
smallest id. Each step is one partial-aggregated minimum and one join on
plain columns, so a node with very many links is reduced map-side and its
join partition can be split at run time. Before each step the edges are dealt
to tasks of bounded size, which merge theirs by themselves; that leaves few
edges, few steps, and none once a single task can hold the rest. Every step is
written to the shared work folder, which cuts lineage and survives lost
executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.workspace import Workspace

# Edges a task holds at once; more are merged part by part.
HELD_EDGES = 1 << 20


def local_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The components of edges (a, b) as stars: each node with the smallest one it is connected to."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for end in (a, b, label[a], label[b]):
            np.minimum.at(new, end, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    outer = label != np.arange(len(nodes))
    return nodes[outer], nodes[label[outer]]


def _merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fewer edges that connect the same nodes as the task's own."""
    held, count = [], 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        return local_stars(*(np.concatenate(side) for side in zip(*held)))

    def batch_of(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    for batch in batches:
        held.append(tuple(batch.column(c).to_numpy(zero_copy_only=False) for c in ("a", "b")))
        count += len(batch)
        if count >= HELD_EDGES:
            stars = merged()
            held, count = [stars], len(stars[0])
            if 2 * count > HELD_EDGES:
                yield batch_of(*stars)
                held, count = [], 0
    if held:
        yield batch_of(*merged())


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour at most, and none if it is one itself."""
    lows = edges.select(F.col("a").alias("node"), "b").union(edges.select(F.col("b").alias("node"), "b"))
    unsettled = lows.groupBy("node").agg(F.min("b").alias("low"), F.max("b").alias("high")).where("low < high")
    return unsettled.agg(F.count("*")).first()[0] == 0


def _stars(workspace: Workspace, edges: DataFrame, name: str, large: bool) -> DataFrame:
    """Relink ``edges`` (a > b): larger neighbours (``large``) or smaller ones move to the minimum."""
    if large:
        links = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
    else:
        links = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    lowest = workspace.save(
        links.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("low", "node").alias("low")),
        f"{name}-lowest")
    moved = links.join(lowest, "node")
    if large:
        moved = moved.where("other > node").select(F.col("other").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("other").alias("a"), F.col("low").alias("b")).union(
            lowest.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return workspace.save(moved.where("a > b").distinct(), name)


def connected_components(workspace: Workspace, edges: DataFrame, name: str) -> DataFrame:
    """``node``, ``component`` (its smallest reachable id) for every node of ``edges`` (a, b).

    Nodes that are the smallest of their component are included. Edges may
    repeat, point either way or be loops; rows with a null end are skipped.
    """
    ends = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, step = workspace.save(ends.mapInArrow(_merge_edges, ends.schema), f"{name}-merged"), 0
    while True:
        tasks = max(1, -(-current.count() // HELD_EDGES))
        current = workspace.save(current.coalesce(tasks).mapInArrow(_merge_edges, current.schema), f"{name}-merged-{step}")
        if tasks == 1 or _all_stars(current):
            break
        step += 1
        current = _stars(workspace, current, f"{name}-large-{step}", large=True)
        current = _stars(workspace, current, f"{name}-small-{step}", large=False)
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
