"""Connected components against a plain search over small edge tables."""

import random

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm import components
from halfstar.workspace import Workspace


def searched(edges):
    """Smallest reachable node of each node, by visiting neighbours."""
    near = {}
    for a, b in edges:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    out = {}
    for node in sorted(near):
        waiting = [node] if node not in out else []
        while waiting:
            x = waiting.pop()
            if x not in out:
                out[x] = node
                waiting.extend(near[x])
    return out


@pytest.mark.parametrize("held", [100, 1 << 20])
def test_chains_hubs_loops_and_repeats(spark, monkeypatch, held):
    """With few edges a task, star steps join what the tasks merge; else one task merges all."""
    monkeypatch.setattr(components, "HELD_EDGES", held)
    random.seed(9)
    chain = list(range(0, 400, 2))
    random.shuffle(chain)
    edges = list(zip(chain, chain[1:])) + [(1001, x) for x in range(1003, 1200, 2)] + [(7, 7), (None, 3), (1005, 1003)]
    edges += [(random.randrange(5000, 5300), random.randrange(5000, 5300)) for _ in range(200)] * 2
    random.shuffle(edges)
    table = spark.createDataFrame(edges, "a long, b long").repartition(7)
    rows = components.connected_components(Workspace(spark), table, "test").collect()
    assert len(rows) == len({r["node"] for r in rows})
    assert {r["node"]: r["component"] for r in rows} == searched(edges)


def test_merging_part_by_part_keeps_nodes_connected(monkeypatch):
    monkeypatch.setattr(components, "HELD_EDGES", 8)
    random.seed(2)
    edges = [(random.randrange(60), random.randrange(60)) for _ in range(90)]
    batches = [pa.RecordBatch.from_arrays([pa.array(side) for side in zip(*edges[i:i + 5])], names=["a", "b"])
               for i in range(0, 90, 5)]
    merged = [pair for batch in components._merge_edges(iter(batches)) for pair in zip(*batch.to_pydict().values())]
    assert searched(merged) == searched(edges)


def test_no_edges(spark):
    table = spark.createDataFrame([], "a long, b long")
    assert components.connected_components(Workspace(spark), table, "none").count() == 0


def test_local_stars_of_a_long_path():
    a, b = components.local_stars(np.arange(9999, 0, -1), np.arange(9998, -1, -1))
    assert sorted(a) == list(range(1, 10000)) and set(b) == {0}
