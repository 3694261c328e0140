"""Largest inner products against all products in exact integers."""

import math

import numpy as np
import pytest

from halfstar.llm.inner_products import largest_inner_products


def brute_force(rows, queries, k=10):
    usable = {i: [math.floor(1024 * float(x)) for x in v] for i, v in rows
              if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in queries:
        if q in usable:
            scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)[:k]
            out += [(q, n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    return sorted(out)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_brute_force_on_tables(spark, request, which):
    df = spark.read.parquet(f"{request.getfixturevalue(which)}/embeddings.parquet")
    rows = [(r["vec_id"], r["embedding"]) for r in df.collect()]
    found = largest_inner_products(df, df.where("vec_id % 100 = 0"))
    assert sorted(map(tuple, found.collect())) == brute_force(rows, [i for i, _ in rows if i % 100 == 0])


def test_ties_large_values_and_unusable_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(0, 10.0 ** (i % 5), 24).tolist()) for i in range(1500)]
    rows += [(2000 + i, rows[3][1]) for i in range(40)]
    rows += [(3000, None), (3001, [None] * 24), (3002, [float("nan")] * 24), (3003, [1.0, float("inf")]), (3004, [0.0] * 24), (3005, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    ids = [0, 3, 2005, 3000, 3002, 3004, 3005, *range(10, 60)]
    found = largest_inner_products(df, df.where(df["vec_id"].isin(ids)))
    assert sorted(map(tuple, found.collect())) == brute_force(rows, ids)
    few = df.where("vec_id < 4")
    assert largest_inner_products(few, few).count() == 12
    assert largest_inner_products(df.limit(0), df.limit(0)).count() == 0
