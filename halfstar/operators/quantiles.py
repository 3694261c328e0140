"""Exact quantiles of numeric columns without sorting or collecting the column.

A quantile with linear interpolation at position (N-1)p needs two order
statistics. Each is found by narrowing an interval: one pass counts the
values of the interval in a fixed number of equal-width buckets (a small
grouped table), the bucket holding the wanted rank becomes the next
interval, and once an interval holds few values their distinct values are
counted directly. Every pass is a column scan with a map-side combined
aggregate; only bucket counts reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 2048
# An interval with at most this many values is resolved by counting its distinct values.
DIRECT_LIMIT = 20_000
MAX_PASSES = 200


def _positions(n: int, p: float) -> tuple[int, int, float]:
    pos = (n - 1) * p
    k0 = min(int(math.floor(pos)), n - 1)
    return k0, min(k0 + 1, n - 1), pos - k0


def _between(v0: float, v1: float, part: float) -> float:
    return v0 if part == 0 else v0 + part * (v1 - v0)


def order_statistics(df: DataFrame, wanted: dict[str, set[int]], stats: dict[str, tuple], weight: Column | None = None) -> dict:
    """The k-th smallest non-null value (0-based) of each column for each wanted k; a row stands for ``weight`` rows."""
    weight = F.lit(1) if weight is None else weight
    found: dict[tuple[str, int], float] = {}
    # state: (column, k) -> (lo, hi, below, count of values in [lo, hi])
    state = {}
    for col, ranks in wanted.items():
        n, lo, hi = stats[col]
        for k in ranks:
            if lo == hi:
                found[(col, k)] = lo
            else:
                state[(col, k)] = (lo, hi, 0, n)
    for _ in range(MAX_PASSES):
        if not state:
            break
        intervals = sorted({(c, lo, hi, below, cnt) for (c, _k), (lo, hi, below, cnt) in state.items()})
        parts = []
        for i, (c, lo, hi, _below, cnt) in enumerate(intervals):
            v = F.col(c)
            inside = (v >= F.lit(lo)) & (v <= F.lit(hi))
            if cnt <= DIRECT_LIMIT:
                bucket = v
            else:
                scaled = (v / 2 - F.lit(lo / 2)) / F.lit(hi / 2 - lo / 2) * BUCKETS
                bucket = F.least(F.floor(scaled), F.lit(BUCKETS - 1)).cast("double")
            parts.append(F.when(inside, F.struct(F.lit(i).alias("i"), bucket.alias("b"), v.alias("v"), weight.alias("w"))))
        cells = (df.select(F.explode(F.filter(F.array(*parts), lambda s: s.isNotNull())).alias("cell"))
                 .select("cell.*")
                 .groupBy("i", "b").agg(F.sum("w").alias("n"), F.min("v").alias("lo"),
                                        F.max("v").alias("hi"))
                 .collect())
        by_interval: dict[int, list] = {}
        for r in cells:
            by_interval.setdefault(r["i"], []).append((r["b"], r["n"], r["lo"], r["hi"]))
        next_state = {}
        for (c, k), (lo, hi, below, cnt) in state.items():
            i = intervals.index((c, lo, hi, below, cnt))
            acc = below
            for _b, n, blo, bhi in sorted(by_interval.get(i, [])):
                if acc + n > k:
                    if blo == bhi:
                        found[(c, k)] = blo
                    else:
                        next_state[(c, k)] = (blo, bhi, acc, n)
                    break
                acc += n
        state = next_state
    if state:
        raise RuntimeError("quantile search did not converge")
    return found


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                    counts: dict[str, int] | None = None) -> dict[str, dict[float, float | None]]:
    """Quantiles of each column over its non-null values, interpolated at (N-1)p.

    Returns ``{column: {p: value}}``; values are None for a column with no
    non-null value. If ``counts`` is given, it receives each column's N.
    """
    frame = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__n"), F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi")]
    row = frame.agg(*aggs).first()
    stats = {c: (row[f"{c}__n"], row[f"{c}__lo"], row[f"{c}__hi"]) for c in columns}
    if counts is not None:
        counts.update({c: stats[c][0] for c in columns})
    wanted = {}
    for c in columns:
        n = stats[c][0]
        if n:
            wanted[c] = {k for p in probs for k in _positions(n, p)[:2]}
    found = order_statistics(frame, wanted, stats)
    out: dict[str, dict[float, float | None]] = {}
    for c in columns:
        n = stats[c][0]
        out[c] = {}
        for p in probs:
            if not n:
                out[c][p] = None
                continue
            k0, k1, frac = _positions(n, p)
            out[c][p] = _between(found[(c, k0)], found[(c, k1)], frac)
    return out


def value_counts(df: DataFrame, column: str, weight: Column | None = None) -> DataFrame:
    """How many rows hold each value of ``column``, null included: ``value, copies``. A row stands for ``weight`` rows."""
    return df.groupBy(F.col(column).cast("double").alias("value")).agg(F.sum(F.lit(1) if weight is None else weight).alias("copies"))


def counted_quantiles(values: DataFrame, probs: list[float]) -> tuple[dict[float, float | None], int]:
    """The quantiles of ``exact_quantiles`` and the number of non-null values, from a table of ``value_counts``."""
    values = values.where(F.col("value").isNotNull())
    n, low, high = values.agg(F.coalesce(F.sum("copies"), F.lit(0)), F.min("value"), F.max("value")).first()
    if not n:
        return dict.fromkeys(probs), 0
    places = {p: _positions(n, p) for p in probs}
    found = order_statistics(values, {"value": {k for place in places.values() for k in place[:2]}}, {"value": (n, low, high)}, F.col("copies"))
    return {p: _between(found["value", k0], found["value", k1], part) for p, (k0, k1, part) in places.items()}, n


def repeated_value_quantiles(df: DataFrame, column: str, probs: list[float]) -> tuple[dict[float, float | None], int]:
    """``counted_quantiles`` of a column whose values repeat often: its rows are read once, then only its distinct values."""
    values = value_counts(df, column).persist()
    try:
        return counted_quantiles(values, probs)
    finally:
        values.unpersist()
