"""Linear scorers over hashed text features, trained in numpy on a bounded sample.

A text is a bag of feature numbers below ``BUCKETS``. Its value for a feature
is the feature's count over the square root of all counts, so a score is one
weighted sum per text and scoring needs no sorting. Features of training texts are
computed in Spark tasks from whole texts; only they reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from halfstar.llm.batches import add_columns

BUCKETS = 1 << 18


@dataclass
class Bags:
    """Feature numbers of several texts in a row, and the n + 1 bounds of the texts."""

    features: np.ndarray
    bounds: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        sizes = np.diff(self.bounds)
        texts = np.repeat(np.arange(len(sizes)), sizes)
        return np.bincount(texts, weights[self.features], len(sizes)) / np.sqrt(np.maximum(sizes, 1))


@dataclass
class LinearModel:
    """``weights`` over hashed features, ``dense`` over further values, and ``bias``."""

    weights: np.ndarray
    dense: np.ndarray
    bias: float

    def squash(self, scores: np.ndarray, dense: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(scores + dense @ self.dense + self.bias, -30, 30)))

    def probability(self, bags: Bags, dense: np.ndarray) -> np.ndarray:
        return self.squash(bags.scores(self.weights), dense)


def distinct_features(bags: Bags) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, feature and value of each distinct feature of each text."""
    sizes = np.diff(bags.bounds)
    keys, counts = np.unique(np.repeat(np.arange(len(sizes)), sizes) * BUCKETS + bags.features, return_counts=True)
    texts = keys // BUCKETS
    return texts, (keys % BUCKETS).astype(np.int32), (counts / np.sqrt(sizes[texts])).astype(np.float32)


def with_features(documents: DataFrame, features_of: Callable[[pa.Array], Bags], batch: int = 64) -> DataFrame:
    """``documents`` with the distinct ``features`` of each whole text and their ``values``."""
    def compute(rows: pa.RecordBatch) -> dict[str, pa.Array]:
        found: dict[str, list[pa.Array]] = {"features": [], "values": []}
        for low in range(0, max(len(rows), 1), batch):
            part = rows.column("text").slice(low, batch)
            texts, *columns = distinct_features(features_of(part))
            offsets = pa.array(np.searchsorted(texts, np.arange(len(part) + 1)).astype(np.int32))
            for name, column in zip(found, columns):
                found[name].append(pa.ListArray.from_arrays(offsets, pa.array(column)))
        return {name: pa.concat_arrays(parts) for name, parts in found.items()}
    return add_columns(documents, "features array<int>, values array<float>", lambda: compute)


class Sample:
    """Distinct (text, feature) values of a training sample."""

    def __init__(self, rows: pa.Table):
        """``rows`` holds the columns of ``with_features``, computed where the texts are."""
        features, values = (rows[c].combine_chunks() for c in ("features", "values"))
        self.n = len(rows)
        self.texts = np.repeat(np.arange(self.n, dtype=np.int32), pc.list_value_length(features).to_numpy(zero_copy_only=False))
        self.features, self.values = features.flatten().to_numpy(), values.flatten().to_numpy()

    def probability(self, model: LinearModel, dense: np.ndarray) -> np.ndarray:
        return model.squash(np.bincount(self.texts, self.values * model.weights[self.features], self.n), dense)

    def fit(self, target: np.ndarray, rows: np.ndarray, dense: np.ndarray, min_texts: int = 3,
            l2: float = 0.1, dense_l2: float = 1e-3) -> LinearModel:
        """Logistic regression on the texts marked in ``rows``; ``target`` may be probabilities.

        Every feature that at least ``min_texts`` of them hold gets a weight.
        The better a feature alone tells the classes apart, the less the
        penalty ``l2`` holds its weight back, so rare words that mark a class
        count and the many that say nothing stay near 0.
        """
        used, n = rows[self.texts], max(rows.sum(), 1)
        texts, features, values = self.texts[used], self.features[used], self.values[used]
        share = np.average(target[rows]) if rows.any() else 0.0
        apart = np.bincount(features, values * (target[texts] - share), BUCKETS)
        squares = np.bincount(features, values ** 2, BUCKETS)
        known = np.flatnonzero(np.bincount(features, minlength=BUCKETS) >= min_texts)
        column = np.full(BUCKETS, -1)
        column[known] = np.arange(len(known))
        used = column[features] >= 0
        texts, columns = texts[used], column[features[used]]
        evidence = np.abs(apart) / (np.sqrt(squares * max(share * (1 - share), 1e-9)) + 0.1)
        scale = evidence[known] / (np.sqrt(squares[known] / n) + 1e-6)
        values = values[used] * scale[columns]

        def score(w: np.ndarray) -> np.ndarray:
            return np.bincount(texts, values * w[columns], self.n) + dense @ w[len(known):-1] + w[-1]

        def slope(errors: np.ndarray) -> np.ndarray:
            return np.concatenate([np.bincount(columns, values * errors[texts], len(known)), errors @ dense, [errors.sum()]])

        penalty = np.concatenate([np.full(len(known), l2), np.full(dense.shape[1], dense_l2), [0.0]])
        weights = _newton(score, slope, target, rows / n, penalty)
        full = np.zeros(BUCKETS)
        full[known] = weights[:len(known)] * scale
        return LinearModel(full, weights[len(known):-1], float(weights[-1]))


def _newton(score: Callable[[np.ndarray], np.ndarray], slope: Callable[[np.ndarray], np.ndarray], target: np.ndarray,
            share: np.ndarray, penalty: np.ndarray, steps: int = 8, inner: int = 12) -> np.ndarray:
    """Weights of least penalized log loss, by Newton steps that conjugate gradients solve roughly.

    ``share`` is each text's part of the loss, ``slope`` the transpose of ``score``.
    """
    def loss(w: np.ndarray, z: np.ndarray) -> float:
        return share @ (np.logaddexp(0, z) - target * z) + penalty @ w ** 2 / 2

    weights = np.zeros(len(penalty))
    scores = score(weights)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
        curve = (p * (1 - p) + 1e-6) * share
        rest = -slope((p - target) * share) - penalty * weights
        step, way, size = np.zeros_like(weights), rest.copy(), rest @ rest
        enough = max(size * 1e-2, 1e-12)
        for _ in range(inner):
            if size <= enough:
                break
            bent = slope(curve * score(way)) + penalty * way
            length = size / (way @ bent)
            step, rest = step + length * way, rest - length * bent
            size, before = rest @ rest, size
            way = rest + size / before * way
        change, now = score(step), loss(weights, scores)
        while loss(weights + step, scores + change) > now and np.abs(step).max() > 1e-6:
            step, change = step / 2, change / 2
        weights, scores = weights + step, scores + change
        if now - loss(weights, scores) < 1e-5:
            break
    return weights
