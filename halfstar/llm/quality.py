"""Text quality learned from overlapping heuristics, without quality labels.

Several heuristics each call a text good or bad, or abstain. They look for
different faults, so a bad text is often called bad by one of them only. The
texts are therefore taken as a mixture of good ones and of one kind of bad ones per
heuristic. Expectation maximization over the counts of all vote patterns
estimates the size of each kind and how every heuristic judges it, and from that the
probability that a text of each pattern is good. These posteriors are the
training labels of a linear scorer over hashed byte triples and word
repetitions, which also judges texts on which the heuristics abstain or disagree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import add_columns, sample_documents
from halfstar.llm.linear import BUCKETS, Bags, LinearModel, Sample, with_features
from halfstar.llm.words import ALPHANUMERIC, NOT_SPACE, hash_words, text_buffer

GOOD, BAD, ABSTAIN = 1, 0, 2
SAMPLE_ROWS = 4000
# What is assumed of every heuristic: it blames at most this share of good texts, and finds at least this share of its own kind.
FALSE_ALARMS, FOUND = 0.005, 0.5
# Share of a text, up to which it counts as good and from which as bad; between them the heuristic abstains.
HEURISTICS = {
    "symbols": (0.06, 0.12),          # bytes that are neither letters, digits nor white space
    "capitals": (0.08, 0.25),         # upper-case ASCII letters
    "repeated_words": (0.03, 0.12),   # words equal to the one before
    "recurring_words": (0.60, 0.80),  # words that occurred before in the text, with 20 words or more
    "lone_symbols": (0.02, 0.10),     # words without a letter or digit
}
_SYMBOL = ~ALPHANUMERIC & NOT_SPACE
_CAPITAL = np.array([0x41 <= b <= 0x5A for b in range(256)])


def votes(column: pa.Array) -> np.ndarray:
    """One row per text and one column per heuristic; a text without words is bad by all."""
    data, offsets = text_buffer(column)
    words = hash_words(data, offsets, NOT_SPACE, fold_case=False)
    n_bytes, n_words = np.maximum(np.diff(offsets), 1), np.diff(words.bounds)
    texts = np.repeat(np.arange(len(n_words)), n_words)

    def bytes_in(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(kind[data])])[offsets]) / n_bytes

    def words_that(flags: np.ndarray) -> np.ndarray:
        return np.bincount(texts[flags], minlength=len(n_words)) / np.maximum(n_words, 1)

    again = np.zeros(len(texts), dtype=bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (texts[1:] == texts[:-1])
    order = np.lexsort((words.hashes, texts))
    recurring = np.zeros(len(texts), dtype=bool)
    recurring[1:] = (words.hashes[order][1:] == words.hashes[order][:-1]) & (texts[order][1:] == texts[order][:-1])
    solid = np.concatenate([[0], np.cumsum(ALPHANUMERIC[data])])
    ends = np.append(words.starts[1:], len(data))
    last = words.bounds[1:][n_words > 0] - 1
    ends[last] = offsets[1:][n_words > 0]
    shares = {"symbols": bytes_in(_SYMBOL), "capitals": bytes_in(_CAPITAL), "repeated_words": words_that(again),
              "recurring_words": np.bincount(texts[order][recurring], minlength=len(n_words)) / np.maximum(n_words, 1),
              "lone_symbols": words_that(solid[ends] == solid[words.starts])}
    called = np.stack([np.where(shares[k] <= good, GOOD, np.where(shares[k] >= bad, BAD, ABSTAIN))
                       for k, (good, bad) in HEURISTICS.items()], axis=1)
    called[n_words < 20, list(HEURISTICS).index("recurring_words")] = ABSTAIN
    called[n_words == 0] = BAD
    return called


def _with_blame(rates: np.ndarray, blame: np.ndarray) -> np.ndarray:
    """``rates`` of (bad, good, no vote) with the first set to ``blame`` and the others in proportion."""
    rest = rates[..., 1:] / rates[..., 1:].sum(axis=-1, keepdims=True) * (1 - blame[..., None])
    return np.concatenate([blame[..., None], rest], axis=-1)


def estimate_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of being good for each vote pattern (rows), by expectation maximization.

    Class 0 holds good texts, class h + 1 those with the fault that heuristic h
    looks for. Votes are taken as independent given the class. The bounds
    ``FALSE_ALARMS`` and ``FOUND`` fix which class is which.
    """
    n = patterns.shape[1]
    own = (np.arange(n) + 1, np.arange(n))
    seen = np.stack([patterns == v for v in (BAD, GOOD, ABSTAIN)], axis=2).astype(float)
    rates = np.tile([0.1, 0.7, 0.2], (n + 1, n, 1))
    rates[0], rates[own] = [FALSE_ALARMS, 0.9 - FALSE_ALARMS, 0.1], [0.8, 0.1, 0.1]
    prior = np.array([0.7, *[0.3 / n] * n])
    for _ in range(rounds):
        weighed = np.log(prior)[:, None] + np.einsum("phv,chv->cp", seen, np.log(rates))
        posterior = np.exp(weighed - weighed.max(axis=0))
        posterior /= posterior.sum(axis=0)
        totals = np.einsum("cp,p,phv->chv", posterior, counts, seen) + 0.1
        rates = totals / totals.sum(axis=2, keepdims=True)
        rates[0] = _with_blame(rates[0], np.minimum(rates[0, :, 0], FALSE_ALARMS))
        rates[own] = _with_blame(rates[own], np.maximum(rates[own][:, 0], FOUND))
        prior = (posterior @ counts + 1) / (counts.sum() + n + 1)
    return posterior[0]


def byte_features(column: pa.Array) -> Bags:
    """Hashed runs of three neighbouring bytes, and a mark for each word equal to the one before."""
    data, offsets = text_buffer(column)
    words = hash_words(data, offsets, NOT_SPACE, fold_case=False)
    runs = data.astype(np.uint32)
    ends = offsets[1:][np.diff(offsets) > 0] - 1
    for n in (1, 2):
        following = np.zeros(len(data), np.uint32)
        following[:-n] = data[n:]
        for last in range(n):
            following[np.maximum(ends - last, 0)] = 0
        runs = runs * np.uint32(256) + following
    features = ((runs * np.uint32(0x9E3779B1)) >> np.uint32(14)).astype(np.int64)
    again = np.flatnonzero(words.hashes[1:] == words.hashes[:-1]) + 1
    again = again[~np.isin(again, words.bounds)]
    features[words.starts[again]] = 0
    return Bags(features, offsets)


def label_votes(documents: DataFrame) -> DataFrame:
    """``documents`` with one int column per heuristic: 1 good, 0 bad, 2 no vote."""
    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        found = [votes(batch.column("text").slice(low, 256)) for low in range(0, len(batch), 256)]
        found = np.concatenate(found) if found else np.zeros((0, len(HEURISTICS)), np.int64)
        return {h: pa.array(found[:, i], pa.int32()) for i, h in enumerate(HEURISTICS)}
    return add_columns(documents, ", ".join(f"{h} int" for h in HEURISTICS), lambda: compute)


def fit_quality(documents: DataFrame, limit: int = SAMPLE_ROWS) -> tuple[dict[tuple[int, ...], float], LinearModel]:
    """The posterior of each vote pattern, from all documents, and the linear scorer.

    The scorer is trained on at most ``limit`` texts, chosen by a hash of
    ``doc_id``, and on all of their text.
    """
    counted = label_votes(documents).groupBy(*HEURISTICS).agg(F.count("*").alias("n")).collect()
    if not counted:
        return {}, LinearModel(np.zeros(BUCKETS), np.zeros(0), 0.0)
    patterns = np.array([[r[h] for h in HEURISTICS] for r in counted])
    posterior = estimate_posteriors(patterns, np.array([r["n"] for r in counted], float))
    by_pattern = {tuple(p): float(q) for p, q in zip(patterns.tolist(), posterior)}
    sampled = label_votes(sample_documents(documents.where("text is not null"), limit))
    rows = with_features(sampled, byte_features).select("features", "values", F.array(*HEURISTICS).alias("votes")).toArrow()
    target = np.array([by_pattern[tuple(v)] for v in rows["votes"].to_pylist()])
    return by_pattern, Sample(rows).fit(target, np.ones(len(rows), bool), np.zeros((len(rows), 0)))


def score_quality(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``documents`` with ``weak_label``, ``quality`` (both 0 to 1) and ``good`` (quality at least ``threshold``).

    ``weak_label`` is the posterior of the heuristics' votes, ``quality`` the
    linear scorer's probability. A null text or one without words has quality
    0. Repeated rows are judged alike and count each; an empty table gives an
    empty result. Columns of these names are replaced, all others are kept.
    """
    by_pattern, model = fit_quality(documents.select("doc_id", "text"))
    shared = documents.sparkSession.sparkContext.broadcast((by_pattern, model))

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        labels, scores = [], [np.zeros(0)]
        for low in range(0, len(batch), 256):
            part = batch.column("text").slice(low, 256)
            labels += [shared.value[0].get(tuple(v), 0.5) for v in votes(part).tolist()]
            has_words = np.diff(hash_words(*text_buffer(part)).bounds) > 0
            scores.append(shared.value[1].probability(byte_features(part), np.zeros((len(part), 0))) * has_words)
        quality = np.concatenate(scores)
        return {"weak_label": pa.array(labels, pa.float64()), "quality": pa.array(quality), "good": pa.array(quality >= threshold)}
    return add_columns(documents, "weak_label double, quality double, good boolean", lambda: compute)
