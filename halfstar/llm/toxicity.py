"""Toxicity categories predicted by a classifier chain.

Categories are predicted one after the other by linear models over hashed
words and word beginnings. Each later model also sees the probabilities of the
earlier categories. For training those are out-of-fold predictions, made by
models that have not seen the document, so a later model learns how far to
trust them.

Categories are the label columns that the caller gives. With a single one, a
category of severe texts is learned first: those flagged texts that hold most
of the words marking flagged texts, whatever their language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import add_columns
from halfstar.llm.linear import BUCKETS, Bags, LinearModel, Sample, with_features, LinearModel, Sample
from halfstar.llm.words import ALPHANUMERIC, LOWER, hash_words, mix, text_buffer

FOLDS = 3
SAMPLE_ROWS = 4000
BEGINNINGS = (4, 5)
SEVERE = "severe"
# A feature marks flagged texts if at least so many hold it, and so many times the share of the other texts.
MARKING_TEXTS, MARKING_TIMES = 3, 10


def word_features(column: pa.Array) -> Bags:
    """Each word, and its first bytes, as hashed features."""
    data, offsets = text_buffer(column)
    words = hash_words(data, offsets, ALPHANUMERIC)
    found = [words.hashes]
    folded = np.append(LOWER[data], np.zeros(max(BEGINNINGS), np.uint8))
    inside = np.append(ALPHANUMERIC[data], np.zeros(max(BEGINNINGS), bool))
    beginning, going_on = np.zeros(len(words.starts), np.uint64), np.ones(len(words.starts), bool)
    for n in range(max(BEGINNINGS)):
        going_on &= inside[words.starts + n]
        beginning = beginning << np.uint64(8) | np.where(going_on, folded[words.starts + n], 0).astype(np.uint64)
        if n + 1 in BEGINNINGS:
            found.append(mix(beginning + (np.uint64(n + 1) << np.uint64(56))))
    features = (np.stack(found, axis=1).ravel() % np.uint64(BUCKETS)).astype(np.int64)
    return Bags(features, words.bounds * len(found))


@dataclass
class Chain:
    """One model per category, in order; without models, all probabilities are 0."""

    categories: list[str]
    models: list[LinearModel]

    def probabilities(self, bags: Bags) -> np.ndarray:
        """One row per text and one column per category."""
        if not self.models:
            return np.zeros((len(bags.bounds) - 1, len(self.categories)))
        known = np.zeros((len(bags.bounds) - 1, 0))
        for model in self.models:
            known = np.column_stack([known, model.probability(bags, known)])
        return known


def fit_chain(sample: Sample, labels: np.ndarray, categories: list[str], rows: np.ndarray | None = None, folds: int = FOLDS) -> Chain:
    """Train the chain on ``sample`` and 0/1 ``labels``, one column per category.

    Only the texts marked in ``rows`` are used, if given. Without texts the
    chain has no models and so rejects nothing.
    """
    everything = np.ones(sample.n, bool) if rows is None else rows
    if not everything.any():
        return Chain(categories, [])
    fold, known, models = np.arange(sample.n) % folds, np.zeros((sample.n, 0)), []
    for target in labels.T.astype(float):
        unseen = np.zeros(sample.n)
        for k in range(folds):
            unseen[fold == k] = sample.probability(sample.fit(target, everything & (fold != k), known), known)[fold == k]
        models.append(sample.fit(target, everything, known))
        known = np.column_stack([known, unseen])
    return Chain(categories, models)


def severe_texts(sample: Sample, flagged: np.ndarray) -> np.ndarray:
    """The half of the ``flagged`` texts in which features that mark flagged texts weigh most."""
    held = [np.bincount(sample.features[flagged[sample.texts] == f], minlength=BUCKETS) for f in (True, False)]
    shares = [h / max(n, 1) for h, n in zip(held, (flagged.sum(), (~flagged).sum()))]
    marking = (held[0] >= MARKING_TEXTS) & (shares[0] > MARKING_TIMES * shares[1])
    weight = np.bincount(sample.texts, sample.values * marking[sample.features], sample.n)
    return flagged & (weight > 0) & (weight >= np.median(weight[flagged]) if flagged.any() else False)


def training_sample(documents: DataFrame, labels: DataFrame, limit: int = SAMPLE_ROWS) -> tuple[Sample, np.ndarray, list[str]]:
    """A repeatable sample of labelled texts, their labels (one column per category), and the categories.

    ``labels`` holds ``doc_id`` and a 0/1 column per category, the verdict last.
    At most ``limit`` documents are used, chosen by a hash of ``doc_id``, each
    with its whole text. Labels with a null and null texts teach nothing; of
    repeated labels the greatest counts.
    """
    categories = [c for c in labels.columns if c != "doc_id"]
    labelled = labels.dropna().groupBy("doc_id").agg(*(F.max(c).cast("int").alias(c) for c in categories))
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = with_features(texts, word_features).drop("text").orderBy(F.xxhash64("doc_id"), F.xxhash64("features")).limit(limit).toArrow()
    sample, known = Sample(rows), np.column_stack([rows[c].to_numpy() for c in categories])
    if len(categories) == 1:
        known = np.column_stack([severe_texts(sample, known[:, 0] > 0), known])
        categories = [SEVERE, *categories]
    return sample, known, categories


def predict_toxicity(documents: DataFrame, chain: Chain, threshold: float = 0.5) -> DataFrame:
    """``documents`` with the probability of each category (``p_severe``, ...) and ``toxic``.

    ``toxic`` is true if the probability of the last category is at least
    ``threshold``. A text without words, or null, has zero probabilities.
    Each row counts for itself, so repeated rows are judged alike and a null
    ``doc_id`` does not matter; an empty table gives an empty result.
    Columns of the same names are replaced, all others are kept.
    """
    shared = documents.sparkSession.sparkContext.broadcast(chain)

    def start():
        def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
            found = [np.zeros((0, len(shared.value.categories)))]
            for low in range(0, len(batch), 256):
                bags = word_features(batch.column("text").slice(low, 256))
                found.append(shared.value.probabilities(bags) * (np.diff(bags.bounds) > 0)[:, None])
            p = np.concatenate(found)
            return {f"p_{c}": pa.array(p[:, i]) for i, c in enumerate(shared.value.categories)} | \
                {"toxic": pa.array(p[:, -1] >= threshold)}
        return compute

    return add_columns(documents, ", ".join(f"p_{c} double" for c in chain.categories) + ", toxic boolean", start)
