"""Language identification by a bidirectional gated recurrent network over bytes.

Two small recurrent layers read each window of bytes forwards and backwards;
at every byte their states give a probability per language. A document's
probabilities are the mean over all its bytes. Windows are read side by side
as the rows of one matrix, so long and short texts take the same time per
byte. The network is trained in numpy by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.batches import add_columns, one_by_one
from halfstar.llm.words import text_buffer

WINDOW, HIDDEN = 64, 8
LANES = 2048
# Training documents per language, and what is taken from each: passages spread over its whole text.
SAMPLE_ROWS = 750
PASSAGES, PASSAGE_BYTES = 16, 4 * WINDOW
UNDETERMINED = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class GatedLayer:
    """One direction: per byte value the inputs of the update, reset and new gates, and recurrent weights."""

    def __init__(self, rng: np.random.Generator):
        self.inputs = rng.normal(0, 0.3, (256, 3 * HIDDEN)).astype(np.float32)
        self.recurrent = rng.normal(0, HIDDEN ** -0.5, (HIDDEN, 3 * HIDDEN)).astype(np.float32)

    def run(self, steps: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each of the byte rows ``steps`` (time, lane); ``trace`` keeps what training needs."""
        states = np.empty((*steps.shape, HIDDEN), np.float32)
        state = np.zeros((steps.shape[1], HIDDEN), np.float32)
        for t, byte in enumerate(steps):
            given, fed = self.inputs[byte], state @ self.recurrent
            gates = _sigmoid(given[:, :2 * HIDDEN] + fed[:, :2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[:, 2 * HIDDEN:] + reset * fed[:, 2 * HIDDEN:])
            if trace is not None:
                trace.append((state, update, reset, new, fed[:, 2 * HIDDEN:]))
            state = new + update * (state - new)
            states[t] = state
        return states

    def slopes(self, steps: np.ndarray, trace: list, wanted: np.ndarray) -> list[np.ndarray]:
        """Gradients of inputs and recurrent weights, given those of the states."""
        recurrent, carried = np.zeros_like(self.recurrent), np.zeros_like(wanted[0])
        inputs = np.zeros_like(self.inputs)
        for t in range(len(steps) - 1, -1, -1):
            state, update, reset, new, fed = trace[t]
            slope = carried + wanted[t]
            at_new = slope * (1 - update) * (1 - new * new)
            at_update = slope * (state - new) * update * (1 - update)
            at_reset = at_new * fed * reset * (1 - reset)
            back = np.concatenate([at_update, at_reset, at_new * reset], axis=1)
            recurrent += state.T @ back
            carried = slope * update + back @ self.recurrent.T
            np.add.at(inputs, steps[t], np.concatenate([at_update, at_reset, at_new], axis=1))
        return [inputs, recurrent]


@dataclass
class LanguageModel:
    """Forward and backward layers and the output layer over both states."""

    languages: list[str]
    forward: GatedLayer
    backward: GatedLayer
    output: np.ndarray
    bias: np.ndarray

    def positions(self, steps: np.ndarray, traces: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities at every byte, and the states they come from."""
        forward, backward = traces or (None, None)
        states = np.concatenate([self.forward.run(steps, forward), self.backward.run(steps[::-1], backward)[::-1]], axis=2)
        scores = np.exp(np.clip(states @ self.output + self.bias, -30, 30))
        return scores / scores.sum(axis=2, keepdims=True), states

    def documents(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean probabilities over all bytes of each text; zero for an empty one."""
        sizes = np.diff(offsets)
        windows = -(-sizes // WINDOW)
        texts = np.repeat(np.arange(len(sizes)), windows)
        number = np.arange(len(texts)) - np.repeat(np.cumsum(windows) - windows, windows)
        starts = offsets[texts] + number * WINDOW
        filled = np.minimum(offsets[texts + 1] - starts, WINDOW)
        total = np.zeros((len(sizes), len(self.languages)))
        for low in range(0, len(texts), LANES):
            lanes = slice(low, low + LANES)
            inside = np.arange(WINDOW)[:, None] < filled[lanes]
            steps = data[np.minimum(starts[lanes] + np.arange(WINDOW)[:, None], len(data) - 1)]
            found = (self.positions(np.where(inside, steps, 0))[0] * inside[:, :, None]).sum(axis=0)
            for k in range(len(self.languages)):
                total[:, k] += np.bincount(texts[lanes], found[:, k], len(sizes))
        return total / np.maximum(sizes, 1)[:, None]


def train(texts: list[str | bytes], languages: list[str], steps: int = 160, lanes: int = 256, seed: int = 1) -> LanguageModel:
    """Train on random windows of ``texts``, each language equally often."""
    rng, known = np.random.default_rng(seed), sorted(set(languages))
    model = LanguageModel(known, GatedLayer(rng), GatedLayer(rng),
                          rng.normal(0, 0.3, (2 * HIDDEN, len(known))).astype(np.float32), np.zeros(len(known), np.float32))
    raw = [np.frombuffer(t.encode() if isinstance(t, str) else t, np.uint8) for t in texts]
    groups = [[r for r, x in zip(raw, languages) if x == k and len(r)] for k in known]
    weights = [model.forward.inputs, model.forward.recurrent, model.backward.inputs, model.backward.recurrent,
               model.output, model.bias]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        target = rng.integers(0, len(known), lanes)
        batch = np.zeros((WINDOW, lanes), np.uint8)
        for lane, k in enumerate(target):
            if groups[k]:
                text = groups[k][rng.integers(len(groups[k]))]
                at = rng.integers(max(1, len(text) - WINDOW + 1))
                batch[:len(text[at:at + WINDOW]), lane] = text[at:at + WINDOW]
        traces = ([], [])
        found, states = model.positions(batch, traces)
        found[:, np.arange(lanes), target] -= 1
        error = found / found[..., 0].size
        back = error @ model.output.T
        slopes = [*model.forward.slopes(batch, traces[0], back[..., :HIDDEN]),
                  *model.backward.slopes(batch[::-1], traces[1], back[::-1, :, HIDDEN:]),
                  np.einsum("tls,tlk->sk", states, error), error.sum(axis=(0, 1))]
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, slope, mean, square in zip(weights, slopes, means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return model


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``PASSAGES`` evenly spread passages of each text, or the whole text if it is not longer."""
    for batch in one_by_one(batches):
        languages, found = [], []
        for language, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.large_binary())):
            text = text.as_py()
            starts = [0] if len(text) <= PASSAGE_BYTES else np.unique(np.linspace(0, len(text) - PASSAGE_BYTES, PASSAGES).astype(int))
            found += [text[at:at + PASSAGE_BYTES] for at in starts]
            languages += [language] * len(starts)
        yield pa.RecordBatch.from_arrays([pa.array(languages, pa.string()), pa.array(found, pa.binary())], names=["lang", "passage"])


def fit_language_model(documents: DataFrame, limit: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Train on at most ``limit`` documents of each language, chosen by a hash of ``doc_id``.

    Rows with a null ``doc_id``, ``text`` or ``lang`` teach nothing; without any others
    there is no model. Training passages come from all parts of a text.
    """
    usable = documents.where("text <> '' and lang is not null and doc_id is not null").select("doc_id", "lang", "text")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = usable.select("doc_id", "lang").withColumn("place", place).where(F.col("place") <= limit).select("doc_id", "lang").distinct()
    texts = usable.join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi")
    rows = texts.mapInArrow(_passages, "lang string, passage binary").orderBy("lang", "passage").toArrow()
    return train(rows["passage"].to_pylist(), rows["lang"].to_pylist()) if len(rows) else None


def predict_language(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, the mean probability of that language.

    Texts that are null or have no letter, and all texts without a model, get
    'und' and 0. Each row counts for itself, also a repeated one; an empty
    table gives an empty result. Columns of these names are replaced, all others are kept.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        names, scores, model = [], [], shared.value
        for low in range(0, len(batch), 256):
            part = batch.column("text").slice(low, 256)
            lettered = np.array([any(map(str.isalpha, t.as_py() or "")) for t in part], dtype=bool)
            if model is None or not lettered.any():
                names += [UNDETERMINED] * len(part)
                scores += [0.0] * len(part)
                continue
            found = model.documents(*text_buffer(part))
            best = found.argmax(axis=1)
            names += [model.languages[k] if ok else UNDETERMINED for k, ok in zip(best, lettered)]
            scores += np.clip(np.where(lettered, found.max(axis=1), 0.0), 0.0, 1.0).tolist()
        return {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64())}
    return add_columns(documents, "lang_pred string, score double", lambda: compute)
