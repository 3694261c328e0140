"""Remove passages of a fixed number of words that an earlier document holds too.

Every window of ``size`` consecutive words has a Rabin-Karp hash. One row per
window would be several times the text, so windows are first counted in
stretches: each window has an anchor, the smallest hash of the short word runs
inside it, and neighbouring windows mostly share theirs. Equal windows have equal
anchors, so only stretches whose anchor occurs in several documents matter.
If an earlier document holds an equal stretch, all its windows are repeats. Where
stretches of one anchor differ, the windows of one stretch of each kind are counted one by one. Repeated windows of
a document are merged into intervals, whose words go.

Only the smallest ``doc_id`` of a stretch or window is kept while counting, so a
passage found in very many documents is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import add_columns, one_by_one
from halfstar.llm.hot_keys import join_counted
from halfstar.llm.rolling import rolling_hashes, rolling_minima
from halfstar.llm.words import NOT_SPACE, Words, hash_words, mix, text_buffer
from halfstar.workspace import Workspace

ANCHOR_WORDS = 8
ADDED = ("n_words", "n_removed")


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position, hash and anchor of every window that lies in one text."""
    inner = min(ANCHOR_WORDS, size)
    text_of = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    at = np.flatnonzero(np.arange(len(words.hashes)) + size <= words.bounds[1:][text_of])
    anchors = rolling_minima(rolling_hashes(words.hashes, inner), size - inner + 1)
    return at, rolling_hashes(words.hashes, size)[at], anchors[at]


def _rows(part: pa.RecordBatch, words: Words, at: np.ndarray, anchors: np.ndarray, digests: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """``n`` neighbouring windows each, beginning at words ``at`` of the batch."""
    text = np.searchsorted(words.bounds, at, side="right") - 1
    return pa.RecordBatch.from_arrays(
        [pa.array(anchors.view(np.int64)), pa.array(digests.view(np.int64)),
         *(part.column(c).take(pa.array(text)) for c in ("doc_id", "text_hash")),
         pa.array((at - words.bounds[text]).astype(np.int32)), pa.array(n.astype(np.int32))],
        names=["anchor", "digest", "doc_id", "text_hash", "start", "n"])


def _stretches(size: int):
    """One row per stretch of neighbouring windows with the same anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in one_by_one(batches):
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                words = hash_words(*text_buffer(part.column("text")), NOT_SPACE, fold_case=False)
                at, hashes, anchors = _windows(words, size)
                if not len(at):
                    continue
                first = np.flatnonzero(np.append(True, (np.diff(at) > 1) | (anchors[1:] != anchors[:-1])))
                yield _rows(part, words, at[first], anchors[first], np.add.reduceat(mix(hashes), first),
                            np.diff(np.append(first, len(at))))
    return run


def _single_windows(size: int):
    """One row per window of the listed stretches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in one_by_one(batches):
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                words = hash_words(*text_buffer(part.column("text")), NOT_SPACE, fold_case=False)
                at, hashes, anchors = _windows(words, size)
                listed = np.zeros(len(words.hashes) + 1, dtype=np.int64)
                for first, stretches in zip(words.bounds, part.column("stretches")):
                    for s in stretches.as_py():
                        listed[first + s["start"]] += 1
                        listed[first + s["start"] + s["n"]] -= 1
                chosen = np.flatnonzero(np.cumsum(listed)[at] > 0)
                yield _rows(part, words, at[chosen], anchors[chosen], hashes[chosen], np.ones(len(chosen)))
    return run


def _remove(size: int):
    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        texts, totals, removed = [], [], []
        for text, windows in zip(batch.column("text"), batch.column("repeated_windows")):
            words = (text.as_py() or "").encode().split()
            totals.append(len(words))
            if windows.is_valid:
                change = np.zeros(len(words) + 1, dtype=np.int64)
                starts, counts = (windows.values.field(i).to_numpy() for i in range(2))
                np.add.at(change, starts, 1)
                np.add.at(change, starts + counts + size - 1, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
            removed.append(totals[-1] - len(words))
            texts.append(b" ".join(words).decode())
        return {"text": pa.array(texts, pa.string()), "n_words": pa.array(totals, pa.int64()),
                "n_removed": pa.array(removed, pa.int64())}
    return lambda: compute


def _repeats(workspace: Workspace, rows: DataFrame, kind: list[str], name: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` of each ``kind`` that several documents hold: those of later documents, and those of the first."""
    shared = workspace.save(rows.groupBy(*kind).agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("copies")), name)
    owned = join_counted(rows, shared, kind, "copies")
    return owned.where("doc_id > first_doc").drop("first_doc"), owned.where("doc_id = first_doc").drop("first_doc")


def remove_repeated_passages(documents: DataFrame, size: int = 50) -> DataFrame:
    """``documents`` without the words of repeated passages, plus ``n_words`` and ``n_removed``.

    A word goes if a window of ``size`` (two or more) consecutive words covers it that starts in
    a document of smaller ``doc_id`` too; windows are judged on the texts
    as given. Words are split at ASCII white space, compared as they are, and
    joined by one space in the returned text; ``n_words`` counts them before.
    A null text becomes '' and has no words. Rows with a null ``doc_id``
    are not compared and keep all words; rows that share a ``doc_id`` take
    nothing from each other. An empty table gives an empty result. Columns
    ``n_words`` and ``n_removed`` are replaced, all others are kept.
    """
    workspace = Workspace(documents.sparkSession)
    texts = documents.where("doc_id is not null").select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    doc_id = documents.schema["doc_id"].dataType.simpleString()
    row = f"anchor long, digest long, doc_id {doc_id}, text_hash long, start int, n int"
    ids = ["doc_id", "text_hash"]
    interval = F.struct("start", "n")

    stretches = workspace.save(texts.mapInArrow(_stretches(size), row), "stretches")
    anchors = stretches.groupBy("anchor").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("copies"),
        (F.min("digest") < F.max("digest")).alias("varied"))
    anchors = workspace.save(anchors.where("low < high").drop("low", "high"), "anchors")
    shared = workspace.save(join_counted(stretches, anchors, ["anchor"], "copies"), "shared-stretches")
    whole, first = _repeats(workspace, shared, ["anchor", "digest"], "stretch-kinds")
    # Where all stretches of an anchor are equal, no single window can tell more.
    listed = workspace.save(first.where("varied").groupBy(*ids).agg(F.collect_list(interval).alias("stretches")), "listed")
    single = workspace.save(texts.join(listed, ids).mapInArrow(_single_windows(size), row), "windows")
    repeated, _ = _repeats(workspace, single, ["anchor", "digest"], "window-kinds")
    removals = workspace.save(whole.drop("varied").unionByName(repeated).groupBy(*ids).agg(F.collect_list(interval).alias("repeated_windows")), "removals")

    kept = [c for c in documents.columns if c.lower() not in (*ADDED, "repeated_windows", "text_hash")]
    marked = documents.select(*kept, F.xxhash64("text").alias("text_hash")).join(removals.hint("merge"), ids, "left")
    return add_columns(marked, "text string, n_words long, n_removed long", _remove(size)).drop("repeated_windows", "text_hash")
