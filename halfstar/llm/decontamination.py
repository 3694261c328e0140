"""Find and remove benchmark passages in training documents.

Benchmark items are cut into windows of consecutive normalized words. Their
hashes are broadcast as a lookup set in blocks of bounded size; every window
of every document is tested against the set, and each hit is confirmed on the
words themselves. Documents never leave their task, so there is no shuffle
and no skew, however many documents share a passage. A benchmark larger than
one block takes one further pass over the documents per block.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import add_columns
from halfstar.llm.words import ALPHANUMERIC, hash_windows, hash_words, text_buffer
from halfstar.workspace import Workspace

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Windows per broadcast block. One takes 20 bytes and its share of the text, for which 16 are allowed; with the
# lookup table a block stays under 100 MB.
BLOCK_WINDOWS = 2_000_000
TEXT_BYTES = 16
HITS = "n_words long, hit_spans array<struct<first:int,last:int>>, hit_items array<string>"


class WindowSet:
    """Windows of some benchmark texts, found by hash and confirmed by their words.

    Windows overlap, so only the texts are kept, and where in them each window
    lies. ``texts`` are lower-cased words joined by one space; one of fewer
    than ``size`` words is one window.
    """

    def __init__(self, texts: list[bytes], ids: list[str], size: int):
        self.text, self.ids = b"".join(texts), ids
        offsets = np.cumsum([0, *map(len, texts)])
        words = hash_words(np.frombuffer(self.text, np.uint8), offsets, ALPHANUMERIC)
        lengths = np.minimum(np.diff(words.bounds), size)
        owners = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        self.sizes = np.unique(lengths).tolist()
        word_ends = np.append(words.starts[1:] - 1, len(self.text))
        word_ends[words.bounds[1:] - 1] = offsets[1:]
        parts = []
        for n in self.sizes:
            hashes = hash_windows(words.hashes, n)
            owner = owners[:len(hashes)]
            at = np.flatnonzero((lengths[owner] == n) & (np.arange(n, len(hashes) + n) <= words.bounds[owner + 1]))
            parts.append((hashes[at], words.starts[at], word_ends[at + n - 1], owner[at]))
        hashes, *places = map(np.concatenate, zip(*parts)) if parts else [np.zeros(0, np.uint64)] * 4
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.starts, self.ends, self.owners = (x[order].astype(np.int32) for x in places)
        self.mask = np.uint64((1 << max(16, min(24, (64 * len(hashes)).bit_length()))) - 1)
        self.likely = np.zeros(int(self.mask) + 1, dtype=bool)
        self.likely[self.hashes & self.mask] = True

    def windows(self, window_hash: np.uint64) -> dict[bytes, set[str]]:
        """The windows of that hash, each with the ids of its items."""
        found = defaultdict(set)
        for i in range(*(int(np.searchsorted(self.hashes, window_hash, side)) for side in ("left", "right"))):
            found[self.text[self.starts[i]:self.ends[i]]].add(self.ids[self.owners[i]])
        return found

    def hits(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, Iterator[tuple[int, int, int, set[str]]]]:
        """Words per text, and (text, first word, last word, items) of each confirmed window."""
        words = hash_words(data, offsets, ALPHANUMERIC)

        def confirmed():
            known: dict[np.uint64, dict[bytes, set[str]]] = {}
            for size in self.sizes:
                hashes = hash_windows(words.hashes, size)
                at = np.flatnonzero(self.likely[hashes & self.mask])
                places = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
                at = at[self.hashes[places] == hashes[at]]
                texts = np.searchsorted(words.bounds, at, side="right") - 1
                for i, text in zip(at.tolist(), texts.tolist()):
                    if i + size > words.bounds[text + 1]:
                        continue
                    end = words.starts[i + size] if i + size < words.bounds[text + 1] else offsets[text + 1]
                    found = b" ".join(WORD.findall(data[words.starts[i]:end].tobytes().lower())[:size])
                    if hashes[i] not in known:
                        known[hashes[i]] = self.windows(hashes[i])
                    if items := known[hashes[i]].get(found):
                        first = i - int(words.bounds[text])
                        yield text, first, first + size - 1, items

        return np.diff(words.bounds), confirmed()


def _merge(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    merged: list[list[int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    return [{"first": a, "last": b} for a, b in merged]


def _scan(block, again: bool):
    """Add the hits of one block of windows to those of earlier passes."""
    def start():
        windows = block.value
        types = {"hit_spans": pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])),
                 "hit_items": pa.list_(pa.string())}

        def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
            spans: dict[int, list] = defaultdict(list)
            items: dict[int, set] = defaultdict(set)
            if again:
                for i, (s, x) in enumerate(zip(batch.column("hit_spans").to_pylist(), batch.column("hit_items").to_pylist())):
                    if s:
                        spans[i], items[i] = [(y["first"], y["last"]) for y in s], set(x)
            counts = []
            for low in range(0, len(batch), 512):
                n, found = windows.hits(*text_buffer(batch.column("text").slice(low, 512)))
                counts.append(n)
                for text, first, last, ids in found:
                    spans[low + text].append((first, last))
                    items[low + text] |= ids
            rows = range(len(batch))
            return {"n_words": pa.array(np.concatenate(counts) if counts else [], pa.int64()),
                    "hit_spans": pa.array([_merge(spans[i]) if i in spans else [] for i in rows], types["hit_spans"]),
                    "hit_items": pa.array([sorted(items[i]) if i in items else [] for i in rows], types["hit_items"])}
        return compute
    return start


def window_blocks(benchmark: DataFrame, size: int, limit: int) -> Iterator[WindowSet]:
    """The benchmark's windows, at most ``limit`` at a time; longer items are cut where windows overlap."""
    texts, ids, windows, held = [], [], 0, 0
    for item in benchmark.where("item_id is not null").select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = WORD.findall((item["text"] or "").encode().lower())
        step = min(limit, 10_000)
        for low in range(0, max(1, len(words) - size + 1) if words else 0, step):
            part = words[low:low + step + size - 1]
            text, more = b" ".join(part), max(1, len(part) - size + 1)
            if texts and (windows + more > limit or held + len(text) > TEXT_BYTES * limit):
                yield WindowSet(texts, ids, size)
                texts, ids, windows, held = [], [], 0, 0
            texts.append(text)
            ids.append(item["item_id"])
            windows, held = windows + more, held + len(text) + len(item["item_id"])
    yield WindowSet(texts, ids, size)


def find_contamination(documents: DataFrame, benchmark: DataFrame, window_words: int = 13,
                       block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """``documents`` with ``n_words``, ``n_hit``, ``hit_spans``, ``hit_items`` and ``contaminated``.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z
    counting as a-z. A word inside an occurrence of a benchmark window is hit;
    ``hit_spans`` gives the runs of hit words by their first and last number
    in the text, ``hit_items`` the sorted ids of the items found. A document is
    contaminated when at least one word and a twentieth of its words are hit.
    Null and empty texts have no words. Items without an id or words are
    ignored; an empty benchmark hits nothing. Columns of the same names are
    replaced, all others are kept, and repeated rows stay as they are.
    """
    spark, workspace, found = documents.sparkSession, None, documents
    for n, block in enumerate(window_blocks(benchmark, window_words, block_windows)):
        if n:
            workspace = workspace or Workspace(spark)
            found = workspace.save(found, f"contamination-{n}")
        found = add_columns(found, HITS, _scan(spark.sparkContext.broadcast(block), again=n > 0))
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def _without_spans():
    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        texts = batch.column("text").to_pylist()
        for i, spans in enumerate(batch.column("hit_spans").to_pylist()):
            if spans:
                text = texts[i].encode()
                at = [m.span() for m in WORD.finditer(text.lower())]
                for span in reversed(spans):
                    text = text[:at[span["first"]][0]] + text[at[span["last"]][1]:]
                texts[i] = text.decode()
        return {"text": pa.array(texts, pa.string())}
    return compute


def remove_contamination(documents: DataFrame, benchmark: DataFrame, spans_only: bool = False) -> DataFrame:
    """The documents that are not contaminated, or with ``spans_only`` all of them without their hit words.

    Columns are those of ``documents``.
    """
    found = find_contamination(documents, benchmark)
    kept = add_columns(found, "text string", _without_spans) if spans_only else found.where(~F.col("contaminated"))
    return kept.select(*documents.columns)
