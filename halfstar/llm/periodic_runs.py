"""Find passages that repeat the same few words over and over, and cut them to one repetition.

A run is a stretch of words equal to those ``period`` words before. If it
repeats often enough, the text and its copy shifted by the period share a
stretch of some minimum length, so runs are found from seeds: every run of k
words is hashed, and each occurrence is paired with the next one of the same
document. A pair lies on a diagonal, given by its distance (lag), and is extended to
both sides as far as the words match. For each lag the furthest word reached
is kept, and seeds before it are skipped, so that no run is extended twice.

Short lags guarantee only a short shared stretch, long ones a long one. Lags are
therefore taken in bands, each with the longest k that its smallest lag
guarantees. Since k is at least every lag of the band, the next occurrence inside a
run is exactly one period away. So seeds grow with the text, not with its
square, also where one word fills it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.llm.batches import add_columns
from halfstar.llm.rolling import rolling_hashes
from halfstar.llm.words import NOT_SPACE, hash_words, mix, text_buffer

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _next_occurrences(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (from ``at``, ascending) whose key occurs again, each with the next position of that key."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    tied = order[np.append(same, False) | np.append(False, same)]
    tied = tied[np.lexsort((tied, keys[tied]))]
    same = keys[tied][1:] == keys[tied][:-1]
    return at[tied[:-1][same]], at[tied[1:][same]]


def _reach(words: np.ndarray, at: int, lag: int, stop: int, step: int) -> int:
    """The first position from ``at`` towards ``stop`` where a word differs from the one ``lag`` later."""
    size = 32
    while at != stop:
        count = min(size, abs(stop - at))
        low = at if step > 0 else at - count + 1
        differ = np.flatnonzero(words[low:low + count] != words[low + lag:low + lag + count])
        if len(differ):
            return low + int(differ[0] if step > 0 else differ[-1])
        at, size = at + step * count, 4 * size
    return stop


def find_runs(words: np.ndarray, bounds: np.ndarray, min_words: int, min_repeats: int) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, in that order; ``bounds`` holds the n + 1 word bounds of the texts."""
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    end_of, salt = bounds[1:][text_of], mix(text_of.astype(np.uint64) + np.uint64(1))
    at, low, found = np.arange(len(words)), 1, []
    while True:
        k = min(max(min_words, min_repeats * lag) - lag for lag in range(low, low + min_words + 1))
        at = at[at + k <= end_of[at]]
        if not len(at):
            return np.array(sorted(found), dtype=np.int64).reshape(-1, 4)
        first, second = _next_occurrences(rolling_hashes(words, k)[at] ^ salt[at], at)
        lags = second - first
        seeds = np.flatnonzero((lags >= low) & (lags <= k))
        seeds = seeds[np.lexsort((first[seeds], lags[seeds]))]
        starts, lags = first[seeds], lags[seeds]
        covered: dict[int, int] = {}
        n = 0
        while n < len(starts):
            i, lag = int(starts[n]), int(lags[n])
            text = text_of[i]
            right = _reach(words, i + k, lag, int(bounds[text + 1]) - lag, 1)
            left = _reach(words, i - 1, lag, int(bounds[text]) - 1, -1) + 1
            covered[lag] = right
            if right + lag - left >= max(min_words, min_repeats * lag):
                found.append((text, left - bounds[text], right + lag - left, lag))
            last = int(np.searchsorted(lags, lag, side="right"))
            n += int(np.searchsorted(starts[n:last], covered[lag]))
        # A longer run of words can only recur where its beginning does.
        at, low = np.unique(np.concatenate([first, second])), k + 1


def _collapse(min_words: int, min_repeats: int):
    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        texts, runs = [], []
        for low in range(0, len(batch), 256):
            part = batch.column("text").slice(low, 256)
            words = hash_words(*text_buffer(part), NOT_SPACE, fold_case=False)
            found = find_runs(words.hashes, words.bounds, min_words, min_repeats)
            bounds = np.searchsorted(found[:, 0], np.arange(len(part) + 1))
            for text, a, b in zip(part.cast(pa.large_binary()), bounds[:-1], bounds[1:]):
                split = (text.as_py() or b"").split()
                for _, start, length, period in reversed(found[a:b].tolist()):
                    split[start + period:start + length] = [None] * (length - period)
                texts.append(b" ".join(filter(None, split)).decode())
                runs.append([dict(zip(("start", "length", "period"), r[1:])) for r in found[a:b].tolist()])
        return {"text": pa.array(texts, pa.string()), "runs": pa.array(runs, pa.list_(RUN))}
    return lambda: compute


def collapse_periodic_runs(documents: DataFrame, min_words: int = 6, min_repeats: int = 4) -> DataFrame:
    """``documents`` with ``runs``, and only the first period of each run left in ``text``.

    A run is a stretch of at least ``min_words`` words in which the same
    ``period`` words come at least ``min_repeats`` (three or more) times, the last
    possibly in part. It is as long as possible and its period as short as
    possible. ``runs`` holds ``start`` (word number from 0), ``length`` and
    ``period`` of each, by start, then period. Words are split at ASCII white
    space, compared as they are, and joined by one space in the returned text. A
    null or blank text becomes '' and has no run. Each row counts for itself,
    whether or not others repeat it or its ``doc_id`` is null; an empty table
    gives an empty result. A column ``runs`` is replaced, all others are kept.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats must be 3 or more")
    return add_columns(documents, "text string, runs array<struct<start: long, length: long, period: long>>",
                       _collapse(min_words, min_repeats))
