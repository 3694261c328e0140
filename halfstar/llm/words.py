"""Word hashes of whole text batches, computed with numpy inside Arrow tasks.

A batch of texts arrives as one byte buffer plus offsets. Words are runs of
bytes of a given class; every word gets a 64-bit hash that depends only on
its bytes, so equal words hash alike in every task. The buffer is worked
through in pieces of bounded size that never cut a word or cross a text, so
memory stays bounded for very long texts too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 17
_BASE = 0x9E3779B97F4A7C13
_MASK = (1 << 64) - 1

# Byte classes. All three treat every byte of a multi-byte UTF-8 character as part of a word.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_SPACE = np.array([b not in WHITE_SPACE for b in range(256)])
ALPHANUMERIC = np.array([chr(b) in "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ" or b >= 0x80
                         for b in range(256)])
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)

# One random 64-bit value per (lower-cased) byte, the same in every process.
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(0, _MASK, 256, dtype=np.uint64, endpoint=True)


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base & _MASK, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, grown when a longer piece needs them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, PIECE_BYTES)
            self.up, self.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        return self.up, self.down


_POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its n + 1 text offsets; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of a batch in text order: hash, first byte, and the word range of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray


def _cut(word: np.ndarray, text_start: np.ndarray, low: int) -> int:
    """Where the piece starting at ``low`` ends: at a text's start or outside of words."""
    n, step = len(word), PIECE_BYTES
    while True:
        high = low + step
        if high >= n:
            return n
        free = np.flatnonzero(~word[low + 1:high + 1] | text_start[low + 1:high + 1])
        if len(free):
            return low + 1 + int(free[-1])
        step *= 2


def hash_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = NOT_SPACE,
               fold_case: bool = True) -> Words:
    """Hash every run of ``word_bytes`` in each text, A-Z counting as a-z if ``fold_case``."""
    word = word_bytes[data]
    text_start = np.zeros(len(data) + 1, dtype=bool)
    text_start[offsets] = True
    values = np.where(word_bytes, _BYTE_VALUES[LOWER] if fold_case else _BYTE_VALUES, np.uint64(0))
    hashes, starts, low = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while low < len(data):
        high = _cut(word, text_start, low)
        up, down = _POWERS.upto(high - low)
        inside = word[low:high]
        first = inside.copy()
        first[1:] &= ~inside[:-1] | text_start[low + 1:high]
        at = np.flatnonzero(first)
        if len(at):
            sums = np.add.reduceat(values[data[low:high]] * up[:high - low], at)
            hashes.append(mix(sums * down[at]))
            starts.append(at + low)
        low = high
    starts = np.concatenate(starts)
    return Words(np.concatenate(hashes), starts, np.searchsorted(starts, offsets))


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words (also across texts: pick by position)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for i in range(1, size):
        total = total * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[i:i + n]
    return mix(total)
