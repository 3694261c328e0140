"""Rabin-Karp hashes and minima of every run of consecutive words, in a number of passes that grows with log(size)."""

from __future__ import annotations

import numpy as np

from halfstar.llm.words import mix

_BASE = 0xC2B2AE3D27D4EB4F
_MASK = (1 << 64) - 1


def rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` word hashes: their polynomial in a fixed base modulo 2**64, mixed.

    Runs across texts are included: pick by position. Polynomials of 1, 2, 4, ...
    words are joined to that of ``size`` words.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total, done, block, width = np.zeros(len(hashes) + 1, np.uint64), 0, hashes, 1
    while True:
        shift = np.uint64(pow(_BASE, width, _MASK + 1))
        if size & width:
            count = len(hashes) - done - width + 1
            total = total[:count] * shift + block[done:done + count]
            done += width
        if done == size:
            return mix(total)
        block = block[:-width] * shift + block[width:]
        width *= 2


def rolling_minima(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` consecutive values."""
    if len(values) < size:
        return values[:0]
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:len(values) - size + width], values[size - width:])
