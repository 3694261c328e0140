"""Tokenize whole texts with a ``tokenizers`` file, encoding each repeated word only once per worker.

BPE tokenizers work on pieces between white space independently, so a text is
cut where a single ASCII white-space character, with no other white space of any
kind beside it, or a punctuation mark follows a word, and every distinct piece is encoded by the tokenizer itself. Results are
kept per worker in a table of fixed size. Texts that hold the string of an
added token are encoded in one piece.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from halfstar.llm.words import WHITE_SPACE, hash_words, text_buffer

SLOTS = 1 << 21
# Token ids a worker keeps; at 4 bytes each 32 MB.
KEPT_IDS = 8_000_000
# An encoding holds far more than its ids, so only so many exist at a time.
ENCODED_AT_ONCE = 4096
_ANY_BYTE = np.ones(256, dtype=bool)
_SPACE = np.array([b in WHITE_SPACE for b in range(256)])
_LETTER = np.array([chr(b).isalpha() and b < 0x80 for b in range(256)])
# White space beyond ASCII: next line, no-break, ogham, en quad to hair space, line and paragraph separator, narrow
# no-break, mathematical and ideographic space.
_WIDE_SPACES = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
_WIDE_LEADS = np.isin(np.arange(256), [c[0] for c in _WIDE_SPACES])
_MARK = np.array([b in b",.!?;:" for b in range(256)])


def _white_space(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to white space of any kind."""
    white = _SPACE[data]
    leads = np.flatnonzero(_WIDE_LEADS[data])
    for char in _WIDE_SPACES:
        at = leads[leads + len(char) <= len(data)]
        for i, byte in enumerate(char):
            at = at[data[at + i] == byte]
        for i in range(len(char)):
            white[at + i] = True
    return white


class TextTokenizer:
    """Encodes batches of texts to ids, exactly as the tokenizer encodes each whole text."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.fold_case = self._encode(["Aa"])[0] == self._encode(["aa"])[0]
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(SLOTS, dtype=np.uint64)
        self.firsts = np.zeros(SLOTS, dtype=np.int32)
        self.counts = np.zeros(SLOTS, dtype=np.int32)
        self.ids = np.zeros(1 << 16, dtype=np.uint32)
        self.used = 0

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for low in range(0, len(texts), ENCODED_AT_ONCE)
                for e in self.tokenizer.encode_batch_fast(texts[low:low + ENCODED_AT_ONCE], add_special_tokens=False)]

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """First byte of each piece; every non-empty text begins one."""
        white = _white_space(data)
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[1:-2] = _SPACE[data[1:-1]] & ~white[:-2] & ~white[2:]
        cut[1:-1] |= _MARK[data[1:]] & _LETTER[data[:-1]]
        text = data.tobytes()
        for token in self.added:
            at = text.find(token)
            while at >= 0:
                doc = int(np.searchsorted(offsets, at, side="right"))
                cut[offsets[doc - 1]:offsets[doc]] = False
                at = text.find(token, int(offsets[doc]))
        cut[offsets] = True
        return np.flatnonzero(cut[:-1])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a string column as one array, and the n + 1 id offsets of its texts; null is empty."""
        data, offsets = text_buffer(column)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        if self.used > KEPT_IDS:
            self._forget()
        starts = self._cuts(data, offsets)
        hashes = hash_words(data, starts, _ANY_BYTE, self.fold_case).hashes | np.uint64(1)
        slots = (hashes >> np.uint64(1)).astype(np.int64) & (SLOTS - 1)
        other = (hashes >> np.uint64(32)).astype(np.int64) & (SLOTS - 1)
        slots = np.where(self.keys[slots] == hashes, slots, other)
        firsts, counts = self.firsts[slots], self.counts[slots]
        missing = np.flatnonzero(self.keys[slots] != hashes)
        if len(missing):
            new, sample, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
            first, count = self._learn(data, starts, new, missing[sample])
            firsts[missing], counts[missing] = first[which], count[which]
        ends = np.cumsum(counts, dtype=np.int64)
        at = np.arange(ends[-1]) + np.repeat(firsts - (ends - counts), counts)
        return self.ids[at], np.concatenate([[0], ends])[np.searchsorted(starts, offsets)]

    def _learn(self, data: np.ndarray, starts: np.ndarray, hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode the pieces numbered ``at`` and keep their ids; returns where they are kept."""
        ends = np.append(starts[1:], len(data))
        encoded = self._encode([data[a:b].tobytes().decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())])
        counts = np.array([len(x) for x in encoded], dtype=np.int32)
        firsts = (self.used + np.cumsum(counts) - counts).astype(np.int32)
        total = self.used + int(counts.sum())
        if total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(total, 2 * len(self.ids)) - len(self.ids), np.uint32)])
        self.ids[self.used:total] = [i for x in encoded for i in x]
        self.used = total
        slots = (hashes >> np.uint64(1)).astype(np.int64) & (SLOTS - 1)
        slots = np.where(self.keys[slots] == 0, slots, (hashes >> np.uint64(32)).astype(np.int64) & (SLOTS - 1))
        self.keys[slots] = hashes
        kept = self.keys[slots] == hashes
        self.firsts[slots[kept]], self.counts[slots[kept]] = firsts[kept], counts[kept]
        return firsts, counts


@lru_cache(maxsize=1)
def text_tokenizer(path: str) -> TextTokenizer:
    """The worker's tokenizer for ``path``, kept across tasks."""
    return TextTokenizer(path)
