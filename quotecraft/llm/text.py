"""Helpers for text in Arrow batches: word boundaries, shingle hashes, byte-balanced slices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def by_bytes(batches, column: str | int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices whose texts in ``column`` hold about ``limit`` bytes.

    A text longer than that makes a slice of its own, so memory follows the
    longest text and not the number of rows in a batch.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else []
        for a, b in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(a, b - a)


def texts_of(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The texts as UTF-8 bytes; null is empty."""
    return [t or b"" for t in batch.column(column).to_pylist()]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that any range of bits is spread evenly."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base and of its inverse, grown on demand."""
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES + (SLICE_BYTES >> 1))
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


class Words:
    """The words of several texts, hashed together.

    ``texts`` are lists of words. ``doc`` says which text a word belongs to and
    ``first`` where each text's words begin.
    """

    def __init__(self, texts: list[list[bytes]]):
        self.counts = np.fromiter(map(len, texts), np.int64, len(texts))
        self.first = np.r_[0, np.cumsum(self.counts)]
        self.doc = np.repeat(np.arange(len(texts)), self.counts)
        joined = b" ".join(b" ".join(w) for w in texts if w) + b" "
        self.data = data = np.frombuffer(joined, np.uint8)
        up, self._down = _power_tables(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
        self._sums = sums
        self.ends = np.flatnonzero(data == 32) if len(self.doc) else np.zeros(0, np.int64)
        self._starts = np.r_[0, self.ends[:-1] + 1] if len(self.doc) else self.ends

    def hashes(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """64-bit hashes of all runs of ``k`` words inside a text, and the index of each run's first word."""
        at = np.arange(max(0, len(self.doc) - k + 1))
        at = at[self.doc[at] == self.doc[at + k - 1]]
        return self.ranges(at, at + k), at

    def ranges(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Hashes of the word runs from ``a`` up to, without, ``b``."""
        start = self._starts[a]
        return mix((self._sums[self.ends[b - 1]] - self._sums[start]) * self._down[start])

    def sums(self, marked: np.ndarray) -> np.ndarray:
        """Per word, how many of its bytes are marked; ``marked`` has a flag for each byte value."""
        if not len(self.doc):
            return np.zeros(0, np.int64)
        return np.add.reduceat(marked[self.data].astype(np.int64), self._starts)


def repeated_words(words: Words, k: int = 5) -> np.ndarray:
    """Per text, the words inside runs of ``k`` words that occur twice or more in it."""
    h, at = words.hashes(k)
    order = np.lexsort((h, words.doc[at]))
    h, at = h[order], at[order]
    same = (h[1:] == h[:-1]) & (words.doc[at[1:]] == words.doc[at[:-1]])
    again = at[np.r_[False, same] | np.r_[same, False]] if len(at) else at
    edge = np.zeros(len(words.doc) + 1, np.int64)
    np.add.at(edge, again, 1)
    np.add.at(edge, again + k, -1)
    return np.bincount(words.doc[np.cumsum(edge)[:-1] > 0], minlength=len(words.counts))


#: The bytes that separate words: ASCII white space.
WHITE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def word_bounds(text: bytes, gap: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends; ``gap`` flags the byte values between words."""
    between = gap[np.frombuffer(b" " + text + b" ", np.uint8)]
    return np.flatnonzero(between[:-1] & ~between[1:]), np.flatnonzero(~between[:-1] & between[1:])


def without_words(text: bytes, hit: np.ndarray, gap: np.ndarray = WHITE) -> bytes:
    """The text without the words that are hit and what stands between them."""
    begins, ends = word_bounds(text, gap)
    turns = np.flatnonzero(np.diff(np.r_[False, hit, False]))
    kept, at = [], 0
    for a, b in zip(turns[::2], turns[1::2]):
        kept.append(text[at : begins[a]])
        at = ends[b - 1]
    return b"".join([*kept, text[at:]])
