"""Vectorised word hashing over the character buffers of Arrow string columns.

A batch of texts is one long byte array with an offset per text. Prefix sums of a
polynomial modulo 2**64 give the hash of any byte range in constant time, so words,
shingles and windows of all texts of a batch are hashed without a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; the arrays made from it, eight times as large, fit a processor's cache.
SLICE_BYTES = 1 << 18
_ODD = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits (the finalizer of splitmix64)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """base**0 ... base**(count-1) modulo 2**64."""
    out = np.full(count, base % (1 << 64), dtype=np.uint64)
    if count:
        out[0] = 1
    return np.multiply.accumulate(out)


class ByteHasher:
    """Hashes of byte ranges; ``fold`` maps each byte to the byte it counts as."""

    def __init__(self, fold: np.ndarray | None = None, seed: int = 7):
        self._codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD) + np.uint64(seed))
        if fold is not None:
            self._codes = self._codes[fold]
        self._up = self._down = np.zeros(0, dtype=np.uint64)

    def prefix(self, data: np.ndarray) -> np.ndarray:
        """Prefix sums: entry i covers the first i bytes."""
        if len(self._up) < len(data) + 1:
            self._up = powers(_ODD, len(data) + 1)
            self._down = powers(pow(_ODD, -1, 1 << 64), len(data) + 1)
        out = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self._codes[data] * self._up[:len(data)], out=out[1:])
        return out

    def ranges(self, prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each byte range [start, end); equal bytes give equal hashes."""
        return mix((prefix[end] - prefix[start]) * self._down[start])


@dataclass
class TextSlice:
    """Consecutive texts of a batch: ``data`` holds their bytes, text i is data[offsets[i]:offsets[i+1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of about ``slice_bytes``; a longer text is a slice of its own. NULL is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextSlice(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def word_bounds(texts: TextSlice, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each maximal run of word bytes, and the number of words before each text.

    ``is_word`` says for each of the 256 bytes whether words consist of it. Words never
    cross from one text into the next.
    """
    inside = np.zeros(len(texts.data) + 2, dtype=bool)
    inside[1:-1] = is_word[texts.data]
    edge = np.zeros(len(texts.data) + 1, dtype=bool)
    edge[texts.offsets] = True
    start = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    end = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    return start, end, np.searchsorted(start, texts.offsets)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted values without repeats; sorting beats ``np.unique``, which hashes."""
    values = np.sort(values)
    keep = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values."""
    count = max(len(hashes) - size + 1, 0)
    out = np.zeros(count, dtype=np.uint64)
    for i, factor in enumerate(powers(_ODD, size)):
        out += hashes[i:i + count] * factor
    return mix(out + np.uint64(size))
