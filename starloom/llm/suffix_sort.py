"""Sorting suffixes with comparisons that cost a logarithmic number of hash probes.

Prefix sums of a polynomial give the hash of any byte range. Two suffixes are compared
by binary search for the length of their common extension and then by the byte after
it. A bottom-up merge sort makes these comparisons for all elements of a level at once.
"""

from __future__ import annotations

import numpy as np

from starloom.llm.text_arrays import ByteHasher, mix


class SuffixOrder:
    """Compares the first ``length`` bytes from given positions of ``data``."""

    def __init__(self, data: np.ndarray, length: int, seed: int = 7):
        hasher = ByteHasher(seed=seed)
        self._data, self._length = np.append(data, 0), length
        self._sums, self._powers = hasher.prefix(data), hasher._up[:len(data) + 1]
        self._steps = [1 << bit for bit in reversed(range(length.bit_length()))]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common extension of each pair of positions, ``length`` at most."""
        same = np.zeros(len(a), dtype=np.int64)
        for step in self._steps:
            x, y = a + same, b + same
            fits = same + step <= self._length
            end_x, end_y = np.where(fits, x + step, x), np.where(fits, y + step, y)
            equal = (self._sums[end_x] - self._sums[x]) * self._powers[y] == (self._sums[end_y] - self._sums[y]) * self._powers[x]
            same += np.where(fits & equal, step, 0)
        return same

    def before(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether suffix a sorts before suffix b; equal ones do where ``or_equal`` is set."""
        same = self.common(a, b)
        return np.where(same == self._length, or_equal, self._data[a + same] < self._data[b + same])

    def sort_buckets(self, positions: np.ndarray, bucket_start: np.ndarray, bucket_size: np.ndarray) -> np.ndarray:
        """Positions sorted within each bucket; equal suffixes keep their order.

        Buckets are consecutive: bucket i holds ``bucket_size[i]`` positions from ``bucket_start[i]`` on.
        """
        positions, width = positions.copy(), 1
        while (active := bucket_size > width).any():
            start, size = np.repeat(bucket_start[active], bucket_size[active]), np.repeat(bucket_size[active], bucket_size[active])
            place = np.arange(len(start)) - np.repeat(np.cumsum(bucket_size[active]) - bucket_size[active], bucket_size[active])
            run = place // width
            left = run % 2 == 0
            other = (run ^ 1) * width  # the run it is merged with
            low, high = np.minimum(other, size), np.minimum(other + width, size)
            own, first = positions[start + place], np.minimum(other, size)
            while (open_ := low < high).any():
                at = np.flatnonzero(open_)
                middle = (low[at] + high[at]) // 2
                # elements of the left run precede equal ones of the right run
                ahead = self.before(positions[start[at] + middle], own[at], ~left[at])
                low[at], high[at] = np.where(ahead, middle + 1, low[at]), np.where(ahead, high[at], middle)
            target = run // 2 * 2 * width + place % width + low - first
            positions[start + target] = own
            width *= 2
        return positions

    def verified_equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the pairs agree byte for byte; raises if hashes said so wrongly."""
        equal = self.common(a, b) == self._length
        reach = np.arange(self._length)
        for first in range(0, len(a), 1 << 16):
            part = np.flatnonzero(equal[first:first + (1 << 16)]) + first
            if (self._data[a[part, None] + reach] != self._data[b[part, None] + reach]).any():
                raise HashCollision
        return equal


class HashCollision(Exception):
    """Two different strings had one hash; sort again with another seed."""


def repeated_suffixes(data: np.ndarray, positions: np.ndarray, buckets: np.ndarray, length: int) -> np.ndarray:
    """For each position, whether an earlier one of its bucket starts the same ``length`` bytes.

    Earlier means before it in ``positions``. Positions are grouped by the hash of their
    bytes, and equal hashes are checked byte for byte. Only if two different strings share a
    hash are the suffixes sorted.
    """
    hasher = ByteHasher(seed=7)
    key = mix(hasher.ranges(hasher.prefix(data), positions, positions + length) + mix(buckets))
    order = np.argsort(key, kind="stable")
    later = np.flatnonzero(key[order[1:]] == key[order[:-1]]) + 1
    own, other = order[later], order[later - 1]
    if (buckets[own] != buckets[other]).any() or not _same_bytes(data, positions[own], positions[other], length):
        return _sorted_repeats(data, positions, buckets, length)
    repeated = np.zeros(len(positions), dtype=bool)
    repeated[own] = True
    return repeated


def _same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> bool:
    """Whether all pairs of strings agree. A pair one byte after another pair only adds its last byte."""
    partner = np.full(len(data) + 1, -2, dtype=np.int64)
    partner[a] = b
    whole = np.flatnonzero(partner[a - 1] != b - 1)  # position 0 looks at the unused last place
    if (data[a + length - 1] != data[b + length - 1]).any():
        return False
    reach = np.arange(length)
    parts = (whole[first:first + (1 << 16)] for first in range(0, len(whole), 1 << 16))
    return all((data[a[part, None] + reach] == data[b[part, None] + reach]).all() for part in parts)


def _sorted_repeats(data: np.ndarray, positions: np.ndarray, buckets: np.ndarray, length: int) -> np.ndarray:
    """As ``repeated_suffixes``, by sorting the suffixes of each bucket."""
    order = np.argsort(buckets, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], np.diff(buckets[order]) != 0])[:len(order)])
    sizes = np.diff(np.append(starts, len(order)))
    for seed in range(7, 17):
        try:
            suffixes = SuffixOrder(data, length, seed)
            # sort the places in the input instead of the bytes' positions, so that results can be sent back
            ranked = suffixes.sort_buckets(positions[order], starts, sizes)
            equal = np.zeros(len(order), dtype=bool)
            if len(order) > 1:
                equal[1:] = suffixes.verified_equal(ranked[:-1], ranked[1:])
            equal[starts] = False
            break
        except HashCollision:
            continue
    else:
        raise HashCollision
    repeated = np.zeros(len(data) + 1, dtype=bool)
    repeated[ranked[equal]] = True
    return repeated[positions]
