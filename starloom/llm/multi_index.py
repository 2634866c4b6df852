"""An inverted multi-index: vectors in cells made by one codebook for each half of their components.

A cell is a pair of codewords. Its vectors cannot score higher against a query than the
sum of two half scores, each that of the codeword plus the length of the query's half
times the codeword's radius. A heap walks the pairs in descending order of that bound, so
a search may stop as soon as the next bound falls below what it still needs.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Vectors a cell holds on average, vectors that a codebook is fitted on, and rounds of fitting.
CELL_ROWS = 128
FITTED_ROWS = 4096
FITTING_ROUNDS = 6


def fit_codewords(half: np.ndarray, count: int) -> np.ndarray:
    """``count`` codewords by k-means on at most FITTED_ROWS vectors spread evenly over ``half``."""
    sample = half[np.linspace(0, len(half) - 1, min(len(half), FITTED_ROWS)).astype(int)]
    words = sample[np.linspace(0, len(sample) - 1, count).astype(int)].copy()
    for _ in range(FITTING_ROUNDS):
        nearest = nearest_codeword(sample, words)
        for i in np.unique(nearest):
            words[i] = sample[nearest == i].mean(axis=0)
    return words


def nearest_codeword(half: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (np.square(words).sum(axis=1) - 2 * half @ words.T).argmin(axis=1)


@dataclass
class MultiIndex:
    """``order`` sorts the indexed rows by cell; cell (i, j) holds rows starts[i * K + j] to starts[i * K + j + 1]."""

    order: np.ndarray
    starts: np.ndarray
    codebooks: tuple[np.ndarray, np.ndarray]
    radii: tuple[np.ndarray, np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray) -> MultiIndex:
        """Index all rows of a matrix; codebooks grow with the square root of their number."""
        size = max(1, int((len(vectors) / CELL_ROWS) ** 0.5))
        books, places, radii = [], [], []
        for half in halves(vectors.astype(np.float64)):
            words = fit_codewords(half, size)
            place = nearest_codeword(half, words)
            radius = np.zeros(size)
            np.maximum.at(radius, place, np.sqrt(np.square(half - words[place]).sum(axis=1)))
            books.append(words)
            places.append(place)
            radii.append(radius)
        cell = places[0] * size + places[1]
        return cls(np.argsort(cell, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(cell, minlength=size * size))]),
                   tuple(books), tuple(radii))

    def half_bounds(self, queries: np.ndarray) -> list[np.ndarray]:
        """Per half, the highest score of each query with any vector of each codeword."""
        return [half @ words.T + np.sqrt(np.square(half).sum(axis=1))[:, None] * radius
                for half, words, radius in zip(halves(queries.astype(np.float64)), self.codebooks, self.radii)]


def halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = vectors.shape[1] // 2
    return vectors[:, :middle], vectors[:, middle:]


def multi_sequence(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int]]:
    """(bound, cell) of every pair of codewords, by descending sum of their half bounds.

    A pair enters the heap only after both pairs before it, in either half, have left.
    """
    a, b = np.argsort(-first), np.argsort(-second)
    high, low, width = (-first[a]).tolist(), (-second[b]).tolist(), len(second)
    a, b = a.tolist(), b.tolist()
    reached = [0] * len(a)  # pairs of each codeword of the first half that have left the heap
    heap = [(high[0] + low[0], 0, 0)]
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield -bound, a[i] * width + b[j]
        reached[i] = j + 1
        if j + 1 < width and (i == 0 or reached[i - 1] > j + 1):
            heapq.heappush(heap, (high[i] + low[j + 1], i, j + 1))
        if i + 1 < len(a) and reached[i + 1] == j:
            heapq.heappush(heap, (high[i + 1] + low[j], i + 1, j))
