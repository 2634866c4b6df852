"""Benchmark decontamination with an FM-index per shard of training text.

Words that occur in no benchmark item break a text: no benchmark window can cross them.
What is left, runs of benchmark words, is indexed per shard of texts: the symbols before
the sorted suffixes form a wavelet matrix, windows are found by backward search, and
sampled suffix positions locate the occurrences, whose spans are merged per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import stored
from starloom.llm.text_arrays import ByteHasher, text_slices, word_bounds

WINDOW = 13
#: Distance of sampled suffix positions in the text.
SAMPLE = 4
#: Benchmark text searched in one pass over the documents; more text takes more passes. A million characters take about 200 MB on the driver.
BLOCK_CHARS = 2 << 20
_WORD = np.zeros(256, dtype=bool)
_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_FOLD = np.arange(256)
_FOLD[65:91] += 32


class WaveletMatrix:
    """Rank of a symbol in a sequence in one step per bit of the alphabet."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self._bits, self._levels, self._zeros = bits, [], []
        for bit in reversed(range(bits)):
            ones = symbols >> bit & 1
            self._levels.append(np.concatenate([[0], np.cumsum(ones)]))
            self._zeros.append(len(symbols) - int(self._levels[-1][-1]))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the position beside it."""
        begin, end = np.zeros_like(ends), ends
        for level, zeros, bit in zip(self._levels, self._zeros, reversed(range(self._bits))):
            one = (symbols >> bit & 1).astype(bool)
            begin = np.where(one, zeros + level[begin], begin - level[begin])
            end = np.where(one, zeros + level[end], end - level[end])
        return end - begin

    def access(self, positions: np.ndarray) -> np.ndarray:
        """The symbols at the positions."""
        out = np.zeros_like(positions)
        for level, zeros in zip(self._levels, self._zeros):
            one = level[positions + 1] - level[positions]
            out = out << 1 | one
            positions = np.where(one == 1, zeros + level[positions], positions - level[positions])
        return out


class FmIndex:
    """Counts and locates patterns in a sequence of symbols from 1 to below ``alphabet``."""

    def __init__(self, text: np.ndarray, alphabet: int):
        text = np.append(text, 0).astype(np.int64)
        rank, width = text, 1
        order = np.argsort(rank, kind="stable")
        while True:  # ranks cover width symbols, then twice as many
            after = np.zeros_like(rank)
            after[:-width] = rank[width:]
            key = rank * (int(rank.max()) + 1) + after
            order = np.argsort(key, kind="stable")
            rank = np.empty_like(rank)
            rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            width *= 2
            if rank[order[-1]] == len(text) - 1 or width >= len(text):
                break
        self._first = np.searchsorted(text[order], np.arange(alphabet))
        self._tree = WaveletMatrix(text[order - 1], alphabet.bit_length())
        sampled = order % SAMPLE == 0
        self._sampled = sampled
        self._position = order[sampled]
        self._index = np.cumsum(sampled) - 1

    def _step(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self._first[symbols] + self._tree.rank(symbols, rows)

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row range in suffix order of each pattern; a pattern is a row, zeros at its end do not count."""
        low = np.zeros(len(patterns), dtype=np.int64)
        high = np.full(len(patterns), len(self._index), dtype=np.int64)
        for column in reversed(range(patterns.shape[1])):
            live = np.flatnonzero(patterns[:, column])
            symbols = patterns[live, column]
            low[live], high[live] = self._step(symbols, low[live]), self._step(symbols, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: walk back to the nearest sampled one."""
        out, walked, open_rows = np.zeros_like(rows), np.zeros_like(rows), np.arange(len(rows))
        rows = rows.copy()
        while len(open_rows):
            done = self._sampled[rows[open_rows]]
            at = open_rows[done]
            out[at] = self._position[self._index[rows[at]]] + walked[at]
            open_rows = open_rows[~done]
            rows[open_rows] = self._step(self._tree.access(rows[open_rows]), rows[open_rows])
            walked[open_rows] += 1
        return out


@dataclass
class Phrases:
    """Distinct benchmark windows over a vocabulary of word hashes.

    Row i of ``windows`` has the symbols of window i, padded with zeros; ``items[i]`` are the items it occurs in.
    """

    vocabulary: np.ndarray
    windows: np.ndarray
    items: list[list[str]]


def word_hashes(column: pa.Array, hasher: ByteHasher) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per slice of texts: the hash of each word, and the number of words before each text."""
    for texts in text_slices(column):
        start, end, before = word_bounds(texts, _WORD)
        yield hasher.ranges(hasher.prefix(texts.data), start, end), before


def benchmark_phrases(items: list[tuple[str, str]]) -> Phrases:
    """Windows of all (name, text) items; an item shorter than a window is one window."""
    hasher, windows = ByteHasher(_FOLD), {}
    names, texts = zip(*items) if items else ((), ())
    at = 0
    for hashes, before in word_hashes(pa.array(texts, pa.string()), hasher):
        for first, last in zip(before, before[1:]):
            for i in range(first, max(last - WINDOW, first) + 1) if last > first else ():
                windows.setdefault(tuple(hashes[i:min(i + WINDOW, last)].tolist()), set()).add(names[at])
            at += 1
    vocabulary = np.unique(np.array([word for window in windows for word in window], dtype=np.uint64))
    padded = np.zeros((len(windows), WINDOW), dtype=np.int64)
    for row, window in enumerate(windows):
        padded[row, :len(window)] = np.searchsorted(vocabulary, np.array(window, dtype=np.uint64)) + 2
    return Phrases(vocabulary, padded, [sorted(found) for found in windows.values()])


def shard_hits(words: np.ndarray, before: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the word hashes of a shard: which words are hit, and the (text, window) pairs that occur."""
    hit, none = np.zeros(len(words), dtype=bool), np.zeros(0, dtype=np.int64)
    if not len(words) or not len(phrases.windows):
        return hit, none, none
    at = np.minimum(np.searchsorted(phrases.vocabulary, words), len(phrases.vocabulary) - 1)
    known = np.concatenate([[False], phrases.vocabulary[at] == words, [False]])
    edge = np.zeros(len(words) + 1, dtype=bool)
    edge[before] = True
    start = np.flatnonzero(known[1:] & (edge | ~known[:-1]))
    size = np.flatnonzero(known[:-1] & (edge | ~known[1:])) - start
    lengths = (phrases.windows > 0).sum(axis=1)
    long_enough = size >= lengths.min()
    start, size = start[long_enough], size[long_enough]
    if not len(start):
        return hit, none, none
    # every run is followed by a break, symbol 1
    ends = np.cumsum(size + 1)
    origin = np.arange(ends[-1]) - np.repeat(ends - size - 1 - start, size + 1)
    text = np.where(np.isin(np.arange(ends[-1]), ends - 1), 1, at[np.minimum(origin, len(words) - 1)] + 2)
    index = FmIndex(text, len(phrases.vocabulary) + 2)
    low, high = index.search(phrases.windows)
    counts = high - low
    window = np.repeat(np.arange(len(counts)), counts)
    rows = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - low, counts)
    found = origin[index.locate(rows)]
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, found, 1)
    np.add.at(change, found + lengths[window], -1)
    return np.cumsum(change[:-1]) > 0, np.searchsorted(before, found, side="right") - 1, window


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Per document: n_words, n_hit words inside occurring windows, the items found, and the merged spans.

    ``spans`` lists the first and past-the-last word of each removal span in turn. NULL and
    empty texts have no words; benchmark rows without words match nothing, and rows that
    share an id count as one item. Repeated documents and NULL ids pass through. The
    benchmark is sent to the tasks in blocks of ``BLOCK_CHARS``; each further block is
    another pass over the stored documents.
    """
    chars = benchmark.agg(F.coalesce(F.sum(F.length(item_text_col)), F.lit(0))).first()[0]
    blocks = 1 + chars // BLOCK_CHARS
    id_type = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.array().cast("array<string>").alias("items"),
                        F.array().cast("array<long>").alias("spans"), F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"))
    for block in range(blocks):
        rows = benchmark.where(F.col(item_text_col).isNotNull()).where(F.pmod(F.xxhash64(item_text_col), F.lit(blocks)) == block)
        phrases = benchmark_phrases([(row[0] or "", row[1]) for row in rows.select(F.col(item_col).cast("string"), item_text_col).collect()])
        found = (found if block == 0 else stored(found)).mapInArrow(_search(phrases, block + 1 < blocks), f"id {id_type}, text string, items array<string>, "
                                                                    "spans array<long>, n_words long, n_hit long")
    return found.select(F.col("id").alias(id_col), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items", "spans")


def _search(phrases: Phrases, keep_text: bool):
    """Adds the hits of the phrases to those found before; the text is passed on only if another block follows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ByteHasher(_FOLD)
        for batch in batches:
            parts = list(word_hashes(batch.column(1), hasher))
            words = np.concatenate([hashes for hashes, _ in parts]) if parts else np.zeros(0, dtype=np.uint64)
            before = np.cumsum(np.concatenate([[0], *[np.diff(ends) for _, ends in parts]]).astype(np.int64))
            hit, text, window = shard_hits(words, before, phrases)
            items = [set(earlier) for earlier in batch.column(2).to_pylist()]
            for row, which in np.unique(np.stack([text, window], axis=1), axis=0):
                items[row].update(phrases.items[which])
            spans, hits = batch.column(3).to_pylist(), np.zeros(batch.num_rows, dtype=np.int64)
            for row in range(batch.num_rows):
                first, last = before[row], before[row + 1]
                if spans[row] or hit[first:last].any():
                    own = np.concatenate([[False], hit[first:last], [False]])
                    for a, b in zip(spans[row][::2], spans[row][1::2]):
                        own[a + 1:b + 1] = True
                    spans[row], hits[row] = np.flatnonzero(own[1:] != own[:-1]).tolist(), int(own.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1) if keep_text else pa.nulls(batch.num_rows, pa.string()), pa.array(map(sorted, items), pa.list_(pa.string())),
                 pa.array(spans, pa.list_(pa.int64())), pa.array(np.diff(before)), pa.array(hits)], names=["id", "text", "items", "spans", "n_words", "n_hit"])
    return run
