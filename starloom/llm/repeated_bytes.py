"""Removal of byte strings that occur earlier in a corpus.

A byte goes if some string of ``LENGTH`` bytes that covers it also starts earlier: in a
text with a smaller id, or further up in the same text. Every such string has an anchor,
its short substring with the smallest hash, so equal strings share their anchor. Texts
are cut into spans of strings with one anchor. Spans whose anchor is unique cannot
repeat, spans equal to an earlier one repeat whole, and only the strings of the rest
are compared, anchor by anchor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import stored
from starloom.llm.suffix_sort import repeated_suffixes
from starloom.llm.text_arrays import ByteHasher, TextSlice, mix, text_slices

LENGTH = 100
ANCHOR = 24
#: Strings compared at once, unless a single anchor has more.
SORTED_AT_ONCE = 1 << 20
_FIRST_ID = -(1 << 63)


def anchor_spans(texts: TextSlice, hasher: ByteHasher) -> tuple[np.ndarray, ...]:
    """Anchor hash, span hash, text, first string, number of strings and anchor offset of every span."""
    size, reach = len(texts.data), LENGTH - ANCHOR + 1
    count = size - LENGTH + 1
    if count <= 0:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(6))
    sums = hasher.prefix(texts.data)
    grams = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * hasher._down[:size - ANCHOR + 1])
    low = np.uint64((1 << 32) - 1)
    # a hash and its place: the smallest value is the leftmost gram of the smallest hash
    least, width = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1
    while width * 2 <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    anchor = (np.minimum(least[:count], least[reach - width:reach - width + count]) & low).astype(np.int64)
    inside = np.ones(count + LENGTH, dtype=bool)  # strings that start near the end of a text leave it
    for end in texts.offsets[1:-1]:
        inside[max(end - LENGTH + 1, 0):end] = False
    string = np.flatnonzero(inside[:count])
    if not len(string):
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(6))
    owner = anchor[string]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(owner) != 0) | (np.diff(string) != 1)]))
    strings = np.diff(np.append(first, len(string)))
    start, owner = string[first], owner[first]
    span = hasher.ranges(sums, start, start + strings + LENGTH - 1)
    span = mix(span + (owner - start).astype(np.uint64) * np.uint64(257) + strings.astype(np.uint64))
    text = np.searchsorted(texts.offsets, start, side="right") - 1
    return grams[owner].view(np.int64), span.view(np.int64), text, start - texts.offsets[text], strings, owner - start


def _tag(texts: TextSlice, hasher: ByteHasher) -> np.ndarray:
    """A short hash per text, which tells rows with one id apart."""
    return (hasher.ranges(hasher.prefix(texts.data), texts.offsets[:-1], texts.offsets[1:]) >> np.uint64(47)).astype(np.int64)


def _pack(start, tag, strings, offset):
    """One number that sorts by start: 32 bits start, 17 bits tag, 7 bits number of strings, 7 bits anchor offset."""
    return start << 31 | tag << 14 | strings << 7 | offset


def _unpack(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    return place >> 31, place >> 14 & 0x1FFFF, place >> 7 & 0x7F, place & 0x7F


def list_spans(docs: DataFrame) -> DataFrame:
    """Every span of every text: (anchor, span, id, place)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ByteHasher()
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for texts in text_slices(batch.column(1)):
                anchor, span, text, start, strings, offset = anchor_spans(texts, hasher)
                place = _pack(start, _tag(texts, hasher)[text], strings, offset)
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in (anchor, span, ids[texts.first + text], place)], names=["anchor", "span", "id", "place"])

    return docs.mapInArrow(run, "anchor long, span long, id long, place long")


def find_repeats(spans: DataFrame) -> DataFrame:
    """Spans that repeat an earlier one (anchor is NULL), and the first of each kind where an anchor has several kinds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros((4, 0), dtype=np.int64)  # the first span of the current kind
        reported = False  # whether it has been passed on
        for batch in batches:
            rows = np.concatenate([last, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])], axis=1)
            rows = rows[:, np.concatenate([[True], (rows[:, 1:] != rows[:, :-1]).any(axis=0)])[:rows.shape[1]]]  # drops repeated rows of the input
            if not rows.shape[1]:
                continue
            new_anchor = np.concatenate([[True], rows[0, 1:] != rows[0, :-1]])
            new_kind = new_anchor | np.concatenate([[True], rows[1, 1:] != rows[1, :-1]])
            repeats, kinds, starts = rows[:, ~new_kind], rows[:, new_kind], new_anchor[new_kind]
            compare = ~starts | np.append(~starts[1:], False)  # the anchor has another kind before or after
            compare[0] &= not reported
            chosen = kinds[:, compare]
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([pa.nulls(repeats.shape[1], pa.int64()), pa.array(chosen[0])]), pa.array(np.concatenate([repeats[2], chosen[2]])),
                pa.array(np.concatenate([repeats[3], chosen[3]]))], names=["anchor", "id", "place"])
            reported = bool(compare[-1]) or reported and kinds.shape[1] == 1
            last = kinds[:, -1:]

    return spans.repartition("anchor").sortWithinPartitions("anchor", "span", "id", "place").mapInArrow(run, "anchor long, id long, place long")


def span_bytes(docs: DataFrame, open_spans: DataFrame) -> DataFrame:
    """The bytes of spans that must be compared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ByteHasher()
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                tags, out = _tag(texts, hasher), []
                for row in range(len(texts)):
                    name = batch.column(0)[texts.first + row].as_py()
                    data = texts.data[texts.offsets[row]:texts.offsets[row + 1]].tobytes()
                    for entry in batch.column(2)[texts.first + row].as_py():
                        start, tag, strings = entry["place"] >> 31, entry["place"] >> 14 & 0x1FFFF, entry["place"] >> 7 & 0x7F
                        if tag == tags[row]:
                            out.append((entry["anchor"], name, entry["place"], data[start:start + strings + LENGTH - 1]))
                if out:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*out))], names=["anchor", "id", "place", "data"])

    wanted = open_spans.groupBy("id").agg(F.collect_list(F.struct("anchor", "place")).alias("spans"))
    return docs.join(wanted, "id").mapInArrow(run, "anchor long, id long, place long, data binary")


def compare_spans(contents: DataFrame) -> DataFrame:
    """Runs of strings (id, place) that occur in an earlier span of the same anchor."""
    def compare(rows: pa.Table) -> pa.RecordBatch:
        anchor, name, place = (rows.column(i).to_numpy() for i in range(3))
        sizes = pc.binary_length(rows.column(3)).to_numpy().astype(np.int64)
        joined = np.frombuffer(b"".join(rows.column(3).to_pylist()), dtype=np.uint8)
        start, tag, strings, offset = _unpack(place)
        row = np.repeat(np.arange(len(place)), strings)
        within = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
        position = (np.cumsum(sizes) - sizes)[row] + within
        # equal strings have their anchor at the same distance
        bucket = mix(anchor[row].view(np.uint64) + (offset[row] - within + LENGTH).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        repeated = repeated_suffixes(joined, position, bucket, LENGTH)
        edge = np.concatenate([[True], np.diff(row) != 0])
        first = np.flatnonzero(repeated & (edge | ~np.concatenate([[False], repeated[:-1]])))
        end = np.flatnonzero(repeated & np.concatenate([edge[1:] | ~repeated[1:], [True]])[:len(repeated)]) + 1
        owner = row[first]
        return pa.RecordBatch.from_arrays([pa.array(name[owner]), pa.array(_pack(start[owner] + within[first], tag[owner], end - first, 0))], names=["id", "place"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, rows]) if held is not None else rows
            anchors = held.column(0).to_numpy()
            whole = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0  # the last anchor may go on
            if whole * 32 >= SORTED_AT_ONCE:
                for part in _cut(anchors[:whole]):
                    yield compare(held.slice(part.start, part.stop - part.start))
                held = held.slice(whole)
        if held is not None and held.num_rows:
            for part in _cut(held.column(0).to_numpy()):
                yield compare(held.slice(part.start, part.stop - part.start))

    return contents.repartition("anchor").sortWithinPartitions("anchor", "id", "place").mapInArrow(run, "id long, place long")


def _cut(anchors: np.ndarray) -> Iterator[slice]:
    """Slices of about SORTED_AT_ONCE strings that keep an anchor's rows together."""
    first = 0
    while first < len(anchors):
        last = min(first + SORTED_AT_ONCE // 32, len(anchors))
        last = int(np.searchsorted(anchors, anchors[last - 1], side="right"))
        yield slice(first, last)
        first = last


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, n_bytes, n_removed, the removed runs (start, end, start, end ...) and the kept bytes.

    NULL and empty texts have no bytes, and texts shorter than ``LENGTH`` lose none. Texts
    are in order of id, NULL first. Rows that share an id are one place in that order;
    exact repeats of a row all get the same result.
    """
    return _removed(docs, id_col, text_col, "runs array<long>, kept binary", lambda runs, kept: (runs.tolist(), kept))


def removal_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As ``remove_repeats``, with the number of runs and the SHA-256 digest of the kept bytes."""
    return _removed(docs, id_col, text_col, "n_spans long, kept_sha256 string", lambda runs, kept: (len(runs) // 2, hashlib.sha256(kept).hexdigest()))


def _removed(docs: DataFrame, id_col: str, text_col: str, columns: str, describe) -> DataFrame:
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_FIRST_ID)).alias("id"), F.col(text_col).alias("text"))
    found = stored(find_repeats(list_spans(docs)))
    partial = stored(compare_spans(stored(span_bytes(docs, found.where("anchor IS NOT NULL")))))
    runs = found.where("anchor IS NULL").select("id", "place").union(partial).groupBy("id").agg(F.collect_list("place").alias("places"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ByteHasher()
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                tags, out = _tag(texts, hasher), []
                for row in range(len(texts)):
                    data = texts.data[texts.offsets[row]:texts.offsets[row + 1]]
                    places = batch.column(2)[texts.first + row].values
                    start, tag, strings, _ = _unpack(places.to_numpy() if places is not None else np.zeros(0, dtype=np.int64))
                    own = tag == tags[row]
                    change = np.zeros(len(data) + 1, dtype=np.int64)
                    np.add.at(change, start[own], 1)
                    np.add.at(change, start[own] + strings[own] + LENGTH - 1, -1)
                    gone = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
                    out.append((len(data), int(gone.sum()), *describe(np.flatnonzero(gone[1:] != gone[:-1]), data[~gone[1:-1]].tobytes())))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(texts)), *map(pa.array, zip(*out))],
                                                 names=["id", "n_bytes", "n_removed", *(c.split()[0] for c in columns.split(", "))])

    return docs.join(runs, "id", "left").mapInArrow(run, f"id long, n_bytes long, n_removed long, {columns}").withColumn(
        "id", F.expr(f"nullif(id, {_FIRST_ID})")).withColumnRenamed("id", id_col)
