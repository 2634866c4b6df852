"""Hard negatives: for an anchor and each of its best rows of the same label, the other labels' rows just below.

All rows are indexed in blocks of bounded size, each an inverted multi-index. Anchors are
searched in blocks too: a first search finds their positives, a second one the negatives
in the window that each positive opens. Both are exact. They stop in a block of rows once
no unvisited cell can hold a row that is still wanted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.multi_index import MultiIndex, multi_sequence
from starloom.llm.storage import stored

#: Rows in one index block, about 8 MB at 64 components.
INDEX_ROWS = 1 << 15
#: Different anchors searched at once; their vectors are sent to all tasks, about 8 MB at 64 components.
ANCHOR_BLOCK = 1 << 15
#: Anchors scored together against a cell.
SCORED_TOGETHER = 256
#: Share of rows visited before a search first tries to stop.
FIRST_STOP = 16
_SCALE = 256
_EXACT = 2.0 ** 53
_INDEX = ("size int, ids binary, labels binary, vectors binary, starts binary, "
          "words_1 binary, words_2 binary, radii_1 binary, radii_2 binary")


def whole_components(vector: Column) -> Column:
    """Each component times 256, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * _SCALE))


def usable_rows(rows: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(id, label, vector) of the rows that take part."""
    broken = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    found = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & ~broken)
    return found.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                        whole_components(F.col(vector_col)).alias("vector"))


def matrix(vectors: pa.Array) -> np.ndarray:
    """A list column as one row per vector; shorter vectors end in zeros."""
    sizes = np.asarray(vectors.value_lengths(), dtype=np.int64)
    out = np.zeros((len(sizes), int(sizes.max()) if len(sizes) else 0))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.asarray(vectors.flatten())
    return out


def build_index(rows: DataFrame) -> DataFrame:
    """One row per index block of at most INDEX_ROWS vectors, cut within the partitions of ``rows``."""
    def packed(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        vectors = matrix(table["vector"].chunk(0))
        index = MultiIndex.build(vectors)
        parts = [np.asarray(table["id"])[index.order], np.asarray(table["label"])[index.order],
                 vectors[index.order], index.starts, *index.codebooks, *index.radii]
        return pa.RecordBatch.from_arrays([pa.array([vectors.shape[1]], pa.int32()), *(pa.array([part.tobytes()]) for part in parts)],
                                          names=[field.split()[0] for field in _INDEX.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, INDEX_ROWS - size)
                batch = batch.slice(part.num_rows)
                held.append(part)
                size += part.num_rows
                if size == INDEX_ROWS:
                    yield packed(pa.Table.from_batches(held))
                    held, size = [], 0
        if held:
            yield packed(pa.Table.from_batches(held))

    return rows.select("id", "label", "vector").mapInArrow(run, _INDEX)


class IndexBlock:
    """A stored index block; scores of a cell are computed for a group of anchors when the first of them visits it."""

    def __init__(self, row: dict, anchors: np.ndarray):
        self.ids, self.labels = (np.frombuffer(row[name], dtype=np.int64) for name in ("ids", "labels"))
        vectors = np.frombuffer(row["vectors"]).reshape(len(self.ids), row["size"])
        width = max(row["size"], anchors.shape[1])
        vectors, self._anchors = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (vectors, anchors))
        longest = [np.sqrt(np.square(m).sum(axis=1).max(initial=0)) for m in (vectors, self._anchors)]
        if longest[0] * longest[1] >= _EXACT:
            raise ValueError("vectors are too long for exact scores of 53 bits")
        kind = np.float32 if longest[0] * longest[1] < 2 ** 24 else np.float64
        self._vectors, self._scored = vectors.astype(kind), self._anchors.astype(kind)
        radii = tuple(np.frombuffer(row[name]) for name in ("radii_1", "radii_2"))
        words = tuple(np.frombuffer(row[name]).reshape(len(radii[0]), -1) for name in ("words_1", "words_2"))
        self._starts = np.frombuffer(row["starts"], dtype=np.int64).tolist()
        self._index = MultiIndex(np.arange(len(self.ids)), np.array(self._starts), words, radii)
        self._size = row["size"]

    def search(self, first: int, last: int, select: Callable[[int, np.ndarray, np.ndarray], tuple[np.ndarray, float]],
               ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(anchor, rows, scores) selected for each of the anchors ``first`` to ``last``.

        ``select`` picks the wanted ones of the rows visited so far and names the lowest
        score that could still change its choice.
        """
        bounds = self._index.half_bounds(self._anchors[first:last, :self._size])
        scores, known = np.empty((last - first, len(self.ids)), dtype=self._scored.dtype), set()
        for anchor in range(first, last):
            visited, count, stop_at, needed = [], 0, max(len(self.ids) // FIRST_STOP, 1), -np.inf
            row = scores[anchor - first]
            for bound, cell in multi_sequence(*(half[anchor - first] for half in bounds)):
                if bound + 1e-9 * abs(bound) + 0.5 < needed:  # scores are whole numbers; bounds carry rounding errors
                    break
                start, end = self._starts[cell], self._starts[cell + 1]
                if start == end:
                    continue
                if cell not in known:
                    scores[:, start:end] = self._scored[first:last] @ self._vectors[start:end].T
                    known.add(cell)
                visited.append((start, end))
                count += end - start
                if stop_at <= count < len(self.ids):
                    places = _places(visited)
                    needed = select(anchor, places, row[places].astype(np.int64))[1]
                    stop_at = 2 * count
            places = np.arange(len(self.ids)) if count == len(self.ids) else _places(visited)
            chosen = select(anchor, places, row[places].astype(np.int64))[0]
            yield anchor, chosen, row[chosen].astype(np.int64)


def _places(spans: list[tuple[int, int]]) -> np.ndarray:
    return np.concatenate([np.arange(start, end) for start, end in spans]) if spans else np.zeros(0, dtype=np.int64)


def _first(ids: np.ndarray, places: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, float]:
    """The first ``count`` places by descending score, then id, and the score of the last; no bound if there are fewer."""
    if len(places) > count:
        kept = scores >= np.partition(scores, len(scores) - count)[len(scores) - count]
        places, scores = places[kept], scores[kept]
    order = np.lexsort((ids[places], -scores))[:count]
    return places[order], float(scores[order[-1]]) if len(order) == count else -np.inf


def _search(index: DataFrame, anchors: np.ndarray, select_in: Callable[[IndexBlock], Callable], columns: str, describe: Callable) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = IndexBlock(row, anchors)
                for first in range(0, len(anchors), SCORED_TOGETHER):
                    found = [describe(block, *hit) for hit in block.search(first, min(first + SCORED_TOGETHER, len(anchors)), select_in(block))]
                    parts = [np.concatenate(part) for part in zip(*found)]
                    yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int64)) for part in parts],
                                                     names=[field.split()[0] for field in columns.split(", ")])

    return index.mapInArrow(run, columns)


def find_positives(index: DataFrame, anchors: np.ndarray, labels: np.ndarray, count: int) -> DataFrame:
    """(anchor, id, score, place): the first ``count`` rows of each anchor's label."""
    def select_in(block: IndexBlock):
        def select(anchor, places, scores):
            same = block.labels[places] == labels[anchor]
            return _first(block.ids, places[same], scores[same], count)
        return select

    def describe(block, anchor, places, scores):
        return np.full(len(places), anchor), block.ids[places], scores

    found = _search(index, anchors, select_in, "anchor long, id long, score long", describe)
    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= count)


def find_negatives(index: DataFrame, anchors: np.ndarray, labels: np.ndarray, positives: np.ndarray, count: int, percent: int) -> DataFrame:
    """(anchor, place, id, score, rank): the first ``count`` rows of other labels in the window of each positive.

    ``positives`` holds the scores of each anchor's positives by place, -1 where there is none.
    """
    def windows(block: IndexBlock, anchor: int, places: np.ndarray, scores: np.ndarray):
        other = block.labels[places] != labels[anchor]
        places, scores = places[other], scores[other]
        for place, top in enumerate(positives[anchor].tolist()):
            if top >= 0:  # a negative score opens an empty window
                inside = (scores <= top) & (100 * scores >= percent * top)
                yield place, percent * top / 100, _first(block.ids, places[inside], scores[inside], count)

    def select_in(block: IndexBlock):
        def select(anchor, places, scores):
            found = list(windows(block, anchor, places, scores))
            chosen = np.unique(np.concatenate([np.zeros(0, dtype=np.int64), *(hits for _, _, (hits, _) in found)]))
            return chosen, min((max(low, last) for _, low, (_, last) in found), default=np.inf)
        return select

    def describe(block, anchor, places, scores):
        found = [(place, hits) for place, _, (hits, _) in windows(block, anchor, places, scores)]
        hits = np.concatenate([np.zeros(0, dtype=np.int64), *(hits for _, hits in found)])
        known = dict(zip(places.tolist(), scores.tolist()))
        return (np.full(len(hits), anchor), np.repeat([p + 1 for p, _ in found], [len(h) for _, h in found]).astype(np.int64),
                block.ids[hits], np.array([known[hit] for hit in hits.tolist()], dtype=np.int64))

    found = _search(index, anchors, select_in, "anchor long, place long, id long, score long", describe)
    best = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                        id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Per anchor, positive and rank: the negative, and the scores of both with the anchor.

    Scores are inner products of whole components (x times 256, rounded down); higher ones
    come first, ties by smaller id. An anchor's positives are its first other rows of the
    same label. A positive's negatives are the first rows of other labels that score no
    higher than it and at least ``percent`` of it.

    Rows without an id, label or vector, or with a NULL or non-finite component, take no
    part. Repeated rows count once. Of rows with equal vector and label only the first
    few by id can ever be returned, so the others are not indexed, and equal anchors are
    searched once. A shorter vector counts as ending in zeros. Vectors so long that a score
    might pass 53 bits stop the job. Columns besides the three are ignored; an empty table
    gives an empty result.
    """
    usable = usable_rows(rows, id_col, vector_col, label_col)
    copies = Window.partitionBy("vector", "label").orderBy("id")
    kept = usable.withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= positives + 1)
    index = stored(build_index(kept.dropDuplicates(["vector", "label", "id"])))

    asked = usable_rows(rows.where(is_anchor), id_col, vector_col, label_col)
    asked = stored(asked.distinct().select("id", "label", "vector", F.xxhash64("vector", "label").alias("key")))
    different = asked.select("label", "vector", "key").distinct()
    blocks = max(1, -(-asked.count() // ANCHOR_BLOCK))
    results = [_mine_block(index, part.toArrow(), positives, negatives, percent)
               for part in (different.where(F.pmod("key", F.lit(blocks)) == block) for block in range(blocks))]
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    other = F.col("positive_id") != F.col("id")
    within = (F.col("place") <= positives) | F.array_contains("best", F.col("id"))
    return (asked.select("id", "label", "vector", "key").join(found, ["key", "label", "vector"]).where(other & within)
            .select(F.col("id").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"),
                    "negative_id", "positive_score", "negative_score"))


def _mine_block(index: DataFrame, anchors: pa.Table, positives: int, negatives: int, percent: int) -> DataFrame:
    """Results of one block of different anchors, with one positive more than asked for: an anchor may find itself."""
    spark = index.sparkSession
    anchors = anchors.combine_chunks()
    vectors = matrix(anchors["vector"].chunk(0)) if len(anchors) else np.zeros((0, 0))
    labels = np.asarray(anchors["label"]).astype(np.int64)
    best = stored(find_positives(index, vectors, labels, positives + 1))
    tops = np.full((len(anchors), positives + 1), -1)
    known = best.select("anchor", "place", "score").toPandas()
    tops[known["anchor"], known["place"] - 1] = known["score"]
    hard = find_negatives(index, vectors, labels, tops, negatives, percent)
    named = spark.createDataFrame(anchors.append_column("anchor", pa.array(np.arange(len(anchors)))),
                                  "label long, vector array<long>, key long, anchor long")
    all_best = best.groupBy("anchor").agg(F.collect_list("id").alias("best"))
    pairs = (hard.select("anchor", "place", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
             .join(best.select("anchor", "place", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), ["anchor", "place"]))
    return stored(pairs.join(all_best, "anchor").join(named, "anchor").drop("anchor"))
