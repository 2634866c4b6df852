"""Exact similarity join of texts on the Jaccard coefficient of their word shingles.

Texts with equal shingle sets are one node. Two sets can only reach the threshold if they
share enough of their first shingles in a common order, rare ones first, so only those
are listed. Lists are sorted by set size and by the shingle's position in the set, and partners
that the two rule out are skipped. A set is first compared with its most promising partner alone. Sets that this
links need no further comparison with each other: their answers follow from the partner's.
Only pairs that are still apart are compared afterwards, so no link between groups is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.storage import stored, temporary_tables
from starloom.llm.text_arrays import ByteHasher, distinct, text_slices, windows, word_bounds
from starloom.operators.joins import bounded_broadcast

SHINGLE = 5
#: Entries of a list that are paired with each entry in the first reading.
BAND = 12
#: Frequent shingles known to every task, 12 bytes each; the others count as rare.
FREQUENT = 1 << 20
#: Bits of a shingle's hash that name it while shingles are counted, and shingles counted at once in a task.
KEY_BITS, COUNTED = 40, 1 << 20
#: Largest table of row ids that is broadcast.
BROADCAST_IDS = 2_000_000

_WORD = np.ones(256, dtype=bool)
_WORD[[0x20, *range(0x09, 0x0E)]] = False
_FOLD = np.arange(256)
_FOLD[65:91] += 32


def shingle_sets(column: pa.Array, hasher: ByteHasher) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of five words; shorter texts are one run."""
    for texts in text_slices(column):
        start, end, before = word_bounds(texts, _WORD)
        words = hasher.ranges(hasher.prefix(texts.data), start, end)
        runs = windows(words, SHINGLE)
        for first, last in zip(before, before[1:]):
            if last - first >= SHINGLE:
                yield distinct(runs[first:last - SHINGLE + 1])
            elif last > first:
                yield windows(words[first:last], last - first)
            else:
                yield np.zeros(0, dtype=np.uint64)


def needed_overlap(a, b, percent: int):
    """Shingles that sets of sizes a and b must share: 100 * both >= percent * either."""
    return -(-percent * (a + b) // (100 + percent))


def prefix_length(size: int, percent: int) -> int:
    return size - -(-percent * size // 100) + 1 if size else 0


def _signature(tokens: np.ndarray) -> int:
    """A signed 64-bit hash of the whole set, from the exclusive or and the sum of its members; 0 for the empty one."""
    both = int(np.bitwise_xor.reduce(tokens)) * 0x9E3779B97F4A7C15 + int(np.add.reduce(tokens)) * 0xC2B2AE3D27D4EB4F
    return (both * 0xBF58476D1CE4E5B9 >> 32) % (1 << 64) - (1 << 63) if len(tokens) else 0


def summarise_sets(docs: DataFrame) -> DataFrame:
    """One row per text: id, text_hash, size and node, the hash of its set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ByteHasher(_FOLD)
        for batch in batches:
            found = [(len(tokens), _signature(tokens)) for tokens in shingle_sets(batch.column(2), hasher)]
            sizes, nodes = np.array(found, dtype=np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes), pa.array(nodes)], names=["id", "text_hash", "size", "node"])

    return docs.select("id", "text_hash", "text").mapInArrow(
        run, f"id {docs.schema['id'].dataType.simpleString()}, text_hash long, size long, node long")


def frequent_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of more than ``BAND`` sets of the whole corpus, sorted, with the power of two below their count.

    Of more than ``FREQUENT`` such shingles, the most frequent ones. Shingles are named by
    the upper ``KEY_BITS`` of their hash.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = ByteHasher(_FOLD), set()
        for batch in batches:
            held, size = [], 0
            for tokens in shingle_sets(batch.column(0), hasher):
                node = _signature(tokens)
                if len(tokens) and node not in seen:
                    seen.add(node)
                    held.append(tokens)
                    size += len(tokens)
                if size >= COUNTED:
                    yield _counted(held)
                    held, size = [], 0
            if held:
                yield _counted(held)

    every = docs.select("text").mapInArrow(run, "key long, n long").repartition("key")
    counts = stored(every.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") > BAND).select("key", F.floor(F.log2("n")).alias("level")))
    total, lowest = 0, None
    for level, n in sorted(counts.groupBy("level").count().collect(), reverse=True):
        total += n
        if total > FREQUENT:
            break
        lowest = level
    if lowest is None:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    found = counts.where(F.col("level") >= lowest).toPandas()
    keys = found["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], found["level"].to_numpy(np.int64)[order]


def _counted(sets: list[np.ndarray]) -> pa.RecordBatch:
    keys = np.sort(np.concatenate(sets) >> np.uint64(64 - KEY_BITS))
    change = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return pa.RecordBatch.from_arrays([pa.array(keys[change].view(np.int64)), pa.array(np.diff(np.append(change, len(keys))))], names=["key", "n"])


def list_entries(docs: DataFrame, frequent: tuple[np.ndarray, np.ndarray], percent: int) -> DataFrame:
    """The first shingles of every set, rare ones first, with their position in it: (token, node, size, position)."""
    keys, levels = frequent

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, likely = ByteHasher(_FOLD), np.zeros(1 << 20, dtype=bool)
        likely[keys >> np.uint64(KEY_BITS - 20)] = True
        seen = set()
        for batch in batches:
            chosen, nodes, sizes = [], [], []
            for tokens in shingle_sets(batch.column(0), hasher):
                node = _signature(tokens)
                if node in seen or not len(tokens):
                    continue
                seen.add(node)
                maybe = np.flatnonzero(likely[tokens >> np.uint64(44)])
                if len(maybe):
                    wanted = tokens[maybe] >> np.uint64(64 - KEY_BITS)
                    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                    rank = np.full(len(tokens), -1)
                    rank[maybe] = np.where(keys[at] == wanted, levels[at], -1)
                    tokens = tokens[np.argsort(rank, kind="stable")]
                chosen.append(tokens[:prefix_length(len(tokens), percent)])
                nodes.append(node)
                sizes.append(len(tokens))
            if chosen:
                lengths = [len(tokens) for tokens in chosen]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate(chosen).view(np.int64)), pa.array(np.repeat(nodes, lengths)), pa.array(np.repeat(sizes, lengths).astype(np.int32)),
                    pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in lengths]))], names=["token", "node", "size", "position"])

    return docs.select("text").mapInArrow(run, "token long, node long, size int, position int")


def can_share(size_a, size_b, position_a, position_b, percent: int):
    """Whether sets with a common shingle at these positions can still share enough.

    At most the shingles before the lower position and after it in the shorter rest are common too.
    """
    apart = position_a - position_b
    most = np.minimum(size_a - np.maximum(apart, 0), size_b - np.maximum(-apart, 0))
    return most >= needed_overlap(size_a, size_b, percent)


def read_lists(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs of entries up to ``BAND`` places apart in a list, and the entries of longer lists.

    Pair rows are (a, b, size_a, size_b, shared) with ``shared`` lists in common within a
    batch; ``in_long`` marks those that a long list adds, whose entries hold them too. Entry rows
    have a token, with the position in ``size_b``. Lists are sorted by size and position and read
    once, in batches that remember the last ``BAND`` + 1 entries; partners that size and
    position rule out are skipped.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, dtype=np.int64) for _ in range(5)]  # token, node, size, position in the set, place in the list
        for batch in batches:
            old = len(kept[0])
            token, node, size, position = (np.concatenate([a, column.to_numpy(zero_copy_only=False).astype(np.int64)]) for a, column in zip(kept, batch.columns))
            copies = np.zeros(len(token), dtype=bool)  # of one set, listed by several tasks
            copies[1:] = (token[1:] == token[:-1]) & (node[1:] == node[:-1])
            copies[:old] = False
            token, node, size, position = token[~copies], node[~copies], size[~copies], position[~copies]
            new = np.arange(len(token)) >= old
            starts = np.concatenate([[True], token[1:] != token[:-1]])[:len(token)]
            first = np.maximum.accumulate(np.where(starts, np.arange(len(token)), 0))
            place = np.arange(len(token)) - first
            if old:
                place += np.where(first == 0, kept[4][0], 0)
            pairs = []
            for step in range(1, BAND + 1):
                a = np.flatnonzero((token[step:] == token[:-step]) & new[step:] & can_share(size[:-step], size[step:], position[:-step], position[step:], percent))
                pairs.append(np.stack([node[a], node[a + step], size[a], size[a + step], place[a + step] > BAND]))
            pairs = np.concatenate(pairs, axis=1)
            swap = pairs[0] > pairs[1]
            pairs[:, swap] = pairs[:, swap][[1, 0, 3, 2, 4]]
            order = np.lexsort((pairs[4], pairs[1], pairs[0]))
            pairs = pairs[:, order]
            change = np.flatnonzero(np.concatenate([[True], (np.diff(pairs[[0, 1, 4]]) != 0).any(axis=0)])[:pairs.shape[1]])
            shared = np.diff(np.append(change, pairs.shape[1]))
            # the entry at place BAND + 1 shows that a list is long; it releases the entries before it
            long_list = new & (place > BAND)
            for at in np.flatnonzero(new & (place == BAND + 1)):
                long_list[at - BAND - 1:at] = True
            n, m, found = len(change), int(long_list.sum()), pairs[:, change]
            none = pa.nulls(m, pa.int64())
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(token[long_list])]), pa.concat_arrays([pa.array(found[0]), pa.array(node[long_list])]),
                pa.concat_arrays([pa.array(found[1]), none]), pa.concat_arrays([pa.array(found[2]), pa.array(size[long_list])]),
                pa.concat_arrays([pa.array(found[3]), pa.array(position[long_list])]), pa.concat_arrays([pa.array(shared), none]),
                pa.concat_arrays([pa.array(found[4] > 0), pa.nulls(m, pa.bool_())])],
                names=["token", "a", "b", "size_a", "size_b", "shared", "in_long"])
            kept = [values[-BAND - 1:] for values in (token, node, size, position, place)]

    return entries.repartition("token").sortWithinPartitions("token", "size", "position", "node").mapInArrow(
        run, "token long, a long, b long, size_a long, size_b long, shared long, in_long boolean")


def _promising(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs that share at least half of the listed shingles that similar sets must share.

    Similar sets share ``needed`` shingles, and at most the larger set's unlisted ones are
    missing from the lists. The other half may lie in the other kind of list, short or long.
    """
    needed = f"ceil({percent} * (size_a + size_b) / {100 + percent}) - ceil({percent} * greatest(size_a, size_b) / 100) + 1"
    return pairs.groupBy("a", "b", "size_a", "size_b").agg(F.sum("shared").alias("shared")).where(f"shared >= ceil(({needed}) / 2)")


def similar(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts reach the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ByteHasher(_FOLD)
        for batch in batches:
            keep = []
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                for x, y in zip(shingle_sets(part.column(2), hasher), shingle_sets(part.column(3), hasher)):
                    keep.append(len(np.intersect1d(x, y, assume_unique=True)) >= needed_overlap(len(x), len(y), percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left, right = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs whose sides are not yet in one group."""
    for side in ("a", "b"):
        pairs = pairs.join(groups.toDF(side, f"group_{side}"), side, "left")
    return pairs.where("coalesce(group_a, a) != coalesce(group_b, b)").drop("group_a", "group_b")


def _across(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets of different groups that meet in a list and that size and position allow.

    Lists are cut into blocks of similar sizes; only neighbouring blocks are read together.
    """
    width = math.log(100.001 / percent)
    entries = entries.withColumn("block", F.floor(F.log("size") / width))
    near = entries.withColumn("block", F.explode(F.array(F.col("block") - 1, "block", F.col("block") + 1)))
    pairs = entries.alias("l").join(near.alias("r"), F.expr(f"""
        l.token = r.token AND l.block = r.block AND l.node < r.node AND l.group != r.group
        AND least(l.size - greatest(l.position - r.position, 0), r.size - greatest(r.position - l.position, 0)) * {100 + percent}
            >= {percent} * (l.size + r.size)"""))
    return _promising(pairs.selectExpr("l.node a", "r.node b", "l.size size_a", "r.size size_b", "1L shared"), percent)


def link_similar_texts(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, the size of its shingle set, and the smallest id reachable over links.

    Two texts are linked when 100 times their common shingles are at least ``percent`` times
    all their shingles. NULL, empty and word-free texts are linked with nothing: their component
    is their own id. Rows with a NULL or repeated id are compared by their text like others;
    the smallest id of a component names it, NULL if it has none. ``text_hash`` (xxhash64) tells
    rows that share an id apart, and ``group`` is equal for linked rows, NULL for those without words.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    with temporary_tables(docs.sparkSession) as keep:
        sets = keep(summarise_sets(docs))
        groups = keep(_groups(docs, sets, percent))

    members = sets.join(groups, "node", "left").withColumn("group", F.when(F.col("size") > 0, F.coalesce("group", "node")))
    names = members.where("size > 0").groupBy("group").agg(F.min("id").alias("component_id"))
    return members.join(names, "group", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"), "text_hash", "group")


def _groups(docs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, group) of all linked sets."""
    found = stored(read_lists(list_entries(docs, frequent_shingles(docs), percent), percent))
    near = stored(_promising(found.where("token IS NULL"), percent))  # to link most sets early
    pairs = stored(_promising(found.where("token IS NULL AND NOT in_long"), percent))  # complete for short lists
    long_lists = found.where("token IS NOT NULL").select("token", F.col("a").alias("node"), F.col("size_a").alias("size"), F.col("size_b").alias("position"))

    nodes = near.select("a").union(near.select("b")).union(long_lists.select("node")).distinct().toDF("node")
    chosen = sets.where("size > 0").groupBy("node").agg(F.min(F.struct("text_hash", "id")).alias("row")).join(nodes, "node", "left_semi")
    chosen = bounded_broadcast(stored(chosen.select("node", F.col("row.text_hash").alias("hash"), F.col("row.id").alias("row_id"))), BROADCAST_IDS)
    texts = docs.join(chosen, (F.col("text_hash") == F.col("hash")) & F.col("id").eqNullSafe(F.col("row_id")))
    texts = stored(texts.groupBy("node").agg(F.first("text").alias("text")))

    best = near.groupBy("b").agg(F.max(F.struct("shared", "a")).alias("best")).select(F.col("best.a").alias("a"), "b")
    links = stored(similar(best, texts, percent))
    groups = stored(connected_components(links)).toDF("node", "group")

    entries = long_lists.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    mixed = stored(entries.join(entries.groupBy("token").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x != y"), "token", "left_semi"))
    more = similar(_apart(pairs.select("a", "b"), groups).union(_across(mixed, percent).select("a", "b")).distinct(), texts, percent)
    return connected_components(links.union(more)).toDF("node", "group")
