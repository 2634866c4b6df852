"""Phrases whose words occur together far more often than each alone, with exact counts.

Counting follows dynamic itemset counting. The corpus is dealt into shards that are scanned
in a cycle. Words are counted from the start. A longer phrase is counted from the scan after
both its shorter parts have reached the threshold, through one full cycle, so that each
shard adds to it once. Scans end when no phrase is left to count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.storage import stored
from starloom.llm.text_arrays import ByteHasher, mix, text_slices, word_bounds

#: Parts of the corpus in a cycle; each scan of one adds up all counts so far.
SHARDS = 2
#: Bytes of text whose phrases are counted together before they leave a task.
COUNTED_BYTES = 1 << 22
#: Phrases share this many marks (a byte each, sent to all tasks) of the scan that made them countable.
MARKS = 1 << 22
_SEGMENT = 1 << 12
_NEVER = 255
_MOST_WORDS = 3
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[*b".,;:!?\n\x0b\x0c\r \t"]] = False
_IS_BREAK = np.zeros(256, dtype=bool)
_IS_BREAK[[*b".,;:!?\n\x0b\x0c\r"]] = True
_COUNTS = "lang string, size int, a long, b long, c long, word string, n long"


def _key(lang: np.ndarray, parts: list[np.ndarray]) -> np.ndarray:
    """One hash per phrase and language."""
    key = lang
    for part in parts:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + part)
    return key


def count_shard(docs: DataFrame, marks: np.ndarray, scan: int, counted: range) -> DataFrame:
    """How often each countable phrase of the given sizes occurs in one shard; words are told by their hashes.

    ``marks`` holds, per mark, the scan at whose end it was reached. Phrases of one word carry the word itself.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ByteHasher(_FOLD)
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            names, codes = langs.dictionary.to_pylist(), np.asarray(langs.indices)
            salts = np.array([hash_text(name) for name in names], dtype=np.uint64)
            for texts in text_slices(batch.column(1), COUNTED_BYTES):
                start, end, first = word_bounds(texts, _IS_WORD)
                if not len(start):
                    continue
                words = hasher.ranges(hasher.prefix(texts.data), start, end)
                doc = np.repeat(np.arange(len(texts)), np.diff(first))
                code = codes[texts.first + doc]
                breaks = np.concatenate([[0], np.cumsum(_IS_BREAK[texts.data])])[start] + doc  # equal within a piece
                parts = [words]
                for size in range(1, _MOST_WORDS + 1):
                    count = len(words) - size + 1
                    if count <= 0:
                        break
                    inside = breaks[size - 1:] == breaks[:count]
                    parts = [words[i:i + count] for i in range(size)]
                    salt = salts[code[:count]]
                    if size > 1 and size in counted:
                        since = np.maximum(marks[_key(salt, parts[:-1]) % np.uint64(MARKS)], marks[_key(salt, parts[1:]) % np.uint64(MARKS)]).astype(int)
                        inside &= (since < scan) & (scan <= since + SHARDS)
                    if size not in counted:
                        continue
                    places = np.flatnonzero(inside)
                    keys = _key(salt[places], [part[places] for part in parts])
                    order = np.argsort(keys, kind="stable")
                    edge = np.flatnonzero(np.concatenate([[True], keys[order[1:]] != keys[order[:-1]]])) if len(keys) else order
                    one = places[order[edge]]
                    number = np.diff(np.append(edge, len(keys)))
                    hashes = [pa.array(part[one].view(np.int64)) for part in parts] + [pa.array(np.zeros(len(one), dtype=np.int64))] * (3 - size)
                    text = texts.data
                    word = [_FOLD[text[a:b]].tobytes().decode() for a, b in zip(start[one].tolist(), end[one].tolist())] if size == 1 else [None] * len(one)
                    yield pa.RecordBatch.from_arrays(
                        [pa.DictionaryArray.from_arrays(pa.array(code[one]), langs.dictionary).cast(pa.string()), pa.array(np.full(len(one), size, dtype=np.int32)),
                         *hashes, pa.array(word, pa.string()), pa.array(number)], names=[f.split()[0] for f in _COUNTS.split(", ")])

    found = docs.select("lang", "text").mapInArrow(run, _COUNTS)
    return found.groupBy("lang", "size", "a", "b", "c", "word").agg(F.sum("n").alias("n"))


def hash_text(text: str) -> int:
    """A 64-bit hash of a short name, the same in every process."""
    return int.from_bytes(text.encode()[:64].ljust(8, b"\0"), "little") * 0x9E3779B97F4A7C15 % (1 << 64)


def reached_marks(phrases: DataFrame) -> list[tuple[int, list[int]]]:
    """Which marks belong to the given phrases, as places within each segment of marks; at most MARKS numbers."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).dictionary_encode()
            salt = np.array([hash_text(name) for name in names.dictionary.to_pylist()], dtype=np.uint64)[np.asarray(names.indices)]
            size = np.asarray(batch.column(1))
            a, b = (np.asarray(batch.column(i)).view(np.uint64) for i in (2, 3))
            key = np.where(size == 1, _key(salt, [a]), _key(salt, [a, b])) % np.uint64(MARKS)
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(key).astype(np.int64))], names=["mark"])

    marks = phrases.select("lang", "size", "a", "b").mapInArrow(places, "mark long").distinct()
    segments = marks.groupBy((F.col("mark") / _SEGMENT).cast("int").alias("segment")).agg(F.collect_set((F.col("mark") % _SEGMENT).cast("int")).alias("places"))
    return stored(segments).collect()  # written first, which frees the shuffled counts at once


def count_phrases(docs: DataFrame, threshold: int) -> DataFrame:
    """(lang, size, a, b, c, word, n) of the phrases of 1 to 3 words; exact for those that occur ``threshold`` times.

    ``docs`` has columns lang and text. Of rarer phrases, some are missing or counted in part.
    """
    shard = F.pmod(F.xxhash64("text"), F.lit(SHARDS))
    marks, tables, scan = np.full(MARKS, _NEVER, dtype=np.uint8), [], 0
    last = SHARDS  # the scan that completes the youngest countable phrase
    while scan < last:
        scan += 1
        counted = range(-(-scan // SHARDS), _MOST_WORDS + 1)  # each size is complete one cycle after the one below
        found = stored(count_shard(docs.where(shard == scan % SHARDS), marks, scan, counted))
        tables.append(found)
        known = tables[0]
        for more in tables[1:]:
            known = known.unionByName(more)
        total = known.groupBy("lang", "size", "a", "b", "c", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= threshold)
        if counted[0] == _MOST_WORDS:
            continue  # only the longest phrases are still counted, and no others wait for those
        for segment, places in reached_marks(total.where(F.col("size") < _MOST_WORDS)):
            here = marks[segment * _SEGMENT:(segment + 1) * _SEGMENT]
            fresh = np.array(places)[here[places] == _NEVER]
            here[fresh] = scan
            if len(fresh):
                last = scan + SHARDS
    return stored(total)


def collocations(docs: DataFrame, threshold: int = 10, contained_percent: int = 50, best: int = 2000,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Each language's ``best`` phrases of 2 or 3 words, by how much more often their parts meet than chance.

    With a the phrase's count and l, r those of its two parts, the score is a * a / (l * r) in
    millionths, rounded down, at the cut where it is lowest. Phrases that a longer one contains in
    ``contained_percent`` of their cases are left out. Words end at blanks, and phrases at
    punctuation and line breaks; only A to Z count as their lower case.

    A NULL language is "und"; a NULL text has no words. Repeated rows count each time.
    Columns besides the two are ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counts = count_phrases(texts, threshold)
    return rank_phrases(counts, count_words(texts), contained_percent, best)


def count_words(texts: DataFrame) -> DataFrame:
    """(lang, total): all word occurrences of each language."""
    found = F.size(F.array_remove(F.split("text", r"[.,;:!?\x0A-\x0D\x20\x09]+"), ""))
    return texts.groupBy("lang").agg(F.sum(found.cast("long")).alias("total"))


def _part(counts: DataFrame, size: int, keys: dict[str, str], name: str) -> DataFrame:
    """Counts of the phrases of ``size`` words, with their hash columns renamed for a join."""
    part = counts.where(F.col("size") == size)
    return part.select("lang", *(F.col(old).alias(new) for old, new in keys.items()), F.col("n").alias(name))


def rank_phrases(counts: DataFrame, totals: DataFrame, contained_percent: int, best: int) -> DataFrame:
    """Scores, filters and ranks counted phrases."""
    on = lambda *keys: ["lang", *keys]
    words = lambda key, name: _part(counts, 1, {"a": key}, name)
    spelled = lambda key: counts.where("size = 1").select("lang", F.col("a").alias(key), F.col("word").alias(f"word_{key}"), F.col("n").alias(f"n_{key}"))
    triples = _part(counts, 3, {"a": "a", "b": "b", "c": "c"}, "n")
    longer = triples.select("lang", "a", "b", "n").union(triples.select("lang", F.col("b"), F.col("c"), "n"))
    longer = longer.groupBy("lang", "a", "b").agg(F.max("n").alias("longer"))

    pairs = (_part(counts, 2, {"a": "a", "b": "b"}, "n").join(longer, on("a", "b"), "left")
             .where(F.coalesce(100 * F.col("longer") < contained_percent * F.col("n"), F.lit(True)))
             .join(spelled("a"), on("a")).join(spelled("b"), on("b"))
             .select("lang", F.concat_ws(" ", "word_a", "word_b").alias("phrase"), "n", F.array(F.struct(F.col("n_a").alias("l"), F.col("n_b").alias("r"))).alias("cuts")))
    threes = (triples.join(_part(counts, 2, {"a": "a", "b": "b"}, "n_ab"), on("a", "b")).join(_part(counts, 2, {"a": "b", "b": "c"}, "n_bc"), on("b", "c"))
              .join(spelled("a"), on("a")).join(spelled("b"), on("b")).join(spelled("c"), on("c"))
              .select("lang", F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"), "n",
                      F.array(F.struct(F.col("n_a").alias("l"), F.col("n_bc").alias("r")), F.struct(F.col("n_ab").alias("l"), F.col("n_c").alias("r"))).alias("cuts")))

    def score(count: Column, cut: Column) -> Column:
        whole = lambda value: value.cast("decimal(18,0)")
        return F.call_function("div", whole(count) * whole(count) * F.lit(1_000_000).cast("decimal(7,0)"), whole(cut["l"]) * whole(cut["r"]))

    scored = pairs.union(threes).withColumn("cut", F.array_min(F.transform("cuts", lambda cut, i: F.struct(
        score(F.col("n"), cut).alias("score"), i.alias("k"), cut["l"].alias("l"), cut["r"].alias("r")))))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (scored.select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best))
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
