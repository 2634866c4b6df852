"""Removal of lines that repeat an earlier line, exactly or but for one word or character.

Near repeats are found by their deletion neighbourhood: every line emits, as hashed
keys, itself and each variant with one part left out. Parts are words, or characters in
lines of few words, which include those in scripts without blanks. Lines whose variants agree
at the same place differ by one replaced part, and a variant that equals a whole line by one
added part. Lines within one edit share their first or their second half, so lines that
share neither with any other emit nothing. All steps are grouped minima and joins on
hashes; no line's partners are enumerated against each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.expressions import let, xor, xor_before
from starloom.llm.storage import stored
from starloom.operators.joins import bounded_broadcast

#: Lines with fewer words are compared by character: one word is too much of them.
MIN_NEAR_WORDS = 8
#: Lines with fewer characters only count as repeats when they are equal, such as "Step 1" and "Step 2".
MIN_NEAR_CHARS = 8
BROADCAST_LINES = 1_000_000


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with a word: its place (id, tag, pos), its text with one space between words, and a hash of that."""
    text = F.col("text")
    uneven = F.contains(text, F.lit("  "))  # most texts have single spaces only, and are spared the pattern below
    for blank in "\t\x0b\f\r":
        uneven |= F.contains(text, F.lit(blank))
    even = F.when(uneven, F.regexp_replace(text, r"[\x20\x09\x0B-\x0D]+", " ")).otherwise(text)
    rows = docs.select("id", "tag", F.posexplode(F.split(even, "\n", -1)).alias("pos", "own"))
    return rows.select(F.struct("id", "tag", "pos").alias("place"), F.trim("own").alias("own")).where("own != ''").withColumn("line", F.xxhash64("own"))


def _n_words(own: Column) -> Column:
    return F.octet_length(own) - F.octet_length(F.replace(own, F.lit(" "), F.lit(""))) + 1


def _half_keys(own: Column) -> Column:
    """Hashes of the halves that a line shares with any line one edit away.

    A line is halved as it is and as if it were one part shorter.
    """
    def word_keys(n: Column) -> list[Column]:
        half = F.floor(n / 2).cast("int")
        return [F.xxhash64(F.lit("first"), half, F.call_function("substring_index", own, F.lit(" "), half)),
                F.xxhash64(F.lit("last"), n - half, F.call_function("substring_index", own, F.lit(" "), half - n))]

    def char_keys(n: Column) -> list[Column]:
        half = F.floor(n / 2).cast("int")
        return [F.xxhash64(F.lit("first characters"), half, F.substring(own, F.lit(1), half)),
                F.xxhash64(F.lit("last characters"), n - half, F.substring(own, half - n, n - half))]

    by_word = let(_n_words(own), lambda n: F.array(*word_keys(n), *word_keys(n - 1)))
    by_char = let(F.char_length(own), lambda n: F.array(*char_keys(n), *char_keys(n - 1)))
    return F.array_distinct(F.when(_n_words(own) >= MIN_NEAR_WORDS, by_word).when(F.char_length(own) >= MIN_NEAR_CHARS, by_char))


def _variants(w: Column, by_word: Column) -> Column:
    """(key, cut) of the whole line, with cut -1, and of the line without its part number ``cut``.

    A sequence's hash is the exclusive or of hashes of each part and its place; leaving a
    part out moves the later ones up by one. Keys of words and of characters differ.
    """
    here = F.transform(w, lambda x, j: F.xxhash64(x, j))
    moved = F.transform(w, lambda x, j: F.xxhash64(x, j - 1))
    key = lambda value, size: F.xxhash64(value, size, by_word)

    def cuts(f: Column, g: Column) -> Column:
        before = xor_before(F.zip_with(f, g, lambda a, b: a.bitwiseXOR(b)))
        whole = F.array(F.struct(key(xor(f), F.size(f)).alias("key"), F.lit(-1).alias("cut")))
        rest = let(xor(g), lambda all_moved: let(before, lambda b: F.transform(g, lambda x, i: F.struct(
            key(all_moved.bitwiseXOR(x).bitwiseXOR(F.get(b, i)), F.size(g) - 1).alias("key"), i.alias("cut")))))
        return F.concat(whole, rest)

    return let(here, lambda f: let(moved, lambda g: cuts(f, g)))


def _without(w: Column, cut: Column) -> Column:
    return F.when(cut < 0, w).otherwise(F.concat(F.slice(w, F.lit(1), F.greatest(cut, F.lit(0))), F.slice(w, F.greatest(cut, F.lit(0)) + 2, F.size(w))))


def near_repeats(lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """Distinct lines that are one edit away from an earlier line.

    ``lines`` has text and hash of every line, ``firsts`` the first place of each distinct one.
    """
    entries = stored(lines.select("line", F.explode(_half_keys(F.col("own"))).alias("half")))
    halves = entries.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a < b")
    likely = stored(entries.join(halves, "half", "left_semi").select("line").distinct().join(firsts, "line"))
    bounded = bounded_broadcast(likely.withColumnRenamed("line", "wanted"), BROADCAST_LINES)
    found = lines.join(bounded, F.expr("line = wanted AND place = first")).groupBy("line").agg(F.first("place").alias("place"), F.first("own").alias("own"))
    by_word = _n_words(F.col("own")) >= MIN_NEAR_WORDS
    texts = stored(found.select("line", "place", by_word.alias("by_word"), F.when(by_word, F.split("own", " ")).otherwise(F.split("own", "")).alias("parts")))

    variants = stored(texts.select("line", F.explode(_variants(F.col("parts"), F.col("by_word"))).alias("v")).select("line", "v.key", "v.cut"))
    shared = variants.groupBy("key").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a < b").select("key")
    met = stored(variants.join(shared, "key", "left_semi").join(texts.select("line", "place"), "line"))
    cut, whole = met.where("cut >= 0"), met.where("cut < 0").selectExpr("key", "line AS whole", "place AS whole_place")

    replaced = cut.join(cut.groupBy("key", "cut").agg(F.min(F.struct("place", "line")).alias("e")), ["key", "cut"]).where("place > e.place").selectExpr(
        "line AS later", "cut AS later_cut", "e.line AS earlier", "cut AS earlier_cut")
    added = cut.join(whole, "key").selectExpr(
        "if(place > whole_place, line, whole) AS later", "if(place > whole_place, cut, -1) AS later_cut",
        "if(place > whole_place, whole, line) AS earlier", "if(place > whole_place, -1, cut) AS earlier_cut")
    pairs = replaced.union(added).dropDuplicates(["later", "earlier"])
    left = texts.select(F.col("line").alias("later"), F.struct("by_word", "parts").alias("later_own"))
    right = texts.select(F.col("line").alias("earlier"), F.struct("by_word", "parts").alias("earlier_own"))
    return pairs.join(left, "later").join(right, "earlier").where(
        (F.col("later_own.by_word") == F.col("earlier_own.by_word")) & (
            _without(F.col("later_own.parts"), F.col("later_cut")) == _without(F.col("earlier_own.parts"), F.col("earlier_cut")))).select(F.col("later").alias("line")).distinct()


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` with the remaining text, and n_lines and n_removed in place of any columns so named.

    Documents are in order of id, NULL first, and lines in order within them; of equal
    lines the first stays. A line of 8 words or more also goes if an earlier such line differs by
    one word, and a line of fewer words but 8 characters or more if an earlier such line
    differs by one character, whether or not the earlier one stays itself. Blanks between words do not count; lines without a word always
    stay. NULL texts stay NULL. Rows that share an id and a text get the same result.
    """
    keyed = docs.withColumns({"_id": F.col(id_col), "_tag": F.xxhash64(text_col)})
    lines = _lines(keyed.select(F.col("_id").alias("id"), F.col("_tag").alias("tag"), F.col(text_col).alias("text")))
    places = stored(lines.select("place", "line"))
    firsts = stored(places.groupBy("line").agg(F.min("place").alias("first")))
    near = stored(near_repeats(lines, firsts))
    decided = firsts.join(near.withColumn("near", F.lit(True)), "line", "left")
    gone = stored(places.join(decided, "line").where("near OR place != first").groupBy(
        F.col("place.id").alias("gone_id"), F.col("place.tag").alias("gone_tag")).agg(F.collect_set("place.pos").alias("_gone")))
    rows = keyed.join(gone, F.col("_id").eqNullSafe(F.col("gone_id")) & (F.col("_tag") == F.col("gone_tag")), "left")
    split = F.split(text_col, "\n", -1)
    rest = let(split, lambda own: F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(own) - 1), "_gone"), lambda i: F.get(own, i)), "\n"))
    return rows.select(*[F.when(F.col("_gone").isNull(), F.col(c)).otherwise(rest).alias(c) if c == text_col else F.col(c) for c in docs.columns if c not in ("n_lines", "n_removed")],
                       F.when(F.col(text_col).isNull(), F.lit(0)).otherwise(F.size(split)).cast("long").alias("n_lines"),
                       F.when(F.col("_gone").isNull(), F.lit(0)).otherwise(F.size("_gone")).cast("long").alias("n_removed"))
