"""Document quality rules with cutoffs that provably spare good documents.

Each rule scores a document, the higher the worse, and rejects from a cutoff on. Cutoffs
come from documents with a quality label: per stratum (language), the cutoffs of all rules
are added one by one to a joint setting, and a setting stands if an exact binomial test
shows that it rejects less than the allowed rate of good documents. A sequence of tests
that stops at the first failure needs no correction; the level is corrected by the number
of sequences. Strata with too few labels for a test of their own are tested as one.
Everything is a column expression or a grouped aggregate.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.expressions import let, total, words
from starloom.llm.storage import stored
from starloom.operators.joins import bounded_broadcast

WINDOW = 5
PACKED_WORDS = 1 << 15
MIN_WORDS = 10
#: Share of good documents that all rules together may reject, and the chance that any stratum's cutoffs break this.
MAX_FALSE_REJECTION, RISK = 0.05, 0.05
#: Scores and their cutoffs, mildest first.
RULES = {
    "symbols": ("n_symbols / greatest(word_chars, 1)", (0.5, 0.3, 0.2, 0.15, 0.1, 0.07, 0.05)),
    "capitals": ("n_capitals / greatest(word_chars, 1)", (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3)),
    "repeated_words": ("n_repeat_words / greatest(n_words, 1)", (0.18, 0.15, 0.12, 0.1)),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 1)", (0.8, 0.6, 0.5, 0.4, 0.3)),
    "long_words": ("word_chars / greatest(n_words, 1)", (50.0, 30.0, 20.0, 15.0)),
}
MAX_STRATA = 100_000


def repeated_words(hashes: Column) -> Column:
    """Words that lie in a run of five words found twice or more, from the hash of each word.

    Runs are sorted by hash. Up to ``PACKED_WORDS`` words, hash and place share one number, which sorts
    faster; the fewer words, the more bits the hash keeps. Longer texts keep the whole hash beside the place.
    """
    def run_hash(words_: Column, i: Column) -> Column:
        return F.xxhash64(*[F.get(words_, i + k) for k in range(WINDOW)])

    def starts(words_: Column) -> Column:
        return F.sequence(F.lit(0), F.size(words_) - WINDOW)

    def twice(runs: Column, same: Callable[[Column, Column], Column]) -> Column:
        equal = lambda x, y: F.coalesce(same(x, y), F.lit(False))
        return F.filter(runs, lambda x, i: equal(x, F.get(runs, i + 1)) | equal(x, F.get(runs, i - 1)))

    def packed(words_: Column, keep: Column) -> Column:
        runs = F.array_sort(F.transform(starts(words_), lambda i: run_hash(words_, i).bitwiseAND(F.bitwise_not(keep)).bitwiseOR(i.cast("long"))))
        same = lambda x, y: x.bitwiseXOR(y).bitwiseAND(F.bitwise_not(keep)) == 0
        return let(runs, lambda own: F.array_sort(F.transform(twice(own, same), lambda x: x.bitwiseAND(keep))))

    def whole(words_: Column) -> Column:
        runs = F.sort_array(F.transform(starts(words_), lambda i: F.struct(run_hash(words_, i).alias("hash"), i.cast("long").alias("place"))))
        return let(runs, lambda own: F.array_sort(F.transform(twice(own, lambda x, y: x["hash"] == y["hash"]), lambda x: x["place"])))

    def covered(places: Column) -> Column:
        return total(F.transform(places, lambda x, i: F.least(F.lit(WINDOW).cast("long"), F.coalesce(F.get(places, i + 1) - x, F.lit(WINDOW)))))

    keep = F.when(F.size(hashes) < 1 << 10, F.lit((1 << 10) - 1)).otherwise(F.lit(PACKED_WORDS - 1)).cast("long")
    places = F.when(F.size(hashes) <= PACKED_WORDS, let(keep, lambda k: packed(hashes, k))).otherwise(whole(hashes))
    return F.when(F.size(hashes) < WINDOW, F.lit(0).cast("long")).otherwise(let(places, covered))


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds the counts that the rules use; NULL and empty texts count nothing."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    without = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    counts = let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        let(F.transform(w, lambda x: F.xxhash64(x)), repeated_words).alias("n_repeat_words")))
    line_counts = let(lines, lambda found: F.struct(F.size(found).cast("long").alias("n_lines"), (
        F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines")))
    return docs.withColumns({"_words": counts, "_lines": line_counts, "n_symbols": without(r"[#*$%&|<>]+").cast("long"),
                             "n_capitals": without("[A-Z]+").cast("long")}).select("*", "_words.*", "_lines.*").drop("_words", "_lines")


def _log_factorial(n: Column) -> Column:
    """Stirling's series for n + 9, brought back by the factors in between."""
    z = n + 9.0
    series = (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z ** 3) + 1 / (1260 * z ** 5)
    for k in range(1, 9):
        series = series - F.log(n + k)
    return series


def binomial_tail(hits: Column, trials: Column, rate: Column) -> Column:
    """Chance of at most ``hits`` in ``trials`` at the given rate; 1 where hits exceed the expected number.

    Adds the terms from ``hits`` down; they shrink so fast that a few deviations' worth is all of them.
    """
    top = F.exp(_log_factorial(trials) - _log_factorial(hits) - _log_factorial(trials - hits) + hits * F.log(rate) + (trials - hits) * F.log(1 - rate))
    steps = F.least(hits, 50 + F.ceil(40 * F.sqrt(trials * rate)))
    start = F.struct(top.alias("term"), top.alias("sum"))

    def add(state: Column, i: Column) -> Column:
        k = hits - i
        term = state["term"] * (k + 1) / (trials - k) * (1 - rate) / rate
        return F.struct(term.alias("term"), (state["sum"] + term).alias("sum"))

    terms = F.when(steps >= 1, F.sequence(F.lit(1).cast("long"), steps.cast("long"))).otherwise(F.array().cast("array<bigint>"))
    return F.when(hits >= trials * rate, F.lit(1.0)).otherwise(F.aggregate(terms, start, add, lambda state: state["sum"]))


def _pooled(sizes: DataFrame, max_false_rejection: float, risk: float) -> DataFrame:
    """(stratum, pool, level): small strata share the pool NULL; ``level`` is the risk that each pool's tests may take.

    A stratum is small if its good documents could not pass the test even with none rejected.
    Only their number decides, never their scores.
    """
    everywhere = Window.partitionBy()
    needed = F.log(risk / F.count("*").over(everywhere)) / math.log(1 - max_false_rejection)
    pools = sizes.withColumn("pool", F.when(F.col("n") >= needed, F.col("stratum")))
    tests = F.count("pool").over(everywhere) + F.max(F.col("pool").isNull().cast("int")).over(everywhere)
    return pools.select("stratum", "pool", (risk / tests).alias("level"))


def certified_cutoffs(scored: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION, risk: float = RISK) -> DataFrame:
    """(stratum, cutoffs): per stratum an array with a cutoff per rule, NULL where no cutoff is safe.

    ``scored`` has the stratum, the array of scores, and whether the document is labelled good.
    The other documents set the order in which cutoffs are added: those that reject few
    come first, so a rule that does not suit a stratum holds up no other. As they take no part in the
    tests, the order leaves these valid. Strata without a good document are left out.
    """
    grid = F.array(*[F.array(*map(F.lit, cutoffs)) for _, cutoffs in RULES.values()])
    # per rule, the first cutoff that rejects the document; the number of cutoffs if none does
    first = F.zip_with("scores", grid, lambda score, own: F.size(F.filter(own, lambda c: ~F.coalesce(score >= c, F.lit(False)))))
    counts = stored(scored.select("stratum", "good", first.alias("first")).groupBy("stratum", "good", "first").agg(F.count("*").alias("n")))
    pools = _pooled(counts.where("good").groupBy("stratum").agg(F.sum("n").alias("n")), max_false_rejection, risk)
    pools = bounded_broadcast(stored(pools), MAX_STRATA)
    seen = counts.join(pools, "stratum").groupBy("pool", "level", "good", "first").agg(F.sum("n").alias("n")).groupBy("pool", "level").agg(
        F.collect_list(F.struct("good", "first", "n")).alias("seen"))

    steps = F.array(*[F.struct(F.lit(step).alias("step"), F.lit(rule).alias("rule"), F.lit(cutoff).alias("cutoff"))
                      for rule, (_, cutoffs) in enumerate(RULES.values()) for step, cutoff in enumerate(cutoffs)])
    rejects = lambda x, s: F.get(x["first"], s["rule"]) <= s["step"]
    count = lambda found: total(F.transform(found, lambda x: x["n"]))
    others, good = F.filter("seen", lambda x: ~x["good"]), F.filter("seen", lambda x: x["good"])
    order = F.array_sort(F.transform(steps, lambda s: F.struct(
        count(F.filter("others", lambda x: rejects(x, s))).alias("n"), s["step"].alias("step"), s["rule"].alias("rule"), s["cutoff"].alias("cutoff"))))
    tried = seen.select("pool", "level", others.alias("others"), good.alias("tested")).select(
        "pool", "level", "tested", count(F.col("tested")).alias("trials"), order.alias("order")).select("*", F.posexplode("order").alias("place", "last"))
    hits = count(F.filter("tested", lambda x: F.exists(F.slice("order", F.lit(1), F.col("place") + 1), lambda s: rejects(x, s))))
    tested = tried.select("pool", "level", "place", "last", "trials", hits.alias("hits")).withColumn(
        "safe", binomial_tail(F.col("hits").cast("double"), F.col("trials").cast("double"), F.lit(max_false_rejection)) <= F.col("level"))
    so_far = Window.partitionBy("pool").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    chosen = tested.withColumn("safe", F.min("safe").over(so_far)).groupBy("pool").agg(F.array(*[
        F.min(F.when(F.col("safe") & (F.col("last.rule") == rule), F.col("last.cutoff"))) for rule in range(len(RULES))]).alias("cutoffs"))
    return pools.join(chosen.withColumnRenamed("pool", "_pool"), F.col("pool").eqNullSafe(F.col("_pool"))).select("stratum", "cutoffs")


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang",
          quality_col: str = "quality") -> DataFrame:
    """Per row: its id, the counts, ``base_failed`` (too short or too repetitive) and ``kept``.

    NULL and empty texts fail for having no words. Rows with a NULL stratum form one of
    their own. Documents whose label is 1 are good; unlabelled ones and NULL labels teach
    nothing. Repeated rows and NULL ids are judged alike. ``text_hash`` tells rows of one id apart.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(stratum_col).cast("string").alias("stratum"))
    # stored once: the counts are needed for the cutoffs and for the verdicts
    measured = stored(measure(rows).withColumn("text_hash", F.xxhash64("text")).drop("text"))
    measured = measured.withColumn("base_failed", F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > 20 * n_words")).withColumn(
        "scores", F.array(*[F.expr(score).cast("double") for score, _ in RULES.values()])).withColumn("stratum", F.coalesce("stratum", F.lit("")))
    good = labels.where(F.col(quality_col) == 1).select(F.col(id_col).alias("id"), F.lit(True).alias("good")).distinct()
    cutoffs = stored(certified_cutoffs(measured.where(~F.col("base_failed")).join(good, "id", "left").select(
        "stratum", "scores", F.coalesce("good", F.lit(False)).alias("good"))))
    rejected = F.exists(F.arrays_zip("scores", "cutoffs"), lambda x: F.coalesce(x["scores"] >= x["cutoffs"], F.lit(False)))
    judged = measured.join(bounded_broadcast(cutoffs, MAX_STRATA), "stratum", "left")
    return judged.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & ~F.coalesce(rejected, F.lit(False))).alias("kept"), "text_hash")
