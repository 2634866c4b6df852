"""Counts against plain Python, binomial tails against exact sums, and the guarantee on labelled documents."""

import random
import re
from fractions import Fraction
from math import comb

from pyspark.sql import functions as F

from starloom.llm import quality_rules


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    hit = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


def test_counts_equal_plain_python(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "one", "a b c d e", "a " * 40, "é€ x\x0by\x0cz |<>| ok", "l\nl\n l\n\nl"]
    for _ in range(60):
        words = [rng.choice(["a", "bé", "c,", "#d", "**"]) for _ in range(rng.choice([4, 12, 80, 1100]))]
        texts.append("".join(w + rng.choice([" ", "  ", "\n", "\t"]) for w in words))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_lines string")
    got = {r.doc_id: r for r in quality_rules.measure(docs.drop("n_lines")).collect()}
    for i, text in enumerate(texts):
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts(text), repr(text)[:80]


def test_runs_of_a_very_long_text_do_not_match_by_chance(spark):
    docs = spark.range(1).select(F.array_join(F.transform(F.sequence(F.lit(1), F.lit(600_000)), lambda i: i.cast("string")), " ").alias("text"))
    twice = docs.select(F.concat("text", F.lit(" 7 8 9 10 11 12")).alias("text"))
    assert [r.n_repeat_words for r in quality_rules.measure(docs.union(twice)).collect()] == [0, 12]


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10, 0.1), (3, 100, 0.05), (0, 1550, 0.004), (40, 6000, 0.01), (7, 8, 0.9)]
    rows = spark.createDataFrame([tuple(map(float, c)) for c in cases], "x double, n double, a double")
    got = [r[0] for r in rows.select(quality_rules.binomial_tail(F.col("x"), F.col("n"), F.col("a"))).collect()]
    for (x, n, a), value in zip(cases, got):
        rate = Fraction(a)
        want = float(sum(comb(n, k) * rate ** k * (1 - rate) ** (n - k) for k in range(x + 1))) if x < n * a else 1.0
        assert abs(value - want) < 1e-8 * max(want, 1e-300) + 1e-300


def test_only_safe_cutoffs_are_used(spark):
    rng = random.Random(2)
    prose = lambda: " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(30))
    rows = [(i, prose(), "en") for i in range(900)] + [(i, prose().replace(" ", "*** "), "en") for i in range(900, 950)]
    rows += [(i, prose().replace(" ", " ### "), "fr") for i in range(950, 1900)]  # here symbols are usual in good documents
    rows += [(1900, prose().replace(" ", "*** "), None), (None, prose(), "en"), (1901, None, "en"), (1901, "short", "en")]
    labels = [(i, int(not 900 <= i < 950)) for i in range(1900)] + [(5, None)]
    got = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string"),
                              spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    kept = {r.doc_id: r.kept for r in got}
    assert len(got) == len(rows)
    assert not any(kept[i] for i in range(900, 950)) and all(kept[i] for i in [*range(900), *range(950, 1901), None])
    assert all(r.base_failed and not r.kept for r in got if r.doc_id == 1901)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert quality_rules.judge(docs, spark.createDataFrame([], "doc_id long, quality int")).count() == 0


def test_small_strata_are_certified_together(spark):
    rng = random.Random(3)
    prose = lambda: " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(30))
    rows = [(i, prose(), ("en", "de", "fr", "es")[i % 4 if i < 160 else 0]) for i in range(300)]  # 180 in English, 40 in each other language
    rows += [(i, prose().replace(" ", "*** "), ("en", "de", "fr", "es", "it")[i % 5]) for i in range(300, 320)]
    got = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string"),
                              spark.createDataFrame([(i, 1) for i in range(300)], "doc_id long, quality int")).collect()
    # nothing is known about good documents in Italian
    assert {r.doc_id for r in got if r.kept} == {*range(300), *[i for i in range(300, 320) if i % 5 == 4]}


def test_an_unsuitable_rule_does_not_hold_up_the_others(spark):
    rng = random.Random(5)
    prose = lambda: " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(30))
    rows = [(i, prose().replace(" ", " ######## "), "en") for i in range(400)]  # symbols are usual here
    rows += [(i, prose().replace("w", "W" * 60), "en") for i in range(400, 410)]
    got = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string"),
                              spark.createDataFrame([(i, 1) for i in range(200)], "doc_id long, quality int")).collect()
    assert {r.doc_id for r in got if r.kept} == set(range(400))
