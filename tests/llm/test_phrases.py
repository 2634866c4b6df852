"""Ranked phrases against direct counts of all phrases in memory."""

import random
import re
from collections import Counter

import pytest

from starloom.llm import phrases

SCHEMA = "text string, lang string, n int, rank string"


def brute_force(rows, threshold, best=2000):
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = [w for w in re.split(r"[ \t]+", piece) if w]
            total[lang] += len(words)
            for size in (1, 2, 3):
                counts.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    out = {}
    inside = Counter()
    for key, n in counts.items():
        if len(key) == 4 and n >= threshold:
            for part in ((key[0], *key[1:3]), (key[0], *key[2:])):
                inside[part] = max(inside[part], n)
    for (lang, *words), a in counts.items():
        if len(words) > 1 and a >= threshold and not (inside[lang, *words] and 100 * inside[lang, *words] >= 50 * a):
            cuts = [(10 ** 6 * a * a // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[lang, *words[:k]], counts[lang, *words[k:]]))
    return sorted((lang, rank, phrase.decode(), -a, l, r, total[lang], -score)
                  for lang, found in out.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:best], 1))


def sample_rows():
    rng = random.Random(4)
    words = ["New", "york", "é", "Δ", "a", "b", "c", "rare"] + [f"w{i}" for i in range(30)]
    fixed = ["New York city", "new york", "black hole", "a b c"]
    def text():
        return "".join(rng.choice([*fixed, *words]) + rng.choice(["  ", " ", " ", "\t", ", ", "\n", "."]) for _ in range(rng.randrange(40)))
    rows = [(text(), rng.choice(["en", "de", None])) for _ in range(300)]
    return rows + [(None, "en"), ("", None), ("only", "xx"), ("a b c " * 3000, "en"), rows[0], rows[0], (" ,., ", "yy")]


@pytest.mark.parametrize("threshold", [2, 10])
def test_equals_direct_counts(spark, threshold):
    rows = sample_rows()
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA).repartition(3)
    got = phrases.collocations(docs, threshold, best=50)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, threshold, 50)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
