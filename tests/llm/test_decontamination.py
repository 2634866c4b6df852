"""Benchmark windows found in documents against a direct search."""

import random
import re

import pytest

from starloom.llm import decontamination


def words_of(text):
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def brute_force(text, items):
    words, hit, found = words_of(text), set(), set()
    for name, item in items:
        own = words_of(item)
        for i in range(max(len(own) - 13, 0) + 1 if own else 0):
            window = own[i:i + 13]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(name))
    return len(words), len(hit), sorted(found)


def sample_rows():
    rng = random.Random(3)
    def text(n, vocabulary):
        return " ".join(rng.choice(vocabulary) for _ in range(n))
    common = ["the", "of", "Añb", "c3"]
    items = [(i, text(rng.choice([5, 13, 14, 40]), common)) for i in range(6)] + [(6, None), (6, "--"), (1, text(20, common))]
    docs = [(0, None), (1, ""), (2, "..."), (None, items[0][1]), (4, text(3000, common)), (4, text(3000, common))]
    for i in range(5, 60):
        parts = [text(rng.randrange(30), common + ["other", "x"]), rng.choice(items)[1] or "", text(5, ["end"])]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(parts).upper() if i % 3 else " ".join(parts)))
    return docs, items


@pytest.mark.parametrize("block_chars", [decontamination.BLOCK_CHARS, 300])
def test_hits_equal_a_direct_search(spark, monkeypatch, block_chars):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    docs, items = sample_rows()
    got = decontamination.find_benchmark_text(
        spark.createDataFrame([(i, t, "kept out") for i, t in docs], "doc_id long, text string, spans string"),
        spark.createDataFrame(items, "item_id long, text string")).collect()
    key = lambda row: (str(row[0]), *map(str, row[1:]))
    want = [(i, *brute_force(t, items)) for i, t in docs]
    assert sorted([(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got], key=key) == sorted(want, key=key)
    assert all(sum(r.spans[1::2]) - sum(r.spans[::2]) == r.n_hit and r.n_items == len(r["items"]) for r in got)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_benchmark_text(docs, items).first().n_hit == 0
    assert decontamination.find_benchmark_text(docs.limit(0), items).count() == 0
