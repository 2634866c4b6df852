"""Components of similar texts against comparing every pair."""

import random
import re

from starloom.llm import jaccard_join


def shingles(text):
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute_force(rows):
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= 80 * len(x | sets[j]):
                group[root(i)] = root(j)
    least = {}
    for i, (name, _) in enumerate(rows):
        least[root(i)] = min(least.get(root(i), name), name)
    return sorted((name, len(sets[i]), least[root(i)]) for i, (name, _) in enumerate(rows))


def sample_rows():
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefgh") * rng.randrange(1, 9)
    passage = [word() for _ in range(30)]
    rows = [None, "", " \n", "One two", "one\ttwo", "a b c d e", "a b c d e", "x", "x" * 5000]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([8, 60, 120]))]
        for _ in range(rng.choice([1, 2, 5, 25])):  # more copies than are paired in one reading
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy[:len(copy) - rng.randrange(3)]))
    rows += [" ".join([word() for _ in range(25)] + passage) for _ in range(30)]
    rng.shuffle(rows)
    return list(enumerate(rows))


def test_components_equal_all_pairs(spark):
    rows = sample_rows()
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, node int").repartition(3)
    got = jaccard_join.link_similar_texts(docs).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == brute_force(rows)


def test_empty_table(spark):
    assert jaccard_join.link_similar_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_without_or_with_shared_ids(spark):
    """Made-up texts: near copies are linked whatever their ids, and texts that share an id stay apart."""
    first = " ".join(f"w{i}" for i in range(60))
    other = " ".join(f"v{i}" for i in range(60))
    rows = [(None, first), (4, first + " more"), (7, other), (7, "nothing like the rest of these texts"), (9, other + " more")]
    got = jaccard_join.link_similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in got) == [(0, 56, 4), (4, 57, 4), (7, 3, 7), (7, 56, 7), (9, 57, 7)]


def test_shared_passage_makes_no_pairs_however_texts_are_dealt(spark):
    """Made-up texts that share one passage but are not similar: its shingles stay out of the lists."""
    rng = random.Random(3)
    passage = " ".join(f"p{i}" for i in range(50))
    rows = [(" ".join(f"{rng.random():.9f}" for _ in range(60)) + " " + passage,) for _ in range(60)]
    for parts in (1, 60):
        docs = spark.createDataFrame(rows, "text string").repartition(parts)
        entries = jaccard_join.list_entries(docs, jaccard_join.frequent_shingles(docs), 80)
        assert jaccard_join.read_lists(entries, 80).count() == 0
