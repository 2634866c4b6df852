"""Removal of repeated byte strings against a direct search, and the suffix sort against sorted()."""

import random

import numpy as np

from starloom.llm import repeated_bytes, suffix_sort
from starloom.llm.suffix_sort import SuffixOrder, repeated_suffixes


def brute_force(rows):
    seen, out = set(), {}
    for name, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0])):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = True
            seen.add(data[i:i + 100])
        out[name, text] = (len(data), int(gone.sum()), bytes(np.frombuffer(data, dtype=np.uint8)[~gone]))
    return sorted(((str(name), *out[name, text]) for name, text in rows), key=str)


def sample_rows():
    rng = random.Random(11)
    some = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared = [some(n) for n in (99, 100, 101, 180, 700)]
    rows = [(0, None), (1, ""), (2, "a" * 450), (3, "a" * 99), (None, shared[4]), (5, "ab" * 300), (6, "x" * 98 + "aa")]
    for i in range(7, 60):
        rows.append((i, "".join([some(rng.randrange(60)), rng.choice(shared), some(rng.randrange(150)), rng.choice(shared)[:rng.randrange(80, 400)]])))
    return rows + [(60, rows[20][1]), (61, some(3000)), (62, rows[30][1]), (62, rows[30][1])]


def test_removal_equals_a_direct_search(spark):
    rows = sample_rows()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, place int").repartition(3)
    got = repeated_bytes.remove_repeats(docs).collect()
    assert sorted(((str(r.doc_id), r.n_bytes, r.n_removed, bytes(r.kept)) for r in got), key=str) == brute_force(rows)
    assert all(sum(r.runs[1::2]) - sum(r.runs[::2]) == r.n_removed for r in got)


def test_empty_table(spark):
    assert repeated_bytes.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_suffix_sort_equals_sorted():
    rng = np.random.default_rng(2)
    data = rng.integers(97, 99, 3000).astype(np.uint8)
    positions, size = rng.permutation(2900)[:1000], np.array([1, 0, 7, 500, 492])
    start = np.cumsum(size) - size
    ranked = SuffixOrder(data, 20).sort_buckets(positions, start, size)
    for a, n in zip(start, size):
        assert ranked[a:a + n].tolist() == sorted(positions[a:a + n].tolist(), key=lambda p: data[p:p + 20].tobytes())
    buckets, seen = np.repeat(np.arange(5), size).astype(np.uint64), set()
    want = [(key := (b, data[p:p + 8].tobytes())) in seen or seen.add(key) is not None for b, p in zip(buckets.tolist(), positions)]
    assert repeated_suffixes(data, positions, buckets, 8).tolist() == want


def test_strings_are_compared_without_sorting_suffixes(monkeypatch):
    rng = np.random.default_rng(5)
    data = np.tile(rng.integers(0, 3, 4000).astype(np.uint8), 2)
    positions, buckets = rng.permutation(7900), rng.integers(0, 2, 7900).astype(np.uint64)
    sort = suffix_sort._sorted_repeats
    want = sort(data, positions, buckets, 100)
    monkeypatch.setattr(suffix_sort, "_sorted_repeats", None)
    assert want.any() and (repeated_suffixes(data, positions, buckets, 100) == want).all()
    # one hash for all strings: they are told apart by sorting
    monkeypatch.setattr(suffix_sort, "_sorted_repeats", sort)
    monkeypatch.setattr(suffix_sort.ByteHasher, "ranges", lambda self, prefix, start, end: np.zeros(len(start), dtype=np.uint64))
    assert (repeated_suffixes(data, positions, buckets, 100) == want).all()
