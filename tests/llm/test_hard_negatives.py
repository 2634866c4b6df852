"""Mined negatives against a direct comparison of every anchor with every row."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import hard_negatives
from starloom.llm.multi_index import MultiIndex, multi_sequence

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector int"


def brute_force(rows, anchors, positives=5, negatives=5, percent=80):
    usable = {(i, tuple(math.floor(256 * float(x)) for x in v), label) for i, v, label in rows
              if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for i, v, label in usable:
        if i % anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in usable if j != i)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            hits = [(s, j) for s, j, other in scored if other != label and percent * -p <= 100 * -s <= 100 * -p]
            out += [(i, positive, rank, j, -p, -s) for rank, (s, j) in enumerate(hits[:negatives], 1)]
    return sorted(out)


def sample_rows(size=400, width=8):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, width))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 4] + rng.normal(size=width) * 0.4], i % 4 if i % 5 else (i + 1) % 4) for i in range(size)]
    same = rows[20][1]
    rows += [(i, same, 0) for i in range(size, size + 40)] + [(i, same, 1) for i in range(size + 40, size + 60)]
    # odd rows: nothing usable, empty, all zero, shorter, repeated
    rows += [(900, None, 1), (910, same, None), (None, same, 1), (920, [float("nan")] * width, 1), (930, [None] + same[1:], 1),
             (940, [float("inf")] * width, 2), (950, [], 1), (960, [0.0] * width, 2), (970, same[:3], 3), rows[30], rows[30]]
    return rows


def mined(spark, rows, **options):
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(3)
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, **options)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return sorted(map(tuple, got.collect()))


def test_equals_a_direct_search(spark):
    rows = sample_rows()
    want = brute_force(rows, 10)
    assert want and mined(spark, rows) == want


def test_small_blocks_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "INDEX_ROWS", 50)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 20)
    rows = sample_rows()
    assert mined(spark, rows, positives=2, negatives=3, percent=95) == brute_force(rows, 10, 2, 3, 95)


def test_empty_table(spark):
    assert mined(spark, []) == []


def test_scores_past_53_bits_stop_the_job(spark):
    with pytest.raises(Exception, match="too long for exact scores"):
        mined(spark, [(i, [3e8, 1.0], 1) for i in range(20)])


def test_cells_come_by_descending_bound():
    rng = np.random.default_rng(1)
    first, second = rng.normal(size=7), rng.normal(size=5)
    walked = list(multi_sequence(first, second))
    assert sorted(cell for _, cell in walked) == list(range(35))
    assert all(bound == pytest.approx(first[cell // 5] + second[cell % 5]) for bound, cell in walked)
    assert [bound for bound, _ in walked] == sorted((bound for bound, _ in walked), reverse=True)


def test_no_row_scores_above_the_bound_of_its_cell():
    rng = np.random.default_rng(2)
    rows, queries = rng.normal(size=(3000, 6)), rng.normal(size=(20, 6))
    index = MultiIndex.build(rows)
    cells = np.repeat(np.arange(len(index.starts) - 1), np.diff(index.starts))
    first, second = index.half_bounds(queries)
    width = second.shape[1]
    assert (queries @ rows[index.order].T <= first[:, cells // width] + second[:, cells % width] + 1e-9).all()
