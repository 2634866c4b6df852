"""Join building blocks: folded matching, preferred child, role semi joins, bounded broadcast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starloom.plans import facts
from starloom.operators.joins import (bounded_broadcast, carry_forward, latest_version, normalized_join,
                                      preferred_child, standardize_labels, subset_dimension)


def test_normalized_join_folds_and_guards(spark):
    left = spark.createDataFrame([
        ("Sao Paulo", "SP", "Brasil"), ("  SÃO PAULO ", "SP", "Brasil"), ("Sao Paulo", "SP", "Portugal"),
        ("Reims", None, "França"), ("Resende", "SP", "Brasil")], "city string, region string, country string")
    right = spark.createDataFrame([("São Paulo", "SP", "3550308"), ("Reims", "", "x")],
                                  "city_name string, state_code string, code string")
    rows = normalized_join(left, right, [("city", "city_name")], [("region", "state_code")],
                           F.col("country") == "Brasil").collect()
    codes = [(r.city, r.country, r.code) for r in rows]
    assert ("Sao Paulo", "Brasil", "3550308") in codes and ("  SÃO PAULO ", "Brasil", "3550308") in codes
    assert ("Sao Paulo", "Portugal", None) in codes and ("Resende", "Brasil", None) in codes
    assert ("Reims", "França", None) in codes and len(rows) == 5
    unguarded = normalized_join(left.where("city = 'Reims'"), right, [("city", "city_name")],
                                [("region", "state_code")]).first()
    assert unguarded.code == "x"


def test_preferred_child_keeps_one_or_none(spark):
    addr = spark.createDataFrame([(1, 10, True), (2, 10, True), (3, 11, False), (4, 12, None), (5, 12, True)],
                                 "address_id long, party_id long, is_preferred boolean")
    pref = {r.party_id: r.address_id for r in
            preferred_child(addr, "party_id", F.col("is_preferred") == F.lit(True), ["address_id"]).collect()}
    assert pref == {10: 1, 12: 5}


def test_role_semi_join_keeps_dates_used_in_either_role(spark):
    dates = spark.createDataFrame([(dt.date(2025, 1, d),) for d in range(1, 6)], "date date")
    fact = spark.createDataFrame([(dt.date(2025, 1, 1), dt.date(2025, 1, 3)), (dt.date(2025, 1, 1), None)],
                                 "sale_date date, second_date date")
    kept = {r.date.day for r in subset_dimension(dates, fact, "date", ["sale_date", "second_date"]).collect()}
    assert kept == {1, 3}


def test_latest_version_and_labels(spark):
    df = spark.createDataFrame([(1, dt.datetime(2025, 1, 1), "old"), (1, dt.datetime(2025, 2, 1), "new"),
                                (2, dt.datetime(2025, 1, 5), "only")], "k long, ts timestamp_ntz, v string")
    assert {r.k: r.v for r in latest_version(df, "k", "ts").collect()} == {1: "new", 2: "only"}
    labels = spark.createDataFrame([("Brazil",), ("Japan",), (None,)], "c string")
    assert [r[0] for r in labels.select(standardize_labels("c")).collect()] == ["Brasil", "Japan", None]


def test_carry_forward_never_extrapolates(spark):
    q = spark.createDataFrame([(dt.date(2025, 1, 3), 1.0), (dt.date(2025, 1, 6), 2.0)], "d date, v double")
    rows = carry_forward(q, "d", ["v"]).orderBy("rate_date").collect()
    assert [(r.rate_date.day, r.v) for r in rows] == [(3, 1.0), (4, 1.0), (5, 1.0), (6, 2.0)]


def test_bounded_broadcast_falls_back_above_the_bound(spark):
    small = spark.range(5)
    big = spark.range(50)
    joined_small = spark.range(100).join(bounded_broadcast(small, 10), "id")
    joined_big = spark.range(100).join(bounded_broadcast(big, 10), "id")
    assert joined_small.count() == 5 and joined_big.count() == 50
    assert "broadcast" in joined_small._jdf.queryExecution().analyzed().toString().lower()


def test_large_loads_are_dealt_into_small_tasks(spark):
    lines = spark.range(3000).selectExpr("id AS line_id", "id % 700 AS sale_id")
    dealt = facts.in_small_tasks(lines, "sale_id", rows=100)
    assert dealt.rdd.getNumPartitions() == 30 and dealt.exceptAll(lines).count() == 0 and dealt.count() == 3000
    assert facts.in_small_tasks(lines, "sale_id") is lines
