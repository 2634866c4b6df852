"""Type-2 refresh laws and surrogate-key stability."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.scd2 import AsOfNotAfterValidFrom, rows_as_of, scd2_apply, scd2_initial, version_history

DIM = "product_key long, source string, source_key string, name string, price decimal(12,2)"


def _dim(spark):
    rows = spark.createDataFrame([
        (1, "LOCAL", "10", "Broa", Decimal("24.90")), (2, "LOCAL", "11", "Leite", Decimal("5.00")),
        (3, "EXPORT", "10", "Tea", Decimal("9.00"))], DIM)
    return scd2_initial(rows)


def _snapshot(spark):
    return spark.createDataFrame([
        ("LOCAL", "10", "Broa", Decimal("27.39")), ("LOCAL", "11", "Leite", Decimal("5.00")),
        ("LOCAL", "12", "Café", Decimal("15.00"))], "source string, source_key string, name string, price decimal(12,2)")


def test_refresh_closes_opens_and_adds(spark):
    as_of = dt.date(2026, 9, 29)
    out = {(r.source, r.source_key, r.version): r for r in
           scd2_apply(_dim(spark), _snapshot(spark), ["source", "source_key"], ["name", "price"], as_of,
                      "product_key").collect()}
    old, new = out[("LOCAL", "10", 1)], out[("LOCAL", "10", 2)]
    assert old.product_key == 1 and not old.is_current and old.valid_to == dt.date(2026, 9, 28)
    assert new.is_current and new.valid_from == as_of and new.price == Decimal("27.39") and new.product_key > 3
    assert out[("LOCAL", "11", 1)].is_current and out[("EXPORT", "10", 1)].is_current
    added = out[("LOCAL", "12", 1)]
    assert added.valid_from == as_of and added.is_current
    assert len({r.product_key for r in out.values()}) == len(out)


def test_refresh_is_idempotent(spark):
    as_of = dt.date(2026, 9, 29)
    once = scd2_apply(_dim(spark), _snapshot(spark), ["source", "source_key"], ["name", "price"], as_of, "product_key")
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = scd2_apply(once, _snapshot(spark), ["source", "source_key"], ["name", "price"], as_of, "product_key")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_refresh_refuses_as_of_not_after_valid_from(spark):
    with pytest.raises(AsOfNotAfterValidFrom):
        scd2_apply(_dim(spark), _snapshot(spark), ["source", "source_key"], ["name", "price"], dt.date(1900, 1, 1),
                   "product_key")


def test_as_of_and_history(spark):
    out = scd2_apply(_dim(spark), _snapshot(spark), ["source", "source_key"], ["name", "price"],
                     dt.date(2026, 9, 29), "product_key")
    before = {r.source_key: r.version for r in rows_as_of(out, dt.date(2026, 9, 1)).where("source = 'LOCAL'").collect()}
    assert before == {"10": 1, "11": 1}
    assert version_history(out, ["source", "source_key"]).count() == 2


def test_keys_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 500).select((F.col("id") % 7).cast("string").alias("a"), F.col("id").alias("b"))
    one = assign_surrogate_keys(df.coalesce(1), ["a", "b"], "k", num_ranges=2)
    many = assign_surrogate_keys(df.repartition(9), ["a", "b"], "k", num_ranges=5)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    keys = [r.k for r in one.collect()]
    assert sorted(keys) == list(range(1, 501))
