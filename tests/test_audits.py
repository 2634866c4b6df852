"""Audits report clean warehouses as clean and catch planted defects."""

from __future__ import annotations

from decimal import Decimal

from starloom.operators import quality
from starloom.plans import audits


def test_constraints_clean_on_loaded_warehouse(spark, sf001):
    rows = audits.constraint_violations(spark, sf001).collect()
    assert rows and all(r.violations == 0 for r in rows), [r for r in rows if r.violations]


def test_orphans_and_marts_clean(spark, sf001):
    assert all(r.dangling_keys == 0 for r in audits.orphan_keys(spark, sf001).collect())
    assert all(r.differing == 0 for r in audits.mart_conformance_audit(spark, sf001).collect())
    assert all(r.unused == 0 for r in audits.unused_mart_members(spark, sf001).collect())
    sens = {r.mart: r.denied_present for r in audits.sensitive_column_audit(spark, sf001).collect()}
    assert sens == {"sales": 5, "logistics": 0}
    scd = audits.scd2_integrity_audit(spark, sf001).collect()
    assert all(r.one_current == r.keys and r.no_current == 0 and r.current_with_end == 0
               and r.closed_without_end == 0 for r in scd)


def test_planted_defects_are_counted(spark):
    dim = spark.createDataFrame([
        (1, "LOCAL", "1", 1, True, None), (1, "LOCAL", "2", 1, True, None),   # shared key
        (3, "LOCAL", "3", 1, False, None),                                  # closed without end
        (4, "LOCAL", "3", 2, True, None), (5, "LOCAL", "3", 3, True, None),  # two current rows
        (None, "LOCAL", "6", 1, True, None)],                               # NULL key
        "k long, source string, source_key string, version int, is_current boolean, valid_to date")
    found = {(r.rule): r.violations for r in quality.check_constraints(
        {"d": dim}, {"d": {"key": ["k"], "not_null": ["k"], "history": ["source", "source_key"]}}).collect()}
    assert found == {"key": 3, "not_null": 1, "open_end": 1, "one_current": 1, "version": 0}
    fact = spark.createDataFrame([(1,), (9,), (None,)], "k long")
    orphan = quality.find_orphans(fact, "k", dim.where("k is not null"), "k", "fk").first()
    assert (orphan.null_keys, orphan.dangling_keys) == (1, 1)


def test_measure_audit_catches_bad_rows(spark):
    sales = spark.createDataFrame([
        ("LOCAL", 2, Decimal("1.50"), Decimal("3.00"), Decimal("0.00"), Decimal("3.00"), None, None),
        ("LOCAL", 2, Decimal("1.50"), Decimal("3.10"), Decimal("0.00"), Decimal("3.00"), 1, None)],
        "source string, quantity int, unit_price decimal(12,2), gross decimal(14,2), discount decimal(14,2), "
        "net decimal(14,2), location_key long, second_date date")
    r = quality.audit_measures(sales).first()
    assert (r.lines, r.gross_errors, r.net_errors, r.local_without_location) == (2, 1, 1, 1)


def test_text_lengths_count_planted_values(spark):
    # Made-up values: blanks and accented characters count as one each.
    rows = spark.createDataFrame([("abc", None), ("ação ", None), (None, None)], "name string, note string")
    got = {tuple(r) for r in quality.text_lengths(rows, {"name": 4, "note": 2}).collect()}
    assert got == {("name", 4, 5, 1), ("note", 2, None, 0)}


def test_loaded_texts_keep_their_declared_lengths(spark, sf001):
    rows = audits.text_length_audit(spark, sf001).collect()
    assert len(rows) == sum(map(len, audits.TEXT_LIMITS.values()))
    assert all((r.too_long == 0) == (r.longest is None or r.longest <= r.max_length) for r in rows)
