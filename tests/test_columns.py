"""Column rules: keys, masking, banding, money conversion and line measures."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.functions.columns import (band_values, clean_name, date_key, float_to_decimal, fold_text,
                                        line_measures, mask_identifier, round_money, rounded_mean)


def test_date_key_and_null(spark):
    df = spark.createDataFrame([(dt.date(2025, 3, 7),), (None,)], "d date")
    assert [r[0] for r in df.select(date_key("d")).collect()] == [20250307, None]


def test_mask_identifier(spark):
    # Made-up tax ids for the test.
    df = spark.createDataFrame([("999.999.999-07",), (None,), ("12.345.678/0001-90",)], "t string")
    assert [r[0] for r in df.select(mask_identifier("t")).collect()] == ["***.***.***-07", None, "***.***.***-90"]


def test_income_bands(spark):
    vals = [None, "0", "3000", "3000.01", "7500", "15000", "15000.01", "-5"]
    df = spark.createDataFrame([(None if v is None else Decimal(v),) for v in vals], "x decimal(12,2)")
    got = [r[0] for r in df.select(band_values("x")).collect()]
    assert got == ["Não informado", "Não informado", "Até R$ 3 mil", "R$ 3 a 7,5 mil", "R$ 3 a 7,5 mil",
                   "R$ 7,5 a 15 mil", "Acima de R$ 15 mil", "Não informado"]
    company = df.select(band_values("x", exempt=F.lit(True))).collect()
    assert all(r[0] is None for r in company)


def test_float_money_reads_six_digits(spark):
    df = spark.createDataFrame([(123.79,), (42.4,), (None,), (0.15,), (18.005,)], "f float")
    got = [r[0] for r in df.select(float_to_decimal("f", 2)).collect()]
    assert got == [Decimal("123.79"), Decimal("42.40"), None, Decimal("0.15"), Decimal("18.01")]


def test_converted_line_rounds_in_order(spark):
    # Float price 42.4 at rate 1.005, 35 units, 15% discount: the price is converted and rounded first.
    df = spark.createDataFrame([(42.4, Decimal("1.005000"), 35, 0.15)], "p float, r decimal(12,6), q int, d float")
    unit = round_money(float_to_decimal("p", 2) * F.col("r"), 2, 12)
    m = line_measures("q", unit, float_to_decimal("d", 4, 5))
    row = df.select(unit.alias("u"), m["gross"].alias("g"), m["discount"].alias("dc"), m["net"].alias("n")).first()
    assert (row.u, row.g, row.dc, row.n) == (Decimal("42.61"), Decimal("1491.35"), Decimal("223.70"),
                                             Decimal("1267.65"))


def test_exact_rounded_mean_breaks_ties_away_from_zero(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (2,)], "x int")
    assert df.agg(rounded_mean(F.sum("x"), F.count("x"), 0, 1, 10)).first()[0] == Decimal("1.8")
    df2 = spark.createDataFrame([(1,), (2,)], "x int")
    assert df2.agg(rounded_mean(F.sum("x"), F.count("x"), 0, 0, 10)).first()[0] == Decimal("2")
    neg = spark.createDataFrame([(-1,), (-2,)], "x int")
    assert neg.agg(rounded_mean(F.sum("x"), F.count("x"), 0, 0, 10)).first()[0] == Decimal("-2")
    empty = spark.createDataFrame([(None,)], "x int")
    assert empty.agg(rounded_mean(F.sum("x"), F.count("x"), 0, 1, 10)).first()[0] is None


def test_text_cleaning(spark):
    df = spark.createDataFrame([("  São Paulo ",), ("SÃO PAULO",), (None,)], "s string")
    rows = df.select(clean_name("s").alias("c"), fold_text("s").alias("f")).collect()
    assert rows[0].c == "São Paulo" and rows[0].f == "sao paulo"
    assert rows[1].f == "sao paulo"
    assert rows[2].c is None and rows[2].f is None
