"""Calendar holidays, daily last quote and carry-forward of rates."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.operators.calendar import date_dimension
from starloom.sources.quotes import daily_rates


def test_calendar_counts_over_three_decades(spark):
    cal = date_dimension(spark, dt.date(1996, 1, 1), dt.date(2026, 12, 31))
    row = cal.agg(F.count(F.lit(1)), F.sum(F.col("is_holiday").cast("int")),
                  F.sum(F.col("is_optional_day").cast("int"))).first()
    assert tuple(row) == (11323, 281, 62)


def test_calendar_specific_days(spark):
    cal = {r.date: r for r in date_dimension(spark, dt.date(2000, 1, 1), dt.date(2026, 12, 31)).collect()}
    assert cal[dt.date(2026, 2, 17)].is_optional_day and not cal[dt.date(2026, 2, 17)].is_holiday
    assert cal[dt.date(2026, 4, 3)].is_holiday
    assert not cal[dt.date(2026, 4, 4)].is_holiday and not cal[dt.date(2026, 4, 4)].is_optional_day
    assert cal[dt.date(2026, 6, 4)].is_optional_day
    assert not cal[dt.date(2023, 11, 20)].is_holiday and cal[dt.date(2025, 11, 20)].is_holiday
    good_friday = cal[dt.date(2000, 4, 21)]
    assert good_friday.is_holiday and good_friday.holiday_name == "Sexta-feira Santa (Paixão de Cristo)"
    assert cal[dt.date(2026, 1, 4)].weekday == 1 and cal[dt.date(2026, 1, 4)].weekday_name == "domingo"
    assert cal[dt.date(2026, 1, 4)].date_key == 20260104 and cal[dt.date(2026, 1, 4)].month_name == "janeiro"


def test_daily_rates_take_last_in_payload_and_carry_forward(spark):
    quotes = spark.createDataFrame([
        (1, dt.datetime(1996, 1, 10, 13, 0), 0.97155, 0.9720),
        (2, dt.datetime(1996, 1, 10, 10, 0), 0.9716, 0.9722),
        (3, dt.datetime(1996, 1, 12, 10, 0), 0.9724, 0.9730),
    ], "quote_id long, quote_ts timestamp_ntz, buy_rate double, sell_rate double")
    rows = daily_rates(quotes).orderBy("rate_date").collect()
    assert [r.rate_date for r in rows] == [dt.date(1996, 1, 10), dt.date(1996, 1, 11), dt.date(1996, 1, 12)]
    assert rows[0].buy_rate == Decimal("0.971600") and rows[1].buy_rate == Decimal("0.971600")
    assert rows[1].quote_day == dt.date(1996, 1, 10) and rows[2].buy_rate == Decimal("0.972400")
