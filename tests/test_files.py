"""Table and report files: comments survive a write, reports round-trip through CSV."""

from __future__ import annotations

import os
from datetime import date
from decimal import Decimal

import pytest

from starloom.sources.feeds import load_feeds
from starloom.sources.files import export_csv, read_delimited, write_table


def test_write_table_keeps_comments_and_partitions(spark, scratch):
    df = spark.createDataFrame([(1, 2024, Decimal("1.50")), (2, 2025, Decimal("2.00"))],
                               "k long, y int, net decimal(14,2)")
    path = os.path.join(scratch, "t")
    write_table(df, path, {"net": "net amount"}, ["y"])
    write_table(df, path, {"net": "net amount"}, ["y"])
    back = spark.read.parquet(path)
    assert back.count() == 2 and back.schema["net"].metadata.get("comment") == "net amount"
    assert sorted(p for p in os.listdir(path) if p.startswith("y=")) == ["y=2024", "y=2025"]


def test_report_csv_round_trip(spark, scratch):
    # Made-up report rows, including an accented label and a NULL.
    df = spark.createDataFrame([("março", Decimal("10.05"), 3), ("abril", None, 1)],
                               "month_name string, revenue decimal(24,2), units bigint")
    path = os.path.join(scratch, "report")
    export_csv(df, path)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == "month_name;revenue;units"
    back = read_delimited(spark, path, "month_name string, revenue decimal(24,2), units bigint")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


# Made-up feed files; the header's wording plays no part.
CENSUS = 'a;b;c;d;e\n0012;" São; ""João""\r\ndo Sul ";MG;1200;2022\n0013;"";SP;;\n'
RATES = "day;buy;sell\n2024-01-05;4.912300;4.9\n"


def written(folder, name, text):
    path = os.path.join(folder, f"{name}.csv")
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)
    return path


def test_feeds_come_back_as_written(spark, scratch):
    paths = {"census": written(scratch, "census", CENSUS), "rates": written(scratch, "rates", RATES)}
    got = {tuple(row) for row in load_feeds(spark, paths, f"{scratch}/tables").collect()}
    assert got == {
        ("census", "0012", ' São; "João"\r\ndo Sul ', "MG", 1200, 2022, None, None, None),
        ("census", "0013", "", "SP", None, None, None, None, None),
        ("rates", None, None, None, None, None, date(2024, 1, 5), Decimal("4.912300"), Decimal("4.900000"))}


@pytest.mark.parametrize("line", [
    "2024-01-06;4.9", "2024-01-06;4.9;4.9;1", "2024-01-06;4.9;x", "2024-01-06;4.9;4.9000001", "2024-01-06;1234567.0;4.9", "yesterday;4.9;4.9"])
def test_malformed_lines_fail_the_load(spark, scratch, line):
    paths = {"census": written(scratch, "census", CENSUS), "rates": written(scratch, "rates", RATES + line + "\n")}
    with pytest.raises(Exception, match="(?i)malformed|does not fit"):
        load_feeds(spark, paths, f"{scratch}/tables")
