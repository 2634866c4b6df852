"""Helpers to compare a Spark job's result with a DuckDB reference statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
from pyspark.sql import Row

RAW = ["districts", "census_cities", "usd_quotes", "parties", "addresses", "store_products", "store_orders",
       "store_order_lines", "store_purchases", "export_products", "export_orders", "export_order_lines"]


def duck(raw_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(values, columns) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in values)


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    """True when the Spark rows equal the DuckDB rows as multisets (numbers to 6 places)."""
    cols = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], cols)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    missing = [c for c in cols if c not in names]
    if missing:
        return False, f"reference lacks columns {missing}"
    want = rows_of([dict(zip(names, r)) for r in res.fetchall()], cols)
    if got == want:
        return True, f"{sum(got.values())} rows equal"
    extra, lack = got - want, want - got
    return False, (f"spark {sum(got.values())} rows, reference {sum(want.values())}; "
                   f"only in spark {list(extra.items())[:3]}; only in reference {list(lack.items())[:3]}")
