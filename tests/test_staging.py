"""Staging: schema mismatches fail, and the quarantine holds exactly the rejected rows."""

from __future__ import annotations

import os
from functools import partial

import pytest
from pyspark.sql import functions as F

from starloom.operators.joins import in_small_tasks
from starloom.plans import audits, load
from starloom.plans.warehouse import open_warehouse
from starloom.sources import staging
from starloom.sources.staging import SchemaMismatch, read_raw


def test_quarantine_matches_reported_rejections(spark, data_root):
    odd = f"{data_root}/odd"
    counts = {r.table_name: r for r in audits.staging_ingest(spark, odd).collect()}
    quarantine = spark.read.parquet(open_warehouse(spark, odd).path("staging/quarantine"))
    per_table = {r.table_name: r["count"] for r in quarantine.groupBy("table_name").count().collect()}
    assert {t: c.rows_rejected for t, c in counts.items() if c.rows_rejected} == per_table
    assert {r.rule for r in quarantine.select("rule").distinct().collect()} <= {"not_null", "repeat"}
    assert all(c.rows_read == c.rows_accepted + c.rows_rejected for c in counts.values())
    accepted = open_warehouse(spark, odd).staged()["store_order_lines"].count()
    assert accepted == counts["store_order_lines"].rows_accepted


def test_schema_mismatch_fails(spark, sf001, scratch):
    # A made-up copy of the census table with one column retyped.
    bad = spark.read.parquet(f"{sf001}/census_cities.parquet").withColumn("population", F.col("population").cast("string"))
    bad.write.parquet(os.path.join(scratch, "census_cities.parquet"))
    with pytest.raises(SchemaMismatch):
        read_raw(spark, scratch, "census_cities")


def test_a_job_stages_only_the_tables_it_reads(spark, sf001, scratch):
    # A source folder that holds nothing but what customers are built from.
    for name in ("parties", "export_orders"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    got, want = load.customer_history_refresh(spark, scratch), load.customer_history_refresh(spark, sf001)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_rows_of_a_large_table_are_grouped_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(staging, "in_small_tasks", partial(in_small_tasks, rows=100))
    # Made-up rate quotes: 1,000 rows in one partition, each twice.
    rows = spark.range(1000).selectExpr("id % 500 AS quote_id", "TIMESTAMP_NTZ '2025-01-01' AS quote_ts", "1.5D AS buy_rate", "1.6D AS sell_rate")
    groups = staging.group_copies(rows.coalesce(1), "usd_quotes")
    assert "REPARTITION_BY_NUM" in groups._jdf.queryExecution().executedPlan().toString()
    assert groups.count() == 500 and groups.where("_copies = 2 AND _valid").count() == 500
