"""Whole-load invariants: nothing lost unaccounted, keys stable across loads, marts reproducible."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starloom.plans import audits
from starloom.plans.warehouse import Warehouse, open_warehouse


def test_sales_lines_are_kept_or_dropped_with_a_reason(spark, sf001):
    wh = open_warehouse(spark, sf001)
    wh.table("fact_sales")
    annotated = spark.read.parquet(wh.path("fact_sales_load"))
    dropped = {r.source: r["count"] for r in annotated.where(F.col("drop_reason").isNotNull())
               .groupBy("source").count().collect()}
    recon = {r.check: r for r in audits.row_count_reconciliation(spark, sf001).collect()}
    assert recon["local_sales_lines"].difference == dropped.get("LOCAL", 0)
    assert recon["export_sales_lines"].difference == dropped.get("EXPORT", 0)
    for check in ("sales_mart", "procurement_mart", "logistics_mart", "local_products", "export_products",
                  "local_customers", "export_customers", "salespeople", "carriers"):
        assert recon[check].difference == 0, check


def test_keys_are_identical_across_independent_loads(spark, sf001, scratch):
    first = open_warehouse(spark, sf001)
    second = Warehouse(spark, sf001, os.path.join(scratch, "again"))
    for table, cols in [("dim_product", ["product_key", "source", "source_key", "version"]),
                        ("dim_customer", ["customer_key", "source", "source_key", "version"]),
                        ("dim_location", ["location_key", "district_id", "country", "state_code", "city"]),
                        ("dim_supplier", ["supplier_key", "source", "source_key"])]:
        a = first.table(table).select(*cols)
        b = second.table(table).select(*cols)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table
    fa = first.table("fact_sales").select("source", "order_no", "line_ref", "customer_key", "product_key",
                                          "location_key", "net")
    fb = second.table("fact_sales").select(*fa.columns)
    assert fa.exceptAll(fb).count() == 0 and fb.exceptAll(fa).count() == 0


def test_mart_totals_equal_warehouse_totals(spark, sf001):
    wh = open_warehouse(spark, sf001)
    for mart, fact, measure in [("sales", "fact_sales", "net"), ("procurement", "fact_purchases", "gross"),
                                ("logistics", "fact_deliveries", "freight")]:
        m = wh.mart(mart)[fact].agg(F.count(F.lit(1)), F.sum(measure)).first()
        w = wh.table(fact).agg(F.count(F.lit(1)), F.sum(measure)).first()
        assert tuple(m) == tuple(w)


def test_jobs_called_from_several_threads_build_each_table_once(spark, sf001, scratch):
    from concurrent.futures import ThreadPoolExecutor
    wh = Warehouse(spark, sf001, os.path.join(scratch, "threads"))
    jobs = [lambda: wh.table("fact_sales").count(), lambda: wh.table("fact_deliveries").count(),
            lambda: wh.mart("sales")["fact_sales"].count(), lambda: wh.table("dim_product").count(),
            lambda: wh.mart("logistics")["dim_carrier"].count()]
    with ThreadPoolExecutor(max_workers=5) as pool:
        counts = [f.result() for f in [pool.submit(j) for j in jobs]]
    ref = open_warehouse(spark, sf001)
    assert counts[0] == ref.table("fact_sales").count() and counts[2] == counts[0]
    assert counts[1] == ref.table("fact_deliveries").count()
