"""Reports read only the columns they use, and filters reach the Parquet scan."""

from __future__ import annotations

import re

from starloom.plans import reports


def _scans(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "FileScan parquet" in line]


def test_monthly_revenue_reads_four_fact_columns(spark, sf001):
    scans = _scans(reports.monthly_revenue(spark, sf001))
    assert scans
    read = re.search(r"FileScan parquet \[([^\]]*)\]", scans[0]).group(1)
    cols = {c.split("#")[0] for c in read.split(",")}
    assert {"sale_date", "source", "net", "quantity"} <= cols and "customer_ref" not in cols and "gross" not in cols


def test_local_only_report_pushes_the_source_filter(spark, sf001):
    scans = _scans(reports.weekday_seasonality(spark, sf001))
    fact_scan = [s for s in scans if "sale_date" in s and "net" in s][0]
    assert "PushedFilters: [IsNotNull(source), EqualTo(source,LOCAL)" in fact_scan
