"""Laws of reports without a fixed output, checked against brute force on sf0.01."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from starloom.plans import analytics, load, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_approx_orders_within_five_percent(spark, sf001):
    approx = {(r.state_code, r.state_name): r.approx_orders for r in reports.approx_orders_by_state(spark, sf001).collect()}
    exact = {(r.state_code, r.state_name): r.orders for r in reports.revenue_by_state(spark, sf001, k=10_000).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_are_values_near_the_exact_rank(spark, sf001):
    sales = load.fact_sales(spark, sf001).toPandas()
    orders = sales.groupby(["source", "order_no"]).agg(value=("net", "sum"), d=("sale_date", "min")).reset_index()
    orders["year"] = pd.to_datetime(orders["d"]).dt.year
    for r in reports.approx_order_value_quantiles(spark, sf001).collect():
        vals = sorted(orders[(orders.source == r.source) & (orders.year == r.year)]["value"])
        n = len(vals)
        assert r.orders == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_segments_are_a_fixed_point(spark, sf001):
    seg = analytics.customer_segments(spark, sf001).toPandas()
    x = seg[["z_recency", "z_orders", "z_value"]].to_numpy()
    labels = seg["cluster"].to_numpy()
    assert sorted(set(labels)) == [0, 1, 2]
    centroids = np.stack([x[labels == c].mean(axis=0) for c in range(3)])
    dist = ((x[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
    assert (dist.argmin(axis=1) == labels).all()
    summary = analytics.segment_summary(spark, sf001).collect()
    assert [r.segment for r in sorted(summary, key=lambda r: -r.mean_value)] == \
        ["A - alto valor", "B - intermediario", "C - baixo valor"]
    per_segment = analytics.segmented_customers(spark, sf001).groupBy("segment").count().collect()
    assert {r.segment: r["count"] for r in per_segment} == {r.segment: r.customers for r in summary}


def test_report_export_counts_equal_reports(spark, sf001, scratch):
    written = {r.report: r.rows for r in load.analysis_report_export(spark, sf001, scratch).collect()}
    assert written["monthly_revenue"] == reports.monthly_revenue(spark, sf001).count()
    assert written["segmented_customers"] == analytics.segmented_customers(spark, sf001).count()
    assert written["top_products_by_revenue"] == 10 and len(written) == 11


def test_fact_plans_avoid_slow_shapes(spark, sf001):
    from starloom.plans.warehouse import open_warehouse
    from starloom.plans import facts
    wh = open_warehouse(spark, sf001)
    s = wh.staged()
    plans = [
        facts.local_sales_lines(s["store_order_lines"], s["store_orders"], s["addresses"], wh.table("dim_customer"),
                                wh.table("dim_product"), wh.table("dim_location")),
        facts.purchase_lines(s["store_purchases"], wh.table("dim_product"), wh.table("dim_supplier")),
        reports.revenue_by_state(spark, sf001), reports.monthly_revenue(spark, sf001),
        reports.weekday_seasonality(spark, sf001),
    ]
    for df in plans:
        text = _plan(df)
        assert "NestedLoopJoin" not in text and "CartesianProduct" not in text
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    fact_plan = _plan(plans[0])
    assert "SinglePartition" not in fact_plan


def test_state_forecasts_match_numpy_fits(spark, sf001):
    fact = load.fact_sales(spark, sf001).select("location_key", "sale_date", "net").toPandas()
    loc = load.dim_location(spark, sf001).where("country = 'Brasil' AND state_code IS NOT NULL") \
        .select("location_key", "state_code").toPandas()
    x = fact.merge(loc, on="location_key")
    x["ym"] = pd.to_datetime(x["sale_date"]).dt.to_period("M")
    got = {(r.state_code, r.step): (r.forecast, r.r2) for r in analytics.revenue_forecast_by_state(spark, sf001).collect()}
    states = 0
    for state, g in x.groupby("state_code"):
        series = g.groupby("ym")["net"].sum().sort_index().astype(float)
        if len(series) < 4:
            assert (state, 1) not in got
            continue
        states += 1
        months = np.array([p.month for p in series.index])
        t = np.arange(len(series), dtype=float)
        dec = (months == 12).astype(float)
        cols = [np.ones_like(t), t] + ([dec] if 0 < dec.sum() < len(dec) else [])
        coef, *_ = np.linalg.lstsq(np.column_stack(cols), series.to_numpy(), rcond=None)
        effect = coef[2] if len(coef) == 3 else 0.0
        fitted = np.column_stack(cols) @ coef
        r2 = 1 - ((series.to_numpy() - fitted) ** 2).sum() / ((series.to_numpy() - series.mean()) ** 2).sum()
        for step in (1, 2, 3):
            d = 1.0 if (months[-1] + step) % 12 == 0 else 0.0
            want = coef[0] + coef[1] * (len(series) - 1 + step) + effect * d
            assert abs(got[(state, step)][0] - want) < 0.011 and abs(got[(state, step)][1] - r2) < 1e-6
    assert states > 0 and len(got) == 3 * states
