"""Trend fit, forecast and k-means segmentation."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.operators.models import fit_trend, forecast, kmeans_best_of, monthly_series, standardize_features
from starloom.plans import analytics

# Worked example: 24 months of grocery revenue, 2024-10 to 2026-09, with known fit and forecast.
SERIES = [24596.93, 26653.14, 49331.29, 22526.90, 21516.77, 26432.49, 24004.53, 19587.31, 22972.75, 25255.47,
          25996.51, 22754.07, 19409.79, 23387.83, 41801.97, 24196.64, 22765.82, 21572.00, 24877.61, 27294.06,
          27452.57, 23651.81, 24422.35, 21376.72]


def _monthly(spark):
    rows, y, m = [], 2024, 10
    for v in SERIES:
        rows.append((dt.date(y, m, 15), v))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return spark.createDataFrame(rows, "sale_date date, net double")


def test_trend_fit_matches_worked_example(spark):
    fit = fit_trend(monthly_series(_monthly(spark), "sale_date", "net")).first()
    assert fit.months == 24
    assert round(fit.trend, 2) == -31.76 and round(fit.december_effect, 2) == 21686.08
    assert round(fit.r2, 3) == 0.866
    t = np.arange(24.0)
    dec = np.array([1.0 if (10 + i - 1) % 12 + 1 == 12 else 0.0 for i in range(24)])
    coef, *_ = np.linalg.lstsq(np.column_stack([np.ones(24), t, dec]), np.array(SERIES), rcond=None)
    assert np.allclose([fit.intercept, fit.trend, fit.december_effect], coef)


def test_forecast_matches_worked_example(spark):
    fc = forecast(fit_trend(monthly_series(_monthly(spark), "sale_date", "net"))).orderBy("step").collect()
    assert [r.forecast for r in fc] == [23372.34, 23340.58, 44994.89]
    assert [r.period for r in fc] == ["2026-10", "2026-11", "2026-12"]


def test_series_without_december_gets_zero_effect(spark):
    df = spark.createDataFrame([(dt.date(2025, m, 1), float(10 * m)) for m in range(1, 6)], "sale_date date, net double")
    fit = fit_trend(monthly_series(df, "sale_date", "net")).first()
    assert fit.december_effect == 0.0 and abs(fit.trend - 10.0) < 1e-9 and abs(fit.r2 - 1.0) < 1e-12


def test_zscores_and_planted_clusters(spark):
    pts = [(c * 100 + i, float(c + (i % 5) * 0.01), float(c * 2 + (i % 3) * 0.01)) for c in (0, 10, 20)
           for i in range(30)]
    df = spark.createDataFrame(pts, "id long, a double, b double")
    z = standardize_features(df, ["a", "b"])
    stats = z.agg(F.avg("z_a"), F.stddev_pop("z_a")).first()
    assert abs(stats[0]) < 1e-9 and abs(stats[1] - 1) < 1e-9
    _, clustered = kmeans_best_of(z, ["z_a", "z_b"], k=3, restarts=3)
    groups = {}
    for r in clustered.collect():
        groups.setdefault(r.cluster, set()).add(r.id // 100)
    assert len(groups) == 3 and all(len(v) == 1 for v in groups.values())


def test_clustering_reads_few_partitions(spark, sf001, monkeypatch):
    seen = []

    def count(df, *_, **__):
        seen.append(df.rdd.getNumPartitions())
        raise InterruptedError

    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    monkeypatch.setattr(analytics, "kmeans_best_of", count)
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        with pytest.raises(InterruptedError):
            analytics.customer_segments(spark, sf001, restarts=1, seed=5)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert seen[0] <= 8
