"""Customer segmentation (RFM + k-means) and revenue trend forecasts.

RFM features are computed per customer key with grouped aggregates; the reference
date for recency is the latest LOCAL sale in the data, never today's date. The
chosen k-means model is saved under the warehouse folder so new customers can be
scored later against the same centroids.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.models import fit_trend, forecast, kmeans_best_of, monthly_series, standardize_features
from starloom.plans.warehouse import open_warehouse
from starloom.session import session_key

# Segment labels, from the highest mean customer value to the lowest.
SEGMENT_LABELS = ["A - alto valor", "B - intermediario", "C - baixo valor"]
RFM = ["recency_days", "orders", "value"]


def rfm_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per LOCAL customer key of the sales mart."""
    m = open_warehouse(spark, raw_dir).mart("sales")
    local = m["fact_sales"].where(F.col("source") == "LOCAL")
    cust = m["dim_customer"].select("customer_key", "name", "party_type")
    per = local.groupBy("customer_key").agg(
        F.max("sale_date").alias("last_purchase"),
        F.count_distinct("order_no").cast("bigint").alias("orders"),
        F.sum("net").cast("decimal(24,2)").alias("value"))
    latest = local.agg(F.max("sale_date").alias("_latest"))  # one row
    return (per.join(cust, "customer_key", "left").crossJoin(F.broadcast(latest))
            .select("customer_key", "name",
                    F.when(F.col("party_type") == 2, F.lit("PJ")).otherwise(F.lit("PF")).alias("kind"),
                    "last_purchase", "orders", "value",
                    F.datediff("_latest", "last_purchase").cast("int").alias("recency_days")))


def rfm_zscores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The three RFM features as population z-scores."""
    z = standardize_features(rfm_features(spark, raw_dir), RFM)
    return z.select("customer_key", F.col("z_recency_days").alias("z_recency"), "z_orders", "z_value")


def _stored_zscores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The z-scores read from storage, in as many partitions as their size asks for.

    Clustering passes over them hundreds of times, and each pass costs a task per
    partition; a computed result would bring one for every shuffle partition.
    """
    path = open_warehouse(spark, raw_dir).path("rfm_zscores")
    rfm_zscores(spark, raw_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


class _Segments:
    """Per-session memo of the fitted clustering, so dependent reports reuse one fit."""
    cache: dict[tuple, DataFrame] = {}
    lock = threading.Lock()


def customer_segments(spark: SparkSession, raw_dir: str, k: int = 3, restarts: int = 10,
                      seed: int = 42) -> DataFrame:
    """Three k-means segments of the RFM z-scores, best of ten seeded starts."""
    key = (*session_key(spark), raw_dir, k, restarts, seed)
    with _Segments.lock:
        return _fit_segments(spark, raw_dir, key, k, restarts, seed)


def _fit_segments(spark: SparkSession, raw_dir: str, key, k: int, restarts: int, seed: int) -> DataFrame:
    if key not in _Segments.cache:
        wh = open_warehouse(spark, raw_dir)
        model, clustered = kmeans_best_of(_stored_zscores(spark, raw_dir), ["z_recency", "z_orders", "z_value"],
                                          k=k, restarts=restarts, seed=seed)
        fit = f"k{k}-restarts{restarts}-seed{seed}"
        model.write().overwrite().save(wh.path(f"models/customer_segments/{fit}"))
        clustered.write.mode("overwrite").parquet(wh.path(f"customer_segments/{fit}"))
        _Segments.cache[key] = spark.read.parquet(wh.path(f"customer_segments/{fit}"))
    return _Segments.cache[key].select("customer_key", "z_recency", "z_orders", "z_value", "cluster")


def summarize_segments(features: DataFrame, clusters: DataFrame, labels=SEGMENT_LABELS) -> DataFrame:
    x = features.join(clusters.select("customer_key", "cluster"), "customer_key")
    g = x.groupBy("cluster").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.avg(F.col("recency_days").cast("double")).alias("_r"),
        F.avg(F.col("orders").cast("double")).alias("_o"),
        F.avg(F.col("value").cast("double")).alias("_v"))
    order = Window.orderBy(F.col("_v").desc(), F.col("cluster"))
    label = F.element_at(F.array(*[F.lit(s) for s in labels]), F.row_number().over(order))
    return g.select(label.alias("segment"), "cluster", "customers",
                    F.bround("_r", 1).alias("mean_recency"), F.bround("_o", 1).alias("mean_orders"),
                    F.bround("_v", 1).alias("mean_value"))


def segment_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers and mean RFM values per segment, labelled A, B, C by mean value."""
    return summarize_segments(rfm_features(spark, raw_dir), customer_segments(spark, raw_dir))


def label_customers(features: DataFrame, clusters: DataFrame, summary: DataFrame) -> DataFrame:
    """Each clustered customer with its RFM values and its segment's label."""
    labels = F.broadcast(summary.select("cluster", "segment"))  # one row per segment
    return (features.join(clusters.select("customer_key", "cluster"), "customer_key").join(labels, "cluster")
            .select("customer_key", "name", "kind", "recency_days", "orders", "value", "segment"))


def segmented_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every clustered customer with its RFM values and segment label."""
    feats = rfm_features(spark, raw_dir)
    clusters = customer_segments(spark, raw_dir)
    return label_customers(feats, clusters, summarize_segments(feats, clusters))


def _local_series(spark: SparkSession, raw_dir: str) -> DataFrame:
    sales = open_warehouse(spark, raw_dir).table("fact_sales").where(F.col("source") == "LOCAL")
    return monthly_series(sales, "sale_date", "net")


def revenue_trend_fit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Least squares of LOCAL monthly revenue on a row index and a December dummy."""
    return fit_trend(_local_series(spark, raw_dir)).select("months", "intercept", "trend", "december_effect", "r2")


def revenue_forecast(spark: SparkSession, raw_dir: str, horizon: int = 3) -> DataFrame:
    """LOCAL revenue for the next ``horizon`` months from the fitted trend and December effect."""
    return forecast(fit_trend(_local_series(spark, raw_dir)), horizon).select("step", "period", "forecast")


def revenue_forecast_by_state(spark: SparkSession, raw_dir: str, horizon: int = 3,
                              min_months: int = 4) -> DataFrame:
    """The same model fitted per Brazilian state (both sources), with forecasts and fit quality."""
    wh = open_warehouse(spark, raw_dir)
    loc = (wh.table("dim_location").where((F.col("country") == "Brasil") & F.col("state_code").isNotNull())
           .select("location_key", "state_code"))
    per_location = (wh.table("fact_sales").where(F.col("location_key").isNotNull())
                    .groupBy("location_key", F.trunc("sale_date", "month").alias("sale_month"))
                    .agg(F.sum("net").alias("net")))
    sales = per_location.join(loc, "location_key")
    series = monthly_series(sales, "sale_month", "net", ["state_code"])
    fit = fit_trend(series, ["state_code"]).where(F.col("months") >= min_months)
    return forecast(fit, horizon, ["state_code"]).select("state_code", "step", "period", "forecast", "r2")
