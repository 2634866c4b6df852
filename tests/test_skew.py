"""A hot key holding a third of the lines is split across tasks, not funnelled into one."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.plans.facts import local_sales_lines
from starloom.plans.dimensions import scd2_initial


@pytest.mark.parametrize("hot", ["product", "customer"])
def test_hot_key_join_is_split(spark, hot):
    n = 30_000
    # Made-up sales: either product 1 carries a third of all lines, or party 1 a third of all sales.
    share = {name: F.lit(name == hot) & (F.col("id") % 3 == 0) for name in ("product", "customer")}
    lines = spark.range(n).select(
        F.col("id").alias("line_id"), (F.col("id") % 10_000).alias("sale_id"),
        F.when(share["product"], F.lit(1)).otherwise(F.col("id") % 997 + 2).cast("long").alias("product_id"),
        F.lit(1).alias("quantity"), F.lit(Decimal("2.50")).cast("decimal(12,2)").alias("unit_price"))
    orders = spark.range(10_000).select(
        F.col("id").alias("sale_id"),
        F.when(share["customer"], F.lit(1)).otherwise(F.col("id") % 500 + 2).cast("long").alias("party_id"),
        F.to_date(F.lit("2025-01-02")).alias("sale_date"), F.to_date(F.lit("2025-01-03")).alias("invoice_date"))
    customers = scd2_initial(spark.range(1, 600).select(
        (F.col("id") + 100).alias("customer_key"), F.lit("LOCAL").alias("source"),
        F.col("id").cast("string").alias("source_key")))
    products = scd2_initial(spark.range(1, 1000).select(
        (F.col("id") + 5000).alias("product_key"), F.lit("LOCAL").alias("source"),
        F.col("id").cast("string").alias("source_key")))
    addresses = spark.createDataFrame([], "address_id long, party_id long, district_id long, is_preferred boolean")
    locations = spark.createDataFrame([], "location_key long, district_id long")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = local_sales_lines(lines, orders, addresses, customers, products, locations)
        rows = df.where(F.col("drop_reason").isNull()).count()
        kept = df.where(F.col("drop_reason").isNull())
        kept.collect()
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert rows == n
    assert "skew=true" in plan
