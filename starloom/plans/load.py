"""Load jobs: each builds (or reuses) a stored warehouse table and returns it.

These are the entry points a scheduler calls; each takes a session and the folder of
raw source files. Tables are written under the session's shared checkpoint folder
(see ``starloom.session``) and the returned DataFrame reads the stored copy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import count_rows
from starloom.plans.dimensions import LOCATION_COLUMNS
from starloom.plans.facts import DELIVERY_COLUMNS, PURCHASE_COLUMNS, SALES_COLUMNS
from starloom.plans.warehouse import open_warehouse
from starloom.session import run_concurrently
from starloom.sources.files import export_csv


def date_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The calendar covering every fact date, in whole years, with holiday flags."""
    return open_warehouse(spark, raw_dir).table("date_dimension")


def daily_usd_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One buy and sell rate per calendar day between the first and last quoted day."""
    return open_warehouse(spark, raw_dir).table("daily_usd_rates")


def dim_salesperson(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Salespeople named on current export orders, with standard country labels."""
    return open_warehouse(spark, raw_dir).table("dim_salesperson")


def dim_carrier(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Shippers named on current export orders."""
    return open_warehouse(spark, raw_dir).table("dim_carrier")


def dim_location(spark: SparkSession, raw_dir: str) -> DataFrame:
    """LOCAL districts plus distinct export ship-to cities."""
    return open_warehouse(spark, raw_dir).table("dim_location").select(*LOCATION_COLUMNS)


def dim_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Version 1 of every product of both catalogues."""
    return open_warehouse(spark, raw_dir).table("dim_product")


def dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Version 1 of LOCAL people and companies (masked, banded) and EXPORT customers."""
    return open_warehouse(spark, raw_dir).table("dim_customer")


def dim_supplier(spark: SparkSession, raw_dir: str) -> DataFrame:
    """LOCAL supplier parties with their preferred city, plus export catalogue suppliers."""
    return open_warehouse(spark, raw_dir).table("dim_supplier")


def fact_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order-line sales of both sources in BRL."""
    return open_warehouse(spark, raw_dir).table("fact_sales").select(*SALES_COLUMNS)


def fact_purchases(spark: SparkSession, raw_dir: str) -> DataFrame:
    """LOCAL purchase lines keyed to current products and suppliers."""
    return open_warehouse(spark, raw_dir).table("fact_purchases").select(*PURCHASE_COLUMNS)


def fact_deliveries(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Export orders with freight in BRL, line count and lead days."""
    return open_warehouse(spark, raw_dir).table("fact_deliveries").select(*DELIVERY_COLUMNS)


def fact_drops(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lines each fact load dropped, per fact and reason."""
    wh = open_warehouse(spark, raw_dir)
    return reduce(DataFrame.unionByName, [
        wh.drops(f).select(F.lit(f).alias("fact"), "drop_reason", F.col("lines").cast("bigint"))
        for f in ("fact_sales", "fact_purchases", "fact_deliveries")])


def product_history_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The product dimension after applying the latest catalogue snapshot as type-2 history."""
    return open_warehouse(spark, raw_dir).table("dim_product_history")


def customer_history_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The customer dimension after applying the latest party snapshot (name and income band)."""
    return open_warehouse(spark, raw_dir).table("dim_customer_history")


def _mart_counts(spark: SparkSession, raw_dir: str, mart: str) -> DataFrame:
    return count_rows(open_warehouse(spark, raw_dir).mart(mart), "table_name", "rows")


def sales_mart(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cut the sales mart; one row per mart table with its row count."""
    return _mart_counts(spark, raw_dir, "sales")


def procurement_mart(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cut the procurement mart; one row per mart table with its row count."""
    return _mart_counts(spark, raw_dir, "procurement")


def logistics_mart(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cut the privacy-minimised logistics mart; row counts and column names per table."""
    tables = open_warehouse(spark, raw_dir).mart("logistics")
    counts = count_rows(tables, "table_name", "rows")
    names = spark.createDataFrame([(t, ",".join(sorted(df.columns))) for t, df in tables.items()],
                                  "table_name string, column_names string")
    return counts.join(F.broadcast(names), "table_name")  # one row per mart table


def warehouse_full_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run the whole initial load and report every stored table with its row count."""
    wh = open_warehouse(spark, raw_dir)
    tables = {f"dw.{n}": df for n, df in wh.load_all().items()}
    marts = run_concurrently({m: (lambda m=m: wh.mart(m)) for m in ("sales", "procurement", "logistics")})
    for mart, mart_tables in marts.items():
        tables.update({f"mart_{mart}.{t}": df for t, df in mart_tables.items()})
    return count_rows(tables, "table_name", "rows")


PER_CUSTOMER_REPORTS = {"segmented_customers"}
REPORTS = ["table_volumes", "monthly_revenue", "top_products_by_revenue", "revenue_by_state",
           "weekday_seasonality", "holiday_effect", "carrier_performance", "product_margin",
           "segment_summary", "segmented_customers", "revenue_forecast"]


def analysis_report_export(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the eleven analysis reports as ';'-separated files with a header.

    Returns one row per report with the number of data lines written, counted by
    reading the files back.
    """
    from starloom.plans import analytics, reports
    wh = open_warehouse(spark, raw_dir)
    target = out_dir or wh.path("reports")
    rows = []
    for name in REPORTS:
        job = getattr(reports, name, None) or getattr(analytics, name)
        path = f"{target}/{name}"
        export_csv(job(spark, raw_dir), path, single_file=name not in PER_CUSTOMER_REPORTS)
        rows.append(spark.read.option("header", True).option("sep", ";").csv(path)
                    .agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("report"), "rows"))
    return reduce(DataFrame.unionByName, rows)


def warehouse_catalog(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Register the stored warehouse and marts as SQL tables; one row per table with its row count."""
    wh = open_warehouse(spark, raw_dir)
    registered = wh.register_catalog()
    return reduce(DataFrame.unionByName, [
        spark.table(f"{db}.{name}").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .select(F.lit(db).alias("database"), F.lit(name).alias("table_name"), "rows")
        for db, name, _ in registered])
