"""Business reports over the warehouse and its marts.

Reports are aggregates grouped by business attributes; facts are summed per key
before any drill-across join, so totals are never double counted. Ranked reports
keep their top-k limit because the ranking is the report; ties are broken
explicitly so that the ranking is deterministic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.columns import rounded_mean, rounded_ratio
from starloom.operators.calendar import MONTH_NAMES
from starloom.operators.joins import DAY_TABLE_LIMIT, bounded_broadcast, count_rows
from starloom.operators.scd2 import rows_as_of, version_history
from starloom.plans.warehouse import open_warehouse

DEFAULT_AS_OF = dt.date(2026, 1, 1)


def _month_name(month: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), month)


def _period(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM")


def ranked(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Top ``k`` rows in ``order`` with a 1-based rank (a top-k sort, then a window over k rows)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


# ---------------------------------------------------------------- volumes and revenue
def table_volumes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Row counts of the warehouse facts, the calendar and the mart facts."""
    wh = open_warehouse(spark, raw_dir)
    return count_rows({
        "dw.fact_sales": wh.table("fact_sales"), "dw.fact_purchases": wh.table("fact_purchases"),
        "dw.fact_deliveries": wh.table("fact_deliveries"), "dw.dim_date": wh.table("date_dimension"),
        "mart_sales.fact_sales": wh.mart("sales")["fact_sales"],
        "mart_procurement.fact_purchases": wh.mart("procurement")["fact_purchases"],
        "mart_logistics.fact_deliveries": wh.mart("logistics")["fact_deliveries"],
    }, "object", "rows")


def monthly_revenue_of(sales: DataFrame) -> DataFrame:
    return (sales.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"), "source")
            .agg(F.sum("net").cast("decimal(24,2)").alias("revenue"),
                 F.sum("quantity").cast("bigint").alias("units"))
            .select("year", "month", _month_name(F.col("month")).alias("month_name"), "source", "revenue",
                    "units", F.format_string("%04d-%02d", "year", "month").alias("period")))


def monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Net revenue (BRL) and units per calendar month of the sale date and source."""
    return monthly_revenue_of(open_warehouse(spark, raw_dir).table("fact_sales"))


def revenue_by_category_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue, units and lines per month, source and category of the version each line points to."""
    wh = open_warehouse(spark, raw_dir)
    per_key = wh.table("fact_sales").groupBy(_period(F.col("sale_date")).alias("period"), "source", "product_key").agg(
        F.sum("net").alias("net"), F.sum("quantity").alias("qty"), F.count(F.lit(1)).alias("n"))
    x = per_key.join(wh.table("dim_product").select("product_key", "category"), "product_key", "left")
    return x.groupBy("period", "source", "category").agg(
        F.sum("net").cast("decimal(24,2)").alias("revenue"), F.sum("qty").cast("bigint").alias("units"),
        F.sum("n").cast("bigint").alias("lines"))


def _mart_sales_products(wh) -> DataFrame:
    """Units and revenue per (product_key, source) of the sales mart, with name and category.

    The fact is summed per key before the join, so the join sees one row per product.
    """
    m = wh.mart("sales")
    per_key = m["fact_sales"].groupBy("product_key", "source").agg(
        F.sum("quantity").alias("quantity"), F.sum("net").alias("net"))
    return per_key.join(m["dim_product"].select("product_key", "name", "category"), "product_key")


def top_products_by_revenue(spark: SparkSession, raw_dir: str, k: int = 10) -> DataFrame:
    """The k (name, category, source) groups with the highest net revenue."""
    g = (_mart_sales_products(open_warehouse(spark, raw_dir)).groupBy("name", "category", "source")
         .agg(F.sum("quantity").cast("bigint").alias("units"), F.sum("net").cast("decimal(24,2)").alias("revenue")))
    order = [F.col("revenue").desc(), F.col("name").asc(), F.col("category").asc_nulls_first(), F.col("source").asc()]
    return ranked(g, order, k).select("rank", "name", "category", "source", "units", "revenue")


def top_products_by_units(spark: SparkSession, raw_dir: str, k: int = 5) -> DataFrame:
    """The k (name, category) groups selling the most units across both sources."""
    g = (_mart_sales_products(open_warehouse(spark, raw_dir)).groupBy("name", "category")
         .agg(F.sum("quantity").cast("bigint").alias("units"), F.sum("net").cast("decimal(24,2)").alias("revenue")))
    order = [F.col("units").desc(), F.col("revenue").desc(), F.col("name").asc(), F.col("category").asc_nulls_first()]
    return ranked(g, order, k).select("rank", "name", "category", "units", "revenue")


def _brazil_sales(wh) -> DataFrame:
    """Net per (location, source, order) of the sales mart at Brazilian locations.

    Lines are summed per order and location before the join, so the join and the
    distinct-order counts see one row per order.
    """
    m = wh.mart("sales")
    loc = m["dim_location"].where(F.col("country") == "Brasil").select("location_key", "state_code", "state_name")
    per_order = (m["fact_sales"].where(F.col("location_key").isNotNull())
                 .groupBy("location_key", "source", "order_no").agg(F.sum("net").alias("net")))
    return per_order.join(loc, "location_key")


def revenue_by_state(spark: SparkSession, raw_dir: str, k: int = 15) -> DataFrame:
    """The k Brazilian states with the highest net revenue, with distinct orders."""
    g = _brazil_sales(open_warehouse(spark, raw_dir)).groupBy("state_code", "state_name").agg(
        F.sum("net").cast("decimal(24,2)").alias("revenue"),
        F.count_distinct("source", "order_no").cast("bigint").alias("orders"))
    order = [F.col("revenue").desc(), F.col("state_code").asc_nulls_last(), F.col("state_name").asc_nulls_last()]
    return ranked(g, order, k).select("rank", "state_code", "state_name", "revenue", "orders")


def approx_orders_by_state(spark: SparkSession, raw_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact revenue and a HyperLogLog++ estimate of distinct orders per Brazilian state."""
    order_id = F.concat_ws("|", F.col("source"), F.col("order_no"))
    return _brazil_sales(open_warehouse(spark, raw_dir)).groupBy("state_code", "state_name").agg(
        F.sum("net").cast("decimal(24,2)").alias("revenue"),
        F.approx_count_distinct(order_id, rsd).cast("bigint").alias("approx_orders"))


def approx_order_value_quantiles(spark: SparkSession, raw_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of order value per source and year (Greenwald-Khanna sketch)."""
    orders = (open_warehouse(spark, raw_dir).table("fact_sales")
              .groupBy("source", "order_no").agg(F.sum("net").alias("value"), F.min("sale_date").alias("d")))
    q = orders.groupBy("source", F.year("d").alias("year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("p"))
    return q.select("source", "year", "orders", *[F.col("p")[i].cast("decimal(24,2)").alias(n)
                                                   for i, n in enumerate(["p50", "p90", "p99"])])


# ---------------------------------------------------------------- seasonality
def _local_days(wh) -> DataFrame:
    """LOCAL net per sale date (days with sales only), with the calendar attributes of the day."""
    dates = wh.table("date_dimension").select(F.col("date").alias("sale_date"), "weekday", "weekday_name",
                                              "is_holiday", "is_optional_day")
    per_day = (wh.table("fact_sales").where(F.col("source") == "LOCAL")
               .groupBy("sale_date").agg(F.sum("net").alias("net")))
    return per_day.join(bounded_broadcast(dates, DAY_TABLE_LIMIT), "sale_date")


def _per_day(df: DataFrame, keys: list) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.sum("net").cast("decimal(24,2)").alias("revenue")
    ).withColumn("revenue_per_day", (F.col("revenue").cast("double") / F.col("days")))


def weekday_seasonality(spark: SparkSession, raw_dir: str) -> DataFrame:
    """LOCAL days with sales, revenue and revenue per such day, per weekday."""
    return _per_day(_local_days(open_warehouse(spark, raw_dir)), ["weekday", "weekday_name"]).select(
        F.col("weekday").cast("int"), "weekday_name", "days", "revenue", "revenue_per_day")


def holiday_effect(spark: SparkSession, raw_dir: str) -> DataFrame:
    """LOCAL revenue per selling day on legal holidays, optional days off and ordinary days."""
    kind = (F.when(F.col("is_holiday"), F.lit("FERIADO"))
            .when(F.col("is_optional_day"), F.lit("PONTO FACULTATIVO")).otherwise(F.lit("DIA COMUM")))
    return _per_day(_local_days(open_warehouse(spark, raw_dir)).withColumn("day_type", kind), ["day_type"])


# ---------------------------------------------------------------- logistics and procurement
def _freight_stats(df: DataFrame) -> list[Column]:
    return [
        rounded_mean(F.sum("freight"), F.count("freight"), 2, 2).alias("mean_freight"),
        F.sum("freight").cast("decimal(24,2)").alias("total_freight"),
    ]


def carrier_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders, mean lead days and freight per carrier over the logistics mart."""
    m = open_warehouse(spark, raw_dir).mart("logistics")
    per_key = m["fact_deliveries"].where(F.col("carrier_key").isNotNull()).groupBy("carrier_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("lead_days").alias("lead_sum"), F.count("lead_days").alias("lead_n"),
        F.sum("freight").alias("freight_sum"), F.count("freight").alias("freight_n"))
    x = per_key.join(m["dim_carrier"].select("carrier_key", F.col("name").alias("carrier")), "carrier_key")
    return x.groupBy("carrier").agg(
        F.sum("n").cast("bigint").alias("orders"),
        rounded_mean(F.sum("lead_sum"), F.sum("lead_n"), 0, 1, 10).alias("mean_lead_days"),
        rounded_mean(F.sum("freight_sum"), F.sum("freight_n"), 2, 2).alias("mean_freight"),
        F.sum("freight_sum").cast("decimal(24,2)").alias("total_freight"))


def freight_by_line_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders, mean and total freight per number of lines on the order."""
    d = open_warehouse(spark, raw_dir).table("fact_deliveries")
    return d.groupBy("line_count").agg(F.count(F.lit(1)).cast("bigint").alias("orders"), *_freight_stats(d))


def executive_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row: sales lines, revenue, mean delivery lead days and mean freight."""
    wh = open_warehouse(spark, raw_dir)
    s = wh.table("fact_sales").agg(F.count(F.lit(1)).cast("bigint").alias("sales_lines"),
                                   F.sum("net").cast("decimal(24,2)").alias("revenue"))
    d = wh.table("fact_deliveries").agg(
        rounded_mean(F.sum("lead_days"), F.count("lead_days"), 0, 1, 10).alias("mean_lead_days"),
        rounded_mean(F.sum("freight"), F.count("freight"), 2, 2).alias("mean_freight"))
    return s.crossJoin(d)


def product_margin(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Drill-across of purchases and LOCAL sales per product: unit cost, price and margin."""
    wh = open_warehouse(spark, raw_dir)
    pm, sm = wh.mart("procurement"), wh.mart("sales")
    pp = pm["dim_product"].select("product_key", "source_key")
    bought = (pm["fact_purchases"].groupBy("product_key").agg(F.sum("quantity").alias("q"), F.sum("gross").alias("g"))
              .join(pp, "product_key").groupBy("source_key")
              .agg(F.sum("q").cast("bigint").alias("qty_bought"), F.sum("g").alias("cost")))
    sp = sm["dim_product"].where(F.col("source") == "LOCAL")
    sold = (sm["fact_sales"].where(F.col("source") == "LOCAL").groupBy("product_key")
            .agg(F.sum("quantity").alias("q"), F.sum("net").alias("r"))
            .join(sp.select("product_key", "source_key"), "product_key")
            .groupBy("source_key").agg(F.sum("q").cast("bigint").alias("qty_sold"), F.sum("r").alias("revenue")))
    names = (sp.groupBy("source_key").agg(F.max_by("name", "version").alias("name")))
    x = bought.join(sold, "source_key").join(names, "source_key", "left")
    cost_c = (F.col("cost") * 100).cast("decimal(38,0)")
    rev_c = (F.col("revenue") * 100).cast("decimal(38,0)")
    qb, qs = F.col("qty_bought").cast("decimal(38,0)"), F.col("qty_sold").cast("decimal(38,0)")
    unit_cost = F.when(F.col("qty_bought") != 0, rounded_ratio(cost_c, qb * 100, 2))
    unit_price = F.when(F.col("qty_sold") != 0, rounded_ratio(rev_c, qs * 100, 2))
    margin = F.when((F.col("qty_bought") != 0) & (F.col("qty_sold") != 0),
                    rounded_ratio(rev_c * qb - cost_c * qs, qs * qb * 100, 2))
    out = x.select("source_key", "name", "qty_bought", "qty_sold", unit_cost.alias("unit_cost"),
                   unit_price.alias("unit_price"), margin.alias("unit_margin"))
    pct = F.when(F.col("unit_price").isNotNull() & (F.col("unit_price") != 0),
                 F.bround(F.col("unit_margin").cast("double") / F.col("unit_price").cast("double") * 100, 1))
    return out.withColumn("margin_pct", pct)


def supplier_lead_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per LOCAL supplier: purchase orders, received orders and days from order to receipt."""
    p = (open_warehouse(spark, raw_dir).table("fact_purchases")
         .select("purchase_no", "supplier_ref", "order_date", "receipt_date").distinct()
         .withColumn("lead", F.datediff("receipt_date", "order_date")))
    return p.groupBy("supplier_ref").agg(
        F.count_distinct("purchase_no").cast("bigint").alias("purchases"),
        F.count_distinct(F.when(F.col("receipt_date").isNotNull(), F.col("purchase_no"))).cast("bigint")
        .alias("received"),
        rounded_mean(F.sum("lead"), F.count("lead"), 0, 1, 10).alias("mean_lead_days"),
        F.max("lead").cast("int").alias("max_lead_days"),
        F.count_distinct(F.when(F.col("lead") < 0, F.col("purchase_no"))).cast("bigint").alias("early_receipts"))


def cheapest_supplier_per_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per LOCAL product bought, the supplier with the lowest quantity-weighted mean unit cost."""
    p = open_warehouse(spark, raw_dir).table("fact_purchases")
    g = (p.groupBy("product_ref", "supplier_ref")
         .agg(F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("unit_cost")).alias("spend"),
              F.sum("quantity").alias("qty"))
         .where(F.col("qty") > 0)
         .withColumn("mean_exact", F.col("spend").cast("decimal(38,18)") / F.col("qty").cast("decimal(20,0)")))
    w = Window.partitionBy("product_ref").orderBy(F.col("mean_exact"), F.col("supplier_ref").cast("bigint"))
    best = (g.withColumn("_rn", F.row_number().over(w))
            .withColumn("suppliers", F.count(F.lit(1)).over(Window.partitionBy("product_ref")))
            .where(F.col("_rn") == 1))
    return best.select("product_ref", "supplier_ref",
                       rounded_ratio((F.col("spend") * 100).cast("decimal(38,0)"), F.col("qty") * 100, 2)
                       .alias("mean_cost"), F.col("suppliers").cast("bigint"))


# ---------------------------------------------------------------- history views
def facts_by_version(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales lines and net revenue per product version; new versions have none yet."""
    wh = open_warehouse(spark, raw_dir)
    dim = wh.table("dim_product_history").select("product_key", "source", "source_key", "version", "is_current")
    per_key = wh.table("fact_sales").groupBy("product_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"), F.sum("net").cast("decimal(24,2)").alias("net"))
    return per_key.join(dim, "product_key").select("source", "source_key", "version", "is_current", "lines", "net")


def member_version_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every version of each product that has more than one after the refresh."""
    dim = open_warehouse(spark, raw_dir).table("dim_product_history")
    return version_history(dim, ["source", "source_key"]).select(
        "source", "source_key", "version", "name", "category", "price", "valid_from", "valid_to", "is_current")


def product_version_as_of(spark: SparkSession, raw_dir: str, day: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The product dimension as it stood on ``day``: one valid version per product."""
    dim = open_warehouse(spark, raw_dir).table("dim_product_history")
    return rows_as_of(dim, day).select("source", "source_key", "version", "name", "category", "price")


# ---------------------------------------------------------------- load diagnostics
def late_arrivals(spark: SparkSession, raw_dir: str, late_days: int = 3) -> DataFrame:
    """Orders per source and order month arriving ``late_days`` or more after the order date."""
    s = open_warehouse(spark, raw_dir).staged()
    local = s["store_orders"].select(F.lit("LOCAL").alias("source"), F.col("sale_date").alias("d"), "ingested_at")
    first = (s["export_orders"].groupBy("order_id")
             .agg(F.min_by("order_date", "ingested_at").alias("d"), F.min("ingested_at").alias("ingested_at")))
    export = first.select(F.lit("EXPORT").alias("source"), "d", "ingested_at")
    x = local.unionByName(export).withColumn("delay", F.datediff(F.to_date("ingested_at"), F.col("d")))
    return x.groupBy("source", _period(F.col("d")).alias("year_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"), F.count_if(F.col("delay") >= late_days).alias("late_orders"),
        F.max("delay").cast("int").alias("max_delay_days"))


def orders_lost_in_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders with source lines but no sales-fact row, with the first reason they were lost."""
    wh = open_warehouse(spark, raw_dir)
    s = wh.staged()
    sales = wh.table("fact_sales").select("source", "order_no").distinct()
    cust = wh.table("dim_customer").where(F.col("is_current")).select("source", F.col("source_key").alias("cref"))
    rates = wh.table("daily_usd_rates").select(F.col("rate_date").alias("order_date"), F.lit(True).alias("_rate"))
    l_lines = s["store_order_lines"].groupBy("sale_id").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    local = (s["store_orders"].join(l_lines, "sale_id")
             .select(F.lit("LOCAL").alias("source"), F.col("sale_id").cast("string").alias("order_no"),
                     F.col("sale_date").alias("order_date"), "lines",
                     F.col("party_id").cast("string").alias("cref"), F.lit(True).alias("_rate")))
    e_lines = s["export_order_lines"].groupBy("order_id").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    export = (wh.current_export_orders().join(e_lines, "order_id")
              .join(bounded_broadcast(rates, DAY_TABLE_LIMIT), "order_date", "left")
              .select(F.lit("EXPORT").alias("source"), F.col("order_id").cast("string").alias("order_no"),
                      "order_date", "lines", F.col("customer.customer_code").alias("cref"), "_rate"))
    lost = (local.unionByName(export).join(sales, ["source", "order_no"], "left_anti")
            .join(cust.withColumn("_known", F.lit(True)), ["source", "cref"], "left"))
    reason = (F.when(F.col("_rate").isNull(), F.lit("no_rate"))
              .when(F.col("_known").isNull(), F.lit("unknown_customer")).otherwise(F.lit("no_valid_line")))
    return lost.select("source", "order_no", "order_date", "lines", reason.alias("reason"))



# ---------------------------------------------------------------- added reports
def salesperson_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per salesperson of the sales mart: orders, lines, revenue and the discount given.

    Lines are summed per salesperson key before the dimension join;
    ``discount_rate`` = discount / gross rounded half away from zero to 4 places.
    """
    m = open_warehouse(spark, raw_dir).mart("sales")
    per_key = (m["fact_sales"].where(F.col("salesperson_key").isNotNull()).groupBy("salesperson_key")
               .agg(F.count_distinct("source", "order_no").cast("bigint").alias("orders"),
                    F.count(F.lit(1)).cast("bigint").alias("lines"),
                    F.sum("gross").cast("decimal(24,2)").alias("gross"),
                    F.sum("discount").cast("decimal(24,2)").alias("discount"),
                    F.sum("net").cast("decimal(24,2)").alias("revenue")))
    people = m["dim_salesperson"].select("salesperson_key", "name", "country")
    rate = rounded_ratio((F.col("discount") * 100).cast("decimal(38,0)"),
                         (F.col("gross") * 100).cast("decimal(38,0)"), 4, 10)
    return per_key.join(people, "salesperson_key").select(
        "salesperson_key", "name", "country", "orders", "lines", "revenue", "discount",
        F.when(F.col("gross") != 0, rate).alias("discount_rate"))


def invoice_lag_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """LOCAL sales per month: orders, invoiced orders, days from sale to invoice.

    Per order (its lines share dates), lag = invoice date - sale date; months count
    orders with an invoice, the exact mean lag rounded to 1 place, the longest lag and
    invoices dated before the sale.
    """
    orders = (open_warehouse(spark, raw_dir).table("fact_sales").where(F.col("source") == "LOCAL")
              .groupBy("order_no").agg(F.min("sale_date").alias("sale_date"), F.min("second_date").alias("inv"))
              .withColumn("lag", F.datediff("inv", "sale_date")))
    return orders.groupBy(_period(F.col("sale_date")).alias("period")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count("inv").cast("bigint").alias("invoiced"),
        rounded_mean(F.sum("lag"), F.count("lag"), 0, 1, 10).alias("mean_lag_days"),
        F.max("lag").cast("int").alias("max_lag_days"),
        F.count_if(F.col("lag") < 0).alias("invoiced_before_sale"))
