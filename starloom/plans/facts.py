"""Builders of the three facts from staged sources and the written dimensions.

Each builder returns the fact lines annotated with ``drop_reason`` (NULL for kept
lines), so one pass both loads the fact and counts what was lost and why. Lookups
join the **current** version of a dimension within its source; required lookups
drop misses, optional ones leave a NULL key.

Joins of the line-sized side against headers and dimensions are left to the planner:
with adaptive execution a small dimension becomes a broadcast at run time and a hot
key (a walk-in customer, a best-selling product) is split across tasks by the
skew-join rule. The daily rate table is bounded by the calendar and broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import float_to_decimal, lead_time_days, line_measures, round_money
from starloom.operators.joins import attach_child_aggregate, convert_currency, in_small_tasks, lookup_keys
from starloom.plans.dimensions import EXPORT, LOCAL, preferred_addresses

SALES_COLUMNS = ["source", "order_no", "line_ref", "currency", "fx_rate", "sale_date", "second_date",
                 "customer_ref", "product_ref", "customer_key", "product_key", "location_key",
                 "salesperson_key", "quantity", "unit_price", "discount_pct", "gross", "discount", "net"]
PURCHASE_COLUMNS = ["purchase_no", "line_ref", "order_date", "receipt_date", "product_ref", "supplier_ref",
                    "product_key", "supplier_key", "quantity", "unit_cost", "gross"]
DELIVERY_COLUMNS = ["order_no", "order_date", "ship_date", "customer_ref", "customer_key", "location_key",
                    "carrier_key", "freight", "line_count", "lead_days"]


def current_members(dim: DataFrame, source: str, key_col: str, ref_name: str) -> DataFrame:
    """(natural key, surrogate key) of the current rows of one source."""
    cur = dim.where(F.col("source") == source)
    if "is_current" in dim.columns:
        cur = cur.where(F.col("is_current"))
    return cur.select(F.col("source_key").alias(ref_name), F.col(key_col))


def first_reason(rules: list[tuple[Column, str]]) -> Column:
    """The label of the first rule whose condition holds, else NULL."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def lookup_ship_to(orders: DataFrame, spelling_keys: DataFrame) -> DataFrame:
    """Attach the location_key of each order's ship-to spelling; a NULL country is a country of its own."""
    keys = spelling_keys.select(F.col("ship_country").alias("_country"), F.col("region").alias("_region"),
                                F.col("ship_city").alias("_city"), "location_key")
    match = (F.col("ship_country").eqNullSafe(F.col("_country")) & (F.col("region") == F.col("_region"))
             & (F.col("ship_city") == F.col("_city")))
    return orders.join(keys, match, "left").drop("_country", "_region", "_city")


def local_sales_lines(lines: DataFrame, orders: DataFrame, addresses: DataFrame,
                      dim_customer: DataFrame, dim_product: DataFrame, dim_location: DataFrame) -> DataFrame:
    """LOCAL order lines in BRL with keys and measures, annotated with drop reasons.

    Customer and home-district lookups run on the order headers, so the line-sized
    side is shuffled only for the header join and the product lookup.
    """
    customers = current_members(dim_customer, LOCAL, "customer_key", "customer_ref")
    products = current_members(dim_product, LOCAL, "product_key", "product_ref")
    districts = (dim_location.where(F.col("district_id").isNotNull())
                 .select("district_id", "location_key"))
    homes = (preferred_addresses(addresses).select("party_id", "district_id")
             .join(districts, "district_id", "left")
             .select("party_id", "location_key"))
    headers = orders.select("sale_id", F.col("party_id").cast("string").alias("customer_ref"), "sale_date",
                            "invoice_date", F.lit(True).alias("_has_order"))
    # Customers meet their homes first, on the party number, so that sale headers are joined once, on the
    # reference. Adaptive execution splits a hot customer only in a join whose sides are both freshly shuffled.
    customers = customers.withColumn("party_id", F.col("customer_ref").cast("bigint"))
    headers = lookup_keys(headers, lookup_keys(customers, homes, "party_id", False).drop("party_id"), "customer_ref", False)
    x = lookup_keys(lines.withColumn("product_ref", F.col("product_id").cast("string"))
                    .join(headers, "sale_id", "left"), products, "product_ref", False)
    measures = line_measures("quantity", "unit_price", F.lit(0).cast("decimal(5,4)"))
    return x.select(
        F.lit(LOCAL).alias("source"), F.col("sale_id").cast("string").alias("order_no"),
        F.col("line_id").cast("string").alias("line_ref"), F.lit("BRL").alias("currency"),
        F.lit(None).cast("decimal(12,6)").alias("fx_rate"), "sale_date",
        F.col("invoice_date").alias("second_date"), "customer_ref", "product_ref", "customer_key",
        "product_key", "location_key", F.lit(None).cast("bigint").alias("salesperson_key"), "quantity",
        F.col("unit_price").cast("decimal(12,2)").alias("unit_price"),
        F.lit(0).cast("decimal(5,4)").alias("discount_pct"),
        measures["gross"].alias("gross"), measures["discount"].alias("discount"), measures["net"].alias("net"),
        first_reason([
            (F.col("_has_order").isNull(), "unknown_order"),
            (F.col("quantity").isNull() | F.col("unit_price").isNull(), "null_value"),
            (F.col("customer_key").isNull(), "unknown_customer"),
            (F.col("product_key").isNull(), "unknown_product"),
        ]).alias("drop_reason"))


def export_sales_lines(lines: DataFrame, current_orders: DataFrame, rates: DataFrame,
                       dim_customer: DataFrame, dim_product: DataFrame, dim_salesperson: DataFrame,
                       spelling_keys: DataFrame) -> DataFrame:
    """EXPORT order lines converted to BRL at the order day's buy rate.

    Rate, customer, salesperson and ship-to lookups run on the current order headers.
    """
    customers = current_members(dim_customer, EXPORT, "customer_key", "customer_ref")
    products = current_members(dim_product, EXPORT, "product_key", "product_ref")
    people = dim_salesperson.select(F.col("source_key").alias("salesperson_ref"), "salesperson_key")
    headers = current_orders.select(
        "order_id", "order_date", "shipped_date",
        F.col("customer.customer_code").alias("customer_ref"),
        F.col("salesperson.employee_id").cast("string").alias("salesperson_ref"),
        "ship_country", F.coalesce(F.col("ship_region"), F.lit("")).alias("region"), "ship_city",
        F.lit(True).alias("_has_order"))
    headers = convert_currency(headers, rates, "order_date")
    headers = lookup_keys(lookup_keys(headers, customers, "customer_ref", False), people, "salesperson_ref", False)
    headers = lookup_ship_to(headers, spelling_keys)
    x = lookup_keys(lines.withColumn("product_ref", F.col("product_id").cast("string"))
                    .join(headers, "order_id", "left"), products, "product_ref", False)
    unit = round_money(float_to_decimal("unit_price", 2) * F.col("fx_rate"), 2, 12)
    pct = float_to_decimal("discount", 4, 5)
    measures = line_measures("quantity", unit, pct)
    return x.select(
        F.lit(EXPORT).alias("source"), F.col("order_id").cast("string").alias("order_no"),
        F.col("product_id").cast("string").alias("line_ref"), F.lit("USD").alias("currency"),
        F.col("fx_rate").cast("decimal(12,6)").alias("fx_rate"), F.col("order_date").alias("sale_date"),
        F.col("shipped_date").alias("second_date"), "customer_ref", "product_ref", "customer_key",
        "product_key", "location_key", "salesperson_key", "quantity", unit.alias("unit_price"),
        pct.alias("discount_pct"), measures["gross"].alias("gross"), measures["discount"].alias("discount"),
        measures["net"].alias("net"),
        first_reason([
            (F.col("_has_order").isNull(), "unknown_order"),
            (F.col("quantity").isNull() | F.col("unit_price").isNull(), "null_value"),
            (F.col("fx_rate").isNull(), "no_rate"),
            (F.col("customer_key").isNull(), "unknown_customer"),
            (F.col("product_key").isNull(), "unknown_product"),
        ]).alias("drop_reason"))


def purchase_lines(purchases: DataFrame, dim_product: DataFrame, dim_supplier: DataFrame) -> DataFrame:
    """One row per element of each purchase's line list, annotated with drop reasons."""
    items = purchases.select("purchase_id", "supplier_id", "order_date", "receipt_date",
                             F.explode("lines").alias("l"))
    products = current_members(dim_product, LOCAL, "product_key", "product_ref")
    suppliers = current_members(dim_supplier, LOCAL, "supplier_key", "supplier_ref")
    x = (items.select("purchase_id", "order_date", "receipt_date",
                      F.col("supplier_id").cast("string").alias("supplier_ref"),
                      F.col("l.line_id").alias("line_id"),
                      F.col("l.product_id").cast("string").alias("product_ref"),
                      F.col("l.quantity").alias("quantity"), F.col("l.unit_cost").alias("unit_cost"))
         .transform(lambda d: lookup_keys(d, products, "product_ref", False))
         .transform(lambda d: lookup_keys(d, suppliers, "supplier_ref", False)))
    gross = round_money(F.col("quantity").cast("decimal(10,0)") * F.col("unit_cost"))
    return x.select(
        F.col("purchase_id").cast("string").alias("purchase_no"), F.col("line_id").cast("string").alias("line_ref"),
        "order_date", "receipt_date", "product_ref", "supplier_ref", "product_key", "supplier_key", "quantity",
        F.col("unit_cost").cast("decimal(12,2)").alias("unit_cost"), gross.alias("gross"),
        first_reason([
            (F.col("unit_cost").isNull() | F.col("quantity").isNull(), "null_value"),
            (F.col("product_key").isNull(), "unknown_product"),
            (F.col("supplier_key").isNull(), "unknown_supplier"),
        ]).alias("drop_reason"))


def delivery_orders(current_orders: DataFrame, lines: DataFrame, rates: DataFrame, dim_customer: DataFrame,
                    dim_carrier: DataFrame, spelling_keys: DataFrame) -> DataFrame:
    """One row per current export order with converted freight and line count."""
    customers = current_members(dim_customer, EXPORT, "customer_key", "customer_ref")
    carriers = dim_carrier.select(F.col("source_key").alias("carrier_ref"), "carrier_key")
    x = (current_orders.select(
            "order_id", "order_date", "shipped_date", "freight",
            F.col("customer.customer_code").alias("customer_ref"),
            F.col("shipper.shipper_id").cast("string").alias("carrier_ref"),
            "ship_country", F.coalesce(F.col("ship_region"), F.lit("")).alias("region"), "ship_city")
         .transform(lambda d: convert_currency(d, rates, "order_date", "buy_rate"))
         .transform(lambda d: attach_child_aggregate(d, lines, "order_id",
                                                     [F.count(F.lit(1)).cast("int").alias("line_count")]))
         .transform(lambda d: lookup_keys(d, customers, "customer_ref", False))
         .transform(lambda d: lookup_keys(d, carriers, "carrier_ref", False))
         .transform(lambda d: lookup_ship_to(d, spelling_keys)))
    freight = round_money(float_to_decimal("freight", 2) * F.col("buy_rate"))
    return x.select(
        F.col("order_id").cast("string").alias("order_no"), "order_date",
        F.col("shipped_date").alias("ship_date"), "customer_ref", "customer_key", "location_key",
        "carrier_key", freight.alias("freight"), "line_count",
        lead_time_days("order_date", "shipped_date").alias("lead_days"),
        F.when(F.col("buy_rate").isNull(), F.lit("no_rate")).alias("drop_reason"))
