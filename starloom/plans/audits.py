"""Audit jobs over a loaded warehouse and its marts.

Each job takes a session and the folder of raw source files, opens (or reuses) the
warehouse loaded from that folder, and returns a small DataFrame of counts. Audits
report; they never repair. A count that should be zero on a correct load is said so
in the job's docstring.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import quality
from starloom.plans import dimensions as dims
from starloom.plans.marts import CUSTOMER_DENIED, MART_DATE_ROLES, MART_FACT, MART_KEYS, MARTS
from starloom.plans.reports import top_products_by_units
from starloom.plans.warehouse import open_warehouse
from starloom.sources.schemas import RAW_TABLES
from starloom.sources.staging import read_raw

_HISTORY = ["version", "valid_from", "is_current"]


def _all_but(df: DataFrame, *allowed_null: str) -> list[str]:
    return [c for c in df.columns if c not in allowed_null]


def staging_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows read, rejected (NULL in a promised column, or exact repeat) and accepted per raw table.

    Staging writes accepted rows, the quarantine and these counts; the counts are
    read back from the staging store.
    """
    wh = open_warehouse(spark, raw_dir)
    wh.staged(*RAW_TABLES)
    return spark.read.parquet(wh.path("staging/counts")).select(
        "table_name", "rows_read", "rows_rejected", "rows_accepted")


def constraint_rules(t: dict[str, DataFrame]) -> dict[str, dict]:
    """Key, not-null and history rules of the ten warehouse tables."""
    return {
        "date_dimension": {"key": ["date_key"], "not_null": _all_but(t["date_dimension"], "holiday_name")},
        "dim_location": {"key": ["district_id", "country", "state_code", "city"], "nullable_key": True,
                         "not_null": ["location_key", "country"]},
        "dim_product": {"key": ["source", "source_key", "version"],
                        "not_null": _all_but(t["dim_product"], "category", "price", "valid_to"),
                        "history": ["source", "source_key"]},
        "dim_customer": {"key": ["source", "source_key", "version"],
                         "not_null": ["customer_key", "source", "source_key", *_HISTORY],
                         "history": ["source", "source_key"]},
        "dim_salesperson": {"key": ["source_key"], "not_null": ["salesperson_key"]},
        "dim_supplier": {"key": ["source", "source_key"],
                         "not_null": ["supplier_key", "source", "source_key", "name"]},
        "dim_carrier": {"key": ["source_key"], "not_null": ["carrier_key", "name"]},
        "fact_sales": {"key": ["source", "order_no", "line_ref"],
                       "not_null": _all_but(t["fact_sales"], "fx_rate", "second_date", "location_key",
                                            "salesperson_key")},
        "fact_purchases": {"key": ["purchase_no", "line_ref"],
                           "not_null": _all_but(t["fact_purchases"], "receipt_date")},
        "fact_deliveries": {"key": ["order_no"], "not_null": ["order_no", "order_date"]},
    }


def constraint_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Violations of key, not-null and type-2 rules per warehouse table; all 0 on a correct load."""
    tables = open_warehouse(spark, raw_dir).load_all()
    return quality.check_constraints(tables, constraint_rules(tables))


# Declared lengths of the warehouse's text columns, in characters.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "date_dimension": {"month_name": 15, "weekday_name": 15, "holiday_name": 60},
    "dim_location": {"state_name": 60, "state_code": 30, "city": 255, "city_zone": 255, "district": 255, "country": 40,
                     "census_code": 10},
    "dim_product": {"source": 10, "name": 255, "category": 255},
    "dim_customer": {"source": 10, "name": 255, "masked_id": 20, "sex": 20, "marital_status": 20, "income_band": 20,
                     "country": 40},
    "dim_salesperson": {"name": 120, "title": 60, "city": 40, "country": 40},
    "dim_supplier": {"source": 10, "name": 255, "city": 60, "country": 40},
    "dim_carrier": {"name": 80, "phone": 40},
    "fact_sales": {"order_no": 20, "source": 10, "currency": 3},
    "fact_purchases": {"purchase_no": 20},
    "fact_deliveries": {"order_no": 20},
}


def text_length_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Greatest length and overlong values of every warehouse text column with a declared length."""
    tables = open_warehouse(spark, raw_dir).load_all()
    return reduce(DataFrame.unionByName, [
        quality.text_lengths(tables[name], limits).select(F.lit(name).alias("table_name"), "*") for name, limits in TEXT_LIMITS.items()])


def reconciliation_pairs(spark: SparkSession, raw_dir: str) -> list[tuple[str, DataFrame, DataFrame]]:
    wh = open_warehouse(spark, raw_dir)
    g = {n: wh.staged_groups(n) for n in RAW_TABLES}
    cur = wh.current_export_orders()
    prod, cust, supp = wh.table("dim_product"), wh.table("dim_customer"), wh.table("dim_supplier")
    sales = wh.table("fact_sales")
    parties0 = dims.snapshot_rows(g["parties"])
    return [
        ("local_products", dims.snapshot_rows(g["store_products"]).where(F.col("category_name").isNotNull()),
         prod.where((F.col("source") == "LOCAL") & F.col("is_current"))),
        ("export_products", g["export_products"], prod.where(F.col("source") == "EXPORT")),
        ("local_customers", parties0.where(F.col("party_type").isin(1, 2)), cust.where(F.col("source") == "LOCAL")),
        ("export_customers", cur.select("customer.customer_code").where(F.col("customer_code").isNotNull()).distinct(),
         cust.where(F.col("source") == "EXPORT")),
        ("salespeople", cur.select("salesperson.employee_id").where(F.col("employee_id").isNotNull()).distinct(),
         wh.table("dim_salesperson")),
        ("carriers", cur.select("shipper.shipper_id").where(F.col("shipper_id").isNotNull()).distinct(),
         wh.table("dim_carrier")),
        ("local_suppliers", parties0.where(F.col("party_type") == 3), supp.where(F.col("source") == "LOCAL")),
        ("export_suppliers", g["export_products"].select("supplier.supplier_id")
         .where(F.col("supplier_id").isNotNull()).distinct(), supp.where(F.col("source") == "EXPORT")),
        ("local_sales_lines", g["store_order_lines"], sales.where(F.col("source") == "LOCAL")),
        ("export_sales_lines", g["export_order_lines"], sales.where(F.col("source") == "EXPORT")),
        ("purchase_lines", g["store_purchases"].select(F.explode("lines")), wh.table("fact_purchases")),
        ("deliveries", cur, wh.table("fact_deliveries")),
        *[(f"{m}_mart", wh.table(MART_FACT[m]), wh.mart(m)[MART_FACT[m]]) for m in MARTS],
    ]


def row_count_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Source rows beside warehouse (and mart) rows per loaded table; differences show losses."""
    return quality.reconcile_counts(reconciliation_pairs(spark, raw_dir))


def sales_measure_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Measure identities of the sales fact (errors 0 on a correct load) and informational counts."""
    return quality.audit_measures(open_warehouse(spark, raw_dir).table("fact_sales"))


def currency_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Conversion applied in the sales fact per source and original currency."""
    return quality.audit_currency(open_warehouse(spark, raw_dir).table("fact_sales"))


def orphan_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """NULL and dangling foreign keys of the three facts; dangling is 0 on a correct load."""
    wh = open_warehouse(spark, raw_dir)
    t = wh.load_all()
    checks = [
        ("sales_customer", "fact_sales", "customer_key", "dim_customer", "customer_key"),
        ("sales_product", "fact_sales", "product_key", "dim_product", "product_key"),
        ("sales_location", "fact_sales", "location_key", "dim_location", "location_key"),
        ("sales_salesperson", "fact_sales", "salesperson_key", "dim_salesperson", "salesperson_key"),
        ("sales_date", "fact_sales", "sale_date", "date_dimension", "date"),
        ("sales_second_date", "fact_sales", "second_date", "date_dimension", "date"),
        ("purchases_product", "fact_purchases", "product_key", "dim_product", "product_key"),
        ("purchases_supplier", "fact_purchases", "supplier_key", "dim_supplier", "supplier_key"),
        ("purchases_order_date", "fact_purchases", "order_date", "date_dimension", "date"),
        ("deliveries_customer", "fact_deliveries", "customer_key", "dim_customer", "customer_key"),
        ("deliveries_location", "fact_deliveries", "location_key", "dim_location", "location_key"),
        ("deliveries_carrier", "fact_deliveries", "carrier_key", "dim_carrier", "carrier_key"),
        ("deliveries_order_date", "fact_deliveries", "order_date", "date_dimension", "date"),
    ]
    return reduce(DataFrame.unionByName, [quality.find_orphans(t[f], fk, t[d], dk, label)
                                          for label, f, fk, d, dk in checks])


def scd2_integrity_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Type-2 invariants of the refreshed product and customer dimensions, per source."""
    wh = open_warehouse(spark, raw_dir)
    return quality.audit_scd2(wh.table("dim_product_history"), "product").unionByName(
        quality.audit_scd2(wh.table("dim_customer_history"), "customer"))


def census_enrichment_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Brazilian locations with a census code and a population, for districts and destinations."""
    kind = F.when(F.col("district_id").isNotNull(), F.lit("district")).otherwise(F.lit("destination"))
    return quality.audit_enrichment(open_warehouse(spark, raw_dir).table("dim_location"),
                                    F.col("country") == "Brasil", kind, ["census_code", "population"])


def mart_conformance_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Members shared by two marts and how many differ; differing is 0 for marts of one warehouse."""
    wh = open_warehouse(spark, raw_dir)
    s, p, lg = wh.mart("sales"), wh.mart("procurement"), wh.mart("logistics")
    pairs = [
        ("product", "sales", "procurement", s["dim_product"], p["dim_product"], "product_key",
         s["dim_product"].columns),
        ("location", "sales", "logistics", s["dim_location"], lg["dim_location"], "location_key",
         lg["dim_location"].columns),
        ("customer", "sales", "logistics", s["dim_customer"], lg["dim_customer"], "customer_key",
         lg["dim_customer"].columns),
        ("date", "sales", "procurement", s["dim_date"], p["dim_date"], "date_key", s["dim_date"].columns),
        ("date", "sales", "logistics", s["dim_date"], lg["dim_date"], "date_key", s["dim_date"].columns),
    ]
    return reduce(DataFrame.unionByName, [
        quality.audit_conformance(a, b, key, cols).select(
            F.lit(dim).alias("dimension"), F.lit(ma).alias("mart_a"), F.lit(mb).alias("mart_b"),
            "shared", "differing")
        for dim, ma, mb, a, b, key, cols in pairs])


def unused_mart_members(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mart members no fact row of the mart uses; 0 for marts cut correctly."""
    wh = open_warehouse(spark, raw_dir)
    parts = []
    for mart in MARTS:
        tables = wh.mart(mart)
        fact = tables[MART_FACT[mart]]
        roles = {"dim_date": ("date", MART_DATE_ROLES[mart])}
        roles.update({t: (k, [k]) for t, k in MART_KEYS[mart].items()})
        for table, (dim_key, fact_keys) in roles.items():
            parts.append(quality.find_unused_members(tables[table], fact, dim_key, fact_keys).select(
                F.lit(mart).alias("mart"), F.lit(table).alias("table_name"), "members", "unused"))
    return reduce(DataFrame.unionByName, parts)


def sensitive_column_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Personal-data columns present in each mart's customer table (sales 5, logistics 0)."""
    wh = open_warehouse(spark, raw_dir)
    return quality.audit_sensitive_columns(
        spark, {m: wh.mart(m)["dim_customer"] for m in ("sales", "logistics")}, CUSTOMER_DENIED)


def dimension_version_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Members and historical versions in the sales mart rebuilt after the history refreshes."""
    tables = open_warehouse(spark, raw_dir).mart("sales", after_history=True)
    return quality.audit_versions({t: tables[t] for t in ("dim_product", "dim_customer")})


def _metric(df: DataFrame, subject: str, metrics: dict[str, F.Column]) -> DataFrame:
    row = df.agg(*[expr.cast("string").alias(name) for name, expr in metrics.items()])
    stack = ", ".join(f"'{n}', `{n}`" for n in metrics)
    return row.selectExpr(f"'{subject}' AS subject", f"stack({len(metrics)}, {stack}) AS (metric, value)")


def load_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Post-load summary as (subject, metric, value) text rows."""
    wh = open_warehouse(spark, raw_dir)
    t = wh.load_all()
    c = F.count_if
    n = F.count(F.lit(1))
    parts = [
        _metric(t["date_dimension"], "calendar", {
            "days": n, "holidays": c(F.col("is_holiday")), "optional_days": c(F.col("is_optional_day")),
            "first_date": F.min("date"), "last_date": F.max("date")}),
        _metric(t["daily_usd_rates"], "rates", {
            "days": n, "first_date": F.min("rate_date"), "last_date": F.max("rate_date"),
            "min_buy": F.min("buy_rate"), "max_buy": F.max("buy_rate")}),
        _metric(wh.staged()["census_cities"], "census", {"cities": n, "with_population": F.count("population")}),
    ]
    for name in ["dim_location", "dim_product", "dim_customer", "dim_salesperson", "dim_supplier", "dim_carrier"]:
        df = t[name]
        metrics = {"rows": n}
        if "source" in df.columns:
            metrics["rows_LOCAL"] = c(F.col("source") == "LOCAL")
            metrics["rows_EXPORT"] = c(F.col("source") == "EXPORT")
        if name == "dim_location":
            metrics["rows_brasil"] = c(F.col("country") == "Brasil")
        parts.append(_metric(df, name, metrics))
    parts += [
        _metric(t["fact_sales"], "fact_sales", {"rows": n, "net_total": F.sum("net")}),
        _metric(t["fact_purchases"], "fact_purchases", {"rows": n, "gross_total": F.sum("gross")}),
        _metric(t["fact_deliveries"], "fact_deliveries", {"rows": n, "freight_total": F.sum("freight")}),
    ]
    return reduce(DataFrame.unionByName, parts)


def duplicate_raw_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact repeats and shared first-column values in every raw table."""
    return reduce(DataFrame.unionByName,
                  [quality.profile_repeats(read_raw(spark, raw_dir, n), n) for n in RAW_TABLES])


def warehouse_audit_run(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All warehouse audits as (audit, item, metric, value) rows."""
    return _long_form({
        "row_count_reconciliation": (row_count_reconciliation(spark, raw_dir), ["check"]),
        "sales_measure_audit": (sales_measure_audit(spark, raw_dir), []),
        "currency_audit": (currency_audit(spark, raw_dir), ["source", "currency"]),
        "orphan_keys": (orphan_keys(spark, raw_dir), ["fk"]),
        "scd2_integrity_audit": (scd2_integrity_audit(spark, raw_dir), ["dimension", "source"]),
        "census_enrichment_audit": (census_enrichment_audit(spark, raw_dir), ["kind"]),
    })


def mart_audit_run(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All mart audits as (audit, item, metric, value) rows."""
    wh = open_warehouse(spark, raw_dir)
    counts = quality.reconcile_counts(
        [(f"{m}_mart", wh.table(MART_FACT[m]), wh.mart(m)[MART_FACT[m]]) for m in MARTS])
    return _long_form({
        "mart_counts": (counts, ["check"]),
        "orphan_keys": (mart_orphans(spark, raw_dir), ["fk"]),
        "mart_conformance_audit": (mart_conformance_audit(spark, raw_dir), ["dimension", "mart_a", "mart_b"]),
        "unused_mart_members": (unused_mart_members(spark, raw_dir), ["mart", "table_name"]),
        "sensitive_column_audit": (sensitive_column_audit(spark, raw_dir), ["mart"]),
        "dimension_version_counts": (dimension_version_counts(spark, raw_dir), ["table_name"]),
        "top_products_by_units": (top_products_by_units(spark, raw_dir), ["rank"]),
    })


def mart_orphans(spark: SparkSession, raw_dir: str) -> DataFrame:
    """NULL and dangling keys of each mart fact against the mart's own dimensions."""
    wh = open_warehouse(spark, raw_dir)
    parts = []
    for m in MARTS:
        tables = wh.mart(m)
        fact = tables[MART_FACT[m]]
        for table, key in MART_KEYS[m].items():
            parts.append(quality.find_orphans(fact, key, tables[table], key, f"{m}_{key}"))
        parts.append(quality.find_orphans(fact, MART_DATE_ROLES[m][0], tables["dim_date"], "date",
                                          f"{m}_{MART_DATE_ROLES[m][0]}"))
    return reduce(DataFrame.unionByName, parts)


def _long_form(results: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    parts = []
    for audit, (df, keys) in results.items():
        metrics = [c for c in df.columns if c not in keys]
        item = F.concat_ws("|", *[F.col(k).cast("string") for k in keys]) if keys else F.lit("")
        stack = ", ".join(f"'{m}', CAST(`{m}` AS STRING)" for m in metrics)
        parts.append(df.select(item.alias("item"), *metrics).selectExpr(
            f"'{audit}' AS audit", "item", f"stack({len(metrics)}, {stack}) AS (metric, value)"))
    return reduce(DataFrame.unionByName, parts)
