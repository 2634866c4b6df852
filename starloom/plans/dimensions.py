"""Builders of the seven conformed dimensions from staged source tables.

Each builder takes staged DataFrames (exact repeats already removed) and returns the
dimension with its surrogate key. Members are not matched across sources: a LOCAL
and an EXPORT product with the same id are different rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.columns import band_values, clean_name, float_to_decimal, fold_text, mask_identifier
from starloom.operators.joins import (REFERENCE_TABLE_LIMIT, attach_child_aggregate, bounded_broadcast,
                                     enrich_reference, latest_version, normalized_join, preferred_child,
                                     standardize_labels)
from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.scd2 import scd2_initial

LOCAL, EXPORT = "LOCAL", "EXPORT"
HOME_COUNTRY = "Brasil"

PRODUCT_COLUMNS = ["product_key", "source", "source_key", "name", "category", "price",
                   "discontinued", "version", "valid_from", "valid_to", "is_current"]
CUSTOMER_COLUMNS = ["customer_key", "source", "source_key", "name", "masked_id", "party_type",
                    "sex", "marital_status", "income_band", "birth_date", "country", "version",
                    "valid_from", "valid_to", "is_current"]
LOCATION_COLUMNS = ["location_key", "state_id", "city_id", "district_id", "state_name", "state_code",
                    "city", "city_zone", "district", "postcode", "country", "census_code",
                    "population", "population_year"]


def current_export_orders(export_orders: DataFrame) -> DataFrame:
    """Per order_id, the version received last (greatest ingested_at)."""
    return latest_version(export_orders, "order_id", "ingested_at")


def snapshot_rows(df: DataFrame, which: str = "earliest") -> DataFrame:
    """Rows of the earliest (or latest) ``snapshot_date``.

    The date is found by a global min/max aggregate and applied as a filter that
    reaches the scan.
    """
    agg = F.min if which == "earliest" else F.max
    day = df.agg(agg("snapshot_date").alias("d")).first()["d"]
    return df.where(F.col("snapshot_date") == F.lit(day))


def snapshot_date(df: DataFrame, which: str = "latest") -> dt.date:
    agg = F.min if which == "earliest" else F.max
    return df.agg(agg("snapshot_date").alias("d")).first()["d"]


# ---------------------------------------------------------------- salesperson, carrier
def dim_salesperson(current_orders: DataFrame) -> DataFrame:
    """One row per salesperson named on current export orders."""
    sp = current_orders.where(F.col("salesperson.employee_id").isNotNull()).select("salesperson.*")
    attrs = ["first_name", "last_name", "title", "hire_date", "city", "country"]
    one = (sp.groupBy("employee_id").agg(F.max(F.struct(*attrs)).alias("a"))
           .select("employee_id", "a.*"))
    shaped = one.select(
        F.col("employee_id").cast("string").alias("source_key"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("name"),
        "title", "city", standardize_labels("country").alias("country"), "hire_date")
    return assign_surrogate_keys(shaped, ["source_key"], "salesperson_key").select(
        "salesperson_key", "source_key", "name", "title", "city", "country", "hire_date")


def dim_carrier(current_orders: DataFrame) -> DataFrame:
    """One row per shipper named on current export orders."""
    sh = current_orders.where(F.col("shipper.shipper_id").isNotNull()).select("shipper.*")
    one = (sh.groupBy("shipper_id").agg(F.max(F.struct("company_name", "phone")).alias("a"))
           .select(F.col("shipper_id").cast("string").alias("source_key"),
                   F.col("a.company_name").alias("name"), F.col("a.phone").alias("phone")))
    return assign_surrogate_keys(one, ["source_key"], "carrier_key").select(
        "carrier_key", "source_key", "name", "phone")


# ---------------------------------------------------------------- product
def local_product_rows(store_products: DataFrame) -> DataFrame:
    """LOCAL catalogue rows shaped like the dimension (category required)."""
    return store_products.where(F.col("category_name").isNotNull()).select(
        F.lit(LOCAL).alias("source"),
        F.col("product_id").cast("string").alias("source_key"),
        clean_name("product_name").alias("name"),
        F.col("category_name").alias("category"),
        F.col("sale_price").cast("decimal(12,2)").alias("price"),
        F.lit(False).alias("discontinued"))


def export_product_rows(export_products: DataFrame) -> DataFrame:
    return export_products.select(
        F.lit(EXPORT).alias("source"),
        F.col("product_id").cast("string").alias("source_key"),
        clean_name("product_name").alias("name"),
        F.col("category_name").alias("category"),
        float_to_decimal("unit_price", 2).alias("price"),
        (F.col("discontinued").isNotNull() & (F.col("discontinued") != 0)).alias("discontinued"))


def dim_product(store_products: DataFrame, export_products: DataFrame) -> DataFrame:
    """Both catalogues as version 1 of every product."""
    rows = local_product_rows(snapshot_rows(store_products)).unionByName(export_product_rows(export_products))
    keyed = assign_surrogate_keys(scd2_initial(rows), ["source", "source_key", "version"], "product_key")
    return keyed.select(*PRODUCT_COLUMNS)


# ---------------------------------------------------------------- customer
def local_customer_rows(parties: DataFrame) -> DataFrame:
    """People and companies shaped like the dimension; raw tax id and income stay behind."""
    return parties.where(F.col("party_type").isin(1, 2)).select(
        F.lit(LOCAL).alias("source"),
        F.col("party_id").cast("string").alias("source_key"),
        clean_name("name").alias("name"),
        mask_identifier("tax_id").alias("masked_id"),
        F.col("party_type"),
        F.col("sex"),
        F.col("marital_status"),
        band_values("income", exempt=F.col("party_type") == 2).alias("income_band"),
        F.col("birth_date"),
        F.lit(HOME_COUNTRY).alias("country"))


def export_customer_rows(current_orders: DataFrame) -> DataFrame:
    cu = current_orders.where(F.col("customer.customer_code").isNotNull())
    one = cu.groupBy(F.col("customer.customer_code").alias("code")).agg(
        F.max_by(F.struct(F.col("customer.company_name").alias("company_name"),
                          F.col("customer.country").alias("country")), F.col("ingested_at")).alias("a"))
    return one.select(
        F.lit(EXPORT).alias("source"), F.col("code").alias("source_key"),
        F.col("a.company_name").alias("name"),
        F.lit(None).cast("string").alias("masked_id"), F.lit(None).cast("int").alias("party_type"),
        F.lit(None).cast("string").alias("sex"), F.lit(None).cast("string").alias("marital_status"),
        F.lit(None).cast("string").alias("income_band"), F.lit(None).cast("date").alias("birth_date"),
        standardize_labels("a.country").alias("country"))


def dim_customer(parties: DataFrame, current_orders: DataFrame) -> DataFrame:
    rows = local_customer_rows(snapshot_rows(parties)).unionByName(export_customer_rows(current_orders))
    keyed = assign_surrogate_keys(scd2_initial(rows), ["source", "source_key", "version"], "customer_key")
    return keyed.select(*CUSTOMER_COLUMNS)


# ---------------------------------------------------------------- supplier
def preferred_addresses(addresses: DataFrame) -> DataFrame:
    """One preferred address per party: the lowest address_id flagged as preferred."""
    return preferred_child(addresses, "party_id", F.col("is_preferred") == F.lit(True), ["address_id"])


def dim_supplier(parties: DataFrame, addresses: DataFrame, districts: DataFrame,
                 export_products: DataFrame) -> DataFrame:
    sup = snapshot_rows(parties).where(F.col("party_type") == 3)
    pref = preferred_addresses(addresses).select("party_id", "district_id")
    cities = bounded_broadcast(districts.select("district_id", F.col("city_name").alias("city")),
                               REFERENCE_TABLE_LIMIT)
    local = (sup.join(pref, "party_id", "left").join(cities, "district_id", "left")
             .select(F.lit(LOCAL).alias("source"), F.col("party_id").cast("string").alias("source_key"),
                     clean_name("name").alias("name"), "city", F.lit(HOME_COUNTRY).alias("country")))
    ex = export_products.where(F.col("supplier.supplier_id").isNotNull()).select("supplier.*")
    export = (ex.groupBy("supplier_id").agg(F.max(F.struct("company_name", "city", "country")).alias("a"))
              .select(F.lit(EXPORT).alias("source"), F.col("supplier_id").cast("string").alias("source_key"),
                      F.col("a.company_name").alias("name"), F.col("a.city").alias("city"),
                      standardize_labels("a.country").alias("country")))
    keyed = assign_surrogate_keys(local.unionByName(export), ["source", "source_key"], "supplier_key")
    return keyed.select("supplier_key", "source", "source_key", "name", "city", "country")


# ---------------------------------------------------------------- location
def census_by_name(census: DataFrame) -> DataFrame:
    """One census row per (city name, state code): the lowest code if a name repeats."""
    return (census.groupBy("city_name", "state_code")
            .agg(F.min_by(F.struct("census_code", "population", "ref_year"), F.col("census_code")).alias("c"))
            .select("city_name", "state_code", "c.*"))


def district_locations(districts: DataFrame, addresses: DataFrame, census: DataFrame) -> DataFrame:
    """One row per LOCAL district with hierarchy, lowest postcode and census data."""
    with_postcode = attach_child_aggregate(districts, addresses, "district_id", [F.min("postcode").alias("postcode")])
    return (enrich_reference(with_postcode, census_by_name(census), ["city_name", "state_code"],
                             ["census_code", "population", "ref_year"])
            .select(F.col("state_id").cast("bigint").alias("state_id"), F.col("city_id").cast("bigint"),
                    F.col("district_id").cast("bigint"), "state_name", "state_code",
                    F.col("city_name").alias("city"), "city_zone", F.col("district_name").alias("district"),
                    "postcode", F.lit(HOME_COUNTRY).alias("country"), "census_code", "population",
                    F.col("ref_year").cast("int").alias("population_year")))


def ship_to_spellings(current_orders: DataFrame) -> DataFrame:
    """Distinct raw ship-to spellings with their order counts and match keys.

    The text fold runs once per distinct spelling, not once per order.
    """
    raw = (current_orders.where(F.col("ship_city").isNotNull())
           .groupBy("ship_country", "ship_region", "ship_city").agg(F.count(F.lit(1)).alias("orders")))
    return raw.select(
        "ship_country", "ship_region", "ship_city", "orders",
        standardize_labels("ship_country").alias("country"),
        F.coalesce(F.col("ship_region"), F.lit("")).alias("region"),
        fold_text("ship_city").alias("city_fold"),
        F.trim(F.col("ship_city")).alias("spelling"))


def destination_locations(spellings: DataFrame, districts: DataFrame, census: DataFrame) -> DataFrame:
    """One row per distinct (country, region, folded city) among ship-to addresses.

    Brazilian destinations take the name of the LOCAL state with their code. Those that
    fold to a LOCAL city of that state also take its spelling and ids; census data is
    matched on the same fold.
    Others keep their most frequent trimmed spelling.
    """
    keys = ["country", "region", "city_fold"]
    per_spelling = spellings.groupBy(*keys, "spelling").agg(F.sum("orders").alias("n"))
    w = Window.partitionBy(*keys).orderBy(F.col("n").desc(), F.col("spelling"))
    groups = (per_spelling.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
              .select(*keys, F.col("spelling").alias("top_spelling")))
    cities = (districts.select("state_id", "state_code", "city_id", "city_name").distinct()
              .withColumn("_fold", fold_text("city_name"))
              .groupBy("state_code", "_fold")
              .agg(F.min_by(F.struct("city_id", "city_name", "state_id"), F.col("city_id")).alias("l"))
              .select("state_code", F.col("_fold").alias("city_name"), "l"))
    cen = (census.withColumn("_fold", fold_text("city_name"))
           .groupBy("state_code", "_fold")
           .agg(F.min_by(F.struct("census_code", "population", "ref_year"), F.col("census_code")).alias("c"))
           .select("state_code", F.col("_fold").alias("city_name"), "c"))
    brazil = F.col("country") == HOME_COUNTRY
    states = districts.groupBy(F.col("state_code").alias("region")).agg(F.min("state_name").alias("state_name"))
    groups = groups.join(states, "region", "left").withColumn("state_name", F.when(brazil, F.col("state_name")))
    joined = normalized_join(groups, cities, [("city_fold", "city_name")], [("region", "state_code")], brazil)
    joined = normalized_join(joined, cen, [("city_fold", "city_name")], [("region", "state_code")], brazil)
    return joined.select(
        F.col("l.state_id").cast("bigint").alias("state_id"), F.col("l.city_id").cast("bigint").alias("city_id"),
        F.lit(None).cast("bigint").alias("district_id"), "state_name",
        F.when(F.col("region") != "", F.col("region")).alias("state_code"),
        F.coalesce(F.col("l.city_name"), F.col("top_spelling")).alias("city"),
        F.lit(None).cast("string").alias("city_zone"), F.lit(None).cast("string").alias("district"),
        F.lit(None).cast("int").alias("postcode"), "country",
        F.col("c.census_code").alias("census_code"), F.col("c.population").alias("population"),
        F.col("c.ref_year").cast("int").alias("population_year"),
        F.col("region").alias("_region"), F.col("city_fold").alias("_city_fold"))


def dim_location(districts: DataFrame, addresses: DataFrame, census: DataFrame,
                 spellings: DataFrame) -> DataFrame:
    """District members plus ship-to members, keyed in natural-key order.

    Keeps the hidden match columns ``_region`` and ``_city_fold`` (NULL on district
    rows) so that facts can find their ship-to member; writers drop them.
    """
    dist = (district_locations(districts, addresses, census)
            .withColumn("_region", F.lit(None).cast("string"))
            .withColumn("_city_fold", F.lit(None).cast("string")))
    rows = dist.unionByName(destination_locations(spellings, districts, census))
    return assign_surrogate_keys(
        rows, [F.col("district_id").asc_nulls_first(), "country", F.col("state_code").asc_nulls_first(), "city"],
        "location_key").select(*LOCATION_COLUMNS, "_region", "_city_fold")


def spelling_locations(spellings: DataFrame, locations: DataFrame) -> DataFrame:
    """Map each raw ship-to spelling to its location_key."""
    dest = locations.where(F.col("district_id").isNull()).select(
        "location_key", F.col("country").alias("_country"), "_region", "_city_fold")
    match = (F.col("country").eqNullSafe(F.col("_country")) & (F.col("region") == F.col("_region"))
             & (F.col("city_fold") == F.col("_city_fold")))
    return spellings.join(dest, match).select("ship_country", "region", "ship_city", "location_key").distinct()
