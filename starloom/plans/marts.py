"""Data marts cut from the warehouse: each fact whole, with exactly the members it uses.

Keys are the warehouse's, so marts conform with each other. Date members are kept
when either date role of the fact uses them; role keys are exploded into one column
so the semi join is a hash join rather than a nested loop over an OR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.operators.joins import subset_dimension

# Personal columns of customers, which audits look for.
CUSTOMER_DENIED = ["masked_id", "income_band", "birth_date", "sex", "marital_status"]
# What the logistics mart carries of customers and locations; a column added to them later stays out.
LOGISTICS_CUSTOMER = ["customer_key", "source", "source_key", "name", "party_type", "country", "version",
                      "valid_from", "valid_to", "is_current"]
LOGISTICS_LOCATION = ["location_key", "state_name", "state_code", "city", "country", "census_code",
                      "population", "population_year"]

MARTS = {
    "sales": ["fact_sales", "dim_date", "dim_product", "dim_customer", "dim_location", "dim_salesperson"],
    "procurement": ["fact_purchases", "dim_date", "dim_product", "dim_supplier"],
    "logistics": ["fact_deliveries", "dim_date", "dim_carrier", "dim_customer", "dim_location"],
}
MART_FACT = {"sales": "fact_sales", "procurement": "fact_purchases", "logistics": "fact_deliveries"}
# Date roles and foreign keys of each mart's fact.
MART_DATE_ROLES = {"sales": ["sale_date", "second_date"], "procurement": ["order_date", "receipt_date"],
                   "logistics": ["order_date", "ship_date"]}
MART_KEYS = {
    "sales": {"dim_product": "product_key", "dim_customer": "customer_key", "dim_location": "location_key",
              "dim_salesperson": "salesperson_key"},
    "procurement": {"dim_product": "product_key", "dim_supplier": "supplier_key"},
    "logistics": {"dim_carrier": "carrier_key", "dim_customer": "customer_key", "dim_location": "location_key"},
}


def minimize_columns(df: DataFrame, allowed: list[str]) -> DataFrame:
    """Projection to the allowed columns (a privacy rule, kept explicit)."""
    return df.select(*allowed)


def cut_mart(mart: str, fact: DataFrame, dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables of one mart from the warehouse fact and dimensions."""
    out = {MART_FACT[mart]: fact}
    dates = dims["dim_date"]
    out["dim_date"] = subset_dimension(dates, fact.select(*MART_DATE_ROLES[mart]), "date",
                                       MART_DATE_ROLES[mart])
    for table, key in MART_KEYS[mart].items():
        out[table] = subset_dimension(dims[table], fact, key)
    if mart == "logistics":
        out["dim_customer"] = minimize_columns(out["dim_customer"], LOGISTICS_CUSTOMER)
        out["dim_location"] = minimize_columns(out["dim_location"], LOGISTICS_LOCATION)
    return {t: out[t] for t in MARTS[mart]}
