"""Declared schemas of the raw source tables and their not-null rules.

Raw files are always read under these schemas; types are never inferred, and a file
whose physical schema differs is rejected before any row is read.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Column names and types of each raw table, as the source systems deliver them.
RAW_SCHEMAS: dict[str, str] = {
    "districts": "district_id bigint, district_name string, city_zone string, city_id bigint, "
                 "city_name string, state_id int, state_code string, state_name string",
    "census_cities": "census_code string, city_name string, state_code string, population int, "
                     "ref_year smallint",
    "usd_quotes": "quote_id bigint, quote_ts timestamp_ntz, buy_rate double, sell_rate double",
    "parties": "party_id bigint, snapshot_date date, party_type int, name string, tax_id string, "
               "sex string, income decimal(12,2), marital_status string, birth_date date, "
               "profession_id int",
    "addresses": "address_id bigint, party_id bigint, district_id bigint, street_name string, "
                 "postcode int, address_type int, complement string, is_preferred boolean",
    "store_products": "product_id bigint, snapshot_date date, category_id int, category_name string, "
                      "product_name string, sale_price decimal(12,2)",
    "store_orders": "sale_id bigint, party_id bigint, sale_date date, invoice_date date, sale_type int, "
                    "ingested_at timestamp_ntz",
    "store_order_lines": "line_id bigint, sale_id bigint, product_id bigint, quantity int, "
                         "unit_price decimal(12,2)",
    "store_purchases": "purchase_id bigint, supplier_id bigint, order_date date, receipt_date date, "
                       "lines array<struct<line_id:bigint,product_id:bigint,quantity:int,"
                       "unit_cost:decimal(12,2)>>",
    "export_products": "product_id bigint, product_name string, category_id int, category_name string, "
                       "unit_price float, discontinued int, supplier struct<supplier_id:bigint,"
                       "company_name:string,city:string,country:string>",
    "export_orders": "order_id bigint, order_date date, shipped_date date, freight float, "
                     "ship_city string, ship_region string, ship_country string, "
                     "customer struct<customer_code:string,company_name:string,city:string,"
                     "country:string>, salesperson struct<employee_id:bigint,first_name:string,"
                     "last_name:string,title:string,hire_date:date,city:string,country:string>, "
                     "shipper struct<shipper_id:bigint,company_name:string,phone:string>, "
                     "ingested_at timestamp_ntz",
    "export_order_lines": "order_id bigint, product_id bigint, unit_price float, quantity int, "
                          "discount float",
}

# Columns each source guarantees to fill; a NULL there sends the row to quarantine.
NOT_NULL: dict[str, list[str]] = {
    "districts": ["city_id", "city_name", "district_id", "district_name", "state_code",
                  "state_id", "state_name"],
    "census_cities": ["census_code", "city_name", "state_code"],
    "usd_quotes": ["buy_rate", "quote_id", "quote_ts", "sell_rate"],
    "parties": ["name", "party_id", "party_type", "snapshot_date"],
    "addresses": ["address_id", "address_type", "district_id", "party_id", "street_name"],
    "store_products": ["product_id", "product_name", "sale_price", "snapshot_date"],
    "store_orders": ["ingested_at", "sale_date", "sale_id", "sale_type"],
    "store_order_lines": ["line_id", "product_id", "sale_id"],
    "store_purchases": ["order_date", "purchase_id"],
    "export_products": ["product_id", "product_name"],
    "export_orders": ["ingested_at", "order_id"],
    "export_order_lines": ["discount", "order_id", "product_id", "quantity", "unit_price"],
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)


def raw_schema(name: str) -> StructType:
    """The declared ``StructType`` of raw table ``name``."""
    return StructType.fromDDL(RAW_SCHEMAS[name])
