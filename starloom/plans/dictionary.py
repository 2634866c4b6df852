"""Data dictionary: the meaning of warehouse and mart columns, stored with each table.

Comments travel in the column metadata of the written schema, so any reader of the
Parquet files (or a catalog built over them) sees them.
"""

# Column name -> comment, shared by every table that carries the column.
COLUMN_COMMENTS = {
    "date_key": "Calendar day as an integer YYYYMMDD",
    "date": "Calendar day",
    "is_holiday": "National legal holiday",
    "is_optional_day": "Optional day off (Carnival, Corpus Christi)",
    "holiday_name": "Name of the holiday or optional day; the later rule wins on shared dates",
    "weekday": "Day of week, 1 = Sunday",
    "rate_date": "Calendar day the rate applies to",
    "quote_day": "Latest quoted day on or before rate_date",
    "buy_rate": "USD to BRL buy rate of the last bulletin of quote_day",
    "sell_rate": "USD to BRL sell rate of the last bulletin of quote_day",
    "location_key": "Surrogate key of the location (district or ship-to city)",
    "product_key": "Surrogate key of the product version",
    "customer_key": "Surrogate key of the customer version",
    "salesperson_key": "Surrogate key of the salesperson",
    "supplier_key": "Surrogate key of the supplier",
    "carrier_key": "Surrogate key of the carrier",
    "source": "Order system the row comes from: LOCAL (grocery, BRL) or EXPORT (USD)",
    "source_key": "Identifier of the member in its source system",
    "version": "Type-2 version number, 1 for the first",
    "valid_from": "First day the version is valid",
    "valid_to": "Last day the version is valid; NULL while current",
    "is_current": "True for the version in force",
    "masked_id": "Tax id reduced to its last two characters",
    "income_band": "Income generalised into a band; NULL for companies",
    "price": "List price in the source currency, two decimals",
    "discontinued": "Product no longer sold",
    "census_code": "Official city code of the census list",
    "population": "Census population of the city",
    "population_year": "Reference year of the population",
    "order_no": "Order number in its source system (unique only with source)",
    "line_ref": "Line identifier within the order",
    "currency": "Currency of the source prices",
    "fx_rate": "Buy rate applied to convert USD to BRL; NULL for BRL sales",
    "sale_date": "Order date",
    "second_date": "Invoice date (LOCAL) or ship date (EXPORT)",
    "customer_ref": "Customer identifier in the source system",
    "product_ref": "Product identifier in the source system",
    "supplier_ref": "Supplier identifier in the source system",
    "quantity": "Units; non-positive quantities are kept as sent",
    "unit_price": "Unit price in BRL, converted and rounded before multiplying",
    "discount_pct": "Discount rate of the line, four decimals",
    "gross": "round(quantity * unit price, 2) in BRL",
    "discount": "round(gross * discount rate, 2) in BRL",
    "net": "gross - discount in BRL",
    "purchase_no": "Purchase order number",
    "order_date": "Date the order was placed",
    "receipt_date": "Date the goods were received; NULL if not yet",
    "unit_cost": "Unit cost in BRL",
    "ship_date": "Date the order was shipped; NULL if not yet",
    "freight": "Freight converted to BRL; adds up only per order",
    "line_count": "Number of distinct lines of the order; NULL when it has none",
    "lead_days": "Days from order to shipment; negative values kept",
}
