"""Reference SQL: the same warehouse rules stated independently for DuckDB.

Each constant is one full statement over the raw tables (registered as views under
their file names). The statements restate the load rules in plain set-based SQL and
serve as the test oracle of the corresponding Spark jobs; they are not used by the
jobs themselves.
"""

# Shared definitions: staged rows, current orders, daily rates, the seven dimensions and facts.
WAREHOUSE_CTES = r"""
WITH
xw(label, standard) AS (VALUES
  ('Brazil','Brasil'),('USA','Estados Unidos'),('UK','Reino Unido'),('Germany','Alemanha'),
  ('France','França'),('Venezuela','Venezuela'),('Austria','Áustria'),('Sweden','Suécia'),
  ('Canada','Canadá'),('Italy','Itália'),('Mexico','México'),('Spain','Espanha'),
  ('Finland','Finlândia'),('Ireland','Irlanda'),('Belgium','Bélgica'),('Denmark','Dinamarca'),
  ('Switzerland','Suíça'),('Argentina','Argentina'),('Portugal','Portugal'),('Poland','Polônia'),
  ('Norway','Noruega')),
s_districts AS (SELECT DISTINCT * FROM districts),
s_census AS (SELECT DISTINCT * FROM census_cities),
s_quotes AS (SELECT DISTINCT * FROM usd_quotes),
s_parties AS (SELECT DISTINCT * FROM parties
  WHERE name IS NOT NULL AND party_id IS NOT NULL AND party_type IS NOT NULL AND snapshot_date IS NOT NULL),
s_addresses AS (SELECT DISTINCT * FROM addresses WHERE address_id IS NOT NULL AND address_type IS NOT NULL
  AND district_id IS NOT NULL AND party_id IS NOT NULL AND street_name IS NOT NULL),
s_store_products AS (SELECT DISTINCT * FROM store_products WHERE product_id IS NOT NULL
  AND product_name IS NOT NULL AND sale_price IS NOT NULL AND snapshot_date IS NOT NULL),
s_store_orders AS (SELECT DISTINCT * FROM store_orders WHERE ingested_at IS NOT NULL AND sale_date IS NOT NULL
  AND sale_id IS NOT NULL AND sale_type IS NOT NULL),
s_store_lines AS (SELECT DISTINCT * FROM store_order_lines
  WHERE line_id IS NOT NULL AND product_id IS NOT NULL AND sale_id IS NOT NULL),
s_purchases AS (SELECT DISTINCT * FROM store_purchases WHERE order_date IS NOT NULL AND purchase_id IS NOT NULL),
s_export_products AS (SELECT DISTINCT * FROM export_products WHERE product_id IS NOT NULL AND product_name IS NOT NULL),
s_export_orders AS (SELECT DISTINCT * FROM export_orders WHERE ingested_at IS NOT NULL AND order_id IS NOT NULL),
s_export_lines AS (SELECT DISTINCT * FROM export_order_lines WHERE discount IS NOT NULL AND order_id IS NOT NULL
  AND product_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL),
cur_orders AS (SELECT * FROM s_export_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1),
q_day AS (SELECT CAST(quote_ts AS DATE) AS quote_day, arg_max_null(buy_rate, quote_id) AS buy_rate,
  arg_max_null(sell_rate, quote_id) AS sell_rate FROM s_quotes GROUP BY 1),
q_span AS (SELECT CAST(d AS DATE) AS rate_date FROM range(
  (SELECT CAST(min(quote_day) AS TIMESTAMP) FROM q_day),
  (SELECT CAST(max(quote_day) AS TIMESTAMP) FROM q_day) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
rates AS (SELECT s.rate_date, q.quote_day, CAST(q.buy_rate AS DECIMAL(12,6)) AS buy_rate,
  CAST(q.sell_rate AS DECIMAL(12,6)) AS sell_rate FROM q_span s ASOF JOIN q_day q ON s.rate_date >= q.quote_day),
dim_salesperson AS (
  SELECT row_number() OVER (ORDER BY source_key) AS salesperson_key, * FROM (
    SELECT CAST(salesperson.employee_id AS VARCHAR) AS source_key,
      max(salesperson.first_name || ' ' || salesperson.last_name) AS name, max(salesperson.title) AS title,
      max(salesperson.city) AS city,
      coalesce((SELECT standard FROM xw WHERE label = max(salesperson.country)), max(salesperson.country)) AS country,
      max(salesperson.hire_date) AS hire_date
    FROM cur_orders WHERE salesperson.employee_id IS NOT NULL GROUP BY salesperson.employee_id)),
dim_carrier AS (
  SELECT row_number() OVER (ORDER BY source_key) AS carrier_key, * FROM (
    SELECT CAST(shipper.shipper_id AS VARCHAR) AS source_key, max(shipper.company_name) AS name,
      max(shipper.phone) AS phone FROM cur_orders WHERE shipper.shipper_id IS NOT NULL GROUP BY shipper.shipper_id)),
prod_rows AS (
  SELECT 'LOCAL' AS source, CAST(product_id AS VARCHAR) AS source_key, trim(nfc_normalize(product_name)) AS name,
    category_name AS category, CAST(sale_price AS DECIMAL(12,2)) AS price, FALSE AS discontinued
  FROM s_store_products WHERE category_name IS NOT NULL
    AND snapshot_date = (SELECT min(snapshot_date) FROM s_store_products)
  UNION ALL
  SELECT 'EXPORT', CAST(product_id AS VARCHAR), trim(nfc_normalize(product_name)), category_name,
    CAST(round(CAST(printf('%.5e', CAST(unit_price AS DOUBLE)) AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)),
    coalesce(discontinued, 0) <> 0
  FROM s_export_products),
dim_product AS (
  SELECT row_number() OVER (ORDER BY source, source_key) AS product_key, *, 1 AS version,
    DATE '1900-01-01' AS valid_from, CAST(NULL AS DATE) AS valid_to, TRUE AS is_current FROM prod_rows),
cust_rows AS (
  SELECT 'LOCAL' AS source, CAST(party_id AS VARCHAR) AS source_key, trim(nfc_normalize(name)) AS name,
    CASE WHEN tax_id IS NULL THEN NULL ELSE '***.***.***-' || right(tax_id, 2) END AS masked_id,
    party_type, sex, marital_status,
    CASE WHEN party_type = 2 THEN NULL WHEN income IS NULL OR income <= 0 THEN 'Não informado'
      WHEN income <= 3000 THEN 'Até R$ 3 mil' WHEN income <= 7500 THEN 'R$ 3 a 7,5 mil'
      WHEN income <= 15000 THEN 'R$ 7,5 a 15 mil' ELSE 'Acima de R$ 15 mil' END AS income_band,
    birth_date, 'Brasil' AS country
  FROM s_parties WHERE party_type IN (1, 2) AND snapshot_date = (SELECT min(snapshot_date) FROM s_parties)
  UNION ALL
  SELECT 'EXPORT', customer.customer_code, arg_max_null(customer.company_name, ingested_at), NULL, NULL, NULL, NULL,
    NULL, NULL, coalesce((SELECT standard FROM xw WHERE label = arg_max_null(customer.country, ingested_at)),
                          arg_max_null(customer.country, ingested_at))
  FROM cur_orders WHERE customer.customer_code IS NOT NULL GROUP BY customer.customer_code),
dim_customer AS (
  SELECT row_number() OVER (ORDER BY source, source_key) AS customer_key, *, 1 AS version,
    DATE '1900-01-01' AS valid_from, CAST(NULL AS DATE) AS valid_to, TRUE AS is_current FROM cust_rows),
homes AS (SELECT party_id, arg_min_null(district_id, address_id) AS district_id FROM s_addresses
  WHERE is_preferred GROUP BY party_id),
supp_rows AS (
  SELECT 'LOCAL' AS source, CAST(p.party_id AS VARCHAR) AS source_key, trim(nfc_normalize(p.name)) AS name,
    d.city_name AS city, 'Brasil' AS country
  FROM s_parties p LEFT JOIN homes h USING (party_id) LEFT JOIN s_districts d ON d.district_id = h.district_id
  WHERE p.party_type = 3 AND p.snapshot_date = (SELECT min(snapshot_date) FROM s_parties)
  UNION ALL
  SELECT 'EXPORT', CAST(supplier.supplier_id AS VARCHAR), max(supplier.company_name), max(supplier.city),
    coalesce((SELECT standard FROM xw WHERE label = max(supplier.country)), max(supplier.country))
  FROM s_export_products WHERE supplier.supplier_id IS NOT NULL GROUP BY supplier.supplier_id),
dim_supplier AS (SELECT row_number() OVER (ORDER BY source, source_key) AS supplier_key, * FROM supp_rows),
census1 AS (SELECT city_name, state_code, min(census_code) AS census_code,
  arg_min_null(population, census_code) AS population, arg_min_null(ref_year, census_code) AS ref_year
  FROM s_census GROUP BY ALL),
census_fold AS (SELECT lower(strip_accents(trim(city_name))) AS city_fold, state_code, min(census_code) AS census_code,
  arg_min_null(population, census_code) AS population, arg_min_null(ref_year, census_code) AS ref_year
  FROM s_census GROUP BY ALL),
local_city AS (SELECT lower(strip_accents(trim(city_name))) AS city_fold, state_code, min(city_id) AS city_id,
  arg_min_null(city_name, city_id) AS city_name, arg_min_null(state_id, city_id) AS state_id FROM s_districts GROUP BY ALL),
spellings AS (SELECT coalesce((SELECT standard FROM xw WHERE label = ship_country), ship_country) AS country,
  coalesce(ship_region, '') AS region, lower(strip_accents(trim(ship_city))) AS city_fold,
  trim(ship_city) AS spelling, count(*) AS n FROM cur_orders WHERE ship_city IS NOT NULL GROUP BY ALL),
dest AS (SELECT * FROM spellings
  QUALIFY row_number() OVER (PARTITION BY country, region, city_fold ORDER BY n DESC, spelling) = 1),
loc_rows AS (
  SELECT CAST(d.state_id AS BIGINT) AS state_id, d.city_id, d.district_id, d.state_name, d.state_code,
    d.city_name AS city, d.city_zone, d.district_name AS district,
    (SELECT min(postcode) FROM s_addresses a WHERE a.district_id = d.district_id) AS postcode,
    'Brasil' AS country, c.census_code, c.population, CAST(c.ref_year AS INTEGER) AS population_year
  FROM s_districts d LEFT JOIN census1 c ON c.city_name = d.city_name AND c.state_code = d.state_code
  UNION ALL
  SELECT CAST(l.state_id AS BIGINT), l.city_id, NULL,
    CASE WHEN x.country = 'Brasil' THEN (SELECT min(state_name) FROM s_districts s WHERE s.state_code = x.region) END, nullif(x.region, ''),
    coalesce(l.city_name, x.spelling), NULL, NULL, NULL, x.country, c.census_code, c.population,
    CAST(c.ref_year AS INTEGER)
  FROM dest x
  LEFT JOIN local_city l ON x.country = 'Brasil' AND l.state_code = x.region AND l.city_fold = x.city_fold
  LEFT JOIN census_fold c ON x.country = 'Brasil' AND c.state_code = x.region AND c.city_fold = x.city_fold),
dim_location AS (SELECT row_number() OVER (ORDER BY district_id NULLS FIRST, country NULLS FIRST, state_code NULLS FIRST, city NULLS FIRST)
  AS location_key, * FROM loc_rows),
ship_keys AS (SELECT location_key, country, coalesce(state_code, '') AS region,
  lower(strip_accents(trim(city))) AS city_fold FROM dim_location WHERE district_id IS NULL),
local_sales AS (
  SELECT 'LOCAL' AS source, CAST(o.sale_id AS VARCHAR) AS order_no, CAST(l.line_id AS VARCHAR) AS line_ref,
    'BRL' AS currency, CAST(NULL AS DECIMAL(12,6)) AS fx_rate, o.sale_date, o.invoice_date AS second_date,
    CAST(o.party_id AS VARCHAR) AS customer_ref, CAST(l.product_id AS VARCHAR) AS product_ref, c.customer_key,
    p.product_key, dl.location_key, CAST(NULL AS BIGINT) AS salesperson_key, l.quantity,
    CAST(l.unit_price AS DECIMAL(12,2)) AS unit_price, CAST(0 AS DECIMAL(5,4)) AS discount_pct
  FROM s_store_lines l JOIN s_store_orders o USING (sale_id)
  JOIN dim_customer c ON c.source = 'LOCAL' AND c.source_key = CAST(o.party_id AS VARCHAR)
  JOIN dim_product p ON p.source = 'LOCAL' AND p.source_key = CAST(l.product_id AS VARCHAR)
  LEFT JOIN homes h ON h.party_id = o.party_id
  LEFT JOIN dim_location dl ON dl.district_id = h.district_id
  WHERE l.quantity IS NOT NULL AND l.unit_price IS NOT NULL),
export_sales AS (
  SELECT 'EXPORT' AS source, CAST(o.order_id AS VARCHAR) AS order_no, CAST(l.product_id AS VARCHAR) AS line_ref,
    'USD' AS currency, r.buy_rate AS fx_rate, o.order_date AS sale_date, o.shipped_date AS second_date,
    o.customer.customer_code AS customer_ref, CAST(l.product_id AS VARCHAR) AS product_ref, c.customer_key,
    p.product_key, sk.location_key, sp.salesperson_key, l.quantity,
    CAST(round(round(CAST(printf('%.5e', CAST(l.unit_price AS DOUBLE)) AS DECIMAL(38,18)), 2) * r.buy_rate, 2)
      AS DECIMAL(12,2)) AS unit_price,
    CAST(round(CAST(printf('%.5e', CAST(l.discount AS DOUBLE)) AS DECIMAL(38,18)), 4) AS DECIMAL(5,4)) AS discount_pct
  FROM s_export_lines l JOIN cur_orders o USING (order_id)
  JOIN rates r ON r.rate_date = o.order_date
  JOIN dim_customer c ON c.source = 'EXPORT' AND c.source_key = o.customer.customer_code
  JOIN dim_product p ON p.source = 'EXPORT' AND p.source_key = CAST(l.product_id AS VARCHAR)
  LEFT JOIN dim_salesperson sp ON sp.source_key = CAST(o.salesperson.employee_id AS VARCHAR)
  LEFT JOIN ship_keys sk ON sk.country IS NOT DISTINCT FROM coalesce((SELECT standard FROM xw WHERE label = o.ship_country), o.ship_country)
    AND sk.region = coalesce(o.ship_region, '') AND sk.city_fold = lower(strip_accents(trim(o.ship_city)))),
sales_lines AS (SELECT * FROM local_sales UNION ALL SELECT * FROM export_sales),
fact_sales AS (
  SELECT *, CAST(round(quantity * unit_price, 2) AS DECIMAL(14,2)) AS gross,
    CAST(round(CAST(round(quantity * unit_price, 2) AS DECIMAL(14,2)) * discount_pct, 2) AS DECIMAL(14,2)) AS discount
  FROM sales_lines),
fact_sales_final AS (SELECT *, CAST(gross - discount AS DECIMAL(14,2)) AS net FROM fact_sales),
line_counts AS (SELECT order_id, count(*) AS line_count FROM s_export_lines GROUP BY order_id),
fact_deliveries AS (
  SELECT CAST(o.order_id AS VARCHAR) AS order_no, o.order_date, o.shipped_date AS ship_date,
    o.customer.customer_code AS customer_ref, c.customer_key, sk.location_key, ca.carrier_key,
    CAST(round(round(CAST(printf('%.5e', CAST(o.freight AS DOUBLE)) AS DECIMAL(38,18)), 2) * r.buy_rate, 2)
      AS DECIMAL(14,2)) AS freight,
    CAST(lc.line_count AS INTEGER) AS line_count, CAST(o.shipped_date - o.order_date AS INTEGER) AS lead_days
  FROM cur_orders o JOIN rates r ON r.rate_date = o.order_date
  LEFT JOIN line_counts lc ON lc.order_id = o.order_id
  LEFT JOIN dim_customer c ON c.source = 'EXPORT' AND c.source_key = o.customer.customer_code
  LEFT JOIN dim_carrier ca ON ca.source_key = CAST(o.shipper.shipper_id AS VARCHAR)
  LEFT JOIN ship_keys sk ON sk.country IS NOT DISTINCT FROM coalesce((SELECT standard FROM xw WHERE label = o.ship_country), o.ship_country)
    AND sk.region = coalesce(o.ship_region, '') AND sk.city_fold = lower(strip_accents(trim(o.ship_city)))),
purchase_items AS (SELECT p.purchase_id, p.supplier_id, p.order_date, p.receipt_date, unnest(p.lines) AS l
  FROM s_purchases p),
fact_purchases AS (
  SELECT CAST(i.purchase_id AS VARCHAR) AS purchase_no, CAST(i.l.line_id AS VARCHAR) AS line_ref, i.order_date,
    i.receipt_date, CAST(i.l.product_id AS VARCHAR) AS product_ref, CAST(i.supplier_id AS VARCHAR) AS supplier_ref,
    p.product_key, s.supplier_key, i.l.quantity AS quantity, CAST(i.l.unit_cost AS DECIMAL(12,2)) AS unit_cost,
    CAST(round(i.l.quantity * i.l.unit_cost, 2) AS DECIMAL(14,2)) AS gross
  FROM purchase_items i
  JOIN dim_product p ON p.source = 'LOCAL' AND p.source_key = CAST(i.l.product_id AS VARCHAR)
  JOIN dim_supplier s ON s.source = 'LOCAL' AND s.source_key = CAST(i.supplier_id AS VARCHAR)
  WHERE i.l.unit_cost IS NOT NULL AND i.l.quantity IS NOT NULL)
"""

SALES_SELECT = """SELECT source, order_no, line_ref, currency, fx_rate, sale_date, second_date, customer_ref,
  product_ref, customer_key, product_key, location_key, salesperson_key, quantity, unit_price, discount_pct,
  gross, discount, net FROM fact_sales_final"""

# Exact half-away-from-zero mean of an integer-valued expression, to `p` places.
_MEAN = "CASE WHEN count({x}) = 0 THEN NULL ELSE CAST(sign(sum({x})) * ((2 * abs(CAST(sum({x}) AS HUGEINT)) * {f} + count({x})) // (2 * count({x}))) AS DOUBLE) / {f} END"


def _mean(expr: str, places: int, scale: int = 0) -> str:
    inner = f"({expr}) * {10 ** scale}" if scale else expr
    return _MEAN.format(x=inner, f=10 ** (places - scale) if places >= scale else 1).replace(
        f"/ {10 ** (places - scale)} END", f"/ {10 ** places} END")


DAILY_USD_RATES_SQL = WAREHOUSE_CTES + "SELECT * FROM rates"
DIM_SALESPERSON_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_salesperson"
DIM_CARRIER_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_carrier"
DIM_PRODUCT_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_product"
DIM_CUSTOMER_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_customer"
DIM_SUPPLIER_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_supplier"
DIM_LOCATION_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_location"
FACT_SALES_SQL = WAREHOUSE_CTES + SALES_SELECT
FACT_PURCHASES_SQL = WAREHOUSE_CTES + "SELECT * FROM fact_purchases"
FACT_DELIVERIES_SQL = WAREHOUSE_CTES + "SELECT * FROM fact_deliveries"

MONTHLY_REVENUE_SQL = WAREHOUSE_CTES + """
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
  (['janeiro','fevereiro','março','abril','maio','junho','julho','agosto','setembro','outubro','novembro',
    'dezembro'])[month(sale_date)] AS month_name,
  source, CAST(sum(net) AS DECIMAL(24,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
  strftime(sale_date, '%Y-%m') AS period
FROM fact_sales_final GROUP BY ALL"""

CURRENCY_AUDIT_SQL = WAREHOUSE_CTES + """
SELECT source, currency, count(*) AS lines, count(*) FILTER (WHERE fx_rate IS NULL) AS lines_without_rate,
  CAST(round(min(fx_rate), 4) AS DECIMAL(12,4)) AS min_rate, CAST(round(max(fx_rate), 4) AS DECIMAL(12,4)) AS max_rate,
  CAST(sum(net) AS DECIMAL(24,2)) AS net_total
FROM fact_sales_final GROUP BY source, currency"""

SALES_MEASURE_AUDIT_SQL = WAREHOUSE_CTES + """
SELECT count(*) AS lines,
  count(*) FILTER (WHERE gross <> round(quantity * unit_price, 2)) AS gross_errors,
  count(*) FILTER (WHERE net <> gross - discount) AS net_errors,
  count(*) FILTER (WHERE gross < 0 OR net < 0) AS negative_amounts,
  count(*) FILTER (WHERE source = 'LOCAL' AND location_key IS NULL) AS local_without_location,
  count(*) FILTER (WHERE source = 'EXPORT' AND location_key IS NULL) AS export_without_location,
  count(*) FILTER (WHERE source = 'EXPORT' AND second_date IS NULL) AS export_unshipped
FROM fact_sales_final"""

WEEKDAY_SEASONALITY_SQL = WAREHOUSE_CTES + """
SELECT CAST(dayofweek(sale_date) + 1 AS INTEGER) AS weekday,
  (['domingo','segunda-feira','terça-feira','quarta-feira','quinta-feira','sexta-feira','sábado'])
    [dayofweek(sale_date) + 1] AS weekday_name,
  count(DISTINCT sale_date) AS days, CAST(sum(net) AS DECIMAL(24,2)) AS revenue,
  CAST(sum(net) AS DOUBLE) / count(DISTINCT sale_date) AS revenue_per_day
FROM fact_sales_final WHERE source = 'LOCAL' GROUP BY 1, 2"""

CARRIER_PERFORMANCE_SQL = WAREHOUSE_CTES + f"""
SELECT c.name AS carrier, count(*) AS orders,
  CAST({_mean('d.lead_days', 1)} AS DECIMAL(10,1)) AS mean_lead_days,
  CAST({_mean('d.freight', 2, 2)} AS DECIMAL(14,2)) AS mean_freight,
  CAST(sum(d.freight) AS DECIMAL(24,2)) AS total_freight
FROM fact_deliveries d JOIN dim_carrier c USING (carrier_key) GROUP BY c.name"""

FREIGHT_BY_LINE_COUNT_SQL = WAREHOUSE_CTES + f"""
SELECT line_count, count(*) AS orders, CAST({_mean('freight', 2, 2)} AS DECIMAL(14,2)) AS mean_freight,
  CAST(sum(freight) AS DECIMAL(24,2)) AS total_freight
FROM fact_deliveries GROUP BY line_count"""

EXECUTIVE_SUMMARY_SQL = WAREHOUSE_CTES + f"""
SELECT (SELECT count(*) FROM fact_sales_final) AS sales_lines,
  (SELECT CAST(sum(net) AS DECIMAL(24,2)) FROM fact_sales_final) AS revenue,
  CAST({_mean('lead_days', 1)} AS DECIMAL(10,1)) AS mean_lead_days,
  CAST({_mean('freight', 2, 2)} AS DECIMAL(14,2)) AS mean_freight
FROM fact_deliveries"""

REVENUE_BY_CATEGORY_MONTH_SQL = WAREHOUSE_CTES + """
SELECT strftime(f.sale_date, '%Y-%m') AS period, f.source, p.category, CAST(sum(f.net) AS DECIMAL(24,2)) AS revenue,
  CAST(sum(f.quantity) AS BIGINT) AS units, count(*) AS lines
FROM fact_sales_final f LEFT JOIN dim_product p USING (product_key) GROUP BY ALL"""

TOP_PRODUCTS_BY_REVENUE_SQL = WAREHOUSE_CTES + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, name, category NULLS FIRST, source) AS INTEGER) AS rank, *
FROM (SELECT p.name, p.category, f.source, CAST(sum(f.quantity) AS BIGINT) AS units,
        CAST(sum(f.net) AS DECIMAL(24,2)) AS revenue
      FROM fact_sales_final f JOIN dim_product p USING (product_key) GROUP BY ALL)
ORDER BY rank LIMIT 10"""

TOP_PRODUCTS_BY_UNITS_SQL = WAREHOUSE_CTES + """
SELECT CAST(row_number() OVER (ORDER BY units DESC, revenue DESC, name, category NULLS FIRST) AS INTEGER) AS rank, *
FROM (SELECT p.name, p.category, CAST(sum(f.quantity) AS BIGINT) AS units, CAST(sum(f.net) AS DECIMAL(24,2)) AS revenue
      FROM fact_sales_final f JOIN dim_product p USING (product_key) GROUP BY ALL)
ORDER BY rank LIMIT 5"""

REVENUE_BY_STATE_SQL = WAREHOUSE_CTES + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, state_code NULLS LAST, state_name NULLS LAST) AS INTEGER) AS rank, *
FROM (SELECT l.state_code, l.state_name, CAST(sum(f.net) AS DECIMAL(24,2)) AS revenue,
        count(DISTINCT (f.source, f.order_no)) AS orders
      FROM fact_sales_final f JOIN dim_location l USING (location_key) WHERE l.country = 'Brasil' GROUP BY ALL)
ORDER BY rank LIMIT 15"""

SUPPLIER_LEAD_TIME_SQL = WAREHOUSE_CTES + f"""
SELECT supplier_ref, count(DISTINCT purchase_no) AS purchases,
  count(DISTINCT purchase_no) FILTER (WHERE receipt_date IS NOT NULL) AS received,
  CAST({_mean('lead', 1)} AS DECIMAL(10,1)) AS mean_lead_days, CAST(max(lead) AS INTEGER) AS max_lead_days,
  count(DISTINCT purchase_no) FILTER (WHERE lead < 0) AS early_receipts
FROM (SELECT DISTINCT purchase_no, supplier_ref, order_date, receipt_date, receipt_date - order_date AS lead
      FROM fact_purchases) GROUP BY supplier_ref"""

RFM_FEATURES_SQL = WAREHOUSE_CTES + """
SELECT f.customer_key, c.name, CASE WHEN c.party_type = 2 THEN 'PJ' ELSE 'PF' END AS kind,
  max(f.sale_date) AS last_purchase, count(DISTINCT f.order_no) AS orders, CAST(sum(f.net) AS DECIMAL(24,2)) AS value,
  CAST((SELECT max(sale_date) FROM fact_sales_final WHERE source = 'LOCAL') - max(f.sale_date) AS INTEGER) AS recency_days
FROM fact_sales_final f LEFT JOIN dim_customer c USING (customer_key) WHERE f.source = 'LOCAL'
GROUP BY f.customer_key, c.name, c.party_type"""

LATE_ARRIVALS_SQL = WAREHOUSE_CTES + """,
o AS (
  SELECT 'LOCAL' AS source, sale_date AS d, ingested_at FROM s_store_orders
  UNION ALL
  SELECT 'EXPORT', arg_min_null(order_date, ingested_at), min(ingested_at) FROM s_export_orders GROUP BY order_id)
SELECT source, strftime(d, '%Y-%m') AS year_month, count(*) AS orders,
  count(*) FILTER (WHERE CAST(ingested_at AS DATE) - d >= 3) AS late_orders,
  CAST(max(CAST(ingested_at AS DATE) - d) AS INTEGER) AS max_delay_days
FROM o GROUP BY ALL"""


def _staging_counts_sql() -> str:
    from starloom.sources.schemas import NOT_NULL, RAW_TABLES
    parts = []
    for t in RAW_TABLES:
        ok = " AND ".join(f"{c} IS NOT NULL" for c in NOT_NULL[t]) or "TRUE"
        parts.append(f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read, "
                     f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t} WHERE {ok})) "
                     f"AS rows_rejected, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t} WHERE {ok})) AS rows_accepted")
    return "\nUNION ALL\n".join(parts)


def _duplicate_rows_sql() -> str:
    from starloom.sources.schemas import RAW_SCHEMAS, RAW_TABLES
    parts = []
    for t in RAW_TABLES:
        first = RAW_SCHEMAS[t].split()[0]
        parts.append(f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
                     f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
                     f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows, "
                     f"(SELECT count(*) FROM (SELECT {first} FROM (SELECT DISTINCT * FROM {t}) GROUP BY {first} "
                     f"HAVING count(*) > 1)) AS shared_keys")
    return "\nUNION ALL\n".join(parts)


STAGING_INGEST_SQL = _staging_counts_sql()
DUPLICATE_RAW_ROWS_SQL = _duplicate_rows_sql()

# The calendar: whole years around every staged fact date, fixed and Easter-based holidays.
CALENDAR_CTES = r""",
span AS (SELECT min(y0) AS y0, max(y1) AS y1 FROM (
  SELECT min(least(sale_date, coalesce(invoice_date, sale_date))) AS lo, max(greatest(sale_date, coalesce(invoice_date, sale_date))) AS hi FROM s_store_orders
  UNION ALL SELECT min(least(order_date, coalesce(shipped_date, order_date))), max(greatest(order_date, coalesce(shipped_date, order_date))) FROM s_export_orders
  UNION ALL SELECT min(least(order_date, coalesce(receipt_date, order_date))), max(greatest(order_date, coalesce(receipt_date, order_date))) FROM s_purchases
  ) t(lo, hi), LATERAL (SELECT year(lo) AS y0, year(hi) AS y1)),
cal_days AS (SELECT CAST(d AS DATE) AS date FROM range(
  (SELECT make_timestamp(y0, 1, 1, 0, 0, 0) FROM span), (SELECT make_timestamp(y1 + 1, 1, 1, 0, 0, 0) FROM span),
  INTERVAL 1 DAY) t(d)),
years AS (SELECT DISTINCT year(date) AS y FROM cal_days),
easter AS (SELECT y, make_date(y, CAST((h + l - 7 * m + 114) // 31 AS INTEGER),
                                  CAST(((h + l - 7 * m + 114) % 31) + 1 AS INTEGER)) AS e
  FROM (SELECT y, h, l, (a + 11 * h + 22 * l) // 451 AS m FROM (
    SELECT y, a, h, (32 + 2 * e + 2 * i - h - k) % 7 AS l FROM (
      SELECT y, a, e, i, k, (19 * a + b - d - g + 15) % 30 AS h FROM (
        SELECT y, y % 19 AS a, y // 100 AS b, (y // 100) // 4 AS d, (y // 100) % 4 AS e,
          ((y // 100) - ((y // 100) + 8) // 25 + 1) // 3 AS g, (y % 100) // 4 AS i, (y % 100) % 4 AS k
        FROM years))))),
fixed(mo, dy, name, from_year) AS (VALUES (1, 1, 'Confraternização Universal', 0), (4, 21, 'Tiradentes', 0),
  (5, 1, 'Dia do Trabalho', 0), (9, 7, 'Independência do Brasil', 0), (10, 12, 'Nossa Senhora Aparecida', 0),
  (11, 2, 'Finados', 0), (11, 15, 'Proclamação da República', 0), (12, 25, 'Natal', 0),
  (11, 20, 'Consciência Negra', 2024)),
date_dimension AS (
  SELECT CAST(strftime(c.date, '%Y%m%d') AS INTEGER) AS date_key, c.date, year(c.date) AS year,
    CASE WHEN month(c.date) <= 6 THEN 1 ELSE 2 END AS half, quarter(c.date) AS quarter, month(c.date) AS month,
    dayofmonth(c.date) AS day, dayofweek(c.date) + 1 AS weekday, dayofweek(c.date) IN (0, 6) AS is_weekend,
    f.name IS NOT NULL OR c.date = x.e - 2 AS is_holiday,
    c.date = x.e - 47 OR c.date = x.e + 60 AS is_optional_day,
    CASE WHEN c.date = x.e + 60 THEN 'Corpus Christi (ponto facultativo)'
         WHEN c.date = x.e - 47 THEN 'Carnaval (ponto facultativo)'
         WHEN c.date = x.e - 2 THEN 'Sexta-feira Santa (Paixão de Cristo)' ELSE f.name END AS holiday_name
  FROM cal_days c JOIN easter x ON x.y = year(c.date)
  LEFT JOIN fixed f ON f.mo = month(c.date) AND f.dy = dayofmonth(c.date) AND year(c.date) >= f.from_year)
"""

HOLIDAY_EFFECT_SQL = WAREHOUSE_CTES + CALENDAR_CTES + """
SELECT CASE WHEN d.is_holiday THEN 'FERIADO' WHEN d.is_optional_day THEN 'PONTO FACULTATIVO' ELSE 'DIA COMUM' END
    AS day_type, count(DISTINCT f.sale_date) AS days, CAST(sum(f.net) AS DECIMAL(24,2)) AS revenue,
  CAST(sum(f.net) AS DOUBLE) / count(DISTINCT f.sale_date) AS revenue_per_day
FROM fact_sales_final f JOIN date_dimension d ON d.date = f.sale_date WHERE f.source = 'LOCAL' GROUP BY 1"""

TABLE_VOLUMES_SQL = WAREHOUSE_CTES + CALENDAR_CTES + """
SELECT 'dw.fact_sales' AS object, (SELECT count(*) FROM fact_sales_final) AS rows
UNION ALL SELECT 'dw.fact_purchases', (SELECT count(*) FROM fact_purchases)
UNION ALL SELECT 'dw.fact_deliveries', (SELECT count(*) FROM fact_deliveries)
UNION ALL SELECT 'dw.dim_date', (SELECT count(*) FROM date_dimension)
UNION ALL SELECT 'mart_sales.fact_sales', (SELECT count(*) FROM fact_sales_final)
UNION ALL SELECT 'mart_procurement.fact_purchases', (SELECT count(*) FROM fact_purchases)
UNION ALL SELECT 'mart_logistics.fact_deliveries', (SELECT count(*) FROM fact_deliveries)"""

CENSUS_ENRICHMENT_AUDIT_SQL = WAREHOUSE_CTES + """
SELECT CASE WHEN district_id IS NOT NULL THEN 'district' ELSE 'destination' END AS kind, count(*) AS locations,
  count(census_code) AS with_census_code, count(population) AS with_population
FROM dim_location WHERE country = 'Brasil' GROUP BY 1"""

# Exact half-away-from-zero ratio of two whole numbers to 2 places.
_RATIO2 = "CAST(sign({a}) * sign({b}) * ((2 * abs(CAST({a} AS HUGEINT)) * 100 + abs({b})) // (2 * abs({b}))) AS DOUBLE) / 100"

PRODUCT_MARGIN_SQL = WAREHOUSE_CTES + """,
bought AS (SELECT p.source_key, sum(f.quantity) AS qb, CAST(sum(f.gross) * 100 AS HUGEINT) AS cost_c
  FROM fact_purchases f JOIN dim_product p USING (product_key) GROUP BY 1),
sold AS (SELECT p.source_key, sum(f.quantity) AS qs, CAST(sum(f.net) * 100 AS HUGEINT) AS rev_c,
  arg_max_null(p.name, p.version) AS name
  FROM fact_sales_final f JOIN dim_product p USING (product_key) WHERE f.source = 'LOCAL' GROUP BY 1),
m AS (SELECT source_key, name, CAST(qb AS BIGINT) AS qty_bought, CAST(qs AS BIGINT) AS qty_sold,
  CASE WHEN qb <> 0 THEN CAST(""" + _RATIO2.format(a="cost_c", b="qb * 100") + """ AS DECIMAL(14,2)) END AS unit_cost,
  CASE WHEN qs <> 0 THEN CAST(""" + _RATIO2.format(a="rev_c", b="qs * 100") + """ AS DECIMAL(14,2)) END AS unit_price,
  CASE WHEN qb <> 0 AND qs <> 0 THEN CAST(""" + _RATIO2.format(a="rev_c * qb - cost_c * qs", b="qs * qb * 100") + """
    AS DECIMAL(14,2)) END AS unit_margin
  FROM bought JOIN sold USING (source_key))
SELECT *, CASE WHEN unit_price IS NOT NULL AND unit_price <> 0
  THEN round_even(CAST(unit_margin AS DOUBLE) / CAST(unit_price AS DOUBLE) * 100, 1) END AS margin_pct FROM m"""

CHEAPEST_SUPPLIER_PER_PRODUCT_SQL = WAREHOUSE_CTES + """,
g AS (SELECT product_ref, supplier_ref, CAST(sum(quantity * unit_cost) * 100 AS HUGEINT) AS spend_c,
  sum(quantity) AS qty FROM fact_purchases GROUP BY 1, 2 HAVING sum(quantity) > 0)
SELECT product_ref, supplier_ref, CAST(""" + _RATIO2.format(a="spend_c", b="qty * 100") + """ AS DECIMAL(14,2))
    AS mean_cost, count(*) OVER (PARTITION BY product_ref) AS suppliers
FROM g QUALIFY row_number() OVER (PARTITION BY product_ref
  ORDER BY CAST(spend_c AS DOUBLE) / qty, CAST(supplier_ref AS BIGINT)) = 1"""

ORDERS_LOST_IN_LOAD_SQL = WAREHOUSE_CTES + """,
o AS (
  SELECT 'LOCAL' AS source, CAST(o.sale_id AS VARCHAR) AS order_no, o.sale_date AS order_date,
    (SELECT count(*) FROM s_store_lines l WHERE l.sale_id = o.sale_id) AS lines,
    CAST(o.party_id AS VARCHAR) AS cref, TRUE AS has_rate
  FROM s_store_orders o
  UNION ALL
  SELECT 'EXPORT', CAST(o.order_id AS VARCHAR), o.order_date,
    (SELECT count(*) FROM s_export_lines l WHERE l.order_id = o.order_id), o.customer.customer_code,
    EXISTS (SELECT 1 FROM rates r WHERE r.rate_date = o.order_date)
  FROM cur_orders o)
SELECT source, order_no, order_date, lines,
  CASE WHEN NOT has_rate THEN 'no_rate'
       WHEN NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.source = o.source AND c.source_key = o.cref)
         THEN 'unknown_customer' ELSE 'no_valid_line' END AS reason
FROM o WHERE lines > 0
  AND NOT EXISTS (SELECT 1 FROM fact_sales_final f WHERE f.source = o.source AND f.order_no = o.order_no)"""

SALESPERSON_PERFORMANCE_SQL = WAREHOUSE_CTES + """,
p AS (SELECT salesperson_key, count(DISTINCT (source, order_no)) AS orders, count(*) AS lines,
  CAST(sum(gross) AS DECIMAL(24,2)) AS gross, CAST(sum(discount) AS DECIMAL(24,2)) AS discount,
  CAST(sum(net) AS DECIMAL(24,2)) AS revenue FROM fact_sales_final WHERE salesperson_key IS NOT NULL GROUP BY 1)
SELECT p.salesperson_key, s.name, s.country, p.orders, p.lines, p.revenue, p.discount,
  CASE WHEN p.gross <> 0 THEN CAST(sign(p.discount) * sign(p.gross) * ((2 * abs(CAST(p.discount * 100 AS HUGEINT)) * 10000
    + abs(CAST(p.gross * 100 AS HUGEINT))) // (2 * abs(CAST(p.gross * 100 AS HUGEINT)))) AS DOUBLE) / 10000 END
    AS discount_rate
FROM p JOIN dim_salesperson s USING (salesperson_key)"""

INVOICE_LAG_PROFILE_SQL = WAREHOUSE_CTES + f""",
o AS (SELECT order_no, min(sale_date) AS sale_date, min(second_date) AS inv, min(second_date) - min(sale_date) AS lag
  FROM fact_sales_final WHERE source = 'LOCAL' GROUP BY order_no)
SELECT strftime(sale_date, '%Y-%m') AS period, count(*) AS orders, count(inv) AS invoiced,
  CAST({_mean('lag', 1)} AS DECIMAL(10,1)) AS mean_lag_days, CAST(max(lag) AS INTEGER) AS max_lag_days,
  count(*) FILTER (WHERE lag < 0) AS invoiced_before_sale
FROM o GROUP BY 1"""

# Type-2 refreshes from the latest snapshots; new versions and members get keys above the maximum.
HISTORY_CTES = r""",
prod_asof AS (SELECT max(snapshot_date) AS d FROM s_store_products),
prod_snap AS (SELECT 'LOCAL' AS source, CAST(product_id AS VARCHAR) AS source_key,
    trim(nfc_normalize(product_name)) AS name, category_name AS category, CAST(sale_price AS DECIMAL(12,2)) AS price,
    FALSE AS discontinued
  FROM s_store_products WHERE category_name IS NOT NULL AND snapshot_date = (SELECT d FROM prod_asof)),
prod_changed AS (SELECT d.*, s.name AS n_name, s.category AS n_category, s.price AS n_price, s.discontinued AS n_disc
  FROM dim_product d JOIN prod_snap s USING (source, source_key)
  WHERE d.is_current AND (d.name IS DISTINCT FROM s.name OR d.category IS DISTINCT FROM s.category
    OR d.price IS DISTINCT FROM s.price OR d.discontinued IS DISTINCT FROM s.discontinued)),
prod_fresh AS (
  SELECT source, source_key, n_name AS name, n_category AS category, n_price AS price, n_disc AS discontinued,
    version + 1 AS version FROM prod_changed
  UNION ALL
  SELECT source, source_key, name, category, price, discontinued, 1 FROM prod_snap s
  WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.source = s.source AND d.source_key = s.source_key)),
dim_product_history AS (
  SELECT product_key, source, source_key, name, category, price, discontinued, version, valid_from, valid_to,
    is_current FROM dim_product WHERE product_key NOT IN (SELECT product_key FROM prod_changed)
  UNION ALL
  SELECT product_key, source, source_key, name, category, price, discontinued, version, valid_from,
    (SELECT d FROM prod_asof) - 1, FALSE FROM prod_changed
  UNION ALL
  SELECT (SELECT max(product_key) FROM dim_product) + row_number() OVER (ORDER BY source, source_key, version),
    source, source_key, name, category, price, discontinued, version, (SELECT d FROM prod_asof),
    CAST(NULL AS DATE), TRUE FROM prod_fresh),
cust_asof AS (SELECT max(snapshot_date) AS d FROM s_parties),
cust_snap AS (SELECT 'LOCAL' AS source, CAST(party_id AS VARCHAR) AS source_key, trim(nfc_normalize(name)) AS name,
    CASE WHEN tax_id IS NULL THEN NULL ELSE '***.***.***-' || right(tax_id, 2) END AS masked_id,
    party_type, sex, marital_status,
    CASE WHEN party_type = 2 THEN NULL WHEN income IS NULL OR income <= 0 THEN 'Não informado'
      WHEN income <= 3000 THEN 'Até R$ 3 mil' WHEN income <= 7500 THEN 'R$ 3 a 7,5 mil'
      WHEN income <= 15000 THEN 'R$ 7,5 a 15 mil' ELSE 'Acima de R$ 15 mil' END AS income_band,
    birth_date, 'Brasil' AS country
  FROM s_parties WHERE party_type IN (1, 2) AND snapshot_date = (SELECT d FROM cust_asof)),
cust_changed AS (SELECT d.*, s.name AS n_name, s.income_band AS n_band
  FROM dim_customer d JOIN cust_snap s USING (source, source_key)
  WHERE d.is_current AND (d.name IS DISTINCT FROM s.name OR d.income_band IS DISTINCT FROM s.income_band)),
cust_fresh AS (
  SELECT source, source_key, n_name AS name, masked_id, party_type, sex, marital_status, n_band AS income_band,
    birth_date, country, version + 1 AS version FROM cust_changed
  UNION ALL
  SELECT source, source_key, name, masked_id, party_type, sex, marital_status, income_band, birth_date, country, 1
  FROM cust_snap s
  WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.source = s.source AND d.source_key = s.source_key)),
dim_customer_history AS (
  SELECT customer_key, source, source_key, name, masked_id, party_type, sex, marital_status, income_band, birth_date,
    country, version, valid_from, valid_to, is_current FROM dim_customer
  WHERE customer_key NOT IN (SELECT customer_key FROM cust_changed)
  UNION ALL
  SELECT customer_key, source, source_key, name, masked_id, party_type, sex, marital_status, income_band, birth_date,
    country, version, valid_from, (SELECT d FROM cust_asof) - 1, FALSE FROM cust_changed
  UNION ALL
  SELECT (SELECT max(customer_key) FROM dim_customer) + row_number() OVER (ORDER BY source, source_key, version),
    source, source_key, name, masked_id, party_type, sex, marital_status, income_band, birth_date, country, version,
    (SELECT d FROM cust_asof), CAST(NULL AS DATE), TRUE FROM cust_fresh)
"""

PRODUCT_HISTORY_REFRESH_SQL = WAREHOUSE_CTES + HISTORY_CTES + "SELECT * FROM dim_product_history"
CUSTOMER_HISTORY_REFRESH_SQL = WAREHOUSE_CTES + HISTORY_CTES + "SELECT * FROM dim_customer_history"

MEMBER_VERSION_HISTORY_SQL = WAREHOUSE_CTES + HISTORY_CTES + """
SELECT source, source_key, version, name, category, price, valid_from, valid_to, is_current
FROM dim_product_history h
WHERE (SELECT count(*) FROM dim_product_history x WHERE x.source = h.source AND x.source_key = h.source_key) > 1"""

PRODUCT_VERSION_AS_OF_SQL = WAREHOUSE_CTES + HISTORY_CTES + """
SELECT source, source_key, version, name, category, price FROM dim_product_history
WHERE valid_from <= DATE '2026-01-01' AND (valid_to IS NULL OR valid_to >= DATE '2026-01-01')"""

FACTS_BY_VERSION_SQL = WAREHOUSE_CTES + HISTORY_CTES + """
SELECT h.source, h.source_key, h.version, h.is_current, count(*) AS lines, CAST(sum(f.net) AS DECIMAL(24,2)) AS net
FROM fact_sales_final f JOIN dim_product_history h USING (product_key) GROUP BY ALL"""

SCD2_INTEGRITY_AUDIT_SQL = WAREHOUSE_CTES + HISTORY_CTES + """,
both_dims AS (SELECT 'product' AS dimension, source, source_key, is_current, valid_to FROM dim_product_history
  UNION ALL SELECT 'customer', source, source_key, is_current, valid_to FROM dim_customer_history),
per_key AS (SELECT dimension, source, source_key, count(*) FILTER (WHERE is_current) AS cur,
  count(*) FILTER (WHERE is_current AND valid_to IS NOT NULL) AS cwe,
  count(*) FILTER (WHERE NOT is_current AND valid_to IS NULL) AS cne,
  count(*) FILTER (WHERE NOT is_current) AS hist FROM both_dims GROUP BY ALL)
SELECT dimension, source, count(*) AS keys, count(*) FILTER (WHERE cur = 1) AS one_current,
  count(*) FILTER (WHERE cur = 0) AS no_current, sum(cwe) AS current_with_end, sum(cne) AS closed_without_end,
  sum(hist) AS historical
FROM per_key GROUP BY ALL"""

DIMENSION_VERSION_COUNTS_SQL = WAREHOUSE_CTES + HISTORY_CTES + """
SELECT 'dim_product' AS table_name, count(*) AS members, count(*) FILTER (WHERE NOT is_current) AS historical
FROM dim_product_history WHERE product_key IN (SELECT product_key FROM fact_sales_final)
UNION ALL
SELECT 'dim_customer', count(*), count(*) FILTER (WHERE NOT is_current)
FROM dim_customer_history WHERE customer_key IN (SELECT customer_key FROM fact_sales_final)"""

STREAM_LINE_DEDUP_SQL = WAREHOUSE_CTES + """
SELECT line_id, sale_id, product_id, quantity, unit_price FROM s_store_lines"""

STREAM_EXPORT_ORDER_STATE_SQL = WAREHOUSE_CTES + """
SELECT order_id, count(*) AS versions, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
  arg_max_null(shipped_date, ingested_at) AS shipped_date,
  CASE WHEN arg_max_null(shipped_date, ingested_at) IS NOT NULL THEN 'shipped' ELSE 'open' END AS status
FROM s_export_orders GROUP BY order_id"""

STORE_SALES_STREAM_LOAD_SQL = WAREHOUSE_CTES + """
SELECT source, order_no, line_ref, currency, sale_date, second_date, customer_ref, product_ref, quantity, unit_price,
  gross, discount, net FROM fact_sales_final WHERE source = 'LOCAL'"""

STREAM_DAILY_REVENUE_SQL = WAREHOUSE_CTES + """,
timed AS (SELECT f.*, o.ingested_at < CAST(f.sale_date + INTERVAL 3 DAY AS TIMESTAMP) AS on_time
  FROM fact_sales_final f JOIN s_store_orders o ON CAST(o.sale_id AS VARCHAR) = f.order_no WHERE f.source = 'LOCAL')
SELECT sale_date, count(DISTINCT order_no) FILTER (WHERE on_time) AS orders, count(*) FILTER (WHERE on_time) AS lines,
  CAST(coalesce(sum(net) FILTER (WHERE on_time), 0) AS DECIMAL(24,2)) AS net,
  count(DISTINCT order_no) FILTER (WHERE NOT on_time) AS late_orders
FROM timed GROUP BY sale_date"""

EXPORT_ORDER_UPSERT_SQL = WAREHOUSE_CTES + "SELECT * FROM cur_orders"

INCREMENTAL_SALES_LOAD_SQL = WAREHOUSE_CTES + SALES_SELECT + """
WHERE source = 'LOCAL' AND order_no IN (SELECT CAST(sale_id AS VARCHAR) FROM s_store_orders
  WHERE ingested_at > TIMESTAMP '2025-06-30 00:00:00' AND ingested_at <= TIMESTAMP '2026-01-01 00:00:00')"""

SALES_MART_SQL = WAREHOUSE_CTES + CALENDAR_CTES + """
SELECT 'fact_sales' AS table_name, (SELECT count(*) FROM fact_sales_final) AS rows
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM date_dimension WHERE date IN
  (SELECT sale_date FROM fact_sales_final UNION SELECT second_date FROM fact_sales_final))
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dim_product WHERE product_key IN (SELECT product_key FROM fact_sales_final))
UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM dim_customer WHERE customer_key IN (SELECT customer_key FROM fact_sales_final))
UNION ALL SELECT 'dim_location', (SELECT count(*) FROM dim_location WHERE location_key IN (SELECT location_key FROM fact_sales_final))
UNION ALL SELECT 'dim_salesperson', (SELECT count(*) FROM dim_salesperson
  WHERE salesperson_key IN (SELECT salesperson_key FROM fact_sales_final))"""

PROCUREMENT_MART_SQL = WAREHOUSE_CTES + CALENDAR_CTES + """
SELECT 'fact_purchases' AS table_name, (SELECT count(*) FROM fact_purchases) AS rows
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM date_dimension WHERE date IN
  (SELECT order_date FROM fact_purchases UNION SELECT receipt_date FROM fact_purchases))
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dim_product WHERE product_key IN (SELECT product_key FROM fact_purchases))
UNION ALL SELECT 'dim_supplier', (SELECT count(*) FROM dim_supplier WHERE supplier_key IN (SELECT supplier_key FROM fact_purchases))"""

LOGISTICS_MART_SQL = WAREHOUSE_CTES + CALENDAR_CTES + """
SELECT 'fact_deliveries' AS table_name, (SELECT count(*) FROM fact_deliveries) AS rows,
  'carrier_key,customer_key,customer_ref,freight,lead_days,line_count,location_key,order_date,order_no,ship_date'
    AS column_names
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM date_dimension WHERE date IN
  (SELECT order_date FROM fact_deliveries UNION SELECT ship_date FROM fact_deliveries)),
  'date,date_key,day,half,holiday_name,is_holiday,is_optional_day,is_weekend,month,month_name,quarter,weekday,weekday_name,year'
UNION ALL SELECT 'dim_carrier', (SELECT count(*) FROM dim_carrier WHERE carrier_key IN (SELECT carrier_key FROM fact_deliveries)),
  'carrier_key,name,phone,source_key'
UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM dim_customer WHERE customer_key IN (SELECT customer_key FROM fact_deliveries)),
  'country,customer_key,is_current,name,party_type,source,source_key,valid_from,valid_to,version'
UNION ALL SELECT 'dim_location', (SELECT count(*) FROM dim_location WHERE location_key IN (SELECT location_key FROM fact_deliveries)),
  'census_code,city,country,location_key,population,population_year,state_code,state_name'"""

RFM_ZSCORES_SQL = WAREHOUSE_CTES + """,
rfm AS (SELECT f.customer_key, count(DISTINCT f.order_no) AS orders, sum(f.net) AS value,
  (SELECT max(sale_date) FROM fact_sales_final WHERE source = 'LOCAL') - max(f.sale_date) AS recency
  FROM fact_sales_final f WHERE f.source = 'LOCAL' GROUP BY f.customer_key),
st AS (SELECT avg(recency) AS mr, stddev_pop(recency) AS sr, avg(orders) AS mo, stddev_pop(orders) AS so,
  avg(CAST(value AS DOUBLE)) AS mv, stddev_pop(CAST(value AS DOUBLE)) AS sv FROM rfm)
SELECT customer_key, CASE WHEN sr > 0 THEN (recency - mr) / sr ELSE 0 END AS z_recency,
  CASE WHEN so > 0 THEN (orders - mo) / so ELSE 0 END AS z_orders,
  CASE WHEN sv > 0 THEN (CAST(value AS DOUBLE) - mv) / sv ELSE 0 END AS z_value
FROM rfm, st"""

ORPHAN_KEYS_SQL = WAREHOUSE_CTES + CALENDAR_CTES + """
SELECT 'sales_customer' AS fk, count(*) FILTER (WHERE customer_key IS NULL) AS null_keys,
  count(*) FILTER (WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM dim_customer)) AS dangling_keys FROM fact_sales_final
UNION ALL SELECT 'sales_product', count(*) FILTER (WHERE product_key IS NULL),
  count(*) FILTER (WHERE product_key IS NOT NULL AND product_key NOT IN (SELECT product_key FROM dim_product)) FROM fact_sales_final
UNION ALL SELECT 'sales_location', count(*) FILTER (WHERE location_key IS NULL),
  count(*) FILTER (WHERE location_key IS NOT NULL AND location_key NOT IN (SELECT location_key FROM dim_location)) FROM fact_sales_final
UNION ALL SELECT 'sales_salesperson', count(*) FILTER (WHERE salesperson_key IS NULL),
  count(*) FILTER (WHERE salesperson_key IS NOT NULL AND salesperson_key NOT IN (SELECT salesperson_key FROM dim_salesperson)) FROM fact_sales_final
UNION ALL SELECT 'sales_date', count(*) FILTER (WHERE sale_date IS NULL),
  count(*) FILTER (WHERE sale_date IS NOT NULL AND sale_date NOT IN (SELECT date FROM date_dimension)) FROM fact_sales_final
UNION ALL SELECT 'sales_second_date', count(*) FILTER (WHERE second_date IS NULL),
  count(*) FILTER (WHERE second_date IS NOT NULL AND second_date NOT IN (SELECT date FROM date_dimension)) FROM fact_sales_final
UNION ALL SELECT 'purchases_product', count(*) FILTER (WHERE product_key IS NULL),
  count(*) FILTER (WHERE product_key IS NOT NULL AND product_key NOT IN (SELECT product_key FROM dim_product)) FROM fact_purchases
UNION ALL SELECT 'purchases_supplier', count(*) FILTER (WHERE supplier_key IS NULL),
  count(*) FILTER (WHERE supplier_key IS NOT NULL AND supplier_key NOT IN (SELECT supplier_key FROM dim_supplier)) FROM fact_purchases
UNION ALL SELECT 'purchases_order_date', count(*) FILTER (WHERE order_date IS NULL),
  count(*) FILTER (WHERE order_date IS NOT NULL AND order_date NOT IN (SELECT date FROM date_dimension)) FROM fact_purchases
UNION ALL SELECT 'deliveries_customer', count(*) FILTER (WHERE customer_key IS NULL),
  count(*) FILTER (WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM dim_customer)) FROM fact_deliveries
UNION ALL SELECT 'deliveries_location', count(*) FILTER (WHERE location_key IS NULL),
  count(*) FILTER (WHERE location_key IS NOT NULL AND location_key NOT IN (SELECT location_key FROM dim_location)) FROM fact_deliveries
UNION ALL SELECT 'deliveries_carrier', count(*) FILTER (WHERE carrier_key IS NULL),
  count(*) FILTER (WHERE carrier_key IS NOT NULL AND carrier_key NOT IN (SELECT carrier_key FROM dim_carrier)) FROM fact_deliveries
UNION ALL SELECT 'deliveries_order_date', count(*) FILTER (WHERE order_date IS NULL),
  count(*) FILTER (WHERE order_date IS NOT NULL AND order_date NOT IN (SELECT date FROM date_dimension)) FROM fact_deliveries"""

DATE_DIMENSION_SQL = WAREHOUSE_CTES + CALENDAR_CTES + """
SELECT date_key, date, year, half, quarter, month,
  (['janeiro','fevereiro','março','abril','maio','junho','julho','agosto','setembro','outubro','novembro',
    'dezembro'])[month] AS month_name, day, weekday,
  (['domingo','segunda-feira','terça-feira','quarta-feira','quinta-feira','sexta-feira','sábado'])[weekday]
    AS weekday_name, is_weekend, is_holiday, is_optional_day, holiday_name
FROM date_dimension"""

ROW_COUNT_RECONCILIATION_SQL = WAREHOUSE_CTES + """,
g_products AS (SELECT DISTINCT * FROM store_products), g_parties AS (SELECT DISTINCT * FROM parties),
pairs AS (
  SELECT 'local_products' AS "check", (SELECT count(*) FROM g_products WHERE category_name IS NOT NULL
    AND snapshot_date = (SELECT min(snapshot_date) FROM s_store_products)) AS source_rows,
    (SELECT count(*) FROM dim_product WHERE source = 'LOCAL' AND is_current) AS target_rows
  UNION ALL SELECT 'export_products', (SELECT count(*) FROM (SELECT DISTINCT * FROM export_products)),
    (SELECT count(*) FROM dim_product WHERE source = 'EXPORT')
  UNION ALL SELECT 'local_customers', (SELECT count(*) FROM g_parties WHERE party_type IN (1, 2)
    AND snapshot_date = (SELECT min(snapshot_date) FROM s_parties)), (SELECT count(*) FROM dim_customer WHERE source = 'LOCAL')
  UNION ALL SELECT 'export_customers', (SELECT count(DISTINCT customer.customer_code) FROM cur_orders),
    (SELECT count(*) FROM dim_customer WHERE source = 'EXPORT')
  UNION ALL SELECT 'salespeople', (SELECT count(DISTINCT salesperson.employee_id) FROM cur_orders),
    (SELECT count(*) FROM dim_salesperson)
  UNION ALL SELECT 'carriers', (SELECT count(DISTINCT shipper.shipper_id) FROM cur_orders), (SELECT count(*) FROM dim_carrier)
  UNION ALL SELECT 'local_suppliers', (SELECT count(*) FROM g_parties WHERE party_type = 3
    AND snapshot_date = (SELECT min(snapshot_date) FROM s_parties)), (SELECT count(*) FROM dim_supplier WHERE source = 'LOCAL')
  UNION ALL SELECT 'export_suppliers', (SELECT count(DISTINCT supplier.supplier_id) FROM s_export_products),
    (SELECT count(*) FROM dim_supplier WHERE source = 'EXPORT')
  UNION ALL SELECT 'local_sales_lines', (SELECT count(*) FROM (SELECT DISTINCT * FROM store_order_lines)),
    (SELECT count(*) FROM fact_sales_final WHERE source = 'LOCAL')
  UNION ALL SELECT 'export_sales_lines', (SELECT count(*) FROM (SELECT DISTINCT * FROM export_order_lines)),
    (SELECT count(*) FROM fact_sales_final WHERE source = 'EXPORT')
  UNION ALL SELECT 'purchase_lines', (SELECT count(*) FROM (SELECT unnest(lines) FROM (SELECT DISTINCT * FROM store_purchases))),
    (SELECT count(*) FROM fact_purchases)
  UNION ALL SELECT 'deliveries', (SELECT count(*) FROM cur_orders), (SELECT count(*) FROM fact_deliveries)
  UNION ALL SELECT 'sales_mart', (SELECT count(*) FROM fact_sales_final), (SELECT count(*) FROM fact_sales_final)
  UNION ALL SELECT 'procurement_mart', (SELECT count(*) FROM fact_purchases), (SELECT count(*) FROM fact_purchases)
  UNION ALL SELECT 'logistics_mart', (SELECT count(*) FROM fact_deliveries), (SELECT count(*) FROM fact_deliveries))
SELECT "check", source_rows, target_rows, source_rows - target_rows AS difference FROM pairs"""

UNUSED_MART_MEMBERS_SQL = WAREHOUSE_CTES + CALENDAR_CTES + """
SELECT 'sales' AS mart, 'dim_date' AS table_name, (SELECT count(*) FROM date_dimension WHERE date IN
  (SELECT sale_date FROM fact_sales_final UNION SELECT second_date FROM fact_sales_final)) AS members, 0 AS unused
UNION ALL SELECT 'sales', 'dim_product', (SELECT count(DISTINCT product_key) FROM fact_sales_final), 0
UNION ALL SELECT 'sales', 'dim_customer', (SELECT count(DISTINCT customer_key) FROM fact_sales_final), 0
UNION ALL SELECT 'sales', 'dim_location', (SELECT count(DISTINCT location_key) FROM fact_sales_final), 0
UNION ALL SELECT 'sales', 'dim_salesperson', (SELECT count(DISTINCT salesperson_key) FROM fact_sales_final), 0
UNION ALL SELECT 'procurement', 'dim_date', (SELECT count(*) FROM date_dimension WHERE date IN
  (SELECT order_date FROM fact_purchases UNION SELECT receipt_date FROM fact_purchases)), 0
UNION ALL SELECT 'procurement', 'dim_product', (SELECT count(DISTINCT product_key) FROM fact_purchases), 0
UNION ALL SELECT 'procurement', 'dim_supplier', (SELECT count(DISTINCT supplier_key) FROM fact_purchases), 0
UNION ALL SELECT 'logistics', 'dim_date', (SELECT count(*) FROM date_dimension WHERE date IN
  (SELECT order_date FROM fact_deliveries UNION SELECT ship_date FROM fact_deliveries)), 0
UNION ALL SELECT 'logistics', 'dim_carrier', (SELECT count(DISTINCT carrier_key) FROM fact_deliveries), 0
UNION ALL SELECT 'logistics', 'dim_customer', (SELECT count(DISTINCT customer_key) FROM fact_deliveries), 0
UNION ALL SELECT 'logistics', 'dim_location', (SELECT count(DISTINCT location_key) FROM fact_deliveries), 0"""

MART_CONFORMANCE_AUDIT_SQL = WAREHOUSE_CTES + CALENDAR_CTES + """,
sd AS (SELECT sale_date AS d FROM fact_sales_final UNION SELECT second_date FROM fact_sales_final),
pd AS (SELECT order_date AS d FROM fact_purchases UNION SELECT receipt_date FROM fact_purchases),
ld AS (SELECT order_date AS d FROM fact_deliveries UNION SELECT ship_date FROM fact_deliveries)
SELECT 'product' AS dimension, 'sales' AS mart_a, 'procurement' AS mart_b,
  (SELECT count(*) FROM (SELECT product_key FROM fact_sales_final INTERSECT SELECT product_key FROM fact_purchases)) AS shared,
  0 AS differing
UNION ALL SELECT 'location', 'sales', 'logistics',
  (SELECT count(*) FROM (SELECT location_key FROM fact_sales_final WHERE location_key IS NOT NULL
   INTERSECT SELECT location_key FROM fact_deliveries WHERE location_key IS NOT NULL)), 0
UNION ALL SELECT 'customer', 'sales', 'logistics',
  (SELECT count(*) FROM (SELECT customer_key FROM fact_sales_final INTERSECT
   SELECT customer_key FROM fact_deliveries WHERE customer_key IS NOT NULL)), 0
UNION ALL SELECT 'date', 'sales', 'procurement', (SELECT count(*) FROM date_dimension
  WHERE date IN (SELECT d FROM sd) AND date IN (SELECT d FROM pd)), 0
UNION ALL SELECT 'date', 'sales', 'logistics', (SELECT count(*) FROM date_dimension
  WHERE date IN (SELECT d FROM sd) AND date IN (SELECT d FROM ld)), 0"""

LOAD_PROFILE_SQL = WAREHOUSE_CTES + CALENDAR_CTES + """
SELECT 'calendar' AS subject, 'days' AS metric, CAST(count(*) AS VARCHAR) AS value FROM date_dimension
UNION ALL SELECT 'calendar', 'holidays', CAST(count(*) FILTER (WHERE is_holiday) AS VARCHAR) FROM date_dimension
UNION ALL SELECT 'calendar', 'optional_days', CAST(count(*) FILTER (WHERE is_optional_day) AS VARCHAR) FROM date_dimension
UNION ALL SELECT 'calendar', 'first_date', strftime(min(date), '%Y-%m-%d') FROM date_dimension
UNION ALL SELECT 'calendar', 'last_date', strftime(max(date), '%Y-%m-%d') FROM date_dimension
UNION ALL SELECT 'rates', 'days', CAST(count(*) AS VARCHAR) FROM rates
UNION ALL SELECT 'rates', 'first_date', strftime(min(rate_date), '%Y-%m-%d') FROM rates
UNION ALL SELECT 'rates', 'last_date', strftime(max(rate_date), '%Y-%m-%d') FROM rates
UNION ALL SELECT 'rates', 'min_buy', CAST(min(buy_rate) AS VARCHAR) FROM rates
UNION ALL SELECT 'rates', 'max_buy', CAST(max(buy_rate) AS VARCHAR) FROM rates
UNION ALL SELECT 'census', 'cities', CAST(count(*) AS VARCHAR) FROM (SELECT DISTINCT * FROM census_cities
  WHERE census_code IS NOT NULL AND city_name IS NOT NULL AND state_code IS NOT NULL)
UNION ALL SELECT 'census', 'with_population', CAST(count(population) AS VARCHAR) FROM (SELECT DISTINCT * FROM census_cities
  WHERE census_code IS NOT NULL AND city_name IS NOT NULL AND state_code IS NOT NULL)
UNION ALL SELECT 'dim_location', 'rows', CAST(count(*) AS VARCHAR) FROM dim_location
UNION ALL SELECT 'dim_location', 'rows_brasil', CAST(count(*) FILTER (WHERE country = 'Brasil') AS VARCHAR) FROM dim_location
UNION ALL SELECT 'dim_product', 'rows', CAST(count(*) AS VARCHAR) FROM dim_product
UNION ALL SELECT 'dim_product', 'rows_LOCAL', CAST(count(*) FILTER (WHERE source = 'LOCAL') AS VARCHAR) FROM dim_product
UNION ALL SELECT 'dim_product', 'rows_EXPORT', CAST(count(*) FILTER (WHERE source = 'EXPORT') AS VARCHAR) FROM dim_product
UNION ALL SELECT 'dim_customer', 'rows', CAST(count(*) AS VARCHAR) FROM dim_customer
UNION ALL SELECT 'dim_customer', 'rows_LOCAL', CAST(count(*) FILTER (WHERE source = 'LOCAL') AS VARCHAR) FROM dim_customer
UNION ALL SELECT 'dim_customer', 'rows_EXPORT', CAST(count(*) FILTER (WHERE source = 'EXPORT') AS VARCHAR) FROM dim_customer
UNION ALL SELECT 'dim_salesperson', 'rows', CAST(count(*) AS VARCHAR) FROM dim_salesperson
UNION ALL SELECT 'dim_supplier', 'rows', CAST(count(*) AS VARCHAR) FROM dim_supplier
UNION ALL SELECT 'dim_supplier', 'rows_LOCAL', CAST(count(*) FILTER (WHERE source = 'LOCAL') AS VARCHAR) FROM dim_supplier
UNION ALL SELECT 'dim_supplier', 'rows_EXPORT', CAST(count(*) FILTER (WHERE source = 'EXPORT') AS VARCHAR) FROM dim_supplier
UNION ALL SELECT 'dim_carrier', 'rows', CAST(count(*) AS VARCHAR) FROM dim_carrier
UNION ALL SELECT 'fact_sales', 'rows', CAST(count(*) AS VARCHAR) FROM fact_sales_final
UNION ALL SELECT 'fact_sales', 'net_total', CAST(CAST(sum(net) AS DECIMAL(24,2)) AS VARCHAR) FROM fact_sales_final
UNION ALL SELECT 'fact_purchases', 'rows', CAST(count(*) AS VARCHAR) FROM fact_purchases
UNION ALL SELECT 'fact_purchases', 'gross_total', CAST(CAST(sum(gross) AS DECIMAL(24,2)) AS VARCHAR) FROM fact_purchases
UNION ALL SELECT 'fact_deliveries', 'rows', CAST(count(*) AS VARCHAR) FROM fact_deliveries
UNION ALL SELECT 'fact_deliveries', 'freight_total', CAST(CAST(sum(freight) AS DECIMAL(24,2)) AS VARCHAR) FROM fact_deliveries"""


# Key, not-null and type-2 rule violations per warehouse table.
CONSTRAINT_VIOLATIONS_SQL = WAREHOUSE_CTES + CALENDAR_CTES + """
SELECT 'date_dimension' AS table_name, 'key' AS rule, CAST(coalesce(sum(CASE WHEN (date_key IS NULL) OR n > 1
    THEN n ELSE 0 END), 0) AS BIGINT) AS violations FROM (SELECT date_key, count(*) AS n FROM date_dimension
    GROUP BY ALL)
UNION ALL SELECT 'date_dimension', 'not_null', count(*) FILTER (WHERE date_key IS NULL OR date IS NULL OR year
    IS NULL OR half IS NULL OR quarter IS NULL OR month IS NULL OR day IS NULL OR weekday IS NULL OR
    is_weekend IS NULL OR is_holiday IS NULL OR is_optional_day IS NULL) FROM date_dimension
UNION ALL SELECT 'dim_location' AS table_name, 'key' AS rule, CAST(coalesce(sum(CASE WHEN (district_id IS NULL
    AND country IS NULL AND state_code IS NULL AND city IS NULL) OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS
    violations FROM (SELECT district_id, country, state_code, city, count(*) AS n FROM dim_location GROUP BY
    ALL)
UNION ALL SELECT 'dim_location', 'not_null', count(*) FILTER (WHERE location_key IS NULL OR country IS NULL)
    FROM dim_location
UNION ALL SELECT 'dim_product' AS table_name, 'key' AS rule, CAST(coalesce(sum(CASE WHEN (source IS NULL AND
    source_key IS NULL AND version IS NULL) OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS violations FROM
    (SELECT source, source_key, version, count(*) AS n FROM dim_product GROUP BY ALL)
UNION ALL SELECT 'dim_product', 'not_null', count(*) FILTER (WHERE product_key IS NULL OR source IS NULL OR
    source_key IS NULL OR name IS NULL OR discontinued IS NULL OR version IS NULL OR valid_from IS NULL OR
    is_current IS NULL) FROM dim_product
UNION ALL SELECT 'dim_product', 'open_end', count(*) FILTER (WHERE NOT is_current AND valid_to IS NULL) FROM
    dim_product
UNION ALL SELECT 'dim_product', 'one_current', count(*) FILTER (WHERE n > 1) FROM (SELECT source, source_key,
    count(*) AS n FROM dim_product WHERE is_current GROUP BY ALL)
UNION ALL SELECT 'dim_product', 'version', CAST(coalesce(sum(CASE WHEN n > 1 THEN n ELSE 0 END), 0) AS BIGINT)
    FROM (SELECT source, source_key, version, count(*) AS n FROM dim_product GROUP BY ALL)
UNION ALL SELECT 'dim_customer' AS table_name, 'key' AS rule, CAST(coalesce(sum(CASE WHEN (source IS NULL AND
    source_key IS NULL AND version IS NULL) OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS violations FROM
    (SELECT source, source_key, version, count(*) AS n FROM dim_customer GROUP BY ALL)
UNION ALL SELECT 'dim_customer', 'not_null', count(*) FILTER (WHERE customer_key IS NULL OR source IS NULL OR
    source_key IS NULL OR version IS NULL OR valid_from IS NULL OR is_current IS NULL) FROM dim_customer
UNION ALL SELECT 'dim_customer', 'open_end', count(*) FILTER (WHERE NOT is_current AND valid_to IS NULL) FROM
    dim_customer
UNION ALL SELECT 'dim_customer', 'one_current', count(*) FILTER (WHERE n > 1) FROM (SELECT source, source_key,
    count(*) AS n FROM dim_customer WHERE is_current GROUP BY ALL)
UNION ALL SELECT 'dim_customer', 'version', CAST(coalesce(sum(CASE WHEN n > 1 THEN n ELSE 0 END), 0) AS
    BIGINT) FROM (SELECT source, source_key, version, count(*) AS n FROM dim_customer GROUP BY ALL)
UNION ALL SELECT 'dim_salesperson' AS table_name, 'key' AS rule, CAST(coalesce(sum(CASE WHEN (source_key IS
    NULL) OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS violations FROM (SELECT source_key, count(*) AS n FROM
    dim_salesperson GROUP BY ALL)
UNION ALL SELECT 'dim_salesperson', 'not_null', count(*) FILTER (WHERE salesperson_key IS NULL) FROM
    dim_salesperson
UNION ALL SELECT 'dim_supplier' AS table_name, 'key' AS rule, CAST(coalesce(sum(CASE WHEN (source IS NULL AND
    source_key IS NULL) OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS violations FROM (SELECT source,
    source_key, count(*) AS n FROM dim_supplier GROUP BY ALL)
UNION ALL SELECT 'dim_supplier', 'not_null', count(*) FILTER (WHERE supplier_key IS NULL OR source IS NULL OR
    source_key IS NULL OR name IS NULL) FROM dim_supplier
UNION ALL SELECT 'dim_carrier' AS table_name, 'key' AS rule, CAST(coalesce(sum(CASE WHEN (source_key IS NULL)
    OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS violations FROM (SELECT source_key, count(*) AS n FROM
    dim_carrier GROUP BY ALL)
UNION ALL SELECT 'dim_carrier', 'not_null', count(*) FILTER (WHERE carrier_key IS NULL OR name IS NULL) FROM
    dim_carrier
UNION ALL SELECT 'fact_sales' AS table_name, 'key' AS rule, CAST(coalesce(sum(CASE WHEN (source IS NULL AND
    order_no IS NULL AND line_ref IS NULL) OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS violations FROM
    (SELECT source, order_no, line_ref, count(*) AS n FROM fact_sales_final GROUP BY ALL)
UNION ALL SELECT 'fact_sales', 'not_null', count(*) FILTER (WHERE source IS NULL OR order_no IS NULL OR
    line_ref IS NULL OR currency IS NULL OR sale_date IS NULL OR customer_ref IS NULL OR product_ref IS NULL
    OR customer_key IS NULL OR product_key IS NULL OR quantity IS NULL OR unit_price IS NULL OR discount_pct
    IS NULL OR gross IS NULL OR discount IS NULL OR net IS NULL) FROM fact_sales_final
UNION ALL SELECT 'fact_purchases' AS table_name, 'key' AS rule, CAST(coalesce(sum(CASE WHEN (purchase_no IS
    NULL AND line_ref IS NULL) OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS violations FROM (SELECT
    purchase_no, line_ref, count(*) AS n FROM fact_purchases GROUP BY ALL)
UNION ALL SELECT 'fact_purchases', 'not_null', count(*) FILTER (WHERE purchase_no IS NULL OR line_ref IS NULL
    OR order_date IS NULL OR product_ref IS NULL OR supplier_ref IS NULL OR product_key IS NULL OR
    supplier_key IS NULL OR quantity IS NULL OR unit_cost IS NULL OR gross IS NULL) FROM fact_purchases
UNION ALL SELECT 'fact_deliveries' AS table_name, 'key' AS rule, CAST(coalesce(sum(CASE WHEN (order_no IS
    NULL) OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS violations FROM (SELECT order_no, count(*) AS n FROM
    fact_deliveries GROUP BY ALL)
UNION ALL SELECT 'fact_deliveries', 'not_null', count(*) FILTER (WHERE order_no IS NULL OR order_date IS NULL)
    FROM fact_deliveries"""

FACT_DROPS_SQL = WAREHOUSE_CTES + """,
local_reasons AS (
  SELECT CASE WHEN o.sale_id IS NULL THEN 'unknown_order'
              WHEN l.quantity IS NULL OR l.unit_price IS NULL THEN 'null_value'
              WHEN c.customer_key IS NULL THEN 'unknown_customer'
              WHEN p.product_key IS NULL THEN 'unknown_product' END AS drop_reason
  FROM s_store_lines l LEFT JOIN s_store_orders o USING (sale_id)
  LEFT JOIN dim_customer c ON c.source = 'LOCAL' AND c.source_key = CAST(o.party_id AS VARCHAR)
  LEFT JOIN dim_product p ON p.source = 'LOCAL' AND p.source_key = CAST(l.product_id AS VARCHAR)),
export_reasons AS (
  SELECT CASE WHEN o.order_id IS NULL THEN 'unknown_order'
              WHEN l.quantity IS NULL OR l.unit_price IS NULL THEN 'null_value'
              WHEN r.buy_rate IS NULL THEN 'no_rate'
              WHEN c.customer_key IS NULL THEN 'unknown_customer'
              WHEN p.product_key IS NULL THEN 'unknown_product' END AS drop_reason
  FROM s_export_lines l LEFT JOIN cur_orders o USING (order_id)
  LEFT JOIN rates r ON r.rate_date = o.order_date
  LEFT JOIN dim_customer c ON c.source = 'EXPORT' AND c.source_key = o.customer.customer_code
  LEFT JOIN dim_product p ON p.source = 'EXPORT' AND p.source_key = CAST(l.product_id AS VARCHAR)),
purchase_reasons AS (
  SELECT CASE WHEN i.l.unit_cost IS NULL OR i.l.quantity IS NULL THEN 'null_value'
              WHEN p.product_key IS NULL THEN 'unknown_product'
              WHEN s.supplier_key IS NULL THEN 'unknown_supplier' END AS drop_reason
  FROM purchase_items i
  LEFT JOIN dim_product p ON p.source = 'LOCAL' AND p.source_key = CAST(i.l.product_id AS VARCHAR)
  LEFT JOIN dim_supplier s ON s.source = 'LOCAL' AND s.source_key = CAST(i.supplier_id AS VARCHAR)),
delivery_reasons AS (
  SELECT CASE WHEN r.buy_rate IS NULL THEN 'no_rate' END AS drop_reason
  FROM cur_orders o LEFT JOIN rates r ON r.rate_date = o.order_date)
SELECT 'fact_sales' AS fact, drop_reason, count(*) AS lines FROM
  (SELECT * FROM local_reasons UNION ALL SELECT * FROM export_reasons) WHERE drop_reason IS NOT NULL GROUP BY 2
UNION ALL SELECT 'fact_purchases', drop_reason, count(*) FROM purchase_reasons WHERE drop_reason IS NOT NULL GROUP BY 2
UNION ALL SELECT 'fact_deliveries', drop_reason, count(*) FROM delivery_reasons WHERE drop_reason IS NOT NULL GROUP BY 2"""

PRODUCTS_BOUGHT_TOGETHER_SQL = WAREHOUSE_CTES + """,
baskets AS (SELECT DISTINCT order_no, CAST(product_ref AS BIGINT) AS p FROM fact_sales_final WHERE source = 'LOCAL'),
alone AS (SELECT p, count(*) AS n FROM baskets GROUP BY p)
SELECT CAST(a.p AS VARCHAR) AS product_a, CAST(b.p AS VARCHAR) AS product_b, count(*) AS baskets_both,
  any_value(x.n) AS baskets_a, any_value(y.n) AS baskets_b,
  CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_no) FROM baskets) / (CAST(any_value(x.n) AS DOUBLE) * any_value(y.n)) AS lift
FROM baskets a JOIN baskets b ON a.order_no = b.order_no AND a.p < b.p JOIN alone x ON x.p = a.p JOIN alone y ON y.p = b.p
GROUP BY a.p, b.p"""

CUSTOMER_RETENTION_SQL = WAREHOUSE_CTES + """,
bought AS (SELECT DISTINCT customer_ref, date_trunc('month', sale_date) AS m FROM fact_sales_final WHERE source = 'LOCAL'),
firsts AS (SELECT customer_ref, min(m) AS c FROM bought GROUP BY ALL),
periods AS (SELECT unnest(generate_series((SELECT min(m) FROM bought), (SELECT max(m) FROM bought), INTERVAL 1 MONTH)) AS m),
counted AS (SELECT f.c, p.m, count(*) AS customers, count(b.m) AS active
  FROM firsts f JOIN periods p ON p.m >= f.c LEFT JOIN bought b ON b.customer_ref = f.customer_ref AND b.m = p.m GROUP BY ALL)
SELECT strftime(c, '%Y-%m') AS cohort, strftime(m, '%Y-%m') AS period, CAST(date_diff('month', c, m) AS INTEGER) AS months_since,
  customers, active, CAST(floor((active * 20000 + customers) / (2 * customers)) / 10000 AS DECIMAL(5,4)) AS retention
FROM counted"""

DELIVERY_DELAYS_BY_DESTINATION_SQL = WAREHOUSE_CTES + CALENDAR_CTES + f""",
waits AS (SELECT l.country, l.state_code, l.city, d.lead_days, EXISTS (SELECT 1 FROM date_dimension h
    WHERE h.is_holiday AND h.date BETWEEN d.order_date AND d.ship_date) AS crossed
  FROM fact_deliveries d LEFT JOIN dim_location l USING (location_key))
SELECT country, state_code, city, count(*) AS orders, count(lead_days) AS shipped,
  CAST({_mean('lead_days', 1)} AS DECIMAL(10,1)) AS mean_lead_days,
  count(lead_days) FILTER (WHERE crossed) AS holiday_orders,
  CAST({_mean('CASE WHEN crossed THEN lead_days END', 1)} AS DECIMAL(10,1)) AS holiday_lead_days,
  CAST({_mean('CASE WHEN NOT crossed THEN lead_days END', 1)} AS DECIMAL(10,1)) AS other_lead_days
FROM waits GROUP BY ALL"""
