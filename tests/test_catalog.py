"""The stored warehouse is queryable with SQL and agrees with the DataFrame reports."""

from __future__ import annotations

from starloom.plans import load, reports


def test_sql_over_registered_tables_matches_report(spark, sf001):
    tables = {(r.database, r.table_name): r.rows for r in load.warehouse_catalog(spark, sf001).collect()}
    assert tables[("dw", "fact_sales")] == load.fact_sales(spark, sf001).count()
    assert tables[("mart_sales", "fact_sales")] == tables[("dw", "fact_sales")]
    sql = spark.sql("""
        SELECT year(sale_date) AS year, month(sale_date) AS month, source,
               CAST(sum(net) AS DECIMAL(24,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
        FROM dw.fact_sales GROUP BY 1, 2, 3""")
    report = reports.monthly_revenue(spark, sf001).select("year", "month", "source", "revenue", "units")
    assert sql.exceptAll(report).count() == 0 and report.exceptAll(sql).count() == 0
    joined = spark.sql("""
        SELECT p.category, count(*) AS n FROM mart_sales.fact_sales f
        JOIN mart_sales.dim_product p ON p.product_key = f.product_key GROUP BY p.category""")
    assert sum(r.n for r in joined.collect()) == tables[("mart_sales", "fact_sales")]
