"""Jobs over loaded sales tables: published dashboard tables, baskets, accounts and forecasts.

Each takes an optional database.  Tables that it holds are read as they are; the raw reports are
opened only for those that are missing.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import insights, reports
from ledgerline.plans import loads
from ledgerline.plans.sql_views import SALES_DETAIL_SQL
from ledgerline.sinks.tables import ReportTables, new_database
from ledgerline.workspace import ensure_checkpoint_dir, new_job_dir

LOADS = {
    "daily_sales": loads.load_daily_sales,
    "sales_detail": loads.load_sales_detail,
    "international_sales": loads.load_international_sales,
}
# Dashboard tables and the loaded table each is computed from.
DASHBOARD_TABLES = {
    "sales_kpis": "daily_sales",
    "daily_timeline": "daily_sales",
    "top_categories": "daily_sales",
    "size_distribution": "sales_detail",
    "daily_category_size": "sales_detail",
    "sku_performance": "sales_detail",
    "customer_daily_sales": "international_sales",
    "top_customers": "international_sales",
}


def loaded_tables(spark: SparkSession, source_dir: str, database: str | None, names) -> ReportTables:
    """The database with tables ``names``, those that are missing built from the raw reports."""
    tables = ReportTables(spark, database or new_database(spark, "sales"))
    for name in [n for n in names if not tables.exists(n)]:
        LOADS[name](spark, source_dir, tables.database)
    return tables


def refresh_dashboard_tables(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Compute the dashboard reports from the loaded tables, write each as a table beside them and sum them up.

    Each loaded table is read once: further reports come from the small results of the first pass over it.
    """
    tables = loaded_tables(spark, source_dir, database, LOADS)
    ensure_checkpoint_dir(spark)
    tables.replace("daily_timeline", reports.daily_timeline(tables.read("daily_sales")))
    tables.replace("customer_daily_sales", reports.customer_daily_sales(tables.read("international_sales")))
    daily, customers = tables.read("daily_timeline"), tables.read("customer_daily_sales")
    groups = reports.detail_groups(tables.read("sales_detail")).checkpoint()
    derived = {
        "sales_kpis": reports.sales_kpis(daily),
        "top_categories": reports.top_categories(daily),
        "top_customers": reports.top_customers(customers.withColumnsRenamed({"total_revenue": "revenue", "total_qty": "quantity"})),
        **reports.detail_reports(groups),
    }
    for name, report in derived.items():
        tables.replace(name, report)
    summaries = []
    for name, source in DASHBOARD_TABLES.items():
        written = tables.read(name)
        revenue = next(c for c in ("total_revenue", "revenue") if c in written.columns)
        summaries.append(written.agg(F.count("*").alias("rows"), F.sum(revenue).alias("revenue"))
                         .select(F.lit(name).alias("report"), F.lit(source).alias("source_table"), "rows", "revenue"))
    return reduce(DataFrame.unionByName, summaries)


def skus_bought_together(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """SKUs that orders hold together, and how much more often than by chance."""
    tables = loaded_tables(spark, source_dir, database, ["sales_detail"])
    path = new_job_dir(spark, "order-items")
    insights.order_items(tables.read("sales_detail")).write.parquet(path)
    return insights.skus_bought_together(spark.read.parquet(path))


def unify_customer_names(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """International customers with the spelling variants of their names merged."""
    tables = loaded_tables(spark, source_dir, database, ["international_sales"])
    return insights.unify_customer_names(tables.read("international_sales"))


def customer_retention(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """How long international customers keep buying, by month of first purchase."""
    tables = loaded_tables(spark, source_dir, database, ["international_sales"])
    return insights.customer_retention(tables.read("international_sales"))


def forecast_category_revenue(spark: SparkSession, source_dir: str, database: str | None = None,
                              first: _dt.date = _dt.date(2024, 12, 4)) -> DataFrame:
    """Daily revenue of each category four weeks ahead, beside what was sold."""
    tables = loaded_tables(spark, source_dir, database, ["daily_sales"])
    return insights.forecast_category_revenue(tables.read("daily_sales"), first)


SKUS_BOUGHT_TOGETHER_SQL = f"""
WITH items AS (SELECT DISTINCT order_id, sku FROM ({SALES_DETAIL_SQL}) s WHERE order_id IS NOT NULL AND sku IS NOT NULL),
held AS (SELECT sku, count(*) AS n FROM items GROUP BY sku),
pairs AS (SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS orders
          FROM items a JOIN items b ON a.order_id = b.order_id AND a.sku < b.sku GROUP BY ALL)
SELECT sku_a, sku_b, orders,
       orders * (SELECT count(DISTINCT order_id) FROM items)::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN held a ON a.sku = sku_a JOIN held b ON b.sku = sku_b
"""
