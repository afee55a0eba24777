"""Jobs on products, promotions and breakdowns of sales, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import products
from ledgerline.plans import frames
from ledgerline.plans.sql_views import (
    CLEAN_INTERNATIONAL_SQL,
    CLEAN_MARKETPLACE_SQL,
    INTERNATIONAL_SALES_SQL,
    SALES_DETAIL_SQL,
    SCANNED_MARKETPLACE_SQL,
)
from ledgerline.sinks.tables import ReportTables, new_database


def _kept(spark: SparkSession, name: str, rows: DataFrame, database: str | None) -> DataFrame:
    tables = ReportTables(spark, database or new_database(spark, name))
    tables.replace(name, rows)
    return tables.read(name)


def sales_cube(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Marketplace sales by every subset of month, category, state and fulfilment, written as table sales_cube."""
    return _kept(spark, "sales_cube", products.sales_cube(frames.cleaned_marketplace(spark, source_dir, ("ship_state",))), database)


def promotion_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each marketplace promotion sold and how its prices compare."""
    return products.promotion_performance(frames.cleaned_marketplace(spark, source_dir, ("promotion_ids",)))


def product_catalogue(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Every product of both reports with its sales per channel, written as table product_catalogue."""
    return _kept(spark, "product_catalogue", products.product_catalogue(
        frames.scanned_marketplace(spark, source_dir), frames.cleaned_international(spark, source_dir),
        frames.international_sales_rows(spark, source_dir)), database)


# A cleaned line holds the file and line number of the scanned line that it comes from; copies are equal in all columns.
_CLEAN_WITH_SQL = """
SELECT c.*, s.{column} FROM ({clean}) c
JOIN (SELECT DISTINCT batch_id, line_no, {column} FROM ({scanned}) s) s USING (batch_id, line_no)
"""

SALES_CUBE_SQL = f"""
SELECT month, category, state, fulfilment, count(*) AS lines, count(DISTINCT order_id) AS orders,
       sum(quantity) AS quantity, sum(total_revenue) AS revenue
FROM (SELECT date_trunc('month', date)::DATE AS month, category, order_id, quantity, total_revenue,
             coalesce(nullif(upper(regexp_replace(ship_state, '^\\s+|\\s+$', '', 'g')), ''), 'Unknown') AS state,
             coalesce(nullif(fulfilment, ''), 'Unknown') AS fulfilment
      FROM ({_CLEAN_WITH_SQL.format(column='ship_state', clean=CLEAN_MARKETPLACE_SQL, scanned=SCANNED_MARKETPLACE_SQL)}) c
      WHERE date IS NOT NULL) d
GROUP BY CUBE (month, category, state, fulfilment)
"""

PROMOTION_PERFORMANCE_SQL = f"""
WITH lines AS (
  SELECT *, row_number() OVER () AS line, list_distinct(list_filter(list_transform(
    string_split(promotion_ids, ','), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), lambda x: x <> '')) AS ids
  FROM ({_CLEAN_WITH_SQL.format(column='promotion_ids', clean=CLEAN_MARKETPLACE_SQL, scanned=SCANNED_MARKETPLACE_SQL)}) c
), normal AS (
  SELECT sku, sum(amount) / sum(qty) AS price FROM lines
  WHERE qty > 0 AND amount > 0 AND coalesce(len(ids), 0) = 0 AND sku IS NOT NULL GROUP BY sku
), promoted AS (SELECT unnest(ids) AS promotion_id, * FROM lines)
SELECT promotion_id, count(*) AS lines, count(DISTINCT order_id) AS orders, sum(quantity) AS quantity,
       sum(total_revenue) AS revenue, min(date) AS first_date, max(date) AS last_date,
       sum(amount) FILTER (WHERE qty > 0 AND amount > 0 AND price IS NOT NULL)
         / sum(qty * price) FILTER (WHERE qty > 0 AND amount > 0) AS price_ratio
FROM promoted LEFT JOIN normal USING (sku) GROUP BY promotion_id
"""

_SKU_SQL = "upper(regexp_replace(sku, '^\\s+|\\s+$', '', 'g'))"


def _usual_sql(column: str) -> str:
    return (f"(SELECT {column} FROM listed l WHERE l.key = k.key AND {column} IS NOT NULL "
            f"GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1) AS {column}")


PRODUCT_CATALOGUE_SQL = f"""
WITH listed AS (
  SELECT {_SKU_SQL} AS key, style, size, category, asin FROM ({SCANNED_MARKETPLACE_SQL}) s
  UNION ALL SELECT {_SKU_SQL}, style, size, NULL, NULL FROM ({CLEAN_INTERNATIONAL_SQL}) i
), market AS (
  SELECT {_SKU_SQL} AS key, sum(quantity) AS units, sum(amount) / sum(quantity) AS price, max(date) AS last_sold
  FROM ({SALES_DETAIL_SQL}) d WHERE quantity > 0 AND amount > 0 GROUP BY ALL
), intl AS (
  SELECT {_SKU_SQL} AS key, sum(quantity) AS units, sum(revenue) / sum(quantity) AS price, max(date) AS last_sold
  FROM ({INTERNATIONAL_SALES_SQL}) i WHERE quantity > 0 AND revenue > 0 GROUP BY ALL
)
SELECT k.key AS sku, {', '.join(map(_usual_sql, ('style', 'size', 'category', 'asin')))},
       coalesce(m.units, 0) AS marketplace_units, m.price AS marketplace_price, m.last_sold AS marketplace_last_sold,
       coalesce(i.units, 0) AS international_units, i.price AS international_price, i.last_sold AS international_last_sold
FROM (SELECT DISTINCT key FROM listed WHERE key <> '') k LEFT JOIN market m ON m.key = k.key LEFT JOIN intl i ON i.key = k.key
"""
