"""Dashboard report jobs over the report tables built from a source folder.

Each job composes load and report steps into one lazy plan, so Catalyst
prunes the scan to the columns the report needs.  With a database, a job reads the
tables loaded there and leaves the raw reports alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import reports as R
from ledgerline.plans import frames
from ledgerline.plans.incremental import current_order_lines
from ledgerline.plans.sql_views import (
    CLEAN_MARKETPLACE_SQL,
    SCANNED_MARKETPLACE_SQL,
    DAILY_SALES_SQL,
    INTERNATIONAL_SALES_SQL,
    SALES_DETAIL_SQL,
    mdy_sql,
)

# Categories the category timeline shows unless told otherwise: the coded categories.
DEFAULT_TIMELINE_CATEGORIES = ("kurta", "Set", "Western Dress", "Top", "Blouse")

_DETAIL_MEASURES = ("count(*) AS order_count, sum(quantity) AS total_quantity, "
                    "sum(amount) AS total_revenue, avg(amount) AS avg_order_value")

SALES_KPIS_SQL = f"""
SELECT sum(total_revenue) AS total_revenue, sum(total_quantity) AS total_quantity,
       sum(order_count)::BIGINT AS total_orders, count(DISTINCT category) AS categories_count
FROM ({DAILY_SALES_SQL}) d
"""

CATEGORY_STATS_SQL = f"""
SELECT category, {_DETAIL_MEASURES} FROM ({SALES_DETAIL_SQL}) s
GROUP BY category ORDER BY total_revenue DESC NULLS FIRST, category ASC NULLS LAST
"""

TOP_CATEGORIES_SQL = f"""
SELECT category, sum(total_revenue) AS revenue FROM ({DAILY_SALES_SQL}) d
GROUP BY category ORDER BY revenue DESC NULLS FIRST, category ASC NULLS LAST LIMIT 10
"""

SIZE_DISTRIBUTION_SQL = f"""
SELECT size, count(*) AS count, sum(amount) AS revenue FROM ({SALES_DETAIL_SQL}) s
GROUP BY size ORDER BY count DESC NULLS FIRST, size ASC NULLS LAST LIMIT 10
"""

SIZE_SHARE_SQL = f"""
SELECT size, count, count / sum(count) OVER () AS share FROM ({SIZE_DISTRIBUTION_SQL}) t
"""

CUSTOMER_DAILY_SALES_SQL = f"""
SELECT date, customer, sum(quantity) AS total_qty, sum(revenue) AS total_revenue
FROM ({INTERNATIONAL_SALES_SQL}) i GROUP BY date, customer
ORDER BY date DESC NULLS FIRST, customer ASC NULLS LAST
"""

TOP_CUSTOMERS_SQL = f"""
SELECT customer, sum(revenue) AS revenue, sum(quantity) AS quantity
FROM ({INTERNATIONAL_SALES_SQL}) i GROUP BY customer
ORDER BY revenue DESC NULLS FIRST, customer ASC NULLS LAST LIMIT 10
"""

DAILY_CATEGORY_SIZE_SQL = f"""
SELECT date, category, size, count(*) AS orders, sum(quantity) AS qty, sum(amount) AS revenue
FROM ({SALES_DETAIL_SQL}) s GROUP BY date, category, size
ORDER BY date DESC NULLS FIRST, category ASC NULLS LAST, size ASC NULLS LAST LIMIT 100
"""

SKU_PERFORMANCE_SQL = f"""
SELECT sku, category, {_DETAIL_MEASURES} FROM ({SALES_DETAIL_SQL}) s GROUP BY sku, category
ORDER BY total_revenue DESC NULLS FIRST, sku ASC NULLS LAST, category ASC NULLS LAST LIMIT 50
"""

DAILY_TIMELINE_SQL = f"SELECT * FROM ({DAILY_SALES_SQL}) d ORDER BY date, category"

DISTINCT_CATEGORIES_SQL = f"""
SELECT category, first_date,
       CAST(row_number() OVER (ORDER BY first_date ASC NULLS LAST, category ASC NULLS LAST) AS INTEGER) AS position
FROM (SELECT category, min(date) AS first_date FROM ({DAILY_SALES_SQL}) d GROUP BY category) f
"""

DEFAULT_CATEGORIES_SQL = f"SELECT * FROM ({DISTINCT_CATEGORIES_SQL}) c WHERE position <= 5"

RECENT_CUSTOMER_SALES_SQL = f"""
SELECT * FROM ({CUSTOMER_DAILY_SALES_SQL}) c ORDER BY date DESC NULLS FIRST, customer ASC NULLS LAST LIMIT 20
"""

CATEGORY_TIMELINE_SQL = (
    f"SELECT * FROM ({DAILY_SALES_SQL}) d WHERE category IN ("
    + ", ".join(f"'{c}'" for c in DEFAULT_TIMELINE_CATEGORIES) + ")"
)

DEFAULT_CATEGORY_TIMELINE_SQL = f"""
SELECT * FROM ({DAILY_SALES_SQL}) d WHERE category IN (SELECT category FROM ({DEFAULT_CATEGORIES_SQL}) c)
"""

CHANNEL_DAILY_REVENUE_SQL = f"""
SELECT date, 'marketplace' AS channel, sum(total_revenue) AS revenue, sum(total_quantity) AS quantity
FROM ({DAILY_SALES_SQL}) d GROUP BY date
UNION ALL
SELECT date, 'international' AS channel, sum(revenue) AS revenue, sum(quantity) AS quantity
FROM ({INTERNATIONAL_SALES_SQL}) i GROUP BY date
"""

DISTINCT_ORDERS_BY_DAY_SQL = f"""
SELECT date, category, count(DISTINCT order_id) AS orders, count(*) AS lines
FROM ({CLEAN_MARKETPLACE_SQL}) c WHERE date IS NOT NULL GROUP BY date, category
"""

FORMATTED_KPIS_SQL = f"""
SELECT '₹' || format('{{:,.0f}}', total_revenue) AS revenue_text,
       format('{{:,d}}', trunc(total_quantity)::BIGINT) AS quantity_text,
       format('{{:,d}}', total_orders) AS orders_text,
       categories_count::VARCHAR AS categories_text
FROM ({SALES_KPIS_SQL}) k
"""


_STATUS_CASES = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in R.STATUS_GROUPS.items())

ORDER_STATUS_MIX_SQL = f"""
WITH current AS (
  SELECT * FROM (
    SELECT s.*, row_number() OVER (PARTITION BY s.order_id, s.sku
                                   ORDER BY b.received_at DESC, s.batch_id DESC, s.line_no DESC) AS rn
    FROM ({SCANNED_MARKETPLACE_SQL}) s JOIN report_batches b
      ON b.batch_id = s.batch_id AND b.channel = 'marketplace'
    WHERE s.order_id IS NOT NULL AND s.sku IS NOT NULL
  ) r WHERE rn = 1
), grouped AS (
  SELECT date_trunc('month', {mdy_sql('order_date')})::DATE AS month,
         coalesce(category, 'Unknown') AS category,
         coalesce(CASE lower(trim(status)) {_STATUS_CASES} END, 'other') AS g
  FROM current
)
SELECT month, category, count(*) AS lines,
       count(*) FILTER (WHERE g = 'pending') AS pending,
       count(*) FILTER (WHERE g = 'shipped') AS shipped,
       count(*) FILTER (WHERE g = 'delivered') AS delivered,
       count(*) FILTER (WHERE g = 'in_transit') AS in_transit,
       count(*) FILTER (WHERE g = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE g = 'returned') AS returned,
       count(*) FILTER (WHERE g = 'other') AS other,
       count(*) FILTER (WHERE g = 'cancelled') / count(*) AS cancelled_share,
       count(*) FILTER (WHERE g = 'returned') / count(*) AS returned_share
FROM grouped GROUP BY month, category
"""


def sales_kpis(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    return R.sales_kpis(frames.daily_sales_rows(spark, source_dir, database))


def category_stats(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    return R.category_stats(frames.sales_detail_rows(spark, source_dir, database))


def top_categories(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    return R.top_categories(frames.daily_sales_rows(spark, source_dir, database))


def size_distribution(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    return R.size_distribution(frames.sales_detail_rows(spark, source_dir, database))


def size_share(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    return R.size_share(R.size_distribution(frames.sales_detail_rows(spark, source_dir, database)))


def customer_daily_sales(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    return R.customer_daily_sales(frames.international_sales_rows(spark, source_dir, database))


def top_customers(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    return R.top_customers(frames.international_sales_rows(spark, source_dir, database))


def daily_category_size(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    return R.daily_category_size(frames.sales_detail_rows(spark, source_dir, database))


def sku_performance(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    return R.sku_performance(frames.sales_detail_rows(spark, source_dir, database))


def daily_timeline(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    return R.daily_timeline(frames.daily_sales_rows(spark, source_dir, database))


def distinct_categories(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    return R.distinct_categories(frames.daily_sales_rows(spark, source_dir, database))


def default_categories(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    return R.default_categories(frames.daily_sales_rows(spark, source_dir, database))


def recent_customer_sales(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    return R.recent_customer_sales(R.customer_daily_sales(frames.international_sales_rows(spark, source_dir, database)))


def category_timeline(spark: SparkSession, source_dir: str,
                      categories=DEFAULT_TIMELINE_CATEGORIES, database: str | None = None) -> DataFrame:
    return R.category_timeline(frames.daily_sales_rows(spark, source_dir, database), categories)


def default_category_timeline(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    return R.default_category_timeline(frames.daily_sales_rows(spark, source_dir, database))


def formatted_kpis(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    return R.formatted_kpis(R.sales_kpis(frames.daily_sales_rows(spark, source_dir, database)))


def formatted_sku_performance(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    return R.formatted_sku_performance(R.sku_performance(frames.sales_detail_rows(spark, source_dir, database)))


def channel_daily_revenue(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    return R.channel_daily_revenue(frames.daily_sales_rows(spark, source_dir, database),
                                   frames.international_sales_rows(spark, source_dir, database))


def distinct_orders_by_day(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    return R.distinct_orders_by_day(frames.sales_detail_rows(spark, source_dir, database))


def order_status_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly mix of delivered, in-transit, cancelled and returned order lines per category."""
    return R.order_status_mix(current_order_lines(spark, source_dir))
