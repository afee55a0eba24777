"""Report-file checks and rejected-line lists, built from a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import cleaning, quality
from ledgerline.plans import frames
from ledgerline.plans.sql_views import (
    CLEAN_INTERNATIONAL_SQL,
    CLEAN_MARKETPLACE_SQL,
    DAILY_SALES_SQL,
    INTERNATIONAL_SALES_SQL,
    SCANNED_INTERNATIONAL_SQL,
    SCANNED_MARKETPLACE_SQL,
    mdy_sql,
    null_token_sql,
    number_sql,
)
from ledgerline.sinks.tables import ReportTables, new_database
from ledgerline.sources.report_tables import read_intl_report, read_market_report, read_report_batches

STAGE_ROW_COUNTS_SQL = f"""
SELECT 'marketplace' AS channel, 'read' AS stage, count(*)::BIGINT AS row_count FROM market_report
UNION ALL SELECT 'marketplace', 'shipped', count(*) FROM ({CLEAN_MARKETPLACE_SQL}) c
UNION ALL SELECT 'marketplace', 'dated', count(*) FROM ({CLEAN_MARKETPLACE_SQL}) c WHERE date IS NOT NULL
UNION ALL SELECT 'marketplace', 'daily_groups', count(*) FROM ({DAILY_SALES_SQL}) d
UNION ALL SELECT 'international', 'read', count(*) FROM intl_report
UNION ALL SELECT 'international', 'parsed', count(*) FROM ({SCANNED_INTERNATIONAL_SQL}) s
UNION ALL SELECT 'international', 'numeric', count(*) FROM ({SCANNED_INTERNATIONAL_SQL}) s
  WHERE {number_sql('pcs')} IS NOT NULL AND {number_sql('rate')} IS NOT NULL AND {number_sql('gross_amt')} IS NOT NULL
UNION ALL SELECT 'international', 'dated', count(*) FROM ({CLEAN_INTERNATIONAL_SQL}) c
UNION ALL SELECT 'international', 'unique', count(*) FROM ({INTERNATIONAL_SALES_SQL}) i
UNION ALL SELECT 'international', 'duplicates_removed',
  (SELECT count(*) FROM ({CLEAN_INTERNATIONAL_SQL}) c) - (SELECT count(*) FROM ({INTERNATIONAL_SALES_SQL}) i)
"""

_LANDED_SQL = """
SELECT batch_id, '{channel}' AS channel, count(*) AS landed_rows, count(DISTINCT line_no) AS distinct_lines,
       max(line_no) AS max_line_no FROM {table} GROUP BY batch_id
"""

VALIDATE_REPORT_BATCHES_SQL = f"""
WITH landed AS ({_LANDED_SQL.format(channel='marketplace', table='market_report')}
                UNION ALL {_LANDED_SQL.format(channel='international', table='intl_report')})
SELECT b.batch_id, b.channel, b.declared_rows,
       coalesce(l.landed_rows, 0)::BIGINT AS landed_rows,
       coalesce(l.distinct_lines, 0)::BIGINT AS distinct_lines, l.max_line_no,
       (coalesce(l.landed_rows, 0) - coalesce(l.distinct_lines, 0))::BIGINT AS repeated_lines,
       coalesce(l.max_line_no - l.distinct_lines, 0)::BIGINT AS missing_lines,
       CASE WHEN b.declared_rows IS NULL THEN 'no_declaration'
            WHEN b.declared_rows = coalesce(l.landed_rows, 0) THEN 'ok' ELSE 'count_mismatch' END AS verdict
FROM report_batches b LEFT JOIN landed l ON l.batch_id = b.batch_id AND l.channel = b.channel
"""

LATE_LINES_BY_BATCH_SQL = f"""
WITH lines AS (
  SELECT batch_id, 'marketplace' AS channel, {mdy_sql('order_date')} AS date FROM ({SCANNED_MARKETPLACE_SQL}) m
  UNION ALL
  SELECT batch_id, 'international', {mdy_sql('sale_date')} FROM ({SCANNED_INTERNATIONAL_SQL}) i
)
SELECT b.batch_id, b.channel,
  count(l.batch_id) FILTER (WHERE l.date IS NOT NULL AND l.date >= b.period_start AND l.date <= b.period_end)::BIGINT AS on_time_lines,
  count(l.batch_id) FILTER (WHERE l.date < b.period_start)::BIGINT AS late_lines,
  count(l.batch_id) FILTER (WHERE l.date > b.period_end)::BIGINT AS early_lines,
  count(l.batch_id) FILTER (WHERE l.date IS NULL)::BIGINT AS undated_lines,
  max(b.period_start - l.date) FILTER (WHERE l.date < b.period_start)::INTEGER AS max_days_late
FROM report_batches b LEFT JOIN lines l ON l.batch_id = b.batch_id AND l.channel = b.channel
GROUP BY b.batch_id, b.channel
"""

LATE_LINE_BACKFILL_PLAN_SQL = f"""
WITH lines AS (
  SELECT batch_id, 'marketplace' AS channel, {mdy_sql('order_date')} AS date FROM ({SCANNED_MARKETPLACE_SQL}) m
  UNION ALL
  SELECT batch_id, 'international', {mdy_sql('sale_date')} FROM ({SCANNED_INTERNATIONAL_SQL}) i
)
SELECT l.channel, date_trunc('month', l.date)::DATE AS month, min(l.date) AS first_date, max(l.date) AS last_date,
  list(DISTINCT l.batch_id ORDER BY l.batch_id) AS batch_ids, count(*) AS late_lines
FROM lines l JOIN report_batches b ON l.batch_id = b.batch_id AND l.channel = b.channel
WHERE l.date < b.period_start GROUP BY ALL
"""

REPEATED_REPORT_LINES_SQL = """
SELECT 'marketplace' AS channel, batch_id, line_no, count(*) AS copies FROM market_report
GROUP BY batch_id, line_no HAVING count(*) > 1
UNION ALL
SELECT 'international', batch_id, line_no, count(*) FROM intl_report
GROUP BY batch_id, line_no HAVING count(*) > 1
"""

QUARANTINE_MARKETPLACE_LINES_SQL = f"""
SELECT batch_id, line_no, order_id, order_date, status,
       CASE WHEN status IS NULL OR status NOT IN ('Shipped', 'Shipped - Delivered to Buyer') THEN 'status_not_kept'
            ELSE 'bad_date' END AS reason
FROM ({SCANNED_MARKETPLACE_SQL}) s
WHERE status IS NULL OR status NOT IN ('Shipped', 'Shipped - Delivered to Buyer') OR {mdy_sql('order_date')} IS NULL
"""

_Q_NUM_OK = " AND ".join(f"{number_sql(null_token_sql(c))} IS NOT NULL" for c in ("pcs", "rate", "gross_amt"))
_Q_DATE = mdy_sql(null_token_sql("sale_date"))

QUARANTINE_INTERNATIONAL_LINES_SQL = f"""
WITH staged AS (
  SELECT batch_id, line_no, sale_date, customer, sku, pcs, rate, gross_amt,
         CASE WHEN overflow IS NOT NULL THEN 'too_many_fields'
              WHEN NOT ({_Q_NUM_OK}) THEN 'bad_number'
              WHEN {_Q_DATE} IS NULL THEN 'bad_date' END AS reason,
         {_Q_DATE} AS d, {null_token_sql('customer')} AS c, {null_token_sql('sku')} AS k
  FROM intl_report
)
SELECT batch_id, line_no, sale_date, customer, sku, pcs, rate, gross_amt, reason FROM staged WHERE reason IS NOT NULL
UNION ALL
SELECT batch_id, line_no, sale_date, customer, sku, pcs, rate, gross_amt, 'repeat_key' FROM (
  SELECT *, row_number() OVER (PARTITION BY d, c, k ORDER BY batch_id, line_no) AS rn
  FROM staged WHERE reason IS NULL
) r WHERE rn > 1
"""


def stage_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows at each cleaning stage of both reports."""
    market = quality.marketplace_stage_counts(read_market_report(spark, source_dir),
                                              frames.daily_sales_rows(spark, source_dir))
    intl = quality.international_stage_counts(read_intl_report(spark, source_dir),
                                              frames.international_sales_rows(spark, source_dir))
    return market.unionByName(intl)


def validate_report_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each delivered file against its declared line count."""
    return quality.validate_report_batches(read_report_batches(spark, source_dir),
                                           read_market_report(spark, source_dir),
                                           read_intl_report(spark, source_dir))


def late_lines_by_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per file, lines dated outside its period and how late."""
    return quality.late_lines_by_batch(read_report_batches(spark, source_dir),
                                       frames.scanned_marketplace(spark, source_dir),
                                       frames.scanned_international(spark, source_dir))


def late_line_backfill_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per channel and month, the dates to rebuild and files to reload so that late lines are absorbed."""
    return quality.late_line_backfill_plan(read_report_batches(spark, source_dir),
                                           frames.scanned_marketplace(spark, source_dir),
                                           frames.scanned_international(spark, source_dir))


def repeated_report_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines delivered more than once in the same file."""
    return quality.repeated_report_lines(read_market_report(spark, source_dir),
                                         read_intl_report(spark, source_dir))


def _written(spark: SparkSession, table: str, rows: DataFrame, database: str | None) -> DataFrame:
    """``rows`` written to their own table of the database (a fresh one by default) and read back."""
    tables = ReportTables(spark, database or new_database(spark, table))
    tables.replace(table, rows)
    return tables.read(table)


def quarantine_marketplace_lines(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Marketplace lines dropped by cleaning or kept without a date, with the reason, in their own table."""
    rows = cleaning.quarantine_marketplace_lines(frames.scanned_marketplace(spark, source_dir))
    return _written(spark, "quarantine_marketplace_lines", rows, database)


def quarantine_international_lines(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """International lines that do not reach international_sales, with the first reason, in their own table."""
    rows = cleaning.quarantine_international_lines(read_intl_report(spark, source_dir))
    return _written(spark, "quarantine_international_lines", rows, database)
