"""Scan, clean and load jobs: the marketplace and international halves of the ETL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import frames
from ledgerline.plans.sql_views import (
    CLEAN_INTERNATIONAL_SQL,
    CLEAN_MARKETPLACE_SQL,
    DAILY_SALES_SQL,
    INTERNATIONAL_SALES_SQL,
    SALES_DETAIL_SQL,
    SCANNED_INTERNATIONAL_SQL,
    SCANNED_MARKETPLACE_SQL,
)
from ledgerline.sinks.tables import ReportTables, new_database

# Reference SQL of the scan and clean jobs (DuckDB dialect).
SCAN_MARKETPLACE_REPORT_SQL = SCANNED_MARKETPLACE_SQL
SCAN_INTERNATIONAL_REPORT_SQL = SCANNED_INTERNATIONAL_SQL
CLEAN_MARKETPLACE_LINES_SQL = CLEAN_MARKETPLACE_SQL
CLEAN_INTERNATIONAL_LINES_SQL = (
    f"SELECT *, gross_amt AS total_revenue, pcs AS quantity, 'International' AS source "
    f"FROM ({CLEAN_INTERNATIONAL_SQL}) c"
)
LOAD_DAILY_SALES_SQL = DAILY_SALES_SQL
LOAD_SALES_DETAIL_SQL = SALES_DETAIL_SQL
LOAD_INTERNATIONAL_SALES_SQL = INTERNATIONAL_SALES_SQL


def _tables(spark: SparkSession, database: str | None, job: str) -> ReportTables:
    return ReportTables(spark, database or new_database(spark, job))


def scan_marketplace_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed marketplace report with null tokens read as NULL."""
    return frames.scanned_marketplace(spark, source_dir)


def scan_international_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed international report as text, over-long lines skipped."""
    return frames.scanned_international(spark, source_dir)


def clean_marketplace_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipped, dated and filled marketplace lines."""
    return frames.cleaned_marketplace(spark, source_dir)


def clean_international_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """International lines whose numbers and date parse, with measures and source tag."""
    return frames.cleaned_international(spark, source_dir)


def write_sales_detail(spark: SparkSession, source_dir: str, tables: ReportTables) -> int:
    """Replace sales_detail with one row per shipped marketplace line; return rows written."""
    return tables.replace("sales_detail", frames.sales_detail_rows(spark, source_dir))


def write_daily_sales(spark: SparkSession, source_dir: str, tables: ReportTables) -> int:
    """Replace daily_sales; return rows written."""
    return tables.replace("daily_sales", frames.daily_sales_rows(spark, source_dir))


def write_international_sales(spark: SparkSession, source_dir: str, tables: ReportTables) -> int:
    """Replace international_sales with the first line per key; return rows written.

    When no line survives cleaning nothing is written, the previous table is
    kept and 0 is returned.  The emptiness test stops at the first surviving line.
    """
    if frames.cleaned_international(spark, source_dir).isEmpty():
        return 0
    return tables.replace("international_sales", frames.international_sales_rows(spark, source_dir))


def load_daily_sales(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Write daily_sales into the database and return the written table."""
    tables = _tables(spark, database, "load_daily_sales")
    write_daily_sales(spark, source_dir, tables)
    return tables.read("daily_sales")


def load_sales_detail(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Write sales_detail into the database and return the written table."""
    tables = _tables(spark, database, "load_sales_detail")
    write_sales_detail(spark, source_dir, tables)
    return tables.read("sales_detail")


def load_international_sales(spark: SparkSession, source_dir: str,
                             database: str | None = None) -> DataFrame:
    """Write international_sales into the database and return the table as it stands."""
    tables = _tables(spark, database, "load_international_sales")
    tables.declare()
    write_international_sales(spark, source_dir, tables)
    return tables.read("international_sales")
