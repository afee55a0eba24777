"""Lazy DataFrames of each cleaning stage, built from a source folder.

These compose the sources and operators; nothing here runs a Spark action.  The rows of the report tables
come from the tables loaded in a database, where one is given, without opening the raw reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.cleaning import clean_international_lines, clean_marketplace_lines, is_shipped
from ledgerline.operators.sales import daily_sales, international_sales, sales_detail
from ledgerline.sinks.tables import ReportTables
from ledgerline.sources.report_tables import (
    read_intl_report,
    read_market_report,
    scan_international_report,
    scan_marketplace_report,
)


def scanned_marketplace(spark: SparkSession, source_dir: str) -> DataFrame:
    return scan_marketplace_report(read_market_report(spark, source_dir))


def scanned_international(spark: SparkSession, source_dir: str) -> DataFrame:
    return scan_international_report(read_intl_report(spark, source_dir))


def cleaned_marketplace(spark: SparkSession, source_dir: str, extra=()) -> DataFrame:
    # No status that is kept is a null token, so this filter can come first and reach the scan.
    shipped = read_market_report(spark, source_dir).where(is_shipped(F.col("status")))
    return clean_marketplace_lines(scan_marketplace_report(shipped), extra=extra)


def cleaned_international(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_international_lines(scanned_international(spark, source_dir))


def daily_sales_rows(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    if database:
        return ReportTables(spark, database).read("daily_sales")
    return daily_sales(cleaned_marketplace(spark, source_dir))


def sales_detail_rows(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    if database:
        return ReportTables(spark, database).read("sales_detail")
    return sales_detail(cleaned_marketplace(spark, source_dir))


def international_sales_rows(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    if database:
        return ReportTables(spark, database).read("international_sales")
    return international_sales(cleaned_international(spark, source_dir))
