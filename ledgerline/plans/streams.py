"""Streaming jobs run to the end of the available input (``availableNow``).

Each call uses a fresh checkpoint and database unless given ones; with the same ones a rerun resumes from
the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sinks.tables import ReportTables, new_database
from ledgerline.streaming import sales as S
from ledgerline.workspace import new_job_dir


def _run(spark: SparkSession, source_dir: str, starter, table: str, checkpoint: str | None, database: str | None) -> DataFrame:
    tables = ReportTables(spark, database or new_database(spark, f"stream_{table}"))
    starter(spark, source_dir, tables, checkpoint or new_job_dir(spark, f"stream_{table}"), once=True)
    return S.read_stream_table(tables, table)


def stream_daily_category_sales(spark: SparkSession, source_dir: str, checkpoint: str | None = None, database: str | None = None) -> DataFrame:
    return _run(spark, source_dir, S.start_daily_sales, "daily_sales", checkpoint, database)


def stream_sales_detail(spark: SparkSession, source_dir: str, checkpoint: str | None = None, database: str | None = None) -> DataFrame:
    return _run(spark, source_dir, S.start_sales_detail, "sales_detail", checkpoint, database)


def stream_international_dedup(spark: SparkSession, source_dir: str, checkpoint: str | None = None, database: str | None = None) -> DataFrame:
    return _run(spark, source_dir, S.start_international_dedup, "international_sales", checkpoint, database)


def stream_customer_daily_sales(spark: SparkSession, source_dir: str, checkpoint: str | None = None, database: str | None = None) -> DataFrame:
    return _run(spark, source_dir, S.start_customer_daily_sales, "customer_daily_sales", checkpoint, database)


def stream_sales_kpis(spark: SparkSession, source_dir: str, checkpoint: str | None = None, database: str | None = None) -> DataFrame:
    return _run(spark, source_dir, S.start_sales_kpis, "sales_kpis", checkpoint, database)
