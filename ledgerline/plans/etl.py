"""The sales ETL job, its archive steps, and the model job's summary run.

``run_etl`` declares the report tables, loads the marketplace half
(sales_detail, daily_sales, archive) and the international half
(international_sales, archive), and returns a one-row summary.  Inputs and
their columns are checked before anything is written; rerunning on the same
input rewrites identical tables.  The rows at each cleaning stage are
measured with ``DataFrame.observe`` during the table writes, logged, and kept
in a ``stage_row_counts`` table beside the report tables.
"""

from __future__ import annotations

import datetime as _dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.dates import parse_mdy
from ledgerline.functions.numbers import parse_plain_number
from ledgerline.models import training as MT
from ledgerline.operators import reports as R
from ledgerline.operators.quality import international_stage_counts
from ledgerline.operators.cleaning import (
    CLEAN_INTERNATIONAL_COLUMNS,
    CLEAN_MARKETPLACE_COLUMNS,
    clean_international_lines,
    clean_marketplace_lines,
    is_shipped,
)
from ledgerline.operators.sales import daily_sales_from_detail, international_sales, sales_detail
from ledgerline.plans import frames
from ledgerline.plans.models import model_store
from ledgerline.plans.sql_views import DAILY_SALES_SQL, INTERNATIONAL_SALES_SQL, SALES_DETAIL_SQL
from ledgerline.sinks.files import archive_csv, dated_name, read_archive, write_archive
from ledgerline.sinks.tables import ReportTables, new_database
from ledgerline.sources.report_tables import read_intl_report, require_columns, scan_international_report

log = logging.getLogger(__name__)

# Archive tables, and what the file names in them begin with.
MARKETPLACE_ARCHIVE = "marketplace_archive"
INTERNATIONAL_ARCHIVE = "international_archive"
CATEGORY_STATS_ARCHIVE = "category_stats_archive"
MARKETPLACE_ARCHIVE_PREFIX = "amazon_sales"
INTERNATIONAL_ARCHIVE_PREFIX = "international_sales"
CATEGORY_STATS_PREFIX = "category_stats"

RUN_SUMMARY_SCHEMA = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("amazon_daily_records", T.LongType()),
    T.StructField("amazon_detail_records", T.LongType()),
    T.StructField("international_records", T.LongType()),
    T.StructField("total_records", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

STAGE_COUNTS_SCHEMA = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("row_count", T.LongType()),
])

MODEL_RUN_SCHEMA = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("model_test_r2", T.DoubleType()),
    T.StructField("model_test_mse", T.DoubleType()),
    T.StructField("categories_analyzed", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])


def declare_sales_tables(spark: SparkSession, database: str) -> list[str]:
    """Create daily_sales, sales_detail and international_sales if absent; return those created."""
    return ReportTables(spark, database).declare()


def run_etl(spark: SparkSession, source_dir: str, database: str | None = None,
            run_time: _dt.datetime | None = None, archive: bool = True) -> DataFrame:
    """Run the whole sales ETL and return the one-row run summary."""
    run_time = run_time or _dt.datetime.now()
    tables = ReportTables(spark, database or new_database(spark, "etl_run"))
    # Fail before writing anything when an input or a required column is missing.
    scanned_market = frames.scanned_marketplace(spark, source_dir)
    scanned_intl = frames.scanned_international(spark, source_dir)
    tables.declare()

    # Stage counts ride along on the writes below (DataFrame.observe): no extra pass.
    market_stages = Observation("marketplace_stages")
    observed_market = scanned_market.observe(
        market_stages, F.count(F.lit(1)).alias("read"),
        F.count_if(F.coalesce(is_shipped(F.col("status")), F.lit(False))).alias("shipped"),
        F.count_if(F.coalesce(is_shipped(F.col("status")), F.lit(False))
                   & parse_mdy(F.col("order_date")).isNotNull()).alias("dated"))
    detail_rows = tables.replace("sales_detail", sales_detail(clean_marketplace_lines(observed_market)))
    daily_rows = tables.replace("daily_sales", daily_sales_from_detail(tables.read("sales_detail")))
    archive_csv(clean_marketplace_lines(scanned_market), tables, MARKETPLACE_ARCHIVE, MARKETPLACE_ARCHIVE_PREFIX,
                run_time.date(), archive)

    clean_intl = clean_international_lines(scanned_intl)
    intl_rows = 0
    intl_stages = {}
    if not clean_intl.isEmpty():
        read_stages = Observation("international_read_stages")
        clean_stages = Observation("international_clean_stages")
        numbers_ok = F.lit(True)
        for c in ("pcs", "rate", "gross_amt"):
            numbers_ok = numbers_ok & parse_plain_number(F.col(c)).isNotNull()
        observed_raw = read_intl_report(spark, source_dir).observe(
            read_stages, F.count(F.lit(1)).alias("read"),
            F.count_if(F.col("overflow").isNull()).alias("parsed"))
        observed_scan = scan_international_report(observed_raw).observe(
            clean_stages, F.count_if(numbers_ok).alias("numeric"),
            F.count_if(numbers_ok & parse_mdy(F.col("sale_date")).isNotNull()).alias("dated"))
        intl_rows = tables.replace("international_sales",
                                   international_sales(clean_international_lines(observed_scan)))
        intl_stages = {**read_stages.get, **clean_stages.get}
    archive_csv(clean_intl, tables, INTERNATIONAL_ARCHIVE, INTERNATIONAL_ARCHIVE_PREFIX, run_time.date(), archive)

    stages = dict(market_stages.get)
    stage_rows = [("marketplace", k, int(stages.get(k, 0))) for k in ("read", "shipped", "dated")]
    stage_rows.append(("marketplace", "daily_groups", daily_rows))
    if intl_stages:
        stage_rows += [("international", k, int(v)) for k, v in intl_stages.items()]
        stage_rows.append(("international", "unique", intl_rows))
        stage_rows.append(("international", "duplicates_removed", int(intl_stages["dated"]) - intl_rows))
    else:
        # Nothing was written, so nothing was observed: count the (few) surviving stages directly.
        counts = international_stage_counts(read_intl_report(spark, source_dir), clean_intl.limit(0))
        stage_rows += [(r["channel"], r["stage"], int(r["row_count"])) for r in counts.collect()]
    log.info("stage row counts: %s", stage_rows)
    tables.replace("stage_row_counts", spark.createDataFrame(stage_rows, STAGE_COUNTS_SCHEMA))

    summary = ("SUCCESS", daily_rows, detail_rows, intl_rows, detail_rows + intl_rows, run_time)
    return spark.createDataFrame([summary], RUN_SUMMARY_SCHEMA)


def etl_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ETL job into a fresh database."""
    return run_etl(spark, source_dir)


def _archive(spark: SparkSession, lines: DataFrame, archive: str, prefix: str, database: str | None,
             run_date: _dt.date | None) -> DataFrame:
    tables = ReportTables(spark, database or new_database(spark, archive))
    run_date = run_date or _dt.date.today()
    ok, _ = archive_csv(lines, tables, archive, prefix, run_date)
    if not ok:
        raise RuntimeError(f"{dated_name(prefix, run_date)} could not be written to {tables.full_name(archive)}")
    return read_archive(tables, archive, dated_name(prefix, run_date))


def archive_marketplace_snapshot(spark: SparkSession, source_dir: str, database: str | None = None,
                                 run_date: _dt.date | None = None) -> DataFrame:
    """Archive all cleaned marketplace lines as a dated CSV data set; return it read back."""
    return _archive(spark, frames.cleaned_marketplace(spark, source_dir), MARKETPLACE_ARCHIVE, MARKETPLACE_ARCHIVE_PREFIX,
                    database, run_date)


def archive_international_snapshot(spark: SparkSession, source_dir: str, database: str | None = None,
                                   run_date: _dt.date | None = None) -> DataFrame:
    """Archive all cleaned international lines (not de-duplicated); return them read back."""
    return _archive(spark, frames.cleaned_international(spark, source_dir), INTERNATIONAL_ARCHIVE, INTERNATIONAL_ARCHIVE_PREFIX,
                    database, run_date)


def restore_from_archives(spark: SparkSession, archives: ReportTables, run_date: _dt.date, tables: ReportTables) -> DataFrame:
    """Rebuild daily_sales, sales_detail and international_sales from the archives of one day; sum them up by date.

    Nothing but the archives is read.  When one is missing, or lacks a column, no table changes.
    """
    market = read_archive(archives, MARKETPLACE_ARCHIVE, dated_name(MARKETPLACE_ARCHIVE_PREFIX, run_date))
    intl = read_archive(archives, INTERNATIONAL_ARCHIVE, dated_name(INTERNATIONAL_ARCHIVE_PREFIX, run_date))
    for name, rows, columns in ((MARKETPLACE_ARCHIVE, market, CLEAN_MARKETPLACE_COLUMNS), (INTERNATIONAL_ARCHIVE, intl, CLEAN_INTERNATIONAL_COLUMNS)):
        require_columns(rows, name, columns)
    tables.replace("sales_detail", sales_detail(market))
    tables.replace("daily_sales", daily_sales_from_detail(tables.read("sales_detail")))
    tables.replace("international_sales", international_sales(intl))
    measures = {"daily_sales": ("total_revenue", "total_quantity"), "sales_detail": ("amount", "quantity"), "international_sales": ("revenue", "quantity")}
    total = lambda column, name: F.coalesce(F.sum(column), F.lit(0.0)).alias(name)
    return reduce(DataFrame.unionByName, [
        tables.read(name).groupBy("date").agg(F.count("*").alias("rows"), total(revenue, "revenue"), total(quantity, "quantity"))
        .select(F.lit(name).alias("table_name"), "date", "rows", "revenue", "quantity") for name, (revenue, quantity) in measures.items()])


def restore_sales_tables(spark: SparkSession, source_dir: str, database: str | None = None,
                         run_date: _dt.date | None = None) -> DataFrame:
    """Archive both cleaned reports, then restore the three loaded tables from those archives alone."""
    tables, run_date = ReportTables(spark, database or new_database(spark, "restore_sales_tables")), run_date or _dt.date.today()
    archive_marketplace_snapshot(spark, source_dir, tables.database, run_date)
    archive_international_snapshot(spark, source_dir, tables.database, run_date)
    return restore_from_archives(spark, tables, run_date, tables)


RESTORE_SALES_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, date, count(*) AS rows, coalesce(sum({revenue}), 0) AS revenue, coalesce(sum({quantity}), 0) AS quantity "
    f"FROM ({sql}) t GROUP BY date" for name, revenue, quantity, sql in (
        ("daily_sales", "total_revenue", "total_quantity", DAILY_SALES_SQL), ("sales_detail", "amount", "quantity", SALES_DETAIL_SQL),
        ("international_sales", "revenue", "quantity", INTERNATIONAL_SALES_SQL)))


def write_category_stats(stats: DataFrame, tables: ReportTables, run_date: _dt.date) -> tuple[str, int]:
    """Write the ordered category report as one CSV file; (its name, rows written).

    The report has one row per category, so a single ordered part file is small.
    """
    name = dated_name(CATEGORY_STATS_PREFIX, run_date, sep="_")
    return name, write_archive(stats.coalesce(1), tables, CATEGORY_STATS_ARCHIVE, name)


def export_category_stats(spark: SparkSession, source_dir: str, database: str | None = None,
                          run_date: _dt.date | None = None) -> DataFrame:
    """Write category_stats as ``category_stats_YYYYMMDD.csv``; return the file read back in order."""
    tables = ReportTables(spark, database or new_database(spark, "export_category_stats"))
    name, _ = write_category_stats(R.category_stats(frames.sales_detail_rows(spark, source_dir)), tables, run_date or _dt.date.today())
    return read_archive(tables, CATEGORY_STATS_ARCHIVE, name)


def model_training_run(spark: SparkSession, source_dir: str, run_time: _dt.datetime | None = None,
                       database: str | None = None, model_root: str | None = None,
                       params: MT.BoostedParams = MT.BoostedParams()) -> DataFrame:
    """Train and save the boosted model, export category statistics, return a summary row."""
    run_time = run_time or _dt.datetime.now()
    detail = frames.sales_detail_rows(spark, source_dir)
    trained = MT.train_boosted(detail, model_store(spark, source_dir, model_root), run_time, params)
    metrics = trained.metrics.first()
    tables = ReportTables(spark, database or new_database(spark, "model_training_run"))
    _, categories = write_category_stats(R.category_stats(detail), tables, run_time.date())
    row = ("SUCCESS", metrics["test_r2"], metrics["test_mse"], categories, run_time)
    return spark.createDataFrame([row], MODEL_RUN_SCHEMA)
