"""Incremental upkeep of the report tables as report files arrive.

State lives below one folder, per-file partitioned (see ``operators.files``):

    daily_by_file/          per-file (date, category) partial sums
    detail_by_file/         per-file sales_detail rows
    international_by_file/  per-file new international keys
    order_lines_by_file/    per-file latest line of each (order_id, sku)

The results are folds over those partitions.  daily_sales, which is published as a table
of a database, is the sum of every applied file's partial sums: the partial sums
are already aggregated, so the fold reads a few rows per file and date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_mdy
from ledgerline.functions.ordering import pair_order
from ledgerline.operators.cleaning import FILL_DIMENSION, clean_international_lines, clean_marketplace_lines, is_shipped
from ledgerline.operators.files import (
    applied_files,
    pending_files,
    read_file_partitions,
    write_file_partitions,
)
from ledgerline.operators.joins import bounded_broadcast
from ledgerline.operators.sales import first_line_per_key, sales_detail
from ledgerline.plans import frames
from ledgerline.plans.sql_views import CLEAN_INTERNATIONAL_SQL, DAILY_SALES_SQL, SCANNED_MARKETPLACE_SQL, mdy_sql
from ledgerline.schemas import DAILY_SALES_SCHEMA, SALES_DETAIL_SCHEMA
from ledgerline.sinks.tables import ReportTables, new_database
from ledgerline.sinks.versions import latest_version
from ledgerline.sources.report_tables import read_report_batches
from ledgerline.workspace import new_job_dir

DAILY_BY_FILE = "daily_by_file"
DETAIL_BY_FILE = "detail_by_file"
INTERNATIONAL_BY_FILE = "international_by_file"
ORDER_LINES_BY_FILE = "order_lines_by_file"
# The table property that names the state which a published table was made from.
STATE_NOTE = "ledgerline.state"
MARKETPLACE = "marketplace"
INTERNATIONAL = "international"

INTERNATIONAL_SALES_COLUMNS = "date date, customer string, sku string, quantity double, revenue double"
ORDER_LINE_STATE_COLUMNS = ("order_id string, sku string, received_at timestamp, line_no bigint, "
                            "status string, order_date string, qty double, amount double, category string")


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _market_lines(spark: SparkSession, source_dir: str, files: list[int]) -> DataFrame:
    """Cleaned marketplace lines of ``files``; the batch_id filter reaches the Parquet scan."""
    scanned = frames.scanned_marketplace(spark, source_dir)
    return clean_marketplace_lines(scanned.where(F.col("batch_id").isin(files)))


def _daily_fold(spark: SparkSession, root: str) -> DataFrame:
    parts = read_file_partitions(spark, _path(root, DAILY_BY_FILE), DAILY_SALES_SCHEMA)
    return (parts.groupBy("date", "category")
            .agg(F.sum("total_revenue").alias("total_revenue"),
                 F.sum("total_quantity").alias("total_quantity"),
                 F.sum("order_count").cast("long").alias("order_count")))


def _apply_daily(spark: SparkSession, source_dir: str, root: str, files: list[int]) -> None:
    """Write each file's (date, category) partial sums as that file's partition."""
    if files:
        per_file = (_market_lines(spark, source_dir, files).where(F.col("date").isNotNull())
                    .groupBy("batch_id", "date", "category")
                    .agg(F.sum("total_revenue").alias("total_revenue"),
                         F.sum("quantity").alias("total_quantity"),
                         F.count("order_id").alias("order_count")))
        write_file_partitions(per_file, files, _path(root, DAILY_BY_FILE))


def _apply_detail(spark: SparkSession, source_dir: str, root: str, files: list[int]) -> None:
    if files:
        lines = _market_lines(spark, source_dir, files)
        rows = sales_detail(lines, extra=("batch_id",))
        write_file_partitions(rows, files, _path(root, DETAIL_BY_FILE))


def _marketplace_pending(spark, source_dir, root, table, max_files):
    batches = read_report_batches(spark, source_dir)
    files = pending_files(batches, MARKETPLACE, applied_files(spark, _path(root, table)))
    return files if max_files is None else files[:max_files]


def publish_daily_sales(spark: SparkSession, root: str, database: str) -> DataFrame:
    """Fold the files applied in ``root`` into the daily_sales table of ``database`` and return it.

    The table notes the state that it was made from.
    """
    tables, state = ReportTables(spark, database), latest_version(spark, _path(root, DAILY_BY_FILE))
    tables.replace("daily_sales", _daily_fold(spark, root))
    tables.note("daily_sales", STATE_NOTE, str(state))
    return tables.read("daily_sales")


def apply_daily_sales(spark: SparkSession, source_dir: str, root: str, database: str,
                      max_files: int | None = None) -> DataFrame:
    """Merge each marketplace file not yet applied into daily_sales of ``database``; return daily_sales.

    ``max_files`` limits how many pending files this run takes (the rest wait
    for the next run), e.g. to bound one run's work.  A run with nothing new to
    apply leaves the published table as it is.
    """
    files = _marketplace_pending(spark, source_dir, root, DAILY_BY_FILE, max_files)
    if not files and _is_published(spark, root, database):
        return ReportTables(spark, database).read("daily_sales")
    _apply_daily(spark, source_dir, root, files)
    return publish_daily_sales(spark, root, database)


def _is_published(spark: SparkSession, root: str, database: str) -> bool:
    """True when daily_sales was made from the newest per-file state.

    A run stopped between committing file state and publishing leaves a table made
    from older state; the next run then publishes again.
    """
    tables, state = ReportTables(spark, database), latest_version(spark, _path(root, DAILY_BY_FILE))
    return tables.exists("daily_sales") and tables.noted("daily_sales", STATE_NOTE) == str(state)


def apply_sales_detail(spark: SparkSession, source_dir: str, root: str,
                       max_files: int | None = None) -> DataFrame:
    """Append the shipped lines of each marketplace file not yet applied; return sales_detail."""
    _apply_detail(spark, source_dir, root,
                  _marketplace_pending(spark, source_dir, root, DETAIL_BY_FILE, max_files))
    return read_file_partitions(spark, _path(root, DETAIL_BY_FILE), SALES_DETAIL_SCHEMA) \
        .select(*SALES_DETAIL_SCHEMA.fieldNames())


def apply_international_sales(spark: SparkSession, source_dir: str, root: str,
                              max_files: int | None = None) -> DataFrame:
    """Insert the keys of each new international file that are not yet present; return the table.

    Among the new files a key's first line is taken by (received_at, batch_id,
    line_no); keys already present keep their row.  NULL key parts match each other.
    """
    batches = read_report_batches(spark, source_dir)
    path = _path(root, INTERNATIONAL_BY_FILE)
    files = pending_files(batches, INTERNATIONAL, applied_files(spark, path))
    files = files if max_files is None else files[:max_files]
    existing = read_file_partitions(spark, path, INTERNATIONAL_SALES_COLUMNS)
    if files:
        # The pending files in arrival order, numbered: one row per file of this run.
        arrivals = spark.createDataFrame([(int(b), i) for i, b in enumerate(files)],
                                         "batch_id long, _arrival long")
        lines = (clean_international_lines(frames.scanned_international(spark, source_dir)
                                           .where(F.col("batch_id").isin(files)))
                 .join(bounded_broadcast(arrivals, rows=len(files)), "batch_id")
                 .select("_arrival", "batch_id", "line_no", "date", "customer", "sku",
                         F.col("pcs").alias("quantity"), F.col("gross_amt").alias("revenue")))
        order = pair_order(F.col("_arrival"), F.col("line_no"))
        firsts = first_line_per_key(lines, ["date", "customer", "sku"], order,
                                    ["batch_id", "quantity", "revenue"])
        # Only keys on the dates the new lines touch can collide: cut the existing
        # keys to those dates (one row per date, size-checked broadcast) before
        # the anti-join shuffles them.
        dates = firsts.select("date").distinct()
        present = (existing.select("date", "customer", "sku")
                   .join(bounded_broadcast(dates), "date", "left_semi"))
        cond = [firsts[k].eqNullSafe(present[k]) for k in ("date", "customer", "sku")]
        new_keys = firsts.join(present, cond, "left_anti")
        write_file_partitions(new_keys, files, path)
        existing = read_file_partitions(spark, path, INTERNATIONAL_SALES_COLUMNS)
    return existing.select("date", "customer", "sku", "quantity", "revenue")


def order_line_state(lines: DataFrame) -> DataFrame:
    """Per (order_id, sku) and file: the file's latest line (largest line_no)."""
    keyed = lines.where(F.col("order_id").isNotNull() & F.col("sku").isNotNull())
    latest = [F.max_by(F.col(c), F.col("line_no")).alias(c)
              for c in ("status", "order_date", "qty", "amount", "category")]
    return (keyed.groupBy("order_id", "sku", "batch_id", "received_at")
            .agg(F.max("line_no").alias("line_no"), *latest))


def fold_order_lines(rows: DataFrame) -> DataFrame:
    """The current line of each (order_id, sku): that of the newest file by received_at, then batch_id, line_no.

    ``times_reported`` counts the rows of a key, which are its files where ``rows`` has one row per file.
    """
    newest = F.max_by(F.struct("batch_id", "status", "order_date", "qty", "amount", "category"),
                      F.struct("received_at", "batch_id", "line_no"))
    return (rows.groupBy("order_id", "sku").agg(newest.alias("line"), F.count(F.lit(1)).alias("times_reported"))
            .select("order_id", "sku", "line.batch_id", "line.status", parse_mdy(F.col("line.order_date")).alias("date"),
                    "line.qty", "line.amount", "line.category", "times_reported"))


def current_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest reported line of every (order_id, sku) over all delivered marketplace files, with category."""
    batches = read_report_batches(spark, source_dir).where(F.col("channel") == MARKETPLACE)
    arrivals = batches.select("batch_id", "received_at")
    lines = frames.scanned_marketplace(spark, source_dir).where("order_id IS NOT NULL AND sku IS NOT NULL")
    return fold_order_lines(lines.join(bounded_broadcast(arrivals), "batch_id")).drop("times_reported")


def restate_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """daily_sales as reported, beside the same with each order line counted once in its latest state.

    Lines without order id or SKU cannot be matched with later reports and count once each.
    """
    files = read_report_batches(spark, source_dir).where(F.col("channel") == MARKETPLACE).select("batch_id")
    unmatched = (frames.scanned_marketplace(spark, source_dir).where("order_id IS NULL OR sku IS NULL")
                 .join(bounded_broadcast(files), "batch_id", "left_semi").dropDuplicates(["batch_id", "line_no"]))
    columns = ["status", "date", "qty", "amount", "category"]
    lines = (current_order_lines(spark, source_dir).select(*columns)
             .unionByName(unmatched.withColumn("date", parse_mdy(F.col("order_date"))).select(*columns))
             .where(is_shipped(F.col("status")) & F.col("date").isNotNull()))
    zero = F.lit(0.0)
    restated = lines.select("date", F.coalesce("category", F.lit(FILL_DIMENSION)).alias("category"), zero.alias("reported_revenue"),
                            F.coalesce("amount", zero).alias("restated_revenue"), zero.alias("reported_quantity"),
                            F.coalesce("qty", zero).alias("restated_quantity"))
    reported = frames.daily_sales_rows(spark, source_dir).select(
        "date", "category", F.col("total_revenue").alias("reported_revenue"), zero.alias("restated_revenue"),
        F.col("total_quantity").alias("reported_quantity"), zero.alias("restated_quantity"))
    return reported.unionByName(restated).groupBy("date", "category").agg(
        *(F.sum(c).alias(c) for c in reported.columns if c not in ("date", "category")))


def order_line_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The statuses of every (order_id, sku) in the order its files arrived, and how often they changed.

    A key's lists have one element per file that reports it.
    """
    arrivals = read_report_batches(spark, source_dir).select("batch_id", "received_at")
    lines = frames.scanned_marketplace(spark, source_dir).join(arrivals, "batch_id")
    reports = F.sort_array(F.collect_list(F.struct("received_at", "batch_id", "status")))
    statuses = F.col("reports.status")
    changes = F.filter(F.slice(statuses, F.lit(2), F.size(statuses)),
                       lambda status, i: ~status.eqNullSafe(F.get(statuses, i)))
    return (order_line_state(lines).groupBy("order_id", "sku").agg(reports.alias("reports"))
            .select("order_id", "sku", F.col("reports.batch_id").alias("batch_ids"),
                    F.transform("reports.received_at", lambda t: t.cast("date")).alias("reported_on"),
                    statuses.alias("statuses"), F.size(changes).cast("long").alias("status_changes")))


def apply_order_line_status(spark: SparkSession, source_dir: str, root: str,
                            files: list[int] | None = None) -> DataFrame:
    """Merge marketplace files into the order-line state; return the current line per key.

    Each file's partition holds its latest line per key, so applying files in
    any order, or again, gives the same fold.
    """
    batches = read_report_batches(spark, source_dir)
    path = _path(root, ORDER_LINES_BY_FILE)
    if files is None:
        files = pending_files(batches, MARKETPLACE, applied_files(spark, path))
    if files:
        arrivals = batches.where(F.col("batch_id").isin(files)).select("batch_id", "received_at")
        lines = (frames.scanned_marketplace(spark, source_dir).where(F.col("batch_id").isin(files))
                 .join(bounded_broadcast(arrivals, rows=len(files)), "batch_id"))
        write_file_partitions(order_line_state(lines), files, path)
    return fold_order_lines(read_file_partitions(spark, path, ORDER_LINE_STATE_COLUMNS)).drop("category")


def reload_marketplace_file(spark: SparkSession, source_dir: str, root: str, database: str, batch_id: int) -> DataFrame:
    """Replace one marketplace file's contribution to daily_sales and sales_detail; return daily_sales."""
    batches = read_report_batches(spark, source_dir)
    known = batches.where((F.col("batch_id") == batch_id) & (F.col("channel") == MARKETPLACE)).count()
    if known == 0:
        raise ValueError(f"batch {batch_id} is not a delivered marketplace file")
    _apply_daily(spark, source_dir, root, [batch_id])
    _apply_detail(spark, source_dir, root, [batch_id])
    return publish_daily_sales(spark, root, database)


def rebuild_daily_sales_range(spark: SparkSession, source_dir: str, tables: ReportTables,
                              first: _dt.date, last: _dt.date) -> DataFrame:
    """Recompute daily_sales rows dated ``first``..``last`` from the whole report; keep the rest.

    Each date is a partition of the table: those of the range are overwritten, those without lines are
    dropped, and the files of other dates stay as they are.  A table that is not yet partitioned is
    first written anew.
    """
    if tables.partition_columns("daily_sales") != ["date"]:
        tables.replace("daily_sales", tables.read("daily_sales"), partition_by="date")
    in_range = F.col("date").between(F.lit(first), F.lit(last))
    held = {str(r["date"]) for r in tables.read("daily_sales").where(in_range).select("date").distinct().collect()}
    fresh = frames.daily_sales_rows(spark, source_dir).where(in_range)
    tables.drop_partitions("daily_sales", "date", held - tables.replace_partitions("daily_sales", fresh, "date"))
    return tables.read("daily_sales")


# Registered jobs: a fresh state folder per call, every delivered file applied.

def incremental_daily_sales(spark: SparkSession, source_dir: str, root: str | None = None,
                            database: str | None = None) -> DataFrame:
    return apply_daily_sales(spark, source_dir, root or new_job_dir(spark, "incremental_daily_sales"),
                             database or new_database(spark, "incremental_daily_sales"))


def incremental_sales_detail(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return apply_sales_detail(spark, source_dir, root or new_job_dir(spark, "incremental_sales_detail"))


def incremental_international_sales(spark: SparkSession, source_dir: str,
                                    root: str | None = None) -> DataFrame:
    return apply_international_sales(spark, source_dir,
                                     root or new_job_dir(spark, "incremental_international_sales"))


def upsert_order_line_status(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return apply_order_line_status(spark, source_dir, root or new_job_dir(spark, "upsert_order_line_status"))


def reload_report_file(spark: SparkSession, source_dir: str, root: str | None = None,
                       database: str | None = None, batch_id: int | None = None) -> DataFrame:
    """Apply all marketplace files, then reload one (by default the earliest received)."""
    root, database = root or new_job_dir(spark, "reload_report_file"), database or new_database(spark, "reload_report_file")
    apply_daily_sales(spark, source_dir, root, database)
    apply_sales_detail(spark, source_dir, root)
    if batch_id is None:
        files = pending_files(read_report_batches(spark, source_dir), MARKETPLACE, set())
        if not files:
            return publish_daily_sales(spark, root, database)
        batch_id = files[0]
    return reload_marketplace_file(spark, source_dir, root, database, batch_id)


def rebuild_daily_sales_range_job(spark: SparkSession, source_dir: str, database: str | None = None,
                                  first: _dt.date = _dt.date(2024, 1, 1),
                                  last: _dt.date = _dt.date(2024, 3, 31)) -> DataFrame:
    """Load daily_sales, then rebuild the dates ``first``..``last`` in place."""
    tables = ReportTables(spark, database or new_database(spark, "rebuild_daily_sales_range"))
    tables.replace("daily_sales", frames.daily_sales_rows(spark, source_dir), partition_by="date")
    return rebuild_daily_sales_range(spark, source_dir, tables, first, last)


# Reference SQL (DuckDB) of the final states once every delivered file is applied.
INCREMENTAL_INTERNATIONAL_SALES_SQL = f"""
SELECT date, customer, sku, quantity, revenue FROM (
  SELECT c.date, c.customer, c.sku, c.pcs AS quantity, c.gross_amt AS revenue,
         row_number() OVER (PARTITION BY c.date, c.customer, c.sku
                            ORDER BY b.received_at, c.batch_id, c.line_no) AS rn
  FROM ({CLEAN_INTERNATIONAL_SQL}) c JOIN report_batches b
    ON b.batch_id = c.batch_id AND b.channel = 'international'
) r WHERE rn = 1
"""

UPSERT_ORDER_LINE_STATUS_SQL = f"""
SELECT order_id, sku, batch_id, status, {mdy_sql('order_date')} AS date, qty, amount, times_reported
FROM (
  SELECT s.*, row_number() OVER (PARTITION BY s.order_id, s.sku
                                 ORDER BY b.received_at DESC, s.batch_id DESC, s.line_no DESC) AS rn,
         count(DISTINCT s.batch_id) OVER (PARTITION BY s.order_id, s.sku) AS times_reported
  FROM ({SCANNED_MARKETPLACE_SQL}) s JOIN report_batches b
    ON b.batch_id = s.batch_id AND b.channel = 'marketplace'
  WHERE s.order_id IS NOT NULL AND s.sku IS NOT NULL
) r WHERE rn = 1
"""

RESTATE_DAILY_SALES_SQL = f"""
WITH lines AS (
  SELECT s.*, b.received_at, row_number() OVER (PARTITION BY s.order_id, s.sku ORDER BY b.received_at DESC, s.batch_id DESC, s.line_no DESC) AS latest,
         row_number() OVER (PARTITION BY s.batch_id, s.line_no) AS copy
  FROM ({SCANNED_MARKETPLACE_SQL}) s JOIN report_batches b ON b.batch_id = s.batch_id AND b.channel = 'marketplace'
), restated AS (
  SELECT {mdy_sql('order_date')} AS date, coalesce(category, 'Unknown') AS category,
         sum(coalesce(amount, 0)) AS revenue, sum(coalesce(qty, 0)) AS quantity
  FROM lines WHERE CASE WHEN order_id IS NULL OR sku IS NULL THEN copy ELSE latest END = 1
    AND status IN ('Shipped', 'Shipped - Delivered to Buyer') AND {mdy_sql('order_date')} IS NOT NULL GROUP BY ALL
)
SELECT date, category, coalesce(total_revenue, 0) AS reported_revenue, coalesce(revenue, 0) AS restated_revenue,
       coalesce(total_quantity, 0) AS reported_quantity, coalesce(quantity, 0) AS restated_quantity
FROM ({DAILY_SALES_SQL}) d FULL JOIN restated USING (date, category)
"""

ORDER_LINE_STATUS_HISTORY_SQL = f"""
WITH reports AS (
  SELECT s.order_id, s.sku, s.batch_id, b.received_at, s.status,
         row_number() OVER (PARTITION BY s.order_id, s.sku, s.batch_id ORDER BY s.line_no DESC) AS rn
  FROM ({SCANNED_MARKETPLACE_SQL}) s JOIN report_batches b ON b.batch_id = s.batch_id
  WHERE s.order_id IS NOT NULL AND s.sku IS NOT NULL
), steps AS (
  SELECT *, lag(status) OVER w IS DISTINCT FROM status AND row_number() OVER w > 1 AS changed
  FROM reports WHERE rn = 1 WINDOW w AS (PARTITION BY order_id, sku ORDER BY received_at, batch_id)
)
SELECT order_id, sku, list(batch_id ORDER BY received_at, batch_id) AS batch_ids,
       list(received_at::DATE ORDER BY received_at, batch_id) AS reported_on,
       list(status ORDER BY received_at, batch_id) AS statuses, count(*) FILTER (WHERE changed) AS status_changes
FROM steps GROUP BY order_id, sku
"""
