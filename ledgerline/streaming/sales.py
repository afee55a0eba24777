"""Streaming versions of the loads and of the headline figures.

Sources watch a landing folder: a table is the folder ``{source}/{name}``
itself when it is a folder of files, or the files ``{name}*.parquet`` of the
source folder otherwise, so files landed later for the same table are picked up.

No watermark is used: a line may arrive arbitrarily late and still update its
group, so the streaming aggregates keep one state row per group.

* daily_sales and the headline figures: one state row per (date, category),
  days times categories, not lines.  They run in complete mode, and each epoch
  replaces the small table.
* international de-duplication: one state row per (date, customer, sku), which
  grows with the data.  It runs in update mode: each epoch brings only the keys
  it changed, and only the calendar months those keys fall in are overwritten
  (the table is partitioned by month).

The results are tables of a database (see ``sinks.tables``), which other tools read by name.
Every sink is idempotent, so replaying an epoch after a failure gives the same
table and the query's checkpoint makes the pipeline exactly-once.  The detail
stream is stateless and appends through Spark's file sink, whose commit log
gives exactly-once output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators import reports as R
from ledgerline.operators.cleaning import clean_international_lines, clean_marketplace_lines
from ledgerline.operators.sales import daily_sales, international_sales, sales_detail
from ledgerline.sinks.tables import ReportTables
from ledgerline.sources.report_tables import scan_international_report, scan_marketplace_report
from ledgerline.workspace import path_exists

MONTH = "_month"
INTERNATIONAL_KEYS = ("date", "customer", "sku")


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def read_table_stream(spark: SparkSession, source_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of table ``name`` landed under ``source_dir``."""
    base = source_dir.rstrip("/")
    table = f"{base}/{name}.parquet"
    if not path_exists(spark, table):
        raise FileNotFoundError(f"input table {name!r} not found at {table}")
    reader = spark.readStream.schema(spark.read.parquet(table).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(base)


def _of_epoch(tables: ReportTables, batch: DataFrame) -> ReportTables:
    """The tables as seen by the session that runs an epoch."""
    return ReportTables(batch.sparkSession, tables.database)


def _replacing_sink(tables: ReportTables, name: str, transform=None):
    """A foreachBatch sink that replaces table ``name`` with each epoch's rows."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        _of_epoch(tables, batch).replace(name, transform(batch) if transform else batch)
    return write


def read_stream_table(tables: ReportTables, name: str) -> DataFrame:
    """A table that a stream keeps, as it is now."""
    # The stream writes from a session of its own; this one may still remember older files.
    tables.spark.catalog.refreshTable(tables.full_name(name))
    return tables.read(name).drop(MONTH)


def _run(query_writer, checkpoint: str, once: bool, table: str | None = None) -> StreamingQuery:
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    query = writer.toTable(table) if table else writer.start()
    if once:
        query.awaitTermination()
    return query


def daily_sales_stream(lines: DataFrame) -> DataFrame:
    return daily_sales(clean_marketplace_lines(scan_marketplace_report(lines)))


def international_dedup_stream(lines: DataFrame) -> DataFrame:
    return international_sales(clean_international_lines(scan_international_report(lines)))


def start_daily_sales(spark: SparkSession, source_dir: str, tables: ReportTables, checkpoint: str,
                      once: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep daily_sales current from the marketplace line stream."""
    stream = daily_sales_stream(read_table_stream(spark, source_dir, "market_report", max_files_per_trigger))
    return _run(stream.writeStream.outputMode("complete").foreachBatch(_replacing_sink(tables, "daily_sales")),
                checkpoint, once)


def start_sales_kpis(spark: SparkSession, source_dir: str, tables: ReportTables, checkpoint: str,
                     once: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the one-row headline figures equal to sales_kpis of the current daily_sales."""
    stream = daily_sales_stream(read_table_stream(spark, source_dir, "market_report", max_files_per_trigger))
    sink = _replacing_sink(tables, "sales_kpis", R.sales_kpis)
    return _run(stream.writeStream.outputMode("complete").foreachBatch(sink), checkpoint, once)


def start_sales_detail(spark: SparkSession, source_dir: str, tables: ReportTables, checkpoint: str,
                       once: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append the shipped lines of the marketplace stream to sales_detail."""
    lines = read_table_stream(spark, source_dir, "market_report", max_files_per_trigger)
    stream = sales_detail(clean_marketplace_lines(scan_marketplace_report(lines)))
    return _run(stream.writeStream.outputMode("append").format("parquet"), checkpoint, once, tables.full_name("sales_detail"))


def upsert_months(batch: DataFrame, tables: ReportTables, name: str, keys) -> list:
    """Merge the changed rows ``batch`` into table ``name``, which is partitioned by month.

    Current rows of the touched months whose key is in ``batch`` are replaced; other months are not
    read or written.  Returns the touched months (one per calendar month present in the epoch).
    """
    # The epoch's rows are used three times; an epoch can always be recomputed
    # from its fixed source offsets, so caching (not checkpoint files that would
    # pile up epoch after epoch) is enough.
    changed = batch.withColumn(MONTH, F.trunc("date", "month").cast("date")).persist()
    try:
        if not tables.exists(name):
            tables.replace(name, changed.limit(0), partition_by=MONTH)
        months = [r[0] for r in changed.select(MONTH).distinct().collect()]
        if months:
            old = tables.spark.table(tables.full_name(name)).where(F.col(MONTH).isin(months))
            changed_keys = changed.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
            cond = [old[k].eqNullSafe(changed_keys[f"_new_{k}"]) for k in keys]
            tables.replace_partitions(name, old.join(changed_keys, cond, "left_anti").unionByName(changed), MONTH)
        return months
    finally:
        changed.unpersist()


def start_international_dedup(spark: SparkSession, source_dir: str, tables: ReportTables, checkpoint: str,
                              once: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep international_sales: per key, the earliest line in report order seen so far.

    The state per key is ``min_by`` over the packed report order, so a line that
    arrives late but comes earlier in report order replaces the kept one.
    """
    stream = international_dedup_stream(read_table_stream(spark, source_dir, "intl_report",
                                                          max_files_per_trigger))

    def write(batch: DataFrame, epoch_id: int) -> None:
        upsert_months(batch, _of_epoch(tables, batch), "international_sales", INTERNATIONAL_KEYS)

    return _run(stream.writeStream.outputMode("update").foreachBatch(write), checkpoint, once)


def start_customer_daily_sales(spark: SparkSession, source_dir: str, tables: ReportTables, checkpoint: str,
                               once: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep customer_daily_sales over the de-duplicated international stream.

    Each epoch upserts the changed keys into international_sales, then recomputes the (date, customer) sums of
    the touched months only, so a replaced line's old contribution is taken back.
    """
    stream = international_dedup_stream(read_table_stream(spark, source_dir, "intl_report",
                                                          max_files_per_trigger))

    def write(batch: DataFrame, epoch_id: int) -> None:
        own = _of_epoch(tables, batch)
        months = upsert_months(batch, own, "international_sales", INTERNATIONAL_KEYS)
        sales = batch.sparkSession.table(own.full_name("international_sales"))
        sums = (sales.where(F.col(MONTH).isin(months)).groupBy("date", "customer", MONTH)
                .agg(F.sum("quantity").alias("total_qty"), F.sum("revenue").alias("total_revenue")))
        if own.exists("customer_daily_sales"):
            own.replace_partitions("customer_daily_sales", sums, MONTH)
        else:
            own.replace("customer_daily_sales", sums, partition_by=MONTH)

    return _run(stream.writeStream.outputMode("update").foreachBatch(write), checkpoint, once)
