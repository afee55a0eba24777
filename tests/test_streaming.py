"""Streams end equal to the batch loads, whatever the arrival order, and resume from checkpoints."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import loads, reports, streams
from ledgerline.sinks.tables import ReportTables
from ledgerline.streaming import sales as S
from tests.support import assert_matches_sql


def _split_landing(spark, sf_dir, table, folder, parts=4):
    """Land ``table`` as several files, rows shuffled, later lines first in the first files."""
    df = spark.read.parquet(f"{sf_dir}/{table}.parquet")
    (df.withColumn("_part", F.pmod(F.xxhash64("batch_id", "line_no", F.lit(7)), F.lit(parts)))
     .orderBy(F.desc("batch_id")).repartition(parts, "_part").drop("_part")
     .write.parquet(os.path.join(folder, f"{table}.parquet")))


@pytest.mark.parametrize("job,sql,table", [
    (streams.stream_daily_category_sales, loads.LOAD_DAILY_SALES_SQL, "market_report"),
    (streams.stream_sales_detail, loads.LOAD_SALES_DETAIL_SQL, "market_report"),
    (streams.stream_international_dedup, loads.LOAD_INTERNATIONAL_SALES_SQL, "intl_report"),
    (streams.stream_customer_daily_sales, reports.CUSTOMER_DAILY_SALES_SQL, "intl_report"),
    (streams.stream_sales_kpis, reports.SALES_KPIS_SQL, "market_report"),
], ids=lambda x: getattr(x, "__name__", ""))
def test_stream_ends_equal_to_batch(spark, sf_odd, scratch, job, sql, table):
    assert_matches_sql(job(spark, sf_odd, os.path.join(scratch, "run")), sql, sf_odd)


@pytest.mark.parametrize("starter,sql,table,name", [
    (S.start_daily_sales, loads.LOAD_DAILY_SALES_SQL, "market_report", "daily_sales"),
    (S.start_sales_detail, loads.LOAD_SALES_DETAIL_SQL, "market_report", "sales_detail"),
    (S.start_international_dedup, loads.LOAD_INTERNATIONAL_SALES_SQL, "intl_report", "international_sales"),
    (S.start_customer_daily_sales, reports.CUSTOMER_DAILY_SALES_SQL, "intl_report", "customer_daily_sales"),
], ids=["daily", "detail", "dedup", "customer_daily"])
def test_stream_restarts_from_checkpoint(spark, sf_odd, scratch, database, starter, sql, table, name):
    landing = os.path.join(scratch, "landing")
    _split_landing(spark, sf_odd, table, landing)
    tables, ckpt = ReportTables(spark, database), os.path.join(scratch, "ckpt")
    # First run takes one file per trigger and is stopped after its first epoch.
    q = starter(spark, landing, tables, ckpt, once=False, max_files_per_trigger=1)
    while q.lastProgress is None:
        q.awaitTermination(0.5)
    q.stop()
    starter(spark, landing, tables, ckpt, once=True, max_files_per_trigger=1)
    assert_matches_sql(S.read_stream_table(tables, name), sql, sf_odd)


@pytest.mark.parametrize("starter,sql,name", [
    (S.start_international_dedup, loads.LOAD_INTERNATIONAL_SALES_SQL, "international_sales"),
    (S.start_customer_daily_sales, reports.CUSTOMER_DAILY_SALES_SQL, "customer_daily_sales"),
], ids=["dedup", "customer_daily"])
def test_international_stream_restarts_with_state_on_disk(spark, sf_odd, scratch, database, starter, sql, name):
    setting = "spark.sql.streaming.stateStore.providerClass"
    spark.conf.set(setting, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        test_stream_restarts_from_checkpoint(spark, sf_odd, scratch, database, starter, sql, "intl_report", name)
    finally:
        spark.conf.unset(setting)


def _month_files(tables):
    folder = tables.location("international_sales").removeprefix("file:")
    return {m: sorted(os.listdir(os.path.join(folder, m))) for m in os.listdir(folder) if m.startswith("_month=")}


def test_an_epoch_writes_only_the_months_it_touches(spark, sf_odd, scratch, database):
    landing = os.path.join(scratch, "landing")
    intl = spark.read.parquet(f"{sf_odd}/intl_report.parquet")
    intl.write.parquet(os.path.join(landing, "intl_report.parquet"))
    tables, ckpt = ReportTables(spark, database), os.path.join(scratch, "ckpt")
    S.start_international_dedup(spark, landing, tables, ckpt, once=True)
    before, files = S.read_stream_table(tables, "international_sales").count(), _month_files(tables)
    # A later made-up file: lines of one month only, as new lines of a new file.
    one_month = (intl.where(F.col("sale_date").rlike("^0?3-[0-9]{1,2}-23$"))
                 .withColumn("batch_id", F.lit(9_999_999).cast("long")))
    assert one_month.count() > 0
    staging = os.path.join(scratch, "staging")
    one_month.coalesce(1).write.parquet(staging)
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    shutil.copy(os.path.join(staging, part), os.path.join(landing, "intl_report.parquet", "part-late.parquet"))
    S.start_international_dedup(spark, landing, tables, ckpt, once=True)
    now = _month_files(tables)
    assert {m for m in files if files[m] != now[m]} == {"_month=2023-03-01"} and len(files) == len(now) > 12
    # The new file comes later in report order, so no kept row changes and none is added twice.
    assert S.read_stream_table(tables, "international_sales").count() == before
