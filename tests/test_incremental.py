"""Incremental upkeep: final states equal the batch loads; stops, reruns and reloads change nothing."""

from __future__ import annotations

import datetime as dt
import os

from ledgerline.operators.files import applied_files, write_file_partitions
from ledgerline.plans import incremental as I
from ledgerline.plans import loads
from ledgerline.sinks.tables import ReportTables
from tests.support import assert_matches_sql, assert_same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_daily_sales_resumes_after_a_stop(spark, sf_odd, scratch, database):
    partial = I.apply_daily_sales(spark, sf_odd, scratch, database, max_files=2)
    assert len(applied_files(spark, os.path.join(scratch, I.DAILY_BY_FILE))) == 2
    assert partial.count() > 0
    final = I.apply_daily_sales(spark, sf_odd, scratch, database)
    assert_matches_sql(final, loads.LOAD_DAILY_SALES_SQL, sf_odd)
    again = I.apply_daily_sales(spark, sf_odd, scratch, database)
    assert_matches_sql(again, loads.LOAD_DAILY_SALES_SQL, sf_odd)


def test_sales_detail_appends_each_file_once(spark, sf_odd, scratch):
    I.apply_sales_detail(spark, sf_odd, scratch, max_files=1)
    I.apply_sales_detail(spark, sf_odd, scratch, max_files=3)
    final = I.apply_sales_detail(spark, sf_odd, scratch)
    assert_matches_sql(final, loads.LOAD_SALES_DETAIL_SQL, sf_odd)
    assert_matches_sql(I.apply_sales_detail(spark, sf_odd, scratch), loads.LOAD_SALES_DETAIL_SQL, sf_odd)


def test_international_inserts_only_new_keys(spark, sf_odd, scratch):
    one = I.apply_international_sales(spark, sf_odd, scratch, max_files=1)
    first_rows = _rows(one)
    final = I.apply_international_sales(spark, sf_odd, scratch)
    assert_matches_sql(final, I.INCREMENTAL_INTERNATIONAL_SALES_SQL, sf_odd)
    kept = {(r[0], r[1], r[2]): r for r in _rows(final)}
    for r in first_rows:
        assert kept[(r[0], r[1], r[2])] == r


def test_order_line_status_is_order_independent(spark, sf_odd, scratch):
    forward = I.upsert_order_line_status(spark, sf_odd, os.path.join(scratch, "f"))
    assert_matches_sql(forward, I.UPSERT_ORDER_LINE_STATUS_SQL, sf_odd)
    batches = spark.read.parquet(f"{sf_odd}/report_batches.parquet")
    files = [r[0] for r in batches.where("channel = 'marketplace'").orderBy("batch_id").collect()]
    back = os.path.join(scratch, "b")
    for f in reversed(files):
        I.apply_order_line_status(spark, sf_odd, back, files=[f])
    I.apply_order_line_status(spark, sf_odd, back, files=[files[0]])
    assert_matches_sql(I.apply_order_line_status(spark, sf_odd, back, files=[]),
                       I.UPSERT_ORDER_LINE_STATUS_SQL, sf_odd)


def test_reload_replaces_a_files_contribution(spark, sf_odd, scratch, database):
    once = I.reload_report_file(spark, sf_odd, scratch, database)
    assert_matches_sql(once, loads.LOAD_DAILY_SALES_SQL, sf_odd)
    batches = spark.read.parquet(f"{sf_odd}/report_batches.parquet")
    last = batches.where("channel = 'marketplace'").agg({"batch_id": "max"}).first()[0]
    twice = I.reload_marketplace_file(spark, sf_odd, scratch, database, last)
    twice = I.reload_marketplace_file(spark, sf_odd, scratch, database, last)
    assert_matches_sql(twice, loads.LOAD_DAILY_SALES_SQL, sf_odd)
    detail = I.apply_sales_detail(spark, sf_odd, scratch)
    assert_matches_sql(detail, loads.LOAD_SALES_DETAIL_SQL, sf_odd)


def test_reload_of_a_never_applied_file(spark, sf_odd, scratch, database):
    batches = spark.read.parquet(f"{sf_odd}/report_batches.parquet")
    first = batches.where("channel = 'marketplace'").agg({"batch_id": "min"}).first()[0]
    I.reload_marketplace_file(spark, sf_odd, scratch, database, first)
    final = I.apply_daily_sales(spark, sf_odd, scratch, database)
    assert_matches_sql(final, loads.LOAD_DAILY_SALES_SQL, sf_odd)


def test_rebuild_range_keeps_other_dates(spark, sf_odd, scratch, database):
    tables = ReportTables(spark, database)
    tables.replace("daily_sales", spark.read.parquet(f"{sf_odd}/market_report.parquet").limit(0)
                   .selectExpr("cast(null as date) date", "cast(null as string) category",
                               "0d total_revenue", "0d total_quantity", "0L order_count"))
    built = I.rebuild_daily_sales_range_job(spark, sf_odd, database)
    assert_matches_sql(built, loads.LOAD_DAILY_SALES_SQL, sf_odd)
    before = _rows(built)
    # Made-up stale rows inside and outside the range: only the ones inside are replaced.
    stale = spark.createDataFrame([(dt.date(2024, 2, 1), "Ghost", 1.0, 1.0, 1),
                                   (dt.date(2023, 2, 1), "Ghost", 2.0, 2.0, 2)],
                                  "date date, category string, total_revenue double, total_quantity double, order_count bigint")
    tables.replace("daily_sales", tables.read("daily_sales").unionByName(stale))
    after = I.rebuild_daily_sales_range(spark, sf_odd, tables, dt.date(2024, 1, 1), dt.date(2024, 3, 31))
    ghosts = _rows(after.where("category = 'Ghost'"))
    assert ghosts == [(dt.date(2023, 2, 1), "Ghost", 2.0, 2.0, 2)]
    assert_same_rows(_rows(after.where("category != 'Ghost'")), before)


def test_files_written_do_not_grow_with_the_input_tasks(spark, scratch):
    counts = []
    for tasks in (2, 40):
        path = os.path.join(scratch, str(tasks))
        rows = spark.range(4000).selectExpr("id", "id % 5 AS batch_id").repartition(tasks)
        write_file_partitions(rows, list(range(5)), path)
        counts.append(sum(f.endswith(".parquet") for _, _, files in os.walk(path) for f in files))
    assert counts == [5, 5]


def test_a_stop_before_publishing_is_repaired_by_the_next_run(spark, sf_odd, scratch, database):
    from ledgerline.plans.incremental import _apply_daily, _marketplace_pending

    # Apply every file's state but stop before publishing daily_sales.
    _apply_daily(spark, sf_odd, scratch, _marketplace_pending(spark, sf_odd, scratch, I.DAILY_BY_FILE, None))
    assert not ReportTables(spark, database).exists("daily_sales")
    final = I.apply_daily_sales(spark, sf_odd, scratch, database)
    assert_matches_sql(final, loads.LOAD_DAILY_SALES_SQL, sf_odd)
    current = final.inputFiles()
    assert I.apply_daily_sales(spark, sf_odd, scratch, database).inputFiles() == current
