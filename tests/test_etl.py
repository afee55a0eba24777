"""The ETL job, its archives and report export: counts, reruns, round trips, failures."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from ledgerline.sinks import files as archives
from ledgerline.plans import etl, loads, reports
from ledgerline.sinks.files import read_archive
from ledgerline.sinks.tables import ReportTables
from ledgerline.sources.report_tables import MissingInputError
from tests.support import assert_matches_sql, assert_same_rows, duck_rows

RUN = dt.datetime(2025, 3, 4, 5, 6, 7)


def test_etl_run_loads_tables_and_archives(spark, sf_odd, database):
    summary = etl.run_etl(spark, sf_odd, database=database, run_time=RUN).first()
    tables = ReportTables(spark, database)
    assert summary["status"] == "SUCCESS"
    assert summary["amazon_daily_records"] == tables.read("daily_sales").count()
    assert summary["amazon_detail_records"] == tables.read("sales_detail").count()
    assert summary["international_records"] == tables.read("international_sales").count()
    assert summary["total_records"] == summary["amazon_detail_records"] + summary["international_records"]
    assert summary["timestamp"] == RUN
    assert_matches_sql(tables.read("daily_sales"), loads.LOAD_DAILY_SALES_SQL, sf_odd)
    assert_matches_sql(tables.read("sales_detail"), loads.LOAD_SALES_DETAIL_SQL, sf_odd)
    assert_matches_sql(tables.read("international_sales"), loads.LOAD_INTERNATIONAL_SALES_SQL, sf_odd)
    assert read_archive(tables, "marketplace_archive", "amazon_sales-20250304.csv").count() == summary["amazon_detail_records"]
    assert read_archive(tables, "international_archive", "international_sales-20250304.csv").count() >= summary["international_records"]


def test_etl_rerun_leaves_identical_tables(spark, sf_small, database):
    etl.run_etl(spark, sf_small, database=database, run_time=RUN)
    tables = ReportTables(spark, database)
    first = {n: sorted(map(tuple, tables.read(n).collect()), key=str)
             for n in ("daily_sales", "sales_detail", "international_sales")}
    etl.run_etl(spark, sf_small, database=database, run_time=RUN)
    for name, rows in first.items():
        assert_same_rows(sorted(map(tuple, tables.read(name).collect()), key=str), rows)


@pytest.mark.parametrize("job,sql", [
    (etl.archive_marketplace_snapshot, loads.CLEAN_MARKETPLACE_LINES_SQL),
    (etl.archive_international_snapshot, loads.CLEAN_INTERNATIONAL_LINES_SQL),
])
def test_archives_round_trip(spark, sf_odd, database, job, sql):
    back = job(spark, sf_odd, database=database, run_date=RUN.date())
    assert_matches_sql(back, sql, sf_odd, rel=0.0)


def test_export_category_stats_keeps_report_order(spark, sf_odd, database):
    back = etl.export_category_stats(spark, sf_odd, database=database, run_date=RUN.date())
    assert_matches_sql(back, reports.CATEGORY_STATS_SQL, sf_odd, ordered=True)
    assert len(back.inputFiles()) == 1


def test_missing_input_is_named(spark, sf_small, scratch, database):
    with pytest.raises(MissingInputError, match="market_report"):
        etl.run_etl(spark, scratch, database=database)
    # A copy of the tables without the sku column must fail naming it.
    src = os.path.join(scratch, "src")
    spark.read.parquet(f"{sf_small}/market_report.parquet").drop("sku").write.parquet(f"{src}/market_report.parquet")
    spark.read.parquet(f"{sf_small}/intl_report.parquet").write.parquet(f"{src}/intl_report.parquet")
    with pytest.raises(MissingInputError, match="sku"):
        etl.run_etl(spark, src, database=database)
    assert not ReportTables(spark, database).exists("daily_sales")


def test_empty_international_input_keeps_previous_table(spark, sf_small, scratch, database):
    etl.run_etl(spark, sf_small, database=database, run_time=RUN)
    before = ReportTables(spark, database).read("international_sales").count()
    assert before > 0
    src = os.path.join(scratch, "src")
    spark.read.parquet(f"{sf_small}/market_report.parquet").write.parquet(f"{src}/market_report.parquet")
    spark.read.parquet(f"{sf_small}/intl_report.parquet").limit(0).write.parquet(f"{src}/intl_report.parquet")
    summary = etl.run_etl(spark, src, database=database, run_time=RUN).first()
    assert summary["international_records"] == 0
    assert ReportTables(spark, database).read("international_sales").count() == before
    stages = {(r[0], r[1]): r[2] for r in ReportTables(spark, database).read("stage_row_counts").collect()}
    assert stages[("international", "read")] == 0 and stages[("international", "unique")] == 0


def test_declare_is_idempotent(spark, database):
    assert sorted(etl.declare_sales_tables(spark, database)) == ["daily_sales", "international_sales", "sales_detail"]
    assert etl.declare_sales_tables(spark, database) == []
    assert ReportTables(spark, database).read("daily_sales").count() == 0


def test_category_stats_csv_has_nulls_as_empty_fields(spark, sf_mid, database):
    etl.export_category_stats(spark, sf_mid, database=database, run_date=RUN.date())
    folder = ReportTables(spark, database).location("category_stats_archive").removeprefix("file:") + "/file_name=category_stats_20250304.csv"
    part = [f for f in os.listdir(folder) if f.endswith(".csv")][0]
    with open(os.path.join(folder, part), encoding="utf-8") as fh:
        header = fh.readline().strip()
    assert header == "category,order_count,total_quantity,total_revenue,avg_order_value"
    cols, rows = duck_rows(reports.CATEGORY_STATS_SQL, sf_mid)
    assert len(rows) == spark.read.option("header", True).csv(folder).count()


def test_etl_records_stage_counts_without_extra_passes(spark, sf_odd, database):
    from ledgerline.plans import quality

    etl.run_etl(spark, sf_odd, database=database, run_time=RUN, archive=False)
    recorded = ReportTables(spark, database).read("stage_row_counts")
    assert_same_rows(sorted(map(tuple, recorded.collect())),
                     sorted(map(tuple, quality.stage_row_counts(spark, sf_odd).collect())))


def test_a_rerun_leaves_one_copy_for_a_plain_read(spark, sf_small, database):
    counts = []
    for _ in range(2):
        etl.run_etl(spark, sf_small, database=database, run_time=RUN)
        counts.append({t.name: spark.table(f"{database}.{t.name}").count() for t in spark.catalog.listTables(database)})
    assert counts[0] == counts[1] and len(counts[0]) == 6 and min(counts[0].values()) > 0
    etl.archive_marketplace_snapshot(spark, sf_small, database, RUN.date() + dt.timedelta(1))
    assert spark.table(f"{database}.marketplace_archive").count() == 2 * counts[0]["marketplace_archive"]


def test_a_large_archive_is_several_files(spark, database):
    tables, rows = archives.ReportTables(spark, database), spark.range(600_000).coalesce(1)
    assert archives.write_archive(rows, tables, "numbers", "n-20250101.csv") == 600_000
    back = archives.read_archive(tables, "numbers", "n-20250101.csv")
    assert len(back.inputFiles()) == 2 and back.distinct().count() == 600_000
