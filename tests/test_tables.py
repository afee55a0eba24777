"""Managed tables: replaced as a whole or by partition, and left alone by a write that fails."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import incremental, loads
from ledgerline.sinks.tables import ReportTables
from tests.support import assert_same_rows


def test_two_loads_give_every_row_once(spark, sf_odd, database):
    rows = loads.load_sales_detail(spark, sf_odd, database).count()
    loads.load_sales_detail(spark, sf_odd, database)
    assert spark.table(f"{database}.sales_detail").count() == rows > 0
    assert spark.read.parquet(ReportTables(spark, database).location("sales_detail")).count() == rows


def test_a_table_may_be_computed_from_itself(spark, database):
    tables = ReportTables(spark, database)
    assert tables.replace("t", spark.range(3)) == 3
    assert tables.replace("t", tables.read("t").unionAll(tables.read("t"))) == 6
    assert sorted(r[0] for r in tables.read("t").collect()) == [0, 0, 1, 1, 2, 2]


def test_a_failed_write_leaves_the_old_rows(spark, database):
    tables = ReportTables(spark, database)
    tables.replace("t", spark.range(3))
    with pytest.raises(Exception, match="made-up failure"):
        tables.replace("t", spark.range(3).select(F.raise_error(F.lit("made-up failure")).cast("long").alias("id")))
    assert tables.read("t").count() == 3


def test_the_files_of_a_small_partitioned_table_are_written_by_several_tasks(spark, database):
    tables = ReportTables(spark, database)
    rows = spark.range(400).selectExpr("id", "id % 40 AS day")
    for write in (lambda: tables.replace("t", rows, partition_by="day"), lambda: tables.replace_partitions("t", rows, "day")):
        write()
        files = [os.path.basename(f) for f in tables.read("t").inputFiles()]
        assert len(files) == 40 and len({f.split("-")[1] for f in files}) > 1
        assert sorted(map(tuple, tables.read("t").collect())) == [(k, k % 40) for k in range(400)]


def _digests(folder):
    return {os.path.join(d, f): hashlib.md5(open(os.path.join(d, f), "rb").read()).hexdigest()
            for d, _, files in os.walk(folder) for f in files if f.endswith(".parquet")}


def test_a_range_rebuild_leaves_the_files_of_other_dates(spark, sf_odd, database):
    tables = ReportTables(spark, database)
    right = incremental.rebuild_daily_sales_range_job(spark, sf_odd, database).collect()
    # A made-up row on a date without sales, which the rebuild has to remove together with its partition.
    first, last = dt.date(2024, 1, 10), dt.date(2024, 1, 12)
    tables.replace("daily_sales", tables.read("daily_sales").unionByName(
        tables.read("daily_sales").limit(1).withColumn("date", F.lit(dt.date(2031, 1, 1)))), partition_by="date")
    folder = tables.location("daily_sales").removeprefix("file:")
    before = _digests(folder)
    incremental.rebuild_daily_sales_range(spark, sf_odd, tables, first, last)
    incremental.rebuild_daily_sales_range(spark, sf_odd, tables, dt.date(2031, 1, 1), dt.date(2031, 1, 2))
    touched = {f"date={first + dt.timedelta(k)}" for k in range(3)} | {"date=2031-01-01"}
    other = {f: d for f, d in before.items() if not any(t in f for t in touched)}
    assert len(other) > 100
    assert {f: d for f, d in _digests(folder).items() if not any(t in f for t in touched)} == other
    assert_same_rows(tables.read("daily_sales").collect(), right)
