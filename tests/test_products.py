"""Catalogue, promotions, cube, restated sales, retention and restored tables against reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import products as cube_operators
from ledgerline.operators import insights as I
from ledgerline.plans import etl, incremental, insights, loads, products
from ledgerline.sinks.tables import ReportTables
from ledgerline.sources.report_tables import MissingInputError
from tests.support import assert_matches_sql, assert_same_rows

CASES = [
    (products.sales_cube, products.SALES_CUBE_SQL),
    (products.promotion_performance, products.PROMOTION_PERFORMANCE_SQL),
    (products.product_catalogue, products.PRODUCT_CATALOGUE_SQL),
    (incremental.restate_daily_sales, incremental.RESTATE_DAILY_SALES_SQL),
    (etl.restore_sales_tables, etl.RESTORE_SALES_TABLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    sf_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, sf_dir), sql, sf_dir)


def test_restored_tables_equal_the_loads_and_a_missing_archive_changes_nothing(spark, sf_odd, database):
    day = dt.date(2025, 3, 4)
    etl.restore_sales_tables(spark, sf_odd, database, day)
    tables = ReportTables(spark, database)
    for name, sql in (("daily_sales", loads.LOAD_DAILY_SALES_SQL), ("sales_detail", loads.LOAD_SALES_DETAIL_SQL),
                      ("international_sales", loads.LOAD_INTERNATIONAL_SALES_SQL)):
        assert_matches_sql(tables.read(name), sql, sf_odd)
    before = tables.location("sales_detail"), tables.read("sales_detail").inputFiles()
    with pytest.raises(FileNotFoundError, match="20250305"):
        etl.restore_from_archives(spark, tables, day + dt.timedelta(1), tables)
    tables.replace(etl.INTERNATIONAL_ARCHIVE, tables.read(etl.INTERNATIONAL_ARCHIVE).drop("sku"), partition_by="file_name")
    with pytest.raises(MissingInputError, match="sku"):
        etl.restore_from_archives(spark, tables, day, tables)
    assert (tables.location("sales_detail"), tables.read("sales_detail").inputFiles()) == before


def test_retention_counts_accounts_not_spellings(spark):
    # Made-up customers: one buys under two spellings, one comes back after a pause, one has no name.
    rows = [("Zoë Ltd", "2023-01-31", 10.0), ("ZOE LTD ", "2023-02-01", 5.0), ("Max", "2023-01-02", 1.0), ("Max", "2024-01-30", 2.0),
            ("New", "2023-02-28", 7.0), ("New", "2023-02-01", 1.0), (None, "2023-01-01", 99.0)]
    sales = spark.createDataFrame(rows, "customer string, date string, revenue double").withColumn("date", F.col("date").cast("date"))
    jan, feb = dt.date(2023, 1, 1), dt.date(2023, 2, 1)
    assert_same_rows(I.customer_retention(sales).collect(), [
        (jan, 0, 2, 2, 1.0, 11.0), (jan, 1, 2, 1, 0.5, 5.0), (jan, 12, 2, 1, 0.5, 2.0), (feb, 0, 1, 1, 1.0, 8.0)])


def test_retention_keeps_all_accounts_and_their_revenue(spark, sf_mid):
    rows = insights.customer_retention(spark, sf_mid).collect()
    accounts = [r for r in insights.unify_customer_names(spark, sf_mid).collect() if r["account"] is not None]
    assert sum(r["customers"] for r in rows if r["months_since"] == 0) == len(accounts)
    assert sum(r["revenue"] for r in rows) == pytest.approx(sum(r["revenue"] for r in accounts))


def test_orders_in_few_and_in_many_cells_are_counted_alike(spark, monkeypatch):
    # Made-up lines: order A lies in three cells and order B in two, one of them shared.
    lines = spark.sql("""SELECT DATE'2024-01-05' AS date, * FROM VALUES ('Set', 'GOA', 'x', 'A', 1D, 10D), ('Set', 'KERALA', 'x', 'A', 1D, 10D),
        ('Top', 'GOA', 'x', 'A', 1D, 10D), ('Top', 'GOA', 'x', 'B', 1D, 10D), ('Top', 'GOA', 'y', 'B', 1D, 10D), ('Top', 'GOA', 'y', 'C', 1D, 10D)
        AS t(category, ship_state, fulfilment, order_id, quantity, total_revenue)""")
    results = []
    for few in (64, 2, 1):
        monkeypatch.setattr(cube_operators, "FEW_CELLS", few)
        results.append({tuple(r[:4]): r["orders"] for r in cube_operators.sales_cube(lines).collect()})
    assert results[0] == results[1] == results[2]
    assert results[0][None, None, None, None] == 3 and results[0][None, "Top", None, None] == 3
    assert results[0][None, "Set", None, None] == 1 and results[0][None, None, "GOA", "x"] == 2
