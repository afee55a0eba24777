"""Baskets, accounts, forecasts, status history, backfill plan and published dashboard tables."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.operators import insights as I
from ledgerline.plans import incremental, insights, quality, reports
from ledgerline.sinks.tables import ReportTables
from tests.support import assert_matches_sql, assert_same_rows

CASES = [
    (insights.skus_bought_together, insights.SKUS_BOUGHT_TOGETHER_SQL),
    (incremental.order_line_status_history, incremental.ORDER_LINE_STATUS_HISTORY_SQL),
    (quality.late_line_backfill_plan, quality.LATE_LINE_BACKFILL_PLAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    sf_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, sf_dir), sql, sf_dir)


def test_spelling_variants_form_one_account(spark):
    day = dt.date(2024, 1, 1)
    rows = [(day, "Zoë  Ltd", "a", 1.0, 10.0), (day, "ZOË LTD ", "b", 2.0, 20.0), (day, "ZOË LTD ", "c", 1.0, 5.0),
            (day, "Zoe, Ltd", "a", 1.0, 1.0), (day, None, "a", 1.0, 2.0), (day, " \n", "a", 1.0, 3.0)]
    sales = spark.createDataFrame(rows, "date date, customer string, sku string, quantity double, revenue double")
    got = {r["account"]: (r["customer"], r["spellings"], r["revenue"]) for r in I.unify_customer_names(sales).collect()}
    assert got == {"zoe ltd": ("ZOË LTD ", 2, 35.0), "zoe, ltd": ("Zoe, Ltd", 1, 1.0), None: (None, 1, 5.0)}


def test_accounts_keep_all_revenue(spark, sf_mid):
    accounts = insights.unify_customer_names(spark, sf_mid).collect()
    customers = reports.customer_daily_sales(spark, sf_mid).collect()
    assert sum(r["revenue"] or 0 for r in accounts) == pytest.approx(sum(r["total_revenue"] or 0 for r in customers))


@pytest.mark.parametrize("which", ["sf_small", "sf_mid", "sf_odd"])
def test_forecast_beats_repeating_the_last_weeks(spark, request, which):
    daily = spark.createDataFrame(reports.daily_timeline(spark, request.getfixturevalue(which)).toPandas())
    first = dt.date(2024, 12, 4)
    rows = I.forecast_category_revenue(daily, first).collect()
    sold = {(r["category"], r["date"]): r["total_revenue"] for r in daily.collect()}
    assert len(rows) == 28 * len({c for c, d in sold if d < first})
    error = sum(abs(r["revenue"] - r["forecast"]) for r in rows)
    naive = sum(abs(r["revenue"] - sold.get((r["category"], r["date"] - dt.timedelta(28)), 0)) for r in rows)
    assert error <= naive
    assert all(r["forecast"] >= 0 and r["revenue"] == sold.get((r["category"], r["date"]), 0) for r in rows)
    earlier = daily.where(daily["date"] < first)
    again = {(r["category"], r["date"]): r["forecast"] for r in I.forecast_category_revenue(earlier, first).collect()}
    assert again == {(r["category"], r["date"]): r["forecast"] for r in rows}


def test_dashboard_tables_are_read_by_name_and_need_no_raw_report(spark, sf_mid, database, monkeypatch):
    first = insights.refresh_dashboard_tables(spark, sf_mid, database).collect()
    reads, read = [], ReportTables.read
    monkeypatch.setattr(ReportTables, "read", lambda tables, name: reads.append(name) or read(tables, name))
    again = insights.refresh_dashboard_tables(spark, "/no/such/folder", database).collect()
    assert [reads.count(name) for name in insights.LOADS] == [1, 1, 1]
    assert_same_rows(again, first)
    assert len(first) == 8
    revenue = {r["report"]: r["revenue"] for r in first}
    assert revenue["sales_kpis"] == pytest.approx(revenue["daily_timeline"])
    for name in insights.DASHBOARD_TABLES:
        assert_same_rows(spark.table(f"{database}.{name}").collect(), getattr(reports, name)(spark, sf_mid).collect())
