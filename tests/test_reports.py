"""Report jobs against their reference SQL; ordered where the report fixes an order."""

from __future__ import annotations

import pytest

from ledgerline.plans import loads, models
from ledgerline.plans import reports as P
from tests.support import assert_matches_sql, duck_rows

CASES = [
    (P.sales_kpis, P.SALES_KPIS_SQL, False),
    (P.category_stats, P.CATEGORY_STATS_SQL, True),
    (P.top_categories, P.TOP_CATEGORIES_SQL, True),
    (P.size_distribution, P.SIZE_DISTRIBUTION_SQL, True),
    (P.size_share, P.SIZE_SHARE_SQL, False),
    (P.customer_daily_sales, P.CUSTOMER_DAILY_SALES_SQL, True),
    (P.top_customers, P.TOP_CUSTOMERS_SQL, True),
    (P.daily_category_size, P.DAILY_CATEGORY_SIZE_SQL, True),
    (P.sku_performance, P.SKU_PERFORMANCE_SQL, True),
    (P.daily_timeline, P.DAILY_TIMELINE_SQL, True),
    (P.distinct_categories, P.DISTINCT_CATEGORIES_SQL, False),
    (P.default_categories, P.DEFAULT_CATEGORIES_SQL, False),
    (P.recent_customer_sales, P.RECENT_CUSTOMER_SALES_SQL, True),
    (P.category_timeline, P.CATEGORY_TIMELINE_SQL, False),
    (P.default_category_timeline, P.DEFAULT_CATEGORY_TIMELINE_SQL, False),
    (P.channel_daily_revenue, P.CHANNEL_DAILY_REVENUE_SQL, False),
    (P.distinct_orders_by_day, P.DISTINCT_ORDERS_BY_DAY_SQL, False),
    (P.formatted_kpis, P.FORMATTED_KPIS_SQL, False),
    (P.order_status_mix, P.ORDER_STATUS_MIX_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_report_matches_reference_sql(spark, request, which, job, sql, ordered):
    sf_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, sf_dir), sql, sf_dir, ordered=ordered)


def test_reports_and_training_read_loaded_tables_only(spark, sf_odd, sf_small, scratch, database):
    """The source folder does not exist, so a job that opened the raw reports would fail."""
    for load in (loads.load_daily_sales, loads.load_sales_detail, loads.load_international_sales):
        load(spark, sf_odd, database)
    for job, sql, ordered in CASES:
        if job is not P.order_status_mix:  # needs lines of every status
            assert_matches_sql(job(spark, "no-such-folder", database=database), sql, sf_odd, ordered=ordered)
    loads.load_sales_detail(spark, sf_small, database)
    loaded = models.train_linear_revenue_model(spark, "no-such-folder", f"{scratch}/a", database=database).first()
    raw = models.train_linear_revenue_model(spark, sf_small, f"{scratch}/b").first()
    assert loaded.test_r2 == pytest.approx(raw.test_r2, rel=1e-6)


def test_size_shares_sum_to_one(spark, sf_mid):
    shares = [r["share"] for r in P.size_share(spark, sf_mid).collect()]
    assert all(s > 0 for s in shares)
    assert abs(sum(shares) - 1.0) < 1e-12


def test_category_timeline_empty_list_returns_nothing(spark, sf_mid):
    assert P.category_timeline(spark, sf_mid, []).count() == 0
    assert P.category_timeline(spark, sf_mid, ["no such category"]).count() == 0


def test_formatted_sku_performance_text(spark, sf_mid):
    rows = P.formatted_sku_performance(spark, sf_mid).collect()
    _, expected = duck_rows(P.SKU_PERFORMANCE_SQL, sf_mid)
    assert len(rows) == len(expected) == 50
    for r in rows:
        for value, text in ((r["total_revenue"], r["total_revenue_text"]),
                            (r["avg_order_value"], r["avg_order_value_text"])):
            assert text == ("₹nan" if value is None else "₹" + format(value, ".2f"))
