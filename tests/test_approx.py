"""Sketch-based answers against exact DuckDB counts and ranks, within the stated bounds."""

from __future__ import annotations

import bisect

import pytest

from ledgerline.plans import approx
from ledgerline.plans.models import TRAINING_ROWS_SQL
from ledgerline.plans.sql_views import CLEAN_MARKETPLACE_SQL, INTERNATIONAL_SALES_SQL, SALES_DETAIL_SQL
from tests.support import duck_rows


def _within(estimate, exact):
    if exact < 100:
        return estimate == exact
    return abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("job,sql", [
    (approx.approx_distinct_skus_by_category,
     f"SELECT category, count(DISTINCT sku) FROM ({SALES_DETAIL_SQL}) s GROUP BY category"),
    (approx.approx_distinct_orders_by_day,
     f"SELECT date, count(DISTINCT order_id) FROM ({CLEAN_MARKETPLACE_SQL}) c WHERE date IS NOT NULL GROUP BY date"),
    (approx.approx_customer_count,
     f"SELECT date_trunc('month', date)::DATE, count(DISTINCT customer) FROM ({INTERNATIONAL_SALES_SQL}) i GROUP BY 1"),
], ids=["skus", "orders", "customers"])
@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_distinct_estimates_within_bounds(spark, request, which, job, sql):
    sf_dir = request.getfixturevalue(which)
    _, exact = duck_rows(sql, sf_dir)
    exact = {k: v for k, v in exact}
    got = {r[0]: r[1] for r in job(spark, sf_dir).collect()}
    assert got.keys() == exact.keys()
    bad = {k: (got[k], exact[k]) for k in exact if not _within(got[k], exact[k])}
    assert not bad, bad


def test_quantiles_within_rank_bounds(spark, sf_mid):
    _, rows = duck_rows(f"SELECT category, list(amount ORDER BY amount) FROM ({TRAINING_ROWS_SQL}) t GROUP BY 1", sf_mid)
    amounts = {c: a for c, a in rows}
    for r in approx.approx_amount_quantiles(spark, sf_mid).collect():
        values = amounts[r["category"]]
        n = len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            # Some rank held by the value lies within 0.01 n of q n.
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (r["category"], q, v)


@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_top_skus_bounds(spark, request, which):
    sf_dir = request.getfixturevalue(which)
    _, counts = duck_rows(f"SELECT sku, count(*) FROM ({SALES_DETAIL_SQL}) s WHERE sku IS NOT NULL GROUP BY sku", sf_dir)
    n = sum(c for _, c in counts)
    exact = dict(counts)
    got = {r[0]: r[1] for r in approx.approx_top_skus(spark, sf_dir).collect()}
    assert {s for s, c in exact.items() if c >= 0.01 * n} <= got.keys()
    assert all(exact[s] >= 0.005 * n and abs(got[s] - exact[s]) <= 0.005 * n for s in got)
    assert got
