"""Scan, clean and load jobs against their reference SQL, on the mid and odd tables."""

from __future__ import annotations

import pytest

from ledgerline.plans import loads
from tests.support import assert_matches_sql

CASES = [
    (loads.scan_marketplace_report, loads.SCAN_MARKETPLACE_REPORT_SQL),
    (loads.scan_international_report, loads.SCAN_INTERNATIONAL_REPORT_SQL),
    (loads.clean_marketplace_lines, loads.CLEAN_MARKETPLACE_LINES_SQL),
    (loads.clean_international_lines, loads.CLEAN_INTERNATIONAL_LINES_SQL),
    (loads.load_daily_sales, loads.LOAD_DAILY_SALES_SQL),
    (loads.load_sales_detail, loads.LOAD_SALES_DETAIL_SQL),
    (loads.load_international_sales, loads.LOAD_INTERNATIONAL_SALES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    sf_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, sf_dir), sql, sf_dir)
