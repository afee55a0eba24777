"""Results do not depend on partitioning or file order; totals agree across tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.cleaning import clean_international_lines, clean_marketplace_lines
from ledgerline.operators.sales import daily_sales, international_sales, sales_detail
from ledgerline.sources.report_tables import scan_international_report, scan_marketplace_report
from tests.support import assert_same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_daily_sales_ignores_partitioning(spark, sf_odd, parts):
    raw = spark.read.parquet(f"{sf_odd}/market_report.parquet")
    base = _rows(daily_sales(clean_marketplace_lines(scan_marketplace_report(raw))))
    shuffled = raw.repartition(parts, F.rand(seed=parts))
    assert_same_rows(_rows(daily_sales(clean_marketplace_lines(scan_marketplace_report(shuffled)))), base)


@pytest.mark.parametrize("parts", [1, 5, 23])
def test_first_line_per_key_ignores_partitioning_and_row_order(spark, sf_odd, parts):
    raw = spark.read.parquet(f"{sf_odd}/intl_report.parquet")
    base = _rows(international_sales(clean_international_lines(scan_international_report(raw))))
    shuffled = raw.repartition(parts, F.rand(seed=parts)).sortWithinPartitions(F.desc("line_no"))
    got = _rows(international_sales(clean_international_lines(scan_international_report(shuffled))))
    assert_same_rows(got, base, rel=0.0)


def test_daily_revenue_equals_dated_detail_revenue(spark, sf_odd):
    clean = clean_marketplace_lines(scan_marketplace_report(spark.read.parquet(f"{sf_odd}/market_report.parquet")))
    daily = daily_sales(clean).agg(F.sum("total_revenue"), F.sum("order_count")).first()
    detail = (sales_detail(clean).where("date IS NOT NULL")
              .agg(F.sum(F.coalesce("amount", F.lit(0.0))), F.count("order_id")).first())
    assert daily[0] == pytest.approx(detail[0], rel=1e-12)
    assert daily[1] == detail[1]


def test_first_line_per_key_is_idempotent(spark, sf_odd):
    clean = clean_international_lines(scan_international_report(spark.read.parquet(f"{sf_odd}/intl_report.parquet")))
    once = international_sales(clean)
    # Feed the kept lines back in as lines: nothing changes.
    keys = once.select(*[F.col(k).alias(f"k_{k}") for k in ("date", "customer", "sku")])
    cond = [clean[k].eqNullSafe(keys[f"k_{k}"]) for k in ("date", "customer", "sku")]
    kept = clean.join(keys, cond, "left_semi")
    assert_same_rows(_rows(international_sales(kept)), _rows(once), rel=0.0)
