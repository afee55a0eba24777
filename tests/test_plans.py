"""Physical plans: JVM-only expressions, no shuffle in cleaning, pruned and filtered scans, bounded broadcasts."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import approx, frames, loads, models, quality, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "MapInArrow")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


LAZY_JOBS = [
    loads.scan_marketplace_report, loads.clean_marketplace_lines, loads.clean_international_lines,
    reports.sales_kpis, reports.category_stats, reports.sku_performance, reports.daily_category_size,
    reports.customer_daily_sales, reports.top_customers, reports.distinct_categories,
    reports.default_category_timeline, reports.formatted_sku_performance, reports.channel_daily_revenue,
    reports.distinct_orders_by_day, quality.stage_row_counts, quality.validate_report_batches,
    quality.late_lines_by_batch, quality.quarantine_international_lines, models.engineer_features,
    models.feature_cardinality, approx.approx_distinct_orders_by_day, approx.approx_amount_quantiles,
]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, sf_small, job):
    text = plan_text(job(spark, sf_small))
    assert not any(node in text for node in PYTHON_NODES), text


@pytest.mark.parametrize("job", [loads.clean_marketplace_lines, loads.clean_international_lines,
                                 loads.scan_international_report])
def test_cleaning_does_not_shuffle(spark, sf_small, job):
    assert "Exchange" not in plan_text(job(spark, sf_small))


def test_reports_read_only_needed_columns(spark, sf_small):
    text = plan_text(reports.sales_kpis(spark, sf_small))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read_schema and all("promotion_ids" not in line and "ship_city" not in line for line in read_schema)


def test_file_filter_reaches_the_scan(spark, sf_small):
    scanned = frames.scanned_marketplace(spark, sf_small).where(F.col("batch_id").isin([1, 2]))
    assert "PushedFilters: [IsNotNull(batch_id), In(batch_id" in plan_text(scanned) or \
        "In(batch_id, [1,2])" in plan_text(scanned)


def test_category_means_are_broadcast(spark, sf_small):
    assert "BroadcastHashJoin" in plan_text(models.target_encode_category(spark, sf_small))


def test_first_line_per_key_aggregates_partially(spark, sf_small):
    text = plan_text(frames.international_sales_rows(spark, sf_small))
    assert "partial_min_by" in text and "SortAggregate" not in text and "Window" not in text


def test_the_status_filter_reaches_the_scan(spark, sf_small):
    from ledgerline.plans import frames

    plan = frames.daily_sales_rows(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "In(status" in plan or "Or(EqualTo(status" in plan
