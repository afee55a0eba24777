"""Approximate-count jobs: distinct SKUs, orders and customers, amount quantiles, top SKUs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.models.features import training_rows
from ledgerline.operators import sketches
from ledgerline.plans import frames


def approx_distinct_skus_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_distinct_skus_by_category(frames.sales_detail_rows(spark, source_dir))


def approx_distinct_orders_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_distinct_orders_by_day(frames.cleaned_marketplace(spark, source_dir))


def approx_customer_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_customer_count(frames.international_sales_rows(spark, source_dir))


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_amount_quantiles(training_rows(frames.sales_detail_rows(spark, source_dir)))


def approx_top_skus(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.top_skus(frames.sales_detail_rows(spark, source_dir))
