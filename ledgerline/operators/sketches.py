"""Approximate distinct counts and quantiles with mergeable sketches.

Distinct counts use Apache DataSketches HLL (``hll_sketch_agg``).  With
``lg_k = 14`` the relative standard error is about 0.8%, so a 5% bound is
about six standard errors; small sets are held as exact coupon lists, so
counts below a few hundred come out exact.  Sketches are combined
partially on the map side, so the shuffle carries one small sketch per group
per task, never the values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, keys, value: str, out: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per group of ``keys``, the estimated number of distinct non-NULL ``value``s."""
    return (df.groupBy(*keys)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_k)).alias(out)))


def approx_distinct_skus_by_category(detail: DataFrame) -> DataFrame:
    """Estimated distinct SKUs per category of sales_detail."""
    return approx_distinct(detail, ["category"], "sku", "approx_skus")


def approx_distinct_orders_by_day(clean_lines: DataFrame) -> DataFrame:
    """Estimated distinct orders per date of dated shipped lines."""
    return approx_distinct(clean_lines.where(F.col("date").isNotNull()), ["date"], "order_id",
                           "approx_orders")


def approx_customer_count(intl: DataFrame) -> DataFrame:
    """Estimated distinct international customers per month (first day of the month)."""
    monthly = intl.withColumn("month", F.trunc("date", "month").cast("date"))
    return approx_distinct(monthly, ["month"], "customer", "approx_customers")


def approx_amount_quantiles(training: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of amount per category (rank error about 1/accuracy)."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (training.groupBy("category").agg(q.alias("_q"))
            .select("category", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def top_skus(detail: DataFrame, share: float = 0.01) -> DataFrame:
    """SKUs holding at least ``share`` of the non-NULL-sku detail lines, with their line counts.

    The per-SKU counts are exact: a group-by with map-side combining ships one
    row per SKU per task, which is no more than a frequent-items sketch would.
    The threshold needs the total, taken by one count over the same pruned scan.
    """
    lines = detail.where(F.col("sku").isNotNull())
    total = lines.count()
    return (lines.groupBy("sku").agg(F.count(F.lit(1)).alias("approx_lines"))
            .where(F.col("approx_lines") >= F.lit(share * total)))
