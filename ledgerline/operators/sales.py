"""The three report tables: daily_sales, sales_detail and international_sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.ordering import report_order


def daily_sales(clean_lines: DataFrame) -> DataFrame:
    """Revenue, quantity and line count per (date, category) of dated shipped lines.

    Sums use the filled measures, so NULL amounts and quantities count as 0.
    ``order_count`` counts lines with an order id, not distinct orders.  The
    group-by aggregates partially on the map side, so the shuffle carries at most
    one row per (date, category) per task, whatever the skew.
    """
    return (clean_lines.where(F.col("date").isNotNull())
            .groupBy("date", "category")
            .agg(F.sum("total_revenue").alias("total_revenue"),
                 F.sum("quantity").alias("total_quantity"),
                 F.count("order_id").alias("order_count")))


def daily_sales_from_detail(detail: DataFrame) -> DataFrame:
    """daily_sales computed from sales_detail rows (their raw measures filled with 0).

    Equal to :func:`daily_sales` over the same cleaned lines; lets a job
    aggregate the narrow written detail table instead of scanning the raw report again.
    """
    return (detail.where(F.col("date").isNotNull())
            .groupBy("date", "category")
            .agg(F.sum(F.coalesce("amount", F.lit(0.0))).alias("total_revenue"),
                 F.sum(F.coalesce("quantity", F.lit(0.0))).alias("total_quantity"),
                 F.count("order_id").alias("order_count")))


def sales_detail(clean_lines: DataFrame, extra=()) -> DataFrame:
    """One row per cleaned marketplace line with raw quantity and amount (NULL stays NULL).

    ``extra`` names input columns to carry along after the detail columns.
    """
    return clean_lines.select(
        "order_id", "date", "sku", "category", "size",
        F.col("qty").alias("quantity"), "amount", "status", "fulfilment", "b2b", *extra)


def first_line_per_key(lines: DataFrame, keys, order, values) -> DataFrame:
    """For each key, the ``values`` of the line with the smallest ``order``.

    ``order`` is a sortable column such as :func:`report_order`.  A NULL key part
    is a value equal to itself.  ``min_by`` on a packed order key is a hash
    aggregate with map-side combining, so a hot key never gathers its lines
    in one task and nothing is sorted.  Lines that tie on ``order`` are copies
    of one landed line, so any of them gives the same values.
    """
    return lines.groupBy(*keys).agg(*[F.min_by(F.col(v), order).alias(v) for v in values])


def international_sales(clean_intl: DataFrame) -> DataFrame:
    """One row per (date, customer, sku): the first line in report order (batch_id, line_no).

    Later repeat sales of a key are discarded, not summed.  Text is compared
    exactly, so case, trailing spaces and Unicode form make different keys.
    """
    projected = clean_intl.select("batch_id", "line_no", "date", "customer", "sku",
                                  F.col("pcs").alias("quantity"), F.col("gross_amt").alias("revenue"))
    return first_line_per_key(projected, ["date", "customer", "sku"], report_order(),
                              ["quantity", "revenue"])
