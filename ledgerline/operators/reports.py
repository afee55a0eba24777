"""Dashboard reports over the three report tables.

Each report is one aggregation with partial (map-side) aggregation, then at
most a small sort or a top-k (``orderBy().limit()`` plans as
TakeOrderedAndProject, which keeps only k rows per task).  Descending orders
put NULL first, the way the dashboard's database sorts; ties at a cut go to the
smaller key text in binary order, NULL last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.functions.display import grouped_integer, rupees_grouped, rupees_two_decimals

DEFAULT_CATEGORY_COUNT = 5


def _line_measures():
    """Line count, quantity and revenue sums and mean line amount of sales_detail rows."""
    return [F.count(F.lit(1)).alias("order_count"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("amount").alias("total_revenue"),
            F.avg("amount").alias("avg_order_value")]


def sales_kpis(daily: DataFrame) -> DataFrame:
    """One row: revenue, quantity, line count and number of categories of daily_sales."""
    return daily.agg(F.sum("total_revenue").alias("total_revenue"),
                     F.sum("total_quantity").alias("total_quantity"),
                     F.sum("order_count").cast("long").alias("total_orders"),
                     F.count_distinct("category").alias("categories_count"))


def category_stats(detail: DataFrame) -> DataFrame:
    """Per category of sales_detail: lines, quantity, revenue, mean line amount; revenue descending."""
    return (detail.groupBy("category").agg(*_line_measures())
            .orderBy(F.desc_nulls_first("total_revenue"), F.asc_nulls_last("category")))


def top_categories(daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories of daily_sales with the most revenue."""
    return (daily.groupBy("category").agg(F.sum("total_revenue").alias("revenue"))
            .orderBy(F.desc_nulls_first("revenue"), F.asc_nulls_last("category")).limit(k))


def size_distribution(detail: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sizes with the most lines, with their revenue."""
    return _most_lines(detail.groupBy("size").agg(F.count(F.lit(1)).alias("count"), F.sum("amount").alias("revenue")), k)


def _most_lines(sizes: DataFrame, k: int = 10) -> DataFrame:
    return sizes.orderBy(F.desc_nulls_first("count"), F.asc_nulls_last("size")).limit(k)


def size_share(size_dist: DataFrame) -> DataFrame:
    """Each shown size's share of the lines among the shown sizes.

    The input is the top-k of :func:`size_distribution` (k rows at most), so the
    un-partitioned window runs over at most k rows.
    """
    return size_dist.select("size", "count",
                            (F.col("count") / F.sum("count").over(Window.partitionBy())).alias("share"))


def customer_daily_sales(intl: DataFrame) -> DataFrame:
    """Quantity and revenue per (date, customer) of international_sales, newest first."""
    return (intl.groupBy("date", "customer")
            .agg(F.sum("quantity").alias("total_qty"), F.sum("revenue").alias("total_revenue"))
            .orderBy(F.desc_nulls_first("date"), F.asc_nulls_last("customer")))


def top_customers(intl: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` international customers with the most revenue, with their quantity."""
    return (intl.groupBy("customer")
            .agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity"))
            .orderBy(F.desc_nulls_first("revenue"), F.asc_nulls_last("customer")).limit(k))


def daily_category_size(detail: DataFrame, k: int = 100) -> DataFrame:
    """Lines, quantity and revenue per (date, category, size): the latest ``k`` groups."""
    return _latest_groups(detail.groupBy("date", "category", "size")
                          .agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("qty"), F.sum("amount").alias("revenue")), k)


def _latest_groups(days: DataFrame, k: int = 100) -> DataFrame:
    return days.orderBy(F.desc_nulls_first("date"), F.asc_nulls_last("category"), F.asc_nulls_last("size")).limit(k)


def sku_performance(detail: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` (sku, category) groups with the most revenue, with lines, quantity and mean amount."""
    return _most_revenue(detail.groupBy("sku", "category").agg(*_line_measures()), k)


def _most_revenue(skus: DataFrame, k: int = 50) -> DataFrame:
    return skus.orderBy(F.desc_nulls_first("total_revenue"), F.asc_nulls_last("sku"), F.asc_nulls_last("category")).limit(k)


def detail_groups(detail: DataFrame) -> DataFrame:
    """sales_detail summed by (date, category, size) and by (sku, category) in one pass over its lines.

    ``by_sku`` tells the two kinds of groups apart; see :func:`detail_reports`.
    """
    sets = [("date", "category", "size"), ("sku", "category")]
    return (detail.groupingSets(sets, "date", "sku", "category", "size")
            .agg(F.grouping("date").cast("boolean").alias("by_sku"), F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"),
                 F.sum("amount").alias("amount"), F.count("amount").alias("amounts")))


def detail_reports(groups: DataFrame) -> dict[str, DataFrame]:
    """size_distribution, daily_category_size and sku_performance from the sums of :func:`detail_groups`."""
    by_size, by_sku = groups.where("NOT by_sku"), groups.where("by_sku")
    sizes = by_size.groupBy("size").agg(F.sum("lines").alias("count"), F.sum("amount").alias("revenue"))
    days = by_size.select("date", "category", "size", F.col("lines").alias("orders"), F.col("quantity").alias("qty"), F.col("amount").alias("revenue"))
    skus = by_sku.select("sku", "category", F.col("lines").alias("order_count"), F.col("quantity").alias("total_quantity"),
                         F.col("amount").alias("total_revenue"), F.try_divide("amount", "amounts").alias("avg_order_value"))
    return {"size_distribution": _most_lines(sizes), "daily_category_size": _latest_groups(days), "sku_performance": _most_revenue(skus)}


def daily_timeline(daily: DataFrame) -> DataFrame:
    """Every daily_sales row, oldest first."""
    return daily.orderBy(F.asc_nulls_last("date"), F.asc_nulls_last("category"))


def distinct_categories(daily: DataFrame) -> DataFrame:
    """Each category with the date it first appears and its place in first-seen order.

    The window numbers one row per category after the group-by, so its single
    partition holds only as many rows as there are category texts.
    """
    firsts = daily.groupBy("category").agg(F.min("date").alias("first_date"))
    order = Window.orderBy(F.asc_nulls_last("first_date"), F.asc_nulls_last("category"))
    return firsts.withColumn("position", F.row_number().over(order).cast("int"))


def default_categories(daily: DataFrame, k: int = DEFAULT_CATEGORY_COUNT) -> DataFrame:
    """The ``k`` earliest-seen categories: the dashboard's default selection."""
    return distinct_categories(daily).where(F.col("position") <= k)


def category_timeline(daily: DataFrame, categories) -> DataFrame:
    """daily_sales rows whose category equals one of ``categories`` exactly; none for an empty list."""
    names = list(categories)
    if not names:
        return daily.where(F.lit(False))
    return daily.where(F.col("category").isin(*names))


def default_category_timeline(daily: DataFrame, k: int = DEFAULT_CATEGORY_COUNT) -> DataFrame:
    """daily_sales rows of the default categories.

    The default list has at most ``k`` rows, so it is broadcast into a semi-join.
    """
    picked = F.broadcast(default_categories(daily, k).select("category"))
    return daily.join(picked, "category", "left_semi").select(*daily.columns)


def recent_customer_sales(cds: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` newest rows of customer_daily_sales."""
    return cds.orderBy(F.desc_nulls_first("date"), F.asc_nulls_last("customer")).limit(k)


def formatted_kpis(kpis: DataFrame) -> DataFrame:
    """The KPI row as display text: rupees and ',' groups."""
    return kpis.select(rupees_grouped(F.col("total_revenue")).alias("revenue_text"),
                       grouped_integer(F.col("total_quantity")).alias("quantity_text"),
                       F.format_number(F.col("total_orders"), 0).alias("orders_text"),
                       F.col("categories_count").cast("string").alias("categories_text"))


def formatted_sku_performance(sku_perf: DataFrame) -> DataFrame:
    """The SKU table with revenue and mean amount as rupee text with two decimals."""
    return sku_perf.select("*",
                           rupees_two_decimals(F.col("total_revenue")).alias("total_revenue_text"),
                           rupees_two_decimals(F.col("avg_order_value")).alias("avg_order_value_text"))


def channel_daily_revenue(daily: DataFrame, intl: DataFrame) -> DataFrame:
    """Revenue and quantity per (date, channel) from daily_sales and international_sales."""
    market = (daily.groupBy("date").agg(F.sum("total_revenue").alias("revenue"),
                                        F.sum("total_quantity").alias("quantity"))
              .select("date", F.lit("marketplace").alias("channel"), "revenue", "quantity"))
    international = (intl.groupBy("date").agg(F.sum("revenue").alias("revenue"),
                                              F.sum("quantity").alias("quantity"))
                     .select("date", F.lit("international").alias("channel"), "revenue", "quantity"))
    return market.unionByName(international)


def distinct_orders_by_day(clean_lines: DataFrame) -> DataFrame:
    """Distinct orders and lines per (date, category) of dated shipped lines.

    Two group-bys instead of ``count(DISTINCT)``: the first collapses lines to
    (date, category, order_id) with map-side combining, the second counts them;
    no Expand of the input and no single task holds a whole hot key.
    """
    per_order = (clean_lines.where(F.col("date").isNotNull())
                 .groupBy("date", "category", "order_id").agg(F.count(F.lit(1)).alias("_lines")))
    return per_order.groupBy("date", "category").agg(
        F.count("order_id").alias("orders"), F.sum("_lines").cast("long").alias("lines"))


# Status groups of marketplace order lines, keyed by trimmed lower-case status text;
# any other status (damaged, lost, missing) is 'other'.  A plain "Shipped" line is
# under way or delivered: its status does not tell which.
STATUS_GROUPS = {
    "shipped": "shipped",
    "shipped - delivered to buyer": "delivered",
    "pending": "pending",
    "pending - waiting for pick up": "pending",
    "shipping": "in_transit",
    "shipped - picked up": "in_transit",
    "shipped - out for delivery": "in_transit",
    "cancelled": "cancelled",
    "shipped - returned to seller": "returned",
    "shipped - returning to seller": "returned",
    "shipped - rejected by buyer": "returned",
}
STATUS_GROUP_NAMES = ("pending", "shipped", "delivered", "in_transit", "cancelled", "returned", "other")


def order_status_mix(current_lines: DataFrame) -> DataFrame:
    """Per month of order date and category: order lines by status group, and the shares cancelled and returned.

    ``current_lines`` holds one row per (order_id, sku) in its latest reported
    state, so a line re-reported with a newer status counts once, under that
    status.  Undated lines form the NULL month; a NULL category is 'Unknown'.
    """
    pairs = [F.lit(x) for kv in STATUS_GROUPS.items() for x in kv]
    group = F.coalesce(F.try_element_at(F.create_map(*pairs), F.lower(F.trim(F.col("status")))),
                       F.lit("other"))
    staged = current_lines.select(F.trunc("date", "month").cast("date").alias("month"),
                                  F.coalesce("category", F.lit("Unknown")).alias("category"),
                                  group.alias("_group"))
    counts = [F.count_if(F.col("_group") == g).alias(g) for g in STATUS_GROUP_NAMES]
    return (staged.groupBy("month", "category").agg(F.count(F.lit(1)).alias("lines"), *counts)
            .withColumn("cancelled_share", F.col("cancelled") / F.col("lines"))
            .withColumn("returned_share", F.col("returned") / F.col("lines")))
