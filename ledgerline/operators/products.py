"""Sales by product, promotion and any breakdown, from cleaned and scanned report lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_mdy
from ledgerline.operators.cleaning import is_shipped

CUBE_DIMENSIONS = ("month", "category", "state", "fulfilment")
UNKNOWN = "Unknown"
# Orders in up to so many combinations are counted on their own, without an exchange of order numbers.
FEW_CELLS = 64


def without_outer_space(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def _in_every_subset(cells: str) -> Column:
    """The distinct cells of each subset of CUBE_DIMENSIONS, the other dimensions NULL, as one array."""
    def within(subset: int) -> Column:
        return F.array_distinct(F.transform(cells, lambda cell: F.struct(*(
            F.when(F.lit(bool(subset >> k & 1)), cell[d]).alias(d) for k, d in enumerate(CUBE_DIMENSIONS)))))

    return F.concat(*(within(subset) for subset in range(1 << len(CUBE_DIMENSIONS))))


def sales_cube(lines: DataFrame) -> DataFrame:
    """Lines, distinct orders, quantity and revenue for every subset of CUBE_DIMENSIONS.

    ``lines`` are cleaned marketplace lines with ``ship_state``; undated ones are left out.  A dimension that is NULL
    in the result stands for all its values; a missing state or fulfilment is 'Unknown'.

    Sums over all subsets come from one row per combination of values.  So does the number of orders that lie in one
    combination only.  Just the few orders spread over several are counted anew for each subset: each by itself,
    so that no task holds the order numbers, unless it has very many combinations.
    """
    known = lambda text: F.coalesce(F.nullif(text, F.lit("")), F.lit(UNKNOWN))
    rows = lines.where(F.col("date").isNotNull()).select(
        F.trunc("date", "month").cast("date").alias("month"), "category",
        known(F.upper(without_outer_space(F.col("ship_state")))).alias("state"), known(F.col("fulfilment")).alias("fulfilment"),
        "order_id", "quantity", "total_revenue")
    cells = F.collect_set(F.struct(*CUBE_DIMENSIONS)).alias("cells")
    orders = rows.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(cells)
    nothing = {"lines": F.lit(0).cast("long"), "quantity": F.lit(0.0), "revenue": F.lit(0.0)}
    sums = rows.groupBy(*CUBE_DIMENSIONS).agg(
        F.count("*").alias("lines"), F.lit(0).cast("long").alias("orders"), F.sum("quantity").alias("quantity"), F.sum("total_revenue").alias("revenue"))
    in_one = (orders.where(F.size("cells") == 1).select(F.col("cells")[0].alias("cell")).select("cell.*")
              .groupBy(*CUBE_DIMENSIONS).agg(F.count("*").alias("orders")).withColumns(nothing))
    in_few = (orders.where(F.size("cells").between(2, FEW_CELLS)).select(F.explode(_in_every_subset("cells")).alias("cell")).select("cell.*")
              .groupBy(*CUBE_DIMENSIONS).agg(F.count("*").alias("orders")).withColumns(nothing))
    in_many = (orders.where(F.size("cells") > FEW_CELLS).select("order_id", F.explode("cells").alias("cell")).select("order_id", "cell.*")
               .cube(*CUBE_DIMENSIONS).agg(F.count_distinct("order_id").alias("orders")).withColumns(nothing))
    measures = [F.sum(m).alias(m) for m in ("lines", "orders", "quantity", "revenue")]
    # The grand total of no lines at all is no row.
    return (sums.unionByName(in_one).cube(*CUBE_DIMENSIONS).agg(*measures).unionByName(in_few).unionByName(in_many)
            .groupBy(*CUBE_DIMENSIONS).agg(*measures).where(F.col("lines") > 0))


def promotion_performance(lines: DataFrame) -> DataFrame:
    """What each promotion sold, and its prices relative to those of the same SKUs without promotion.

    ``lines`` are cleaned marketplace lines with ``promotion_ids``, a comma-separated list.
    """
    listed = F.transform(F.split("promotion_ids", ","), without_outer_space)
    ids = F.coalesce(F.array_distinct(F.filter(listed, lambda x: x != "")), F.array().cast("array<string>"))
    rows = lines.withColumn("ids", ids)
    priced = (F.col("qty") > 0) & (F.col("amount") > 0)
    promoted = rows.withColumn("promotion_id", F.explode("ids"))
    # One row per order first: no task then holds all orders of a large promotion.
    sold = (promoted.groupBy("promotion_id", "order_id")
            .agg(F.count("*").alias("lines"), F.sum("quantity").alias("quantity"), F.sum("total_revenue").alias("revenue"),
                 F.min("date").alias("first_date"), F.max("date").alias("last_date"))
            .groupBy("promotion_id")
            .agg(F.sum("lines").alias("lines"), F.count("order_id").alias("orders"), F.sum("quantity").alias("quantity"),
                 F.sum("revenue").alias("revenue"), F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")))
    normal = (rows.where(priced & (F.size("ids") == 0)).groupBy("sku")
              .agg((F.sum("amount") / F.sum("qty")).alias("normal_price")).where(F.col("sku").isNotNull()))
    ratios = (promoted.where(priced).groupBy("promotion_id", "sku").agg(F.sum("amount").alias("amount"), F.sum("qty").alias("qty"))
              .join(normal, "sku").groupBy("promotion_id")
              .agg((F.sum("amount") / F.sum(F.col("qty") * F.col("normal_price"))).alias("price_ratio")))
    return sold.join(ratios, "promotion_id", "left")


def product_catalogue(scanned: DataFrame, clean_intl: DataFrame, international_sales: DataFrame) -> DataFrame:
    """One row per SKU of both reports: its usual attributes, and units, price and last sale in each channel.

    SKUs are compared in upper case without outer white space.  ``scanned`` holds marketplace lines of every status;
    only shipped ones count as sales.
    """
    sku = F.upper(without_outer_space(F.col("sku"))).alias("sku")

    def sale(channel: str, sold: Column, quantity: str, money: str, date: Column) -> list[Column]:
        counts = sold & (F.col(quantity) > 0) & (F.col(money) > 0)
        return [F.when(counts, value).alias(f"{channel}_{name}") for name, value in
                (("units", F.col(quantity)), ("money", F.col(money)), ("last_sold", date))]

    rows = (scanned.select(sku, "style", "size", "category", "asin",
                           *sale("marketplace", is_shipped(F.col("status")), "qty", "amount", parse_mdy(F.col("order_date"))))
            .unionByName(clean_intl.select(sku, "style", "size"), allowMissingColumns=True)
            .unionByName(international_sales.select(sku, *sale("international", F.lit(True), "quantity", "revenue", F.col("date"))),
                         allowMissingColumns=True))
    attributes = [F.mode(c, True).alias(c) for c in ("style", "size", "category", "asin")]
    sales = [column for c in ("marketplace", "international") for column in (
        F.coalesce(F.sum(f"{c}_units"), F.lit(0.0)).alias(f"{c}_units"), (F.sum(f"{c}_money") / F.sum(f"{c}_units")).alias(f"{c}_price"),
        F.max(f"{c}_last_sold").alias(f"{c}_last_sold"))]
    return rows.where(F.col("sku") != "").groupBy("sku").agg(*attributes, *sales)
