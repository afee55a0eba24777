"""Analyses over the loaded sales tables: baskets, customer accounts and a revenue forecast."""

from __future__ import annotations

import datetime as _dt
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

FORECAST_DAYS = 28
# Weeks of the same weekday whose median is the forecast.
FORECAST_WEEKS = 8


def order_items(detail: DataFrame) -> DataFrame:
    """The distinct (order_id, sku) of sales_detail, lines without either left out."""
    return detail.where(F.col("order_id").isNotNull() & F.col("sku").isNotNull()).select("order_id", "sku").distinct()


def skus_bought_together(items: DataFrame) -> DataFrame:
    """Pairs of SKUs that orders hold together, with their orders and lift over chance.

    ``items`` (see :func:`order_items`) is read three times, so it should be a written table.
    Orders are joined with themselves by id: the pairs of a large order are spread and spilled
    like any join's, and counted before they are shuffled.
    """
    orders = items.agg(F.count_distinct("order_id")).first()[0]
    pairs = (items.withColumnRenamed("sku", "sku_a").join(items.withColumnRenamed("sku", "sku_b"), "order_id")
             .where(F.col("sku_a") < F.col("sku_b"))
             .groupBy("sku_a", "sku_b").agg(F.count("*").alias("orders")))
    held = items.groupBy("sku").agg(F.count("*").alias("held"))
    return (pairs.join(held.toDF("sku_a", "_a"), "sku_a").join(held.toDF("sku_b", "_b"), "sku_b")
            .select("sku_a", "sku_b", "orders",
                    (F.col("orders") * F.lit(float(orders)) / (F.col("_a").cast("double") * F.col("_b"))).alias("lift")))


def account_name(name: str | None) -> str | None:
    """A customer name without accents, case and extra white space; None when nothing is left."""
    if name is None:
        return None
    letters = (c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
    return " ".join("".join(letters).lower().split()) or None


@F.pandas_udf(T.StringType())
def _account(names: pd.Series) -> pd.Series:
    return names.map(account_name)


def unify_customer_names(sales: DataFrame) -> DataFrame:
    """One row per customer account of international_sales, its spelling variants merged.

    Sales are summed per exact name first, so names are normalised once each.  Names that are
    NULL or blank form the NULL account.
    """
    names = sales.groupBy("customer").agg(
        F.count("*").alias("_rows"), F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    usual = F.min_by("customer", F.struct(-F.col("_rows"), F.col("customer")))
    return (names.withColumn("account", _account("customer")).groupBy("account")
            .agg(usual.alias("customer"), F.count("customer").alias("spellings"),
                 F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity"),
                 F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
            .withColumn("customer", F.when(F.col("account").isNotNull(), F.col("customer"))))


def customer_retention(sales: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: how many customer accounts buy, and for how much.

    Accounts are those of :func:`unify_customer_names`; rows without one are left out.
    """
    month = F.trunc("date", "month").cast("date").alias("month")
    months = (sales.groupBy("customer", month).agg(F.sum("revenue").alias("revenue"))
              .withColumn("account", _account("customer")).where(F.col("account").isNotNull())
              .groupBy("account", "month").agg(F.sum("revenue").alias("revenue"))
              .withColumn("cohort", F.min("month").over(Window.partitionBy("account"))))
    since = F.months_between("month", "cohort").cast("int").alias("months_since")
    active = months.groupBy("cohort", since).agg(F.count("*").alias("active"), F.sum("revenue").alias("revenue"))
    # Every account of a cohort buys in its first month.
    customers = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return active.select("cohort", "months_since", customers.alias("customers"), "active",
                         (F.col("active") / customers).alias("retention"), "revenue")


def forecast_category_revenue(daily: DataFrame, first: _dt.date, days: int = FORECAST_DAYS,
                              weeks: int = FORECAST_WEEKS) -> DataFrame:
    """Revenue per category and day from ``first`` on, forecast from earlier days, beside the real one.

    The forecast is the median revenue of the same weekday in the last ``weeks`` weeks before
    ``first``; a day without sales counts as 0.
    """
    sold = daily.select("category", "date", "total_revenue")
    past = sold.where(F.col("date") < F.lit(first))
    horizon = past.select("category").distinct().select("category", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_day"))
    # The same weekday, 1 to ``weeks`` weeks before the first week of the horizon.
    back = F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("_week")
    seen = (horizon.select("category", "_day", back)
            .withColumn("date", F.date_add(F.lit(first), F.col("_day") % 7 - 7 * F.col("_week")))
            .join(past, ["category", "date"], "left"))
    forecast = seen.groupBy("category", "_day").agg(
        F.greatest(F.lit(0.0), F.median(F.coalesce("total_revenue", F.lit(0.0)))).alias("forecast"))
    return (forecast.withColumn("date", F.date_add(F.lit(first), F.col("_day"))).join(sold, ["category", "date"], "left")
            .select("category", "date", F.coalesce("total_revenue", F.lit(0.0)).alias("revenue"), "forecast"))
