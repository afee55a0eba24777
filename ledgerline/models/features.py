"""Model inputs: training rows, calendar and coded features, category target encoding.

Everything is a column expression or a group-by on the category, so feature
building is one narrow stage plus one small aggregate; the category means are
one row per category text and are broadcast into the join after a size check.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.functions.codes import CATEGORY_CODES, SIZE_CODES, code_of
from ledgerline.operators.joins import bounded_broadcast
from ledgerline.workspace import ensure_checkpoint_dir

# Features of the linear model, in model order.
LINEAR_FEATURES = ("day_of_week", "day_of_month", "month", "is_weekend", "category_encoded",
                   "size_encoded", "b2b_encoded", "fulfilment_encoded", "quantity")
# Features of the boosted model, in model order: the category enters as its mean amount.
BOOSTED_FEATURES = ("day_of_week", "day_of_month", "month", "is_weekend", "size_encoded",
                    "b2b_encoded", "fulfilment_encoded", "quantity", "category_target_enc")
# These come from the date, so they are NULL together: testing one of them reads the date once, not three times.
DATE_FEATURES = ("day_of_month", "day_of_week", "month")
INT_FEATURES = ("day_of_week", "day_of_month", "month", "is_weekend", "category_encoded",
                "size_encoded", "b2b_encoded", "fulfilment_encoded")
TARGET = "amount"
# The most category means that may be broadcast; beyond it the join shuffles.
MAX_BROADCAST_CATEGORIES = 100_000
FULFILLED_BY_MARKETPLACE = "Amazon"


def training_rows(detail: DataFrame) -> DataFrame:
    """sales_detail lines with positive quantity and amount (NULL fails), without order_id."""
    return (detail.where((F.col("quantity") > 0) & (F.col("amount") > 0))
            .select("date", "sku", "category", "size", "quantity", "amount", "status",
                    "fulfilment", "b2b"))


def engineer_features(rows: DataFrame) -> DataFrame:
    """Add calendar features (Monday = 0) and the integer codes of category, size, b2b, fulfilment."""
    weekday = F.weekday("date")
    return rows.withColumns({
        "day_of_week": weekday.cast("int"),
        "day_of_month": F.dayofmonth("date").cast("int"),
        "month": F.month("date").cast("int"),
        "is_weekend": F.when(weekday.isin(5, 6), F.lit(1)).otherwise(F.lit(0)).cast("int"),
        "category_encoded": code_of(F.col("category"), CATEGORY_CODES),
        "size_encoded": code_of(F.col("size"), SIZE_CODES),
        "b2b_encoded": F.col("b2b").cast("int"),
        "fulfilment_encoded": F.col("fulfilment").eqNullSafe(FULFILLED_BY_MARKETPLACE).cast("int"),
    })


def category_mean_amount(training: DataFrame) -> DataFrame:
    """Mean amount per category over all training rows; a missing mean takes the mean of means.

    The fallback window spans the grouped result only: one row per category text.
    """
    means = training.groupBy("category").agg(F.avg(TARGET).alias("mean_amount"))
    fallback = F.avg("mean_amount").over(Window.partitionBy())
    return means.select("category", F.coalesce(F.col("mean_amount"), fallback).alias("mean_amount"))


def fitted_means(training: DataFrame) -> DataFrame:
    """The category means, computed once and kept in the checkpoint folder: they are counted, joined and saved."""
    ensure_checkpoint_dir(training.sparkSession)
    return category_mean_amount(training).checkpoint(eager=True)


def join_category_means(features: DataFrame, means: DataFrame,
                        max_broadcast: int = MAX_BROADCAST_CATEGORIES) -> DataFrame:
    """Add ``category_target_enc`` from ``means``; a category without a mean gives NULL.

    The means are broadcast only after counting them; a larger table is joined
    with a shuffle instead.
    """
    small = means.select(F.col("category").alias("_mean_category"),
                         F.col("mean_amount").alias("category_target_enc"))
    side = bounded_broadcast(small, limit=max_broadcast)
    joined = features.join(side, features["category"].eqNullSafe(side["_mean_category"]), "left")
    return joined.select(*features.columns, "category_target_enc")


def cross_fitted_encoding(features: DataFrame, folds: int = 5) -> DataFrame:
    """Add ``category_target_enc``: the mean amount of the row's category in the other folds.

    So no row's encoding depends on its own amount.  The fold comes from a hash of the other columns.  A category
    that no other fold has takes the mean of the means there.  The tables joined have a row per category and fold.
    """
    ensure_checkpoint_dir(features.sparkSession)
    fold = F.pmod(F.xxhash64(*(c for c in features.columns if c != TARGET)), F.lit(folds)).cast("int")
    rows = features.withColumn("_fold", fold)
    sums = rows.groupBy("category", "_fold").agg(F.sum(TARGET).alias("total"), F.count(TARGET).alias("n"))
    means = (sums.withColumn("own", F.explode(F.array(*map(F.lit, range(folds))))).where("own != _fold")
             .groupBy("category", "own").agg((F.sum("total") / F.sum("n")).alias("mean")).checkpoint())
    general = means.groupBy("own").agg(F.avg("mean").alias("general")).withColumnRenamed("own", "_fold")
    side = bounded_broadcast(means.withColumnRenamed("category", "_category"), limit=folds * MAX_BROADCAST_CATEGORIES)
    joined = rows.join(side, rows["category"].eqNullSafe(side["_category"]) & (rows["_fold"] == side["own"]), "left")
    return joined.join(F.broadcast(general), "_fold", "left").select(*features.columns, F.coalesce("mean", "general").alias("category_target_enc"))


def target_encode_category(features: DataFrame, training: DataFrame) -> DataFrame:
    """engineer_features rows with the category mean amount of all training rows attached."""
    return join_category_means(features, fitted_means(training))


def complete_rows(df: DataFrame, features) -> DataFrame:
    """Rows with none of ``features`` nor the target NULL."""
    return df.where(_complete(features))


def _complete(features) -> Column:
    """True where neither a feature nor the target is NULL."""
    dated = [f for f in DATE_FEATURES if f in features][:1]
    return reduce(and_, (F.col(c).isNotNull() for c in (TARGET, *dated, *(f for f in features if f not in DATE_FEATURES))))


def feature_cardinality(df: DataFrame, models: dict) -> DataFrame:
    """Distinct values of each model's features over the rows that are complete for it, in one pass.

    The features are unpivoted to (model, feature, value) and grouped twice.  Most
    features have a handful of values, so map-side combining shrinks the data
    to a few rows per task before the shuffle, where ``count(DISTINCT)`` over
    all columns would expand every row as often.
    """
    pairs = [F.when(_complete(features), F.struct(F.lit(m).alias("model"), F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")))
             for m, features in models.items() for f in features]
    counts = (df.select(F.explode(F.array(*pairs)).alias("p")).where(F.col("p").isNotNull()).select("p.*")
              .groupBy("model", "feature", "value").agg(F.lit(1).alias("one"))
              .groupBy("model", "feature").agg(F.count("*").alias("distinct_values")))
    every = df.sparkSession.createDataFrame([(m, f) for m, features in models.items() for f in features], "model string, feature string")
    return F.broadcast(every).join(counts, ["model", "feature"], "left").select("model", "feature", F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"))


def kept_features(df: DataFrame, models: dict) -> DataFrame:
    """Each model's features, their position, and whether they vary over the rows that are complete for it."""
    varies = {(m, f): (F.min(F.when(_complete(features), F.col(f))) < F.max(F.when(_complete(features), F.col(f))))
              for m, features in models.items() for f in features}
    row = df.agg(*(v.alias(f"{m}.{f}") for (m, f), v in varies.items()))
    return row.select(F.inline(F.array(*(
        F.struct(F.lit(m).alias("model"), F.lit(f).alias("feature"), F.lit(k + 1).alias("position"),
                 F.coalesce(F.col(f"`{m}.{f}`"), F.lit(False)).alias("kept"))
        for m, features in models.items() for k, f in enumerate(features)))))


def varying_features(df: DataFrame, features) -> list[str]:
    """Features with more than one value in ``df``, in model order; fails when none varies."""
    varies = df.agg(*[(F.min(f) < F.max(f)).alias(f) for f in features]).first()
    kept = [f for f in features if varies[f]]
    if not kept:
        raise ValueError("no feature of the model has more than one value")
    return kept


def with_log_label(df: DataFrame) -> DataFrame:
    """Add ``label`` = ln(1 + amount), the boosted model's target."""
    return df.withColumn("label", F.log1p(TARGET))
