"""Fitting, saving, loading and scoring the revenue models with MLlib.

Boosted model: gradient-boosted regression trees on ln(1 + amount), the
category entering as its mean amount.  Linear model: least squares on raw
amount.  Both are ``PipelineModel``s of stock stages, so a saved model loads
without this package; the boosted model's
category means are saved beside it as a Parquet table.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.models.features import (
    BOOSTED_FEATURES,
    LINEAR_FEATURES,
    TARGET,
    complete_rows,
    cross_fitted_encoding,
    engineer_features,
    fitted_means,
    join_category_means,
    training_rows,
    varying_features,
    with_log_label,
)
from ledgerline.models.metrics import metrics_row, regression_metrics
from ledgerline.models.split import train_test_split
from ledgerline.operators.joins import bounded_broadcast
from ledgerline.workspace import ensure_checkpoint_dir, list_subdirs, path_exists, saved

# Partitions of the rows a model is fitted on; larger inputs want more.
TRAINING_PARTITIONS = 8
# Points that rows with equal features become in tree training.
SAMPLED_PARTS = 2
# The most scored feature combinations that may be broadcast, about 100 bytes each.
MAX_BROADCAST_SCORES = 500_000
BOOSTED_PREFIX = "revenue_boosted_model_"
LINEAR_PREFIX = "revenue_linear_model_"
METRICS_SCHEMA = T.StructType([
    T.StructField("train_mse", T.DoubleType()), T.StructField("test_mse", T.DoubleType()),
    T.StructField("train_r2", T.DoubleType()), T.StructField("test_r2", T.DoubleType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("model_type", T.StringType()), T.StructField("target_transform", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])


@dataclass(frozen=True)
class BoostedParams:
    """Tree-ensemble settings.  ``learning_rate`` is the shrinkage of a second-order
    booster; Spark fits each tree to twice the residual of squared error, so its
    ``stepSize`` is half of it.  ``max_bins`` plays the part of histogram bins."""
    trees: int = 200
    max_depth: int = 6
    learning_rate: float = 0.1
    row_sample: float = 0.8
    feature_sample: float = 0.8
    max_bins: int = 256
    seed: int = 42


def stamp(run_time: _dt.datetime) -> str:
    return run_time.strftime("%Y%m%d_%H%M%S")


def boosted_inputs(detail: DataFrame, means: DataFrame | None = None,
                   encode_from: str = "all") -> tuple[DataFrame, DataFrame]:
    """(model input rows with label and split, category means) from sales_detail rows.

    The split hashes the training rows as they were reported, before the means are
    joined: sums of doubles differ in their last digits with the partitioning, and
    the split must not.  Unless saved ``means`` are given they are fitted, before
    completeness filtering, on ``all`` training rows or on the ``train`` rows only.  With ``folds`` the
    test rows take the means of the train rows, and each train row those of other train rows.
    """
    training = train_test_split(training_rows(detail))
    if means is None:
        means = fitted_means(training if encode_from == "all" else training.where("split = 'train'"))
    featured = engineer_features(training)
    if encode_from == "folds":
        encoded = (cross_fitted_encoding(featured.where("split = 'train'"))
                   .unionByName(join_category_means(featured.where("split = 'test'"), means)))
    else:
        encoded = join_category_means(featured, means)
    rows = complete_rows(encoded, BOOSTED_FEATURES).select(*BOOSTED_FEATURES, TARGET, "split")
    return with_log_label(rows), means


def linear_inputs(detail: DataFrame) -> DataFrame:
    """Complete linear-model rows (features and amount) from sales_detail rows."""
    rows = engineer_features(training_rows(detail))
    return complete_rows(rows, LINEAR_FEATURES).select(*LINEAR_FEATURES, TARGET)


def spread(df: DataFrame, partitions: int = TRAINING_PARTITIONS) -> DataFrame:
    """Deal rows to ``partitions`` by their values, in a fixed order within each.

    Tree training samples rows by partition, so the fitted model follows from the
    rows and this number alone, not from the input's files or the cluster's size.
    The category mean counts without its last digits, which summation order changes.
    """
    keys = [F.round(c, 4) if c == "category_target_enc" else F.col(c) for c in df.columns if c not in ("label", "low", "high")]
    return df.repartition(partitions, *keys).sortWithinPartitions(*keys)


def weighted_points(rows: DataFrame, features) -> DataFrame:
    """One row for each combination of feature values in ``rows``: its mean label, and its number of rows as ``weight``.

    Squared error splits these points exactly as it splits the rows, while their number follows from the values
    that the features can take, not from the number of rows.  Each combination has up to SAMPLED_PARTS points, dealt
    by amount, which row sampling takes or leaves apart.  ``low`` and ``high`` are the least and the largest label.
    """
    part = F.pmod(F.xxhash64(TARGET), F.lit(SAMPLED_PARTS)).alias("part")
    return rows.groupBy(*features, part).agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"),
                                             F.min("label").alias("low"), F.max("label").alias("high"))


def _assembler(features) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")


def fit_boosted(train: DataFrame, features, params: BoostedParams = BoostedParams()) -> PipelineModel:
    """Fit the boosted pipeline on ``train`` rows (label = ln(1 + amount)).

    The sum of many trees may leave the range of the labels that they learned from, and its
    exponential then misses by far.  The pipeline's last stage holds the score within that range.
    """
    ensure_checkpoint_dir(train.sparkSession)
    points = spread(weighted_points(train, features)).checkpoint(eager=True)
    low, high = points.agg(F.min("low"), F.max("high")).first()
    within = SQLTransformer(statement=f"SELECT * EXCEPT (tree_sum), greatest({low!r}D, least({high!r}D, tree_sum)) AS score FROM __THIS__")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", weightCol="weight", predictionCol="tree_sum",
                       maxIter=params.trees, maxDepth=params.max_depth,
                       stepSize=params.learning_rate / 2.0, subsamplingRate=params.row_sample,
                       featureSubsetStrategy=str(params.feature_sample), maxBins=params.max_bins,
                       seed=params.seed, checkpointInterval=10, cacheNodeIds=False)
    return Pipeline(stages=[_assembler(features), gbt, within]).fit(points)


def fit_linear(train: DataFrame, features, reg_param: float = 0.0) -> PipelineModel:
    """Fit least squares with intercept of amount on ``features`` (normal equations)."""
    lr = LinearRegression(featuresCol="features", labelCol=TARGET, predictionCol="prediction",
                          fitIntercept=True, solver="normal", regParam=reg_param,
                          standardization=False)
    return Pipeline(stages=[_assembler(features), lr]).fit(train)


def score_boosted(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``prediction`` = exp(score) - 1 on the money scale; NULL when a feature is NULL.

    Rows with equal features have equal predictions, so the trees are walked once for each combination
    of feature values.  Their number follows from those values, not from the number of rows, so they are
    kept in the checkpoint folder and, unless they are very many, broadcast: the rows are not exchanged.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    features = model.stages[0].getInputCols()
    values = rows.select(*features).distinct().checkpoint(eager=True)
    scored = model.transform(values.where(reduce(and_, (F.col(f).isNotNull() for f in features))))
    scored = scored.select(*(F.col(f).alias(f"_{f}") for f in features), F.expm1("score").alias("prediction"))
    scored = bounded_broadcast(scored, rows=values.count(), limit=MAX_BROADCAST_SCORES)
    same = reduce(and_, (F.col(f) == F.col(f"_{f}") for f in features))
    return rows.join(scored, same, "left").select(*rows.columns, "prediction")


def score_linear(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).drop("features")


class ModelStore:
    """Saved models below one folder: ``{prefix}{YYYYMMDD_HHMMSS}/`` with the fitted
    pipeline in ``model/``, the category means in ``category_means/`` (boosted
    model) and ``{prefix}metrics_{stamp}.json`` beside the model folder.  The metrics
    are written last: a model without them was cut short and is not used."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def model_dir(self, prefix: str, ts: str) -> str:
        return f"{self.root}/{prefix}{ts}"

    def metrics_path(self, prefix: str, ts: str) -> str:
        return f"{self.root}/{prefix}metrics_{ts}.json"

    def check_free(self, prefix: str, ts: str) -> None:
        """Fail, before any fitting, when a model of this kind and time exists."""
        for path in (self.model_dir(prefix, ts), self.metrics_path(prefix, ts)):
            if path_exists(self.spark, path):
                raise FileExistsError(f"a model stamped {ts} already exists at {path}")

    def save(self, prefix: str, ts: str, model: PipelineModel, metrics: DataFrame,
             means: DataFrame | None = None) -> str:
        target = self.model_dir(prefix, ts)
        self.check_free(prefix, ts)
        if means is not None:
            means.coalesce(1).write.mode("errorifexists").parquet(f"{target}/category_means")
        model.write().save(f"{target}/model")
        metrics.coalesce(1).write.mode("errorifexists").json(self.metrics_path(prefix, ts))
        return target

    def latest(self, prefix: str) -> str | None:
        done = [d for d in list_subdirs(self.spark, self.root)
                if d.startswith(prefix) and "metrics" not in d
                and path_exists(self.spark, f"{self.metrics_path(prefix, d.removeprefix(prefix))}/_SUCCESS")]
        return f"{self.root}/{max(done)}" if done else None

    def load(self, model_dir: str) -> tuple[PipelineModel, DataFrame | None]:
        if not path_exists(self.spark, f"{model_dir}/model/metadata"):
            raise FileNotFoundError(f"no saved model at {model_dir}")
        model = PipelineModel.load(f"{model_dir}/model")
        means_path = f"{model_dir}/category_means"
        means = self.spark.read.parquet(means_path) if path_exists(self.spark, means_path) else None
        if means is None and "category_target_enc" in model.stages[0].getInputCols():
            raise FileNotFoundError(f"the model at {model_dir} was saved without its category means")
        return model, means


@dataclass
class TrainedModel:
    model: PipelineModel
    features: list
    means: DataFrame | None
    metrics: DataFrame
    split_rows: DataFrame
    model_dir: str | None


def _metrics_frame(spark: SparkSession, values: dict, features, model_type: str,
                   transform: str, run_time: _dt.datetime) -> DataFrame:
    row = (values.get("train_mse"), values.get("test_mse"), values.get("train_r2"),
           values.get("test_r2"), list(features), model_type, transform, run_time)
    return spark.createDataFrame([row], METRICS_SCHEMA)


def train_boosted(detail: DataFrame, store: ModelStore | None, run_time: _dt.datetime,
                  params: BoostedParams = BoostedParams(), encode_from: str = "all") -> TrainedModel:
    """Build inputs, drop constant features, split, fit, score and save the boosted model.

    ``encode_from="all"`` fits the category means on every training row before
    the split, so test labels take part in the encoding (the established
    behaviour).  ``"train"`` splits the training rows first and fits the means
    on the train rows only; the saved means are then free of test labels.  ``"folds"``
    moreover keeps each train row's own amount out of its encoding.
    """
    spark = detail.sparkSession
    ensure_checkpoint_dir(spark)
    if encode_from not in ("all", "train", "folds"):
        raise ValueError(f"encode_from must be 'all', 'train' or 'folds', not {encode_from!r}")
    if store:
        store.check_free(BOOSTED_PREFIX, stamp(run_time))
    inputs, means = boosted_inputs(detail, encode_from=encode_from)
    split = saved(inputs, "split-rows")  # columns: each later step reads only what it needs
    features = varying_features(split, BOOSTED_FEATURES)
    model = fit_boosted(split.where(F.col("split") == "train"), features, params)
    scored = score_boosted(model, split)
    values = metrics_row(regression_metrics(scored))
    metrics = _metrics_frame(spark, values, features, "GBTRegressor", "log1p", run_time)
    target = store.save(BOOSTED_PREFIX, stamp(run_time), model, metrics, means) if store else None
    return TrainedModel(model, features, means, metrics, split, target)


def train_linear(detail: DataFrame, store: ModelStore | None, run_time: _dt.datetime,
                 seed: int = 42, reg_param: float = 0.0) -> TrainedModel:
    """Build inputs, drop constant features, split, fit, score and save the linear model."""
    spark = detail.sparkSession
    ensure_checkpoint_dir(spark)
    if store:
        store.check_free(LINEAR_PREFIX, stamp(run_time))
    split = spread(train_test_split(linear_inputs(detail), seed=seed)).checkpoint(eager=True)
    features = varying_features(split, LINEAR_FEATURES)
    model = fit_linear(split.where(F.col("split") == "train"), features, reg_param)
    scored = score_linear(model, split)
    values = metrics_row(regression_metrics(scored))
    metrics = _metrics_frame(spark, values, features, "LinearRegression", "none", run_time)
    target = store.save(LINEAR_PREFIX, stamp(run_time), model, metrics) if store else None
    return TrainedModel(model, features, None, metrics, split, target)


def linear_coefficients(model: PipelineModel) -> list[tuple[str, float]]:
    """(term, coefficient) pairs of a fitted linear pipeline, intercept first."""
    lr = model.stages[-1]
    names = model.stages[0].getInputCols()
    return [("intercept", float(lr.intercept))] + [(n, float(c)) for n, c in zip(names, lr.coefficients)]
