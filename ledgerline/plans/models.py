"""Revenue-model jobs: inputs, feature selection, split, training, scoring, metrics.

Models are saved below ``{shared folder}/ledgerline/models/{input fingerprint}``
unless a folder is given, so the scoring jobs find the model trained on the
same input.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.models import features as FE
from ledgerline.models import training as T
from ledgerline.models.metrics import r2_intervals
from ledgerline.models.metrics import regression_metrics as _metrics
from ledgerline.plans import frames
from ledgerline.plans.sql_views import SALES_DETAIL_SQL
from ledgerline.sinks.tables import ReportTables
from ledgerline.sources.report_tables import table_path
from ledgerline.workspace import path_fingerprint, saved, shared_dir

_TRAINING_SQL = f"""
SELECT date, sku, category, size, quantity, amount, status, fulfilment, b2b
FROM ({SALES_DETAIL_SQL}) s WHERE quantity > 0 AND amount > 0
"""

TRAINING_ROWS_SQL = _TRAINING_SQL

CATEGORY_MEAN_AMOUNT_SQL = f"SELECT category, avg(amount) AS mean_amount FROM ({_TRAINING_SQL}) t GROUP BY category"

ENGINEER_FEATURES_SQL = f"""
SELECT *,
  CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, CAST(day(date) AS INTEGER) AS day_of_month,
  CAST(month(date) AS INTEGER) AS month,
  CASE WHEN isodow(date) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
  CASE category WHEN 'kurta' THEN 1 WHEN 'Set' THEN 2 WHEN 'Western Dress' THEN 3 WHEN 'Top' THEN 4
                WHEN 'Blouse' THEN 5 ELSE 0 END AS category_encoded,
  CASE size WHEN 'S' THEN 1 WHEN 'M' THEN 2 WHEN 'L' THEN 3 WHEN 'XL' THEN 4 WHEN 'XXL' THEN 5
            WHEN '3XL' THEN 6 WHEN 'Free' THEN 7 ELSE 0 END AS size_encoded,
  CAST(b2b AS INTEGER) AS b2b_encoded,
  CASE WHEN fulfilment IS NOT DISTINCT FROM 'Amazon' THEN 1 ELSE 0 END AS fulfilment_encoded
FROM ({_TRAINING_SQL}) t
"""

TARGET_ENCODE_CATEGORY_SQL = f"""
SELECT f.*, m.mean_amount AS category_target_enc
FROM ({ENGINEER_FEATURES_SQL}) f LEFT JOIN ({CATEGORY_MEAN_AMOUNT_SQL}) m ON f.category IS NOT DISTINCT FROM m.category
"""

BOOSTED_MODEL_INPUTS_SQL = (
    "SELECT " + ", ".join(FE.BOOSTED_FEATURES) + ", amount, ln(1 + amount) AS label "
    f"FROM ({TARGET_ENCODE_CATEGORY_SQL}) e WHERE amount IS NOT NULL AND "
    + " AND ".join(f"{f} IS NOT NULL" for f in FE.BOOSTED_FEATURES)
)


def _cardinality_sql(model: str, features, source: str) -> str:
    complete = " AND ".join(f"{f} IS NOT NULL" for f in features)
    parts = [f"SELECT '{model}' AS model, '{f}' AS feature, count(DISTINCT {f}) AS distinct_values "
             f"FROM ({source}) s WHERE amount IS NOT NULL AND {complete}" for f in features]
    return " UNION ALL ".join(parts)


FEATURE_CARDINALITY_SQL = (
    _cardinality_sql("linear", FE.LINEAR_FEATURES, ENGINEER_FEATURES_SQL) + " UNION ALL "
    + _cardinality_sql("boosted", FE.BOOSTED_FEATURES, TARGET_ENCODE_CATEGORY_SQL)
)

_POSITIONS = " UNION ALL ".join(
    [f"SELECT 'linear' AS model, '{f}' AS feature, {i + 1} AS position" for i, f in enumerate(FE.LINEAR_FEATURES)]
    + [f"SELECT 'boosted', '{f}', {i + 1}" for i, f in enumerate(FE.BOOSTED_FEATURES)])

DROP_CONSTANT_FEATURES_SQL = f"""
SELECT c.model, c.feature, CAST(p.position AS INTEGER) AS position, c.distinct_values > 1 AS kept
FROM ({FEATURE_CARDINALITY_SQL}) c JOIN ({_POSITIONS}) p ON c.model = p.model AND c.feature = p.feature
"""


def _detail(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    return frames.sales_detail_rows(spark, source_dir, database)


def model_store(spark: SparkSession, source_dir: str, model_root: str | None = None,
                database: str | None = None) -> T.ModelStore:
    """The model folder for models trained on ``source_dir``'s marketplace report, or on the loaded sales_detail."""
    if model_root is None:
        loaded = ReportTables(spark, database).location("sales_detail") if database else None
        fp = path_fingerprint(spark, loaded or table_path(source_dir, "market_report"))
        model_root = f"{shared_dir(spark)}/ledgerline/models/{fp}"
    return T.ModelStore(spark, model_root)


def training_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return FE.training_rows(_detail(spark, source_dir))


def engineer_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return FE.engineer_features(FE.training_rows(_detail(spark, source_dir)))


def category_mean_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    return FE.category_mean_amount(FE.training_rows(_detail(spark, source_dir)))


def target_encode_category(spark: SparkSession, source_dir: str) -> DataFrame:
    training = FE.training_rows(_detail(spark, source_dir))
    return FE.target_encode_category(FE.engineer_features(training), training)


_MODELS = {"linear": FE.LINEAR_FEATURES, "boosted": FE.BOOSTED_FEATURES}


def feature_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    return FE.feature_cardinality(target_encode_category(spark, source_dir), _MODELS)


def drop_constant_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return FE.kept_features(target_encode_category(spark, source_dir), _MODELS)


def boosted_model_inputs(spark: SparkSession, source_dir: str) -> DataFrame:
    rows, _ = T.boosted_inputs(_detail(spark, source_dir))
    return rows.drop("split")


def train_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    rows, _ = T.boosted_inputs(_detail(spark, source_dir))
    return rows


def train_boosted_revenue_model(spark: SparkSession, source_dir: str, model_root: str | None = None,
                                run_time: _dt.datetime | None = None,
                                params: T.BoostedParams = T.BoostedParams(),
                                database: str | None = None) -> DataFrame:
    """Train, evaluate and save the boosted model; return its metrics row.

    With a database the training rows come from the sales_detail table loaded there.
    """
    run_time = run_time or _dt.datetime.now()
    trained = T.train_boosted(_detail(spark, source_dir, database),
                              model_store(spark, source_dir, model_root, database), run_time, params)
    return trained.metrics


def train_linear_revenue_model(spark: SparkSession, source_dir: str, model_root: str | None = None,
                               run_time: _dt.datetime | None = None,
                               database: str | None = None) -> DataFrame:
    """Train, evaluate and save the linear model; return its metrics row.

    With a database the training rows come from the sales_detail table loaded there.
    """
    run_time = run_time or _dt.datetime.now()
    trained = T.train_linear(_detail(spark, source_dir, database),
                             model_store(spark, source_dir, model_root, database), run_time)
    return trained.metrics


def linear_model_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Intercept and coefficient of each kept feature of the linear model."""
    trained = T.train_linear(_detail(spark, source_dir), None, _dt.datetime.now())
    return spark.createDataFrame(T.linear_coefficients(trained.model), "term string, coefficient double")


def saved_boosted_model(spark: SparkSession, source_dir: str, model_dir: str | None = None,
                        train_if_missing: bool = True):
    """(model, category means, split rows) saved for this input; trains one first when none is saved.

    The split rows are there only after a training, which has just written them; else None.
    """
    store, rows = model_store(spark, source_dir), None
    if model_dir is None:
        model_dir = store.latest(T.BOOSTED_PREFIX)
        if model_dir is None:
            if not train_if_missing:
                raise FileNotFoundError(f"no saved boosted model in {store.root}")
            trained = T.train_boosted(_detail(spark, source_dir), store, _dt.datetime.now())
            model_dir, rows = trained.model_dir, trained.split_rows
    return *store.load(model_dir), rows


def _score_split_rows(spark: SparkSession, source_dir: str, model_dir: str | None,
                      train_if_missing: bool) -> DataFrame:
    """Scoring reads the rows twice, so the raw lines are turned into them once and the rows saved."""
    model, means, rows = saved_boosted_model(spark, source_dir, model_dir, train_if_missing)
    if rows is None:
        rows = saved(T.boosted_inputs(_detail(spark, source_dir), means)[0], "split-rows")
    return T.score_boosted(model, rows).select("split", "amount", "prediction")


def score_sales_lines(spark: SparkSession, source_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every model input row with its split and the saved boosted model's predicted amount."""
    return _score_split_rows(spark, source_dir, model_dir, train_if_missing=True)


def rescore_saved_model(spark: SparkSession, source_dir: str, model_dir: str | None = None) -> DataFrame:
    """Reload the saved model and its category means and score the split rows again.

    Fails when no model has been saved for this input.
    """
    return _score_split_rows(spark, source_dir, model_dir, train_if_missing=False)


def regression_metrics(spark: SparkSession, source_dir: str, model_dir: str | None = None) -> DataFrame:
    """MSE and R² per split of the saved boosted model's predictions."""
    return _metrics(score_sales_lines(spark, source_dir, model_dir))


def regression_metric_intervals(spark: SparkSession, source_dir: str, model_dir: str | None = None) -> DataFrame:
    """R² per split of the saved boosted model's predictions, with the interval that resampled lines give."""
    return r2_intervals(score_sales_lines(spark, source_dir, model_dir))


def score_new_lines(spark: SparkSession, source_dir: str, model_dir: str | None = None) -> DataFrame:
    """Predicted amount of every dated sales_detail line with a known b2b flag.

    A line whose category has no saved mean, or with another feature missing, gets NULL.
    """
    model, means, _ = saved_boosted_model(spark, source_dir, model_dir)
    lines = _detail(spark, source_dir).where(F.col("date").isNotNull() & F.col("b2b").isNotNull())
    featured = FE.join_category_means(FE.engineer_features(lines), means)
    return T.score_boosted(model, featured).select("order_id", "sku", "date", "prediction")
