"""Model inputs against reference SQL; split, fit, save/load and metric properties."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_mdy
from ledgerline.models import features as FE
from ledgerline.models import metrics
from ledgerline.models import training as T
from ledgerline.models.metrics import r2_intervals, regression_metrics
from ledgerline.models.split import train_test_split
from ledgerline.plans import models as P
from tests.support import assert_matches_sql, assert_same_rows, duck_rows

CASES = [
    (P.training_rows, P.TRAINING_ROWS_SQL),
    (P.engineer_features, P.ENGINEER_FEATURES_SQL),
    (P.category_mean_amount, P.CATEGORY_MEAN_AMOUNT_SQL),
    (P.target_encode_category, P.TARGET_ENCODE_CATEGORY_SQL),
    (P.boosted_model_inputs, P.BOOSTED_MODEL_INPUTS_SQL),
    (P.feature_cardinality, P.FEATURE_CARDINALITY_SQL),
    (P.drop_constant_features, P.DROP_CONSTANT_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_model_inputs_match_reference_sql(spark, request, which, job, sql):
    sf_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, sf_dir), sql, sf_dir)


def test_split_is_reproducible_disjoint_and_about_a_fifth(spark, sf_mid):
    detail = P._detail(spark, sf_mid)
    # The last digits of a category mean follow the partitioning, so it is left out of the comparison.
    splits = [T.boosted_inputs(detail.repartition(n))[0].drop("category_target_enc").cache() for n in (1, 3, 16, 37)]
    for other in splits[1:]:
        assert splits[0].exceptAll(other).count() == 0 and other.exceptAll(splits[0]).count() == 0
    n = splits[0].count()
    test = splits[0].where("split = 'test'").count()
    assert abs(test - 0.2 * n) <= 4 * math.sqrt(n) + 1
    assert set(r[0] for r in splits[0].select("split").distinct().collect()) == {"train", "test"}


def _planted(spark, n=4000):
    # Made-up rows for the test: a known linear label over the model's features.
    df = spark.range(n).select(
        (F.col("id") % 7).cast("int").alias("day_of_week"),
        (F.col("id") % 28 + 1).cast("int").alias("day_of_month"),
        (F.col("id") % 12 + 1).cast("int").alias("month"),
        F.when(F.col("id") % 7 >= 5, 1).otherwise(0).cast("int").alias("is_weekend"),
        (F.col("id") % 6).cast("int").alias("category_encoded"),
        (F.col("id") % 8).cast("int").alias("size_encoded"),
        (F.col("id") % 2).cast("int").alias("b2b_encoded"),
        ((F.col("id") / 3).cast("int") % 2).cast("int").alias("fulfilment_encoded"),
        (F.col("id") % 5 + 1).cast("double").alias("quantity"))
    return df.withColumn("amount", 200 + 30 * F.col("quantity") + 50 * F.col("category_encoded")
                         + 25 * F.col("is_weekend"))


def test_linear_fit_recovers_planted_coefficients(spark):
    rows = _planted(spark)
    model = T.fit_linear(rows, FE.LINEAR_FEATURES)
    coef = dict(T.linear_coefficients(model))
    expected = {"intercept": 200, "quantity": 30, "category_encoded": 50, "is_weekend": 25}
    for term, value in coef.items():
        assert value == pytest.approx(expected.get(term, 0.0), abs=1e-6), term


def test_boosted_fit_beats_the_mean(spark):
    rows = FE.with_log_label(_planted(spark).withColumn("category_target_enc", F.col("category_encoded") * 1.0))
    split = train_test_split(rows)
    model = T.fit_boosted(split.where("split = 'train'"), FE.BOOSTED_FEATURES, T.BoostedParams(trees=10))
    metrics = {r["split"]: r for r in regression_metrics(T.score_boosted(model, split)).collect()}
    assert metrics["test"]["r2"] > 0.9


def test_each_feature_combination_is_scored_once(spark):
    rows = FE.with_log_label(_planted(spark, 200).withColumn("category_target_enc", F.col("category_encoded") * 1.0)).cache()
    model, scored = T.fit_boosted(rows, FE.BOOSTED_FEATURES, T.BoostedParams(trees=2)), []
    counting = SimpleNamespace(stages=model.stages, transform=lambda values: scored.append(values.count()) or model.transform(values))
    unknown = rows.limit(3).withColumn("quantity", F.lit(None).cast("double"))
    got = T.score_boosted(counting, rows.union(rows).union(rows).union(unknown))
    assert scored == [rows.select(*FE.BOOSTED_FEATURES).distinct().count()]
    want = [math.expm1(r.score) for r in model.transform(rows).collect()]
    assert got.columns == [*rows.columns, "prediction"] and got.where("prediction IS NULL").count() == 3
    assert sorted(r.prediction for r in got.where("prediction IS NOT NULL").collect()) == pytest.approx(sorted(want * 3), rel=1e-12)


def test_scoring_does_not_exchange_the_rows(spark):
    rows = FE.with_log_label(_planted(spark, 200).withColumn("category_target_enc", F.col("category_encoded") * 1.0)).localCheckpoint()
    model = T.fit_boosted(rows, FE.BOOSTED_FEATURES, T.BoostedParams(trees=1))
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        T.score_boosted(model, rows).explain()
    assert "BroadcastHashJoin" in plan.getvalue() and "hashpartitioning" not in plan.getvalue()


def test_complete_rows_read_the_date_once(spark):
    rows = spark.createDataFrame([("4-3-23", 1.0), ("x", 2.0), (None, 3.0), ("4-4-23", None)], "day string, amount double")
    dated = rows.select(parse_mdy(F.col("day")).alias("date"), "amount")
    dated = dated.select("amount", F.weekday("date").alias("day_of_week"), F.dayofmonth("date").alias("day_of_month"), F.month("date").alias("month"))
    complete, plan = FE.complete_rows(dated, FE.DATE_FEATURES), io.StringIO()
    assert [r["amount"] for r in complete.collect()] == [1.0]
    with contextlib.redirect_stdout(plan):
        complete.explain(True)
    tests = [line for line in plan.getvalue().split("== Optimized Logical Plan ==")[1].splitlines() if "Filter" in line]
    assert tests[0].count("try_cast") == 1


def test_trees_split_feature_combinations_as_they_split_the_rows(spark):
    planted = _planted(spark, 3000).withColumn("category_target_enc", F.col("category_encoded") * 1.0)
    rows = FE.with_log_label(planted.withColumn("amount", F.col("amount") + F.xxhash64(F.monotonically_increasing_id()) % 11)).cache()
    points = T.weighted_points(rows, FE.BOOSTED_FEATURES)
    assert points.agg(F.sum("weight")).first()[0] == 3000
    assert points.count() <= T.SAMPLED_PARTS * rows.select(*FE.BOOSTED_FEATURES).distinct().count()
    assert T.weighted_points(rows.union(rows), FE.BOOSTED_FEATURES).count() == points.count()
    got = T.fit_boosted(rows, FE.BOOSTED_FEATURES, T.BoostedParams(trees=4, row_sample=1.0, feature_sample=1.0))
    trees = GBTRegressor(labelCol="label", maxIter=4, maxDepth=6, stepSize=0.05, maxBins=256, featureSubsetStrategy="all", seed=42)
    vectors = VectorAssembler(inputCols=list(FE.BOOSTED_FEATURES), outputCol="features").transform(rows)
    want = [r["prediction"] for r in trees.fit(vectors).transform(vectors).select("prediction").collect()]
    assert [r["score"] for r in got.transform(rows).select("score").collect()] == pytest.approx(want, rel=1e-9)


def test_the_saved_pipeline_holds_scores_within_the_labels_learned_from(spark, scratch):
    rows = FE.with_log_label(_planted(spark, 300).withColumn("category_target_enc", F.col("category_encoded") * 1.0))
    T.fit_boosted(rows, FE.BOOSTED_FEATURES, T.BoostedParams(trees=1)).write().save(f"{scratch}/model")
    low, high = rows.agg(F.min("label"), F.max("label")).first()
    sums = spark.createDataFrame([(-100.0,), (low,), ((low + high) / 2,), (high + 1e-9,), (100.0,)], "tree_sum double")
    held = PipelineModel.load(f"{scratch}/model").stages[-1].transform(sums)
    assert [r["score"] for r in held.collect()] == [low, low, (low + high) / 2, high, high]


def test_constant_features_are_dropped_and_none_left_fails(spark):
    rows = _planted(spark).withColumn("month", F.lit(3))
    kept = FE.varying_features(rows, FE.LINEAR_FEATURES)
    assert "month" not in kept and kept[0] == "day_of_week"
    with pytest.raises(ValueError):
        FE.varying_features(rows.limit(1), FE.LINEAR_FEATURES)


def test_metrics_are_exact_given_predictions(spark, sf_mid):
    # Made-up predictions: a fixed function of the amount, so DuckDB can recompute the metrics.
    scored = (train_test_split(P.boosted_model_inputs(spark, sf_mid))
              .select("split", "amount", (F.col("amount") * 0.9 + 10).alias("prediction")))
    got = regression_metrics(scored)
    pdf = scored.toPandas()
    _, want = duck_rows("""SELECT split, count(*) AS rows, avg((amount - prediction) ^ 2) AS mse,
        1 - sum((amount - prediction) ^ 2) / sum((amount - m) ^ 2) AS r2
        FROM (SELECT *, avg(amount) OVER (PARTITION BY split) AS m FROM scored) s GROUP BY split""",
                        sf_mid, extra_views={"scored": pdf})
    assert_same_rows([tuple(r) for r in got.collect()], want)


def test_intervals_match_a_numpy_resampling(spark):
    # Made-up predictions with one line that is far off.
    r = np.random.default_rng(1)
    y = r.gamma(2, 400, 300)
    p = y + r.normal(0, 150, 300)
    p[7] += 4000
    rows = spark.createDataFrame([("test", float(a), float(b)) for a, b in zip(y, p)] + [("train", 5.0, 4.0)] * 3, "split string, amount double, prediction double")
    got = {x["split"]: x for x in r2_intervals(rows, resamples=1000).collect()}

    def r2(k):
        return 1 - ((y[k] - p[k]) ** 2).sum() / ((y[k] - y[k].mean()) ** 2).sum()

    low, high = np.quantile([r2(r.integers(0, 300, 300)) for _ in range(4000)], [0.025, 0.975])
    assert got["test"]["r2"] == pytest.approx(r2(np.arange(300)))
    assert got["test"]["r2_low"] == pytest.approx(low, abs=0.06) and got["test"]["r2_high"] == pytest.approx(high, abs=0.03)
    assert got["train"]["r2"] is None and got["train"]["r2_low"] is None


def test_resampling_counts_follow_the_poisson_distribution():
    for k in range(9):
        assert (metrics._poisson == k).mean() == pytest.approx(math.exp(-1) / math.factorial(k), abs=2**-16)


def test_resampling_exchanges_sums_only(spark):
    # Made-up predictions; a group without a name, one without predictions and one with equal amounts.
    rows = spark.range(0, 4000, 1, 4).select(
        F.element_at(F.array(F.lit("a"), F.lit(None), F.lit("b"), F.lit("c")), (F.col("id") % 4 + 1).cast("int")).alias("split"),
        F.when(F.col("id") % 4 == 3, 5.0).otherwise(F.col("id") % 97).alias("amount"),
        F.when(F.col("id") % 4 != 2, F.col("id") % 97 + 3.0).alias("prediction"))
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        r2_intervals(rows).explain()
    assert "Generate" not in plan.getvalue()  # no copy of a row for each resample
    got = {r["split"]: r for r in r2_intervals(rows).collect()}
    want = {r["split"]: r["r2"] for r in regression_metrics(rows).collect()}
    assert set(got) == {"a", None, "b", "c"} and got["b"]["r2"] is None and got["c"]["r2_high"] is None
    for group in ("a", None):
        assert got[group]["r2"] == pytest.approx(want[group]) and got[group]["r2_low"] < want[group] < got[group]["r2_high"]


def test_a_rows_own_amount_does_not_enter_its_encoding(spark):
    # Made-up rows; category D has one row only.
    rows = [(k, "ABC"[k % 3] if k else "D", float(10 * k + 1)) for k in range(60)] + [(60, None, 5.0), (61, None, 7.0)]

    def encoded(changed):
        df = spark.createDataFrame([(k, c, a + 1000 * (k == changed)) for k, c, a in rows], "sku int, category string, amount double")
        return {r["sku"]: r["category_target_enc"] for r in FE.cross_fitted_encoding(df).collect()}

    before = encoded(None)
    assert len(before) == len(rows) and None not in before.values()
    for k in (0, 4, 60):
        assert encoded(k)[k] == before[k]
    assert encoded(4) != before


def test_saved_model_rescores_identically(spark, sf_small, scratch):
    run = dt.datetime(2025, 1, 2, 3, 4, 5)
    store = T.ModelStore(spark, scratch)
    detail = P._detail(spark, sf_small)
    trained = T.train_boosted(detail, store, run, T.BoostedParams(trees=5))
    assert trained.model_dir.endswith("revenue_boosted_model_20250102_030405")
    model, means = store.load(trained.model_dir)
    rows, _ = T.boosted_inputs(detail, means)
    again = T.score_boosted(model, rows).select("split", "amount", "prediction")
    first = T.score_boosted(trained.model, trained.split_rows).select("split", "amount", "prediction")
    assert_same_rows([tuple(r) for r in again.collect()], [tuple(r) for r in first.collect()], rel=1e-12)
    saved = spark.read.json(store.metrics_path(T.BOOSTED_PREFIX, "20250102_030405")).first()
    assert saved["test_r2"] == pytest.approx(trained.metrics.first()["test_r2"], rel=1e-12)
    with pytest.raises(FileNotFoundError):
        store.load(f"{scratch}/nothing_here")
    assert T.train_linear(detail, store, run).model_dir  # both kinds of model may share a run time
    with pytest.raises(FileExistsError):
        T.train_boosted(detail, store, run, T.BoostedParams(trees=5))


def test_a_save_cut_short_is_not_used(spark, sf_small, scratch):
    store, detail = T.ModelStore(spark, scratch), P._detail(spark, sf_small)
    trained = T.train_boosted(detail, None, dt.datetime(2025, 1, 1), T.BoostedParams(trees=2))
    half = f"{scratch}/{T.BOOSTED_PREFIX}20260101_000000"
    trained.model.write().save(f"{half}/model")
    assert store.latest(T.BOOSTED_PREFIX) is None
    with pytest.raises(FileNotFoundError, match="category means"):
        store.load(half)


def test_linear_job_meets_the_quality_bar_and_saves(spark, sf_mid, scratch):
    metrics = P.train_linear_revenue_model(spark, sf_mid, model_root=scratch,
                                           run_time=dt.datetime(2025, 5, 6, 7, 8, 9)).first()
    assert metrics["test_r2"] >= 0.75 and metrics["target_transform"] == "none"
    assert metrics["features"][0] == "day_of_week"
    store = T.ModelStore(spark, scratch)
    assert store.latest(T.LINEAR_PREFIX).endswith("revenue_linear_model_20250506_070809")
    coefficients = P.linear_model_coefficients(spark, sf_mid).collect()
    assert coefficients[0]["term"] == "intercept" and len(coefficients) == len(metrics["features"]) + 1


def test_train_only_encoding_uses_no_test_labels(spark, sf_small):
    detail = P._detail(spark, sf_small)
    trained = T.train_boosted(detail, None, dt.datetime(2025, 1, 1), T.BoostedParams(trees=3),
                              encode_from="train")
    train_rows = train_test_split(FE.training_rows(detail)).where("split = 'train'")
    expected = {r[0]: r[1] for r in FE.category_mean_amount(train_rows).collect()}
    assert {r[0]: r[1] for r in trained.means.collect()} == pytest.approx(expected, rel=1e-12)
    assert trained.metrics.first()["test_r2"] is not None
    folded = T.train_boosted(detail, None, dt.datetime(2025, 1, 1), T.BoostedParams(trees=3), encode_from="folds")
    assert folded.split_rows.count() == trained.split_rows.count()
    with pytest.raises(ValueError):
        T.train_boosted(detail, None, dt.datetime(2025, 1, 1), T.BoostedParams(trees=1), encode_from="x")


def test_one_feature_least_squares_matches_duckdb(spark, sf_mid):
    rows = T.linear_inputs(P._detail(spark, sf_mid))
    model = T.fit_linear(rows, ["quantity"])
    got = dict(T.linear_coefficients(model))
    _, want = duck_rows(f"SELECT regr_intercept(amount, quantity), regr_slope(amount, quantity) "
                        f"FROM ({P.ENGINEER_FEATURES_SQL}) f WHERE amount IS NOT NULL AND "
                        + " AND ".join(f"{c} IS NOT NULL" for c in FE.LINEAR_FEATURES), sf_mid)
    assert got["intercept"] == pytest.approx(want[0][0], rel=1e-6)
    assert got["quantity"] == pytest.approx(want[0][1], rel=1e-6)
