"""The registered model jobs: quality bar, saved-model reuse and the laws between their outputs."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.models import features as FE
from ledgerline.models import training as T
from ledgerline.plans import etl
from ledgerline.plans import models as P
from tests.support import assert_same_rows


def test_model_training_run_meets_the_quality_bar(spark, sf_small, scratch, database):
    run = dt.datetime(2025, 2, 3, 4, 5, 6)
    row = etl.model_training_run(spark, sf_small, run_time=run, database=database, model_root=scratch).first()
    assert row["status"] == "SUCCESS" and row["timestamp"] == run
    assert row["model_test_r2"] >= 0.75
    assert row["categories_analyzed"] == P._detail(spark, sf_small).select("category").distinct().count()
    saved = spark.read.json(T.ModelStore(spark, scratch).metrics_path(T.BOOSTED_PREFIX, "20250203_040506")).first()
    assert saved["test_r2"] == pytest.approx(row["model_test_r2"], rel=1e-12)


def test_scoring_jobs_reuse_the_saved_model(spark, sf_small):
    metrics = P.train_boosted_revenue_model(spark, sf_small, params=T.BoostedParams(trees=5)).first()
    scored = P.score_sales_lines(spark, sf_small)
    assert scored.where(F.col("prediction").isNull() | F.isnan("prediction")).count() == 0
    by_split = {r["split"]: r for r in P.regression_metrics(spark, sf_small).collect()}
    assert by_split["test"]["mse"] == pytest.approx(metrics["test_mse"], rel=1e-9)
    assert by_split["train"]["r2"] == pytest.approx(metrics["train_r2"], rel=1e-9)
    again = P.rescore_saved_model(spark, sf_small)
    assert_same_rows([tuple(r) for r in again.collect()], [tuple(r) for r in scored.collect()], rel=1e-12)
    new = P.score_new_lines(spark, sf_small)
    lines = P._detail(spark, sf_small).where("date IS NOT NULL AND b2b IS NOT NULL").count()
    assert new.count() == lines


@pytest.mark.parametrize("job", [P.regression_metrics, P.regression_metric_intervals])
def test_metrics_after_a_training_read_the_report_once(spark, sf_small, scratch, monkeypatch, job):
    reads, detail, train = [], P._detail, T.train_boosted
    monkeypatch.setattr(P, "model_store", lambda *a: T.ModelStore(spark, scratch))
    monkeypatch.setattr(P, "_detail", lambda *a: reads.append(a) or detail(*a))
    monkeypatch.setattr(T, "train_boosted", lambda *a: train(*a, params=T.BoostedParams(trees=2)))
    first = {r["split"]: r["r2"] for r in job(spark, sf_small).collect()}
    assert len(reads) == 1
    again = {r["split"]: r["r2"] for r in job(spark, sf_small).collect()}  # with the model that is saved now
    assert len(reads) == 2 and set(first) == {"train", "test"} and again == pytest.approx(first, rel=1e-9)


def test_linear_coefficients_equal_an_independent_least_squares_fit(spark, sf_mid):
    trained = T.train_linear(P._detail(spark, sf_mid), None, dt.datetime(2025, 1, 1))
    train = trained.split_rows.where("split = 'train'").select(*trained.features, "amount").toPandas()
    x = np.column_stack([np.ones(len(train))] + [train[f].to_numpy(float) for f in trained.features])
    beta, *_ = np.linalg.lstsq(x, train["amount"].to_numpy(float), rcond=None)
    got = dict(T.linear_coefficients(trained.model))
    for term, value in zip(["intercept"] + list(trained.features), beta):
        assert got[term] == pytest.approx(value, rel=1e-6, abs=1e-6), term
    assert set(trained.features) <= set(FE.LINEAR_FEATURES)
