"""Laws of the modelling and scoring jobs on the sf0.01 tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from costforest.plans import modelling, scoring, training
from costforest.plans.inputs import valid_scoring, valid_training


@pytest.fixture(scope="module")
def metrics(spark, sf001):
    return {r["split"]: r for r in training.train_evaluate(spark, sf001).collect()}


def test_train_evaluate_laws(spark, sf001, metrics):
    n = valid_training(spark, sf001).count()
    assert metrics["train"]["n"] + metrics["test"]["n"] == n
    assert abs(metrics["test"]["n"] - 0.2 * n) <= 4 * math.sqrt(0.16 * n)
    assert metrics["test"]["r2"] >= 0.7
    labels = valid_training(spark, sf001)
    from costforest.operators.splits import random_split
    var = {r["split"]: r["v"] for r in random_split(labels, 0.2, 0, ("file_path", "line_no"))
           .groupBy("split").agg(F.var_pop("expenses").alias("v")).collect()}
    for side, m in metrics.items():
        assert m["rmse"] ** 2 == pytest.approx((1 - m["r2"]) * var[side], rel=1e-6)


def test_forest_shape_and_importances(spark, sf001):
    trees = modelling.fit_forest(spark, sf001).collect()
    assert len(trees) == 20
    for t in trees:
        assert 0 <= t["depth"] <= 5
        assert t["n_nodes"] % 2 == 1 and t["n_nodes"] <= 2 ** (t["depth"] + 1) - 1
    imp = {r["feature"]: r["importance"] for r in modelling.feature_importance(spark, sf001).collect()}
    assert set(imp) == {"age", "sex", "smoker", "children", "bmi"}
    assert sum(imp.values()) == pytest.approx(1.0, abs=1e-9)
    assert max(imp, key=imp.get) == "smoker"


def test_score_rows_laws(spark, sf001):
    rows = modelling.score_rows(spark, sf001)
    stats = rows.agg(F.avg("label").alias("m")).first()
    sse = rows.agg(F.sum(F.pow(F.col("label") - F.col("prediction"), 2))).first()[0]
    sst = rows.agg(F.sum(F.pow(F.col("label") - F.lit(stats["m"]), 2))).first()[0]
    assert 1 - sse / sst >= 0.7


def test_batch_predictions_laws(spark, sf001):
    preds = scoring.batch_predict(spark, sf001)
    assert preds.count() == valid_scoring(spark, sf001).count()
    lo, hi = valid_training(spark, sf001).agg(F.min("expenses"), F.max("expenses")).first()
    p_lo, p_hi = preds.agg(F.min("prediction"), F.max("prediction")).first()
    assert lo <= p_lo and p_hi <= hi
    by = {r["smoker"]: r["m"] for r in preds.groupBy("smoker").agg(F.avg("prediction").alias("m")).collect()}
    assert by["yes"] > by["no"]


def test_reload_and_subset_give_identical_predictions(spark, sf001):
    r = scoring.persist_reload_model(spark, sf001)
    assert r.filter(F.col("prediction_saved") != F.col("prediction_reloaded")).count() == 0
    assert r.count() == valid_scoring(spark, sf001).count()
    inv = scoring.prediction_batch_invariance(spark, sf001)
    assert inv.count() > 0
    assert inv.filter(F.col("prediction_all") != F.col("prediction_subset")).count() == 0


def test_cross_validation_and_depth_sweep(spark, sf001):
    folds = modelling.kfold_forest_cv(spark, sf001).collect()
    n = valid_training(spark, sf001).count()
    assert sorted(f["fold"] for f in folds) == [0, 1, 2, 3, 4]
    assert sum(f["n_test"] for f in folds) == n
    assert all(f["n_train"] + f["n_test"] == n and f["r2"] >= 0.65 for f in folds)
    sweep = {r["max_depth"]: r for r in modelling.forest_depth_sweep(spark, sf001).collect()}
    assert sorted(sweep) == list(range(1, 9))
    assert sweep[8]["train_r2"] >= sweep[1]["train_r2"]
    assert sweep[5]["test_r2"] >= 0.7


def test_incremental_scoring_equals_batch(spark, sf001):
    inc = scoring.score_new_files(spark, sf001)
    batch = scoring.batch_predict(spark, sf001)
    cols = ["file_path", "line_no", "age", "sex", "children", "smoker", "prediction"]
    assert inc.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert batch.select(*cols).exceptAll(inc.select(*cols)).count() == 0
