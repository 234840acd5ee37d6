"""A one-tree forest on the two binary features predicts the group means."""

from __future__ import annotations

import dataclasses

import pytest
from pyspark.sql import functions as F

from costforest.operators.forest import ForestSettings, fit_model
from costforest.operators.splits import SPLIT, keyed_split
from costforest.plans.inputs import valid_training
from costforest.spec import EXPENSE_SPEC


def test_depth_two_tree_predicts_train_group_means(spark, sf001):
    spec = dataclasses.replace(EXPENSE_SPEC, feature_slots=("sex", "smoker"))
    data = keyed_split(valid_training(spark, sf001))
    train = data.filter(F.col(SPLIT) == "train")
    settings = ForestSettings(num_trees=1, max_depth=2, feature_subset="all", bootstrap=False)
    model = fit_model(train, spec, settings)
    means = {(r["sex"], r["smoker"]): r["m"]
             for r in train.groupBy("sex", "smoker").agg(F.avg("expenses").alias("m")).collect()}
    scored = model.transform(data.filter(F.col(SPLIT) == "test"))
    got = scored.groupBy("sex", "smoker").agg(F.min("prediction").alias("lo"),
                                              F.max("prediction").alias("hi")).collect()
    assert len(got) == 4
    for r in got:
        assert r["lo"] == pytest.approx(r["hi"], rel=1e-12)
        assert r["lo"] == pytest.approx(means[(r["sex"], r["smoker"])], rel=1e-9)
