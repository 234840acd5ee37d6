"""Effects of features against all subsets of known features, and corrections against pooled violators."""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from costforest.operators.forest import PREDICTION
from costforest.operators.tree_effects import ForestEffects, forest_effects
from costforest.plans import explaining
from costforest.plans.modelling import held_out_predictions, keyed_forest

FEATURES = 5


def value(nodes: dict, at: int, line, known) -> float:
    """A tree's value when only some features of a line are known."""
    node = nodes[at]
    if node["leftChild"] < 0:
        return node["prediction"]
    left, right = node["leftChild"], node["rightChild"]
    f, limits = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"]
    if f in known:
        goes_left = line[f] <= limits[0] if node["split"]["numCategories"] < 0 else line[f] in limits
        return value(nodes, left if goes_left else right, line, known)
    a, b = nodes[left]["impurityStats"][0], nodes[right]["impurityStats"][0]
    return (a * value(nodes, left, line, known) + b * value(nodes, right, line, known)) / (a + b)


def shapley(nodes: dict, line, f: int) -> float:
    others = [g for g in range(FEATURES) if g != f]
    return sum((value(nodes, 0, line, {*s, f}) - value(nodes, 0, line, set(s))) / (FEATURES * comb(FEATURES - 1, k))
               for k in range(FEATURES) for s in combinations(others, k))


def random_tree(rng, depth: int) -> dict:
    nodes: dict = {}

    def grow(level: int) -> int:
        i = len(nodes)
        nodes[i] = node = {"id": i, "prediction": rng.normal(), "leftChild": -1, "rightChild": -1, "impurityStats": [1.0 + rng.integers(9)], "split": None}
        if level and rng.random() < 0.9:
            categories = rng.random() < 0.3
            node["split"] = {"featureIndex": int(rng.integers(FEATURES)), "numCategories": 3 if categories else -1,
                             "leftCategoriesOrThreshold": [0.0, 2.0] if categories else [float(rng.integers(3))]}
            node["leftChild"], node["rightChild"] = grow(level - 1), grow(level - 1)
        return i

    grow(depth)
    return nodes


def test_effects_equal_those_over_all_subsets():
    rng = np.random.default_rng(1)
    trees = [random_tree(rng, 5) for _ in range(4)] + [random_tree(rng, 0)]
    lines = rng.integers(0, 4, (30, FEATURES)).astype(float)
    forest = ForestEffects(trees)
    want = [[np.mean([shapley(t, line, f) for t in trees]) for f in range(FEATURES)] for line in lines]
    assert forest.explain(lines) == pytest.approx(np.array(want))
    assert forest.base == pytest.approx(np.mean([value(t, 0, lines[0], ()) for t in trees]))


def test_effects_sum_to_the_prediction(spark, sf001):
    rows = explaining.explain_predictions(spark, sf001).cache()
    effects = [c for c in rows.columns if c.endswith("_effect")]
    assert len(effects) == FEATURES and rows.select("base").distinct().count() == 1
    total = F.col("base") + sum(F.col(c) for c in effects)
    assert rows.filter(F.abs(total - F.col(PREDICTION)) > 1e-6 * F.abs(PREDICTION)).isEmpty() and not rows.isEmpty()
    model, path = keyed_forest(spark, sf001)
    assert forest_effects(spark, model, path).base == pytest.approx(rows.first()["base"])


def pooled(points: list[tuple[float, float]]) -> tuple[list[float], list[float]]:
    """Distinct predictions and the never-falling means closest to their labels."""
    levels = sorted({p for p, _ in points})
    blocks: list[list] = []
    for level in levels:
        labels = [y for p, y in points if p == level]
        blocks.append([sum(labels), len(labels), 1])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return levels, [s / n for s, n, k in blocks for _ in range(k)]


def test_correction_equals_pooled_violators(spark, sf001):
    held_out = [(r[PREDICTION], r["label"]) for r in held_out_predictions(spark, sf001).select(PREDICTION, "label").collect()]
    levels, means = pooled(held_out)
    rows = explaining.calibrate_predictions(spark, sf001).collect()
    want = np.interp([r[PREDICTION] for r in rows], levels, means)
    assert rows and np.array([r["calibrated"] for r in rows]) == pytest.approx(want, rel=1e-6)
    assert explaining.fit_calibration(held_out_predictions(spark, sf001).limit(0)) is None


def test_exchanged_values_all_come_from_other_rows(spark):
    rows = spark.createDataFrame([(i, f"f{i % 3}", i * 10, float(i)) for i in range(500)], "line_no long, file_path string, a long, b double")
    got = explaining.exchange_values(rows, ["a", "b"], ("file_path", "line_no"), bucket_rows=60).collect()
    for c in "ab":
        assert sorted(r[f"other_{c}"] for r in got) == sorted(r[c] for r in got)
        assert all(r[f"other_{c}"] != r[c] for r in got)
    assert any(r["other_a"] != r["other_b"] * 10 for r in got)
    assert explaining.exchange_values(rows.limit(1), ["a"], ("line_no",)).first()["other_a"] == rows.limit(1).first()["a"]


def test_importance_is_the_rise_in_error(spark, sf001):
    got = {r["column_name"]: r for r in explaining.permutation_importance(spark, sf001).collect()}
    held_out = held_out_predictions(spark, sf001).cache()
    usual = held_out.select(F.sqrt(F.avg((F.col("label") - F.col(PREDICTION)) ** 2))).first()[0]
    assert got.keys() == {"age", "sex", "bmi", "children", "smoker"}
    assert all(r["rmse"] == pytest.approx(usual) and r["importance"] == pytest.approx(r["exchanged_rmse"] - usual) for r in got.values())
    assert max(got, key=lambda c: got[c]["importance"]) == "smoker" and got["age"]["importance"] > 0
    # The same with smoker exchanged in one random order of all lines.
    table = held_out.drop(*[c for c in held_out.columns if c not in ("age", "sex", "bmi", "children", "smoker", "label")]).toPandas()
    table["smoker"] = np.random.default_rng(2).permutation(table["smoker"].to_numpy())
    scored = keyed_forest(spark, sf001)[0].transform(spark.createDataFrame(table)).select("label", PREDICTION).toPandas()
    want = np.sqrt(((scored["label"] - scored[PREDICTION]) ** 2).mean())
    assert got["smoker"]["exchanged_rmse"] == pytest.approx(want, rel=0.05)
