"""Budgets for groups of people against totals added up amount by amount."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from costforest.operators.forest import PREDICTION
from costforest.operators.leaf_totals import LEAVES, LeafTotals, with_leaves
from costforest.operators.splits import SPLIT, keyed_split
from costforest.plans import budgets
from costforest.plans.inputs import valid_scoring, valid_training
from costforest.plans.modelling import keyed_forest


def sum_distribution(people: list[dict[int, float]]) -> dict[int, float]:
    """Chance of every total of independent amounts."""
    total = {0: 1.0}
    for person in people:
        wider: dict[int, float] = defaultdict(float)
        for a, p in total.items():
            for b, q in person.items():
                wider[a + b] += p * q
        total = wider
    return total


def quantile(chances: dict[int, float], share: float) -> int:
    reached = 0.0
    for amount in sorted(chances):
        reached += chances[amount]
        if reached >= share - 1e-12:
            return amount
    return max(chances)


@pytest.mark.parametrize("n", [1, 2, 3, 7, 19, 40, 150])
def test_budget_equals_sums_of_all_amounts(n):
    rng = np.random.default_rng(n)
    labels = {(t, leaf): rng.integers(10, 200, 12) for t in range(2) for leaf in (1, 3, 4)}
    cells = pd.DataFrame([(t, leaf, 1, float(y), y, y) for (t, leaf), ys in labels.items() for y in ys],
                         columns=["tree", "leaf", "n", "label", "lowest", "highest"])
    leaves = rng.choice([1, 3, 4], (n, 2))
    people = []
    for a, b in leaves:
        person: dict[int, float] = defaultdict(float)
        for y in [*labels[0, a], *labels[1, b]]:
            person[int(y)] += 1 / 24
        people.append(person)
    chances = sum_distribution(people)
    totals = LeafTotals(cells)
    kinds, counts = np.unique(leaves, axis=0, return_counts=True)
    got = totals.budget(n, zip(kinds.tolist(), counts.tolist()), 95)
    step = totals.step(totals.scale_of(n))
    assert quantile(chances, 0.945) - step <= got <= quantile(chances, 0.955) + step


def test_equal_labels_leave_no_doubt():
    cells = pd.DataFrame({"tree": [0], "leaf": [0], "n": [5], "label": [70.0], "lowest": [70.0], "highest": [70.0]})
    assert LeafTotals(cells).budget(30, [([0], 30)], 95) == pytest.approx(2100)


def test_every_file_gets_a_budget(spark, sf001):
    rows = {r["file_path"]: r for r in budgets.file_budget_forecast(spark, sf001).collect()}
    model, _ = keyed_forest(spark, sf001)
    scored = with_leaves(model, valid_scoring(spark, sf001)).cache()
    want = {r["file_path"]: r for r in scored.groupBy("file_path").agg(F.count("*").alias("n"), F.sum(PREDICTION).alias("total")).collect()}
    assert rows.keys() == want.keys()
    train = with_leaves(model, keyed_split(valid_training(spark, sf001)).filter(F.col(SPLIT) == "train")).select("expenses", LEAVES).toPandas()
    low, high = train["expenses"].min(), train["expenses"].max()
    for path, r in rows.items():
        assert r["n_people"] == want[path]["n"] and r["expected_total"] == pytest.approx(want[path]["total"])
        assert r["n_people"] * low - 1e-6 <= r["budget"] <= r["n_people"] * high + 1e-6
    # Totals of the smallest and the largest file, drawn at random from the leaves of their people.
    rng = np.random.default_rng(5)
    in_leaf = np.array(train[LEAVES].tolist())
    for path in (min(rows, key=lambda p: rows[p]["n_people"]), max(rows, key=lambda p: rows[p]["n_people"])):
        drawn = np.zeros(20_000)
        for leaves, many in scored.filter(F.col("file_path") == path).groupBy(LEAVES).count().collect():
            choices = [train["expenses"].to_numpy()[in_leaf[:, t] == leaf] for t, leaf in enumerate(leaves)]
            for _ in range(many):
                trees = rng.integers(len(leaves), size=len(drawn))
                for t, labels in enumerate(choices):
                    drawn[trees == t] += rng.choice(labels, (trees == t).sum())
        assert 0.94 < (drawn <= rows[path]["budget"] + 10).mean() and (drawn <= rows[path]["budget"] - 10).mean() < 0.96
