"""Many training lines stand together as few weighted rows, and none is lost."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from costforest.operators.leaf_totals import LeafTotals


@pytest.fixture
def lines(spark):
    """20,000 made-up lines whose bmi values hardly ever repeat."""
    smoker = F.col("id") % 5 == 0
    return spark.range(20_000).select(
        (18 + F.col("id") % 47).cast("int").alias("age"), F.when(F.col("id") % 2 == 0, "male").otherwise("female").alias("sex"),
        (15 + 30 * F.rand(1)).alias("bmi"), (F.col("id") % 3).cast("int").alias("children"),
        F.when(smoker, "yes").otherwise("no").alias("smoker"),
    ).withColumn("expenses", F.col("age") * 200 + F.col("bmi") * F.when(F.col("smoker") == "yes", 900).otherwise(100)).cache()


def test_other_trees_decide_where_no_line_reached_a_leaf():
    cells = pd.DataFrame({"tree": [0, 1, 1], "leaf": [0, 0, 1], "n": [1, 1, 1], "label": [10.0, 10.0, 90.0],
                          "lowest": [10.0, 10.0, 90.0], "highest": [10.0, 10.0, 90.0]})
    totals = LeafTotals(cells)
    assert totals.budget(1, [((5, 1), 1)], 95) == pytest.approx(totals.budget(1, [((1, 1), 1)], 95))
    assert totals.budget(1, [((5, 1), 1)], 50) == pytest.approx(90, abs=0.1)
