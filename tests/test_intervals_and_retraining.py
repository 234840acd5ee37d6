"""Exact quantiles, prediction ranges, filled-in scoring lines and monthly retraining."""

from __future__ import annotations

import math
import statistics

import pytest
from pyspark.sql import functions as F

from costforest.operators.forest import PREDICTION
from costforest.operators.quantiles import exact_quantile
from costforest.plans import modelling, scoring
from costforest.plans.inputs import spec_of, valid_training


@pytest.mark.parametrize("percent", [1, 50, 90, 100])
def test_exact_quantile_equals_sorted_values(spark, percent):
    rows = [("many", float(i * 7919 % 30011)) for i in range(30_000)] + [("ties", float(i % 3)) for i in range(1000)]
    rows += [("one", -1e300), ("gap", None), ("gap", 4.0)]
    data = spark.createDataFrame(rows, "name string, x double")
    found = {r["name"]: r["x"] for r in exact_quantile(data, "name", "x", percent).collect()}
    for name in ("many", "ties", "one", "gap"):
        values = sorted(x for n, x in rows if n == name and x is not None)
        assert found[name] == values[max(1, math.ceil(len(values) * percent / 100)) - 1]
    assert exact_quantile(data.limit(0), "name", "x", percent).isEmpty()


def test_intervals_hold_nine_of_ten_held_out_lines(spark, sf001):
    ranges = scoring.prediction_intervals(spark, sf001).cache()
    assert ranges.filter("lower > prediction or prediction > upper").isEmpty()
    widths = {}
    for r in ranges.select("smoker", F.round((F.col("upper") - F.col("lower")) / 2, 4).alias("w")).distinct().collect():
        assert r["smoker"] not in widths
        widths[r["smoker"]] = r["w"]
    errors = {}
    for r in modelling.held_out_predictions(spark, sf001).select("smoker", "label", PREDICTION).collect():
        errors.setdefault(r["smoker"], []).append(abs(r["label"] - r["prediction"]))
    for smoker, found in errors.items():
        found.sort()
        assert widths[smoker] == pytest.approx(found[-(-9 * len(found) // 10) - 1], abs=1e-3)


def test_incomplete_lines_take_typical_values(spark, sf001):
    spec = spec_of(spark, sf001)
    valid = valid_training(spark, sf001, spec).toPandas()
    typical = {c: statistics.median_low(valid[c].tolist()) for c in ("age", "bmi", "children")}
    for c in ("sex", "smoker"):
        counts = valid[c].value_counts()
        typical[c] = min(counts[counts == counts.max()].index)
    scored = scoring.score_incomplete_rows(spark, sf001).cache()
    assert scored.filter(" or ".join(f"{c} is null" for c in scored.columns)).isEmpty()
    for c, value in typical.items():
        with_fill = scored.filter(F.array_contains("filled", c))
        assert not with_fill.isEmpty()
        assert with_fill.filter(F.col(c) != value).isEmpty()
    whole = scored.filter(F.size("filled") == 0).select("file_path", "line_no", "prediction")
    batch = scoring.batch_predict(spark, sf001).select("file_path", "line_no", "prediction")
    assert whole.exceptAll(batch).isEmpty() and batch.exceptAll(whole).isEmpty()
