"""Physical plans: pruning, pushdown, shuffle-free scoring, skew-safe windows."""

from __future__ import annotations

import contextlib
import io

from costforest.operators.forest import ForestSettings, fit_model
from costforest.plans import messaging
from costforest.plans.inputs import valid_training
from costforest.plans.scoring import score_lines
from costforest.sources.tables import table
from costforest.spec import EXPENSE_SPEC


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_scoring_adds_no_exchange_and_no_python(spark, sf001):
    train = spark.createDataFrame(
        [(20 + i % 40, "male" if i % 2 else "female", 20.0 + i % 15, i % 4,
          "yes" if i % 5 == 0 else "no", 1000.0 + 50 * (i % 40)) for i in range(200)],
        "age int, sex string, bmi double, children int, smoker string, expenses double")
    model = fit_model(train, EXPENSE_SPEC, ForestSettings(num_trees=3, max_depth=3))
    scored = score_lines(model, table(spark, sf001, "scoring_rows"), EXPENSE_SPEC)
    plan = _plan(scored)
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_validation_prunes_region_and_pushes_zone_filter(spark, sf001):
    # A scan may take several lines: filters show the white space that fields are trimmed of.
    scans = _plan(valid_training(spark, sf001)).split("FileScan parquet")[1:]
    rows_scan = next(s for s in scans if "expense_rows" in s)
    assert "region" not in rows_scan.split("ReadSchema")[1].splitlines()[0]
    files_scan = next(s for s in scans if "landing_files" in s)
    assert "EqualTo(zone,landing)" in files_scan


def test_sequence_windows_are_bucketed(spark, sf001):
    plan = _plan(messaging.message_late_arrivals(spark, sf001))
    windows = [line for line in plan.splitlines() if "Window [" in line and "offset" in line]
    assert windows
    assert all("_bucket" in w for w in windows if "max(timestamp" in w and "_in_max" in w)
