"""Publishing counts, the column spec table, and the batch scorer's outputs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from costforest.operators.forest import save_model
from costforest.plans.scoring import score_files
from costforest.plans.training import trained_model
from costforest.sources.messages import publish
from costforest.sources.tables import expense_spec, table
from costforest.spec import EXPENSE_SPEC


def test_publish_counts_rows_written(spark):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/topic"
    df = spark.createDataFrame([("k1", "30,male,25.0,1,no"), (None, "")], "key string, value string")
    assert publish(df, target) == 2
    back = spark.read.parquet(target)
    assert sorted(back.columns) == ["key", "timestamp", "value"]
    assert back.count() == 2


def test_failed_publish_reports_nothing(spark):
    df = spark.createDataFrame([("k1", "v")], "key string, value string")
    with pytest.raises(Exception):
        publish(df, "unused", fmt="no_such_sink_format")


def test_spec_read_from_table_matches_default(spark, sf001):
    spec = expense_spec(spark, sf001)
    assert spec.csv_columns == EXPENSE_SPEC.csv_columns
    assert spec.feature_slots == ("age", "sex", "smoker", "children", "bmi")
    assert spec.label == "expenses" and spec.unwanted == ("region",)
    assert spec.training_headers() == EXPENSE_SPEC.training_headers()


def test_batch_scorer_writes_csv_and_rejects(spark, sf001):
    model, _, _ = trained_model(spark, sf001)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = save_model(model, os.path.join(base, "model"))
    out = score_files(spark, path, table(spark, sf001, "landing_files"),
                      table(spark, sf001, "scoring_rows"), EXPENSE_SPEC,
                      os.path.join(base, "csv"), os.path.join(base, "rejected"))
    files = [f for f in os.listdir(os.path.join(base, "csv")) if f.endswith(".csv")]
    with open(os.path.join(base, "csv", files[0]), encoding="utf-8") as f:
        assert f.readline().strip() == "file_path,line_no,age,sex,children,smoker,prediction"
    rejected = spark.read.parquet(os.path.join(base, "rejected"))
    assert rejected.filter(F.col("reason").isNull()).count() == 0
    keys = out.select("file_path", "line_no")
    assert keys.join(rejected, ["file_path", "line_no"]).count() == 0
    assert out.dtypes == [("file_path", "string"), ("line_no", "bigint"), ("age", "int"),
                          ("sex", "string"), ("children", "int"), ("smoker", "string"),
                          ("prediction", "double")]
