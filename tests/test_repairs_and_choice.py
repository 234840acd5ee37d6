"""Repaired and withdrawn training lines, and the choice of a model type."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from costforest.operators.forest import PREDICTION
from costforest.plans import modelling, repairs
from costforest.plans.inputs import spec_of, valid_training
from costforest.sources.training_table import TrainingTable
from costforest.spec import EXPENSE_SPEC


def test_only_single_readings_are_repaired(spark, tmp_path):
    """Made-up lines, one kind of dirt each."""
    good = dict(age="40", sex="male", bmi="27.9", children="2", smoker="no", expenses="1234.5")
    dirt = [({"age": " +42.00 "}, {"age": 42}), ({"sex": "F\t"}, {"sex": "female"}), ({"bmi": "27,9"}, {"bmi": 27.9}), ({"smoker": "TRUE"}, {"smoker": "yes"}),
            ({"expenses": "-12,345,678"}, {"expenses": -12345678.0}), ({"age": "3.0", "children": "1.0", "sex": "M"}, {"age": 3, "sex": "male", "children": 1}),
            ({}, None), ({"age": "42.5"}, None), ({"age": "42."}, None), ({"age": "99999999999.0"}, None), ({"children": "none"}, None), ({"sex": "unknown"}, None),
            ({"bmi": "1,2,3"}, None), ({"expenses": "12,34"}, None), ({"expenses": "1234,567"}, None), ({"smoker": None}, None), ({"sex": "f", "bmi": ""}, None)]
    rows = [("f", i, *(good | d).values()) for i, (d, _) in enumerate(dirt)]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, age string, sex string, bmi string, children string, smoker string, expenses string")
    repairs.repair_lines(lines, EXPENSE_SPEC, f"{tmp_path}/repaired", f"{tmp_path}/quarantine")
    got = {r["line_no"]: r for r in spark.read.parquet(f"{tmp_path}/repaired").collect()}
    assert sorted(got) == [i for i, (_, mended) in enumerate(dirt) if mended]
    for i, r in got.items():
        assert r["repaired"] == list(dirt[i][1]) and {f: r[f] for f in r["repaired"]} == dirt[i][1]
    assert sorted(r["line_no"] for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()) == list(range(7, len(dirt)))


def test_withdrawn_files_stay_out(spark, tmp_path):
    """Made-up files with one line each; one of them is withdrawn before it arrives."""
    files = spark.createDataFrame([(f"landing/{n}.csv", "landing", f"{n}.csv", 1, None, "age,sex,bmi,children,smoker,region,expenses") for n in "abc"],
                                  "file_path string, zone string, file_name string, size_bytes long, modified_at timestamp, header string")
    rows = files.select("file_path", F.lit(2).cast("long").alias("line_no"), *[F.lit("1").alias(c) for c in EXPENSE_SPEC.csv_columns])
    target = TrainingTable(spark, str(tmp_path / "table"))
    held = lambda: sorted(r["file_path"][8] for r in target.read().collect())
    assert target.ingest(files.filter("file_name != 'c.csv'"), rows, EXPENSE_SPEC) == 2
    for _ in range(2):
        target.withdraw(["landing/a.csv", "landing/c.csv", "landing/unknown.csv"])
        assert held() == ["b"]
    assert target.ingest(files, rows, EXPENSE_SPEC) == 0 and held() == ["b"]


def test_residuals_equal_the_errors_of_scored_rows(spark, sf001):
    errors: dict = {}
    for r in modelling.score_rows(spark, sf001).join(valid_training(spark, sf001, spec_of(spark, sf001)), ["file_path", "line_no"]).collect():
        errors.setdefault((r["sex"], r["smoker"]), []).append((r["label"], r["label"] - r[PREDICTION]))
    got = {(r["sex"], r["smoker"]): tuple(r)[2:] for r in modelling.residuals_by_group(spark, sf001).collect()}
    mean = lambda xs: sum(xs) / len(xs)
    assert got.keys() == errors.keys()
    for k, e in errors.items():
        assert got[k] == pytest.approx((len(e), mean([y for y, _ in e]), mean([d for _, d in e]), mean([d * d for _, d in e]) ** 0.5), rel=1e-6)
