"""Jobs follow their tables within one session, and interrupted or extreme input does no harm."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from costforest.operators.features import FEATURES
from costforest.plans import inputs, modelling, reports, streams, training
from costforest.session import materialize
from costforest.sources.csv_files import scan_zone
from costforest.sources.tables import table
from costforest.sources.training_table import TrainingTable
from costforest.spec import EXPENSE_SPEC

TABLES = ("column_spec", "landing_files", "expense_rows", "scoring_rows", "expense_messages")


@pytest.fixture()
def copied(spark):
    """The smallest tables in a folder of their own."""
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in TABLES:
        table(spark, source, name).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_added_lines_reach_the_next_call(spark, copied):
    def lines():
        return training.train_evaluate(spark, copied).agg(F.sum("n")).first()[0]

    before = lines()
    again = materialize(table(spark, copied, "expense_rows").withColumn("line_no", F.col("line_no") + 1_000_000), "again")
    again.write.mode("append").parquet(f"{copied}/expense_rows.parquet")
    assert lines() == 2 * before


def test_chain_predicts_like_its_own_forest(spark, copied):
    chained = streams.transformer_chain(spark, copied)
    model, _ = modelling.keyed_forest(spark, copied)
    rows = chained.select("features", "prediction").distinct().collect()
    from pyspark.ml.functions import array_to_vector

    forest = model.stages[-1]
    given = spark.createDataFrame([(list(r["features"]), r["prediction"]) for r in rows], "f array<double>, given double")
    scored = forest.transform(given.select("given", array_to_vector("f").alias(FEATURES)))
    assert scored.filter("abs(given - prediction) > 1e-6").isEmpty()
    # The slots of sex and smoker follow the encoding that the forest was trained on.
    valid = inputs.valid_training(spark, copied)
    known = {tuple(r[0]) for r in model.transform(valid).select(F.expr("array(sex, smoker)")).distinct().collect()}
    assert len(known) == 4


def test_half_written_run_is_taken_again(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    header = "age,sex,bmi,children,smoker,region,expenses"
    # Made-up files and lines for this test.
    files = spark.createDataFrame(
        [(f"landing/members_20260101_0000000{i}.csv", "landing", f"members_20260101_0000000{i}.csv", 10, header) for i in (1, 2)],
        "file_path string, zone string, file_name string, size_bytes long, header string").withColumn("modified_at", F.current_timestamp())
    rows = files.select("file_path", F.lit(2).cast("long").alias("line_no"), *[F.lit("1").alias(c) for c in header.split(",")])
    out = TrainingTable(spark, path)
    # A run that stopped while it wrote its file list: one of two names is there.
    rows.write.parquet(f"{path}/data/run_id=stopped")
    files.select("file_path").limit(1).write.parquet(f"{path}/files/run_id=stopped")
    assert out.read().isEmpty()
    assert out.ingest(files, rows, EXPENSE_SPEC) == 2
    assert out.read().count() == 2
    assert out.ingest(files, rows, EXPENSE_SPEC) == 0


def test_extreme_values_are_counted(spark, copied):
    extreme = table(spark, copied, "expense_rows").join(
        inputs.valid_training(spark, copied).select("file_path", "line_no"), ["file_path", "line_no"]).limit(1)
    # Made-up values at the edge of what a field may hold.
    for i, (column, value) in enumerate((("bmi", "3000000000"), ("bmi", "1e300"), ("age", "-2147483648"))):
        (extreme.withColumn(column, F.lit(value)).withColumn("line_no", F.lit(5_000_000 + i).cast("long")).checkpoint()
         .select(table(spark, copied, "expense_rows").columns).write.mode("append").parquet(f"{copied}/expense_rows.parquet"))
    valid = inputs.valid_training(spark, copied).count()
    assert reports.bmi_histogram(spark, copied).agg(F.sum("n")).first()[0] == valid
    bands = reports.smoker_uplift_by_age_band(spark, copied).agg(F.sum(F.col("n_smoker") + F.col("n_non_smoker"))).first()[0]
    assert bands == valid
    assert reports.scoring_vs_training_drift(spark, copied).count() > 0


def test_wide_file_does_not_stop_a_scan(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up files: one has a known column at position 13.
    with open(f"{folder}/members_20260101_00000001.csv", "w") as file:
        file.write("a,b,c,d,e,f,g,h,i,j,k,l,age\n" + ",".join("1" * 13) + "\n")
    with open(f"{folder}/members_20260101_00000002.csv", "w") as file:
        file.write("age,sex,bmi,children,smoker,region,expenses\n40,male,20.5,1,no,x,100.25\n")
    _, rows = scan_zone(spark, folder, EXPENSE_SPEC)
    assert [r["expenses"] for r in rows.filter("expenses is not null").collect()] == ["100.25"]
    assert rows.count() == 2
