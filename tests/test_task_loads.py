"""Lines are shared out over tasks, however large a single file is."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from costforest import session
from costforest.operators.features import fit_encoding
from costforest.operators.forest import fit_encoded
from costforest.plans.inputs import training_lines, valid_training
from costforest.session import materialize
from costforest.sources.messages import MESSAGE_SCHEMA
from costforest.spec import EXPENSE_SPEC
from costforest.streaming import scoring


@pytest.fixture
def one_large_file(spark, tmp_path):
    """A folder whose training lines all stand in one file."""
    spark.createDataFrame(
        [("landing/all.csv", "landing", "all.csv", 1, datetime(2026, 1, 1), ",".join(EXPENSE_SPEC.csv_columns))],
        "file_path STRING, zone STRING, file_name STRING, size_bytes BIGINT, modified_at TIMESTAMP, header STRING",
    ).write.parquet(f"{tmp_path}/landing_files.parquet")
    spark.range(400).select(
        F.lit("landing/all.csv").alias("file_path"), F.col("id").alias("line_no"), F.lit("40").alias("age"),
        F.lit("male").alias("sex"), F.lit("25.5").alias("bmi"), F.lit("1").alias("children"), F.lit("no").alias("smoker"),
        F.lit("north").alias("region"), F.lit("1000.5").alias("expenses")).write.parquet(f"{tmp_path}/expense_rows.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("lines", [training_lines, valid_training])
def test_lines_of_one_file_are_shared_out_after_the_join_by_file(spark, one_large_file, lines):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        sizes = [r["count"] for r in lines(spark, one_large_file).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert sum(sizes) == 400
    assert max(sizes) < 200


def test_stored_lines_of_one_large_task_are_shared_out_when_read(spark):
    before = spark.range(0, 900_000, 1, 1)
    table = materialize(before, "one_task")
    sizes = [r["count"] for r in table.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 900_000
    assert max(sizes) <= 200_000


def test_learner_gets_lines_in_parts_of_bounded_size(spark, one_large_file, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50, raising=False)
    odd_line = F.col("line_no") % 2 == 1
    lines = valid_training(spark, one_large_file).coalesce(1).withColumns(
        {"sex": F.when(odd_line, "female").otherwise("male"), "smoker": F.when(odd_line, "yes").otherwise("no")})
    sizes = []

    class Settings:
        def estimator(self, label):
            return self

        def fit(self, data):
            sizes.extend(r["count"] for r in data.groupBy(F.spark_partition_id()).count().collect())

    fit_encoded(fit_encoding(lines, EXPENSE_SPEC), lines, EXPENSE_SPEC, Settings())
    assert sum(sizes) == 400
    assert max(sizes) <= 60


def test_no_task_holds_its_share_of_a_scored_batch(spark, tmp_path, monkeypatch):
    messages = spark.createDataFrame(
        [(None, bytearray(b"40,male,25.5,1,no,north"), "t", 0, 1, datetime(2026, 1, 1), 0), (None, None, "t", 0, 2, datetime(2026, 1, 1), 0)],
        MESSAGE_SCHEMA)
    storage = lambda: {i.id() for i in spark.sparkContext._jsc.sc().getRDDStorageInfo()}
    earlier, held = storage(), []
    monkeypatch.setattr(scoring, "write_documents", lambda *args: held.append(storage() - earlier))

    class Model:
        def transform(self, lines):
            return lines.withColumn("prediction", F.lit(1.0))

    writer = scoring.ScoringWriter(Model(), EXPENSE_SPEC, str(tmp_path))
    writer(messages, 0)
    assert held == [set()]
    assert [r["offset"] for r in scoring.read_output(spark, str(tmp_path), scoring.SCORED).collect()] == [1]
    assert [r["offset"] for r in scoring.read_output(spark, str(tmp_path), scoring.DEAD_LETTER).collect()] == [2]
