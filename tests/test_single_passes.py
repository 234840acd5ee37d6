"""Expensive work is done once per row, and only what later steps need is stored."""

from __future__ import annotations

from pyspark.sql import functions as F

from costforest.functions.csv_text import field_count
from costforest.operators.features import FEATURES, fit_encoding
from costforest.operators.forest import fit_encoded
from costforest.operators.messages import classify_messages
from costforest.operators.splits import keyed_split
from costforest.plans import inputs, modelling, streams
from costforest.plans.inputs import valid_training
from costforest.sources.messages import MESSAGE_SCHEMA
from costforest.spec import EXPENSE_SPEC


def test_filter_on_the_verdict_parses_a_message_once(spark):
    messages = spark.createDataFrame([], MESSAGE_SCHEMA)
    valid = classify_messages(messages, EXPENSE_SPEC).filter(F.col("reason").isNull()).select("offset", *EXPENSE_SPEC.feature_fields)
    plan = valid._jdf.queryExecution().analyzed()
    optimised = spark._jsparkSession.sessionState().optimizer().execute(plan).toString()
    assert optimised.count("from_csv") == 1


def test_fields_are_counted_without_taking_the_line_apart(spark):
    lines = {"": 1, ",": 2, "a,b": 2, 'a,"b,c",d': 3, '"a""b,",,': 3, '"open,b': 2, 'a"b,c"': 2, None: None}
    counted = spark.createDataFrame([(line,) for line in lines], "line STRING").select("line", field_count("line").alias("n"))
    assert {r["line"]: r["n"] for r in counted.collect()} == lines
    assert "split(" not in counted._jdf.queryExecution().analyzed().toString()


def test_forest_learns_from_lines_that_are_stored_in_full(spark):
    train = spark.range(0, 80, 1, 4).select(
        (F.col("id") % 50).cast("int").alias("age"), F.when(F.col("id") % 2 == 0, "male").otherwise("female").alias("sex"),
        F.lit(25.5).alias("bmi"), F.lit(1).alias("children"), F.when(F.col("id") % 3 == 0, "yes").otherwise("no").alias("smoker"),
        F.col("id").cast("double").alias("expenses"), F.lit("a file").alias("file_path"))
    seen = {}
    # Other tests of the session may have left tables in storage.
    earlier = {i.id() for i in spark.sparkContext._jsc.sc().getRDDStorageInfo()}

    class Settings:
        def estimator(self, label):
            return self

        def fit(self, data):
            infos = spark.sparkContext._jsc.sc().getRDDStorageInfo()
            seen.update(columns=data.columns, stored=max(i.numCachedPartitions() for i in infos if i.id() not in earlier))

    fit_encoded(fit_encoding(train, EXPENSE_SPEC), train, EXPENSE_SPEC, Settings())
    assert seen == {"columns": [FEATURES, "expenses"], "stored": 4}


def test_jobs_on_the_same_training_lines_check_them_once(spark, sf001, monkeypatch):
    made = []

    def counted(*args, **kwargs):
        made.append(1)
        return valid_training(*args, **kwargs)

    monkeypatch.setattr(inputs, "_STORED", {})
    monkeypatch.setattr(inputs, "valid_training", counted)
    monkeypatch.setattr(modelling, "valid_training", counted)
    monkeypatch.setattr(streams, "valid_training", counted, raising=False)
    monkeypatch.setattr(modelling, "_FORESTS", {})
    shown = modelling.score_rows(spark, sf001).count()
    means = streams._train_label_stats(spark, sf001).first()
    assert len(made) == 1
    expected = valid_training(spark, sf001)
    assert shown == keyed_split(expected).filter("split = 'test'").count()
    assert abs(means["train_mean_label"] - expected.agg(F.avg("expenses")).first()[0]) < 1e-6
