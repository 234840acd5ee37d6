"""Jobs without a SQL statement, checked by exact round trips on the tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from costforest.plans import ingestion, messaging, scoring, streams
from costforest.streaming.scoring import SCORED
from costforest.streaming.sinks import BatchFolders

FIELDS = ["age", "sex", "bmi", "children", "smoker", "region"]


def _empty_as_null(df):
    return df.select("file_path", "line_no", *[
        F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
        for c, t in df.dtypes if c in FIELDS])


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_message_round_trip_returns_cast_rows(spark, tables):
    want = _empty_as_null(ingestion.cast_columns(spark, tables))
    got = messaging.message_round_trip(spark, tables)
    assert _same(got.select(*want.columns), want)


def test_csv_sink_round_trip_returns_cast_rows(spark, tables):
    want = _empty_as_null(ingestion.cast_columns(spark, tables))
    got = _empty_as_null(messaging.csv_sink_round_trip(spark, tables))
    assert _same(got.select(*want.columns), want)


def test_json_documents_hold_parsed_fields(spark, tables):
    docs = messaging.json_documents(spark, tables)
    schema = ("age INT, sex STRING, bmi DOUBLE, children INT, smoker STRING, region STRING, "
              "timestamp BIGINT")
    back = docs.select("partition", "offset", F.from_json("document", schema).alias("d")) \
        .select("partition", "offset", "d.*")
    parsed = messaging.parse_messages(spark, tables).withColumn(
        "timestamp", F.unix_millis("timestamp"))
    assert _same(back, parsed.select(*back.columns))
    assert docs.filter(~F.col("document").contains('"region":')).count() == 0


def test_stream_documents_hold_stream_predictions(spark, sf001):
    docs = streams.stream_document_sink(spark, sf001)
    schema = ("age INT, sex STRING, bmi DOUBLE, children INT, smoker STRING, timestamp BIGINT, "
              "prediction DOUBLE")
    back = docs.select("partition", "offset", F.from_json("document", schema).alias("d")) \
        .select("partition", "offset", "d.*")
    scored = streams.stream_predict(spark, sf001).select(*back.columns)
    assert _same(back, scored)


def test_snapshot_is_the_last_scored_batch(spark, sf001):
    out = streams.scoring_run(spark, sf001)
    scored = BatchFolders(out).read(spark, SCORED)
    last = scored.agg(F.max("batch_id")).first()[0]
    want = scored.filter(F.col("batch_id") == last).select(
        "age", "sex", "bmi", "children", "smoker", "timestamp", "prediction")
    assert _same(streams.latest_batch_snapshot(spark, sf001), want)


def test_smokers_predicted_higher_within_each_sex(spark, sf001):
    rows = scoring.prediction_summary_by_group(spark, sf001).collect()
    by = {(r["sex"], r["smoker"]): r for r in rows}
    for sex in ("female", "male"):
        assert by[(sex, "yes")]["mean_prediction"] > by[(sex, "no")]["mean_prediction"]
    for r in rows:
        assert r["min_prediction"] <= r["mean_prediction"] <= r["max_prediction"]
