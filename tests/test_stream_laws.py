"""Laws of the streaming jobs on the sf0.01 message table."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from costforest.operators.forest import load_model
from costforest.operators.messages import valid_messages
from costforest.plans import streams
from costforest.plans.inputs import spec_of
from costforest.plans.training import trained_model
from costforest.sources.tables import table
from costforest.streaming.scoring import DOCUMENTS, ScoringWriter, score_messages
from costforest.streaming.sinks import BatchFolders


def test_stream_scores_every_valid_message_like_batch(spark, sf001):
    spec = spec_of(spark, sf001)
    model, _, _ = trained_model(spark, sf001)
    streamed = streams.stream_predict(spark, sf001)
    msgs = table(spark, sf001, "expense_messages")
    from costforest.operators.messages import classify_messages
    batch = score_messages(model, classify_messages(msgs, spec), spec, ["partition", "offset"])
    cols = ["partition", "offset", "age", "sex", "bmi", "children", "smoker", "region",
            "timestamp", "prediction"]
    assert streamed.count() == valid_messages(msgs, spec).count()
    assert streamed.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert batch.select(*cols).exceptAll(streamed.select(*cols)).count() == 0


def test_documents_and_quarantine_partition_the_topic(spark, sf001):
    docs = streams.stream_document_sink(spark, sf001)
    scored = streams.stream_predict(spark, sf001)
    dead = streams.stream_parse_quarantine(spark, sf001)
    total = table(spark, sf001, "expense_messages").count()
    assert docs.count() == scored.count()
    assert scored.count() + dead.count() == total
    first = json.loads(docs.first()["document"])
    assert set(first) == {"age", "sex", "bmi", "children", "smoker", "timestamp", "prediction"}


def test_replayed_batch_adds_no_document(spark, sf001):
    spec = spec_of(spark, sf001)
    _, path, _ = trained_model(spark, sf001)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    writer = ScoringWriter(load_model(path), spec, out)
    batch = table(spark, sf001, "expense_messages").limit(500)
    writer(batch, 0)
    first = BatchFolders(out).read(spark, DOCUMENTS, fmt="text").count()
    writer(batch, 0)
    assert BatchFolders(out).read(spark, DOCUMENTS, fmt="text").count() == first


def test_micro_batches_deliver_each_message_once_in_order(spark, sf001):
    out = streams.micro_batch_write(spark, sf001)
    assert out.count() == table(spark, sf001, "expense_messages").count()
    assert out.select("partition", "offset").distinct().count() == out.count()
    w = Window.partitionBy("partition").orderBy("offset")
    back = out.withColumn("prev", F.lag("batch_id").over(w)).filter(F.col("prev") > F.col("batch_id"))
    assert back.count() == 0
    assert out.select("batch_id").distinct().count() > 1


def test_transformer_chain_features_match_batch(spark, sf001):
    chained = streams.transformer_chain(spark, sf001)
    assert chained.count() == streams.stream_predict(spark, sf001).count()
    joined = chained.join(streams.stream_predict(spark, sf001), ["partition", "offset"])
    wrong = joined.filter(
        (F.col("features")[0] != F.col("age").cast("double"))
        | (F.col("features")[3] != F.col("children").cast("double"))
        | (F.col("features")[4] != F.col("bmi")))
    assert wrong.count() == 0


def test_chain_in_wrong_order_is_an_error(spark, sf001):
    model, _, _ = trained_model(spark, sf001)
    spec = spec_of(spark, sf001)
    msgs = valid_messages(table(spark, sf001, "expense_messages").limit(50), spec)
    stages = list(model.stages)
    with pytest.raises(Exception):
        streams.apply_chain(msgs, [stages[-1]] + stages[:-1]).collect()


def test_batch_and_stream_agree(spark, sf001):
    out = streams.batch_stream_consistency(spark, sf001)
    assert out.count() > 0
    assert out.filter(F.col("stream_prediction").isNull()).count() == 0
    assert out.filter(F.col("batch_prediction") != F.col("stream_prediction")).count() == 0


def test_daily_monitors_cover_all_scored_messages(spark, sf001):
    n = streams.stream_predict(spark, sf001).count()
    by_day = streams.stream_prediction_by_day(spark, sf001)
    assert by_day.agg(F.sum("n_scored")).first()[0] == n
    drift = streams.stream_category_drift(spark, sf001)
    assert drift.agg(F.sum("n_valid")).first()[0] == n
    assert drift.select("train_smoker_share").distinct().count() == 1
