"""Silences, shifts and retries in the message stream against plain versions, and messages scored by the model of their time."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from costforest.operators.forest import PREDICTION, load_model
from costforest.operators.messages import classify_messages
from costforest.operators.ranking import rank_in_groups
from costforest.plans import  scoring, streams
from costforest.plans.inputs import valid_scoring
from costforest.session import work_path
from costforest.sources.messages import MESSAGE_SCHEMA, folder_stream
from costforest.spec import EXPENSE_SPEC
from costforest.streaming import scoring as stream_scoring
from costforest.streaming.retries import KEPT, RetryFilter

UTC = dt.timezone.utc


def message(partition: int, offset: int, seconds: float, value: str | None):
    at = dt.datetime(2026, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=seconds)
    return None, None if value is None else bytearray(value.encode()), "t", partition, offset, at, 0


def test_retry_chain_across_micro_batches(spark):
    """Made-up messages: a chain of retries that three micro-batches share, and a partition that pauses for one of them."""
    out = work_path(spark, "retries")
    batches = [[message(0, 0, 0, "a"), message(0, 1, 5, "a"), message(1, 0, 0, "b")], [message(0, 2, 10, "a"), message(0, 3, 11, None)],
               [message(0, 5, 12, None), message(0, 6, 13, "a"), message(1, 1, 900, "b"), message(1, 2, 1800.001, "b")]]
    kept = RetryFilter(out, 15 * 60 * 1000)
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(f"{out}/_topic")
        if i == 1:
            stream_scoring.run_interrupted(folder_stream(spark, f"{out}/_topic"), kept, f"{out}/_checkpoint")
        stream_scoring.run_available(folder_stream(spark, f"{out}/_topic"), kept, f"{out}/_checkpoint")
    got = kept.out.read(spark, KEPT).select("partition", "offset").collect()
    assert sorted(map(tuple, got)) == [(0, 0), (0, 3), (0, 5), (0, 6), (1, 0), (1, 2)]


def test_batch_without_valid_messages_writes_only_dead_letters(spark, sf001):
    _, model_path, _ = streams.trained_model(spark, sf001)
    out = work_path(spark, "invalid_batch")
    writer = stream_scoring.ScoringWriter(load_model(model_path), EXPENSE_SPEC, out)
    state = lambda: (streams.stored_documents(spark, out).count(), sorted(map(tuple, streams.stored_snapshot(spark, out).collect())),
                     writer.out.read(spark, stream_scoring.BATCH_LOG).count())
    # Made-up messages.
    writer(spark.createDataFrame([message(0, 0, 0, "30,male,25.5,1,no"), message(0, 1, 1, "broken")], MESSAGE_SCHEMA), 0)
    before = state()
    writer(spark.createDataFrame([message(0, 2, 2, "n/a,male,25.5,1,no"), message(0, 3, 3, None)], MESSAGE_SCHEMA), 1)
    assert state() == before and before[0] == len(before[1]) == before[2] == 1
    dead = writer.out.read(spark, stream_scoring.DEAD_LETTER).select("offset", "reason").collect()
    assert sorted(map(tuple, dead)) == [(1, "too_few_fields"), (2, "bad_age"), (3, "null_value")]


def test_predictions_are_those_of_the_model_trained_before(spark, sf001):
    out = work_path(spark, "train_then_predict")
    got = scoring.train_then_predict(spark, sf001, out).select("file_path", "line_no", PREDICTION)
    want = load_model(f"{out}/model").transform(valid_scoring(spark, sf001)).select("file_path", "line_no", PREDICTION)
    assert not got.isEmpty() and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert spark.read.parquet(f"{out}/metrics").count() == 2


def test_ranks_follow_the_order_over_all_ranges(spark):
    rows = [(g, i * 7919 % 1000, f"v{i}") for g in ("x", "y") for i in range(700 if g == "x" else 3)]
    ranked = rank_in_groups(spark.createDataFrame(rows, "name string, n int, value string").repartition(5), "name", [F.desc("n"), F.asc("value")])
    for g in ("x", "y"):
        got = [r["value"] for r in ranked.filter(F.col("name") == g).orderBy("index").collect()]
        assert got == [v for _, n, v in sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))]
    assert sorted(r["index"] for r in ranked.filter("name = 'x'").collect()) == list(range(700))
