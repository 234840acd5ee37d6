"""Interrupted, long-running and empty streams, and what they leave behind."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from costforest.plans import streams
from costforest.plans.inputs import spec_of, valid_training
from costforest.plans.training import trained_model
from costforest.session import work_path
from costforest.sources.messages import folder_stream, portions_in_order
from costforest.sources.tables import table
from costforest.streaming.scoring import run_available, run_interrupted, score_continuously


def test_interrupted_batch_is_uncommitted_and_repeated(spark, sf001):
    out = work_path(spark, "interrupted")
    checkpoint, topic = f"{out}/_checkpoint", f"{out}/_topic"
    messages = table(spark, sf001, "expense_messages")
    writer = streams.DecodedBatchWriter(out)
    next(portions_in_order(messages, topic, 2))
    run_interrupted(folder_stream(spark, topic), writer, checkpoint)
    local = checkpoint.removeprefix("file:")
    assert os.path.exists(f"{local}/offsets/0") and not os.path.exists(f"{local}/commits/0")
    assert 0 < writer.out.read(spark, "decoded").count() < spark.read.parquet(topic).count()
    run_available(folder_stream(spark, topic), writer, checkpoint)
    assert writer.out.read(spark, "decoded").count() == spark.read.parquet(topic).count()


def test_long_running_job_waits_resumes_and_repeats_nothing(spark, sf001):
    _, model_path, _ = trained_model(spark, sf001)
    out = work_path(spark, "continuous")
    topic = f"{out}/_topic"
    for _ in portions_in_order(table(spark, sf001, "expense_messages"), topic, 2):
        job = score_continuously(folder_stream(spark, topic), model_path, spec_of(spark, sf001), out,
                                 f"{out}/_checkpoint", every="1 second")
        job.processAllAvailable()
        assert job.isActive
        job.stop()
    columns = ["partition", "offset", "age", "prediction"]
    got, want = streams.stored_documents(spark, out).select(columns), streams.stream_predict(spark, sf001).select(columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_weekly_drift_covers_all_valid_messages(spark, sf001):
    weeks = streams.model_drift_by_week(spark, sf001).collect()
    assert sum(w["n_scored"] for w in weeks) == streams.stream_predict(spark, sf001).count()
    low, high = valid_training(spark, sf001).agg(F.min("expenses"), F.max("expenses")).first()
    for w in weeks:
        assert w["week_start"].weekday() == 0 and low <= w["mean_prediction"] <= high
        assert w["drift"] == w["mean_prediction"] - w["test_mean_label"]


def test_empty_topic_gives_empty_results(spark, sf001):
    folder = work_path(spark, "empty_topic").removeprefix("file:")
    os.makedirs(folder)
    for name in ("landing_files", "expense_rows", "column_spec"):
        shutil.copyfile(f"{sf001}/{name}.parquet", f"{folder}/{name}.parquet")
    table(spark, sf001, "expense_messages").limit(0).write.parquet(f"{folder}/expense_messages.parquet")
    for job in (streams.stream_predict, streams.latest_batch_snapshot, streams.stream_document_sink,
                streams.micro_batch_write, streams.messages_per_hour, streams.stream_dedupe_retries):
        assert job(spark, folder).isEmpty()
