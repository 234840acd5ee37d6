"""Structured Streaming jobs over the expense topic.

The ``expense_messages`` table is read as a stream of Parquet files (production
reads Kafka with the same columns).  Jobs that need messages in order, or
several micro-batches, let the table arrive in portions.  Every job writes per batch id, overwriting, so a
replayed batch adds nothing, and keeps its progress in a checkpoint.  The
"final result over the stream" of a job is its output folder read back.

Scoring loads the pipeline saved by ``train_evaluate`` once per query.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costforest.functions.csv_text import utf8_text
from costforest.functions.timefmt import utc_hour_start
from costforest.operators.features import FEATURES
from costforest.operators.forest import PREDICTION, forest_of, load_model, save_model
from costforest.operators.messages import classify_messages
from costforest.operators.sequence import running_max_before
from costforest.operators.splits import SPLIT, keyed_split
from costforest.plans.inputs import spec_of, stored_training, training_state
from costforest.plans.messaging import MESSAGE_FIELDS_CTE, scoring_payloads, topic_lines
from costforest.plans.modelling import keyed_forest
from costforest.plans.sql_parts import field_sql
from costforest.plans.scoring import batch_predict
from costforest.plans.training import trained_model
from costforest.session import work_path
from costforest.sources.messages import folder_stream, portions_in_order, publish
from costforest.sources.tables import read_if_present, source_state, table
from costforest.streaming.retries import KEPT, RetryFilter
from costforest.streaming.scoring import (
    DEAD_LETTER, DOCUMENTS, SCORED, SNAPSHOT, DOCUMENT_FIELDS, ScoringWriter,
    read_output, run_available, run_interrupted)
from costforest.streaming.sinks import BatchFolders

RETRY_WINDOW_MS = 15 * 60 * 1000
#: Bounds a micro-batch over a large table, and with it what scoring holds in storage.
BATCH_BYTES = 256 << 30

_RUNS: dict = {}


def topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The message table as a stream, in the order of its files."""
    # A pattern, as the file source takes a single file only that way.
    return folder_stream(spark, f"{folder.rstrip('/')}/expense_messages.parquet*",
                         maxBytesPerTrigger=BATCH_BYTES)


def scoring_run(spark: SparkSession, folder: str) -> str:
    """Output root of one complete scoring run over the topic, for the current tables."""
    key = source_state(spark, folder, "expense_messages") + training_state(spark, folder)
    if key not in _RUNS:
        spec = spec_of(spark, folder)
        _, model_path, _ = trained_model(spark, folder)
        out = work_path(spark, "stream_predict")
        writer = ScoringWriter(load_model(model_path), spec, out)
        run_available(topic_stream(spark, folder), writer,
                      f"{out}/_checkpoint")
        _RUNS[key] = out
    return _RUNS[key]


SCORED_SCHEMA = ("topic STRING, partition INT, offset BIGINT, age INT, sex STRING, bmi DOUBLE, "
                 "children INT, smoker STRING, region STRING, timestamp BIGINT, "
                 "prediction DOUBLE")


def stream_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages of the topic scored as a stream, one row per message."""
    out = scoring_run(spark, folder)
    return read_output(spark, out, SCORED, SCORED_SCHEMA).select(
        "partition", "offset", "age", "sex", "bmi", "children", "smoker", "region",
        "timestamp", PREDICTION)


def stored_documents(spark: SparkSession, out: str) -> DataFrame:
    """The documents that a scoring stream wrote below ``out``, keyed by partition and offset."""
    fields = ", ".join(["_id STRING", "age INT", "sex STRING", "bmi DOUBLE", "children INT",
                        "smoker STRING", "timestamp BIGINT", "prediction DOUBLE"])
    docs = BatchFolders(out).read(spark, DOCUMENTS, "value STRING", fmt="text").select(
        F.from_json("value", fields).alias("d"))
    ident = F.split(F.col("d._id"), ":")
    return docs.select(ident[1].cast("int").alias("partition"),
                       ident[2].cast("bigint").alias("offset"),
                       *[F.col(f"d.{f}").alias(f) for f in DOCUMENT_FIELDS])


def stream_document_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON documents the scoring stream wrote, one per valid message."""
    return stored_documents(spark, scoring_run(spark, folder)).select(
        "partition", "offset",
        F.to_json(F.struct(*DOCUMENT_FIELDS), {"ignoreNullFields": "false"}).alias("document"))


def latest_batch_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV snapshot of the latest non-empty scored micro-batch."""
    return stored_snapshot(spark, scoring_run(spark, folder))


def stored_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The snapshot below ``out``; no rows while there has been no valid message."""
    schema = ("age INT, sex STRING, bmi DOUBLE, children INT, smoker STRING, "
              "timestamp BIGINT, prediction DOUBLE")
    found = read_if_present(spark, BatchFolders(out).path(SNAPSHOT), "csv", schema, header=True)
    return spark.createDataFrame([], schema) if found is None else found


def stream_parse_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the scoring stream diverted to its dead-letter output."""
    out = scoring_run(spark, folder)
    schema = "topic STRING, partition INT, offset BIGINT, reason STRING, payload STRING"
    return read_output(spark, out, DEAD_LETTER, schema).select(
        "partition", "offset", "reason", "payload")


def _train_label_stats(spark: SparkSession, folder: str) -> DataFrame:
    v = stored_training(spark, folder)
    return v.agg(F.avg("expenses").alias("train_mean_label"),
                 F.avg((F.col("smoker") == "yes").cast("double")).alias("train_smoker_share"),
                 F.avg((F.col("sex") == "female").cast("double")).alias("train_female_share"))


def _by_day(scored: DataFrame) -> DataFrame:
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / F.lit(86_400_000)).cast("int"))
    return scored.withColumn("day", day)


def stream_prediction_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Scored messages and mean prediction per UTC day, with the training mean."""
    scored = _by_day(stream_predict(spark, folder))
    stats = _train_label_stats(spark, folder)
    daily = scored.groupBy("day").agg(F.count(F.lit(1)).alias("n_scored"),
                                      F.avg(PREDICTION).alias("mean_prediction"))
    return daily.withColumn("train_mean_label", stats.select("train_mean_label").scalar())


def stream_category_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Daily smoker and female shares of scored messages against training."""
    scored = _by_day(stream_predict(spark, folder))
    stats = _train_label_stats(spark, folder)
    daily = scored.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_valid"),
        F.avg((F.col("smoker") == "yes").cast("double")).alias("smoker_share"),
        F.avg((F.col("sex") == "female").cast("double")).alias("female_share"))
    return daily.select(
        "*", stats.select("train_smoker_share").scalar().alias("train_smoker_share"),
        stats.select("train_female_share").scalar().alias("train_female_share"))


class ValidMessageWriter:
    """Writes the valid messages of each batch, typed, replacing replays."""

    def __init__(self, spec, out_root: str):
        self.spec = spec
        self.out = BatchFolders(out_root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        c = classify_messages(batch, self.spec)
        valid = c.filter(F.col("reason").isNull()).select(
            "partition", "offset", *self.spec.feature_fields, "timestamp")
        self.out.write("valid", valid, batch_id)


def stream_restart_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages after runs that broke off in a micro-batch and were resumed.

    The topic arrives in portions.  The run that takes up a portion fails with
    half of its batch written; the next one resumes from the same checkpoint.
    """
    spec = spec_of(spark, folder)
    out = work_path(spark, "stream_restart_recovery")
    topic, checkpoint = f"{out}/_topic", f"{out}/_checkpoint"
    writer = ValidMessageWriter(spec, out)
    for _ in portions_in_order(table(spark, folder, "expense_messages"), topic):
        run_interrupted(folder_stream(spark, topic), writer, checkpoint)
        run_available(folder_stream(spark, topic), writer, checkpoint)
    schema = ("partition INT, offset BIGINT, age INT, sex STRING, bmi DOUBLE, children INT, "
              "smoker STRING, timestamp TIMESTAMP")
    return read_output(spark, out, "valid", schema).drop("batch_id")


class DecodedBatchWriter:
    """Hands each micro-batch of decoded messages to a writer keyed by batch id."""

    def __init__(self, out_root: str):
        self.out = BatchFolders(out_root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        decoded = batch.select("partition", "offset", utf8_text("value").alias("text"))
        self.out.write("decoded", decoded, batch_id)


def micro_batch_write(spark: SparkSession, folder: str) -> DataFrame:
    """Every message once, with its decoded text and the id of its micro-batch."""
    out = work_path(spark, "micro_batch_write")
    topic = f"{out}/_topic"
    for _ in portions_in_order(table(spark, folder, "expense_messages"), topic):
        run_available(folder_stream(spark, topic), DecodedBatchWriter(out), f"{out}/_checkpoint")
    return read_output(spark, out, "decoded", "partition INT, offset BIGINT, text STRING") \
        .select("partition", "offset", "text", F.col("batch_id").cast("bigint"))


def transformer_chain(spark: SparkSession, folder: str) -> DataFrame:
    """The saved encoding and forest applied in order to the message stream.

    Both come from one fit: a forest only understands the encoding that it was
    trained on.
    """
    spec = spec_of(spark, folder)
    model, _ = keyed_forest(spark, folder)
    base = work_path(spark, "transformer_chain")
    encoding_path = save_model(PipelineModel(stages=model.stages[:-1]), f"{base}/encoding")
    forest_path = save_model(forest_of(model), f"{base}/forest")
    chain = [PipelineModel.load(encoding_path), RandomForestRegressionModel.load(forest_path)]
    stream = topic_stream(spark, folder)
    valid = classify_messages(stream, spec).filter(F.col("reason").isNull())
    scored = apply_chain(valid, chain).select(
        "partition", "offset", vector_to_array(F.col(FEATURES)).alias(FEATURES), PREDICTION)
    folders = BatchFolders(base)
    run_available(scored, lambda df, i: folders.write("scored", df, i), f"{base}/_checkpoint")
    return folders.read(spark, "scored").drop("batch_id")


def apply_chain(df: DataFrame, transformers) -> DataFrame:
    """Apply fitted transformers in registration order."""
    for t in transformers:
        df = t.transform(df)
    return df


MESSAGE_LOG = "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"


def message_log(spark: SparkSession, stream: DataFrame, name: str, schema: str,
                summarise: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> DataFrame:
    """Run a stream to its end into a log of small rows, and read the log.

    ``summarise`` turns each micro-batch into the rows to store.

    Comparing a message with earlier ones of its partition is left to the
    reader of the log, so it does not depend on the order of arrival, and a
    partition with most of the messages is shared out by ranges of offsets.
    """
    folders = BatchFolders(work_path(spark, name))
    run_available(stream, lambda df, i: folders.write("log", summarise(df), i), folders.path("_checkpoint"))
    return folders.read(spark, "log", schema).drop("batch_id")


def messages_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, valid messages and late messages per UTC hour over the stream.

    A message is late when a lower offset of its partition has a later time;
    it counts in its own hour.
    """
    keep = ["topic", "partition", "offset", "timestamp"]
    classified = classify_messages(topic_stream(spark, folder), spec_of(spark, folder), keep=keep)
    seen = message_log(spark, classified.select(*keep, F.col("reason").isNull().alias("valid")),
                       "messages_per_hour", f"{MESSAGE_LOG}, valid BOOLEAN")
    timed = running_max_before(seen, ["topic", "partition"], "offset", "timestamp")
    return timed.groupBy(utc_hour_start("timestamp").alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_if("valid").alias("n_valid"),
        F.count_if(F.col("timestamp") < F.col("max_before")).alias("n_late"))


def stream_dedupe_retries(spark: SparkSession, folder: str,
                          window_ms: int = RETRY_WINDOW_MS) -> DataFrame:
    """The stream without producer retries (same payload as the previous
    message of the partition, 0 to 15 minutes later).

    The topic arrives in portions, so that chains of retries also cross from one
    micro-batch to the next.
    """
    out = work_path(spark, "stream_dedupe_retries")
    for _ in portions_in_order(table(spark, folder, "expense_messages"), f"{out}/_topic"):
        run_available(folder_stream(spark, f"{out}/_topic"), RetryFilter(out, window_ms), f"{out}/_checkpoint")
    return read_output(spark, out, KEPT, MESSAGE_LOG).select("partition", "offset", "timestamp")


def model_drift_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Mean prediction of each week's messages against the mean label of held-out lines.

    A growing distance between the two says that the model is due for
    retraining.  Weeks begin on Monday, UTC; late messages count in their own.
    """
    spec = spec_of(spark, folder)
    model, _ = keyed_forest(spark, folder)
    valid = classify_messages(topic_stream(spark, folder), spec).filter(F.col("reason").isNull())
    scored = message_log(spark, model.transform(valid).select("timestamp", PREDICTION),
                         "model_drift_by_week", "timestamp TIMESTAMP, prediction DOUBLE")
    held_out = keyed_split(stored_training(spark, folder)).filter(F.col(SPLIT) == "test")
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / 86_400_000_000).cast("int"))
    weekly = scored.groupBy(F.trunc(day, "week").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_scored"), F.avg(PREDICTION).alias("mean_prediction"))
    return weekly.withColumn(
        "test_mean_label", held_out.agg(F.avg(spec.label)).scalar()).withColumn(
        "drift", F.col("mean_prediction") - F.col("test_mean_label"))


def batch_stream_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Batch predictions against the same lines published and scored as a stream."""
    spec = spec_of(spark, folder)
    _, model_path, _ = trained_model(spark, folder)
    topic = work_path(spark, "scoring_topic")
    publish(scoring_payloads(spark, folder), topic)
    out = work_path(spark, "batch_stream_consistency")
    writer = ScoringWriter(load_model(model_path), spec, out, keep=("key",), snapshot=False)
    stream = folder_stream(spark, topic, "key BINARY, value BINARY, timestamp TIMESTAMP",
                           maxBytesPerTrigger=BATCH_BYTES)
    run_available(stream, writer, f"{out}/_checkpoint")
    streamed = topic_lines(read_output(spark, out, SCORED)).select(
        "file_path", "line_no", F.col(PREDICTION).alias("stream_prediction"))
    batch = batch_predict(spark, folder).select(
        "file_path", "line_no", F.col(PREDICTION).alias("batch_prediction"))
    return batch.join(streamed, ["file_path", "line_no"], "left").select(
        "file_path", "line_no", "batch_prediction", "stream_prediction")


# Reference SQL (DuckDB, tables as views): the final results of the
# model-free stream jobs, stated over the whole message table.

STREAM_PARSE_QUARANTINE_SQL = f"""WITH {MESSAGE_FIELDS_CTE}
SELECT partition, "offset", reason,
  CASE WHEN reason IN ('null_value', 'bad_utf8') THEN NULL ELSE txt END AS payload
FROM classified WHERE reason IS NOT NULL"""

STREAM_RESTART_RECOVERY_SQL = f"""WITH {MESSAGE_FIELDS_CTE}
SELECT partition, "offset", {field_sql('age', 'raw_age')} AS age,
  {field_sql('sex', 'raw_sex')} AS sex, {field_sql('bmi', 'raw_bmi')} AS bmi,
  {field_sql('children', 'raw_children')} AS children,
  {field_sql('smoker', 'raw_smoker')} AS smoker, timezone('UTC', "timestamp") AS "timestamp"
FROM classified WHERE reason IS NULL"""

STREAM_DEDUPE_RETRIES_SQL = """SELECT partition, "offset", timezone('UTC', "timestamp") AS "timestamp" FROM (
  SELECT *, lag(value) OVER w AS pv, lag("timestamp") OVER w AS pt
  FROM expense_messages WINDOW w AS (PARTITION BY topic, partition ORDER BY "offset"))
WHERE NOT coalesce(value IS NOT NULL AND value = pv
                   AND epoch_us("timestamp") - epoch_us(pt) BETWEEN 0 AND 900000000, false)"""

MESSAGES_PER_HOUR_SQL = f"""WITH {MESSAGE_FIELDS_CTE},
flagged AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset"
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM classified)
SELECT date_trunc('hour', timezone('UTC', "timestamp")) AS window_start,
  count(*) AS n_messages, count(*) FILTER (WHERE reason IS NULL) AS n_valid,
  count(*) FILTER (WHERE "timestamp" < m) AS n_late
FROM flagged GROUP BY 1"""
