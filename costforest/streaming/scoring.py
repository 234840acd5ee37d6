"""Score a message stream with the saved pipeline.

``ScoringWriter`` is the ``foreachBatch`` callback of the scoring query.
It holds the fitted pipeline, loaded once when the query starts, and per
micro-batch:

1. parses and classifies every message once, into a table that the writes
   below read, so that no task holds its share of a large batch;
2. writes the invalid ones to a dead-letter output with their reason, so
   a bad message never stops the query; a batch without valid ones ends here;
3. scores the valid messages and writes them, replacing any earlier
   attempt of the same batch id;
4. writes one JSON document per scored message (JSON Lines, or a document
   store connector keyed by the message identity);
5. keeps a CSV snapshot of the latest non-empty batch;
6. appends a per-batch log row (counts) to the batch log.

Progress lives in the query's checkpoint, so a restarted query resumes at
the first uncommitted batch and replays it into the same folders.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from costforest.functions.timefmt import epoch_millis
from costforest.operators.forest import PREDICTION, load_model
from costforest.operators.messages import classify_messages
from costforest.spec import ExpenseSpec
from costforest.streaming.sinks import BatchFolders, replace_snapshot, write_documents

SCORED = "scored"
DEAD_LETTER = "dead_letter"
DOCUMENTS = "documents"
BATCH_LOG = "batch_log"
SNAPSHOT = "snapshot"
CHECKED = "_checked"

DOCUMENT_FIELDS = ("age", "sex", "bmi", "children", "smoker", "timestamp", PREDICTION)
SNAPSHOT_FIELDS = DOCUMENT_FIELDS


def score_messages(model: PipelineModel, classified: DataFrame, spec: ExpenseSpec,
                   keep) -> DataFrame:
    """Valid classified messages with the model's prediction and epoch-ms time."""
    valid = classified.filter(F.col("reason").isNull())
    scored = model.transform(valid)
    fields = list(spec.feature_fields) + list(spec.unwanted)
    return scored.select(*keep, *fields, epoch_millis("timestamp").alias("timestamp"),
                         F.col(PREDICTION))


class ScoringWriter:
    """The ``foreachBatch`` callback that scores and writes one micro-batch."""

    def __init__(self, model: PipelineModel, spec: ExpenseSpec, out_root: str,
                 keep=("topic", "partition", "offset"), documents_format: str = "json",
                 documents_options: dict | None = None, snapshot: bool = True):
        self.model = model
        self.spec = spec
        self.out = BatchFolders(out_root)
        self.keep = list(keep)
        self.documents_format = documents_format
        self.documents_options = documents_options
        self.snapshot = snapshot

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        classified = classify_messages(batch, self.spec, keep=self.keep + ["timestamp"])
        rejected_text = F.when(F.col("reason").isNotNull() & ~F.col("reason").isin("null_value", "bad_utf8"), F.col("payload"))
        # Only what the writes need is kept: of the payloads, those of rejected messages.
        classified = classified.select(
            *self.keep, "timestamp", *self.spec.stream_fields, "reason", rejected_text.alias("payload"))
        self.out.write(CHECKED, classified, batch_id)
        classified = self.out.read_batch(spark, CHECKED, batch_id, classified.schema)
        counts = classified.agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.count(F.when(F.col("reason").isNull(), 1)).alias("n_scored")).first()
        n_messages, n_scored = int(counts["n_messages"]), int(counts["n_scored"])
        if n_messages > n_scored:
            rejected = classified.filter(F.col("reason").isNotNull()).select(
                *self.keep, "reason", "payload")
            self.out.write(DEAD_LETTER, rejected, batch_id)
        if n_scored == 0:
            # Without a valid message the earlier documents, snapshot and log stay as they are.
            return
        scored = score_messages(self.model, classified, self.spec, self.keep)
        self.out.write(SCORED, scored, batch_id)
        # The written rows are read back, so that no message is scored twice.
        scored = self.out.read_batch(spark, SCORED, batch_id, scored.schema)
        write_documents(scored, self.out.path(DOCUMENTS), batch_id, DOCUMENT_FIELDS,
                        self.keep, self.documents_format, self.documents_options)
        if self.snapshot:
            replace_snapshot(scored.select(*SNAPSHOT_FIELDS), self.out.path(SNAPSHOT))
        self._log(spark, batch_id, n_messages, n_scored, self.snapshot)

    def _log(self, spark, batch_id: int, n_messages: int, n_scored: int, wrote: bool) -> None:
        log = spark.createDataFrame(
            [(int(batch_id), int(n_messages), int(n_scored), bool(wrote))],
            "batch BIGINT, n_messages BIGINT, n_scored BIGINT, snapshot_written BOOLEAN")
        self.out.write(BATCH_LOG, log, batch_id)


def run_available(stream: DataFrame, callback, checkpoint: str,
                  name: str | None = None) -> StreamingQuery:
    """Process everything available now through ``callback``, then stop."""
    writer = (stream.writeStream.foreachBatch(callback)
              .option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query


def score_continuously(stream: DataFrame, model_path: str, spec: ExpenseSpec, out_root: str,
                       checkpoint: str, every: str = "5 seconds", **writing) -> StreamingQuery:
    """Score a message stream with a saved model until the caller stops the query.

    Returns the running query.  New messages are taken up ``every`` so often; a
    quiet stream leaves the query waiting.  A restart with the same checkpoint
    goes on where the last run ended.  What a first start takes is up to the
    stream: ``kafka_stream`` gives new messages only.  ``writing`` are further arguments of ``ScoringWriter``.
    """
    writer = ScoringWriter(load_model(model_path), spec, out_root, **writing)
    return (stream.writeStream.foreachBatch(writer)
            .option("checkpointLocation", checkpoint)
            .trigger(processingTime=every).start())


class Interrupted(RuntimeError):
    """A run was cut off on purpose."""


def run_interrupted(stream: DataFrame, callback, checkpoint: str) -> None:
    """Run until half of a micro-batch is written, then fail.

    The batch is not committed, so the next run over the checkpoint gets it
    again, with the same id and input.
    """
    def write_half(batch: DataFrame, batch_id: int) -> None:
        callback(batch.filter(F.col("offset") % 2 == 0), batch_id)
        raise Interrupted(f"batch {batch_id} is half written")

    try:
        run_available(stream, write_half, checkpoint)
    except StreamingQueryException as error:
        if Interrupted.__name__ not in str(error):
            raise


def read_output(spark: SparkSession, out_root: str, name: str,
                schema: str | None = None, fmt: str = "parquet") -> DataFrame:
    return BatchFolders(out_root).read(spark, name, schema, fmt)
