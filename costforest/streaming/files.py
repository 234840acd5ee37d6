"""Incremental jobs over folders of arriving CSV files.

A text file stream with a checkpoint hands out each new ``*.csv`` file
once (names starting with ``_`` or ``.`` are never listed).  Each
micro-batch holds whole files, so the batch is turned into the zone tables
exactly as a folder scan would (``sources.csv_files.zone_tables``), the
acceptance rules drop files with a wrong header, and the result is written
to a folder named by the batch id, replacing an earlier attempt of the same
batch.  With ``trigger(availableNow=True)`` a run takes every file that has
arrived and stops; a run with no new file writes nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costforest.operators.forest import PREDICTION
from costforest.plans.scoring import score_lines
from costforest.sources.csv_files import text_stream, with_row_ids, zone_tables
from costforest.sources.landing import LANDING, SCORING, accepted_lines
from costforest.spec import ExpenseSpec
from costforest.streaming.scoring import run_available
from costforest.streaming.sinks import BatchFolders

LINES = "lines"
FILES = "files"
SCORED = "scored"


class IngestCsvBatch:
    """``foreachBatch`` callback adding accepted files' lines to a training table."""

    def __init__(self, spec: ExpenseSpec, out_root: str, zone: str = LANDING):
        self.spec = spec
        self.zone = zone
        self.out = BatchFolders(out_root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        text = with_row_ids(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            files, rows = zone_tables(text, self.spec, self.zone)
            self.out.write(LINES, accepted_lines(files, rows, self.spec, self.zone), batch_id)
            self.out.write(FILES, files, batch_id)
        finally:
            text.unpersist()


class ScoreCsvBatch:
    """``foreachBatch`` callback scoring the valid lines of new scoring files."""

    def __init__(self, model, spec: ExpenseSpec, out_root: str):
        self.model = model
        self.spec = spec
        self.out = BatchFolders(out_root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        text = with_row_ids(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            files, rows = zone_tables(text, self.spec, SCORING)
            lines = accepted_lines(files, rows, self.spec, SCORING).join(
                files.select("file_path", F.col("modified_at").alias("file_modified_at")),
                "file_path")
            scored = score_lines(
                self.model, lines, self.spec, keep=("file_path", "line_no", "file_modified_at"),
                columns=("file_path", "line_no", "file_modified_at", "age", "sex", "children",
                         "smoker", PREDICTION))
            self.out.write(SCORED, scored, batch_id)
        finally:
            text.unpersist()


def ingest_csv_folder(spark: SparkSession, landing_dir: str, spec: ExpenseSpec,
                      out_root: str, checkpoint: str) -> DataFrame:
    """Run the ingestion stream over what has arrived; return all ingested lines."""
    run_available(text_stream(spark, landing_dir), IngestCsvBatch(spec, out_root), checkpoint)
    out = BatchFolders(out_root)
    schema = ", ".join(["file_path STRING", "line_no BIGINT"]
                       + [f"{c} STRING" for c in spec.csv_columns])
    return out.read(spark, LINES, schema).drop("batch_id")


def score_csv_folder(spark: SparkSession, scoring_dir: str, model, spec: ExpenseSpec,
                     out_root: str, checkpoint: str) -> DataFrame:
    """Score the scoring files that arrived since the last run; return all results."""
    run_available(text_stream(spark, scoring_dir), ScoreCsvBatch(model, spec, out_root),
                  checkpoint)
    schema = ("file_path STRING, line_no BIGINT, file_modified_at TIMESTAMP, age INT, "
              "sex STRING, children INT, smoker STRING, prediction DOUBLE")
    return BatchFolders(out_root).read(spark, SCORED, schema).drop("batch_id")
