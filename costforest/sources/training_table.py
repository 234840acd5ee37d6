"""Append-only tables that take each source file once.

Layout below a table folder:

* ``data/run_id=<id>/``: the rows one run added;
* ``files/run_id=<id>/``: the files that run took;
* ``commits/run_id=<id>/``: one row in one file, written last;
* ``staging/<id>/``: the file list a run fixed before writing;
* ``withdrawn/run_id=<id>/``: files taken back out, in one file.

A run is committed once its ``commits`` row exists.  That is a single file, so
it appears at once or not at all, however many files the list takes.  Readers
take only what committed runs wrote, so a run stopped anywhere before that
leaves nothing visible; the next run sees those files as new and
takes them under a fresh run id.  Nothing is deleted or rewritten, and a
run with no new file writes nothing.  Readers and later runs skip withdrawn
files, so their rows are out of the table from that moment on.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from costforest.sources.landing import LANDING, accepted_files, distinct_lines
from costforest.sources.tables import read_if_present
from costforest.spec import ExpenseSpec

LINE_COLUMNS = ("file_path", "line_no", "age", "sex", "bmi", "children",
                "smoker", "region", "expenses")


class IncrementalTable:
    """Rows built from source files, each file processed exactly once."""

    def __init__(self, spark: SparkSession, path: str, empty_schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.empty_schema = empty_schema

    def committed_files(self) -> DataFrame:
        files = read_if_present(self.spark, f"{self.path}/files")
        runs = self._committed_runs()
        if files is None or runs is None:
            return self.spark.createDataFrame([], "file_path STRING, run_id STRING")
        return files.join(runs, "run_id", "left_semi").select("file_path", "run_id")

    def _committed_runs(self) -> DataFrame | None:
        runs = read_if_present(self.spark, f"{self.path}/commits")
        return None if runs is None else runs.select("run_id")

    def read(self) -> DataFrame:
        """Rows of committed runs."""
        runs = self._committed_runs()
        data = read_if_present(self.spark, f"{self.path}/data")
        if runs is None or data is None:
            return self.spark.createDataFrame([], self.empty_schema)
        cols = [c for c in data.columns if c != "run_id"]
        return data.join(runs, "run_id", "left_semi").join(self.withdrawn_files(), "file_path", "left_anti").select(*cols)

    def withdrawn_files(self) -> DataFrame:
        files = read_if_present(self.spark, f"{self.path}/withdrawn")
        return self.spark.createDataFrame([], "file_path STRING") if files is None else files.select("file_path")

    def withdraw(self, files: Sequence[str]) -> None:
        """Take files back out and keep them out; unknown and repeated ones change nothing more."""
        self.spark.createDataFrame([(f,) for f in files], "file_path STRING").coalesce(1) \
            .write.parquet(f"{self.path}/withdrawn/run_id={uuid.uuid4().hex}")

    def run(self, candidates: DataFrame,
            build: Callable[[DataFrame], DataFrame]) -> int:
        """Process candidate files not taken before; return their number.

        ``candidates`` has a ``file_path`` column; ``build`` maps the fixed
        list of new files to the rows to append.
        """
        new_files = (candidates.select("file_path").distinct()
                     .join(self.committed_files(), "file_path", "left_anti")
                     .join(self.withdrawn_files(), "file_path", "left_anti"))
        if new_files.isEmpty():
            return 0
        run_id = uuid.uuid4().hex
        stage_path = f"{self.path}/staging/{run_id}"
        # The file count is observed on the staging write, not counted again.
        observed = Observation("staged_files")
        new_files.observe(observed, F.count(F.lit(1)).alias("n")) \
            .write.mode("overwrite").parquet(stage_path)
        n_files = int(observed.get["n"])
        staged = self.spark.read.parquet(stage_path)
        if n_files == 0:
            return 0
        build(staged).write.mode("overwrite").parquet(f"{self.path}/data/run_id={run_id}")
        staged.write.mode("overwrite").parquet(f"{self.path}/files/run_id={run_id}")
        self.spark.range(1).select(F.lit(n_files).alias("n_files")).coalesce(1) \
            .write.mode("overwrite").parquet(f"{self.path}/commits/run_id={run_id}")
        return n_files


class TrainingTable(IncrementalTable):
    """The cumulative training set: distinct lines of accepted landing files."""

    def __init__(self, spark: SparkSession, path: str, columns=LINE_COLUMNS):
        schema = ", ".join(
            f"{c} {'BIGINT' if c == 'line_no' else 'STRING'}" for c in columns)
        super().__init__(spark, path, schema)
        self.columns = tuple(columns)

    def ingest(self, landing_files: DataFrame, rows: DataFrame, spec: ExpenseSpec,
               zone: str = LANDING) -> int:
        """Add the lines of accepted files not ingested before."""
        def build(files: DataFrame) -> DataFrame:
            return distinct_lines(rows.join(files, "file_path", "left_semi")).select(*self.columns)
        return self.run(accepted_files(landing_files, spec, zone), build)
