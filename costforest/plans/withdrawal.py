"""Take wrongly delivered files back out of the training set and the saved model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from costforest.operators.forest import save_model
from costforest.operators.validation import valid_lines
from costforest.plans.inputs import spec_of
from costforest.plans.sql_parts import lines_ctes
from costforest.plans.training import train_and_evaluate, trained_model
from costforest.session import work_path
from costforest.sources.tables import table
from costforest.sources.training_table import TrainingTable
from costforest.spec import ExpenseSpec

BULK_EXPORT = "landing/history_bulk_export.csv"


def withdraw_files(target: TrainingTable, files: Sequence[str], spec: ExpenseSpec, model_path: str, metrics_path: str) -> None:
    """Withdraw files from a training table, and replace the saved model by one trained on the rest."""
    target.withdraw(files)
    train_and_evaluate(valid_lines(target.read(), spec), spec, model_path, metrics_path)


def withdraw_landing_files(spark: SparkSession, folder: str, files: Sequence[str] = (BULK_EXPORT,), out: str | None = None) -> DataFrame:
    """The training set after some ingested files were withdrawn and ingestion ran again.

    The table, ``model`` and ``metrics`` go below ``out``, by default a new work folder.
    """
    spec = spec_of(spark, folder)
    base = out or work_path(spark, "withdraw_landing_files")
    arrived, rows = table(spark, folder, "landing_files"), table(spark, folder, "expense_rows")
    target = TrainingTable(spark, f"{base}/training_table")
    target.ingest(arrived, rows, spec)
    save_model(trained_model(spark, folder)[0], f"{base}/model")
    withdraw_files(target, files, spec, f"{base}/model", f"{base}/metrics")
    target.ingest(arrived, rows, spec)
    return target.read()


# Reference SQL (DuckDB, tables as views) stating what the job returns.

WITHDRAW_LANDING_FILES_SQL = f"WITH {lines_ctes()}\nSELECT * FROM train_lines WHERE file_path <> '{BULK_EXPORT}'"
