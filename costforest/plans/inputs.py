"""The shared inputs of the jobs, built from a data folder.

* ``training_lines``: distinct lines of accepted landing files, as text;
* ``valid_training``: those whose features and label are valid, typed;
* ``stored_training``: the same lines, written as a table once for all jobs that read them again;
* ``scoring_lines`` / ``valid_scoring``: the same for the scoring zone.

Each is a lazy DataFrame over the folder's Parquet tables, so a job that
uses one pays only for the columns and rows it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costforest.operators.validation import valid_lines
from costforest.session import materialize
from costforest.sources.landing import LANDING, SCORING, accepted_lines, delivered_lines
from costforest.sources.tables import expense_spec, source_state, table
from costforest.spec import ExpenseSpec

_SPECS: dict = {}
_STORED: dict = {}


def spec_of(spark: SparkSession, folder: str) -> ExpenseSpec:
    """The folder's column spec (a fixed-size table), read again when it has changed."""
    key = (spark.sparkContext.applicationId, source_state(spark, folder, "column_spec"))
    if key not in _SPECS:
        _SPECS[key] = expense_spec(spark, folder)
    return _SPECS[key]


def training_state(spark: SparkSession, folder: str) -> tuple:
    """State of all tables that a model of the folder is trained on."""
    return (spark.sparkContext.applicationId, folder.rstrip("/"),
            source_state(spark, folder, "column_spec", "landing_files", "expense_rows"))


def training_lines(spark: SparkSession, folder: str, spec: ExpenseSpec | None = None) -> DataFrame:
    spec = spec or spec_of(spark, folder)
    return accepted_lines(table(spark, folder, "landing_files"),
                          table(spark, folder, "expense_rows"), spec, LANDING)


def valid_training(spark: SparkSession, folder: str, spec: ExpenseSpec | None = None,
                   keep=("file_path", "line_no")) -> DataFrame:
    spec = spec or spec_of(spark, folder)
    return _distinct_valid(spark, folder, "expense_rows", LANDING, spec, spec.checked_fields, keep)


def stored_training(spark: SparkSession, folder: str) -> DataFrame:
    """``valid_training`` as a table below the checkpoint root, until the training tables change.

    Fitting, judging and describing by the same lines then types them and drops
    their copies once.
    """
    key = training_state(spark, folder)
    if key not in _STORED:
        _STORED[key] = materialize(valid_training(spark, folder), "valid_training")
    return _STORED[key]


def scoring_lines(spark: SparkSession, folder: str, spec: ExpenseSpec | None = None) -> DataFrame:
    spec = spec or spec_of(spark, folder)
    return accepted_lines(table(spark, folder, "landing_files"),
                          table(spark, folder, "scoring_rows"), spec, SCORING)


def valid_scoring(spark: SparkSession, folder: str, spec: ExpenseSpec | None = None,
                  keep=("file_path", "line_no")) -> DataFrame:
    spec = spec or spec_of(spark, folder)
    return _distinct_valid(spark, folder, "scoring_rows", SCORING, spec, spec.feature_fields, keep)


def _distinct_valid(spark: SparkSession, folder: str, rows: str, zone: str, spec: ExpenseSpec,
                    fields, keep) -> DataFrame:
    """Copies of a line are equal, so they are dropped once invalid lines are gone and fields typed."""
    valid = valid_lines(table(spark, folder, rows), spec, fields, keep)
    return delivered_lines(table(spark, folder, "landing_files"), valid, spec, zone).distinct()
