"""Load the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from costforest.spec import EXPENSE_SPEC, ExpenseSpec, spec_from_table


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; Catalyst prunes columns and rows."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_if_present(spark: SparkSession, path: str, fmt: str = "parquet",
                    schema: str | None = None, **options) -> DataFrame | None:
    """Read a folder written by these jobs, or None when nothing is there yet."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def source_state(spark: SparkSession, folder: str, *names: str) -> tuple:
    """Paths, sizes and modification times of the files behind some tables.

    Results that a session keeps are tied to this state, so that they are
    built anew once a table has changed.  A missing table has no files.
    """
    state = []
    for name in names:
        files = read_if_present(spark, f"{folder.rstrip('/')}/{name}.parquet", "binaryFile")
        if files is not None:
            # Only the file listing is read, not the contents.
            state += sorted(map(tuple, files.select("path", "length", "modificationTime").collect()))
    return tuple(state)


def expense_spec(spark: SparkSession, folder: str) -> ExpenseSpec:
    """The spec from the folder's ``column_spec`` table, else the default."""
    try:
        return spec_from_table(table(spark, folder, "column_spec"))
    except Exception as exc:  # a folder without the table uses the default
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return EXPENSE_SPEC
        raise
