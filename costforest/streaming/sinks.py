"""Micro-batch sinks that are exactly-once under replay.

``foreachBatch`` is at-least-once: after a failure Spark runs the last
uncommitted batch again with the same id and the same input.  Every sink
here therefore writes a batch to a folder named by its batch id and
overwrites it, so a replay replaces the earlier attempt instead of adding
to it.  Readers take the union of the batch folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from costforest.sources.tables import read_if_present

BATCH_ID = "batch_id"


class BatchFolders:
    """Named outputs below one root, one ``batch_id=<n>`` folder per batch."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame, batch_id: int, fmt: str = "parquet") -> None:
        """Replace batch ``batch_id`` of output ``name`` with ``df``."""
        df.write.mode("overwrite").format(fmt).save(f"{self.path(name)}/{BATCH_ID}={batch_id}")

    def read_batch(self, spark: SparkSession, name: str, batch_id: int, schema: StructType) -> DataFrame:
        """What was written for one batch of ``name`` as Parquet."""
        return spark.read.schema(schema).parquet(f"{self.path(name)}/{BATCH_ID}={batch_id}")

    def read(self, spark: SparkSession, name: str, schema: str | None = None,
             fmt: str = "parquet") -> DataFrame:
        """All batches of ``name`` with their ``batch_id`` column."""
        full = None if schema is None else f"{schema}, {BATCH_ID} BIGINT"
        df = read_if_present(spark, self.path(name), fmt, full)
        if df is None:
            if schema is None:
                raise FileNotFoundError(self.path(name))
            return spark.createDataFrame([], full)
        return df


def document_text(df: DataFrame, fields) -> DataFrame:
    """One JSON object per row over ``fields``; nulls kept as JSON null."""
    return df.select(F.to_json(F.struct(*[F.col(f) for f in fields]),
                               {"ignoreNullFields": "false"}).alias("value"))


def write_documents(df: DataFrame, target: str, batch_id: int, fields, key_cols,
                    fmt: str = "json", options: dict | None = None) -> None:
    """Write one document per row, replacing any earlier attempt of the batch.

    Each document carries an ``_id`` built from the message key.
    ``fmt="json"`` writes JSON Lines to ``target/batch_id=<n>``; a document
    store connector (``fmt="mongodb"``) upserts by ``_id``, so a replayed
    batch rewrites the same documents.
    """
    doc_id = F.concat_ws(":", *[F.col(c).cast("string") for c in key_cols])
    docs = df.select(doc_id.alias("_id"), *fields)
    if fmt == "json":
        document_text(docs, ["_id"] + list(fields)).write.mode("overwrite").text(
            f"{target}/{BATCH_ID}={batch_id}")
        return
    docs.write.format(fmt).mode("append").options(**(options or {})).save()


def replace_snapshot(df: DataFrame, path: str) -> None:
    """Overwrite the headered CSV snapshot at ``path`` with ``df``."""
    df.write.mode("overwrite").option("header", "true").csv(path)
