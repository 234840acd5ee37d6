"""Session helpers: shared work folders and recommended settings."""

from __future__ import annotations

import math
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings a deployment should use for these jobs.  The caller owns the
# session; ``recommended_conf`` is only a starting point.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Intermediate tables, saved models and streaming checkpoints go below
    it, so they survive the loss of any executor.  The setting must name a
    filesystem every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/costforest/{name}-{uuid.uuid4().hex[:12]}"


#: Lines of training data take far more room in a learner's storage than in a
#: Parquet file.  Spark packs small files into a task by size and number, so files
#: of this many rows bound what one task holds, however large the table is.
ROWS_PER_FILE = 200_000


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table below the checkpoint root and read it back.

    Used before jobs that make many passes over one input (forest fits,
    cross-validation): the lineage is cut at a table on shared storage, so
    a lost executor's partitions are re-read, not recomputed from the raw
    scan, and the exact input of the fit stays on record.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE).parquet(path)
    return spark.read.parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """Persist ``df`` and fill the storage in one parallel pass; the caller releases it.

    MLlib's learners first look at a single row, and a union reads its parts side
    by side.  Over storage still empty, the one would fill a whole partition while
    the other cores wait, and the other would do the same work several times.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    return df


#: A forest's learner holds about 200 bytes for a line, so that a task takes some 50 MB.
ROWS_PER_TASK = 250_000


def stored_for_learning(df: DataFrame) -> DataFrame:
    """``stored`` in parts of a bounded number of rows, for learners; the caller releases it.

    A learner makes tasks of the parts it is given.  Those of a table read from files
    grow with the table, as Spark first aims at one task for each core.  Parts that
    are small enough stay as they are.
    """
    data = stored(df)
    sizes = data.groupBy(F.spark_partition_id()).count().agg(F.max("count").alias("largest"), F.sum("count").alias("total")).first()
    if (sizes["largest"] or 0) <= ROWS_PER_TASK:
        return data
    try:
        return stored(data.repartition(math.ceil(sizes["total"] / ROWS_PER_TASK)))
    finally:
        data.unpersist()
