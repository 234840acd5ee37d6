"""Number the rows of groups without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costforest.session import materialize


def rank_in_groups(rows: DataFrame, group: str, order: list[Column], name: str = "index") -> DataFrame:
    """Add ``name``: each row's position, from 0, in its group's ``order``.

    The rows are written in ranges of that order.  Each range is numbered by
    itself and starts where the ranges before it end; only these starts, one
    per range and group, are broadcast.  ``order`` should leave no ties.
    """
    ranges = materialize(rows.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()), "ranked")
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("n_rows")).select(
        group, "_range", F.coalesce(F.sum("n_rows").over(earlier), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order)) - 1
    return ranges.withColumn("_within", within).join(F.broadcast(starts), [group, "_range"]).select(
        *rows.columns, (F.col("_start") + F.col("_within")).cast("int").alias(name))
