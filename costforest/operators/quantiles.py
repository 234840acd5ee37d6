"""Exact quantiles per group without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rank accuracy asked of the approximate quantiles, and the distance to them
# (as a share of the lines) within which the exact value is looked for.
ACCURACY = 10_000
MARGIN = 5 / ACCURACY


def exact_quantile(rows: DataFrame, by: str, value: str, percent: int) -> DataFrame:
    """``by, <value>``: the smallest value that ``percent`` of a group's values do not exceed.

    Approximate quantiles on both sides of the wanted rank bracket it.  Values
    below the bracket are only counted, and the ranking runs over the distinct
    values inside it, about a thousandth of the group.  Nulls are not counted;
    a group without values has no row.  The groups must be few (they are
    broadcast), such as the values of a validated category.
    """
    given = rows.select(by, F.col(value).alias("value")).filter(F.col("value").isNotNull())
    share = percent / 100
    bracket = F.percentile_approx(
        "value", [max(0.0, share - MARGIN), min(1.0, share + MARGIN)], ACCURACY)
    rough = given.groupBy(by).agg(F.count(F.lit(1)).alias("total"), bracket.alias("bracket"))
    counted = (given.join(F.broadcast(rough), by)
               .filter(F.col("value") <= F.col("bracket")[1])
               .groupBy(by, "total", F.when(F.col("value") >= F.col("bracket")[0], F.col("value")).alias("value"))
               .agg(F.count(F.lit(1)).alias("n")))
    so_far = F.sum("n").over(Window.partitionBy(by).orderBy(F.asc_nulls_first("value")))
    return (counted.withColumn("so_far", so_far)
            .filter(F.col("so_far") * 100 >= F.col("total") * percent)
            .groupBy(by).agg(F.min("value").alias(value)))
