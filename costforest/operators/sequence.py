"""Order-dependent operators over long ordered sequences, without hot tasks.

A message topic partition is an ordered sequence (by offset) that may hold
a large share of all messages.  A window partitioned by the topic partition
alone would sort that share in one task.  These operators cut each sequence
into offset buckets of at most ``bucket`` positions, work inside each
bucket with a window, and carry what crosses a bucket boundary through a
per-bucket summary (one row per bucket), itself ordered with a window over
a table ``bucket`` times smaller than the data.

* ``previous_row``: the values of the row at the highest lower position;
* ``running_max_before``: the largest value among all lower positions.

Both are exact for any gaps in the positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET = 1 << 18


def _bucket(order_col: str, bucket: int):
    return F.floor(F.col(order_col) / F.lit(bucket)).cast("bigint")


def previous_row(df: DataFrame, group_cols, order_col: str, value_cols,
                 bucket: int = DEFAULT_BUCKET, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + order_col`` and ``prefix + v`` for each value column.

    They hold the row with the highest lower ``order_col`` in its group, or
    null for the first row of a group.
    """
    group_cols = list(group_cols)
    value_cols = list(value_cols)
    carried = [order_col] + value_cols
    b = "_bucket"
    data = df.withColumn(b, _bucket(order_col, bucket))
    w = Window.partitionBy(*group_cols, b).orderBy(order_col)
    inner = data.select("*", *[F.lag(c).over(w).alias(f"_in_{c}") for c in carried])
    last = (data.groupBy(*group_cols, b)
            .agg(F.max_by(F.struct(*carried), F.col(order_col)).alias("_last")))
    wb = Window.partitionBy(*group_cols).orderBy(b)
    carry = last.select(*group_cols, b, F.lag("_last").over(wb).alias("_carry"))
    out = inner.join(carry, group_cols + [b], "left")
    first_in_bucket = F.col(f"_in_{order_col}").isNull()
    cols = [F.when(first_in_bucket, F.col(f"_carry.{c}")).otherwise(F.col(f"_in_{c}"))
            .alias(prefix + c) for c in carried]
    return out.select(*df.columns, *cols)


def running_max_before(df: DataFrame, group_cols, order_col: str, value_col: str,
                       bucket: int = DEFAULT_BUCKET, name: str = "max_before") -> DataFrame:
    """Add ``name``: the largest ``value_col`` among lower positions in the group."""
    group_cols = list(group_cols)
    b = "_bucket"
    data = df.withColumn(b, _bucket(order_col, bucket))
    w = (Window.partitionBy(*group_cols, b).orderBy(order_col)
         .rowsBetween(Window.unboundedPreceding, -1))
    inner = data.withColumn("_in_max", F.max(value_col).over(w))
    per_bucket = data.groupBy(*group_cols, b).agg(F.max(value_col).alias("_bmax"))
    wb = (Window.partitionBy(*group_cols).orderBy(b)
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_bucket.select(*group_cols, b, F.max("_bmax").over(wb).alias("_carry_max"))
    out = inner.join(carry, group_cols + [b], "left")
    best = F.greatest(F.col("_in_max"), F.col("_carry_max"))
    return out.select(*df.columns, best.alias(name))
