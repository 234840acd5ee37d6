"""Regression metrics as one distributed aggregation.

R² is ``1 - SSE / SST`` with SST the total sum of squares around the
group's own mean (``n * var_pop``); it can be negative.  When SST is 0 the
convention is 1.0 for a perfect fit and 0.0 otherwise.  RMSE is
``sqrt(SSE / n)``.  Partial aggregation keeps the shuffle to one row per
group and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(df: DataFrame, label: str = "label",
                       prediction: str = "prediction", by=()) -> DataFrame:
    """``by..., n, r2, rmse`` over ``df``."""
    err = F.pow(F.col(label) - F.col(prediction), 2)
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err).alias("_sse"),
        F.var_pop(F.col(label)).alias("_var"))
    sst = F.col("_var") * F.col("n")
    r2 = (F.when(sst > 0, 1 - F.col("_sse") / sst)
          .when(F.col("_sse") == 0, F.lit(1.0))
          .otherwise(F.lit(0.0)))
    return agg.select(*by, F.col("n").cast("bigint").alias("n"),
                      r2.cast("double").alias("r2"),
                      F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"))
