"""Explain and correct the predictions of the saved forest."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costforest.operators.features import FEATURES
from costforest.operators.forest import PREDICTION, load_model, save_model
from costforest.operators.metrics import regression_metrics
from costforest.operators.tree_effects import forest_effects
from costforest.plans.inputs import spec_of, valid_scoring
from costforest.plans.modelling import held_out_predictions, keyed_forest
from costforest.session import materialize, work_path

CALIBRATED = "calibrated"


def explain_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Amount that each feature of a scoring line adds to or takes from its prediction.

    ``base`` is the prediction for a line of which nothing is known; with the
    five effects, which are exact Shapley values, it sums to ``prediction``.
    """
    spec = spec_of(spark, folder)
    model, path = keyed_forest(spark, folder)
    prepared = forest_effects(spark, model, path)
    shared = spark.sparkContext.broadcast(prepared)

    @F.pandas_udf("array<double>")
    def effects(features: pd.Series) -> pd.Series:
        return pd.Series(list(shared.value.explain(np.array(features.tolist()))))

    scored = model.transform(valid_scoring(spark, folder, spec)).select(
        "file_path", "line_no", PREDICTION, effects(vector_to_array(F.col(FEATURES))).alias("effects"))
    return scored.select(
        "file_path", "line_no", PREDICTION, F.lit(float(prepared.base)).alias("base"),
        *[F.col("effects")[spec.feature_slots.index(c)].alias(f"{c}_effect") for c in spec.feature_fields])


def fit_calibration(scored: DataFrame, label: str = "label") -> IsotonicRegressionModel | None:
    """The never-falling function of the prediction that is closest to the labels (least squares).

    Lines are first merged by prediction, of which a forest has few.  Between
    two predictions the function runs straight, outside them it is constant.
    None without lines.
    """
    levels = materialize(scored.groupBy(PREDICTION).agg(F.avg(label).alias("label"), F.count(F.lit(1)).cast("double").alias("n")), "levels")
    if levels.isEmpty():
        return None
    return IsotonicRegression(featuresCol=PREDICTION, labelCol="label", weightCol="n", predictionCol=CALIBRATED).fit(levels)


def calibrate_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions corrected at levels where the forest is too high or too low on held-out lines.

    The correction is saved with encoding and forest as one model, which scores
    the lines.
    """
    model, _ = keyed_forest(spark, folder)
    correction = fit_calibration(held_out_predictions(spark, folder))
    whole = PipelineModel(stages=[*model.stages, *([correction] if correction else [])])
    path = save_model(whole, work_path(spark, "calibrated_forest"))
    scored = load_model(path).transform(valid_scoring(spark, folder))
    calibrated = F.col(CALIBRATED) if correction else F.lit(None).cast("double").alias(CALIBRATED)
    return scored.select("file_path", "line_no", PREDICTION, calibrated)


def exchange_values(rows: DataFrame, columns: list[str], key: tuple[str, ...], bucket_rows: int = 10_000) -> DataFrame:
    """Add ``other_<column>``: the value that another row has there, each row's value given away once.

    Rows are dealt at random, by a hash of their unique ``key``, into buckets of about
    ``bucket_rows``, in which every row takes the value of the next in an order drawn for each column.  So values
    move across all rows without a sort of the whole table.  Columns hold no nulls.
    """
    buckets = max(1, rows.count() // bucket_rows)
    dealt = rows.withColumn("bucket", F.pmod(F.xxhash64(*key), F.lit(buckets)))
    for c in columns:
        drawn = Window.partitionBy("bucket").orderBy(F.xxhash64(F.lit(c), *key), *key)
        whole = drawn.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        dealt = dealt.withColumn(f"other_{c}", F.coalesce(F.lead(c).over(drawn), F.first(c).over(whole)))
    return dealt.drop("bucket")


def permutation_importance(spark: SparkSession, folder: str) -> DataFrame:
    """How much worse the forest predicts held-out lines when one feature's values are exchanged between them.

    Unlike the importance by impurity, this shows what a feature is worth on
    lines that the forest has not seen: near zero, it could be left out.
    """
    spec = spec_of(spark, folder)
    model, _ = keyed_forest(spark, folder)
    fields, key = list(spec.feature_fields), ("file_path", "line_no")
    lines = materialize(held_out_predictions(spark, folder).select(*key, *fields, "label"), "held_out")
    variants = [F.struct(F.lit(changed).alias("column_name"), *[F.col(f"other_{c}" if c == changed else c).alias(c) for c in fields])
                for changed in ["", *fields]]
    stacked = exchange_values(lines, fields, key).select("label", F.explode(F.array(*variants)).alias("line")).select("label", "line.*")
    errors = materialize(regression_metrics(model.transform(stacked), label="label", by=["column_name"]), "errors")
    usual = errors.filter("column_name = ''").agg(F.first("rmse")).scalar()
    return errors.filter("column_name != ''").select("column_name", "n", usual.alias("rmse"), F.col("rmse").alias("exchanged_rmse"),
                                                     (F.col("rmse") - usual).alias("importance"))
