"""Batch scoring with the saved training-time pipeline.

Scoring never refits: it loads the ``PipelineModel`` written by training,
so a line's features and prediction do not depend on the other lines in
its batch.  The model is applied as narrow projections (index lookup,
one-hot, assemble, tree ensemble) inside one stage: no exchange, no Python.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costforest.operators.features import category_counts, feature_array, fit_encoding
from costforest.operators.forest import PREDICTION, load_model, save_model
from costforest.operators.quantiles import exact_quantile
from costforest.operators.validation import REASON, RAW_VALUE, check_lines
from costforest.plans.inputs import spec_of, valid_scoring, valid_training
from costforest.plans.modelling import held_out_predictions, keyed_forest
from costforest.plans.sql_parts import valid_ctes
from costforest.plans.training import train_and_evaluate, trained_model
from costforest.session import work_path
from costforest.sources.landing import (
    SCORING, accepted_files, accepted_lines, arrival_cutoffs, arrived_by, delivered_lines, distinct_lines)
from costforest.sources.tables import table
from costforest.sources.training_table import IncrementalTable
from costforest.spec import ExpenseSpec

OUTPUT_COLUMNS = ("file_path", "line_no", "age", "sex", "children", "smoker", PREDICTION)
OUTPUT_SCHEMA = ("file_path STRING, line_no BIGINT, age INT, sex STRING, children INT, "
                 "smoker STRING, prediction DOUBLE")


def score_lines(model, lines: DataFrame, spec: ExpenseSpec,
                columns=OUTPUT_COLUMNS, keep=("file_path", "line_no")) -> DataFrame:
    """Validate text lines, score the valid ones, project the output columns."""
    checked = check_lines(lines, spec, spec.feature_fields, keep=keep)
    valid = checked.filter(F.col(REASON).isNull())
    return model.transform(valid).select(*columns)


def score_files(spark: SparkSession, model_path: str, landing_files: DataFrame,
                rows: DataFrame, spec: ExpenseSpec, output_path: str,
                rejected_path: str | None = None) -> DataFrame:
    """Score every valid line of accepted scoring files to a headered CSV folder.

    Invalid lines go to ``rejected_path`` with their reason.  The checked
    lines are persisted for the two writes and released afterwards.  The
    result is the CSV folder read back with its declared schema.
    """
    model = load_model(model_path)
    lines = accepted_lines(landing_files, rows, spec, SCORING)
    checked = check_lines(lines, spec, spec.feature_fields).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scored = model.transform(checked.filter(F.col(REASON).isNull())).select(*OUTPUT_COLUMNS)
        scored.write.mode("overwrite").csv(output_path, header=True)
        if rejected_path:
            (checked.filter(F.col(REASON).isNotNull())
                .select("file_path", "line_no", REASON, RAW_VALUE)
                .write.mode("overwrite").parquet(rejected_path))
    finally:
        checked.unpersist()
    return spark.read.csv(output_path, header=True, schema=OUTPUT_SCHEMA)


def batch_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Score the accepted scoring files with the saved model into CSV."""
    spec = spec_of(spark, folder)
    _, model_path, _ = trained_model(spark, folder)
    out = work_path(spark, "batch_predict")
    return score_files(spark, model_path, table(spark, folder, "landing_files"),
                       table(spark, folder, "scoring_rows"), spec,
                       f"{out}/predictions", f"{out}/rejected")


def train_then_predict(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Train and evaluate, then score the scoring files with that model.

    Training writes its metrics table and saves the model; scoring loads
    the saved model from storage.  ``model``, ``metrics``, ``predictions`` and
    ``rejected`` go below ``out``, by default a new work folder.
    """
    spec = spec_of(spark, folder)
    base = out or work_path(spark, "train_then_predict")
    train_and_evaluate(valid_training(spark, folder, spec), spec,
                       f"{base}/model", f"{base}/metrics")
    return score_files(spark, f"{base}/model", table(spark, folder, "landing_files"),
                       table(spark, folder, "scoring_rows"), spec,
                       f"{base}/predictions", f"{base}/rejected")


def apply_features_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Feature vectors of valid scoring lines with the saved training encoding."""
    spec = spec_of(spark, folder)
    path = save_model(fit_encoding(valid_training(spark, folder, spec), spec),
                      work_path(spark, "feature_encoding"))
    encoding = PipelineModel.load(path)
    return feature_array(encoding, valid_scoring(spark, folder, spec), ("file_path", "line_no"))


def persist_reload_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of the in-memory model and of its saved-and-reloaded copy."""
    spec = spec_of(spark, folder)
    model, _, _ = trained_model(spark, folder)
    path = save_model(model, work_path(spark, "persist_reload_model"))
    reloaded = load_model(path)
    inputs = valid_scoring(spark, folder, spec)
    first = model.transform(inputs).select(
        "file_path", "line_no", *spec.feature_fields,
        F.col(PREDICTION).alias("prediction_saved"))
    return reloaded.transform(first).select(
        "file_path", "line_no", "prediction_saved",
        F.col(PREDICTION).alias("prediction_reloaded"))


def prediction_batch_invariance(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of a mostly-smoker subset scored alone and with all lines."""
    spec = spec_of(spark, folder)
    _, model_path, _ = trained_model(spark, folder)
    model = load_model(model_path)
    valid = valid_scoring(spark, folder, spec)
    subset = valid.filter((F.col("smoker") == "yes") | (F.col("line_no") % 10 == 0))
    every = model.transform(valid).select(
        "file_path", "line_no", F.col(PREDICTION).alias("prediction_all"))
    part = model.transform(subset).select(
        "file_path", "line_no", F.col(PREDICTION).alias("prediction_subset"))
    return part.join(every, ["file_path", "line_no"]).select(
        "file_path", "line_no", "prediction_all", "prediction_subset")


def prediction_summary_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean, min and max prediction by sex and smoker."""
    preds = batch_predict(spark, folder)
    return preds.groupBy("sex", "smoker").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(PREDICTION).alias("mean_prediction"),
        F.min(PREDICTION).alias("min_prediction"),
        F.max(PREDICTION).alias("max_prediction"))


def prediction_intervals(spark: SparkSession, folder: str, percent: int = 90) -> DataFrame:
    """Predictions with the range that holds the true expenses ``percent`` times in a hundred.

    The half width is that quantile of the forest's absolute errors on held-out
    lines, taken apart for smokers and non-smokers.
    """
    spec = spec_of(spark, folder)
    model, _ = keyed_forest(spark, folder)
    errors = held_out_predictions(spark, folder).select(
        "smoker", F.abs(F.col("label") - F.col(PREDICTION)).alias("width"))
    # At most one row for each allowed value of smoker.
    widths = F.broadcast(exact_quantile(errors, "smoker", "width", percent))
    scored = model.transform(valid_scoring(spark, folder, spec))
    return scored.join(widths, "smoker", "left").select(
        "file_path", "line_no", "smoker", PREDICTION,
        (F.col(PREDICTION) - F.col("width")).alias("lower"),
        (F.col(PREDICTION) + F.col("width")).alias("upper"))


def fill_values(valid: DataFrame, spec: ExpenseSpec) -> DataFrame:
    """One row with a typical value per feature: the most frequent category, the lower median."""
    numeric = [c for c in spec.feature_fields if c not in spec.categorical]
    stacked = valid.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in numeric])).alias("kv")).select("kv.*")
    medians = exact_quantile(stacked, "column_name", "value", 50)
    modes = category_counts(valid, spec.categorical).groupBy("column_name").agg(
        F.min_by("category", F.struct(-F.col("n"), "category")).alias("value"))
    values = medians.withColumn("value", F.col("value").cast("string")).unionByName(modes)
    one = lambda c: F.max(F.when(F.col("column_name") == c, F.col("value")))
    return values.agg(*[
        (one(c).cast("double") if c in numeric else one(c)).cast(spec.types[c]).alias(c)
        for c in spec.feature_fields])


def score_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Score every line of the scoring files; unusable fields take typical training values.

    The typical values are saved beside the model and read from there.
    ``filled`` names the fields that were replaced.
    """
    spec = spec_of(spark, folder)
    _, model_path, _ = trained_model(spark, folder)
    fills_path = f"{model_path}_fill_values"
    fill_values(valid_training(spark, folder, spec), spec).write.mode("overwrite").parquet(fills_path)
    fills = spark.read.parquet(fills_path).first()
    fields = spec.feature_fields
    lines = delivered_lines(table(spark, folder, "landing_files"),
                            table(spark, folder, "scoring_rows"), spec, SCORING)
    typed = check_lines(lines, spec, fields).select("file_path", "line_no", *fields).distinct()
    filled = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in fields]))
    complete = typed.withColumn("filled", filled).withColumns(
        {c: F.coalesce(F.col(c), F.lit(fills[c]).cast(spec.types[c])) for c in fields})
    return load_model(model_path).transform(complete).select(
        "file_path", "line_no", *fields, "filled", PREDICTION)


SCORED_FILE_SCHEMA = ("file_path STRING, line_no BIGINT, file_modified_at TIMESTAMP, age INT, "
                      "sex STRING, children INT, smoker STRING, prediction DOUBLE")


def score_new_arrivals(ledger: IncrementalTable, model, visible_files: DataFrame,
                       rows: DataFrame, spec: ExpenseSpec) -> int:
    """One incremental run: score accepted scoring files not scored before."""
    accepted = accepted_files(visible_files, spec, SCORING)

    def build(files: DataFrame) -> DataFrame:
        chosen = accepted.join(files, "file_path", "left_semi").select(
            "file_path", F.col("modified_at").alias("file_modified_at"))
        lines = distinct_lines(rows.join(chosen, "file_path"))
        return score_lines(model, lines, spec, keep=("file_path", "line_no", "file_modified_at"),
                           columns=("file_path", "line_no", "file_modified_at", "age", "sex",
                                    "children", "smoker", PREDICTION))

    return ledger.run(accepted, build)


def score_new_files(spark: SparkSession, folder: str, parts: int = 3) -> DataFrame:
    """Score scoring files incrementally as they arrive, each file once.

    Arrivals are replayed in ``parts`` runs by arrival time, then one more
    run that finds nothing new; the result is the ledger table read back.
    """
    spec = spec_of(spark, folder)
    model, _, _ = trained_model(spark, folder)
    files = table(spark, folder, "landing_files")
    rows = table(spark, folder, "scoring_rows")
    ledger = IncrementalTable(spark, work_path(spark, "score_new_files"), SCORED_FILE_SCHEMA)
    for cut in arrival_cutoffs(files, parts):
        score_new_arrivals(ledger, model, arrived_by(files, cut), rows, spec)
    score_new_arrivals(ledger, model, files, rows, spec)
    score_new_arrivals(ledger, model, files, rows, spec)
    return ledger.read()


# Reference SQL (DuckDB, tables as views) stating what the exact jobs return.

APPLY_FEATURES_SCORING_SQL = f"""WITH {valid_ctes()},
c AS (SELECT column_name, category, count(*) AS n FROM (
        SELECT 'sex' AS column_name, sex AS category FROM valid_train
        UNION ALL SELECT 'smoker', smoker FROM valid_train) GROUP BY ALL),
top AS (SELECT column_name, category FROM (
          SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, category) AS rn
          FROM c) WHERE rn = 1)
SELECT file_path, line_no,
  [CAST(age AS DOUBLE),
   CASE WHEN sex = (SELECT category FROM top WHERE column_name = 'sex') THEN 1.0 ELSE 0.0 END,
   CASE WHEN smoker = (SELECT category FROM top WHERE column_name = 'smoker')
     THEN 1.0 ELSE 0.0 END,
   CAST(children AS DOUBLE), bmi] AS features
FROM valid_score"""
