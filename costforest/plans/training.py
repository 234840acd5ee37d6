"""Training jobs: fit the encoding and forest, evaluate, save.

``train_evaluate`` is the central job.  It splits the valid training lines
about 80/20 by a seeded hash of each line's identity, fits the encoding and
the forest on the train side as one pipeline, saves that pipeline, and
writes R² and RMSE of both sides as a table.  Scoring jobs load the saved
pipeline, so features and predictions never depend on scoring data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costforest.operators.forest import ForestSettings, fit_model, save_model
from costforest.operators.metrics import regression_metrics
from costforest.operators.splits import SPLIT, random_split
from costforest.plans.inputs import spec_of, stored_training, training_state
from costforest.session import materialize, work_path
from costforest.spec import ExpenseSpec


def train_and_evaluate(valid: DataFrame, spec: ExpenseSpec, model_path: str,
                       metrics_path: str, settings: ForestSettings = ForestSettings(),
                       test_fraction: float = 0.2, seed: int = 0, write: bool = True):
    """Fit on the train side, save the model, write and return the metrics.

    The split lines are first written as a table (see ``materialize``), the
    input of every pass the fit and the evaluation make.  ``write=False`` when
    ``valid`` is such a table already.

    Returns ``(model, metrics)`` with metrics ``split, n, r2, rmse`` read
    back from the written table.
    """
    spark = valid.sparkSession
    data = random_split(valid, test_fraction, seed, key_cols=("file_path", "line_no"))
    if write:
        data = materialize(data, "training_set")
    data = data.select(SPLIT, *spec.checked_fields)
    model = fit_model(data.filter(F.col(SPLIT) == "train"), spec,
                      ForestSettings(**{**settings.__dict__, "seed": seed}), persist=False)
    save_model(model, model_path)
    metrics = regression_metrics(model.transform(data), label=spec.label, by=[SPLIT])
    metrics.write.mode("overwrite").parquet(metrics_path)
    return model, spark.read.parquet(metrics_path)


_MODELS: dict = {}


def trained_model(spark: SparkSession, folder: str, seed: int = 0):
    """(model, model_path, metrics_path) of ``train_evaluate`` on a folder.

    The fitted model is remembered until the training tables change, so jobs
    that score with "the model of train_evaluate" reuse one fit.
    """
    key = (training_state(spark, folder), seed)
    if key not in _MODELS:
        spec = spec_of(spark, folder)
        base = work_path(spark, "train_evaluate")
        model, _ = train_and_evaluate(
            stored_training(spark, folder), spec,
            f"{base}/model", f"{base}/metrics", seed=seed, write=False)
        _MODELS[key] = (model, f"{base}/model", f"{base}/metrics")
    return _MODELS[key]


def train_evaluate(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """R² and RMSE of the expense forest on both sides of an 80/20 split."""
    _, _, metrics_path = trained_model(spark, folder, seed)
    return spark.read.parquet(metrics_path).select("split", "n", "r2", "rmse")
