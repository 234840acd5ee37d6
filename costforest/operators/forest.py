"""The expense forest: fit, describe, save and load.

The model is one ``PipelineModel``: the encoding stages followed by a
``RandomForestRegressionModel``.  A prediction is the mean of the trees'
outputs.  MLlib fits the trees from per-partition histograms, so fitting
scales with the executors; the fit input is persisted for the passes the
learner makes and released afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession

from costforest.operators.features import FEATURES, encoding_stages
from costforest.operators.line_groups import WEIGHT, grouped_lines
from costforest.session import stored_for_learning
from costforest.spec import ExpenseSpec

PREDICTION = "prediction"


@dataclass(frozen=True)
class ForestSettings:
    """Forest parameters; the defaults are MLlib's regression defaults."""

    num_trees: int = 20
    max_depth: int = 5
    max_bins: int = 32
    subsampling_rate: float = 1.0
    feature_subset: str = "auto"
    bootstrap: bool = True
    seed: int = 0

    def estimator(self, label: str) -> RandomForestRegressor:
        return RandomForestRegressor(
            featuresCol=FEATURES, labelCol=label, predictionCol=PREDICTION,
            numTrees=self.num_trees, maxDepth=self.max_depth,
            maxBins=self.max_bins, impurity="variance", bootstrap=self.bootstrap,
            subsamplingRate=self.subsampling_rate,
            featureSubsetStrategy=self.feature_subset, seed=self.seed)


def fit_model(train: DataFrame, spec: ExpenseSpec,
              settings: ForestSettings = ForestSettings(),
              handle_invalid: str = "error", persist: bool = True) -> PipelineModel:
    """Fit encoding and forest on ``train`` as one pipeline.

    ``persist=False`` when the caller already holds the input in storage.
    """
    data = train.persist(StorageLevel.MEMORY_AND_DISK) if persist else train
    try:
        encoding = Pipeline(stages=encoding_stages(spec, handle_invalid)).fit(data)
        return fit_encoded(encoding, data, spec, settings)
    finally:
        if persist:
            data.unpersist()


def encoded_for_learning(encoding: PipelineModel, train: DataFrame, spec: ExpenseSpec) -> DataFrame:
    """Features, label and, for many lines, ``WEIGHT`` in storage; the caller releases it.

    Lines are encoded once, and only what the learner's passes need is stored.
    """
    lines = grouped_lines(train, spec)
    return stored_for_learning(encoding.transform(lines).select(
        FEATURES, spec.label, *[c for c in lines.columns if c == WEIGHT]))


def fit_forest_stage(data: DataFrame, label: str, settings: ForestSettings) -> RandomForestRegressionModel:
    """Fit the forest alone on what ``encoded_for_learning`` gives."""
    estimator = settings.estimator(label)
    return (estimator.setWeightCol(WEIGHT) if WEIGHT in data.columns else estimator).fit(data)


def fit_encoded(encoding: PipelineModel, train: DataFrame, spec: ExpenseSpec,
                settings: ForestSettings = ForestSettings()) -> PipelineModel:
    """Fit the forest on lines encoded by a fitted encoding; return both as one pipeline."""
    data = encoded_for_learning(encoding, train, spec)
    try:
        return PipelineModel(stages=[*encoding.stages, fit_forest_stage(data, spec.label, settings)])
    finally:
        data.unpersist()


def forest_of(model) -> RandomForestRegressionModel:
    if isinstance(model, RandomForestRegressionModel):
        return model
    for stage in reversed(model.stages):
        if isinstance(stage, RandomForestRegressionModel):
            return stage
    raise ValueError("model holds no random forest")


def save_model(model, path: str) -> str:
    """Save, replacing an earlier model at ``path``."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def tree_summary(spark: SparkSession, model) -> DataFrame:
    """``tree_id, depth, n_nodes`` per tree (model metadata, not data)."""
    trees = forest_of(model).trees
    rows = [(i, t.depth, t.numNodes) for i, t in enumerate(trees)]
    return spark.createDataFrame(rows, "tree_id INT, depth INT, n_nodes INT")


def importance_table(spark: SparkSession, model, spec: ExpenseSpec) -> DataFrame:
    """``feature, importance`` normalised to sum 1, one row per slot."""
    imp = forest_of(model).featureImportances.toArray()
    total = float(sum(imp))
    rows = [(name, float(v) / total if total > 0 else 0.0)
            for name, v in zip(spec.feature_slots, imp)]
    return spark.createDataFrame(rows, "feature STRING, importance DOUBLE")
