"""Feature encoding with MLlib stages.

Categorical columns are indexed by falling frequency (ties alphabetically,
nulls not counted), one-hot encoded with the last category dropped, and
assembled with the numeric columns in the spec's slot order.  With two
categories a column gets one slot, 1.0 for its most frequent value.

The fitted stages are saved with the forest as one ``PipelineModel``, so
scoring always uses the training-time dictionaries and never refits them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costforest.spec import ExpenseSpec

FEATURES = "features"


def index_stage(columns, spec: ExpenseSpec, handle_invalid: str = "error") -> StringIndexer:
    return StringIndexer(
        inputCols=list(columns),
        outputCols=[spec.index_name(c) for c in columns],
        stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid)


def encoding_stages(spec: ExpenseSpec, handle_invalid: str = "error") -> list:
    """Index, one-hot and assemble stages for the spec's feature vector.

    ``handle_invalid`` is 'error' (unseen or null categories fail the job)
    or 'keep'; 'keep' adds a slot per column and shifts later slots.
    """
    cats = list(spec.categorical)
    indexer = index_stage(cats, spec, handle_invalid)
    onehot = OneHotEncoder(
        inputCols=indexer.getOutputCols(),
        outputCols=[spec.encoded_name(c) for c in cats],
        dropLast=True,
        handleInvalid="keep" if handle_invalid == "keep" else "error")
    assembler = VectorAssembler(
        inputCols=spec.assembler_inputs(), outputCol=FEATURES,
        handleInvalid="keep" if handle_invalid == "keep" else "error")
    return [indexer, onehot, assembler]


def fit_encoding(lines: DataFrame, spec: ExpenseSpec,
                 handle_invalid: str = "error") -> PipelineModel:
    """Fit the encoding stages; one aggregation counts the categories."""
    return Pipeline(stages=encoding_stages(spec, handle_invalid)).fit(lines)


def feature_array(model, lines: DataFrame, keep) -> DataFrame:
    """Apply a fitted model and return ``keep`` plus ``features`` as an array."""
    return model.transform(lines).select(
        *keep, vector_to_array(F.col(FEATURES)).alias(FEATURES))


def one_hot_slots(model, lines: DataFrame, spec: ExpenseSpec, keep) -> DataFrame:
    """``keep`` plus ``<column>_slot``: the first one-hot slot of each category."""
    out = model.transform(lines)
    return out.select(*keep, *[
        vector_to_array(F.col(spec.encoded_name(c)))[0].alias(f"{c}_slot")
        for c in spec.categorical])


def indexer_of(model):
    """The fitted ``StringIndexerModel`` inside a pipeline model."""
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            return stage
        if isinstance(stage, PipelineModel):
            found = indexer_of(stage)
            if found is not None:
                return found
    return None


def dictionary_table(spark: SparkSession, indexer_model, columns) -> DataFrame:
    """``column_name, category, index`` from a fitted indexer's labels.

    The labels are model metadata (one entry per category), not data.
    """
    rows = [(c, label, i)
            for c, labels in zip(columns, indexer_model.labelsArray)
            for i, label in enumerate(labels)]
    return spark.createDataFrame(rows, "column_name STRING, category STRING, index INT")


def category_counts(lines: DataFrame, columns) -> DataFrame:
    """``column_name, category, n`` for each non-null value of the columns.

    The columns are stacked into one column before a single aggregation, so
    the lines are read once; partial aggregation keeps the shuffle small.
    """
    stacked = lines.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("category"))
        for c in columns])).alias("kv")).select("kv.*")
    return (stacked.filter(F.col("category").isNotNull())
            .groupBy("column_name", "category").agg(F.count(F.lit(1)).alias("n")))


def encoding_report(spark: SparkSession, model, lines: DataFrame, columns) -> DataFrame:
    """The fitted dictionary with each category's line count."""
    labels = dictionary_table(spark, indexer_of(model), columns)
    counts = category_counts(lines, columns)
    return (labels.join(counts, ["column_name", "category"], "left")
            .select("column_name", "category", "index",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))
