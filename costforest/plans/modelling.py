"""Feature encoding, splits, forest fitting and evaluation jobs.

Jobs that make several passes over the valid training lines (fitting,
then scoring both sides) share one table of them below the checkpoint
root, then persist that table for the passes and release it at the end.
Model metadata (dictionaries, trees, importances) is small and built into
DataFrames on the Spark driver; every pass over lines runs on executors.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costforest.operators.features import (
    FEATURES, category_counts, encoding_report, fit_encoding, one_hot_slots)
from costforest.operators.forest import (
    PREDICTION, ForestSettings, encoded_for_learning, fit_encoded, fit_forest_stage, fit_model,
    importance_table, load_model, save_model, tree_summary)
from costforest.operators.metrics import regression_metrics
from costforest.operators.ranking import rank_in_groups
from costforest.operators.splits import SPLIT, fold_of, keyed_split, random_split
from costforest.plans.inputs import spec_of, stored_training, training_lines, training_state, valid_training
from costforest.plans.sql_parts import lines_ctes, md5_hash, valid_ctes
from costforest.session import stored, work_path


def index_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency-ordered dictionary of the raw categorical values.

    Values are indexed exactly as written (no trimming or case change), so there
    may be many; they are counted and ranked on the executors.  Nulls are not counted.
    """
    spec = spec_of(spark, folder)
    counts = category_counts(training_lines(spark, folder, spec), spec.categorical)
    return rank_in_groups(counts, "column_name", [F.desc("n"), F.asc("category")]).select(
        "column_name", "category", "index", "n")


def fit_feature_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and reload the encoding; report its dictionary with counts."""
    spec = spec_of(spark, folder)
    valid = valid_training(spark, folder, spec)
    path = work_path(spark, "feature_encoding")
    save_model(fit_encoding(valid, spec), path)
    reloaded = PipelineModel.load(path)
    return encoding_report(spark, reloaded, valid, spec.categorical)


def _encoded(spark: SparkSession, folder: str):
    spec = spec_of(spark, folder)
    valid = valid_training(spark, folder, spec)
    return spec, valid, fit_encoding(valid, spec)


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot slot of sex and smoker per valid training line."""
    spec, valid, model = _encoded(spark, folder)
    return one_hot_slots(model, valid, spec, ("file_path", "line_no"))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Five-number feature vector and label per valid training line."""
    spec, valid, model = _encoded(spark, folder)
    out = model.transform(valid)
    return out.select("file_path", "line_no",
                      vector_to_array(F.col(FEATURES)).alias(FEATURES),
                      F.col(spec.label).alias("label"))


def keyed_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train or test per valid line by an MD5 hash of its identity."""
    return keyed_split(valid_training(spark, folder)).select("file_path", "line_no", SPLIT)


def random_train_test_split(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """A seeded random 80/20 split of the valid lines."""
    v = valid_training(spark, folder)
    return random_split(v, 0.2, seed, key_cols=("file_path", "line_no")).select(
        "file_path", "line_no", SPLIT)


_FORESTS: dict = {}


def keyed_forest(spark: SparkSession, folder: str, seed: int = 0):
    """(model, path): encoding fitted on all valid lines, forest on the keyed train side.

    The model is saved below the checkpoint folder and remembered until the
    training tables change, so the reports on it share one fit.
    """
    key = (training_state(spark, folder), seed)
    if key not in _FORESTS:
        spec = spec_of(spark, folder)
        valid = stored_training(spark, folder)
        encoding = fit_encoding(valid, spec)
        train = keyed_split(valid).filter(F.col(SPLIT) == "train")
        model = fit_encoded(encoding, train, spec, ForestSettings(seed=seed))
        path = save_model(model, work_path(spark, "fit_forest"))
        _FORESTS[key] = (load_model(path), path)
    return _FORESTS[key]


def fit_forest(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Depth and node count of each tree of the saved forest."""
    model, _ = keyed_forest(spark, folder, seed)
    return tree_summary(spark, model)


def feature_importance(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Impurity-based importance of each feature slot, summing to 1."""
    model, _ = keyed_forest(spark, folder, seed)
    return importance_table(spark, model, spec_of(spark, folder))


def held_out_predictions(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Test-side valid lines with their ``label`` and the saved forest's prediction."""
    spec = spec_of(spark, folder)
    model, _ = keyed_forest(spark, folder, seed)
    test = keyed_split(stored_training(spark, folder)).filter(F.col(SPLIT) == "test")
    return model.transform(test).withColumnRenamed(spec.label, "label")


def score_rows(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Label and forest prediction of each test-side valid line."""
    return held_out_predictions(spark, folder, seed).select(
        "file_path", "line_no", "label", PREDICTION)


def residuals_by_group(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Test-side errors of the forest by sex and smoker."""
    s = held_out_predictions(spark, folder, seed)
    resid = F.col("label") - F.col(PREDICTION)
    return s.groupBy("sex", "smoker").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("label").alias("mean_label"),
        F.avg(resid).alias("mean_residual"),
        F.sqrt(F.avg(resid * resid)).alias("rmse"))


def split_metrics_group_mean(spark: SparkSession, folder: str) -> DataFrame:
    """R² and RMSE per split of a baseline: the train-side group mean.

    The baseline table has one row per sex and smoker pair (at most four)
    and is broadcast; the lines are read once per pass with no shuffle
    besides the two small aggregations.
    """
    spec = spec_of(spark, folder)
    data = keyed_split(valid_training(spark, folder, spec))
    train = data.filter(F.col(SPLIT) == "train")
    means = train.groupBy("sex", "smoker").agg(F.avg(spec.label).alias("group_mean"))
    overall = train.agg(F.avg(spec.label)).scalar()
    scored = data.join(F.broadcast(means), ["sex", "smoker"], "left").withColumn(
        "baseline", F.coalesce(F.col("group_mean"), overall))
    return regression_metrics(scored, label=spec.label, prediction="baseline", by=[SPLIT])


def kfold_forest_cv(spark: SparkSession, folder: str, k: int = 5, seed: int = 0) -> DataFrame:
    """k-fold cross-validated R² and RMSE of the forest.

    Folds come from the identity hash; each fold's model (encoding and
    forest) is fitted on the other folds.  The valid lines are persisted
    for the k fits and released afterwards.
    """
    spec = spec_of(spark, folder)
    data = stored_training(spark, folder).withColumn("fold", fold_of(k))
    data = stored(data.select("fold", *spec.checked_fields))
    results = []
    try:
        for fold in range(k):
            model = fit_model(data.filter(F.col("fold") != fold), spec, ForestSettings(seed=seed),
                              persist=False)
            scored = model.transform(data.filter(F.col("fold") == fold))
            m = regression_metrics(scored, label=spec.label).withColumn("fold", F.lit(fold))
            results.append(m)
        out = results[0]
        for m in results[1:]:
            out = out.unionByName(m)
        path = work_path(spark, "kfold_forest_cv")
        n_all = data.agg(F.count(F.lit(1))).scalar()
        (out.select(F.col("fold").cast("int"), (n_all - F.col("n")).cast("bigint").alias("n_train"),
                    F.col("n").alias("n_test"), "r2", "rmse")
            .write.mode("overwrite").parquet(path))
    finally:
        data.unpersist()
    return spark.read.parquet(path)


def forest_depth_sweep(spark: SparkSession, folder: str, depths=range(1, 9),
                       seed: int = 0) -> DataFrame:
    """Train and test R² of forests of increasing maximum depth.

    The train side is encoded and stored once for all fits, and all forests are
    judged in one pass over the lines.
    """
    spec = spec_of(spark, folder)
    data = keyed_split(stored_training(spark, folder))
    train = data.filter(F.col(SPLIT) == "train")
    encoding = fit_encoding(train, spec)
    encoded = encoded_for_learning(encoding, train, spec)
    try:
        forests = {depth: fit_forest_stage(encoded, spec.label, ForestSettings(max_depth=depth, seed=seed))
                   for depth in depths}
    finally:
        encoded.unpersist()
    scored = encoding.transform(data).select(SPLIT, FEATURES, spec.label)
    for depth, forest in forests.items():
        scored = forest.setPredictionCol(f"depth_{depth}").transform(scored)
    by_depth = F.explode(F.array(*[
        F.struct(F.lit(depth).alias("max_depth"), F.col(f"depth_{depth}").alias(PREDICTION)) for depth in forests]))
    scored = scored.select(SPLIT, spec.label, by_depth.alias("d")).select(SPLIT, spec.label, "d.*")
    out = regression_metrics(scored, label=spec.label, by=["max_depth", SPLIT])
    pivot = out.groupBy("max_depth").agg(
        F.max(F.when(F.col(SPLIT) == "train", F.col("r2"))).alias("train_r2"),
        F.max(F.when(F.col(SPLIT) == "test", F.col("r2"))).alias("test_r2"))
    path = work_path(spark, "forest_depth_sweep")
    pivot.select(F.col("max_depth").cast("int"), "train_r2", "test_r2") \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB, tables as views) stating what the exact jobs return.


def _dictionary_sql(source: str, filter_nulls: bool) -> str:
    cond = " WHERE {c} IS NOT NULL" if filter_nulls else ""
    parts = [f"SELECT '{c}' AS column_name, {c} AS category FROM {source}{cond.format(c=c)}"
             for c in ("sex", "smoker")]
    return f"""c AS (SELECT column_name, category, count(*) AS n
      FROM ({' UNION ALL '.join(parts)}) GROUP BY ALL),
dict AS (SELECT column_name, category,
           CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, category) - 1
                AS INTEGER) AS index, n
         FROM c)"""


INDEX_CATEGORIES_SQL = f"""WITH {lines_ctes()},
{_dictionary_sql('train_lines', True)}
SELECT column_name, category, index, n FROM dict"""

FIT_FEATURE_ENCODING_SQL = f"""WITH {valid_ctes()},
{_dictionary_sql('valid_train', True)}
SELECT column_name, category, index, n FROM dict"""

_SLOTS = f"""{_dictionary_sql('valid_train', True)},
slots AS (
  SELECT file_path, line_no, expenses, age, children, bmi,
    CASE WHEN sex = (SELECT category FROM dict WHERE column_name = 'sex' AND index = 0)
      THEN 1.0 ELSE 0.0 END AS sex_slot,
    CASE WHEN smoker = (SELECT category FROM dict WHERE column_name = 'smoker' AND index = 0)
      THEN 1.0 ELSE 0.0 END AS smoker_slot
  FROM valid_train)"""

ONE_HOT_ENCODE_SQL = f"""WITH {valid_ctes()},
{_SLOTS}
SELECT file_path, line_no, sex_slot, smoker_slot FROM slots"""

ASSEMBLE_FEATURES_SQL = f"""WITH {valid_ctes()},
{_SLOTS}
SELECT file_path, line_no,
  [CAST(age AS DOUBLE), sex_slot, smoker_slot, CAST(children AS DOUBLE), bmi] AS features,
  expenses AS label
FROM slots"""

KEYED_TRAIN_TEST_SPLIT_SQL = f"""WITH {valid_ctes()}
SELECT file_path, line_no,
  CASE WHEN {md5_hash()} % 10000 < 2000 THEN 'test' ELSE 'train' END AS split
FROM valid_train"""

SPLIT_METRICS_GROUP_MEAN_SQL = f"""WITH {valid_ctes()},
s AS (SELECT *, CASE WHEN {md5_hash()} % 10000 < 2000 THEN 'test' ELSE 'train' END AS split
      FROM valid_train),
g AS (SELECT sex, smoker, avg(expenses) AS gm FROM s WHERE split = 'train' GROUP BY ALL),
p AS (SELECT s.split, s.expenses AS y,
        coalesce(g.gm, (SELECT avg(expenses) FROM s WHERE split = 'train')) AS p
      FROM s LEFT JOIN g ON s.sex = g.sex AND s.smoker = g.smoker),
m AS (SELECT split, count(*) AS n, sum((y - p) * (y - p)) AS sse,
        sum((y - (SELECT avg(y) FROM p p2 WHERE p2.split = p.split))
            * (y - (SELECT avg(y) FROM p p2 WHERE p2.split = p.split))) AS sst
      FROM p GROUP BY split)
SELECT split, n,
  CASE WHEN sst > 0 THEN 1 - sse / sst WHEN sse = 0 THEN 1.0 ELSE 0.0 END AS r2,
  sqrt(sse / n) AS rmse
FROM m"""
