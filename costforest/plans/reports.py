"""Descriptive reports over the valid training and scoring lines.

Each report is one hash aggregation with partial aggregation, so a skewed
group costs one partial row per task.  Joins back to per-group statistics
use a broadcast only where the group domain is bounded by validation
(sex x smoker: at most four groups).  Approximate reports use Spark's
sketch aggregates (HyperLogLog++ and the Greenwald-Khanna quantile
summary), whose memory is fixed by the requested accuracy, not the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costforest.functions.fields import normalised_text, trimmed
from costforest.operators.features import dictionary_table, fit_encoding, indexer_of
from costforest.plans.inputs import scoring_lines, spec_of, valid_scoring, valid_training
from costforest.plans.sql_parts import t, valid_ctes

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
QUANTILE_ACCURACY = 10000


def smoker_uplift_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Mean expenses of smokers and non-smokers per ten-year age band."""
    v = valid_training(spark, folder)
    # Lines whose band or bin is no INT are counted under null.
    band = (F.floor(F.col("age") / 10) * 10).try_cast("int")
    smoker = F.col("smoker") == "yes"
    out = v.groupBy(band.alias("age_band")).agg(
        F.count(F.when(smoker, 1)).alias("n_smoker"),
        F.count(F.when(~smoker, 1)).alias("n_non_smoker"),
        F.avg(F.when(smoker, F.col("expenses"))).alias("mean_smoker"),
        F.avg(F.when(~smoker, F.col("expenses"))).alias("mean_non_smoker"))
    return out.withColumn("uplift", F.col("mean_smoker") - F.col("mean_non_smoker"))


def top_expense_records(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k valid training lines with the highest expenses, ranked.

    ``orderBy`` + ``limit`` plans as a per-partition top-k and a merge of k
    rows per partition, never a global sort of the lines.
    """
    v = valid_training(spark, folder)
    order = [F.col("expenses").desc(), F.col("file_path").asc(), F.col("line_no").asc()]
    top = v.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "file_path", "line_no", "age", "sex", "smoker", "expenses")


def bmi_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per one-unit bmi bin and smoker."""
    v = valid_training(spark, folder)
    return (v.groupBy(F.floor("bmi").try_cast("int").alias("bin_start"), "smoker")
            .agg(F.count(F.lit(1)).alias("n")))


def _bins(df: DataFrame) -> DataFrame:
    """Stack each line's five feature bins as ``(feature, bin)``."""
    return df.select(F.explode(F.array(
        F.struct(F.lit("age").alias("feature"),
                 (F.floor(F.col("age") / 10) * 10).cast("string").alias("bin")),
        F.struct(F.lit("bmi").alias("feature"),
                 # Beyond BIGINT a double is its own bin.
                 F.when(F.abs("bmi") < 1e18, (F.floor(F.col("bmi") / 5) * 5).cast("bigint").cast("string"))
                 .otherwise(F.col("bmi").cast("string")).alias("bin")),
        F.struct(F.lit("children").alias("feature"), F.col("children").cast("string").alias("bin")),
        F.struct(F.lit("sex").alias("feature"), F.col("sex").alias("bin")),
        F.struct(F.lit("smoker").alias("feature"), F.col("smoker").alias("bin")),
    )).alias("b")).select("b.*")


def scoring_vs_training_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per-bin shares of valid training and scoring lines with PSI terms."""
    spec = spec_of(spark, folder)
    train = valid_training(spark, folder, spec)
    score = valid_scoring(spark, folder, spec)
    train_bins = _bins(train).groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("nt"))
    score_bins = _bins(score).groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("ns"))
    both = train_bins.join(score_bins, ["feature", "bin"], "full")
    # Every valid line falls in exactly one bin of each feature, so a
    # feature's bin counts sum to the line count: the totals come from the
    # binned table (a few hundred rows), not from another pass over lines.
    per_feature = Window.partitionBy("feature")
    ts = F.coalesce(F.col("nt") / F.sum("nt").over(per_feature), F.lit(0.0))
    ss = F.coalesce(F.col("ns") / F.sum("ns").over(per_feature), F.lit(0.0))
    out = both.select("feature", "bin", ts.alias("train_share"), ss.alias("score_share"))
    psi = F.when((F.col("train_share") > 0) & (F.col("score_share") > 0),
                 (F.col("score_share") - F.col("train_share"))
                 * F.ln(F.col("score_share") / F.col("train_share")))
    return out.withColumn("psi_term", psi)


def approx_expense_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of expenses (rank error at most n / 10000)."""
    v = valid_training(spark, folder)
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    agg = v.agg(F.percentile_approx("expenses", qs, QUANTILE_ACCURACY).alias("vals"))
    return agg.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("vals").alias("value")))
                      .alias("z")).select(F.col("z.q").alias("q"),
                                          F.col("z.value").alias("value"))


def approx_distinct_records(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ count of distinct typed records among valid lines."""
    spec = spec_of(spark, folder)
    v = valid_training(spark, folder, spec)
    record = F.struct(*spec.checked_fields)
    return v.agg(F.approx_count_distinct(record, rsd).cast("bigint").alias("approx_count"))


def _region_lines(spark: SparkSession, folder: str) -> DataFrame:
    v = valid_training(spark, folder, keep=("file_path", "line_no", "region"))
    return v.withColumn("region", normalised_text("region"))


def approx_median_bmi_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median bmi per normalised region."""
    v = _region_lines(spark, folder)
    return v.groupBy("region").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("bmi", 0.5, QUANTILE_ACCURACY).alias("median_bmi"))


def expense_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Mean expenses and line share per normalised region."""
    v = _region_lines(spark, folder)
    total = v.agg(F.count(F.lit(1))).scalar()
    return (v.groupBy("region")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("expenses").alias("mean_expenses"))
            .withColumn("share", F.col("n") / total))


def expense_summary_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, population spread and extremes of expenses by sex and smoker."""
    v = valid_training(spark, folder)
    return v.groupBy("sex", "smoker").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("expenses").alias("mean_expenses"),
        F.stddev_pop("expenses").alias("stddev_expenses"),
        F.min("expenses").alias("min_expenses"),
        F.max("expenses").alias("max_expenses"))


def expense_outliers(spark: SparkSession, folder: str, z_limit: float = 3.0) -> DataFrame:
    """Lines whose expenses exceed their sex-smoker group mean by z_limit sd.

    Group statistics (at most four rows, one per validated sex and smoker
    pair) are broadcast back to the lines; no line is shuffled.
    """
    v = valid_training(spark, folder)
    stats = v.groupBy("sex", "smoker").agg(
        F.avg("expenses").alias("group_mean"), F.stddev_pop("expenses").alias("s"))
    out = v.join(F.broadcast(stats), ["sex", "smoker"])
    out = out.filter((F.col("s") > 0)
                     & (F.col("expenses") > F.col("group_mean") + z_limit * F.col("s")))
    return out.select("file_path", "line_no", "sex", "smoker", "expenses", "group_mean",
                      ((F.col("expenses") - F.col("group_mean")) / F.col("s")).alias("z"))


def expense_outliers_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted landing file: valid lines, expense outliers and their share.

    A file whose share stands out is a likely bad export.  The outliers come
    from ``expense_outliers``; both counts are per-file aggregations with
    partial aggregation, joined on the file (one row per file each side).
    """
    lines = valid_training(spark, folder).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_valid"))
    flagged = expense_outliers(spark, folder).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_outliers"))
    out = lines.join(flagged, "file_path", "left").select(
        "file_path", "n_valid", F.coalesce("n_outliers", F.lit(0)).cast("bigint").alias("n_outliers"))
    return out.withColumn("outlier_share", F.col("n_outliers") / F.col("n_valid"))


def unseen_category_handling(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring-time category values the training encoding has never seen."""
    spec = spec_of(spark, folder)
    model = fit_encoding(valid_training(spark, folder, spec), spec)
    known = dictionary_table(spark, indexer_of(model), spec.categorical)
    lines = scoring_lines(spark, folder, spec)
    stacked = lines.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lower(trimmed(c)).alias("value"))
        for c in spec.categorical])).alias("p")).select("p.*")
    stacked = stacked.filter(F.col("value").isNotNull() & (F.col("value") != ""))
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    known = known.select("column_name", F.col("category").alias("value"))
    # The dictionary has one row per fitted category: bounded by the spec.
    return counts.join(F.broadcast(known), ["column_name", "value"], "left_anti")


# Reference SQL (DuckDB, tables as views) stating what the exact reports return.

SMOKER_UPLIFT_BY_AGE_BAND_SQL = f"""WITH {valid_ctes()}
SELECT CAST(floor(age / 10.0) * 10 AS INTEGER) AS age_band,
  count(*) FILTER (WHERE smoker = 'yes') AS n_smoker,
  count(*) FILTER (WHERE smoker = 'no') AS n_non_smoker,
  avg(expenses) FILTER (WHERE smoker = 'yes') AS mean_smoker,
  avg(expenses) FILTER (WHERE smoker = 'no') AS mean_non_smoker,
  avg(expenses) FILTER (WHERE smoker = 'yes') - avg(expenses) FILTER (WHERE smoker = 'no')
    AS uplift
FROM valid_train GROUP BY 1"""

TOP_EXPENSE_RECORDS_SQL = f"""WITH {valid_ctes()}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY expenses DESC, file_path, line_no) AS INTEGER) AS rank,
         file_path, line_no, age, sex, smoker, expenses
  FROM valid_train)
WHERE rank <= 100"""

BMI_HISTOGRAM_SQL = f"""WITH {valid_ctes()}
SELECT CAST(floor(bmi) AS INTEGER) AS bin_start, smoker, count(*) AS n
FROM valid_train GROUP BY ALL"""


def _bins_sql(source: str) -> str:
    return f"""SELECT 'age' AS feature, CAST(CAST(floor(age / 10.0) * 10 AS BIGINT) AS VARCHAR) AS bin
  FROM {source}
  UNION ALL SELECT 'bmi', CAST(CAST(floor(bmi / 5) * 5 AS BIGINT) AS VARCHAR) FROM {source}
  UNION ALL SELECT 'children', CAST(children AS VARCHAR) FROM {source}
  UNION ALL SELECT 'sex', sex FROM {source}
  UNION ALL SELECT 'smoker', smoker FROM {source}"""


SCORING_VS_TRAINING_DRIFT_SQL = f"""WITH {valid_ctes()},
tb AS (SELECT feature, bin, count(*) / (SELECT count(*) FROM valid_train) AS share
       FROM ({_bins_sql('valid_train')}) GROUP BY ALL),
sb AS (SELECT feature, bin, count(*) / (SELECT count(*) FROM valid_score) AS share
       FROM ({_bins_sql('valid_score')}) GROUP BY ALL)
SELECT coalesce(tb.feature, sb.feature) AS feature, coalesce(tb.bin, sb.bin) AS bin,
  coalesce(tb.share, 0) AS train_share, coalesce(sb.share, 0) AS score_share,
  CASE WHEN tb.share > 0 AND sb.share > 0 THEN (sb.share - tb.share) * ln(sb.share / tb.share)
  END AS psi_term
FROM tb FULL JOIN sb ON tb.feature = sb.feature AND tb.bin = sb.bin"""

EXPENSE_BY_REGION_SQL = f"""WITH {valid_ctes()}
SELECT nullif(lower({t('region')}), '') AS region, count(*) AS n,
  avg(expenses) AS mean_expenses, count(*) / (SELECT count(*) FROM valid_train) AS share
FROM valid_train GROUP BY 1"""

EXPENSE_SUMMARY_BY_GROUP_SQL = f"""WITH {valid_ctes()}
SELECT sex, smoker, count(*) AS n, avg(expenses) AS mean_expenses,
  stddev_pop(expenses) AS stddev_expenses, min(expenses) AS min_expenses,
  max(expenses) AS max_expenses
FROM valid_train GROUP BY ALL"""

EXPENSE_OUTLIERS_SQL = f"""WITH {valid_ctes()},
g AS (SELECT sex, smoker, avg(expenses) AS m, stddev_pop(expenses) AS s
      FROM valid_train GROUP BY ALL)
SELECT v.file_path, v.line_no, v.sex, v.smoker, v.expenses, g.m AS group_mean,
  (v.expenses - g.m) / g.s AS z
FROM valid_train v JOIN g ON v.sex = g.sex AND v.smoker = g.smoker
WHERE g.s > 0 AND v.expenses > g.m + 3 * g.s"""

EXPENSE_OUTLIERS_BY_FILE_SQL = f"""WITH {valid_ctes()},
g AS (SELECT sex, smoker, avg(expenses) AS m, stddev_pop(expenses) AS s
      FROM valid_train GROUP BY ALL),
flagged AS (SELECT v.file_path FROM valid_train v
            JOIN g ON v.sex = g.sex AND v.smoker = g.smoker
            WHERE g.s > 0 AND v.expenses > g.m + 3 * g.s),
per_file AS (SELECT file_path, count(*) AS n_valid FROM valid_train GROUP BY 1),
per_file_out AS (SELECT file_path, count(*) AS n_outliers FROM flagged GROUP BY 1)
SELECT p.file_path, p.n_valid, coalesce(o.n_outliers, 0) AS n_outliers,
  coalesce(o.n_outliers, 0) / p.n_valid AS outlier_share
FROM per_file p LEFT JOIN per_file_out o ON p.file_path = o.file_path"""

UNSEEN_CATEGORY_HANDLING_SQL = f"""WITH {valid_ctes()},
known AS (SELECT DISTINCT 'sex' AS column_name, sex AS value FROM valid_train
          UNION SELECT DISTINCT 'smoker', smoker FROM valid_train),
v AS (SELECT 'sex' AS column_name, lower({t('sex')}) AS value FROM score_lines
      UNION ALL SELECT 'smoker', lower({t('smoker')}) FROM score_lines)
SELECT column_name, value, count(*) AS n FROM v
WHERE value IS NOT NULL AND value <> ''
  AND (column_name, value) NOT IN (SELECT (column_name, value) FROM known)
GROUP BY ALL"""
