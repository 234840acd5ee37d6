"""Ingestion, typing and data-quality jobs over the landing and scoring zones.

All jobs here are built from narrow projections and hash aggregations with
partial (map-side) aggregation.  Grouping keys are either the line identity
``(file_path, line_no)``, which spreads a hot file over all reducers, or a
small domain (field name, day, zone), whose per-task partial aggregates
are tiny, so a file holding a third of all lines does not overload one task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costforest.functions.timefmt import utc_date
from costforest.functions.fields import cast_field, normalised_text, parse_field
from costforest.operators.validation import check_lines, line_status, rejected_lines
from costforest.plans.inputs import scoring_lines, spec_of, training_lines, valid_training
from costforest.plans.sql_parts import (
    FIELD_SQL, SCORING_FIELDS, TRAINING_FIELDS, decisions_cte, first_bad_field, first_bad_raw,
    lines_ctes, sql_double, sql_int, t, utc_date as _sql_date, valid_ctes)
from costforest.session import work_path
from costforest.sources.landing import (
    LANDING, SCORING, accepted_files, arrival_cutoffs, arrived_by, file_decisions)
from costforest.sources.tables import table
from costforest.sources.training_table import TrainingTable

NAME_DATE = r"_([0-9]{8})_"


def ingest_landing_files(spark: SparkSession, folder: str, parts: int = 3) -> DataFrame:
    """Ingest accepted landing files into a cumulative table, each file once.

    Arrivals are replayed in ``parts`` runs by arrival time, each run seeing
    the files that had arrived by then, and one more run that finds nothing
    new.  The result is the table read back.
    """
    spec = spec_of(spark, folder)
    target = TrainingTable(spark, work_path(spark, "training_table"))
    files = table(spark, folder, "landing_files")
    rows = table(spark, folder, "expense_rows")
    for cut in arrival_cutoffs(files, parts):
        target.ingest(arrived_by(files, cut), rows, spec, LANDING)
    target.ingest(files, rows, spec, LANDING)
    target.ingest(files, rows, spec, LANDING)
    return target.read()


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines of accepted landing files typed by the declared schema.

    Numbers that do not fit their type become null; strings are kept as
    written, an empty string becoming null.
    """
    spec = spec_of(spark, folder)
    lines = training_lines(spark, folder, spec)
    cols = []
    for c in spec.csv_columns:
        if spec.types[c].upper() == "STRING":
            cols.append(F.when(F.col(c) != "", F.col(c)).alias(c))
        else:
            cols.append(cast_field(spec, c).alias(c))
    return lines.select("file_path", "line_no", *cols)


def validate_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid training lines, typed; the input of every modelling job.

    The valid lines are written as a typed table and the others to a
    quarantine table with their reason; the result is the typed table.
    """
    spec = spec_of(spark, folder)
    base = work_path(spark, "validated_training")
    valid_path, _ = write_validated(training_lines(spark, folder, spec), spec,
                                    f"{base}/valid", f"{base}/quarantine")
    return spark.read.parquet(valid_path).select("file_path", "line_no", *spec.checked_fields)


def write_validated(lines: DataFrame, spec, valid_path: str, quarantine_path: str,
                    fields=None):
    """Write valid lines as a typed table and invalid ones to quarantine.

    The checked lines are persisted for the two writes, so the text is
    parsed once, and released afterwards.
    """
    checked = check_lines(lines, spec, fields).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (checked.filter(F.col("reason").isNull()).drop("reason", "raw_value")
                .write.mode("overwrite").parquet(valid_path))
        (checked.filter(F.col("reason").isNotNull())
                .select("file_path", "line_no", "reason", "raw_value")
                .write.mode("overwrite").parquet(quarantine_path))
    finally:
        checked.unpersist()
    return valid_path, quarantine_path


def training_row_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct accepted training lines with an invalid field and the reason."""
    spec = spec_of(spark, folder)
    return rejected_lines(training_lines(spark, folder, spec), spec)


def scoring_row_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct line of accepted scoring files: 'valid' or 'bad_<field>'.

    The statuses are written as a table and the invalid lines, with their
    raw value, to a rejected-rows table; the result is the status table.
    """
    spec = spec_of(spark, folder)
    base = work_path(spark, "scoring_validation")
    checked = check_lines(scoring_lines(spark, folder, spec), spec, spec.feature_fields)
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (checked.select("file_path", "line_no",
                        F.coalesce(F.col("reason"), F.lit("valid")).alias("status"))
                .write.mode("overwrite").parquet(f"{base}/status"))
        (checked.filter(F.col("reason").isNotNull())
                .select("file_path", "line_no", "reason", "raw_value")
                .write.mode("overwrite").parquet(f"{base}/rejected"))
    finally:
        checked.unpersist()
    return spark.read.parquet(f"{base}/status")


def scoring_rejections_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted scoring file: lines, scorable lines and rejections by field.

    One aggregation by file over the checked lines, with partial
    aggregation, so a large file costs one partial row per task.
    """
    spec = spec_of(spark, folder)
    status = line_status(scoring_lines(spark, folder, spec), spec, spec.feature_fields)
    counts = [F.count(F.when(F.col("status") == f"bad_{f}", 1)).alias(f"n_bad_{f}")
              for f in spec.feature_fields]
    return status.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("status") == "valid", 1)).alias("n_valid"), *counts)


def landing_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every arrived file: accepted or not, why, and how many lines it holds.

    Line counts aggregate each rows table by file with partial aggregation
    (one row per file and task reaches the shuffle), then join the
    inventory, which has one row per file.
    """
    spec = spec_of(spark, folder)
    decisions = file_decisions(table(spark, folder, "landing_files"), spec)

    def per_file(name: str, zone: str) -> DataFrame:
        rows = table(spark, folder, name).select("file_path", "line_no")
        per_line = rows.groupBy("file_path", "line_no").agg(F.count(F.lit(1)).alias("c"))
        return (per_line.groupBy("file_path")
                .agg(F.count(F.lit(1)).alias("n_lines"),
                     F.sum(F.col("c") - 1).alias("n_repeated"))
                .withColumn("zone", F.lit(zone)))

    counts = per_file("expense_rows", LANDING).unionByName(per_file("scoring_rows", SCORING))
    return (decisions.join(counts, ["file_path", "zone"], "left")
            .select("file_path", "zone", "accepted", "reason",
                    F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
                    F.coalesce("n_repeated", F.lit(0)).cast("bigint").alias("n_repeated")))


def late_file_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Files that arrived more than a day after the date in their name."""
    files = table(spark, folder, "landing_files")
    digits = F.regexp_extract("file_name", NAME_DATE, 1)
    name_date = F.when(digits != "", F.try_to_timestamp(digits, F.lit("yyyyMMdd")).cast("date"))
    arrival = utc_date("modified_at")
    out = files.select("file_path", "zone", name_date.alias("name_date"),
                       arrival.alias("arrival_date"))
    out = out.withColumn("days_late", F.datediff("arrival_date", "name_date"))
    return out.filter(F.col("days_late") > 1)


def daily_file_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Files per UTC arrival day and zone, accepted or not, with total size."""
    spec = spec_of(spark, folder)
    d = file_decisions(table(spark, folder, "landing_files"), spec)
    return (d.groupBy(utc_date("modified_at").alias("arrival_date"), "zone")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.count(F.when(F.col("accepted"), 1)).alias("n_accepted"),
                 F.sum("size_bytes").cast("bigint").alias("total_bytes"))
            .withColumn("n_rejected", F.col("n_files") - F.col("n_accepted"))
            .select("arrival_date", "zone", "n_files", "n_accepted", "n_rejected",
                    "total_bytes"))


def training_set_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and valid lines added per arrival day, with running totals.

    Per-file counts are aggregated first; the running totals then run over
    one row per day, a table bounded by the calendar, not by the data.
    """
    spec = spec_of(spark, folder)
    files = accepted_files(table(spark, folder, "landing_files"), spec, LANDING)
    checked = check_lines(training_lines(spark, folder, spec), spec)
    per_file = (checked.groupBy("file_path")
                .agg(F.count(F.lit(1)).alias("n_lines"),
                     F.count(F.when(F.col("reason").isNull(), 1)).alias("n_valid")))
    per_day = (files.join(per_file, "file_path", "left")
               .groupBy(utc_date("modified_at").alias("arrival_date"))
               .agg(F.count(F.lit(1)).alias("n_files"),
                    F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
                    F.coalesce(F.sum("n_valid"), F.lit(0)).cast("bigint").alias("n_valid")))
    w = Window.orderBy("arrival_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        "arrival_date", "n_files", "n_lines", "n_valid",
        F.sum("n_lines").over(w).cast("bigint").alias("cum_lines"),
        F.sum("n_valid").over(w).cast("bigint").alias("cum_valid"))


def repeated_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """File lines delivered more than once, in both zones."""
    def repeats(name: str, zone: str) -> DataFrame:
        rows = table(spark, folder, name).select("file_path", "line_no")
        return (rows.groupBy("file_path", "line_no")
                .agg(F.count(F.lit(1)).alias("copies"))
                .filter(F.col("copies") > 1)
                .select(F.lit(zone).alias("zone"), "file_path", "line_no", "copies"))
    return repeats("expense_rows", LANDING).unionByName(repeats("scoring_rows", SCORING))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, empties, invalid and distinct values of each training field.

    The seven fields are stacked into ``(column_name, value)`` pairs so one
    pass and one aggregation profile them all.  Distinct counts use a
    two-level aggregation (first by field and value, then by field), which
    keeps every task's work bounded even for long free-text values.
    """
    spec = spec_of(spark, folder)
    lines = training_lines(spark, folder, spec)
    fields = spec.csv_columns
    pairs = []
    for c in fields:
        raw = F.col(c)
        empty = raw.isNotNull() & (F.trim(raw, F.lit(" \t\n\r\f\u000b")) == "")
        if c in spec.unwanted:
            invalid = F.lit(False)
        else:
            invalid = raw.isNotNull() & ~empty & parse_field(spec, c).isNull()
        pairs.append(F.struct(F.lit(c).alias("column_name"), raw.alias("value"),
                              empty.alias("is_empty"), invalid.alias("is_invalid")))
    stacked = lines.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
    per_value = (stacked.groupBy("column_name", "value")
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.max(F.col("is_empty").cast("int")).alias("e"),
                      F.max(F.col("is_invalid").cast("int")).alias("i")))
    out = per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_null"),
        F.sum(F.when(F.col("e") == 1, F.col("n")).otherwise(0)).alias("n_empty"),
        F.sum(F.when(F.col("i") == 1, F.col("n")).otherwise(0)).alias("n_invalid"),
        F.count(F.col("value")).alias("n_distinct"))
    return out.select("column_name", *[F.col(c).cast("bigint") for c in
                                       ("n_null", "n_empty", "n_invalid", "n_distinct")])


def category_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and shares of normalised values of the text fields."""
    spec = spec_of(spark, folder)
    lines = training_lines(spark, folder, spec)
    text_fields = [c for c in spec.csv_columns if spec.types[c].upper() == "STRING"]
    stacked = lines.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), normalised_text(c).alias("value"))
        for c in text_fields])).alias("p")).select("p.*")
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # Every line gives each field exactly one value, so a field's total is
    # the line count: a scalar subquery, not a window over all values.
    total = lines.agg(F.count(F.lit(1))).scalar()
    return counts.select("column_name", "value", "n", (F.col("n") / total).alias("share"))


def dedupe_training_records(spark: SparkSession, folder: str) -> DataFrame:
    """Valid training lines collapsed by their typed values, with a count.

    ``min`` over a ``(file_path, line_no)`` struct keeps the first line of
    each record within the same partial aggregation.
    """
    spec = spec_of(spark, folder)
    valid = valid_training(spark, folder, spec)
    keys = list(spec.checked_fields)
    return (valid.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.min(F.struct("file_path", "line_no")).alias("first"))
            .select(*keys, "n_lines", F.col("first.file_path").alias("first_path"),
                    F.col("first.line_no").alias("first_line")))


def cast_lines(rows: DataFrame, spec) -> DataFrame:
    """Cast each present field to its configured type; others are left out."""
    present = [c for c in spec.csv_columns if c in rows.columns]
    return rows.select("file_path", "line_no",
                       *[cast_field(spec, c).alias(c) for c in present])


def cast_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every scoring row with its fields cast to the configured types."""
    spec = spec_of(spark, folder)
    return cast_lines(table(spark, folder, "scoring_rows"), spec)


def drop_unwanted(rows: DataFrame, names) -> DataFrame:
    """Drop the named columns that exist; absent names are ignored."""
    names = [names] if isinstance(names, str) else list(names)
    return rows.drop(*[n for n in names if n in rows.columns])


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows without the configured unwanted columns."""
    spec = spec_of(spark, folder)
    return drop_unwanted(table(spark, folder, "expense_rows"), spec.unwanted)




# Reference SQL (DuckDB, tables as views) stating what the jobs above return.

INGEST_LANDING_FILES_SQL = f"WITH {lines_ctes()}\nSELECT * FROM train_lines"

CSV_SCAN_SQL = f"""WITH {lines_ctes()}
SELECT file_path, line_no, {FIELD_SQL['age']} AS age, nullif(sex, '') AS sex,
  {FIELD_SQL['bmi']} AS bmi, {FIELD_SQL['children']} AS children,
  nullif(smoker, '') AS smoker, nullif(region, '') AS region,
  {FIELD_SQL['expenses']} AS expenses
FROM train_lines"""

VALIDATE_TRAINING_ROWS_SQL = f"""WITH {valid_ctes()}
SELECT file_path, line_no, age, sex, bmi, children, smoker, expenses FROM valid_train"""

TRAINING_ROW_QUARANTINE_SQL = f"""WITH {lines_ctes()}
SELECT file_path, line_no, {first_bad_field(TRAINING_FIELDS)} AS reason,
  {first_bad_raw(TRAINING_FIELDS)} AS raw_value
FROM train_lines WHERE {first_bad_field(TRAINING_FIELDS)} IS NOT NULL"""

SCORING_ROW_VALIDATION_SQL = f"""WITH {lines_ctes()}
SELECT file_path, line_no, coalesce({first_bad_field(SCORING_FIELDS)}, 'valid') AS status
FROM score_lines"""

SCORING_REJECTIONS_BY_FILE_SQL = f"""WITH {lines_ctes()},
status AS (SELECT file_path, coalesce({first_bad_field(SCORING_FIELDS)}, 'valid') AS status
           FROM score_lines)
SELECT file_path, count(*) AS n_lines, count(*) FILTER (WHERE status = 'valid') AS n_valid,
  {', '.join(f"count(*) FILTER (WHERE status = 'bad_{f}') AS n_bad_{f}" for f in SCORING_FIELDS)}
FROM status GROUP BY file_path"""

LANDING_FILE_INVENTORY_SQL = f"""WITH {decisions_cte()},
counts AS (
  SELECT 'landing' AS zone, file_path, count(DISTINCT line_no) AS n_lines,
         count(*) - count(DISTINCT line_no) AS n_repeated
  FROM expense_rows GROUP BY file_path
  UNION ALL
  SELECT 'scoring' AS zone, file_path, count(DISTINCT line_no), count(*) - count(DISTINCT line_no)
  FROM scoring_rows GROUP BY file_path)
SELECT d.file_path, d.zone, d.accepted, d.reason, coalesce(c.n_lines, 0) AS n_lines,
       coalesce(c.n_repeated, 0) AS n_repeated
FROM decisions d LEFT JOIN counts c ON c.file_path = d.file_path AND c.zone = d.zone"""

LATE_FILE_ARRIVALS_SQL = f"""SELECT file_path, zone, name_date, arrival_date,
  CAST(arrival_date - name_date AS INTEGER) AS days_late
FROM (SELECT file_path, zone,
        CAST(try_strptime(regexp_extract(file_name, '_([0-9]{{8}})_', 1), '%Y%m%d') AS DATE)
          AS name_date,
        {_sql_date('modified_at')} AS arrival_date
      FROM landing_files)
WHERE arrival_date - name_date > 1"""

DAILY_FILE_ARRIVALS_SQL = f"""WITH {decisions_cte()}
SELECT {_sql_date('modified_at')} AS arrival_date, zone, count(*) AS n_files,
  count(*) FILTER (WHERE accepted) AS n_accepted,
  count(*) FILTER (WHERE NOT accepted) AS n_rejected, sum(size_bytes) AS total_bytes
FROM decisions GROUP BY ALL"""

TRAINING_SET_GROWTH_SQL = f"""WITH {valid_ctes()},
files AS (SELECT file_path, {_sql_date('modified_at')} AS d FROM decisions
          WHERE accepted AND zone = 'landing'),
per_file AS (SELECT file_path, count(*) AS n_lines FROM train_lines GROUP BY 1),
per_file_valid AS (SELECT file_path, count(*) AS n_valid FROM valid_train GROUP BY 1),
per_day AS (
  SELECT d AS arrival_date, count(*) AS n_files, coalesce(sum(n_lines), 0) AS n_lines,
         coalesce(sum(n_valid), 0) AS n_valid
  FROM files LEFT JOIN per_file USING (file_path) LEFT JOIN per_file_valid USING (file_path)
  GROUP BY 1)
SELECT arrival_date, n_files, n_lines, n_valid,
  sum(n_lines) OVER (ORDER BY arrival_date) AS cum_lines,
  sum(n_valid) OVER (ORDER BY arrival_date) AS cum_valid
FROM per_day"""

REPEATED_FILE_LINES_SQL = """SELECT 'landing' AS zone, file_path, line_no, count(*) AS copies
FROM expense_rows GROUP BY file_path, line_no HAVING count(*) > 1
UNION ALL
SELECT 'scoring' AS zone, file_path, line_no, count(*) AS copies
FROM scoring_rows GROUP BY file_path, line_no HAVING count(*) > 1"""


def _profile_sql() -> str:
    parts = []
    for c in ("age", "sex", "bmi", "children", "smoker", "region", "expenses"):
        invalid = ("0" if c == "region" else
                   f"count(*) FILTER (WHERE {c} IS NOT NULL AND {t(c)} <> '' "
                   f"AND {FIELD_SQL[c]} IS NULL)")
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND {t(c)} = '') AS n_empty, "
            f"{invalid} AS n_invalid, count(DISTINCT {c}) AS n_distinct FROM train_lines")
    return f"WITH {lines_ctes()}\n" + "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _profile_sql()

CATEGORY_FREQUENCIES_SQL = f"""WITH {lines_ctes()},
vals AS (
  SELECT 'sex' AS column_name, nullif(lower({t('sex')}), '') AS value FROM train_lines
  UNION ALL SELECT 'smoker', nullif(lower({t('smoker')}), '') FROM train_lines
  UNION ALL SELECT 'region', nullif(lower({t('region')}), '') FROM train_lines)
SELECT column_name, value, count(*) AS n,
  count(*) / (SELECT count(*) FROM train_lines) AS share
FROM vals GROUP BY ALL"""

DEDUPE_TRAINING_RECORDS_SQL = f"""WITH {valid_ctes()},
r AS (
  SELECT *, row_number() OVER (PARTITION BY age, sex, bmi, children, smoker, expenses
                               ORDER BY file_path, line_no) AS rn,
         count(*) OVER (PARTITION BY age, sex, bmi, children, smoker, expenses) AS n_lines
  FROM valid_train)
SELECT age, sex, bmi, children, smoker, expenses, n_lines, file_path AS first_path,
  line_no AS first_line
FROM r WHERE rn = 1"""

CAST_COLUMNS_SQL = f"""SELECT file_path, line_no, {sql_int('age')} AS age, sex,
  {sql_double('bmi')} AS bmi, {sql_int('children')} AS children, smoker, region
FROM scoring_rows"""

DROP_COLUMNS_SQL = """SELECT file_path, line_no, age, sex, bmi, children, smoker, expenses
FROM expense_rows"""
