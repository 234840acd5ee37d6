"""Win back quarantined training lines whose invalid fields have one sensible reading."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costforest.functions.fields import parse_trimmed_field, trimmed
from costforest.operators.validation import REASON, check_lines
from costforest.plans.inputs import spec_of, training_lines
from costforest.plans.sql_parts import FIELD_SQL, TRAINING_FIELDS, field_sql, lines_ctes, t
from costforest.session import work_path
from costforest.spec import ExpenseSpec

#: Other spellings of the allowed categories, lower-cased.
SPELLINGS = {"sex": {"f": "female", "m": "male"}, "smoker": {"true": "yes", "false": "no"}}
WHOLE_DECIMAL = r"^([+-]?[0-9]+)\.0+$"
DECIMAL_COMMA = r"^([+-]?[0-9]+),([0-9]+)$"
GROUPED_THOUSANDS = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?$"


def mended_text(spec: ExpenseSpec, name: str, text: Column) -> Column:
    """The trimmed text of a field in the form that validation accepts, null if it has no single reading.

    A whole number may be written with zeros after a point.  In the label a comma
    parts thousands; in other decimals, which are small, it is the decimal point.
    """
    if name in spec.categories:
        mended = F.lit(None).cast("string")
        for spelling, value in SPELLINGS.get(name, {}).items():
            mended = F.when(F.lower(text) == spelling, F.lit(value)).otherwise(mended)
        return mended
    if spec.types[name].upper() == "INT":
        return F.when(text.rlike(WHOLE_DECIMAL), F.regexp_replace(text, WHOLE_DECIMAL, "$1"))
    if name == spec.label:
        return F.when(text.rlike(GROUPED_THOUSANDS), F.replace(text, F.lit(","), F.lit("")))
    return F.when(text.rlike(DECIMAL_COMMA), F.regexp_replace(text, DECIMAL_COMMA, "$1.$2"))


def repair_lines(lines: DataFrame, spec: ExpenseSpec, repaired_path: str, quarantine_path: str) -> None:
    """Write the repaired lines as a typed table and those beyond repair to a quarantine table.

    Lines that need no repair are in neither.  ``repaired`` names the mended
    fields in header order; the quarantine has the reason of validation.
    """
    fields = spec.checked_fields
    keep = ["file_path", "line_no", *[F.col(f).alias(f"raw_{f}") for f in fields], *fields]
    checked = check_lines(lines.select(*keep), spec, fields, ["file_path", "line_no", *[f"raw_{f}" for f in fields]])
    broken = checked.filter(F.col(REASON).isNotNull())
    mended = broken.select("file_path", "line_no", REASON, "raw_value", *fields, *[
        F.when(F.col(f).isNull(), parse_trimmed_field(spec, f, mended_text(spec, f, trimmed(f"raw_{f}")))).alias(f"mended_{f}")
        for f in fields]).persist(StorageLevel.MEMORY_AND_DISK)
    whole = F.lit(True)
    for f in fields:
        whole = whole & (F.col(f).isNotNull() | F.col(f"mended_{f}").isNotNull())
    try:
        names = F.array_compact(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in fields]))
        (mended.filter(whole).select("file_path", "line_no", *[F.coalesce(f, f"mended_{f}").alias(f) for f in fields], names.alias("repaired"))
               .write.mode("overwrite").parquet(repaired_path))
        mended.filter(~whole).select("file_path", "line_no", REASON, "raw_value").write.mode("overwrite").parquet(quarantine_path)
    finally:
        mended.unpersist()


def repair_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined training lines that can be repaired, typed, with the names of the repaired fields."""
    spec = spec_of(spark, folder)
    out = work_path(spark, "repaired_training")
    repair_lines(training_lines(spark, folder, spec), spec, f"{out}/repaired", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/repaired")


# Reference SQL (DuckDB, tables as views) stating what the job returns.

_MENDED = {
    "age": f"CASE WHEN regexp_full_match({t('age')}, '[+-]?[0-9]+\\.0+') THEN split_part({t('age')}, '.', 1) END",
    "sex": f"CASE lower({t('sex')}) WHEN 'f' THEN 'female' WHEN 'm' THEN 'male' END",
    "bmi": f"CASE WHEN regexp_full_match({t('bmi')}, '[+-]?[0-9]+,[0-9]+') THEN replace({t('bmi')}, ',', '.') END",
    "children": f"CASE WHEN regexp_full_match({t('children')}, '[+-]?[0-9]+\\.0+') THEN split_part({t('children')}, '.', 1) END",
    "smoker": f"CASE lower({t('smoker')}) WHEN 'true' THEN 'yes' WHEN 'false' THEN 'no' END",
    "expenses": f"CASE WHEN regexp_full_match({t('expenses')}, '[+-]?[0-9]{{1,3}}(,[0-9]{{3}})+(\\.[0-9]+)?') "
                f"THEN replace({t('expenses')}, ',', '') END",
}

REPAIR_TRAINING_ROWS_SQL = f"""WITH {lines_ctes()},
typed AS (SELECT file_path, line_no,
  {', '.join(f"{FIELD_SQL[f]} AS {f}, {_MENDED[f]} AS m_{f}" for f in TRAINING_FIELDS)} FROM train_lines),
mended AS (SELECT file_path, line_no,
  {', '.join(f"coalesce({f}, {field_sql(f, f'm_{f}')}) AS {f}" for f in TRAINING_FIELDS)},
  list_filter([{', '.join(f"CASE WHEN {f} IS NULL THEN '{f}' END" for f in TRAINING_FIELDS)}], lambda x: x IS NOT NULL) AS repaired
  FROM typed)
SELECT * FROM mended WHERE len(repaired) > 0 AND {' AND '.join(f'{f} IS NOT NULL' for f in TRAINING_FIELDS)}"""
