"""Typing and validation of text lines.

``check_lines`` adds typed columns and the first failing field;
``valid_lines`` and ``rejected_lines`` split on it.  All are narrow
transformations of the input, with no shuffle.

The work is staged in three projections (trim, parse, verdict) so that
each trim and each pattern match runs once per field: Spark keeps a
projection whose expensive results are used several times by the next
one instead of inlining them.  The verdict is made once per line too, so
that a filter on it checks no field again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costforest.functions.fields import first_failure, parse_trimmed_field, trimmed, with_made_once
from costforest.spec import ExpenseSpec

REASON = "reason"
RAW_VALUE = "raw_value"


def check_lines(lines: DataFrame, spec: ExpenseSpec, fields=None,
                keep=("file_path", "line_no")) -> DataFrame:
    """Typed fields plus ``reason`` ('bad_<field>' or null) and ``raw_value``.

    ``fields`` defaults to the features and label in header order; scoring
    lines pass ``spec.feature_fields``.
    """
    fields = tuple(fields or spec.checked_fields)
    keep = list(keep)
    raw_names = [f"_raw_{f}" for f in fields]
    trimmed_text = lines.select(
        *keep, *[F.col(f).alias(r) for f, r in zip(fields, raw_names)],
        *[trimmed(f).alias(f"_t_{f}") for f in fields])
    parsed = trimmed_text.select(
        *keep, *raw_names,
        *[parse_trimmed_field(spec, f, F.col(f"_t_{f}"), F.col(f"_raw_{f}")).alias(f)
          for f in fields])
    reason, raw_value = first_failure(
        spec, fields, {f: F.col(f) for f in fields}, {f: F.col(f"_raw_{f}") for f in fields})
    return with_made_once(parsed, **{REASON: reason, RAW_VALUE: raw_value}).select(*keep, *fields, REASON, RAW_VALUE)


def valid_lines(lines: DataFrame, spec: ExpenseSpec, fields=None,
                keep=("file_path", "line_no")) -> DataFrame:
    """Lines whose fields are all valid, with typed values."""
    checked = check_lines(lines, spec, fields, keep)
    return checked.filter(F.col(REASON).isNull()).drop(REASON, RAW_VALUE)


def rejected_lines(lines: DataFrame, spec: ExpenseSpec, fields=None,
                   keep=("file_path", "line_no")) -> DataFrame:
    """Lines with an invalid field: ``keep`` columns, ``reason``, ``raw_value``."""
    checked = check_lines(lines, spec, fields, keep)
    return checked.filter(F.col(REASON).isNotNull()).select(*keep, REASON, RAW_VALUE)


def line_status(lines: DataFrame, spec: ExpenseSpec, fields=None) -> DataFrame:
    """``file_path, line_no, status``: 'valid' or the first 'bad_<field>'."""
    checked = check_lines(lines, spec, fields)
    return checked.select("file_path", "line_no",
                          F.coalesce(F.col(REASON), F.lit("valid")).alias("status"))
