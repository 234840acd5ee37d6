"""Message payloads: decode, parse by position, classify, encode.

A payload is one headerless CSV line in the stream's field order (the
scoring features, then region).  ``classify_messages`` parses every message
once and adds both views the jobs need: the permissive typed record and
the validity verdict with the first failing check.  Only built-in
expressions are used, so parsing runs in whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costforest.functions.csv_text import csv_line, field_count, parse_line, utf8_text
from costforest.functions.fields import cast_field, first_failure, parse_trimmed_field, trimmed, with_made_once
from costforest.spec import ExpenseSpec

MIN_FIELDS_NAME = "too_few_fields"


def decode(messages: DataFrame) -> DataFrame:
    """``text`` (UTF-8 text of the payload, null when undecodable) and ``timestamp``."""
    return messages.select(utf8_text("value").alias("text"), "timestamp")


def classify_messages(messages: DataFrame, spec: ExpenseSpec, keep=None) -> DataFrame:
    """Parse each payload and add typed fields, ``reason`` and ``payload``.

    Output columns: ``keep`` (default: topic, partition, offset, timestamp),
    ``n_fields``, the permissive fields ``p_<name>`` (numbers by the field
    rules, strings as written), the validated fields (``age``, ``sex``, ...,
    ``region``), ``reason`` (null when valid) and ``payload``.
    """
    keep = list(keep or ["topic", "partition", "offset", "timestamp"])
    names = list(spec.stream_fields)
    need = len(spec.feature_fields)
    text = utf8_text("value")
    staged = messages.select(
        *keep, F.col("value").isNull().alias("_null"), text.alias("_text"))
    staged = staged.select(
        "*", field_count("_text").alias("n_fields"),
        parse_line("_text", names).alias("_f"))
    raw = {n: F.col(f"_f.{n}") for n in names}
    staged = staged.select("*", *[trimmed(raw[n]).alias(f"_t_{n}") for n in names])
    staged = staged.select("*", *[parse_trimmed_field(spec, n, F.col(f"_t_{n}"), raw[n]).alias(f"_c_{n}")
                                  for n in spec.feature_fields])
    checked = {n: F.col(f"_c_{n}") for n in spec.feature_fields}
    field_reason, _ = first_failure(spec, spec.feature_fields, checked, raw)
    reason = (F.when(F.col("_null"), F.lit("null_value"))
              .when(F.col("_text").isNull(), F.lit("bad_utf8"))
              .when(trimmed("_text") == "", F.lit("empty"))
              .when(F.col("n_fields") < need, F.lit(MIN_FIELDS_NAME))
              .otherwise(field_reason))
    region_cols = []
    for n in spec.unwanted:
        t = F.col(f"_t_{n}")
        region_cols.append(F.when(t != "", t).alias(n))
    return with_made_once(staged, reason=reason).select(
        *keep, "n_fields",
        *[cast_field(spec, n, raw[n]).alias(f"p_{n}") for n in names],
        *[checked[n].alias(n) for n in spec.feature_fields],
        *region_cols,
        "reason",
        F.when(~F.col("_null") & F.col("_text").isNotNull(), F.col("_text")).alias("payload"))


def parse_messages(messages: DataFrame, spec: ExpenseSpec) -> DataFrame:
    """Permissive typed record of every message beside its timestamp."""
    c = classify_messages(messages, spec)
    return c.select("partition", "offset",
                    *[F.col(f"p_{n}").alias(n) for n in spec.stream_fields], "timestamp")


def valid_messages(messages: DataFrame, spec: ExpenseSpec, keep=None) -> DataFrame:
    """Messages that pass the stream rule, with typed fields."""
    c = classify_messages(messages, spec, keep)
    return c.filter(F.col("reason").isNull()).drop("reason", "payload")


def quarantined_messages(messages: DataFrame, spec: ExpenseSpec) -> DataFrame:
    """Messages that fail the stream rule with the first failing check."""
    c = classify_messages(messages, spec)
    return c.filter(F.col("reason").isNotNull()).select(
        "partition", "offset", "reason",
        F.when(~F.col("reason").isin("null_value", "bad_utf8"), F.col("payload"))
        .alias("payload"))


def encode_payload(df: DataFrame, spec: ExpenseSpec, keep=("file_path", "line_no")) -> DataFrame:
    """``keep`` plus ``value``: UTF-8 CSV bytes of the stream fields in order."""
    present = [n for n in spec.stream_fields]
    line = csv_line(*[F.col(n) if n in df.columns else F.lit(None) for n in present])
    return df.select(*keep, F.encode(line, "UTF-8").alias("value"))


def payload_text(df: DataFrame, spec: ExpenseSpec, keep=("file_path", "line_no")) -> DataFrame:
    """``keep`` plus ``value``: the CSV text of the stream fields as written."""
    line = csv_line(*[F.col(n) if n in df.columns else F.lit(None) for n in spec.stream_fields])
    return df.select(*keep, line.alias("value"))
