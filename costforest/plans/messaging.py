"""Message jobs in batch: publishing, encoding, parsing and topic diagnostics.

Per-message work is a projection.  Order-dependent diagnostics (late
arrivals, retries) use the bucketed sequence operators, so a topic
partition holding a large share of the messages is spread over many
tasks.  Per-partition summaries are hash aggregations with partial
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costforest.functions.csv_text import READ_OPTIONS, field_count, utf8_text
from costforest.functions.fields import cast_field
from costforest.functions.timefmt import epoch_millis
from costforest.operators import messages as msg
from costforest.operators.sequence import previous_row, running_max_before
from costforest.plans.ingestion import cast_lines
from costforest.plans.inputs import scoring_lines, spec_of
from costforest.plans.sql_parts import (
    SCORING_FIELDS, csv_fields, field_sql, lines_ctes, sql_double, sql_int, t, unquote)
from costforest.session import work_path
from costforest.sources.messages import publish
from costforest.sources.tables import table

PARTITION_KEY = ("topic", "partition")


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "expense_messages")


def publish_scoring_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One CSV-encoded message per distinct line of accepted scoring files.

    The messages are written to the topic (a folder offline), and the
    result is what was published, read back from it.
    """
    target = work_path(spark, "scoring_topic")
    publish(scoring_payloads(spark, folder), target)
    return topic_lines(spark.read.parquet(target)).select(
        "file_path", "line_no", F.col("value").cast("string").alias("value"))


def scoring_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """``key`` ('<file_path>:<line_no>') and CSV ``value`` per accepted scoring line."""
    spec = spec_of(spark, folder)
    payloads = msg.payload_text(scoring_lines(spark, folder, spec), spec)
    return payloads.select(
        F.concat_ws(":", "file_path", F.col("line_no").cast("string")).alias("key"), "value")


def topic_lines(messages: DataFrame) -> DataFrame:
    """Split a published message key back into ``file_path`` and ``line_no``."""
    key = F.col("key").cast("string")
    return messages.select(
        "*", F.regexp_extract(key, "^(.*):([0-9]+)$", 1).alias("file_path"),
        F.regexp_extract(key, "^(.*):([0-9]+)$", 2).cast("bigint").alias("line_no"))


def written_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Messages written by the publishing job, counted on the write itself."""
    n = publish(scoring_payloads(spark, folder), work_path(spark, "scoring_topic"))
    return spark.createDataFrame([(n,)], "rows_written BIGINT")


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """UTF-8 CSV payloads of the typed scoring rows, in the stream's field order."""
    spec = spec_of(spark, folder)
    typed = cast_lines(table(spark, folder, "scoring_rows"), spec)
    return msg.encode_payload(typed, spec)


def message_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Typed scoring rows encoded as messages and parsed back by position."""
    spec = spec_of(spark, folder)
    typed = cast_lines(table(spark, folder, "scoring_rows"), spec)
    encoded = msg.encode_payload(typed, spec)
    names = list(spec.stream_fields)
    parsed = encoded.select(
        "file_path", "line_no",
        F.from_csv(F.col("value").cast("string"),
                   ", ".join(f"`{n}` STRING" for n in names), READ_OPTIONS).alias("f"))
    return parsed.select("file_path", "line_no",
                         *[cast_field(spec, n, F.col(f"f.{n}")).alias(n) for n in names])


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Payload text and timestamp of every message."""
    return msg.decode(_messages(spark, folder))


def parse_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message parsed by position into the typed stream record."""
    return msg.parse_messages(_messages(spark, folder), spec_of(spark, folder))


def timestamp_millis(spark: SparkSession, folder: str) -> DataFrame:
    """Message time as whole epoch milliseconds."""
    m = _messages(spark, folder)
    return m.select("partition", "offset", epoch_millis("timestamp").alias("timestamp_ms"))


def document_column(df: DataFrame, fields, ts_col: str = "timestamp") -> F.Column:
    """One flat JSON object per row; nulls written as JSON null."""
    cols = [F.col(f) for f in fields]
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def json_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON document per parsed message, time in epoch milliseconds."""
    spec = spec_of(spark, folder)
    parsed = msg.parse_messages(_messages(spark, folder), spec)
    parsed = parsed.withColumn("timestamp", epoch_millis("timestamp"))
    fields = list(spec.stream_fields) + ["timestamp"]
    return parsed.select("partition", "offset", document_column(parsed, fields).alias("document"))


def message_field_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages by number of CSV fields in the payload."""
    m = _messages(spark, folder)
    text = utf8_text("value")
    return (m.select(field_count(text).alias("n_fields"))
            .filter(F.col("n_fields").isNotNull() & (F.col("n_fields") > 0))
            .groupBy(F.col("n_fields").cast("int").alias("n_fields"))
            .agg(F.count(F.lit(1)).alias("n")))


def message_parse_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Messages by parse outcome ('valid' or the quarantine reason)."""
    c = msg.classify_messages(_messages(spark, folder), spec_of(spark, folder))
    out = c.select(F.coalesce("reason", F.lit("valid")).alias("outcome"))
    total = out.agg(F.count(F.lit(1))).scalar()
    return (out.groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("share", F.col("n") / total))


def late_flags(messages: DataFrame) -> DataFrame:
    """Messages with ``max_before``, the latest time at a lower offset."""
    return running_max_before(messages, PARTITION_KEY, "offset", "timestamp")


def message_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Messages older than a message at a lower offset of their partition."""
    m = _messages(spark, folder).select("topic", "partition", "offset", "timestamp")
    flagged = late_flags(m).filter(F.col("timestamp") < F.col("max_before"))
    lateness = (F.unix_micros("max_before") - F.unix_micros("timestamp"))
    return flagged.select("partition", "offset", "timestamp",
                          F.floor(lateness / 1000).cast("bigint").alias("lateness_ms"))


def with_previous(messages: DataFrame) -> DataFrame:
    """Messages with ``prev_offset``, ``prev_value`` and ``prev_timestamp``."""
    return previous_row(messages, PARTITION_KEY, "offset", ["value", "timestamp"])


def message_retry_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose payload repeats the previous message of their partition."""
    m = _messages(spark, folder).select("topic", "partition", "offset", "value", "timestamp")
    p = with_previous(m).filter(F.col("value").isNotNull()
                                & (F.col("value") == F.col("prev_value")))
    gap = F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")
    gap_ms = F.when(gap >= 0, F.floor(gap / 1000)).otherwise(-F.floor(-gap / 1000))
    return p.select("partition", "offset", F.col("prev_offset").alias("previous_offset"),
                    gap_ms.cast("bigint").alias("gap_ms"))


def partition_offset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: count, offset range, missing offsets, time range."""
    m = _messages(spark, folder)
    out = m.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null_value"))
    return out.select("topic", "partition", "n", "min_offset", "max_offset",
                      (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n"))
                      .alias("missing"), "first_ts", "last_ts", "n_null_value")


CSV_WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"',
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}


def write_csv(df: DataFrame, path: str) -> str:
    """Overwrite a headered CSV folder, keeping white space and quotes intact."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def csv_sink_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Typed scoring rows written as headered CSV and read back."""
    spec = spec_of(spark, folder)
    typed = cast_lines(table(spark, folder, "scoring_rows"), spec)
    path = write_csv(typed, work_path(spark, "csv_sink"))
    schema = ", ".join(["file_path STRING", "line_no BIGINT"]
                       + [f"{c} {spec.types[c]}" for c in typed.columns[2:]])
    return read_csv(spark, path, schema)


# Reference SQL (DuckDB, tables as views) stating what the exact jobs return.


def _csv_text_sql(c: str) -> str:
    return (f"""(CASE WHEN {c} IS NULL THEN '' WHEN regexp_matches({c}, '[,"\\r\\n]') """
            f"""THEN '"' || replace({c}, '"', '""') || '"' ELSE {c} END)""")


PUBLISH_SCORING_ROWS_SQL = f"""WITH {lines_ctes()}
SELECT file_path, line_no,
  concat_ws(',', {', '.join(_csv_text_sql(c) for c in
                            ('age', 'sex', 'bmi', 'children', 'smoker', 'region'))}) AS value
FROM score_lines"""

WRITTEN_ROW_COUNT_SQL = f"""WITH {lines_ctes()}
SELECT count(*) AS rows_written FROM score_lines"""

DECODE_MESSAGES_SQL = """SELECT TRY(decode(value)) AS text, timezone('UTC', "timestamp") AS "timestamp"
FROM expense_messages"""

TIMESTAMP_MILLIS_SQL = """SELECT partition, "offset",
  CAST(floor(epoch_us("timestamp") / 1000) AS BIGINT) AS timestamp_ms
FROM expense_messages"""

PARTITION_OFFSET_SUMMARY_SQL = """SELECT topic, partition, count(*) AS n,
  min("offset") AS min_offset, max("offset") AS max_offset,
  max("offset") - min("offset") + 1 - count(*) AS missing,
  timezone('UTC', min("timestamp")) AS first_ts, timezone('UTC', max("timestamp")) AS last_ts,
  count(*) FILTER (WHERE value IS NULL) AS n_null_value
FROM expense_messages GROUP BY topic, partition"""

MESSAGE_LATE_ARRIVALS_SQL = """SELECT partition, "offset", timezone('UTC', "timestamp") AS "timestamp",
  CAST(floor((epoch_us(m) - epoch_us("timestamp")) / 1000) AS BIGINT) AS lateness_ms
FROM (SELECT *, max("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset"
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM expense_messages)
WHERE "timestamp" < m"""

MESSAGE_RETRY_DUPLICATES_SQL = """SELECT partition, "offset", previous_offset,
  CAST(trunc((epoch_us("timestamp") - epoch_us(pt)) / 1000) AS BIGINT) AS gap_ms
FROM (SELECT *, lag("offset") OVER w AS previous_offset, lag(value) OVER w AS pv,
        lag("timestamp") OVER w AS pt
      FROM expense_messages
      WINDOW w AS (PARTITION BY topic, partition ORDER BY "offset"))
WHERE value IS NOT NULL AND value = pv"""

# Message parsing in SQL: the payload text, its field count with quoted
# fields removed, and the fields by position with quotes taken off.
_FIELD_NAMES = ("age", "sex", "bmi", "children", "smoker", "region")
MESSAGE_FIELDS_CTE = f"""decoded AS (
  SELECT *, TRY(decode(value)) AS txt FROM expense_messages),
split AS (
  SELECT *,
    len(string_split(regexp_replace(txt, '(^|,)"[^"]*(""[^"]*)*"', '\\1', 'g'), ',')) AS n_fields,
    {csv_fields('txt')} AS f
  FROM decoded),
fields AS (
  SELECT *, {', '.join(f"nullif({unquote(f'f[{i + 1}]')}, '') AS raw_{n}"
                        for i, n in enumerate(_FIELD_NAMES))}
  FROM split),
classified AS (
  SELECT *, CASE
    WHEN value IS NULL THEN 'null_value'
    WHEN txt IS NULL THEN 'bad_utf8'
    WHEN {t('txt')} = '' THEN 'empty'
    WHEN n_fields < 5 THEN 'too_few_fields'
    {' '.join(f"WHEN {field_sql(n, 'raw_' + n)} IS NULL THEN 'bad_{n}'"
              for n in SCORING_FIELDS)}
    END AS reason
  FROM fields)"""

MESSAGE_FIELD_COUNTS_SQL = f"""WITH {MESSAGE_FIELDS_CTE}
SELECT CAST(n_fields AS INTEGER) AS n_fields, count(*) AS n
FROM split WHERE txt IS NOT NULL GROUP BY 1"""

PARSE_MESSAGES_SQL = f"""WITH {MESSAGE_FIELDS_CTE}
SELECT partition, "offset", {sql_int('raw_age')} AS age, raw_sex AS sex,
  {sql_double('raw_bmi')} AS bmi, {sql_int('raw_children')} AS children,
  raw_smoker AS smoker, raw_region AS region, timezone('UTC', "timestamp") AS "timestamp"
FROM fields"""

MESSAGE_PARSE_ERRORS_SQL = f"""WITH {MESSAGE_FIELDS_CTE}
SELECT coalesce(reason, 'valid') AS outcome, count(*) AS n,
  count(*) / (SELECT count(*) FROM expense_messages) AS share
FROM classified GROUP BY 1"""

