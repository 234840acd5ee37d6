"""Read a folder of headered CSV files into the zone tables.

``scan_zone`` turns a landing or scoring folder into the two tables every
job reads: one row per file (``file_path, zone, file_name, size_bytes,
modified_at, header``) and one row per data line (``file_path, line_no`` and
each expected column as text, exactly as written).

Files are read as text, split by the file source like any large input.
Exact line numbers come from a prefix count: each file split counts its
lines, a small table of splits (one row per split) gives each split's first
line number, and each line adds its position within the split.  Fields are
parsed with ``from_csv`` and placed by the file's own header, so a file
with its columns in another order still maps each value to its column; the
acceptance rules (``sources.landing``) decide which files are used.

The file source skips names starting with ``_`` or ``.``, so temporary
copies never appear.  Records must not span lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costforest.functions.csv_text import READ_OPTIONS
from costforest.sources.landing import LANDING
from costforest.spec import ExpenseSpec

#: Fields parsed of a line.  Accepted headers have fewer; of the lines of wider,
#: rejected files, later fields read as null.
MAX_FIELDS = 12


def _with_metadata(text: DataFrame) -> DataFrame:
    return text.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value"))


def _text_lines(spark: SparkSession, folder: str, glob: str | None) -> DataFrame:
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return with_row_ids(_with_metadata(reader.text(folder)))


def text_stream(spark: SparkSession, folder: str, glob: str = "*.csv",
                max_files_per_trigger: int = 100) -> DataFrame:
    """New text files of a folder as a stream, with their file metadata.

    The stream source records every file it has handed out in the query's
    checkpoint, so each file is read once across runs and restarts.
    """
    reader = (spark.readStream.option("pathGlobFilter", glob)
              .option("maxFilesPerTrigger", str(max_files_per_trigger)))
    return _with_metadata(reader.text(folder))


def with_row_ids(lines: DataFrame) -> DataFrame:
    """Add ``_id``, increasing along the lines of each file split."""
    return lines.withColumn("_id", F.monotonically_increasing_id())


def _splits(text: DataFrame) -> DataFrame:
    """One row per file split: first row id, line count, lines before it, first line.

    The prefix sum runs over this table, which is as small as the number of
    splits, partitioned by file.
    """
    splits = text.groupBy("file_path", "file_name", "size_bytes", "modified_at",
                          "block_start").agg(
        F.min("_id").alias("_first_id"), F.count(F.lit(1)).alias("_n"),
        F.min_by("value", "_id").alias("_first_line"))
    w = (Window.partitionBy("file_path").orderBy("block_start")
         .rowsBetween(Window.unboundedPreceding, -1))
    return splits.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))


def _number(text: DataFrame, splits: DataFrame, extra=()) -> DataFrame:
    lines = text.select("file_path", "block_start", "_id", "value").join(
        splits.select("file_path", "block_start", "_first_id", "_before", *extra),
        ["file_path", "block_start"])
    line_no = F.col("_before") + (F.col("_id") - F.col("_first_id")) + 1
    return lines.select("file_path", line_no.cast("bigint").alias("line_no"), "value", *extra)


def numbered_lines(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Every text line with its 1-based ``line_no`` within its file."""
    text = _text_lines(spark, folder, glob)
    return _number(text, _splits(text))


def scan_zone(spark: SparkSession, folder: str, spec: ExpenseSpec, zone: str = LANDING,
              glob: str | None = None):
    """``(files, rows)`` of a folder of CSV files, shaped like the zone tables."""
    return zone_tables(_text_lines(spark, folder, glob), spec, zone)


def zone_tables(text: DataFrame, spec: ExpenseSpec, zone: str = LANDING):
    """``(files, rows)`` from text lines with file metadata and row ids.

    The lines join the split table on ``(file_path, block_start)``, a key
    that spreads a large file over many tasks; the header positions travel
    on the split table (one row per split).
    """
    splits = _splits(text)
    headers = splits.filter(F.col("block_start") == 0).select(
        "file_path", "file_name", "size_bytes", "modified_at",
        F.col("_first_line").alias("header"))
    files = headers.select("file_path", F.lit(zone).alias("zone"), "file_name",
                           F.col("size_bytes").cast("bigint"), "modified_at", "header")
    names = F.split(F.lower(F.regexp_replace("header", "^\ufeff", "")), ",", -1)
    wanted = list(spec.csv_columns) if zone == LANDING else list(spec.stream_fields)
    pos_cols = [f"_pos_{c}" for c in wanted]
    positions = headers.select(
        "file_path", *[F.array_position(names, c).cast("int").alias(p)
                       for c, p in zip(wanted, pos_cols)])
    splits = splits.join(positions, "file_path")
    ddl = ", ".join(f"f{i} STRING" for i in range(MAX_FIELDS))
    body = _number(text, splits, pos_cols).filter(F.col("line_no") > 1)
    parsed = body.select("file_path", "line_no", *pos_cols,
                         F.from_csv("value", ddl, READ_OPTIONS).alias("_f"))
    fields = F.array(*[F.col(f"_f.f{i}") for i in range(MAX_FIELDS)])
    rows = parsed.select(
        "file_path", "line_no",
        *[F.when(F.col(p) > 0, F.get(fields, F.col(p) - 1)).alias(c)
          for c, p in zip(wanted, pos_cols)])
    return files, rows
