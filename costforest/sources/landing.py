"""Landing and scoring zones: which files are read, and their lines.

A file is accepted when its name ends in ``.csv`` (case-sensitive), does not
start with ``_`` (temporary or in-progress copies) and its header, after
dropping one leading byte-order mark and ignoring case, is one of the
headers the spec accepts for its zone.  Lines of other files are skipped
whole.  A line is identified by ``(file_path, line_no)``; a file read twice
delivers exact copies, which count once.

The file inventory is one row per file, small next to the line tables, so
the semi-join with the lines is planned by AQE from runtime sizes: a
broadcast when the accepted list is small, otherwise a shuffle join with
skew splitting of hot files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costforest.spec import ExpenseSpec

LANDING = "landing"
SCORING = "scoring"


def normalised_header(c: str | Column = "header") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, "^\ufeff", ""))


def zone_headers(spec: ExpenseSpec, zone: str) -> tuple[str, ...]:
    return spec.training_headers() if zone == LANDING else spec.scoring_headers()


def rejection_reason(spec: ExpenseSpec, zone_col: str = "zone") -> Column:
    """First failing check of a file: 'suffix', 'temporary', 'header' or null."""
    name = F.col("file_name")
    header = normalised_header("header")
    header_ok = (
        F.when(F.col(zone_col) == LANDING, header.isin(*zone_headers(spec, LANDING)))
        .when(F.col(zone_col) == SCORING, header.isin(*zone_headers(spec, SCORING)))
        .otherwise(F.lit(False)))
    return (F.when(~name.endswith(".csv"), F.lit("suffix"))
            .when(name.startswith("_"), F.lit("temporary"))
            .when(~F.coalesce(header_ok, F.lit(False)), F.lit("header")))


def file_decisions(landing_files: DataFrame, spec: ExpenseSpec) -> DataFrame:
    """Every arrived file with ``accepted`` and ``reason``."""
    reason = rejection_reason(spec)
    return landing_files.select(
        "file_path", "zone", "file_name", "size_bytes", "modified_at", "header",
        reason.isNull().alias("accepted"), reason.alias("reason"))


def accepted_files(landing_files: DataFrame, spec: ExpenseSpec, zone: str) -> DataFrame:
    """Accepted files of one zone: ``file_path, modified_at``."""
    return (file_decisions(landing_files.filter(F.col("zone") == zone), spec)
            .filter("accepted")
            .select("file_path", "modified_at"))


def delivered_lines(landing_files: DataFrame, rows: DataFrame, spec: ExpenseSpec,
                    zone: str) -> DataFrame:
    """Lines of the zone's accepted files as often as they were read.

    A join by path alone would pass for a grouping of the lines, so that copies
    would be dropped where it leaves them: all lines of a file in one task.  With
    the length as a second key the lines are dealt out anew for that.
    """
    files = accepted_files(landing_files, spec, zone).select(F.col("file_path").alias("accepted_path"))
    same = (F.col("file_path") == F.col("accepted_path")) & (F.length("file_path") == F.length("accepted_path"))
    return rows.join(files, same, "left_semi")


def accepted_lines(landing_files: DataFrame, rows: DataFrame, spec: ExpenseSpec,
                   zone: str) -> DataFrame:
    """Distinct lines of the zone's accepted files, fields exactly as written.

    The semi-join runs before the de-duplication so that rows of skipped
    files are not de-duplicated.
    """
    return delivered_lines(landing_files, rows, spec, zone).dropDuplicates(["file_path", "line_no"])


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One copy of each line.

    Dealing the lines out by ``(file_path, line_no)`` first spreads a hot file
    over all tasks, also after a join by file, which leaves it in one.
    """
    return lines.repartition("file_path", "line_no").dropDuplicates(["file_path", "line_no"])


def arrival_cutoffs(landing_files: DataFrame, parts: int = 3) -> list:
    """Arrival times (epoch microseconds) splitting the files into about ``parts`` runs."""
    micros = F.unix_micros(F.col("modified_at"))
    qs = [i / parts for i in range(1, parts)]
    row = landing_files.agg(F.percentile_approx(micros, qs, 1000).alias("q")).first()
    return list(row["q"] or [])


def arrived_by(landing_files: DataFrame, cutoff_micros: int) -> DataFrame:
    """The files that had arrived by a cutoff: what a run at that time sees."""
    return landing_files.filter(F.unix_micros("modified_at") <= F.lit(cutoff_micros))

