"""Fragments of the DuckDB reference SQL that states what the jobs return.

The reference SQL is an independent statement of each deterministic job's
result over the same tables, registered as views under their names.  The
tests run it in DuckDB and compare it with the Spark job.  These helpers
spell the shared rules once: file acceptance, distinct lines and the field
rules.
"""

from __future__ import annotations

# White space removed from both ends of a field: space, tab, LF, CR, FF, VT.
WS = "(' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"

INT_RE = "'[+-]?[0-9]+'"
DEC_RE = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

LANDING_HEADERS = ("'age,sex,bmi,children,smoker,region,expenses'",
                   "'age,sex,bmi,children,smoker,expenses'")
SCORING_HEADERS = ("'age,sex,bmi,children,smoker'", "'age,sex,bmi,children,smoker,region'")


def t(c: str) -> str:
    return f"trim({c}, {WS})"


def sql_int(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({t(c)}, {INT_RE}) "
            f"THEN TRY_CAST({t(c)} AS INTEGER) END)")


def sql_double(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({t(c)}, {DEC_RE}) "
            f"AND isfinite(TRY_CAST({t(c)} AS DOUBLE)) THEN TRY_CAST({t(c)} AS DOUBLE) END)")


def sql_cat(c: str, values) -> str:
    vals = ", ".join(f"'{v}'" for v in values)
    return f"(CASE WHEN lower({t(c)}) IN ({vals}) THEN lower({t(c)}) END)"


def field_sql(name: str, expr: str | None = None) -> str:
    """The typed value of field ``name`` read from ``expr`` (default: the column)."""
    expr = expr or name
    if name in ("age", "children"):
        return sql_int(expr)
    if name in ("bmi", "expenses"):
        return sql_double(expr)
    if name == "sex":
        return sql_cat(expr, ("female", "male"))
    if name == "smoker":
        return sql_cat(expr, ("no", "yes"))
    return expr


FIELD_SQL = {n: field_sql(n) for n in ("age", "sex", "bmi", "children", "smoker", "expenses")}

TRAINING_FIELDS = ("age", "sex", "bmi", "children", "smoker", "expenses")
SCORING_FIELDS = ("age", "sex", "bmi", "children", "smoker")


def _header() -> str:
    return "lower(regexp_replace(header, '^\\x{FEFF}', ''))"


def decisions_cte() -> str:
    """``decisions``: every file with accepted and reason."""
    return f"""decisions AS (
  SELECT *, reason IS NULL AS accepted FROM (
    SELECT *, CASE
      WHEN NOT ends_with(file_name, '.csv') THEN 'suffix'
      WHEN starts_with(file_name, '_') THEN 'temporary'
      WHEN NOT ((zone = 'landing' AND {_header()} IN ({', '.join(LANDING_HEADERS)}))
             OR (zone = 'scoring' AND {_header()} IN ({', '.join(SCORING_HEADERS)})))
        THEN 'header'
      END AS reason
    FROM landing_files))"""


def lines_ctes() -> str:
    """``decisions``, ``train_lines`` and ``score_lines`` (distinct accepted lines)."""
    return f"""{decisions_cte()},
train_lines AS (
  SELECT DISTINCT * FROM expense_rows
  WHERE file_path IN (SELECT file_path FROM decisions WHERE accepted AND zone = 'landing')),
score_lines AS (
  SELECT DISTINCT * FROM scoring_rows
  WHERE file_path IN (SELECT file_path FROM decisions WHERE accepted AND zone = 'scoring'))"""


def _typed(fields, source: str, extra: str = "") -> str:
    cols = ",\n    ".join(f"{FIELD_SQL[f]} AS {f}" for f in fields)
    return f"SELECT file_path, line_no{extra},\n    {cols}\n  FROM {source}"


def _first_bad(fields, raw: bool = False) -> str:
    whens = " ".join(
        f"WHEN {FIELD_SQL[f]} IS NULL THEN {f if raw else repr('bad_' + f)}" for f in fields)
    return f"(CASE {whens} END)"


def valid_ctes() -> str:
    """Adds ``valid_train`` and ``valid_score``: typed valid lines."""
    tf = " AND ".join(f"{f} IS NOT NULL" for f in TRAINING_FIELDS)
    sf = " AND ".join(f"{f} IS NOT NULL" for f in SCORING_FIELDS)
    return f"""{lines_ctes()},
typed_train AS ({_typed(TRAINING_FIELDS, 'train_lines', ', region')}),
valid_train AS (SELECT * FROM typed_train WHERE {tf}),
typed_score AS ({_typed(SCORING_FIELDS, 'score_lines')}),
valid_score AS (SELECT * FROM typed_score WHERE {sf})"""


def first_bad_field(fields) -> str:
    return _first_bad(fields)


def first_bad_raw(fields) -> str:
    return _first_bad(fields, raw=True)


def md5_hash(salt: str = "0") -> str:
    """First 8 hex digits of MD5('<salt>:<file_path>:<line_no>') as a number."""
    return (f"CAST(('0x' || substr(md5('{salt}:' || file_path || ':' || CAST(line_no AS VARCHAR)),"
            f" 1, 8)) AS UBIGINT)")


def utc_date(c: str) -> str:
    return f"CAST(timezone('UTC', {c}) AS DATE)"


def csv_fields(c: str) -> str:
    """List of the raw CSV fields of a line (quotes still on).

    Each match is a field followed by a comma or the end; the list may end
    with one extra empty entry, which positional reads past the last field
    see as empty, like a missing field.
    """
    return f"""regexp_extract_all({c}, '("(?:[^"]|"")*"|[^,]*)(?:,|$)', 1)"""


def unquote(f: str) -> str:
    return (f"""(CASE WHEN length({f}) >= 2 AND starts_with({f}, '"') AND ends_with({f}, '"') """
            f"""THEN replace({f}[2:-2], '""', '"') ELSE {f} END)""")
