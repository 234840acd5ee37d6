"""Field rules as Spark column expressions.

Every rule is a built-in expression, so validation runs inside whole-stage
codegen with no Python on the data path.

Rules (applied after trimming white space):

* whole numbers (``INT`` columns): optional sign and digits, within the INT
  range; ``19.7``, ``42.0``, ``n/a`` and ``none`` fail;
* decimals (``DOUBLE`` columns): optional sign, digits with at most one
  point, optional exponent, and a finite value; ``NaN``, ``Infinity``,
  ``27,9`` and ``1,234.5`` fail;
* categories: the lower-cased text must be one of the allowed values.

A failing field parses to null.  No range checks are made: an age of 999 or
a negative expense is a valid number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costforest.spec import ExpenseSpec

# Characters removed from both ends of a field before it is parsed.
WHITESPACE = " \t\n\r\f\u000b"

# Text forms accepted for whole numbers and for decimals.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """The text with white space removed from both ends."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def int_of_trimmed(t: Column) -> Column:
    """Whole number of INT range from already trimmed text, else null."""
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def double_of_trimmed(t: Column) -> Column:
    """Finite decimal number from already trimmed text, else null."""
    d = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_TEXT) & (F.abs(d) < F.lit(float("inf"))), d)


def category_of_trimmed(t: Column, allowed) -> Column:
    """Lower-cased text from already trimmed text when allowed, else null."""
    v = F.lower(t)
    return F.when(v.isin(*allowed), v)


def parse_int(c) -> Column:
    """Whole number of INT range, else null."""
    return int_of_trimmed(trimmed(c))


def parse_double(c) -> Column:
    """Finite decimal number, else null."""
    return double_of_trimmed(trimmed(c))


def normalised_text(c) -> Column:
    """Trimmed, lower-cased text; empty becomes null (one null group)."""
    v = F.lower(trimmed(c))
    return F.when(v != "", v)


def parse_field(spec: ExpenseSpec, name: str, c=None) -> Column:
    """Parse one field of the expense schema by its configured type."""
    src = _col(name if c is None else c)
    return parse_trimmed_field(spec, name, trimmed(src), src)


def parse_trimmed_field(spec: ExpenseSpec, name: str, t: Column, src: Column | None = None) -> Column:
    """Parse a field from its trimmed text ``t``; strings keep ``src`` as written."""
    kind = spec.types[name].upper()
    if name in spec.categories:
        return category_of_trimmed(t, spec.categories[name])
    if kind in ("INT", "INTEGER"):
        return int_of_trimmed(t)
    if kind in ("BIGINT", "LONG"):
        return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))
    if kind in ("DOUBLE", "FLOAT"):
        return double_of_trimmed(t)
    return t if src is None else src


def cast_field(spec: ExpenseSpec, name: str, c=None) -> Column:
    """Cast to the configured type: numbers by the rules, strings as written."""
    src = _col(name if c is None else c)
    kind = spec.types[name].upper()
    if kind == "STRING":
        return src
    return parse_field(spec, name, src)


def with_made_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are worked out once per row, whatever reads them.

    Spark moves a filter on a projected column below the projection, with a copy
    of the column's whole expression for every mention.  Generated columns stay
    below such a filter.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def first_failure(spec: ExpenseSpec, fields, parsed: dict, raw: dict):
    """(reason, raw_value) of the first field whose parse is null.

    ``parsed`` and ``raw`` map field names to the parsed and the original
    columns.  Both results are null when every field is valid.
    """
    reason = None
    raw_value = None
    for name in fields:
        bad = parsed[name].isNull()
        if reason is None:
            reason = F.when(bad, F.lit(f"bad_{name}"))
            raw_value = F.when(bad, raw[name])
        else:
            reason = reason.when(bad, F.lit(f"bad_{name}"))
            raw_value = raw_value.when(bad, raw[name])
    return reason, raw_value
