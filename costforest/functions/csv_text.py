"""CSV text of single lines as column expressions.

Writing: a field is quoted, with inner quotes doubled, only when it holds a
comma, a double quote or a line break; null is an empty field.  Reading:
``from_csv`` with the double quote as both quote and escape character
(RFC 4180 style), fields kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted field and what stands before it, inner quotes doubled: the unrolled
# form of "(?:[^"]|"")*" that needs no backtracking per character.  A quote
# inside an unquoted field is an ordinary character.
QUOTED_FIELD = r'(^|,)"[^"]*(?:""[^"]*)*"'
NEEDS_QUOTES = r'[,"\r\n]'

READ_OPTIONS = {"sep": ",", "quote": '"', "escape": '"'}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def csv_field(c) -> Column:
    """One field's CSV text: quoted when needed, empty when null."""
    text = _col(c).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike(NEEDS_QUOTES), quoted).otherwise(text), F.lit(""))


def csv_line(*cols) -> Column:
    """The CSV line of the columns in order, with no line terminator."""
    return F.concat_ws(",", *[csv_field(c) for c in cols])


def field_count(c) -> Column:
    """Number of CSV fields in a line; an empty line has one field.

    Only lines with a quote need the pattern, and commas are counted without taking the line apart.
    """
    text = _col(c)
    bare = F.when(text.contains('"'), F.regexp_replace(text, QUOTED_FIELD, "$1")).otherwise(text)
    return F.octet_length(bare) - F.octet_length(F.replace(bare, F.lit(","), F.lit(""))) + 1


def parse_line(c, names) -> Column:
    """Struct of the first ``len(names)`` fields as text; missing ones null."""
    ddl = ", ".join(f"`{n}` STRING" for n in names)
    return F.from_csv(_col(c), ddl, READ_OPTIONS)


def utf8_text(c) -> Column:
    """Binary payload as text; null when it is not valid UTF-8."""
    text = _col(c).cast("string")
    return F.when(F.is_valid_utf8(text), text)
