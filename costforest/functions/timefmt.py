"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis(c) -> Column:
    """Whole milliseconds since 1970-01-01 UTC, truncated toward -infinity."""
    return F.unix_millis(_col(c).cast("timestamp"))


def utc_date(c) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(_col(c).cast("timestamp")) / F.lit(86_400_000_000))
    return F.date_from_unix_date(days.cast("int"))


def utc_hour_start(c) -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(_col(c).cast("timestamp"))
    hour = F.floor(micros / F.lit(3_600_000_000)) * F.lit(3_600_000_000)
    return F.timestamp_micros(hour.cast("bigint"))
