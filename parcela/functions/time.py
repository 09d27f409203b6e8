"""Timestamp reading."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: date, 'T' or space, time with optional fraction,
# optional 'Z' or numeric offset.
_ISO_DATETIME = (
    "\\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?"
    "(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\\z"
)


def is_iso_datetime(c: str | Column) -> Column:
    """True for text that is an ISO-8601 date-time naming a real instant."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.rlike(_ISO_DATETIME) & col.try_cast("timestamp_ntz").isNotNull(), F.lit(False))


def created_year(c: str | Column, strict: bool = True) -> Column:
    """Calendar year of a timestamp text as written (any offset is ignored, the
    clock is not shifted).  NULL stays NULL.  With ``strict`` a non-NULL text
    that is not a date-time fails the job; otherwise it gives NULL."""
    col = F.col(c) if isinstance(c, str) else c
    year = F.year(col.try_cast("timestamp_ntz"))
    valid = is_iso_datetime(col)
    bad = F.raise_error(F.concat(F.lit("unreadable creation time: "), col)) if strict else F.lit(None)
    return F.when(col.isNull(), F.lit(None).cast("int")).when(valid, year).otherwise(bad.cast("int"))


def utc_date(c: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))
