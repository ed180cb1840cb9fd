"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_from_parts(
    year: str | Column = "year", month: str | Column = "month", day: str | Column = "day"
) -> Column:
    """The calendar date of integer parts, or NULL if a part is NULL or the
    parts name no real date (30 February). Independent of ANSI mode."""
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(
        _col(year), _col(month), _col(day), zero, zero, zero
    ).cast("date")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))
