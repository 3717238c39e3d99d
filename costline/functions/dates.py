"""Calendar buckets that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(d: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(d), "month")


def week_ending(d: Column | str) -> Column:
    """The Sunday on or after the date (a Sunday maps to itself)."""
    d = _col(d)
    return F.date_add(d, (F.lit(8) - F.dayofweek(d)) % 7)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    secs = F.unix_seconds(_col(ts))
    days = (secs - F.pmod(secs, F.lit(86400))) / F.lit(86400)
    return F.date_from_unix_date(days.cast("int"))
