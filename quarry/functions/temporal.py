"""Epoch, yyyymmdd and calendar conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_ntz(seconds: Column | str) -> Column:
    """1970-01-01 plus the given seconds, as a timestamp without zone.

    The seconds may arrive as text; text that is not an integer gives NULL.
    """
    s = _col(seconds)
    return F.timestamp_add("SECOND", s.try_cast("bigint"), _epoch_ntz())


def yyyymmdd_to_date(c: Column | str) -> Column:
    """Read an integer such as 20240131 as a date; values that are no valid date give NULL."""
    text = _col(c).cast("string")
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def date_to_key(d: Column | str) -> Column:
    """A date as a yyyymmdd integer."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def midnight_utc(d: Column | str) -> Column:
    """Midnight UTC of a date as a zoned timestamp, whatever the session zone."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("bigint") * F.lit(86400))


def midnight_ntz(d: Column | str) -> Column:
    """Midnight of a date as a timestamp without zone."""
    return F.timestamp_add("DAY", F.unix_date(_col(d)), _epoch_ntz())


def year_month(d: Column | str) -> Column:
    """yyyy-MM text of a date."""
    return F.date_format(_col(d), "yyyy-MM")
