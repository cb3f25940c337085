"""Calendar and time-of-day dimension generators.

Rows are generated with ``spark.range`` and built-in date functions, so the
work is spread over tasks and never depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.temporal import date_to_key, midnight_ntz, midnight_utc, yyyymmdd_to_date

# Weekday names, Monday first, in English, Spanish and French (lower case with accents).
ENGLISH_DAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
SPANISH_DAYS = ["lunes", "martes", "miércoles", "jueves", "viernes", "sábado", "domingo"]
FRENCH_DAYS = ["lundi", "mardi", "mercredi", "jeudi", "vendredi", "samedi", "dimanche"]
# Month names, January first, in English, Spanish and French.
ENGLISH_MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August",
                  "September", "October", "November", "December"]
SPANISH_MONTHS = ["enero", "febrero", "marzo", "abril", "mayo", "junio", "julio", "agosto",
                  "septiembre", "octubre", "noviembre", "diciembre"]
FRENCH_MONTHS = ["janvier", "février", "mars", "avril", "mai", "juin", "juillet", "août",
                 "septembre", "octobre", "novembre", "décembre"]
# Names of the eight three-hour parts of the day.
DAY_PARTS = ["Late Night (00:00-02:59)", "Early Morning (03:00-05:59)", "Morning (06:00-08:59)",
             "Late Morning (09:00-11:59)", "Afternoon (12:00-14:59)", "Late Afternoon (15:00-17:59)",
             "Evening (18:00-20:59)", "Night (21:00-23:59)"]


def _pick(names: list[str], index: Column) -> Column:
    """``names[index]`` for a 0-based index column."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), index + 1)


def date_bounds(trips: DataFrame, column: str = "date_id") -> tuple[dt.date | None, dt.date | None]:
    """Earliest and latest valid yyyymmdd dates of a column (two scalars)."""
    d = yyyymmdd_to_date(column)
    row = trips.agg(F.min(d).alias("lo"), F.max(d).alias("hi")).first()
    return row["lo"], row["hi"]


def days(spark: SparkSession, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, in column ``d``;
    no rows when a bound is missing or ``end`` is before ``start``."""
    if start is None or end is None or end < start:
        return spark.range(0).select(F.lit(None).cast("date").alias("d"))
    n = (end - start).days + 1
    return spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))


def date_dimension(spark: SparkSession, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Daily calendar: Date (midnight UTC), Day (weekday, Monday 0), MonthKey, Month,
    Quarter, Year and YearMonth."""
    d = F.col("d")
    month = F.lpad(F.month(d).cast("string"), 2, "0")
    return days(spark, start, end).select(
        midnight_utc(d).alias("Date"),
        F.weekday(d).cast("int").alias("Day"),
        F.month(d).cast("int").alias("MonthKey"),
        month.alias("Month"),
        F.quarter(d).cast("int").alias("Quarter"),
        F.year(d).cast("int").alias("Year"),
        F.concat(F.year(d).cast("string"), F.lit("-"), month).alias("YearMonth"),
    )


def calendar_key(date_col: Column) -> Column:
    """yyyymmdd key of a date dimension's zoned midnight ``Date``, independent of the session zone."""
    return date_to_key(F.date_from_unix_date((F.unix_seconds(date_col) / 86400).cast("int")))


def _day_suffix(day: Column) -> Column:
    last = day % 10
    suffix = (F.when((day % 100).between(11, 13), F.lit("th"))
               .when(last == 1, F.lit("st")).when(last == 2, F.lit("nd"))
               .when(last == 3, F.lit("rd")).otherwise(F.lit("th")))
    return F.concat(day.cast("string"), suffix)


def calendar_attributes(spark: SparkSession, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Star-schema date dimension: day, week, month, quarter and year attributes,
    period bounds and a weekday flag.  Weeks start on Sunday; week 1 holds 1 January."""
    d = F.col("d")
    jan1 = F.trunc(d, "year")
    week = F.floor((F.dayofyear(d) + F.dayofweek(jan1) - 2) / 7) + 1
    quarter_start = F.trunc(d, "quarter")
    return days(spark, start, end).select(
        date_to_key(d).alias("DateID"),
        midnight_ntz(d).alias("Date"),
        F.dayofmonth(d).cast("string").alias("DayOfMonth"),
        _day_suffix(F.dayofmonth(d)).alias("DaySuffix"),
        _pick(ENGLISH_DAYS, F.weekday(d)).alias("DayName"),
        F.dayofweek(d).cast("string").alias("DayOfWeek"),
        F.dayofyear(d).cast("string").alias("DayOfYear"),
        week.cast("int").cast("string").alias("WeekOfYear"),
        F.month(d).cast("string").alias("Month"),
        _pick(ENGLISH_MONTHS, F.month(d) - 1).alias("MonthName"),
        F.quarter(d).cast("string").alias("Quarter"),
        F.lpad(F.year(d).cast("string"), 4, "0").alias("Year"),
        F.trunc(d, "month").alias("FirstDayOfMonth"),
        F.last_day(d).alias("LastDayOfMonth"),
        quarter_start.alias("FirstDayOfQuarter"),
        F.last_day(F.add_months(quarter_start, 2)).alias("LastDayOfQuarter"),
        jan1.alias("FirstDayOfYear"),
        F.make_date(F.year(d), F.lit(12), F.lit(31)).alias("LastDayOfYear"),
        (F.weekday(d) < 5).alias("IsWeekday"),
    )


def fiscal_attributes(spark: SparkSession, start: dt.date | None, end: dt.date | None,
                      first_month: int = 7) -> DataFrame:
    """Sales-schema date dimension with calendar and fiscal periods and names in three
    languages.  The fiscal year is named after the calendar year in which it ends."""
    d = F.col("d")
    shifted = F.add_months(d, (13 - first_month) % 12)
    small = "smallint"
    return days(spark, start, end).select(
        date_to_key(d).alias("DateKey"),
        d.alias("FullDateAlternateKey"),
        F.dayofweek(d).cast(small).alias("DayNumberOfWeek"),
        _pick(ENGLISH_DAYS, F.weekday(d)).alias("EnglishDayNameOfWeek"),
        _pick(SPANISH_DAYS, F.weekday(d)).alias("SpanishDayNameOfWeek"),
        _pick(FRENCH_DAYS, F.weekday(d)).alias("FrenchDayNameOfWeek"),
        F.month(d).cast(small).alias("MonthNumberOfYear"),
        _pick(ENGLISH_MONTHS, F.month(d) - 1).alias("EnglishMonthName"),
        _pick(SPANISH_MONTHS, F.month(d) - 1).alias("SpanishMonthName"),
        _pick(FRENCH_MONTHS, F.month(d) - 1).alias("FrenchMonthName"),
        F.quarter(d).cast(small).alias("CalendarQuarter"),
        F.year(d).cast(small).alias("CalendarYear"),
        F.when(F.month(d) <= 6, 1).otherwise(2).cast(small).alias("CalendarSemester"),
        F.quarter(shifted).cast(small).alias("FiscalQuarter"),
        F.year(shifted).cast(small).alias("FiscalYear"),
        F.when(F.month(shifted) <= 6, 1).otherwise(2).cast(small).alias("FiscalSemester"),
    )


def time_dimension(spark: SparkSession) -> DataFrame:
    """One row per second of the day (0-86399) with its parts, hourly bucket and
    three-hour day-part bucket."""
    s = F.col("id").cast("int")
    h, m, sec = (s / 3600).cast("int"), ((s % 3600) / 60).cast("int"), s % 60
    group = (h / 3).cast("int")
    return spark.range(86400).select(
        s.alias("TimeID"),
        F.format_string("%02d:%02d:%02d", h, m, sec).alias("TimeBKey"),
        h.cast("smallint").alias("HourNumber"),
        m.cast("smallint").alias("MinuteNumber"),
        sec.cast("smallint").alias("SecondNumber"),
        s.alias("TimeInSecond"),
        F.format_string("%02d:00-%02d:59", h, h).alias("HourlyBucket"),
        group.alias("DayTimeBucketGroupKey"),
        _pick(DAY_PARTS, group).alias("DayTimeBucket"),
    )
