"""Calendar, date and time dimension jobs, plus the weekday view and calendar swap."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import dimensions as D
from quarry.plans.layout import Replicate, create_table_as, swap_tables
from quarry.tables import read_table, table_path
from quarry.workspace import Workspace

# Fixed span of the trips' calendar used by the weekday view and the calendar joins.
TRIP_CALENDAR_START = dt.date(2023, 1, 1)
TRIP_CALENDAR_END = dt.date(2024, 12, 31)

_TRIP_DAY_BOUNDS_SQL = """
    SELECT min(d) AS lo, max(d) AS hi
    FROM (SELECT CAST(try_strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM taxi_trip)
"""

DATE_DIMENSION_SQL = f"""
WITH b AS ({_TRIP_DAY_BOUNDS_SQL}),
g AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d FROM b WHERE lo <= hi)
SELECT CAST(d AS TIMESTAMP) AT TIME ZONE 'UTC' AS "Date",
       CAST(isodow(d) - 1 AS INTEGER) AS "Day",
       CAST(month(d) AS INTEGER) AS "MonthKey",
       strftime(d, '%m') AS "Month",
       CAST(quarter(d) AS INTEGER) AS "Quarter",
       CAST(year(d) AS INTEGER) AS "Year",
       strftime(d, '%Y-%m') AS "YearMonth"
FROM g
"""

CALENDAR_ATTRIBUTES_SQL = f"""
WITH b AS ({_TRIP_DAY_BOUNDS_SQL}),
g AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d FROM b WHERE lo <= hi)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS "DateID",
       CAST(d AS TIMESTAMP) AS "Date",
       CAST(day(d) AS VARCHAR) AS "DayOfMonth",
       CAST(day(d) AS VARCHAR) || CASE WHEN day(d) % 100 BETWEEN 11 AND 13 THEN 'th'
            WHEN day(d) % 10 = 1 THEN 'st' WHEN day(d) % 10 = 2 THEN 'nd'
            WHEN day(d) % 10 = 3 THEN 'rd' ELSE 'th' END AS "DaySuffix",
       dayname(d) AS "DayName",
       CAST(dayofweek(d) + 1 AS VARCHAR) AS "DayOfWeek",
       CAST(dayofyear(d) AS VARCHAR) AS "DayOfYear",
       CAST((dayofyear(d) + dayofweek(CAST(date_trunc('year', d) AS DATE)) + 1 - 2) // 7 + 1 AS VARCHAR) AS "WeekOfYear",
       CAST(month(d) AS VARCHAR) AS "Month",
       monthname(d) AS "MonthName",
       CAST(quarter(d) AS VARCHAR) AS "Quarter",
       strftime(d, '%Y') AS "Year",
       CAST(date_trunc('month', d) AS DATE) AS "FirstDayOfMonth",
       last_day(d) AS "LastDayOfMonth",
       CAST(date_trunc('quarter', d) AS DATE) AS "FirstDayOfQuarter",
       last_day(CAST(date_trunc('quarter', d) + INTERVAL 2 MONTH AS DATE)) AS "LastDayOfQuarter",
       CAST(date_trunc('year', d) AS DATE) AS "FirstDayOfYear",
       make_date(year(d), 12, 31) AS "LastDayOfYear",
       isodow(d) <= 5 AS "IsWeekday"
FROM g
"""

FISCAL_ATTRIBUTES_SQL = f"""
WITH b AS ({_TRIP_DAY_BOUNDS_SQL}),
g AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d FROM b WHERE lo <= hi),
s AS (SELECT d, CAST(d + INTERVAL 6 MONTH AS DATE) AS f FROM g)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS "DateKey",
       d AS "FullDateAlternateKey",
       CAST(dayofweek(d) + 1 AS SMALLINT) AS "DayNumberOfWeek",
       dayname(d) AS "EnglishDayNameOfWeek",
       ['lunes','martes','miércoles','jueves','viernes','sábado','domingo'][isodow(d)] AS "SpanishDayNameOfWeek",
       ['lundi','mardi','mercredi','jeudi','vendredi','samedi','dimanche'][isodow(d)] AS "FrenchDayNameOfWeek",
       CAST(month(d) AS SMALLINT) AS "MonthNumberOfYear",
       monthname(d) AS "EnglishMonthName",
       ['enero','febrero','marzo','abril','mayo','junio','julio','agosto','septiembre','octubre','noviembre','diciembre'][month(d)] AS "SpanishMonthName",
       ['janvier','février','mars','avril','mai','juin','juillet','août','septembre','octobre','novembre','décembre'][month(d)] AS "FrenchMonthName",
       CAST(quarter(d) AS SMALLINT) AS "CalendarQuarter",
       CAST(year(d) AS SMALLINT) AS "CalendarYear",
       CAST(CASE WHEN month(d) <= 6 THEN 1 ELSE 2 END AS SMALLINT) AS "CalendarSemester",
       CAST(quarter(f) AS SMALLINT) AS "FiscalQuarter",
       CAST(year(f) AS SMALLINT) AS "FiscalYear",
       CAST(CASE WHEN month(f) <= 6 THEN 1 ELSE 2 END AS SMALLINT) AS "FiscalSemester"
FROM s
"""

TIME_DIMENSION_SQL = """
WITH s AS (SELECT CAST(unnest(generate_series(0, 86399)) AS INTEGER) AS t)
SELECT t AS "TimeID",
       printf('%02d:%02d:%02d', t // 3600, (t % 3600) // 60, t % 60) AS "TimeBKey",
       CAST(t // 3600 AS SMALLINT) AS "HourNumber",
       CAST((t % 3600) // 60 AS SMALLINT) AS "MinuteNumber",
       CAST(t % 60 AS SMALLINT) AS "SecondNumber",
       t AS "TimeInSecond",
       printf('%02d:00-%02d:59', t // 3600, t // 3600) AS "HourlyBucket",
       CAST(t // 10800 AS INTEGER) AS "DayTimeBucketGroupKey",
       ['Late Night (00:00-02:59)', 'Early Morning (03:00-05:59)', 'Morning (06:00-08:59)',
        'Late Morning (09:00-11:59)', 'Afternoon (12:00-14:59)', 'Late Afternoon (15:00-17:59)',
        'Evening (18:00-20:59)', 'Night (21:00-23:59)'][t // 10800 + 1] AS "DayTimeBucket"
FROM s
"""

TRIPS_BY_WEEKDAY_SQL = """
SELECT CAST(isodow(d) - 1 AS INTEGER) AS day_of_week, dayname(d) AS day_name, t.passenger_count,
       count(*) AS trip_count
FROM taxi_trip t
JOIN (SELECT CAST(unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS d) c
  ON t.date_id = CAST(strftime(c.d, '%Y%m%d') AS INTEGER)
GROUP BY 1, 2, 3
"""

CALENDAR_SWAP_FRIDAYS_SQL = f"SELECT * FROM ({TRIPS_BY_WEEKDAY_SQL}) WHERE day_of_week = 4"


def date_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the calendar spanning the trips' dates and overwrite the calendar table."""
    ws = Workspace(spark, "date_dimension")
    start, end = D.date_bounds(read_table(spark, data_dir, "taxi_trip"))
    cal = D.date_dimension(spark, start, end)
    cal.write.mode("overwrite").format("parquet").saveAsTable(ws.table("dates"))
    return ws.read("dates")


def calendar_attributes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The taxi star schema's date dimension over the trips' date span."""
    start, end = D.date_bounds(read_table(spark, data_dir, "taxi_trip"))
    return D.calendar_attributes(spark, start, end)


def fiscal_attributes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales schema's date dimension over the trips' date span, fiscal year starting in July."""
    start, end = D.date_bounds(read_table(spark, data_dir, "taxi_trip"))
    return D.fiscal_attributes(spark, start, end, first_month=7)


def time_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time-of-day dimension and record trip time ids it cannot cover.

    The uncovered ids (outside 0-86399) are counted per column into the
    workspace table ``uncovered_time_ids``; the dimension itself never depends
    on the trips.
    """
    ws = Workspace(spark, "time_dimension")
    dim = D.time_dimension(spark)
    create_table_as(dim, ws.table("time"), Replicate())
    trips = read_table(spark, data_dir, "taxi_trip")
    (trips.agg(F.count_if(~F.col("pickup_time_id").between(0, 86399)).alias("pickup_outside"),
               F.count_if(~F.col("dropoff_time_id").between(0, 86399)).alias("dropoff_outside"))
          .write.format("parquet").saveAsTable(ws.table("uncovered_time_ids")))
    return ws.read("time")


def _trip_calendar(spark: SparkSession) -> DataFrame:
    cal = D.date_dimension(spark, TRIP_CALENDAR_START, TRIP_CALENDAR_END)
    return cal.withColumn("DateKey", D.calendar_key(F.col("Date")))


def _weekday_view_sql(view: str, calendar: str, trips: str) -> str:
    names = ", ".join(f"'{n}'" for n in D.ENGLISH_DAYS)
    return f"""
        CREATE OR REPLACE VIEW {view} AS
        SELECT c.Day AS day_of_week, element_at(array({names}), c.Day + 1) AS day_name,
               t.passenger_count, count(*) AS trip_count
        FROM {trips} t, {calendar} c
        WHERE t.date_id = c.DateKey
        GROUP BY c.Day, t.passenger_count
    """


def _weekday_setup(spark: SparkSession, data_dir: str, purpose: str) -> Workspace:
    ws = Workspace(spark, purpose)
    spark.sql(f"CREATE TABLE {ws.table('trips')} USING parquet LOCATION '{table_path(data_dir, 'taxi_trip')}'")
    create_table_as(_trip_calendar(spark), ws.table("calendar"), Replicate())
    spark.sql(_weekday_view_sql(ws.table("trips_by_weekday"), ws.table("calendar"), ws.table("trips")))
    return ws


def trips_by_weekday_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the trips and calendar tables and a view counting trips per weekday and
    passenger count; the view resolves the calendar by name at query time."""
    ws = _weekday_setup(spark, data_dir, "trips_by_weekday")
    return ws.read("trips_by_weekday")


def calendar_swap_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap a Fridays-only calendar in under the live name, capture what the weekday view
    returns while it is live, then swap the original back."""
    ws = _weekday_setup(spark, data_dir, "calendar_swap")
    live, fridays, backup = ws.table("calendar"), ws.table("calendar_fridays"), ws.table("calendar_backup")
    create_table_as(ws.read("calendar").filter(F.col("Day") == 4), fridays, Replicate())
    swap_tables(spark, live, fridays, backup)
    try:
        ws.read("trips_by_weekday").write.format("parquet").saveAsTable(ws.table("weekday_while_swapped"))
    finally:
        swap_tables(spark, live, backup, fridays)
    return ws.read("weekday_while_swapped")
