"""Jobs for the trusted trip fact, driver shifts, city flows and holiday demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import dimensions as D
from quarry import trips as T
from quarry.ingest import table_over_partition
from quarry.reports import with_broken_rules
from quarry.tables import TRIP_COLUMNS, read_table
from quarry.workspace import Workspace

PUBLISHED_TRIPS_SQL = """
WITH t AS (SELECT DISTINCT * FROM taxi_trip)
SELECT * REPLACE (
  CASE WHEN medallion_id IN (SELECT medallion_id FROM medallion) THEN medallion_id ELSE -1 END AS medallion_id,
  CASE WHEN hackney_license_id IN (SELECT hackney_license_id FROM hackney_license) THEN hackney_license_id ELSE -1 END AS hackney_license_id,
  CASE WHEN pickup_geography_id IN (SELECT geography_id FROM trip_geography) THEN pickup_geography_id ELSE -1 END AS pickup_geography_id,
  CASE WHEN dropoff_geography_id IN (SELECT geography_id FROM trip_geography) THEN dropoff_geography_id ELSE -1 END AS dropoff_geography_id)
FROM t
WHERE NOT (coalesce(total_amount <> fare_amount + surcharge_amount + tax_amount + tip_amount + tolls_amount, false)
           OR coalesce(fare_amount < 0, false) OR coalesce(trip_duration_seconds <= 0 OR trip_duration_seconds > 86400, false)
           OR coalesce(passenger_count = 0, false) OR coalesce(pickup_latitude = 0 AND pickup_longitude = 0, false))
"""

DRIVER_SHIFTS_SQL = """
WITH t AS (SELECT DISTINCT * FROM taxi_trip),
s AS (SELECT *, strptime(CAST(date_id AS VARCHAR), '%Y%m%d') + to_seconds(pickup_time_id) AS b,
             CASE WHEN trip_duration_seconds BETWEEN 0 AND 86400 THEN trip_duration_seconds ELSE 0 END AS n FROM t),
e AS (SELECT *, b + to_seconds(n) AS e FROM s),
p AS (SELECT *, max(e) OVER (PARTITION BY hackney_license_id ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM e),
g AS (SELECT *, sum(CASE WHEN before IS NULL OR b > before + INTERVAL 6 HOUR THEN 1 ELSE 0 END)
                OVER (PARTITION BY hackney_license_id ORDER BY b) AS shift FROM p)
SELECT hackney_license_id, min(b) AS shift_start, max(e) AS shift_end, count(*) AS trip_count, count(DISTINCT medallion_id) AS medallions,
       coalesce(sum(total_amount), 0) AS total_sum
FROM g GROUP BY hackney_license_id, shift
"""

CITY_FLOWS_SQL = """
WITH f AS (
  SELECT lower(rtrim(a.state)) AS ps, lower(rtrim(a.city)) AS pc, lower(rtrim(b.state)) AS ds, lower(rtrim(b.city)) AS dc,
         count(*) AS n, sum(total_amount) AS total
  FROM taxi_trip JOIN trip_geography a ON pickup_geography_id = a.geography_id JOIN trip_geography b ON dropoff_geography_id = b.geography_id
  GROUP BY 1, 2, 3, 4)
SELECT x.ps AS pickup_state, x.pc AS pickup_city, x.ds AS dropoff_state, x.dc AS dropoff_city, x.n AS trip_count,
       coalesce(y.n, 0) AS return_trips, x.total AS total_sum
FROM f x LEFT JOIN f y ON x.ps IS NOT DISTINCT FROM y.ds AND x.pc IS NOT DISTINCT FROM y.dc
                      AND x.ds IS NOT DISTINCT FROM y.ps AND x.dc IS NOT DISTINCT FROM y.pc
"""

HOLIDAY_DEMAND_SQL = """
WITH t AS (SELECT CAST(try_strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM taxi_trip),
g AS (SELECT CAST(unnest(generate_series(CAST(min(d) AS TIMESTAMP), CAST(max(d) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d FROM t),
h AS (SELECT holiday_date AS d, string_agg(DISTINCT rtrim(holiday_name, ' '), '; ' ORDER BY rtrim(holiday_name, ' ')) AS name FROM holiday GROUP BY 1),
c AS (SELECT g.d, count(t.d) AS n, g.d IN (SELECT d FROM h) AS free FROM g LEFT JOIN t ON t.d = g.d GROUP BY g.d),
u AS (SELECT dayofweek(d) AS w, avg(n) AS usual FROM c WHERE NOT free GROUP BY 1)
SELECT c.d AS holiday_date, h.name AS holiday_name, c.n AS trip_count, u.usual AS usual_trips,
       CASE WHEN u.usual <> 0 THEN (c.n / u.usual - 1) * 100 END AS change_percent
FROM c JOIN h ON h.d = c.d LEFT JOIN u ON u.w = dayofweek(c.d)
"""


def trip_fact_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each distinct sensible trip with keys that all have a dimension row; quarantine the others with their rules.

    Trips are written once, partitioned by whether they pass; the fact is a table over the passing partition.
    """
    ws = Workspace(spark, "trip_fact")
    table = lambda name: read_table(spark, data_dir, name)
    checked = with_broken_rules(table("taxi_trip").distinct()).withColumn("passed", F.size("broken_rules") == 0)
    zones = table("trip_geography").select("geography_id")
    keyed = T.with_known_keys(checked, {
        "medallion_id": table("medallion").select("medallion_id"), "hackney_license_id": table("hackney_license").select("hackney_license_id"),
        "pickup_geography_id": zones, "dropoff_geography_id": zones}, where=F.col("passed"))
    staged = ws.table("trip_checked")
    keyed.write.partitionBy("passed").format("parquet").saveAsTable(staged)
    spark.sql(f"CREATE VIEW {ws.table('trip_quarantine')} AS SELECT * FROM {staged} WHERE NOT passed")
    if spark.table(staged).where("passed").isEmpty():
        return spark.table(staged).where("passed").select(*TRIP_COLUMNS)
    table_over_partition(spark, ws.table("trip"), staged, "passed=true", TRIP_COLUMNS)
    return ws.read("trip")


def driver_work_shifts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's work shifts, split by pauses of more than six hours, with hours, trips, taxis and earnings."""
    return T.driver_shifts(read_table(spark, data_dir, "taxi_trip"))


def trip_city_flows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips from each city to each other city and back, to see where taxis pile up."""
    return T.city_flows(read_table(spark, data_dir, "taxi_trip"), read_table(spark, data_dir, "trip_geography"))


def holiday_demand_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the date dimension with its holidays and compare each holiday's trips with ordinary days of its weekday."""
    ws = Workspace(spark, "holiday_demand")
    trips = read_table(spark, data_dir, "taxi_trip")
    calendar = D.calendar_attributes(spark, *D.date_bounds(trips))
    T.with_holidays(calendar, read_table(spark, data_dir, "holiday")).write.format("parquet").saveAsTable(ws.table("dates"))
    return T.holiday_demand(trips, ws.read("dates"))
