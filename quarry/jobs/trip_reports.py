"""Taxi trip report jobs: top cities, stored summaries, star joins, pivots and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import reports as R
from quarry.ingest import table_over_partition
from quarry.jobs.calendars import TRIP_CALENDAR_END, TRIP_CALENDAR_START
from quarry import dimensions as D
from quarry.plans.layout import Hash, Replicate, RoundRobin, create_table_as
from quarry.plans.summary import materialize, refresh_additive
from quarry.tables import TRIP_COLUMNS, read_table
from quarry.workspace import Workspace

# The state of the top-cities report, its cut-off rank and minimum trips.
REPORT_STATE, REPORT_TOP, REPORT_MORE_THAN = "AV", 3, 100
# Trips from this day on form the "recent batch" appended to an older stored table.
RECENT_FROM_DATE_ID = 20241201

_TRIP_CALENDAR_SQL = """(SELECT CAST(unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS d)"""
_KEY = "CAST(strftime(c.d, '%Y%m%d') AS INTEGER)"

TOP_PICKUP_CITIES_SQL = """
WITH g AS (
  SELECT lower(rtrim(z.county)) AS county, lower(rtrim(z.city)) AS city, count(*) AS total_trips
  FROM taxi_trip t LEFT JOIN trip_geography z ON t.pickup_geography_id = z.geography_id
  WHERE lower(rtrim(z.state)) = 'av'
  GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY county ORDER BY total_trips DESC) AS rnk FROM g)
SELECT county, city, total_trips, CAST(rnk AS INTEGER) AS rank FROM r WHERE rnk <= 3 AND total_trips > 100
"""

LOCATION_SUMMARY_SQL = """
SELECT lower(rtrim(z.county)) AS county, lower(rtrim(z.city)) AS city, lower(rtrim(z.state)) AS state,
       count(*) AS trip_count
FROM taxi_trip t JOIN trip_geography z ON t.pickup_geography_id = z.geography_id
GROUP BY 1, 2, 3
"""

REPLICATED_CALENDAR_JOIN_SQL = f"""
SELECT CAST(year(c.d) AS INTEGER) AS "Year", strftime(c.d, '%Y-%m') AS "YearMonth",
       count(*) AS trip_count, sum(t.total_amount) AS total_amount_sum
FROM taxi_trip t JOIN {_TRIP_CALENDAR_SQL} c ON t.date_id = {_KEY}
GROUP BY 1, 2
"""

STAR_JOIN_SQL = f"""
SELECT upper(rtrim(z.state)) AS state, CAST(year(c.d) AS INTEGER) AS "Year", CAST(month(c.d) AS INTEGER) AS "MonthKey",
       count(*) AS trip_count, sum(t.total_amount) AS total_amount_sum,
       count(DISTINCT t.medallion_id) AS medallions, count(DISTINCT t.hackney_license_id) AS drivers
FROM taxi_trip t
JOIN trip_geography z ON t.pickup_geography_id = z.geography_id
JOIN medallion m ON t.medallion_id = m.medallion_id
JOIN hackney_license h ON t.hackney_license_id = h.hackney_license_id
JOIN {_TRIP_CALENDAR_SQL} c ON t.date_id = {_KEY}
GROUP BY 1, 2, 3
"""

PAYMENT_PIVOT_SQL = """
SELECT medallion_id,
  count(*) FILTER (WHERE lower(trim(payment_type)) = 'crd') AS card_trips,
  count(*) FILTER (WHERE lower(trim(payment_type)) = 'csh') AS cash_trips,
  count(*) FILTER (WHERE payment_type IS NULL OR lower(trim(payment_type)) NOT IN ('crd', 'csh')) AS other_trips,
  coalesce(sum(tip_amount) FILTER (WHERE lower(trim(payment_type)) = 'crd'), 0) AS card_tips,
  max(fare_amount) FILTER (WHERE lower(trim(payment_type)) = 'csh') AS max_cash_fare,
  CAST(CASE WHEN count(passenger_count) > 0 THEN sum(passenger_count) // count(passenger_count) END AS INTEGER) AS avg_passengers
FROM taxi_trip GROUP BY medallion_id
"""

COMPOSITE_KEY_JOIN_SQL = """
WITH c AS (SELECT date_id, medallion_id, hackney_license_id, count(*) AS card_trips, sum(total_amount) AS card_total
           FROM taxi_trip WHERE lower(trim(payment_type)) = 'crd' GROUP BY 1, 2, 3),
k AS (SELECT date_id, medallion_id, hackney_license_id, count(*) AS cash_trips, sum(total_amount) AS cash_total
      FROM taxi_trip WHERE lower(trim(payment_type)) = 'csh' GROUP BY 1, 2, 3)
SELECT c.date_id, c.medallion_id, c.hackney_license_id, card_trips, card_total, cash_trips, cash_total
FROM c JOIN k ON c.date_id = k.date_id AND c.medallion_id = k.medallion_id AND c.hackney_license_id = k.hackney_license_id
"""

DAILY_ZONE_REVENUE_SQL = """
SELECT CAST(try_strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE) AS trip_date, pickup_geography_id,
       count(*) AS trip_count, sum(fare_amount) AS fare_sum, sum(tip_amount) AS tip_sum,
       sum(total_amount) AS total_sum, avg(trip_distance_miles) AS avg_distance
FROM taxi_trip GROUP BY 1, 2
"""

MEDALLION_MONTHLY_SQL = """
WITH g AS (SELECT strftime(try_strptime(CAST(date_id AS VARCHAR), '%Y%m%d'), '%Y-%m') AS year_month, medallion_id,
                  count(*) AS trip_count, sum(total_amount) AS revenue, count(DISTINCT hackney_license_id) AS drivers
           FROM taxi_trip GROUP BY 1, 2)
SELECT year_month, medallion_id, trip_count, revenue, drivers,
       CAST(rank() OVER (PARTITION BY year_month ORDER BY trip_count DESC) AS INTEGER) AS rank
FROM g
"""

ORPHAN_KEYS_SQL = """
SELECT 'pickup_geography_id' AS key_name, count(*) FILTER (WHERE pickup_geography_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE pickup_geography_id IS NOT NULL AND pickup_geography_id NOT IN (SELECT geography_id FROM trip_geography)) AS orphan_rows
FROM taxi_trip
UNION ALL
SELECT 'dropoff_geography_id', count(*) FILTER (WHERE dropoff_geography_id IS NULL),
       count(*) FILTER (WHERE dropoff_geography_id IS NOT NULL AND dropoff_geography_id NOT IN (SELECT geography_id FROM trip_geography))
FROM taxi_trip
UNION ALL
SELECT 'medallion_id', count(*) FILTER (WHERE medallion_id IS NULL),
       count(*) FILTER (WHERE medallion_id IS NOT NULL AND medallion_id NOT IN (SELECT medallion_id FROM medallion))
FROM taxi_trip
UNION ALL
SELECT 'hackney_license_id', count(*) FILTER (WHERE hackney_license_id IS NULL),
       count(*) FILTER (WHERE hackney_license_id IS NOT NULL AND hackney_license_id NOT IN (SELECT hackney_license_id FROM hackney_license))
FROM taxi_trip
"""

AMOUNT_CONSISTENCY_SQL = """
WITH f AS (
  SELECT coalesce(fare_amount IS NOT NULL AND surcharge_amount IS NOT NULL AND tax_amount IS NOT NULL
                  AND tip_amount IS NOT NULL AND tolls_amount IS NOT NULL AND total_amount IS NOT NULL
                  AND total_amount <> fare_amount + surcharge_amount + tax_amount + tip_amount + tolls_amount, false) AS total_mismatch,
         coalesce(fare_amount < 0, false) AS negative_fare,
         coalesce(trip_duration_seconds <= 0 OR trip_duration_seconds > 86400, false) AS bad_duration,
         coalesce(passenger_count = 0, false) AS zero_passengers,
         coalesce(pickup_latitude = 0 AND pickup_longitude = 0, false) AS zero_coordinates
  FROM taxi_trip)
SELECT 'total_mismatch' AS rule, count(*) FILTER (WHERE total_mismatch) AS failing_rows FROM f
UNION ALL SELECT 'negative_fare', count(*) FILTER (WHERE negative_fare) FROM f
UNION ALL SELECT 'bad_duration', count(*) FILTER (WHERE bad_duration) FROM f
UNION ALL SELECT 'zero_passengers', count(*) FILTER (WHERE zero_passengers) FROM f
UNION ALL SELECT 'zero_coordinates', count(*) FILTER (WHERE zero_coordinates) FROM f
UNION ALL SELECT 'any', count(*) FILTER (WHERE total_mismatch OR negative_fare OR bad_duration OR zero_passengers OR zero_coordinates) FROM f
"""

TRIP_DEDUP_SQL = "SELECT DISTINCT * FROM taxi_trip"

DEFAULT_KEY_UNION_SQL = f"""
SELECT * FROM taxi_trip
UNION
SELECT {', '.join('CAST(999 AS BIGINT)' if c == 'medallion_id' else c for c in TRIP_COLUMNS)} FROM taxi_trip
"""


SHIFT_DRIVERS_SQL = """
WITH d AS (
  SELECT medallion_id, strftime(try_strptime(CAST(date_id AS VARCHAR), '%Y%m%d'), '%Y-%m') AS year_month,
         CASE WHEN pickup_time_id < 54000 THEN 'early' ELSE 'late' END AS shift, hackney_license_id, count(*) AS n
  FROM taxi_trip GROUP BY 1, 2, 3, 4)
SELECT medallion_id, year_month, shift, sum(n) AS trips,
       first(hackney_license_id ORDER BY n DESC, hackney_license_id ASC) AS top_driver,
       max(n) AS driver_trips, max(n) / sum(n) AS driver_share
FROM d GROUP BY 1, 2, 3
"""


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trip")


def _calendar(spark: SparkSession) -> DataFrame:
    cal = D.date_dimension(spark, TRIP_CALENDAR_START, TRIP_CALENDAR_END)
    return cal.withColumn("DateKey", D.calendar_key(F.col("Date")))


def top_pickup_cities_report_job(spark: SparkSession, data_dir: str, more_than: int = REPORT_MORE_THAN) -> DataFrame:
    """Top three cities by pickup trips within each county of state AV, above 100 trips."""
    return R.top_cities(_trips(spark, data_dir), read_table(spark, data_dir, "trip_geography"),
                        REPORT_STATE, n=REPORT_TOP, more_than=more_than)


def _summary_layout() -> Hash:
    return Hash("county", 60)


def build_location_summary(spark: SparkSession, data_dir: str, ws: Workspace) -> str:
    """Build the summary over the trips older than the recent batch, then refresh it for the
    appended recent batch.

    Counts are additive, so the refresh adds the batch's own counts to the stored
    summary (built in staging, swapped in, previous summary kept until the swap
    succeeds); it never rescans the older trips.
    """
    trips, zones = _trips(spark, data_dir), read_table(spark, data_dir, "trip_geography")
    summary = ws.table("trip_location_summary")
    older = trips.filter(F.col("date_id") < RECENT_FROM_DATE_ID)
    materialize(R.location_counts(older, zones), summary, _summary_layout())
    appended = trips.filter(F.col("date_id") >= RECENT_FROM_DATE_ID)
    refresh_additive(spark, summary, R.location_counts(appended, zones), ["county", "city", "state"],
                     ["trip_count"], _summary_layout(), batch_id=f"trips from {RECENT_FROM_DATE_ID}")
    return summary


def trip_location_summary_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup trips per county, city and state, stored hashed on county and refreshed after an append."""
    ws = Workspace(spark, "trip_location_summary")
    return spark.table(build_location_summary(spark, data_dir, ws))


def top_cities_from_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-cities report answered from the stored summary; it never reads the trips."""
    ws = Workspace(spark, "top_cities_from_summary")
    summary = build_location_summary(spark, data_dir, ws)
    return R.top_cities_from_summary(spark.table(summary), REPORT_STATE, REPORT_TOP, REPORT_MORE_THAN)


def trip_join_replicated_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips and revenue: evenly spread trips joined to a replicated calendar (broadcast)."""
    ws = Workspace(spark, "replicated_calendar_join")
    create_table_as(_trips(spark, data_dir), ws.table("trip"), RoundRobin(60))
    create_table_as(_calendar(spark), ws.table("calendar"), Replicate())
    trips, cal = ws.read("trip"), ws.read("calendar")
    return (trips.join(cal, trips["date_id"] == cal["DateKey"])
                 .groupBy("Year", "YearMonth")
                 .agg(F.count(F.lit(1)).alias("trip_count"), F.sum("total_amount").alias("total_amount_sum")))


def trip_star_join_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips, revenue, medallions and drivers per pickup state through every dimension."""
    return R.star_report(_trips(spark, data_dir), read_table(spark, data_dir, "trip_geography"),
                         read_table(spark, data_dir, "medallion"), read_table(spark, data_dir, "hackney_license"),
                         _calendar(spark))


def trip_payment_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each medallion's trips by payment kind, card tips, largest cash fare and truncated average passengers."""
    return R.payment_pivot(_trips(spark, data_dir))


def trip_composite_key_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card and cash totals per driver shift, for shifts with both kinds of payment."""
    return R.card_cash_by_shift(_trips(spark, data_dir))


def trip_daily_zone_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, fares, tips, revenue and mean distance per day and pickup zone."""
    return R.daily_zone_revenue(_trips(spark, data_dir))


def medallion_monthly_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each medallion's monthly trips, revenue and drivers, ranked within the month by trips."""
    return R.medallion_monthly_activity(_trips(spark, data_dir))


def trip_orphan_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and unmatched foreign keys of the trips against their dimensions."""
    return R.orphan_keys(_trips(spark, data_dir), read_table(spark, data_dir, "trip_geography"),
                         read_table(spark, data_dir, "medallion"), read_table(spark, data_dir, "hackney_license"))


def trip_amount_consistency_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips breaking each sense rule; quarantine them with their rules and publish the
    rest as the clean trip table.  Trips are checked and written once, partitioned by
    whether they pass; the clean table is a catalog table over the passing partition and
    the quarantine a view of the other."""
    ws = Workspace(spark, "trip_amount_check")
    checked = R.with_broken_rules(_trips(spark, data_dir))
    staged = ws.table("trip_checked")
    (checked.withColumn("passed", F.size("broken_rules") == 0)
            .write.partitionBy("passed").format("parquet").saveAsTable(staged))
    table_over_partition(spark, ws.table("trip_clean"), staged, "passed=true", TRIP_COLUMNS)
    spark.sql(f"CREATE VIEW {ws.table('trip_quarantine')} AS SELECT * FROM {staged} WHERE NOT passed")
    return R.rule_failures(spark.table(staged))


def taxi_trip_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each distinct trip row once (NULL equal to NULL) to a clean trip table."""
    ws = Workspace(spark, "taxi_trip_dedup")
    _trips(spark, data_dir).distinct().write.format("parquet").saveAsTable(ws.table("trip"))
    return ws.read("trip")


def trip_default_key_union_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the trips with a copy keyed by the default medallion 999, removing duplicate rows.

    Both versions of each row come from one scan (an array of the row and its
    defaulted copy, exploded); the distinct hashes whole rows, so the 999 key
    does not concentrate them.
    """
    trips = _trips(spark, data_dir)
    original = F.struct(*[F.col(c) for c in TRIP_COLUMNS])
    defaulted = F.struct(*[(F.lit(999).cast("bigint") if c == "medallion_id" else F.col(c)).alias(c)
                           for c in TRIP_COLUMNS])
    both = trips.select(F.explode(F.array(original, defaulted)).alias("_r")).select("_r.*")
    return both.distinct()


def medallion_shift_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regular driver of each medallion's early and late shift per month, with the share
    of the shift's trips they drove."""
    return R.shift_drivers(_trips(spark, data_dir))
