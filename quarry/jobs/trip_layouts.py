"""Trip table layouts, layout-aware joins, identity keys and distribution profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import profiling as P
from quarry.functions.temporal import year_month, yyyymmdd_to_date
from quarry.jobs.trip_reports import RECENT_FROM_DATE_ID
from quarry.operators.joins import pair_counts
from quarry.operators.keys import with_identity
from quarry.operators.sketches import distinct_estimates, frequent_items, quantiles
from quarry.plans.layout import Hash, Ordered, RoundRobin, append_by_position, create_table_as
from quarry.tables import TRIP_COLUMNS, read_table
from quarry.workspace import Workspace

# Distribution count of the warehouse the trip tables are laid out for.
DISTRIBUTIONS = 60
# Candidate distribution keys of the trip table.
SKEW_CANDIDATES = ["medallion_id", "hackney_license_id", "pickup_geography_id", "dropoff_geography_id", "date_id"]
PROFILE_CANDIDATES = SKEW_CANDIDATES + ["payment_type"]
# Trip order used for identity keys and ordered storage.
PICKUP_ORDER = ("date_id", "pickup_time_id")

ALL_TRIPS_SQL = "SELECT * FROM taxi_trip"


def _pair_sql(key: str) -> str:
    return f"""
WITH n AS (SELECT {key}, count(*) AS c FROM taxi_trip WHERE {key} IS NOT NULL GROUP BY 1)
SELECT {key}, c * c AS pair_count FROM n
"""


COLOCATED_JOIN_SQL = _pair_sql("hackney_license_id")
SHUFFLED_JOIN_SQL = _pair_sql("pickup_geography_id")

TRIPS_PER_MEDALLION_SQL = """
SELECT m.medallion_id, m.medallion_bkey, count(*) AS trip_count
FROM taxi_trip t JOIN medallion m ON t.medallion_id = m.medallion_id
GROUP BY 1, 2
"""

DISTRIBUTION_SIZES_SQL = """
SELECT CAST(r.d AS INTEGER) AS distribution_id, count(t.d) AS row_count
FROM range(60) r(d)
LEFT JOIN (SELECT coalesce(((medallion_id % 60) + 60) % 60, 0) AS d FROM taxi_trip) t ON r.d = t.d
GROUP BY 1
"""


def _long_sql(expr: str, candidates: list[str]) -> str:
    return "\n  UNION ALL ".join(f"SELECT '{c}' AS candidate, {expr.format(c=c)} AS value FROM taxi_trip"
                                 for c in candidates)


TABLE_SKEW_SQL = f"""
WITH long AS ({_long_sql("coalesce((({c} % 60) + 60) % 60, 0)", SKEW_CANDIDATES)}),
cnt AS (SELECT candidate, value AS d, count(*) AS n FROM long GROUP BY 1, 2),
grid AS (SELECT c.candidate, r.d FROM (SELECT DISTINCT candidate FROM long) c, range(60) r(d)),
sz AS (SELECT g.candidate, g.d, coalesce(cnt.n, 0) AS n FROM grid g LEFT JOIN cnt ON g.candidate = cnt.candidate AND g.d = cnt.d)
SELECT candidate, CAST(sum(n) AS BIGINT) AS total_rows, CAST(max(n) AS BIGINT) AS max_rows, CAST(min(n) AS BIGINT) AS min_rows,
       CASE WHEN sum(n) = 0 THEN NULL ELSE (max(n) - min(n)) * 100.0 / sum(n) END AS skew_percent
FROM sz GROUP BY candidate
"""

KEY_PROFILE_SQL = f"""
WITH long AS ({_long_sql("CAST({c} AS VARCHAR)", PROFILE_CANDIDATES)}),
pv AS (SELECT candidate, value, count(*) AS n FROM long GROUP BY 1, 2)
SELECT candidate, CAST(sum(n) AS BIGINT) AS row_count, count(value) AS distinct_values,
       CAST(coalesce(sum(n) FILTER (WHERE value IS NULL), 0) AS BIGINT) AS null_rows,
       coalesce(sum(n) FILTER (WHERE value IS NULL), 0) / sum(n) AS null_share,
       first(value ORDER BY n DESC, value ASC) FILTER (WHERE value IS NOT NULL) AS top_value,
       max(n) FILTER (WHERE value IS NOT NULL) AS top_rows,
       max(n) FILTER (WHERE value IS NOT NULL) / sum(n) AS top_share
FROM pv GROUP BY candidate
"""


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trip")


def trip_hash_distributed_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the trips bucketed into 60 buckets on medallion_id and read them back with the
    bucket number each row is stored in (taken from the stored file's name)."""
    ws = Workspace(spark, "trip_hash_write")
    create_table_as(_trips(spark, data_dir), ws.table("trip"), Hash("medallion_id", DISTRIBUTIONS))
    bucket = F.regexp_extract(F.col("_metadata.file_name"), r"_(\d{5})(\.c\d+)?\.", 1).cast("int")
    return ws.read("trip").select(bucket.alias("bucket"), *TRIP_COLUMNS)


def trip_round_robin_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the trips in exactly 60 files whose row counts differ by at most one."""
    ws = Workspace(spark, "trip_round_robin_write")
    create_table_as(_trips(spark, data_dir), ws.table("trip"), RoundRobin(DISTRIBUTIONS))
    return ws.read("trip")


def trip_ordered_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the trips range-partitioned and sorted by pickup date and time within each file."""
    ws = Workspace(spark, "trip_ordered_write")
    create_table_as(_trips(spark, data_dir), ws.table("trip"), Ordered(PICKUP_ORDER))
    return ws.read("trip")


def trip_append_small_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the older trips, then append the recent batch selected by a query, by position."""
    ws = Workspace(spark, "trip_append")
    trips = _trips(spark, data_dir)
    create_table_as(trips.filter(F.col("date_id") < RECENT_FROM_DATE_ID), ws.table("trip"))
    append_by_position(trips.filter(F.col("date_id") >= RECENT_FROM_DATE_ID), ws.table("trip"))
    return ws.read("trip")


def identity_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number every trip 1, 2, 3, ... in pickup date and time order."""
    return with_identity(_trips(spark, data_dir), "trip_key", list(PICKUP_ORDER), seed=1, step=1)


def _stored_copies(spark: SparkSession, data_dir: str, purpose: str) -> Workspace:
    ws = Workspace(spark, purpose)
    trips = _trips(spark, data_dir)
    create_table_as(trips, ws.table("trip_by_driver"), Hash("hackney_license_id", DISTRIBUTIONS))
    create_table_as(trips, ws.table("trip_by_medallion"), Hash("medallion_id", DISTRIBUTIONS))
    return ws


def trip_colocated_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs per driver between a copy bucketed on the driver (read in place) and a copy
    bucketed on the medallion (the only side that moves)."""
    ws = _stored_copies(spark, data_dir, "trip_colocated_join")
    return pair_counts(ws.read("trip_by_driver"), ws.read("trip_by_medallion"), "hackney_license_id")


def trip_shuffled_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs per pickup zone between the two stored copies; neither is laid out on the zone,
    so both sides are reduced to per-zone counts before they move."""
    ws = _stored_copies(spark, data_dir, "trip_shuffled_join")
    return pair_counts(ws.read("trip_by_driver"), ws.read("trip_by_medallion"), "pickup_geography_id")


def _trips_per_medallion(trips: DataFrame, medallions: DataFrame, trip_key) -> DataFrame:
    """Trips are reduced to one row per medallion (map-side) before they move; the
    medallions are read bucket by bucket in place (a merge join, so they are not broadcast)."""
    counts = trips.groupBy(trip_key.alias("medallion_id")).agg(F.count(F.lit(1)).alias("trip_count"))
    return medallions.select("medallion_id", "medallion_bkey").hint("merge").join(counts, "medallion_id")


def trip_join_round_robin_to_hashed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per medallion: evenly spread trips joined to medallions bucketed on their key."""
    ws = Workspace(spark, "trip_rr_to_hashed")
    create_table_as(_trips(spark, data_dir), ws.table("trip"), RoundRobin(DISTRIBUTIONS))
    create_table_as(read_table(spark, data_dir, "medallion"), ws.table("medallion"), Hash("medallion_id", DISTRIBUTIONS))
    return _trips_per_medallion(ws.read("trip"), ws.read("medallion"), F.col("medallion_id"))


def trip_join_mixed_key_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same join with the trips' medallion key stored as a 32-bit integer; both tables are
    bucketed on the key, but the widening cast means the trips must move."""
    ws = Workspace(spark, "trip_mixed_key_types")
    narrow = _trips(spark, data_dir).withColumn("medallion_id", F.col("medallion_id").cast("int"))
    create_table_as(narrow, ws.table("trip"), Hash("medallion_id", DISTRIBUTIONS))
    create_table_as(read_table(spark, data_dir, "medallion"), ws.table("medallion"), Hash("medallion_id", DISTRIBUTIONS))
    return _trips_per_medallion(ws.read("trip"), ws.read("medallion"), F.col("medallion_id").cast("bigint"))


def distribution_sizes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per distribution 0-59 under medallion_id, empty distributions included."""
    return P.distribution_sizes(_trips(spark, data_dir), "medallion_id", DISTRIBUTIONS)


def table_skew_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unevenly the trips would spread over 60 distributions under each candidate key."""
    return P.skew_report(_trips(spark, data_dir), SKEW_CANDIDATES, DISTRIBUTIONS)


def distribution_key_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values, NULL share and dominant value of each candidate distribution key."""
    return P.key_profile(_trips(spark, data_dir), PROFILE_CANDIDATES)


def approx_key_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row and NULL counts with HyperLogLog distinct estimates (1% standard error)."""
    return distinct_estimates(_trips(spark, data_dir), PROFILE_CANDIDATES, rsd=0.01)


def trip_duration_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile durations per pickup zone (rank error <= n/10000)."""
    q = quantiles("trip_duration_seconds", [0.5, 0.9, 0.99], accuracy=10000)
    out = (_trips(spark, data_dir).groupBy("pickup_geography_id")
           .agg(F.count("trip_duration_seconds").alias("trip_count"), q.alias("_q")))
    return out.select("pickup_geography_id", "trip_count",
                      *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p50_seconds", "p90_seconds", "p99_seconds"])])


def approx_top_pickup_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones holding at least 1% of the trips with a known zone."""
    hot = frequent_items(_trips(spark, data_dir), "pickup_geography_id", 0.01)
    return hot.select("pickup_geography_id", F.col("_n").cast("double").alias("estimated_trips"))


def approx_distinct_medallions_per_zone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and distinct medallions per pickup zone and month.

    A sketch cannot keep small groups within a fixed relative error (one
    register collision turns 5 into 4), and the (zone, month, medallion) domain
    is bounded by the fleet and the calendar, so the count is exact in two
    steps: trips per (zone, month, medallion), combined map-side, then counted
    per (zone, month).  The busiest zone costs one row per medallion and task.
    """
    trips = _trips(spark, data_dir)
    per_medallion = (trips.groupBy("pickup_geography_id", year_month(yyyymmdd_to_date("date_id")).alias("year_month"),
                                   "medallion_id")
                          .agg(F.count(F.lit(1)).alias("_n")))
    return (per_medallion.groupBy("pickup_geography_id", "year_month")
                         .agg(F.sum("_n").cast("bigint").alias("trip_count"),
                              F.count("medallion_id").cast("double").alias("medallion_estimate")))
