"""Bike-share feed jobs: landing zones, served views, occupancy, history and loads."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import feeds as FD
from quarry.functions.json import array_fragment
from quarry.plans.layout import RoundRobin, create_table_as, sibling_table, swap_tables
from quarry.sources.files import external_table, read_files
from quarry.streaming.station_status import merge_status_batch
from quarry.tables import read_table
from quarry.workspace import Workspace, shared_root

_EPOCH = "make_timestamp(CAST({c} AS BIGINT) * 1000000)"
_TRY_EPOCH = "make_timestamp(TRY_CAST({c} AS BIGINT) * 1000000)"


def _json_int(path: str) -> str:
    node = f"json_extract(num_bikes_available_types, '{path}')"
    text = f"json_extract_string(num_bikes_available_types, '{path}')"
    return f"""CASE WHEN json_valid(num_bikes_available_types) THEN
        CASE WHEN json_type({node}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({text} AS INTEGER)
             WHEN json_type({node}) = 'VARCHAR' AND regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS INTEGER)
        END END"""


STATION_INFO_NORMALIZED_SQL = f"""
SELECT station_id AS LB_station_id, name AS LB_name, lat AS FL_lat, lon AS FL_lon, capacity AS ID_capacity,
       {_EPOCH.format(c='last_updated_other')} AS DT_apitimestamp, tch_extract_timestamp AS ID_tch_extractTimestamp
FROM station_info_raw
"""

STATION_INFORMATION_SQL = f"""
WITH n AS ({STATION_INFO_NORMALIZED_SQL})
SELECT LB_station_id, LB_name, FL_lat, FL_lon, ID_capacity, DT_apitimestamp
FROM n WHERE DT_apitimestamp = (SELECT max(DT_apitimestamp) FROM n)
"""

STATION_STATUS_NORMALIZED_SQL = f"""
SELECT station_id AS LB_station_id, num_bikes_available AS ID_num_bikes_available,
       num_docks_available AS ID_num_docks_available, is_installed AS BT_is_installed,
       is_returning AS BT_is_returning, is_renting AS BT_is_renting,
       {_json_int('$[1].ebike')} AS ID_ebike, {_json_int('$[0].mechanical')} AS ID_mechanical,
       {_TRY_EPOCH.format(c='last_updated_other')} AS DT_apitimestamp,
       {_TRY_EPOCH.format(c='last_reported')} AS DT_lastreported,
       tch_extract_timestamp AS ID_tch_extractTimestamp
FROM station_status_raw
"""

STATION_STATUS_SQL = f"""
WITH n AS ({STATION_STATUS_NORMALIZED_SQL}),
f AS (SELECT DT_apitimestamp AS d, min(ID_tch_extractTimestamp) AS m FROM n GROUP BY 1)
SELECT n.* FROM n JOIN f ON n.DT_apitimestamp IS NOT DISTINCT FROM f.d AND n.ID_tch_extractTimestamp = f.m
"""

STATION_DAILY_OCCUPANCY_SQL = f"""
WITH s AS ({STATION_STATUS_SQL})
SELECT LB_station_id AS station_id, CAST(DT_apitimestamp AS DATE) AS day, count(*) AS snapshots,
       avg(ID_num_bikes_available) AS avg_bikes, min(ID_num_docks_available) AS min_docks,
       count(*) FILTER (WHERE ID_num_bikes_available = 0) / count(*) AS empty_share,
       avg(ID_ebike) AS avg_ebikes
FROM s GROUP BY 1, 2
"""

STATION_FRESHNESS_SQL = f"""
WITH s AS ({STATION_STATUS_SQL}),
l AS (SELECT *, date_diff('second', DT_lastreported, DT_apitimestamp) AS lag FROM s)
SELECT LB_station_id AS station_id, CAST(DT_apitimestamp AS DATE) AS day, count(*) AS snapshots,
       count(lag) AS reported, avg(lag) AS avg_lag_seconds, max(lag) AS max_lag_seconds,
       count(*) FILTER (WHERE lag > 3600) AS stale_snapshots
FROM l GROUP BY 1, 2
"""

STATION_MISSING_SQL = f"""
WITH newest AS (SELECT max(last_updated_other) AS m FROM station_info_raw),
present AS (SELECT DISTINCT station_id FROM station_info_raw WHERE last_updated_other = (SELECT m FROM newest)),
last AS (SELECT station_id, max(last_updated_other) AS l FROM station_info_raw GROUP BY 1)
SELECT r.station_id,
       arg_max(r.name, r.tch_extract_timestamp) AS name,
       arg_max(r.capacity, r.tch_extract_timestamp) AS capacity,
       {_EPOCH.format(c='max(r.last_updated_other)')} AS last_seen
FROM station_info_raw r JOIN last ON r.station_id = last.station_id AND r.last_updated_other = last.l
WHERE r.station_id NOT IN (SELECT station_id FROM present)
GROUP BY r.station_id
"""

STATION_CURRENT_SQL = f"""
WITH s AS ({STATION_STATUS_SQL})
SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY LB_station_id ORDER BY DT_apitimestamp DESC) = 1
"""

STATION_VALIDITY_SQL = f"""
WITH p AS (
  SELECT station_id, {_EPOCH.format(c='last_updated_other')} AS snapshot, name, lat, lon, capacity
  FROM station_info_raw
  QUALIFY row_number() OVER (PARTITION BY station_id, last_updated_other ORDER BY tch_extract_timestamp DESC) = 1),
c AS (
  SELECT *, row_number() OVER w = 1
         OR NOT (name IS NOT DISTINCT FROM lag(name) OVER w AND lat IS NOT DISTINCT FROM lag(lat) OVER w
                 AND lon IS NOT DISTINCT FROM lag(lon) OVER w AND capacity IS NOT DISTINCT FROM lag(capacity) OVER w) AS start
  FROM p WINDOW w AS (PARTITION BY station_id ORDER BY snapshot)),
s AS (SELECT * FROM c WHERE start)
SELECT station_id, name, lat, lon, capacity, snapshot AS valid_from,
       lead(snapshot) OVER (PARTITION BY station_id ORDER BY snapshot) AS valid_to
FROM s
"""

STATION_EXTERNAL_CTAS_SQL = """
SELECT 'station_information' AS table_name, count(*) AS row_count FROM station_info_raw
UNION ALL
SELECT 'station_status', count(*) FROM (""" + STATION_STATUS_SQL + """)
"""

STATION_INFO_RENAMED_SQL = """
SELECT station_id AS LB_station_id, name AS LB_name, lat AS FL_lat, lon AS FL_lon, capacity AS ID_capacity,
       last_updated_other AS lastUpdatedOther, tch_extract_timestamp AS tch_extractTimestamp
FROM station_info_raw
"""

STATION_STATUS_RAW_SQL = "SELECT * FROM station_status_raw"

# Declared columns of the external station-information table, bound by position.
STATION_INFO_DECLARED = [("LB_station_id", "bigint"), ("LB_name", "string"), ("FL_lat", "double"),
                         ("FL_lon", "double"), ("ID_capacity", "bigint"), ("lastUpdatedOther", "bigint"),
                         ("tch_extractTimestamp", "string")]


def _write_zone(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def station_information_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize station information into the final zone and serve its newest snapshot
    through a view."""
    ws = Workspace(spark, "station_information")
    final = ws.path("final/station_information")
    _write_zone(FD.normalize_station_info(read_table(spark, data_dir, "station_info_raw")), final)
    cols = ", ".join(FD.INFO_COLUMNS)
    spark.sql(f"""CREATE OR REPLACE VIEW {ws.table('station_information')} AS
                  SELECT {cols} FROM parquet.`{final}`
                  WHERE DT_apitimestamp = (SELECT max(DT_apitimestamp) FROM parquet.`{final}`)""")
    return ws.read("station_information")


def _status_zones(spark: SparkSession, data_dir: str, ws: Workspace) -> str:
    temp, final = ws.path("temp/station_status"), ws.path("final/station_status")
    _write_zone(FD.normalize_station_status(read_table(spark, data_dir, "station_status_raw")), temp)
    _write_zone(FD.station_status(spark.read.parquet(temp)), final)
    return final


def station_status_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize status polls into the temp zone, drop repeat polls into the final zone and
    serve the final zone through a view."""
    ws = Workspace(spark, "station_status")
    final = _status_zones(spark, data_dir, ws)
    spark.sql(f"CREATE OR REPLACE VIEW {ws.table('station_status')} AS SELECT * FROM parquet.`{final}`")
    return ws.read("station_status")


def station_daily_occupancy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How full each station was per day across the deduplicated status snapshots."""
    raw = read_table(spark, data_dir, "station_status_raw")
    return FD.daily_occupancy(FD.station_status(FD.normalize_station_status(raw)))


def station_status_freshness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How stale each station's reports are per day, from the deduplicated status polls."""
    raw = read_table(spark, data_dir, "station_status_raw")
    return FD.status_freshness(FD.station_status(FD.normalize_station_status(raw)))


def station_missing_from_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations absent from the newest information snapshot, with when and how they were last seen."""
    return FD.missing_from_latest(read_table(spark, data_dir, "station_info_raw"))


def merge_current_status(spark: SparkSession, table: str, polls_path: str, new_polls: DataFrame) -> None:
    """Merge normalized polls into the one-row-per-station current-status table.

    The polls first enter the deduplicated polls at ``polls_path``, of which
    only the snapshot days of the batch are rewritten and read.  A station
    whose current row came from a poll that now proves to be a repeat is looked
    up in all stored polls.  So the table is the same for any order or split of
    the polls, and after replays.  Polls without a snapshot time take no part.
    """
    merge_status_batch(spark, polls_path, new_polls)
    day = F.to_date("DT_apitimestamp").alias("snapshot_day")
    days = new_polls.select(day).distinct()
    stored = spark.read.parquet(polls_path)
    fresh = stored.join(days, "snapshot_day", "left_semi").select(*FD.STATUS_COLUMNS)
    current = spark.table(table)
    withdrawn = (current.select("*", day).join(days, "snapshot_day", "left_semi")
                        .join(fresh, ["LB_station_id", "DT_apitimestamp", "ID_tch_extractTimestamp"], "left_anti")
                        .select("LB_station_id").checkpoint(eager=True))
    rows = current.join(withdrawn, "LB_station_id", "left_anti").unionByName(fresh)
    if not withdrawn.isEmpty():
        rows = rows.unionByName(stored.where("snapshot_day IS NOT NULL").select(*FD.STATUS_COLUMNS).join(withdrawn, "LB_station_id", "left_semi"))
    token = uuid.uuid4().hex[:8]
    staging, backup = sibling_table(table, f"staging_{token}"), sibling_table(table, f"backup_{token}")
    FD.latest_per_station(rows).write.format("parquet").saveAsTable(staging)
    swap_tables(spark, table, staging, backup)


def station_status_current_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current status per station by merging the polls in two batches, the
    newer snapshots first, as late polls arrive."""
    ws = Workspace(spark, "station_current")
    polls = FD.normalize_station_status(read_table(spark, data_dir, "station_status_raw"))
    polls.limit(0).write.format("parquet").saveAsTable(ws.table("current_status"))
    cut = polls.agg(F.percentile_approx("DT_apitimestamp", 0.5)).scalar()
    newer = F.coalesce(F.col("DT_apitimestamp") >= cut, F.lit(False))
    for batch in (polls.filter(newer), polls.filter(~newer)):
        merge_current_status(spark, ws.table("current_status"), ws.path("tables/status_polls"), batch)
    return ws.read("current_status")


MERGING = "quarry.merging"  # marks the points of a history whose merge has not ended


def create_station_history(spark: SparkSession, ws: Workspace, like: DataFrame) -> dict[str, str]:
    """Empty history tables: append-only observation points, one latest point per station,
    and the versions themselves."""
    tables = {"points": ws.table("station_points"), "latest": ws.table("station_latest_point"),
              "history": ws.table("station_history")}
    empty = FD.info_points(like).limit(0)
    empty.write.format("parquet").saveAsTable(tables["points"])
    empty.write.format("parquet").saveAsTable(tables["latest"])
    FD.info_versions(empty).write.format("parquet").saveAsTable(tables["history"])
    return tables


def merge_station_history(spark: SparkSession, tables: dict[str, str], new_raw: DataFrame) -> None:
    """Merge newly landed information snapshots into the station history.

    Points are appended.  A station whose new snapshots all come after its
    latest stored point only extends or closes its open version: its runs are
    computed from that one latest point plus the new points.  Stations that
    receive older snapshots, or a repeat poll of their latest one, are
    recomputed from all their points.  Either way the result equals building
    the history from every snapshot at once, in any batch split.

    The points table is marked while a merge runs.  The next merge after one
    that stopped finds the mark and recomputes all stations from their points.
    """
    token = uuid.uuid4().hex[:8]
    new_points = FD.info_points(new_raw).checkpoint(eager=True)
    stopped = any(r["key"] == MERGING for r in spark.sql(f"SHOW TBLPROPERTIES {tables['points']}").collect())
    spark.sql(f"ALTER TABLE {tables['points']} SET TBLPROPERTIES ('{MERGING}' = 'true')")
    new_points.write.insertInto(tables["points"])
    if stopped:
        new_points = FD.dedup_points(spark.table(tables["points"]))
    latest = spark.table(tables["latest"])
    first_new = new_points.groupBy("station_id").agg(F.min("snapshot").alias("_first_new"))
    status = first_new.join(latest.select("station_id", F.col("snapshot").alias("_last")), "station_id", "left")
    follows = F.lit(not stopped) & (F.col("_last").isNull() | (F.col("_first_new") > F.col("_last")))
    in_order, reorder = status.filter(follows).select("station_id"), status.filter(~follows).select("station_id")

    history = spark.table(tables["history"])
    # in-order stations: runs over (latest point + new points); the first run continues the open version
    seeds = latest.join(in_order, "station_id", "left_semi")
    runs = FD.info_versions(FD.merge_points(seeds, new_points.join(in_order, "station_id", "left_semi")))
    open_from = history.filter(F.col("valid_to").isNull()).select("station_id", F.col("valid_from").alias("_open_from"))
    extended = (runs.join(open_from, "station_id", "left")
                    .join(seeds.select("station_id", F.col("snapshot").alias("_seed")), "station_id", "left")
                    .withColumn("valid_from", F.when(F.col("valid_from") == F.col("_seed"), F.col("_open_from"))
                                               .otherwise(F.col("valid_from")))
                    .drop("_open_from", "_seed"))
    closed = history.join(in_order, "station_id", "left_semi").filter(F.col("valid_to").isNotNull())
    # stations with older or repeated snapshots: recompute from all their points
    reordered_points = spark.table(tables["points"]).join(reorder, "station_id", "left_semi")
    recomputed = FD.info_versions(FD.dedup_points(reordered_points))
    untouched = history.join(first_new.select("station_id"), "station_id", "left_anti")
    merged = untouched.unionByName(closed).unionByName(extended).unionByName(recomputed)
    staging = sibling_table(tables["history"], f"staging_{token}")
    merged.write.format("parquet").saveAsTable(staging)
    newest = FD.merge_points(latest, new_points)
    newest = (newest.groupBy("station_id").agg(F.max(F.struct("snapshot", "extracted", *FD.INFO_ATTRIBUTES)).alias("_l"))
                    .select("station_id", "_l.*"))
    staging_l = sibling_table(tables["latest"], f"staging_{token}")
    newest.select(*latest.columns).write.format("parquet").saveAsTable(staging_l)
    swap_tables(spark, tables["latest"], staging_l, sibling_table(tables["latest"], f"backup_{token}"))
    swap_tables(spark, tables["history"], staging, sibling_table(tables["history"], f"backup_{token}"))
    spark.sql(f"ALTER TABLE {tables['points']} UNSET TBLPROPERTIES ('{MERGING}')")


def station_info_validity_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station attribute history by merging the landed snapshots as they would
    land: the older half, then the newer half."""
    ws = Workspace(spark, "station_history")
    raw = read_table(spark, data_dir, "station_info_raw")
    tables = create_station_history(spark, ws, raw)
    cut = raw.agg(F.percentile_approx("last_updated_other", 0.5)).scalar()
    older, newer = raw.filter(F.col("last_updated_other") <= cut), raw.filter(F.col("last_updated_other") > cut)
    for batch in (older, newer):
        merge_station_history(spark, tables, batch)
    return spark.table(tables["history"])


def station_external_ctas_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the normalized information and deduplicated status to the final zone, declare
    external tables over both folders, copy each into a managed, evenly spread table and
    verify the row counts."""
    ws = Workspace(spark, "station_ctas")
    info_dir = ws.path("final/station_information_all")
    _write_zone(FD.normalize_station_info(read_table(spark, data_dir, "station_info_raw")), info_dir)
    status_dir = _status_zones(spark, data_dir, ws)
    info_cols = [("LB_station_id", "bigint"), ("LB_name", "string"), ("FL_lat", "double"), ("FL_lon", "double"),
                 ("ID_capacity", "bigint"), ("DT_apitimestamp", "timestamp_ntz"), ("ID_tch_extractTimestamp", "string")]
    status_cols = [(f.name, f.dataType.simpleString()) for f in spark.read.parquet(status_dir).schema.fields]
    counts = []
    for name, folder, cols in (("station_information", info_dir, info_cols), ("station_status", status_dir, status_cols)):
        ext = external_table(spark, ws.table(f"ext_{name}"), folder, columns=cols)
        create_table_as(ext, ws.table(name), RoundRobin(60))
        counts.append(ws.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    return counts[0].unionByName(counts[1])


def external_table_positional(spark: SparkSession, folder: str) -> DataFrame:
    """Declare station information over a folder of landed Parquet files whose column names
    differ from the declared ones, binding the declared columns by position."""
    ws = Workspace(spark, "external_positional")
    return external_table(spark, ws.table("station_info"), folder, columns=STATION_INFO_DECLARED, bind="position")


def scan_parquet_glob(spark: SparkSession, pattern: str) -> DataFrame:
    """Read landed gzip Parquet status files matching a glob, with the files' schema."""
    return read_files(spark, pattern)


def bike_type_fragments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first two bike-type objects of every status poll as JSON text, to inspect swapped, missing or broken ones."""
    polls = read_table(spark, data_dir, "station_status_raw")
    return polls.select("station_id", "tch_extract_timestamp", *[array_fragment("num_bikes_available_types", n).alias(name)
                                                                for n, name in enumerate(("first_fragment", "second_fragment"))])


CAPACITY_USAGE_SQL = f"""
WITH s AS ({STATION_STATUS_SQL}), v AS ({STATION_VALIDITY_SQL})
SELECT LB_station_id AS station_id, DT_apitimestamp AS snapshot_time, ID_num_bikes_available AS bikes, v.name, v.capacity,
       CASE WHEN v.capacity <> 0 THEN ID_num_bikes_available / v.capacity END AS fill_share
FROM s LEFT JOIN v ON v.station_id = LB_station_id AND valid_from <= DT_apitimestamp AND (valid_to IS NULL OR valid_to > DT_apitimestamp)
"""

OUTAGE_SPELLS_SQL = f"""
WITH s AS ({STATION_STATUS_SQL}),
k AS (SELECT LB_station_id AS station_id, 'empty' AS kind, DT_apitimestamp AS t, coalesce(ID_num_bikes_available = 0, false) AS o FROM s
      UNION ALL SELECT LB_station_id, 'full', DT_apitimestamp, coalesce(ID_num_docks_available = 0, false) FROM s),
n AS (SELECT *, lead(t) OVER w AS next, row_number() OVER w - row_number() OVER (PARTITION BY station_id, kind, o ORDER BY t) AS run
      FROM k WINDOW w AS (PARTITION BY station_id, kind ORDER BY t))
SELECT station_id, kind, min(t) AS started_at, arg_max_null(next, t) AS ended_at, count(*) AS snapshots
FROM n WHERE o GROUP BY station_id, kind, run
"""


EMPTY_ALTERNATIVES_SQL = f"""
WITH s AS ({STATION_STATUS_SQL}),
p AS (SELECT station_id AS id, arg_max(struct_pack(lat, lon), (last_updated_other, tch_extract_timestamp)) AS spot FROM station_info_raw GROUP BY 1),
k AS (SELECT LB_station_id AS id, DT_apitimestamp AS t, ID_num_bikes_available AS bikes, BT_is_renting AS renting, spot.lat AS lat, spot.lon AS lon
      FROM s LEFT JOIN p ON p.id = LB_station_id),
d AS (SELECT e.id, e.t, o.id AS other, o.bikes,
             2 * 6371 * asin(sqrt(sin(radians(o.lat - e.lat) / 2) ^ 2 + cos(radians(e.lat)) * cos(radians(o.lat)) * sin(radians(o.lon - e.lon) / 2) ^ 2)) AS km
      FROM k e JOIN k o ON e.t = o.t AND e.id <> o.id
      WHERE e.bikes = 0 AND o.bikes >= 1 AND o.renting = 1 AND e.lat + e.lon + o.lat + o.lon IS NOT NULL),
n AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY id, t ORDER BY km, other) = 1)
SELECT k.id AS station_id, k.t AS snapshot_time, n.other AS nearest_station_id, n.km AS distance_km, n.bikes
FROM k LEFT JOIN n ON n.id = k.id AND n.t = k.t WHERE k.bikes = 0
"""


def _deduplicated_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.station_status(FD.normalize_station_status(read_table(spark, data_dir, "station_status_raw")))


def station_capacity_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How full each station was in every status snapshot, by its capacity at that moment."""
    versions = FD.info_versions(FD.info_points(read_table(spark, data_dir, "station_info_raw")))
    return FD.capacity_usage(_deduplicated_status(spark, data_dir), versions)


def station_outage_spells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a station had no bikes to rent or no docks free, for planning van rounds."""
    return FD.outage_spells(_deduplicated_status(spark, data_dir))


def empty_station_alternatives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far riders had to go for a bike whenever a station was empty, to find gaps in the network."""
    shared_root(spark)
    status = _deduplicated_status(spark, data_dir).select(*FD.ALTERNATIVES_COLUMNS).checkpoint()
    positions = FD.station_positions(read_table(spark, data_dir, "station_info_raw")).checkpoint()
    return FD.empty_station_alternatives(status, positions)
