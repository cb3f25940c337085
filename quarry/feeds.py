"""Bike-share snapshot feeds and the exchange-rate history.

Snapshot rules always work on whole snapshots: a station missing from a poll
is simply absent, repeat polls of a snapshot are recognised by their later
extraction text (ISO-8601, so text order is time order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import json as J
from quarry.functions.temporal import epoch_to_ntz
from quarry.operators.nearest import nearest
from quarry.operators.ranking import first_extraction, latest_snapshot
from quarry.operators.versions import version_runs

INFO_COLUMNS = ["LB_station_id", "LB_name", "FL_lat", "FL_lon", "ID_capacity", "DT_apitimestamp"]
STATUS_COLUMNS = ["LB_station_id", "ID_num_bikes_available", "ID_num_docks_available", "BT_is_installed",
                  "BT_is_returning", "BT_is_renting", "ID_ebike", "ID_mechanical", "DT_apitimestamp",
                  "DT_lastreported", "ID_tch_extractTimestamp"]


def normalize_station_info(raw: DataFrame) -> DataFrame:
    """Landed station information under the served names, with the snapshot time converted
    from epoch seconds; the extraction time is kept to tell repeat polls apart."""
    return raw.select(
        F.col("station_id").alias("LB_station_id"), F.col("name").alias("LB_name"),
        F.col("lat").alias("FL_lat"), F.col("lon").alias("FL_lon"),
        F.col("capacity").alias("ID_capacity"),
        epoch_to_ntz("last_updated_other").alias("DT_apitimestamp"),
        F.col("tch_extract_timestamp").alias("ID_tch_extractTimestamp"))


def station_information(normalized: DataFrame) -> DataFrame:
    """Every row of the newest snapshot of the whole feed (repeat polls of it included)."""
    return latest_snapshot(normalized, "DT_apitimestamp").select(*INFO_COLUMNS)


def normalize_station_status(raw: DataFrame) -> DataFrame:
    """Landed status polls under the served names: bike counts by type read from the JSON
    array (mechanical at element 0, e-bikes at element 1) and epoch texts converted."""
    staged = raw.withColumn("_types", J.parse("num_bikes_available_types"))
    return staged.select(
        F.col("station_id").alias("LB_station_id"),
        F.col("num_bikes_available").alias("ID_num_bikes_available"),
        F.col("num_docks_available").alias("ID_num_docks_available"),
        F.col("is_installed").alias("BT_is_installed"),
        F.col("is_returning").alias("BT_is_returning"),
        F.col("is_renting").alias("BT_is_renting"),
        J.scalar_int(F.col("_types"), "$[1].ebike").alias("ID_ebike"),
        J.scalar_int(F.col("_types"), "$[0].mechanical").alias("ID_mechanical"),
        epoch_to_ntz("last_updated_other").alias("DT_apitimestamp"),
        epoch_to_ntz("last_reported").alias("DT_lastreported"),
        F.col("tch_extract_timestamp").alias("ID_tch_extractTimestamp"))


def station_status(normalized: DataFrame) -> DataFrame:
    """Polls without repeats: per snapshot, only the rows of its earliest extraction."""
    return first_extraction(normalized, "DT_apitimestamp", "ID_tch_extractTimestamp").select(*STATUS_COLUMNS)


def daily_occupancy(status: DataFrame) -> DataFrame:
    """Per station and day: snapshots, mean bikes, fewest docks, share of empty snapshots and
    mean e-bikes."""
    bikes = F.col("ID_num_bikes_available")
    return (status.groupBy(F.col("LB_station_id").alias("station_id"), F.to_date("DT_apitimestamp").alias("day"))
                  .agg(F.count(F.lit(1)).alias("snapshots"),
                       F.avg(bikes).alias("avg_bikes"),
                       F.min("ID_num_docks_available").alias("min_docks"),
                       (F.count_if(bikes == 0) / F.count(F.lit(1))).alias("empty_share"),
                       F.avg("ID_ebike").alias("avg_ebikes")))


def missing_from_latest(raw: DataFrame) -> DataFrame:
    """Stations with no row in the newest snapshot, with their last snapshot time and the
    name and capacity of their latest extraction at that time."""
    newest = raw.agg(F.max("last_updated_other")).scalar()
    present = raw.filter(F.col("last_updated_other") == newest).select("station_id")
    last = (raw.groupBy("station_id")
               .agg(F.max(F.struct("last_updated_other", "tch_extract_timestamp", "name", "capacity")).alias("_l")))
    return (last.join(present, "station_id", "left_anti")
                .select("station_id", F.col("_l.name").alias("name"), F.col("_l.capacity").alias("capacity"),
                        epoch_to_ntz(F.col("_l.last_updated_other")).alias("last_seen")))


def latest_per_station(rows: DataFrame) -> DataFrame:
    """Per station, its row of the newest snapshot (one row per station in deduplicated polls)."""
    picked = rows.groupBy("LB_station_id").agg(F.max_by(F.struct(*STATUS_COLUMNS), "DT_apitimestamp").alias("_r"))
    return picked.select("_r.*")


# Station attributes whose changes open a new version.
INFO_ATTRIBUTES = ["name", "lat", "lon", "capacity"]


def info_points(raw: DataFrame) -> DataFrame:
    """One observation per station and snapshot: the attributes of its latest extraction."""
    snap = epoch_to_ntz("last_updated_other")
    picked = (raw.groupBy("station_id", snap.alias("snapshot"))
                 .agg(F.max(F.struct("tch_extract_timestamp", *INFO_ATTRIBUTES)).alias("_p")))
    return picked.select("station_id", "snapshot", F.col("_p.tch_extract_timestamp").alias("extracted"),
                         *[F.col(f"_p.{a}").alias(a) for a in INFO_ATTRIBUTES])


def dedup_points(points: DataFrame) -> DataFrame:
    """Per station and snapshot, the point of the latest extraction."""
    picked = points.groupBy("station_id", "snapshot").agg(F.max(F.struct("extracted", *INFO_ATTRIBUTES)).alias("_p"))
    return picked.select("station_id", "snapshot", "_p.*")


def merge_points(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Union of two point sets keeping, per station and snapshot, the latest extraction."""
    return dedup_points(existing.unionByName(new))


def info_versions(points: DataFrame) -> DataFrame:
    """Station attribute versions with validity bounds from the observation points."""
    return version_runs(points, "station_id", "snapshot", INFO_ATTRIBUTES)


# A station report older than this, relative to its snapshot, counts as stale.
STALE_AFTER_SECONDS = 3600


def status_freshness(status: DataFrame) -> DataFrame:
    """Per station and day of the deduplicated polls: snapshots, snapshots with a report time,
    mean and largest lag (snapshot time minus the station's last report, in seconds) and
    snapshots whose report lags more than an hour."""
    lag = F.timestamp_diff("SECOND", F.col("DT_lastreported"), F.col("DT_apitimestamp"))
    return (status.withColumn("_lag", lag)
                  .groupBy(F.col("LB_station_id").alias("station_id"), F.to_date("DT_apitimestamp").alias("day"))
                  .agg(F.count(F.lit(1)).alias("snapshots"), F.count("_lag").alias("reported"),
                       F.avg("_lag").alias("avg_lag_seconds"), F.max("_lag").alias("max_lag_seconds"),
                       F.count_if(F.col("_lag") > STALE_AFTER_SECONDS).alias("stale_snapshots")))


def capacity_usage(status: DataFrame, versions: DataFrame) -> DataFrame:
    """Every deduplicated status with its station's name and capacity at that moment, and how full it was.

    A station's versions don't overlap, so a status meets one at most; without one it keeps its row.
    """
    versions = versions.select(F.col("station_id").alias("_station"), "name", "capacity", "valid_from", "valid_to")
    then = F.col("DT_apitimestamp")
    in_force = (F.col("LB_station_id") == F.col("_station")) & (F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then))
    bikes = F.col("ID_num_bikes_available")
    return (status.join(versions, in_force, "left")
                  .select(F.col("LB_station_id").alias("station_id"), then.alias("snapshot_time"), bikes.alias("bikes"),
                          "name", "capacity", F.try_divide(bikes, F.col("capacity")).alias("fill_share")))


def outage_spells(status: DataFrame) -> DataFrame:
    """Runs of consecutive snapshots in which a station was empty (no bikes) or full (no docks).

    A spell ends at the station's next snapshot, or is open.  Snapshots that lack the station don't split a run.
    """
    kinds = {"empty": "ID_num_bikes_available", "full": "ID_num_docks_available"}
    seen = status.select(F.col("LB_station_id").alias("station_id"), F.col("DT_apitimestamp").alias("_at"), F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.coalesce(F.col(c) == 0, F.lit(False)).alias("_out")) for kind, c in kinds.items()])))
    order = Window.partitionBy("station_id", "kind").orderBy("_at")
    # Snapshots of a run have the same number of other snapshots before them.
    run = F.count_if(~F.col("_out")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (seen.withColumn("_run", run).withColumn("_next", F.lead("_at").over(order)).where("_out")
                .groupBy("station_id", "kind", "_run")
                .agg(F.min("_at").alias("started_at"), F.max_by("_next", "_at").alias("ended_at"), F.count("*").alias("snapshots"))
                .select("station_id", "kind", "started_at", "ended_at", "snapshots"))


def station_positions(raw: DataFrame) -> DataFrame:
    """Each station's newest known latitude and longitude."""
    newest = raw.groupBy("station_id").agg(F.max(F.struct("last_updated_other", "tch_extract_timestamp", "lat", "lon")).alias("_l"))
    return newest.select("station_id", "_l.lat", "_l.lon")


# What the search for alternatives needs of a status.
ALTERNATIVES_COLUMNS = ["LB_station_id", "DT_apitimestamp", "ID_num_bikes_available", "BT_is_renting"]


def empty_station_alternatives(status: DataFrame, positions: DataFrame) -> DataFrame:
    """For each status without bikes, the nearest other station that rented bikes out at the same time.

    Statuses without such a station, or whose station has no position, keep NULLs.
    """
    at = ["station_id", "snapshot_time"]
    seen = status.select(F.col("LB_station_id").alias("station_id"), F.col("DT_apitimestamp").alias("snapshot_time"),
                         F.col("ID_num_bikes_available").alias("bikes"), F.col("BT_is_renting").alias("renting"))
    empty, renting = seen.where("bikes = 0").select(*at), seen.where("bikes >= 1 AND renting = 1").select(*at, "bikes")
    placed = lambda rows: rows.join(positions, "station_id").withColumnRenamed("station_id", "id")
    found = nearest(placed(empty), placed(renting), ["snapshot_time"])
    found = (found.select(F.col("id").alias("station_id"), "snapshot_time", F.col("nearest_id").alias("nearest_station_id"), "distance_km")
             .join(renting.withColumnRenamed("station_id", "nearest_station_id"), ["nearest_station_id", "snapshot_time"]))
    return empty.join(found, at, "left").select(*at, "nearest_station_id", "distance_km", "bikes")
