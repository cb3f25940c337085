"""Forecasts of daily trips per pickup zone: a zone's recent level, shared out over the days of the week.

Small zones have too few trips to show a week of their own, so their weekdays lean towards those of all zones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.temporal import yyyymmdd_to_date

WEEKS = 8  # recent weeks that set the level and the weekdays
LEAN = 100.0  # trips of a zone at which its own weekdays count as much as those of all zones


def daily_demand(trips: DataFrame) -> DataFrame:
    """Trips per pickup zone and day; trips without a zone are left out, days without trips have no row."""
    return (trips.where("pickup_geography_id IS NOT NULL")
            .groupBy(yyyymmdd_to_date("date_id").alias("trip_date"), "pickup_geography_id").agg(F.count("*").alias("trips")))


def fit_demand(daily: DataFrame, before: Column) -> DataFrame:
    """The model: for each zone with a trip before the day ``before``, the trips expected on each ``weekday`` (0 is Monday).

    Only the last ``WEEKS`` weeks set the numbers; a zone without trips in them expects none.
    """
    known = daily.where(F.col("trip_date") < before)
    recent = F.col("trip_date") >= F.date_sub(before, 7 * WEEKS)
    on = [F.sum(F.when(recent & (F.weekday("trip_date") == day), F.col("trips")).otherwise(0)) for day in range(7)]
    zones = known.groupBy("pickup_geography_id").agg(F.array(*on).alias("on"))
    every = known.where(recent).groupBy(F.weekday("trip_date").alias("weekday")).agg(F.sum("trips").alias("all_trips"))
    every = every.withColumn("total", F.sum("all_trips").over(Window.partitionBy()))  # seven rows
    total = F.aggregate("on", F.lit(0).cast("bigint"), lambda a, b: a + b)
    share = (F.col("trips") + LEAN * F.coalesce(F.col("all_trips") / F.col("total"), F.lit(0.0))) / (F.col("zone_trips") + LEAN)
    return (zones.select("pickup_geography_id", total.alias("zone_trips"), F.posexplode("on").alias("weekday", "trips"))
            .join(F.broadcast(every), "weekday", "left")
            .select("pickup_geography_id", "weekday", (F.col("zone_trips") * share / WEEKS).alias("forecast")))


def forecast_demand(model: DataFrame, first: Column, last: Column) -> DataFrame:
    """Expected trips of each zone of a stored model on each day from ``first`` to ``last``."""
    days = model.sparkSession.range(1).select(F.explode(F.sequence(first, last, F.expr("interval 1 day"))).alias("trip_date"))
    return (model.join(F.broadcast(days.withColumn("weekday", F.weekday("trip_date"))), "weekday")
            .select("trip_date", "pickup_geography_id", "forecast"))
