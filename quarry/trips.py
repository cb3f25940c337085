"""The trusted trip fact, driver shifts, city flows and holiday demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.temporal import date_to_key, midnight_ntz, yyyymmdd_to_date
from quarry.functions.text import fold

UNKNOWN_MEMBER = -1  # the dimension row that stands for a missing or unmatched key


def with_known_keys(trips: DataFrame, dimensions: dict[str, DataFrame], where: Column) -> DataFrame:
    """Point keys that are NULL or absent from their dimension at the unknown member, in rows that meet ``where``.

    ``dimensions`` maps a key column of ``trips`` to a table whose first column holds the known keys.
    """
    for key, dimension in dimensions.items():
        known = dimension.select(F.col(dimension.columns[0]).alias("_known")).distinct()
        found = F.when(where & F.col("_known").isNull(), F.lit(UNKNOWN_MEMBER)).otherwise(F.col(key))
        trips = trips.join(known, F.col(key) == F.col("_known"), "left").withColumn(key, found.cast(trips.schema[key].dataType)).drop("_known")
    return trips


def _joined_spells(spells: DataFrame, by: list[str], pause_seconds: int) -> DataFrame:
    """Join spells of the same ``by`` into one unless a pause of more than ``pause_seconds`` lies between them."""
    order = Window.partitionBy(*by).orderBy("shift_start")
    latest_end = F.max("shift_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.timestamp_diff("MICROSECOND", latest_end, F.col("shift_start")) > pause_seconds * 1_000_000, F.lit(True))
    return (spells.withColumn("_opens", opens.cast("int")).withColumn("_shift", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*by, "_shift")
            .agg(F.min("shift_start").alias("shift_start"), F.max("shift_end").alias("shift_end"), F.sum("trip_count").alias("trip_count"),
                 F.array_distinct(F.flatten(F.collect_list("_medallions"))).alias("_medallions"), F.sum("total_sum").alias("total_sum"))
            .drop("_shift"))


def driver_shifts(trips: DataFrame, pause_hours: float = 6) -> DataFrame:
    """Work shifts of every driver: runs of trips without a pause of more than ``pause_hours``.

    Trips are joined within each driver's day first, then the few spells of the days, so a licence
    that holds a large share of all trips is split by day.
    """
    start = F.timestamp_add("SECOND", F.col("pickup_time_id"), midnight_ntz(yyyymmdd_to_date("date_id")))
    seconds = F.when(F.col("trip_duration_seconds").between(0, 86400), F.col("trip_duration_seconds")).otherwise(0)
    spells = (trips.distinct().withColumn("shift_start", start)
              .select("hackney_license_id", "date_id", "shift_start", F.timestamp_add("SECOND", seconds, F.col("shift_start")).alias("shift_end"),
                      F.lit(1).cast("long").alias("trip_count"), F.array_compact(F.array("medallion_id")).alias("_medallions"),
                      F.coalesce("total_amount", F.lit(0)).cast("decimal(19,4)").alias("total_sum")))
    for by in (["hackney_license_id", "date_id"], ["hackney_license_id"]):
        spells = _joined_spells(spells, by, int(pause_hours * 3600))
    return spells.select("hackney_license_id", "shift_start", "shift_end", "trip_count", F.size("_medallions").cast("long").alias("medallions"),
                         F.col("total_sum").cast("decimal(29,4)").alias("total_sum"))


def city_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips from each city to each other, the trips back, and the revenue.

    Trips are counted per pair of zones before they meet the zones' cities.  Every count is then
    entered under its own direction and, as a return, under the opposite one.
    """
    pairs = trips.groupBy("pickup_geography_id", "dropoff_geography_id").agg(F.count("*").alias("n"), F.sum("total_amount").alias("total"))
    for side in ("pickup", "dropoff"):
        city = zones.select(F.col("geography_id").alias(f"{side}_geography_id"), fold("state").alias(f"{side}_state"), fold("city").alias(f"{side}_city"))
        pairs = pairs.join(city, f"{side}_geography_id")
    place = ["pickup_state", "pickup_city", "dropoff_state", "dropoff_city"]
    there = F.struct(*place, F.col("n").alias("there"), F.lit(0).cast("long").alias("back"), "total")
    back = F.struct(*[F.col(c).alias(name) for name, c in zip(place, place[2:] + place[:2])], F.lit(0).cast("long").alias("there"), F.col("n").alias("back"),
                    F.lit(None).cast(pairs.schema["total"].dataType).alias("total"))
    return (pairs.select(F.inline(F.array(there, back))).groupBy(*place)
            .agg(F.sum("there").alias("trip_count"), F.sum("back").alias("return_trips"), F.sum("total").cast("decimal(29,4)").alias("total_sum"))
            .where("trip_count > 0"))


def with_holidays(calendar: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add IsHolidayUSA and HolidayUSA (the day's distinct names, sorted, joined by ``; ``) to a date dimension."""
    names = F.array_sort(F.collect_set(F.rtrim("holiday_name")))
    listed = (holidays.where("holiday_date IS NOT NULL").groupBy(date_to_key("holiday_date").alias("DateID"))
              .agg(F.when(F.size(names) > 0, F.array_join(names, "; ")).alias("HolidayUSA"), F.lit(True).alias("IsHolidayUSA")))
    return (calendar.join(listed, "DateID", "left")
            .select(*calendar.columns, F.coalesce("IsHolidayUSA", F.lit(False)).alias("IsHolidayUSA"), "HolidayUSA"))


def holiday_demand(trips: DataFrame, calendar: DataFrame) -> DataFrame:
    """Trips on each holiday of the calendar against the mean of ordinary days of the same weekday; days without trips count."""
    counts = trips.groupBy(F.col("date_id").alias("DateID")).agg(F.count("*").alias("n"))
    days = calendar.join(counts, "DateID", "left").select(F.to_date("Date").alias("holiday_date"), "DayOfWeek", "IsHolidayUSA", "HolidayUSA",
                                                          F.coalesce("n", F.lit(0)).alias("trip_count"))
    usual = days.where("NOT IsHolidayUSA").groupBy("DayOfWeek").agg(F.avg("trip_count").alias("usual_trips"))
    change = (F.try_divide(F.col("trip_count"), F.col("usual_trips")) - 1) * 100
    return (days.where("IsHolidayUSA").join(usual, "DayOfWeek", "left")
            .select("holiday_date", F.col("HolidayUSA").alias("holiday_name"), "trip_count", "usual_trips", change.alias("change_percent")))
