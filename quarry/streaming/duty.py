"""Duty events of drivers, from trips as they arrive.

The stream keeps the trips of shifts that may still go on.  Trips arrive day by day, so once a day has begun, no
earlier trip can follow: events up to then are final and appended, and shifts that ended more than a pause before it are
forgotten.  Events of the newest day are worked out from the kept trips when they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.temporal import midnight_ntz, yyyymmdd_to_date
from quarry.streaming.epochs import Epochs

TRIPS = "hackney_license_id long, start timestamp_ntz, finish timestamp_ntz"
SEEN = "day date, last_start timestamp_ntz"


def _hours_after(time: str, hours: float) -> Column:
    return F.timestamp_add("SECOND", F.lit(int(hours * 3600)), F.col(time))


def shifts_of(trips: DataFrame, pause_hours: float, long_hours: float) -> DataFrame:
    """Give each trip the shift_start, shift_end and overtime (start of the first trip after ``long_hours``, or NULL) of its shift."""
    by_driver = Window.partitionBy("hackney_license_id").orderBy("start")
    ended = F.max("finish").over(by_driver.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > F.timestamp_add("SECOND", F.lit(int(pause_hours * 3600)), ended), F.lit(True))
    numbered = trips.withColumn("_opens", opens.cast("int")).withColumn("_shift", F.sum("_opens").over(by_driver.rowsBetween(Window.unboundedPreceding, 0)))
    shift = Window.partitionBy("hackney_license_id", "_shift")
    return (numbered.withColumn("shift_start", F.min("start").over(shift)).withColumn("shift_end", F.max("finish").over(shift))
            .withColumn("overtime", F.min(F.when(F.col("start") > _hours_after("shift_start", long_hours), F.col("start"))).over(shift))
            .drop("_opens", "_shift"))


def _events(shifts: DataFrame, over: Column) -> DataFrame:
    """A row per event; ``over`` says whether a shift has ended."""
    event = lambda name, time: F.struct(F.lit(name).alias("event"), time.alias("event_time"))
    events = F.array(event("on_duty", F.col("shift_start")), event("overtime", F.col("overtime")), event("off_duty", F.when(over, F.col("shift_end"))))
    return (shifts.select("hackney_license_id", "shift_start", "shift_end", "overtime").distinct()
            .select("hackney_license_id", "shift_start", F.inline(events)).where("event_time IS NOT NULL"))


def start_duty_events(trips: DataFrame, root: str, pause_hours: float = 6, long_hours: float = 12) -> StreamingQuery:
    """Follow a stream of trips that delivers days in order, with rows in any order within a day.

    A shift ends with a pause of more than ``pause_hours``.  Rows of days before the newest one are repeats and left out.
    """
    epochs = Epochs(trips.sparkSession, root)

    def step(landed: DataFrame, epoch: int) -> None:
        seen = epochs.before("seen", epoch, SEEN).first()
        day = yyyymmdd_to_date("date_id")
        seconds = F.when(F.col("trip_duration_seconds").between(0, 86400), F.col("trip_duration_seconds")).otherwise(0)
        new = (landed.select("hackney_license_id", day.alias("day"), F.timestamp_add("SECOND", "pickup_time_id", midnight_ntz(day)).alias("start"), seconds.alias("seconds"))
               .where(F.col("start").isNotNull() & (F.coalesce(F.col("day") >= F.lit(seen and seen["day"]), F.lit(True)))))
        latest = new.agg(F.max("day").alias("day"), F.max("start").alias("last_start"))
        epochs.write("seen", epoch, latest.union(epochs.before("seen", epoch, SEEN)).agg(F.max("day").alias("day"), F.max("last_start").alias("last_start")))
        now = epochs.before("seen", epoch + 1, SEEN).first()["day"]

        kept = epochs.before("open", epoch, TRIPS)
        new = new.select("hackney_license_id", "start", F.timestamp_add("SECOND", "seconds", "start").alias("finish"))
        shifts = shifts_of(kept.union(new).distinct(), pause_hours, long_hours).checkpoint()
        over = _hours_after("shift_end", pause_hours) < F.lit(now)
        # Those up to the day that was the newest before are appended already.
        fresh = (F.col("event") == "off_duty") | F.coalesce(F.col("event_time") >= F.lit(seen and seen["day"]), F.lit(True))
        epochs.write("events", epoch, _events(shifts, over).where(fresh & ((F.col("event") == "off_duty") | (F.col("event_time") < F.lit(now)))))
        epochs.write("open", epoch, shifts.where(~F.coalesce(over, F.lit(False))).select(kept.columns))

    return epochs.start(trips, step)


def duty_events(spark: SparkSession, root: str, pause_hours: float = 6, long_hours: float = 12) -> DataFrame:
    """All duty events so far; a shift is over when any driver's trip starts more than a pause after its end."""
    epochs = Epochs(spark, root)
    seen = epochs.last("seen").first()
    over = _hours_after("shift_end", pause_hours) < F.lit(seen["last_start"])
    newest = _events(shifts_of(epochs.last("open"), pause_hours, long_hours), over)
    return epochs.all("events").union(newest.where((F.col("event") == "off_duty") | (F.col("event_time") >= F.lit(seen["day"]))))
