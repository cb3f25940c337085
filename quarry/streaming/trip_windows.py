"""New trips per pickup zone in sliding windows of days, with trips reported too late set apart.

The stream keeps trips per zone and day for the windows that trips in time can still reach, and the latest day of each
landed batch.  Windows that only late trips could reach are written out once and forgotten.  Late rows go to a table
of their own and are added when windows are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.temporal import yyyymmdd_to_date
from quarry.streaming.epochs import Epochs

COUNTS = "day date, pickup_geography_id long, trips long"
BATCHES = "batch_id int, latest date"


def _in_windows(days: DataFrame, length: int, count: str) -> DataFrame:
    """Spread the counts of each day over the windows that it falls into."""
    start = F.explode(F.sequence(F.date_sub("day", length - 1), F.col("day"), F.expr("interval 1 day")))
    return days.select(start.alias("window_start"), "pickup_geography_id", F.col(count))


def _count(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy("day", "pickup_geography_id").agg(F.count("*").alias(name))


def start_trip_windows(changes: DataFrame, root: str, length: int = 7, grace: int = 7) -> StreamingQuery:
    """Follow a stream of trip changes that land in the order of ``batch_id``, each batch as a whole.

    A new trip is late if its day is more than ``grace`` days before the latest day in smaller batches.
    Equal rows count once, and a batch that lands again is left out.
    """
    spark = changes.sparkSession
    epochs = Epochs(spark, root)

    def step(landed: DataFrame, epoch: int) -> None:
        known = epochs.before("batches", epoch, BATCHES)
        trips = landed.where("operation = 'insert'").distinct().join(known.select("batch_id"), "batch_id", "left_anti")
        trips = trips.withColumn("day", yyyymmdd_to_date("date_id")).where("day IS NOT NULL")
        batches = known.union(trips.groupBy("batch_id").agg(F.max("day").alias("latest")))
        epochs.write("batches", epoch, batches.coalesce(1))

        smaller = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)  # a row per landed batch
        limits = epochs.before("batches", epoch + 1, BATCHES).select("batch_id", F.date_sub(F.max("latest").over(smaller), grace).alias("limit"))
        marked = trips.join(limits, "batch_id").withColumn("late", F.coalesce(F.col("day") < F.col("limit"), F.lit(False)))
        epochs.write("late", epoch, marked.where("late").drop("late", "limit"))

        closed_before, closed = (epochs.before("batches", n, BATCHES).agg(F.date_sub(F.max("latest"), grace)).first()[0] for n in (epoch, epoch + 1))
        counts = epochs.before("open", epoch, COUNTS).union(_count(marked.where("NOT late"), "trips"))
        counts = counts.groupBy("day", "pickup_geography_id").agg(F.sum("trips").alias("trips"))
        last_day = F.date_add("window_start", length - 1)
        done = (last_day < F.lit(closed)) & F.coalesce(last_day >= F.lit(closed_before), F.lit(True))
        epochs.write("closed", epoch, _in_windows(counts, length, "trips").where(done).groupBy("window_start", "pickup_geography_id").agg(F.sum("trips").alias("trips")))
        epochs.write("open", epoch, counts.where(F.coalesce(F.col("day") >= F.date_sub(F.lit(closed), length - 1), F.lit(True))))

    return epochs.start(changes, step)


def trip_windows(spark: SparkSession, root: str, length: int = 7, grace: int = 7) -> DataFrame:
    """Trips in time and late trips of every window and zone with at least one trip."""
    epochs = Epochs(spark, root)
    closed = epochs.last("batches").agg(F.date_sub(F.max("latest"), grace)).first()[0]
    still_open = F.coalesce(F.date_add("window_start", length - 1) >= F.lit(closed), F.lit(True))
    in_time = epochs.all("closed").union(_in_windows(epochs.last("open"), length, "trips").where(still_open))
    late = _in_windows(_count(epochs.all("late"), "trips"), length, "trips")
    none = F.lit(0).cast("long")
    return (in_time.withColumn("late", none).union(late.select("window_start", "pickup_geography_id", none, "trips"))
            .groupBy("window_start", "pickup_geography_id").agg(F.sum("trips").alias("trip_count"), F.sum("late").alias("late_trips")))
