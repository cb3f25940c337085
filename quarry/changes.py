"""A current trip table kept from a feed of new, corrected and cancelled trips.

Every change holds the whole trip and a change number that grows with each
correction, so the newest change of a trip decides, in whatever order the
changes land.  Cancelled trips stay in the stored table as their last change;
without it an older change that lands later would bring the trip back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.plans.file_table import FILE, FileTable

CURRENT_COLUMNS = ["trip_id", "change_number", "date_id", "medallion_id", "pickup_geography_id", "payment_type",
                   "fare_amount", "tip_amount", "total_amount"]
CANCELLED = "delete"


def newest_changes(changes: DataFrame) -> DataFrame:
    """Per trip, its change with the largest number; changes landed twice are equal and count once."""
    rest = [c for c in CURRENT_COLUMNS if c not in ("trip_id", "change_number")]
    newest = F.max(F.struct("change_number", "operation", *rest)).alias("_c")
    return changes.groupBy("trip_id").agg(newest).select("_c.operation", *[c if c == "trip_id" else f"_c.{c}" for c in CURRENT_COLUMNS])


def merge_changes(table: FileTable, landed: DataFrame) -> int:
    """Merge landed changes, of one batch or of all that landed since the last merge, into the stored trips.

    Only changes that are newer than the stored ones count.  The files that hold their trips are written
    anew together with new trips; all others stay as they are.  Merging batches in another order, or again, gives the
    same rows, and a batch without news leaves the table alone.  Returns the number of trips changed or added.
    """
    stored = table.read_with_files().select(F.col("trip_id").alias("_trip"), F.col("change_number").alias("_stored"), FILE)
    newest = newest_changes(landed.select("operation", *CURRENT_COLUMNS))
    newer = F.col(FILE).isNull() | (F.coalesce("change_number", F.lit(-1)) > F.coalesce("_stored", F.lit(-1)))
    news = newest.join(stored, F.col("trip_id").eqNullSafe(F.col("_trip")), "left").where(newer).select(*newest.columns, FILE).checkpoint()
    count = news.count()
    if count:
        files = [r[0] for r in news.select(FILE).where(F.col(FILE).isNotNull()).distinct().collect()]
        merged = newest_changes(table.read(files).unionByName(news.drop(FILE)))
        table.replace(files, merged.repartitionByRange("trip_id"))
    return count


def current_trips(newest: DataFrame) -> DataFrame:
    """The trips that are not cancelled."""
    return newest.where(~F.col("operation").eqNullSafe(CANCELLED)).select(*CURRENT_COLUMNS)


def restatement(changes: DataFrame) -> DataFrame:
    """Trips and revenue per day as first reported and as they stand now.

    Both versions of a trip come from one aggregation per trip and count on their own day.
    """
    version = F.struct("operation", "date_id", "total_amount")
    trips = changes.groupBy("trip_id").agg(F.min_by(version, "change_number").alias("first"), F.max_by(version, "change_number").alias("current"))
    entries = trips.select(F.inline(F.array(*[F.struct(F.lit(which).alias("which"), F.col(which).alias("v")) for which in ("first", "current")])))

    def total(which: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("which") == which, F.col("v.total_amount"))), F.lit(0)).cast("decimal(29,4)")

    days = entries.where(~F.col("v.operation").eqNullSafe(CANCELLED)).groupBy(F.col("v.date_id").alias("date_id")).agg(
        F.count_if(F.col("which") == "first").alias("first_trips"), total("first").alias("first_total"),
        F.count_if(F.col("which") == "current").alias("current_trips"), total("current").alias("current_total"))
    return days.withColumn("change_total", (F.col("current_total") - F.col("first_total")).cast("decimal(29,4)"))
