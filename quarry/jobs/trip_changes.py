"""Jobs over the feed of trip changes: the current trips and the restated revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import changes as C
from quarry.plans.file_table import FileTable
from quarry.tables import read_table
from quarry.workspace import Workspace

CURRENT_TRIPS_SQL = """
WITH n AS (SELECT DISTINCT * EXCLUDE (batch_id) FROM trip_change
           QUALIFY rank() OVER (PARTITION BY trip_id ORDER BY change_number DESC) = 1)
SELECT trip_id, change_number, date_id, medallion_id, pickup_geography_id, payment_type, fare_amount, tip_amount, total_amount
FROM n WHERE operation <> 'delete'
"""

RESTATEMENT_SQL = f"""
WITH c AS ({CURRENT_TRIPS_SQL}),
f AS (SELECT DISTINCT * EXCLUDE (batch_id) FROM trip_change
      QUALIFY rank() OVER (PARTITION BY trip_id ORDER BY change_number) = 1),
e AS (SELECT date_id, 1 AS f, 0 AS c, total_amount AS ft, 0 AS ct FROM f WHERE operation <> 'delete'
      UNION ALL SELECT date_id, 0, 1, 0, total_amount FROM c)
SELECT date_id, sum(f) AS first_trips, coalesce(sum(ft), 0) AS first_total, sum(c) AS current_trips, coalesce(sum(ct), 0) AS current_total,
       coalesce(sum(ct), 0) - coalesce(sum(ft), 0) AS change_total
FROM e GROUP BY date_id
"""


def trip_change_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the current trips by merging the landed changes as two runs would find them: first the
    older half of the batches, then the rest."""
    ws = Workspace(spark, "trip_changes")
    landed = read_table(spark, data_dir, "trip_change")
    table = FileTable.create(C.newest_changes(landed.limit(0)), ws.path("trip_newest_change"))
    middle = landed.agg(F.percentile_approx("batch_id", 0.5)).scalar()
    older = F.coalesce(F.col("batch_id") <= middle, F.lit(True))
    for batches in (landed.where(older), landed.where(~older)):
        C.merge_changes(table, batches)
    return C.current_trips(table.read())


def trip_revenue_restatement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How corrections and cancellations changed each day's trips and revenue after the first report."""
    return C.restatement(read_table(spark, data_dir, "trip_change"))
