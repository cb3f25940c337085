"""Streams over landing folders: restarts resume without loss or repeats, late rows count."""

import gzip
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import diff
from quarry.jobs import bikeshare
from quarry.tables import read_table
from quarry.workspace import Workspace


def _land_parquet_parts(df, folder, parts, order_col=None):
    """Write ``df`` as ``parts`` files landing one after another (file names sort by arrival)."""
    if order_col is None:
        rows = df.withColumn("_part", F.pmod(F.hash(*df.columns), F.lit(parts)))
    else:
        rows = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)) - 1)
    for i in range(parts):
        rows.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"arrival_{i:03d}"))


def test_station_history_merges_in_any_batch_split(spark, tiny):
    raw = read_table(spark, tiny, "station_info_raw")
    snaps = sorted(r[0] for r in raw.select("last_updated_other").distinct().collect())
    thirds = [snaps[: len(snaps) // 3], snaps[len(snaps) // 3: 2 * len(snaps) // 3], snaps[2 * len(snaps) // 3:]]
    ws = Workspace(spark, "test_history_split")
    tables = bikeshare.create_station_history(spark, ws, raw)
    # newest third first, then the oldest, then the middle, then the newest again (a replay)
    for part in (thirds[2], thirds[0], thirds[1], thirds[2]):
        bikeshare.merge_station_history(spark, tables, raw.filter(F.col("last_updated_other").isin(part)))
    assert diff(spark.table(tables["history"]), tiny, bikeshare.STATION_VALIDITY_SQL) is None
