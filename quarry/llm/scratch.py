"""Helpers shared by the operators: stored intermediate tables and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.workspace import shared_root

# Rows of a few fixed-width columns that a join may broadcast: about 50 MB on each executor.
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared checkpoint folder and read it back.

    Cuts the lineage, survives lost executors, and gives the planner the real size.
    """
    path = f"{shared_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_few(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of a stored table of fixed-width columns if it has at most ``rows`` rows.

    Beyond that the planner keeps its shuffle join.  Counting a stored table reads file footers only.
    """
    return F.broadcast(df) if df.count() <= rows else df


