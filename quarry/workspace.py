"""Scratch space for jobs that write tables.

Each writing job gets a fresh folder and a catalog database of its own, placed
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``) so every
executor can reach it and results survive the loss of any one machine.  Jobs
return lazy DataFrames over the tables they wrote, so a workspace is never
removed by the job that made it.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and written tables.

    Falls back to the SQL warehouse folder when no checkpoint folder is set, and
    then registers it as the checkpoint folder so ``DataFrame.checkpoint`` works.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_quarry_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


class Workspace:
    """A uniquely named folder plus a catalog database located inside it."""

    def __init__(self, spark: SparkSession, purpose: str):
        token = re.sub(r"[^a-z0-9_]", "_", purpose.lower())
        self.spark = spark
        self.database = f"{token}_{uuid.uuid4().hex[:12]}"
        self.root = f"{shared_root(spark)}/quarry/{self.database}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/catalog'")

    def table(self, name: str) -> str:
        """Qualified name of a table in this workspace's database."""
        return f"`{self.database}`.`{name}`"

    def path(self, name: str) -> str:
        """A folder inside the workspace, for zones, landings and stream checkpoints."""
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.table(name))
