"""Tables that a stream carries from one micro-batch to the next.

Each micro-batch (epoch) reads what the one before it left, and writes folders of its own.  A micro-batch that
runs again after a failure reads the same input and overwrites the same folders, so nothing is lost or counted twice.
State that is no longer needed is left out of the next epoch's table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class Epochs:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def write(self, name: str, epoch: int, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{name}/epoch={epoch}")

    def before(self, name: str, epoch: int, schema: str) -> DataFrame:
        """The state that the epoch before this one left; empty for the first."""
        if epoch == 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/epoch={epoch - 1}")

    def last(self, name: str) -> DataFrame:
        """The state that the newest epoch left."""
        epochs = self.spark.read.parquet(f"{self.root}/{name}")
        return epochs.where(epochs["epoch"] == epochs.agg({"epoch": "max"}).first()[0]).drop("epoch")

    def all(self, name: str) -> DataFrame:
        """What all epochs have appended."""
        return self.spark.read.parquet(f"{self.root}/{name}").drop("epoch")

    def start(self, rows: DataFrame, step: Callable[[DataFrame, int], None]) -> StreamingQuery:
        """Run ``step`` on each micro-batch of what has landed; a later start goes on where this one stopped."""
        return (rows.writeStream.foreachBatch(step).option("checkpointLocation", f"{self.root}/checkpoint")
                .trigger(availableNow=True).start())
