"""Load requests matched with the work done for them, as both logs arrive.

Requests and work may arrive in any order.  The stream keeps both until neither log can bring a match any more: times
in each log are taken to arrive at most ``patience`` hours out of order.  Requests then leave with their final figures,
and work that never met a request is set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.streaming.epochs import Epochs

REQUESTS = "request_id string, status string, submit_time timestamp_ntz"
WORK = "request_id string, input_name string, work_status string, start_time timestamp_ntz, matched boolean"
CLOCKS = "submitted timestamp_ntz, started timestamp_ntz"


def _plus(time: Column, hours: float) -> Column:
    return F.timestamp_add("SECOND", F.lit(int(hours * 3600)), time)


def _belongs(hours: float) -> Column:
    return (F.col("r.request_id") == F.col("w.request_id")) & (F.col("start_time") >= F.col("submit_time")) & (F.col("start_time") <= _plus(F.col("submit_time"), hours))


def queue_report(requests: DataFrame, work: DataFrame, hours: float = 1) -> DataFrame:
    """Files, failed files and waiting time of every request, from its work of the first ``hours``."""
    found = (requests.alias("r").join(work.alias("w"), _belongs(hours)).groupBy("r.request_id", "submit_time")
             .agg(F.count_distinct("input_name").alias("files"), F.count_distinct(F.when(F.col("work_status") == "Failed", F.col("input_name"))).alias("failed_files"),
                  F.min("start_time").alias("first_start")))
    waited = F.timestamp_diff("MICROSECOND", F.col("submit_time"), F.col("first_start")) / 1e6
    none = F.lit(0).cast("long")
    return (requests.join(found, ["request_id", "submit_time"], "left")
            .select("request_id", "status", F.coalesce("files", none).alias("files"), F.coalesce("failed_files", none).alias("failed_files"),
                    "first_start", waited.alias("wait_seconds")))


def start_load_queue(requests: DataFrame, work: DataFrame, root: str, hours: float = 1, patience: float = 24) -> StreamingQuery:
    """Follow the streams of load requests and of work; rows that arrive twice change nothing."""
    epochs = Epochs(requests.sparkSession, root)
    both = requests.select("request_id", "status", "submit_time").unionByName(
        work.select("request_id", "input_name", F.col("status").alias("work_status"), "start_time"), allowMissingColumns=True)

    def step(landed: DataFrame, epoch: int) -> None:
        clocks = epochs.before("clocks", epoch, CLOCKS)
        horizon = _plus(F.when(F.col("submitted").isNotNull() & F.col("started").isNotNull(), F.least("submitted", "started")), -patience)
        old = clocks.select(horizon).first()
        epochs.write("clocks", epoch, landed.agg(F.max("submit_time").alias("submitted"), F.max("start_time").alias("started")).union(clocks)
                     .agg(F.max("submitted").alias("submitted"), F.max("started").alias("started")))
        now = F.lit(epochs.before("clocks", epoch + 1, CLOCKS).select(horizon).first()[0])

        waits = lambda time, since: F.coalesce(_plus(F.col(time), hours) >= since, F.lit(True))
        known = F.lit(old and old[0])
        asked = epochs.before("requests", epoch, REQUESTS).union(landed.where(F.col("submit_time").isNotNull() & waits("submit_time", known)).select("request_id", "status", "submit_time")).distinct()
        done = landed.where(F.col("start_time").isNotNull() & waits("start_time", known)).select("request_id", "input_name", "work_status", "start_time", F.lit(False).alias("matched"))
        done = (epochs.before("work", epoch, WORK).union(done).groupBy("request_id", "input_name", "work_status", "start_time").agg(F.max("matched").alias("matched")))
        met = done.alias("w").join(asked.alias("r"), _belongs(hours), "left_semi").withColumn("matched", F.lit(True))
        done = done.union(met).groupBy(*done.columns[:-1]).agg(F.max("matched").alias("matched")).checkpoint()

        epochs.write("reports", epoch, queue_report(asked.where(~waits("submit_time", now)), done, hours))
        epochs.write("requests", epoch, asked.where(waits("submit_time", now)))
        epochs.write("strays", epoch, done.where(~waits("start_time", now) & ~F.col("matched")).drop("matched"))
        epochs.write("work", epoch, done.where(waits("start_time", now)))

    return epochs.start(both, step)


def load_queue(spark: SparkSession, root: str, hours: float = 1) -> DataFrame:
    """The report of every request that has arrived."""
    epochs = Epochs(spark, root)
    return epochs.all("reports").union(queue_report(epochs.last("requests"), epochs.last("work"), hours))


def stray_work(spark: SparkSession, root: str) -> DataFrame:
    """Work that belongs to no request that has arrived."""
    epochs = Epochs(spark, root)
    return epochs.all("strays").union(epochs.last("work").where("NOT matched").drop("matched"))
