"""Load auditing over the warehouse's request and per-file work logs, and labelled loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.layout import append_by_position

GIB_STEP = 1024


def load_summary(requests: DataFrame, work: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Per command, request and status of the chosen labels (matched exactly as written):
    distinct files read and whole gigabytes processed, largest first.

    Request ids are unique, so the work log is reduced per request id first and
    the (possibly long) command text is attached afterwards; the text never
    travels with each work row.
    """
    chosen = requests.filter(F.col("label").isin(list(labels))).select("request_id", "command", "status")
    gb = F.expr(f"sum(bytes_processed) div {GIB_STEP} div {GIB_STEP} div {GIB_STEP}")
    per_request = (work.join(chosen.select("request_id"), "request_id", "left_semi")
                       .groupBy("request_id")
                       .agg(F.count_distinct("input_name").alias("file_count"), gb.alias("gb_processed")))
    out = chosen.join(per_request, "request_id").select("command", "request_id", "status", "file_count", "gb_processed")
    return out.orderBy(F.col("file_count").desc(), F.col("gb_processed").desc_nulls_last())


def load_detail(requests: DataFrame, work: DataFrame, label: str) -> DataFrame:
    """Distinct per-file work of one labelled load, in start-time then step order."""
    chosen = requests.filter(F.col("label") == label).select("request_id")
    rows = (work.join(chosen, "request_id", "left_semi")
                .select("request_id", "step_index", "input_name", "bytes_processed", "start_time")
                .distinct())
    return rows.orderBy("start_time", "step_index")


def load_failures(requests: DataFrame, work: DataFrame) -> DataFrame:
    """Per status and trimmed label: requests, their work rows, distinct files and bytes.

    Work rows (one per file, step and distribution) are first reduced to one row
    per request and file, map-side, so a request with a large share of the work
    reaches the join as one row per file.
    """
    req = requests.select("request_id", "status", F.trim("label").alias("label"))
    per_group = req.groupBy("status", "label").agg(F.count(F.lit(1)).alias("requests"))
    per_file = (work.groupBy("request_id", "input_name")
                    .agg(F.count(F.lit(1)).alias("_rows"), F.sum("bytes_processed").alias("_bytes")))
    worked = (per_file.join(req, "request_id")
                      .groupBy("status", "label")
                      .agg(F.sum("_rows").alias("work_rows"), F.count_distinct("input_name").alias("files"),
                           F.sum("_bytes").alias("bytes"))
                      .withColumnRenamed("status", "_s").withColumnRenamed("label", "_l"))
    cond = (per_group["status"] == worked["_s"]) & per_group["label"].eqNullSafe(worked["_l"])
    return per_group.join(worked, cond, "left").select(
        "status", "label", "requests",
        F.coalesce("work_rows", F.lit(0)).cast("bigint").alias("work_rows"),
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"))


def labelled_load(spark: SparkSession, files: Sequence[str], table: str, label: str, audit_table: str) -> None:
    """Append the rows of landed Parquet files to ``table`` (partitioned by its last column,
    the label), each carrying its source file and ``label``, and append
    (label, source_file, rows) to the audit table, counted from the files of this load."""
    rows = (spark.read.parquet(*files)
                 .withColumn("source_file", F.col("_metadata.file_path"))
                 .withColumn("load_label", F.lit(label)))
    append_by_position(rows, table)
    audit = rows.groupBy("load_label", "source_file").agg(F.count(F.lit(1)).alias("row_count"))
    append_by_position(audit, audit_table)


def audit_by_label(audit: DataFrame) -> DataFrame:
    return (audit.groupBy(F.col("load_label").alias("label"))
                 .agg(F.count_distinct("source_file").alias("file_count"),
                      F.sum("row_count").cast("bigint").alias("row_count")))


def load_durations(requests: DataFrame) -> DataFrame:
    """Per status and trimmed label: finished and running requests and the mean and longest
    duration (end minus submit, in seconds) of the finished ones."""
    micros = F.timestamp_diff("MICROSECOND", F.col("submit_time"), F.col("end_time"))
    req = requests.select("status", F.trim("label").alias("label"), "end_time", (micros / 1e6).alias("_s"))
    return (req.groupBy("status", "label")
               .agg(F.count("end_time").alias("finished"), F.count_if(F.col("end_time").isNull()).alias("running"),
                    F.avg("_s").alias("avg_seconds"), F.max("_s").alias("max_seconds")))


def load_duration_quantiles(requests: DataFrame) -> DataFrame:
    """Per trimmed label: finished requests and the durations in seconds at rank ceil(q * n) for the
    median and the 95th percentile.  Equal durations are counted first, so a busy label is one row per
    distinct duration."""
    micros = F.timestamp_diff("MICROSECOND", F.col("submit_time"), F.col("end_time"))
    counts = (requests.filter(F.col("end_time").isNotNull())
                      .groupBy(F.trim("label").alias("label"), (micros / 1e6).alias("_s")).agg(F.count(F.lit(1)).alias("_n")))
    label = Window.partitionBy("label")
    ranked = (counts.withColumn("_upto", F.sum("_n").over(label.orderBy("_s"))).withColumn("finished", F.sum("_n").over(label)))
    at = lambda percent: F.min(F.when(F.col("_upto") * 100 >= F.col("finished") * percent, F.col("_s")))
    return ranked.groupBy("label", "finished").agg(at(50).alias("p50_seconds"), at(95).alias("p95_seconds"))
