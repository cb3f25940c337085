"""Continuous normalization and first-extraction deduplication of station-status polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry import feeds as FD

STATUS_RAW_SCHEMA = ("station_id bigint, num_bikes_available int, num_docks_available int, is_installed int, "
                     "is_returning int, is_renting int, last_updated_other string, last_reported string, "
                     "num_bikes_available_types string, tch_extract_timestamp string")


def merge_status_batch(spark: SparkSession, table_path: str, batch: DataFrame) -> None:
    """Merge normalized polls into the deduplicated status table (partitioned by snapshot day).

    Only the days touched by the batch are rewritten: their stored rows and
    the batch are unioned, exact copies (same station and extraction) are
    dropped, the first-extraction rule is applied per snapshot, and the days
    are overwritten.  Replaying a batch, or receiving an earlier extraction
    after a later one, gives the same table.
    """
    day = F.to_date("DT_apitimestamp")
    incoming = batch.withColumn("snapshot_day", day)
    days = incoming.select("snapshot_day").distinct()
    try:
        stored = spark.read.parquet(table_path)
        undated = stored.where("snapshot_day IS NULL")  # a join on the day never finds these
        candidates = stored.join(days, "snapshot_day", "left_semi").unionByName(undated).unionByName(incoming)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        candidates = incoming
    merged = (FD.station_status(candidates.dropDuplicates(["LB_station_id", "ID_tch_extractTimestamp"]))
                .withColumn("snapshot_day", day)
                .checkpoint(eager=True))
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("snapshot_day").parquet(table_path))


def start_status_dedup(spark: SparkSession, source: str, checkpoint: str, table_path: str,
                       pattern: str = "*.parquet", files_per_batch: int | None = None) -> StreamingQuery:
    """Normalize landed status polls as they arrive and keep the deduplicated table current."""
    reader = (spark.readStream.schema(STATUS_RAW_SCHEMA).option("pathGlobFilter", pattern)
                   .option("recursiveFileLookup", "true"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    polls = FD.normalize_station_status(reader.parquet(source))
    return (polls.writeStream.foreachBatch(lambda df, _: merge_status_batch(spark, table_path, df))
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def deduplicated_status(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*FD.STATUS_COLUMNS)
