"""Continuous ingestion of landed gzip CSV trip exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quarry.ingest import TRIP_CSV_COLUMNS, TRIP_CSV_FIELDS, checked_lines, staged_lines
from quarry.sources.files import numbered_lines, relative_name
from pyspark.sql import functions as F


def start_trip_csv_ingest(spark: SparkSession, landing: str, checkpoint: str, lines_path: str,
                          pattern: str = "*.csv.gz",
                          files_per_batch: int | None = None) -> StreamingQuery:
    """Load every new CSV file under ``landing`` once into ``lines_path``: valid rows with
    file name and line number, and rejected lines with their reasons.

    Runs until the files present at start are processed (``availableNow``);
    call again to pick up files landed since.  Each micro-batch writes its
    checked lines once, into its own ``batch_id=N`` folder partitioned by
    acceptance, so a replayed batch replaces itself.
    """
    reader = (spark.readStream.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
                   .option("lineSep", "\n"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    scan = reader.text(landing).select(F.col("value").alias("line"),
                                       F.col("_metadata.file_path").alias("file_path"),
                                       F.col("_metadata.file_block_start").alias("block_start"))

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        numbered = numbered_lines(batch).select(relative_name(F.col("file_path"), landing).alias("file_name"),
                                                "line_number", "line")
        checked = checked_lines(numbered, TRIP_CSV_FIELDS, ",", skip_header=True)
        (staged_lines(checked, TRIP_CSV_FIELDS).write.mode("overwrite").partitionBy("accepted")
             .parquet(f"{lines_path}/batch_id={batch_id}"))

    return (scan.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())


def ingested_trips(spark: SparkSession, lines_path: str) -> DataFrame:
    """The trips loaded so far, each with the file name and line number of its line."""
    lines = spark.read.parquet(lines_path)
    return lines.filter(F.col("accepted").cast("boolean")).select(*TRIP_CSV_COLUMNS, "file_name", "line_number")


def quarantined_lines(spark: SparkSession, lines_path: str) -> DataFrame:
    """The rejected lines so far, with file name, line number, text and reasons."""
    lines = spark.read.parquet(lines_path)
    return lines.filter(~F.col("accepted").cast("boolean")).select("file_name", "line_number", "line", "violations")
