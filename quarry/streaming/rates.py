"""Continuous merge of landed exchange-rate responses into the keyed rate history."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from quarry.rates import merge_rates, rate_candidates

RATE_PAYLOAD_SCHEMA = "fetched_at timestamp, request_date string, payload string"


def start_rate_merge(spark: SparkSession, source: str, checkpoint: str, table: str, pattern: str = "*.parquet",
                     files_per_batch: int | None = None) -> StreamingQuery:
    """Merge each micro-batch of responses into ``table`` by day and currency pair; the
    keep-latest-fetch merge is idempotent, so replayed batches change nothing."""
    reader = (spark.readStream.schema(RATE_PAYLOAD_SCHEMA).option("pathGlobFilter", pattern)
                   .option("recursiveFileLookup", "true"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    payloads = reader.parquet(source)
    return (payloads.writeStream.foreachBatch(lambda df, _: merge_rates(spark, table, rate_candidates(df)))
                    .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
