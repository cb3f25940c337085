"""Comparing tables as multisets: repeated rows count, and NULL equals NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matched_copies(source: DataFrame, target: DataFrame) -> DataFrame:
    """Every different row of either table with ``source_copies`` and ``target_copies``.

    Both sides go through one aggregation, so copies are summed up before the rows are shuffled once.
    ``least`` of the two is the multiset intersection, what is over on a side is its difference.
    """
    side = lambda rows, here: rows.select(*source.columns, F.lit(here).alias("_source"))
    return (side(source, 1).union(side(target, 0)).groupBy(*source.columns)
            .agg(F.sum("_source").alias("source_copies"), F.sum(1 - F.col("_source")).alias("target_copies")))


def unmatched_rows(copies: DataFrame) -> DataFrame:
    """Rows with more copies on one side: their ``side`` (source or target) and the number of copies without a match."""
    over = F.col("source_copies") - F.col("target_copies")
    return (copies.where(over != 0).withColumn("side", F.when(over > 0, "source").otherwise("target"))
            .withColumn("unmatched_copies", F.abs(over)).drop("source_copies", "target_copies"))
