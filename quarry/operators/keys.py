"""Dense row numbering without a single-partition window.

Rows are numbered partition by partition: the input is checkpointed (fixing its
partitions, including sampled range bounds, and cutting lineage), rows are
counted per partition, and each partition's offset is the running total of the
partitions before it.  Only one row per partition is combined, so no task ever
sees more than its own partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.workspace import shared_root


def with_row_index(df: DataFrame, name: str = "row_index", stable: bool = True) -> DataFrame:
    """Add a 0-based index that follows partition order, then row order within partitions.

    ``stable=True`` checkpoints the input first, so the counts and the numbered
    rows come from the same materialized partitions and the index is exactly
    0..n-1 whatever the input.  ``stable=False`` skips that copy: the counts
    come from a separate pass that reads no columns, which matches the numbering
    pass when the input is a deterministic scan (the index then stays dense; for
    other inputs every row still gets one index, but gaps or repeats may occur).
    """
    marked = df.withColumn("_part", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    if stable:
        shared_root(df.sparkSession)
        marked = marked.checkpoint(eager=True)
    counts = marked.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: bounded by the task count, safe to broadcast.
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (marked.join(F.broadcast(offsets), "_part")
                  .withColumn(name, F.col("_offset") + position)
                  .drop("_part", "_mono", "_offset"))


def with_identity(df: DataFrame, name: str, order_by: Sequence[Column | str], seed: int = 1,
                  step: int = 1, partitions: int | None = None) -> DataFrame:
    """Give every row a key seed, seed+step, ... following ``order_by``; equal rows get distinct keys.

    The rows are range-partitioned on the ordering (a sampled, parallel sort),
    sorted within partitions and numbered with ``with_row_index``; the
    checkpoint inside fixes the sampled bounds before rows are counted.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A row hash as the last range key lets rows tied on the ordering spread over
    # partitions; ties may take their keys in any order.
    tiebreak = F.hash(*[F.col(c) for c in df.columns])
    ordered = df.repartitionByRange(n, *cols, tiebreak).sortWithinPartitions(*cols)
    indexed = with_row_index(ordered, "_idx")
    return indexed.select((F.lit(seed) + F.col("_idx") * F.lit(step)).cast("bigint").alias(name),
                          *[c for c in df.columns])
