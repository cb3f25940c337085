"""Ranking and snapshot selection.

Ties are always kept: ``rank`` (1 + the number of rows ahead), never
``row_number``, and snapshot rules keep every row of the chosen snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
                name: str = "rank") -> DataFrame:
    """Add ``rank`` = 1 + the number of rows of the same partition that sort ahead."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(name, F.rank().over(w).cast("int"))


def top_n_per_group(counts: DataFrame, group: str, measure: str, n: int = 3,
                    more_than: int | None = None) -> DataFrame:
    """Keep the items ranked at most ``n`` by ``measure`` (descending) within ``group``.

    Only items above ``more_than`` are kept.  The threshold is applied before
    ranking, which gives the same rows (an item above the threshold is only ever
    ranked behind items that are above it too) and shrinks the window input.
    Spark plans ``rank() <= n`` as a per-group limit ahead of the window shuffle.
    """
    if more_than is not None:
        counts = counts.filter(F.col(measure) > F.lit(more_than))
    ranked = rank_within(counts, [group], [F.col(measure).desc()])
    return ranked.filter(F.col("rank") <= F.lit(n))


def latest_snapshot(df: DataFrame, ts: str) -> DataFrame:
    """Every row whose ``ts`` equals the newest ``ts`` of the whole table.

    The newest time is a scalar subquery (one partial/final max), so the table
    is never funnelled through a single-partition window.
    """
    newest = df.agg(F.max(ts)).scalar()
    return df.filter(F.col(ts) == newest)


def first_extraction(df: DataFrame, snapshot: str, extracted: str) -> DataFrame:
    """Per snapshot, every row of its earliest extraction; later repeat polls are dropped.

    The earliest extraction per snapshot is a small aggregate (one row per
    snapshot) that the planner can broadcast, so the polls themselves are not
    shuffled.  NULL snapshot times form a group of their own.
    """
    firsts = (df.groupBy(F.col(snapshot).alias("_snap"))
                .agg(F.min(extracted).alias("_first")))
    cond = (F.col(snapshot).eqNullSafe(F.col("_snap"))) & (F.col(extracted) == F.col("_first"))
    return df.join(firsts, cond, "left_semi")
