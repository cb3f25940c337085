"""Counting the pairs of an equi-join per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_counts(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per non-NULL key (NULL keys never match in an inner join)."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def pair_counts(left: DataFrame, right: DataFrame, key: str, name: str = "pair_count") -> DataFrame:
    """Number of matching row pairs per key of an inner equi-join, without emitting the pairs.

    Each side is reduced to one row per key first (map-side partial
    aggregation), so a hot key costs one row per task instead of the square of
    its size.
    """
    a = key_counts(left, key, "_a")
    b = key_counts(right, key, "_b")
    return a.join(b, key).select(key, (F.col("_a") * F.col("_b")).alias(name))
