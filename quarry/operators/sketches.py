"""Approximate profiles for very large tables.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna summary
behind ``percentile_approx`` are mergeable, so they aggregate map-side and
shuffle one small sketch per group and task, whatever the skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def candidates_as_text(df: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Unpivot candidate columns into (candidate, value) with values compared exactly as text."""
    pairs = F.array(*[F.struct(F.lit(c).alias("candidate"), F.col(c).cast("string").alias("value"))
                      for c in candidates])
    return df.select(F.inline(pairs))


def distinct_estimates(df: DataFrame, candidates: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Per candidate: exact row and NULL counts, estimated distinct non-NULL values."""
    long = candidates_as_text(df, candidates)
    return (long.groupBy("candidate")
                .agg(F.count(F.lit(1)).alias("row_count"),
                     F.count_if(F.col("value").isNull()).alias("null_rows"),
                     F.approx_count_distinct("value", rsd).cast("double").alias("distinct_estimate")))


def quantiles(value: str, probabilities: Sequence[float], accuracy: int = 10000) -> Column:
    """Approximate quantiles of ``value`` as an array, one per probability; the rank of each
    answer is within n / ``accuracy`` of the exact rank."""
    return F.percentile_approx(value, list(probabilities), accuracy)


def frequent_items(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of the non-NULL rows, with their counts.

    Counting is exact: a hash aggregate combines map-side, so one scan and a
    shuffle of at most (distinct keys x tasks) rows find every frequent key.
    """
    keyed = df.filter(F.col(key).isNotNull())
    total = keyed.agg(F.count(F.lit(1))).scalar()
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.filter(F.col("_n") >= total * F.lit(min_share))
