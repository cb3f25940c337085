"""Distribution and key profiling for choosing how to lay out a large table.

The distribution of a row under a candidate key is the key's value modulo the
distribution count (non-negative remainder; NULL goes to distribution 0).
All candidates are profiled in one scan: the candidate columns are unpivoted
into (candidate, value) pairs inside the scan stage and combined map-side, so
a hot value costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.sketches import candidates_as_text


def distribution_of(key: str, n: int):
    return F.coalesce(F.pmod(F.col(key), F.lit(n)), F.lit(0)).cast("int")


def distribution_sizes(df: DataFrame, key: str, n: int) -> DataFrame:
    """Rows per distribution 0..n-1 of ``key``, empty distributions included as 0."""
    spark = df.sparkSession
    counts = df.groupBy(distribution_of(key, n).alias("distribution_id")).agg(F.count(F.lit(1)).alias("_rows"))
    grid = spark.range(n).select(F.col("id").cast("int").alias("distribution_id"))
    return (grid.join(counts, "distribution_id", "left")
                .select("distribution_id", F.coalesce("_rows", F.lit(0)).cast("bigint").alias("row_count")))


def skew_report(df: DataFrame, candidates: Sequence[str], n: int) -> DataFrame:
    """Per candidate key: total, largest and smallest distribution and
    skew_percent = (max - min) / total x 100 (NULL for an empty table)."""
    spark = df.sparkSession
    pairs = F.array(*[F.struct(F.lit(c).alias("candidate"), distribution_of(c, n).alias("distribution_id"))
                      for c in candidates])
    counts = (df.select(F.inline(pairs)).groupBy("candidate", "distribution_id")
                .agg(F.count(F.lit(1)).alias("_rows")))
    names = F.array(*[F.lit(c) for c in candidates])
    grid = spark.range(len(candidates) * n).select(
        F.element_at(names, (F.col("id") / n).cast("int") + 1).alias("candidate"),
        (F.col("id") % n).cast("int").alias("distribution_id"))
    sizes = grid.join(counts, ["candidate", "distribution_id"], "left") \
                .withColumn("_rows", F.coalesce("_rows", F.lit(0)).cast("bigint"))
    out = sizes.groupBy("candidate").agg(F.sum("_rows").cast("bigint").alias("total_rows"),
                                         F.max("_rows").alias("max_rows"), F.min("_rows").alias("min_rows"))
    return out.withColumn("skew_percent",
                          F.try_divide((F.col("max_rows") - F.col("min_rows")).cast("double") * 100,
                                       F.col("total_rows").cast("double")))


def key_profile(df: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Per candidate key compared as text: rows, distinct values, NULL rows and share,
    and the most frequent value (ties to the smaller text) with its count and share."""
    long = candidates_as_text(df, candidates)
    per_value = long.groupBy("candidate", "value").agg(F.count(F.lit(1)).alias("_n"))
    present = F.col("value").isNotNull()
    top = F.min(F.when(present, F.struct((-F.col("_n")).alias("neg"), F.col("value").alias("v"))))
    prof = per_value.groupBy("candidate").agg(
        F.sum("_n").cast("bigint").alias("row_count"),
        F.count_if(present).alias("distinct_values"),
        F.coalesce(F.sum(F.when(~present, F.col("_n"))), F.lit(0)).cast("bigint").alias("null_rows"),
        top.alias("_top"))
    return prof.select(
        "candidate", "row_count", "distinct_values", "null_rows",
        F.try_divide(F.col("null_rows").cast("double"), F.col("row_count").cast("double")).alias("null_share"),
        F.col("_top.v").alias("top_value"),
        (-F.col("_top.neg")).cast("bigint").alias("top_rows"),
        F.try_divide((-F.col("_top.neg")).cast("double"), F.col("row_count").cast("double")).alias("top_share"))
