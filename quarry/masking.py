"""Publishing masked projections of sensitive tables.

A policy maps column names to masks.  The masked projection keeps every row,
every column name and type; NULL stays NULL.  It is published as a view over
the stored table, so masks apply when the data is read and the stored values
never change.  Masking is not access control: readers of the underlying files
still see the originals.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from quarry.functions.masks import DEFAULT_TEXT_MASK, EMAIL_MASK_SUFFIX


@dataclass(frozen=True)
class MaskPolicy:
    """Column -> mask: ``default`` (whole text hidden), ``email`` (first character kept) or
    ``random(low, high)`` (a number drawn per row, both bounds included)."""
    masks: dict = field(default_factory=dict)

    def without(self, column: str) -> "MaskPolicy":
        return MaskPolicy({c: m for c, m in self.masks.items() if c != column})


def _mask_sql(column: str, mask, data_type: str) -> str:
    c = f"`{column}`"
    if mask == "default":
        return f"CASE WHEN {c} IS NOT NULL THEN '{DEFAULT_TEXT_MASK}' END"
    if mask == "email":
        return f"concat(substring({c}, 1, 1), '{EMAIL_MASK_SUFFIX}')"
    if isinstance(mask, tuple) and mask[0] == "random":
        low, high = mask[1], mask[2]
        return f"CASE WHEN {c} IS NOT NULL THEN CAST({low} + floor(rand() * {high - low + 1}) AS {data_type}) END"
    raise ValueError(f"unknown mask {mask!r}")


def masked_select(spark: SparkSession, table: str, policy: MaskPolicy) -> str:
    """SQL selecting every column of ``table`` with the policy's masks applied."""
    fields = spark.table(table).schema.fields
    cols = []
    for f in fields:
        if f.name in policy.masks:
            cols.append(f"{_mask_sql(f.name, policy.masks[f.name], f.dataType.simpleString())} AS `{f.name}`")
        else:
            cols.append(f"`{f.name}`")
    return f"SELECT {', '.join(cols)} FROM {table}"


def publish_masked(spark: SparkSession, table: str, view: str, policy: MaskPolicy) -> DataFrame:
    """Create or replace the view restricted readers query."""
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {masked_select(spark, table, policy)}")
    return spark.table(view)


def apply_masks(df: DataFrame, policy: MaskPolicy) -> DataFrame:
    """The masked projection of a DataFrame, for publishing as a table."""
    exprs = []
    for f in df.schema.fields:
        if f.name in policy.masks:
            exprs.append(f"{_mask_sql(f.name, policy.masks[f.name], f.dataType.simpleString())} AS `{f.name}`")
        else:
            exprs.append(f"`{f.name}`")
    return df.selectExpr(*exprs)
