"""Stored summary tables: build once, refresh by rebuilding and swapping, answer reports."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.layout import create_table_as, sibling_table, swap_tables
from quarry.workspace import shared_root


def materialize(df: DataFrame, table: str, layout) -> str:
    """Store a summary query as a table with the given layout.

    The query runs once: its result, not its input, is read again to size the layout.
    """
    shared_root(df.sparkSession)
    return create_table_as(df.checkpoint(), table, layout)


APPLIED = "quarry.applied_batches"


def applied_batches(spark: SparkSession, table: str) -> list[str]:
    """Ids of the batches that the summary already holds."""
    found = [r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect() if r["key"] == APPLIED]
    return json.loads(found[0]) if found else []


def refresh(spark: SparkSession, table: str, definition: DataFrame, layout, applied: list[str] | None = None) -> None:
    """Rebuild the summary into a staging table and swap it in.

    The previous summary is kept under a backup name (for recovery; operators
    drop old backups); a failed rebuild leaves the live summary untouched.
    """
    token = uuid.uuid4().hex[:8]
    staging, backup = sibling_table(table, f"staging_{token}"), sibling_table(table, f"backup_{token}")
    materialize(definition, staging, layout)
    if applied:
        spark.sql(f"ALTER TABLE {staging} SET TBLPROPERTIES ('{APPLIED}' = '{json.dumps(applied)}')")
    swap_tables(spark, table, staging, backup)


def refresh_additive(spark: SparkSession, table: str, delta: DataFrame, keys: list[str], measures: list[str],
                     layout, batch_id: str) -> None:
    """Refresh a summary of additive measures (counts, sums) after rows were appended.

    The new summary is the old one plus the appended rows' own summary, summed
    per key: exact, and it reads only the appended batch, not the whole fact.
    It is built into staging and swapped in like a full rebuild.  The ids of applied batches
    are swapped in with it, so a batch that is refreshed again changes nothing.
    """
    from pyspark.sql import functions as F

    applied = applied_batches(spark, table)
    if batch_id in applied:
        return
    current = spark.table(table).select(*keys, *measures)
    merged = (current.unionByName(delta.select(*keys, *measures))
                     .groupBy(*keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in measures]))
    refresh(spark, table, merged, layout, [*applied, batch_id])
