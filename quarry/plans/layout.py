"""Writing tables with a chosen layout, appending by position and swapping tables.

Layouts:

* ``Hash(key, buckets)``: a bucketed catalog table, so later joins and
  aggregations on the key read it without an exchange.  Rows are first
  hash-partitioned on the same key into the same number of partitions, so each
  write task produces exactly one file per bucket.
* ``RoundRobin(outputs)``: rows spread over exactly ``outputs`` files whose row
  counts differ by at most one, without a key.
* ``Replicate()``: few compact files, which the planner broadcasts while they are small.
* ``Ordered(by)``: range-partitioned and sorted within each file, so min/max
  statistics let range filters skip files and row groups.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.keys import with_row_index

LAYOUT_PROPERTY = "quarry.layout"


@dataclass(frozen=True)
class Hash:
    """Bucketed on ``key``.  Each bucket is written by as many tasks as it needs to keep
    every task near ``rows_per_task`` rows, so a key holding a large share of the rows
    is split over several tasks (and files) instead of overloading one.  With None, adaptive
    execution splits large buckets by their size in bytes: the query runs once, as no rows are
    counted first.  ``partition_by`` names columns whose values get folders of their own."""
    key: str
    buckets: int
    sort_by: tuple[str, ...] = ()
    rows_per_task: int | None = 4_000_000
    partition_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class RoundRobin:
    outputs: int


@dataclass(frozen=True)
class Replicate:
    """A dimension for joins, in few files; the planner broadcasts it while its size in bytes allows."""


@dataclass(frozen=True)
class Ordered:
    by: tuple[str, ...]
    partitions: int | None = None
    max_rows_per_file: int | None = None


@dataclass(frozen=True)
class Heap:
    """No particular layout: rows are written as the plan produces them."""
    options: dict = field(default_factory=dict)


def _spread_evenly(df: DataFrame, outputs: int) -> DataFrame:
    """Slot i mod ``outputs`` for the i-th row; rows are numbered without copying the input
    (balance, not correctness, depends on the numbering)."""
    indexed = with_row_index(df, "_slot_index", stable=False)
    slotted = indexed.withColumn("_slot", F.pmod(F.col("_slot_index"), F.lit(outputs)).cast("int"))
    return slotted.repartitionById(outputs, "_slot").drop("_slot_index", "_slot")


def _bucket_tasks(df: DataFrame, layout: Hash) -> DataFrame:
    """Give each write task the rows of exactly one bucket, with as many tasks per bucket
    as its size needs.

    The bucket of a row is ``pmod(hash(key), buckets)``, the number Spark's
    bucketed writer assigns.  Rows per bucket are counted first (one small
    aggregate over the key column, ``buckets`` rows to the driver); a bucket of
    n rows gets ceil(n / rows_per_task) tasks, and a deterministic hash of the
    whole row picks one of them.  Without ``rows_per_task`` nothing is counted, and small
    buckets can share a task.
    """
    if layout.rows_per_task is None:
        return df.hint("rebalance", layout.buckets, layout.key)
    bucket = F.pmod(F.hash(F.col(layout.key)), F.lit(layout.buckets))
    sizes = {r["b"]: r["n"] for r in df.groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("n")).collect()}
    tasks = [max(1, math.ceil(sizes.get(b, 0) / layout.rows_per_task)) for b in range(layout.buckets)]
    if max(tasks) == 1:
        return df.repartition(layout.buckets, layout.key)
    offsets = [sum(tasks[:b]) for b in range(layout.buckets)]
    spread = F.element_at(F.array(*[F.lit(t) for t in tasks]), bucket + 1)
    first = F.element_at(F.array(*[F.lit(o) for o in offsets]), bucket + 1)
    slot = (first + F.pmod(F.hash(*[F.col(c) for c in df.columns]), spread)).cast("int")
    return df.withColumn("_task", slot).repartitionById(sum(tasks), "_task").drop("_task")


def range_sorted(df: DataFrame, by: list[str], partitions: int) -> DataFrame:
    """Range-partition on ``by`` and sort each partition by it.

    A hash of the whole row is added as a last range key, so rows sharing one
    hot ``by`` value can still be split over several partitions; each partition
    stays sorted on ``by`` alone.
    """
    tiebreak = F.hash(*[F.col(c) for c in df.columns]).alias("_tiebreak")
    spread = df.withColumn("_tiebreak", tiebreak)
    return (spread.repartitionByRange(partitions, *by, "_tiebreak")
                  .sortWithinPartitions(*by).drop("_tiebreak"))


def create_table_as(df: DataFrame, table: str, layout=None, mode: str = "errorifexists",
                    fmt: str = "parquet", label: str | None = None) -> str:
    """Create (or with ``mode='overwrite'`` replace) a catalog table from a query."""
    layout = layout or Heap()
    writer_df = df
    if isinstance(layout, Hash):
        writer_df = _bucket_tasks(df, layout)
        w = writer_df.write.format(fmt).mode(mode).bucketBy(layout.buckets, layout.key)
        if layout.partition_by:
            w = w.partitionBy(*layout.partition_by)
        if layout.sort_by:
            w = w.sortBy(*layout.sort_by)
        w.saveAsTable(table)
        desc = f"hash({layout.key},{layout.buckets})"
    elif isinstance(layout, RoundRobin):
        _spread_evenly(df, layout.outputs).write.format(fmt).mode(mode).saveAsTable(table)
        desc = f"round_robin({layout.outputs})"
    elif isinstance(layout, Replicate):
        df.hint("rebalance").write.format(fmt).mode(mode).saveAsTable(table)
        desc = "replicated"
    elif isinstance(layout, Ordered):
        cols = list(layout.by)
        n = layout.partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        w = range_sorted(df, cols, n).write.format(fmt).mode(mode)
        if layout.max_rows_per_file:
            w = w.option("maxRecordsPerFile", layout.max_rows_per_file)
        w.saveAsTable(table)
        desc = "ordered(" + ",".join(cols) + ")"
    else:
        w = df.write.format(fmt).mode(mode)
        for k, v in layout.options.items():
            w = w.option(k, v)
        w.saveAsTable(table)
        desc = "heap"
    props = f"'{LAYOUT_PROPERTY}' = '{desc}'"
    if label:
        props += f", 'quarry.label' = '{label}'"
    df.sparkSession.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({props})")
    return table


def layout_of(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"SHOW TBLPROPERTIES {table}").collect()
    props = {r["key"]: r["value"] for r in rows}
    return props.get(LAYOUT_PROPERTY, "heap")


def append_by_position(df: DataFrame, table: str) -> None:
    """Append a query's rows to an existing table, matching columns by position."""
    target = df.sparkSession.table(table)
    if len(df.columns) != len(target.columns):
        raise ValueError(f"{table}: expected {len(target.columns)} columns, got {len(df.columns)}")
    df.write.insertInto(table)


def sibling_table(table: str, suffix: str) -> str:
    """A table name in the same database as ``table`` (quoted or not), with ``suffix`` appended."""
    parts = [p.strip("`") for p in re.findall(r"`[^`]+`|[^.]+", table)]
    *database, name = parts
    return ".".join(f"`{p}`" for p in [*database, f"{name}_{suffix}"])


def swap_tables(spark: SparkSession, live: str, replacement: str, backup: str) -> None:
    """Publish ``replacement`` under the ``live`` name, keeping the old table as ``backup``.

    Two renames; views that read ``live`` by name follow it.  If the second
    rename fails, the first is undone so ``live`` still names the old table.
    """
    spark.sql(f"ALTER TABLE {live} RENAME TO {backup}")
    try:
        spark.sql(f"ALTER TABLE {replacement} RENAME TO {live}")
    except Exception:
        spark.sql(f"ALTER TABLE {backup} RENAME TO {live}")
        raise


def reset_tables(spark: SparkSession, database: str, tables: list[str] = (), views: list[str] = ()) -> list[str]:
    """Make a load repeatable: create the namespace, drop the named tables and views if present,
    and return what remains in the namespace."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for v in views:
        spark.sql(f"DROP VIEW IF EXISTS `{database}`.`{v}`")
    for t in tables:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{t}`")
    return [r["tableName"] for r in spark.sql(f"SHOW TABLES IN `{database}`").collect()]


def insert_values(spark: SparkSession, table: str, columns: Sequence[str], rows: Sequence[tuple], identity: str | None = None) -> None:
    """Append literal rows, matched to the table by column name; columns without a value are NULL.

    ``identity`` names a column that gets the largest stored value plus 1, 2, ... in the order of ``rows``.
    """
    columns, rows = list(columns), [tuple(r) for r in rows]
    if identity:
        last = spark.table(table).agg(F.max(identity)).first()[0] or 0
        columns, rows = [*columns, identity], [(*r, last + n) for n, r in enumerate(rows, start=1)]
    schema = spark.table(table).schema
    given = spark.createDataFrame(rows, ", ".join(f"`{c}` {schema[c].dataType.simpleString()}" for c in columns))
    given.select(*[F.col(f.name) if f.name in columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]).write.insertInto(table)
