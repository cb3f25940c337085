"""Maintenance of partitioned and bucketed catalog tables, and row-group health.

Replacements are written to a staging table in the layout of the old one and
published with ``swap_tables``; tables without a layout are kept as file lists
(``quarry.plans.file_table``), which replace single files.  Row groups are classified as:

* open: fewer than ``min_rows`` rows (a small append that maintenance leaves alone);
* closed: at least ``min_rows`` rows but stored uncompressed;
* compressed: everything else.

Deleted rows do not exist in Parquet and are always reported as 0.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.file_table import FileTable
from quarry.plans.files import data_files, row_groups
from quarry.plans.layout import LAYOUT_PROPERTY, layout_of, sibling_table, swap_tables

STATES = ("open", "closed", "compressed")


def _table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    raise ValueError(f"{table} has no location")


def _swap_in(spark: SparkSession, table: str, staging: str, backup: str) -> None:
    """Publish ``staging`` as ``table`` and point both tables' partitions to where their folders are now.

    A rename moves a table's folder, but not every catalog moves its partitions' locations along.
    """
    swap_tables(spark, table, staging, backup)
    for name in (table, backup):
        if any(c.isPartition for c in spark.catalog.listColumns(name)):
            root = _table_location(spark, name).rstrip("/")
            for r in spark.sql(f"SHOW PARTITIONS {name}").collect():
                parts = [p.partition("=") for p in r["partition"].split("/")]
                values = ", ".join("`{}` = '{}'".format(k, unquote(v).replace("\\", "\\\\").replace("'", "\\'")) for k, _, v in parts)
                spark.sql(f"ALTER TABLE {name} PARTITION ({values}) SET LOCATION '{root}/{r['partition']}'")
        spark.catalog.refreshTable(name)


def rebuild(spark: SparkSession, table: str, target_rows: int, order_by: list[str]) -> dict:
    """Rewrite a partitioned or bucketed table into files of up to ``target_rows`` rows sorted by ``order_by``.

    Rows of one partition or bucket meet in one task, and only those that are large are split, so small files
    don't multiply with the number of tasks.  Bucketed tables record the order.  The result is published through
    a staging table and a swap; the previous table is kept under a backup name.
    """
    columns = spark.catalog.listColumns(table)
    partitions, buckets = [c.name for c in columns if c.isPartition], [c.name for c in columns if c.isBucket]
    if not partitions and not buckets:
        raise ValueError(f"{table} has neither partitions nor buckets; keep it as a file table")
    token = uuid.uuid4().hex[:8]
    staging, backup = sibling_table(table, f"rebuild_{token}"), sibling_table(table, f"before_rebuild_{token}")
    about = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    bucket = F.pmod(F.hash(*buckets), F.lit(int(about["Num Buckets"]))) if buckets else F.lit(0)
    rows = spark.table(table).withColumn("_bucket", bucket).hint("rebalance", *partitions, "_bucket").drop("_bucket")
    if not buckets:
        rows = rows.sortWithinPartitions(*partitions, *order_by)
    writer = rows.write.option("maxRecordsPerFile", target_rows).format("parquet")
    if partitions:
        writer = writer.partitionBy(*partitions)
    if buckets:
        writer = writer.bucketBy(int(about["Num Buckets"]), *buckets).sortBy(*order_by)
    writer.saveAsTable(staging)
    spark.sql(f"ALTER TABLE {staging} SET TBLPROPERTIES ('{LAYOUT_PROPERTY}' = '{layout_of(spark, table)}')")
    _swap_in(spark, table, staging, backup)
    return {"backup": backup}


def row_group_health(spark: SparkSession, tables: dict[str, str | FileTable], min_rows: int) -> DataFrame:
    """Per table and its distribution (recorded layout): files, row groups, rows and
    columns, and per state (open, closed, compressed) the count, total, smallest,
    largest and average rows of its row groups; deleted rows are always 0."""
    frames = []
    for name, table in tables.items():
        files, layout = (table.paths(), "heap") if isinstance(table, FileTable) else (data_files(spark, table), layout_of(spark, table))
        frames.append(row_groups(spark, files).withColumn("table_name", F.lit(name)).withColumn("distribution", F.lit(layout)))
    groups = frames[0]
    for f in frames[1:]:
        groups = groups.unionByName(f)
    state = (F.when(F.col("num_rows") < min_rows, F.lit("open"))
              .when(F.upper("codec") == "UNCOMPRESSED", F.lit("closed"))
              .otherwise(F.lit("compressed")))
    groups = groups.withColumn("state", state)
    aggs = [F.count_distinct("file_path").alias("file_count"),
            F.count(F.lit(1)).alias("row_group_count"),
            F.sum("num_rows").alias("total_rows"),
            F.max("column_count").alias("column_count")]
    for s in STATES:
        hit = F.col("state") == s
        rows = F.when(hit, F.col("num_rows"))
        aggs += [F.count_if(hit).alias(f"{s}_row_groups"),
                 F.coalesce(F.sum(rows), F.lit(0)).alias(f"{s}_rows"),
                 F.min(rows).alias(f"{s}_min_rows"),
                 F.max(rows).alias(f"{s}_max_rows"),
                 (F.sum(rows) / F.count(rows)).alias(f"{s}_avg_rows")]
    return (groups.groupBy("table_name", "distribution").agg(*aggs)
                  .withColumn("deleted_rows", F.lit(0).cast("bigint")))
