"""File readers: Parquet globs, positional external tables and numbered text lines."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.layout import sibling_table


def read_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read every Parquet file matching a glob such as ``landing/*.parquet``; the
    schema comes from the files and the codec from each file's own metadata."""
    return spark.read.parquet(pattern)


def external_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet",
                   columns: Sequence[tuple[str, str]] | None = None, bind: str = "name") -> DataFrame:
    """Register a catalog table over files that stay where they are.

    ``bind='name'`` declares the columns (or takes the files' schema) and binds
    them by name.  ``bind='position'`` registers the files under their own
    schema as ``<name>_files`` and publishes ``name`` as a view whose i-th
    declared column is the files' i-th column, cast to the declared type.
    """
    if bind == "name":
        cols = f"({', '.join(f'`{c}` {t}' for c, t in columns)})" if columns else ""
        spark.sql(f"CREATE TABLE {name} {cols} USING {fmt} LOCATION '{location}'")
        return spark.table(name)
    if bind != "position":
        raise ValueError("bind must be 'name' or 'position'")
    raw = sibling_table(name, "files")
    spark.sql(f"CREATE TABLE {raw} USING {fmt} LOCATION '{location}'")
    file_cols = spark.table(raw).columns
    if len(file_cols) < len(columns):
        raise ValueError(f"{location} has {len(file_cols)} columns, {len(columns)} declared")
    select = ", ".join(f"CAST(`{fc}` AS {t}) AS `{c}`" for fc, (c, t) in zip(file_cols, columns))
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {select} FROM {raw}")
    return spark.table(name)


_SCHEME_AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _strip_scheme(path_col):
    return F.regexp_replace(path_col, _SCHEME_AUTHORITY, "")


def relative_name(path_col, root: str):
    """The part of a file URI below ``root`` (a folder given as a path or URI); scheme and
    authority (``file:``, ``hdfs://host:port``) are ignored on both sides."""
    base = "/" + re.sub(_SCHEME_AUTHORITY, "", root.rstrip("/")).lstrip("/")
    plain = F.regexp_replace(_strip_scheme(path_col), r"^/+", "/")
    return F.when(plain.startswith(base + "/"), F.substring(plain, len(base) + 2, 1 << 20)).otherwise(plain)


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Attach 1-based line numbers within each file to a text scan.

    ``lines`` must be a text scan (``spark.read.text`` or a micro-batch of a
    text stream) projected to ``value``, ``file_path`` and ``block_start``
    (from ``_metadata``), with no operator in between that reorders rows.
    Each file split is read in order by one task, so a row's position in its
    split follows from a monotonically increasing id; splits of the same file
    are then offset by the row counts of the splits before them.  Only one
    row per split is aggregated; the lines themselves never shuffle.
    """
    marked = lines.withColumn("_mono", F.monotonically_increasing_id())
    splits = (marked.groupBy("file_path", "block_start")
                    .agg(F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_rows")))
    before = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    return (marked.join(splits.select("file_path", "block_start", "_first", "_offset"),
                        ["file_path", "block_start"])
                  .withColumn("line_number", (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).cast("bigint"))
                  .drop("_mono", "_first", "_offset"))


def read_numbered_lines(spark: SparkSession, paths: str | Sequence[str], root: str | None = None,
                        line_sep: str = "\n") -> DataFrame:
    """Read text files (gzip or plain) as (file_name, line_number, line).

    Lines are split on ``line_sep`` only, so a carriage return before it stays
    in the line for the caller to judge.  ``file_name`` is relative to ``root``
    when given, else the full path.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.option("lineSep", line_sep).text(paths)
    return numbered_text(raw, root)


def numbered_text(raw: DataFrame, root: str | None = None) -> DataFrame:
    """Number the lines of a text scan (batch or micro-batch) within their files."""
    scan = raw.select(F.col("value").alias("line"),
                      F.col("_metadata.file_path").alias("file_path"),
                      F.col("_metadata.file_block_start").alias("block_start"))
    numbered = numbered_lines(scan)
    name = relative_name(F.col("file_path"), root) if root else F.col("file_path")
    return numbered.select(name.alias("file_name"), "line_number", "line")
