"""Loading landed text files into typed tables.

Two loaders:

* ``copy_into``: append delimited files to an existing table by position,
  with the table's own schema (bulk path, no per-line bookkeeping).
* ``load_checked_lines``: read every line with its file name and line number,
  validate each field, and split valid rows from rejected lines with their
  reasons, so a load can quarantine bad lines or refuse itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.delimited import Field, parse_lines
from quarry.sources.files import numbered_text

# Columns of the gzip CSV trip exports, as named in their header line.
TRIP_CSV_FIELDS = [
    Field("VendorID", "string", max_length=10),
    Field("tpep_pickup_datetime", "timestamp7"),
    Field("tpep_dropoff_datetime", "timestamp7"),
    Field("passenger_count", "int"),
    Field("trip_distance", "double"),
    Field("RateCodeID", "int"),
    Field("store_and_fwd_flag", "string", max_length=3),
    Field("PULocationID", "int"),
    Field("DOLocationID", "int"),
    Field("payment_type", "int"),
    Field("fare_amount", "decimal(19,4)"),
    Field("extra", "decimal(19,4)"),
    Field("mta_tax", "decimal(19,4)"),
    Field("tip_amount", "decimal(19,4)"),
    Field("tolls_amount", "decimal(19,4)"),
    Field("improvement_surcharge", "decimal(19,4)"),
    Field("total_amount", "decimal(19,4)"),
]
TRIP_CSV_COLUMNS = [f.name for f in TRIP_CSV_FIELDS]


def copy_into(spark: SparkSession, table: str, path: str | Sequence[str], sep: str = ",",
              line_sep: str = "\n") -> None:
    """Append unquoted delimited files (gzip detected from the file suffix) to ``table`` by
    position, reading them with the table's schema; empty fields load as NULL.  A value of another
    type, a short line or a long line fails the load, and nothing is written."""
    schema = spark.table(table).schema
    paths = [path] if isinstance(path, str) else list(path)
    df = (spark.read.schema(schema).option("sep", sep).option("quote", "").option("header", "false")
               .option("lineSep", line_sep).option("mode", "FAILFAST").csv(paths))
    df.write.insertInto(table)


def checked_lines(lines: DataFrame, fields: Sequence[Field], sep: str, skip_header: bool) -> DataFrame:
    """Validate numbered lines (file_name, line_number, line): drop one trailing carriage
    return, skip header lines and empty lines, and parse the rest."""
    body = lines.withColumn("line", F.regexp_replace("line", "\r$", ""))
    if skip_header:
        body = body.filter(F.col("line_number") > 1)
    body = body.filter(F.col("line") != "")
    return parse_lines(body, "line", fields, sep, keep=("file_name", "line_number"))


def read_checked_lines(spark: SparkSession, root: str, fields: Sequence[Field], sep: str,
                       pattern: str = "*", skip_header: bool = True) -> DataFrame:
    """Read the text files (gzip or plain) below ``root`` whose names match ``pattern`` and
    validate every line; ``file_name`` is the path below ``root``.  See ``checked_lines``."""
    raw = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
                .option("lineSep", "\n").text(root))
    return checked_lines(numbered_text(raw, root), fields, sep, skip_header)


class LoadRefused(RuntimeError):
    """Raised when a load has more rejected lines than allowed; nothing is written."""


def staged_lines(checked: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """One row per checked line for a single staged write, partitioned by ``accepted``:
    typed values for every line, the raw text and reasons only for rejected ones."""
    ok = F.size("violations") == 0
    return checked.select(*[f.name for f in fields], "file_name", "line_number",
                          F.when(~ok, F.col("_line")).alias("line"), "violations", ok.alias("accepted"))


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return next(r["data_type"] for r in rows if r["col_name"] == "Location")


def table_over_partition(spark: SparkSession, table: str, staged_table: str, partition: str,
                         columns: Sequence[str]) -> None:
    """Register ``table`` over one partition folder of ``staged_table`` (such as
    ``accepted=true``), declared with ``columns`` only: a real table, no rewrite."""
    types = {f.name: f.dataType.simpleString() for f in spark.table(staged_table).schema.fields}
    declared = ", ".join(f"`{c}` {types[c]}" for c in columns)
    location = table_location(spark, staged_table).rstrip("/") + "/" + partition
    spark.sql(f"CREATE TABLE {table} ({declared}) USING parquet LOCATION '{location}'")


def publish_checked(spark: SparkSession, staged_table: str, fields: Sequence[Field], typed_table: str,
                    quarantine_view: str) -> None:
    """Publish the staged lines: the typed table is a catalog table over the accepted
    partition's folder (declared with the typed columns only, so nothing is rewritten);
    the quarantine is a view of the rejected lines with file name, line number and reasons."""
    table_over_partition(spark, typed_table, staged_table, "accepted=true", [f.name for f in fields])
    spark.sql(f"CREATE OR REPLACE VIEW {quarantine_view} AS SELECT file_name, line_number, line, violations "
              f"FROM {staged_table} WHERE NOT accepted")
