"""Load jobs: bulk copies, checked CSV loads, dimension loads, labelled loads, load-log
reports and table maintenance."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import audit as A
from quarry.ingest import (TRIP_CSV_FIELDS, LoadRefused, copy_into, publish_checked, read_checked_lines,
                           staged_lines)
from quarry.plans.file_table import FileTable
from quarry.plans.layout import Replicate, append_by_position, create_table_as, reset_tables
from quarry.plans.maintenance import row_group_health
from quarry.sources.delimited import Field
from quarry.tables import read_table
from quarry.workspace import Workspace

# Labels of the trip loads summarised by the load report, matched exactly as written.
TRIP_LOAD_LABELS = ["CTAS : Load [stage].[Trip]", "COPY : Load Trip"]
# Label of the compressed-trips load listed file by file.
COMPRESSED_TRIPS_LABEL = "CTAS : Load [stage].[TripsCompressed]"
# Declared columns of the pipe-delimited zone dimension.
ZONE_FIELDS = [Field("geography_id", "bigint", nullable=False),
               Field("zip_code_bkey", "string", max_length=10, nullable=False),
               Field("county", "string", max_length=50), Field("city", "string", max_length=50),
               Field("state", "string", max_length=50), Field("country", "string", max_length=50),
               Field("zip_code", "string", max_length=50)]
PICKUP_ORDER = ["date_id", "pickup_time_id"]

LOAD_SUMMARY_SQL = """
SELECT r.command, r.request_id, r.status, count(DISTINCT w.input_name) AS file_count,
       CAST(sum(w.bytes_processed) // 1024 // 1024 // 1024 AS BIGINT) AS gb_processed
FROM load_request r JOIN load_work w ON r.request_id = w.request_id
WHERE r.label IN ('CTAS : Load [stage].[Trip]', 'COPY : Load Trip')
GROUP BY 1, 2, 3
"""

LOAD_DETAIL_SQL = """
SELECT DISTINCT request_id, step_index, input_name, bytes_processed, start_time
FROM load_work
WHERE request_id IN (SELECT request_id FROM load_request WHERE label = 'CTAS : Load [stage].[TripsCompressed]')
"""

LOAD_FAILURE_SQL = """
WITH r AS (SELECT request_id, status, trim(label) AS label FROM load_request),
q AS (SELECT status, label, count(*) AS requests FROM r GROUP BY 1, 2),
w AS (SELECT r.status, r.label, count(*) AS work_rows, count(DISTINCT w.input_name) AS files,
             sum(w.bytes_processed) AS bytes
      FROM load_work w JOIN r ON w.request_id = r.request_id GROUP BY 1, 2)
SELECT q.status, q.label, q.requests, coalesce(w.work_rows, 0) AS work_rows, coalesce(w.files, 0) AS files,
       CAST(coalesce(w.bytes, 0) AS BIGINT) AS bytes
FROM q LEFT JOIN w ON q.status = w.status AND q.label IS NOT DISTINCT FROM w.label
"""


LOAD_DURATION_SQL = """
SELECT status, trim(label) AS label, count(end_time) AS finished, count(*) FILTER (WHERE end_time IS NULL) AS running,
       avg(epoch_us(end_time) - epoch_us(submit_time)) / 1e6 AS avg_seconds,
       max(epoch_us(end_time) - epoch_us(submit_time)) / 1e6 AS max_seconds
FROM load_request GROUP BY 1, 2
"""


def load_duration_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long loads take per status and label, to spot slow or stuck loads."""
    return A.load_durations(read_table(spark, data_dir, "load_request"))


def load_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and whole gigabytes read per trip load command, largest loads first."""
    return A.load_summary(read_table(spark, data_dir, "load_request"), read_table(spark, data_dir, "load_work"),
                          TRIP_LOAD_LABELS)


def load_detail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct per-file work of the compressed-trips load, in start-time order."""
    return A.load_detail(read_table(spark, data_dir, "load_request"), read_table(spark, data_dir, "load_work"),
                         COMPRESSED_TRIPS_LABEL)


def load_failure_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, work rows, files and bytes per request status and label, to find failed or stuck loads."""
    return A.load_failures(read_table(spark, data_dir, "load_request"), read_table(spark, data_dir, "load_work"))


def taxi_star_copy_load(spark: SparkSession, file_sets: Sequence[tuple[str, str, str]],
                        schemas: dict[str, str], database: str | None = None) -> DataFrame:
    """Bulk-append delimited file sets into typed star-schema tables and verify their counts.

    ``file_sets`` holds (table, path, separator); ``schemas`` the declared DDL
    column list of each table.  The staging namespace is reset first (tables
    dropped if present), so a rerun leaves one copy.
    """
    ws = Workspace(spark, "taxi_star_copy") if database is None else None
    db = database or ws.database
    reset_tables(spark, db, tables=[t for t, _, _ in file_sets])
    counts = []
    for table, path, sep in file_sets:
        qualified = f"`{db}`.`{table}`"
        spark.sql(f"CREATE TABLE {qualified} ({schemas[table]}) USING parquet")
        copy_into(spark, qualified, path, sep=sep)
        counts.append(spark.table(qualified).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(table).alias("table_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _stage_lines(spark: SparkSession, lines, fields, ws: Workspace, name: str) -> str:
    """Parse and validate every line in one pass and write them once, partitioned by acceptance."""
    table = ws.table(name)
    staged_lines(lines, fields).write.partitionBy("accepted").format("parquet").saveAsTable(table)
    return table


def _accepted_counts(spark: SparkSession, staged: str) -> tuple[int, int]:
    row = spark.table(staged).agg(F.count_if(F.col("accepted")).alias("good"),
                                  F.count_if(~F.col("accepted")).alias("bad")).first()
    return row["good"], row["bad"]


def trip_csv_gzip_load(spark: SparkSession, landing: str, pattern: str = "*.csv.gz") -> DataFrame:
    """Load gzip CSV trip exports: valid lines become the typed trips table, invalid lines are
    quarantined with file name, line number and reasons; then count and preview the table.

    The lines are read, checked and written once (partitioned by acceptance); the typed
    table and the quarantine are views that read only their partition.
    """
    ws = Workspace(spark, "trip_csv_load")
    checked = read_checked_lines(spark, landing, TRIP_CSV_FIELDS, ",", pattern)
    staged = _stage_lines(spark, checked, TRIP_CSV_FIELDS, ws, "trips_checked")
    publish_checked(spark, staged, TRIP_CSV_FIELDS, ws.table("trips"), ws.table("trips_quarantine"))
    loaded = ws.read("trips")
    loaded.agg(F.count(F.lit(1)).alias("row_count")).write.format("parquet").saveAsTable(ws.table("trips_load_check"))
    loaded.limit(10).write.format("parquet").saveAsTable(ws.table("trips_preview"))
    return loaded


def load_reject_threshold(spark: SparkSession, landing: str, max_rejects: int = 0,
                          pattern: str = "*.csv.gz") -> DataFrame:
    """Count good and rejected data lines; publish every good row only when the rejects are
    within ``max_rejects``.  A refused load drops its own staged lines, leaving nothing."""
    ws = Workspace(spark, "trip_csv_reject_limit")
    checked = read_checked_lines(spark, landing, TRIP_CSV_FIELDS, ",", pattern)
    staged = _stage_lines(spark, checked, TRIP_CSV_FIELDS, ws, "trips_checked")
    good, bad = _accepted_counts(spark, staged)
    loaded = bad <= max_rejects
    if loaded:
        publish_checked(spark, staged, TRIP_CSV_FIELDS, ws.table("trips"), ws.table("trips_quarantine"))
    else:
        spark.sql(f"DROP TABLE {staged}")
    return spark.createDataFrame([(good, bad, loaded)], "good_rows bigint, rejected_rows bigint, loaded boolean")


def dimension_pipe_load(spark: SparkSession, path: str, max_rejects: int = 0) -> DataFrame:
    """Load the pipe-delimited zone dimension with declared types and lengths into a
    replicated table; any reject beyond ``max_rejects`` fails the load and writes nothing."""
    ws = Workspace(spark, "zone_dimension_load")
    checked = read_checked_lines(spark, path, ZONE_FIELDS, "|", skip_header=False)
    staged = _stage_lines(spark, checked, ZONE_FIELDS, ws, "geography_checked")
    good, bad = _accepted_counts(spark, staged)
    if bad > max_rejects:
        spark.sql(f"DROP TABLE {staged}")
        raise LoadRefused(f"{bad} rejected lines, {max_rejects} allowed")
    accepted = spark.table(staged).filter(F.col("accepted")).select(*[f.name for f in ZONE_FIELDS])
    create_table_as(accepted, ws.table("geography"), Replicate())
    spark.sql(f"DROP TABLE {staged}")
    table = ws.read("geography")
    if table.count() != good:
        raise LoadRefused("loaded row count differs from the file's valid lines")
    return table


@dataclass(frozen=True)
class LabelledLoad:
    """Delimited text files below ``root`` whose names match ``pattern``, to load under ``label`` into a table with ``fields``."""
    label: str
    root: str
    fields: Sequence[Field]
    pattern: str = "*"
    sep: str = ","
    skip_header: bool = False

    @property
    def table(self) -> str:
        """The name of the typed table: the label in lower case, other characters as one underscore."""
        return re.sub("[^a-z0-9]+", "_", self.label.lower()).strip("_")


def labelled_copy_load(spark: SparkSession, loads: Sequence[LabelledLoad], max_rejects: int = 0, ws: Workspace | None = None) -> DataFrame:
    """Append each load's files to its typed table, unless more than ``max_rejects`` of its lines are rejected.

    A refused load writes nothing.  Every load leaves a row in the table ``load_audit``; the result has the newest
    one of each label, so a load that is repeated appends again but reports the same.
    """
    ws = ws or Workspace(spark, "labelled_copy")
    audit = ws.table("load_audit")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {audit} (label string, good_rows bigint, rejected_rows bigint, loaded boolean, loaded_rows bigint, "
              "loaded_at timestamp) USING parquet")
    for load in loads:
        target, columns = ws.table(load.table), [f.name for f in load.fields]
        staged = _stage_lines(spark, read_checked_lines(spark, load.root, load.fields, load.sep, load.pattern, load.skip_header), load.fields, ws,
                              f"staged_{uuid.uuid4().hex}")
        good, bad = _accepted_counts(spark, staged)
        accepted = spark.table(staged).where("accepted").select(*columns)
        if not spark.catalog.tableExists(target.replace("`", "")):
            accepted.limit(0).write.format("parquet").saveAsTable(target)
        if bad <= max_rejects:
            append_by_position(accepted, target)
        spark.sql(f"DROP TABLE {staged}")
        entry = spark.createDataFrame([(load.label, good, bad, bad <= max_rejects, good if bad <= max_rejects else 0)],
                                      "label string, good_rows bigint, rejected_rows bigint, loaded boolean, loaded_rows bigint")
        append_by_position(entry.withColumn("loaded_at", F.current_timestamp()), audit)
    newest = F.max_by(F.struct("good_rows", "rejected_rows", "loaded", "loaded_rows"), "loaded_at").alias("newest")
    return spark.table(audit).groupBy("label").agg(newest).select("label", "newest.*")


def load_audit_by_label(spark: SparkSession, loads: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """Run labelled loads of landed Parquet files into one table and report files and rows per label."""
    ws = Workspace(spark, "labelled_loads")
    first_files = loads[0][1]
    sample = spark.read.parquet(*first_files)
    # partitioned by label, so each load's audit reads only its own rows
    (sample.limit(0).withColumn("source_file", F.lit("")).withColumn("load_label", F.lit(""))
           .write.partitionBy("load_label").format("parquet").saveAsTable(ws.table("status_loaded")))
    spark.sql(f"CREATE TABLE {ws.table('load_audit')} (load_label string, source_file string, row_count bigint) USING parquet")
    for label, files in loads:
        A.labelled_load(spark, files, ws.table("status_loaded"), label, ws.table("load_audit"))
    return A.audit_by_label(ws.read("load_audit"))


def trip_table_compaction(table: FileTable, min_rows: int, target_rows: int) -> DataFrame:
    """Compact the stored trip table (files below ``min_rows`` stay open and untouched)."""
    table.compact(min_rows, target_rows)
    return table.read()


def trip_table_rebuild(table: FileTable, target_rows: int) -> DataFrame:
    """Rebuild the stored trip table into sorted files of ``target_rows`` rows."""
    table.rebuild(target_rows, PICKUP_ORDER)
    return table.read()


def trip_row_group_health(table: FileTable, min_rows: int, target_rows: int) -> DataFrame:
    """Row-group health of the stored trip table before and after compaction and rebuild."""
    phases = []
    for phase, change in (("before", lambda: None), ("after_compaction", lambda: table.compact(min_rows, target_rows)),
                          ("after_rebuild", lambda: table.rebuild(target_rows, PICKUP_ORDER))):
        change()
        phases.append(row_group_health(table.spark, {"trip": table}, min_rows).select(F.lit(phase).alias("phase"), "*"))
    return reduce(DataFrame.unionByName, phases)


def load_duration_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th percentile duration of finished requests per label, for alerts on slow loads."""
    return A.load_duration_quantiles(read_table(spark, data_dir, "load_request"))
