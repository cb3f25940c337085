"""Parquet tables kept as lists of files, for changes that touch few rows.

A table is a folder with ``data`` (files that are never changed) and ``versions`` (for each version, the files that
make up the table).  A change finds the files that hold affected rows, writes these files' rows anew and publishes
a version that names the new files in place of the old ones.  All other files stay as they are, readers see one
version or the next, and older versions stay readable.  One writer at a time may change a table.
"""

from __future__ import annotations

import heapq
import math
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.files import row_groups
from quarry.workspace import Workspace

FILE = "_file"  # column that names the file of a row
RANGES_PER_FILE = 8  # ranges of the order that a rebuild stores per file of the table


def _even_groups(rows: dict[str, int], groups: int) -> list[tuple[int, list[str]]]:
    """Deal files into groups of about equal rows, the largest files first; returns each group's rows and files."""
    heap: list[tuple[int, list[str]]] = [(0, []) for _ in range(groups)]
    for name in sorted(rows, key=lambda n: (-rows[n], n)):
        total, names = heap[0]
        heapq.heapreplace(heap, (total + rows[name], [*names, name]))
    return [g for g in heap if g[1]]


class FileTable:
    """A stored table at ``root``; ``version`` is the newest unless given."""

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        if version is None:
            version = spark.read.parquet(f"{self.root}/versions").agg(F.max("version")).first()[0]
        self.version = version
        self._names = [r["file"] for r in spark.read.parquet(f"{self.root}/versions/version={version}").collect()]

    @classmethod
    def create(cls, df: DataFrame, root: str) -> FileTable:
        """Store ``df``, in the partitions it has, as the first version."""
        table = cls.__new__(cls)
        table.spark, table.root, table.version, table._names = df.sparkSession, root.rstrip("/"), 0, []
        table._publish([], table._written(df))
        return table

    def files(self) -> list[str]:
        """The names of the files that make up the table."""
        return list(self._names)

    def paths(self, names: Iterable[str] | None = None) -> list[str]:
        return [f"{self.root}/data/{name}" for name in (self._names if names is None else names)]

    def read(self, names: Iterable[str] | None = None) -> DataFrame:
        """The rows of the table, or of some of its files."""
        schema = self.spark.read.parquet(self.paths()[0]).schema
        paths = self.paths(names)
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read_with_files(self) -> DataFrame:
        """The rows of the table with the name of their file as ``_file``."""
        return self.read().withColumn(FILE, F.regexp_extract("_metadata.file_path", "[^/]+/[^/]+$", 0))

    def _written(self, df: DataFrame, max_rows: int = 0) -> list[str]:
        token = uuid.uuid4().hex
        df.write.options(maxRecordsPerFile=max_rows, compression="zstd").parquet(f"{self.root}/data/{token}")
        return ["/".join(f.rsplit("/", 2)[1:]) for f in self.spark.read.parquet(f"{self.root}/data/{token}").inputFiles()]

    def _written_each(self, parts: list[DataFrame], max_rows: int) -> list[str]:
        """Write every part by a task of its own, side by side."""
        with ThreadPoolExecutor(min(len(parts), self.spark.sparkContext.defaultParallelism)) as pool:
            # Every job needs its own copy of the caller's job settings.
            jobs = [pool.submit(inheritable_thread_target(self.spark)(self._written), df, max_rows) for df in parts]
            return [name for job in jobs for name in job.result()]

    def _publish(self, replaced: list[str], added: list[str]) -> None:
        gone = set(replaced)
        names = [n for n in self._names if n not in gone] + added
        version = self.version + 1
        self.spark.createDataFrame([(n,) for n in names], "file string").coalesce(1).write.parquet(f"{self.root}/versions/version={version}")
        self.version, self._names = version, names

    def replace(self, names: list[str], rows: DataFrame, max_rows: int = 0) -> None:
        """Publish a version with ``rows`` in place of the files ``names``; without names the rows are appended."""
        self._publish(names, self._written(rows, max_rows))

    def update(self, where: Column, values: dict[str, Column], matches: DataFrame | None = None, on: dict[str, Column] | None = None) -> int:
        """Set ``values`` in the rows that meet ``where`` and, if given, whose ``on`` values are a row of ``matches``.

        ``on`` maps the columns of ``matches`` to expressions over the table.  Only files with such rows are written anew;
        without any, no version is published.  Returns the number of changed rows.
        """
        def marked(rows: DataFrame) -> DataFrame:
            if matches is None:
                return rows.withColumn("_hit", F.coalesce(where, F.lit(False)))
            keys = matches.select(*[F.col(c).alias(f"_{c}") for c in on]).distinct().withColumn("_match", F.lit(True))
            same = [value == F.col(f"_{c}") for c, value in on.items()]
            hit = F.coalesce(where & F.col("_match"), F.lit(False))
            return rows.join(keys, same, "left").withColumn("_hit", hit).drop(*keys.columns)

        found = marked(self.read_with_files()).where("_hit").groupBy(FILE).agg(F.count("*").alias("rows")).collect()
        if found:
            names = [r[FILE] for r in found]
            new = marked(self.read(names))
            columns = [F.when(F.col("_hit"), values[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c) for c in new.columns if c != "_hit"]
            self.replace(names, new.select(*columns))
        return sum(r["rows"] for r in found)

    def compact(self, min_rows: int, target_rows: int) -> dict[str, int]:
        """Merge files of ``min_rows`` to ``target_rows`` rows into files of up to ``target_rows``; smaller and full ones stay.

        Whole files are merged where they fit, so each new file's task reads only their compressed columns and no row is shuffled.
        """
        sizes = row_groups(self.spark, self.paths()).groupBy("file_path").agg(F.sum("num_rows").alias("rows"))
        merge = {"/".join(r["file_path"].rsplit("/", 2)[1:]): r["rows"] for r in sizes.collect() if min_rows <= r["rows"] < target_rows}
        if len(merge) < 2:
            return {"merged_files": 0, "kept_files": len(self._names)}
        kept = len(self._names) - len(merge)
        # Groups differ by some rows; a tenth of room keeps the row limit from cutting off tiny files.
        parts = max(1, math.ceil(sum(merge.values()) / (0.9 * target_rows)))
        groups = _even_groups(merge, parts)
        if max(rows for rows, _ in groups) <= target_rows:
            added = self._written_each([self.read(names).coalesce(1) for _, names in groups], target_rows)
        else:
            added = self._written(self.read(merge).repartition(parts), target_rows)
        self._publish(list(merge), added)
        return {"merged_files": len(merge), "kept_files": kept}

    def rebuild(self, target_rows: int, order_by: list[str]) -> dict[str, int]:
        """Write the whole table anew, sorted by ``order_by`` over its files of ``target_rows`` rows.

        The rows are first stored in many short ranges of the order.  The task of a file then reads its ranges' compressed
        columns, about half of what the same rows take in a shuffle.
        """
        rows = self.read()
        total = rows.count()
        parts = max(1, math.ceil(total / target_rows))
        # The hash splits rows that share one value of ``order_by``.
        ranges = rows.repartitionByRange(parts * RANGES_PER_FILE, *order_by, F.hash(*rows.columns)).withColumn("_range", F.spark_partition_id())
        staged = Workspace(self.spark, "rebuild").table("ranges")
        ranges.write.partitionBy("_range").option("compression", "zstd").format("parquet").saveAsTable(staged)
        stored, files, before = self.spark.table(staged), [[] for _ in range(parts)], 0
        for r in stored.groupBy("_range").agg(F.count("*").alias("rows")).orderBy("_range").collect():
            files[int((before + r["rows"] / 2) * parts / total)].append(r["_range"])
            before += r["rows"]
        sorted_files = [stored.where(F.col("_range").between(f[0], f[-1])).drop("_range").coalesce(1).sortWithinPartitions(*order_by)
                        for f in files if f]
        added = self._written_each(sorted_files or [rows.coalesce(1)], target_rows)
        self._publish(self.files(), added)
        self.spark.sql(f"DROP TABLE {staged}")
        return {"rows": total, "write_tasks": parts}
