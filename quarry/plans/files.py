"""File-level facts about stored tables, read from Parquet footers on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import ship_quarry
from quarry.storage import arrow_filesystem

ROW_GROUP_SCHEMA = ("file_path string, row_group int, num_rows bigint, uncompressed_bytes bigint, "
                    "compressed_bytes bigint, codec string, column_count int")


def _read_footers(batches):
    import pandas as pd
    import pyarrow.parquet as pq

    cols = ["file_path", "row_group", "num_rows", "uncompressed_bytes", "compressed_bytes",
            "codec", "column_count"]
    for pdf in batches:
        out = []
        for path in pdf["file_path"]:
            filesystem, inner = arrow_filesystem(path)
            with filesystem.open_input_file(inner) as handle:
                meta = pq.ParquetFile(handle).metadata
            for i in range(meta.num_row_groups):
                rg = meta.row_group(i)
                compressed = sum(rg.column(j).total_compressed_size for j in range(rg.num_columns))
                codec = rg.column(0).compression if rg.num_columns else "UNCOMPRESSED"
                out.append((path, i, rg.num_rows, rg.total_byte_size, compressed, codec, meta.num_columns))
        yield pd.DataFrame(out, columns=cols)


def data_files(spark: SparkSession, table: str) -> list[str]:
    """The data files of a table (the same listing Spark plans a scan from)."""
    return sorted(spark.table(table).inputFiles())


def row_groups(spark: SparkSession, files: list[str]) -> DataFrame:
    """One row per Parquet row group of the given files; footers are read in parallel."""
    if not files:
        return spark.createDataFrame([], ROW_GROUP_SCHEMA)
    ship_quarry(spark)  # the footer reader runs in executor Python
    paths = spark.createDataFrame([(f,) for f in files], "file_path string")
    paths = paths.repartition(max(1, min(len(files), 512)))
    return paths.mapInPandas(_read_footers, ROW_GROUP_SCHEMA)
