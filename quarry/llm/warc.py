"""WARC archives of web pages: written by Spark, read by a Python data source.

The reader plans partitions of whole files, parses a record's headers first, tests the pushed-down
predicates on them, and skips the payload of records that fail or if the schema has no payload.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, StringStartsWith
from pyspark.sql.types import StructType

from quarry.llm.scratch import broadcast_if_few, stored
from quarry.session import ship_quarry
from quarry.storage import arrow_filesystem

#: Columns of the reader and the headers they hold; payload_length is the length that the page was served with.
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri", "date": "warc-date",
           "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_length long, payload binary"
_PARTITION_BYTES = 128 << 20
_BATCH_BYTES = 8 << 20
_END = "\r\n"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32, from groups of five hexadecimal digits."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_warc(pages: DataFrame, path: str, revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to new files under ``path``.

    Null html counts as empty.  Among equal payloads of at least ``revisit_bytes`` bytes, the largest
    page_id is a response and smaller ones are revisits that refer to it; all others are responses.
    Rows without a page_id are responses.  Blanks and control characters are left out of the url header.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").withColumns(
        {"digest": payload_digest(payload), "length": F.octet_length(payload)})
    several = stored(pages.groupBy("digest", "length").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
                     .where((F.col("n") > 1) & (F.col("length") >= revisit_bytes)).select("digest", "length", "original"), "equal-payloads")
    pages = pages.join(broadcast_if_few(several), ["digest", "length"], "left")
    revisit = F.col("page_id") < F.col("original")
    served = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "), "length", F.lit(_END * 2))
    block = F.when(revisit, served).otherwise(F.concat(served, F.coalesce("html", F.lit(""))))
    record_id = lambda page_id: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(">"))
    headers = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"), "WARC-Record-ID": record_id("page_id"), "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.regexp_replace("url", r"[\x00-\x20\x7F]", ""), "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "WARC-Refers-To": F.when(revisit, record_id("original")), "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block).cast("string")}
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]  # concat_ws leaves out null lines
    pages.select(F.concat(F.concat_ws(_END, F.lit("WARC/1.1"), *lines), F.lit(_END * 2), block)).write.option("lineSep", _END * 2).text(path)


@dataclass
class Files(InputPartition):
    paths: list[str]


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.partition(b":")
        found[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    return found


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: Sequence[str]):
        self.path, self.columns, self.wanted = path, columns, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, EqualTo | In | IsNotNull | StringStartsWith) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.wanted.append(f)
            else:
                yield f

    def partitions(self) -> list[Files]:
        """Whole files, small ones together."""
        system, root = arrow_filesystem(self.path)
        info = system.get_file_info(fs.FileSelector(root, recursive=True))
        files = sorted((f.path, f.size) for f in info if f.type == fs.FileType.File and not f.base_name.startswith(("_", ".")))
        parts, room = [], 0
        for path, size in files:
            if not parts or size > room:
                parts.append(Files([]))
                room = _PARTITION_BYTES
            parts[-1].paths.append(path)
            room -= size
        return parts or [Files([])]

    def _wants(self, headers: dict[str, str]) -> bool:
        for f in self.wanted:
            value = headers.get(HEADERS[f.attribute[0]])
            if value is None or (isinstance(f, EqualTo | In | StringStartsWith) and not (
                    value == f.value if isinstance(f, EqualTo) else value in f.value if isinstance(f, In) else value.startswith(f.value))):
                return False
        return True

    def _records(self, stream: io.BufferedIOBase, path: str) -> Iterator[tuple]:
        """The wanted columns of each wanted record; archives may be compressed by record or as a whole."""
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"{path}: a record starts with {line[:40]!r}")
            headers = _headers(stream)
            left = int(headers["content-length"])
            if not self._wants(headers):
                stream.seek(left, io.SEEK_CUR)
                continue
            served = {}
            if headers.get("content-type", "").startswith("application/http"):
                start = stream.tell()
                stream.readline()
                served = _headers(stream)
                left -= stream.tell() - start
            payload = None
            if "payload" in self.columns and headers.get("warc-type") != "revisit":
                payload = stream.read(left)
                if len(payload) < left:
                    raise ValueError(f"{path}: the last record is cut off")
            else:
                stream.seek(left, io.SEEK_CUR)
            length = served.get("content-length", left)
            row = {c: headers.get(h) for c, h in HEADERS.items()} | {"payload_length": int(length), "payload": payload}
            yield tuple(row[c] for c in self.columns)

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        types = {"payload_length": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(c, types.get(c, pa.string())) for c in self.columns])
        make = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
        system, _ = arrow_filesystem(self.path)
        rows, held = [], 0
        for path in partition.paths:
            with io.BufferedReader(system.open_input_file(path), 1 << 20) as raw:
                for row in self._records(gzip.open(raw) if path.endswith(".gz") else raw, path):
                    rows.append(row)
                    held += 200 + sum(len(v) for v in row if isinstance(v, bytes))
                    if held > _BATCH_BYTES:
                        yield make(rows)
                        rows, held = [], 0
        if rows:
            yield make(rows)


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)``; a schema with some of the columns reads only these."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema.fieldNames())


def read_warc(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The records of all archives under ``path``, a folder that driver and executors reach through pyarrow.

    ``columns`` are those of SCHEMA to read; without payload no payload is decoded.  Predicates on header
    columns reach the reader, for which this switches on the session's filter pushdown to Python sources.
    A folder without archives gives an empty table; archives that are cut off or damaged raise an error.
    """
    ship_quarry(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    fields = [f for f in SCHEMA.split(", ") if columns is None or f.split()[0] in columns]
    return spark.read.format("warc").schema(", ".join(fields)).load(path)
