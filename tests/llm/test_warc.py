import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from quarry.llm.warc import WarcReader, payload_digest, read_warc, write_warc

SCHEMA = "page_id long, url string, html string, length string"
# Invented pages, one with a text that looks like another record.
PAGES = [(1, "http://a/", "<p>é</p>", ""), (2, None, "<p>é</p>", ""), (3, "http://b/\r\nWARC-Type: x", None, ""), (4, "u", "", ""),
         (5, "http://c/", "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n", ""), (None, "n", "<p>é</p>", ""),
         (7, "long", "long \n" * 300_000, ""), (8, "", " ", "")]


def test_records_come_back_whole(spark, tmp_path):
    path = str(tmp_path / "archive")
    write_warc(spark.createDataFrame(PAGES, SCHEMA).repartition(3), path)
    rows = {r["record_id"]: r for r in read_warc(spark, path).collect()}
    assert len(rows) == len(PAGES)
    revisits = {1: 2, 3: 4}
    for page_id, _, html, _ in PAGES:
        r = rows[f"<urn:page:{'' if page_id is None else page_id}>"]
        payload = (html or "").encode()
        assert r["payload_length"] == len(payload) and r["payload_digest"] == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if page_id in revisits:
            assert (r["record_type"], r["refers_to"], r["payload"]) == ("revisit", f"<urn:page:{revisits[page_id]}>", None)
        else:
            assert (r["record_type"], r["refers_to"], bytes(r["payload"])) == ("response", None, payload)
    assert rows["<urn:page:2>"]["target_uri"] is None and rows["<urn:page:3>"]["target_uri"] == "http://b/WARC-Type:x"

    found = read_warc(spark, path, ["record_type", "target_uri", "record_id"]).where("record_type = 'response' and target_uri like 'http%'")
    assert {r["record_id"] for r in found.collect()} == {"<urn:page:5>"}
    assert "Filter" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_short_payloads_are_not_revisited(spark, tmp_path):
    write_warc(spark.createDataFrame(PAGES, SCHEMA), str(tmp_path / "a"), revisit_bytes=5)
    assert [r["record_id"] for r in read_warc(spark, str(tmp_path / "a")).where("record_type = 'revisit'").collect()] == ["<urn:page:1>"]


def test_compressed_damaged_and_missing_archives(spark, tmp_path):
    write_warc(spark.createDataFrame(PAGES[:3], SCHEMA).coalesce(1), str(tmp_path / "a"))
    data = next((tmp_path / "a").glob("part-*")).read_bytes()
    for name, content in {"b": gzip.compress(data[:300]) + gzip.compress(data[300:]), "cut": data[:-200], "empty": None}.items():
        (tmp_path / name).mkdir()
        if content:
            (tmp_path / name / ("x.warc.gz" if name == "b" else "x.warc")).write_bytes(content)
    assert read_warc(spark, str(tmp_path / "b")).count() == 3
    assert read_warc(spark, str(tmp_path / "empty")).count() == 0
    reader = WarcReader(str(tmp_path / "cut"), ["record_id", "payload"])
    with pytest.raises((ValueError, KeyError)):
        list(reader.read(reader.partitions()[0]))


def test_empty_table(spark, tmp_path):
    write_warc(spark.createDataFrame([], SCHEMA), str(tmp_path / "a"))
    assert read_warc(spark, str(tmp_path / "a")).collect() == []
    assert spark.range(1).select(payload_digest(F.lit(b""))).first()[0] == base64.b32encode(hashlib.sha1(b"").digest()).decode()
