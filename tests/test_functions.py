"""Column functions and line parsing on small handmade rows, including malformed ones."""

import datetime as dt
import decimal
import gzip
import os
import tempfile

from pyspark.sql import functions as F

from quarry.functions import json as J
from quarry.functions.masks import mask_default, mask_email, mask_random
from quarry.functions.temporal import epoch_to_ntz, midnight_utc, yyyymmdd_to_date
from quarry.functions.text import fold
from quarry.ingest import TRIP_CSV_FIELDS, checked_lines
from quarry.sources.delimited import Field, parse_lines
from quarry.sources.files import numbered_text
from quarry.sources.payloads import decode_base64_text, rate_rows


def test_json_integer_access_is_guarded(spark):
    texts = ['[{"mechanical":9},{"ebike":7}]', '[{"mechanical":"9"},{"ebike":7.5}]', '[{"ebike":7},{"mechanical":9}]',
             '[{"mechanical":9},{"ebike":', None, '[{"mechanical":{"a":1}},{"ebike":true}]', '[{"mechanical":9}]']
    df = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("v", J.parse("t"))
    got = [(r["m"], r["e"]) for r in df.select(J.scalar_int(F.col("v"), "$[0].mechanical").alias("m"),
                                               J.scalar_int(F.col("v"), "$[1].ebike").alias("e")).collect()]
    assert got == [(9, 7), (9, None), (None, None), (None, None), (None, None), (None, None), (9, None)]


def test_epoch_and_day_conversions_ignore_session_zone(spark):
    df = spark.createDataFrame([("1709251312", 20240229), ("x", 20230229), (None, 2024011)], "e string, d int")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = df.select(epoch_to_ntz("e").alias("ts"), yyyymmdd_to_date("d").alias("day"),
                         F.unix_seconds(midnight_utc(yyyymmdd_to_date("d"))).alias("mid")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert rows[0]["ts"] == dt.datetime(2024, 3, 1, 0, 1, 52)
    assert rows[0]["day"] == dt.date(2024, 2, 29) and rows[0]["mid"] == 1709164800
    assert rows[1]["ts"] is None and rows[1]["day"] is None
    assert rows[2]["day"] is None


def test_fold_ignores_case_and_trailing_blanks_only(spark):
    df = spark.createDataFrame([("AV ",), (" av",), ("Éa",), ("éA  ",), ("ea",)], "s string")
    assert [r[0] for r in df.select(fold("s")).collect()] == ["av", " av", "éa", "éa", "ea"]


def test_masks_keep_nulls_and_whole_first_character(spark):
    # Made-up e-mails for the test.
    df = spark.createDataFrame([("élan@example.org", "secret", 5), ("", "", 6), (None, None, None)],
                               "email string, pwd string, login bigint")
    rows = df.select(mask_email("email").alias("e"), mask_default("pwd").alias("p"),
                     mask_random("login").alias("l")).collect()
    assert rows[0]["e"] == "éXXX@XXXX.com" and rows[1]["e"] == "XXX@XXXX.com" and rows[2]["e"] is None
    assert rows[0]["p"] == "xxxx" and rows[1]["p"] == "xxxx" and rows[2]["p"] is None
    assert 50000 <= rows[0]["l"] <= 75000 and rows[2]["l"] is None


def test_delimited_parsing_types_and_reasons(spark):
    fields = [Field("a", "int", nullable=False), Field("b", "decimal(19,4)"), Field("c", "string", max_length=3),
              Field("d", "double"), Field("e", "timestamp7")]
    lines = ["1|2.5|abc|1e-3|2024-01-01 09:35:48.4827946", "|1.23456|abcd|x|2024-02-30 00:00:00.0000000",
             "2|\"3|ab||", "3|4", "+4|-0.1234||.5|2024-01-01 00:00:00.12"]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    out = parse_lines(df, "line", fields, "|").collect()
    assert out[0]["violations"] == [] and out[0]["b"] == decimal.Decimal("2.5000")
    assert out[0]["e"] == dt.datetime(2024, 1, 1, 9, 35, 48, 482794) and out[0]["d"] == 0.001
    assert out[1]["violations"] == ["a_null", "b_type", "c_length", "d_type", "e_type"]
    assert out[2]["violations"] == ["b_type"]
    assert out[3]["violations"] == ["field_count"]
    assert out[4]["violations"] == ["e_type"] and out[4]["a"] == 4


def test_numbered_lines_across_files_and_splits(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    expected = {}
    for i in range(3):
        lines = [f"file{i}-line{j}" + ("\r" if j % 5 == 0 else "") for j in range(1, 4001)]
        lines[10] = ""
        name = f"f{i}.csv.gz" if i == 0 else f"sub/f{i}.csv"
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        data = "\n".join(lines).encode()
        with open(path, "wb") as fh:
            fh.write(gzip.compress(data) if name.endswith(".gz") else data)
        expected.update({(name, j + 1): l for j, l in enumerate(lines)})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        raw = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
        assert raw.rdd.getNumPartitions() > 3
        got = {(r["file_name"], r["line_number"]): r["line"] for r in numbered_text(raw, folder).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == expected


def test_trip_csv_rules(spark):
    # A trip export line made up for the test, and broken copies of it.
    good = "1,2024-01-01 09:35:48.4827946,2024-01-01 09:42:18.1189306,0,0.67,1,N,83,6,3,4.68,0.5,0.5,0.00,0.00,0.3,5.98"
    rows = [("f", 1, "VendorID,..."), ("f", 2, good + "\r"), ("f", 3, ""), ("f", 4, good.replace(",4.68", ",\"4.68")),
            ("f", 5, good + ",1"), ("f", 6, good.replace("0.67", "6.7e-1")), ("f", 7, good.replace(",1,N", ",,"))]
    df = spark.createDataFrame(rows, "file_name string, line_number long, line string")
    out = {r["line_number"]: r["violations"] for r in checked_lines(df, TRIP_CSV_FIELDS, ",", True).collect()}
    assert out == {2: [], 4: ["fare_amount_type"], 5: ["field_count"], 6: [], 7: []}


def test_rate_payloads_round_half_up_and_skip_failures(spark):
    # Exchange-rate responses made up for the test.
    payloads = ['{"success":true,"base":"EUR","date":"2024-01-02","rates":{"EUR":1,"BTC":4.9e-06,"X":5e-06,"Y":12.345675}}',
                '{"success":false,"error":{"code":1}}', 'not json', '{\n "base": "EUR",\n "date": "2024-01-03",\n "rates": {}\n}']
    df = spark.createDataFrame([(p,) for p in payloads], "payload string")
    got = {r["currencyTo"]: r["rate"] for r in rate_rows(df).collect()}
    assert got == {"EUR": decimal.Decimal("1.00000"), "BTC": decimal.Decimal("0.00000"),
                   "X": decimal.Decimal("0.00001"), "Y": decimal.Decimal("12.34568")}


def test_base64_decoding_flags_bad_input(spark):
    df = spark.createDataFrame([("eyJhIjoxfQ==",), ("!!x",), ("/w==",), (None,)], "e string")
    assert [r[0] for r in df.select(decode_base64_text(F.col("e"))).collect()] == ['{"a":1}', None, None, None]


def test_json_fragment_returns_containers_only(spark):
    df = spark.createDataFrame([('{"a":{"b":1},"c":[1,2],"d":3}',), ("oops",)], "t string").withColumn("v", J.parse("t"))
    rows = df.select(J.fragment(F.col("v"), "$.a").alias("a"), J.fragment(F.col("v"), "$.c").alias("c"),
                     J.fragment(F.col("v"), "$.d").alias("d")).collect()
    assert (rows[0]["a"], rows[0]["c"], rows[0]["d"]) == ('{"b":1}', "[1,2]", None)
    assert (rows[1]["a"], rows[1]["c"]) == (None, None)


def test_landed_response_files_parse_into_rates(spark):
    from quarry.sources.payloads import read_response_files

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Response files made up for the test.
    with open(os.path.join(folder, "r1.json"), "w") as fh:
        fh.write('{\n "base": "EUR",\n "date": "2024-01-02",\n "rates": {\n  "USD": 1.1,\n  "EUR": 1\n }\n}\n')
    with open(os.path.join(folder, "r2.json"), "w") as fh:
        fh.write('{"success": false, "error": {"code": 429}}')
    got = {r["currencyTo"]: r["rate"] for r in rate_rows(read_response_files(spark, folder)).collect()}
    assert got == {"USD": decimal.Decimal("1.10000"), "EUR": decimal.Decimal("1.00000")}


def test_relative_names_ignore_scheme_and_authority(spark):
    from quarry.sources.files import relative_name

    df = spark.createDataFrame([("hdfs://nn:8020/landing/a/b.csv.gz",), ("file:///tmp/land/x.csv",),
                                ("file:/tmp/land/y.csv",)], "p string")
    got = [r[0] for r in df.select(relative_name(F.col("p"), "hdfs://nn:8020/landing")).collect()]
    assert got[0] == "a/b.csv.gz"
    got = [r[0] for r in df.select(relative_name(F.col("p"), "/tmp/land/")).collect()]
    assert got[1:] == ["x.csv", "y.csv"]


def test_json_must_be_one_value(spark):
    texts = ['[{"a":1}]', ' {"a": "x] y"} ', "null", "7", '"x"',  # valid
             '[{"a":1}] x', '{"a":1}}', '{"a":1} {"b":2}', '[{"a":1}],[2]', "1, 2", "1] [2", "tru", "", " ", '{"a":']
    df = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "n int, t string")
    assert [r["v"] for r in df.select("n", J.is_valid("t").alias("v")).orderBy("n").collect()] == [n < 5 for n in range(len(texts))]


def test_fragments_keep_numbers_as_written(spark):
    rows = {'[{"b": 1e3, "a": [1.10, -0]}, {"x": "1.50 \\"2\\""}]': ('{"b":1e3,"a":[1.10,-0]}', '{"x":"1.50 \\"2\\""}'),
            '[{"mechanical":4}] x': (None, None), '[7, {"ebike":"07"}]': (None, '{"ebike":"07"}'), '{"a":1}': (None, None)}
    df = spark.createDataFrame([(t,) for t in rows], "t string")
    found = {r["t"]: (r["a"], r["b"]) for r in df.select("t", J.array_fragment("t", 0).alias("a"), J.array_fragment("t", 1).alias("b")).collect()}
    assert found == rows


def test_damaged_rate_responses_give_no_rows(spark):
    good = '{"success":true,"base":"EUR","date":"2024-01-02","rates":{"USD":1.1}}'
    df = spark.createDataFrame([(good,), (good + " trailing",), (good + "}",), (good + good,)], "payload string")
    assert rate_rows(df).count() == 1
