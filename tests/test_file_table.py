import pytest
from pyspark.sql import functions as F

from quarry import changes as C
from quarry.erasure import erase_contacts
from quarry.plans.file_table import FileTable
from quarry.workspace import Workspace


@pytest.fixture()
def table(spark):
    rows = spark.range(100, numPartitions=5).selectExpr("id", "id % 7 as k", "cast(null as string) as note")
    return FileTable.create(rows, Workspace(spark, "file_table").path("t"))


def test_update_rewrites_only_files_with_such_rows(spark, table):
    before, version = set(table.files()), table.version
    assert len(before) == 5
    assert table.update((F.col("id") > 75) & (F.col("k") == 1), {"note": F.lit("seen")}) == 4
    assert len(before & set(table.files())) == 3  # ids above 75 lie in the last two files
    assert {r["id"] for r in table.read().where("note = 'seen'").collect()} == {78, 85, 92, 99} and table.read().count() == 100
    assert FileTable(spark, table.root, version).read().where("note is not null").count() == 0
    assert FileTable(spark, table.root).files() == table.files()
    left = table.version
    assert table.update(F.col("id") > 1000, {"note": F.lit("x")}) == 0 and table.version == left


def test_erasure_finds_any_spelling_and_ends(spark):
    ws = Workspace(spark, "erasure")
    mails = ["A.b@x.org ", "a.b@X.org", "á.b@x.org", None, "", "other@x.org", " a.b@x.org"]  # made-up addresses
    rows = spark.createDataFrame([(n, n, f" {n}", m, "S ") for n, m in enumerate(mails)],
                                 "contact_id long, product_id long, billing_postal_code string, user_contact_email string, segment string")
    table = FileTable.create(rows.repartitionByRange(7, "contact_id"), ws.path("contacts"))
    before = set(table.files())
    asked = spark.createDataFrame([("  a.B@x.org",), ("a.b@x.org",), (None,), (" ",)], "email string")
    assert [erase_contacts(table, asked, ws.path("log")) for _ in range(2)] == [3, 0]
    found = {r["contact_id"]: (r["billing_postal_code"], r["user_contact_email"]) for r in table.read().collect()}
    assert found == {n: (None, None) if n in (0, 1, 6) else (f" {n}", m) for n, m in enumerate(mails)}
    assert len(before & set(table.files())) == 4
    assert sorted(r["erased_rows"] for r in spark.read.parquet(ws.path("log")).collect()) == [0, 3]


def test_changes_leave_other_files_alone_and_replays_change_nothing(spark):
    columns = "trip_id long, change_number long, operation string, date_id int, medallion_id long, pickup_geography_id long, " \
              "payment_type string, fare_amount decimal(19,4), tip_amount decimal(19,4), total_amount decimal(19,4)"
    trip = lambda n, change: (n, change, "insert", 20240101, 1, None, None, None, None, None)
    table = FileTable.create(C.newest_changes(spark.createDataFrame([], columns)), Workspace(spark, "changes").path("trip"))
    assert C.merge_changes(table, spark.createDataFrame([trip(n, 1) for n in range(100)], columns)) == 100
    table.rebuild(25, ["trip_id"])
    before = set(table.files())
    batch = spark.createDataFrame([trip(3, 2), trip(4, 1), trip(500, 1), trip(501, None)], columns)
    assert C.merge_changes(table, batch) == 3
    assert len(before - set(table.files())) == 1 and table.read().count() == 102
    version = table.version
    assert C.merge_changes(table, batch) == 0 and table.version == version


def _plans_of_writes(table, monkeypatch):
    plans, write = [], table._written
    monkeypatch.setattr(table, "_written", lambda df, max_rows=0: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(df, max_rows))
    return plans


def test_rebuilt_files_are_written_from_stored_ranges_without_a_shuffle(spark, monkeypatch):
    rows = spark.range(1000, numPartitions=6).selectExpr("id * 7919 % 1000 as id", "if(id % 2 = 0, 5, id) as k")  # half of the rows share a key
    table = FileTable.create(rows, Workspace(spark, "rebuild_ranges").path("t"))
    plans = _plans_of_writes(table, monkeypatch)
    assert table.rebuild(300, ["k"]) == {"rows": 1000, "write_tasks": 4}
    assert len(plans) == 4 and not any("Exchange" in p for p in plans)
    assert sorted(r["id"] for r in table.read().collect()) == list(range(1000))
    found = table.read_with_files().groupBy("_file").agg(F.min("k").alias("low"), F.max("k").alias("high"), F.count("*").alias("n")).orderBy("low", "high").collect()
    assert all(a["high"] <= b["low"] for a, b in zip(found, found[1:])) and max(r["n"] for r in found) <= 300


def test_rebuild_of_an_empty_table_keeps_it_readable(spark):
    table = FileTable.create(spark.createDataFrame([], "id long, note string"), Workspace(spark, "rebuild_empty").path("t"))
    assert table.rebuild(10, ["id"])["rows"] == 0 and table.read().columns == ["id", "note"] and table.read().count() == 0


def test_compaction_merges_whole_files_without_a_shuffle(spark, monkeypatch):
    table = FileTable.create(spark.range(1200, numPartitions=12), Workspace(spark, "compact_whole").path("t"))
    plans = _plans_of_writes(table, monkeypatch)
    assert table.compact(10, 400) == {"merged_files": 12, "kept_files": 0}
    assert len(plans) == 4 and not any("Exchange" in p for p in plans)
    assert len(table.files()) == 4 and sorted(r["id"] for r in table.read().collect()) == list(range(1200))


def test_compaction_splits_files_that_do_not_fit_together(spark):
    table = FileTable.create(spark.range(600, numPartitions=10), Workspace(spark, "compact_split").path("t"))
    assert table.compact(10, 100)["merged_files"] == 10  # files of 60 rows
    assert len(table.files()) == 7 and sorted(r["id"] for r in table.read().collect()) == list(range(600))
