"""Expected rows worked out by hand, on small invented tables."""

import datetime as dt
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from quarry.audit import labelled_load, load_duration_quantiles
from quarry.functions.json import array_fragment
from quarry.ingest import copy_into
from quarry.feeds import STATUS_COLUMNS
from quarry.jobs import bikeshare, users
from quarry.plans.layout import Hash, create_table_as
from quarry.plans.files import data_files
from quarry.plans.maintenance import rebuild
from quarry.plans.summary import refresh_additive
from quarry.tables import read_table
from quarry.workspace import Workspace


@pytest.mark.parametrize("line", ["x|20", "3|abc", "5|6|7", "8"])
def test_copy_refuses_damaged_lines(spark, tmp_path, line):
    ws = Workspace(spark, "copy")
    spark.sql(f"CREATE TABLE {ws.table('t')} (a int, b int) USING parquet")
    (tmp_path / "good.txt").write_text("1|2\n|4\n")
    (tmp_path / "bad.txt").write_text(f"1|2\n{line}\n")
    copy_into(spark, ws.table("t"), str(tmp_path / "good.txt"), sep="|")
    with pytest.raises(Exception):
        copy_into(spark, ws.table("t"), str(tmp_path / "bad.txt"), sep="|")
    assert sorted(map(tuple, ws.read("t").collect()), key=str) == [(1, 2), (None, 4)]


def test_maintenance_keeps_partitions_buckets_and_backup(spark):
    ws = Workspace(spark, "maintenance")
    rows = spark.range(4000).selectExpr("id", "id % 3 AS k", "cast(id % 2 AS int) AS p")
    rows.repartition(6).write.partitionBy("p").saveAsTable(ws.table("parted"))
    create_table_as(rows, ws.table("bucketed"), Hash("k", 4))
    files = {}
    for name in ("parted", "bucketed"):
        before = ws.read(name).select("id", "k", "p").collect()
        rebuild(spark, ws.table(name), 3000, ["id"])
        files[name] = len(data_files(spark, ws.table(name)))
        assert sorted(ws.read(name).select("id", "k", "p").collect(), key=str) == sorted(before, key=str)
        for t in spark.catalog.listTables(ws.database):
            if t.name.startswith(name):
                assert spark.table(f"{ws.database}.{t.name}").count() == len(before)
    assert files == {"parted": 2, "bucketed": len({r[0] for r in rows.selectExpr("pmod(hash(k), 4)").distinct().collect()})}
    assert [c.name for c in spark.catalog.listColumns(ws.table("parted")) if c.isPartition] == ["p"]
    assert [c.name for c in spark.catalog.listColumns(ws.table("bucketed")) if c.isBucket] == ["k"]


def test_batch_refreshed_twice_counts_once(spark):
    ws = Workspace(spark, "summary")
    create_table_as(spark.createDataFrame([("a", 5)], "k string, n long"), ws.table("s"))
    delta = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    for batch in ("one", "one", "two"):
        refresh_additive(spark, ws.table("s"), delta, ["k"], ["n"], None, batch)
    assert {tuple(r) for r in ws.read("s").collect()} == {("a", 7), ("b", 4)}


def test_second_load_under_a_label_counts_its_own_rows(spark, tmp_path):
    ws = Workspace(spark, "labels")
    spark.range(10).write.parquet(str(tmp_path / "t"))
    spark.sql(f"CREATE TABLE {ws.table('t')} (id long, source_file string, load_label string) USING parquet PARTITIONED BY (load_label)")
    spark.sql(f"CREATE TABLE {ws.table('audit')} (load_label string, source_file string, row_count long) USING parquet")
    for _ in range(2):
        labelled_load(spark, [str(tmp_path / "t")], ws.table("t"), "x", ws.table("audit"))
    assert ws.read("audit").agg({"row_count": "sum"}).first()[0] == 20


def test_duration_quantiles_take_ranks_without_interpolation(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [(" a", start, start + dt.timedelta(seconds=s)) for s in range(1, 21)] + [("a ", start, None), (None, start, start + dt.timedelta(milliseconds=1500))]
    found = load_duration_quantiles(spark.createDataFrame(rows, "label string, submit_time timestamp, end_time timestamp"))
    assert {tuple(r) for r in found.collect()} == {("a", 20, 10.0, 19.0), (None, 1, 1.5, 1.5)}


def test_inserted_accounts_follow_the_stored_ones(spark, tiny):
    stored, found = read_table(spark, tiny, "app_user"), users.insert_values_job(spark, tiny)
    last = stored.agg({"user_id": "max"}).first()[0]
    assert found.count() == stored.count() + 3
    new = [tuple(r) for r in found.where(f"user_id > {last}").select("user_id", "first_name", "last_name", "username", "user_login_id", "email").orderBy("user_id").collect()]
    assert new == [(last + 1, "Ren", None, "renka7", 51001, "renka7@example.org"), (last + 2, "Vel", None, "velos8", 51002, None),
                   (last + 3, "Élu", None, "lumis9", 51003, "lumis9@example.org")]


def test_fragments_keep_key_order_and_text(spark):
    cases = {'[{"mechanical": 4}, {"ebike":"2"}]': ('{"mechanical":4}', '{"ebike":"2"}'), '[{"b":1,"a":2}]': ('{"b":1,"a":2}', None), '[1,[2, 3]]': (None, "[2,3]"),
             '[{"mechanical": 4}, {"eb': (None, None), '{"a":{}}': (None, None), None: (None, None), "": (None, None), '["{}", null]': (None, None)}
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    assert {r[0]: (r[1], r[2]) for r in df.select("t", array_fragment("t", 0), array_fragment("t", 1)).collect()} == cases


def test_current_status_is_the_same_for_any_order_of_polls(spark):
    def poll(extracted, hour, stations):  # (station, bikes); the other columns don't matter here
        rows = [(s, bikes, dt.datetime(2024, 3, 1 + hour // 24, hour % 24), extracted) for s, bikes in stations]
        given = spark.createDataFrame(rows, "LB_station_id long, ID_num_bikes_available int, DT_apitimestamp timestamp_ntz, ID_tch_extractTimestamp string")
        types = {"BT": "int", "ID": "int", "DT": "timestamp_ntz"}
        return given.select(*[given[c] if c in given.columns else F.lit(None).cast(types[c[:2]]).alias(c) for c in STATUS_COLUMNS])

    polls = [poll("a", 5, [(1, 10), (2, 20)]), poll("b", 30, [(1, 11)]), poll("c", 30, [(1, 12), (2, 22)])]  # c repeats b
    for order in permutations(polls):
        ws = Workspace(spark, "current")
        polls[0].limit(0).write.saveAsTable(ws.table("t"))
        for batch in (*order, order[0]):
            bikeshare.merge_current_status(spark, ws.table("t"), ws.path("polls"), batch)
        found = ws.read("t").select("LB_station_id", "ID_num_bikes_available", "ID_tch_extractTimestamp").collect()
        assert sorted(map(tuple, found)) == [(1, 11, "b"), (2, 20, "a")]


@pytest.mark.parametrize("stop_at,following", [(2, [2]), (1, [3]), (2, [3])], ids=["repeated", "other-after-first-swap", "other-after-second-swap"])
def test_station_history_survives_a_stop_while_publishing(spark, monkeypatch, stop_at, following):
    def info(n, name):
        return spark.createDataFrame([(1, name, 1.0, 2.0, 5, n * 3600, f"t{n}")], "station_id long, name string, lat double, lon double, "
                                     "capacity long, last_updated_other long, tch_extract_timestamp string")

    ws = Workspace(spark, "history")
    tables = bikeshare.create_station_history(spark, ws, info(1, "x"))
    bikeshare.merge_station_history(spark, tables, info(1, "x"))
    swap, calls = bikeshare.swap_tables, []

    def stop_once(*args):
        calls.append(args)
        if len(calls) == stop_at:
            raise RuntimeError("stopped")
        swap(*args)

    monkeypatch.setattr(bikeshare, "swap_tables", stop_once)
    with pytest.raises(RuntimeError):
        bikeshare.merge_station_history(spark, tables, info(2, "y"))
    for n in following:
        bikeshare.merge_station_history(spark, tables, info(n, "xyz"[n - 1]))
    found = spark.table(tables["history"]).orderBy("valid_from").select("name", "valid_from", "valid_to").collect()
    times = [dt.datetime(1970, 1, 1, n) for n in range(1, 1 + max(following))]
    assert list(map(tuple, found)) == list(zip("xyz", times, [*times[1:], None]))
