"""Storage layouts, maintenance and layout-aware joins: laws on the stored files and plans."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.jobs import trip_layouts as TL
from quarry.jobs import trip_reports as TR
from quarry.plans.file_table import FileTable
from quarry.plans.layout import RoundRobin, create_table_as, swap_tables
from quarry.plans.maintenance import row_group_health
from quarry.tables import TRIP_COLUMNS, read_table
from quarry.workspace import Workspace


def _final_plan(df) -> str:
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def _multiset(df):
    return Counter(tuple(r) for r in df.select(*TRIP_COLUMNS).collect())


def test_hash_write_puts_equal_keys_in_one_bucket(spark, tiny):
    out = TL.trip_hash_distributed_write_job(spark, tiny)
    rows = out.select("bucket", "medallion_id").collect()
    assert all(0 <= r["bucket"] < 60 for r in rows)
    per_key = {}
    for r in rows:
        per_key.setdefault(r["medallion_id"], set()).add(r["bucket"])
    assert all(len(b) == 1 for b in per_key.values())
    assert _multiset(out) == _multiset(read_table(spark, tiny, "taxi_trip"))


def test_round_robin_write_balances_sixty_files(spark, tiny):
    out = TL.trip_round_robin_write_job(spark, tiny)
    counts = [r["n"] for r in out.groupBy("_metadata.file_path").agg(F.count("*").alias("n")).collect()]
    total = read_table(spark, tiny, "taxi_trip").count()
    assert len(counts) == 60 and sum(counts) == total and max(counts) - min(counts) <= 1


def test_ordered_write_has_no_inversions_within_files(spark, tiny):
    out = TL.trip_ordered_write_job(spark, tiny)
    rows = out.select("_metadata.file_path", "_metadata.row_index", "date_id", "pickup_time_id").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r[0], []).append((r[1], r[2], r[3]))
    for items in by_file.values():
        keys = [(d, t) for _, d, t in sorted(items)]
        assert keys == sorted(keys)


def test_identity_keys_law(spark, tiny):
    out = TL.identity_keys_job(spark, tiny).collect()
    keys = [r["trip_key"] for r in out]
    assert sorted(keys) == list(range(1, len(out) + 1))
    ordered = sorted(out, key=lambda r: r["trip_key"])
    assert [(r["date_id"], r["pickup_time_id"]) for r in ordered] == sorted((r["date_id"], r["pickup_time_id"]) for r in out)


def _stored_trips(spark, tiny, purpose):
    trips = read_table(spark, tiny, "taxi_trip")
    table = FileTable.create(trips.repartition(12), Workspace(spark, purpose).path("trip"))
    table.replace([], trips.filter(F.col("date_id") >= 20241201).repartition(3))
    return table, trips.count()


def test_compaction_keeps_rows_and_open_files(spark, tiny):
    table, n = _stored_trips(spark, tiny, "test_compaction")
    before, stored = _multiset(table.read()), set(table.files())
    min_rows, target = n // 24, n // 3
    report = table.compact(min_rows, target)
    assert report == {"merged_files": 12, "kept_files": 3}
    assert len(stored & set(table.files())) == 3 and len(table.files()) < 15  # the small files are the very same ones
    assert _multiset(table.read()) == before


def test_rebuild_sorts_files_and_cuts_them_at_target(spark, tiny):
    table, n = _stored_trips(spark, tiny, "test_rebuild")
    before = _multiset(table.read())
    target = max(2, n // 5)
    info = table.rebuild(target, ["date_id", "pickup_time_id"])
    assert _multiset(table.read()) == before
    rows = table.read().select("_metadata.file_path", "_metadata.row_index", "date_id", "pickup_time_id").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r[0], []).append((r[1], r[2], r[3]))
    small = [f for f, items in by_file.items() if len(items) < target]
    assert len(small) <= info["write_tasks"]
    for items in by_file.values():
        keys = [(d, t) for _, d, t in sorted(items)]
        assert keys == sorted(keys) and len(keys) <= target


def test_row_group_health_counts_every_row(spark, tiny):
    table, n = _stored_trips(spark, tiny, "test_health")
    report = row_group_health(spark, {"trip": table}, min_rows=n // 24).collect()[0]
    assert report["total_rows"] == table.read().count()
    assert report["open_rows"] + report["closed_rows"] + report["compressed_rows"] == report["total_rows"]
    assert report["open_row_groups"] >= 3 and report["deleted_rows"] == 0


def test_swap_undoes_the_first_rename_when_the_second_fails(spark):
    ws = Workspace(spark, "test_swap")
    spark.sql(f"CREATE TABLE {ws.table('live')} USING parquet AS SELECT 1 AS v")
    with pytest.raises(Exception):
        swap_tables(spark, ws.table("live"), ws.table("missing"), ws.table("backup"))
    assert ws.read("live").collect()[0]["v"] == 1


def test_colocated_join_reads_the_driver_copy_in_place(spark, tiny):
    plan = _final_plan(TL.trip_colocated_join_job(spark, tiny))
    driver_scan = [l for l in plan.split("\n") if "trip_by_driver" in l][0]
    assert "Bucketed: true" in driver_scan


def test_round_robin_to_hashed_moves_only_the_trips(spark, tiny):
    plan = _final_plan(TL.trip_join_round_robin_to_hashed_job(spark, tiny))
    medallion_scan = [l for l in plan.split("\n") if ".medallion[" in l][0]
    assert "Bucketed: true" in medallion_scan and "BroadcastExchange" not in plan


def test_replicated_calendar_is_broadcast_and_trips_do_not_move(spark, tiny):
    plan = _final_plan(TR.trip_join_replicated_calendar_job(spark, tiny))
    assert "BroadcastHashJoin" in plan
    # the only hash exchange is the final aggregation's, above the join
    assert plan.count("Exchange hashpartitioning") == 1


def test_round_robin_layout_on_handmade_rows(spark):
    ws = Workspace(spark, "test_rr_small")
    df = spark.range(0, 1003, 1, 5).withColumn("v", F.lit(None).cast("string"))
    create_table_as(df, ws.table("t"), RoundRobin(7))
    counts = [r[1] for r in ws.read("t").groupBy("_metadata.file_path").count().collect()]
    assert len(counts) == 7 and max(counts) - min(counts) <= 1 and sum(counts) == 1003


def test_hot_key_is_split_over_write_tasks_but_stays_in_one_bucket(spark):
    from quarry.plans.layout import Hash

    ws = Workspace(spark, "test_hot_bucket")
    # key 7 holds a third of the rows
    df = spark.range(0, 3000, 1, 6).select(F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"),
                                            F.col("id").alias("v"))
    create_table_as(df, ws.table("t"), Hash("k", 8, rows_per_task=300))
    rows = ws.read("t").select("k", F.col("_metadata.file_name").alias("f")).collect()

    def bucket_of(name):
        return int(name.split("_")[-1].split(".")[0])

    hot_files = {r["f"] for r in rows if r["k"] == 7}
    assert len({bucket_of(f) for f in hot_files}) == 1 and len(hot_files) > 1
    per_file = {}
    for r in rows:
        per_file.setdefault(r["f"], set()).add(r["k"])
    keys_bucket = {}
    for f, ks in per_file.items():
        for k in ks:
            keys_bucket.setdefault(k, set()).add(bucket_of(f))
    assert all(len(b) == 1 for b in keys_bucket.values())


def test_buckets_split_by_size_run_the_query_once(spark):
    from quarry.plans.layout import Hash

    ws, computed = Workspace(spark, "test_one_run"), spark.sparkContext.accumulator(0)

    def key(n):
        computed.add(1)
        return None if n % 5 == 0 else n % 3

    df = spark.range(0, 300, 1, 4).select(F.udf(key, "int")("id").alias("k"), "id", (F.col("id") < 100).alias("early"))
    create_table_as(df, ws.table("t"), Hash("k", 8, rows_per_task=None, partition_by=("early",)))
    assert computed.value == 300 and ws.read("t").count() == 300
    rows = ws.read("t").select(F.expr("pmod(hash(k), 8)").alias("b"), "early", F.col("_metadata.file_name").alias("f")).distinct().collect()
    assert all(int(r["f"].split("_")[-1].split(".")[0]) == r["b"] for r in rows) and len(rows) == len({(r["b"], r["early"]) for r in rows})


def test_top_cities_reads_one_trip_column_and_broadcasts_filtered_zones(spark, tiny):
    plan = _final_plan(TR.top_pickup_cities_report_job(spark, tiny, more_than=10))
    trip_scan = [l for l in plan.split("\n") if "taxi_trip.parquet" in l or ("Scan" in l and "pickup_geography_id" in l)]
    assert trip_scan and all("total_amount" not in l and "medallion_id" not in l for l in trip_scan)
    assert "BroadcastHashJoin" in plan and "WindowGroupLimit" in plan
