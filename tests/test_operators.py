"""Operators on small handmade rows, checked against brute-force Python answers."""

import datetime as dt
import itertools
from collections import Counter

from pyspark.sql import functions as F

from quarry.operators.joins import pair_counts
from quarry.operators.keys import with_identity, with_row_index
from quarry.operators.ranking import first_extraction, latest_snapshot, top_n_per_group
from quarry.operators.sketches import distinct_estimates, frequent_items
from quarry.operators.versions import version_runs


def test_row_index_is_dense_and_follows_partitions(spark):
    df = spark.range(0, 1000, 1, 7).withColumn("v", F.col("id") % 3)
    rows = with_row_index(df).collect()
    assert sorted(r["row_index"] for r in rows) == list(range(1000))
    assert all(r["row_index"] == r["id"] for r in rows)


def test_identity_keys_follow_order_and_are_unique_for_equal_rows(spark):
    data = [(3, 10), (1, 5), (1, 5), (2, None), (None, 1), (1, 4)] * 3
    df = spark.createDataFrame(data, "d int, t int").repartition(4)
    out = with_identity(df, "k", ["d", "t"], seed=1, step=1).collect()
    keys = sorted(r["k"] for r in out)
    assert keys == list(range(1, len(data) + 1))
    ordered = sorted(out, key=lambda r: r["k"])
    order_key = [(r["d"] is not None, r["d"] or 0, r["t"] is not None, r["t"] or 0) for r in ordered]
    assert order_key == sorted(order_key)
    assert Counter((r["d"], r["t"]) for r in out) == Counter(data)


def test_top_n_keeps_ties_and_skips_ranks(spark):
    rows = [("a", "x", 500), ("a", "y", 500), ("a", "z", 300), ("a", "w", 200),
            ("b", "p", 150), ("b", "q", 90), (None, "n", 400), (None, None, 400)]
    df = spark.createDataFrame(rows, "g string, item string, n long")
    got = {(r["g"], r["item"], r["rank"]) for r in top_n_per_group(df, "g", "n", n=3, more_than=100).collect()}
    assert got == {("a", "x", 1), ("a", "y", 1), ("a", "z", 3), ("b", "p", 1), (None, "n", 1), (None, None, 1)}


def test_latest_snapshot_keeps_every_poll_of_the_newest_time(spark):
    rows = [(1, 10, "e1"), (2, 10, "e1"), (1, 20, "e2"), (1, 20, "e3"), (3, None, "e4")]
    df = spark.createDataFrame(rows, "s int, ts int, ex string")
    assert sorted(tuple(r) for r in latest_snapshot(df, "ts").collect()) == [(1, 20, "e2"), (1, 20, "e3")]


def test_first_extraction_per_snapshot_with_ties_and_null_snapshot(spark):
    rows = [(1, 10, "b"), (2, 10, "a"), (3, 10, "a"), (1, 20, "c"), (1, 20, "d"), (5, None, "x"), (6, None, "y")]
    df = spark.createDataFrame(rows, "s int, ts int, ex string")
    got = Counter(tuple(r) for r in first_extraction(df, "ts", "ex").collect())
    assert got == Counter([(2, 10, "a"), (3, 10, "a"), (1, 20, "c"), (5, None, "x")])


def test_pair_counts_equal_brute_force_join(spark):
    a = [(k,) for k in [1, 1, 2, 3, 3, 3, None, None]]
    b = [(k,) for k in [1, 3, 3, 4, None]]
    left = spark.createDataFrame(a, "k int")
    right = spark.createDataFrame(b, "k int")
    brute = Counter(x[0] for x, y in itertools.product(a, b) if x[0] is not None and x[0] == y[0])
    got = {r["k"]: r["pair_count"] for r in pair_counts(left, right, "k").collect()}
    assert got == dict(brute)


def test_version_runs_merge_equal_consecutive_snapshots(spark):
    t = [dt.datetime(2024, 1, d) for d in range(1, 7)]
    rows = [(1, t[0], "A", None), (1, t[1], "A", None), (1, t[2], "B", None), (1, t[3], "A", None),
            (1, t[4], "A", 5), (2, t[0], None, None), (2, t[5], None, None)]
    df = spark.createDataFrame(rows, "k int, ts timestamp_ntz, name string, cap int")
    got = Counter(tuple(r) for r in version_runs(df, "k", "ts", ["name", "cap"]).collect())
    assert got == Counter([(1, "A", None, t[0], t[2]), (1, "B", None, t[2], t[3]), (1, "A", None, t[3], t[4]),
                           (1, "A", 5, t[4], None), (2, None, None, t[0], None)])


def test_frequent_items_exact_thresholds(spark):
    keys = [1] * 50 + [2] * 30 + [3] * 15 + [4] * 4 + [5] + [None] * 10
    df = spark.createDataFrame([(k,) for k in keys], "z int")
    got = {r["z"]: r["_n"] for r in frequent_items(df, "z", 0.05).collect()}
    assert got == {1: 50, 2: 30, 3: 15}


def test_distinct_estimates_within_five_percent(spark):
    df = spark.range(0, 20000).select((F.col("id") % 7000).alias("a"), F.lit(None).cast("int").alias("b"))
    got = {r["candidate"]: r for r in distinct_estimates(df, ["a", "b"]).collect()}
    assert abs(got["a"]["distinct_estimate"] - 7000) <= 350
    assert got["b"]["null_rows"] == 20000 and got["b"]["distinct_estimate"] == 0


def test_row_index_without_checkpoint_on_a_scan(spark, tiny):
    from quarry.tables import read_table

    df = read_table(spark, tiny, "taxi_trip")
    idx = [r["i"] for r in with_row_index(df, "i", stable=False).select("i").collect()]
    assert sorted(idx) == list(range(df.count()))
