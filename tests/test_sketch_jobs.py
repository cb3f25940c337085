"""Sketch-based jobs against exact brute-force answers over the same tables."""

import math
from collections import defaultdict

from compare import duckdb_rows
from quarry.jobs import trip_layouts as TL


def test_duration_quantiles_lie_within_one_percent_of_the_exact_rank(spark, sf):
    got = {r["pickup_geography_id"]: r for r in TL.trip_duration_quantiles_job(spark, sf).collect()}
    _, rows = duckdb_rows(sf, "SELECT pickup_geography_id, trip_duration_seconds FROM taxi_trip "
                              "WHERE trip_duration_seconds IS NOT NULL")
    groups = defaultdict(list)
    for zone, dur in rows:
        groups[zone].append(dur)
    assert set(groups) <= set(got)
    for zone, values in groups.items():
        values.sort()
        n = len(values)
        assert got[zone]["trip_count"] == n
        for q, col in ((0.5, "p50_seconds"), (0.9, "p90_seconds"), (0.99, "p99_seconds")):
            v = got[zone][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target, slack = math.ceil(q * n), max(1, 0.01 * n)
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (zone, q, v)


def test_distinct_estimates_within_five_percent(spark, sf):
    got = {r["candidate"]: r for r in TL.approx_key_profile_job(spark, sf).collect()}
    for c in TL.PROFILE_CANDIDATES:
        _, rows = duckdb_rows(sf, f"SELECT count(*), count(*) FILTER (WHERE {c} IS NULL), "
                                  f"count(DISTINCT CAST({c} AS VARCHAR)) FROM taxi_trip")
        n, nulls, exact = rows[0]
        assert got[c]["row_count"] == n and got[c]["null_rows"] == nulls
        assert abs(got[c]["distinct_estimate"] - exact) <= 0.05 * exact


def test_medallions_per_zone_and_month_within_five_percent(spark, sf):
    got = {(r["pickup_geography_id"], r["year_month"]): r for r in TL.approx_distinct_medallions_per_zone_job(spark, sf).collect()}
    _, rows = duckdb_rows(sf, "SELECT pickup_geography_id, strftime(try_strptime(CAST(date_id AS VARCHAR), '%Y%m%d'), '%Y-%m'), "
                              "count(*), count(DISTINCT medallion_id) FROM taxi_trip GROUP BY 1, 2")
    assert len(rows) == len(got)
    for zone, ym, n, exact in rows:
        r = got[(zone, ym)]
        assert r["trip_count"] == n and abs(r["medallion_estimate"] - exact) <= 0.05 * exact


def test_top_zones_meet_the_share_bounds(spark, sf):
    got = {r["pickup_geography_id"]: r["estimated_trips"] for r in TL.approx_top_pickup_zones_job(spark, sf).collect()}
    _, rows = duckdb_rows(sf, "SELECT pickup_geography_id, count(*) FROM taxi_trip "
                              "WHERE pickup_geography_id IS NOT NULL GROUP BY 1")
    total = sum(n for _, n in rows)
    for zone, n in rows:
        if n >= 0.01 * total:
            assert zone in got and abs(got[zone] - n) <= 0.001 * total
        if n < 0.005 * total:
            assert zone not in got
