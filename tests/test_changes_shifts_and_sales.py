"""Hand-worked results on small rows invented for these tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry import changes as C
from quarry import feeds, sales, trips
from quarry.jobs import sales as sales_jobs
from quarry.plans.file_table import FileTable
from quarry.tables import TRIP_COLUMNS
from quarry.workspace import Workspace

CHANGES = "trip_id long, change_number long, operation string, batch_id int, date_id int, medallion_id long, " \
          "pickup_geography_id long, payment_type string, fare_amount decimal(19,4), tip_amount decimal(19,4), total_amount decimal(19,4)"


def change(trip, number, operation, batch, day, total):
    return trip, number, operation, batch, day, 1, None, "CRD", None, None, None if total is None else Decimal(total)


@pytest.fixture(scope="module")
def landed(spark):
    return spark.createDataFrame([
        change(1, 1, "insert", 1, 20240101, 10), change(1, 2, "update", 2, 20240102, None),  # moved to another day, total withdrawn
        change(2, 1, "insert", 1, 20240101, 5), change(2, 2, "delete", 2, 20240101, None),
        change(3, 4, "update", 2, 20240102, 7), change(3, 4, "update", 3, 20240102, 7),  # its first version never landed; sent twice
        change(4, 1, "delete", 3, 20240103, None)], CHANGES)


@pytest.mark.parametrize("order", [(1, 2, 3), (3, 2, 1), (2, 1, 1, 3, 2)])
def test_changes_merge_in_any_order_and_again(spark, landed, order):
    ws = Workspace(spark, "changes_test")
    table = FileTable.create(C.newest_changes(landed.limit(0)), ws.path("trip"))
    for batch in order:
        C.merge_changes(table, landed.where(F.col("batch_id") == batch))
    found = C.current_trips(table.read()).select("trip_id", "change_number", "date_id", "total_amount").collect()
    assert sorted(map(tuple, found)) == [(1, 2, 20240102, None), (3, 4, 20240102, Decimal(7))]


def test_restatement_counts_each_version_on_its_day(landed):
    found = sorted(map(tuple, C.restatement(landed).collect()))
    assert found == [(20240101, 2, 15, 0, 0, -15), (20240102, 1, 7, 2, 7, 0)]


def test_shift_joins_days_and_counts_taxis(spark):
    given = {"hackney_license_id": "long", "date_id": "int", "pickup_time_id": "int", "trip_duration_seconds": "int", "medallion_id": "long",
             "total_amount": "decimal(19,4)"}
    rows = [(7, 20240101, 23 * 3600, 7200, 1, Decimal(3)), (7, 20240102, 7 * 3600, 60, 2, None),  # six hours after the last end
            (7, 20240102, 7 * 3600, 60, 2, None),  # a repeated row
            (7, 20240102, 13 * 3600 + 61, -5, 2, Decimal(1))]  # one second too late for the same shift
    df = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in given.items()))
    df = df.select(*[c if c in given else F.lit(None).cast("string").alias(c) for c in TRIP_COLUMNS])
    at = lambda day, *time: dt.datetime(2024, 1, day, *time)
    assert sorted(map(tuple, trips.driver_shifts(df).collect())) == [
        (7, at(1, 23), at(2, 7, 1), 2, 2, Decimal(3)), (7, at(2, 13, 1, 1), at(2, 13, 1, 1), 1, 1, Decimal(1))]


def test_city_flows_fold_names_and_count_returns(spark):
    zones = spark.createDataFrame([(1, "AV", "Lund "), (2, "av", "lund"), (3, "AV", None)], "geography_id long, state string, city string")
    rides = spark.createDataFrame([(1, 2, None), (2, 3, 4), (1, 3, None), (3, 1, None), (None, 1, 9), (8, 1, 9)],
                                  "pickup_geography_id long, dropoff_geography_id long, total_amount int").withColumn("total_amount", F.col("total_amount").cast("decimal(19,4)"))
    found = {tuple(r)[:4]: tuple(r)[4:] for r in trips.city_flows(rides, zones).collect()}
    assert found == {("av", "lund", "av", "lund"): (1, 1, None), ("av", "lund", "av", None): (2, 1, 4), ("av", None, "av", "lund"): (1, 2, None)}


def test_order_lines_round_half_up_and_mark_incomplete_lines(spark):
    day = dt.datetime(2024, 2, 3)
    lines = spark.createDataFrame([(1, 10, 1, 8.0, 0.01, 0.5, 0.05, "R", day), (1, 10, 2, 0.0, 1.0, 0.0, 0.0, "N", day), (9, 10, 1, 1.0, 1.0, 0.0, 0.0, None, day)],
                                  "l_orderkey long, l_partkey long, l_linenumber int, l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
                                  "l_returnflag string, l_shipdate timestamp_ntz")
    orders = spark.createDataFrame([(1, 5, day)], "o_orderkey long, o_custkey long, o_orderdate timestamp_ntz")
    found = {(r["SalesOrderNumber"], r["SalesOrderLineNumber"]): r for r in sales.order_lines(lines, orders).collect()}
    assert {k: r["complete"] for k, r in found.items()} == {("SO1", 1): True, ("SO1", 2): False, ("SO9", 1): False}
    whole = found["SO1", 1]
    assert (whole["UnitPrice"], whole["SalesAmount"], whole["TaxAmt"]) == (Decimal("0.0013"), Decimal("0.0050"), Decimal("0.0003"))
    assert [tuple(r) for r in sales.inventory_balance(lines).collect()] == [(10, 20240203, day.date(), 8, 1, 7)]


def test_order_lines_are_written_once_in_their_buckets(spark, tmp_path):
    day = dt.datetime(2024, 2, 3)
    lines = [(1, 10, 1, 2.0, 5.0, 0.5, 0.0, day), (1, 10, 1, 2.0, 5.0, 0.5, 0.0, day),  # a line held twice stays twice
             (1, None, 2, 1.0, 1.0, 0.0, 0.0, day), (None, 11, 1, 1.0, 1.0, 0.0, 0.0, day), (9, 12, 1, 1.0, 1.0, 0.0, 0.0, day)]
    orders = spark.createDataFrame([(1, 5, day), (None, 6, day)], "o_orderkey long, o_custkey long, o_orderdate timestamp_ntz")
    orders.write.parquet(str(tmp_path / "orders.parquet"))
    schema = "l_orderkey long, l_partkey long, l_linenumber int, l_quantity double, l_extendedprice double, l_discount double, l_tax double, l_shipdate timestamp_ntz"
    for given, kept, aside in ((lines, [10, 10], 3), (lines[2:], [], 3), ([], [], 0)):
        spark.createDataFrame(given, schema).write.mode("overwrite").parquet(str(tmp_path / "lineitem.parquet"))
        before = {d.name for d in spark.catalog.listDatabases()}
        fact = sales_jobs.sales_fact_build_job(spark, str(tmp_path))
        assert fact.columns == sales.ORDER_LINE_COLUMNS and [r["ProductKey"] for r in fact.collect()] == kept
        database, = {d.name for d in spark.catalog.listDatabases()} - before
        assert spark.table(f"{database}.order_line_quarantine").count() == aside
        stored, = [t.name for t in spark.catalog.listTables(database) if t.tableType == "MANAGED"]
        assert [c.name for c in spark.catalog.listColumns(f"{database}.{stored}") if c.isBucket] == ["ProductKey"]
    plan = fact.groupBy("ProductKey").count()._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and "Exchange" not in plan  # rows of a product are found together


def test_outage_runs_end_at_the_next_snapshot(spark):
    at = lambda hour: dt.datetime(2024, 3, 1, hour)
    status = spark.createDataFrame([(1, at(0), 0, 5), (1, at(3), 0, 0), (1, at(9), 2, 0), (1, at(12), 0, None)],
                                   "LB_station_id long, DT_apitimestamp timestamp_ntz, ID_num_bikes_available int, ID_num_docks_available int")
    assert sorted(map(tuple, feeds.outage_spells(status).collect())) == [
        (1, "empty", at(0), at(9), 2), (1, "empty", at(12), None, 1), (1, "full", at(3), at(12), 2)]


def test_holidays_join_distinct_names(spark):
    day = dt.date(2024, 1, 1)
    calendar = spark.createDataFrame([(20240101,), (20240102,), (20240103,)], "DateID int")
    holidays = spark.createDataFrame([(day, "New Year  "), (day, "New Year"), (day, "Åland Day"), (day, None), (dt.date(2024, 1, 2), None)], "holiday_date date, holiday_name string")
    assert sorted(map(tuple, trips.with_holidays(calendar, holidays).collect())) == [
        (20240101, True, "New Year; Åland Day"), (20240102, True, None), (20240103, False, None)]
