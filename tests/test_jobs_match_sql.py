"""Every job that has a SQL statement of its result returns exactly that statement's rows."""

import os

import pytest

from compare import diff
from quarry.jobs import bikeshare, loads, quality, rates, sales, trip_changes, trip_facts, trip_layouts, trip_reports


@pytest.mark.parametrize("job,sql", [
    (trip_reports.top_pickup_cities_report_job, trip_reports.TOP_PICKUP_CITIES_SQL),
    (bikeshare.station_status_feed_job, bikeshare.STATION_STATUS_SQL),
    (bikeshare.station_info_validity_history_job, bikeshare.STATION_VALIDITY_SQL),
    (rates.exchange_rate_upsert_job, rates.EXCHANGE_RATE_UPSERT_SQL),
    (quality.typed_table_conform_job, quality.TYPED_CONFORM_SQL),
    (trip_reports.taxi_trip_dedup_job, trip_reports.TRIP_DEDUP_SQL),
    (trip_layouts.distribution_key_profile_job, trip_layouts.KEY_PROFILE_SQL),
    (trip_layouts.table_skew_report_job, trip_layouts.TABLE_SKEW_SQL),
    (trip_reports.trip_payment_pivot_job, trip_reports.PAYMENT_PIVOT_SQL),
    (trip_reports.medallion_monthly_activity_job, trip_reports.MEDALLION_MONTHLY_SQL),
    (trip_reports.trip_orphan_keys_job, trip_reports.ORPHAN_KEYS_SQL),
    (trip_reports.trip_star_join_report_job, trip_reports.STAR_JOIN_SQL),
    (bikeshare.station_information_feed_job, bikeshare.STATION_INFORMATION_SQL),
    (rates.exchange_rate_history_job, rates.EXCHANGE_RATE_HISTORY_SQL),
    (quality.contact_quality_report_job, quality.CONTACT_QUALITY_SQL),
    (quality.emails_per_segment_job, quality.EMAILS_PER_SEGMENT_SQL),
    (loads.load_failure_report_job, loads.LOAD_FAILURE_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_job_matches_sql_on_odd_tables(spark, data_root, job, sql):
    """The odd tables hold NULLs, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    assert diff(job(spark, odd), odd, sql) is None


NEWER_CASES = [
    (trip_changes.trip_change_merge_job, trip_changes.CURRENT_TRIPS_SQL),
    (trip_changes.trip_revenue_restatement_job, trip_changes.RESTATEMENT_SQL),
    (trip_facts.trip_fact_publish_job, trip_facts.PUBLISHED_TRIPS_SQL),
    (trip_facts.driver_work_shifts_job, trip_facts.DRIVER_SHIFTS_SQL),
    (trip_facts.trip_city_flows_job, trip_facts.CITY_FLOWS_SQL),
    (trip_facts.holiday_demand_report_job, trip_facts.HOLIDAY_DEMAND_SQL),
    (sales.sales_fact_build_job, sales.SALES_FACT_SQL),
    (sales.product_inventory_balance_job, sales.INVENTORY_BALANCE_SQL),
    (bikeshare.station_capacity_usage_job, bikeshare.CAPACITY_USAGE_SQL),
    (bikeshare.station_outage_spells_job, bikeshare.OUTAGE_SPELLS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", NEWER_CASES, ids=[c[0].__name__ for c in NEWER_CASES])
def test_newer_job_matches_sql(spark, data_root, tables, job, sql):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    assert diff(job(spark, folder), folder, sql) is None
