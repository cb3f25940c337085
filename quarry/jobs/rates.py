"""Exchange-rate jobs: history append, keep-latest merge and revenue conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry import rates as RT
from quarry.sources.payloads import decode_payloads
from quarry.tables import read_table
from quarry.workspace import Workspace

RATE_ROWS_SQL = """
WITH p AS (SELECT fetched_at, payload FROM rate_payload
           WHERE json_valid(payload) AND json_type(json_extract(payload, '$.rates')) = 'OBJECT'),
e AS (SELECT fetched_at, payload, unnest(json_keys(json_extract(payload, '$.rates'))) AS k FROM p)
SELECT CAST(CAST(try_strptime(json_extract_string(payload, '$.date'), '%Y-%m-%d') AS DATE) AS TIMESTAMP) AT TIME ZONE 'UTC' AS date,
       json_extract_string(payload, '$.base') AS "currencyFrom",
       k AS "currencyTo",
       TRY_CAST(json_extract_string(json_extract(payload, '$.rates'), '$."' || k || '"') AS DECIMAL(18,5)) AS rate,
       fetched_at
FROM e
"""

EXCHANGE_RATE_HISTORY_SQL = f"""SELECT date, "currencyFrom", "currencyTo", rate FROM ({RATE_ROWS_SQL})"""

EXCHANGE_RATE_UPSERT_SQL = f"""
SELECT date, "currencyFrom", "currencyTo",
       first(rate ORDER BY fetched_at DESC, rate DESC NULLS LAST) AS rate, max(fetched_at) AS fetched_at
FROM ({RATE_ROWS_SQL}) GROUP BY 1, 2, 3
"""

REVENUE_IN_CURRENCY_SQL = f"""
WITH r AS ({EXCHANGE_RATE_UPSERT_SQL}),
t AS (SELECT CAST(try_strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE) AS d, total_amount
      FROM taxi_trip WHERE total_amount IS NOT NULL)
SELECT strftime(t.d, '%Y-%m') AS year_month, r."currencyTo" AS currency, count(*) AS trip_count,
       CAST(round(sum(t.total_amount * r.rate), 2) AS DECIMAL(38,2)) AS converted_total
FROM t JOIN r ON t.d = CAST(r.date AS DATE) AND r."currencyFrom" = 'EUR'
GROUP BY 1, 2
"""


def exchange_rate_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one dated row per currency of every landed response to the rate history."""
    ws = Workspace(spark, "exchange_rate_history")
    rows = RT.rate_candidates(read_table(spark, data_dir, "rate_payload")).select(*RT.HISTORY_COLUMNS)
    rows.write.mode("append").format("parquet").saveAsTable(ws.table("rate_history"))
    return ws.read("rate_history")


def build_rate_table(spark: SparkSession, data_dir: str, ws: Workspace) -> str:
    """Create the keyed rate history and merge every landed response into it."""
    table = ws.table("rate_history")
    candidates = RT.rate_candidates(read_table(spark, data_dir, "rate_payload"))
    candidates.limit(0).select(*RT.RATE_KEY, "rate", "fetched_at").write.format("parquet").saveAsTable(table)
    RT.merge_rates(spark, table, candidates)
    return table


def exchange_rate_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one rate per day and currency pair, from the latest fetched response."""
    ws = Workspace(spark, "exchange_rate_upsert")
    return spark.table(build_rate_table(spark, data_dir, ws))


def trip_revenue_in_currency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trip revenue in every currency with a rate on the trip's day."""
    ws = Workspace(spark, "revenue_in_currency")
    rates = spark.table(build_rate_table(spark, data_dir, ws))
    return RT.revenue_in_currencies(read_table(spark, data_dir, "taxi_trip"), rates)


RATE_GAP_SQL = f"""
WITH h AS (SELECT "currencyFrom", "currencyTo", CAST(date AS DATE) AS d FROM ({EXCHANGE_RATE_UPSERT_SQL})),
s AS (SELECT "currencyFrom", "currencyTo", min(d) AS lo, max(d) AS hi FROM h GROUP BY 1, 2),
e AS (SELECT "currencyFrom", "currencyTo",
             CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS missing_day
      FROM s)
SELECT e.* FROM e
WHERE NOT EXISTS (SELECT 1 FROM h WHERE h."currencyFrom" = e."currencyFrom" AND h."currencyTo" = e."currencyTo" AND h.d = e.missing_day)
"""


def rate_gap_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days each currency pair lacks a rate between its first and last day, after merging
    every landed response; conversions on those days have no rate to use."""
    ws = Workspace(spark, "rate_gaps")
    return RT.rate_gaps(spark.table(build_rate_table(spark, data_dir, ws)))


def decode_base64_payloads(encoded: DataFrame) -> DataFrame:
    """Decode base64 payloads (column ``encoded``), parse their JSON and flag rows that fail."""
    return decode_payloads(encoded, "encoded", {"base": "$.base", "rate_date": "$.date"}, keep=("fetched_at",))


TRIP_TOTALS_IN_DOLLARS_SQL = f"""
WITH r AS (SELECT CAST(date AS DATE) AS rate_date, rate FROM ({EXCHANGE_RATE_UPSERT_SQL})
           WHERE "currencyFrom" = 'EUR' AND "currencyTo" = 'USD' AND rate IS NOT NULL),
t AS (SELECT *, CAST(try_strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM taxi_trip)
SELECT date_id, medallion_id, hackney_license_id, pickup_time_id, total_amount, rate_date, rate,
       CAST(round(CAST(total_amount AS DECIMAL(19,4)) * CAST(rate AS DECIMAL(18,5)), 4) AS DECIMAL(38,4)) AS converted_total
FROM t ASOF LEFT JOIN r ON t.d >= r.rate_date
"""


def trip_totals_in_dollars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip's total in US dollars at the last exchange rate known by its day, also where days lack a rate."""
    ws = Workspace(spark, "trip_totals_in_dollars")
    return RT.totals_in_currency(read_table(spark, data_dir, "taxi_trip"), spark.table(build_rate_table(spark, data_dir, ws)), "USD")
