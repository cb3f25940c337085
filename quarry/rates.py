"""Exchange-rate history: append, idempotent keep-latest merge, and currency conversion."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.temporal import year_month, yyyymmdd_to_date
from quarry.operators.asof import as_of_join
from quarry.plans.layout import sibling_table, swap_tables
from quarry.sources.payloads import rate_rows

RATE_KEY = ["date", "currencyFrom", "currencyTo"]
HISTORY_COLUMNS = RATE_KEY + ["rate"]


def rate_candidates(payloads: DataFrame) -> DataFrame:
    """Rate rows of every successful payload, each with its payload's ``fetched_at``."""
    return rate_rows(payloads, keep=("fetched_at",))


def keep_latest(candidates: DataFrame) -> DataFrame:
    """One row per (date, currencyFrom, currencyTo): the latest fetch wins, then the larger rate.

    ``max`` over (fetched_at, rate) is associative and commutative, so merging
    the same payloads in any order or batch split gives the same table, and it
    combines map-side before the shuffle.
    """
    best = candidates.groupBy(*RATE_KEY).agg(F.max(F.struct("fetched_at", "rate")).alias("_b"))
    return best.select(*RATE_KEY, F.col("_b.rate").alias("rate"), F.col("_b.fetched_at").alias("fetched_at"))


def merge_rates(spark: SparkSession, table: str, candidates: DataFrame) -> None:
    """Merge candidate rates into the history table by day and currency pair.

    The merged table is built in staging and swapped in, so a failed merge
    leaves the history unchanged; replaying a batch changes nothing.  The
    previous version stays under a backup name.
    """
    token = uuid.uuid4().hex[:8]
    staging, backup = sibling_table(table, f"staging_{token}"), sibling_table(table, f"backup_{token}")
    current = spark.table(table).select(*RATE_KEY, "rate", "fetched_at")
    merged = keep_latest(current.unionByName(candidates.select(*RATE_KEY, "rate", "fetched_at")))
    merged.write.format("parquet").saveAsTable(staging)
    swap_tables(spark, table, staging, backup)


def rate_day(date_col) -> F.Column:
    """The calendar day of a rate's zoned midnight timestamp, whatever the session zone."""
    return F.date_from_unix_date((F.unix_seconds(date_col) / 86400).cast("int"))


# Currency that trip amounts are recorded in; only rates from it are used for conversion.
TRIP_CURRENCY = "EUR"


def revenue_in_currencies(trips: DataFrame, rates: DataFrame, base: str = TRIP_CURRENCY) -> DataFrame:
    """Monthly trip revenue converted with each trip day's rate, per target currency.

    Trips are first reduced to one row per day (count and exact sum of
    ``total_amount``); since a day has one rate per currency, the sum of the
    per-trip products equals rate x the day's sum.  Only days x currencies are
    joined, never trips x currencies.
    """
    daily = (trips.filter(F.col("total_amount").isNotNull())
                  .groupBy(yyyymmdd_to_date("date_id").alias("day"))
                  .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total")))
    day_rates = (rates.filter(F.col("currencyFrom") == base)
                      .select(rate_day(F.col("date")).alias("day"), F.col("currencyTo").alias("currency"), "rate"))
    converted = daily.join(day_rates, "day").select(
        year_month("day").alias("year_month"), "currency", "trips",
        (F.col("total").cast("decimal(20,4)") * F.col("rate").cast("decimal(17,5)")).alias("amount"))
    return (converted.groupBy("year_month", "currency")
                     .agg(F.sum("trips").cast("bigint").alias("trip_count"),
                          F.round(F.sum("amount"), 2).cast("decimal(38,2)").alias("converted_total")))


def rate_gaps(history: DataFrame) -> DataFrame:
    """Days without a rate between each currency pair's first and last day in the history.

    Each pair expands only its own day span (bounded by the calendar, not by
    the data volume) and is anti-joined with the days it has.
    """
    days = history.select("currencyFrom", "currencyTo", rate_day(F.col("date")).alias("day"))
    spans = days.groupBy("currencyFrom", "currencyTo").agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    every_day = spans.select("currencyFrom", "currencyTo",
                             F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("missing_day"))
    present = days.withColumnRenamed("day", "missing_day")
    return every_day.join(present, ["currencyFrom", "currencyTo", "missing_day"], "left_anti")


def totals_in_currency(trips: DataFrame, rates: DataFrame, currency: str, base: str = TRIP_CURRENCY) -> DataFrame:
    """Every trip's total in another currency, at the last rate known by its day.

    Trips before the first rate keep NULLs; amounts are exact and rounded half away from zero to 4 decimals.
    """
    known = (rates.where((F.col("currencyFrom") == base) & (F.col("currencyTo") == currency) & F.col("rate").isNotNull())
                  .select(rate_day(F.col("date")).alias("day"), "rate"))
    dated = trips.select("date_id", "medallion_id", "hackney_license_id", "pickup_time_id", "total_amount", yyyymmdd_to_date("date_id").alias("day"))
    converted = F.round(F.col("total_amount") * F.col("rate"), 4).cast("decimal(38,4)")
    return (as_of_join(dated, known, "day", ["rate"], known_at="rate_date").drop("day")
            .select("date_id", "medallion_id", "hackney_license_id", "pickup_time_id", "total_amount", "rate_date", "rate",
                    converted.alias("converted_total")))
