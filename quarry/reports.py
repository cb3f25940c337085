"""Reports over the taxi star schema.

Dimensions (zones, medallions, drivers, calendar) are small and fixed in size;
the planner broadcasts them by their size, so the trip fact rarely shuffles for
a join.  Aggregates combine map-side before their single exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.temporal import year_month, yyyymmdd_to_date
from quarry.functions.text import fold, trim_fold
from quarry.operators.ranking import rank_within, top_n_per_group

CARD, CASH = "crd", "csh"


def payment_kind(c: Column | str = "payment_type") -> Column:
    """card / cash / other, comparing the code without surrounding blanks or case."""
    code = trim_fold(c)
    return F.when(code == CARD, F.lit("card")).when(code == CASH, F.lit("cash")).otherwise(F.lit("other"))


def pickup_locations(trips: DataFrame, zones: DataFrame, keep_unmatched: bool = False) -> DataFrame:
    """Trips with their pickup zone's county, city and state (raw text)."""
    z = zones.select(F.col("geography_id"), "county", "city", "state")
    how = "left" if keep_unmatched else "inner"
    return trips.join(z, trips["pickup_geography_id"] == z["geography_id"], how)


def location_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickup trips per (county, city, state), text folded to lower case without trailing blanks."""
    located = pickup_locations(trips, zones)
    return (located.groupBy(fold("county").alias("county"), fold("city").alias("city"),
                            fold("state").alias("state"))
                   .agg(F.count(F.lit(1)).alias("trip_count")))


def top_cities(trips: DataFrame, zones: DataFrame, state: str, n: int = 3, more_than: int = 100) -> DataFrame:
    """Cities ranked by pickup trips within each county of one state; top ``n`` above ``more_than``.

    Unmatched trips are kept by the join but drop out at the state filter, as
    the state of an unknown zone is NULL.
    """
    located = pickup_locations(trips, zones, keep_unmatched=True).filter(fold("state") == state.lower().rstrip(" "))
    counts = (located.groupBy(fold("county").alias("county"), fold("city").alias("city"))
                     .agg(F.count(F.lit(1)).alias("total_trips")))
    return top_n_per_group(counts, "county", "total_trips", n=n, more_than=more_than) \
        .select("county", "city", "total_trips", "rank")


def top_cities_from_summary(summary: DataFrame, state: str, n: int = 3, more_than: int = 100) -> DataFrame:
    """The same report answered from the stored (county, city, state) summary."""
    counts = (summary.filter(F.col("state") == state.lower().rstrip(" "))
                     .groupBy("county", "city").agg(F.sum("trip_count").alias("total_trips")))
    return top_n_per_group(counts, "county", "total_trips", n=n, more_than=more_than) \
        .select("county", "city", "total_trips", "rank")


def payment_pivot(trips: DataFrame) -> DataFrame:
    """Per medallion: trips by payment kind, card tips, largest cash fare and the
    truncated average passenger count."""
    kind = payment_kind()
    card, cash = kind == "card", kind == "cash"
    avg = F.expr("sum(passenger_count) div nullif(count(passenger_count), 0)")
    return trips.groupBy("medallion_id").agg(
        F.count_if(card).alias("card_trips"),
        F.count_if(cash).alias("cash_trips"),
        F.count_if(kind == "other").alias("other_trips"),
        F.coalesce(F.sum(F.when(card, F.col("tip_amount"))), F.lit(0)).cast("decimal(29,4)").alias("card_tips"),
        F.max(F.when(cash, F.col("fare_amount"))).alias("max_cash_fare"),
        avg.cast("int").alias("avg_passengers"),
    )


def card_cash_by_shift(trips: DataFrame) -> DataFrame:
    """Card and cash totals per shift (date, medallion, driver), for shifts with both.

    This is the inner join of a card summary and a cash summary on the three
    shift columns, computed as one aggregation: both summaries group by the same
    key, so joining them equals keeping the groups that have both kinds.  One
    scan and one exchange instead of two of each.
    """
    kind = payment_kind()
    card, cash = kind == "card", kind == "cash"
    shift = ["date_id", "medallion_id", "hackney_license_id"]
    both = trips.filter(kind != "other").groupBy(*shift).agg(
        F.count_if(card).alias("card_trips"),
        F.sum(F.when(card, F.col("total_amount"))).alias("card_total"),
        F.count_if(cash).alias("cash_trips"),
        F.sum(F.when(cash, F.col("total_amount"))).alias("cash_total"))
    return both.filter((F.col("card_trips") > 0) & (F.col("cash_trips") > 0))


def daily_zone_revenue(trips: DataFrame) -> DataFrame:
    return (trips.groupBy(yyyymmdd_to_date("date_id").alias("trip_date"), "pickup_geography_id")
                 .agg(F.count(F.lit(1)).alias("trip_count"),
                      F.sum("fare_amount").alias("fare_sum"),
                      F.sum("tip_amount").alias("tip_sum"),
                      F.sum("total_amount").alias("total_sum"),
                      F.avg("trip_distance_miles").alias("avg_distance")))


def medallion_monthly_activity(trips: DataFrame) -> DataFrame:
    """Per medallion and month: trips, revenue and distinct drivers, ranked within the month."""
    monthly = (trips.groupBy(year_month(yyyymmdd_to_date("date_id")).alias("year_month"), "medallion_id")
                    .agg(F.count(F.lit(1)).alias("trip_count"),
                         F.sum("total_amount").alias("revenue"),
                         F.count_distinct("hackney_license_id").alias("drivers")))
    return rank_within(monthly, ["year_month"], [F.col("trip_count").desc()])


def star_report(trips: DataFrame, zones: DataFrame, medallions: DataFrame, drivers: DataFrame,
                calendar: DataFrame) -> DataFrame:
    """Monthly trips, revenue, medallions and drivers per pickup state through all dimensions."""
    z = zones.select("geography_id", "state")
    m = medallions.select("medallion_id")
    h = drivers.select("hackney_license_id")
    c = calendar.select("DateKey", "Year", "MonthKey")
    joined = (trips.join(z, trips["pickup_geography_id"] == z["geography_id"])
                   .join(m, "medallion_id").join(h, "hackney_license_id")
                   .join(c, trips["date_id"] == c["DateKey"]))
    # One row per (state, month, medallion, driver) first: the two distinct counts then
    # expand that small set instead of every trip.
    keys = [F.upper(F.rtrim("state")).alias("state"), "Year", "MonthKey"]
    pairs = (joined.groupBy(*keys, "medallion_id", "hackney_license_id")
                   .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_total")))
    return (pairs.groupBy("state", "Year", "MonthKey")
                 .agg(F.sum("_n").cast("bigint").alias("trip_count"),
                      F.sum("_total").cast("decimal(29,4)").alias("total_amount_sum"),
                      F.count_distinct("medallion_id").alias("medallions"),
                      F.count_distinct("hackney_license_id").alias("drivers")))


def orphan_keys(trips: DataFrame, zones: DataFrame, medallions: DataFrame, drivers: DataFrame) -> DataFrame:
    """NULL and unmatched foreign keys of the trip fact, in one pass over the trips."""
    checks = [("pickup_geography_id", zones, "geography_id"),
              ("dropoff_geography_id", zones, "geography_id"),
              ("medallion_id", medallions, "medallion_id"),
              ("hackney_license_id", drivers, "hackney_license_id")]
    flagged = trips.select(*[c for c, _, _ in checks])
    for i, (col, dim, key) in enumerate(checks):
        keys = dim.select(F.col(key).alias(f"_k{i}")).distinct()
        flagged = flagged.join(keys, flagged[col] == keys[f"_k{i}"], "left")
    aggs = []
    for i, (col, _, _) in enumerate(checks):
        aggs += [F.count_if(F.col(col).isNull()).alias(f"n{i}"),
                 F.count_if(F.col(col).isNotNull() & F.col(f"_k{i}").isNull()).alias(f"o{i}")]
    rows = F.array(*[F.struct(F.lit(c).alias("key_name"), F.col(f"n{i}").alias("null_rows"),
                              F.col(f"o{i}").alias("orphan_rows")) for i, (c, _, _) in enumerate(checks)])
    return flagged.agg(*aggs).select(F.inline(rows))


# Sense rules on trip amounts, durations, passengers and coordinates, in report order.
AMOUNT_RULES = ["total_mismatch", "negative_fare", "bad_duration", "zero_passengers", "zero_coordinates"]


def amount_rule_flags(trips: DataFrame) -> dict[str, Column]:
    """Rule name -> condition that is true when a trip breaks it (never NULL)."""
    parts = ["fare_amount", "surcharge_amount", "tax_amount", "tip_amount", "tolls_amount"]
    all_present = F.lit(True)
    for c in parts + ["total_amount"]:
        all_present = all_present & F.col(c).isNotNull()
    summed = F.col(parts[0])
    for c in parts[1:]:
        summed = summed + F.col(c)
    dur = F.col("trip_duration_seconds")
    return {
        "total_mismatch": all_present & (F.col("total_amount") != summed),
        "negative_fare": F.coalesce(F.col("fare_amount") < 0, F.lit(False)),
        "bad_duration": F.coalesce((dur <= 0) | (dur > 86400), F.lit(False)),
        "zero_passengers": F.coalesce(F.col("passenger_count") == 0, F.lit(False)),
        "zero_coordinates": F.coalesce((F.col("pickup_latitude") == 0) & (F.col("pickup_longitude") == 0), F.lit(False)),
    }


def with_broken_rules(trips: DataFrame) -> DataFrame:
    """Trips with ``broken_rules``: the sense rules each one breaks (empty when none)."""
    flags = amount_rule_flags(trips)
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in flags.items()]))
    return trips.withColumn("broken_rules", broken)


def rule_failures(checked: DataFrame) -> DataFrame:
    """Failing rows per rule, plus ``any``; every rule appears, 0 when none fail."""
    aggs = [F.count_if(F.array_contains("broken_rules", r)).alias(r) for r in AMOUNT_RULES]
    aggs.append(F.count_if(F.size("broken_rules") > 0).alias("any"))
    rows = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("failing_rows")) for r in AMOUNT_RULES + ["any"]])
    return checked.agg(*aggs).select(F.inline(rows))


# Second of the day at which the late shift starts (15:00).
LATE_SHIFT_START = 15 * 3600


def shift_drivers(trips: DataFrame) -> DataFrame:
    """Per medallion, month and shift (early before 15:00, late from 15:00): trips, the driver
    with the most trips (ties to the smaller driver id) and the share of trips that driver drove.

    Trips are first counted per driver (map-side combined), so a busy medallion
    costs one row per driver and task before the second grouping.
    """
    shift = F.when(F.col("pickup_time_id") < LATE_SHIFT_START, F.lit("early")).otherwise(F.lit("late"))
    per_driver = (trips.groupBy("medallion_id", year_month(yyyymmdd_to_date("date_id")).alias("year_month"),
                                shift.alias("shift"), "hackney_license_id")
                       .agg(F.count(F.lit(1)).alias("_n")))
    best = F.min(F.struct((-F.col("_n")).alias("neg"), F.col("hackney_license_id").alias("driver")))
    out = (per_driver.groupBy("medallion_id", "year_month", "shift")
                     .agg(F.sum("_n").cast("bigint").alias("trips"), best.alias("_b")))
    return out.select("medallion_id", "year_month", "shift", "trips", F.col("_b.driver").alias("top_driver"),
                      (-F.col("_b.neg")).cast("bigint").alias("driver_trips"),
                      ((-F.col("_b.neg")) / F.col("trips")).alias("driver_share"))
