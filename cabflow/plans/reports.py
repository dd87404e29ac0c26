"""Analytical reports over the Gold star.

Every report joins the fact to broadcast dimensions (no shuffle of the fact),
aggregates with map-side partial aggregation, and only then sorts or ranks
the small aggregated result.  Means are computed from exact sums and counts
and rounded half-up once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.numeric import div_half_up, mean_half_up, pct_half_up
from cabflow.functions.timeparts import month_index, year_month_text
from cabflow.operators.intervals import daily_peak
from cabflow.operators.joins import Role, paired_off, star_join
from cabflow.operators.profiling import nearest_rank_quantile, sweep
from cabflow.plans import taxi
from cabflow.plans.gold import Gold


def _count() -> Column:
    return F.count(F.lit(1))


def _with_mean(df: DataFrame, out: str, total: str, count: str, scale: int, places: int) -> DataFrame:
    return df.withColumn(out, mean_half_up(F.col(total), F.col(count), scale, places)).drop(total, count)


def _pickup_date(g: Gold, columns: Sequence[str] = ("year_month",), prefix: str = "") -> Role:
    return Role("pickup_date_key", g.dim_date, "date_key", list(columns), prefix)


def revenue_by_month_payment(g: Gold, unit: int = 1) -> DataFrame:
    """Trips and revenue per pickup month and payment type (the flagship report).

    Revenue is in multiples of ``unit``, such as 1,000,000, with 2 places.
    """
    star = star_join(g.fact, [
        _pickup_date(g),
        Role("payment_type_id", g.dim_payment_type, "payment_type_id", ["payment_type_description"]),
    ])
    return (
        star.groupBy("year_month", "payment_type_description")
        .agg(_count().alias("trips"), F.round(F.sum("total_amount") / unit, 2).cast("decimal(22,2)").alias("revenue"))
        .orderBy("year_month", F.desc("trips"))
    )


def top_pickup_zones(g: Gold, k: int = 10, by: Sequence[str] = ("borough", "zone_name")) -> DataFrame:
    """The ``k`` busiest pickup zones grouped by ``by`` with mean miles (2 places)
    and minutes (1 place); ties broken by the group columns ascending."""
    star = star_join(g.fact, [Role("pickup_location_id", g.dim_zone, "location_id", ["borough", "zone_name"])])
    agg = star.groupBy(*by).agg(
        _count().alias("trips"),
        F.sum("trip_distance_miles").alias("_sm"), F.count("trip_distance_miles").alias("_nm"),
        F.sum("trip_duration_minutes").alias("_sd"), F.count("trip_duration_minutes").alias("_nd"),
    )
    agg = _with_mean(agg, "avg_miles", "_sm", "_nm", 2, 2)
    agg = agg.withColumn("avg_minutes", mean_half_up(F.col("_sd"), F.col("_nd"), 2, 1)).drop("_sd", "_nd")
    return agg.orderBy(F.desc("trips"), *[F.asc(c) for c in by]).limit(k)


def day_part_report(g: Gold, measure: str, output: str) -> DataFrame:
    """Trips and the mean of ``measure`` per pickup day part and weekend flag."""
    star = star_join(g.fact, [
        Role("pickup_time_key", g.dim_time, "time_key", ["day_part"]),
        _pickup_date(g, ["is_weekend"]),
    ])
    agg = star.groupBy("day_part", "is_weekend").agg(
        _count().alias("trips"), F.sum(measure).alias("_s"), F.count(measure).alias("_n"))
    return _with_mean(agg, output, "_s", "_n", 2, 2)


def tip_by_day_part(g: Gold) -> DataFrame:
    return day_part_report(g, "tip_amount", "avg_tip").orderBy("day_part", "is_weekend")


def ticket_by_day_part(g: Gold) -> DataFrame:
    return day_part_report(g, "total_amount", "avg_ticket").orderBy("is_weekend", F.desc("trips"))


def payment_growth(monthly: DataFrame, base_month: str = "2025-01", current_month: str = "2026-07") -> DataFrame:
    """Change in trips per payment type between two months of the monthly report."""
    agg = (
        monthly.where(F.col("year_month").isin(base_month, current_month))
        .groupBy("payment_type_description")
        .agg(
            F.sum(F.when(F.col("year_month") == base_month, F.col("trips")).otherwise(0)).alias("base_trips"),
            F.sum(F.when(F.col("year_month") == current_month, F.col("trips")).otherwise(0)).alias("current_trips"),
        )
    )
    growth = pct_half_up(F.col("current_trips") - F.col("base_trips"), F.col("base_trips"), 2, 12)
    return agg.select(
        "payment_type_description", F.col("base_trips").cast("long"), F.col("current_trips").cast("long"),
        growth.alias("growth_pct"),
    )


def month_over_month_by_payment(monthly: DataFrame) -> DataFrame:
    """Trips per payment type and month beside the calendar month before."""
    month = F.to_date(F.concat(F.col("year_month"), F.lit("-01")))
    cur = monthly.select("year_month", "payment_type_description", "trips",
                         month_index(month).alias("_m"))
    prev = cur.select(F.col("payment_type_description").alias("_p"), (F.col("_m") + 1).alias("_pm"),
                      F.col("trips").alias("prev_trips"))
    joined = cur.join(prev, (F.col("_m") == F.col("_pm")) &
                      F.col("payment_type_description").eqNullSafe(F.col("_p")), "left")
    return joined.select(
        "year_month", "payment_type_description", "trips", "prev_trips",
        pct_half_up(F.col("trips") - F.col("prev_trips"), F.col("prev_trips"), 2, 12).alias("change_pct"),
    )


def monthly_trip_kpis(g: Gold) -> DataFrame:
    """Trips, revenue, mean distance, duration and passengers per pickup month."""
    star = star_join(g.fact, [_pickup_date(g)])
    agg = star.groupBy("year_month").agg(
        _count().alias("trips"),
        F.sum("total_amount").cast("decimal(22,2)").alias("revenue"),
        F.sum("trip_distance_miles").alias("_sm"), F.count("trip_distance_miles").alias("_nm"),
        F.sum("trip_duration_minutes").alias("_sd"), F.count("trip_duration_minutes").alias("_nd"),
        F.sum("passenger_count").alias("_sp"), F.count("passenger_count").alias("_np"),
        F.count_if(F.col("payment_type_id") == taxi.FLEX_FARE_PAYMENT).alias("flex_trips"),
    )
    agg = _with_mean(agg, "avg_miles", "_sm", "_nm", 2, 2)
    agg = _with_mean(agg, "avg_minutes", "_sd", "_nd", 2, 2)
    agg = _with_mean(agg, "avg_passengers", "_sp", "_np", 0, 2)
    return agg.select("year_month", "trips", "revenue", "avg_miles", "avg_minutes", "avg_passengers",
                      "flex_trips")


def surcharge_totals_by_month(g: Gold) -> DataFrame:
    """Monthly sums of congestion, airport and CBD fees and tolls on clean trips."""
    star = star_join(g.fact, [_pickup_date(g)])
    return star.groupBy("year_month").agg(
        _count().alias("trips"),
        F.sum("congestion_surcharge_amount").cast("decimal(22,2)").alias("congestion_total"),
        F.sum("airport_fee_amount").cast("decimal(22,2)").alias("airport_fee_total"),
        F.sum("cbd_congestion_fee_amount").cast("decimal(22,2)").alias("cbd_fee_total"),
        F.sum("tolls_amount").cast("decimal(22,2)").alias("tolls_total"),
    )


def flex_fare_share_by_month(g: Gold) -> DataFrame:
    """Share of clean trips and revenue paid as flex fare, per month."""
    star = star_join(g.fact, [_pickup_date(g)])
    flex = F.col("payment_type_id") == taxi.FLEX_FARE_PAYMENT
    agg = star.groupBy("year_month").agg(
        _count().alias("trips"),
        F.count_if(flex).alias("flex_trips"),
        F.coalesce(F.sum(F.when(flex, F.col("total_amount"))), F.lit(0)).cast("decimal(22,2)").alias("flex_revenue"),
    )
    return agg.select("year_month", "trips", "flex_trips",
                      pct_half_up(F.col("flex_trips"), F.col("trips"), 2, 5).alias("flex_share_pct"),
                      "flex_revenue")


def borough_flows(g: Gold) -> DataFrame:
    """Trips, revenue and mean miles between pickup and dropoff boroughs."""
    star = star_join(g.fact, [
        Role("pickup_location_id", g.dim_zone, "location_id", ["borough"], "pickup_"),
        Role("dropoff_location_id", g.dim_zone, "location_id", ["borough"], "dropoff_"),
    ])
    agg = star.groupBy("pickup_borough", "dropoff_borough").agg(
        _count().alias("trips"),
        F.sum("total_amount").cast("decimal(22,2)").alias("revenue"),
        F.sum("trip_distance_miles").alias("_s"), F.count("trip_distance_miles").alias("_n"),
    )
    return _with_mean(agg, "avg_miles", "_s", "_n", 2, 2)


def airport_trips_by_month(g: Gold) -> DataFrame:
    """Monthly count, share and mean total of trips starting or ending at an airport."""
    star = star_join(g.fact, [
        _pickup_date(g),
        Role("pickup_location_id", g.dim_zone, "location_id", ["is_airport"], "pickup_"),
        Role("dropoff_location_id", g.dim_zone, "location_id", ["is_airport"], "dropoff_"),
    ])
    airport = F.col("pickup_is_airport") | F.col("dropoff_is_airport")
    agg = star.groupBy("year_month").agg(
        _count().alias("trips"),
        F.count_if(airport).alias("airport_trips"),
        F.sum(F.when(airport, F.col("total_amount"))).alias("_s"),
        F.count(F.when(airport, F.col("total_amount"))).alias("_n"),
    )
    agg = agg.withColumn("airport_share_pct", pct_half_up(F.col("airport_trips"), F.col("trips"), 2, 5))
    agg = _with_mean(agg, "airport_avg_total", "_s", "_n", 2, 2)
    return agg.select("year_month", "trips", "airport_trips", "airport_share_pct", "airport_avg_total")


def demand_by_weekday_hour(g: Gold) -> DataFrame:
    """Trips and mean duration per ISO weekday and pickup hour."""
    star = star_join(g.fact, [
        _pickup_date(g, ["day_of_week", "day_name"]),
        Role("pickup_time_key", g.dim_time, "time_key", ["hour_of_day"]),
    ])
    agg = star.groupBy("day_of_week", "day_name", "hour_of_day").agg(
        _count().alias("trips"),
        F.sum("trip_duration_minutes").alias("_s"), F.count("trip_duration_minutes").alias("_n"),
    )
    return _with_mean(agg, "avg_minutes", "_s", "_n", 2, 2)


def rush_hour_share_by_vendor(g: Gold) -> DataFrame:
    """Per vendor, trips and the share picked up in the rush-hour window."""
    star = star_join(g.fact, [
        Role("vendor_id", g.dim_vendor, "vendor_id", ["vendor_name"]),
        Role("pickup_time_key", g.dim_time, "time_key", ["is_rush_hour_window"]),
    ])
    agg = star.groupBy("vendor_id", "vendor_name").agg(
        _count().alias("trips"), F.count_if(F.col("is_rush_hour_window")).alias("rush_trips"))
    return agg.withColumn("rush_share_pct", pct_half_up(F.col("rush_trips"), F.col("trips"), 2, 5))


def rate_code_mix_by_month(g: Gold) -> DataFrame:
    """Monthly trips and revenue per rate code, flagging airport rates."""
    star = star_join(g.fact, [
        _pickup_date(g),
        Role("rate_code_id", g.dim_rate_code, "rate_code_id", ["rate_code_description", "is_airport_rate"],
             "dim_"),
    ])
    return star.groupBy(
        "year_month", "rate_code_id",
        F.col("dim_rate_code_description").alias("rate_code_description"),
        F.col("dim_is_airport_rate").alias("is_airport_rate"),
    ).agg(_count().alias("trips"), F.sum("total_amount").cast("decimal(22,2)").alias("revenue"))


def tip_rate_by_borough_payment(g: Gold) -> DataFrame:
    """Tip as a share of fare per pickup borough and payment type, for paid trips with a positive fare."""
    star = star_join(g.fact.where(F.col("fare_amount") > 0), [
        Role("pickup_location_id", g.dim_zone, "location_id", ["borough"]),
        Role("payment_type_id", g.dim_payment_type, "payment_type_id",
             ["payment_type_description", "is_paid_trip"]),
    ]).where(F.col("is_paid_trip"))
    agg = star.groupBy("borough", "payment_type_description").agg(
        _count().alias("trips"),
        F.sum("tip_amount").cast("decimal(22,2)").alias("tip_total"),
        F.sum("fare_amount").cast("decimal(22,2)").alias("fare_total"),
    )
    return agg.withColumn("tip_rate_pct",
                          pct_half_up(F.col("tip_total"), F.col("fare_total"), 2, 12, scale=2))


def overnight_trips_by_month(g: Gold) -> DataFrame:
    """Trips whose dropoff falls on a later day than the pickup, and month-end crossings."""
    star = star_join(g.fact, [
        _pickup_date(g, ["full_date", "year_month"], "pickup_"),
        Role("dropoff_date_key", g.dim_date, "date_key", ["full_date", "year_month"], "dropoff_"),
    ])
    overnight = F.col("dropoff_full_date") > F.col("pickup_full_date")
    return star.groupBy(F.col("pickup_year_month").alias("year_month")).agg(
        _count().alias("trips"),
        F.count_if(overnight).alias("overnight_trips"),
        F.count_if(overnight & (F.col("dropoff_year_month") != F.col("pickup_year_month")))
        .alias("month_end_crossings"),
    )


def speed_by_zone_hour(g: Gold) -> DataFrame:
    """Mean speed (mph) per pickup zone and hour over trips with positive distance and duration."""
    moving = g.fact.where((F.col("trip_distance_miles") > 0) & (F.col("trip_duration_minutes") > 0))
    star = star_join(moving, [Role("pickup_location_id", g.dim_zone, "location_id", ["zone_name"])])
    agg = star.groupBy("pickup_location_id", "pickup_time_key", "zone_name").agg(
        _count().alias("trips"),
        F.sum("trip_distance_miles").alias("_d"), F.sum("trip_duration_minutes").alias("_m"),
    )
    return agg.select(
        "pickup_location_id", "pickup_time_key", "zone_name", "trips",
        (F.lit(60.0) * F.col("_d").cast("double") / F.col("_m").cast("double")).alias("mph"),
    )


def top_revenue_zones_per_borough(g: Gold, k: int = 3) -> DataFrame:
    """The ``k`` pickup zones with most revenue in each borough (ties by location id)."""
    star = star_join(g.fact, [Role("pickup_location_id", g.dim_zone, "location_id", ["borough", "zone_name"])])
    per_zone = (
        star.groupBy("borough", F.col("pickup_location_id").alias("location_id"), "zone_name")
        .agg(_count().alias("trips"), F.sum("total_amount").cast("decimal(22,2)").alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    rank = F.row_number().over(Window.partitionBy("borough").orderBy(F.desc("revenue"), F.asc("location_id")))
    return (
        per_zone.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
        .select("borough", "rank", "location_id", "zone_name", "trips", "revenue")
    )


def request_source_mix(g: Gold, first_month: str = "2026-06") -> DataFrame:
    """Trips and mean total per normalized request source, for months from ``first_month`` on."""
    star = star_join(g.fact, [_pickup_date(g)]).where(F.col("year_month") >= first_month)
    agg = star.groupBy("year_month", "request_source").agg(
        _count().alias("trips"), F.sum("total_amount").alias("_s"), F.count("total_amount").alias("_n"))
    return _with_mean(agg, "avg_total", "_s", "_n", 2, 2)


def duration_quantiles_by_borough(g: Gold, accuracy: int = 100_000) -> DataFrame:
    """Trips and approximate median and 90th-percentile minutes per pickup borough.

    ``percentile_approx`` keeps a mergeable sketch per group, so a large
    borough is summarized map-side instead of being collected in one task.
    Each quantile is picked from a small sweep of nearby percentages so that
    its rank is the one nearest to q * n, even in a borough with few trips.
    """
    star = star_join(g.fact, [Role("pickup_location_id", g.dim_zone, "location_id", ["borough"])])
    minutes = "trip_duration_minutes"
    agg = star.groupBy("borough").agg(
        _count().alias("trips"), F.count(minutes).alias("_n"),
        F.percentile_approx(minutes, sweep(0.5), accuracy).alias("_q50"),
        F.percentile_approx(minutes, sweep(0.9), accuracy).alias("_q90"),
    )
    return agg.select(
        "borough", "trips",
        nearest_rank_quantile("_q50", "_n", 0.5).cast("decimal(10,2)").alias("p50_minutes"),
        nearest_rank_quantile("_q90", "_n", 0.9).cast("decimal(10,2)").alias("p90_minutes"),
    )


STAR_COLUMNS = [
    "trip_key", "pickup_full_date", "dropoff_full_date", "pickup_day_part", "dropoff_day_part",
    "pickup_zone_name", "pickup_borough", "dropoff_zone_name", "dropoff_borough", "vendor_name",
    "rate_code_description", "payment_type_description", "total_amount",
]


def star_join_trips(g: Gold) -> DataFrame:
    """The fact joined to all nine dimension roles."""
    star = star_join(g.fact, [
        Role("pickup_date_key", g.dim_date, "date_key", ["full_date"], "pickup_"),
        Role("dropoff_date_key", g.dim_date, "date_key", ["full_date"], "dropoff_"),
        Role("pickup_time_key", g.dim_time, "time_key", ["day_part"], "pickup_"),
        Role("dropoff_time_key", g.dim_time, "time_key", ["day_part"], "dropoff_"),
        Role("pickup_location_id", g.dim_zone, "location_id", ["zone_name", "borough"], "pickup_"),
        Role("dropoff_location_id", g.dim_zone, "location_id", ["zone_name", "borough"], "dropoff_"),
        Role("vendor_id", g.dim_vendor, "vendor_id", ["vendor_name"]),
        Role("rate_code_id", g.dim_rate_code, "rate_code_id", ["rate_code_description"], "dim_"),
        Role("payment_type_id", g.dim_payment_type, "payment_type_id", ["payment_type_description"], "dim_"),
    ])
    star = star.withColumnRenamed("dim_rate_code_description", "rate_code_description") \
        .withColumnRenamed("dim_payment_type_description", "payment_type_description")
    return star.select(*STAR_COLUMNS)


def months_restated(before: DataFrame, after: DataFrame) -> DataFrame:
    """Clean trips and revenue per pickup month in two versions of the Silver table, and their change."""
    both = before.select("pickup_datetime", "total_amount", F.lit(True).alias("old")).unionByName(
        after.select("pickup_datetime", "total_amount", F.lit(False).alias("old")))
    revenue = lambda side: F.coalesce(F.sum(F.when(side, F.col("total_amount"))), F.lit(0)).cast("decimal(22,2)")
    months = both.where("pickup_datetime is not null").groupBy(year_month_text(F.col("pickup_datetime")).alias("year_month")).agg(
        F.count_if("old").alias("trips_before"), F.count_if(~F.col("old")).alias("trips_after"),
        revenue(F.col("old")).alias("revenue_before"), revenue(~F.col("old")).alias("revenue_after"))
    return months.select(
        "year_month", "trips_before", "trips_after", (F.col("trips_after") - F.col("trips_before")).alias("trips_change"),
        "revenue_before", "revenue_after",
        (F.col("revenue_after") - F.col("revenue_before")).cast("decimal(22,2)").alias("revenue_change"))


def daily_trip_trend(fact: DataFrame) -> DataFrame:
    """Trips, revenue and a seven-day average for every day of the loaded periods, days without trips included."""
    day = F.to_date(F.col("pickup_datetime"))
    daily = fact.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    days = fact.agg(F.min("source_period").alias("first"), F.last_day(F.max("source_period")).alias("last")).where(
        "first is not null").select(F.explode(F.sequence("first", "last")).alias("trip_date"))
    trips = F.coalesce("trips", F.lit(0)).cast("long")
    week = Window.orderBy("trip_date").rowsBetween(-6, 0)  # one row per calendar day
    return days.join(daily, F.col("trip_date") == F.col("day"), "left").select(
        "trip_date", trips.alias("trips"), F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("revenue"),
    ).withColumn("avg_trips_7d", div_half_up(F.sum("trips").over(week), F.count(F.lit(1)).over(week), 2, 12))


def revenue_net_of_reversals(fact: DataFrame, audit: DataFrame) -> DataFrame:
    """Monthly revenue less the trips that accounting reversals cancel.

    A reversal is a first-ranked row with a negative total.  It cancels one
    trip of the opposite total, with the same vendor, times and zones; no trip
    is cancelled twice.
    """
    same = ["vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id", "total_amount"]
    reversals = audit.where("total_amount < 0 and duplicate_rank = 1").withColumn(
        "total_amount", (-F.col("total_amount")).cast("decimal(12,2)"))
    alike = paired_off(fact.where("pickup_datetime is not null"), reversals, same).where("left_rows > 0")
    amount = F.coalesce("total_amount", F.lit(0))
    monthly = alike.groupBy(year_month_text(F.col("pickup_datetime")).alias("year_month")).agg(
        F.sum("left_rows").alias("trips"), F.sum(amount * F.col("left_rows")).cast("decimal(22,2)").alias("revenue"),
        F.sum("pairs").alias("reversed_trips"),
        F.sum(amount * F.col("pairs")).cast("decimal(22,2)").alias("reversed_revenue"))
    return monthly.withColumn("net_revenue", (F.col("revenue") - F.col("reversed_revenue")).cast("decimal(22,2)"))


def peak_trips_under_way(fact: DataFrame) -> DataFrame:
    """Greatest number of trips under way at once on each day, and when it is first reached, to size the fleet."""
    peaks = daily_peak(fact, "pickup_datetime", "dropoff_datetime")
    return peaks.select(F.col("day").alias("trip_date"), F.col("peak").alias("peak_trips"), "peak_at")


def forecast_hourly_demand(fact: DataFrame, dim_zone: DataFrame, month: str, weeks: int = 4) -> DataFrame:
    """Forecast pickups per borough and hour of ``month`` (``YYYY-MM``), beside those that came.

    The forecast is the mean of the same borough, weekday and hour over the
    ``weeks`` before the month; hours without trips count as 0.
    """
    first = dt.date.fromisoformat(f"{month}-01")
    after = (first + dt.timedelta(days=31)).replace(day=1)
    start = first - dt.timedelta(weeks=weeks)
    pickup = F.col("pickup_datetime")
    # A clean trip starts in its source period, if it has one, so whole periods are skipped.
    period = F.col("source_period")
    trips = fact.where((period.isNull() | period.between(F.lit(start.replace(day=1)), F.lit(first)))
                       & (F.to_date(pickup) >= F.lit(start)) & (F.to_date(pickup) < F.lit(after)))
    demand = (star_join(trips, [Role("pickup_location_id", dim_zone, "location_id", ["borough"])])
              .groupBy(F.col("borough").alias("b"), F.to_date(pickup).alias("d"), F.hour(pickup).alias("h"))
              .agg(_count().alias("n")))
    came = demand.where(F.col("d") >= F.lit(first))
    usual = (demand.where(F.col("d") < F.lit(first)).groupBy("b", F.weekday("d").alias("w"), "h")
             .agg((F.sum("n") / weeks).alias("mean")))
    hours = (dim_zone.select("borough").distinct()
             .select("borough", F.explode(F.sequence(F.lit(first), F.lit(after - dt.timedelta(days=1)))).alias("day"))
             .select("borough", "day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")))
    same = F.col("borough").eqNullSafe(F.col("b")) & (F.col("hour") == F.col("h"))
    return (hours.join(came, same & (F.col("day") == F.col("d")), "left").drop("b", "d", "h")
            .join(usual, same & (F.weekday("day") == F.col("w")), "left")
            .select("borough", (F.col("day").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("hour"))).alias("pickup_hour"),
                    F.coalesce("mean", F.lit(0.0)).alias("forecast_trips"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("actual_trips")))
