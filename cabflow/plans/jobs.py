"""Jobs: each takes a SparkSession and the folder holding the taxi tables
(``trip_records``, ``trip_reloads``, the four lookups, ``landing_files`` and
``load_requests`` as Parquet) and returns its result as a DataFrame.

Jobs that publish a table write it under a fresh run folder inside the
cluster's shared folder (``spark.checkpoint.dir``) and return what they read
back, so consumers never recompute the layer.
"""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.plans import bronze, gold, ingest, profiles, quality, reports, silver, sketches, taxi
from cabflow.plans.layers import Layers
from cabflow.session import run_folder
from cabflow.sources.sinks import write_partitioned


def _write_read(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    path = run_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    out = spark.read.parquet(path)
    return out.select(*df.columns)


# Silver -------------------------------------------------------------------------------------

def standardize_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Conform codes, round amounts, parse flags and text, fill surcharges and
    compute the trip key for every RAW row."""
    return silver.standardize_trips(Layers(spark, folder).raw)


def build_silver_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every RAW row with its verdict and duplicate rank, written once for its consumers."""
    return Layers(spark, folder).audit


def build_silver_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The clean Silver table: valid, first-ranked trips, written."""
    return _write_read(Layers(spark, folder).silver, spark, "silver_trips")


def build_silver_trips_valid_first(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips where a valid copy of a trip outranks its rejected copies."""
    return silver.best_valid_trips(Layers(spark, folder).audit)


def build_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows per source period and quality result."""
    return Layers(spark, folder).summary


def quarantine_rejected_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Rows kept out of Silver with their reason, written as the quarantine table."""
    return _write_read(silver.quarantine(Layers(spark, folder).audit), spark, "quarantine")


# Gold ---------------------------------------------------------------------------------------

def build_trip_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The trip fact, written partitioned by source period."""
    return Layers(spark, folder).fact


def build_date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar dimension: one row per day of the default range."""
    return gold.date_dimension(spark)


def build_time_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The hour-of-day dimension: label, day part and rush-hour flag."""
    return gold.time_dimension(spark)


def build_zone_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The zone dimension with airport and unknown-zone flags."""
    return gold.zone_dimension(Layers(spark, folder).tables.taxi_zones)


def build_vendor_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The vendor dimension with the unknown member -1."""
    return gold.vendor_dimension(Layers(spark, folder).tables.vendor_codes)


def build_rate_code_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The rate-code dimension with the airport-rate flag."""
    return gold.rate_code_dimension(Layers(spark, folder).tables.rate_codes)


def build_payment_type_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The payment-type dimension with the paid-trip flag."""
    return gold.payment_type_dimension(Layers(spark, folder).tables.payment_codes)


def star_join_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The fact joined to all nine dimension roles."""
    return reports.star_join_trips(Layers(spark, folder).gold)


# Reports ------------------------------------------------------------------------------------

def revenue_by_month_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue per pickup month and payment type."""
    return reports.revenue_by_month_payment(Layers(spark, folder).gold)


def top_pickup_zones(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest pickup zones by borough and zone name, with mean miles and minutes."""
    return reports.top_pickup_zones(Layers(spark, folder).gold, 10, ("borough", "zone_name"))


def top_pickup_zone_names(spark: SparkSession, folder: str) -> DataFrame:
    """The five busiest pickup zone names across boroughs, with mean miles and minutes."""
    return reports.top_pickup_zones(Layers(spark, folder).gold, 5, ("zone_name",))


def tip_by_day_part(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean tip per pickup day part and weekend flag."""
    return reports.tip_by_day_part(Layers(spark, folder).gold)


def ticket_by_day_part(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean total fare per pickup day part and weekend flag."""
    return reports.ticket_by_day_part(Layers(spark, folder).gold)


def payment_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Change in trips per payment type from 2025-01 to 2026-07."""
    base, current = "2025-01", "2026-07"
    # A clean trip starts in its source period, if it has both.
    period = F.col("source_period")
    star = Layers(spark, folder).gold
    months = star.fact.where(period.isNull() | period.isin(F.lit(f"{base}-01").cast("date"), F.lit(f"{current}-01").cast("date")))
    return reports.payment_growth(reports.revenue_by_month_payment(replace(star, fact=months)), base, current)


def monthly_trip_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly trips, revenue, mean distance, duration and passengers, and flex-fare trips."""
    return reports.monthly_trip_kpis(Layers(spark, folder).gold)


def month_over_month_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per payment type and month beside the calendar month before."""
    monthly = reports.revenue_by_month_payment(Layers(spark, folder).gold)
    return reports.month_over_month_by_payment(monthly)


def surcharge_totals_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly congestion, airport and CBD fees and tolls on clean trips."""
    return reports.surcharge_totals_by_month(Layers(spark, folder).gold)


def flex_fare_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly share of clean trips and revenue paid as flex fare."""
    return reports.flex_fare_share_by_month(Layers(spark, folder).gold)


def borough_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, revenue and mean miles between pickup and dropoff boroughs."""
    return reports.borough_flows(Layers(spark, folder).gold)


def airport_trips_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly count, share and mean total of airport trips."""
    return reports.airport_trips_by_month(Layers(spark, folder).gold)


def demand_by_weekday_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean duration per ISO weekday and pickup hour."""
    return reports.demand_by_weekday_hour(Layers(spark, folder).gold)


def rush_hour_share_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Per vendor, trips and the share picked up in the rush-hour window."""
    return reports.rush_hour_share_by_vendor(Layers(spark, folder).gold)


def rate_code_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly trips and revenue per rate code, with the airport-rate flag."""
    return reports.rate_code_mix_by_month(Layers(spark, folder).gold)


def tip_rate_by_borough_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Tip as a share of fare per pickup borough and payment type, for paid trips."""
    return reports.tip_rate_by_borough_payment(Layers(spark, folder).gold)


def overnight_trips_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Trips ending on a later day than they start, and month-end crossings, per month."""
    return reports.overnight_trips_by_month(Layers(spark, folder).gold)


def speed_by_zone_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Mean speed per pickup zone and hour over moving trips."""
    return reports.speed_by_zone_hour(Layers(spark, folder).gold)


def top_revenue_zones_per_borough(spark: SparkSession, folder: str) -> DataFrame:
    """The three pickup zones with most revenue in each borough."""
    return reports.top_revenue_zones_per_borough(Layers(spark, folder).gold)


def request_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean total per normalized request source, from 2026-06 on."""
    return reports.request_source_mix(Layers(spark, folder).gold)


def approx_duration_quantiles_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and approximate median and 90th-percentile minutes per borough."""
    return reports.duration_quantiles_by_borough(Layers(spark, folder).gold)


# Quality ------------------------------------------------------------------------------------

def _lookups(layers: Layers) -> dict[str, DataFrame]:
    t = layers.tables
    return {"taxi_zones": t.taxi_zones, "vendor_codes": t.vendor_codes, "rate_codes": t.rate_codes,
            "payment_codes": t.payment_codes}


def check_silver_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs in the Silver columns that must always be filled."""
    return quality.check_silver_not_null(Layers(spark, folder).silver)


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated values of every declared key across lookups, Silver, dimensions and fact."""
    layers = Layers(spark, folder)
    return quality.check_unique_keys(_lookups(layers), layers.silver, layers.gold)


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values outside the accepted lists for codes, verdict labels and day parts."""
    layers = Layers(spark, folder)
    return quality.check_accepted_values(layers.silver, layers.audit, layers.gold.dim_time)


def check_fact_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys without a dimension row, for all nine roles."""
    return quality.check_fact_relationships(Layers(spark, folder).gold)


def check_fact_business_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows breaking the duration, total, distance and passenger rules."""
    return quality.check_fact_business_rules(Layers(spark, folder).gold.fact)


def reconcile_raw_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """RAW after applying the re-delivered files against Bronze built before them."""
    layers = Layers(spark, folder)
    raw_now = ingest.apply_reloads(layers.raw, layers.tables.trip_reloads)
    return quality.reconcile_raw_bronze(raw_now, layers.bronze)


def reconcile_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Every Bronze row classified once; valid rows equal Silver rows."""
    layers = Layers(spark, folder)
    return quality.reconcile_classification(layers.bronze, layers.summary, layers.silver)


def reconcile_fact_silver(spark: SparkSession, folder: str) -> DataFrame:
    """The fact and Silver hold the same number of rows."""
    layers = Layers(spark, folder)
    return quality.reconcile_fact_silver(layers.silver, layers.gold.fact)


def quality_gate_report(spark: SparkSession, folder: str) -> DataFrame:
    """All 79 declared checks, layer by layer, with status and what a failure blocks."""
    layers = Layers(spark, folder)
    audit = layers.audit
    silver_rows = silver.silver_trips(audit)
    g = gold.build_gold(gold.trip_fact(silver_rows), *_lookups(layers).values())
    return quality.quality_gate_report(layers.raw, layers.bronze, _lookups(layers), audit, silver_rows,
                                       silver.quality_summary(audit), g)


# Profiles -----------------------------------------------------------------------------------

def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and latest load time per loaded monthly file."""
    return profiles.load_summary(Layers(spark, folder).raw)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs per raw column over all RAW rows, in one pass."""
    return profiles.null_profile(Layers(spark, folder).raw)


def null_profile_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and NULLs of the flex-fare columns per raw payment type."""
    return profiles.null_profile_by_payment(Layers(spark, folder).raw)


def tail_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate tail percentiles of distance, total and duration, with exact maxima."""
    return profiles.tail_profile_approx(Layers(spark, folder).raw)


def tail_profile_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact interpolated tail percentiles of distance, total and duration, with maxima."""
    return profiles.tail_profile_exact(Layers(spark, folder).raw)


def key_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Rows beside exact distinct counts of file names and trip keys."""
    return profiles.audit_key_cardinality(Layers(spark, folder).audit)


def condition_profile(spark: SparkSession, folder: str) -> DataFrame:
    """RAW rows with values the cleaning corrects and anomalies it tolerates."""
    return profiles.condition_profile(Layers(spark, folder).raw)


def match_reversals(spark: SparkSession, folder: str) -> DataFrame:
    """Negative-total rows, flagged when a positive trip mirrors them."""
    return profiles.match_reversals(Layers(spark, folder).audit)


def reversal_summary_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per source period, negative-total rows, mirrored rows and their totals."""
    return profiles.reversal_summary_by_month(Layers(spark, folder).audit)


def quality_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per quality result over all periods, with each result's share."""
    return profiles.quality_totals(Layers(spark, folder).summary)


def rejection_rate_by_file_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and conformed vendor, rejected, duplicated and kept rows."""
    return profiles.rejection_rate_by_file_vendor(Layers(spark, folder).audit)


def late_record_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-period pickups per file: previous-month late records versus clock errors."""
    return profiles.late_record_profile(Layers(spark, folder).audit)


def duplicate_rate_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, repeats within the file, rows shared with other files and rows ranked down."""
    return profiles.duplicate_rate_by_file(Layers(spark, folder).audit)


def cross_file_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every copy of trips whose raw record appears in more than one file."""
    return profiles.cross_file_duplicates(Layers(spark, folder).audit)


def approx_distinct_trips_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and an approximate distinct trip count per source period."""
    return profiles.approx_distinct_trips_by_month(Layers(spark, folder).audit)


def quarterly_trip_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct trips and tail percentiles per quarter of files, from sketches stored per file.

    Files are sketched as first loaded; after the re-deliveries only the files they replace are read again.
    """
    layers, target = Layers(spark, folder), run_folder(spark, "file-sketches")
    sketches.refresh_sketches(layers.raw, target)
    sketches.refresh_sketches(ingest.apply_reloads(layers.raw, layers.tables.trip_reloads), target)
    return sketches.profile_files(sketches.read_sketches(spark, target), sketches.quarter_of_file().alias("quarter"))


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One labelled row count per layer table, lookup and dimension."""
    layers = Layers(spark, folder)
    g = layers.gold
    named = [
        ("raw", layers.raw), ("bronze", layers.bronze), ("zones", layers.tables.taxi_zones),
        ("vendors", layers.tables.vendor_codes), ("rate_codes", layers.tables.rate_codes),
        ("payment_types", layers.tables.payment_codes), ("silver_audit", layers.audit),
        ("silver_trips", layers.silver), ("quality_summary", layers.summary), ("fct_trips", g.fact),
        ("dim_date", g.dim_date), ("dim_time", g.dim_time), ("dim_zone", g.dim_zone),
        ("dim_vendor", g.dim_vendor), ("dim_rate_code", g.dim_rate_code),
        ("dim_payment_type", g.dim_payment_type),
    ]
    return counts_of(named)


def counts_of(named: list[tuple[str, DataFrame]]) -> DataFrame:
    out = None
    for name, df in named:
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def build_quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows and their totals per source period and reason, hand-loaded files included."""
    return silver.quarantine_summary(silver.silver_audit(_with_strays(spark, folder)))


def build_trip_calendar(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """The date dimension over the years of all clean trips, hand-loaded files included, or from ``start`` to ``end``."""
    if not (start and end):
        first, last = gold.calendar_range(silver.silver_trips(silver.silver_audit(_with_strays(spark, folder))))
        start, end = start or first, end or last
    return gold.date_dimension(spark, start, end)


def daily_trip_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue for every calendar day with a seven-day average."""
    return reports.daily_trip_trend(Layers(spark, folder).fact)


def restate_months_after_reload(spark: SparkSession, folder: str) -> DataFrame:
    """How the re-delivered files change each month's clean trips and revenue."""
    layers = Layers(spark, folder)
    after = silver.silver_trips(silver.silver_audit(ingest.apply_reloads(layers.raw, layers.tables.trip_reloads)))
    return reports.months_restated(layers.silver, after)


def refresh_published_fact(raw: DataFrame, audit: DataFrame, target: str) -> int:
    """Bring the fact at ``target``, built from ``audit``, up to date with ``raw``; returns the number of periods rewritten.

    If no file of ``raw`` has changed since ``audit``, nothing is computed or written.
    """
    files = silver.changed_loads(raw, audit)
    if not files:
        return 0
    keys, ranked = silver.reranked_trips(raw, audit, files)
    keys = _write_read(keys, raw.sparkSession, "changed-trip-keys")
    return gold.refresh_fact(gold.trip_fact(silver.silver_trips(ranked)), target, keys)


def refresh_fact_after_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the trip fact, then bring it up to date with the re-delivered files.

    Only trips that occur in these files, before or after, are ranked again,
    and only periods whose trips change are rewritten.
    """
    layers, target = Layers(spark, folder), run_folder(spark, "published-fact")
    gold.write_fact(layers.fact, target)
    refresh_published_fact(ingest.apply_reloads(layers.raw, layers.tables.trip_reloads), layers.audit, target)
    return spark.read.parquet(target).select(*gold.FACT_COLUMNS)


def revenue_net_of_reversals(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue less the trips cancelled by accounting reversals."""
    layers = Layers(spark, folder)
    return reports.revenue_net_of_reversals(layers.fact, layers.audit)


def peak_trips_under_way(spark: SparkSession, folder: str) -> DataFrame:
    """Greatest number of trips under way at once on each day, and when."""
    return reports.peak_trips_under_way(Layers(spark, folder).fact)


def forecast_hourly_demand(spark: SparkSession, folder: str, month: str = "2026-07") -> DataFrame:
    """Forecast pickups per borough and hour of a month from the weeks before it, beside those that came."""
    star = Layers(spark, folder).gold
    return reports.forecast_hourly_demand(star.fact, star.dim_zone, month)


def trial_rule_limits(spark: SparkSession, folder: str,
                      limits: taxi.Limits = taxi.Limits(4_320, Decimal("180.00"), Decimal("19.50"))) -> DataFrame:
    """Rows and totals whose verdict would change, or not, under trial limits; published tables stay as they are."""
    return silver.compare_limits(Layers(spark, folder).audit, limits)


def withdraw_loaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the misnamed files too, take them out of every layer again, and count each file's rows before and after.

    Trips that a withdrawn copy had outranked come back.
    """
    tables = Layers(spark, folder).tables
    raw_target, bronze_target, fact_target = (run_folder(spark, n) for n in ("raw", "bronze", "published-fact"))
    write_partitioned(_with_strays(spark, folder), raw_target, "source_file")

    def rebuild(side: str) -> tuple[DataFrame, DataFrame]:
        raw = ingest.read_raw(spark, raw_target)
        ingest.refresh_bronze(spark, raw, bronze_target, full_refresh=True)
        trips = _write_read(silver.silver_trips(silver.silver_audit(raw)), spark, "silver_trips")
        rows = ingest.read_bronze(spark, bronze_target).groupBy(F.col("_source_file").alias("source_file")).agg(
            F.count(F.lit(1)).alias(f"bronze_rows_{side}"))
        clean = trips.groupBy("source_file").agg(F.count(F.lit(1)).alias(f"clean_trips_{side}"))
        return trips, _write_read(rows.join(clean, "source_file", "left"), spark, f"rows-{side}")

    trips, before = rebuild("before")
    gold.write_fact(gold.trip_fact(trips), fact_target)
    ingest.withdraw_files(spark, raw_target, [r.source_file for r in tables.trip_strays.select("source_file").distinct().collect()])
    trips, after = rebuild("after")
    gold.refresh_fact(gold.trip_fact(trips), fact_target)
    return before.join(after, "source_file", "left").select("source_file", *[
        F.coalesce(c, F.lit(0)).alias(c)
        for c in ("bronze_rows_before", "bronze_rows_after", "clean_trips_before", "clean_trips_after")])


def _with_strays(spark: SparkSession, folder: str) -> DataFrame:
    """RAW with the trips of hand-loaded files."""
    tables = Layers(spark, folder).tables
    return tables.trip_records.unionByName(tables.trip_strays)


# Bronze, reloads and landing ----------------------------------------------------------------

def build_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Full Bronze build from RAW, written partitioned by source file."""
    target = run_folder(spark, "bronze")
    ingest.refresh_bronze(spark, Layers(spark, folder).raw, target, full_refresh=True)
    return ingest.read_bronze(spark, target)


def apply_file_reloads(spark: SparkSession, folder: str) -> DataFrame:
    """RAW (written partitioned by file) with the re-delivered files replaced whole."""
    layers = Layers(spark, folder)
    target = run_folder(spark, "raw")
    write_partitioned(layers.raw, target, "source_file")
    ingest.write_reloads(spark, layers.tables.trip_reloads, target)
    return ingest.read_raw(spark, target)


def reload_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per re-delivered file, raw rows removed, added and kept against the loaded version."""
    layers = Layers(spark, folder)
    return ingest.reload_changes(layers.raw, layers.tables.trip_reloads)


def refresh_bronze_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze built from RAW, then refreshed after the re-deliveries: only changed files are rewritten."""
    layers = Layers(spark, folder)
    raw_target, bronze_target = run_folder(spark, "raw"), run_folder(spark, "bronze")
    write_partitioned(layers.raw, raw_target, "source_file")
    ingest.refresh_bronze(spark, ingest.read_raw(spark, raw_target), bronze_target)
    ingest.write_reloads(spark, layers.tables.trip_reloads, raw_target)
    ingest.refresh_bronze(spark, ingest.read_raw(spark, raw_target), bronze_target)
    return ingest.read_bronze(spark, bronze_target)


def bronze_refresh_log(spark: SparkSession, folder: str) -> DataFrame:
    """The log of four Bronze refreshes: first build, no change, re-delivered and hand-loaded files, no change."""
    layers = Layers(spark, folder)
    raw_target, target, log = run_folder(spark, "raw"), run_folder(spark, "bronze"), run_folder(spark, "refresh-log")
    write_partitioned(layers.raw, raw_target, "source_file")
    for new in (None, None, (layers.tables.trip_reloads, layers.tables.trip_strays), None):
        for rows in new or ():
            ingest.write_reloads(spark, rows, raw_target)
        ingest.refresh_bronze_logged(spark, ingest.read_raw(spark, raw_target), target, log)
    return spark.read.schema(ingest.REFRESH_LOG).parquet(log)


def widen_bronze_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental Bronze after the model gains ``request_source_clean``: rebuilt files
    carry it, rows of untouched files read NULL."""
    layers = Layers(spark, folder)
    raw_target, bronze_target = run_folder(spark, "raw"), run_folder(spark, "bronze")
    write_partitioned(layers.raw, raw_target, "source_file")
    ingest.refresh_bronze(spark, ingest.read_raw(spark, raw_target), bronze_target)
    ingest.write_reloads(spark, layers.tables.trip_reloads, raw_target)
    ingest.refresh_bronze(spark, ingest.read_raw(spark, raw_target), bronze_target,
                          model=bronze.to_bronze_with_clean_source)
    return ingest.read_bronze(spark, bronze_target, extra=["request_source_clean"])


def discover_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Loadable monthly files in the landing listing, with their latest version."""
    return ingest.discover_landing_files(Layers(spark, folder).tables.landing_files)


def plan_monthly_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Per load request: load, skip, unpublished or invalid."""
    t = Layers(spark, folder).tables
    return ingest.plan_loads(t.load_requests, t.landing_files, t.trip_records)


# Pipeline -----------------------------------------------------------------------------------

def run_layered_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run every layer with checks between them; one row per table this run published."""
    from cabflow.plans.pipeline import run_layered_refresh as refresh

    layers = Layers(spark, folder)
    run = refresh(spark, layers.raw, _lookups(layers), run_folder(spark, "warehouse"))
    return spark.createDataFrame(run.published, "table_name string, row_count long")
