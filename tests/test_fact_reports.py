"""Reports and repairs of the fact against plain Python over the same rows.

All trips built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cabflow.operators.intervals import daily_peak
from cabflow.plans import gold, jobs, reports, silver, taxi
from cabflow.plans.layers import Layers
from tests.trips import base_row, raw_frame

D = dt.datetime


def peaks_by_hand(spans):
    """Per day, the trips under way at each start and at midnight; the greatest number, earliest first."""
    best = {}
    for s, e in spans:
        day = s.date()
        while D.combine(day, dt.time()) < e:
            best.setdefault(day, set()).add(max(s, D.combine(day, dt.time())))
            day += dt.timedelta(days=1)
    out = {}
    for day, instants in best.items():
        n, at = min((-sum(s <= t < e for s, e in spans), t) for t in instants)
        out[day] = (-n, at)
    return out


@pytest.mark.parametrize("tz", ["UTC", "America/New_York"])
def test_daily_peak(spark, tz):
    spans = [
        (D(2025, 3, 9, 1, 50), D(2025, 3, 9, 2, 40)), (D(2025, 3, 9, 2, 30), D(2025, 3, 9, 3, 0)),
        (D(2025, 3, 9, 3, 0), D(2025, 3, 9, 3, 10)),  # starts as another ends
        (D(2025, 3, 9, 23, 50), D(2025, 3, 10, 0, 10)), (D(2025, 3, 9, 23, 55), D(2025, 3, 10, 0, 0)),
        (D(2025, 3, 11, 8, 0, 0, 900000), D(2025, 3, 11, 8, 0, 1, 100000)),
        (D(2025, 3, 11, 8, 0, 1), D(2025, 3, 11, 8, 0, 2)), (D(2025, 3, 12, 0, 0), D(2025, 3, 13, 23, 0)),
    ] + [(D(2025, 4, 1, 0) + dt.timedelta(minutes=7 * i), D(2025, 4, 1, 0) + dt.timedelta(minutes=7 * i + 5 + i % 90))
         for i in range(150)]
    rows = [*spans, (None, D(2025, 3, 9)), (D(2025, 3, 9), None), (D(2025, 5, 1), D(2025, 5, 1))]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
        got = {r.day: (r.peak, r.peak_at) for r in daily_peak(df, "s", "e").collect()}
        assert daily_peak(df.limit(0), "s", "e").count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == peaks_by_hand(spans)


def test_peak_of_all_trips(spark, small_dir):
    trips = Layers(spark, small_dir).fact.where("pickup_datetime is not null and dropoff_datetime is not null")
    want = peaks_by_hand([(r.pickup_datetime, r.dropoff_datetime) for r in trips.collect()])
    assert {r.trip_date: (r.peak_trips, r.peak_at) for r in jobs.peak_trips_under_way(spark, small_dir).collect()} == want


def test_each_reversal_cancels_one_trip(spark):
    def trip(n, **changes):
        return base_row(source_row_number=n, **changes)

    rows = [
        # Two reversals and one trip: one pair.  They differ in a column that doesn't matter.
        trip(1), trip(2, total_amount=-25.0), trip(3, total_amount=-25.0, passenger_count=2),
        # One reversal and two trips: one pair.
        trip(4, total_amount=30.0), trip(5, total_amount=30.0, passenger_count=3), trip(6, total_amount=-30.0),
        # A repeated reversal counts once; a missing time never matches.
        trip(7, total_amount=40.0), trip(8, total_amount=40.0, tip_amount=1.0), trip(9, total_amount=-40.0),
        trip(10, total_amount=-40.0), trip(11, total_amount=50.0, tpep_dropoff_datetime=None),
        trip(12, total_amount=-50.0, tpep_dropoff_datetime=None), trip(13, total_amount=None),
        trip(14, total_amount=60.0, tpep_pickup_datetime=None),
    ]
    audit = silver.silver_audit(raw_frame(spark, rows))
    fact = gold.trip_fact(silver.silver_trips(audit))
    [row] = reports.revenue_net_of_reversals(fact, audit).collect()
    assert tuple(row) == ("2025-07", 7, Decimal("215.00"), 3, Decimal("95.00"), Decimal("120.00"))


def test_net_revenue_of_all_trips(spark, small_dir):
    layers = Layers(spark, small_dir)
    same = ["vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id"]
    back = Counter(tuple(r[c] for c in same) + (-r.total_amount,)
                   for r in layers.audit.where("total_amount < 0 and duplicate_rank = 1").collect())
    want = {}
    for r in layers.fact.where("pickup_datetime is not null").collect():
        key, month = tuple(r[c] for c in same) + (r.total_amount,), want.setdefault(f"{r.pickup_datetime:%Y-%m}", [0] * 4)
        hit = None not in key and back[key] > 0
        back[key] -= hit
        for i, v in enumerate((1, r.total_amount or 0, int(hit), r.total_amount if hit else 0)):
            month[i] += v
    got = {r.year_month: [r.trips, r.revenue, r.reversed_trips, r.reversed_revenue]
           for r in jobs.revenue_net_of_reversals(spark, small_dir).collect()}
    assert got == want and sum(m[2] for m in want.values()) > 0


def test_trial_limits(spark, small_dir):
    same = jobs.trial_rule_limits(spark, small_dir, taxi.Limits()).collect()
    assert all(r.current_result == r.trial_result for r in same)
    totals = {r.quality_result: r.row_count for r in jobs.quality_totals(spark, small_dir).collect()}
    assert {r.current_result: r.row_count for r in same} == totals
    rows = [base_row(total_amount=t, trip_distance=m, source_row_number=i) for i, (t, m) in enumerate(
        [(180.0, 19.5), (180.01, 1.0), (50.0, 19.51), (5000.0, 1.0), (1e12, 1.0), (None, None), (-5.0, 30.0)])]
    audit = silver.silver_audit(raw_frame(spark, rows))
    got = {(r.current_result, r.trial_result): (r.row_count, r.total_amount)
           for r in silver.compare_limits(audit, taxi.Limits(4320, Decimal("180.00"), Decimal("19.50"))).collect()}
    assert got == {
        ("VALIDO", "VALIDO"): (2, Decimal("180.00")), ("VALIDO", "TOTAL_ATIPICO"): (1, Decimal("180.01")),
        ("VALIDO", "DISTANCIA_ATIPICA"): (1, Decimal("50.00")), ("TOTAL_ATIPICO", "TOTAL_ATIPICO"): (2, Decimal("5000.00")),
        ("TOTAL_NEGATIVO", "TOTAL_NEGATIVO"): (1, Decimal("-5.00"))}


def test_forecast_learns_only_from_earlier_weeks(spark, medium_dir):
    star = Layers(spark, medium_dir).gold
    got = {(r.borough, r.pickup_hour): r for r in jobs.forecast_hourly_demand(spark, medium_dir).collect()}
    zones = {r.location_id: r.borough for r in star.dim_zone.collect()}
    came, past = Counter(), Counter()
    for r in star.fact.where("pickup_datetime >= '2026-06-03' and pickup_datetime < '2026-08-01'").collect():
        hour, borough = r.pickup_datetime.replace(minute=0, second=0, microsecond=0), zones[r.pickup_location_id]
        if hour.month == 7:
            came[borough, hour] += 1
        else:
            past[borough, hour.weekday(), hour.hour] += 1
    assert len(got) == len(set(zones.values())) * 31 * 24
    for (borough, hour), r in got.items():
        assert r.actual_trips == came[borough, hour]
        assert r.forecast_trips == past[borough, hour.weekday(), hour.hour] / 4
    earlier = reports.forecast_hourly_demand(star.fact.where("pickup_datetime < '2026-07-01'"), star.dim_zone, "2026-07")
    assert {(r.borough, r.pickup_hour): r.forecast_trips for r in earlier.collect()} == {k: r.forecast_trips for k, r in got.items()}


def test_repair_rewrites_only_damaged_periods(spark, small_dir, tmp_path):
    fact, target = Layers(spark, small_dir).fact, f"{tmp_path}/fact"
    month = F.date_format("source_period", "yyyy-MM")
    # Made-up damage: a lost month, a value moved to a neighbouring column, a month that shouldn't be there.
    moved = month == "2025-05"
    stored = fact.where(month != "2025-04").withColumns({
        "fare_amount": F.when(moved, F.lit(None)).otherwise(F.col("fare_amount")).cast("decimal(12,2)"),
        "source_period": F.col("source_period")})
    strange = fact.where(month == "2025-06").withColumn("source_period", F.lit(dt.date(2024, 1, 1)))
    gold.write_fact(stored.unionByName(strange), target)
    files = {p: p.stat().st_mtime_ns for p in (tmp_path / "fact").rglob("part-*")}
    report = {str(r.source_period)[:7]: r for r in gold.repair_fact(fact, target).collect()}
    assert {m for m, r in report.items() if r.rebuilt} == {"2025-04", "2025-05", "2024-01"}
    assert report["2025-04"].missing_trips == report["2025-04"].silver_trips > 0
    assert report["2025-05"].changed_trips == report["2025-05"].silver_trips
    assert report["2024-01"].extra_rows == report["2024-01"].stored_rows > 0 == report["2024-01"].silver_trips
    kept = {p: t for p, t in files.items() if not any(m in str(p) for m in ("2025-05", "2024-01"))}
    assert kept and all(p.stat().st_mtime_ns == t for p, t in kept.items())
    now = spark.read.schema(fact.schema).parquet(target).select(*gold.FACT_COLUMNS)
    assert now.exceptAll(fact).count() == fact.exceptAll(now).count() == 0
    assert gold.repair_fact(fact, target).where("rebuilt").count() == 0


def test_withdrawn_files_leave_every_layer(spark, small_dir):
    records = Layers(spark, small_dir)
    clean = {r.source_file: r["count"] for r in records.silver.groupBy("source_file").count().collect()}
    rows = jobs.withdraw_loaded_files(spark, small_dir).collect()
    gone = {r.source_file for r in rows} - set(clean)
    assert gone == {r.source_file for r in records.tables.trip_strays.select("source_file").distinct().collect()}
    for r in rows:
        assert r.clean_trips_after == clean.get(r.source_file, 0)
        assert r.bronze_rows_after == (0 if r.source_file in gone else r.bronze_rows_before)
        assert r.source_file in gone or r.clean_trips_after >= r.clean_trips_before
