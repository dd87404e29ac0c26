"""Jobs whose outputs hold values left open (hash text, build instants) or approximate
values: the stated columns are compared with DuckDB, approximations by rank error."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from cabflow.plans import expected_sql as sql
from cabflow.plans import jobs
from tests.compare import assert_same, duck


def test_standardized_rows(spark, small_dir):
    df = jobs.standardize_trips(spark, small_dir)
    cols = [c for c in df.columns if c != "trip_id"]
    assert_same(df, duck(small_dir), "WITH " + sql.STANDARDIZED_CTE + " SELECT * FROM std", cols)


def test_trip_key_equality_matches_raw_value_equality(spark, small_dir):
    df = jobs.standardize_trips(spark, small_dir)
    keys = df.groupBy("trip_id").count().count()
    con = duck(small_dir)
    groups = con.sql("SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (source_file, source_row_number, loaded_at) "
                     "FROM trip_records)").fetchall()[0][0]
    assert keys == groups


def test_silver_tables(spark, odd_dir):
    con = duck(odd_dir)
    s = jobs.build_silver_trips(spark, odd_dir)
    assert_same(s, con, "WITH " + sql.AUDIT_CTE + " SELECT * FROM silver", [c for c in s.columns if c != "trip_id"])
    assert s.groupBy("trip_id").count().where("count > 1").count() == 0
    v = jobs.build_silver_trips_valid_first(spark, odd_dir)
    assert_same(v, con, "WITH " + sql.VALID_FIRST_SILVER_CTE + " SELECT * FROM silver",
                [c for c in v.columns if c != "trip_id"])
    q = jobs.quarantine_rejected_trips(spark, odd_dir)
    assert_same(q, con, sql.QUARANTINE_SQL, ["source_file", "source_row_number", "source_period", "quality_result"])
    raw = con.sql("SELECT count(*) FROM trip_records").fetchall()[0][0]
    assert q.count() == raw - s.count()


def test_star_join(spark, small_dir):
    df = jobs.star_join_trips(spark, small_dir)
    assert_same(df, duck(small_dir), sql.STAR_JOIN_TRIPS_SQL, [c for c in df.columns if c != "trip_key"])


def test_bronze_builds(spark, small_dir):
    con = duck(small_dir)
    b = jobs.build_bronze(spark, small_dir)
    stated = [c for c in b.columns if c != "_bronze_processed_at"]
    assert_same(b, con, sql.BRONZE_STATED_SQL, stated)
    assert b.select("_bronze_processed_at").distinct().count() == 1
    r = jobs.refresh_bronze_incremental(spark, small_dir)
    assert_same(r, con, sql.REFRESHED_BRONZE_STATED_SQL, stated)
    stamps = r.groupBy("_source_file").agg(F.min("_bronze_processed_at").alias("t")).collect()
    changed = {"yellow_tripdata_2025-10.parquet", "yellow_tripdata_2026-01.parquet",
               "yellow_tripdata_2026-06.parquet", "yellow_tripdata_2026-08.parquet"}
    newest = max(s.t for s in stamps)
    assert {s._source_file for s in stamps if s.t == newest} == changed
    w = jobs.widen_bronze_schema(spark, small_dir)
    assert_same(w, con, sql.REFRESHED_BRONZE_STATED_SQL, stated)
    filled = w.where(F.col("_source_file").isin(*changed))
    assert filled.where(F.col("request_source_clean").isNull() & F.trim("request_source").isNotNull()
                        & (F.trim("request_source") != "")).count() == 0
    assert w.where(~F.col("_source_file").isin(*changed) & F.col("request_source_clean").isNotNull()).count() == 0


def _rank_ok(values, got, q, tol):
    """``got`` is one of ``values`` whose ascending rank r (1-based) has |r/n - q| <= tol.

    In a small group no rank may come that close (n = 47, q = 0.5, tol = 0.01);
    then the rank must be one of the nearest achievable ones.
    """
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    best = min(abs(r / n - q) for r in range(1, n + 1))
    return any(abs(r / n - q) <= max(tol, best) + 1e-12 for r in ranks)


def test_approximate_tails(spark, medium_dir):
    row = jobs.tail_profile_approx(spark, medium_dir).first()
    con = duckdb.connect()
    path = f"{medium_dir}/trip_records.parquet"
    dist = [r[0] for r in con.sql(f"SELECT trip_distance FROM '{path}' WHERE trip_distance IS NOT NULL").fetchall()]
    total = [r[0] for r in con.sql(f"SELECT total_amount FROM '{path}' WHERE total_amount IS NOT NULL").fetchall()]
    mins = [r[0] for r in con.sql(f"SELECT date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) "
                                  f"FROM '{path}' WHERE tpep_pickup_datetime IS NOT NULL "
                                  f"AND tpep_dropoff_datetime IS NOT NULL").fetchall()]
    assert _rank_ok(dist, row.p99_distance, 0.99, 0.001)
    assert _rank_ok(total, row.p999_total, 0.999, 0.001)
    assert _rank_ok(mins, row.p99_duration_minutes, 0.99, 0.001)
    assert (row.max_distance, row.max_total) == (max(dist), max(total))


def test_approximate_borough_quantiles_and_distinct_counts(spark, medium_dir):
    fact = jobs.build_trip_fact(spark, medium_dir)
    zones = jobs.build_zone_dimension(spark, medium_dir)
    minutes = {}
    for r in fact.join(zones, fact.pickup_location_id == zones.location_id) \
            .select("borough", "trip_duration_minutes").collect():
        if r.trip_duration_minutes is not None:
            minutes.setdefault(r.borough, []).append(r.trip_duration_minutes)
    for r in jobs.approx_duration_quantiles_by_borough(spark, medium_dir).collect():
        assert _rank_ok(minutes[r.borough], r.p50_minutes, 0.5, 0.01)
        assert _rank_ok(minutes[r.borough], r.p90_minutes, 0.9, 0.01)
    exact = {r.source_period: r.n for r in jobs.build_silver_audit(spark, medium_dir)
             .groupBy("source_period").agg(F.count_distinct("trip_id").alias("n")).collect()}
    for r in jobs.approx_distinct_trips_by_month(spark, medium_dir).collect():
        assert abs(r.approx_distinct_trips - exact[r.source_period]) <= 0.05 * exact[r.source_period]


@pytest.mark.parametrize("name", ["run_layered_refresh"])
def test_layered_refresh_publishes_checked_tables(spark, small_dir, medium_dir, name):
    counts = {r.table_name: r.row_count for r in jobs.table_counts(spark, small_dir).collect()}
    published = {r.table_name: r.row_count for r in jobs.run_layered_refresh(spark, small_dir).collect()}
    assert published == {k: v for k, v in counts.items()
                         if k not in ("zones", "vendors", "rate_codes", "payment_types")}
    withheld = {r.table_name for r in jobs.run_layered_refresh(spark, medium_dir).collect()}
    assert "fct_trips" not in withheld and "silver_trips" in withheld
