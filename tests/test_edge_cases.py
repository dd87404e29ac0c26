"""Verdicts, keys and derived values on single hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cabflow.functions import surrogate_key
from cabflow.plans import gold, silver
from tests.trips import LOADED, base_row, raw_frame

D = dt.datetime


def verdict(spark, **changes):
    audit = silver.silver_audit(raw_frame(spark, [base_row(**changes)]))
    return audit.select(silver.quality_result().alias("r")).first()["r"]


@pytest.mark.parametrize("changes, expected", [
    ({}, "VALIDO"),
    ({"tpep_pickup_datetime": D(2001, 7, 25, 19, 49)}, "PICKUP_FUERA_DEL_PERIODO"),
    ({"tpep_dropoff_datetime": D(2025, 7, 25, 19, 49)}, "DURACION_NO_POSITIVA"),
    ({"tpep_dropoff_datetime": D(2025, 7, 25, 19, 0)}, "DURACION_NO_POSITIVA"),
    ({"tpep_dropoff_datetime": D(2025, 7, 26, 19, 49)}, "VALIDO"),
    ({"tpep_dropoff_datetime": D(2025, 7, 26, 19, 49, 49)}, "DURACION_MAYOR_24H"),
    ({"total_amount": -0.01}, "TOTAL_NEGATIVO"),
    ({"total_amount": -0.004}, "VALIDO"),
    ({"total_amount": 1000.0}, "VALIDO"),
    ({"total_amount": 1000.004}, "VALIDO"),
    ({"total_amount": 1000.01}, "TOTAL_ATIPICO"),
    ({"trip_distance": 500.004}, "VALIDO"),
    ({"trip_distance": 500.01}, "DISTANCIA_ATIPICA"),
    ({"total_amount": -5.0, "trip_distance": 900.0}, "TOTAL_NEGATIVO"),
    ({"trip_distance": 0.0}, "VALIDO"),
    ({"trip_distance": -1.0}, "VALIDO"),
    ({"fare_amount": -3.0}, "VALIDO"),
    ({"tpep_pickup_datetime": None}, "VALIDO"),
    ({"total_amount": None}, "VALIDO"),
    ({"tpep_pickup_datetime": D(2025, 7, 31, 23, 55), "tpep_dropoff_datetime": D(2025, 8, 1, 0, 10)}, "VALIDO"),
    ({"tpep_pickup_datetime": D(2025, 7, 25, 19, 49, 0, 900000),
      "tpep_dropoff_datetime": D(2025, 7, 25, 19, 49, 1, 100000)}, "VALIDO"),
    ({"source_file": "yellow_tripdata_2025-08.parquet"}, "PICKUP_FUERA_DEL_PERIODO"),
])
def test_verdicts(spark, changes, expected):
    assert verdict(spark, **changes) == expected


def test_standardized_values(spark):
    rows = [
        base_row(payment_type=0, passenger_count=None, ratecodeid=None, store_and_fwd_flag=None,
                 congestion_surcharge=None, airport_fee=None, source_row_number=1),
        base_row(vendorid=3, ratecodeid=7, payment_type=9, pulocationid=0, dolocationid=266, source_row_number=2),
        base_row(vendorid=None, ratecodeid=None, payment_type=None, pulocationid=None, dolocationid=265,
                 source_row_number=3),
        base_row(passenger_count=0, store_and_fwd_flag=" y ", request_source=" app ", source_row_number=4),
        base_row(passenger_count=7, store_and_fwd_flag="?", request_source="", source_row_number=5),
        base_row(fare_amount=1.005, total_amount=25.299999999999997, source_row_number=6),
    ]
    std = {r["source_row_number"]: r for r in silver.standardize_trips(raw_frame(spark, rows)).collect()}
    flex = std[1]
    assert (flex.rate_code_id, flex.passenger_count, flex.is_store_and_forward) == (99, None, None)
    assert (flex.congestion_surcharge_amount, flex.airport_fee_amount) == (Decimal("0.00"), Decimal("0.00"))
    odd = std[2]
    assert (odd.vendor_id, odd.rate_code_id, odd.payment_type_id, odd.pickup_location_id,
            odd.dropoff_location_id) == (-1, 99, 5, 264, 264)
    nulls = std[3]
    assert (nulls.vendor_id, nulls.rate_code_id, nulls.payment_type_id, nulls.pickup_location_id,
            nulls.dropoff_location_id) == (-1, 99, 5, 264, 265)
    assert (std[4].passenger_count, std[4].is_store_and_forward, std[4].request_source) == (None, True, "APP")
    assert (std[5].passenger_count, std[5].is_store_and_forward, std[5].request_source) == (None, None, None)
    assert (std[6].fare_amount, std[6].total_amount) == (Decimal("1.01"), Decimal("25.30"))
    assert std[1].source_period == dt.date(2025, 7, 1)


def test_duplicates_and_rejection_precedence(spark):
    rows = [
        base_row(source_row_number=1), base_row(source_row_number=7),
        base_row(total_amount=-0.01, source_row_number=2), base_row(total_amount=-0.01, source_row_number=3),
        base_row(passenger_count=0, source_row_number=4), base_row(passenger_count=7, source_row_number=5),
    ]
    audit = silver.silver_audit(raw_frame(spark, rows))
    res = {r["source_row_number"]: (r["r"], r["duplicate_rank"], r["trip_id"])
           for r in audit.select("source_row_number", "duplicate_rank", "trip_id",
                                 silver.quality_result().alias("r")).collect()}
    assert res[1][:2] == ("VALIDO", 1) and res[7][:2] == ("DUPLICADO_EXACTO", 2)
    assert res[2][0] == res[3][0] == "TOTAL_NEGATIVO"
    assert res[4][0] == res[5][0] == "VALIDO" and res[4][2] != res[5][2]


def test_later_loaded_copy_in_another_month_wins_and_trip_is_lost(spark):
    later = LOADED + dt.timedelta(days=30)
    rows = [base_row(), base_row(source_file="yellow_tripdata_2025-08.parquet", loaded_at=later)]
    audit = silver.silver_audit(raw_frame(spark, rows))
    got = {r["source_file"]: r["r"] for r in audit.select("source_file", silver.quality_result().alias("r")).collect()}
    assert got == {"yellow_tripdata_2025-07.parquet": "DUPLICADO_EXACTO",
                   "yellow_tripdata_2025-08.parquet": "PICKUP_FUERA_DEL_PERIODO"}
    assert silver.silver_trips(audit).count() == 0
    valid_first = silver.silver_trips(silver.silver_audit(raw_frame(spark, rows), valid_first=True))
    assert [r.source_file for r in valid_first.collect()] == ["yellow_tripdata_2025-07.parquet"]


@pytest.mark.parametrize("tz", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_fact_keys_and_minutes_ignore_session_time_zone(spark, tz):
    rows = [
        base_row(source_row_number=1),
        base_row(tpep_dropoff_datetime=D(2025, 7, 26, 19, 49), source_row_number=2),
        base_row(tpep_pickup_datetime=D(2025, 7, 25, 19, 49, 0, 900000),
                 tpep_dropoff_datetime=D(2025, 7, 25, 19, 49, 1, 100000), source_row_number=3),
        base_row(tpep_pickup_datetime=D(2025, 3, 9, 1, 30), tpep_dropoff_datetime=D(2025, 3, 9, 3, 30),
                 source_file="yellow_tripdata_2025-03.parquet", source_row_number=4),
        base_row(tpep_pickup_datetime=D(2025, 3, 9, 2, 30), tpep_dropoff_datetime=D(2025, 3, 9, 3, 30),
                 source_file="yellow_tripdata_2025-03.parquet", source_row_number=5),
        base_row(tpep_pickup_datetime=D(2025, 7, 31, 23, 55), tpep_dropoff_datetime=D(2025, 8, 1, 0, 10),
                 source_row_number=6),
    ]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        fact = gold.trip_fact(silver.silver_trips(silver.silver_audit(raw_frame(spark, rows))))
        got = {r.pickup_datetime: r for r in fact.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    base = got[D(2025, 7, 25, 19, 49)]
    assert (base.pickup_date_key, base.pickup_time_key, base.dropoff_time_key) == (20250725, 19, 20)
    assert base.trip_duration_minutes == Decimal("15.00")
    assert got[D(2025, 7, 25, 19, 49, 0, 900000)].trip_duration_minutes == Decimal("0.02")
    assert got[D(2025, 3, 9, 1, 30)].trip_duration_minutes == Decimal("120.00")
    assert got[D(2025, 3, 9, 2, 30)].trip_duration_minutes == Decimal("60.00")
    assert got[D(2025, 3, 9, 2, 30)].pickup_time_key == 2
    assert got[D(2025, 7, 31, 23, 55)].dropoff_date_key == 20250801
    assert len(got) == 5


def test_surrogate_key_separates_null_positions(spark):
    df = spark.createDataFrame([(1, None), (None, 1), (1, None)], "a long, b long")
    keys = [r.k for r in df.select(surrogate_key("a", "b").alias("k")).collect()]
    assert keys[0] == keys[2] != keys[1]
    assert all(len(k) == 32 and k == k.lower() for k in keys)


def test_negative_zero_hashes_like_zero(spark):
    from pyspark.sql.types import DoubleType
    df = spark.createDataFrame([(0.0,), (-0.0,)], "x double")
    keys = {r.k for r in df.select(surrogate_key("x", types={"x": DoubleType()}).alias("k")).collect()}
    assert len(keys) == 1


def test_calendar(spark):
    dates = gold.date_dimension(spark)
    assert dates.count() == 730
    assert dates.where(F.col("is_weekend")).count() == 208
    row = dates.where(F.col("full_date") == dt.date(2025, 12, 29)).first()
    assert (row.iso_week, row.year, row.day_of_week, row.day_name) == (1, 2025, 1, "Lunes")


@pytest.mark.parametrize("name", ["yellow_tripdata_2025-13.parquet", "yellow_tripdata_2025-7.parquet", "trips.parquet"])
def test_file_name_without_valid_period(spark, name):
    from cabflow.plans.bronze import to_bronze

    raw = raw_frame(spark, [base_row(source_file=name)])
    assert to_bronze(raw).first()["_source_period"] is None
    audit = silver.silver_audit(raw).first()
    assert audit.source_period is None and audit.rejection_reason is None
