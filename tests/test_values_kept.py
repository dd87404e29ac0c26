"""No value, date, row or key is lost.  All rows are made up for the tests."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cabflow.functions import surrogate_key
from cabflow.operators import joins
from cabflow.plans import gold, ingest, jobs, layers, reports, silver, taxi
from cabflow.plans.tables import TaxiTables
from cabflow.session import run_folder
from tests.trips import base_row, raw_frame


@pytest.mark.parametrize("changes, reason", [
    ({"total_amount": 2e10}, taxi.RULE_OUTLIER_TOTAL),
    ({"trip_distance": 3e8}, taxi.RULE_OUTLIER_DISTANCE),
    ({"total_amount": 1000.004, "trip_distance": 500.004}, None),
    ({"total_amount": float("nan")}, None),
])
def test_values_too_large_for_their_column_are_judged(spark, changes, reason):
    assert silver.silver_audit(raw_frame(spark, [base_row(**changes)])).first().rejection_reason == reason


def test_other_amounts_too_large_fail(spark):
    with pytest.raises(Exception, match="does not fit"):
        silver.silver_audit(raw_frame(spark, [base_row(tip_amount=2e10)])).collect()


def test_different_text_gives_different_keys(spark):
    values = [None, "_null_", "\\_null_", "|", "\\|", "\\", "a|b", "a", "", "b|"]
    rows = spark.createDataFrame([(a, b) for a in values for b in values], "a string, b string")
    types = {f.name: f.dataType for f in rows.schema}
    keys = rows.select(surrogate_key("a", "b", types=types).alias("k"))
    assert keys.distinct().count() == len(values) ** 2


def test_report_covers_the_calendar_it_is_given(spark, small_dir):
    day = dt.datetime(2027, 1, 5, 10)
    row = base_row(tpep_pickup_datetime=day, tpep_dropoff_datetime=day + dt.timedelta(minutes=9),
                   source_file="yellow_tripdata_2027-01.parquet")
    fact = gold.trip_fact(silver.silver_trips(silver.silver_audit(raw_frame(spark, [row]))))
    t = TaxiTables(spark, small_dir)
    lookups = (t.taxi_zones, t.vendor_codes, t.rate_codes, t.payment_codes)
    star = gold.build_gold(fact, *lookups, ("2027-01-01", "2027-12-31"))
    assert [r.year_month for r in reports.revenue_by_month_payment(star).collect()] == ["2027-01"]


def test_small_jobs_write_no_audit(spark, small_dir, monkeypatch):
    monkeypatch.setattr(layers, "written_once", None)
    for job in (jobs.build_zone_dimension, jobs.build_vendor_dimension, jobs.build_rate_code_dimension,
                jobs.build_payment_type_dimension, jobs.standardize_trips):
        assert job(spark, small_dir).count() > 0


def test_periods_and_names_match_exactly(spark):
    rows = spark.createDataFrame([("2025-01",), ("2025-01\n",), ("x2025-01",)], "p string")
    assert [r[0] for r in rows.select(ingest.matches_whole(F.col("p"), ingest.VALID_PERIOD)).collect()] == [True, False, False]


def landing_file(landing, passengers):
    columns = {"VendorID": pa.array(range(1, len(passengers) + 1), pa.int32()),
               "passenger_count": pa.array(passengers, pa.float64())}
    pq.write_table(pa.table(columns), f"{landing}/yellow_tripdata_2025-03.parquet")


def test_whole_numbers_stored_as_doubles_load_and_fractions_fail(spark):
    landing, raw = tempfile.mkdtemp(prefix="landing-"), run_folder(spark, "raw")
    landing_file(landing, [3.0, None])
    ingest.ingest_periods(spark, landing, raw, ["2025-03"])
    loaded = lambda: sorted((r.vendorid, r.passenger_count) for r in ingest.read_raw(spark, raw).collect())
    assert loaded() == [(1, 3), (2, None)]
    landing_file(landing, [1.5])
    with pytest.raises(Exception, match="not a whole number"):
        ingest.ingest_periods(spark, landing, raw, ["2025-03"], force=True)
    assert loaded() == [(1, 3), (2, None)]
    landing_file(landing, [])
    ingest.ingest_periods(spark, landing, raw, ["2025-03"], force=True)
    assert loaded() == []


def test_refreshed_fact_equals_full_build(spark):
    rows = [base_row(source_row_number=i + 1, vendorid=1 + i % 2, fare_amount=float(i)) for i in range(6)]
    build = lambda some: gold.trip_fact(silver.silver_trips(silver.silver_audit(raw_frame(spark, some))))
    target = run_folder(spark, "fact")
    gold.write_fact(build(rows), target)
    assert gold.refresh_fact(build(rows), target) == 0
    assert gold.refresh_fact(build(rows[:4]), target) == 1
    published = lambda: {r.trip_key for r in spark.read.schema(build([]).schema).parquet(target).collect()}
    assert published() == {r.trip_key for r in build(rows[:4]).collect()}
    assert gold.refresh_fact(build([]), target) == 1 and published() == set()


def test_refresh_ranks_only_trips_of_changed_files(spark):
    """A trip moves to another file's copy when its own file is reloaded without it, and back."""
    def rows(file, vendors, day, fare=1.0):
        return [base_row(source_file=f"yellow_tripdata_2025-{file}.parquet", source_row_number=i + 1, vendorid=v, fare_amount=fare,
                         loaded_at=dt.datetime(2026, 1, day)) for i, v in enumerate(vendors)]

    raw = lambda *parts: raw_frame(spark, [r for part in parts for r in part])
    first = raw(rows("07", [1, 2, 6], 1), rows("08", [1, 7], 2))
    second = raw(rows("07", [1, 2, 6], 1), rows("08", [7], 3))
    third = raw(rows("07", [1, 2, 6], 1))
    target = run_folder(spark, "fact")
    audit = silver.silver_audit(first)
    gold.write_fact(gold.trip_fact(silver.silver_trips(audit)), target)
    files = lambda: sorted((f, os.path.getmtime(os.path.join(d, f))) for d, _, fs in os.walk(target.removeprefix("file:")) for f in fs)
    before = files()
    assert jobs.refresh_published_fact(first, audit, target) == 0 and files() == before
    keys, ranked = silver.reranked_trips(second, audit, silver.changed_loads(second, audit))
    assert (keys.count(), ranked.count()) == (2, 2)  # vendors 1 and 7, not 2 and 6
    for now in (second, third):
        jobs.refresh_published_fact(now, audit, target)
        full = gold.trip_fact(silver.silver_trips(silver.silver_audit(now)))
        got = spark.read.schema(full.schema).parquet(target).select(*full.columns)
        assert got.exceptAll(full).count() == full.exceptAll(got).count() == 0
        audit = silver.silver_audit(now)


def test_remaining_trips_are_those_not_replaced(spark):
    """Whole periods, parts of periods and trips without a period can be replaced; few staying rows are looked up."""
    days = [dt.date(2025, 7, 1), dt.date(2025, 8, 1), None]
    rows = [(d, f"{i}-{n}") for i, d in enumerate(days) for n in range(300)]
    gone = [r for r in rows if r[0] == days[0] or r[1].endswith("7")]
    stored, lost = (spark.createDataFrame(x, "source_period date, trip_key string") for x in (rows, gone))
    got = [tuple(r) for r in gold.remaining_trips(stored, lost, days).collect()]
    assert sorted(got, key=str) == sorted(set(rows) - set(gone), key=str)
    marked = joins.with_listed(stored, F.xxhash64("trip_key"), lost.select(F.xxhash64("trip_key")), "listed").where("listed")
    assert len(gone) <= marked.count() < len(gone) + 5


def test_fact_after_reload_equals_full_build(spark, small_dir):
    t = TaxiTables(spark, small_dir)
    full = gold.trip_fact(silver.silver_trips(silver.silver_audit(ingest.apply_reloads(t.trip_records, t.trip_reloads))))
    fresh = jobs.refresh_fact_after_reload(spark, small_dir)
    assert fresh.exceptAll(full).count() == full.exceptAll(fresh).count() == 0


def test_refresh_log_shows_runs_without_work(spark, small_dir):
    log = jobs.bronze_refresh_log(spark, small_dir).collect()
    t = TaxiTables(spark, small_dir)
    assert [(r.source_file, r.rows_written) for r in log if r.run_number in (2, 4)] == [(None, 0)] * 2
    third = {r.source_file: r.rows_written for r in log if r.run_number == 3}
    new = t.trip_reloads.unionByName(t.trip_strays).groupBy("source_file").count().collect()
    assert third == {r["source_file"]: r["count"] for r in new}


def test_daily_trend_covers_every_day(spark):
    days = [dt.datetime(2025, 7, d, 23, 50) for d in (1, 1, 3, 31)]
    rows = [base_row(tpep_pickup_datetime=d, tpep_dropoff_datetime=d + dt.timedelta(hours=1), source_row_number=i + 1)
            for i, d in enumerate(days)]
    rows[1]["total_amount"] = None
    fact = gold.trip_fact(silver.silver_trips(silver.silver_audit(raw_frame(spark, rows))))
    got = {r.trip_date.day: (r.trips, float(r.revenue), float(r.avg_trips_7d)) for r in reports.daily_trip_trend(fact).collect()}
    assert len(got) == 31 and got[1] == (2, 25.0, 2.0) and got[2] == (0, 0.0, 1.0) and got[7] == (0, 0.0, 0.43)
