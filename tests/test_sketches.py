"""Profiles from stored sketches against exact ones.  Small trip rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cabflow.plans import ingest, sketches
from cabflow.plans.layers import Layers
from cabflow.plans.silver import standardize_trips
from cabflow.session import run_folder
from tests.trips import LOADED, base_row, raw_frame

JULY, AUGUST, OCTOBER = (f"yellow_tripdata_2025-{m}.parquet" for m in ("07", "08", "10"))


def test_only_changed_files_are_read_again(spark):
    target = run_folder(spark, "sketches")
    old = [base_row(source_row_number=i, trip_distance=float(i)) for i in range(1, 5)]
    old += [base_row(source_file=AUGUST), base_row(source_file=OCTOBER, total_amount=None)]
    assert sketches.refresh_sketches(raw_frame(spark, old), target) == [JULY, AUGUST, OCTOBER]
    assert sketches.refresh_sketches(raw_frame(spark, old), target) == []
    new = [r for r in old if r["source_file"] == JULY] + [
        base_row(source_file=OCTOBER, total_amount=None, loaded_at=LOADED + dt.timedelta(days=1), source_row_number=i)
        for i in (1, 2)]
    assert sketches.refresh_sketches(raw_frame(spark, new), target) == [OCTOBER]
    found = sketches.profile_files(sketches.read_sketches(spark, target), sketches.quarter_of_file().alias("quarter"))
    rows = {r.quarter: r for r in found.collect()}
    assert set(rows) == {"2025-Q3", "2025-Q4"}  # August is gone from RAW
    assert (rows["2025-Q3"].files, rows["2025-Q3"].total_rows, rows["2025-Q3"].approx_distinct_trips) == (1, 4, 4)
    assert (rows["2025-Q3"].max_distance, rows["2025-Q3"].p99_duration_minutes) == (4.0, 15)
    assert (rows["2025-Q4"].total_rows, rows["2025-Q4"].approx_distinct_trips) == (2, 1)
    assert rows["2025-Q4"].p999_total is None and rows["2025-Q4"].max_total is None


def test_merged_sketches_are_near_the_exact_profile(spark, medium_dir):
    raw, target = Layers(spark, medium_dir).raw, run_folder(spark, "sketches")
    sketches.refresh_sketches(raw, target)
    found = sketches.profile_files(sketches.read_sketches(spark, target), F.lit("all").alias("files_of")).first()
    exact = standardize_trips(raw).agg(F.count_distinct("trip_id")).first()[0]
    assert abs(found.approx_distinct_trips - exact) <= 0.05 * exact
    for column, value, wanted in (("trip_distance", found.p99_distance, 0.99), ("total_amount", found.p999_total, 0.999)):
        held = raw.where(F.col(column).isNotNull())
        below, upto, n = held.agg(F.count_if(F.col(column) < value), F.count_if(F.col(column) <= value), F.count(F.lit(1))).first()
        assert below / n - 0.001 <= wanted <= upto / n + 0.001
    assert found.total_rows == raw.count()
    assert found.max_total == raw.agg(F.max("total_amount")).first()[0]
