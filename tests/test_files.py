"""File scenarios: loading monthly files, reruns, forced reloads, reload application,
incremental Bronze, schema widening and seeds.  Input files are written by the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cabflow.plans import ingest, taxi
from cabflow.plans.bronze import to_bronze_with_clean_source
from tests.trips import base_row, raw_frame

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _write_month(spark, landing, period, rows, old_layout=True):
    """One monthly file in the feed's layout: older files use mixed-case names and lack request_source."""
    df = raw_frame(spark, rows).select(*taxi.RAW_COLUMNS)
    if old_layout:
        df = df.drop("request_source").withColumnRenamed("vendorid", "VendorID") \
            .withColumnRenamed("pulocationid", "PULocationID").withColumnRenamed("airport_fee", "Airport_fee")
    staged = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df.coalesce(1).write.mode("overwrite").parquet(staged)
    part = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
    os.replace(os.path.join(staged, part), os.path.join(landing, taxi.file_name_for(period)))


@pytest.fixture()
def folders():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    return landing, os.path.join(root, "raw"), os.path.join(root, "bronze")


def test_load_rerun_force_and_unpublished(spark, folders):
    landing, raw_dir, _ = folders
    _write_month(spark, landing, "2025-01", [base_row(vendorid=1), base_row(vendorid=2)])
    _write_month(spark, landing, "2025-02", [base_row(vendorid=6)])
    _write_month(spark, landing, "2026-06", [base_row(request_source=" app ")], old_layout=False)
    first = ingest.ingest_periods(spark, landing, raw_dir, ["2025-01", "2025-02", "2026-06", "2025-03", "2025-13"],
                                  loaded_at=T0)
    assert sorted((r.period, r.row_count) for r in first.collect()) == [("2025-01", 2), ("2025-02", 1), ("2026-06", 1)]
    raw = ingest.read_raw(spark, raw_dir)
    rows = {(r.source_file, r.source_row_number): r for r in raw.collect()}
    jan = rows[("yellow_tripdata_2025-01.parquet", 2)]
    assert jan.vendorid == 2 and jan.request_source is None and jan.pulocationid == 161
    assert rows[("yellow_tripdata_2026-06.parquet", 1)].request_source == " app "
    again = ingest.ingest_periods(spark, landing, raw_dir, ["2025-01", "2025-02", "2026-06"], loaded_at=T0)
    assert again.count() == 0
    later = T0 + dt.timedelta(hours=1)
    ingest.ingest_periods(spark, landing, raw_dir, ["2025-02"], force=True, loaded_at=later)
    after = {(r.source_file, r.source_row_number): r.loaded_at for r in ingest.read_raw(spark, raw_dir).collect()}
    assert len(after) == 4
    assert after[("yellow_tripdata_2025-02.parquet", 1)] > after[("yellow_tripdata_2025-01.parquet", 1)]


def test_unreadable_file_fails_and_keeps_previous_rows(spark, folders):
    landing, raw_dir, _ = folders
    _write_month(spark, landing, "2025-01", [base_row()])
    ingest.ingest_periods(spark, landing, raw_dir, ["2025-01"], loaded_at=T0)
    # A file made up for the test, with a value that cannot be read as the declared type.
    bad = spark.createDataFrame([(1.5,)], "VendorID double")
    staged = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bad.coalesce(1).write.mode("overwrite").parquet(staged)
    part = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
    os.replace(os.path.join(staged, part), os.path.join(landing, taxi.file_name_for("2025-01")))
    with pytest.raises(Exception):
        ingest.ingest_periods(spark, landing, raw_dir, ["2025-01"], force=True, loaded_at=T0)
    assert ingest.read_raw(spark, raw_dir).count() == 1


def test_reloads_replace_whole_files_and_bronze_refreshes_only_changed_files(spark, folders):
    _, raw_dir, bronze_dir = folders
    jan = [base_row(source_file="yellow_tripdata_2025-01.parquet", source_row_number=i, loaded_at=T0)
           for i in range(1, 4)]
    feb = [base_row(source_file="yellow_tripdata_2025-02.parquet", source_row_number=1, loaded_at=T0)]
    raw_frame(spark, jan + feb).write.partitionBy("source_file").parquet(raw_dir)
    files, written = ingest.refresh_bronze(spark, ingest.read_raw(spark, raw_dir), bronze_dir)
    assert written == 4 and len(files) == 2
    assert ingest.refresh_bronze(spark, ingest.read_raw(spark, raw_dir), bronze_dir) == ([], 0)
    later = T0 + dt.timedelta(days=1)
    reload = [base_row(source_file="yellow_tripdata_2025-01.parquet", source_row_number=1, loaded_at=later,
                       request_source=" x ")]
    ingest.write_reloads(spark, raw_frame(spark, reload), raw_dir)
    ingest.write_reloads(spark, raw_frame(spark, reload), raw_dir)
    raw = ingest.read_raw(spark, raw_dir)
    assert raw.where(F.col("source_file") == "yellow_tripdata_2025-01.parquet").count() == 1
    assert raw.count() == 2
    before = {r._source_file: r._bronze_processed_at for r in ingest.read_bronze(spark, bronze_dir).collect()}
    files, written = ingest.refresh_bronze(spark, raw, bronze_dir, model=to_bronze_with_clean_source)
    assert (files, written) == (["yellow_tripdata_2025-01.parquet"], 1)
    bronze = ingest.read_bronze(spark, bronze_dir, extra=["request_source_clean"]).collect()
    by_file = {r._source_file: r for r in bronze}
    assert by_file["yellow_tripdata_2025-01.parquet"].request_source_clean == "X"
    assert by_file["yellow_tripdata_2025-02.parquet"].request_source_clean is None
    assert by_file["yellow_tripdata_2025-02.parquet"]._bronze_processed_at == before["yellow_tripdata_2025-02.parquet"]


def test_reloads_find_their_files_without_a_shuffle(spark):
    raw = raw_frame(spark, [base_row(), base_row(source_file="yellow_tripdata_2025-06.parquet")])
    reloads = raw_frame(spark, [base_row(source_row_number=n) for n in (1, 2)])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        for rows in (ingest.apply_reloads(raw, reloads), ingest.reload_changes(raw, reloads)):
            assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
        assert ingest.apply_reloads(raw, reloads).count() == 3
        assert ingest.reload_changes(raw, reloads).first()[1:] == (1, 2, 1, 0, 1)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_full_refresh_drops_files_that_raw_lost(spark, folders):
    _, _, bronze_dir = folders
    rows = [base_row(source_file=f"yellow_tripdata_2025-0{m}.parquet", source_row_number=1, loaded_at=T0) for m in (1, 2)]
    ingest.refresh_bronze(spark, raw_frame(spark, rows), bronze_dir)
    files = lambda: [r._source_file for r in ingest.read_bronze(spark, bronze_dir).collect()]
    ingest.refresh_bronze(spark, raw_frame(spark, rows[:1]), bronze_dir)
    assert sorted(files()) == [r["source_file"] for r in rows]
    ingest.refresh_bronze(spark, raw_frame(spark, rows[:1]), bronze_dir, full_refresh=True)
    assert files() == [rows[0]["source_file"]]
    ingest.refresh_bronze(spark, raw_frame(spark, []), bronze_dir, full_refresh=True)
    assert files() == []
