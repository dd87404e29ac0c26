"""Streaming ingest and incrementally maintained summaries, on files written by the test.

All trip rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from cabflow.plans import jobs, silver, taxi
from cabflow.streaming import ingest as stream_ingest
from cabflow.streaming.summaries import AuditState, run_audit_stream
from tests.trips import LOADED, base_row, raw_frame


def _tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _drop_file(spark, df, landing, name, mtime):
    staged = _tmp()
    df.coalesce(1).write.mode("overwrite").parquet(staged)
    part = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
    dest = os.path.join(landing, name)
    os.replace(os.path.join(staged, part), dest)
    os.utime(dest, (mtime, mtime))


def test_ingest_reads_each_file_once_across_restarts(spark):
    landing, sink, ckpt = _tmp(), _tmp() + "/sink", _tmp() + "/ckpt"
    first = raw_frame(spark, [base_row(source_row_number=i, vendorid=i % 3) for i in range(1, 4)])
    _drop_file(spark, first.select(*taxi.RAW_COLUMNS), landing, "yellow_tripdata_2025-07.parquet", 1_000_000)
    stream_ingest.ingest_available(spark, landing, sink, ckpt)
    stream_ingest.ingest_available(spark, landing, sink, ckpt)
    second = raw_frame(spark, [base_row(vendorid=7)])
    _drop_file(spark, second.select(*taxi.RAW_COLUMNS), landing, "yellow_tripdata_2025-08.parquet", 1_000_100)
    _drop_file(spark, second.select(*taxi.RAW_COLUMNS), landing, "yellow_tripdata_2025-07.parquet", 1_000_200)
    stream_ingest.ingest_available(spark, landing, sink, ckpt)
    got = sorted((r.source_file, r.source_row_number, r.vendorid)
                 for r in stream_ingest.read_ingested(spark, sink).collect())
    assert got == [("yellow_tripdata_2025-07.parquet", 1, 1), ("yellow_tripdata_2025-07.parquet", 2, 2),
                   ("yellow_tripdata_2025-07.parquet", 3, 0), ("yellow_tripdata_2025-08.parquet", 1, 7)]


def test_audit_state_revises_earlier_counts_like_the_batch_summary(spark, small_dir):
    later = LOADED + dt.timedelta(days=30)
    july = [base_row(source_row_number=1), base_row(source_row_number=2, total_amount=-3.0),
            base_row(source_row_number=3, passenger_count=2), base_row(source_row_number=4, passenger_count=2)]
    august = [base_row(source_file="yellow_tripdata_2025-08.parquet", loaded_at=later, source_row_number=1),
              base_row(source_file="yellow_tripdata_2025-08.parquet", loaded_at=later, source_row_number=2,
                       tpep_pickup_datetime=dt.datetime(2025, 8, 2, 9, 0), tpep_dropoff_datetime=dt.datetime(2025, 8, 2, 9, 30))]
    landing, root, ckpt = _tmp(), _tmp() + "/state", _tmp() + "/ckpt"
    _drop_file(spark, raw_frame(spark, july), landing, "a.parquet", 1_000_000)
    run_audit_stream(spark, landing, root, ckpt)
    _drop_file(spark, raw_frame(spark, august), landing, "b.parquet", 1_000_100)
    state = run_audit_stream(spark, landing, root, ckpt)
    batch = silver.quality_summary(silver.silver_audit(raw_frame(spark, july + august)))
    assert sorted(map(tuple, state.quality_summary().collect())) == sorted(map(tuple, batch.collect()))
    result = {(r.source_period, r.quality_result): r.row_count for r in state.quality_summary().collect()}
    assert result[(dt.date(2025, 7, 1), "DUPLICADO_EXACTO")] == 2
    payments = jobs.Layers(spark, small_dir).tables.payment_codes
    revenue = state.revenue_by_month_payment(payments).collect()
    assert sorted((r.year_month, r.trips) for r in revenue) == [("2025-07", 1), ("2025-08", 1)]
    assert isinstance(AuditState(spark, root).last_batch(), int)


def test_a_batch_leaves_the_state_of_earlier_ones_and_can_be_repeated(spark):
    later = LOADED + dt.timedelta(days=1)
    first = raw_frame(spark, [base_row(source_row_number=i, passenger_count=i) for i in (1, 2)])
    second = raw_frame(spark, [base_row(source_row_number=1, loaded_at=later, source_file="yellow_tripdata_2025-08.parquet")])
    root = _tmp() + "/state"
    state = AuditState(spark, root)
    state.process(first, 0)
    files = {f: os.stat(f"{root}/state/batch=0/{f}").st_mtime_ns for f in os.listdir(f"{root}/state/batch=0")}
    state.process(second, 1)
    once = sorted(map(tuple, state.quality_summary().collect()))
    state.process(second, 1)  # as after a stop before the batch was committed
    assert sorted(map(tuple, state.quality_summary().collect())) == once
    assert files == {f: os.stat(f"{root}/state/batch=0/{f}").st_mtime_ns for f in os.listdir(f"{root}/state/batch=0")}
    assert spark.read.parquet(f"{root}/state/batch=1").count() == 1
    batch = silver.quality_summary(silver.silver_audit(first.unionByName(second)))
    assert once == sorted(map(tuple, batch.collect()))


def test_load_summary_stream_matches_batch_after_restart(spark):
    from cabflow.plans.profiles import load_summary
    from cabflow.streaming.summaries import run_stream_load_summary

    later = LOADED + dt.timedelta(hours=3)
    first = [base_row(source_row_number=i) for i in range(1, 4)]
    second = [base_row(source_file="yellow_tripdata_2025-08.parquet", loaded_at=later, source_row_number=1),
              base_row(source_row_number=9, loaded_at=later)]
    landing, root, ckpt = _tmp(), _tmp() + "/state", _tmp() + "/ckpt"
    _drop_file(spark, raw_frame(spark, first), landing, "a.parquet", 1_000_000)
    run_stream_load_summary(spark, landing, root, ckpt)
    _drop_file(spark, raw_frame(spark, second), landing, "b.parquet", 1_000_100)
    state = run_stream_load_summary(spark, landing, root, ckpt)
    got = sorted(map(tuple, state.summary().collect()))
    want = sorted(map(tuple, load_summary(raw_frame(spark, first + second)).collect()))
    assert got == want
