"""The skew-safe row numbering equals a plain window, including for a hot key."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from cabflow.operators.ranking import row_number_within


def test_matches_plain_window_with_hot_key(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 == 0 else f"k{rng.randrange(400)}"
        rows.append((key, rng.randrange(4), rng.randrange(1, 500), f"f{rng.randrange(3)}", i))
    df = spark.createDataFrame(rows, "key string, load int, pos long, file string, id int")
    got = row_number_within(df, ["key"], [("load", False)], "pos", ["file", "id"], output="rn", bucket_rows=16)
    plain = df.withColumn("rn", F.row_number().over(
        Window.partitionBy("key").orderBy(F.desc("load"), "pos", "file", "id")))
    a = sorted((r.id, r.rn) for r in got.select("id", "rn").collect())
    b = sorted((r.id, r.rn) for r in plain.select("id", "rn").collect())
    assert a == b


def test_single_group_is_split_into_buckets(spark):
    df = spark.range(2000).select(F.lit("k").alias("key"), F.lit(1).alias("load"), F.col("id").alias("pos"))
    got = row_number_within(df, ["key"], [("load", True)], "pos", output="rn", bucket_rows=64)
    assert [r.rn for r in got.orderBy("pos").collect()] == list(range(1, 2001))


def test_audit_ranks_a_hot_trip_like_brute_force(spark):
    import datetime as dt

    from cabflow.plans import silver
    from tests.trips import LOADED, base_row, raw_frame

    rows = []
    for i in range(600):
        f = i % 3
        rows.append(base_row(source_file=f"yellow_tripdata_2025-0{7 + f // 2}.parquet",
                             loaded_at=LOADED + dt.timedelta(hours=f), source_row_number=1000 - i))
    rows += [base_row(vendorid=1, source_row_number=5000 + i) for i in range(5)]
    audit = silver.silver_audit(raw_frame(spark, rows)).collect()
    got = {(r.source_file, r.source_row_number): r.duplicate_rank for r in audit}
    expected = {}
    for key in ({2}, {1}):
        group = [r for r in rows if r["vendorid"] in key]
        group.sort(key=lambda r: (-r["loaded_at"].timestamp(), r["source_row_number"], r["source_file"]))
        for rank, r in enumerate(group, 1):
            expected[(r["source_file"], r["source_row_number"])] = rank
    assert got == expected


def test_only_rows_that_may_have_copies_are_ranked(spark):
    from cabflow.plans import silver
    from tests.trips import base_row, raw_frame

    rows = [base_row(pulocationid=i, source_row_number=i) for i in range(1, 501)]
    rows += [base_row(pulocationid=i, source_row_number=1000 + i) for i in range(1, 21)]
    rows += [base_row(pulocationid=None, tpep_pickup_datetime=None, source_row_number=2000 + i) for i in range(3)]
    raw = raw_frame(spark, rows)
    marked = {r.source_row_number for r in silver.mark_copies(raw).where("may_repeat").collect()}
    copied = {*range(1, 21), *range(1001, 1021), *range(2000, 2003)}
    assert copied <= marked and len(marked - copied) < 5
    ranks = {r.source_row_number: r.duplicate_rank for r in silver.silver_audit(raw).collect()}
    assert ranks == {i: 1 for i in range(1, 501)} | {1000 + i: 2 for i in range(1, 21)} | {2000 + i: i + 1 for i in range(3)}


def test_nulls_are_numbered_like_a_plain_window(spark):
    rows = [(k, load, pos, i) for i, (k, load, pos) in enumerate(
        [("a", 1, 5), ("a", None, 3), ("a", 1, None), (None, 2, 1), (None, 2, None), ("a", 2, 9),
         (None, None, 4), ("a", 1, 2), ("b", None, None), ("b", None, 1)])]
    df = spark.createDataFrame(rows, "key string, load int, pos long, id int")
    got = row_number_within(df, ["key"], [("load", False)], "pos", ["id"], output="rn", bucket_rows=2)
    plain = df.withColumn("rn", F.row_number().over(Window.partitionBy("key").orderBy(F.desc("load"), "pos", "id")))
    assert sorted((r.id, r.rn) for r in got.collect()) == sorted((r.id, r.rn) for r in plain.collect())


def test_code_that_judges_trips_is_short_enough_to_compile(spark, capsys):
    import re

    from cabflow.plans import silver
    from tests.trips import base_row, raw_frame

    silver.judge_trips(raw_frame(spark, [base_row()])).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # the JVM only interprets longer methods


def test_valid_copies_without_a_valid_first_row_are_promoted(spark):
    from cabflow.plans import silver

    # trip, rank, reason; made up for the test
    rows = [("a", 1, None), ("a", 2, None), ("b", 1, "X"), ("b", 2, "X"), ("b", 3, None), ("b", 4, None), ("c", 1, "X"), ("d", 1, None)]
    audit = spark.createDataFrame(rows, "trip_id string, duplicate_rank int, rejection_reason string")
    audit = audit.select("*", *[F.lit(None).cast("string").alias(c) for c in silver.AUDIT_COLUMNS
                                if c not in audit.columns and c != "source_row_number"],
                         F.col("duplicate_rank").alias("source_row_number"))
    got = silver.best_valid_trips(audit.withColumn("source_file", F.col("duplicate_rank").cast("string")))
    assert sorted((r.trip_id, r.source_file) for r in got.collect()) == [("a", "1"), ("b", "3"), ("d", "1")]
