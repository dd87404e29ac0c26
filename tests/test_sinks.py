"""Partitioned writes: every row arrives, and tasks don't sort their rows for it."""

from __future__ import annotations

import tempfile
import uuid

from cabflow.sources.sinks import OPEN_FILES, replace_partitions, unsorted_partitions, write_partitioned


def _rows(frame):
    return sorted((r.id, r.part) for r in frame.select("id", "part").collect())


def test_more_partitions_than_open_files(spark):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    rows = spark.range(0, 1000, 1, 2).selectExpr("id", f"int(id % {OPEN_FILES + 30}) as part")
    write_partitioned(rows, target, "part")
    assert _rows(spark.read.parquet(target)) == _rows(rows)
    replace_partitions(rows.where("part = 3 and id > 500"), target, "part")
    assert _rows(spark.read.parquet(target)) == _rows(rows.where("part != 3 or id > 500"))


def test_partitioned_write_has_no_sort(spark, monkeypatch):
    table, folder = f"t_{uuid.uuid4().hex}", tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.sql(f"create table {table} (id long, part int) using parquet partitioned by (part) location '{folder}'")
    plan = f"explain insert into {table} select id, int(id % 9) from range(100)"
    assert "Sort" in spark.sql(plan).first()[0]
    with unsorted_partitions(spark):
        assert "Sort" not in spark.sql(plan).first()[0]
    assert "Sort" in spark.sql(plan).first()[0]

    # Both kinds of partitioned write are planned that way.
    seen, frame = [], spark.range(5).selectExpr("id", "1 as part")
    writer = type(frame.write)
    save = writer.parquet
    monkeypatch.setattr(writer, "parquet", lambda *a, **k: (seen.append(spark.sql(plan).first()[0]), save(*a, **k)))
    write_partitioned(frame, f"{folder}-new", "part")
    replace_partitions(frame, f"{folder}-new", "part")
    assert len(seen) == 2 and not any("Sort" in p for p in seen)
    spark.sql(f"drop table {table}")
