"""Writing layer tables: partitioned writes without a sort, and idempotent per-partition replacement."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OPEN_FILES = 64  # monthly files or periods that one task may write at once
_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Tasks of partitioned writes keep a file open per partition, instead of sorting all of their rows by partition.

    Such a sort holds a task's whole input in memory, or spills it.  Only a
    task that meets more than ``OPEN_FILES`` partitions sorts the rest.
    """
    before = spark.conf.get(_WRITERS, "0")
    spark.conf.set(_WRITERS, str(max(OPEN_FILES, int(before))))
    try:
        yield
    finally:
        spark.conf.set(_WRITERS, before)


def write_partitioned(df: DataFrame, target: str, key: str) -> None:
    """Write ``df`` as a new table at ``target``, partitioned by ``key``."""
    with unsorted_partitions(df.sparkSession):
        df.write.option("compression", "zstd").partitionBy(key).parquet(target)


def replace_partitions(df: DataFrame, target: str, key: str) -> None:
    """Replace, at ``target``, exactly the ``key`` partitions present in ``df``.

    Dynamic partition overwrite stages the new files first and swaps each
    partition in only after the job succeeds, so a failed load leaves the
    previous data in place and other partitions are never touched.  Rerunning
    with the same input gives the same table.
    """
    with unsorted_partitions(df.sparkSession):
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")
            .partitionBy(key)
            .parquet(target)
        )


def clear_partition(df: DataFrame, target: str, key: str, value) -> None:
    """Leave the ``key`` partition of ``value`` without rows.

    A dynamic overwrite replaces only partitions that have new rows, so one
    that lost all of them is overwritten by an empty file of its own.
    """
    name = "__HIVE_DEFAULT_PARTITION__" if value is None else value
    df.drop(key).limit(0).coalesce(1).write.mode("overwrite").parquet(f"{target.rstrip('/')}/{key}={name}")


def table_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` holds a readable Parquet table."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)
