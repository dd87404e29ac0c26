"""Files and intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import posixpath

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.session import run_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the shared folder and read back.

    Cuts the lineage: work already done is not repeated when an executor is
    lost, and every later reader sees the same rows.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def placed(df: DataFrame, *order: Column | str) -> DataFrame:
    """``df`` written in ``order`` over the whole cluster, with ``place``, a number that grows along it.

    Rows are ranged over tasks, so no group of rows has to fit one task.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return written(ranged.withColumn("place", F.monotonically_increasing_id()), "ordered")


def open_output(path: str) -> pa.NativeFile:
    """A new file at ``path`` (a path or URI on storage all executors share)."""
    system, place = fs.FileSystem.from_uri(path)
    system.create_dir(posixpath.dirname(place), recursive=True)
    return system.open_output_stream(place, compression=None)


def open_random_access(path: str) -> pa.NativeFile:
    """``path`` for reads at any offset: memory-mapped where it lies on a mounted folder."""
    system, place = fs.FileSystem.from_uri(path)
    if isinstance(system, fs.LocalFileSystem):
        return pa.memory_map(place)
    return system.open_input_file(place)


def hashed_share(key: Column, wanted: int, rows: int) -> Column:
    """Whether ``key``'s hash lies among the smallest, for a sample of about 1.2 x ``wanted`` of ``rows``.

    Applied before sorting and limiting, so that what tasks send for a sample
    doesn't grow with their number.
    """
    share = min(1.0, (1.2 * wanted + 100) / max(1, rows))
    return F.xxhash64(key) <= F.lit(min((1 << 63) - 1, int(share * 2.0**64) - (1 << 63)))
