"""Composing the layers from a folder of tables.

``Layers`` builds each table from the tables folder and keeps the DataFrame
objects, so one job uses one plan per table.  The Silver audit, which ranks
trips across all files, is written once per snapshot of the RAW files
(their paths, sizes and modification times) into the cluster's shared folder
and read back by every later job in the session; a changed RAW table gets a
new snapshot and is rebuilt.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabflow.plans import bronze, gold, silver, taxi
from cabflow.plans.tables import TaxiTables
from cabflow.session import run_folder
from cabflow.sources.sinks import table_exists

_WRITTEN: dict[tuple, tuple[str, StructType]] = {}
_LOCK = threading.RLock()


def snapshot(spark: SparkSession, path: str) -> tuple:
    """Identity of the files under ``path``: (name, size, modification time) of each."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(p, True)
    out = []
    while files.hasNext():
        f = files.next()
        out.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(out))


def written_once(spark: SparkSession, name: str, source_path: str, build, write=None) -> DataFrame:
    """``build()`` written once per snapshot of ``source_path`` (by ``write(df, path)``, if given) and read back."""
    key = (name, source_path, snapshot(spark, source_path))
    with _LOCK:
        path, schema = _WRITTEN.get(key, (None, None))
        if path is not None and not table_exists(spark, f"{path}/_SUCCESS"):
            path = None
        if path is None:
            df = build()
            path = run_folder(spark, name)
            (write or (lambda rows, to: rows.write.option("compression", "zstd").parquet(to)))(df, path)
            schema = df.schema
            _WRITTEN[key] = path, schema
    return spark.read.schema(schema).parquet(path).select(*schema.names)


@dataclass
class Layers:
    spark: SparkSession
    folder: str
    calendar: tuple[str, str] = (taxi.CALENDAR_START, taxi.CALENDAR_END)
    _cache: dict = field(default_factory=dict)

    @property
    def tables(self) -> TaxiTables:
        return TaxiTables(self.spark, self.folder)

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def raw(self) -> DataFrame:
        return self._get("raw", lambda: self.tables.trip_records)

    @property
    def bronze(self) -> DataFrame:
        return self._get("bronze", lambda: bronze.to_bronze(self.raw))

    @property
    def audit(self) -> DataFrame:
        """The Silver audit, written once for all of its consumers."""
        return self._get("audit", lambda: written_once(
            self.spark, "silver_audit", f"{self.folder.rstrip('/')}/trip_records.parquet",
            lambda: silver.silver_audit(self.raw)).select(*silver.AUDIT_COLUMNS))

    @property
    def silver(self) -> DataFrame:
        return self._get("silver", lambda: silver.silver_trips(self.audit))

    @property
    def summary(self) -> DataFrame:
        return self._get("summary", lambda: silver.quality_summary(self.audit))

    @property
    def fact(self) -> DataFrame:
        """The trip fact, written once partitioned by source period, so that reports read only their months."""
        return self._get("fact", lambda: written_once(
            self.spark, "fct_trips", f"{self.folder.rstrip('/')}/trip_records.parquet",
            lambda: gold.trip_fact(self.silver), gold.write_fact).select(*gold.FACT_COLUMNS))

    @property
    def gold(self) -> gold.Gold:
        t = self.tables
        return self._get("gold", lambda: gold.build_gold(
            self.fact, t.taxi_zones, t.vendor_codes, t.rate_codes, t.payment_codes, self.calendar))
