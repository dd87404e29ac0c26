"""Reading the taxi tables from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cabflow.plans import taxi

LOOKUP_SCHEMAS = {
    "taxi_zones": "LocationID int, Borough string, Zone string, service_zone string",
    "vendor_codes": "vendor_id int, vendor_name string",
    "rate_codes": "rate_code_id int, rate_code_description string",
    "payment_codes": "payment_type_id int, payment_type_description string",
    "landing_files": "file_path string, file_name string, size_bytes long, modified_at timestamp",
    "load_requests": "request_id long, run_id long, requested_period string, force_reload boolean, "
                     "requested_at timestamp",
}


TRIP_TABLES = ("trip_records", "trip_reloads", "trip_strays")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` read with its declared schema."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if name in TRIP_TABLES:
        return spark.read.schema(taxi.RAW_SCHEMA).parquet(path)
    return spark.read.schema(LOOKUP_SCHEMAS[name]).parquet(path)


@dataclass
class TaxiTables:
    """The RAW trip table, the re-delivered files and the lookups, from one folder."""

    spark: SparkSession
    folder: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in TRIP_TABLES or name in LOOKUP_SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
