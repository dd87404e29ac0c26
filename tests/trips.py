"""Building small RAW tables for tests.

All rows here are made up for the tests; they follow the feed's schema.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cabflow.plans import taxi

LOADED = dt.datetime(2025, 8, 5, 10, 0, tzinfo=dt.timezone.utc)


def base_row(**changes) -> dict:
    """The base trip: 2025-07 file, 19:49 to 20:04, 3.2 miles, total 25.00, valid codes."""
    row = {
        "vendorid": 2, "tpep_pickup_datetime": dt.datetime(2025, 7, 25, 19, 49),
        "tpep_dropoff_datetime": dt.datetime(2025, 7, 25, 20, 4), "passenger_count": 1,
        "trip_distance": 3.2, "ratecodeid": 1, "store_and_fwd_flag": "N", "pulocationid": 161,
        "dolocationid": 236, "payment_type": 1, "fare_amount": 17.0, "extra": 2.5, "mta_tax": 0.5,
        "tip_amount": 2.0, "tolls_amount": 0.0, "improvement_surcharge": 1.0, "total_amount": 25.0,
        "congestion_surcharge": 2.5, "airport_fee": 0.0, "cbd_congestion_fee": 0.75, "request_source": None,
        "source_file": "yellow_tripdata_2025-07.parquet", "source_row_number": 1, "loaded_at": LOADED,
    }
    row.update(changes)
    return row


def raw_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[c] for c in taxi.RAW_TABLE_COLUMNS) for r in rows], taxi.RAW_SCHEMA)
