"""The yellow-taxi data model: raw schema, code domains, rule thresholds and labels.

Everything the taxi jobs hard-code lives here, so a feed change is a change
to this module only.  Labels are output values of the tables (Spanish, as the
published tables use them), so they are kept verbatim.
"""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The 21 columns of a monthly trip file, in file order (also the trip-key order).
RAW_FIELDS: list[tuple[str, object]] = [
    ("vendorid", LongType()),
    ("tpep_pickup_datetime", TimestampNTZType()),
    ("tpep_dropoff_datetime", TimestampNTZType()),
    ("passenger_count", LongType()),
    ("trip_distance", DoubleType()),
    ("ratecodeid", LongType()),
    ("store_and_fwd_flag", StringType()),
    ("pulocationid", LongType()),
    ("dolocationid", LongType()),
    ("payment_type", LongType()),
    ("fare_amount", DoubleType()),
    ("extra", DoubleType()),
    ("mta_tax", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("improvement_surcharge", DoubleType()),
    ("total_amount", DoubleType()),
    ("congestion_surcharge", DoubleType()),
    ("airport_fee", DoubleType()),
    ("cbd_congestion_fee", DoubleType()),
    ("request_source", StringType()),
]
RAW_COLUMNS = [name for name, _ in RAW_FIELDS]
RAW_TYPES = dict(RAW_FIELDS)
FILE_SCHEMA = StructType([StructField(n, t, True) for n, t in RAW_FIELDS])

# Load lineage stamped on every RAW row.
LINEAGE_FIELDS = [
    ("source_file", StringType()),
    ("source_row_number", LongType()),
    ("loaded_at", TimestampType()),
]
LINEAGE_COLUMNS = [n for n, _ in LINEAGE_FIELDS]
RAW_SCHEMA = StructType(FILE_SCHEMA.fields + [StructField(n, t, True) for n, t in LINEAGE_FIELDS])
RAW_TABLE_COLUMNS = RAW_COLUMNS + LINEAGE_COLUMNS

BRONZE_LINEAGE = ["_source_file", "_source_period", "_source_row_number", "_loaded_at", "_bronze_processed_at"]
BRONZE_COLUMNS = RAW_COLUMNS + BRONZE_LINEAGE

# Monthly file names.
FILE_PREFIX = "yellow_tripdata_"
FILE_SUFFIX = ".parquet"
LANDING_PREFIX = "landing/trips/yellow/"


def file_name_for(period: str) -> str:
    """``yellow_tripdata_YYYY-MM.parquet`` for a ``YYYY-MM`` period."""
    return f"{FILE_PREFIX}{period}{FILE_SUFFIX}"


# Code domains and their unknown members.
VENDOR_CODES = [1, 2, 6, 7]
UNKNOWN_VENDOR = -1
RATE_CODES = [1, 2, 3, 4, 5, 6, 99]
UNKNOWN_RATE = 99
PAYMENT_LOW, PAYMENT_HIGH, UNKNOWN_PAYMENT = 0, 6, 5
ZONE_LOW, ZONE_HIGH, UNKNOWN_ZONE = 1, 265, 264
PASSENGERS_LOW, PASSENGERS_HIGH = 1, 6

# Raw amount column -> Silver column (all decimal(12,2)).
AMOUNT_COLUMNS = [
    ("fare_amount", "fare_amount"),
    ("extra", "extra_amount"),
    ("mta_tax", "mta_tax_amount"),
    ("tip_amount", "tip_amount"),
    ("tolls_amount", "tolls_amount"),
    ("improvement_surcharge", "improvement_surcharge_amount"),
    ("congestion_surcharge", "congestion_surcharge_amount"),
    ("airport_fee", "airport_fee_amount"),
    ("cbd_congestion_fee", "cbd_congestion_fee_amount"),
    ("total_amount", "total_amount"),
]
# Surcharges that are missing when not charged; NULL reads as 0.00.
ZERO_WHEN_MISSING = {"congestion_surcharge", "airport_fee", "cbd_congestion_fee"}

# Validity rules, in the order they are tried; the first true rule is the verdict.
RULE_PICKUP_OUT_OF_PERIOD = "PICKUP_FUERA_DEL_PERIODO"
RULE_NON_POSITIVE_DURATION = "DURACION_NO_POSITIVA"
RULE_OVER_24H = "DURACION_MAYOR_24H"
RULE_NEGATIVE_TOTAL = "TOTAL_NEGATIVO"
RULE_OUTLIER_TOTAL = "TOTAL_ATIPICO"
RULE_OUTLIER_DISTANCE = "DISTANCIA_ATIPICA"
RULE_LABELS = [
    RULE_PICKUP_OUT_OF_PERIOD,
    RULE_NON_POSITIVE_DURATION,
    RULE_OVER_24H,
    RULE_NEGATIVE_TOTAL,
    RULE_OUTLIER_TOTAL,
    RULE_OUTLIER_DISTANCE,
]
MAX_DURATION_SECONDS = 86_400
MAX_TOTAL = 1000
MAX_DISTANCE = 500


class Limits(NamedTuple):
    """The greatest duration, total and distance that still pass the validity rules."""

    seconds: int = MAX_DURATION_SECONDS
    total: Decimal | int = MAX_TOTAL
    miles: Decimal | int = MAX_DISTANCE


# Quality results beside the rule labels.
RESULT_DUPLICATE = "DUPLICADO_EXACTO"
RESULT_VALID = "VALIDO"

# Calendar names (unaccented Spanish), January..December and Monday..Sunday.
MONTH_NAMES = ["Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio",
               "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre"]
DAY_NAMES = ["Lunes", "Martes", "Miercoles", "Jueves", "Viernes", "Sabado", "Domingo"]
CALENDAR_START = "2025-01-01"
CALENDAR_END = "2026-12-31"

# Day parts by pickup hour (inclusive ranges) and the rush-hour window.
DAY_PARTS = [("Madrugada", 0, 5), ("Manana", 6, 11), ("Tarde", 12, 18), ("Noche", 19, 23)]
RUSH_HOURS = (16, 19)

# Dimension flags.
AIRPORT_ZONE_NAMES = ["JFK Airport", "LaGuardia Airport", "Newark Airport"]
UNKNOWN_ZONE_IDS = [264, 265]
UNKNOWN_VENDOR_NAME = "Desconocido (codigo no documentado)"
AIRPORT_RATE_CODES = [2, 3]
PAID_PAYMENT_TYPES = [0, 1, 2]
FLEX_FARE_PAYMENT = 0

# Fact business rules.
MAX_FACT_MINUTES = 1440
