"""Bronze layer: RAW rows with prefixed lineage, source period and processing time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions import period_from_file_name
from cabflow.plans import taxi


def to_bronze(raw: DataFrame, processed_at: dt.datetime | None = None) -> DataFrame:
    """Keep the 21 raw columns, prefix lineage with ``_``, derive ``_source_period``
    from the file name and stamp ``_bronze_processed_at`` (the build instant,
    or ``processed_at`` when given)."""
    stamp = F.lit(processed_at).cast("timestamp") if processed_at else F.current_timestamp()
    return raw.select(
        *taxi.RAW_COLUMNS,
        F.col("source_file").alias("_source_file"),
        period_from_file_name(F.col("source_file")).alias("_source_period"),
        F.col("source_row_number").alias("_source_row_number"),
        F.col("loaded_at").alias("_loaded_at"),
        stamp.alias("_bronze_processed_at"),
    )


def to_bronze_with_clean_source(raw: DataFrame, processed_at: dt.datetime | None = None) -> DataFrame:
    """The Bronze model with one more declared column: ``request_source_clean``
    (trimmed, upper-cased, empty as NULL)."""
    from cabflow.functions import normalize_text

    return to_bronze(raw, processed_at).withColumn("request_source_clean", normalize_text("request_source"))
