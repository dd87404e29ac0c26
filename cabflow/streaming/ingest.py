"""Exactly-once ingest of files arriving in a landing folder.

The file source remembers in its checkpoint which files it has read, and the
Parquet sink commits each micro-batch through its own log, so after a stop or
a crash a restart from the same checkpoint reads every file exactly once.
A file rewritten at a path already read is not read again; re-deliveries are
the batch reload job's duty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cabflow.plans import taxi

STREAM_COLUMNS = taxi.RAW_COLUMNS + ["source_file", "source_row_number"]


def landing_stream(spark: SparkSession, landing: str, schema: StructType = taxi.FILE_SCHEMA,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of ``landing`` as a stream, columns bound by name, with file lineage."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(landing)
    return df.select(
        *schema.fieldNames(),
        F.col("_metadata.file_name").alias("source_file"),
        (F.col("_metadata.row_index") + 1).cast("long").alias("source_row_number"),
    )


def start_ingest(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True,
                 processing_time: str = "1 second") -> StreamingQuery:
    """Start streaming ``landing`` into the Parquet table ``sink``."""
    stream = landing_stream(spark, landing, max_files_per_trigger=max_files_per_trigger).select(*STREAM_COLUMNS)
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_available(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Process every file that arrived since the last run, then stop."""
    query = start_ingest(spark, landing, sink, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def read_ingested(spark: SparkSession, sink: str) -> DataFrame:
    """Committed rows of the ingest sink (uncommitted files are ignored)."""
    return spark.read.parquet(sink).select(*STREAM_COLUMNS)
