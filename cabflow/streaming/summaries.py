"""Summaries kept current while RAW files stream in.

``LoadSummaryState`` merges per-file counts batch by batch.  The quality
summary and the revenue report depend on duplicate ranking across all files,
where a later load can demote a row counted earlier.  ``AuditState`` keeps,
per trip key, only the best-ranked copy seen so far, and per micro-batch
turns the changes of best copy into signed deltas of the report counters.
A batch writes only its new best copies, to a partition of its own, and reads
those of the batches before.  The small counters go to the other of two slots.
So a replayed batch recomputes the same result (exactly once) and a restart
resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabflow.functions import date_key
from cabflow.plans import taxi
from cabflow.plans.gold import date_dimension, payment_type_dimension
from cabflow.plans.profiles import load_summary
from cabflow.plans.silver import judge_trips
from cabflow.sources.sinks import table_exists


def raw_stream(spark: SparkSession, landing: str, schema: StructType = taxi.RAW_SCHEMA,
               max_files_per_trigger: int | None = 1) -> DataFrame:
    """RAW files (with their lineage columns) arriving in ``landing``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


class LoadSummaryState:
    """Rows and latest load time per file, merged batch by batch.

    Each micro-batch is reduced to one row per file, added to the summary
    written by the previous batch, and written to the other of two slots, so
    a replayed batch gives the same summary (exactly once).
    """

    SCHEMA = "source_file string, row_count bigint, last_loaded_at timestamp"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _slot(self, batch_id: int) -> str:
        return f"{self.root}/summary/slot={batch_id % 2}"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        previous = self.spark.createDataFrame([], self.SCHEMA)
        if batch_id > 0 and table_exists(self.spark, self._slot(batch_id - 1)):
            previous = self.spark.read.parquet(self._slot(batch_id - 1))
        arrived = batch.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("row_count"), F.max("loaded_at").alias("last_loaded_at"))
        merged = previous.unionByName(arrived).groupBy("source_file").agg(
            F.sum("row_count").cast("long").alias("row_count"), F.max("last_loaded_at").alias("last_loaded_at"))
        merged.write.mode("overwrite").parquet(self._slot(batch_id))
        self.spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("overwrite") \
            .parquet(f"{self.root}/last_batch")

    def summary(self) -> DataFrame:
        path = f"{self.root}/last_batch"
        if not table_exists(self.spark, path):
            return read_load_summary(self.spark.createDataFrame([], self.SCHEMA))
        b = self.spark.read.parquet(path).first()["batch_id"]
        return read_load_summary(self.spark.read.parquet(self._slot(b)))


def run_stream_load_summary(spark: SparkSession, landing: str, state_root: str, checkpoint: str,
                            max_files_per_trigger: int | None = 4) -> LoadSummaryState:
    """Maintain rows and latest load time per file until the input is drained."""
    state = LoadSummaryState(spark, state_root)
    q = (raw_stream(spark, landing, max_files_per_trigger=max_files_per_trigger).writeStream
         .foreachBatch(state.process).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return state


def read_load_summary(summary: DataFrame) -> DataFrame:
    """The per-file summary with its ``YYYY-MM`` period."""
    return summary.select(
        F.nullif(F.regexp_extract("source_file", r"[0-9]{4}-[0-9]{2}", 0), F.lit("")).alias("period"),
        "source_file", "row_count", "last_loaded_at")


_ORDER = "best_order"


def _rank_order() -> F.Column:
    """Sort key of a copy: the smallest key is rank 1 (latest load, lowest row number, lowest file)."""
    return F.struct(
        (-F.unix_micros(F.col("loaded_at"))).alias("neg_loaded"),
        F.col("source_row_number").alias("row"),
        F.col("source_file").alias("file"),
    )


def _best_copies(rows: DataFrame) -> DataFrame:
    """The best-ranked row per trip key (map-side combined, so hot keys stay cheap)."""
    others = F.struct(*[c for c in rows.columns if c != "trip_id"])
    return rows.groupBy("trip_id").agg(F.min_by(others, F.col(_ORDER)).alias("b")).select("trip_id", "b.*")


class AuditState:
    """Incremental duplicate ranking and the counters that depend on it.

    State (a row for each time a trip key got a better copy, partitioned by
    batch): the copy's sort key, source period, rejection reason, and what it
    contributes to the revenue report (pickup date key, payment type, total).
    It never has more rows than came in.  Counters: rows per
    (source period, quality result), and trips and revenue per
    (pickup date key, payment type) of valid best copies.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _slot(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/slot={batch_id % 2}"

    def _read(self, name: str, batch_id: int, schema: str) -> DataFrame:
        if batch_id == 0:
            return self.spark.createDataFrame([], schema)
        path = self._slot(name, batch_id - 1)
        if not table_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(path)

    def _best_before(self, batch_id: int) -> DataFrame:
        """The best copy of every trip key in the batches before ``batch_id``."""
        path = f"{self.root}/state"
        if batch_id == 0 or not table_exists(self.spark, path):
            return self.spark.createDataFrame([], self.STATE_SCHEMA)
        log = self.spark.read.schema(f"{self.STATE_SCHEMA}, batch long").parquet(path).where(F.col("batch") < batch_id)
        return _best_copies(log.drop("batch"))

    STATE_SCHEMA = ("trip_id string, best_order struct<neg_loaded:bigint,row:bigint,file:string>, "
                    "source_period date, rejection_reason string, pickup_date_key int, payment_type_id int, "
                    "total_amount decimal(12,2)")
    QUALITY_SCHEMA = "source_period date, quality_result string, row_count bigint"
    REVENUE_SCHEMA = ("pickup_date_key int, payment_type_id int, trips bigint, revenue decimal(38,2), "
                      "revenue_rows bigint")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        judged = judge_trips(batch)
        rows = judged.select(
            "trip_id", _rank_order().alias(_ORDER), "source_period", "rejection_reason",
            date_key(F.col("pickup_datetime")).alias("pickup_date_key"), "payment_type_id", "total_amount")
        # Every row counts under its reason; rows without one count as duplicates until they win rank 1.
        base = rows.groupBy(
            "source_period",
            F.coalesce(F.col("rejection_reason"), F.lit(taxi.RESULT_DUPLICATE)).alias("quality_result"),
        ).agg(F.count(F.lit(1)).alias("row_count"))
        state = self._best_before(batch_id)
        old = state.select(*[F.col(c).alias(f"old_{c}") for c in state.columns])
        joined = _best_copies(rows).join(old, F.col("trip_id") == F.col("old_trip_id"), "left")
        found = joined.where(F.col("old_trip_id").isNull() | (F.col(_ORDER) < F.col(f"old_{_ORDER}")))
        own = f"{self.root}/state/batch={batch_id}"
        found.write.mode("overwrite").parquet(own)
        wins = self.spark.read.schema(found.schema).parquet(own)
        old_valid = F.col("old_trip_id").isNotNull() & F.col("old_rejection_reason").isNull()
        new_valid = F.col("rejection_reason").isNull()
        def q_delta(period, result, sign, when):
            return F.struct(F.col(period).alias("source_period"), F.lit(result).alias("quality_result"),
                            F.when(when, sign).otherwise(0).cast("long").alias("row_count"))

        q_deltas = wins.select(F.explode(F.array(
            q_delta("old_source_period", taxi.RESULT_VALID, -1, old_valid),
            q_delta("old_source_period", taxi.RESULT_DUPLICATE, 1, old_valid),
            q_delta("source_period", taxi.RESULT_VALID, 1, new_valid),
            q_delta("source_period", taxi.RESULT_DUPLICATE, -1, new_valid),
        )).alias("d")).select("d.*")

        def r_delta(prefix, sign, when):
            total = F.col(f"{prefix}total_amount")
            return F.struct(
                F.col(f"{prefix}pickup_date_key").alias("pickup_date_key"),
                F.col(f"{prefix}payment_type_id").alias("payment_type_id"),
                F.when(when, sign).otherwise(0).cast("long").alias("trips"),
                F.when(when, total * sign).cast("decimal(38,2)").alias("revenue"),
                F.when(when & total.isNotNull(), sign).otherwise(0).cast("long").alias("revenue_rows"),
            )

        r_deltas = wins.select(F.explode(F.array(
            r_delta("old_", -1, old_valid), r_delta("", 1, new_valid),
        )).alias("d")).select("d.*").where(F.col("trips") != 0)

        quality = self._read("quality", batch_id, self.QUALITY_SCHEMA).unionByName(base).unionByName(
            q_deltas.where(F.col("row_count") != 0).select("source_period", "quality_result",
                                                           F.col("row_count").cast("long")))
        quality = quality.groupBy("source_period", "quality_result").agg(
            F.sum("row_count").cast("long").alias("row_count")).where(F.col("row_count") != 0)
        revenue = self._read("revenue", batch_id, self.REVENUE_SCHEMA).unionByName(r_deltas)
        revenue = revenue.groupBy("pickup_date_key", "payment_type_id").agg(
            F.sum("trips").cast("long").alias("trips"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
            F.sum("revenue_rows").cast("long").alias("revenue_rows")).where(F.col("trips") != 0)

        quality.write.mode("overwrite").parquet(self._slot("quality", batch_id))
        revenue.write.mode("overwrite").parquet(self._slot("revenue", batch_id))
        self.spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("overwrite") \
            .parquet(f"{self.root}/last_batch")

    def last_batch(self) -> int | None:
        path = f"{self.root}/last_batch"
        if not table_exists(self.spark, path):
            return None
        return self.spark.read.parquet(path).first()["batch_id"]

    def quality_summary(self) -> DataFrame:
        b = self.last_batch()
        if b is None:
            return self.spark.createDataFrame([], self.QUALITY_SCHEMA)
        return self.spark.read.parquet(self._slot("quality", b)).select("source_period", "quality_result",
                                                                         "row_count")

    def revenue_by_month_payment(self, payments: DataFrame) -> DataFrame:
        b = self.last_batch()
        counters = (self.spark.createDataFrame([], self.REVENUE_SCHEMA) if b is None
                    else self.spark.read.parquet(self._slot("revenue", b)))
        dates = date_dimension(self.spark).select("date_key", "year_month")
        pay = payment_type_dimension(payments).select("payment_type_id", "payment_type_description")
        joined = counters.join(dates, F.col("pickup_date_key") == F.col("date_key")).join(pay, "payment_type_id")
        return joined.groupBy("year_month", "payment_type_description").agg(
            F.sum("trips").cast("long").alias("trips"),
            F.when(F.sum("revenue_rows") > 0, F.sum("revenue")).cast("decimal(22,2)").alias("revenue"),
        ).where(F.col("trips") > 0)


def run_audit_stream(spark: SparkSession, landing: str, state_root: str, checkpoint: str,
                     max_files_per_trigger: int | None = 1) -> AuditState:
    """Stream RAW files from ``landing`` through ``AuditState`` until the input is drained."""
    state = AuditState(spark, state_root)
    q = (raw_stream(spark, landing, max_files_per_trigger=max_files_per_trigger).writeStream
         .foreachBatch(state.process).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return state


__all__ = ["AuditState", "LoadSummaryState", "load_summary", "raw_stream", "read_load_summary",
           "run_audit_stream", "run_stream_load_summary"]
