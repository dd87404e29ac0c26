"""Profiles of RAW from small sketches that are stored per file.

A sketch can be merged with others, so the distinct trips and tail percentiles
of any set of files come from their sketches, without reading a trip.  After a
reload only the files that changed are read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions import whole_units_between
from cabflow.plans import taxi
from cabflow.plans.ingest import changed_files
from cabflow.plans.silver import trip_key
from cabflow.sources.sinks import clear_partition, replace_partitions, table_exists

# Standard error of distinct counts 0.8 %; rank error of percentiles under 0.001, in about 200 KB a measure and file.
DISTINCT_BITS = 14
RANK_SIZE = 8192
MEASURES = ["trip_distance", "total_amount", "duration_minutes"]


def file_sketches(raw: DataFrame) -> DataFrame:
    """Per ``source_file`` of ``raw``: rows, latest load, distinct-trip sketch, and a rank sketch and maximum per measure."""
    minutes = whole_units_between(F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"), "MINUTE")
    rows = raw.select("source_file", "loaded_at", trip_key().alias("trip_id"),
                      "trip_distance", "total_amount", minutes.alias("duration_minutes"))
    measures = [x for c in MEASURES for x in (
        F.kll_sketch_agg_double(F.col(c).cast("double"), RANK_SIZE).alias(f"{c}_ranks"),
        F.max(F.col(c).cast("double")).alias(f"{c}_max"))]
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"), F.max("loaded_at").alias("last_loaded_at"),
        F.hll_sketch_agg("trip_id", DISTINCT_BITS).alias("trips"), *measures)


def read_sketches(spark: SparkSession, target: str) -> DataFrame:
    """The sketches stored at ``target``; files that RAW no longer has are gone."""
    schema = file_sketches(spark.createDataFrame([], taxi.RAW_SCHEMA)).schema
    return spark.read.schema(schema).parquet(target)


def refresh_sketches(raw: DataFrame, target: str) -> list[str]:
    """Bring the sketches at ``target`` up to date with ``raw`` and return the files that were read for it.

    These are files without a sketch and files loaded later than theirs.  The
    list of files is found from two columns of ``raw``.
    """
    spark = raw.sparkSession
    if not table_exists(spark, target):
        replace_partitions(file_sketches(raw), target, "source_file")
        return sorted(r.source_file for r in read_sketches(spark, target).select("source_file").collect())
    stored = read_sketches(spark, target)
    files = sorted(r.source_file for r in changed_files(raw, stored.select(
        F.col("source_file").alias("_source_file"), F.col("last_loaded_at").alias("_loaded_at"))).collect())
    gone = stored.select("source_file").join(raw.select("source_file").distinct(), "source_file", "left_anti").collect()
    if files:
        replace_partitions(file_sketches(raw.where(F.col("source_file").isin(files))), target, "source_file")
    for r in gone:
        clear_partition(stored, target, "source_file", r.source_file)
    return files


def profile_files(sketches: DataFrame, by: Column) -> DataFrame:
    """Rows, distinct trips and tails of the files that share a value of ``by``, a column over ``source_file``.

    Columns: ``files``, ``total_rows``, ``approx_distinct_trips``, and as in the
    tail profile of all rows ``p99_distance``, ``max_distance``, ``p999_total``,
    ``max_total`` and ``p99_duration_minutes``.  A measure without values is NULL.
    """
    merged = sketches.groupBy(by).agg(
        F.count(F.lit(1)).alias("files"), F.sum("row_count").alias("total_rows"),
        F.least(F.sum("row_count"), F.hll_sketch_estimate(F.hll_union_agg("trips"))).alias("approx_distinct_trips"),
        *[F.kll_merge_agg_double(f"{c}_ranks", RANK_SIZE).alias(c) for c in MEASURES],
        *[F.max(f"{c}_max").alias(f"{c}_max") for c in MEASURES])

    def quantile(measure: str, rank: float) -> Column:
        # An empty sketch has no quantiles to ask for.
        return F.when(F.kll_sketch_get_n_double(measure) > 0, F.kll_sketch_get_quantile_double(measure, F.lit(rank)))

    return merged.select(
        merged.columns[0], "files", "total_rows", "approx_distinct_trips",
        quantile("trip_distance", 0.99).alias("p99_distance"), F.col("trip_distance_max").alias("max_distance"),
        quantile("total_amount", 0.999).alias("p999_total"), F.col("total_amount_max").alias("max_total"),
        quantile("duration_minutes", 0.99).cast("long").alias("p99_duration_minutes"))


def quarter_of_file() -> Column:
    """The quarter a file's name is for, such as ``2025-Q3``; NULL for a name without a period."""
    period = F.regexp_extract("source_file", r"([0-9]{4})-(0[1-9]|1[0-2])\.", 0)
    month = F.substring(period, 6, 2).try_cast("int")
    return F.when(period != "", F.concat(F.substring(period, 1, 4), F.lit("-Q"), F.ceil(month / 3).cast("string")))
