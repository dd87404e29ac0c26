"""Loading monthly files into RAW, applying re-deliveries, and refreshing Bronze by file.

RAW and Bronze are Parquet tables partitioned by source file, so replacing a
file is a dynamic overwrite of one partition and the scan of a file's rows is
pruned to its partition.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.plans import taxi
from cabflow.plans.bronze import to_bronze
from cabflow.sources.files import load_files
from cabflow.sources.sinks import clear_partition, replace_partitions, table_exists

VALID_PERIOD = r"[0-9]{4}-(0[1-9]|1[0-2])"
TRIP_FILE_NAME = r"yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet"


def matches_whole(text: Column, pattern: str) -> Column:
    """Whether ``pattern`` covers all of ``text``, a final line break included."""
    return text.rlike(rf"\A(?:{pattern})\z")


def read_raw(spark: SparkSession, target: str) -> DataFrame:
    """The RAW table at ``target`` in its declared column order."""
    return spark.read.schema(taxi.RAW_SCHEMA).parquet(target).select(*taxi.RAW_TABLE_COLUMNS)


def read_bronze(spark: SparkSession, target: str, extra: Sequence[str] = ()) -> DataFrame:
    """The Bronze table at ``target``; ``extra`` columns added by later model versions read NULL for old files."""
    declared = to_bronze(spark.createDataFrame([], taxi.RAW_SCHEMA)).schema
    for c in extra:
        declared = declared.add(c, "string")
    return spark.read.schema(declared).parquet(target).select(*taxi.BRONZE_COLUMNS, *extra)


def plan_loads(requests: DataFrame, available_files: DataFrame, raw: DataFrame) -> DataFrame:
    """Per load request: ``invalid``, ``skip`` (already loaded, not forced),
    ``unpublished`` (no such file) or ``load``.

    Periods must be exactly ``YYYY-MM`` with month 01-12; each request is
    judged against the tables as given.
    """
    loaded = raw.select(F.col("source_file").alias("__loaded")).distinct()
    published = available_files.select(F.col("file_name").alias("__published")).distinct()
    wanted = F.concat(F.lit(taxi.FILE_PREFIX), F.col("requested_period"), F.lit(taxi.FILE_SUFFIX))
    valid = F.coalesce(matches_whole(F.col("requested_period"), VALID_PERIOD), F.lit(False))
    judged = (
        requests.withColumn("__file", F.when(valid, wanted))
        .join(loaded, F.col("__file") == F.col("__loaded"), "left")
        .join(published, F.col("__file") == F.col("__published"), "left")
    )
    action = (
        F.when(~valid, F.lit("invalid"))
        .when(F.col("__loaded").isNotNull() & ~F.col("force_reload"), F.lit("skip"))
        .when(F.col("__published").isNull(), F.lit("unpublished"))
        .otherwise(F.lit("load"))
    )
    return judged.select("request_id", "run_id", "requested_period", action.alias("action"))


def discover_landing_files(listing: DataFrame, prefix: str = taxi.LANDING_PREFIX) -> DataFrame:
    """Loadable monthly trip files in a landing listing, with their latest version.

    Names must match exactly (case and spaces matter) and sit directly in the
    landing folder; a row listed twice counts once.
    """
    files = listing.where(
        (F.col("file_path") == F.concat(F.lit(prefix), F.col("file_name")))
        & matches_whole(F.col("file_name"), TRIP_FILE_NAME)
    ).dropDuplicates(["file_path", "modified_at"])
    return files.groupBy("file_name").agg(
        F.count_distinct("modified_at").alias("versions"),
        F.max("modified_at").alias("latest_modified_at"),
        F.max_by("size_bytes", "modified_at").alias("latest_size_bytes"),
    ).select(
        "file_name", F.substring("file_name", len(taxi.FILE_PREFIX) + 1, 7).alias("period"),
        "versions", "latest_modified_at", "latest_size_bytes",
    )


def file_names(rows: DataFrame) -> DataFrame:
    """The files that ``rows`` come from, broadcast in joins: one name per file, however many rows it has.

    Spark sizes them as if each row had a name of its own, and would shuffle both sides by file.
    """
    return F.broadcast(rows.select("source_file").distinct())


def apply_reloads(raw: DataFrame, reloads: DataFrame) -> DataFrame:
    """RAW after re-deliveries: every file present in ``reloads`` is replaced whole."""
    return raw.join(file_names(reloads), "source_file", "left_anti").select(*taxi.RAW_TABLE_COLUMNS).unionByName(
        reloads.select(*taxi.RAW_TABLE_COLUMNS))


def write_reloads(spark: SparkSession, reloads: DataFrame, raw_target: str) -> list[str]:
    """Replace the RAW partitions of the re-delivered files; return their names."""
    replaced = [r["source_file"] for r in reloads.select("source_file").distinct().collect()]
    replace_partitions(reloads.select(*taxi.RAW_TABLE_COLUMNS), raw_target, "source_file")
    return sorted(replaced)


def reload_changes(raw: DataFrame, reloads: DataFrame) -> DataFrame:
    """Per re-delivered file: old and new rows, and rows removed, added and kept,
    comparing the 21 raw values as multisets (NULL equals NULL; repeats count).

    Copies are counted per distinct raw record with a map-side-combined
    aggregate, so a record repeated very often is one row in the shuffle.
    """
    old = raw.join(file_names(reloads), "source_file", "left_semi").select("source_file", *taxi.RAW_COLUMNS,
                                                              F.lit(1).alias("__old"), F.lit(0).alias("__new"))
    new = reloads.select("source_file", *taxi.RAW_COLUMNS, F.lit(0).alias("__old"), F.lit(1).alias("__new"))
    per_record = old.unionByName(new).groupBy("source_file", *taxi.RAW_COLUMNS).agg(
        F.sum("__old").alias("o"), F.sum("__new").alias("n"))
    per_file = per_record.groupBy("source_file").agg(
        F.sum("o").cast("long").alias("old_rows"), F.sum("n").cast("long").alias("new_rows"),
        F.sum(F.least("o", "n")).cast("long").alias("kept_rows"),
    )
    return per_file.select(
        "source_file", "old_rows", "new_rows", "kept_rows",
        (F.col("old_rows") - F.col("kept_rows")).alias("removed_rows"),
        (F.col("new_rows") - F.col("kept_rows")).alias("added_rows"),
    )


def changed_files(raw: DataFrame, bronze: DataFrame) -> DataFrame:
    """Files Bronze lacks, or whose latest RAW load is strictly newer than Bronze's.

    Both sides are reduced to one row per file before the join.
    """
    src = raw.groupBy("source_file").agg(F.max("loaded_at").alias("__raw_loaded"))
    tgt = bronze.groupBy(F.col("_source_file").alias("__bf")).agg(F.max("_loaded_at").alias("__bronze_loaded"))
    joined = src.join(tgt, F.col("source_file") == F.col("__bf"), "left")
    return joined.where(F.col("__bf").isNull() | (F.col("__raw_loaded") > F.col("__bronze_loaded"))) \
        .select("source_file")


def refresh_bronze(spark: SparkSession, raw: DataFrame, bronze_target: str, full_refresh: bool = False,
                   processed_at: dt.datetime | None = None, model=to_bronze) -> tuple[list[str], int]:
    """Rewrite only the Bronze files that changed in RAW (all of them on the first
    run or a full refresh).  Returns the rewritten files and the rows written;
    nothing is written when nothing changed.

    The changed-file list is computed once per run.  A full refresh also
    empties the partitions of files that RAW no longer has, once the new rows
    are in place; other runs leave them to the RAW-Bronze reconciliation.
    """
    first = not table_exists(spark, bronze_target)
    if first or full_refresh:
        files = sorted(r["source_file"] for r in raw.select("source_file").distinct().collect())
        known = [] if first else [r[0] for r in spark.read.parquet(bronze_target).select("_source_file").distinct().collect()]
        rebuilt = model(raw, processed_at)
        if files or first:
            replace_partitions(rebuilt, bronze_target, "_source_file")
        for gone in set(known).difference(files):
            clear_partition(rebuilt, bronze_target, "_source_file", gone)
    else:
        existing = spark.read.parquet(bronze_target)
        files = sorted(r["source_file"] for r in changed_files(raw, existing).collect())
        if not files:
            return [], 0
        replace_partitions(model(raw.where(F.col("source_file").isin(files)), processed_at),
                           bronze_target, "_source_file")
    written = spark.read.parquet(bronze_target).where(F.col("_source_file").isin(files)).count()
    return files, written


def refresh_bronze_logged(spark: SparkSession, raw: DataFrame, bronze_target: str, log_target: str) -> None:
    """``refresh_bronze``, with one row per rewritten file appended to the log at ``log_target``.

    Columns: ``run_number`` (from 1), ``source_file``, ``rows_written``,
    ``loaded_at`` (the file's latest load) and ``refreshed_at``.  A run that
    rewrites nothing is logged with a null file and 0 rows.
    """
    started = dt.datetime.now(dt.timezone.utc)
    run = 1
    if table_exists(spark, log_target):
        run += spark.read.schema(REFRESH_LOG).parquet(log_target).agg(F.max("run_number")).first()[0]
    files, _ = refresh_bronze(spark, raw, bronze_target)
    if files:
        rows = (read_bronze(spark, bronze_target).where(F.col("_source_file").isin(files))
                .groupBy(F.col("_source_file").alias("source_file"))
                .agg(F.count(F.lit(1)).alias("rows_written"), F.max("_loaded_at").alias("loaded_at")))
    else:
        rows = spark.createDataFrame([(None, 0, None)], "source_file string, rows_written long, loaded_at timestamp")
    (rows.select(F.lit(run).alias("run_number"), "source_file", "rows_written", "loaded_at",
                 F.lit(started).cast("timestamp").alias("refreshed_at"))
     .coalesce(1).write.mode("append").parquet(log_target))


REFRESH_LOG = "run_number int, source_file string, rows_written long, loaded_at timestamp, refreshed_at timestamp"


def reconcile_landing(spark: SparkSession, landing: str, raw: DataFrame) -> DataFrame:
    """Rows stored in each Parquet file of ``landing`` beside the RAW rows of that file name.

    Columns: ``source_file``, ``landing_rows``, ``raw_rows`` (null where the
    file is absent) and ``matches``.  Only footers are read for the count;
    the listing keeps files without rows.
    """
    name = F.element_at(F.split("path", "/"), -1)
    listed = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(landing)
              .select(F.url_decode(name).alias("source_file")))
    stored = (spark.read.schema(taxi.FILE_SCHEMA).option("pathGlobFilter", "*.parquet").parquet(landing)
              .groupBy(F.col("_metadata.file_name").alias("source_file")).agg(F.count(F.lit(1)).alias("stored")))
    found = listed.join(stored, "source_file", "left").select(
        "source_file", F.coalesce("stored", F.lit(0)).cast("long").alias("landing_rows"))
    loaded = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("raw_rows"))
    return found.join(loaded, "source_file", "full").select(
        "source_file", "landing_rows", "raw_rows",
        F.coalesce(F.col("landing_rows") == F.col("raw_rows"), F.lit(False)).alias("matches"))


def landing_names(spark: SparkSession, landing: str) -> set[str]:
    """Names of the files directly in the folder ``landing``."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(landing)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {s.getPath().getName() for s in fs.listStatus(root)}


def withdraw_files(spark: SparkSession, raw_target: str, names: Sequence[str]) -> None:
    """Take files that were loaded by mistake out of the RAW table; later layers follow with their next full refresh."""
    rows = read_raw(spark, raw_target)
    for name in names:
        clear_partition(rows, raw_target, "source_file", name)


def ingest_periods(spark: SparkSession, landing: str, raw_target: str, periods: Sequence[str],
                   force: bool = False, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Load the requested monthly files from the ``landing`` folder into RAW.

    Periods already in RAW are skipped unless ``force``; invalid or
    unpublished periods are skipped too.  All selected files load in one job:
    rows are read by column name, stamped with lineage and one load instant,
    and each file's RAW partition is replaced only after the new rows are
    staged.  Returns the load summary of the loaded periods (rows and latest
    load time per file); it is empty when nothing was loaded.
    """
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    loaded = set()
    if table_exists(spark, raw_target):
        loaded = {r["source_file"] for r in
                  spark.read.parquet(raw_target).select("source_file").distinct().collect()}
    published = landing_names(spark, landing)
    chosen = []
    for period in dict.fromkeys(periods):
        if period is None or not re.fullmatch(VALID_PERIOD, period):
            continue
        name = taxi.file_name_for(period)
        if name in published and (force or name not in loaded):
            chosen.append(f"{landing.rstrip('/')}/{name}")
    schema = taxi.FILE_SCHEMA
    if not chosen:
        return spark.createDataFrame([], "period string, source_file string, row_count long, "
                                         "last_loaded_at timestamp")
    rows = load_files(spark, chosen, schema, loaded_at).select(*taxi.RAW_TABLE_COLUMNS)
    replace_partitions(rows, raw_target, "source_file")
    from cabflow.plans.profiles import load_summary

    names = [p.rsplit("/", 1)[1] for p in chosen]
    summary = load_summary(read_raw(spark, raw_target).where(F.col("source_file").isin(names)))
    stale = summary.where(F.col("last_loaded_at") != F.lit(loaded_at).cast("timestamp")).collect()
    for row in stale:  # the new file has no rows, so its old ones were not replaced
        clear_partition(rows, raw_target, "source_file", row["source_file"])
    return load_summary(read_raw(spark, raw_target).where(F.col("source_file").isin(names))) if stale else summary
