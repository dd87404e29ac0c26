"""Profiles of the RAW and audit tables that explain the cleaning decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions import whole_units_between
from cabflow.functions.timeparts import PERIOD_PATTERN, month_index
from cabflow.operators import checks
from cabflow.operators.joins import mirror_flag
from cabflow.operators.profiling import exact_quantiles, key_cardinality, null_profile_by
from cabflow.plans import taxi
from cabflow.plans.silver import quality_result
from cabflow.session import run_folder

FLEX_NULL_COLUMNS = ["passenger_count", "ratecodeid", "store_and_fwd_flag", "congestion_surcharge", "airport_fee"]


def _period_text(file_col):
    return F.nullif(F.regexp_extract(file_col, PERIOD_PATTERN, 0), F.lit(""))


def load_summary(raw: DataFrame) -> DataFrame:
    """Rows and latest load time per loaded file."""
    return (
        raw.groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("row_count"), F.max("loaded_at").alias("last_loaded_at"))
        .select(_period_text(F.col("source_file")).alias("period"), "source_file", "row_count", "last_loaded_at")
        .orderBy("period")
    )


def null_profile(raw: DataFrame) -> DataFrame:
    """All rows and the NULL count of each raw column, in one pass."""
    names = [f"__n{i}" for i in range(len(taxi.RAW_COLUMNS))]
    counts = raw.agg(F.count(F.lit(1)).alias("total_rows"),
                     *[F.count_if(F.col(c).isNull()).alias(n) for c, n in zip(taxi.RAW_COLUMNS, names)])
    stacked = F.stack(F.lit(len(names)), *[x for c, n in zip(taxi.RAW_COLUMNS, names) for x in (F.lit(c), F.col(n))])
    return counts.select("total_rows", stacked.alias("column_name", "null_count")).select(
        "column_name", "total_rows", F.col("null_count").cast("long"))


def null_profile_by_payment(raw: DataFrame) -> DataFrame:
    """Rows and NULLs of the flex-fare columns per raw payment type."""
    return null_profile_by(raw, "payment_type", FLEX_NULL_COLUMNS).orderBy(F.desc("trips"))


def _raw_minutes(raw: DataFrame) -> DataFrame:
    return raw.select(
        "trip_distance", "total_amount",
        whole_units_between(F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"), "MINUTE")
        .alias("duration_minutes"),
    )


def tail_profile_approx(raw: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate tail percentiles (rank error at most 1/accuracy) and exact maxima."""
    m = _raw_minutes(raw)
    return m.agg(
        F.percentile_approx("trip_distance", 0.99, accuracy).alias("p99_distance"),
        F.max("trip_distance").alias("max_distance"),
        F.percentile_approx("total_amount", 0.999, accuracy).alias("p999_total"),
        F.max("total_amount").alias("max_total"),
        F.percentile_approx("duration_minutes", 0.99, accuracy).cast("long").alias("p99_duration_minutes"),
    )


def tail_profile_exact(raw: DataFrame) -> DataFrame:
    """Exact interpolated tail percentiles and maxima."""
    m = _raw_minutes(raw)
    q = exact_quantiles(m, {"trip_distance": [0.99], "total_amount": [0.999], "duration_minutes": [0.99]},
                        work_folder=run_folder(raw.sparkSession, "quantile-counts"))
    (p99_distance,), (p999_total,), (p99_minutes,) = q["trip_distance"], q["total_amount"], q["duration_minutes"]
    maxima = m.agg(F.max("trip_distance").alias("max_distance"), F.max("total_amount").alias("max_total"))
    return maxima.select(
        F.lit(p99_distance).cast("double").alias("p99_distance"), "max_distance",
        F.lit(p999_total).cast("double").alias("p999_total"), "max_total",
        F.lit(p99_minutes).cast("double").alias("p99_duration_minutes"),
    )


def audit_key_cardinality(audit: DataFrame) -> DataFrame:
    """Rows beside distinct file names and distinct trip keys."""
    return key_cardinality(audit, ["source_file", "trip_id"])


def condition_profile(raw: DataFrame) -> DataFrame:
    """Raw rows with values the cleaning corrects and anomalies it tolerates."""
    other = [c for c, _ in taxi.AMOUNT_COLUMNS if c != "total_amount"]
    parts_sum = None
    for c in other:
        cents = F.coalesce(F.round(F.col(c), 2), F.lit(0.0)).try_cast("decimal(14,2)")
        cents = F.coalesce(cents, F.lit(0).cast("decimal(14,2)"))
        parts_sum = cents if parts_sum is None else parts_sum + cents
    total = F.round(F.col("total_amount"), 2).try_cast("decimal(14,2)")
    return checks.fused_counts(raw, [
        ("passengers_zero", F.col("passenger_count") == 0),
        ("passengers_over_6", F.col("passenger_count") > taxi.PASSENGERS_HIGH),
        ("vendor_unknown", F.col("vendorid").isNotNull() & ~F.col("vendorid").isin(taxi.VENDOR_CODES)),
        ("rate_unknown", F.col("ratecodeid").isNotNull() & ~F.col("ratecodeid").isin(taxi.RATE_CODES)),
        ("payment_unknown", F.col("payment_type").isNotNull()
         & ~F.col("payment_type").between(taxi.PAYMENT_LOW, taxi.PAYMENT_HIGH)),
        ("pickup_zone_unknown", F.col("pulocationid").isNotNull()
         & ~F.col("pulocationid").between(taxi.ZONE_LOW, taxi.ZONE_HIGH)),
        ("dropoff_zone_unknown", F.col("dolocationid").isNotNull()
         & ~F.col("dolocationid").between(taxi.ZONE_LOW, taxi.ZONE_HIGH)),
        ("zero_distance", F.col("trip_distance") == 0),
        ("negative_fare_nonneg_total", (F.col("fare_amount") < 0) & (F.col("total_amount") >= 0)),
        ("total_mismatch", total != parts_sum),
    ], label="condition_name", value="row_count")


REVERSAL_KEYS = ["vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id"]


def match_reversals(standardized: DataFrame) -> DataFrame:
    """Negative-total rows, flagged when a positive row mirrors them (same vendor,
    times and zones, opposite total).  Nothing is removed.  ``standardized``
    holds standardized rows (the audit, which already has them, will do)."""
    flagged = mirror_flag(standardized, REVERSAL_KEYS, "total_amount")
    return flagged.select("source_file", "source_row_number", "total_amount", "has_mirror")


def reversal_summary_by_month(standardized: DataFrame) -> DataFrame:
    """Per source period: negative rows, mirrored rows and their summed totals."""
    flagged = mirror_flag(standardized, REVERSAL_KEYS, "total_amount")
    return flagged.groupBy("source_period").agg(
        F.count(F.lit(1)).alias("negative_rows"),
        F.count_if(F.col("has_mirror")).alias("mirrored_rows"),
        F.sum("total_amount").cast("decimal(22,2)").alias("negative_total"),
        F.coalesce(F.sum(F.when(F.col("has_mirror"), F.col("total_amount"))), F.lit(0))
        .cast("decimal(22,2)").alias("mirrored_total"),
    )


def quality_totals(summary: DataFrame) -> DataFrame:
    """Rows per quality result over all periods, with each result's share."""
    from cabflow.functions.numeric import pct_half_up

    per = summary.groupBy("quality_result").agg(F.sum("row_count").cast("long").alias("row_count"))
    # One row per quality result (at most eight), so a window over all of them is small.
    whole = F.sum("row_count").over(Window.partitionBy(F.lit(0)))
    return (
        per.select("quality_result", "row_count", pct_half_up(F.col("row_count"), whole, 2, 5).alias("share_pct"))
        .orderBy(F.desc("row_count"))
    )


def rejection_rate_by_file_vendor(audit: DataFrame) -> DataFrame:
    """Per file and conformed vendor: rejected, duplicated and kept rows."""
    from cabflow.functions.numeric import pct_half_up

    rejected = F.col("rejection_reason").isNotNull()
    duplicate = ~rejected & (F.col("duplicate_rank") > 1)
    agg = audit.groupBy("source_file", "vendor_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(rejected).alias("rejected_rows"),
        F.count_if(duplicate).alias("duplicate_rows"),
    )
    valid = F.col("total_rows") - F.col("rejected_rows") - F.col("duplicate_rows")
    return agg.withColumn("valid_rows", valid).withColumn(
        "valid_share_pct", pct_half_up(F.col("valid_rows"), F.col("total_rows"), 2, 5))


def late_record_profile(audit: DataFrame) -> DataFrame:
    """Out-of-period pickups per file: previous-month late records versus other clock errors."""
    late = audit.where(F.col("rejection_reason") == taxi.RULE_PICKUP_OUT_OF_PERIOD)
    previous = month_index(F.col("pickup_datetime")) == month_index(F.col("source_period")) - 1
    return late.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("out_of_period"),
        F.count_if(previous).alias("previous_month"),
        F.count_if(~F.coalesce(previous, F.lit(False))).alias("other_months"),
        F.min("pickup_datetime").alias("earliest_pickup"),
        F.max("pickup_datetime").alias("latest_pickup"),
    )


def _file_pairs(audit: DataFrame) -> DataFrame:
    """One row per (trip_id, source_file) with its copies and the number of files holding the trip.

    The pair table has at most one row per file for each trip, so the window
    over ``trip_id`` stays small even when one trip is repeated very often.
    """
    pairs = audit.groupBy("trip_id", "source_file").agg(
        F.count(F.lit(1)).alias("copies"), F.count_if(F.col("duplicate_rank") > 1).alias("ranked_down"))
    return pairs.withColumn("files", F.count(F.lit(1)).over(Window.partitionBy("trip_id")))


def duplicate_rate_by_file(audit: DataFrame) -> DataFrame:
    """Per file: rows, distinct trips, repeats within the file, rows shared with other files, rows ranked down."""
    pairs = _file_pairs(audit)
    agg = pairs.groupBy("source_file").agg(
        F.sum("copies").cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_trip_ids"),
        F.coalesce(F.sum(F.when(F.col("files") > 1, F.col("copies"))), F.lit(0)).cast("long")
        .alias("shared_with_other_files"),
        F.sum("ranked_down").cast("long").alias("ranked_down"),
    )
    return agg.select("source_file", "total_rows", "distinct_trip_ids",
                      (F.col("total_rows") - F.col("distinct_trip_ids")).alias("repeats_within_file"),
                      "shared_with_other_files", "ranked_down")


def cross_file_duplicates(audit: DataFrame) -> DataFrame:
    """Every copy of trips whose identical raw record appears in more than one file."""
    multi = _file_pairs(audit).where(F.col("files") > 1).select("trip_id").distinct()
    copies = audit.join(multi, "trip_id", "left_semi")
    return copies.select("source_file", "source_row_number", "source_period", "pickup_datetime",
                         "duplicate_rank", quality_result().alias("quality_result"))


def approx_distinct_trips_by_month(audit: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and an approximate distinct trip count (HyperLogLog++) per source period."""
    return audit.groupBy("source_period").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.approx_count_distinct("trip_id", rsd).cast("long").alias("approx_distinct_trips"),
    )
