"""Silver layer: standardize every RAW row, judge it, rank duplicates, keep clean trips.

The audit keeps every row with its verdict; the clean table and the quality
summary are filters and counts over it.  Duplicates are ranked across all
files: only rows that may have copies are shuffled for it, by the skew-safe
ranking operator, so a hot trip key cannot overload one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cabflow.functions import (
    conform_code,
    fill_default,
    normalize_text,
    null_outside,
    parse_flag,
    period_from_file_name,
    surrogate_key,
    rounded,
    to_fixed,
    whole_units_between,
)
from cabflow.functions.timeparts import month_index
from cabflow.operators.classify import first_true_rule
from cabflow.operators.joins import with_listed
from cabflow.operators.ranking import row_number_within
from cabflow.plans import taxi

STANDARD_COLUMNS = [
    "trip_id", "vendor_id", "rate_code_id", "payment_type_id", "pickup_location_id",
    "dropoff_location_id", "pickup_datetime", "dropoff_datetime", "passenger_count",
    "trip_distance_miles", "is_store_and_forward", "request_source", "fare_amount",
    "extra_amount", "mta_tax_amount", "tip_amount", "tolls_amount",
    "improvement_surcharge_amount", "congestion_surcharge_amount", "airport_fee_amount",
    "cbd_congestion_fee_amount", "total_amount", "source_file", "source_period", "loaded_at",
    "source_row_number",
]
AUDIT_COLUMNS = STANDARD_COLUMNS + ["rejection_reason", "duplicate_rank"]
SILVER_COLUMNS = [c for c in STANDARD_COLUMNS if c != "source_row_number"]


def trip_key() -> Column:
    """MD5 key of the 21 raw values (NULL as ``_null_``, -0.0 as 0.0)."""
    return surrogate_key(*taxi.RAW_COLUMNS, types=taxi.RAW_TYPES)


def standardize_trips(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One standardized row per RAW row; nothing is dropped.

    Codes are conformed to their domains (unknown members for NULL or
    undocumented codes), passengers outside 1-6 become NULL, distance and
    amounts are rounded to cents, missing surcharges read 0.00, the
    store-and-forward flag and request source are normalized, and ``trip_id``
    hashes the 21 raw values (reused if already present).  ``keep`` names
    extra input columns carried through unchanged.
    """
    # In one array, because the code Spark generates for a column each is too long for the JVM to compile.
    checked = [name for name, _ in taxi.AMOUNT_COLUMNS if name != "total_amount"]
    raw = raw.withColumns({
        "trip_id": F.col("trip_id") if "trip_id" in raw.columns else trip_key(),
        "__amounts": F.transform(F.array(*checked), lambda value: to_fixed(value, 12, 2)),
    })
    amounts = []
    for raw_name, silver_name in taxi.AMOUNT_COLUMNS:
        if raw_name == "total_amount":
            value = to_fixed(raw_name, 12, 2, too_large_is_null=True)
        else:
            value = F.col("__amounts")[checked.index(raw_name)]
        if raw_name in taxi.ZERO_WHEN_MISSING:
            value = fill_default(value, 0).cast("decimal(12,2)")
        amounts.append(value.alias(silver_name))
    by_name = {
        "trip_id": F.col("trip_id"),
        "vendor_id": conform_code("vendorid", taxi.UNKNOWN_VENDOR, allowed=taxi.VENDOR_CODES),
        "rate_code_id": conform_code("ratecodeid", taxi.UNKNOWN_RATE, allowed=taxi.RATE_CODES),
        "payment_type_id": conform_code("payment_type", taxi.UNKNOWN_PAYMENT,
                                        low=taxi.PAYMENT_LOW, high=taxi.PAYMENT_HIGH),
        "pickup_location_id": conform_code("pulocationid", taxi.UNKNOWN_ZONE,
                                           low=taxi.ZONE_LOW, high=taxi.ZONE_HIGH),
        "dropoff_location_id": conform_code("dolocationid", taxi.UNKNOWN_ZONE,
                                            low=taxi.ZONE_LOW, high=taxi.ZONE_HIGH),
        "pickup_datetime": F.col("tpep_pickup_datetime").cast("timestamp_ntz"),
        "dropoff_datetime": F.col("tpep_dropoff_datetime").cast("timestamp_ntz"),
        "passenger_count": null_outside("passenger_count", taxi.PASSENGERS_LOW, taxi.PASSENGERS_HIGH),
        "trip_distance_miles": to_fixed("trip_distance", 10, 2, too_large_is_null=True),
        "is_store_and_forward": parse_flag("store_and_fwd_flag"),
        "request_source": normalize_text("request_source"),
        "source_file": F.col("source_file"),
        "source_period": period_from_file_name(F.col("source_file")),
        "loaded_at": F.col("loaded_at"),
        "source_row_number": F.col("source_row_number"),
    }
    cols = [by_name[c].alias(c) for c in STANDARD_COLUMNS if c in by_name]
    std = raw.select(*cols, *amounts, *keep)
    return std.select(*STANDARD_COLUMNS, *keep)


def judge_trips(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Standardized rows with ``rejection_reason``.

    Total and distance are judged as rounded, before they are narrowed to the
    decimals of their columns: a value too large for its column is an outlier.
    """
    total, distance = "__rounded_total", "__rounded_distance"
    wide = raw.withColumns({total: rounded("total_amount"), distance: rounded("trip_distance")})
    return (standardize_trips(wide, keep=(*keep, total, distance))
            .withColumn("rejection_reason", first_true_rule(validity_rules(F.col(total), F.col(distance))))
            .drop(total, distance))


def validity_rules(total: Column, distance: Column, limits: taxi.Limits = taxi.Limits()) -> list[tuple[str, Column]]:
    """The six validity rules on standardized columns, in the order they are tried.

    ``limits`` are inclusive (by default exactly 24 h, 0.00, 1000.00 and
    500.00 pass) and a NULL operand never triggers a rule.
    """
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    return [
        (taxi.RULE_PICKUP_OUT_OF_PERIOD, month_index(pickup) != month_index(F.col("source_period"))),
        (taxi.RULE_NON_POSITIVE_DURATION, dropoff <= pickup),
        (taxi.RULE_OVER_24H, whole_units_between(pickup, dropoff, "SECOND") > limits.seconds),
        (taxi.RULE_NEGATIVE_TOTAL, total < 0),
        (taxi.RULE_OUTLIER_TOTAL, total > limits.total),
        (taxi.RULE_OUTLIER_DISTANCE, distance > limits.miles),
    ]


def rank_duplicates(df: DataFrame, valid_first: bool = False, output: str = "duplicate_rank") -> DataFrame:
    """Number the copies of each ``trip_id`` across all files.

    Latest load first, then lowest row number, then file name.  Rejected rows
    compete for rank 1 unless ``valid_first`` puts copies without a
    rejection reason ahead of rejected ones.
    """
    major = [("loaded_at", False)]
    if valid_first:
        df = df.withColumn("__valid", F.col("rejection_reason").isNull())
        major = [("__valid", False)] + major
    ranked = row_number_within(
        df, keys=["trip_id"], major_order=major, position="source_row_number",
        tie_breakers=["source_file"], output=output,
    )
    return ranked.drop("__valid") if valid_first else ranked


def mark_copies(raw: DataFrame) -> DataFrame:
    """``raw`` with ``may_repeat``, which is true for every row whose trip occurs more than once, and for few others.

    Copies of a trip agree in their codes and pickup time.
    """
    shared = F.xxhash64("tpep_pickup_datetime", *[c for c, kind in taxi.RAW_FIELDS if isinstance(kind, LongType)])
    repeated = raw.select(shared.alias("hash")).groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return with_listed(raw, shared, repeated.select("hash"), "may_repeat")


def silver_audit(raw: DataFrame, valid_first: bool = False) -> DataFrame:
    """Every standardized RAW row with ``rejection_reason`` and ``duplicate_rank``.

    Rows whose trip occurs once have rank 1 without a shuffle.  Of the others,
    only the trip key is computed before the ranking; standardizing and
    judging happens after it.  (Ranking valid copies first needs the verdict
    up front.)
    """
    if valid_first:
        return rank_duplicates(judge_trips(raw), valid_first=True).select(*AUDIT_COLUMNS)
    marked = mark_copies(raw)
    single, copied = (marked.where(c).drop("may_repeat").withColumn("trip_id", trip_key())
                      for c in (~F.col("may_repeat"), F.col("may_repeat")))
    ranked = single.withColumn("duplicate_rank", F.lit(1)).unionByName(rank_duplicates(copied))
    return judge_trips(ranked, keep=("duplicate_rank",)).select(*AUDIT_COLUMNS)


def changed_loads(raw: DataFrame, audit: DataFrame) -> list[str]:
    """Files that RAW holds in another version than ``audit``, or that only one of them has."""

    def loads(rows: DataFrame, side: str) -> DataFrame:
        return rows.groupBy("source_file").agg(
            F.struct(F.count(F.lit(1)), F.min("loaded_at"), F.max("loaded_at")).alias(side))

    both = loads(raw, "now").join(loads(audit, "then"), "source_file", "full")
    return sorted(r.source_file for r in both.where(~F.col("now").eqNullSafe(F.col("then"))).select("source_file").collect())


def reranked_trips(raw: DataFrame, audit: DataFrame, files: list[str]) -> tuple[DataFrame, DataFrame]:
    """The trip keys (``trip_id``) that the old or new rows of ``files`` hold, and the new audit of these keys alone.

    ``audit`` is that of RAW before ``files`` changed.  Rows of other files
    come from it as they were judged, and only those that share a key with
    ``files`` are ranked again.
    """
    touched = F.col("source_file").isin(files)
    fresh = judge_trips(raw.where(touched))
    keys = audit.where(touched).select("trip_id").unionByName(fresh.select("trip_id")).distinct()
    judged = [c for c in AUDIT_COLUMNS if c != "duplicate_rank"]
    # Only rows of other files that may share a key are shuffled whole.
    key = F.xxhash64("trip_id")
    sides = (audit.select(key.alias("hash"), touched.alias("own")).unionByName(fresh.select(key.alias("hash"), F.lit(True).alias("own")))
             .groupBy("hash").agg(F.bool_or("own").alias("own"), F.bool_or(~F.col("own")).alias("other")))
    others = with_listed(audit.where(~touched), key, sides.where("own and other").select("hash"), "may_share").where("may_share")
    copies = others.join(keys, "trip_id", "left_semi").select(*judged).unionByName(fresh.select(*judged))
    return keys, rank_duplicates(copies).select(*AUDIT_COLUMNS)


def silver_trips(audit: DataFrame) -> DataFrame:
    """Valid, first-ranked rows: one row per trip key."""
    keep = F.col("rejection_reason").isNull() & (F.col("duplicate_rank") == 1)
    return audit.where(keep).select(*SILVER_COLUMNS)


def best_valid_trips(audit: DataFrame) -> DataFrame:
    """Clean trips where a valid copy outranks its rejected copies: the best-ranked valid copy of each trip.

    A valid row of rank 1 is its trip's best.  Only lower-ranked copies of
    trips whose first row is rejected are compared.
    """
    valid = F.col("rejection_reason").isNull()
    rejected = audit.where(~valid & (F.col("duplicate_rank") == 1)).select("trip_id")
    first = F.row_number().over(Window.partitionBy("trip_id").orderBy("duplicate_rank"))
    promoted = (audit.where(valid & (F.col("duplicate_rank") > 1)).join(rejected, "trip_id", "left_semi")
                .withColumn("__n", first).where("__n = 1"))
    return silver_trips(audit).unionByName(promoted.select(*SILVER_COLUMNS))


def quality_result() -> Column:
    """The rejection reason, else ``DUPLICADO_EXACTO`` for lower-ranked copies, else ``VALIDO``."""
    return (
        F.when(F.col("rejection_reason").isNotNull(), F.col("rejection_reason"))
        .when(F.col("duplicate_rank") > 1, F.lit(taxi.RESULT_DUPLICATE))
        .otherwise(F.lit(taxi.RESULT_VALID))
    )


def quality_summary(audit: DataFrame) -> DataFrame:
    """Audit rows counted per source period and quality result."""
    return (
        audit.groupBy("source_period", quality_result().alias("quality_result"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def quarantine(audit: DataFrame) -> DataFrame:
    """Rows kept out of Silver, with the reason, for review and reprocessing."""
    out = F.col("rejection_reason").isNotNull() | (F.col("duplicate_rank") > 1)
    return audit.where(out).select(
        "source_file", "source_row_number", "trip_id", "source_period",
        quality_result().alias("quality_result"),
    )


def quarantine_summary(audit: DataFrame) -> DataFrame:
    """Quarantined rows and their summed totals per source period and reason."""
    out = F.col("rejection_reason").isNotNull() | (F.col("duplicate_rank") > 1)
    return audit.where(out).groupBy("source_period", quality_result().alias("quality_result")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("total_amount").cast("decimal(22,2)").alias("total_amount"))


def compare_limits(audit: DataFrame, trial: taxi.Limits) -> DataFrame:
    """Rows and summed totals per pair of current and trial quality result, to judge new limits before they apply.

    Only the limits differ; rule order, labels and duplicate ranks stay.  The
    audit holds NULL for a total or distance too large for its column.  Such a
    value stays an outlier where it gave the current verdict; behind another
    verdict that the trial lifts, it reads as NULL.
    """
    reason, beyond = F.col("rejection_reason"), F.lit(10**10).cast("decimal(12,0)")
    total = F.coalesce("total_amount", F.when(reason == taxi.RULE_OUTLIER_TOTAL, beyond))
    distance = F.coalesce("trip_distance_miles", F.when(reason == taxi.RULE_OUTLIER_DISTANCE, beyond))
    judged = audit.select(
        quality_result().alias("current_result"), "duplicate_rank", "total_amount",
        first_true_rule(validity_rules(total, distance, trial)).alias("rejection_reason"))
    return judged.groupBy("current_result", quality_result().alias("trial_result")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("total_amount").cast("decimal(22,2)").alias("total_amount"))
