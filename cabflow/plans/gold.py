"""Gold layer: the trip fact and its six dimensions.

The fact uses natural keys (date and hour keys computed from the trip's own
timestamps, code ids conformed in Silver), so building it needs no lookups;
dimensions are small and joined by broadcast at query time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions import date_key, whole_units_between
from cabflow.functions.numeric import div_half_up
from cabflow.operators.dimensions import calendar_dimension, hour_dimension
from cabflow.operators.joins import with_listed
from cabflow.plans import taxi
from cabflow.session import run_folder
from cabflow.sources.sinks import clear_partition, replace_partitions, write_partitioned

FACT_COLUMNS = [
    "trip_key", "pickup_date_key", "pickup_time_key", "dropoff_date_key", "dropoff_time_key",
    "pickup_location_id", "dropoff_location_id", "vendor_id", "rate_code_id", "payment_type_id",
    "pickup_datetime", "dropoff_datetime", "is_store_and_forward", "request_source", "source_period",
    "passenger_count", "trip_distance_miles", "trip_duration_minutes", "fare_amount", "extra_amount",
    "mta_tax_amount", "tip_amount", "tolls_amount", "improvement_surcharge_amount",
    "congestion_surcharge_amount", "airport_fee_amount", "cbd_congestion_fee_amount", "total_amount",
]


def trip_fact(silver: DataFrame) -> DataFrame:
    """One fact row per Silver trip, with date and hour keys and duration in minutes.

    Duration is whole seconds of dropoff minus whole seconds of pickup,
    divided by 60 and rounded half-up to 2 places.
    """
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    seconds = whole_units_between(pickup, dropoff, "SECOND")
    derived = {
        "trip_key": F.col("trip_id"),
        "pickup_date_key": date_key(pickup),
        "pickup_time_key": F.hour(pickup).cast("int"),
        "dropoff_date_key": date_key(dropoff),
        "dropoff_time_key": F.hour(dropoff).cast("int"),
        "trip_duration_minutes": div_half_up(seconds, F.lit(60), 2, precision=10),
    }
    return silver.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in FACT_COLUMNS])


def date_dimension(spark: SparkSession, start: str = taxi.CALENDAR_START, end: str = taxi.CALENDAR_END) -> DataFrame:
    """The calendar, one row per day from ``start`` to ``end`` (inclusive)."""
    return calendar_dimension(spark, start, end, taxi.MONTH_NAMES, taxi.DAY_NAMES)


def time_dimension(spark: SparkSession) -> DataFrame:
    """24 hours with label, day part and rush-hour flag."""
    return hour_dimension(spark, taxi.DAY_PARTS, taxi.RUSH_HOURS)


def zone_dimension(zones: DataFrame) -> DataFrame:
    """Zone lookup renamed, with airport and unknown-zone flags; repeated names stay separate rows."""
    return zones.select(
        F.col("LocationID").cast("int").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone_name"),
        F.col("service_zone"),
        F.coalesce(F.col("Zone").isin(taxi.AIRPORT_ZONE_NAMES), F.lit(False)).alias("is_airport"),
        F.col("LocationID").isin(taxi.UNKNOWN_ZONE_IDS).alias("is_unknown_zone"),
    )


def vendor_dimension(vendors: DataFrame) -> DataFrame:
    """Vendor lookup plus the unknown member -1."""
    spark = vendors.sparkSession
    unknown = spark.range(1).select(
        F.lit(taxi.UNKNOWN_VENDOR).cast("int").alias("vendor_id"),
        F.lit(taxi.UNKNOWN_VENDOR_NAME).alias("vendor_name"),
    )
    return vendors.select(F.col("vendor_id").cast("int"), F.col("vendor_name")).unionByName(unknown)


def rate_code_dimension(rates: DataFrame) -> DataFrame:
    """Rate-code lookup with ``is_airport_rate`` for the airport codes."""
    return rates.select(
        F.col("rate_code_id").cast("int"),
        F.col("rate_code_description"),
        F.col("rate_code_id").isin(taxi.AIRPORT_RATE_CODES).alias("is_airport_rate"),
    )


def payment_type_dimension(payments: DataFrame) -> DataFrame:
    """Payment-type lookup with ``is_paid_trip`` for flex fare, card and cash."""
    return payments.select(
        F.col("payment_type_id").cast("int"),
        F.col("payment_type_description"),
        F.col("payment_type_id").isin(taxi.PAID_PAYMENT_TYPES).alias("is_paid_trip"),
    )


@dataclass
class Gold:
    """The star: the fact and its dimensions."""

    fact: DataFrame
    dim_date: DataFrame
    dim_time: DataFrame
    dim_zone: DataFrame
    dim_vendor: DataFrame
    dim_rate_code: DataFrame
    dim_payment_type: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.dim_date, "dim_time": self.dim_time, "dim_zone": self.dim_zone,
            "dim_vendor": self.dim_vendor, "dim_rate_code": self.dim_rate_code,
            "dim_payment_type": self.dim_payment_type, "fct_trips": self.fact,
        }


def build_gold(fact: DataFrame, zones: DataFrame, vendors: DataFrame, rates: DataFrame, payments: DataFrame,
               calendar: tuple[str, str] = (taxi.CALENDAR_START, taxi.CALENDAR_END)) -> Gold:
    """The star around ``fact``; ``calendar`` is the first and last day of the date dimension."""
    spark = fact.sparkSession
    return Gold(
        fact=fact,
        dim_date=date_dimension(spark, *calendar),
        dim_time=time_dimension(spark),
        dim_zone=zone_dimension(zones),
        dim_vendor=vendor_dimension(vendors),
        dim_rate_code=rate_code_dimension(rates),
        dim_payment_type=payment_type_dimension(payments),
    )


def calendar_range(trips: DataFrame) -> tuple[str, str]:
    """First day of the earliest and last day of the latest year in which ``trips`` start or end.

    Without any time, the range is the standard one.
    """
    both = F.explode(F.array("pickup_datetime", "dropoff_datetime"))
    first, last = trips.select(both.alias("t")).agg(F.year(F.min("t")), F.year(F.max("t"))).first()
    return (taxi.CALENDAR_START, taxi.CALENDAR_END) if first is None else (f"{first:04}-01-01", f"{last:04}-12-31")


def write_fact(fact: DataFrame, target: str) -> None:
    """Write ``fact`` partitioned by source period.

    Rows aren't shuffled for it: each task writes one file for every period it holds.
    """
    write_partitioned(fact, target, "source_period")


def row_hash() -> Column:
    """Hash of a whole fact row; which values are NULL counts too."""
    return F.xxhash64(*FACT_COLUMNS, *[F.col(c).isNull() for c in FACT_COLUMNS])


def sum_prints(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """Per ``source_period`` of ``rows``, their number (``n``) and the sum of the hashes ``value`` as the struct ``name``."""
    return rows.groupBy("source_period").agg(F.struct(
        F.count(F.lit(1)).alias("n"), F.sum(value.cast("decimal(38,0)")).alias("hashes")).alias(name))


def period_prints(fact: DataFrame, name: str) -> DataFrame:
    """``sum_prints`` of whole fact rows."""
    return sum_prints(fact, row_hash(), name)


def remaining_trips(stored: DataFrame, gone: DataFrame, periods: Collection[dt.date | None]) -> DataFrame:
    """Rows of ``stored`` in ``periods`` whose trip isn't in ``gone`` (source_period, trip_key).

    A period that loses all of its rows isn't read.  In the others only rows
    that may be gone are shuffled.
    """
    def sizes(rows: DataFrame) -> dict:  # a row per month
        return {r.source_period: r["count"] for r in rows.groupBy("source_period").count().collect()}

    held, lost = sizes(stored), sizes(gone)
    partly = [p for p in periods if held.get(p, 0) > lost.get(p, 0)]
    gone, key = gone.where(in_periods(partly)), F.xxhash64("trip_key")
    marked = with_listed(stored.where(in_periods(partly)), key, gone.select(key.alias("hash")), "may_be_gone")
    checked = marked.where("may_be_gone").join(gone.select("trip_key").distinct(), "trip_key", "left_anti")
    return marked.where("not may_be_gone").unionByName(checked).select(*stored.columns)


def in_periods(periods: Collection[dt.date | None]) -> Column:
    """Whether a row's ``source_period`` is one of ``periods``, which may hold None."""
    dated = [p for p in periods if p is not None]
    some = F.col("source_period").isin(dated)
    return some if len(dated) == len(periods) else some | F.col("source_period").isNull()


def replace_periods(rows: DataFrame, target: str, periods: Collection[dt.date | None]) -> None:
    """Give the fact at ``target`` the trips of ``rows`` in ``periods``; files of other periods stay untouched."""
    left = {r.source_period for r in rows.select("source_period").distinct().collect()}
    if left:
        replace_partitions(rows, target, "source_period")
    for period in set(periods) - left:
        clear_partition(rows, target, "source_period", period)


def refresh_fact(fact: DataFrame, target: str, keys: DataFrame | None = None) -> int:
    """Bring the published fact at ``target`` to the rows of ``fact``; returns the number of periods rewritten.

    With ``keys`` (``trip_id``, without repeats), ``fact`` holds the trips of
    these keys alone and all other published trips stay.  Periods are compared
    by their number of rows and the sum of the rows' hashes.  Changed periods
    are staged whole before any is swapped, so a refresh that fails while it
    computes leaves the published fact as it was.
    """
    spark = fact.sparkSession

    def staged(rows: DataFrame, name: str) -> DataFrame:
        folder = run_folder(spark, name)
        write_fact(rows, folder)
        return spark.read.schema(fact.schema).parquet(folder).select(*FACT_COLUMNS)

    new = staged(fact, "staged-fact")
    old = spark.read.schema(fact.schema).parquet(target).select(*FACT_COLUMNS)
    prints = period_prints(old, "before") if keys is None else None
    if keys is not None:
        # Narrow rows find the trips to replace; whole rows are shuffled only where some of a period's trips stay.
        gone = run_folder(spark, "replaced-trips")
        (old.select("source_period", "trip_key", row_hash().alias("hash"))
         .join(keys, F.col("trip_key") == F.col("trip_id"), "left_semi").write.parquet(gone))
        gone = spark.read.schema("source_period date, trip_key string, hash long").parquet(gone)
        prints = sum_prints(gone, F.col("hash"), "before")
    before = prints.withColumnRenamed("source_period", "old_period")
    changed = [r.period for r in period_prints(new, "after")
               .join(before, F.col("source_period").eqNullSafe(F.col("old_period")), "full")
               .where(~F.col("before").eqNullSafe(F.col("after")))
               .select(F.coalesce("source_period", "old_period").alias("period")).collect()]
    if not changed:
        return 0
    rows = new.where(in_periods(changed))
    if keys is not None:
        rows = staged(rows.unionByName(remaining_trips(old, gone, changed)), "staged-periods")
    replace_periods(rows, target, changed)
    return len(changed)


def compare_stored_fact(fact: DataFrame, stored: DataFrame) -> DataFrame:
    """Per source period, how the ``stored`` fact differs from ``fact``, which has each trip once.

    ``missing_trips`` aren't stored, ``repeated_rows`` are stored rows of a trip
    beyond its first, ``extra_rows`` belong to trips that ``fact`` lacks in the
    period, and ``changed_trips`` have a stored row with another value in any
    column.  ``rebuilt`` is true where any of these isn't 0.

    Periods are first compared by their number of rows and sum of row hashes,
    without a shuffle of rows; only those that differ are compared by trip.
    """
    both = period_prints(fact, "want").join(
        period_prints(stored, "have").withColumnRenamed("source_period", "stored_period"),
        F.col("source_period").eqNullSafe(F.col("stored_period")), "full")
    prints = both.select(
        F.coalesce("source_period", "stored_period").alias("source_period"),
        F.coalesce("want.n", F.lit(0)).alias("silver_trips"), F.coalesce("have.n", F.lit(0)).alias("stored_rows"),
        (~F.col("want").eqNullSafe(F.col("have"))).alias("differs")).collect()  # a row per month
    damaged = [r.source_period for r in prints if r.differs]

    def side(rows: DataFrame, wanted: int) -> DataFrame:
        return rows.where(in_periods(damaged)).select(
            "source_period", "trip_key", row_hash().alias("hash"), F.lit(wanted).alias("wanted"))

    want, have = F.col("wanted") == 1, F.col("wanted") == 0
    trips = side(fact, 1).unionByName(side(stored, 0)).groupBy("source_period", "trip_key").agg(
        F.count_if(want).alias("w"), F.count_if(have).alias("h"), F.max(F.when(want, F.col("hash"))).alias("hash"),
        F.min(F.when(have, F.col("hash"))).alias("low"), F.max(F.when(have, F.col("hash"))).alias("high"))
    known = F.col("w") > 0
    found = trips.groupBy(F.col("source_period").alias("damaged_period")).agg(
        F.count_if(known & (F.col("h") == 0)).alias("missing_trips"),
        F.sum(F.when(known & (F.col("h") > 1), F.col("h") - 1).otherwise(0)).alias("repeated_rows"),
        F.sum(F.when(known, 0).otherwise(F.col("h"))).alias("extra_rows"),
        F.count_if(known & ((F.col("low") != F.col("hash")) | (F.col("high") != F.col("hash")))).alias("changed_trips"))
    periods = fact.sparkSession.createDataFrame(
        [tuple(r) for r in prints], "source_period date, silver_trips long, stored_rows long, differs boolean")
    kinds = ["missing_trips", "repeated_rows", "extra_rows", "changed_trips"]
    return periods.join(found, F.col("source_period").eqNullSafe(F.col("damaged_period")), "left").select(
        "source_period", "silver_trips", "stored_rows", *[F.coalesce(k, F.lit(0)).cast("long").alias(k) for k in kinds],
        F.col("differs").alias("rebuilt"))


def repair_fact(fact: DataFrame, target: str) -> DataFrame:
    """Rewrite the periods in which the fact stored at ``target`` differs from ``fact``.

    Returns ``compare_stored_fact`` as it was before the repair.  ``fact`` is
    read several times, so pass a written table.
    """
    spark = fact.sparkSession
    report = compare_stored_fact(fact, spark.read.schema(fact.schema).parquet(target).select(*FACT_COLUMNS))
    rows = report.collect()  # a row per month
    damaged = [r.source_period for r in rows if r.rebuilt]
    if damaged:
        replace_periods(fact.where(in_periods(damaged)), target, damaged)
    return spark.createDataFrame(rows, report.schema)
