"""Overlapping time intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.timeparts import units_since_origin

ORIGIN = "1900-01-01"


def _micros_of_hour(ts: Column) -> Column:
    """Microseconds since the full hour on the wall clock."""
    return F.minute(ts).cast("long") * 60_000_000 + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def daily_peak(df: DataFrame, start: str, end: str) -> DataFrame:
    """The greatest number of intervals that overlap at one instant of each day, and the first such instant.

    Columns: ``day``, ``peak`` and ``peak_at``; only days with an interval.
    ``start`` and ``end`` name ``timestamp_ntz`` columns; an interval includes
    its start but not its end, and counts on each day that it touches.
    Intervals with a NULL or without length are left out.

    Every interval is cut at full hours, so hours are swept independently, and
    changes are summed by instant before the sweep: a task orders the distinct
    instants of an hour, however many intervals start then.
    """
    s, e = F.col(start), F.col(end)
    cut = df.where(s < e).select(
        units_since_origin(s, "HOUR").alias("first"), _micros_of_hour(s).alias("from"),
        units_since_origin(e, "HOUR").alias("last"), _micros_of_hour(e).alias("to"))
    hours = F.sequence("first", F.col("last") - F.when(F.col("to") == 0, 1).otherwise(0))
    begins = F.struct(F.when(F.col("hour") == F.col("first"), F.col("from")).otherwise(0).alias("at"), F.lit(1).alias("by"))
    ends = F.struct(F.when(F.col("hour") == F.col("last"), F.col("to")).alias("at"), F.lit(-1).alias("by"))
    changes = (cut.select("*", F.explode(hours).alias("hour")).select("hour", F.inline(F.array(begins, ends)))
               .where("at is not null").groupBy("hour", "at").agg(F.sum("by").alias("by")))
    swept = changes.withColumn("n", F.sum("by").over(Window.partitionBy("hour").orderBy("at")))
    peaks = swept.groupBy(F.floor(F.col("hour") / 24).cast("int").alias("days")).agg(
        F.max("n").alias("peak"), F.min(F.struct((-F.col("n")).alias("n"), "hour", "at")).alias("first"))
    day = F.date_add(F.lit(ORIGIN).cast("date"), F.col("days"))
    clock = F.make_dt_interval(F.lit(0), (F.col("first.hour") - F.col("days") * 24).cast("int"), F.lit(0),
                               (F.col("first.at") / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)"))
    return peaks.select(day.alias("day"), "peak", (day.cast("timestamp_ntz") + clock).alias("peak_at"))
