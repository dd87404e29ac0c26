"""Generated dimensions (calendar, hour of day) and lookup-based dimension helpers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.timeparts import date_key, year_month_text


def _pick(index: Column, values: Sequence[str]) -> Column:
    """``values[index - 1]`` for a 1-based index."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)


def calendar_dimension(
    spark: SparkSession,
    start: str,
    end: str,
    month_names: Sequence[str],
    day_names: Sequence[str],
) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive.

    ``date_key`` is ``yyyyMMdd``; ``day_of_week`` is ISO (Monday = 1) and
    ``iso_week`` the ISO week number; ``month_names`` and ``day_names`` give
    the 12 month and 7 weekday names, January and Monday first.
    """
    first = dt.date.fromisoformat(start)
    days = (dt.date.fromisoformat(end) - first).days + 1
    if days < 0:
        raise ValueError("calendar end precedes its start")
    full_date = F.date_add(F.lit(first), F.col("id").cast("int"))
    weekday = F.weekday(F.col("full_date")) + 1
    return (
        spark.range(days, numPartitions=1)
        .select(full_date.alias("full_date"))
        .select(
            date_key(F.col("full_date")).alias("date_key"),
            "full_date",
            F.year("full_date").alias("year"),
            F.quarter("full_date").alias("quarter"),
            F.month("full_date").alias("month"),
            _pick(F.month("full_date"), month_names).alias("month_name"),
            year_month_text(F.col("full_date")).alias("year_month"),
            F.dayofmonth("full_date").alias("day_of_month"),
            weekday.alias("day_of_week"),
            _pick(weekday, day_names).alias("day_name"),
            F.weekofyear("full_date").alias("iso_week"),
            weekday.isin(6, 7).alias("is_weekend"),
        )
    )


def hour_dimension(
    spark: SparkSession,
    day_parts: Sequence[tuple[str, int, int]],
    rush_hours: tuple[int, int],
) -> DataFrame:
    """24 rows, one per hour: label ``HH:00-HH:59``, day part and rush-hour flag.

    ``day_parts`` lists (name, first hour, last hour); ``rush_hours`` is an
    inclusive hour range.
    """
    hour = F.col("id").cast("int")
    part = None
    for name, low, high in day_parts:
        cond = hour.between(low, high)
        part = F.when(cond, F.lit(name)) if part is None else part.when(cond, F.lit(name))
    hh = F.lpad(hour.cast("string"), 2, "0")
    return spark.range(24, numPartitions=1).select(
        hour.alias("time_key"),
        hour.alias("hour_of_day"),
        F.concat(hh, F.lit(":00-"), hh, F.lit(":59")).alias("hour_label"),
        part.alias("day_part"),
        hour.between(*rush_hours).alias("is_rush_hour_window"),
    )
