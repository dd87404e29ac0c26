"""Time and period helpers that read wall-clock fields only.

Trip times are ``timestamp_ntz``.  Everything here is built from date and
clock field extraction, which does not depend on the session time zone, so a
trip across a daylight-saving change keeps its wall-clock length.  (Spark's
``timestampdiff`` on NTZ values moves a nonexistent local time such as 02:30
on a spring-forward night, so it is not used.)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_PATTERN = r"[0-9]{4}-[0-9]{2}"
_ORIGIN_DATE = "1900-01-01"
_UNIT_FIELDS = {
    "DAY": [],
    "HOUR": [(F.hour, 1)],
    "MINUTE": [(F.hour, 60), (F.minute, 1)],
    "SECOND": [(F.hour, 3600), (F.minute, 60), (F.second, 1)],
}
_UNITS_PER_DAY = {"DAY": 1, "HOUR": 24, "MINUTE": 1440, "SECOND": 86_400}


def units_since_origin(ts: Column, unit: str = "SECOND") -> Column:
    """Whole ``unit``s from 1900-01-01 00:00 to the wall-clock time ``ts``.

    Built from the date and clock fields, so it never passes through a time
    zone: a pickup at 02:30 on a spring-forward night keeps its wall clock.
    """
    unit = unit.upper()
    days = F.datediff(F.to_date(ts), F.lit(_ORIGIN_DATE).cast("date")).cast("long")
    total = days * _UNITS_PER_DAY[unit]
    for field, weight in _UNIT_FIELDS[unit]:
        total = total + field(ts).cast("long") * weight
    return total


def whole_units_between(start: Column, end: Column, unit: str = "SECOND") -> Column:
    """Unit boundaries crossed from ``start`` to ``end``: whole units of ``end``
    minus whole units of ``start``, fractions dropped (so 19:49:00.9 to
    19:49:01.1 is one second).  May be negative."""
    return units_since_origin(end, unit) - units_since_origin(start, unit)


def date_key(ts: Column) -> Column:
    """``yyyyMMdd`` as an int from the wall-clock date (NULL for NULL)."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def year_month_text(d: Column) -> Column:
    """``YYYY-MM`` text of a date or timestamp, built from its fields."""
    return F.format_string("%04d-%02d", F.year(d), F.month(d))


def month_index(d: Column) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return F.year(d) * 12 + F.month(d) - 1


def period_from_file_name(name: Column) -> Column:
    """First day of the first ``YYYY-MM`` found in a file name, or NULL if none.

    A match with an invalid month (``2025-13``) also gives NULL.
    """
    found = F.regexp_extract(name, PERIOD_PATTERN, 0)
    return F.when(found != "", F.try_to_date(F.concat(found, F.lit("-01")), "yyyy-MM-dd"))
