"""Exact rounding of means and ratios.

Spark's decimal division rounds the quotient to a fixed scale before any
later ``round``, which can round twice.  These helpers instead divide scaled
whole numbers with integral division, so a mean or a percentage is rounded
half-up (away from zero) exactly once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _scaled(c: Column, scale: int) -> Column:
    """A value with ``scale`` decimals as the whole number ``value * 10**scale``."""
    if scale:
        c = c * F.lit(10**scale)
    return c.cast(_WIDE)


def div_half_up(numerator: Column, denominator: Column, places: int, precision: int = 12) -> Column:
    """``numerator / denominator`` rounded half-up to ``places`` as ``decimal(precision, places)``.

    Both inputs must hold whole numbers.  NULL when the denominator is 0 or NULL.
    """
    num = numerator.cast(_WIDE) * F.lit(10**places).cast(_WIDE)
    den = denominator.cast(_WIDE)
    twice = (F.abs(num) * 2 + F.abs(den)).cast(_WIDE)
    quotient = F.when(den != 0, F.call_function("div", twice, (F.abs(den) * 2).cast(_WIDE)))
    signed = quotient * F.signum(num).cast("int") * F.signum(den).cast("int")
    unit = F.lit(Decimal(1).scaleb(-places)) if places else F.lit(1)
    return (signed.cast(_WIDE) * unit).cast(f"decimal({precision},{places})")


def mean_half_up(total: Column, count: Column, input_scale: int, places: int, precision: int = 12) -> Column:
    """Mean ``total / count`` of values with ``input_scale`` decimals, rounded half-up to ``places``."""
    return div_half_up(_scaled(total, input_scale), _scaled(count, input_scale), places, precision)


def pct_half_up(part: Column, whole: Column, places: int = 2, precision: int = 5, scale: int = 0) -> Column:
    """``100 * part / whole`` rounded half-up to ``places``; NULL when ``whole`` is 0.

    ``scale`` is the number of decimals of both inputs (0 for counts, 2 for cents).
    """
    return div_half_up(_scaled(part, scale) * 100, _scaled(whole, scale), places, precision)
