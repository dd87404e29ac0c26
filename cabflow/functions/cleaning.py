"""Standardization of raw values: codes, ranges, flags, text and amounts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def conform_code(
    c: ColumnOrName,
    unknown: int,
    allowed: Iterable[int] | None = None,
    low: int | None = None,
    high: int | None = None,
    cast: str = "int",
) -> Column:
    """Keep a code that is in its domain, else the domain's unknown member.

    The domain is either an explicit list (``allowed``) or an inclusive range
    (``low``..``high``).  NULL is outside every domain, so it becomes
    ``unknown`` too.
    """
    col = _col(c)
    if allowed is not None:
        inside = col.isin(list(allowed))
    elif low is not None and high is not None:
        inside = col.between(low, high)
    else:
        raise ValueError("give either allowed codes or a low..high range")
    return F.when(inside, col).otherwise(F.lit(unknown)).cast(cast)


def null_outside(c: ColumnOrName, low: int, high: int, cast: str = "int") -> Column:
    """The value if it lies in ``low..high`` (inclusive), else NULL; the row stays."""
    col = _col(c)
    return F.when(col.between(low, high), col).cast(cast)


def parse_flag(c: ColumnOrName, true_text: str = "Y", false_text: str = "N") -> Column:
    """After trimming and upper-casing: ``true_text`` is true, ``false_text`` false, else NULL."""
    norm = F.upper(F.trim(_col(c)))
    return F.when(norm == true_text, F.lit(True)).when(norm == false_text, F.lit(False))


def normalize_text(c: ColumnOrName) -> Column:
    """Trimmed, upper-cased text with the empty string read as NULL."""
    return F.nullif(F.upper(F.trim(_col(c))), F.lit(""))


def rounded(c: ColumnOrName, scale: int = 2) -> Column:
    """A double rounded half-up to ``scale`` places, with NaN as NULL.

    Spark rounds a double on its shortest decimal text, so 1.005 gives 1.01
    and 25.299999999999997 gives 25.30.
    """
    return F.round(F.when(~F.isnan(_col(c)), _col(c)), scale)


def to_fixed(c: ColumnOrName, precision: int, scale: int = 2, too_large_is_null: bool = False) -> Column:
    """Round a double half-up to ``scale`` places and store it as a decimal.

    A value that the decimal can't hold fails the job, or becomes NULL with
    ``too_large_is_null``, for columns whose rounded value is judged before.
    """
    value = rounded(c, scale)
    fixed = value.try_cast(f"decimal({precision},{scale})")
    if too_large_is_null:
        return fixed
    message = F.concat(F.lit(f"does not fit decimal({precision},{scale}): "), value.cast("string"))
    return F.coalesce(fixed, F.when(value.isNotNull(), F.raise_error(message).cast(f"decimal({precision},{scale})")))


def fill_default(c: ColumnOrName, value) -> Column:
    """NULL replaced by ``value``."""
    return F.coalesce(_col(c), F.lit(value))
