"""Deterministic row keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

NULL_TOKEN = "_null_"
SEPARATOR = "|"


def key_text(c: Column, dtype: DataType | None = None) -> Column:
    """A value as key text.

    Floating zero is folded so that -0.0 and 0.0 agree.  In text, the
    separator and the backslash are escaped, and so is a text that reads like
    NULL, so that different rows never join to one text.
    """
    if isinstance(dtype, StringType):
        c = F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit(SEPARATOR), F.lit("\\" + SEPARATOR))
        c = F.when(c == NULL_TOKEN, F.lit("\\" + NULL_TOKEN)).otherwise(c)
    if isinstance(dtype, (DoubleType, FloatType)):
        c = c + F.lit(0.0)
    return F.coalesce(c.cast("string"), F.lit(NULL_TOKEN))


def surrogate_key(*cols: Column | str, types: dict[str, DataType] | None = None) -> Column:
    """32-character lowercase hex MD5 of the values as text joined by ``|``.

    NULL is written ``_null_``, so two rows get the same key exactly when all
    their values agree, NULL matching NULL.  ``types`` maps column names to
    their data types: floating columns fold negative zero, text is escaped.
    """
    types = types or {}
    parts = []
    for c in cols:
        if isinstance(c, str):
            parts.append(key_text(F.col(c), types.get(c)))
        else:
            parts.append(key_text(c))
    return F.md5(F.concat_ws(SEPARATOR, *parts))
