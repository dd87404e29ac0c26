"""Column-level helpers: each returns a ``Column`` built from Spark built-ins."""

from cabflow.functions.cleaning import (
    conform_code,
    fill_default,
    normalize_text,
    null_outside,
    parse_flag,
    rounded,
    to_fixed,
)
from cabflow.functions.keys import surrogate_key
from cabflow.functions.numeric import div_half_up, mean_half_up, pct_half_up
from cabflow.functions.timeparts import (
    date_key,
    period_from_file_name,
    whole_units_between,
    year_month_text,
)

__all__ = [
    "conform_code",
    "fill_default",
    "normalize_text",
    "null_outside",
    "parse_flag",
    "rounded",
    "to_fixed",
    "surrogate_key",
    "div_half_up",
    "mean_half_up",
    "pct_half_up",
    "date_key",
    "period_from_file_name",
    "whole_units_between",
    "year_month_text",
]
