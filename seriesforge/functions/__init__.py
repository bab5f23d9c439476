"""Column expressions shared by the operators. All of them are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from seriesforge.functions.parsing import (
    is_finite,
    month_key,
    parse_obs_date,
    parse_value,
    quarter_key,
)
from seriesforge.functions.numeric import percent_change, same_value
from seriesforge.functions.text import signed_percent, with_decimals

__all__ = [
    "is_finite",
    "month_key",
    "parse_obs_date",
    "parse_value",
    "percent_change",
    "quarter_key",
    "same_value",
    "signed_percent",
    "with_decimals",
]
