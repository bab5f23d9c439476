"""Display text for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _number_text(v: Column, pattern: str, signed: bool) -> Column:
    # Non-finite numbers are written nan, inf and -inf (with +inf when signed), as Python and
    # printf write them, instead of Java's NaN and Infinity.
    plus = "+" if signed else ""
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(v), F.lit("nan"))
        .when(v == F.lit(float("inf")), F.lit(plus + "inf"))
        .when(v == F.lit(float("-inf")), F.lit("-inf"))
        .otherwise(F.format_string(pattern, v))
    )


def with_decimals(value, decimals: int) -> Column:
    """Number with a fixed count of decimals, halves rounded away from zero; null stays null."""
    v = _col(value)
    return _number_text(F.round(v, decimals), f"%.{decimals}f", signed=False)


def signed_percent(value, decimals: int = 2) -> Column:
    """Number with an explicit sign and a fixed count of decimals, e.g. ``+25.00``."""
    v = _col(value)
    return _number_text(F.round(v, decimals), f"%+.{decimals}f", signed=True)
