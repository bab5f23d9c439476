"""Numeric expressions with the null and NaN conventions of the gold layer."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_change(current, previous, scale: int = 2) -> Column:
    """``(current - previous) / previous * 100`` rounded half up to ``scale`` decimals.

    The denominator keeps its sign (-0.2 then 0.1 gives -150). A null or zero previous value gives
    null; NaN and infinite inputs stay NaN or infinite.
    """
    cur, prev = _col(current), _col(previous)
    return F.round(F.try_divide(cur - prev, prev) * F.lit(100.0), scale)


def ordered_mean(values) -> Column:
    """Aggregate mean whose summation runs over the group's values in ascending order.

    Spark's ``avg`` adds partial sums in whatever order map outputs arrive, so the same set of
    values can give means that differ in the last bits between runs or between two inputs. Summing
    the sorted values makes the mean a function of the set alone, which keeps rebuilt layers
    identical and lets two vintages of a month be compared exactly. Meant for bounded groups such
    as one series' days in a month or year. NaN (sorted last) and infinities propagate as usual;
    nulls are left out, and a group without values gives null.
    """
    v = _col(values)
    sorted_values = F.array_sort(F.collect_list(v))
    total = F.aggregate(sorted_values, F.lit(0.0), lambda acc, x: acc + x)
    return F.try_divide(total, F.size(sorted_values))


def same_value(a, b) -> Column:
    """Null-safe equality where NaN equals NaN and -0.0 equals 0.0."""
    return _col(a).eqNullSafe(_col(b))
