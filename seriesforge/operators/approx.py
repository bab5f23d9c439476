"""Approximate distribution and cardinality summaries.

These use Spark's mergeable sketches (a quantile summary for percentiles, HyperLogLog++ for
distinct counts), so each map task sends one small sketch per group instead of its values, and a
group of any size costs bounded memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesforge.functions.parsing import is_finite, month_key

# Rank error of the quantile sketch: 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_value_quantiles(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of each series' finite values, exact count."""
    s = silver.where(is_finite("value"))
    q = F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy)
    out = s.groupBy("series_id").agg(F.count("value").alias("n"), q.alias("_q"))
    return out.select(
        "series_id", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")
    )


def approx_monthly_median(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median of each series' finite values in each month, exact count."""
    s = silver.where(is_finite("value"))
    return s.groupBy("series_id", month_key("obs_date").alias("month")).agg(
        F.count("value").alias("n"), F.percentile_approx("value", 0.5, accuracy).alias("median")
    )


def approx_distinct_observations(points: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct observation dates per series over valid landed points, with the exact
    number of valid points (repeats counted)."""
    valid = points.where(F.col("obs_date").isNotNull() & F.col("value").isNotNull())
    return valid.groupBy("series_id").agg(
        F.approx_count_distinct("obs_date", rsd).alias("approx_dates"),
        F.count(F.lit(1)).alias("n_valid_points"),
    )
