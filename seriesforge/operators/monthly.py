"""Silver to gold: calendar rollups of clean observations and the month-over-month change.

Gold holds one row per (series_id, month) that has observations; empty months are absent rather
than filled, and the previous month of a row is the closest earlier month present.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesforge.functions.numeric import ordered_mean, percent_change
from seriesforge.functions.parsing import month_key, quarter_key
from seriesforge.operators.refine import SILVER_SQL

GOLD_COLUMNS = [
    "series_id",
    "month",
    "avg_value",
    "min_value",
    "max_value",
    "n_obs",
    "prev_avg_value",
    "pct_change",
]


def _period_stats(silver: DataFrame, period_col: str, period) -> DataFrame:
    # Silver holds at most one row per series and day, so a period group is bounded by the
    # calendar. Spark orders NaN above every number, and a NaN makes the mean NaN.
    return silver.groupBy("series_id", period.alias(period_col)).agg(
        ordered_mean("value").alias("avg_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.count("value").alias("n_obs"),
    )


def monthly_stats(silver: DataFrame) -> DataFrame:
    """Monthly average, minimum, maximum and observation count per series."""
    return _period_stats(silver, "month", month_key("obs_date"))


def quarterly_stats(silver: DataFrame) -> DataFrame:
    """Quarterly average, minimum, maximum and count per series, over observations (not months)."""
    return _period_stats(silver, "quarter", quarter_key("obs_date"))


def month_over_month(monthly: DataFrame) -> DataFrame:
    """Adds ``prev_avg_value`` (the previous present month's average) and ``pct_change``.

    The window is partitioned by series only. Its input is the monthly rollup, which holds at most
    one row per series and calendar month, so even the busiest series is a small partition.
    """
    w = Window.partitionBy("series_id").orderBy("month")
    return monthly.withColumn("prev_avg_value", F.lag("avg_value").over(w)).withColumn(
        "pct_change", percent_change("avg_value", "prev_avg_value")
    ).select(*GOLD_COLUMNS)


def build_gold(silver: DataFrame) -> DataFrame:
    """Gold from silver: monthly statistics plus previous average and month-over-month change."""
    return month_over_month(monthly_stats(silver))


def annual_stats(silver: DataFrame) -> DataFrame:
    """Yearly mean, extremes, count, and the first and last value of the year per series.

    First and last values are taken with ``min_by``/``max_by`` on the observation date, which stay
    hash aggregations with fixed-width buffers.
    """
    return silver.groupBy("series_id", F.year("obs_date").alias("year")).agg(
        ordered_mean("value").alias("avg_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.count("value").alias("n_obs"),
        F.min_by("value", "obs_date").alias("first_value"),
        F.max_by("value", "obs_date").alias("last_value"),
    )


def month_end_values(silver: DataFrame) -> DataFrame:
    """Opening and closing observation of each series in each month."""
    return silver.groupBy("series_id", month_key("obs_date").alias("month")).agg(
        F.min("obs_date").alias("open_date"),
        F.min_by("value", "obs_date").alias("open_value"),
        F.max("obs_date").alias("close_date"),
        F.max_by("value", "obs_date").alias("close_value"),
    )


# Expected results in DuckDB SQL over the landed tables, used to test the operators above.

MONTHLY_STATS_SQL = f"""
SELECT series_id, strftime(obs_date, '%Y-%m') AS month, list_sum(list_sort(list(value))) / count(value) AS avg_value,
       min(value) AS min_value,
       max(value) AS max_value, count(value) AS n_obs
FROM ({SILVER_SQL}) GROUP BY ALL
"""

GOLD_SQL = f"""
SELECT *, round((avg_value - prev_avg_value) / nullif(prev_avg_value, 0) * 100, 2) AS pct_change FROM (
  SELECT *, lag(avg_value) OVER (PARTITION BY series_id ORDER BY month) AS prev_avg_value
  FROM ({MONTHLY_STATS_SQL})
)
"""

QUARTERLY_STATS_SQL = f"""
SELECT series_id, CAST(year(obs_date) AS VARCHAR) || '-Q' || CAST(quarter(obs_date) AS VARCHAR) AS quarter,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value, count(value) AS n_obs
FROM ({SILVER_SQL}) GROUP BY ALL
"""

ANNUAL_STATS_SQL = f"""
SELECT series_id, CAST(year(obs_date) AS INTEGER) AS year, avg(value) AS avg_value, min(value) AS min_value,
       max(value) AS max_value, count(value) AS n_obs, arg_min(value, obs_date) AS first_value,
       arg_max(value, obs_date) AS last_value
FROM ({SILVER_SQL}) GROUP BY ALL
"""

MONTH_END_VALUES_SQL = f"""
SELECT series_id, strftime(obs_date, '%Y-%m') AS month, min(obs_date) AS open_date,
       arg_min(value, obs_date) AS open_value, max(obs_date) AS close_date, arg_max(value, obs_date) AS close_value
FROM ({SILVER_SQL}) GROUP BY ALL
"""
