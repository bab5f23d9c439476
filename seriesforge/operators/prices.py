"""Values made comparable: accumulated rates, prices of one base month, and dollars in local currency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesforge.functions.parsing import is_finite, month_from_index, month_index
from seriesforge.operators.monthly import GOLD_SQL
from seriesforge.operators.refine import SILVER_SQL

MONTHLY_PERCENT_UNITS = ("% no mês", "% a.m.")
MONEY_UNITS = ("R$", "R$ milhões")
INFLATION_SERIES = "0189"
DOLLAR_UNITS = ("US$ milhões",)
EXCHANGE_SERIES = "21"


def _listed(rows: DataFrame, catalog: DataFrame, units) -> DataFrame:
    """The rows of the series that the catalog lists with one of ``units``."""
    return rows.join(catalog.where(F.col("unit").isin(*units)).select("series_id"), "series_id", "left_semi")


def _growth(rate: str):
    return F.product(1 + F.col(rate) / 100)


def accumulated_rates(gold: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly percentage series compounded over twelve months and since January.

    A rate is null when a calendar month of its span is absent. The windows hold one row per month of a series.
    """
    rows = _listed(gold, catalog, MONTHLY_PERCENT_UNITS).withColumn("_at", month_index("month"))
    year = Window.partitionBy("series_id").orderBy("_at").rangeBetween(-11, 0)
    since_january = Window.partitionBy("series_id", F.substring("month", 1, 4)).orderBy("_at")

    def accumulated(window, months):
        return F.when(F.count("avg_value").over(window) == months, (_growth("avg_value").over(window) - 1) * 100)

    return rows.select(
        "series_id",
        "month",
        "avg_value",
        accumulated(year, 12).alias("rate_12m"),
        accumulated(since_january, F.substring("month", 6, 2).cast("int")).alias("rate_ytd"),
    )


def price_growth(gold: DataFrame, inflation_series: str = INFLATION_SERIES) -> DataFrame:
    """``month, base_month, growth, n_missing`` for every calendar month up to the latest one with a rate.

    ``growth`` is how much prices rose after the month until the base month, and ``n_missing`` counts the
    months in between without a rate, which leave prices unchanged. The table is as long as the calendar.
    """
    rated = (F.col("series_id") == inflation_series) & is_finite("avg_value")
    span = gold.agg(F.min("month").alias("first"), F.max(F.when(rated, F.col("month"))).alias("base_month"))
    months = span.select("base_month", F.explode(F.sequence(month_index("first"), month_index("base_month"))).alias("at"))
    rates = gold.where(rated).select("month", F.col("avg_value").alias("rate"))
    later = Window.partitionBy("base_month").orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    return months.select("base_month", month_from_index("at").alias("month")).join(rates, "month", "left").select(
        "month",
        "base_month",
        F.coalesce(_growth("rate").over(later), F.lit(1.0)).alias("growth"),
        (F.count(F.lit(1)).over(later) - F.count("rate").over(later)).cast("int").alias("n_missing"),
    )


def constant_prices(gold: DataFrame, catalog: DataFrame, inflation_series: str = INFLATION_SERIES) -> DataFrame:
    """Monthly averages of all money series in prices of the latest month that has an inflation rate.

    The growth of prices has one row per calendar month, so it is sent to all tasks and gold stays where it is.
    """
    growth = F.broadcast(price_growth(gold, inflation_series))
    return _listed(gold, catalog, MONEY_UNITS).join(growth, "month").select(
        "series_id", "month", "base_month", "avg_value", (F.col("avg_value") * F.col("growth")).alias("real_value"), "n_missing"
    )


def known_rates(silver: DataFrame, exchange_series: str = EXCHANGE_SERIES) -> DataFrame:
    """``obs_date, rate_date, rate``: the latest exchange rate on or before every date in ``silver``.

    Only finite rates above zero count. The running last value goes over one row per calendar day, however
    many series there are.
    """
    is_rate = (F.col("series_id") == exchange_series) & is_finite("value") & (F.col("value") > 0)
    days = silver.groupBy("obs_date").agg(F.max(F.when(is_rate, F.struct(F.col("obs_date").alias("rate_date"), F.col("value").alias("rate")))).alias("rate"))
    so_far = Window.orderBy("obs_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("obs_date", F.last("rate", ignorenulls=True).over(so_far).alias("rate")).select("obs_date", "rate.*")


def convert_currency(silver: DataFrame, catalog: DataFrame, exchange_series: str = EXCHANGE_SERIES) -> DataFrame:
    """Every observation of the dollar series in local currency, at the rate known on its date.

    A date before the first rate has nulls; a later rate is never used.
    """
    dollars = _listed(silver, catalog, DOLLAR_UNITS)
    return dollars.join(known_rates(silver, exchange_series), "obs_date").select(
        "series_id", "obs_date", "value", "rate_date", "rate", (F.col("value") * F.col("rate")).alias("local_value")
    )


# Expected results in DuckDB SQL over the landed tables, used to test the operators above.

_MONTH_NUMBER = "CAST(month[1:4] AS INTEGER) * 12 + CAST(month[6:7] AS INTEGER)"

ACCUMULATED_RATES_SQL = f"""
WITH g AS (SELECT series_id, month, avg_value, {_MONTH_NUMBER} AS num FROM ({GOLD_SQL})
           WHERE series_id IN (SELECT series_id FROM series_catalog WHERE unit IN ('% no mês', '% a.m.'))),
j AS (SELECT a.series_id, a.month, a.avg_value, a.num - b.num AS back, b.avg_value AS rate, (a.num - 1) % 12 AS since
      FROM g a JOIN g b ON a.series_id = b.series_id AND b.num BETWEEN a.num - 11 AND a.num)
SELECT series_id, month, avg_value,
       CASE WHEN count(*) = 12 THEN (product(1 + rate / 100) - 1) * 100 END AS rate_12m,
       CASE WHEN count(*) FILTER (WHERE back <= since) = any_value(since) + 1
            THEN (product(1 + rate / 100) FILTER (WHERE back <= since) - 1) * 100 END AS rate_ytd
FROM j GROUP BY series_id, month, avg_value
"""

CONSTANT_PRICES_SQL = f"""
WITH g AS (SELECT series_id, month, avg_value, {_MONTH_NUMBER} AS num FROM ({GOLD_SQL})),
r AS (SELECT month, num, avg_value AS rate FROM g WHERE series_id = '0189' AND isfinite(avg_value)),
b AS (SELECT max(month) AS base_month, max(num) AS base FROM r)
SELECT g.series_id, g.month, base_month, g.avg_value, g.avg_value * coalesce(product(1 + rate / 100), 1) AS real_value,
       CAST(base - g.num - count(rate) AS INTEGER) AS n_missing
FROM g JOIN b ON g.num <= base LEFT JOIN r ON r.num > g.num
WHERE g.series_id IN (SELECT series_id FROM series_catalog WHERE unit IN ('R$', 'R$ milhões'))
GROUP BY g.series_id, g.month, base_month, g.avg_value, base, g.num
"""

CONVERT_CURRENCY_SQL = f"""
WITH s AS ({SILVER_SQL}),
r AS (SELECT obs_date AS rate_date, value AS rate FROM s WHERE series_id = '21' AND isfinite(value) AND value > 0)
SELECT series_id, obs_date, value, rate_date, rate, value * rate AS local_value
FROM (SELECT * FROM s WHERE series_id IN (SELECT series_id FROM series_catalog WHERE unit = 'US$ milhões')) d
ASOF LEFT JOIN r ON d.obs_date >= r.rate_date
"""
