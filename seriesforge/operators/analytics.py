"""Time-series analytics over gold and silver.

Most windows here are partitioned by series over gold, which holds at most one row per series and
calendar month, or over silver, which holds at most one row per series and calendar day. A single
busy series therefore stays a bounded partition no matter how many times its points were landed.
Where a window partitions by the same key as the gold build, Spark reuses that partitioning and
adds no new shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesforge.functions.numeric import percent_change
from seriesforge.functions.parsing import is_finite, month_from_index, month_index
from seriesforge.operators.monthly import GOLD_SQL
from seriesforge.operators.refine import SILVER_SQL, pick_per_key
from seriesforge.operators.reports import finite_changes



def _by_series():
    return Window.partitionBy("series_id")


def _by_month_index(gold: DataFrame) -> DataFrame:
    return gold.withColumn("_m", month_index("month"))


def yoy_change(gold: DataFrame) -> DataFrame:
    """Change of each monthly average against the same calendar month one year earlier.

    The year-ago value is read through a range frame of exactly twelve calendar months back, so a
    missing month gives null instead of shifting to another row, and no self-join is needed.
    """
    w = _by_series().orderBy("_m").rangeBetween(-12, -12)
    g = _by_month_index(gold).withColumn("avg_year_ago", F.first("avg_value").over(w))
    return g.select(
        "series_id",
        "month",
        "avg_value",
        "avg_year_ago",
        percent_change("avg_value", "avg_year_ago").alias("yoy_pct"),
    )


def rolling_3m_average(gold: DataFrame) -> DataFrame:
    """Mean of the monthly averages of this and the two previous calendar months (gaps not filled)."""
    w = _by_series().orderBy("_m").rangeBetween(-2, 0)
    g = _by_month_index(gold)
    return g.select(
        "series_id",
        "month",
        F.count("avg_value").over(w).cast("int").alias("n_months"),
        F.avg("avg_value").over(w).alias("avg_3m"),
    )


def seasonal_profile(gold: DataFrame) -> DataFrame:
    """Mean month-over-month change of each series by calendar month, over all years."""
    g = finite_changes(gold)
    return g.groupBy("series_id", F.substring("month", 6, 2).cast("int").alias("month_of_year")).agg(
        F.count("pct_change").alias("n_years"), F.avg("pct_change").alias("mean_pct")
    )


def value_zscore_outliers(gold: DataFrame, threshold: float = 3.0, min_rows: int = 3) -> DataFrame:
    """Months whose change lies more than ``threshold`` sample standard deviations from the
    series' mean change, among series with at least ``min_rows`` finite changes."""
    g = finite_changes(gold)
    scored = (
        g.withColumn("_n", F.count("pct_change").over(_by_series()))
        .withColumn("_mean", F.avg("pct_change").over(_by_series()))
        .withColumn("_sd", F.stddev_samp("pct_change").over(_by_series()))
        .where((F.col("_n") >= min_rows) & (F.col("_sd") > 0))
        .withColumn("zscore", (F.col("pct_change") - F.col("_mean")) / F.col("_sd"))
    )
    return scored.where(F.abs("zscore") > threshold).select("series_id", "month", "pct_change", "zscore")


def _pearson(x: str, y: str):
    # Population moments; a zero variance gives null instead of a division error.
    cov = F.covar_pop(x, y)
    vx, vy = F.var_pop(x), F.var_pop(y)
    corr = F.when((vx > 0) & (vy > 0), F.try_divide(cov, F.sqrt(vx * vy)))
    return cov, vx, vy, corr


# The series every other series is compared with.
BENCHMARK_SERIES = "21"


def correlation_with_benchmark(
    gold: DataFrame, benchmark: str = BENCHMARK_SERIES, min_months: int = 12
) -> DataFrame:
    """Pearson correlation of each series' monthly changes with the benchmark series' changes,
    over the months where both are finite.

    The benchmark side holds one row per calendar month of a single series, a size bound that does
    not grow with the number of series or landings, so it is broadcast.
    """
    g = finite_changes(gold)
    bench = g.where(F.col("series_id") == benchmark).select(
        "month", F.col("pct_change").alias("_b")
    )
    pairs = g.where(F.col("series_id") != benchmark).join(F.broadcast(bench), "month")
    _, _, _, corr = _pearson("pct_change", "_b")
    out = pairs.groupBy("series_id").agg(F.count(F.lit(1)).alias("n_months"), corr.alias("corr"))
    return out.where(F.col("n_months") >= min_months)


def linear_trend_slope(gold: DataFrame) -> DataFrame:
    """Least-squares slope of the monthly average on the month number, and the fit's r2."""
    g = gold.where(is_finite("avg_value")).withColumn("_t", month_index("month").cast("double"))
    cov, vt, vy, _ = _pearson("_t", "avg_value")
    out = g.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.try_divide(cov, vt).alias("slope"),
        F.when(vy > 0, F.try_divide(cov * cov, vt * vy)).alias("r2"),
    )
    return out.where(F.col("n_months") >= 2)


EWMA_ALPHA = 0.3


def ewma_monthly(gold: DataFrame, alpha: float = EWMA_ALPHA) -> DataFrame:
    """Exponentially weighted moving average of the monthly average, month by month.

    The recursion runs JVM-side as a fold (``aggregate``) over each series' month-ordered rows.
    The array per series holds one entry per calendar month the series has data for.
    """
    out_type = "array<struct<month:string,avg_value:double,ewma:double>>"
    rows = F.array_sort(F.collect_list(F.struct("month", "avg_value")))
    start = F.struct(
        F.lit(None).cast("double").alias("last"),
        F.array().cast(out_type).alias("out"),
    )

    def step(acc, x):
        e = F.when(acc["last"].isNull(), x["avg_value"]).otherwise(
            F.lit(alpha) * x["avg_value"] + F.lit(1.0 - alpha) * acc["last"]
        )
        return F.struct(
            e.alias("last"),
            F.array_append(
                acc["out"],
                F.struct(x["month"].alias("month"), x["avg_value"].alias("avg_value"), e.alias("ewma")),
            ).alias("out"),
        )

    folded = gold.groupBy("series_id").agg(F.aggregate(rows, start, step)["out"].alias("_rows"))
    return folded.select("series_id", F.inline("_rows"))


def rebased_index(gold: DataFrame) -> DataFrame:
    """Monthly average as an index with the series' first month equal to 100."""
    w = _by_series().orderBy("month").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    g = gold.withColumn("base_month", F.first("month").over(w)).withColumn(
        "_base", F.first("avg_value").over(w)
    )
    ok = F.col("_base").isNotNull() & is_finite("_base") & (F.col("_base") != 0)
    return g.select(
        "series_id",
        "month",
        "base_month",
        F.when(ok, F.lit(100.0) * F.col("avg_value") / F.col("_base")).alias("index_value"),
    )


def max_drawdown(gold: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall of the monthly average, in percent, for series whose monthly
    averages are all finite and positive, with the earliest peak and trough months."""
    running = _by_series().orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    positive = is_finite("avg_value") & (F.col("avg_value") > 0)
    g = gold.withColumn("_ok", F.min(positive.cast("int")).over(_by_series())).where("_ok = 1")
    g = g.withColumn("_peak", F.max("avg_value").over(running)).withColumn(
        # Earliest month holding the running peak: smallest (-value, month) so far.
        "_peak_month",
        F.min(F.struct((-F.col("avg_value")).alias("v"), F.col("month").alias("m"))).over(running)["m"],
    )
    g = g.withColumn("_dd", (F.col("_peak") - F.col("avg_value")) / F.col("_peak") * F.lit(100.0))
    top = pick_per_key(g, ["series_id"], [F.col("_dd").desc(), F.col("month").asc()])
    return top.select(
        "series_id",
        F.col("_dd").alias("max_drawdown"),
        F.col("_peak_month").alias("peak_month"),
        F.col("month").alias("trough_month"),
    )


def daily_filled_series(silver: DataFrame) -> DataFrame:
    """Calendar-daily series with the last observation carried forward over days without one.

    Each observation is expanded over the days until the next observation of its series, so the
    result is built without a join against a calendar.
    """
    w = _by_series().orderBy("obs_date")
    spans = silver.withColumn("_next", F.lead("obs_date").over(w)).withColumn(
        "_until", F.coalesce(F.date_sub("_next", 1), F.col("obs_date"))
    )
    days = spans.select(
        "series_id",
        F.explode(F.sequence("obs_date", "_until")).alias("day"),
        "value",
        F.col("obs_date").alias("source_date"),
    )
    return days.withColumn("filled", F.col("day") != F.col("source_date")).select(
        "series_id", "day", "value", "source_date", "filled"
    )


def monthly_breadth(gold: DataFrame) -> DataFrame:
    """How many series rose, fell or stayed flat each month, with the lower median change.

    Series are counted by month and change first, so a month's window holds its different changes
    (of two decimals) rather than all its series.
    """
    change, n = F.col("pct_change"), F.col("n")
    month = Window.partitionBy("month")
    counted = (
        finite_changes(gold)
        .groupBy("month", "pct_change")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("_upto", F.sum("n").over(month.orderBy("pct_change")))
        .withColumn("_all", F.sum("n").over(month))
    )

    def series_where(condition):
        return F.sum(F.when(condition, n).otherwise(0))

    return counted.groupBy("month").agg(
        F.sum("n").alias("n_series"),
        series_where(change > 0).alias("n_up"),
        series_where(change < 0).alias("n_down"),
        series_where(change == 0).alias("n_flat"),
        (series_where(change > 0) / F.sum("n")).alias("share_up"),
        F.min(F.when(2 * F.col("_upto") >= F.col("_all"), change)).alias("median_pct"),
    )


def frequency_inference(silver: DataFrame) -> DataFrame:
    """Observation frequency of each series from the lower median of its day gaps.

    ``percentile_disc`` keeps a count per distinct gap, and a series has few distinct gaps.
    """
    w = _by_series().orderBy("obs_date")
    gaps = silver.select(
        "series_id", F.datediff("obs_date", F.lag("obs_date").over(w)).alias("gap")
    )
    out = gaps.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY gap)").cast("int").alias("median_gap"),
    )
    m = F.col("median_gap")
    frequency = (
        F.when(F.col("n_obs") < 2, "single")
        .when(m == 1, "daily")
        .when(m == 7, "weekly")
        .when(m.between(28, 31), "monthly")
        .when(m.between(89, 92), "quarterly")
        .otherwise("irregular")
    )
    return out.select(
        "series_id",
        "n_obs",
        F.when(F.col("n_obs") >= 2, m).alias("median_gap"),
        frequency.alias("frequency"),
    )


def coverage_gaps(gold: DataFrame) -> DataFrame:
    """Calendar months without data strictly inside each series' history, each with the next month
    that has data."""
    w = _by_series().orderBy("_m")
    g = _by_month_index(gold).select(
        "series_id", "_m", F.lead("_m").over(w).alias("_next"), F.lead("month").over(w).alias("next_month")
    )
    gaps = g.where(F.col("_next") > F.col("_m") + 1).select(
        "series_id", F.explode(F.sequence(F.col("_m") + 1, F.col("_next") - 1)).alias("_gap"), "next_month"
    )
    return gaps.select("series_id", month_from_index("_gap").alias("month"), "next_month")


# Expected results in DuckDB SQL over the landed tables, used to test the operators above.

_GOLD_M = f"SELECT *, CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER) AS m FROM ({GOLD_SQL})"
_FINITE_GOLD = f"SELECT * FROM ({GOLD_SQL}) WHERE pct_change IS NOT NULL AND isfinite(pct_change)"

YOY_CHANGE_SQL = f"""
WITH g AS ({_GOLD_M})
SELECT a.series_id, a.month, a.avg_value, b.avg_value AS avg_year_ago,
       round((a.avg_value - b.avg_value) / nullif(b.avg_value, 0) * 100, 2) AS yoy_pct
FROM g a LEFT JOIN g b ON a.series_id = b.series_id AND b.m = a.m - 12
"""

ROLLING_3M_AVERAGE_SQL = f"""
WITH g AS ({_GOLD_M})
SELECT a.series_id, a.month, CAST(count(*) AS INTEGER) AS n_months, avg(b.avg_value) AS avg_3m
FROM g a JOIN g b ON a.series_id = b.series_id AND b.m BETWEEN a.m - 2 AND a.m
GROUP BY a.series_id, a.month
"""

SEASONAL_PROFILE_SQL = f"""
SELECT series_id, CAST(substr(month, 6, 2) AS INTEGER) AS month_of_year, count(*) AS n_years,
       avg(pct_change) AS mean_pct
FROM ({_FINITE_GOLD}) GROUP BY ALL
"""

VALUE_ZSCORE_OUTLIERS_SQL = f"""
WITH g AS ({_FINITE_GOLD}),
s AS (SELECT series_id, count(*) AS n, avg(pct_change) AS mu, stddev_samp(pct_change) AS sd FROM g GROUP BY series_id)
SELECT g.series_id, g.month, g.pct_change, (g.pct_change - s.mu) / s.sd AS zscore
FROM g JOIN s ON g.series_id = s.series_id
WHERE s.n >= 3 AND s.sd > 0 AND abs((g.pct_change - s.mu) / s.sd) > 3
"""

CORRELATION_WITH_BENCHMARK_SQL = f"""
WITH g AS ({_FINITE_GOLD}),
b AS (SELECT month, pct_change AS y FROM g WHERE series_id = '21'),
p AS (SELECT g.series_id, g.pct_change AS x, b.y FROM g JOIN b ON g.month = b.month WHERE g.series_id <> '21')
SELECT series_id, count(*) AS n_months,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS corr
FROM p GROUP BY series_id HAVING count(*) >= 12
"""

LINEAR_TREND_SLOPE_SQL = f"""
WITH g AS (SELECT series_id, CAST(m AS DOUBLE) AS t, avg_value AS y FROM ({_GOLD_M}) WHERE isfinite(avg_value))
SELECT series_id, count(*) AS n_months, regr_slope(y, t) AS slope,
       CASE WHEN var_pop(y) > 0 THEN power(corr(t, y), 2) END AS r2
FROM g GROUP BY series_id HAVING count(*) >= 2
"""

REBASED_INDEX_SQL = f"""
WITH g AS ({GOLD_SQL}),
b AS (SELECT series_id, min(month) AS base_month, arg_min(avg_value, month) AS base FROM g GROUP BY series_id)
SELECT g.series_id, g.month, b.base_month,
       CASE WHEN isfinite(b.base) AND b.base <> 0 THEN 100 * g.avg_value / b.base END AS index_value
FROM g JOIN b ON g.series_id = b.series_id
"""

MAX_DRAWDOWN_SQL = f"""
WITH g AS (SELECT * FROM ({GOLD_SQL}) WHERE series_id NOT IN
             (SELECT series_id FROM ({GOLD_SQL}) WHERE NOT (isfinite(avg_value) AND avg_value > 0))),
r AS (SELECT series_id, month, avg_value,
             max(avg_value) OVER (PARTITION BY series_id ORDER BY month ROWS UNBOUNDED PRECEDING) AS peak FROM g),
d AS (SELECT *, (peak - avg_value) / peak * 100 AS dd FROM r),
t AS (SELECT series_id, max(dd) AS max_drawdown FROM d GROUP BY series_id),
tr AS (SELECT d.series_id, t.max_drawdown, min(d.month) AS trough_month FROM d JOIN t
         ON d.series_id = t.series_id AND d.dd = t.max_drawdown GROUP BY d.series_id, t.max_drawdown)
SELECT tr.series_id, tr.max_drawdown,
       (SELECT min(d2.month) FROM d d2 WHERE d2.series_id = tr.series_id AND d2.month <= tr.trough_month
          AND d2.avg_value = (SELECT peak FROM d d3 WHERE d3.series_id = tr.series_id AND d3.month = tr.trough_month))
         AS peak_month,
       tr.trough_month
FROM tr
"""

DAILY_FILLED_SERIES_SQL = f"""
WITH s AS ({SILVER_SQL}),
b AS (SELECT series_id, min(obs_date) AS lo, max(obs_date) AS hi FROM s GROUP BY series_id),
days AS (SELECT series_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT d.series_id, d.day, s.value, s.obs_date AS source_date, s.obs_date <> d.day AS filled
FROM days d ASOF JOIN s ON d.series_id = s.series_id AND d.day >= s.obs_date
"""

MONTHLY_BREADTH_SQL = f"""
WITH g AS ({_FINITE_GOLD}),
r AS (SELECT month, pct_change, row_number() OVER (PARTITION BY month ORDER BY pct_change) AS rn,
             count(*) OVER (PARTITION BY month) AS n FROM g)
SELECT month, count(*) AS n_series, count(*) FILTER (WHERE pct_change > 0) AS n_up,
       count(*) FILTER (WHERE pct_change < 0) AS n_down, count(*) FILTER (WHERE pct_change = 0) AS n_flat,
       count(*) FILTER (WHERE pct_change > 0) / count(*) AS share_up,
       max(pct_change) FILTER (WHERE rn = ceil(n / 2)) AS median_pct
FROM r GROUP BY month
"""

FREQUENCY_INFERENCE_SQL = f"""
WITH s AS (SELECT series_id, obs_date - lag(obs_date) OVER (PARTITION BY series_id ORDER BY obs_date) AS gap
           FROM ({SILVER_SQL})),
r AS (SELECT series_id, gap, row_number() OVER (PARTITION BY series_id ORDER BY gap) AS rn,
             count(gap) OVER (PARTITION BY series_id) AS n FROM s WHERE gap IS NOT NULL),
m AS (SELECT series_id, max(gap) FILTER (WHERE rn = ceil(n / 2)) AS median_gap FROM r GROUP BY series_id),
c AS (SELECT series_id, count(*) AS n_obs FROM s GROUP BY series_id)
SELECT c.series_id, c.n_obs, CAST(m.median_gap AS INTEGER) AS median_gap,
       CASE WHEN c.n_obs < 2 THEN 'single' WHEN m.median_gap = 1 THEN 'daily' WHEN m.median_gap = 7 THEN 'weekly'
            WHEN m.median_gap BETWEEN 28 AND 31 THEN 'monthly' WHEN m.median_gap BETWEEN 89 AND 92 THEN 'quarterly'
            ELSE 'irregular' END AS frequency
FROM c LEFT JOIN m ON c.series_id = m.series_id
"""

COVERAGE_GAPS_SQL = f"""
WITH g AS ({_GOLD_M}),
b AS (SELECT series_id, min(m) AS lo, max(m) AS hi FROM g GROUP BY series_id),
allm AS (SELECT series_id, unnest(range(lo + 1, hi)) AS m FROM b),
miss AS (SELECT a.series_id, a.m FROM allm a ANTI JOIN g ON a.series_id = g.series_id AND a.m = g.m)
SELECT miss.series_id, printf('%04d-%02d', (miss.m - 1) // 12, (miss.m - 1) % 12 + 1) AS month,
       (SELECT min(g.month) FROM g WHERE g.series_id = miss.series_id AND g.m > miss.m) AS next_month
FROM miss
"""
