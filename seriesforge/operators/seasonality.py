"""Seasonal adjustment and change-point detection of monthly series.

Both work on gold with windows partitioned by series, whose partitions hold one row per calendar
month; the per-series calendar-month indices are a second small aggregation joined back by key.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesforge.functions.parsing import is_finite, month_index

# Months of history a series needs before its seasonal pattern is estimated.
MIN_SEASONAL_MONTHS = 24


def seasonal_adjustment(gold: DataFrame, min_months: int = MIN_SEASONAL_MONTHS) -> DataFrame:
    """Monthly averages with the regular within-year pattern removed (additive decomposition).

    trend is the centred 2x12 moving average (the 13 calendar months around a month, the two end
    months at half weight), null unless all 13 months are present. The seasonal effect of a
    calendar month is the mean of (average - trend) over the years, centred so the twelve effects
    sum to zero; it is estimated only for series with at least ``min_months`` finite months and
    all twelve calendar months covered. adjusted = average - seasonal effect, or the average
    itself when no effect could be estimated.
    """
    g = gold.where(is_finite("avg_value")).select(
        "series_id", "month", "avg_value", month_index("month").alias("_m"),
        F.substring("month", 6, 2).cast("int").alias("month_of_year"),
    )
    by_month = Window.partitionBy("series_id").orderBy("_m")
    around = by_month.rangeBetween(-6, 6)
    g = (
        g.withColumn("_n13", F.count("avg_value").over(around))
        .withColumn("_s13", F.sum("avg_value").over(around))
        .withColumn("_lo", F.first("avg_value").over(by_month.rangeBetween(-6, -6)))
        .withColumn("_hi", F.first("avg_value").over(by_month.rangeBetween(6, 6)))
        .withColumn("_months", F.count("avg_value").over(Window.partitionBy("series_id")))
    )
    trend = F.when(
        F.col("_n13") == 13, (F.col("_s13") - 0.5 * F.col("_lo") - 0.5 * F.col("_hi")) / F.lit(12.0)
    )
    g = g.withColumn("trend", trend)
    raw = (
        g.where(F.col("trend").isNotNull() & (F.col("_months") >= min_months))
        .groupBy("series_id", "month_of_year")
        .agg(F.avg(F.col("avg_value") - F.col("trend")).alias("_raw"))
    )
    per_series = Window.partitionBy("series_id")
    effects = (
        raw.withColumn("_k", F.count("_raw").over(per_series))
        .where(F.col("_k") == 12)
        .select("series_id", "month_of_year", (F.col("_raw") - F.avg("_raw").over(per_series)).alias("seasonal"))
    )
    out = g.join(effects, ["series_id", "month_of_year"], "left")
    return out.select(
        "series_id",
        "month",
        "avg_value",
        "trend",
        "seasonal",
        (F.col("avg_value") - F.coalesce("seasonal", F.lit(0.0))).alias("adjusted"),
    )


# Months on each side of a candidate change, and the thresholds that make a shift notable.
CHANGE_SPAN = 6
LEVEL_THRESHOLD = 3.0
VOLATILITY_RATIO = 3.0


def changepoint_detection(
    gold: DataFrame,
    span: int = CHANGE_SPAN,
    level_threshold: float = LEVEL_THRESHOLD,
    volatility_ratio: float = VOLATILITY_RATIO,
) -> DataFrame:
    """Months where a series' level or volatility shifts.

    For each month, the ``span`` months before it are compared with the month and the
    ``span - 1`` after it (rows of the series in month order, finite averages only). A level
    shift scores |mean after - mean before| divided by the pooled standard deviation (the mean
    change itself when both sides are flat); a volatility shift scores the larger ratio of the
    two standard deviations. A month is reported when a score passes its threshold and is the
    highest of that kind within ``span`` rows on either side, so one shift gives one month.
    """
    g = gold.where(is_finite("avg_value")).select("series_id", "month", "avg_value")
    w = Window.partitionBy("series_id").orderBy("month")
    before = w.rowsBetween(-span, -1)
    after = w.rowsBetween(0, span - 1)
    g = (
        g.withColumn("_nb", F.count("avg_value").over(before))
        .withColumn("_na", F.count("avg_value").over(after))
        .withColumn("mean_before", F.avg("avg_value").over(before))
        .withColumn("mean_after", F.avg("avg_value").over(after))
        .withColumn("sd_before", F.stddev_pop("avg_value").over(before))
        .withColumn("sd_after", F.stddev_pop("avg_value").over(after))
        .withColumn("_move", F.abs(F.col("avg_value") - F.lag("avg_value").over(w)))
        .withColumn("_moves_before", F.percentile("_move", F.lit(0.5)).over(before))
        .withColumn("_moves_after", F.percentile("_move", F.lit(0.5)).over(after))
        .where((F.col("_nb") == span) & (F.col("_na") == span))
    )
    pooled = F.sqrt((F.col("sd_before") ** 2 + F.col("sd_after") ** 2) / 2)
    jump = F.abs(F.col("mean_after") - F.col("mean_before"))
    level = F.when(pooled > 0, jump / pooled).when(jump > 0, F.lit(float("inf"))).otherwise(F.lit(0.0))
    sd_lo = F.least("sd_before", "sd_after")
    sd_hi = F.greatest("sd_before", "sd_after")
    # One step in the level widens the values of a window but not the typical size of its monthly moves.
    livelier = F.greatest("_moves_before", "_moves_after") > volatility_ratio * F.least("_moves_before", "_moves_after")
    vol = F.when(~livelier, F.lit(1.0)).when(sd_lo > 0, sd_hi / sd_lo).when(sd_hi > 0, F.lit(float("inf"))).otherwise(F.lit(1.0))
    g = g.withColumn("_level", level).withColumn("_vol", vol)
    near = w.rowsBetween(-span, span)
    g = g.withColumn("_level_peak", F.max("_level").over(near)).withColumn("_vol_peak", F.max("_vol").over(near))
    level_rows = g.where((F.col("_level") > level_threshold) & (F.col("_level") == F.col("_level_peak"))).select(
        "series_id", "month", F.lit("level").alias("kind"), F.col("_level").alias("score"),
        "mean_before", "mean_after", "sd_before", "sd_after",
    )
    vol_rows = g.where((F.col("_vol") > volatility_ratio) & (F.col("_vol") == F.col("_vol_peak"))).select(
        "series_id", "month", F.lit("volatility").alias("kind"), F.col("_vol").alias("score"),
        "mean_before", "mean_after", "sd_before", "sd_after",
    )
    return level_rows.unionByName(vol_rows)
