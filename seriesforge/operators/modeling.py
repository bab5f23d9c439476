"""Forecasts and clusters of monthly series.

The forecast is Holt's linear exponential smoothing run as a JVM-side fold over each series'
month-ordered gold rows (one entry per calendar month with data, so a bounded array per series).
The clustering is Spark ML's k-means over standardized per-series features of the monthly
changes, trained and applied as distributed jobs.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesforge.functions.parsing import is_finite, month_from_index, month_index
from seriesforge.operators.reports import finite_changes

# Smoothing weights of the level and the trend, the number of months forecast, and the normal
# quantile of the two-sided 95% prediction interval.
LEVEL_WEIGHT = 0.5
TREND_WEIGHT = 0.3
HORIZON = 3
Z_95 = 1.959964


def series_forecast(
    gold: DataFrame,
    horizon: int = HORIZON,
    alpha: float = LEVEL_WEIGHT,
    beta: float = TREND_WEIGHT,
) -> DataFrame:
    """Forecast of each series' monthly average for the ``horizon`` calendar months after its last
    month, with a 95% prediction interval.

    Holt's method over the finite monthly averages in month order: the level starts at the first
    value and the trend at the first difference; each later value updates
    level = alpha * value + (1 - alpha) * (level + trend) and
    trend = beta * (level change) + (1 - beta) * trend. The forecast h months ahead is
    level + h * trend; its interval is +/- z * sigma * sqrt(h), where sigma is the root mean square
    of the one-step-ahead errors. Series need at least three finite months.
    """
    g = gold.where(is_finite("avg_value")).select("series_id", month_index("month").alias("m"), "avg_value")
    rows = F.array_sort(F.collect_list(F.struct("m", "avg_value")))
    start = F.struct(
        F.lit(0).alias("n"),
        F.lit(None).cast("double").alias("level"),
        F.lit(None).cast("double").alias("trend"),
        F.lit(0.0).alias("sse"),
        F.lit(0).alias("n_err"),
        F.lit(None).cast("int").alias("last_m"),
    )

    def step(acc, x):
        y = x["avg_value"]
        n = acc["n"]
        first, second = n == 0, n == 1
        predicted = acc["level"] + acc["trend"]
        level = (
            F.when(first, y)
            .when(second, y)
            .otherwise(F.lit(alpha) * y + F.lit(1 - alpha) * predicted)
        )
        trend = (
            F.when(first, F.lit(None).cast("double"))
            .when(second, y - acc["level"])
            .otherwise(F.lit(beta) * (level - acc["level"]) + F.lit(1 - beta) * acc["trend"])
        )
        err = F.when(n >= 2, y - predicted)
        return F.struct(
            (n + 1).alias("n"),
            level.alias("level"),
            trend.alias("trend"),
            (acc["sse"] + F.coalesce(err * err, F.lit(0.0))).alias("sse"),
            (acc["n_err"] + F.when(n >= 2, 1).otherwise(0)).alias("n_err"),
            x["m"].alias("last_m"),
        )

    fitted = g.groupBy("series_id").agg(F.aggregate(rows, start, step).alias("f"))
    fit = fitted.select("series_id", "f.*")
    enough = F.col("n") >= 3
    sigma = F.sqrt(F.try_divide("sse", "n_err"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    point = F.when(enough, F.col("level") + F.col("horizon") * F.col("trend"))
    spread = F.lit(Z_95) * sigma * F.sqrt(F.col("horizon").cast("double"))
    return ahead.select(
        "series_id",
        month_from_index(F.col("last_m") + F.col("horizon")).alias("month"),
        F.col("horizon").cast("int").alias("horizon"),
        point.alias("forecast"),
        (point - spread).alias("lower"),
        (point + spread).alias("upper"),
        F.col("n").cast("long").alias("n_months"),
    )


FEATURES = ["mean_pct", "sd_pct", "autocorr", "share_up"]
CLUSTERS = 4
MIN_CHANGES = 12
SEED = 7


def change_features(gold: DataFrame) -> DataFrame:
    """Per-series features of the finite monthly changes: mean, standard deviation, lag-1
    autocorrelation and share of rises."""
    g = finite_changes(gold).select("series_id", "month", "pct_change")
    g = g.withColumn("_prev", F.lag("pct_change").over(Window.partitionBy("series_id").orderBy("month")))
    var_x, var_p = F.var_pop("pct_change"), F.var_pop("_prev")
    auto = F.when((var_x > 0) & (var_p > 0), F.covar_pop("pct_change", "_prev") / F.sqrt(var_x * var_p))
    return g.groupBy("series_id").agg(
        F.count("pct_change").alias("n_months"),
        F.avg("pct_change").alias("mean_pct"),
        F.stddev_pop("pct_change").alias("sd_pct"),
        F.coalesce(auto, F.lit(0.0)).alias("autocorr"),
        F.avg((F.col("pct_change") > 0).cast("double")).alias("share_up"),
    )


def series_clustering(gold: DataFrame, k: int = CLUSTERS, seed: int = SEED) -> DataFrame:
    """Clusters of series with similar monthly change behaviour (k-means on standardized
    features), with each series' features and its distance to its cluster centre. Series with fewer
    than ``MIN_CHANGES`` changes are listed with a null cluster and distance."""
    every = change_features(gold)
    feats = every.where(F.col("n_months") >= MIN_CHANGES)
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="_raw").transform(feats)
    scaled = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True).fit(assembled).transform(
        assembled
    )
    model = KMeans(featuresCol="_x", predictionCol="cluster", k=k, seed=seed).fit(scaled)
    centres = model.clusterCenters()
    out = model.transform(scaled)
    centre_col = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    diff = F.transform(
        F.arrays_zip(F.col("_xs").alias("x"), F.element_at(centre_col, F.col("cluster") + 1).alias("c")),
        lambda p: (p["x"] - p["c"]) * (p["x"] - p["c"]),
    )
    out = out.withColumn("_xs", vector_to_array("_x"))
    short = every.where(F.col("n_months") < MIN_CHANGES).select(
        "series_id", F.lit(None).cast("int").alias("cluster"), "n_months", *FEATURES, F.lit(None).cast("double").alias("distance")
    )
    return short.unionByName(out.select(
        "series_id",
        F.col("cluster").cast("int").alias("cluster"),
        "n_months",
        *FEATURES,
        F.sqrt(F.aggregate(diff, F.lit(0.0), lambda a, v: a + v)).alias("distance"),
    ))
