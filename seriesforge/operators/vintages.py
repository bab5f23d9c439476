"""Vintage analysis: what was known when, and how published values were revised across runs.

Every operator here works on valid landed points keyed by (series_id, obs_date). The per-key
groups are as large as the number of times an observation was landed, and each pick is planned as
a partial top-1 before the shuffle.
"""

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesforge.functions.numeric import ordered_mean, percent_change, same_value
from seriesforge.functions.parsing import is_finite, month_key
from seriesforge.operators.monthly import GOLD_SQL
from seriesforge.operators.refine import (
    KEY,
    SILVER_SQL,
    VALID_POINTS_SQL,
    flatten_points,
    pick_per_key,
    refine_silver,
    silver_preference,
)

ROUNDING = 1e-9  # of a month's largest value: how far two sums of the same values may be apart


def first_release_preference() -> list:
    """Sort order whose first row is the first published point of a key."""
    return [F.col("run_date").asc(), F.col("value").desc(), F.col("source").asc()]


def _date(d):
    return F.lit(d if isinstance(d, _dt.date) else _dt.date.fromisoformat(str(d)))


def _normalized(value: str):
    # One representative per value: -0.0 becomes 0.0 (Spark already groups all NaNs together).
    v = F.col(value)
    return F.when(v == 0, F.lit(0.0)).otherwise(v)


def as_of_values(envelopes: DataFrame, as_of) -> DataFrame:
    """Silver as it was known at run date ``as_of``: only runs on or before it count.

    Selection is by run date, not landing time, so a late landing of an earlier run counts. The
    run-date filter is pushed into the scan.
    """
    return refine_silver(envelopes.where(F.col("run_date") <= _date(as_of)))


def first_release_values(points: DataFrame) -> DataFrame:
    """First published value of every observation: the valid point of its earliest run."""
    valid = points.where(F.col("obs_date").isNotNull() & F.col("value").isNotNull())
    first = pick_per_key(valid, KEY, first_release_preference())
    return first.select("series_id", "obs_date", "value", "source", F.col("run_date").alias("first_run_date"))


def _landed_values(points: DataFrame, *measures) -> DataFrame:
    """One row per observation and distinct landed value, with the first and last run carrying it.

    An unrevised observation, landed again by every run of its window, shrinks to one row before the
    shuffle. NaN is one value and -0.0 equals 0.0, as in any grouping.
    """
    valid = points.where(F.col("obs_date").isNotNull() & F.col("value").isNotNull())
    return valid.groupBy(*KEY, "value").agg(F.min("run_date").alias("_from"), F.max("run_date").alias("_to"), *measures)


def _first_and_final() -> list:
    """Over an observation's landed values: run date and value of the first and of the final release."""
    first = F.max(F.struct((-F.unix_date("_from")).alias("day"), F.col("_from").alias("run_date"), F.col("value").alias("value")))
    final = F.max(F.struct(F.col("_to").alias("run_date"), F.col("value").alias("value")))
    return [first.alias("_first"), final.alias("_final")]


def revision_audit(points: DataFrame) -> DataFrame:
    """Observations whose landed value changed across runs, with first and final values.

    The runs of one observation are gathered as a set of calendar dates to be counted.
    """
    runs = F.size(F.array_distinct(F.flatten(F.collect_list("_runs")))).cast("long")
    seen = _landed_values(points, F.collect_set("run_date").alias("_runs")).groupBy(*KEY)
    audited = seen.agg(runs.alias("n_runs"), F.count(F.lit(1)).alias("n_values"), *_first_and_final())
    return audited.where("n_values >= 2").select(
        *KEY,
        "n_runs",
        "n_values",
        F.col("_first.run_date").alias("first_run_date"),
        F.col("_first.value").alias("first_value"),
        F.col("_final.run_date").alias("final_run_date"),
        F.col("_final.value").alias("final_value"),
    )


def release_revision_stats(points: DataFrame) -> DataFrame:
    """Per series, how many first-published values were later revised and by how much."""
    both = _landed_values(points).groupBy(*KEY).agg(*_first_and_final())
    both = both.select("series_id", F.col("_first.value").alias("_first"), F.col("_final.value").alias("_final"))
    revised = ~same_value("_first", "_final")
    size = F.when(revised & is_finite("_first") & is_finite("_final"), F.abs(F.col("_final") - F.col("_first")))
    return both.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.count(F.when(revised, 1)).alias("n_revised"),
        F.avg(size).alias("mean_abs_revision"),
        F.max(size).alias("max_abs_revision"),
    )


def publication_lag(points: DataFrame, late_days: int = 7) -> DataFrame:
    """Days between each observation's date and the first run that carried it, per series."""
    valid = points.where(F.col("obs_date").isNotNull() & F.col("value").isNotNull())
    lags = valid.groupBy(*KEY).agg(F.min("run_date").alias("_first_run")).select(
        "series_id", F.datediff("_first_run", "obs_date").alias("lag")
    )
    lags = lags.withColumn("_min", F.min("lag").over(Window.partitionBy("series_id")))
    return lags.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.min("lag").cast("int").alias("min_lag"),
        F.max("lag").cast("int").alias("max_lag"),
        F.avg("lag").alias("avg_lag"),
        F.count(F.when(F.col("lag") > F.col("_min") + late_days, 1)).alias("n_late"),
    )


def _known_at(envelopes: DataFrame, a, b) -> DataFrame:
    """Every observation known by run date ``b``, with its silver value then and at the earlier ``a``.

    ``old_value`` is null for observations not yet known at ``a``. The runs up to ``a`` and those after
    it give one pick each, so the landings are read once and a map task sends at most two points of an
    observation on.
    """
    points = flatten_points(envelopes.where(F.col("run_date") <= _date(b)))
    valid = points.where(F.col("obs_date").isNotNull() & F.col("value").isNotNull())
    picks = pick_per_key(valid.withColumn("_late", F.col("run_date") > _date(a)), [*KEY, "_late"], silver_preference())
    values = picks.groupBy(*KEY).agg(
        F.max(F.when(~F.col("_late"), F.col("value"))).alias("old_value"), F.max(F.when(F.col("_late"), F.col("value"))).alias("_revised")
    )
    return values.select(*KEY, "old_value", F.coalesce("_revised", "old_value").alias("new_value"))


def silver_changes_between_runs(envelopes: DataFrame, a, b) -> DataFrame:
    """Observations inserted or revised between silver as of run date ``a`` and as of the later ``b``.

    Later runs never take an observation away. A change of run date or source alone is not a change;
    NaN equals NaN and -0.0 equals 0.0.
    """
    return _known_at(envelopes, a, b).where(~same_value("old_value", "new_value")).select(
        *KEY, F.when(F.col("old_value").isNull(), "insert").otherwise("update").alias("change"), "old_value", "new_value"
    )


def _same_average(a: str, b: str, largest: str):
    # Averages apart by no more than the rounding of a sum are the same.
    near = is_finite(a) & is_finite(b) & (F.abs(F.col(a) - F.col(b)) <= ROUNDING * F.col(largest))
    return same_value(a, b) | F.coalesce(near, F.lit(False))


def gold_changes_between_runs(envelopes: DataFrame, a, b) -> DataFrame:
    """Monthly figures that are new or changed between gold as of run date ``a`` and as of the later ``b``.

    A month changes with its average, its number of observations or its percent change, which may
    also move because the month before it did.
    """
    by_month = Window.partitionBy("series_id").orderBy("month")
    earlier = by_month.rowsBetween(Window.unboundedPreceding, -1)
    months = (
        _known_at(envelopes, a, b)
        .groupBy("series_id", month_key("obs_date").alias("month"))
        .agg(
            ordered_mean("old_value").alias("old_avg"),
            ordered_mean("new_value").alias("new_avg"),
            F.count("old_value").alias("_old_n"),
            F.count("new_value").alias("_new_n"),
            F.max(F.greatest(F.abs("old_value"), F.abs("new_value"))).alias("_largest"),
        )
        .withColumn("_old_prev", F.last("old_avg", ignorenulls=True).over(earlier))
        .withColumn("_new_prev", F.lag("new_avg").over(by_month))
        .withColumn("_prev_largest", F.lag("_largest").over(by_month))
        .withColumn("old_pct", percent_change("old_avg", "_old_prev"))
        .withColumn("new_pct", percent_change("new_avg", "_new_prev"))
    )
    same_avg = _same_average("old_avg", "new_avg", "_largest")
    same_pct = same_value("old_pct", "new_pct") | (same_avg & _same_average("_old_prev", "_new_prev", "_prev_largest"))
    return months.where(~same_avg | ~same_pct | (F.col("_old_n") != F.col("_new_n"))).select(
        "series_id", "month", F.when(F.col("_old_n") == 0, "insert").otherwise("update").alias("change"), "old_avg", "new_avg", "old_pct", "new_pct"
    )


def build_vintages(points: DataFrame) -> DataFrame:
    """Every version of every observation, with the run dates between which it was current.

    The largest value that a run holds for a date counts. A version begins where that value differs from
    the one of the run before, so runs that repeat a value or lack the date begin none, and a value that
    returns is a new version. ``valid_to`` is the first run date of the next version, null for the last.
    The points are shuffled once, by observation, which all steps share.
    """
    valid = points.where(F.col("obs_date").isNotNull() & F.col("value").isNotNull()).select(*KEY, "run_date", "value")
    by_run = valid.repartition(*KEY).groupBy(*KEY, "run_date").agg(F.max("value").alias("value"))
    in_order = Window.partitionBy(*KEY).orderBy("run_date")
    begins = by_run.withColumn("_before", F.lag("value").over(in_order)).where(~same_value("value", "_before"))
    return begins.select(
        *KEY,
        F.col("run_date").alias("valid_from"),
        F.lead("run_date").over(in_order).alias("valid_to"),
        F.row_number().over(in_order).cast("long").alias("version"),
        "value",
    )


def current_at(versions: DataFrame, as_of) -> DataFrame:
    """``series_id, obs_date, value`` of every observation as it was known at run date ``as_of``."""
    day = _date(as_of)
    return versions.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))).select(*KEY, "value")


def from_several_sources(envelopes: DataFrame) -> DataFrame:
    """The envelopes of those series and run dates that more than one source answered; no others can disagree."""
    answered = envelopes.select(F.col("series_id").alias("_series"), F.col("run_date").alias("_run"), "source").distinct()
    several = answered.groupBy("_series", "_run").agg(F.count("source").alias("_n")).where("_n >= 2")
    return envelopes.join(several, F.col("series_id").eqNullSafe(F.col("_series")) & F.col("run_date").eqNullSafe(F.col("_run")), "left_semi")


def source_disagreements(points: DataFrame) -> DataFrame:
    """Observations for which different sources answered different values in the same run.

    The sources and values of one observation and run are gathered as two small sets, so each point is shuffled once.
    """
    valid = points.where(F.col("obs_date").isNotNull() & F.col("value").isNotNull())
    out = valid.groupBy("series_id", "obs_date", "run_date").agg(
        F.size(F.collect_set("source")).cast("long").alias("n_sources"),
        F.size(F.collect_set(_normalized("value"))).cast("long").alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return out.where((F.col("n_sources") >= 2) & (F.col("n_values") >= 2))


# Expected results in DuckDB SQL over the landed tables, used to test the operators above.


def _before(sql: str, day: str) -> str:
    return sql.replace("FROM bronze_envelopes", f"FROM (SELECT * FROM bronze_envelopes WHERE run_date <= DATE '{day}')")


AS_OF_VALUES_SQL = _before(SILVER_SQL, "2020-12-31")

FIRST_RELEASE_VALUES_SQL = f"""
SELECT series_id, obs_date, value, source, run_date AS first_run_date FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id, obs_date ORDER BY run_date ASC, value DESC, source ASC) AS rn
  FROM ({VALID_POINTS_SQL})
) WHERE rn = 1
"""

REVISION_AUDIT_SQL = f"""
WITH v AS ({VALID_POINTS_SQL}),
c AS (SELECT series_id, obs_date, count(DISTINCT run_date) AS n_runs,
             count(DISTINCT CASE WHEN value = 0 THEN 0.0 WHEN isnan(value) THEN 'NaN'::DOUBLE ELSE value END) AS n_values
      FROM v GROUP BY ALL),
f AS ({FIRST_RELEASE_VALUES_SQL}),
s AS ({SILVER_SQL})
SELECT c.series_id, c.obs_date, c.n_runs, c.n_values, f.first_run_date, f.value AS first_value,
       s.run_date AS final_run_date, s.value AS final_value
FROM c JOIN f USING (series_id, obs_date) JOIN s USING (series_id, obs_date)
WHERE c.n_values >= 2
"""

RELEASE_REVISION_STATS_SQL = f"""
WITH f AS ({FIRST_RELEASE_VALUES_SQL}), s AS ({SILVER_SQL}),
j AS (SELECT s.series_id, f.value AS a, s.value AS b,
             NOT ((isnan(f.value) AND isnan(s.value)) OR f.value = s.value) AS revised
      FROM s JOIN f USING (series_id, obs_date))
SELECT series_id, count(*) AS n_obs, count(*) FILTER (WHERE revised) AS n_revised,
       avg(abs(b - a)) FILTER (WHERE revised AND isfinite(a) AND isfinite(b)) AS mean_abs_revision,
       max(abs(b - a)) FILTER (WHERE revised AND isfinite(a) AND isfinite(b)) AS max_abs_revision
FROM j GROUP BY series_id
"""

PUBLICATION_LAG_SQL = f"""
WITH k AS (SELECT series_id, obs_date, date_diff('day', obs_date, min(run_date)) AS lag
           FROM ({VALID_POINTS_SQL}) GROUP BY series_id, obs_date),
m AS (SELECT series_id, min(lag) AS lo FROM k GROUP BY series_id)
SELECT k.series_id, count(*) AS n_obs, CAST(min(lag) AS INTEGER) AS min_lag, CAST(max(lag) AS INTEGER) AS max_lag,
       avg(lag) AS avg_lag, count(*) FILTER (WHERE lag > m.lo + 7) AS n_late
FROM k JOIN m ON k.series_id = m.series_id GROUP BY k.series_id
"""

SILVER_CHANGES_BETWEEN_RUNS_SQL = f"""
WITH a AS ({_before(SILVER_SQL, "2020-06-30")}), b AS ({_before(SILVER_SQL, "2020-12-31")})
SELECT coalesce(a.series_id, b.series_id) AS series_id, coalesce(a.obs_date, b.obs_date) AS obs_date,
       CASE WHEN a.series_id IS NULL THEN 'insert' WHEN b.series_id IS NULL THEN 'delete' ELSE 'update' END AS change,
       a.value AS old_value, b.value AS new_value
FROM a FULL JOIN b ON a.series_id = b.series_id AND a.obs_date = b.obs_date
WHERE a.series_id IS NULL OR b.series_id IS NULL
   OR NOT ((isnan(a.value) AND isnan(b.value)) OR a.value = b.value)
"""

GOLD_CHANGES_BETWEEN_RUNS_SQL = f"""
WITH a AS ({_before(GOLD_SQL, "2020-06-30")}), b AS ({_before(GOLD_SQL, "2020-12-31")}),
j AS (SELECT coalesce(a.series_id, b.series_id) AS series_id, coalesce(a.month, b.month) AS month,
             CASE WHEN a.series_id IS NULL THEN 'insert' WHEN b.series_id IS NULL THEN 'delete' ELSE 'update' END AS change,
             a.avg_value AS old_avg, b.avg_value AS new_avg, a.pct_change AS old_pct, b.pct_change AS new_pct,
             a.n_obs IS DISTINCT FROM b.n_obs AS other_n,
             a.avg_value IS NOT DISTINCT FROM b.avg_value
               OR coalesce(isfinite(a.avg_value) AND isfinite(b.avg_value) AND abs(a.avg_value - b.avg_value)
                           <= 1e-9 * greatest(abs(a.min_value), abs(a.max_value), abs(b.min_value), abs(b.max_value)), false) AS same_avg,
             a.prev_avg_value IS NOT DISTINCT FROM b.prev_avg_value
               OR coalesce(isfinite(a.prev_avg_value) AND isfinite(b.prev_avg_value)
                           AND abs(a.prev_avg_value - b.prev_avg_value) <= 1e-9 * abs(b.prev_avg_value), false) AS same_prev
      FROM a FULL JOIN b ON a.series_id = b.series_id AND a.month = b.month)
SELECT series_id, month, change, old_avg, new_avg, old_pct, new_pct FROM j
WHERE other_n OR NOT same_avg OR NOT ((same_avg AND same_prev) OR old_pct IS NOT DISTINCT FROM new_pct)
"""

SOURCE_DISAGREEMENTS_SQL = f"""
SELECT series_id, obs_date, run_date, count(DISTINCT source) AS n_sources,
       count(DISTINCT CASE WHEN value = 0 THEN 0.0 ELSE value END) AS n_values, min(value) AS min_value,
       max(value) AS max_value
FROM ({VALID_POINTS_SQL}) GROUP BY ALL
HAVING count(DISTINCT source) >= 2 AND count(DISTINCT CASE WHEN value = 0 THEN 0.0 ELSE value END) >= 2
"""

BUILD_VINTAGES_SQL = f"""
WITH r AS (SELECT series_id, obs_date, run_date, max(value) AS value FROM ({VALID_POINTS_SQL}) GROUP BY ALL),
b AS (SELECT *, lag(value) OVER w AS before FROM r WINDOW w AS (PARTITION BY series_id, obs_date ORDER BY run_date))
SELECT series_id, obs_date, run_date AS valid_from, lead(run_date) OVER w AS valid_to, row_number() OVER w AS version, value
FROM b WHERE before IS DISTINCT FROM value
WINDOW w AS (PARTITION BY series_id, obs_date ORDER BY run_date)
"""
