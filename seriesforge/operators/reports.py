"""Reporting queries over silver and gold: history, latest values, largest moves and the KPI
summary behind the dashboard, plus cross-series views.

All of them return lazy DataFrames; nothing is collected to the driver.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesforge.functions.parsing import is_finite
from seriesforge.functions.text import signed_percent, with_decimals
from seriesforge.operators.monthly import GOLD_SQL
from seriesforge.operators.refine import SILVER_SQL, pick_per_key

# Display texts of the KPI cards, in the dashboard's language: the placeholder shown for a series
# without data, and the prefix and joiner of the largest-move highlight.
NO_DATA_TEXT = "sem dado"
MOVE_PREFIX = "Maior variação: "
MOVE_JOINER = "% em "

HISTORY_COLUMNS = ["series_id", "month", "avg_value", "min_value", "max_value", "n_obs", "pct_change"]


def monthly_history(gold: DataFrame, with_count: bool = True) -> DataFrame:
    """Gold statistics and change ordered by series and month (both compared as text)."""
    cols = [c for c in HISTORY_COLUMNS if with_count or c != "n_obs"]
    return gold.select(*cols).orderBy("series_id", "month")


def latest_values(silver: DataFrame) -> DataFrame:
    """Latest observation of every series: its greatest obs_date and the value on that date.

    ``max_by`` keeps a (double, date) buffer, so this is a hash aggregation with a partial step on
    each map task; no join back to silver is needed.
    """
    return silver.groupBy("series_id").agg(
        F.max("obs_date").alias("obs_date"),
        F.max_by("value", "obs_date").alias("value"),
    )


def largest_moves(gold: DataFrame) -> DataFrame:
    """Month of the largest absolute month-over-month change per series, sign kept.

    Null and NaN changes are ignored; an infinite change counts as the largest; ties go to the
    earliest month.
    """
    moves = gold.where(F.col("pct_change").isNotNull() & ~F.isnan("pct_change"))
    top = pick_per_key(moves, ["series_id"], [F.abs("pct_change").desc(), F.col("month").asc()])
    return top.select("series_id", "month", "pct_change")


def kpi_summary(latest: DataFrame, moves: DataFrame, catalog: DataFrame) -> DataFrame:
    """Dashboard headline per listed series.

    Driven by the series catalog: a listed series without data keeps its row with the no-data
    placeholder, a series with data that is not listed is absent. Both lookups are equi-joins on
    the series id; the catalog grows with the data, so no broadcast is forced and adaptive
    execution picks the strategy from runtime sizes.
    """
    joined = (
        catalog.select("series_id", "name", "unit")
        .join(
            latest.select(
                "series_id",
                F.col("obs_date").alias("latest_date"),
                F.col("value").alias("latest_value"),
            ),
            "series_id",
            "left",
        )
        .join(
            moves.select(
                "series_id",
                F.col("month").alias("move_month"),
                F.col("pct_change").alias("move_pct"),
            ),
            "series_id",
            "left",
        )
    )
    has_data = F.col("latest_date").isNotNull()
    number = with_decimals("latest_value", 4)
    return joined.select(
        "series_id",
        "name",
        "unit",
        "latest_date",
        "latest_value",
        "move_month",
        "move_pct",
        F.when(
            has_data,
            F.concat(F.col("name"), F.lit(" ("), F.date_format("latest_date", "yyyy-MM-dd"), F.lit(")")),
        )
        .otherwise(F.col("name"))
        .alias("label"),
        F.when(~has_data, F.lit(NO_DATA_TEXT))
        .when(F.col("unit").isNull(), number)
        .otherwise(F.concat(number, F.lit(" "), F.col("unit")))
        .alias("value_label"),
        F.when(
            has_data & F.col("move_pct").isNotNull(),
            F.concat(
                F.lit(MOVE_PREFIX), signed_percent("move_pct"), F.lit(MOVE_JOINER), F.col("move_month")
            ),
        ).alias("highlight"),
    )


def series_trend(gold: DataFrame, catalog: DataFrame, series_id: str) -> DataFrame:
    """Monthly average and change of one listed series, with its name and unit, by month.

    The filter on the series id is pushed into both scans (and prunes partitions when gold is
    stored partitioned by series). An unlisted series gives no rows.
    """
    g = gold.where(F.col("series_id") == F.lit(series_id))
    c = catalog.where(F.col("series_id") == F.lit(series_id)).select("series_id", "name", "unit")
    return (
        g.join(c, "series_id", "inner")
        .select("name", "unit", "month", "avg_value", "pct_change")
        .orderBy("month")
    )


DETAIL_HEADINGS = {
    "month": "Month",
    "avg_value": "Average",
    "min_value": "Lowest",
    "max_value": "Highest",
    "n_obs": "Days observed",
    "pct_change": "Change on month before, %",
}


def series_detail(gold: DataFrame, series_id: str, labels: dict | None = None) -> DataFrame:
    """Monthly statistics and change of one series with display headings, by month."""
    names = labels or DETAIL_HEADINGS
    g = gold.where(F.col("series_id") == F.lit(series_id)).orderBy("month")
    return g.select(*[F.col(c).alias(n) for c, n in names.items()])


def dimension_coverage(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Series in the catalog or in silver, with whether each is listed and how many silver rows
    it has. Ids compare exactly as text."""
    counts = silver.groupBy("series_id").agg(F.count(F.lit(1)).alias("silver_rows"))
    listed = catalog.select("series_id").distinct().withColumn("listed", F.lit(True))
    both = listed.join(counts, "series_id", "full")
    return both.select(
        "series_id",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        (F.coalesce("silver_rows", F.lit(0)) > 0).alias("has_data"),
        F.coalesce("silver_rows", F.lit(0)).cast("long").alias("silver_rows"),
    )


def top_movers_by_month(gold: DataFrame, k: int = 10) -> DataFrame:
    """For each month, the ``k`` series with the largest absolute change (the top-k report).

    Ranked with a row-number window per month restricted to rank ``k``, which Spark plans as a
    per-partition top-k before the shuffle, so each month moves at most ``k`` rows per map task.
    """
    moves = gold.where(F.col("pct_change").isNotNull() & ~F.isnan("pct_change"))
    w = Window.partitionBy("month").orderBy(F.abs("pct_change").desc(), F.col("series_id").asc())
    ranked = moves.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("month", F.col("rank").cast("int").alias("rank"), "series_id", "pct_change")


# The three headline series of the panel view, as exact id text.
PANEL_SERIES = ("21", "0189", "189")


def monthly_panel(gold: DataFrame, series_ids=PANEL_SERIES) -> DataFrame:
    """Monthly averages of a few headline series side by side, one column per series.

    A pivot over a fixed list of values: the filter is pushed to the scan and the pivot is a single
    aggregation keyed by month.
    """
    ids = list(series_ids)
    g = gold.where(F.col("series_id").isin(ids))
    wide = g.groupBy("month").pivot("series_id", ids).agg(F.first("avg_value"))
    return wide.select("month", *[F.col(f"`{s}`").alias(f"avg_{s}") for s in ids]).orderBy("month")


def stale_series(silver: DataFrame, envelopes: DataFrame, threshold_days: int = 60) -> DataFrame:
    """Series whose latest observation is more than ``threshold_days`` before the latest run.

    The reference date is the greatest run date in the whole landed log, computed as a scalar
    subquery from the per-series last runs.
    """
    runs = envelopes.groupBy("series_id").agg(F.max("run_date").alias("last_run_date"))
    ref_date = runs.agg(F.max("last_run_date")).scalar()
    last = silver.groupBy("series_id").agg(F.max("obs_date").alias("last_obs_date"))
    stale = last.withColumn("days_stale", F.datediff(ref_date, F.col("last_obs_date")).cast("int"))
    return (
        stale.where(F.col("days_stale") > threshold_days)
        .join(runs, "series_id", "left")
        .select("series_id", "last_obs_date", "days_stale", "last_run_date")
    )


def finite_changes(gold: DataFrame) -> DataFrame:
    """Gold rows whose month-over-month change is a finite number."""
    return gold.where(F.col("pct_change").isNotNull() & is_finite("pct_change"))


# Expected results in DuckDB SQL over the landed tables, used to test the operators above.

MONTHLY_HISTORY_SQL = f"""
SELECT series_id, month, avg_value, min_value, max_value, n_obs, pct_change
FROM ({GOLD_SQL}) ORDER BY series_id, month
"""

KPI_SUMMARY_SQL = f"""
WITH l AS (
  SELECT series_id, max(obs_date) AS obs_date, arg_max(value, obs_date) AS value FROM ({SILVER_SQL}) GROUP BY series_id
), m AS (
  SELECT series_id, unnest(first({{'month': month, 'pct_change': pct_change}} ORDER BY abs(pct_change) DESC, month))
  FROM ({GOLD_SQL}) WHERE pct_change = pct_change AND NOT isnan(pct_change) GROUP BY series_id
)
SELECT c.series_id, c.name, c.unit, l.obs_date AS latest_date, l.value AS latest_value,
       m.month AS move_month, m.pct_change AS move_pct,
       CASE WHEN l.obs_date IS NOT NULL THEN c.name || ' (' || strftime(l.obs_date, '%Y-%m-%d') || ')'
            ELSE c.name END AS label,
       CASE WHEN l.obs_date IS NULL THEN 'sem dado'
            WHEN c.unit IS NULL THEN printf('%.4f', l.value)
            ELSE printf('%.4f', l.value) || ' ' || c.unit END AS value_label,
       CASE WHEN l.obs_date IS NOT NULL AND m.pct_change IS NOT NULL
            THEN 'Maior variação: ' || printf('%+.2f', m.pct_change) || '% em ' || m.month END AS highlight
FROM series_catalog c LEFT JOIN l ON c.series_id = l.series_id LEFT JOIN m ON c.series_id = m.series_id
"""

SERIES_TREND_SQL = f"""
SELECT c.name, c.unit, g.month, g.avg_value, g.pct_change
FROM ({GOLD_SQL}) g JOIN series_catalog c ON g.series_id = c.series_id
WHERE g.series_id = '21' ORDER BY g.month
"""

DIMENSION_COVERAGE_SQL = f"""
WITH s AS (SELECT series_id, count(*) AS n FROM ({SILVER_SQL}) GROUP BY series_id),
ids AS (SELECT series_id FROM series_catalog UNION SELECT series_id FROM s)
SELECT ids.series_id, ids.series_id IN (SELECT series_id FROM series_catalog) AS listed,
       coalesce(s.n, 0) > 0 AS has_data, coalesce(s.n, 0) AS silver_rows
FROM ids LEFT JOIN s ON ids.series_id = s.series_id
"""

TOP_MOVERS_BY_MONTH_SQL = f"""
SELECT month, CAST(rnk AS INTEGER) AS rank, series_id, pct_change FROM (
  SELECT month, series_id, pct_change,
         row_number() OVER (PARTITION BY month ORDER BY abs(pct_change) DESC, series_id ASC) AS rnk
  FROM ({GOLD_SQL}) WHERE pct_change IS NOT NULL AND NOT isnan(pct_change)
) WHERE rnk <= 10
"""

MONTHLY_PANEL_SQL = f"""
WITH g AS ({GOLD_SQL})
SELECT month,
       max(CASE WHEN series_id = '21' THEN avg_value END) AS avg_21,
       max(CASE WHEN series_id = '0189' THEN avg_value END) AS avg_0189,
       max(CASE WHEN series_id = '189' THEN avg_value END) AS avg_189
FROM g WHERE series_id IN ('21', '0189', '189') GROUP BY month ORDER BY month
"""

STALE_SERIES_SQL = f"""
WITH s AS (SELECT series_id, max(obs_date) AS last_obs_date FROM ({SILVER_SQL}) GROUP BY series_id),
r AS (SELECT series_id, max(run_date) AS last_run_date FROM bronze_envelopes GROUP BY series_id)
SELECT s.series_id, s.last_obs_date,
       CAST(date_diff('day', s.last_obs_date, (SELECT max(run_date) FROM bronze_envelopes)) AS INTEGER) AS days_stale,
       r.last_run_date
FROM s LEFT JOIN r ON s.series_id = r.series_id
WHERE date_diff('day', s.last_obs_date, (SELECT max(run_date) FROM bronze_envelopes)) > 60
"""
