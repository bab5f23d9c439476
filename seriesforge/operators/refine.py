"""Bronze to silver: unnest landed envelopes, type the points, validate and deduplicate them.

Every ingest run re-fetches a trailing window, so one observation is landed many times, and later
runs may carry a revision. Silver keeps one clean observation per (series_id, obs_date): the point
from the latest run date, then the largest value (NaN counts as largest), then the smallest source.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesforge.functions.parsing import parse_obs_date, parse_value

KEY = ["series_id", "obs_date"]
POINT_COLUMNS = ["series_id", "source", "obs_date", "value", "run_date"]

# Preference among the valid points of one key: latest run, largest value (Spark orders NaN above
# every number), smallest source.
def silver_preference() -> list:
    """Sort order whose first row is the silver point of a key."""
    return [F.col("run_date").desc(), F.col("value").desc(), F.col("source").asc()]


def explode_points(bronze: DataFrame, *carry: str, position: bool = False) -> DataFrame:
    """One row per element of each ``points`` array; null or empty arrays give no rows.

    ``carry`` names the envelope columns to keep next to the raw ``date_text`` and ``value_text``.
    With ``position`` the 1-based index of the element in its array is added as ``position``.
    """
    cols = list(carry) or ["series_id", "source", "run_date"]
    if position:
        exploded = bronze.select(*cols, F.posexplode("points").alias("position", "point"))
        exploded = exploded.withColumn("position", F.col("position") + 1)
        extra = ["position"]
    else:
        exploded = bronze.select(*cols, F.explode("points").alias("point"))
        extra = []
    return exploded.select(
        *cols,
        *extra,
        F.col("point.date_text").alias("date_text"),
        F.col("point.value_text").alias("value_text"),
    )


def flatten_points(bronze: DataFrame) -> DataFrame:
    """Every landed point as a typed row, before validation or deduplication.

    Unparsable dates and values are null; nothing is dropped, so the row count is the number of
    array elements in the input.
    """
    return _typed(explode_points(bronze))


def _typed(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("series_id").cast("string").alias("series_id"),
        "source",
        parse_obs_date("date_text").alias("obs_date"),
        parse_value("value_text").alias("value"),
        "run_date",
    )


def valid_points(bronze: DataFrame) -> DataFrame:
    """Typed points whose date and value both parsed. Validation comes before deduplication, so an
    empty copy of a point can never displace a valid one."""
    return flatten_points(bronze).where(F.col("obs_date").isNotNull() & F.col("value").isNotNull())


def pick_per_key(points: DataFrame, key, order) -> DataFrame:
    """First row of each key group under ``order``.

    Planned as a row-number window restricted to rank 1, which Spark turns into a partial
    per-partition top-1 before the shuffle and a final top-1 after it. A hot key therefore sends at
    most one row per input partition across the network.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return points.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def clean_observations(points: DataFrame, keep: str = "latest") -> DataFrame:
    """Silver from typed points: drop invalid points, then keep one row per series and date.

    ``keep='latest'`` applies the silver preference (latest run, largest value, smallest source).
    ``keep='any'`` keeps an arbitrary whole point per key, which is cheaper: it is a hash
    deduplication with no ordering.
    """
    valid = points.where(F.col("obs_date").isNotNull() & F.col("value").isNotNull())
    if keep == "latest":
        return pick_per_key(valid, KEY, silver_preference()).select(*POINT_COLUMNS)
    if keep == "any":
        return valid.dropDuplicates(KEY).select(*POINT_COLUMNS)
    raise ValueError(f"keep must be 'latest' or 'any', not {keep!r}")


def distinct_points(bronze: DataFrame, run=F.max) -> DataFrame:
    """Every different landed text of a series and source as one typed row, with the latest run that landed it.

    Overlapping windows land the same texts many times. They are grouped first, so that every text is parsed
    once and few rows are shuffled or sorted. ``run=F.min`` keeps the earliest run instead. Landings without a run
    date are rows of their own.
    """
    texts = (
        explode_points(bronze)
        .groupBy("series_id", "source", "date_text", "value_text", F.isnull("run_date").alias("_no_run"))
        .agg(run("run_date").alias("run_date"), F.count(F.lit(1)).alias("_landed"))
    )
    # A condition on grouped texts alone would be moved below the grouping, where it parses every landed point.
    grouped = F.col("_landed") > 0
    return _typed(texts.withColumn("date_text", F.when(grouped, F.col("date_text"))).withColumn("value_text", F.when(grouped, F.col("value_text"))))


def refine_silver(bronze: DataFrame, keep: str = "latest") -> DataFrame:
    """Silver from bronze envelopes: one clean observation per (series_id, obs_date)."""
    return clean_observations(distinct_points(bronze), keep=keep)


def rejected_points(envelopes: DataFrame) -> DataFrame:
    """Quarantine of landed points whose date or value does not parse, with raw text and reason.

    Repeated rows of one fetch count once. ``position`` is the 1-based index of the point in its
    envelope, and ``reason`` is ``bad_date``, ``bad_value`` or ``bad_both``. NaN and Infinity are
    valid values and are not rejected. Only rejected points are shuffled to find the repeats.
    """
    pts = explode_points(envelopes, "fetch_id", "series_id", "run_date", position=True)
    bad_date = parse_obs_date("date_text").isNull()
    bad_value = parse_value("value_text").isNull()
    return pts.where(bad_date | bad_value).select(
        "fetch_id",
        "series_id",
        "run_date",
        F.col("position").cast("int").alias("position"),
        "date_text",
        "value_text",
        F.when(bad_date & bad_value, "bad_both")
        .when(bad_date, "bad_date")
        .otherwise("bad_value")
        .alias("reason"),
    ).dropDuplicates(["fetch_id", "position"])


# Expected results in DuckDB SQL over the landed tables, used to test the operators above.

# Every landed point, typed with the same strict date and value rules.
POINTS_SQL = r"""
SELECT series_id, source,
       CASE WHEN regexp_full_match(p.date_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            AND p.date_text NOT LIKE '%/0000' THEN CAST(try_strptime(p.date_text, '%d/%m/%Y') AS DATE) END AS obs_date,
       CASE WHEN regexp_full_match(p.value_text,
                 '\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?Infinity|NaN)\s*')
            THEN TRY_CAST(trim(p.value_text) AS DOUBLE) END AS value,
       run_date
FROM (SELECT series_id, source, run_date, unnest(points) AS p FROM bronze_envelopes)
"""

VALID_POINTS_SQL = f"SELECT * FROM ({POINTS_SQL}) WHERE obs_date IS NOT NULL AND value IS NOT NULL"

# Silver: one point per series and date, latest run, then largest value, then smallest source.
SILVER_SQL = f"""
SELECT series_id, source, obs_date, value, run_date FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id, obs_date
                               ORDER BY run_date DESC, value DESC, source ASC) AS rn
  FROM ({VALID_POINTS_SQL})
) WHERE rn = 1
"""

REJECTED_POINTS_SQL = r"""
WITH f AS (SELECT DISTINCT ON (fetch_id) * FROM bronze_envelopes),
p AS (SELECT fetch_id, series_id, run_date, CAST(generate_subscripts(points, 1) AS INTEGER) AS position,
             unnest(points) AS pt FROM f),
t AS (SELECT fetch_id, series_id, run_date, position, pt.date_text AS date_text, pt.value_text AS value_text,
             CASE WHEN regexp_full_match(pt.date_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                  AND pt.date_text NOT LIKE '%/0000' THEN try_strptime(pt.date_text, '%d/%m/%Y') END IS NULL AS bad_date,
             CASE WHEN regexp_full_match(pt.value_text,
                       '\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?Infinity|NaN)\s*')
                  THEN TRY_CAST(trim(pt.value_text) AS DOUBLE) END IS NULL AS bad_value
      FROM p)
SELECT fetch_id, series_id, run_date, position, date_text, value_text,
       CASE WHEN bad_date AND bad_value THEN 'bad_both' WHEN bad_date THEN 'bad_date' ELSE 'bad_value' END AS reason
FROM t WHERE bad_date OR bad_value
"""
