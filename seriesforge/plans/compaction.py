"""Splits the raw layer into the fetches that silver still needs and those that can be archived.

Runs fetch overlapping windows, so most landed points have been replaced by a later run. Each silver row is
traced to the one fetch that supplies it, by the choice that makes silver and, between fetches that hold the
same point, the last one landed. Fetches that supply none move to the archive.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesforge import schemas
from seriesforge.operators.refine import SILVER_SQL, VALID_POINTS_SQL, explode_points, refine_silver
from seriesforge.functions.parsing import parse_obs_date, parse_value
from seriesforge.plans.workspace import materialize
from seriesforge.sources.layers import read_layer

LANDING = ["series_id", "run_date", "source"]
# Makes stored envelopes about half as large as the default does.
COMPRESSION = "zstd"


def same(left: DataFrame, right: DataFrame, *keys: str) -> Column:
    return reduce(and_, (left[key].eqNullSafe(right[key]) for key in keys))


def rows_by_fetch(envelopes: DataFrame, silver: DataFrame) -> DataFrame:
    """``fetch_id, series_id, run_date, n_current, shared`` for every fetch, found without looking at any point.

    A silver row names the series, run date and source that it comes from, and mostly one fetch landed these: it
    supplies all their rows. Where several did, ``shared`` is true and ``n_current`` counts the rows of all of them.
    """
    fetches = envelopes.groupBy(*LANDING).agg(F.collect_set("fetch_id").alias("fetches"))
    rows = silver.groupBy(*LANDING).agg(F.count(F.lit(1)).alias("n"))
    n = F.coalesce(rows["n"], F.lit(0))
    shared = ((F.size("fetches") > 1) & (n > 0)).alias("shared")
    return fetches.join(rows, same(fetches, rows, *LANDING), "left").select(
        F.explode("fetches").alias("fetch_id"), fetches["series_id"], fetches["run_date"], n.alias("n_current"), shared
    )


def split_envelopes(envelopes: DataFrame, fetches: DataFrame) -> DataFrame:
    """``envelopes`` with ``_kept`` and ``_shared``, from what :func:`rows_by_fetch` says of their fetches.

    Envelopes meet their fetches by series and month and are not sorted: points take far more room in a shuffle or
    sort than stored, and those of overlapping windows compress well side by side.
    """
    month = F.trunc("run_date", "month").alias("_month")
    ids = {name: F.collect_list(F.when(condition, F.col("fetch_id"))).alias(name) for name, condition in (("_in_use", F.col("n_current") > 0), ("_again", F.col("shared")))}
    lists = fetches.groupBy(F.col("series_id").alias("_series"), month).agg(*ids.values()).hint("shuffle_hash")
    together = envelopes["series_id"].eqNullSafe(lists["_series"]) & F.trunc(envelopes["run_date"], "month").eqNullSafe(lists["_month"])
    shared = F.array_contains("_again", F.col("fetch_id"))
    kept = F.array_contains("_in_use", F.col("fetch_id")) & ~shared
    return envelopes.join(lists, together).select(*envelopes.columns, kept.alias("_kept"), shared.alias("_shared"))


def suppliers(envelopes: DataFrame, silver: DataFrame) -> DataFrame:
    """``fetch_id, n_supplied``: the rows of ``silver`` that each of ``envelopes`` supplies, compared point by point."""
    points = explode_points(envelopes, "fetch_id", "fetched_at", *LANDING)
    typed = points.select("fetch_id", "fetched_at", *LANDING, parse_obs_date("date_text").alias("obs_date"), parse_value("value_text").alias("value"))
    held = silver.join(typed, same(silver, typed, *LANDING, "obs_date", "value"))
    last = held.groupBy(silver["series_id"], silver["obs_date"]).agg(F.max(F.struct("fetched_at", "fetch_id")).alias("last"))
    return last.groupBy("last.fetch_id").agg(F.count(F.lit(1)).alias("n_supplied"))


def require_equal(silver: DataFrame, rebuilt: DataFrame, otherwise: str) -> None:
    """Fail with the message ``otherwise`` unless two silver tables have the same rows."""
    both = silver.union(rebuilt)
    # Each side holds a row once, so any that differs is left with a count of one.
    if both.groupBy(*both.columns).count().where("count <> 2").limit(1).count():
        raise RuntimeError(otherwise)


def compact_bronze(spark: SparkSession, envelopes: DataFrame, root: str) -> DataFrame:
    """Write the envelopes that silver needs to ``root/kept`` and the others to ``root/archived``; return the split.

    Envelopes are stored unchanged, repeated rows included. The job fails if silver from the kept envelopes
    differs from silver over all, so an archive is never trusted unchecked.
    """
    root = root.rstrip("/")
    silver = materialize(refine_silver(envelopes), "silver")
    fetches = materialize(rows_by_fetch(envelopes, silver), "fetches")
    split = materialize(split_envelopes(envelopes, fetches), "split_envelopes", COMPRESSION)
    shared = split.where("_shared").select(*envelopes.columns)
    chosen = materialize(suppliers(shared, silver), "suppliers")
    for name, condition, how in (("kept", "_kept", "left_semi"), ("archived", "not _kept and not _shared", "left_anti")):
        rows = split.where(condition).select(*envelopes.columns).union(shared.join(chosen, "fetch_id", how).select(*envelopes.columns))
        rows.write.mode("overwrite").option("compression", COMPRESSION).parquet(f"{root}/{name}")
    stored = read_layer(spark, f"{root}/kept", schemas.BRONZE_ENVELOPES)
    require_equal(silver, refine_silver(stored), f"silver from {root}/kept differs from silver over all fetches")
    n = F.when(F.col("shared"), F.coalesce("n_supplied", F.lit(0))).otherwise(F.col("n_current")).cast("long")
    used = fetches.join(chosen, "fetch_id", "left").select("fetch_id", "series_id", "run_date", n.alias("n_current"), (n > 0).alias("kept"))
    return materialize(used, "fetches_in_use")


# Expected result in DuckDB SQL over the landed tables, used to test the operators above.

COMPACT_BRONZE_SQL = f"""
WITH f AS (SELECT DISTINCT fetch_id, series_id, run_date, source, fetched_at FROM bronze_envelopes),
p AS ({VALID_POINTS_SQL.replace("SELECT series_id, source,", "SELECT fetch_id, series_id, source,").replace("(SELECT series_id, source, run_date,", "(SELECT fetch_id, series_id, source, run_date,")}),
c AS (SELECT arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id
      FROM ({SILVER_SQL}) s JOIN p USING (series_id, obs_date, run_date, source) JOIN f USING (fetch_id)
      WHERE p.value IS NOT DISTINCT FROM s.value GROUP BY s.series_id, s.obs_date),
n AS (SELECT fetch_id, count(*) AS n_current FROM c GROUP BY ALL)
SELECT fetch_id, series_id, run_date, coalesce(n_current, 0) AS n_current, n_current IS NOT NULL AS kept
FROM f LEFT JOIN n USING (fetch_id)
"""
