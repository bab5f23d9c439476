"""Takes back faulty ingest runs: their envelopes go to quarantine and silver returns to what the other runs say.

Only observations whose silver row came from a withdrawn run can change, since removing points that had
already lost to another leaves the winner in place. Those are looked up in silver rebuilt from the remaining
envelopes; all other rows are carried over as they are, and the whole is then checked against the rebuilt table.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesforge import schemas
from seriesforge.operators.refine import KEY, SILVER_SQL, refine_silver
from seriesforge.plans.compaction import require_equal
from seriesforge.plans.layers import layer_paths, write_gold
from seriesforge.plans.workspace import materialize
from seriesforge.sources.layers import read_layer, write_layer


def from_runs(source: str, first: dt.date, last: dt.date) -> Column:
    """True for rows of ``source`` landed by a run between the two dates, both included."""
    return F.coalesce((F.col("source") == source) & F.col("run_date").between(first, last), F.lit(False))


def restored_observations(silver: DataFrame, rebuilt: DataFrame, withdrawn: Column) -> DataFrame:
    """One row per silver row of a withdrawn run, with what silver ``rebuilt`` from the other runs says instead.

    ``change`` is ``delete`` without any remaining value, ``update`` when the value differs, else ``same``.
    """
    old = silver.where(withdrawn).select(*KEY, F.col("value").alias("old_value"), F.col("run_date").alias("old_run_date"))
    new = rebuilt.select(
        *KEY, F.col("source").alias("new_source"), F.col("value").alias("new_value"), F.col("run_date").alias("new_run_date")
    )
    change = F.when(F.col("new_run_date").isNull(), "delete").when(F.col("old_value") != F.col("new_value"), "update").otherwise("same")
    return old.join(new, KEY, "left").select(
        *KEY, change.alias("change"), "old_value", "new_value", "old_run_date", "new_run_date", "new_source"
    )


def withdraw_runs(
    spark: SparkSession, envelopes: DataFrame, silver: DataFrame, root: str, source: str, first: dt.date, last: dt.date
) -> DataFrame:
    """Withdraw what ``source`` landed from ``first`` to ``last``; return every observation affected.

    ``silver`` is the stored table over all ``envelopes``. Below ``root`` the job writes the withdrawn envelopes
    unchanged to ``quarantine``, the others to ``bronze``, and the corrected ``silver`` and ``gold``. It fails if
    the corrected silver differs from a rebuild; gold is always built whole from that checked table.
    """
    paths = layer_paths(root)
    withdrawn = from_runs(source, first, last)
    write_layer(envelopes.where(withdrawn), paths["quarantine"], partition_by=())
    write_layer(envelopes.where(~withdrawn), paths["bronze"], partition_by=())
    remaining = read_layer(spark, paths["bronze"], schemas.BRONZE_ENVELOPES)
    rebuilt = materialize(refine_silver(remaining), "silver_without_withdrawn")
    affected = materialize(restored_observations(silver, rebuilt, withdrawn), "withdrawn_observations")
    restored = affected.where("change <> 'delete'").select(
        "series_id", F.col("new_source").alias("source"), "obs_date", F.col("new_value").alias("value"), F.col("new_run_date").alias("run_date")
    )
    write_layer(silver.where(~withdrawn).unionByName(restored), paths["silver"], sort_by=("obs_date",))
    corrected = read_layer(spark, paths["silver"], schemas.SILVER)
    require_equal(corrected, rebuilt.select(*corrected.columns), f"silver in {paths['silver']} differs from a rebuild without the withdrawn runs")
    write_gold(spark, corrected, root)
    return affected.drop("new_source")


# Expected result in DuckDB SQL over the landed tables, for given ``{source}``, ``{first}`` and ``{last}``.

_WITHDRAWN = "source = '{source}' AND run_date BETWEEN DATE '{first}' AND DATE '{last}'"
_REMAINING_SQL = SILVER_SQL.replace("{", "{{").replace("}", "}}").replace(
    "FROM bronze_envelopes", f"FROM bronze_envelopes WHERE NOT ({_WITHDRAWN})"
)
WITHDRAW_RUNS_SQL = f"""
SELECT o.series_id, o.obs_date,
       CASE WHEN n.series_id IS NULL THEN 'delete' WHEN o.value <> n.value THEN 'update' ELSE 'same' END AS change,
       o.value AS old_value, n.value AS new_value, o.run_date AS old_run_date, n.run_date AS new_run_date
FROM (SELECT * FROM ({SILVER_SQL.replace("{", "{{").replace("}", "}}")}) WHERE {_WITHDRAWN}) o
LEFT JOIN ({_REMAINING_SQL}) n USING (series_id, obs_date)
"""
