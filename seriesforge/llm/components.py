"""Connected components of a graph held in a DataFrame.

Alternates two rewirings: every node ties its larger neighbours to the smallest node it knows, then
its smaller neighbours and itself to the smallest of them. Both keep components whole, and the edges
shrink towards stars around each component's smallest node in a number of passes that grows with the
logarithm of the graph. Each pass is written to the shared folder, which keeps plans short and lets a
lost executor's work be read again instead of recomputed. Only two numbers per pass reach the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesforge.plans.workspace import materialize


def _smallest(edges: DataFrame) -> DataFrame:
    """``edges (u, v)`` with ``m``, the smallest of ``u`` and its neighbours."""
    nearest = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(nearest, "u").withColumn("m", F.least("u", "m"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    return _smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    tied = _smallest(edges)
    return tied.select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("e")).select("e.*")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (u, v)``; a component is named by its smallest node."""

    def stored(e: DataFrame):
        e = materialize(e.where("u <> v").distinct(), "components")
        return e, e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    edges, before = stored(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")))
    while True:
        edges, now = stored(_small_star(_large_star(edges)))
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
