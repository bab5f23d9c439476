"""Reading corpus tables and choosing single rows from groups of equal ones."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def packed(docs: DataFrame, **keys: Column) -> DataFrame:
    """Each row as one struct ``row`` beside named ``keys``, so no column name can clash."""
    return docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"), *(k.alias(n) for n, k in keys.items()))


def first_of_equal(rows: DataFrame, *keys: str) -> DataFrame:
    """One of the packed rows that agree on ``keys``, the same one in every run."""
    order = Window.partitionBy(*keys).orderBy(F.xxhash64("row"))
    return rows.withColumn("_n", F.row_number().over(order)).where("_n = 1").select("row.*")


def small_side(df: DataFrame, rows: int = 2_000_000) -> DataFrame:
    """Mark a narrow table for broadcasting if it has at most ``rows`` rows; a larger one is left to a shuffle join."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def paired_runs(rows: DataFrame, group: list[str], order: str, run_rows: int) -> DataFrame:
    """Add ``task`` so that any two rows of a group share a task and no task has more than two runs.

    A group is cut into runs of ``run_rows`` rows in the given order, and every two runs meet.
    """
    within = Window.partitionBy(*group)
    return (
        rows.withColumn("_run", F.floor((F.row_number().over(within.orderBy(order)) - 1) / run_rows))
        .withColumn("_last", F.floor((F.count("*").over(within) - 1) / run_rows))
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), "_last")))
        .withColumn("task", F.xxhash64(*group, F.least("_run", "_other"), F.greatest("_run", "_other")))
        .drop("_run", "_last", "_other")
    )


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Rearrange batches sorted by ``key`` so that no group of equal keys is cut between two."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy()
        last = int((keys == keys[-1]).argmax())
        if last or (held and held[-1][key].iat[-1] != keys[-1]):
            yield pd.concat([*held, batch.iloc[:last]], ignore_index=True)
            held = []
        held.append(batch.iloc[last:])
    if held:
        yield pd.concat(held, ignore_index=True)
