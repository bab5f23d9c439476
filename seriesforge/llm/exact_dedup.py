"""Exact deduplication by a tree merge of sorted digest runs.

Every input partition writes one run: its texts' SHA-256 digests in sorted order, each digest once.
Rounds then merge up to ``fan_in`` neighbouring runs at a time until one is left. A round keeps, for
every digest, the identifier that stays and the number of rows so far. Work in a round is spread by
digest *and* run, so a text that makes up a third of the corpus arrives as one entry per run and is
thinned level by level. Text length is compared along with the digest at every level.

Texts are equal when identical; a null text counts as empty. Of equal texts the chosen extreme of
``doc_id`` stays; null ids lose to any other. An empty table gives an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesforge.llm.tables import first_of_equal, packed, read_table
from seriesforge.plans.workspace import materialize

FAN_IN = 64


def _text(docs: DataFrame):
    return F.coalesce(docs["text"], F.lit(""))


def _digest(docs: DataFrame):
    return F.unhex(F.sha2(_text(docs), 256))


def merge_runs(runs: DataFrame, keep: str = "smallest", fan_in: int = FAN_IN) -> DataFrame:
    """Merge runs ``(run, digest, length, keep_id, group_size)`` into one row per distinct text."""
    extreme = {"smallest": F.min, "largest": F.max}[keep]
    left = (runs.agg(F.max("run")).first()[0] or 0) + 1
    while True:
        left = -(-left // fan_in)
        runs = (
            runs.withColumn("run", F.floor(F.col("run") / fan_in))
            .groupBy("run", "digest", "length")
            .agg(extreme("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        )
        if left == 1:
            return runs.drop("run")


def distinct_texts(digests: DataFrame, keep: str = "smallest", fan_in: int = FAN_IN) -> DataFrame:
    """One row per distinct text of ``digests (doc_id, digest, length)``: the id that stays, the group's size."""
    runs = digests.select(
        F.spark_partition_id().alias("run"), "digest", "length", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    return merge_runs(runs, keep, fan_in)


def mark_duplicates(docs: DataFrame, keep: str = "smallest", fan_in: int = FAN_IN) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Where several rows share both text and the id that stays, exactly one of them is ``kept``.
    """
    digests = materialize(
        docs.select("doc_id", _digest(docs).alias("digest"), F.length(_text(docs)).alias("length")).sortWithinPartitions("digest"),
        "exact_dedup",
    )
    texts = distinct_texts(digests, keep, fan_in)
    # Repeats of one (text, id) pair are counted together, then spelled out as one kept row and the rest.
    rows = digests.groupBy("doc_id", "digest", "length").agg(F.count("*").alias("copies")).join(texts, ["digest", "length"])
    return rows.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    ).select("doc_id", "keep_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame, keep: str = "smallest", fan_in: int = FAN_IN) -> DataFrame:
    """The documents that stay, one for each distinct text, with all their columns."""
    digests = materialize(
        docs.select("doc_id", _digest(docs).alias("digest"), F.length(_text(docs)).alias("length")).sortWithinPartitions("digest"),
        "exact_dedup",
    )
    stay = distinct_texts(digests, keep, fan_in).select("digest", "length", F.col("keep_id").alias("stay_id"))
    rows = packed(docs, id=docs["doc_id"], digest=_digest(docs), length=F.length(_text(docs))).alias("r")
    match = (F.col("r.digest") == F.col("s.digest")) & (F.col("r.length") == F.col("s.length")) & F.col("r.id").eqNullSafe(F.col("s.stay_id"))
    return first_of_equal(rows.join(stay.alias("s"), match, "left_semi"), "digest", "length", "id")


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays: the one with the largest id."""
    return mark_duplicates(read_table(spark, data_dir, "documents"), keep="largest")
