"""From raw documents to a tokenized training mix.

Every stage takes ``(spark, docs, data_dir)`` and works on all that the one before it kept. Its result
is written to the shared folder and read again, so a lost executor never repeats an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession

from seriesforge.llm import exact_dedup, mixing, pieces, quality_rules, simhash
from seriesforge.llm.tables import read_table
from seriesforge.plans.workspace import materialize


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules learned from the labels."""
    return quality_rules.drop_low_quality(docs, read_table(spark, data_dir, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return exact_dedup.drop_duplicates(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source comes to its target."""
    return mixing.mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The tokens of every document in the mix."""
    return pieces.token_report(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("exact duplicates", keep_distinct),
    ("near duplicates", keep_dissimilar),
    ("source mix", mix),
    ("sentence pieces", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
