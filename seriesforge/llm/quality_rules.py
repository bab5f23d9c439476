"""Quality filtering by a decision list learned from labelled documents.

Sequential covering learns one rule at a time: a conjunction of thresholds on text statistics is
grown on two thirds of the examples until it covers no good document, then pruned from its end on
the rest to the conditions that hold up there. A rule that is precise enough joins the list, the
documents it covers leave the examples, and the search goes on until no such rule is found. The list
becomes one ordered Spark conditional: the first rule that holds rejects a document, and a document
that no rule covers is kept.

Two fixed floors come first: under 50 words, or over half of the words inside repeated three-word
windows. Null and empty texts have no words and so fail the first. Without labelled examples of both
kinds only the floors apply.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesforge.llm.quality_stats import FIELDS, stats
from seriesforge.llm.tables import packed, read_table
from seriesforge.plans.workspace import materialize

TRAINING_ROWS = 20_000
MIN_PRECISION = 0.9
MIN_COVERED = 10
THRESHOLDS = 64

RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_words": ("n_capital_words", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "sentence_ends": ("n_stops", "n_words"),
    "word_length": ("word_chars", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


@dataclass(frozen=True)
class Condition:
    """``feature <= bound`` or, if not ``below``, ``feature > bound``."""

    feature: str
    below: bool
    bound: float

    def on(self, table: pd.DataFrame) -> np.ndarray:
        values = table[self.feature].to_numpy()
        return values <= self.bound if self.below else values > self.bound

    def column(self, statistics: Column) -> Column:
        value = ratio(statistics, self.feature)
        return value <= self.bound if self.below else value > self.bound


Rule = tuple[Condition, ...]


def ratio(statistics: Column, feature: str) -> Column:
    over, under = RATIOS[feature]
    return statistics[over] / F.greatest(statistics[under], F.lit(1))


def below_floor(statistics: Column) -> Column:
    """Too short, or mostly repetition."""
    return (statistics["n_words"] < 50) | (100 * statistics["n_repeat_words"] > 50 * statistics["n_words"])


def _covered(rule: Rule, table: pd.DataFrame) -> np.ndarray:
    return reduce(and_, (c.on(table) for c in rule), np.ones(len(table), bool))


def _grow(table: pd.DataFrame, bad: np.ndarray) -> Rule:
    """Add the condition of the highest information gain until only bad documents are covered."""
    rule: Rule = ()
    while (~bad).any() and bad.any():
        share = np.log2(bad.mean())
        best, gain = None, 1e-9
        for feature in RATIOS:
            values = table[feature].to_numpy()
            bounds = np.unique(np.quantile(values, np.linspace(0, 1, THRESHOLDS), method="lower"))[:-1]
            order = np.argsort(values, kind="stable")
            caught = np.r_[0, np.cumsum(bad[order])]
            upto = np.searchsorted(values[order], bounds, "right")
            for below, hits, size in ((True, caught[upto], upto), (False, caught[-1] - caught[upto], len(values) - upto)):
                gains = hits * (np.log2(np.maximum(hits, 1e-9) / np.maximum(size, 1)) - share)
                if len(gains) and gains.max() > gain:
                    gain, best = gains.max(), Condition(feature, below, float(bounds[gains.argmax()]))
        if best is None:
            break
        rule += (best,)
        inside = best.on(table)
        table, bad = table[inside], bad[inside]
    return rule


def _prune(rule: Rule, table: pd.DataFrame, bad: np.ndarray) -> tuple[Rule, float, int]:
    """The leading conditions with the best balance of bad over good documents, their precision and reach."""
    best: tuple = (-2.0, (), 0.0, 0)
    for length in range(len(rule), 0, -1):
        inside = _covered(rule[:length], table)
        hits, size = int(bad[inside].sum()), int(inside.sum())
        worth = (2 * hits - size) / max(size, 1)
        if size and worth >= best[0]:
            best = (worth, rule[:length], hits / size, size)
    return best[1:]


def learn_rules(examples: pd.DataFrame, bad: np.ndarray, min_precision: float = MIN_PRECISION) -> list[Rule]:
    """An ordered list of rules that reject documents; ``examples`` has one column per entry of ``RATIOS``."""
    rules: list[Rule] = []
    third = np.arange(len(examples)) % 3 == 2
    while True:
        rule, precision, size = _prune(_grow(examples[~third], bad[~third]), examples[third], bad[third])
        if not rule or precision < min_precision or size < MIN_COVERED:
            return rules
        rules.append(rule)
        left = ~_covered(rule, examples)
        examples, bad, third = examples[left], bad[left], third[left]


def rejects(rules: list[Rule], statistics: Column) -> Column:
    """The decision list as one Spark conditional: true where the first rule that holds rejects."""
    listed = F.when(below_floor(statistics), True)
    for rule in rules:
        listed = listed.when(reduce(and_, (c.column(statistics) for c in rule)), True)
    return listed.otherwise(False)


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> list[Rule]:
    """Learn rules from at most ``rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). The chosen labels are at most ``rows``
    pairs of numbers, so they are sent to every executor rather than shuffling the texts.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    # Stored first, as the filter on the statistics would else be moved below the join and measure every document.
    examples = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "quality_examples")
    measured = examples.select("doc_id", "quality", stats(F.col("text")).alias("s"))
    table = (
        measured.where(~below_floor(F.col("s")))
        .groupBy("doc_id", "quality")
        .agg(*(F.max(ratio(F.col("s"), f)).alias(f) for f in RATIOS))
        .toPandas()
    )
    table = table.iloc[np.argsort(pd.util.hash_array(table["doc_id"].to_numpy(np.int64)), kind="stable")]
    return learn_rules(table[list(RATIOS)], table["quality"].to_numpy() == 0)


def drop_low_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """The documents that pass the floors and the learned list, with all their columns."""
    rules = train(docs, labels, training_rows)
    measured = packed(docs, s=stats(docs["text"]))
    return measured.where(~rejects(rules, F.col("s"))).select("row.*")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's statistics, whether it fails the floors, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    rules = train(docs, read_table(spark, data_dir, "labels"))
    s = F.col("s")
    shown = ("n_words", *(f for f in FIELDS if f in ("word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")))
    return docs.select("doc_id", stats(docs["text"]).alias("s")).select(
        "doc_id", *(s[f].alias(f) for f in shown), below_floor(s).alias("base_failed"), (~rejects(rules, s)).alias("kept")
    )
