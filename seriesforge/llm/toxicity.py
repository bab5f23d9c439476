"""Toxicity scores from gradient-boosted trees over a few dense features.

A bounded sample of labelled training documents gives a lexicon, the words whose presence speaks most
for the label, and then trains the trees. A part of the sample that the trees have not seen calibrates
their output to probabilities by isotonic regression. Every document is scored over its whole text.

Features: how densely and how strongly lexicon words occur, how many are near a second person, and the
rates of capitals, punctuation and words with letters replaced or broken up. Null and empty texts have
all features zero and get the score of such texts. Unless the sample has documents of both labels,
every score is the sample's share of toxic ones, or zero without a sample.
"""

import math
import re

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesforge.llm.tables import read_table
from seriesforge.plans.workspace import materialize

TRAINING_ROWS = 20_000
LEXICON_WORDS = 200
MIN_DOCUMENTS = 8
NEAR = 6
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein tu te toi ton vous votre tú usted".split())
MARKS = ".,;:!?\"'()[]{}*#$%&-_~"
#: Signs that stand in for letters in disguised words.
DISGUISE = str.maketrans("013457@$!|", "oieastasil", "*.-_~#%&")
_MARK = re.compile(r"[^\w\s]")


def plain_words(text: str | None) -> list[str]:
    return [w.strip(MARKS) for w in (text or "").lower().split()]


def features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    text = text or ""
    words = plain_words(text)
    hits, disguised = [], 0
    for at, word in enumerate(words):
        if word in lexicon:
            hits.append((at, lexicon[word]))
        elif not word.isalpha() and (hidden := word.translate(DISGUISE)) != word:
            disguised += 1
            if hidden in lexicon:
                hits.append((at, lexicon[hidden]))
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, at - NEAR) : at + NEAR + 1]) for at, _ in hits)
    n, chars, weight = max(len(words), 1), max(len(text), 1), sum(w for _, w in hits)
    return [
        len(hits) / n,
        weight / n,
        math.log1p(weight),
        float(len({words[at] for at, _ in hits})),
        near / n,
        sum(map(str.isupper, text)) / chars,
        len(_MARK.findall(text)) / chars,
        text.count("!") / n,
        disguised / n,
    ]


def feature_column(text: Column, lexicon: dict[str, float]) -> Column:
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t, lexicon) for t in texts], dtype=object)

    return array_to_vector(of(text))


def learn_lexicon(examples: DataFrame, n_words: int = LEXICON_WORDS) -> dict[str, float]:
    """The words whose share of toxic documents (``toxic`` 1) most exceeds their share of others."""

    @F.pandas_udf("array<string>")
    def distinct_words(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted({w for w in plain_words(t) if w}) for t in texts], dtype=object)

    sizes = examples.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    counted = examples.select("toxic", F.explode(distinct_words(examples["text"])).alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")
    )
    odds = F.log((F.col("bad") + 0.5) / (sizes[0] + 1) / ((F.col("good") + 0.5) / (sizes[1] + 1)))
    best = counted.where(F.col("bad") >= MIN_DOCUMENTS).withColumn("odds", odds).where("odds > 1").orderBy(F.desc(F.col("bad") * F.col("odds")), "word").limit(n_words)
    return {r.word: r.odds for r in best.collect()}


def score_documents(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id`` and ``score`` of all ``docs``, learned from at most ``rows`` of ``labels (doc_id, toxic)``.

    The sample is chosen by a hash of the ids. It is at most ``rows`` pairs of numbers, so it is sent to
    every executor rather than shuffling the texts.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    examples = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity_examples")
    kinds = {r.toxic: r["count"] for r in examples.groupBy("toxic").count().collect()}
    if len(kinds) < 2:
        return docs.select("doc_id", F.lit(float(next(iter(kinds), 0))).alias("score"))
    lexicon = learn_lexicon(examples)
    measured = materialize(examples.select("doc_id", "toxic", feature_column(F.col("text"), lexicon).alias("features")), "toxicity_features").coalesce(4)
    for_calibration = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.2, seed=1).fit(measured.where(~for_calibration))
    raw = vector_to_array("probability")[1]
    unseen = trees.transform(measured.where(for_calibration)).select("toxic", raw.alias("raw"))
    calibrated = IsotonicRegression(labelCol="toxic", featuresCol="raw", predictionCol="score").fit(unseen)
    scored = trees.transform(docs.select("doc_id", feature_column(docs["text"], lexicon).alias("features"))).select("doc_id", raw.alias("raw"))
    return calibrated.transform(scored).select("doc_id", "score")


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's score, whether it was held out from training, and the predicted label."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out)
    scored = score_documents(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
