import random

import pytest
from pyspark.sql import functions as F

from seriesforge.llm import toxicity
from tests.llm.rows import documents

# Made up for this test: harmless words that stand for insults.
INSULTS = ["blorp", "snerk", "fnord", "gribble"]


def text(rng, toxic):
    words = [f"w{rng.randrange(800)}" for _ in range(rng.randrange(30, 200))]
    for _ in range(4 * toxic):
        words[rng.randrange(len(words))] = "you " + rng.choice(INSULTS)
    return " ".join(words)


def test_held_out_documents_are_scored_right(spark):
    rng = random.Random(14)
    toxic = [int(rng.random() < 0.2) for _ in range(900)]
    docs = documents(spark, [*(text(rng, t) for t in toxic), None, "", "x " * 50_000]).selectExpr("*", "lang as score", "lang as features")
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic[:600])] + [(None, 1), (3, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_documents(docs, labels).collect()}
    assert len(scores) == 903 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == bool(toxic[i]) for i in range(600, 900)) > 290
    assert max(scores[i] for i in (900, 901, 902)) < 0.5


def test_disguised_words_count(spark):
    lexicon = {"blorp": 2.0}
    plain, hidden, clean = (toxicity.features(t, lexicon) for t in ("you blorp", "you bl0rp!", "you there"))
    assert plain[0] == hidden[0] == 0.5 and clean[0] == 0
    assert toxicity.features(None, lexicon) == toxicity.features("", lexicon) == [0.0] * len(plain)


@pytest.mark.parametrize("labels,score", [([], 0.0), ([(0, 1)], 1.0), ([(0, 0)], 0.0)])
def test_one_sided_labels_give_their_share(spark, labels, score):
    table = spark.createDataFrame(labels, "doc_id long, toxic int")
    assert [r.score for r in toxicity.score_documents(documents(spark, ["a", None]), table).collect()] == [score] * 2
    assert toxicity.score_documents(documents(spark, []), table).count() == 0
