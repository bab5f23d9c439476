import random
import re

import pandas as pd

from seriesforge.llm import quality_rules, quality_stats
from tests.llm.rows import documents

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    words = WORDS.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = text.split("\n")
    repeated = sum(bool(WORDS.search(line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)


def test_statistics_match_brute_force():
    rng = random.Random(4)
    odd = ["", " ", "\n\n", "a\n \na\na \n", "é ö x\x85y", "#*$ %&|<>", "a a a a", "a b c a b c a b", "x" * 100_000]
    drawn = ["".join(rng.choice(["a", "b", "c", " ", " ", "\n", "\t", "é", "#"]) for _ in range(rng.randrange(200))) for _ in range(200)]
    for text in odd + drawn:
        assert quality_stats.text_stats(text)[:5] == brute_force(text), repr(text)
    assert quality_stats.text_stats(None) == quality_stats.text_stats("")


def good(rng):
    return " ".join(f"word{rng.randrange(5000)}" + "." * (i % 9 == 8) for i in range(120))


def test_learned_list_rejects_bad_documents_and_keeps_good_ones(spark):
    rng = random.Random(5)
    texts = [good(rng) if i % 3 else " ".join(w + "###" for w in good(rng).split()) for i in range(600)]
    docs = documents(spark, [*texts, None, "", "too short"]).selectExpr("*", "lang as s", "lang as quality", "lang as row")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(300)] + [(None, 0, 0), (5, None, 0), (3, 0, 0)], "doc_id long, quality int, toxic int")
    kept = quality_rules.drop_low_quality(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(600) if i % 3}


def test_without_labels_only_the_floors_apply(spark):
    rng = random.Random(6)
    docs = documents(spark, [good(rng), "short", "same words again " * 60])
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r.doc_id for r in quality_rules.drop_low_quality(docs, none).collect()] == [0]
    assert quality_rules.drop_low_quality(documents(spark, []), none).count() == 0


def test_rules_are_pruned_to_conditions_that_hold():
    rng = random.Random(7)
    table = pd.DataFrame({f: [rng.random() for _ in range(3000)] for f in quality_rules.RATIOS})
    bad = (table["word_length"] > 0.8).to_numpy()
    rules = quality_rules.learn_rules(table, bad)
    caught = pd.concat([pd.Series(quality_rules._covered(r, table)) for r in rules], axis=1).any(axis=1)
    assert (caught[bad]).mean() > 0.95 and (caught[~bad]).mean() < 0.01
