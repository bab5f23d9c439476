import hashlib
import random
import re

import pytest

from seriesforge.llm import decontamination
from tests.llm.rows import documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def brute_force(text, items, length):
    """Number of words, words inside shared windows, and items found, trying every window at every place."""
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        size = min(length, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
        for at in range(len(doc) - size + 1):
            if tuple(doc[at : at + size]) in windows:
                hit.update(range(at, at + size))
                found.add(item_id)
    return len(doc), sorted(hit), sorted(i for i in found if i is not None)


def made_up(seed):
    """Texts of few different words, so that they share many short and some long stretches."""
    rng = random.Random(seed)
    some = lambda n, k: " ".join(rng.choice("abcdefghijklmnop"[:k]) for _ in range(n))
    items = [(i, some(rng.randint(10, 40), 16)) for i in range(12)]
    items += [(20, "a b"), (21, "Zebra"), (22, "q r s t u"), (23, ""), (24, None), (25, "x x x x x x x x x x x x"), (26, "é É ß 9"), (3, "z y x w v u t s r q p"), (None, "n1 n2 n3")]
    texts = [some(rng.randint(0, 80), 16) for _ in range(30)]
    for _, item in items[:12]:
        cut = item.split()
        texts += [f"{some(8, 16)} {item.upper()}; {some(5, 16)}", " ".join(cut[:9]), "-".join(cut[-10:]), " ".join(cut[:5] + ["new"] + cut[5:])]
    texts += [None, "", "...", "zebra!", "x " * 9, "x " * 300, "é É ß 9", "É é ß 9", "q r s t", "Q,r;s  t\nu v", "w " * 50_000 + "z y x w v u t s r q p", "n1 n2 n3"]
    return items, texts


@pytest.mark.parametrize("length", [10, 7, 1])
def test_matches_brute_force(spark, length):
    items, texts = made_up(length)
    docs = documents(spark, texts).repartition(5)
    benchmark = spark.createDataFrame([(i, t, "extra") for i, t in items], "item_id long, text string, doc_id string")
    rows = decontamination.contamination(docs, benchmark, length).collect()
    got = {r.doc_id: (r.n_words, [w for s in r.spans for w in range(s.start, s.end)], sorted(r["items"])) for r in rows}
    assert len(rows) == len(texts)
    assert got == {i: brute_force(t, items, length) for i, t in enumerate(texts)}
    kept = decontamination.drop_contaminated(docs, benchmark, length)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in got if not got[i][1])


def test_a_large_benchmark_is_joined_by_a_shuffle(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", 0)
    items, texts = made_up(4)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.contamination(documents(spark, texts), benchmark).collect()
    assert {r.doc_id: sum(s.end - s.start for s in r.spans) for r in rows} == {i: len(brute_force(t, items, 10)[1]) for i, t in enumerate(texts)}


def test_repeated_rows_and_empty_tables(spark):
    shared = "one two three four five six seven eight nine ten"
    docs = documents(spark, [(1, shared), (1, shared), (1, "other"), (None, shared), (None, "other")])
    benchmark = spark.createDataFrame([(5, shared), (5, shared)], "item_id long, text string")
    found = decontamination.contamination(docs, benchmark).collect()
    assert sorted((str(r.doc_id), r.n_words, r["items"]) for r in found) == [("1", 1, []), ("1", 10, [5]), ("None", 1, []), ("None", 10, [5])]
    assert sorted(str(r.doc_id) for r in decontamination.drop_contaminated(docs, benchmark).collect()) == ["1", "None"]
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == 5
    assert decontamination.contamination(docs.limit(0), benchmark).count() == 0


def test_report(spark, tmp_path):
    items, texts = made_up(6)
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = decontamination.contamination_report(spark, str(tmp_path)).collect()
    expected = {}
    for i, text in enumerate(texts):
        n_words, hit, found = brute_force(text, items, 10)
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        expected[i] = (n_words, len(hit), len(found), digest, bool(hit))
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in rows} == expected
