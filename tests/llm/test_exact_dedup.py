import hashlib
from collections import defaultdict

import pytest

from seriesforge.llm import exact_dedup
from tests.llm.rows import documents

TEXTS = ["a", "b", "a", None, "", "A", "a ", "x" * 50_000, "x" * 50_000, "b", (None, "a"), (2, "a"), (2, "a"), (20, "c")]


@pytest.mark.parametrize("keep,best", [("smallest", min), ("largest", max)])
@pytest.mark.parametrize("fan_in", [2, 64])
def test_marks_match_brute_force(spark, keep, best, fan_in):
    docs = documents(spark, TEXTS).repartition(7)
    rows = docs.collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r.text or ""].append(r.doc_id)
    expected = sorted(
        (str(r.doc_id), best(i for i in groups[r.text or ""] if i is not None), len(groups[r.text or ""]), hashlib.sha256((r.text or "").encode()).hexdigest())
        for r in rows
    )
    marked = exact_dedup.mark_duplicates(docs, keep, fan_in).collect()
    assert sorted((str(r.doc_id), r.keep_id, r.group_size, r.text_sha256) for r in marked) == expected
    kept = [r.text_sha256 for r in marked if r.kept]
    assert len(kept) == len(set(kept)) == len(groups)
    assert all(r.doc_id == r.keep_id for r in marked if r.kept)


def test_dropping_keeps_one_whole_row_of_each_text(spark):
    docs = documents(spark, TEXTS).selectExpr("*", "source as digest", "lang as kept", "lang as row")
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    texts = [r.text or "" for r in kept.collect()]
    assert sorted(texts) == sorted({t[1] if isinstance(t, tuple) else t or "" for t in TEXTS})


def test_empty_table(spark):
    docs = documents(spark, [])
    assert exact_dedup.mark_duplicates(docs).count() == 0
    assert exact_dedup.drop_duplicates(docs).count() == 0
