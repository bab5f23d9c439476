import random
from collections import Counter

import pytest

from seriesforge.llm import spelling
from tests.llm.rows import documents


def near(a, b):
    """Whether one inserted, deleted or replaced character makes two words equal."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(words, min_length=5, min_count=3):
    """Every two words compared."""
    n = {w: c for w, c in Counter(w for w in words if w is not None).items() if len(w) >= min_length and c >= min_count}
    close = {w: [v for v in n if near(w, v)] for w in n}
    best = {w: min(close[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 2 * n[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(close[w]), n.get(form[w])) for w in n}


def made_up(seed, letters="abcé", n_words=600):
    rng = random.Random(seed)
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(4, 6))) for _ in range(n_words)]
    words += ["aaaaa", "aaaaaa", "aaaaaaa", "ÿÿÿÿÿ", "ÿÿÿÿa", "b" * 3000, "b" * 3001, "b" * 2999 + "c", "Éabca"]
    return [w for w in words for _ in range(rng.choice([1, 2, 3, 4, 6, 8, 12, 30, 70]))]


@pytest.mark.parametrize("filter_words", [spelling.FILTER_WORDS, 40])
def test_variants_match_brute_force(spark, monkeypatch, filter_words):
    monkeypatch.setattr(spelling.near_words, "__defaults__", (filter_words,))
    words = [*made_up(2), None, None, None, ""]
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(5)
    rows = spelling.spelling_variants(table).collect()
    expected = brute_force(words)
    assert sum(f is not None for f, *_ in expected.values()) > 50
    assert len(rows) == len(expected)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == expected


def test_words_of_whole_texts(spark):
    docs = documents(spark, ["Wörter, WÖRTER wörter1wörter\nwörtet", "wÖrter x" * 3, None, "", "12 ..."])
    rows = spelling.corpus_variants(docs).collect()
    expected = brute_force("wörter wÖrter wörter wörter wörtet wÖrter xwÖrter xwÖrter x".split())
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == expected
    assert spelling.corpus_variants(docs.limit(0)).count() == 0
