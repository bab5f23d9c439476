import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesforge.llm import gray_index, simhash
from seriesforge.llm.components import connected_components
from tests.llm.rows import documents


def classes(keys, linked):
    """Smallest reachable index of each key by plain search."""
    label = list(range(len(keys)))
    changed = True
    while changed:
        changed = False
        for i in range(len(keys)):
            for j in range(i):
                if label[i] != label[j] and linked(keys[i], keys[j]):
                    low, high = sorted((label[i], label[j]))
                    label = [low if x == high else x for x in label]
                    changed = True
    return label


def clustered_prints(n, seed):
    rng = random.Random(seed)
    prints = {0, 2**64 - 1}
    while len(prints) < n:
        base = rng.choice(sorted(prints)) if rng.random() < 0.7 else rng.getrandbits(64)
        for _ in range(rng.randrange(6)):
            base ^= 1 << rng.randrange(64)
        prints.add(base)
    return sorted(prints)


def test_index_finds_every_near_pair_and_no_other():
    prints = np.array(clustered_prints(600, 1), np.uint64)
    groups = prints % np.uint64(3)
    order = np.lexsort((gray_index.gray_rank(prints), groups))
    prints, groups = prints[order], groups[order]
    found = {(int(i), int(j)) for a, b in gray_index.GrayIndex(prints, groups).pairs(3) for i, j in zip(a, b)}
    expected = {
        (i, j)
        for j in range(len(prints))
        for i in range(j)
        if groups[i] == groups[j] and int(prints[i] ^ prints[j]).bit_count() <= 3
    }
    assert found == expected and expected


@pytest.mark.parametrize("run_rows", [5, 50_000])
def test_links_connect_what_all_near_pairs_connect(spark, run_rows):
    prints = clustered_prints(250, 2)
    table = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in prints], "print long")
    found = {r.node: r.component for r in connected_components(simhash.links(table, 3, run_rows)).collect()}
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    labels = classes(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    groups = {}
    for p, label in zip(signed, labels):
        groups.setdefault(label, []).append(p)
    assert {p: found.get(p, p) for p in signed} == {p: min(g) for g in groups.values() for p in g}


def test_fingerprint_matches_spark_hash_votes(spark):
    text = "One two THREE four five two three four É"
    words = text.lower().replace("é", "É").split()
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)]
    hashes = [r[0] % 2**64 for r in spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s")).collect()]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("Two words") == spark.sql("select xxhash64('two words')").first()[0] % 2**64


def test_documents_get_the_smallest_reachable_id(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(500)]
    base = [rng.choice(vocabulary) for _ in range(300)]
    texts = [None, "", "one", "ONE"]
    for _ in range(20):
        changed = list(base)
        changed[rng.randrange(300)] = "x"
        texts.append(" ".join(changed))
    texts += [" ".join(rng.choice(vocabulary) for _ in range(80)) for _ in range(20)] + [(7, texts[9]), (None, "one"), " ".join(base * 100)]
    docs = documents(spark, texts).selectExpr("*", "lang as print", "lang as component_id", "lang as row")
    rows = docs.select("doc_id", "text").collect()
    labels = classes([simhash.fingerprint(r.text) for r in rows], lambda a, b: (a ^ b).bit_count() <= 3)
    smallest = {}
    for r, label in zip(rows, labels):
        smallest[label] = min(smallest.get(label, 10**9), r.doc_id if r.doc_id is not None else 10**9)
    found = simhash.near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in found) == sorted((str(r.doc_id), smallest[x]) for r, x in zip(rows, labels))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(smallest.values()))


def test_unrelated_documents_under_null_and_repeated_ids_all_stay(spark):
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(5_000)}" for _ in range(80)) for _ in range(8)]
    rows = [(None, t) for t in texts[:4]] + [(7, t) for t in texts[4:]]
    kept = simhash.drop_near_duplicates(documents(spark, [*rows, rows[0], rows[5], (9, texts[6])]))
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == sorted((str(i), t) for i, t in rows)


def test_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, [])).count() == 0
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0
