import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from seriesforge.llm import mixing
from tests.llm.rows import documents


def expected_targets(sizes, weights=(1, 2, 3), limit=3):
    """Share everything by weight, then reshare what exceeds a limit until nothing does."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        share = left / sum(weight[s] for s in free)
        over = {s for s in free if share * weight[s] >= limit * sizes[s]}
        if not over:
            return target | {s: share * weight[s] for s in free}
        target |= {s: limit * sizes[s] for s in over}
        left -= sum(limit * sizes[s] for s in over)
        free -= over
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets(spark, seed):
    rng = random.Random(seed)
    sizes = {rng.choice(["", "Z", "a", "é"]) + str(i): rng.choice([0, 1, 10, 1000, 50_000]) for i in range(rng.randrange(1, 12))} | {None: 70}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(table).collect()}
    assert found == pytest.approx(expected_targets(sizes))


def test_split_meets_quotas_and_capacities(spark):
    quotas = {"a": 230, "b": 7, None: 41, "c": 1}
    rows = mixing.split_quotas(spark.createDataFrame(list(quotas.items()), "source string, blocks long"), 10).collect()
    blocks = defaultdict(list)
    for r in rows:
        blocks[r.source].append(r.block)
    assert {s: sorted(b) for s, b in blocks.items()} == {s: list(range(n)) for s, n in quotas.items()}
    assert sorted(Counter(r.shard for r in rows).values()) == [9] + [10] * 27


def test_draws_follow_the_hypergeometric_distribution(spark):
    n = 20_000
    of, among, seats = (F.lit(x).cast("long") for x in (5, 20, 8))
    drawn = spark.range(n).select(mixing._hypergeometric(of, among, seats, (F.col("id") + 0.5) / n).alias("x")).groupBy("x").count().collect()
    from math import comb

    assert {r.x: r["count"] / n for r in drawn} == pytest.approx({x: comb(5, x) * comb(15, 8 - x) / comb(20, 8) for x in range(6)}, abs=2e-4)


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(10)
    sources = [rng.choice(["big"] * 8 + ["mid"] * 3 + ["small", None]) for _ in range(900)]
    texts = [" ".join(["w"] * int(rng.paretovariate(1.2) * 20)) for _ in sources]
    docs = documents(spark, [*texts, None, "", (0, "twice the same id"), (None, "no id")], [*sources, "big", "big", sources[0], None])
    docs = docs.selectExpr("*", "lang as shard", "lang as size", "lang as row")
    sizes = Counter()
    for r in docs.collect():
        sizes[r.source] += len((r.text or "").split())
    mixed = mixing.mix_sources(docs, block_words=200, shard_blocks=5)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert rows == mixing.mix_sources(docs, block_words=200, shard_blocks=5).collect()
    taken = Counter()
    for r in rows:
        taken[r.source] += len(r.text.split())
    assert taken == pytest.approx(expected_targets(sizes), rel=0.01)
    assert max(Counter((r.doc_id, r.source, r.text) for r in rows).values()) <= 3


def test_empty_table(spark):
    assert mixing.mix_sources(documents(spark, [])).count() == 0
    assert mixing.mix_sources(documents(spark, [None, ""])).count() == 0
