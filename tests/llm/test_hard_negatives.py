import math
import random

import pytest
from pyspark.sql import functions as F

from seriesforge.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor_id string"


def brute_force(rows):
    """All scores of every anchor, sorted."""
    ok = [r for r in rows if None not in r[:3] and all(x is not None and math.isfinite(x) for x in r[1])]
    whole = {i: [math.floor(256 * x) for x in v] for i, v, *_ in ok}
    label = {i: k for i, _, k, _ in ok}
    out = set()
    for a in (i for i in whole if i % 10 == 0):
        ranked = sorted((-sum(x * y for x, y in zip(whole[a], whole[i])), i) for i in whole if i != a)
        positives = [(-s, i) for s, i in ranked if label[i] == label[a]][:5]
        for p, positive in positives:
            fitting = [(-s, i) for s, i in ranked if label[i] != label[a] and 80 * p <= -100 * s <= 100 * p][:5]
            out |= {(a, positive, rank, i, p, s) for rank, (s, i) in enumerate(fitting, 1)}
    return out


def made_up(seed, size, dims, scale=1.0):
    """Clustered vectors with many equal ones, and rows that take no part."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, scale) for _ in range(dims)] for _ in range(6)]
    rows = [(i, [float(round(c + rng.gauss(0, scale / 2), 1)) for c in rng.choice(centres)], rng.randrange(3), "x") for i in range(size)]
    rows += [(size + i, rows[4][1], i % 3, "x") for i in range(40)]
    odd = [None, [], [None] * dims, [math.nan] * dims, [1.0, math.inf], [1.0], [0.0] * dims]
    rows += [(1000 + 10 * i, v, 1, "x") for i, v in enumerate(odd)] + [(None, rows[0][1], 1, "x"), (2000, rows[0][1], None, "x")]
    return rows


@pytest.mark.parametrize("size,dims,scale,round_anchors", [(300, 20, 0.2, 20_000), (120, 3, 300.0, 5)])
def test_matches_brute_force(spark, size, dims, scale, round_anchors):
    rows = made_up(dims, size, dims, scale)
    as_stored = [(r.vec_id, r.embedding, r.label, "x") for r in spark.createDataFrame(rows, SCHEMA).collect()]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, round_anchors=round_anchors)
    expected = brute_force(as_stored)
    assert len(expected) > 100
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected


def test_no_rows(spark):
    table = spark.createDataFrame([(10, [1.0], 1, "x"), (20, [1e30], 1, "x"), (21, [-1.0], 2, "x")], SCHEMA)
    assert hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
