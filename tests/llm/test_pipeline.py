import os
import random

import pytest

import corpus_pipeline
from tests.llm.rows import documents


def test_stages_take_effect_in_order(spark, scratch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(19)
    texts = [" ".join(f"word{rng.randrange(3000)}" for _ in range(100)) for _ in range(120)]
    near = texts[5].split() * 3
    texts += [texts[0], texts[1], "short", None, " ".join(near), " ".join([*near[:-1], "Changed"])]
    docs = documents(spark, texts, [rng.choice(["a", "b", None]) for _ in texts])
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns, name
    ids = sorted(r.doc_id for r in kept.collect())
    assert ids[:120] == list(range(120)) and set(ids[120:]) <= {124, 125}
    result = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in result.select("doc_id").collect()} <= set(ids)
    assert result.where("not decodes").count() == 0 and result.count() > 0
