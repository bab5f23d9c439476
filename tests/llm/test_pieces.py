import os
import random

import pytest
import sentencepiece

from seriesforge.llm import pieces
from tests.llm.rows import documents


@pytest.fixture(scope="module")
def model_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)


def texts():
    rng = random.Random(13)
    syllables = ["the", "tion", "é", "ß", "ing", " ", "  ", "\n", ".", "a", "b", "</s>", "<0x41>", "漢字", "🙂", "\t", "1", "    ", "'s", "▁", "\x00"]
    odd = ["", " ", "\n", "a  b\n c", "▁", " lead", "trail  ", "a" * 5000, " " * 1000, "ab" * 20_000]
    return odd + ["".join(rng.choice(syllables) for _ in range(rng.randrange(60))) for _ in range(3000)]


def test_tokens_equal_the_library(model_path):
    table = pieces.Pieces.load(model_path)
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    for text in texts():
        ids = table.encode(text)
        assert ids.tolist() == library.encode(text), repr(text[:80])
        assert table.decode(ids) == text.replace("▁", " ")


def test_columns_round_trip(spark, model_path):
    docs = documents(spark, [None, *texts()[:50]]).selectExpr("*", "lang as tokens")
    rows = pieces.token_report(docs.drop("tokens"), model_path).orderBy("doc_id").collect()
    assert [r.decodes for r in rows] == ["▁" not in (t or "") for t in [None, *texts()[:50]]]
    assert [r.text for r in docs.select("doc_id", pieces.decode(pieces.encode(docs["text"])).alias("text")).orderBy("doc_id").collect()] == [
        (t or "").replace("▁", " ") for t in [None, *texts()[:50]]
    ]
    assert rows[0].tokens == [] and rows[0].n_tokens == 0
    assert pieces.token_report(docs.limit(0), model_path).count() == 0
