"""Small document tables for the tests."""

from pyspark.sql.types import LongType, StringType, StructField, StructType

DOCUMENT = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("text", StringType()),
        StructField("lang", StringType()),
        StructField("source", StringType()),
        StructField("n_chars", LongType()),
    ]
)


def documents(spark, texts, sources=None):
    """Documents with ids 0, 1, ... or, where ``texts`` holds pairs, the ids given."""
    pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    sources = sources or ["web"] * len(pairs)
    rows = [(i, t, "en", s, None if t is None else len(t)) for (i, t), s in zip(pairs, sources)]
    return spark.createDataFrame(rows, DOCUMENT)
