"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Texts are lower-cased (A-Z) and cut into words at ASCII white space; every run of ``width`` words,
repeats included, votes with its 64-bit hash on the bits of the document's fingerprint. A text with
fewer words votes as a whole; one without words (or a null text) has fingerprint zero and is linked
like any other.

Two fingerprints that differ in at most ``max_bits`` bits agree fully on one of ``max_bits + 1``
equal slices, so distinct fingerprints meet in the groups of their slices and nowhere else. Inside a
group the Gray-order hierarchical index of ``gray_index`` finds the links. A large group is cut into
runs of neighbouring Gray ranks, and every two of its runs meet in a task of their own, so no task
holds more than two runs. Documents with the same fingerprint are represented once throughout.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from seriesforge.llm import gray_index
from seriesforge.llm.components import connected_components
from seriesforge.llm.tables import first_of_equal, packed, paired_runs, read_table, whole_groups
from seriesforge.plans.workspace import materialize

WIDTH = 3
MAX_BITS = 3
SEED = 42
RUN_ROWS = 50_000


def fingerprint(text: str | None, width: int = WIDTH) -> int:
    """SimHash of one text as an unsigned 64-bit number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, width: int = WIDTH) -> Column:
    """Column of SimHash fingerprints, the 64 bits held in a signed long."""

    @F.pandas_udf(LongType())
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, width) for t in texts], np.uint64).view(np.int64))

    return of(text)


def _gray_rank(bits: Column) -> Column:
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def links(prints: DataFrame, max_bits: int = MAX_BITS, run_rows: int = RUN_ROWS) -> DataFrame:
    """Edges ``(u, v)`` that connect distinct fingerprints ``print`` as all pairs within ``max_bits`` bits do."""
    edges = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    slices = F.array(
        *(
            F.struct(F.lit(i).alias("slice"), F.shiftrightunsigned(F.shiftleft("print", 64 - high), 64 - high + low).alias("value"))
            for i, (low, high) in enumerate(zip(edges, edges[1:]))
        )
    )
    ranked = prints.select("print", F.inline(slices)).withColumn("rank", _gray_rank(F.col("print")))
    tasks = paired_runs(ranked, ["slice", "value"], "rank", run_rows).select("print", "rank", "task")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "task"):
            u, v = gray_index.links(rows["print"].to_numpy().view(np.uint64), rows["task"].to_numpy(), max_bits)
            yield pd.DataFrame({"u": u.view(np.int64), "v": v.view(np.int64)})

    return tasks.repartition("task").sortWithinPartitions("task", "rank").mapInPandas(search, "u long, v long")


def _classes(docs: DataFrame, width: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id, print`` of every document, and ``print, stay`` of every fingerprint.

    ``stay`` holds the smallest ``doc_id`` of the component and, as ids may repeat or be null, the hash of
    that document's text.
    """
    rows = materialize(docs.select("doc_id", F.xxhash64(docs["text"]).alias("text_hash"), fingerprints(docs["text"], width).alias("print")), "simhash")
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash")).alias("first")
    prints = materialize(rows.groupBy("print").agg(first), "simhash_prints")
    components = connected_components(links(prints, max_bits))
    grouped = prints.join(components, prints["print"] == components["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first").alias("stay"))
    return rows, materialize(grouped.join(smallest, "component").select("print", "stay"), "simhash_classes")


def near_duplicates(docs: DataFrame, width: int = WIDTH, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, print, component_id`` for every document.

    ``component_id`` is the smallest id among all documents reachable over links, the document itself
    included; it is null only where no document of the component has an id.
    """
    rows, classes = _classes(docs, width, max_bits)
    return rows.join(classes, "print").select("doc_id", "print", F.col("stay.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, width: int = WIDTH, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each component with all its columns: the one with the smallest id."""
    _, classes = _classes(docs, width, max_bits)
    stay = classes.select("stay.doc_id", "stay.text_hash").distinct()
    rows = packed(docs, id=docs["doc_id"], hash=F.xxhash64(docs["text"]))
    match = (F.col("hash") == F.col("text_hash")) & F.col("id").eqNullSafe(F.col("doc_id"))
    return first_of_equal(rows.join(stay, match, "left_semi"), "id", "hash")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its component of near-duplicates."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
