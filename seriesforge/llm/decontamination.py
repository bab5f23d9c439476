"""Finds benchmark texts inside training documents by winnowed fingerprints.

Texts are lower-cased (A-Z) and cut into words of ASCII letters, digits and all characters beyond ASCII.
Of every ``length`` words in a row the group of ``(length + 1) // 2`` words with the smallest hash is kept as
a fingerprint, all of them among equals. Any ``length`` words that a document shares with a benchmark item
therefore hold a common fingerprint, while most groups of words are never looked up. Where fingerprints
meet, the match is extended word by word on both sides, and counts if ``length`` words agree.

The fingerprints of the benchmark go to every executor if they are few. So documents are neither shuffled nor
sorted, and only their matches and one narrow row each are brought together. A larger benchmark is joined by a shuffle.

An item with fewer than ``length`` words is looked for as a whole, one without words never. A null text has
no words. Rows that agree in id and text are one document, and items with equal ids are one item; an item
without an id is found but not counted among the items. Extra columns do no harm.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesforge.llm.tables import packed, read_table, small_side

LENGTH = 10
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BROADCAST_ROWS = 4_000_000
PRINT = "struct<at:int,hash:bigint,gram:array<bigint>,before:array<bigint>,after:array<bigint>>"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Hashes of the words of a text in lower case; none for a null text."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS)
    return F.transform(F.filter(parts, lambda w: w != ""), lambda w: F.xxhash64(w))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def fingerprints(word: Column, length: int = LENGTH) -> Column:
    """Fingerprints of a list of hashed words: ``at`` (from 0), ``hash``, and the words ``gram``, ``before`` (nearest first) and ``after``.

    As many words are given on either side as a match of ``length`` words can reach. Places are looked up
    one by one, as `slice` would read the whole list for every place.
    """
    size = (length + 1) // 2
    around = length - size

    def some(values: Column, at: Column, offsets) -> list[Column]:
        return [F.get(values, at + offset) for offset in offsets]

    def least(values: list[Column]) -> Column:
        return F.least(*values) if len(values) > 1 else values[0]

    def greatest(values: list[Column]) -> Column:
        return F.greatest(*values) if len(values) > 1 else values[0]

    def chosen(hashes: Column, smallest: Column) -> Column:
        # A group is the smallest of some window if it is as small as the largest of its windows' minima.
        places = F.filter(
            F.sequence(F.lit(0), F.size(hashes) - 1), lambda at: F.get(hashes, at) <= greatest(some(smallest, at, range(-around, 1)))
        )
        return F.transform(
            places,
            lambda at: F.struct(
                at.alias("at"),
                F.get(hashes, at).alias("hash"),
                F.array(*some(word, at, range(size))).alias("gram"),
                F.array(*some(word, at, range(-1, -around - 1, -1))).cast("array<bigint>").alias("before"),
                F.array(*some(word, at, range(size, length))).cast("array<bigint>").alias("after"),
            ),
        )

    def minima(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - around - 1), lambda first: least(some(hashes, first, range(around + 1))))

    grams = F.transform(F.sequence(F.lit(0), F.size(word) - size), lambda at: F.xxhash64(*some(word, at, range(size))))
    return F.when(F.size(word) >= length, _let(grams, lambda hashes: _let(minima(hashes), lambda smallest: chosen(hashes, smallest))))


def _agreeing(a: Column, b: Column) -> Column:
    """How many words two lists have in common before they first differ."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    return F.array_position(F.concat(same, F.array(F.lit(False))), F.lit(False)).cast("int") - 1


def _item_prints(benchmark: DataFrame, length: int) -> tuple[list[int], DataFrame]:
    """The lengths to search for, and the fingerprints of all items, each made for its own length."""
    items = benchmark.select("item_id", words(benchmark["text"]).alias("word")).where(F.size("word") > 0)
    items = items.withColumn("length", F.least(F.size("word"), F.lit(length)))
    lengths = sorted(r.length for r in items.select("length").distinct().collect())  # at most `length` numbers
    made = F.coalesce(*(F.when(F.col("length") == n, fingerprints(F.col("word"), n)) for n in lengths)) if lengths else None
    if made is None:
        return [], items
    prints = items.select("item_id", "length", F.explode(made).alias("item"))
    return lengths, prints.select("item_id", "length", F.col("item.hash").alias("hash"), "item")


def _with_length(prints: Column, length: int) -> Column:
    prints = F.coalesce(prints, F.array().cast(f"array<{PRINT}>"))
    return F.transform(prints, lambda p: F.struct(F.lit(length).alias("length"), p["hash"].alias("hash"), p.alias("doc")))


def _looked_up(docs: DataFrame, benchmark: DataFrame, length: int) -> DataFrame:
    """For every document one row without a ``start`` and one for each match with an item.

    ``doc_id, text_id, n_words, start, end, item_id``, words being counted from 0 and ``end`` not included.
    """
    lengths, items = _item_prints(benchmark, length)
    doc = docs.select("doc_id", F.xxhash64("text").alias("text_id"), words(docs["text"]).alias("word"))
    doc = doc.withColumn("n_words", F.size("word"))  # before the rows are spread out, so that none of them carries all words
    # Each document also gets a row without a hash, which meets no item and stands for the document itself.
    made = [_with_length(fingerprints(F.col("word"), n), n) for n in lengths]
    if not made:
        return doc.selectExpr("doc_id", "text_id", "n_words", "int(null) as start", "int(null) as end", "bigint(null) as item_id")
    itself = F.array(F.struct(F.lit(0).alias("length"), F.lit(None).cast("long").alias("hash"), F.lit(None).cast(PRINT).alias("doc")))
    rows = doc.select("doc_id", "text_id", "n_words", F.explode(F.concat(itself, *made)).alias("print"))
    rows = rows.select("doc_id", "text_id", "n_words", "print.length", "print.hash", "print.doc")
    known = small_side(items.select("length", "hash").distinct(), BROADCAST_ROWS).withColumn("known", F.lit(True))
    rows = rows.join(known, ["length", "hash"], "left").where("known or hash is null").drop("known")
    met = rows.join(small_side(items, BROADCAST_ROWS // 20), ["length", "hash"], "left")
    before, after = _agreeing(F.col("doc.before"), F.col("item.before")), _agreeing(F.col("doc.after"), F.col("item.after"))
    size = F.size("doc.gram")
    agree = (F.col("doc.gram") == F.col("item.gram")) & (before + size + after >= F.col("length"))
    return met.where(F.col("hash").isNull() | agree).select(
        "doc_id", "text_id", "n_words", (F.col("doc.at") - before).alias("start"), (F.col("doc.at") + size + after).alias("end"), "item_id"
    )


def contamination(docs: DataFrame, benchmark: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per document: ``doc_id, text_id, n_words, spans, items``.

    ``spans`` lists the stretches of words ``(start, end)`` shared with the benchmark, in order and apart from
    each other; ``items`` lists the ids of the items they come from.
    """
    found = _looked_up(docs, benchmark, length)
    span = F.when(F.col("start").isNotNull(), F.struct("start", "end"))
    found = found.groupBy("doc_id", "text_id", "n_words").agg(F.sort_array(F.collect_set(span)).alias("spans"), F.collect_set("item_id").alias("items"))

    def add(joined: Column, span: Column) -> Column:
        last = F.element_at(joined, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return (
            F.when(F.size(joined) == 0, F.array(span))
            .when(span["start"] <= last["end"], F.concat(F.slice(joined, 1, F.size(joined) - 1), F.array(longer)))
            .otherwise(F.concat(joined, F.array(span)))
        )

    none = F.array().cast("array<struct<start:int,end:int>>")
    return found.withColumn("spans", F.aggregate("spans", none, add))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents, with all their columns, that share no ``length`` words in a row with the benchmark."""
    bad = contamination(docs, benchmark, length).where(F.size("spans") > 0).select("doc_id", "text_id")
    rows = packed(docs, doc_id=docs["doc_id"], text_id=F.xxhash64(docs["text"])).alias("r")
    same = F.col("r.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("r.text_id") == F.col("b.text_id"))
    return rows.join(bad.alias("b"), same, "left_anti").select("row.*")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and a digest of the items concerned."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    items = F.array_join(F.sort_array(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        "spans",
    )
