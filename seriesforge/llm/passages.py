"""Passages that repeat across or within documents, exactly or nearly.

Repeated passages rarely fill whole lines, so paragraphs are cut by content: among the five-word
shingles of every stretch of ``SPREAD`` starts the one with the smallest hash begins a paragraph of
``LENGTH`` words. Any 24 words that two texts share therefore hold at least one common paragraph,
wherever they stand. So does a text of 50 words with one word changed, as one side of the change is
that long.

Those with the smallest hash of ``SKETCH_SPREAD`` starts also meet by bands of MinHash values; the number
of bands is tuned to a recall at the similarity sought. Identical paragraphs are one throughout. Those that
collide are compared by exact Jaccard similarity of their shingles, links are closed to components, and of every component with two or more
paragraphs the first (by document, then position) stays and the rest are removals. Removals that follow
each other as in the text that stays are one passage. It is widened on both sides while the two texts
agree, and over changed words while the whole passage keeps the similarity sought. Bands shared by very
many different paragraphs are searched in runs, every two of which meet in a task of their own.

Most paragraphs occur once. So a first pass over the texts only counts identities and band keys, as numbers, and a
second one stores the paragraphs that a Bloom filter of the recurring numbers lets through. With more than
``FILTER_VALUES`` of these no filter is sent, and every paragraph is stored; the result is the same.

Words are runs between ASCII white space, compared with A-Z in lower case. Null texts and texts shorter
than a paragraph have none. An empty table gives no passages.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from seriesforge.llm.components import connected_components
from seriesforge.llm.gray_index import joined
from seriesforge.llm.spelling import block_and_bits
from seriesforge.llm.tables import paired_runs, read_table, small_side, whole_groups
from seriesforge.plans.workspace import materialize

SHINGLE = 5
LENGTH = 20
SPREAD = 5
SKETCH_SPREAD = 31
SIMILARITY = 0.8
BAND_ROWS = 2
RECALL = 0.98
RUN_ROWS = 2_000
AROUND = 64
FILTER_VALUES = 32_000_000
VALUES_PER_BLOCK = 6  # a block is one 64-bit number

_ODD = np.uint64(0x9E3779B97F4A7C15)


def n_bands(similarity: float = SIMILARITY, rows: int = BAND_ROWS, recall: float = RECALL) -> int:
    """Bands of ``rows`` values needed to find pairs of the given similarity with the given probability.

    Unrelated paragraphs share next to no five-word shingle, so short bands cost few false candidates.
    """
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)


def _thinned(first: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Leave out most of the equal paragraphs inside a run of one repeated word.

    Their starts follow each other; all are one paragraph, so the first, the last and one in every 15
    are enough to find and to cover the run.
    """
    per = LENGTH - SHINGLE + 1
    run = np.cumsum(np.r_[True, shingles[1:] != shingles[:-1]])
    inside = run[first] == run[first + per - 1]
    goes_on = inside[1:] & inside[:-1] & (np.diff(first) == 1)
    between = np.r_[False, goes_on] & np.r_[goes_on, False]
    return first[~between | (first % (per - 1) == 0)]


def _smallest(starts: np.ndarray, spread: int) -> np.ndarray:
    """Positions that hold the smallest value of some stretch of ``spread`` starts."""
    window = np.lib.stride_tricks.sliding_window_view(starts, min(spread, len(starts)))
    return np.unique(window.argmin(axis=1) + np.arange(len(window)))


def paragraphs(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First words, identities and shingle hashes of one text's paragraphs, and which are searched for near copies."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    per = LENGTH - SHINGLE + 1
    if len(words) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty((0, per), np.uint32), np.empty(0, bool)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - SHINGLE + 1
    shingles = hashes[:n]
    for k in range(1, SHINGLE):
        shingles = shingles * _ODD + hashes[k : n + k]
    shingles = _mix(shingles)
    starts = shingles[: len(words) - LENGTH + 1]
    first = _thinned(_smallest(starts, SPREAD), shingles)
    sets = shingles[first[:, None] + np.arange(per)]
    identity = sets[:, 0]
    for k in range(1, per):
        identity = identity * _ODD + sets[:, k]
    return first, _mix(identity), sets.astype(np.uint32), np.isin(first, _smallest(starts, SKETCH_SPREAD))


def text_id(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], docs["text"]).alias("text_id")


def _overlapping(docs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which paragraphs overlap the one before them in the same text."""
    return np.r_[False, (docs[1:] == docs[:-1]) & (first[1:] > first[:-1]) & (first[1:] < first[:-1] + LENGTH)]


def _band_keys(sets: np.ndarray, overlaps: np.ndarray, bands: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every band the keys of the given shingles, and whether each stands apart from the one before.

    Overlapping neighbours in one text resemble each other; they are apart only where their keys differ.
    """
    sets = sets.astype(np.uint64)
    for band in range(bands):
        key = np.full(len(sets), band, np.uint64)
        for row in range(BAND_ROWS):
            seed = np.uint64((band * BAND_ROWS + row + 1) * int(_ODD) % 2**64)
            key = _mix(key * _ODD + _mix(sets ^ seed).min(axis=1))
        yield key, ~(overlaps & np.r_[False, key[1:] == key[:-1]])


def _cut(texts: pd.Series) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The paragraphs of some texts at a time: the texts' slice, each one's text there, then as :func:`paragraphs`."""
    for at in range(0, len(texts), 500):
        part = slice(at, at + 500)
        found = [paragraphs(t) for t in texts.iloc[part]]
        yield part, np.repeat(np.arange(len(found)), [len(x[0]) for x in found]), *(np.concatenate(x) for x in zip(*found))


def recurring(docs: DataFrame, bands: int) -> DataFrame:
    """``value`` for every paragraph identity and band key that occurs in more than one place."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, text, first, identity, sets, sketched in _cut(batch["text"]):
                overlaps = _overlapping(text[sketched], first[sketched])
                keys = [key[apart] for key, apart in _band_keys(sets[sketched], overlaps, bands)]
                value, n = np.unique(np.concatenate([identity, *keys]), return_counts=True)
                yield pd.DataFrame({"value": value.view(np.int64), "n": n})

    return docs.select("text").mapInPandas(count, "value long, n long").groupBy("value").agg(F.sum("n").alias("n")).where("n > 1").select("value")


def value_filter(values: DataFrame, most: int = FILTER_VALUES) -> np.ndarray | None:
    """A blocked Bloom filter of ``value``, or none if there are more than ``most`` values.

    Tasks set the bits; the driver gets one number for every few values, so ``most`` bounds its size.
    """
    n = values.count()
    if n > most:
        return None
    n_blocks = max(64, n // VALUES_PER_BLOCK)

    def bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            block, mask = block_and_bits(batch["value"].to_numpy(np.int64).view(np.uint64), n_blocks)
            yield pd.DataFrame({"block": block.astype(np.int64), "bits": mask.view(np.int64)})

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"block": [batch["block"].to_numpy(np.int64).tobytes()], "bits": [batch["bits"].to_numpy(np.int64).tobytes()]})

    found = values.mapInPandas(bits, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits"))
    blocks = np.zeros(n_blocks, np.uint64)
    for row in found.mapInPandas(packed, "block binary, bits binary").collect():  # a row for each block would take many times the memory
        blocks[np.frombuffer(row.block, np.int64)] = np.frombuffer(row.bits, np.uint64)
    return blocks


def _may_hold(blocks: np.ndarray | None, values: np.ndarray) -> np.ndarray:
    if blocks is None:
        return np.ones(len(values), bool)
    block, bits = block_and_bits(values, len(blocks))
    return (blocks[block] & bits) == bits


def find_paragraphs(docs: DataFrame, bands: int = 0, blocks: np.ndarray | None = None) -> DataFrame:
    """``doc_id, text_id, first_word, paragraph, shingles`` for the paragraphs of every document.

    ``text_id`` tells documents apart that share an id or have none. ``shingles`` is null where a
    paragraph is only searched for exact copies. With a filter of the values that recur, paragraphs that
    share neither their identity nor one of their ``bands`` keys are left out, as they have no copy.
    """
    sent = docs.sparkSession.sparkContext.broadcast(blocks)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, text, first, identity, sets, sketched in _cut(batch["text"]):
                if sent.value is not None:
                    near = np.zeros(int(sketched.sum()), bool)
                    for key, _ in _band_keys(sets[sketched], np.zeros(len(near), bool), bands):
                        near |= _may_hold(sent.value, key)
                    sketched[sketched] = near
                kept = np.flatnonzero(sketched | _may_hold(sent.value, identity))
                shingles = np.full(len(kept), None, object)
                for i in np.flatnonzero(sketched[kept]):
                    shingles[i] = sets[kept[i]].view(np.int32)
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[part].astype("Int64").array[text[kept]],
                        "text_id": batch["text_id"].iloc[part].to_numpy()[text[kept]],
                        "first_word": first[kept],
                        "paragraph": identity[kept].view(np.int64),
                        "shingles": shingles,
                    }
                )

    columns = "doc_id long, text_id long, first_word long, paragraph long, shingles array<int>"
    return docs.select("doc_id", "text", text_id(docs)).mapInPandas(cut, columns)


def band_keys(found: DataFrame, bands: int) -> DataFrame:
    """``key, paragraph, apart`` for every band of every paragraph; the sum of ``apart`` over a key counts its places."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            sets = np.stack(batch["shingles"].to_numpy()).view(np.uint32)
            for key, apart in _band_keys(sets, _overlapping(batch["text_id"].to_numpy(), batch["first_word"].to_numpy()), bands):
                yield pd.DataFrame({"key": key.view(np.int64), "paragraph": batch["paragraph"], "apart": apart.astype(np.int32)})

    return found.select("text_id", "first_word", "paragraph", "shingles").mapInPandas(keys, "key long, paragraph long, apart int")


def similar(sets: np.ndarray, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows, as positions, whose elements as sets have at least the given Jaccard similarity."""
    sets = np.sort(sets.astype(np.int64), axis=1)
    again = np.zeros(sets.shape, bool)
    again[:, 1:] = sets[:, 1:] == sets[:, :-1]
    sizes = (~again).sum(axis=1)
    for i in range(len(sets) - 1):
        common = (np.isin(sets[i + 1 :], sets[i]) & ~again[i + 1 :]).sum(axis=1)
        near = np.flatnonzero(common >= similarity * (sizes[i] + sizes[i + 1 :] - common) - 1e-9)
        if len(near):
            yield np.full(len(near), i), near + i + 1


def links(found: DataFrame, similarity: float = SIMILARITY, run_rows: int = RUN_ROWS) -> DataFrame:
    """Edges ``(u, v)`` that connect different paragraphs as all similar colliding pairs do."""
    found = found.where("shingles is not null")
    keyed = band_keys(found, n_bands(similarity))
    shared = keyed.groupBy("key").agg(F.min("paragraph").alias("low"), F.max("paragraph").alias("high"), F.sum("apart").alias("places"))
    shared = shared.where("low <> high and places > 1").select("key")
    shared = small_side(materialize(shared, "passage_keys"))
    meeting = materialize(keyed.join(shared, "key").select("key", "paragraph").distinct(), "passage_candidates")
    wanted = small_side(meeting.select("paragraph").distinct())
    sets = found.select("paragraph", "shingles").join(wanted, "paragraph", "left_semi").dropDuplicates(["paragraph"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "task"):
            names, tasks = rows["paragraph"].to_numpy(), rows["task"].to_numpy()
            sets = np.stack(rows["shingles"].to_numpy())
            edges = []
            bounds = np.flatnonzero(np.r_[True, tasks[1:] != tasks[:-1], True])
            for start, end in zip(bounds, bounds[1:]):
                labels = np.arange(end - start)
                for i, j in similar(sets[start:end], similarity):
                    joined(labels, i, j)
                tied = np.flatnonzero(labels != np.arange(end - start))
                edges.append(np.stack([names[start + tied], names[start + labels[tied]]], axis=1))
            yield pd.DataFrame(np.concatenate(edges), columns=["u", "v"])

    tasks = paired_runs(meeting.join(sets, "paragraph"), ["key"], "paragraph", run_rows)
    return tasks.repartition("task").sortWithinPartitions("task", "paragraph").mapInPandas(compare, "u long, v long")


def places(found: DataFrame) -> DataFrame:
    """``component_id, doc_id, text_id, first_word, n_words`` for every stretch of a text that its paragraphs of one component cover.

    Neighbours that overlap resemble each other without being copies, so together they are one place.
    """
    order = Window.partitionBy("component_id", "text_id").orderBy("first_word")
    apart = F.coalesce(F.col("first_word") - F.lag("first_word").over(order) >= LENGTH, F.lit(False))
    return (
        found.withColumn("apart", apart.cast("int"))
        .withColumn("place", F.sum("apart").over(order))
        .groupBy("component_id", "doc_id", "text_id", "place")
        .agg(F.min("first_word").alias("first_word"), (F.max("first_word") - F.min("first_word") + LENGTH).alias("n_words"))
        .drop("place")
    )


def joined_stretches(copied: DataFrame, *along: str, more: tuple[Column, ...] = ()) -> DataFrame:
    """Copied stretches with those that overlap and agree on ``along`` made one, and ``more`` aggregates of their parts."""
    order = Window.partitionBy("text_id", "source_text_id", *along).orderBy("start", "end")
    apart = F.coalesce(F.col("start") >= F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))
    return (
        copied.withColumn("apart", apart.cast("int"))
        .withColumn("stretch", F.sum("apart").over(order))
        .groupBy("doc_id", "text_id", "source_doc_id", "source_text_id", *along, "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("source_start").alias("source_start"), F.max("source_end").alias("source_end"), *more)
        .drop(*along, "stretch")
    )


def copied_stretches(placed: DataFrame) -> DataFrame:
    """Stretches ``start, end`` of texts that repeat ``source_start, source_end`` of the text that stays.

    The outermost words of a near copy may differ, so stretches begin and end inside their places.
    """
    place = F.struct("doc_id", "text_id", "first_word", "n_words")
    first = placed.groupBy("component_id").agg(F.count("*").alias("copies"), F.min(place).alias("source")).where("copies > 1")
    copied = placed.join(first, "component_id").where(~place.eqNullSafe(F.col("source")))
    edge = SHINGLE - 1
    copied = copied.selectExpr(
        "doc_id",
        "text_id",
        f"first_word + {edge} as start",
        f"first_word + n_words - {edge} as end",
        "source.doc_id as source_doc_id",
        "source.text_id as source_text_id",
        f"source.first_word + {edge} as source_start",
        f"source.first_word + source.n_words - {edge} as source_end",
        "first_word - source.first_word as shift",
    )
    return joined_stretches(copied, "shift")


def surroundings(docs: DataFrame, stretches: DataFrame, around: int) -> DataFrame:
    """``text_id, start, end, before, after``: hashes of up to ``around`` words on either side, the nearest first."""

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, name, bounds in zip(batch["text"], batch["text_id"], batch["bounds"]):
                words = text.encode("utf-8", "surrogatepass").lower().split()
                hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).astype(np.uint32).view(np.int32)
                for bound in bounds:
                    start, end = bound["start"], bound["end"]
                    rows.append((name, start, end, hashes[max(start - around, 0) : start][::-1], hashes[end : end + around]))
            yield pd.DataFrame(rows, columns=["text_id", "start", "end", "before", "after"])

    bounds = stretches.distinct().groupBy("text_id").agg(F.collect_list(F.struct("start", "end")).alias("bounds"))
    bounds = small_side(materialize(bounds, "passage_bounds"), 100_000)
    found = docs.select("text", text_id(docs)).join(bounds, "text_id")
    columns = "text_id long, start long, end long, before array<int>, after array<int>"
    return found.mapInPandas(look, columns).dropDuplicates(["text_id", "start", "end"])


def agreement(a: list[int], b: list[int], common: int, changed: int, similarity: float) -> tuple[int, int, int, int, bool]:
    """How many words of ``a`` and ``b`` continue a passage, its common and changed shingles then, and whether the words ran out.

    A word that is changed, added or left out is passed over where a whole shingle agrees behind it and
    the passage up to the next difference is still similar enough.
    """
    ran_out = False

    def run(i: int, j: int) -> int:
        nonlocal ran_out
        n = 0
        while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n]:
            n += 1
        ran_out |= i + n >= len(a) or j + n >= len(b)
        return n

    i = j = run(0, 0)
    common += i
    while True:
        n, skip_a, skip_b = max((run(i + x, j + y), x, y) for x, y in ((1, 1), (1, 0), (0, 1)))
        more, broken = common + n - SHINGLE + 1, changed + 2 * (SHINGLE - 1) + skip_a + skip_b
        if n < SHINGLE or more < similarity * (more + broken):
            return i, j, common, changed, ran_out
        i, j, common, changed = i + skip_a + n, j + skip_b + n, more, broken


def widened(docs: DataFrame, copied: DataFrame, similarity: float) -> DataFrame:
    """The copied stretches with both bounds moved outwards as far as the texts agree.

    Texts are compared ``AROUND`` words at a time. Stretches that meet are joined, and the few that agree to the end
    of these words are taken further in the next pass, with four times as many words up to ``16 * AROUND``.
    """
    columns = copied.columns
    going_on = copied.selectExpr("*", f"least(end - start, source_end - source_start) - {SHINGLE - 1} as common", "0L as changed")
    wide = StructType(going_on.schema.fields + [StructField("ends", BooleanType()), StructField("begins", BooleanType())])
    last, first = F.max(F.struct("end", (~F.col("ends")).alias("goes_on"), "common", "changed")).alias("last"), F.min(F.struct("start", "begins")).alias("first")
    done, around = [], AROUND
    while True:

        def widen(batches: Iterator[pd.DataFrame], around=around) -> Iterator[pd.DataFrame]:
            for batch in batches:
                moved = []
                for row in batch.itertuples(index=False):
                    state, bounds, closed = (row.common, row.changed), [], []
                    for here, there in ((row.after, row.source_after), (row.before, row.source_before)):
                        i, j, *state, ran_out = agreement(here.tolist(), there.tolist(), *state, similarity)
                        bounds += [i, j]
                        # Words also run out where a text ends; then a further pass finds none.
                        closed.append(not (ran_out and i + j > 0 and around in (len(here), len(there))))
                    after, source_after, before, source_before = bounds
                    moved.append((row.start - before, row.end + after, row.source_start - source_before, row.source_end + source_after, *state, *closed))
                names = ["start", "end", "source_start", "source_end", "common", "changed", "ends", "begins"]
                batch[names] = pd.DataFrame(moved, columns=names, index=batch.index)
                batch["doc_id"], batch["source_doc_id"] = batch["doc_id"].astype("Int64"), batch["source_doc_id"].astype("Int64")
                yield batch[wide.names]

        sources = going_on.selectExpr("source_text_id as text_id", "source_start as start", "source_end as end")
        words = materialize(surroundings(docs, going_on.select("text_id", "start", "end").union(sources), around), "passage_surroundings")
        words = small_side(words, 50_000)
        of_source = words.toDF("source_text_id", "source_start", "source_end", "source_before", "source_after")
        both = going_on.join(words, ["text_id", "start", "end"]).join(of_source, ["source_text_id", "source_start", "source_end"])
        passed = joined_stretches(both.mapInPandas(widen, wide), more=(last, first))
        passed = materialize(passed.selectExpr(*columns, "last.common", "last.changed", "last.goes_on or not first.begins as open"), "passage_widened")
        done.append(passed.where("not open").select(columns))
        going_on, around = passed.where("open").drop("open"), min(4 * around, 16 * AROUND)
        if not going_on.limit(1).count():
            return reduce(DataFrame.union, done)


def repeated_passages(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Every passage that occurs more than once, exactly or nearly.

    ``doc_id, first_word, n_words`` say where it is, ``component_id`` names the passage that stays and its
    copies, ``copies`` counts them all and ``removed`` is false for the one that stays. A text that only
    goes on repeating a word or phrase is not a copy of itself.
    """
    bands = n_bands(similarity)
    blocks = value_filter(materialize(recurring(docs, bands), "passage_values"))
    found = materialize(find_paragraphs(docs, bands, blocks), "passages")
    components = connected_components(links(found, similarity))
    repeated = found.groupBy("paragraph").count().where("count > 1").select("paragraph")
    # Exact copies are also classes of their own, as they show exactly which words face each other.
    classes = repeated.select("paragraph", F.col("paragraph").alias("component_id")).union(components.select("node", F.xxhash64("component")))
    classes = small_side(materialize(classes, "passage_classes"))
    placed = places(found.select("doc_id", "text_id", "first_word", "paragraph").join(classes, "paragraph"))
    copied = materialize(copied_stretches(materialize(placed, "passage_places")), "passage_stretches")
    copied = joined_stretches(widened(docs, copied, similarity)).withColumn("component_id", F.xxhash64("source_text_id", "source_start", "source_end"))
    copied = materialize(copied, "passage_copies")
    stay = copied.groupBy("component_id", "source_doc_id", "source_start", "source_end").agg((F.count("*") + 1).alias("copies"))
    removed = copied.join(stay.select("component_id", "copies"), "component_id")
    return removed.selectExpr("doc_id", "start as first_word", "end - start as n_words", "component_id", "copies", "true as removed").union(
        stay.selectExpr("source_doc_id", "source_start", "source_end - source_start", "component_id", "copies", "false")
    )


def passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All repeated passages of the documents."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
