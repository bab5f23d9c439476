"""Groups spelling variants of the words of a corpus.

Two words are near if one inserted, deleted or replaced character makes them equal. Every word of the
vocabulary generates its deletions and replacements and probes them against blocked Bloom filters of the
vocabulary, one for each word length. Insertions are the deletions of the longer word. Only the edits
that a filter lets through are shuffled, to an exact join with the vocabulary that removes the false ones.

A word's form is its most frequent near word, if that is ``RATIO`` times as frequent; its root is where the
chain of forms ends. Frequency at least doubles along a chain, so a chain is short.

The filters of all lengths are sent to the executors in portions of at most ``FILTER_WORDS`` entries. So a
larger vocabulary takes more passes, not more memory. Null words are left out. Of equally frequent forms the first
in code-point order is taken. An empty table gives no words.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesforge.llm.decontamination import LOWER, UPPER
from seriesforge.llm.tables import small_side
from seriesforge.plans.workspace import materialize

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
RATIO = 2
WORDS_PER_BLOCK = 3  # a block is one 64-bit number, so about 21 bits for each word
BITS_PER_WORD = 5
FILTER_WORDS = 16_000_000
BATCH_CELLS = 4_000_000

_BASE = 0x9E3779B97F4A7C15
_ONE = np.uint64(1)


def words(text: Column) -> Column:
    """All runs of letters in a text, A-Z in lower case; none for a null text."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(LETTERS), F.lit(0))


def vocabulary(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` for every long and frequent enough word of the column ``word``, one row for each occurrence."""
    return words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _powers(length: int) -> np.ndarray:
    """Multipliers of the characters in a word's hash, the last character's first."""
    return np.cumprod(np.r_[_ONE, np.full(length, _BASE, np.uint64)])


def _codes(words: list[str]) -> np.ndarray:
    """Code points of equally long words, one row for each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1).astype(np.uint64)


def _hashes(codes: np.ndarray) -> np.ndarray:
    return (codes * _powers(codes.shape[1])[:-1][::-1]).sum(axis=1, dtype=np.uint64)


def block_and_bits(hashes: np.ndarray, n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of a filter in which each hash is looked up, and the bits that must be set there."""
    x = hashes * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0x94D049BB133111EB)
    bits = np.zeros_like(x)
    for k in range(BITS_PER_WORD):
        bits |= _ONE << ((x >> np.uint64(6 * k)) & np.uint64(63))
    return ((x >> np.uint64(32)) * np.uint64(n_blocks)) >> np.uint64(32), bits


def _portions(sizes: dict[int, int], most: int) -> list[dict[int, tuple[int, int]]]:
    """Lengths, each with the part of its words and the number of parts, packed into filters of up to ``most`` words."""
    portions, room = [{}], most
    for length, n in sorted(sizes.items()):
        parts = -(-n // most)
        for part in range(parts):
            if -(-n // parts) > room or length in portions[-1]:
                portions.append({})
                room = most
            portions[-1][length] = (part, parts)
            room -= -(-n // parts)
    return portions


def _filters(vocabulary: DataFrame, sizes: dict[int, int], portion: dict[int, tuple[int, int]]) -> dict[int, np.ndarray]:
    """A blocked Bloom filter for each length of the portion. Tasks set the bits; only blocks reach the driver."""
    blocks = {n: max(64, sizes[n] // parts // WORDS_PER_BLOCK) for n, (_, parts) in portion.items()}

    def bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, some in batch.groupby("length")["word"]:
                block, mask = block_and_bits(_hashes(_codes(some.tolist())), blocks[length])
                yield pd.DataFrame({"length": length, "block": block.astype(np.int64), "bits": mask.view(np.int64)})

    chosen = F.lit(False)
    for length, (part, parts) in portion.items():
        chosen = chosen | ((F.col("length") == length) & (F.pmod(F.xxhash64("word"), F.lit(parts)) == part))
    # One more than one number for every few words of the portion, whose size is bounded.
    table = vocabulary.where(chosen).select("length", "word").mapInPandas(bits, "length int, block long, bits long")
    found = table.groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toPandas()
    filters = {n: np.zeros(size, np.uint64) for n, size in blocks.items()}
    for length, rows in found.groupby("length"):
        filters[length][rows["block"].to_numpy()] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return filters


def _edits(words: list[str], filters: dict[int, np.ndarray], letters: np.ndarray) -> Iterator[tuple[int, str]]:
    """Edits of equally long words that the filters let through, each with its word's position.

    A word is only tried with later letters than its own; the earlier ones are found from the other word.
    """
    codes = _codes(words)
    n, length = codes.shape
    powers = _powers(length)
    whole = _hashes(codes)
    if length in filters:
        for at in range(length):
            changed = whole[:, None] + (letters - codes[:, at, None]) * powers[length - 1 - at]
            block, bits = block_and_bits(changed, len(filters[length]))
            hit = ((filters[length][block] & bits) == bits) & (letters > codes[:, at, None])
            for row, letter in np.argwhere(hit):
                yield row, words[row][:at] + chr(letters[letter]) + words[row][at + 1 :]
    if length - 1 in filters:
        tail = np.zeros(n, np.uint64)
        head = whole.copy()
        for at in range(length - 1, -1, -1):
            head -= codes[:, at] * powers[length - 1 - at]
            shorter = head * np.uint64(pow(_BASE, -1, 2**64)) + tail
            tail += codes[:, at] * powers[length - 1 - at]
            block, bits = block_and_bits(shorter, len(filters[length - 1]))
            again = codes[:, at] == codes[:, at + 1] if at + 1 < length else np.zeros(n, bool)  # the same deletion as the one before
            for row in np.flatnonzero(((filters[length - 1][block] & bits) == bits) & ~again):
                yield row, words[row][:at] + words[row][at + 1 :]


def near_words(vocabulary: DataFrame, filter_words: int = FILTER_WORDS) -> DataFrame:
    """``word, n, near, near_n`` for every two near words of a vocabulary ``word, n``, in both directions."""
    spark = vocabulary.sparkSession
    known = materialize(vocabulary.select("word", "n", F.char_length("word").alias("length")), "vocabulary")
    sizes = {r.length: r["count"] for r in known.groupBy("length").count().collect()}  # one number for each length of word
    seen = known.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().where("letter <> ''")
    letters = np.array(sorted(ord(r.letter) for r in seen.collect()), np.uint64)  # an alphabet
    rows = spark.createDataFrame([], "word string, n long, near string")
    for portion in _portions(sizes, filter_words):
        filters = spark.sparkContext.broadcast(_filters(known, sizes, portion))

        def probe(batches: Iterator[pd.DataFrame], filters=filters) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for length, some in batch.groupby("length"):
                    step = max(1, BATCH_CELLS // (int(length) * max(len(letters), 1)))
                    for start in range(0, len(some), step):
                        part = some.iloc[start : start + step]
                        found = list(_edits(part["word"].tolist(), filters.value, letters))
                        if found:
                            at, near = zip(*found)
                            yield part[["word", "n"]].iloc[list(at)].assign(near=near)

        tried = set(portion) | {length + 1 for length in portion}
        rows = rows.union(known.where(F.col("length").isin(sorted(tried))).mapInPandas(probe, rows.schema))
    pairs = rows.join(known.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select("word", "n", "near", "near_n")
    pairs = materialize(pairs, "near_words")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for every word of ``word, form``: each round doubles how far a word looks ahead."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = small_side(roots.toDF("root", "next"))
        roots = materialize(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling_roots")
        moved = roots.where("moved").limit(1).count()
        roots = roots.select("word", "root")
        if not moved:
            return roots


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: float = RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every long and frequent enough word of the column ``word``."""
    known = materialize(vocabulary(words, min_length, min_count), "spelling_words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form")))
    near = near_words(known).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    enough = -F.col("best.n") >= ratio * F.col("n")
    near = near.select("word", "n_near", F.when(enough, F.col("best.form")).alias("form"), F.when(enough, -F.col("best.n")).alias("form_n"))
    near = materialize(near, "spelling_forms")
    rows = known.join(near, "word", "left").join(_roots(near.where("form is not null")), "word", "left")
    return rows.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")


def corpus_variants(docs: DataFrame) -> DataFrame:
    """The spelling variants among all words of the documents' texts."""
    return spelling_variants(docs.select(F.explode(words(docs["text"])).alias("word")))
