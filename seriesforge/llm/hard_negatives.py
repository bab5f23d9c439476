"""Mines hard negatives for contrastive training: vectors of another label that score almost as high as a positive.

Each anchor's positives are its best-scoring vectors of the same label. For each of them the negatives are
the best of those vectors of other labels whose score lies between ``margin`` times the positive's and the positive's own.

The search is a branch-and-bound scan over columns. A block of vectors is held dimension by dimension, and each
anchor reads the dimensions in descending order of its own magnitude. After every few dimensions the smallest and
largest contributions that the rest can still make decide which candidates may matter, and only these are read on.

The anchors are the queries of the search: every block of vectors is compared with all of them. They are sent to
the executors in rounds of at most ``ROUND_ANCHORS``, so more anchors take more passes, not more memory.
A task keeps only each anchor's best few of a block.

Components are scaled and rounded down to whole numbers, so scores are exact and equal everywhere. Scaled components
beyond 2**27 count as 2**27, and a shorter vector as if it went on with zeros. Rows without an id or a label, and those
without a vector or with a null or non-finite component, take no part. Equal scores rank by id. An anchor without
positives, or a positive without negatives, gives no rows; so does an empty table.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesforge.plans.workspace import materialize

POSITIVES = 5
NEGATIVES = 5
MARGIN = 80  # percent of the positive's score
SCALE = 256
ROUND_ANCHORS = 20_000
STEP = 8  # dimensions read between two looks at the bounds
LARGEST = 2**27


def usable_vectors(table: DataFrame, is_anchor: Column, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, vector, anchor`` for the rows that take part, with scaled whole components."""
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = table.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))

    def whole(x: Column) -> Column:
        return F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(F.greatest(F.lit(-1e15), F.least(F.lit(1e15), x.cast("double") * scale))))).cast("int")

    # Any kind of label will do, as labels are only compared.
    return rows.select("vec_id", F.xxhash64("label").alias("label"), F.transform("embedding", whole).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))


class Block:
    """Vectors held dimension by dimension, with the extremes of each dimension."""

    def __init__(self, rows: pd.DataFrame):
        vectors = rows["vector"].tolist()
        width = max(map(len, vectors))
        table = np.zeros((len(vectors), width))
        for row, vector in zip(table, vectors):
            row[: len(vector)] = vector
        largest = np.abs(table).max(initial=0)
        # Floating point is exact up to 2**53 and faster.
        self.columns = np.ascontiguousarray(table.T, np.float64 if largest * LARGEST * width < 2**53 else np.int64)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)
        self.ids, self.labels = rows["vec_id"].to_numpy(np.int64), rows["label"].to_numpy(np.int64)

    def scan(self, anchor: np.ndarray, alive: np.ndarray, low: float, high: float, count: int, below: float) -> tuple[np.ndarray, np.ndarray]:
        """Exact scores of the candidates ``alive`` between ``low`` and ``high`` that may be among the ``count`` best up to ``below``, or lie above it."""
        anchor = anchor[: len(self.columns)].astype(self.columns.dtype)
        order = np.argsort(-np.abs(anchor), kind="stable")
        order = order[: np.count_nonzero(anchor)]
        ends = anchor[order] * self.low[order], anchor[order] * self.high[order]
        rest = [np.r_[np.cumsum(bound(*ends)[::-1])[::-1], 0] for bound in (np.minimum, np.maximum)]
        scores = np.zeros(len(alive), self.columns.dtype)
        for start in range(0, len(order), STEP):
            if not len(alive):
                break
            some = order[start : start + STEP]
            scores = scores + anchor[some] @ self.columns[np.ix_(some, alive)]
            least, most = (r[min(start + STEP, len(order))] for r in rest)
            certain = scores[scores + most <= below]
            if len(certain) > count:
                low = max(low, np.partition(certain, -count)[-count] + least)
            keep = (scores + most >= low) & (scores + least <= high)
            alive, scores = alive[keep], scores[keep]
        within = (scores >= low) & (scores <= high)
        return alive[within], scores[within].astype(np.int64)

    def best(self, rows: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
        """Positions of the ``count`` highest scores, equal ones by id."""
        return np.lexsort((self.ids[rows], -scores))[:count]


def _compared(vectors: DataFrame, anchors: DataFrame, search, columns: str, round_anchors: int) -> DataFrame:
    """``search(block, anchor)`` for every block of vectors and every anchor, its rows led by the anchor's id."""
    n = anchors.count()
    rounds = max(1, -(-n // round_anchors))
    done = None
    for number in range(rounds):
        chosen = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(rounds)) == number)
        # At most about `round_anchors` queries.
        queries = vectors.sparkSession.sparkContext.broadcast([row.asDict() | {"vector": np.array(row.vector, np.int64)} for row in chosen.toLocalIterator()])

        def compare(batches: Iterator[pd.DataFrame], queries=queries) -> Iterator[pd.DataFrame]:
            names = [c.split()[0] for c in columns.split(", ")]
            for batch in batches:
                if len(batch):
                    block = Block(batch)
                    rows = [(query["vec_id"], *row) for query in queries.value for row in search(block, query)]
                    yield pd.DataFrame(rows, columns=names)

        part = materialize(vectors.mapInPandas(compare, columns), "negative_scores")
        done = part if done is None else done.union(part)
    return done


def _first(rows: DataFrame, keys: list[str], score: str, name: str, count: int) -> DataFrame:
    """The ``count`` rows of each key with the highest scores, equal ones by id, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), name)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def best_positives(vectors: DataFrame, anchors: DataFrame, count: int = POSITIVES, round_anchors: int = ROUND_ANCHORS) -> DataFrame:
    """``anchor_id, positive_id, positive_score, rank``: each anchor's best other vectors of its label."""

    def search(block: Block, anchor: dict):
        same = np.flatnonzero((block.labels == anchor["label"]) & (block.ids != anchor["vec_id"]))
        rows, scores = block.scan(anchor["vector"], same, -np.inf, np.inf, count, np.inf)
        return [(int(block.ids[rows[i]]), int(scores[i])) for i in block.best(rows, scores, count)]

    found = _compared(vectors, anchors, search, "anchor_id long, positive_id long, positive_score long", round_anchors)
    return _first(found, ["anchor_id"], "positive_score", "positive_id", count)


def hard_negatives(
    table: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    margin: int = MARGIN,
    scale: int = SCALE,
    round_anchors: int = ROUND_ANCHORS,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for a table ``vec_id, embedding, label``."""
    vectors = materialize(usable_vectors(table, is_anchor, scale), "vectors")
    anchors = vectors.where("anchor").select("vec_id", "label", "vector")
    vectors = vectors.select("vec_id", "label", "vector")
    chosen = materialize(best_positives(vectors, anchors, positives, round_anchors), "positives").drop("rank")
    scores = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("positive_scores"))

    def search(block: Block, anchor: dict):
        limits = anchor["positive_scores"]
        other = np.flatnonzero(block.labels != anchor["label"])
        rows, found = block.scan(anchor["vector"], other, -(-margin * min(limits) // 100), max(limits), negatives, min(limits))
        for limit in limits:
            within = np.flatnonzero((margin * limit <= 100 * found) & (found <= limit))
            for i in within[block.best(rows[within], found[within], negatives)]:
                yield limit, int(block.ids[rows[i]]), int(found[i])

    columns = "anchor_id long, positive_score long, negative_id long, negative_score long"
    found = _compared(vectors, anchors.join(scores, "vec_id"), search, columns, round_anchors)
    found = _first(found, ["anchor_id", "positive_score"], "negative_score", "negative_id", negatives)
    return chosen.join(found, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
