"""Encoding and decoding with a SentencePiece model of the byte-pair kind.

The model's pieces, a table of fixed size, are sent to every executor. No piece joins a character to a
following space or a line break, nor a letter to certain marks, so a text falls into short units that can
be encoded apart. Each worker remembers the tokens of units it has met, up to a fixed number. Inside a
unit neighbouring pieces merge in the order of the model's scores. Characters without a piece become
their bytes. Nothing is shuffled.

Null and empty texts have no tokens and decode to an empty text.
"""

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesforge.llm.tables import read_table

MODEL = "piece_bpe_32k.model"
REMEMBERED = 200_000
BATCH = 200
LONG = 100  # characters from which a heap finds the next merge faster than a scan
SPACE = "▁"


@dataclass
class Pieces:
    """Scores and ids of a model's pieces, and the bytes that each id stands for."""

    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: list[int]
    data: list[bytes]
    units: re.Pattern
    known: dict[str, list[int]] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> "Pieces":
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        scores, ids, byte_ids, data = {}, {}, [0] * 256, []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
                data.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                data.append(b"")
            else:
                piece = piece.replace(SPACE, " ")
                scores[piece], ids[piece] = model.get_score(i), i
                data.append(piece.encode())
        joined = {b for piece in ids for a, b in zip(piece, piece[1:]) if a.isalpha()}
        marks = re.escape("".join(c for c in ".,;:!?#*$%&()<>\"'" if c not in joined))
        words = rf" *[^\W\d_]+(?=[{marks}])|" if marks else ""
        return cls(scores, ids, byte_ids, data, re.compile(rf"{words} *[^ \n]+| +|\n"))

    def merge(self, unit: str) -> list[str]:
        """Pieces of one unit: the best-scored pair of neighbours merges first, the leftmost of equal ones."""
        if len(unit) > LONG:
            return self._merge_long(unit)
        parts, score, none = list(unit), self.scores.get, float("-inf")
        pairs = [score(a + b, none) for a, b in zip(parts, parts[1:])]
        while pairs and (best := max(pairs)) > none:
            i = pairs.index(best)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i:
                pairs[i - 1] = score(parts[i - 1] + parts[i], none)
            if i < len(pairs):
                pairs[i] = score(parts[i] + parts[i + 1], none)
        return parts

    def _merge_long(self, unit: str) -> list[str]:
        scores, parts, n = self.scores, list(unit), len(unit)
        right, left = list(range(1, n + 1)), list(range(-1, n))
        pairs = [(-scores[pair], i, pair) for i, pair in enumerate(map(str.__add__, parts, parts[1:])) if pair in scores]
        heapify(pairs)
        while pairs:
            _, i, pair = heappop(pairs)
            j = right[i]
            if not parts[i] or j >= n or parts[i] + parts[j] != pair:
                continue
            parts[i], parts[j], right[i] = pair, "", right[j]
            left[right[i]] = i
            for a, b in ((left[i], i), (i, right[i])):
                if a >= 0 and b < n and (pair := parts[a] + parts[b]) in scores:
                    heappush(pairs, (-scores[pair], a, pair))
        return [part for part in parts if part]

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of one text."""
        known, tokens = self.known, []
        for unit in self.units.findall(" " + text.replace(SPACE, " ")) if text else ():
            ids = known.get(unit)
            if ids is None:
                ids = []
                for part in self.merge(unit):
                    if part in self.ids:
                        ids.append(self.ids[part])
                    else:
                        ids += [self.byte_ids[b] for b in part.encode("utf-8", "replace")]
                if len(known) < REMEMBERED:
                    known[unit] = ids
            tokens += ids
        return np.array(tokens, np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.data.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def _shared(model: str | None):
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    return SparkSession.active().sparkContext.broadcast(Pieces.load(path))


def encode(text: Column, model: str | None = None) -> Column:
    """Column of token ids; ``model`` is a file's path, by default the one in ``TOKENIZER_DIR``."""
    pieces = _shared(model)

    @F.pandas_udf("array<int>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([pieces.value.encode(t) for t in texts], dtype=object)

    return of(text)


def decode(tokens: Column, model: str | None = None) -> Column:
    """Column of the texts that token ids stand for."""
    pieces = _shared(model)

    @F.pandas_udf("string")
    def of(rows: pd.Series) -> pd.Series:
        return pd.Series(["" if ids is None else pieces.value.decode(ids) for ids in rows], dtype=object)

    return of(tokens)


def token_report(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Every document's tokens and whether they decode to its text, in one pass over the texts.

    Results leave a task in small batches, so it holds the tokens of a few hundred documents at most.
    """
    pieces = _shared(model)

    def there_and_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                part = whole.slice(at, BATCH)
                texts = part["text"].to_pylist()
                tokens = [pieces.value.encode(t) for t in texts]
                same = [pieces.value.decode(ids) == (t or "") for ids, t in zip(tokens, texts)]
                ends = np.cumsum([0, *map(len, tokens)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, np.concatenate(tokens))
                yield pa.record_batch([part["doc_id"], pa.array(np.diff(ends).astype(np.int64)), lists, pa.array(same)], ["doc_id", "n_tokens", "tokens", "decodes"])

    return docs.select("doc_id", "text").mapInArrow(there_and_back, "doc_id long, n_tokens long, tokens array<int>, decodes boolean")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded, with a check of the round trip."""
    return token_report(read_table(spark, data_dir, "documents"))
