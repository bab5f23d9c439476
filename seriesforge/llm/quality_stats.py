"""Plain statistics of a text that quality rules are made of."""

from collections import Counter

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
WINDOW = 3
FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capital_words", "n_stops", "n_distinct_words")


def text_stats(text: str | None) -> tuple[int, ...]:
    """The values named in ``FIELDS`` for one text; a null text counts as empty.

    Words are runs between ASCII white space. ``n_dup_lines`` counts lines with a word that equal an
    earlier line, ``n_repeat_words`` the words inside windows of three words that occur more than once.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    n_symbols = sum(raw.count(c) for c in SYMBOLS.encode())
    chars = len(text or "") - sum(map((text or "").count, " \t\n\v\f\r"))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, until = Counter(windows), 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + WINDOW - max(i, until)
                until = i + WINDOW
    capitals = sum(w.isupper() for w in words)
    stops = sum(w.endswith((b".", b"!", b"?")) for w in words)
    return len(words), chars, n_symbols, len(lines) - len(set(lines)), repeated, len(lines), capitals, stops, len(set(words))


def stats(text: Column) -> Column:
    """Struct column of the statistics in ``FIELDS``."""

    @F.pandas_udf(", ".join(f"{name} long" for name in FIELDS))
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_stats(t) for t in texts], columns=list(FIELDS))

    return of(text)
