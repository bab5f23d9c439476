"""Personal data in texts, found from anchors.

An Aho-Corasick automaton runs over each text once and stops at anchors: at-signs, plus signs,
digits, schemes and words that announce an identifier. A small deterministic parser then expands each
anchor to the boundaries of what it may belong to and validates the result. Every parser moves
forward only, so the work is linear even in very long texts.

=======  ==================================================================================
email    local part, ``@``, a domain of two or more labels
ip       four numbers of at most 255
card     16 to 19 digits, single spaces or hyphens between them, with a valid Luhn sum
phone    ``+`` and 8 to 15 digits with spaces, brackets, dots or hyphens between them
login    user information in an address such as ``https://name:word@host``
account  an account number after a word for it: an IBAN with a valid checksum or 8 to 17 digits
=======  ==================================================================================

The first four kinds are what a leftmost, non-overlapping search for their patterns finds; a match
that fails its check is dropped. Positions count characters, the end is exclusive. A null text counts
as empty.
"""

import re
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesforge.llm.tables import read_table

PATTERNS = ("email", "ip", "card", "phone")
KINDS = (*PATTERNS, "login", "account")
CUES = ("iban", "account", "acct", "konto", "compte", "cuenta")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/?#@]+@[A-Za-z0-9.-]+")
_ACCOUNT = re.compile(r"(?: ?(?:no|nr|number))?[ .:#]{1,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?|[0-9]{8,17})(?![A-Za-z0-9])")


@cache
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word in ("@", "+", "://", *"0123456789"):
        automaton.add_word(word, (word if not word.isdigit() else "digit", len(word)))
    for cue in CUES:
        for word in (cue, cue.capitalize(), cue.upper()):
            automaton.add_word(word, ("cue", len(word)))
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _is_account(number: str) -> bool:
    plain = number.replace(" ", "")
    return plain.isdigit() or int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def find(text: str | None) -> list[tuple[str, int, int]]:
    """All spans ``(kind, start, end)`` of one text, by kind and then by start."""
    text = text or ""
    spans = []
    email_end = dotted_end = digits_end = 0
    for last, (anchor, length) in _anchors().iter(text):
        at = last - length + 1
        if anchor == "digit":
            if at >= dotted_end:
                dotted_end = _DOTTED.match(text, at).end()
                start, parts = at, text[at:dotted_end].split(".")
                for i in range(0, len(parts) - 3, 4):
                    end = start + sum(map(len, parts[i : i + 4])) + 3
                    if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts[i : i + 4]):
                        spans.append(("ip", start, end))
                    start = end + 1
            if at >= digits_end and (found := _DIGITS.match(text, at)):
                digits_end = found.end()
                digits = found[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and luhn(digits):
                    spans.append(("card", at, digits_end))
        elif anchor == "@":
            start = at
            while start > email_end and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (found := _DOMAIN.match(text, at + 1)):
                email_end = found.end()
                spans.append(("email", start, email_end))
        elif anchor == "+":
            if (found := _PHONE.match(text, at)) and 8 <= sum(c.isdigit() for c in found[0]) <= 15:
                spans.append(("phone", at, found.end()))
        elif anchor == "://":
            if found := _LOGIN.match(text, last + 1):
                spans.append(("login", last + 1, found.end()))
        elif (found := _ACCOUNT.match(text, last + 1)) and _is_account(found[1]):
            spans.append(("account", *found.span(1)))
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))


def personal_data(text: Column) -> Column:
    """Column of the spans of personal data in a column of texts."""

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in find(t)] for t in texts], dtype=object)

    return of(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's spans as ``kind:start:end`` and their counts."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", personal_data(docs["text"]).alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*PATTERNS))
    kinds = F.col("found.kind")
    counts = ((F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in PATTERNS)
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
