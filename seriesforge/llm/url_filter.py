"""Allow and block lists for web addresses, judged by the longest entry that fits.

Entries such as ``example.net/en/`` go into one trie: first the host's labels from the right, then
the path's segments. An entry fits its host and all subdomains, for paths that start with its path.
Of several that fit, the one with the longest host wins, then the one with the longest path; the same
entry in both lists blocks. The trie is built from lists that the caller holds in memory and is sent
to every executor once, so the pages themselves are never shuffled.

The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with A-Z in lower
case; the path from there to ``?``, ``#`` or the end. A null address, or one without ``://``, has an
empty host and path, which no entry fits.
"""

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesforge.llm.tables import read_table

BLOCK = ("net/", "example.com/de/")
ALLOW = ("example.net/en/", "org/fr/")
OTHERWISE = "allow"

_PARTS = re.compile(r"([^/?#]*)([^?#]*)")
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def host_and_path(url: str | None) -> tuple[str, str]:
    _, found, rest = (url or "").partition("://")
    host, path = _PARTS.match(rest).groups() if found else ("", "")
    return host.translate(_LOWER), path


class Trie:
    """Entries by reversed host labels, then by path segments."""

    def __init__(self, allow: Iterable[str], block: Iterable[str]):
        self.hosts: dict = {}
        for verdict, entries in (("allow", allow), ("block", block)):
            for entry in entries:
                host, slash, path = entry.partition("/")
                if not host:
                    raise ValueError(f"entry without a host: {entry!r}")
                node = self.hosts
                for label in reversed(host.translate(_LOWER).split(".")):
                    node = node.setdefault("labels", {}).setdefault(label, {})
                *segments, tail = (slash + path).split("/")
                node = node.setdefault("paths", {})
                for segment in segments:
                    node = node.setdefault("segments", {}).setdefault(segment, {})
                node.setdefault("tails", {})[tail] = (verdict, entry)

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """Verdict and text of the longest entry that fits."""
        node, best = self.hosts, None
        for label in reversed(host.split(".")):
            node = node.get("labels", {}).get(label)
            if node is None:
                break
            best = self._longest_path(node.get("paths", {}), path) or best
        return best

    @staticmethod
    def _longest_path(node: dict | None, path: str) -> tuple[str, str] | None:
        best, at = None, 0
        while node is not None:
            fitting = [tail for tail in node.get("tails", {}) if path.startswith(tail, at)]
            if fitting:
                best = node["tails"][max(fitting, key=len)]
            end = path.find("/", at)
            if end < 0:
                break
            node, at = node.get("segments", {}).get(path[at:end]), end + 1
        return best


def judge(url: Column, allow: Iterable[str], block: Iterable[str], otherwise: str = OTHERWISE) -> Column:
    """Struct column ``host, path, rule, verdict``; ``rule`` is null where no entry fits."""
    trie = SparkSession.active().sparkContext.broadcast(Trie(allow, block))

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for urls in batches:
            parts = [host_and_path(u) for u in urls]
            found = [trie.value.match(*p) or (otherwise, None) for p in parts]
            yield pd.DataFrame([(*p, rule, verdict) for p, (verdict, rule) in zip(parts, found)], columns=["host", "path", "rule", "verdict"])

    return of(url)


def filter_pages(pages: DataFrame, allow: Iterable[str], block: Iterable[str], otherwise: str = OTHERWISE) -> DataFrame:
    """The pages whose ``url`` is allowed, with all their columns."""
    return pages.where(judge(pages["url"], allow, block, otherwise)["verdict"] == "allow")


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with its host, path, the entry that decides and the verdict."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", judge(pages["url"], ALLOW, BLOCK).alias("j")).select("page_id", "j.*")
