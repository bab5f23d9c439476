import random

from seriesforge.llm import url_filter

ALLOW = ["example.net/en/", "org/fr/", "a.org", "b.org/x", "same.org/"]
BLOCK = ["net/", "example.com/de/", "org/", "b.org/x/y", "same.org/"]


def brute_force(url):
    """Longest fitting entry, tried one by one."""
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host, path = "".join(c.lower() if c.isascii() else c for c in rest[:end]), rest[end:]
    path = path[: min([path.find(c) for c in "?#" if c in path] or [len(path)])]
    fitting = []
    for verdict, entries in (("allow", ALLOW), ("block", BLOCK)):
        for entry in entries:
            h, _, p = entry.partition("/")
            p = entry[len(h) :]
            if (host == h or host.endswith("." + h)) and path.startswith(p):
                fitting.append((len(h.split(".")), len(p), verdict, entry))
    verdict, entry = max(fitting)[2:] if fitting else ("allow", None)
    return host, path, entry, verdict


def test_verdicts_match_brute_force(spark):
    rng = random.Random(8)
    hosts = ["net", "example.net", "WWW.Example.NET", "xexample.net", "example.com", "a.org", "b.org", "c.b.org", "org.", "same.org", "É.org", "net:80", ""]
    paths = ["", "/", "/en", "/en/", "/en/1", "/english", "/de/", "/fr/x", "//", "/x", "/x/y", "/xy", "?/en/", "#a", "/en/?q=://b", "/x//y"]
    urls = [f"{rng.choice(['http', 'https', ''])}://{h}{p}" for h in hosts for p in paths] + [None, "", "net/", "a:/b", "x" * 100_000]
    table = spark.createDataFrame([(i, u, "extra") for i, u in enumerate(urls)], "page_id long, url string, host string")
    judged = table.select("page_id", url_filter.judge(table["url"], ALLOW, BLOCK).alias("j")).select("page_id", "j.*").collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged} == {i: brute_force(u) for i, u in enumerate(urls)}
    kept = url_filter.filter_pages(table, ALLOW, BLOCK)
    assert kept.columns == table.columns
    assert sorted(r.page_id for r in kept.collect()) == [i for i, u in enumerate(urls) if brute_force(u)[3] == "allow"]
    assert url_filter.filter_pages(table.limit(0), ALLOW, BLOCK).count() == 0
