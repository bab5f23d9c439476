"""Row-set comparison of a Spark result with an expected result, with float tolerance."""

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["bronze_envelopes", "fetch_responses", "bronze_files", "series_catalog", "ingest_schedules"]


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if v == 0:
            return 0.0
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a, b, rel, abs_tol):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol) or (math.isinf(a) and a == b)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def mismatches(actual, expected, rel=1e-9, abs_tol=1e-9, limit=5):
    """Rows of either side without a match on the other, as (missing, unexpected)."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    missing, unexpected = [], []
    if len(a) != len(e):
        ak, ek = Counter(map(_key, a)), Counter(map(_key, e))
        return list((ek - ak).elements())[:limit], list((ak - ek).elements())[:limit]
    for x, y in zip(a, e):
        if not _close(x, y, rel, abs_tol):
            unexpected.append(x)
            missing.append(y)
            if len(missing) >= limit:
                break
    return missing, unexpected
