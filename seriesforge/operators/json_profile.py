"""Which fields and JSON types the stored raw files hold, whatever a declared schema expects.

A reader with a declared schema turns a field of a new type into null without a word. This profile shows it.
"""

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Types of the values that the JSON parser gives.
JSON_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}
POINTS_FIELD = "dados"


def _not_json(word: str):
    raise ValueError(f"{word} is not JSON")


def fields_of(body: str) -> Counter:
    """How often each ``(field, type)`` occurs in one file.

    ``$`` is the whole file, ``dados[]`` an element of its points and ``dados[].name`` a field of one.
    Of a name repeated in an object the last value counts.
    """
    try:
        # Numbers stay text inside, so that neither their size nor their precision matters.
        whole = json.loads(body, parse_constant=_not_json, parse_int=lambda _: 0, parse_float=lambda _: 0)
    except (ValueError, RecursionError):
        return Counter({("$", "invalid"): 1})
    found = Counter({("$", JSON_TYPES[type(whole)]): 1})
    if isinstance(whole, dict):
        found.update((name, JSON_TYPES[type(value)]) for name, value in whole.items())
        points = whole.get(POINTS_FIELD)
        for point in points if isinstance(points, list) else []:
            found[f"{POINTS_FIELD}[]", JSON_TYPES[type(point)]] += 1
            if isinstance(point, dict):
                found.update((f"{POINTS_FIELD}[].{name}", JSON_TYPES[type(value)]) for name, value in point.items())
    return found


def bronze_schema_profile(files: DataFrame) -> DataFrame:
    """``field, json_type, n_files, n_values`` over all files ``(path, body)``.

    Tasks open the files and send one row for each field and type of a batch to be summed.
    """

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n_files, n_values = Counter(), Counter()
            for body in batch["body"]:
                found = fields_of(body)
                n_files.update(found.keys())
                n_values.update(found)
            rows = [(*key, n, n_values[key]) for key, n in n_files.items()]
            yield pd.DataFrame(rows, columns=["field", "json_type", "n_files", "n_values"])

    counts = files.select("body").mapInPandas(profile, "field string, json_type string, n_files long, n_values long")
    return counts.groupBy("field", "json_type").agg(F.sum("n_files").alias("n_files"), F.sum("n_values").alias("n_values"))


# Expected result in DuckDB SQL over the stored files, used to test the operator above.
BRONZE_SCHEMA_PROFILE_SQL = """
WITH f AS (SELECT path, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM bronze_files),
o AS (SELECT path, unnest(json_keys(j)) AS k, j FROM f WHERE json_type(j) = 'OBJECT'),
e AS (SELECT path, unnest(CAST(j->'dados' AS JSON[])) AS p FROM f WHERE json_type(j->'dados') = 'ARRAY'),
k AS (SELECT path, unnest(json_keys(p)) AS k, p FROM e WHERE json_type(p) = 'OBJECT'),
v AS (SELECT path, '$' AS field, coalesce(json_type(j), 'invalid') AS t FROM f
      UNION ALL SELECT path, k, json_type(j->k) FROM o
      UNION ALL SELECT path, 'dados[]', json_type(p) FROM e
      UNION ALL SELECT path, 'dados[].' || k, json_type(p->k) FROM k)
SELECT field, CASE WHEN t IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN 'number' WHEN t = 'VARCHAR' THEN 'string' ELSE lower(t) END AS json_type,
       count(DISTINCT path) AS n_files, count(*) AS n_values
FROM v GROUP BY ALL
"""
