"""Layers found under a root folder, updates by year, and the profile of raw files. All values are made up."""

import datetime as dt
import os

import pytest
from seriesforge.operators import json_profile
from tests.compare import mismatches

D = dt.date


def same(a, b):
    return mismatches([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()]) == ([], [])


def files(root):
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_profile_of_odd_files(spark):
    bodies = ['{"a": 1, "a": null, "dados": [{"data": "x", "valor": 1.5}, {"data": null}, 3, []]}', '{"dados": {"data": 1}}', "[1]", "NaN", "{", "", '"x" 1', "true", "1e999"]
    table = spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "path string, body string").repartition(3)
    got = {(r.field, r.json_type): (r.n_files, r.n_values) for r in json_profile.bronze_schema_profile(table).collect()}
    assert got == {
        ("$", "object"): (2, 2), ("$", "array"): (1, 1), ("$", "invalid"): (4, 4), ("$", "boolean"): (1, 1), ("$", "number"): (1, 1),
        ("a", "null"): (1, 1), ("dados", "array"): (1, 1), ("dados", "object"): (1, 1),
        ("dados[]", "object"): (1, 2), ("dados[]", "number"): (1, 1), ("dados[]", "array"): (1, 1),
        ("dados[].data", "string"): (1, 1), ("dados[].data", "null"): (1, 1), ("dados[].valor", "number"): (1, 1),
    }
