import math

import pytest
from pyspark.sql import functions as F

from seriesforge.functions.parsing import is_finite, month_key, parse_obs_date, parse_value, quarter_key

# Made-up point texts, including deliberately malformed ones.
DATE_CASES = [
    ("29/02/2024", "2024-02-29"),
    ("31/02/2024", None),
    ("1/2/2024", None),
    ("01/02/24", None),
    ("2024-02-01", None),
    ("", None),
    (" 03/03/2022", None),
    ("03/03/2022 ", None),
    ("13/13/2020", None),
    (None, None),
]

VALUE_CASES = [
    ("1.5", 1.5),
    (" 4.25 ", 4.25),
    ("1e3", 1000.0),
    ("-0.00", 0.0),
    ("-12.75", -12.75),
    ("1,5", None),
    ("abc", None),
    ("", None),
    ("-", None),
    ("n/d", None),
    ("null", None),
    ("3.1.4", None),
    ("1.5d", None),
    ("0x1p3", None),
    ("inf", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", DATE_CASES)
def test_parse_obs_date(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(parse_obs_date("t").alias("d")).first()
    assert (None if row.d is None else row.d.isoformat()) == expected


@pytest.mark.parametrize("text,expected", VALUE_CASES)
def test_parse_value(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(parse_value("t").alias("v")).first()
    assert row.v == expected


def test_special_values_parse_as_non_finite(spark):
    rows = spark.createDataFrame([("NaN",), ("Infinity",), ("-Infinity",)], "t string").select(
        parse_value("t").alias("v"), is_finite(parse_value("t")).alias("f")
    ).collect()
    assert math.isnan(rows[0].v) and rows[1].v == math.inf and rows[2].v == -math.inf
    assert [r.f for r in rows] == [False, False, False]


def test_parsing_ignores_ansi_mode(spark):
    prev = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            df = spark.createDataFrame([("31/02/2024", "abc")], "d string, v string")
            row = df.select(parse_obs_date("d").alias("d"), parse_value("v").alias("v")).first()
            assert row.d is None and row.v is None
    finally:
        spark.conf.set("spark.sql.ansi.enabled", prev)


def test_calendar_keys(spark):
    row = (
        spark.createDataFrame([("2024-11-05",)], "d string")
        .select(F.to_date("d").alias("d"))
        .select(month_key("d").alias("m"), quarter_key("d").alias("q"))
        .first()
    )
    assert (row.m, row.q) == ("2024-11", "2024-Q4")
