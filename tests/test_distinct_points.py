"""Texts that overlapping windows land many times are parsed once."""

import datetime as dt

from pyspark.sql import functions as F

from seriesforge.operators.refine import distinct_points, refine_silver
from seriesforge.operators.vintages import first_release_values
from tests.fixtures import envelopes


def test_texts_are_parsed_after_grouping(spark):
    plan = refine_silver(envelopes(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE" in plan
    assert "RLIKE" not in plan[plan.rindex("Aggregate ["):]


def test_first_release_from_distinct_points(spark):
    points = [{"date_text": "01/01/2024", "value_text": "1.0"}]
    rows = [(n, "11", dt.date(2024, 2, n), "TEST", 1, points) for n in (3, 2, 4)]
    distinct = distinct_points(envelopes(spark, rows), F.min)
    assert [(r.value, r.first_run_date) for r in first_release_values(distinct).collect()] == [(1.0, dt.date(2024, 2, 2))]
    assert distinct.count() == 1
