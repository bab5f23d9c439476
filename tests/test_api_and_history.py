"""Live runs, history loads and the API as a table, with a stand-in for the API. All answers are made up."""

import datetime as dt
import json
import re
import sys

import pytest
from pyspark import cloudpickle

from seriesforge import schemas
from seriesforge.functions.parsing import parse_value
from seriesforge.plans.history import load_history
from seriesforge.sources.api_table import api_table
from tests.fixtures import catalog, envelopes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

D = dt.date
URL = "https://api.test/{code}?from={start}&to={end}"


def daily_answers(url, timeout):
    """One point a day; series 99 is down for windows that start in 2024, and windows of over 91 days are refused."""
    code, first, last = re.fullmatch(r"https://api.test/(.*)\?from=(.*)&to=(.*)", url).groups()
    first, last = (dt.datetime.strptime(day, "%d/%m/%Y").date() for day in (first, last))
    if (code == "99" and first.year >= 2024) or (last - first).days > 90:
        return 500, None, "refused"
    days = [first + dt.timedelta(n) for n in range((last - first).days + 1)]
    return 200, json.dumps([{"data": f"{day:%d/%m/%Y}", "valor": f"{day.day}.5"} for day in days]), None


def test_history_before_the_first_observation(spark, scratch):
    found = load_history(spark, catalog(spark), envelopes(spark), scratch, URL, D(2023, 10, 16), D(2024, 4, 2), daily_answers, 3)
    assert {r.series_id: tuple(r)[2:] for r in found.collect()} == {
        "11": (2, 106, D(2023, 10, 16), D(2024, 1, 29)),
        "1": (1, 91, D(2023, 10, 16), D(2024, 1, 14)),
        "433": (1, 77, D(2023, 10, 16), D(2023, 12, 31)),
    }
    # The first window of series 99 was answered, but it lands nothing as the second one failed.
    failed = spark.read.parquet(f"{scratch}/reports/failed_history").collect()
    assert [(r.series_id, r.error) for r in failed] == [("99", "refused")]
    silver = spark.read.schema(schemas.SILVER).parquet(f"{scratch}/silver")
    assert silver.where("series_id = '11'").count() == 106 + 4
    assert silver.where("series_id = '11' and obs_date = '2024-01-30'").first().value == 10.0


def test_no_history_is_needed(spark, scratch):
    found = load_history(spark, catalog(spark), envelopes(spark), scratch, URL, D(2024, 4, 3), D(2024, 4, 2), daily_answers)
    assert found.count() == 0 and spark.read.parquet(f"{scratch}/gold").count() > 0


def test_the_api_is_read_as_a_table(spark):
    spark = spark.newSession()
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(api_table(daily_answers))
    points = spark.read.format("series_api").option("url", URL).option("requestsPerTask", 2).load()
    wanted = points.where("series_id IN ('011', '21') AND obs_date > '2023-01-01' AND obs_date <= '2023-12-31'")
    assert wanted.rdd.getNumPartitions() == 4
    rows = wanted.withColumn("value", parse_value("value_text")).collect()
    assert len({(r.series_id, r.obs_date) for r in rows}) == len(rows) == 2 * 364
    assert {r.series_id for r in rows} == {"011", "21"} and all(r.value == r.obs_date.day + 0.5 for r in rows)
    by_option = spark.read.format("series_api").options(url=URL, series="99, 7", start="2023-05-01", end="2023-05-03").load()
    assert by_option.count() == 6
    with pytest.raises(Exception, match="both ends"):
        points.where("series_id = '7' and obs_date > '2023-01-01'").collect()
    with pytest.raises(Exception, match="series 99"):
        points.where("series_id = '99' and obs_date = '2024-01-01'").collect()
