"""Requests that make up for lost runs, and compounded monthly rates. All values are made up."""

import datetime as dt

import pytest

from seriesforge import schemas
from seriesforge.operators import prices

D = dt.date
NAN = float("nan")


def gold(spark, series):
    rows = [(s, m, v, v, v, 1, None, None) for s, months in series.items() for m, v in months.items()]
    return spark.createDataFrame(rows, schemas.GOLD)


def catalog(spark, **units):
    return spark.createDataFrame([(s, s, u) for s, u in units.items()] * 2, schemas.SERIES_CATALOG)


def test_rates_are_null_over_absent_months(spark):
    months = [f"2023-{m:02d}" for m in range(2, 13)] + ["2024-01", "2024-02", "2024-04"]
    found = prices.accumulated_rates(gold(spark, {"r": dict.fromkeys(months, 1.0), "x": {"2024-01": 2.0}}), catalog(spark, r="% a.m.", x="% a.a."))
    rows = {r.month: (r.rate_12m, r.rate_ytd) for r in found.collect()}
    assert len(rows) == len(months)
    year = pytest.approx((1.01**12 - 1) * 100)
    assert rows["2023-12"] == (None, None)  # January is absent
    assert rows["2024-01"] == (year, pytest.approx(1.0))
    assert rows["2024-02"] == (year, pytest.approx(2.01))
    assert rows["2024-04"] == (None, None)


def test_prices_of_the_latest_month_with_a_rate(spark):
    rates = {"2023-11": 50.0, "2024-01": 10.0, "2024-03": -50.0, "2024-04": NAN}
    money = {"2023-09": 1.0, "2023-12": 10.0, "2024-01": 100.0, "2024-03": 7.0, "2024-04": 5.0}
    table = gold(spark, {"rate": rates, "m": money, "x": money})
    found = prices.constant_prices(table, catalog(spark, m="R$", x="US$", rate="% a.m."), "rate").collect()
    assert {r.month: (r.base_month, pytest.approx(r.real_value), r.n_missing) for r in found} == {
        "2023-09": ("2024-03", 1.5 * 1.1 * 0.5, 3),
        "2023-12": ("2024-03", 10 * 1.1 * 0.5, 1),
        "2024-01": ("2024-03", 50.0, 1),
        "2024-03": ("2024-03", 7.0, 0),
    }
    assert prices.constant_prices(table, catalog(spark, m="R$"), "absent").count() == 0
