"""Seasonal adjustment and change points on made-up monthly series with known structure."""

import math

from seriesforge import jobs, schemas
from seriesforge.operators.seasonality import changepoint_detection, seasonal_adjustment
from tests.fixtures import envelopes


def _gold(spark, series):
    rows = []
    for sid, values in series.items():
        for i, v in enumerate(values):
            month = f"{2018 + i // 12:04d}-{i % 12 + 1:02d}"
            rows.append((sid, month, v, v, v, 1, None, None))
    return spark.createDataFrame(rows, schemas.GOLD)


def test_seasonal_adjustment_removes_a_regular_pattern(spark):
    pattern = [3, 1, -2, -4, -1, 0, 2, 4, 1, -1, -2, -1]
    values = [100 + 0.5 * i + pattern[i % 12] for i in range(48)]
    out = {r.month: r for r in seasonal_adjustment(_gold(spark, {"s": values})).collect()}
    centred = [p - sum(pattern) / 12 for p in pattern]
    for i in range(48):
        r = out[f"{2018 + i // 12:04d}-{i % 12 + 1:02d}"]
        assert math.isclose(r.seasonal, centred[i % 12], abs_tol=1e-9)
        assert math.isclose(r.adjusted, 100 + 0.5 * i + sum(pattern) / 12, abs_tol=1e-9)
    short = seasonal_adjustment(_gold(spark, {"short": values[:12]})).collect()
    assert all(r.seasonal is None and r.adjusted == r.avg_value for r in short)


def test_changepoint_finds_one_level_shift_and_one_volatility_shift(spark):
    level = [10.0, 10.2, 9.9, 10.1, 10.0, 9.8, 10.1, 10.0, 9.9, 10.2] + [20.0, 20.1, 19.9, 20.2, 20.0, 19.8, 20.1, 20.0, 19.9, 20.1]
    calm = [5.0 + 0.01 * (-1) ** i for i in range(12)]
    wild = [5.0 + 2.0 * (-1) ** i for i in range(12)]
    found = changepoint_detection(_gold(spark, {"lvl": level, "vol": calm + wild})).collect()
    lvl = [(r.month, r.kind) for r in found if r.series_id == "lvl" and r.kind == "level"]
    assert lvl == [("2018-11", "level")]
    vol = [r.month for r in found if r.series_id == "vol" and r.kind == "volatility"]
    assert vol == ["2019-01"]


def test_seasonal_adjustment_reads_the_landed_table_once(spark, scratch):
    envelopes(spark).write.parquet(f"{scratch}/bronze_envelopes.parquet")
    adjusted = jobs.seasonal_adjustment(spark, scratch)
    assert not [f for f in adjusted.inputFiles() if "bronze_envelopes" in f]
    assert adjusted.count() == 10
