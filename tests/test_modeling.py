"""Forecasts against the smoothing recursion computed in the test, and clusters of made-up
series with two clearly different behaviours."""

import math

from seriesforge import schemas
from seriesforge.operators.modeling import series_clustering, series_forecast


def _gold(spark, series):
    rows = []
    for sid, values in series.items():
        for i, v in enumerate(values):
            month = f"{2020 + i // 12:04d}-{i % 12 + 1:02d}"
            pct = None if i == 0 else round((v - values[i - 1]) / values[i - 1] * 100, 2)
            rows.append((sid, month, v, v, v, 1, None, pct))
    return spark.createDataFrame(rows, schemas.GOLD)


def _holt(values, alpha=0.5, beta=0.3):
    level, trend = values[1], values[1] - values[0]
    errors = []
    for y in values[2:]:
        predicted = level + trend
        errors.append(y - predicted)
        new_level = alpha * y + (1 - alpha) * predicted
        trend = beta * (new_level - level) + (1 - beta) * trend
        level = new_level
    return level, trend, math.sqrt(sum(e * e for e in errors) / len(errors))


def test_forecast_follows_holt_recursion(spark):
    values = [10.0, 11.0, 11.5, 13.0, 12.5, 14.0, 15.5, 15.0]
    out = sorted(series_forecast(_gold(spark, {"s": values, "tiny": [1.0, 2.0]})).collect(), key=lambda r: r.horizon)
    short = [r for r in out if r.series_id == "tiny"]
    assert len(short) == 3 and all(r.forecast is r.lower is r.upper is None and r.n_months == 2 for r in short)
    out = [r for r in out if r.series_id == "s"]
    assert [(r.series_id, r.month) for r in out] == [("s", "2020-09"), ("s", "2020-10"), ("s", "2020-11")]
    level, trend, sigma = _holt(values)
    for r in out:
        assert math.isclose(r.forecast, level + r.horizon * trend, rel_tol=1e-12)
        assert math.isclose(r.upper - r.forecast, 1.959964 * sigma * math.sqrt(r.horizon), rel_tol=1e-9)
        assert r.n_months == len(values)


def test_clustering_separates_calm_and_wild_series(spark):
    # Same alternating shape in every series; the calm ones move by tenths, the wild ones by tens.
    calm = {f"calm{i}": [100.0 + (0.1 + 0.01 * i) * (-1) ** j for j in range(30)] for i in range(4)}
    wild = {f"wild{i}": [100.0 + (30.0 + i) * (-1) ** j for j in range(30)] for i in range(4)}
    out = {r.series_id: r.cluster for r in series_clustering(_gold(spark, {**calm, **wild, "short": [1.0, 2.0, 3.0]}), k=2).collect()}
    assert out.pop("short") is None
    assert len(out) == 8
    assert len({out[s] for s in calm}) == 1 and len({out[s] for s in wild}) == 1
    assert out["calm0"] != out["wild0"]
