"""Analytics and approximate summaries against brute-force answers computed in the test."""

import math

from pyspark.sql import functions as F

from seriesforge import schemas
from seriesforge.operators import analytics, approx, refine
from seriesforge.sources.tables import read_table


def _gold_rows(spark):
    # Made-up monthly averages with a gap, a NaN and a negative value.
    rows = [
        ("a", "2023-11", 10.0), ("a", "2023-12", 12.0), ("a", "2024-02", 9.0), ("a", "2024-03", 15.0),
        ("b", "2024-01", float("nan")), ("b", "2024-02", 3.0),
        ("c", "2024-01", -2.0),
    ]
    data = [(s, m, v, v, v, 1, None, None) for s, m, v in rows]
    return spark.createDataFrame(data, schemas.GOLD), rows


def test_ewma_follows_the_recursion(spark):
    gold, rows = _gold_rows(spark)
    got = {(r.series_id, r.month): r.ewma for r in analytics.ewma_monthly(gold).collect()}
    expected, last = {}, {}
    for s, m, v in rows:
        e = v if s not in last else 0.3 * v + 0.7 * last[s]
        last[s] = e
        expected[(s, m)] = e
    assert set(got) == set(expected)
    for k, e in expected.items():
        assert (math.isnan(e) and math.isnan(got[k])) or math.isclose(got[k], e, rel_tol=1e-12), k


def test_coverage_gaps_and_rolling_windows_use_calendar_months(spark):
    gold, _ = _gold_rows(spark)
    gaps = [(r.series_id, r.month, r.next_month) for r in analytics.coverage_gaps(gold).collect()]
    assert gaps == [("a", "2024-01", "2024-02")]
    roll = {(r.series_id, r.month): (r.n_months, r.avg_3m) for r in analytics.rolling_3m_average(gold).collect()}
    assert roll[("a", "2024-02")] == (2, 10.5)
    assert roll[("a", "2024-03")] == (2, 12.0)


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_approx_quantiles_and_median_within_rank_error(spark, data_dir):
    silver = refine.refine_silver(read_table(spark, data_dir, "bronze_envelopes"))
    finite = silver.where(~F.isnan("value") & (F.abs("value") != float("inf")))
    values = {}
    for r in finite.select("series_id", "value").collect():
        values.setdefault(r.series_id, []).append(r.value)
    out = approx.approx_value_quantiles(silver).collect()
    assert {r.series_id for r in out} == set(values)
    for r in out:
        assert r.n == len(values[r.series_id])
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(values[r.series_id], got, q), (r.series_id, q)


def test_approx_distinct_dates_within_five_percent(spark, data_dir):
    env = read_table(spark, data_dir, "bronze_envelopes")
    points = refine.flatten_points(env)
    exact = {r.series_id: r.n for r in refine.refine_silver(env).groupBy("series_id").agg(F.count("*").alias("n")).collect()}
    valid = {r.series_id: r.n for r in refine.valid_points(env).groupBy("series_id").agg(F.count("*").alias("n")).collect()}
    for r in approx.approx_distinct_observations(points).collect():
        e = exact[r.series_id]
        assert abs(r.approx_dates - e) <= max(1, 0.05 * e)
        assert r.n_valid_points == valid[r.series_id]


def test_breadth_takes_the_lower_median_over_series(spark):
    changes = {"a": -1.5, "b": 0.0, "c": -0.0, "d": 2.0, "e": 2.0, "f": 2.0, "g": float("nan"), "h": None}
    gold = spark.createDataFrame([(s, "2024-02", c) for s, c in changes.items()] + [("a", "2024-03", 4.0)], "series_id string, month string, pct_change double")
    found = {r.month: tuple(r)[1:] for r in analytics.monthly_breadth(gold).collect()}
    assert found == {"2024-02": (6, 3, 1, 2, 0.5, 0.0), "2024-03": (1, 1, 0, 0, 1.0, 4.0)}
