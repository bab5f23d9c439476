"""Hand fixture with known answers: revisions, null copies, bad text, gaps, ties and zeros."""

import datetime as dt

from seriesforge.operators import monthly, refine, reports
from tests import fixtures

D = dt.date


def _silver(spark):
    return refine.refine_silver(fixtures.envelopes(spark))


def test_silver_keeps_latest_valid_point(spark):
    rows = {(r.series_id, r.obs_date): (r.value, r.run_date) for r in _silver(spark).collect()}
    assert len(rows) == 11
    assert rows[("11", D(2024, 1, 30))] == (10.0, D(2024, 2, 1))
    assert rows[("11", D(2024, 1, 31))] == (12.0, D(2024, 4, 2))
    assert rows[("11", D(2024, 2, 1))] == (14.0, D(2024, 4, 2))
    assert rows[("11", D(2024, 4, 1))] == (7.0, D(2024, 4, 2))
    assert ("11", D(2024, 2, 2)) not in rows
    assert {k[0] for k in rows} == {"1", "11", "433", "7"}


def test_gold(spark):
    gold = {(r.series_id, r.month): r for r in monthly.build_gold(_silver(spark)).collect()}
    expected = {
        ("1", "2024-01"): (4.0, 4.0, 4.0, 1, None, None),
        ("1", "2024-02"): (5.0, 5.0, 5.0, 1, 4.0, 25.0),
        ("1", "2024-03"): (3.75, 3.75, 3.75, 1, 5.0, -25.0),
        ("11", "2024-01"): (11.0, 10.0, 12.0, 2, None, None),
        ("11", "2024-02"): (14.0, 14.0, 14.0, 1, 11.0, 27.27),
        ("11", "2024-04"): (7.0, 7.0, 7.0, 1, 14.0, -50.0),
        ("433", "2024-01"): (0.0, 0.0, 0.0, 1, None, None),
        ("433", "2024-02"): (-0.2, -0.2, -0.2, 1, 0.0, None),
        ("433", "2024-03"): (0.1, 0.1, 0.1, 1, -0.2, -150.0),
        ("7", "2024-04"): (1.5, 1.5, 1.5, 1, None, None),
    }
    assert set(gold) == set(expected)
    for k, v in expected.items():
        r = gold[k]
        assert (r.avg_value, r.min_value, r.max_value, r.n_obs, r.prev_avg_value, r.pct_change) == v, k


def test_latest_and_largest_moves(spark):
    silver = _silver(spark)
    latest = {r.series_id: (r.obs_date, r.value) for r in reports.latest_values(silver).collect()}
    assert latest == {
        "1": (D(2024, 3, 15), 3.75),
        "11": (D(2024, 4, 1), 7.0),
        "433": (D(2024, 3, 1), 0.1),
        "7": (D(2024, 4, 1), 1.5),
    }
    moves = {r.series_id: (r.month, r.pct_change) for r in reports.largest_moves(monthly.build_gold(silver)).collect()}
    assert moves == {"1": ("2024-02", 25.0), "11": ("2024-04", -50.0), "433": ("2024-03", -150.0)}


def test_kpi_summary(spark):
    silver = _silver(spark)
    kpi = reports.kpi_summary(
        reports.latest_values(silver), reports.largest_moves(monthly.build_gold(silver)), fixtures.catalog(spark)
    )
    rows = {r.series_id: r for r in kpi.collect()}
    assert set(rows) == {"11", "1", "433", "99"}
    assert (rows["11"].label, rows["11"].value_label, rows["11"].highlight) == (
        "Taxa 11 (2024-04-01)",
        "7.0000 % a.a.",
        "Maior variação: -50.00% em 2024-04",
    )
    assert (rows["1"].value_label, rows["1"].highlight) == ("3.7500", "Maior variação: +25.00% em 2024-02")
    assert rows["433"].highlight == "Maior variação: -150.00% em 2024-03"
    assert (rows["99"].label, rows["99"].value_label, rows["99"].highlight) == ("Sem dados 99", "sem dado", None)
    assert rows["99"].latest_date is None and rows["99"].move_pct is None


def test_keep_any_returns_a_whole_landed_point(spark):
    env = fixtures.envelopes(spark)
    anyrows = refine.refine_silver(env, keep="any").collect()
    points = {tuple(r) for r in refine.valid_points(env).collect()}
    assert len(anyrows) == 11
    assert all(tuple(r) in points for r in anyrows)


def test_series_trend_and_detail(spark):
    gold = monthly.build_gold(_silver(spark))
    trend = reports.series_trend(gold, fixtures.catalog(spark), "11").collect()
    assert [r.month for r in trend] == ["2024-01", "2024-02", "2024-04"]
    assert trend[0].name == "Taxa 11"
    assert reports.series_trend(gold, fixtures.catalog(spark), "7").count() == 0
    detail = reports.series_detail(gold, "11")
    assert detail.columns[0] == "Month" and detail.count() == 3


def test_dimension_coverage(spark):
    cov = {r.series_id: (r.listed, r.has_data, r.silver_rows) for r in reports.dimension_coverage(_silver(spark), fixtures.catalog(spark)).collect()}
    assert cov["99"] == (True, False, 0)
    assert cov["7"] == (False, True, 1)
    assert cov["11"] == (True, True, 4)
