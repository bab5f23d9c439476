"""Revisions, rejected points and repeated fetches on made-up landings with known answers."""

import datetime as dt

from seriesforge import schemas
from seriesforge.operators import refine, vintages

D = dt.date
AT = dt.datetime(2024, 1, 1)


def _landings(spark, rows):
    """Envelopes from ``(fetch_id, series_id, run_date, [(date, value), ...] or None)``."""
    names = schemas.BRONZE_ENVELOPES.fieldNames()
    full = [
        dict(fetch_id=i, series_id=s, run_date=run, source="made-up", n_points=len(p or []), points=p, fetched_at=AT)
        for i, s, run, p in rows
    ]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in full], schemas.BRONZE_ENVELOPES)


def test_first_and_final_release_of_revised_observations(spark):
    day, other = "01/01/2024", "02/01/2024"
    points = refine.flatten_points(
        _landings(
            spark,
            [
                (1, "7", D(2024, 1, 3), [(day, "5"), (day, "6"), (other, "-0.0")]),
                (2, "7", D(2024, 1, 4), [(day, "4"), (other, "0")]),
                (3, "7", D(2024, 1, 5), [(day, "5"), (other, "0.0")]),
                (4, "8", D(2024, 1, 3), [(day, "NaN")]),
                (5, "8", D(2024, 1, 4), [(day, "NaN")]),
            ],
        )
    )
    (row,) = vintages.revision_audit(points).collect()
    assert tuple(row) == ("7", D(2024, 1, 1), 3, 3, D(2024, 1, 3), 6.0, D(2024, 1, 5), 5.0)
    stats = {r.series_id: tuple(r)[1:] for r in vintages.release_revision_stats(points).collect()}
    assert stats == {"7": (2, 1, 1.0, 1.0), "8": (1, 0, None, None)}


def test_a_repeated_fetch_is_quarantined_once(spark):
    bad = (1, "7", D(2024, 1, 3), [("x", "5"), ("01/01/2024", "5"), ("01/01/2024", None), ("x", "y")])
    rows = refine.rejected_points(_landings(spark, [bad, bad])).collect()
    assert sorted((r.position, r.reason) for r in rows) == [(1, "bad_date"), (3, "bad_value"), (4, "bad_both")]


def test_changes_between_two_run_dates(spark):
    jan, feb, mar = "01/01/2024", "01/02/2024", "01/03/2024"
    env = _landings(
        spark,
        [
            (1, "7", D(2024, 3, 2), [(jan, "10"), (feb, "20"), (mar, "30")]),
            (2, "7", D(2024, 3, 3), [(jan, "8"), (feb, "20.000000001")]),
            (3, "8", D(2024, 3, 2), [(jan, "NaN"), (feb, "-0.0")]),
            (4, "8", D(2024, 3, 3), [(jan, "NaN"), (feb, "0"), (mar, "1")]),
            (5, "9", D(2024, 3, 4), [(jan, "1")]),
        ],
    )
    silver = {(r.series_id, r.obs_date.month): (r.change, r.old_value, r.new_value) for r in vintages.silver_changes_between_runs(env, D(2024, 3, 2), D(2024, 3, 3)).collect()}
    assert silver == {("7", 1): ("update", 10.0, 8.0), ("7", 2): ("update", 20.0, 20.000000001), ("8", 3): ("insert", None, 1.0)}
    gold = {(r.series_id, r.month): tuple(r)[2:] for r in vintages.gold_changes_between_runs(env, D(2024, 3, 2), D(2024, 3, 3)).collect()}
    # February's average moves by less than rounding, but its change from January does not; March stays.
    assert gold == {
        ("7", "2024-01"): ("update", 10.0, 8.0, None, None),
        ("7", "2024-02"): ("update", 20.0, 20.000000001, 100.0, 150.0),
        ("8", "2024-03"): ("insert", None, 1.0, None, None),
    }
