"""Answers and stored files with odd contents, and rows that only a strict comparison tells apart."""

import datetime as dt

from pyspark.sql import functions as F

from seriesforge.operators import approx, reports, seasonality, vintages
from tests.compare import mismatches

D = dt.date


def _envelopes(spark, landings):
    rows = [(i, "7", run, "x", 1, [(day, value)], dt.datetime(2024, 1, 1)) for i, (run, day, value) in enumerate(landings)]
    return spark.createDataFrame(
        rows,
        "fetch_id long, series_id string, run_date date, source string, n_points long, points array<struct<date_text: string, value_text: string>>, fetched_at timestamp",
    )


def test_a_change_that_appears_later_is_listed(spark):
    env = _envelopes(spark, [(D(2020, 5, 20), "15/05/2020", "10"), (D(2020, 7, 20), "15/04/2020", "8")])
    found = {r.month: (r.change, r.new_pct) for r in vintages.gold_changes_between_runs(env, D(2020, 6, 1), D(2020, 8, 1)).collect()}
    assert found.keys() == {"2020-04", "2020-05"} and found["2020-05"][1] == 25.0


def test_one_step_is_one_level_change(spark):
    months = [f"{2020 + i // 12}-{i % 12 + 1:02d}" for i in range(36)]
    gold = spark.createDataFrame([("7", m, 5.0 if i < 18 else 6.0) for i, m in enumerate(months)], "series_id string, month string, avg_value double")
    assert [r.kind for r in seasonality.changepoint_detection(gold).collect()] == ["level"]


def test_latest_value_and_largest_move(spark):
    silver = spark.createDataFrame([("a", D(2024, 1, 2), 1.0), ("a", D(2024, 1, 3), 0.5), ("b", D(2023, 1, 1), 7.0)], "series_id string, obs_date date, value double")
    assert sorted(map(tuple, reports.latest_values(silver).collect())) == [("a", D(2024, 1, 3), 0.5), ("b", D(2023, 1, 1), 7.0)]
    moves = [("a", "2024-01", None), ("a", "2024-02", -3.0), ("a", "2024-03", 3.0), ("a", "2024-04", float("nan")), ("b", "2024-01", None)]
    gold = spark.createDataFrame(moves, "series_id string, month string, pct_change double")
    assert [tuple(r) for r in reports.largest_moves(gold).collect()] == [("a", "2024-02", -3.0)]


def test_monthly_median_is_close(spark):
    silver = spark.range(1, 29).select(F.lit("a").alias("series_id"), F.make_date(F.lit(2024), F.lit(1), F.col("id").cast("int")).alias("obs_date"), F.col("id").cast("double").alias("value"))
    row = approx.approx_monthly_median(silver).first().asDict()
    assert row["series_id"] == "a" and any(isinstance(v, float) and 14 <= v <= 15 for v in row.values())


def test_a_duplicated_row_is_a_mismatch():
    assert mismatches([("a", 1), ("a", 1), ("b", 2)], [("a", 1), ("b", 2)]) != ([], [])
