import datetime as dt

from seriesforge import schemas
from seriesforge.plans.withdrawal import from_runs, restored_observations


def test_affected_observations_are_looked_up_in_rebuilt_silver(spark):
    day, run = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    old = spark.createDataFrame([("21", "BAD", day, 1.0, run), ("7", "BAD", day, 2.0, run), ("9", "GOOD", day, 3.0, run)], schemas.SILVER)
    rebuilt = spark.createDataFrame([("21", "GOOD", day, 5.0, run), ("9", "GOOD", day, 3.0, run)], schemas.SILVER)
    found = restored_observations(old, rebuilt, from_runs("BAD", run, run))
    assert {(r.series_id, r.change, r.new_value) for r in found.collect()} == {("21", "update", 5.0), ("7", "delete", None)}
