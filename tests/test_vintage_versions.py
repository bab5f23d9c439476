"""Versions of observations, and the split of the raw layer into kept and archived fetches. All values are made up."""

import datetime as dt
import random

from pyspark.sql import functions as F

from seriesforge import schemas
from seriesforge.operators import refine, vintages
from seriesforge.plans import compaction
from seriesforge.sources.layers import read_layer
from tests.compare import mismatches

D = dt.date


def landed(spark, runs):
    """Envelopes of ``(series_id, run_date, {day of January: value text})``, each landed later than the one before."""
    rows = [
        (i, s, run, "TEST", len(points), [(f"{d:02d}/01/2024", v) for d, v in points.items()], dt.datetime(2024, 6, 1) + dt.timedelta(hours=i))
        for i, (s, run, points) in enumerate(runs)
    ]
    return spark.createDataFrame(rows, schemas.BRONZE_ENVELOPES)


def test_versions_over_gaps_returning_values_and_late_landings(spark):
    envelopes = landed(
        spark,
        [
            ("11", D(2024, 2, 5), {1: "2.0", 2: "NaN", 3: "0.0"}),
            ("11", D(2024, 2, 1), {1: "1.0", 2: "NaN", 3: "-0.0"}),  # landed after a later run
            ("11", D(2024, 2, 2), {1: "1.0"}),
            ("11", D(2024, 2, 3), {1: ""}),  # a run without the value ends no version
            ("11", D(2024, 2, 7), {1: "1.0"}),  # the value returns
            ("11", D(2024, 2, 7), {1: "0.5"}),
        ],
    )
    versions = vintages.build_vintages(refine.flatten_points(envelopes))
    first = versions.where("obs_date = '2024-01-01'").orderBy("version").select("version", "valid_from", "valid_to", "value")
    assert [tuple(r) for r in first.collect()] == [
        (1, D(2024, 2, 1), D(2024, 2, 5), 1.0),
        (2, D(2024, 2, 5), D(2024, 2, 7), 2.0),
        (3, D(2024, 2, 7), None, 1.0),
    ]
    assert versions.where("obs_date > '2024-01-01'").agg(F.count("*"), F.max("version"), F.count("valid_to")).first() == (2, 1, 0)


def random_runs(seed):
    rng = random.Random(seed)
    texts = ["1.0", "2.0", "3.5", "NaN", "-0.0", "0.0", "", "n/d", "1,5"]
    runs = [(rng.choice(["11", "011"]), D(2024, 2, rng.randint(1, 20)), {d: rng.choice(texts) for d in rng.sample(range(1, 9), 4)}) for _ in range(120)]
    return runs + [("11", D(2024, 2, 3), {}), ("77", D(2024, 2, 3), {1: "bad"})]


def test_current_versions_equal_silver_as_of_every_run(spark):
    envelopes = landed(spark, random_runs(1)).cache()
    versions = vintages.build_vintages(refine.flatten_points(envelopes)).cache()
    for day in (1, 7, 13, 20):
        known = vintages.as_of_values(envelopes, D(2024, 2, day)).select("series_id", "obs_date", "value")
        missing, unexpected = mismatches(vintages.current_at(versions, D(2024, 2, day)).collect(), known.collect())
        assert not missing and not unexpected


def test_every_fetch_is_either_kept_or_archived_and_kept_ones_give_all_of_silver(spark, scratch):
    envelopes = landed(spark, random_runs(2))
    envelopes = envelopes.union(envelopes.where("fetch_id % 10 = 0"))  # repeated rows
    used = compaction.compact_bronze(spark, envelopes, scratch)
    silver = refine.refine_silver(envelopes)
    assert used.agg(F.sum("n_current")).first()[0] == silver.count()
    kept, archived = (read_layer(spark, f"{scratch}/{name}", schemas.BRONZE_ENVELOPES) for name in ("kept", "archived"))
    assert 0 < kept.count() < envelopes.count()
    assert not mismatches(kept.union(archived).collect(), envelopes.collect())[0]
    assert kept.join(archived, "fetch_id").count() == 0
    missing, unexpected = mismatches(refine.refine_silver(kept).collect(), silver.collect())
    assert not missing and not unexpected


def test_rows_of_a_repeated_landing_go_to_the_last_fetch_that_holds_them(spark, scratch):
    day = D(2024, 2, 5)
    envelopes = landed(spark, [("11", day, {1: "1.0", 2: "2.0"}), ("11", day, {2: "2.0", 3: "bad"}), ("11", day, {1: "0.5"}), ("12", day, {1: "1.0"})])
    used = compaction.compact_bronze(spark, envelopes, scratch)
    assert [r.n_current for r in used.orderBy("fetch_id").collect()] == [1, 1, 0, 1]


def test_envelopes_are_split_without_sorting_their_points(spark):
    envelopes = landed(spark, random_runs(3))
    found = compaction.rows_by_fetch(envelopes, refine.refine_silver(envelopes))
    split = compaction.split_envelopes(envelopes, spark.createDataFrame(found.collect(), found.schema))
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
