"""Properties of the refinement over generated landings: unique silver keys, independence from
row order and partitioning, replays change nothing, and gold accounts for every silver row."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seriesforge import schemas
from seriesforge.operators import monthly, refine

# Generated landings are made up for the test and include deliberately malformed dates and values.
DATE_TEXT = st.one_of(
    st.dates(min_value=dt.date(2023, 11, 1), max_value=dt.date(2024, 3, 31)).map(lambda d: d.strftime("%d/%m/%Y")),
    st.sampled_from(["31/02/2024", "2024-01-05", "", " 01/01/2024", None]),
)
VALUE_TEXT = st.one_of(
    st.decimals(min_value=-1000, max_value=1000, places=2, allow_nan=False).map(str),
    st.sampled_from(["NaN", "Infinity", "-0.00", "1,5", "abc", "", None, " 4.25 "]),
)
POINT = st.tuples(DATE_TEXT, VALUE_TEXT)
ENVELOPE = st.tuples(
    st.sampled_from(["21", "0189", "189"]),
    st.dates(min_value=dt.date(2024, 1, 1), max_value=dt.date(2024, 4, 30)),
    st.sampled_from(["CENTRAL-API", "MIRROR-API"]),
    st.lists(POINT, max_size=6),
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, envelopes):
    rows = [
        (i, s, r, src, len(pts), [{"date_text": a, "value_text": b} for a, b in pts], dt.datetime(2024, 5, 1))
        for i, (s, r, src, pts) in enumerate(envelopes)
    ]
    return spark.createDataFrame(rows, schemas.BRONZE_ENVELOPES)


def _rows(df):
    return sorted((tuple(str(v) for v in r) for r in df.collect()))


@SETTINGS
@given(st.lists(ENVELOPE, min_size=1, max_size=12))
def test_silver_properties(spark, envelopes):
    env = _frame(spark, envelopes)
    silver = refine.refine_silver(env)
    assert silver.groupBy("series_id", "obs_date").count().where("count > 1").count() == 0
    shuffled = refine.refine_silver(env.repartition(3).orderBy(F.rand(7)))
    replayed = refine.refine_silver(env.unionByName(env))
    assert _rows(silver) == _rows(shuffled) == _rows(replayed)
    gold = monthly.build_gold(silver)
    total = gold.agg(F.sum("n_obs")).first()[0] or 0
    assert total == silver.count()
