from seriesforge.sources.layers import LISTING_TASKS, listing_by_core
from tests.fixtures import envelopes


def test_listing_keeps_the_session_setting(spark):
    before = spark.conf.get(LISTING_TASKS)
    with listing_by_core(spark):
        assert int(spark.conf.get(LISTING_TASKS)) == 4 * spark.sparkContext.defaultParallelism
    assert spark.conf.get(LISTING_TASKS) == before
