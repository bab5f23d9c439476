import datetime as dt

from seriesforge.operators.refine import flatten_points
from seriesforge.operators.vintages import from_several_sources, source_disagreements
from tests.fixtures import envelopes


def test_only_runs_of_several_sources_are_compared(spark):
    def row(n, day, source, value):
        return (n, "11", dt.date(2024, 2, day), source, 1, [{"date_text": "01/01/2024", "value_text": value}])

    landed = envelopes(spark, [row(1, 1, "A", "-0.0"), row(2, 1, "B", "0.0"), row(3, 2, "A", "NaN"), row(4, 2, "B", "2"), row(5, 3, "A", "1"), row(6, 3, "A", "2")])
    several = from_several_sources(landed)
    assert {r.fetch_id for r in several.collect()} == {1, 2, 3, 4}
    found = source_disagreements(flatten_points(several)).collect()
    assert [(r.run_date.day, r.n_sources, r.n_values, r.min_value) for r in found] == [(2, 2, 2, 2.0)]
