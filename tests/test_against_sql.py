"""Each job compared with the DuckDB statement that states its result, over the same tables."""

import os

import pytest

from seriesforge import jobs
from seriesforge.operators import analytics, json_profile, monthly, prices, refine, reports, vintages
from seriesforge.plans import compaction, withdrawal
from tests.compare import duckdb_rows, mismatches
from tests.conftest import data_root

EXPECTED_SQL = {
    "flatten_points": refine.POINTS_SQL,
    "refine_silver": refine.SILVER_SQL,
    "rejected_points": refine.REJECTED_POINTS_SQL,
    "build_gold": monthly.GOLD_SQL,
    "monthly_stats": monthly.MONTHLY_STATS_SQL,
    "quarterly_stats": monthly.QUARTERLY_STATS_SQL,
    "annual_stats": monthly.ANNUAL_STATS_SQL,
    "month_end_values": monthly.MONTH_END_VALUES_SQL,
    "monthly_history": reports.MONTHLY_HISTORY_SQL,
    "kpi_summary": reports.KPI_SUMMARY_SQL,
    "series_trend": reports.SERIES_TREND_SQL,
    "dimension_coverage": reports.DIMENSION_COVERAGE_SQL,
    "top_movers_by_month": reports.TOP_MOVERS_BY_MONTH_SQL,
    "monthly_panel": reports.MONTHLY_PANEL_SQL,
    "stale_series": reports.STALE_SERIES_SQL,
    "yoy_change": analytics.YOY_CHANGE_SQL,
    "rolling_3m_average": analytics.ROLLING_3M_AVERAGE_SQL,
    "seasonal_profile": analytics.SEASONAL_PROFILE_SQL,
    "value_zscore_outliers": analytics.VALUE_ZSCORE_OUTLIERS_SQL,
    "correlation_with_benchmark": analytics.CORRELATION_WITH_BENCHMARK_SQL,
    "linear_trend_slope": analytics.LINEAR_TREND_SLOPE_SQL,
    "rebased_index": analytics.REBASED_INDEX_SQL,
    "max_drawdown": analytics.MAX_DRAWDOWN_SQL,
    "daily_filled_series": analytics.DAILY_FILLED_SERIES_SQL,
    "monthly_breadth": analytics.MONTHLY_BREADTH_SQL,
    "frequency_inference": analytics.FREQUENCY_INFERENCE_SQL,
    "coverage_gaps": analytics.COVERAGE_GAPS_SQL,
    "as_of_values": vintages.AS_OF_VALUES_SQL,
    "first_release_values": vintages.FIRST_RELEASE_VALUES_SQL,
    "revision_audit": vintages.REVISION_AUDIT_SQL,
    "release_revision_stats": vintages.RELEASE_REVISION_STATS_SQL,
    "publication_lag": vintages.PUBLICATION_LAG_SQL,
    "silver_changes_between_runs": vintages.SILVER_CHANGES_BETWEEN_RUNS_SQL,
    "gold_changes_between_runs": vintages.GOLD_CHANGES_BETWEEN_RUNS_SQL,
    "source_disagreements": vintages.SOURCE_DISAGREEMENTS_SQL,
    "build_vintages": vintages.BUILD_VINTAGES_SQL,
    "compact_bronze": compaction.COMPACT_BRONZE_SQL,
    "bronze_schema_profile": json_profile.BRONZE_SCHEMA_PROFILE_SQL,
    "accumulated_rates": prices.ACCUMULATED_RATES_SQL,
    "constant_prices": prices.CONSTANT_PRICES_SQL,
    "convert_currency": prices.CONVERT_CURRENCY_SQL,
    "withdraw_runs": withdrawal.WITHDRAW_RUNS_SQL.format(source=jobs.FAULTY_SOURCE, first=jobs.FAULTY_RUNS[0], last=jobs.FAULTY_RUNS[1]),
    "refresh_layers": monthly.GOLD_SQL,
    "incremental_refresh": monthly.GOLD_SQL,
}

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_job_matches_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    df = getattr(jobs, name)(spark, data_dir)
    cols, expected = duckdb_rows(data_dir, EXPECTED_SQL[name])
    assert df.columns == cols
    missing, unexpected = mismatches([tuple(r) for r in df.collect()], expected)
    assert not missing and not unexpected, (missing, unexpected)
