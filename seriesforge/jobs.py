"""Runnable jobs: each reads the refinery's tables from a data folder and returns a DataFrame.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet`` (``bronze_envelopes``, ``fetch_responses``, ``bronze_files``,
``series_catalog``, ``ingest_schedules``). Jobs that must store layers write them below the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), in a fresh folder per run, and
return what they stored. The others return lazy DataFrames; nothing is collected.
"""

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesforge import schemas
from seriesforge.operators import analytics, approx, audit, ingest, json_profile, leading, modeling, monthly, prices, refine, reports, seasonality, vintages
from seriesforge.plans import compaction, daily, incremental, landing, layers, withdrawal, yearly
from seriesforge.plans.workspace import materialize, run_dir
from seriesforge.sources.layers import read_layer, write_layer
from seriesforge.sources.tables import read_table

# Parameters of the jobs that take one: the run-date cutoffs of the vintage comparisons and of
# the incremental refresh, the series charted by the trend view, and the staleness threshold.
AS_OF = _dt.date(2020, 12, 31)
CHANGES_FROM = _dt.date(2020, 6, 30)
CHANGES_TO = _dt.date(2020, 12, 31)
INCREMENTAL_CUTOFF = _dt.date(2021, 1, 1)
YEARLY_CUTOFF = _dt.date(2025, 1, 1)
TREND_SERIES = "21"
STALE_DAYS = 60
FAULTY_SOURCE = "MIRROR-API"
FAULTY_RUNS = (_dt.date(2018, 1, 1), _dt.date(2025, 12, 31))


def _envelopes(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "bronze_envelopes")


def _silver(spark, data_dir) -> DataFrame:
    return refine.refine_silver(_envelopes(spark, data_dir))


def _gold(spark, data_dir) -> DataFrame:
    return monthly.build_gold(_silver(spark, data_dir))


def _points(spark, data_dir) -> DataFrame:
    return refine.flatten_points(_envelopes(spark, data_dir))


def _catalog(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "series_catalog")


# Raw layer audits -------------------------------------------------------------------------------


def flatten_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed point as a typed row, before validation or deduplication."""
    return _points(spark, data_dir)


def rejected_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points whose date or value does not parse, written to the quarantine next to silver."""
    root = run_dir(spark, "rejected_points")
    path = layers.layer_paths(root)["quarantine"]
    write_layer(refine.rejected_points(_envelopes(spark, data_dir)), path, partition_by=())
    return read_layer(spark, path, schemas.REJECTED_POINTS)


def point_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.point_quality_profile(_envelopes(spark, data_dir))


def envelope_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.envelope_count_audit(_envelopes(spark, data_dir))


def duplicate_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.duplicate_fetches(_envelopes(spark, data_dir))


def bronze_run_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.bronze_run_inventory(_envelopes(spark, data_dir))


def missing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.missing_runs(_envelopes(spark, data_dir))


def bronze_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last landing per series and run date, stored partitioned by series and run date."""
    path = f"{run_dir(spark, 'bronze_current_state')}/bronze_state"
    state = materialize(audit.bronze_current_state(_envelopes(spark, data_dir)), "bronze_current_state")
    write_layer(state, path, partition_by=("series_id", "run_date"), replace="partitions")
    # Returned from the first copy rather than by listing the one-folder-per-day tree back.
    return state


def bronze_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return json_profile.bronze_schema_profile(read_table(spark, data_dir, "bronze_files"))


def compact_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fetches silver still needs; the envelopes are stored as kept and archived ones."""
    return compaction.compact_bronze(spark, _envelopes(spark, data_dir), run_dir(spark, "compact_bronze"))


def withdraw_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation affected by taking back the faulty runs of one source."""
    root = run_dir(spark, "withdraw_runs")
    envelopes = _envelopes(spark, data_dir)
    silver = layers.write_silver(spark, envelopes, f"{root}/before")
    return withdrawal.withdraw_runs(spark, envelopes, silver, f"{root}/after", FAULTY_SOURCE, *FAULTY_RUNS)


# Silver and gold --------------------------------------------------------------------------------


def refine_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver, written partitioned by series (replacing the table) and returned as stored."""
    return layers.write_silver(spark, _envelopes(spark, data_dir), run_dir(spark, "refine_silver"))


def keep_any_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return refine.refine_silver(_envelopes(spark, data_dir), keep="any")


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold built from stored silver and written partitioned by series."""
    root = run_dir(spark, "build_gold")
    silver = layers.write_silver(spark, _envelopes(spark, data_dir), root)
    return layers.write_gold(spark, silver, root)


def refresh_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.refresh_layers(spark, _envelopes(spark, data_dir), run_dir(spark, "refresh_layers"))


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental.incremental_refresh(
        spark, _envelopes(spark, data_dir), run_dir(spark, "incremental_refresh"), INCREMENTAL_CUTOFF, "year"
    )


def update_silver_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the runs since the cutoff changed in silver stored by series and year."""
    return yearly.update_silver_by_year(spark, _envelopes(spark, data_dir), run_dir(spark, "update_silver_by_year"), YEARLY_CUTOFF)


def monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.monthly_stats(_silver(spark, data_dir))


def quarterly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.quarterly_stats(_silver(spark, data_dir))


def annual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.annual_stats(_silver(spark, data_dir))


def month_end_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.month_end_values(_silver(spark, data_dir))


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = materialize(_silver(spark, data_dir), "gold_reconciliation")
    return audit.gold_reconciliation(silver, monthly.build_gold(silver))


# Dashboard reports ------------------------------------------------------------------------------


def monthly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_history(_gold(spark, data_dir))


def latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_values(_silver(spark, data_dir))


def largest_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.largest_moves(_gold(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = materialize(_silver(spark, data_dir), "kpi_summary")
    return reports.kpi_summary(
        reports.latest_values(silver),
        reports.largest_moves(monthly.build_gold(silver)),
        _catalog(spark, data_dir),
    )


def series_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.series_trend(_gold(spark, data_dir), _catalog(spark, data_dir), TREND_SERIES)


def series_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail table of the charted series: month, statistics and change under display headings."""
    return reports.series_detail(_gold(spark, data_dir), TREND_SERIES)


def dimension_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dimension_coverage(_silver(spark, data_dir), _catalog(spark, data_dir))


def top_movers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_movers_by_month(_gold(spark, data_dir))


def monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_panel(_gold(spark, data_dir))


def stale_series(spark: SparkSession, data_dir: str) -> DataFrame:
    env = _envelopes(spark, data_dir)
    return reports.stale_series(refine.refine_silver(env), env, STALE_DAYS)


# Analytics --------------------------------------------------------------------------------------


def yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.yoy_change(_gold(spark, data_dir))


def rolling_3m_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rolling_3m_average(_gold(spark, data_dir))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.seasonal_profile(_gold(spark, data_dir))


def value_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.value_zscore_outliers(_gold(spark, data_dir))


def correlation_with_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.correlation_with_benchmark(_gold(spark, data_dir))


def linear_trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.linear_trend_slope(_gold(spark, data_dir))


def ewma_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.ewma_monthly(_gold(spark, data_dir))


def rebased_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rebased_index(_gold(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.max_drawdown(_gold(spark, data_dir))


def daily_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_filled_series(_silver(spark, data_dir))


def monthly_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_breadth(_gold(spark, data_dir))


def frequency_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.frequency_inference(_silver(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.coverage_gaps(_gold(spark, data_dir))


def accumulated_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.accumulated_rates(_gold(spark, data_dir), _catalog(spark, data_dir))


def constant_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.constant_prices(materialize(_gold(spark, data_dir), "constant_prices"), _catalog(spark, data_dir))


def convert_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.convert_currency(materialize(_silver(spark, data_dir), "convert_currency"), _catalog(spark, data_dir))


def leading_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return leading.leading_indicators(materialize(_gold(spark, data_dir), "leading_indicators"))


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.seasonal_adjustment(materialize(_gold(spark, data_dir), "seasonal_adjustment"))


def changepoint_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.changepoint_detection(_gold(spark, data_dir))


def series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.series_forecast(_gold(spark, data_dir))


def series_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.series_clustering(materialize(_gold(spark, data_dir), "series_clustering"))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_value_quantiles(_silver(spark, data_dir))


def approx_monthly_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_monthly_median(_silver(spark, data_dir))


def approx_distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_observations(_points(spark, data_dir))


# Vintages ---------------------------------------------------------------------------------------


def as_of_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return vintages.as_of_values(_envelopes(spark, data_dir), AS_OF)


def build_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every observation, written partitioned by series and returned as stored."""
    path = layers.layer_paths(run_dir(spark, "build_vintages"))["vintages"]
    write_layer(vintages.build_vintages(_points(spark, data_dir)), path, sort_by=("obs_date", "valid_from"))
    return read_layer(spark, path, schemas.VINTAGES)


def first_release_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return vintages.first_release_values(refine.distinct_points(_envelopes(spark, data_dir), F.min))


def revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return vintages.revision_audit(_points(spark, data_dir))


def release_revision_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return vintages.release_revision_stats(_points(spark, data_dir))


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return vintages.publication_lag(_points(spark, data_dir))


def silver_changes_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return vintages.silver_changes_between_runs(_envelopes(spark, data_dir), CHANGES_FROM, CHANGES_TO)


def gold_changes_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return vintages.gold_changes_between_runs(_envelopes(spark, data_dir), CHANGES_FROM, CHANGES_TO)


def source_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    return vintages.source_disagreements(refine.flatten_points(vintages.from_several_sources(_envelopes(spark, data_dir))))


# Ingest -----------------------------------------------------------------------------------------


def plan_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.plan_requests(read_table(spark, data_dir, "ingest_schedules"))


def recovery_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.recovery_requests(read_table(spark, data_dir, "ingest_schedules"), _envelopes(spark, data_dir))


def response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.response_validation(read_table(spark, data_dir, "fetch_responses"))


def ingest_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_daily_report(read_table(spark, data_dir, "fetch_responses"))


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every usable answer as a bronze envelope and return the manifest."""
    root = layers.layer_paths(run_dir(spark, "ingest_bronze"))["bronze"]
    return landing.ingest_bronze(spark, read_table(spark, data_dir, "fetch_responses"), root)


def daily_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the answers, rebuild silver and gold, and return gold."""
    responses = read_table(spark, data_dir, "fetch_responses")
    return daily.daily_end_to_end(spark, responses, run_dir(spark, "daily_end_to_end"))
