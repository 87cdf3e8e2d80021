"""Compare every query that can be expressed in SQL with its reference SQL run in DuckDB."""

import re

import pytest

from tests.support import assert_matches_sql, physical_plan, force_group_splitting
from volgauge.plans import (
    bars,
    bars_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    inputs,
    inputs_sql,
    quality,
    quality_sql,
    regimes,
    regimes_sql,
    upkeep,
    upkeep_sql,
)
from volgauge.session import session_setting

REFERENCE_SQL = {
    bars.ingest_vendor_bars: bars_sql.VENDOR_BARS,
    bars.vendor_to_clean_run: bars_sql.CLEAN_VENDOR_BARS,
    bars.wide_quotes_to_long: bars_sql.LONG_QUOTES,
    bars.clean_bars: bars_sql.CLEAN_BARS,
    bars.clean_hourly_bars: bars_sql.CLEAN_HOURLY_BARS,
    bars.adjust_prices: bars_sql.ADJUSTED_BARS,
    bars.weekly_bars: bars_sql.WEEKLY_BARS,
    bars.ticks_to_hourly_bars: bars_sql.HOURLY_TRADE_BARS,
    bars.serve_fetch_requests: bars_sql.REQUESTED_BARS,
    bars.publish_bars_by_symbol: bars_sql.BARS_PER_SLUG,
    quality.check_download_columns: quality_sql.DOWNLOAD_COLUMN_CHECKS,
    quality.download_reconciliation: quality_sql.RECONCILED_DOWNLOADS,
    quality.panel_summary: quality_sql.PANEL_SUMMARY,
    quality.rejected_bars: quality_sql.REJECTED_BARS,
    quality.restated_bars: quality_sql.RESTATED_BARS,
    quality.context_coverage: quality_sql.CONTEXT_COVERAGE,
    quality.ticker_history_profile: quality_sql.TICKER_HISTORIES,
    quality.price_jumps: quality_sql.PRICE_JUMPS,
    quality.missing_session_runs: quality_sql.MISSED_SESSION_RUNS,
    quality.hourly_daily_reconciliation: quality_sql.RECONCILED_DAYS,
    features.index_context: features_sql.INDEX_CONTEXT,
    features.merge_index_context: features_sql.BARS_WITH_CONTEXT,
    features.hourly_prior_day_context: features_sql.HOURLY_BARS_WITH_PRIOR_CONTEXT,
    features.volatility_features: features_sql.VOLATILITY_FEATURES,
    features.point_in_time_features: features_sql.POINT_IN_TIME_FEATURES,
    features.custom_window_features: features_sql.LONG_WINDOW_FEATURES,
    features.ewma_volatility: features_sql.EWMA_VOLATILITY,
    features.range_volatility: features_sql.RANGE_VOLATILITY,
    features.tick_rolling_volatility: features_sql.TRADE_VOLATILITY,
    features.daily_tick_volatility: features_sql.DAILY_TRADE_VOLATILITY,
    features.most_volatile_tickers: features_sql.MOST_VOLATILE_TICKERS,
    regimes.build_labelled_features: regimes_sql.LABELLED_FEATURES,
    regimes.hourly_labelled_features: regimes_sql.HOURLY_LABELLED_FEATURES,
    regimes.library_feature_splits: regimes_sql.FEATURE_SPLITS,
    regimes.trailing_volatility_bins: regimes_sql.VOLATILITY_QUINTILES,
    regimes.regime_edges: regimes_sql.REGIME_EDGES,
    regimes.per_ticker_edges: regimes_sql.TICKER_EDGES,
    regimes.walk_forward_edges: regimes_sql.QUARTERLY_EDGES,
    regimes.regime_setting_sweep: regimes_sql.REGIMES_PER_SETTING,
    regimes.regime_counts: regimes_sql.REGIME_COUNTS,
    regimes.regime_transitions: regimes_sql.REGIME_TRANSITIONS,
    regimes.regime_spells: regimes_sql.REGIME_SPELLS,
    regimes.daily_regime_breadth: regimes_sql.DAILY_REGIME_BREADTH,
    regimes.label_lookahead_audit: regimes_sql.LOOKAHEAD_ROWS,
    regimes.adjustment_label_impact: regimes_sql.ADJUSTMENT_IMPACT,
    inputs.model_input_rows: inputs_sql.MODEL_INPUT_ROWS,
    inputs.split_overlap_check: inputs_sql.CUTOFF_CHECKS,
    inputs.standardized_features: inputs_sql.STANDARDIZED_FEATURES,
    inputs.balanced_class_weights: inputs_sql.CLASS_WEIGHTS,
    inputs.feature_profile_by_regime: inputs_sql.FEATURE_PROFILES,
    inputs.feature_correlations: inputs_sql.FEATURE_CORRELATIONS,
    inputs.feature_drift: inputs_sql.FEATURE_DRIFT,
    inputs.persistence_baseline: inputs_sql.PERSISTENCE_REPORT,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_COUNTS,
    evaluation.class_report: evaluation_sql.CLASS_REPORTS,
    evaluation.report_summary: evaluation_sql.REPORT_SUMMARIES,
    evaluation.ticker_model_scorecard: evaluation_sql.TICKER_SCORECARDS,
    evaluation.binary_auc: evaluation_sql.BINARY_AUC,
    evaluation.one_vs_rest_auc: evaluation_sql.ONE_VS_REST_AUC,
    evaluation.probability_calibration: evaluation_sql.CALIBRATION,
    evaluation.model_pair_comparison: evaluation_sql.MODEL_COMPARISONS,
    evaluation.metrics_document: evaluation_sql.RUN_DOCUMENTS,
    upkeep.raw_to_metrics_run: upkeep_sql.STAGE_EXTENTS,
    upkeep.upsert_clean_bars: upkeep_sql.BAR_CHANGES,
    upkeep.refresh_stored_features: upkeep_sql.REFRESHED_FEATURES,
    upkeep.stream_vendor_ingest: bars_sql.VENDOR_BARS,
    upkeep.stream_clean_merge: upkeep_sql.CLEAN_BARS_WITH_ARRIVAL,
    upkeep.stream_context_join: upkeep_sql.HOURLY_CLOSES_WITH_CONTEXT,
    upkeep.stream_five_minute_bars: upkeep_sql.TIMELY_FIVE_MINUTE_BARS,
    upkeep.stream_latest_features: upkeep_sql.LATEST_HOURLY_FEATURES,
    upkeep.stream_matured_labels: upkeep_sql.MATURED_LABELS,
    upkeep.stream_regime_alerts: upkeep_sql.REGIME_ALERTS,
    upkeep.stream_model_monitor: upkeep_sql.WEEKLY_MODEL_METRICS,
}

GROUP_SPLITTING_QUERIES = [
    quality.restated_bars,
    quality.ticker_history_profile,
    quality.price_jumps,
    features.index_context,
    features.range_volatility,
    features.point_in_time_features,
    features.custom_window_features,
    features.ewma_volatility,
    features.tick_rolling_volatility,
    regimes.build_labelled_features,
    regimes.per_ticker_edges,
    regimes.walk_forward_edges,
    regimes.regime_setting_sweep,
    regimes.regime_transitions,
    regimes.regime_spells,
    regimes.daily_regime_breadth,
    regimes.label_lookahead_audit,
    regimes.adjustment_label_impact,
    inputs.feature_profile_by_regime,
    evaluation.one_vs_rest_auc,
    upkeep.refresh_stored_features,
    upkeep.stream_regime_alerts,
]

TIMEZONE_SENSITIVE_QUERIES = [
    bars.clean_hourly_bars,
    bars.ticks_to_hourly_bars,
    bars.weekly_bars,
    bars.serve_fetch_requests,
    features.hourly_prior_day_context,
    features.daily_tick_volatility,
    inputs.split_overlap_check,
    upkeep.stream_five_minute_bars,
]


def name_of(query):
    return query.__name__


@pytest.fixture
def executed_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written or collected during the test."""
    plans, df_class = [], type(spark.range(0))

    def capture_plan(action):
        return lambda df: plans.append(physical_plan(df)) or action(df)

    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    for name in ("collect", "toArrow"):
        monkeypatch.setattr(df_class, name, capture_plan(getattr(df_class, name)))
    return plans


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=name_of)
def test_query_matches_reference_sql(spark, medium_data, executed_plans, query):
    assert_matches_sql(query(spark, medium_data), REFERENCE_SQL[query], medium_data)
    assert executed_plans
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python", "".join(executed_plans)
    )


@pytest.mark.parametrize("query", GROUP_SPLITTING_QUERIES, ids=name_of)
def test_splitting_large_groups_does_not_affect_results(spark, small_data, query):
    with force_group_splitting(spark):
        assert_matches_sql(query(spark, small_data), REFERENCE_SQL[query], small_data)


@pytest.mark.parametrize("query", TIMEZONE_SENSITIVE_QUERIES, ids=name_of)
def test_session_timezone_does_not_affect_results(spark, small_data, query):
    with session_setting(spark, "spark.sql.session.timeZone", "Pacific/Chatham"):
        assert_matches_sql(query(spark, small_data), REFERENCE_SQL[query], small_data)
