"""Test that sketch-based approximate queries match exact results within their documented error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    bar,
    day,
    make_downloads_df,
    pairwise_auc,
    collect_sorted_rows,
    run_sql,
)
from volgauge.analysis.labels import approximate_edges
from volgauge.analysis.market import compute_weekly_percentiles
from volgauge.analysis.quality import summarise_monthly_loads
from volgauge.plans import (
    bars_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    quality,
    regimes,
    regimes_sql,
)
from volgauge.sources.literals import create_local_dataframe


def assert_within_rank_error(estimate, values, quantile, error):
    assert np.sum(np.array(values) < estimate) <= len(values) * (quantile + error) + 1
    assert np.sum(np.array(values) <= estimate) >= len(values) * (quantile - error) - 1


def test_quantile_sketches_handle_ties_outliers_and_merging(spark):
    values = [0.0] * 9000 + np.random.default_rng(2).pareto(0.5, 15_000).tolist()
    rows = [(day(1 + i % 7), value) for i, value in enumerate([*values, None])]
    df = create_local_dataframe(
        spark, [*rows, (day(8), None)], "date timestamp_ntz, y double"
    ).repartition(6)
    for edge_index, edge, count in approximate_edges(df, "y").collect():
        assert count == len(values)
        assert_within_rank_error(edge, values, edge_index / 3, error=0.0002)
    [(week_start, count, *bands)] = compute_weekly_percentiles(df, "y").collect()
    assert (week_start, count) == (day(1).date(), len(values))
    for estimate, quantile in zip(bands, (0.05, 0.5, 0.95), strict=True):
        assert_within_rank_error(estimate, values, quantile, error=0.001)


def test_bar_loaded_in_two_months_counts_once_in_running_total(spark):
    bars = [
        bar(1, day(1)),
        bar(2, day(1), " AAA"),
        bar(3, None),
        bar(41, day(1), close=-1.0),
        bar(42, day(1), "aaa"),
    ]
    raw_df = make_downloads_df(spark, bars).withColumn(
        "load_date", F.expr("DATE '2024-01-01' + int(row_id)")
    )
    assert collect_sorted_rows(summarise_monthly_loads(raw_df)) == [
        (day(1).date(), 2, 1, 1, 1),
        (day(32).date(), 2, 2, 2, 2),
    ]


def test_approx_regime_edges_within_rank_error(spark, medium_data):
    query = f"SELECT list(fwd_rv_5) FROM ({regimes_sql.MODEL_TABLE}) WHERE {regimes_sql.IS_TRAIN}"
    _, [(labels,)] = run_sql(query, medium_data)
    edge_indices, edges, counts = zip(
        *regimes.approx_regime_edges(spark, medium_data).collect()
    )
    assert (edge_indices, set(counts)) == ((0, 1, 2, 3), {len(labels)})
    assert (edges[0], edges[3]) == pytest.approx((min(labels), max(labels)), rel=1e-12)
    for edge_index in (1, 2):
        assert_within_rank_error(
            edges[edge_index], labels, edge_index / 3, error=0.0002
        )


def test_approx_volatility_bands_within_rank_error(spark, medium_data):
    query = f"""SELECT date_trunc('week', date)::DATE, list(rv_20)
                    FROM ({features_sql.VOLATILITY_FEATURES}) WHERE rv_20 IS NOT NULL GROUP BY 1"""
    values_by_week = dict(run_sql(query, medium_data)[1])
    bands = features.approx_volatility_bands(spark, medium_data).collect()
    assert {band.week_start: band.value_count for band in bands} == {
        week: len(values_by_week[week]) for week in values_by_week
    }
    for band in bands:
        for estimate, quantile in [(band.p05, 0.05), (band.p50, 0.5), (band.p95, 0.95)]:
            assert_within_rank_error(
                estimate, values_by_week[band.week_start], quantile, error=0.001
            )


def test_approx_distinct_counts_within_tolerance(spark, medium_data):
    query = f"""SELECT date_trunc('month', load_date)::DATE, list({bars_sql.strip_sql("ticker")}), list(date)
                    FROM raw_bars WHERE ticker IS NOT NULL AND date IS NOT NULL GROUP BY 1 ORDER BY 1"""
    estimates = sorted(quality.approx_distinct_bars(spark, medium_data).collect())
    seen_keys = set()
    for estimate, (month, tickers, dates) in zip(
        estimates, run_sql(query, medium_data)[1], strict=True
    ):
        bar_keys = set(zip(tickers, dates))
        seen_keys |= bar_keys
        assert estimate[:2] == (month, len(dates))
        assert estimate[2:] == pytest.approx(
            (len(set(tickers)), len(bar_keys), len(seen_keys)), rel=0.03
        )


def test_approx_monthly_auc_within_tolerance(spark, medium_data):
    query = f"""SELECT run_id, date_trunc('month', date)::DATE, label, list(score), list(positive)
                    FROM ({evaluation_sql.CLASS_SCORES}) GROUP BY ALL ORDER BY 1, 2, 3"""
    estimates = sorted(evaluation.approx_monthly_auc(spark, medium_data).collect())
    for estimate, (*key, scores, is_positive) in zip(
        estimates, run_sql(query, medium_data)[1], strict=True
    ):
        assert estimate[:5] == (*key, is_positive.count(True), is_positive.count(False))
        assert estimate.auc == pytest.approx(
            pairwise_auc(np.array(scores), np.array(is_positive)), abs=0.006
        )
