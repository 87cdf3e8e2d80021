"""Test reports on small synthetic datasets against hand-calculated results."""

import datetime as dt
import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import assert_rows, bar, day, make_downloads_df, collect_sorted_rows
from volgauge.analysis.labels import (
    compute_adjustment_impact,
    find_lookahead_rows,
    compute_walk_forward_edges,
)
from volgauge.analysis.market import rank_most_volatile, find_threshold_crossings
from volgauge.analysis.quality import (
    compute_context_coverage,
    reconcile_downloads,
    reconcile_with_daily,
)
from volgauge.analysis.regimes import count_regime_transitions
from volgauge.evaluation.archive import compute_calibration, compare_run_pairs
from volgauge.operators.estimators import add_range_volatility
from volgauge.operators.features import feature_series
from volgauge.operators.point_in_time import compute_point_in_time_features
from volgauge.operators.trades import daily_realized_volatility
from volgauge.settings import FeatureSettings
from volgauge.sources.literals import create_local_dataframe
from volgauge.sources.tables import MODEL_SCORES_SCHEMA

LN2 = math.log(2)
TWO_BAR_SETTINGS = FeatureSettings(
    return_windows=(2,), volume_windows=(2,), horizon=2, annualization=1
)


def make_bars_from_closes(spark, closes, **overrides):
    return make_downloads_df(
        spark,
        [bar(i, day(i), close=close, **overrides) for i, close in enumerate(closes, 1)],
    )


def test_range_volatility_ignores_stock_splits_and_requires_valid_bars(spark):
    bars = [
        bar(1, day(1), high=20.0),
        bar(2, day(2), close=2.0, open=1.0, low=1.0),
        bar(3, day(3), open=99.0),
    ]
    result_df = add_range_volatility(
        make_downloads_df(spark, bars), count=2, annualization=4
    )
    parkinson = math.sqrt(LN2)
    garman_klass = 2 * LN2 * math.sqrt(1 - LN2)
    expected = [
        (day(1), None, None),
        (day(2), parkinson, garman_klass),
        (day(3), None, None),
    ]
    assert_rows(result_df.select("date", "parkinson_2", "garman_klass_2"), expected)


def test_volatility_ranking_breaks_ties_by_ticker(spark):
    rows = [
        (day(1), ticker, value) for ticker, value in zip("DCBA", (0.9, 0.5, 0.5, None))
    ]
    ranked_df = rank_most_volatile(
        create_local_dataframe(
            spark, rows, "date timestamp_ntz, ticker string, y double"
        ),
        "y",
        count=2,
    )
    assert collect_sorted_rows(ranked_df, "place", "ticker", "ranked_tickers") == [
        (1, "D", 3),
        (2, "B", 3),
    ]


def test_daily_volatility_uses_last_price_per_interval_and_excludes_overnight_returns(
    spark,
):
    prices = [
        (2, 15, 0, 9.0),
        (2, 15, 4, 1.0),
        (2, 16, 0, 2.0),
        (3, 1, 0, 0.5),
        (3, 15, 0, 70.0),
    ]
    ticks = [
        (n, "A", day(*time_parts).replace(tzinfo=dt.UTC), price, 1)
        for n, (*time_parts, price) in enumerate(prices)
    ]
    trades_df = create_local_dataframe(
        spark,
        ticks,
        "tick_id long, ticker string, ts timestamp, price double, volume long",
    )
    expected = [("A", day(2).date(), 4, 2, 5 * LN2), ("A", day(3).date(), 1, 0, None)]
    assert_rows(daily_realized_volatility(trades_df, annualization=5), expected)


def test_reconciles_hourly_bars_with_daily_bars(spark):
    hourly_bars = [
        bar(0, day(day_num, hour), close=float(hour), volume=50.0)
        for day_num in range(1, 5)
        for hour in (10, 11)
    ]
    matching_prices = {"open": 10.0, "low": 10.0, "close": 11.0}
    daily_bars = [
        bar(0, day(1), **matching_prices),
        bar(0, day(2), volume=1.0),
        bar(0, day(3), **matching_prices, volume=1.0),
    ]
    actual = collect_sorted_rows(
        reconcile_with_daily(
            make_downloads_df(spark, hourly_bars), make_downloads_df(spark, daily_bars)
        ),
        "date",
        "status",
    )
    assert [status for _, status in actual] == [
        "match",
        "price_mismatch",
        "volume_mismatch",
        "no_daily_bar",
    ]


def test_coverage_distinguishes_missing_context_from_warm_up(spark):
    rows = [(day(1), None, None, None)] * 2 + [
        (day(2), 9.0, 0.1, None),
        (day(3), 9.0, 0.1, 0.2),
    ]
    merged_df = create_local_dataframe(
        spark,
        rows,
        "date timestamp_ntz, vix_close double, vix_rv_10 double, vix_rv_20 double",
    )
    assert collect_sorted_rows(compute_context_coverage(merged_df)) == [
        (day(1).date(), 4, 2, 1, 1, 0.25)
    ]


def test_null_regime_counts_toward_lag_but_not_as_transition(spark):
    rows = [
        ("A", day(day_num), regime) for day_num, regime in enumerate((0, 0, 1, None, 0))
    ] + [("B", day(9), 1)]
    transitions_df = count_regime_transitions(
        create_local_dataframe(
            spark, rows, "ticker string, date timestamp_ntz, regime int"
        ),
        [1, 2],
    )
    assert collect_sorted_rows(transitions_df) == [
        (1, 0, 0, 1, 0.5),
        (1, 0, 1, 1, 0.5),
        (2, 0, 1, 1, 1.0),
        (2, 1, 0, 1, 1.0),
    ]


def test_detects_label_lookahead_past_cutoff(spark):
    labelled_df = feature_series(
        make_bars_from_closes(spark, [1.0] * 7), TWO_BAR_SETTINGS, label_dates=True
    ).rows.withColumn("regime", F.lit(0))
    actual = collect_sorted_rows(
        find_lookahead_rows(labelled_df, day(3), day(5)),
        "date",
        "label_end",
        "bars_after_cutoff",
        "reaches_test",
    )
    assert actual == [(day(2), day(4), 1, False), (day(3), day(5), 2, True)]


def test_stock_split_distorts_only_unadjusted_labels_spanning_it(spark):
    impact_df = compute_adjustment_impact(
        make_bars_from_closes(spark, [2.0, 2.0, 1.0, 1.0, 1.0], adj_close=1.0),
        TWO_BAR_SETTINGS,
    )
    split_volatility = LN2 / math.sqrt(2)
    assert_rows(
        impact_df, [("AAA", 3, 2 * split_volatility / 3, 0.0, split_volatility, 0.0, 2)]
    )


def test_walk_forward_bin_edges_use_all_prior_quarters(spark):
    values_by_day = {1: [1.0, 4.0], 100: [1.0, 2.5, 9.0], 300: [9.0]}
    rows = [
        (day(day_num), value)
        for day_num, values in values_by_day.items()
        for value in values
    ]
    expected = [
        (dt.date(2024, 4, 1), 2, 1.0, 2.0, 3.0, 4.0, 1, 1, 0, 1),
        (dt.date(2024, 10, 1), 5, 1.0, 1.5, 3.5, 9.0, 0, 0, 1, 0),
    ]
    assert_rows(
        compute_walk_forward_edges(
            create_local_dataframe(spark, rows, "date timestamp_ntz, y double"), "y"
        ),
        expected,
    )


def make_runs_df(spark):
    return create_local_dataframe(
        spark,
        [(1, 2, 5), (2, 2, 5), (3, 2, 21)],
        "run_id long, class_count int, horizon int",
    )


def test_calibration_assigns_probability_one_to_last_bin(spark):
    samples = [(1, [0.0, 1.0]), (0, [0.25, 0.75]), (0, [-0.5, 1.5]), (0, [1.0])]
    scores_df = create_local_dataframe(
        spark,
        [(n, 1, "A", day(n), y, 0, p) for n, (y, p) in enumerate(samples)],
        MODEL_SCORES_SCHEMA,
    )
    assert collect_sorted_rows(
        compute_calibration(scores_df, make_runs_df(spark), bins=2)
    ) == [(1, 0, 0, 2, 0.125, 0.5), (1, 1, 1, 2, 0.875, 0.5)]


def test_compares_run_pairs_using_latest_scores_on_common_dates(spark):
    predictions = [
        (1, 1, 0),
        (1, 1, 1),
        (2, 1, 1),
        (1, 2, 1),
        (2, 2, 0),
        (1, 3, 1),
        (3, 3, 1),
        (2, 3, None),
    ]
    rows = [
        (n, run_id, "A", day(day_num), 1, prediction, None)
        for n, (run_id, day_num, prediction) in enumerate(predictions)
    ]
    comparison_df = compare_run_pairs(
        create_local_dataframe(spark, rows, MODEL_SCORES_SCHEMA), make_runs_df(spark)
    )
    assert collect_sorted_rows(comparison_df) == [(1, 2, 2, 1, 1, 0, 0, 0.5)]


def test_alerts_require_non_null_previous_volatility(spark):
    alerts_df = find_threshold_crossings(
        make_bars_from_closes(spark, [2.0, 1.0, 1.0, 1.0, 2.0, 2.0]),
        0.1,
        return_window=2,
        annualization=1,
    )
    assert_rows(
        alerts_df.select("date", "direction", "rv_2"),
        [(day(4), "leave", 0.0), (day(5), "enter", LN2 / 2**0.5)],
    )


def test_reconciles_downloads_with_requests(spark):
    requests_df = create_local_dataframe(
        spark,
        [(1, ["A", " A", "B", "C", None])],
        "fetch_id long, tickers array<string>",
    )
    bars = [
        bar(1, day(1), "A "),
        bar(2, day(2), "A", 0.0),
        bar(3, day(1), "B", 0.0),
        bar(4, None, "C"),
    ]
    bars.append(bar(5, day(3), "a"))
    assert collect_sorted_rows(
        reconcile_downloads(
            requests_df, make_downloads_df(spark, bars).withColumn("fetch_id", F.lit(1))
        )
    ) == [
        (1, "A", 2, 1, day(1), day(1), "delivered"),
        (1, "B", 1, 0, None, None, "unusable"),
        (1, "C", 0, 0, None, None, "missing"),
        (1, "a", 1, 1, day(3), day(3), "unrequested"),
    ]


def test_point_in_time_features_ignore_later_corrections(spark):
    loads = [
        [
            bar(10 + day_num, day(day_num), close=2.0**day_num)
            for day_num in range(1, 9)
        ],
        [bar(20, day(8), close=0.0), bar(1, day(7), close=5.0)],
        [bar(30 + day_num, day(day_num), close=0.0) for day_num in range(2, 8)],
        [bar(40, day(1), close=0.0)],
        [bar(50, day(1), close=1.0), bar(51, day(8), close=4.0)],
    ]
    load_dfs = [
        make_downloads_df(spark, bars).withColumn(
            "load_date", F.lit(day(20 + n).date())
        )
        for n, bars in enumerate(loads)
    ]
    history_df = compute_point_in_time_features(
        reduce(DataFrame.union, load_dfs), TWO_BAR_SETTINGS
    )
    assert_rows(
        history_df.select(
            F.day("load_date"), "date", "bar_count", "log_return", "vol_mean_2"
        ),
        [
            (20, day(8), 8, LN2, 100.0),
            (21, day(7), 7, LN2, 100.0),
            (22, day(1), 1, None, None),
            (24, day(8), 2, 2 * LN2, 100.0),
        ],
    )
