import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    INF,
    assert_rows,
    bar,
    day,
    make_downloads_df,
    physical_plan,
    collect_sorted_rows,
    force_group_splitting,
)
from volgauge.operators.context import (
    attach_context,
    attach_prior_day_context,
    find_conflicting_dates,
    build_index_context,
)
from volgauge.operators.estimators import add_ewma_volatility
from volgauge.operators.features import add_features, complete_rows, filter_model_rows
from volgauge.settings import DEFAULT_FEATURES, FeatureSettings
from volgauge.sources.literals import create_local_dataframe
from volgauge.sources.scratch import materialize

TWO_BAR_SETTINGS = FeatureSettings(
    return_windows=(2,), volume_windows=(2,), horizon=2, annualization=2
)
LN2 = math.log(2)


def history(spark, closes, volumes=None, tickers=("AAA",)):
    observations = list(enumerate(zip(closes, volumes or [1.0] * len(closes)), start=1))
    rows = [
        (day(n), ticker, close, volume)
        for ticker in tickers
        for n, (close, volume) in reversed(observations)
    ]
    return create_local_dataframe(
        spark, rows, "date timestamp_ntz, ticker string, close double, volume double"
    )


def random_walk(length):
    return np.exp(np.random.default_rng(5).normal(0, 0.02, length).cumsum()).tolist()


def test_features_match_hand_computed_values(spark):
    bars_df = history(
        spark, [1, 2, 8, 8, 4, 16], [10, 20, 40, 40, 0, 30], tickers=("AAA", "BBB")
    )
    sqrt2 = math.sqrt(2)
    expected = [
        (day(1), None, None, None, None, LN2),
        (day(2), LN2, None, 15.0, 10 / sqrt2, 2 * LN2),
        (day(3), 2 * LN2, LN2, 30.0, 20 / sqrt2, LN2),
        (day(4), 0.0, 2 * LN2, 40.0, 0.0, 3 * LN2),
        (day(5), -LN2, LN2, 20.0, 40 / sqrt2, None),
        (day(6), 2 * LN2, 3 * LN2, 15.0, 30 / sqrt2, None),
    ]
    features_df = add_features(bars_df, TWO_BAR_SETTINGS)
    assert features_df.columns == [
        *bars_df.columns,
        "log_return",
        "rv_2",
        "vol_mean_2",
        "vol_std_2",
        "fwd_rv_2",
    ]
    assert_rows(features_df.select("date", *TWO_BAR_SETTINGS.columns), expected * 2)
    assert (
        collect_sorted_rows(complete_rows(features_df, TWO_BAR_SETTINGS), "date")
        == [(day(3),)] * 2 + [(day(4),)] * 2
    )


def test_infinite_value_nulls_only_windows_containing_it(spark):
    features_df = add_features(
        history(spark, [1, 2, INF, 4, 8, 8, 4, 2], [1, 1, 1, 1, INF, 1, 1, 1]),
        TWO_BAR_SETTINGS,
    )
    assert collect_sorted_rows(features_df.dropna(subset="rv_2"), "date") == [
        (day(6),),
        (day(7),),
        (day(8),),
    ]
    assert collect_sorted_rows(
        filter_model_rows(features_df, TWO_BAR_SETTINGS), "date"
    ) == [(day(6),)]
    assert complete_rows(features_df, TWO_BAR_SETTINGS).isEmpty()


def test_trailing_features_have_no_lookahead(spark):
    closes = random_walk(120)
    columns = ["date", *DEFAULT_FEATURES.trailing_columns]
    prefix_rows = collect_sorted_rows(
        add_features(history(spark, closes[:90])), *columns
    )
    assert (
        collect_sorted_rows(add_features(history(spark, closes)), *columns)[:90]
        == prefix_rows
    )


def test_label_equals_trailing_volatility_shifted_by_horizon(spark):
    features_df = add_features(
        history(spark, random_walk(80)),
        FeatureSettings(return_windows=(21,), horizon=21),
    )
    _, trailing, forward = zip(
        *collect_sorted_rows(features_df, "date", "rv_21", "fwd_rv_21")
    )
    assert forward == trailing[21:] + (None,) * 21


def test_all_features_share_one_shuffle_and_one_sort(spark):
    features_df = add_features(materialize(history(spark, random_walk(10))))
    plan = physical_plan(features_df.where("ticker = 'AAA'"))
    assert (plan.count("Exchange"), plan.count("Sort "), plan.count("Python")) == (
        1,
        1,
        0,
    )
    assert "EqualTo(ticker,AAA)" in plan


def test_rejects_missing_columns_and_invalid_settings(spark):
    with pytest.raises(ValueError, match="close, volume"):
        add_features(history(spark, [1]).select("date", "ticker"))
    with pytest.raises(ValueError, match="at least one bar"):
        FeatureSettings(horizon=0)


@pytest.mark.parametrize("decay", [0.94, 0.01])
def test_ewma_volatility_matches_pandas_over_long_history(spark, decay):
    closes = random_walk(9000)
    closes[1] = closes[4000] = INF
    closes[7000:8500] = [closes[7000]] * 1500
    squared_returns = np.log(pd.Series(closes).replace(INF, np.nan)).diff() ** 2
    expected = np.sqrt(
        252 * squared_returns.ewm(alpha=1 - decay, adjust=False, ignore_na=True).mean()
    )
    with force_group_splitting(spark, limit=2000):
        actual = (
            add_ewma_volatility(history(spark, closes), decay)
            .orderBy("date")
            .toPandas()
        )
    np.testing.assert_allclose(actual["ewma_vol"], expected, rtol=1e-9, atol=1e-140)


INDEX_BARS = [
    bar(1, day(2), "^VIX", close=10.0),
    bar(2, day(3), "^VIX", close=15.0),
    bar(3, day(3), "VIX", close=20.0),
    bar(4, day(4), "^VIX", close=40.0),
    bar(5, day(5), "^vix", close=80.0),
]


def test_context_returns_use_index_calendar(spark):
    assets_df = make_downloads_df(spark, [bar(n, day(n)) for n in (2, 4, 5)])
    joined_df = attach_context(
        assets_df, build_index_context(make_downloads_df(spark, INDEX_BARS))
    )
    expected = [(day(2), 10.0, None), (day(4), 40.0, LN2), (day(5), None, None)]
    assert_rows(joined_df.select("date", "vix_close", "vix_log_return"), expected)


def test_dates_with_two_index_symbols_are_reported(spark):
    assert collect_sorted_rows(
        find_conflicting_dates(make_downloads_df(spark, INDEX_BARS))
    ) == [(day(3), ["VIX", "^VIX"])]


def test_intraday_context_join_has_no_lookahead(spark):
    context_df = build_index_context(
        make_downloads_df(
            spark, [*INDEX_BARS, bar(6, day(3, hour=16), "VIX", close=25.0)]
        )
    )
    bars_df = make_downloads_df(spark, [bar(n, day(n, hour=17)) for n in (2, 3, 4, 90)])
    assert collect_sorted_rows(
        attach_prior_day_context(bars_df, context_df),
        "row_id",
        "context_date",
        "vix_close",
    ) == [
        (2, None, None),
        (3, day(2), 10.0),
        (4, day(3, hour=16), 25.0),
        (90, day(4), 40.0),
    ]
    assert (
        collect_sorted_rows(
            attach_prior_day_context(bars_df, context_df.where(F.lit(False))),
            "vix_close",
        )
        == [(None,)] * 4
    )


def test_broadcasts_small_context_regardless_of_index_table_size(spark):
    column_exprs = [
        "id AS row_id",
        "if(id < 30, '^VIX', string(id)) AS ticker",
        "1D + id AS close",
        "0D AS volume",
    ]
    date_expr = "timestamp_ntz'2024-01-01' + make_interval(0, 0, 0, id % 30) AS date"
    index_df = spark.range(5_000_000).selectExpr(*column_exprs, date_expr)
    joined_df = attach_context(
        materialize(history(spark, [1.0, 2.0])), build_index_context(index_df)
    )
    assert "BroadcastHashJoin" in physical_plan(
        joined_df
    ) and "Exchange hashpartitioning" not in physical_plan(joined_df)
    assert collect_sorted_rows(joined_df, "date", "vix_close") == [
        (day(1), 1.0),
        (day(2), 2.0),
    ]
