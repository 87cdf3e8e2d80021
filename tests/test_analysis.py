"""Edge case tests for the analysis reports, with hand-computed expected rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.support import (
    INF,
    NAN,
    assert_rows,
    bar,
    day,
    make_downloads_df,
    collect_sorted_rows,
    force_group_splitting,
)
from volgauge.analysis.inputs import compute_correlations, profile_by_regime
from volgauge.analysis.quality import (
    find_session_gaps,
    detect_price_jumps,
    find_restated_bars,
)
from volgauge.analysis.regimes import find_regime_spells
from volgauge.analysis.summary import summarise_with_preview
from volgauge.operators.selection import select_requested_bars
from volgauge.operators.trades import (
    aggregate_trades_to_bars,
    clean_trades,
    with_bar_date,
)
from volgauge.sources.literals import create_local_dataframe


def test_off_session_bars_extend_date_range_without_splitting_gaps(spark):
    sessions_df = make_downloads_df(
        spark, [bar(n, day(n)) for n in (3, 4, 5, 8, 9, 10)]
    )
    days_by_ticker = {
        "WEEKEND": (4, 6, 9),
        "AROUND": (-50, 50),
        "ENDS_OFF": (3, 7),
        "EARLY": (-9, -8),
        "SINGLE": (4,),
    }
    bars_df = make_downloads_df(
        spark,
        [
            bar(0, day(n, hour=12), ticker)
            for ticker in days_by_ticker
            for n in days_by_ticker[ticker]
        ],
    )
    assert collect_sorted_rows(find_session_gaps(bars_df, sessions_df)) == [
        ("AROUND", day(3).date(), day(10).date(), 6),
        ("ENDS_OFF", day(4).date(), day(5).date(), 2),
        ("WEEKEND", day(5).date(), day(8).date(), 2),
    ]


def test_detects_restatements_of_skewed_key_across_blocks(spark):
    versions = [
        bar(i, day(1), close=1.0 + i // 70, open=[None, NAN][i % 2]) for i in range(700)
    ]
    raw_df = make_downloads_df(spark, versions).withColumn(
        "load_date", F.expr("DATE '2024-01-01' + int(row_id)")
    )
    with force_group_splitting(spark):
        assert collect_sorted_rows(find_restated_bars(raw_df)) == [
            (day(1), "AAA", 700, 9, 1.0, 10.0, day(631).date())
        ]


def test_classifies_price_jumps_by_cause(spark):
    closes = [
        (10.0, 5.0),
        (1000.0, 500.0),
        (10.0, 5.0),
        (10.0, 5.0),
        (5.0, 5.0),
        (5.0, 5.0),
        (1.0, None),
    ]
    bars = [
        bar(i, day(i), close=close, adj_close=adj_close)
        for i, (close, adj_close) in enumerate(closes)
    ]
    assert collect_sorted_rows(
        detect_price_jumps(make_downloads_df(spark, bars)), "date", "cause"
    ) == [
        (day(1), "bad_quote"),
        (day(2), "rebound"),
        (day(4), "split"),
        (day(6), "unexplained"),
    ]


@pytest.mark.parametrize(
    ("closes", "causes"),
    [
        ([10, 1000, 10, 1000, 10], ["bad_quote", "rebound"] * 2),
        ([10, 13, 9], ["split"]),
        ([10, 1000, 1000, 10], ["bad_quote", "rebound"]),
        ([10, *[5] * 6, 10], ["split", "split"]),
    ],
)
def test_rebound_requires_bad_quote_and_split_requires_sustained_price(
    spark, closes, causes
):
    bars = [
        bar(i, day(i), close=float(close), adj_close=10.0)
        for i, close in enumerate(closes)
    ]
    assert [
        cause
        for _, cause in collect_sorted_rows(
            detect_price_jumps(make_downloads_df(spark, bars)), "date", "cause"
        )
    ] == causes


def test_null_regime_ends_spell_but_calendar_gap_does_not(spark):
    observations = [(1, 0, 0.1), (90, 0, 0.2), (91, None, 9.0), (92, 0, 0.1)]
    rows = [("AAA", day(n), regime, label) for n, regime, label in observations]
    labelled_df = create_local_dataframe(
        spark, rows, "ticker string, date timestamp_ntz, regime int, y double"
    )
    expected = [
        ("AAA", day(1), day(90), 0, 2, 0.2),
        ("AAA", day(92), day(92), 0, 1, 0.1),
    ]
    assert collect_sorted_rows(find_regime_spells(labelled_df, "y")) == expected


def test_constant_inputs_have_zero_stddev_and_null_correlation(spark):
    rows = [(int(i == 9), 0.1, i, -2 * i) for i in range(10)]
    df = create_local_dataframe(
        spark, rows, "regime int, flat double, up double, down double"
    ).repartition(3)
    assert collect_sorted_rows(
        profile_by_regime(df, ["flat"]), "regime", "std_value"
    ) == [(0, 0.0), (1, None)]
    expected = [
        ("down", "flat", 10, None),
        ("down", "up", 10, -1.0),
        ("flat", "up", 10, None),
    ]
    assert_rows(compute_correlations(df, ["flat", "up", "down"]), expected)
    assert collect_sorted_rows(compute_correlations(df.limit(0), ["up", "down"])) == [
        ("down", "up", 0, None)
    ]


def test_empty_dataframe_produces_summary_row(spark):
    assert collect_sorted_rows(
        summarise_with_preview(make_downloads_df(spark, []))
    ) == [(0, None, None, 0, [], False)]


def test_requests_deduplicate_tickers_and_exclude_end_date(spark):
    bars_df = make_downloads_df(
        spark, [bar(n, day(n), adj_close=5.0) for n in (30, 31, 32, 70)]
    )
    rows = [
        (1, ["AAA", " AAA", None], day(31).date(), day(32).date(), False),
        (2, ["AAA"], day(32).date(), None, True),
    ]
    schema = "fetch_id long, tickers array<string>, start_date date, end_date date, auto_adjust boolean"
    result_df = select_requested_bars(
        bars_df, create_local_dataframe(spark, rows, schema)
    )
    expected = [
        (1, day(31), 10.0, 5.0),
        (2, day(32), 5.0, None),
        (2, day(70), 5.0, None),
    ]
    assert (
        collect_sorted_rows(result_df, "fetch_id", "date", "close", "adj_close")
        == expected
    )


def test_repeated_dst_hour_aggregates_to_one_bar_in_trade_order(spark):
    daylight_ts, standard_ts = (
        dt.datetime(2023, 11, 5, hour, minute, tzinfo=dt.UTC)
        for hour, minute in [(5, 50), (6, 40)]
    )
    ticks = [
        (9, "A", daylight_ts, 2.0, 2**62),
        (4, "A ", standard_ts, 3.0, 2**62),
        (3, "A", standard_ts, 1.0, 0),
    ]
    invalid_ticks = [
        (5, "A", standard_ts, INF, 1),
        (6, "A", standard_ts, NAN, 1),
        (7, "A", None, 1.0, 1),
        (8, "A", standard_ts, 1.0, -1),
    ]
    schema = "tick_id long, ticker string, ts timestamp, price double, volume long"
    trades_df = clean_trades(
        create_local_dataframe(spark, ticks * 2 + invalid_ticks, schema)
    )
    expected = [(dt.datetime(2023, 11, 5, 1, 30), "A", 2.0, 3.0, 1.0, 3.0, 2.0**63, 3)]
    assert (
        collect_sorted_rows(aggregate_trades_to_bars(with_bar_date(trades_df, 60, 30)))
        == expected
    )
