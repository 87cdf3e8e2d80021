import datetime as dt
import statistics

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tests.support import INF, NAN, assert_rows
from volgauge.functions import numbers, rolling, stamps, symbols
from volgauge.session import session_setting
from volgauge.sources.literals import create_local_dataframe


def assert_function_outputs(spark, function, data_type, cases):
    df = create_local_dataframe(
        spark, [(value,) for value in cases], f"value {data_type}"
    )
    assert df.select(function("value")).toArrow().column(0).to_pylist() == list(
        cases.values()
    )


def test_strip_symbol_trims_only_surrounding_whitespace(spark):
    cases = {
        " AAA\t": "AAA",
        " a b　\r\n": "a b",
        "Ö~": "Ö~",
        "~A ": "~A",
        " ": "",
        "": "",
        None: None,
    }
    assert_function_outputs(spark, symbols.strip_symbol, "string", cases)


def test_symbol_slugs_are_path_safe(spark):
    assert_function_outputs(
        spark,
        symbols.symbol_slug,
        "string",
        {"^VIX": "VIX", "AB/c": "AB_c", "A B": "AB", "^": ""},
    )


def test_non_finite_values_become_null(spark):
    assert_function_outputs(
        spark,
        numbers.finite,
        "double",
        {1.5: 1.5, NAN: None, INF: None, -INF: None, None: None},
    )


def test_timestamp_parsing_drops_time_zone(spark):
    expected_ts = dt.datetime(2024, 1, 2, 9, 30)
    timestamp_cases = dict.fromkeys(
        ["2024-01-02 09:30:00-05:00", "2024-01-02T09:30:00Z"], expected_ts
    )
    date_cases = dict.fromkeys(
        ["2024-01-02", "2024-01-02Z", "2024-01-02+09:00"], dt.datetime(2024, 1, 2)
    )
    # Synthetic invalid timestamps, which should all parse to null.
    out_of_range = ["2024-02-30", "2024-01-02 24:00:00", "2024-01-02 23:59:60"]
    malformed = [
        "2024-01-02 09:30",
        "2024-01-02 09:30:00.5",
        "2024-1-2",
        "2024-01-02\n",
        "NaT",
        "",
        None,
    ]
    assert_function_outputs(
        spark,
        stamps.parse_stamp,
        "string",
        timestamp_cases | date_cases | dict.fromkeys(out_of_range + malformed),
    )


def test_nanoseconds_are_floored_to_microseconds(spark):
    cases = {
        1_500: dt.datetime(1970, 1, 1, 0, 0, 0, 1),
        -1: dt.datetime(1969, 12, 31, 23, 59, 59, 999_999),
    }
    assert_function_outputs(
        spark,
        lambda column: stamps.to_wall_clock_time(column, LongType()),
        "long",
        cases,
    )


def test_intervals_ignore_dst_transition_in_session_time_zone(spark):
    cases = {
        dt.datetime(2024, 3, 10, 2, 45, 1): dt.datetime(2024, 3, 10, 2, 30),
        dt.datetime(2024, 3, 10, 0, 29, 59): dt.datetime(2024, 3, 9, 23, 30),
    }
    with session_setting(spark, "spark.sql.session.timeZone", "America/New_York"):
        assert_function_outputs(
            spark,
            lambda column: stamps.interval_start(column, 60, 30),
            "timestamp_ntz",
            cases,
        )


def test_rejects_invalid_intervals(spark):
    with pytest.raises(ValueError, match="do not divide a day"):
        stamps.interval_start("date", 7)
    with pytest.raises(ValueError, match="fortnight"):
        stamps.period_start("date", "fortnight")


@pytest.mark.parametrize("rows", [1, 2, 10, 23, 60, 401])
def test_rolling_statistics_match_exact_reference(spark, rows):
    values = np.random.default_rng(rows).normal(1e6, 1e3, 1000).tolist()
    values[30], values[500] = 1e15, None
    rolling_stats = {
        "mean": rolling.trailing_mean("value", rows),
        "behind": rolling.trailing_stddev("value", rows),
        "ahead": rolling.forward_stddev("value", rows),
    }

    def aggregate_window(statistic, end, min_rows):
        frame = values[max(end + 1 - rows, 0) : end + 1]
        return (
            statistic(frame)
            if len(frame) == rows >= min_rows and None not in frame
            else None
        )

    df = create_local_dataframe(spark, enumerate(values), "step int, value double")
    expected = [
        (
            step,
            aggregate_window(statistics.fmean, step, 1),
            aggregate_window(statistics.stdev, step, 2),
            aggregate_window(statistics.stdev, step + rows, 2),
        )
        for step in range(len(values))
    ]
    assert_rows(
        rolling.add_rolling_statistics(df, Window.orderBy("step"), rolling_stats).drop(
            "value"
        ),
        expected,
    )


def test_constant_values_have_exactly_zero_stddev(spark):
    df = spark.range(100).withColumn("value", F.lit(0.1))
    result_df = rolling.add_rolling_statistics(
        df, Window.orderBy("id"), {"spread": rolling.trailing_stddev("value", 63)}
    )
    assert {row.spread for row in result_df.collect()} == {None, 0.0}
