import itertools
import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, collect_sorted_rows, force_group_splitting
from volgauge.operators.series import Series
from volgauge.sources.literals import create_local_dataframe

SERIES_LENGTHS = {"hot": 300, "warm": 41, "short": 7, "single": 1}


@pytest.fixture
def values():
    rng = random.Random(1)
    return {
        key: [rng.choice([1, 1, 1, 2, None]) for _ in range(length)]
        for key, length in SERIES_LENGTHS.items()
    }


@pytest.fixture
def table(spark, values):
    rows = [
        (key, 3 * step, value)
        for key, series in values.items()
        for step, value in enumerate(series)
    ]
    random.Random(2).shuffle(rows)
    return create_local_dataframe(
        spark, rows, "key string, step int, value int"
    ).repartition(5)


@pytest.fixture(params=[2, 25], ids="blocks_of_{}".format)
def series(spark, table, request):
    with force_group_splitting(spark, limit=20):
        return Series.of(table, ["key"], ["step"], block_rows=request.param)


def test_only_long_series_are_split_into_blocks(series):
    assert collect_sorted_rows(series.in_blocks.select("key").distinct()) == [
        ("hot",),
        ("warm",),
    ]
    assert (
        series.in_blocks.groupBy("_block").count().agg(F.max("count")).first()[0] <= 25
    )


def test_short_series_are_not_materialized(table):
    assert Series.of(table, ["key"], ["step"]).in_blocks is None


def test_long_series_without_skew_are_not_split(spark):
    with force_group_splitting(spark, limit=20):
        assert (
            Series.of(
                spark.range(10_000).withColumn("key", F.col("id") % 100),
                ["key"],
                ["id"],
            ).in_blocks
            is None
        )


def test_skewed_key_is_detected_by_sampling(spark):
    key_expr = F.when(F.col("id") < 20_000, -1).otherwise(F.col("id") % 100)
    with force_group_splitting(spark, limit=4_000):
        series = Series.of(
            spark.range(60_000).withColumn("key", key_expr), ["key"], ["id"]
        )
    assert collect_sorted_rows(series.in_blocks.groupBy("key").count()) == [
        (-1, 20_000)
    ]


@pytest.mark.parametrize(("before", "after"), [(6, 3), (1, 0), (0, 4)])
def test_rolling_windows_span_block_boundaries(series, before, after):
    def add_window_steps(df, window):
        return df.withColumn(
            "seen", F.collect_list("step").over(window.rowsBetween(-before, after))
        )

    expected = [
        (
            key,
            3 * step,
            [
                3 * i
                for i in range(max(step - before, 0), min(step + after + 1, length))
            ],
        )
        for key, length in SERIES_LENGTHS.items()
        for step in range(length)
    ]
    assert_rows(
        series.rolling(add_window_steps, before, after).rows.drop("value"), expected
    )


def test_running_sums_carry_across_blocks(series):
    expected = [
        (key, 3 * step, 3 * sum(range(step + 1)))
        for key, length in SERIES_LENGTHS.items()
        for step in range(length)
    ]
    assert_rows(series.running_sum("total", F.col("step")).rows.drop("value"), expected)


def test_runs_continue_across_blocks(series, values):
    run_lengths_df = (
        series.number_runs("run", F.col("value"))
        .rows.groupBy("key", "run", "value")
        .count()
        .drop("run")
    )
    expected = [
        (key, value, len(list(run)))
        for key in values
        for value, run in itertools.groupby(values[key])
    ]
    assert_rows(run_lengths_df, expected)


def test_segments_contain_consecutive_values(series, values):
    expected = [
        (key, segment_index, list(segment))
        for key in values
        for segment_index, segment in enumerate(itertools.batched(values[key], 16))
    ]
    assert_rows(series.segments(["value"], 16), expected)
