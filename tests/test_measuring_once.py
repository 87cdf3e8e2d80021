"""Tests that statistics from one scan are reused and match those computed in a separate scan."""

import datetime as dt
import json
import math

import pytest

from tests.support import (
    INF,
    NAN,
    bar,
    day,
    make_downloads_df,
    count_file_scans,
    collect_sorted_rows,
    force_group_splitting,
)
from volgauge.analysis.inputs import profile_by_regime
from volgauge.analysis.summary import summarise_with_preview
from volgauge.jobs.end_to_end import run_end_to_end
from volgauge.operators.splits import (
    add_split,
    prune_files_for_split,
    compute_split_stats,
)
from volgauge.sources.literals import create_local_dataframe
from volgauge.sources.scratch import materialize

LABELLED_SCHEMA = "date timestamp_ntz, rv_10 double, regime int"


def count_files_read(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numFiles")
        .value()
    )


@pytest.mark.parametrize("count", [0, 2, 10, 11])
def test_totals_and_preview_use_single_scan(spark, count):
    tickers = [f"T{i:02}" for i in range(count)]
    rows = [
        bar(1, day(1), None),
        bar(2, None, None),
        *(bar(3, day(1), ticker) for ticker in reversed(tickers * 2)),
    ]
    summary_df = summarise_with_preview(materialize(make_downloads_df(spark, rows)))
    assert count_file_scans(summary_df) == 1
    assert collect_sorted_rows(summary_df) == [
        (len(rows), day(1), day(1), count, tickers[:10], count > 10)
    ]


def test_files_are_not_pruned_when_plan_has_multiple_scans(spark):
    train_df, test_df = (
        materialize(
            create_local_dataframe(spark, [(day(day_number), 0.1, 0)], LABELLED_SCHEMA)
        )
        for day_number in (1, 9)
    )
    split_df = add_split(train_df.union(test_df), day(4), day(6))
    assert (
        prune_files_for_split(
            "train",
            split_df,
            compute_split_stats(split_df, ["rv_10"], list_files=True).collect(),
        ).count()
        == 2
    )


def test_profile_scans_input_three_times_regardless_of_sparsity(spark):
    rows = [(0, float(step), float(step > 6)) for step in range(10)]
    rows_read = spark.sparkContext.accumulator(0)
    counting_rdd = spark.sparkContext.parallelize(rows, 1).map(
        lambda row: rows_read.add(1) or row
    )
    df = spark.createDataFrame(counting_rdd, "regime int, rising double, sparse double")
    with force_group_splitting(spark):
        profile = collect_sorted_rows(
            profile_by_regime(df, ["rising", "sparse"]),
            "feature",
            "mean_value",
            "median_value",
        )
    assert profile == [("rising", 4.5, 4.5), ("sparse", 0.3, 0.0)]
    assert rows_read.value == 3 * len(rows)


@pytest.mark.parametrize("limit", [1, 3, 100])
def test_profile_medians_exclude_non_finite_values_and_null_regimes(spark, limit):
    values = {
        0: [-1.0, -0.0, 0.0, 0.0, 0.0, 5e-324, 2.0, None, NAN, INF],
        1: [3.0, 3.0],
        2: [None, NAN],
        None: [1.0],
    }
    df = create_local_dataframe(
        spark,
        [(regime, y) for regime in values for y in values[regime]],
        "regime int, y double",
    )
    with force_group_splitting(spark, limit):
        profile_df = profile_by_regime(df, ["y"])
        assert collect_sorted_rows(
            profile_df, "regime", "row_count", "median_value"
        ) == [(0, 10, 0.0), (1, 2, 3.0)]
        assert profile_by_regime(df.limit(0), ["y"]).isEmpty()
