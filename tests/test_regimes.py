import pytest
from pyspark.sql import functions as F

from tests.support import INF, NAN, day, collect_sorted_rows
from volgauge.analysis.labels import sweep_settings
from volgauge.analysis.regimes import describe_edges
from volgauge.operators.regimes import RegimeEdges, RegimeFitError, add_regimes
from volgauge.operators.splits import (
    add_split,
    input_columns,
    split_train_validation_test,
    filter_usable_rows,
)
from volgauge.sources.literals import create_local_dataframe


def make_labels_df(spark, train, later=()):
    rows = [(day(1), value) for value in train] + [
        (day(1, hour=10), value) for value in later
    ]
    return create_local_dataframe(spark, rows, "date timestamp_ntz, y double")


def days(spark, *day_numbers):
    return create_local_dataframe(
        spark,
        [(day(number), number) for number in day_numbers],
        "date timestamp_ntz, number int",
    )


@pytest.mark.parametrize(
    ("train", "edges"),
    [
        ([1, 2, 3, 4, 5, 6, 7], (1, 3, 5, 7)),
        ([1, 2, 4, 8, 16], (1, 8 / 3, 20 / 3, 16)),
        ([1, 1, 1, 1, 2, 3, 4, None], (1, 2, 4)),
    ],
)
def test_edges_are_fitted_on_training_labels_only(spark, train, edges):
    assert RegimeEdges.fit_until(
        make_labels_df(spark, train, later=[99]), "y", "2024-01-01"
    ).edges == pytest.approx(edges)


def test_bins_are_right_inclusive_and_limited_to_training_range(spark):
    expected_regimes = {
        0.5: None,
        1: 0,
        3: 0,
        3.5: 1,
        5: 1,
        7: 2,
        8: None,
        None: None,
        NAN: None,
    }
    labelled_df = add_regimes(
        make_labels_df(spark, range(1, 8), expected_regimes), "y", "2024-01-01"
    )
    assert [row.regime for row in labelled_df.collect()[7:]] == list(
        expected_regimes.values()
    )


@pytest.mark.parametrize(
    ("train", "message"),
    [([5, 5, 5], "too little variation"), ([None], "empty"), ([], "empty")],
)
def test_constant_or_empty_training_labels_raise_fit_error(spark, train, message):
    with pytest.raises(RegimeFitError, match=message):
        add_regimes(make_labels_df(spark, train, later=[1, 2, 3]), "y", "2024-01-01")


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(ValueError, match="rv_20"):
        add_regimes(make_labels_df(spark, [1]), "rv_20", "2024-01-01")


def test_edges_round_trip_through_save_and_load(spark, tmp_path):
    edges = RegimeEdges("y", (0.1, 1 / 3, 2 / 3))
    edges.save(spark, f"{tmp_path}/edges.json")
    assert RegimeEdges.load(spark, f"{tmp_path}/edges.json") == edges


def test_describe_edges_includes_regimes_without_training_rows(spark):
    train_df = make_labels_df(spark, [0, 3])
    assert collect_sorted_rows(
        describe_edges(train_df, RegimeEdges.fit(train_df, "y"))
    ) == [(0, 0, 1, 1), (1, 1, 2, 0), (2, 2, 3, 1)]


def test_sweep_skips_settings_that_fail_to_fit(spark):
    df = make_labels_df(spark, [1, 2, 3]).select(
        "date", F.col("y").alias("fwd_rv_5"), F.lit(4.0).alias("fwd_rv_10")
    )
    sweep_df = sweep_settings(df, (5, 10), (2,), "2024-01-01", "2024-01-02")
    assert collect_sorted_rows(sweep_df) == [
        (5, 2, 0, 1, 2, 2, 0),
        (5, 2, 1, 2, 3, 1, 0),
    ]
    assert sweep_settings(df, (10,), (2,), "2024-01-01", "2024-01-02").isEmpty()


@pytest.mark.parametrize(
    ("validation_end", "expected"),
    [("2024-01-04", [[1, 2], [3, 4], [5, 6]]), (None, [[1, 2], [], [3, 4, 5, 6]])],
)
def test_three_way_splits(spark, validation_end, expected):
    splits = split_train_validation_test(
        days(spark, *range(1, 7)), "2024-01-02", validation_end
    )
    assert [
        [row.number for row in split_df.collect()] for split_df in splits.values()
    ] == expected


def test_rows_between_cutoffs_are_dropped(spark):
    split_df = add_split(days(spark, *range(1, 7)), "2024-01-02", "2024-01-05")
    assert collect_sorted_rows(split_df, "number", "split") == [
        (1, "train"),
        (2, "train"),
        (5, "test"),
        (6, "test"),
    ]


def test_overlapping_cutoffs_raise_only_when_splits_share_rows(spark):
    with pytest.raises(ValueError, match="overlap in 2 rows"):
        add_split(days(spark, *range(1, 7)), "2024-01-04", "2024-01-03")
    assert add_split(days(spark, 1, 2, 5, 6), "2024-01-04", "2024-01-03").count() == 4


def test_input_columns_exclude_volume_and_label(spark):
    column_names = [
        "volume",
        "vix_close",
        "fwd_rv_5",
        "rv_10",
        "log_return",
        "vol_std_10",
    ]
    df = spark.range(1).select(*(F.lit(1.0).alias(name) for name in column_names))
    assert input_columns(df) == ["vix_close", "rv_10", "log_return", "vol_std_10"]


def test_usable_rows_have_a_regime_and_finite_inputs(spark):
    df = create_local_dataframe(
        spark,
        [(0, 1.0), (None, 1.0), (1, None), (1, NAN), (1, -INF)],
        "regime int, rv_10 double",
    )
    assert collect_sorted_rows(filter_usable_rows(df, ["rv_10"])) == [(0, 1.0)]
