import pytest

from tests.support import INF, NAN, bar, day, make_downloads_df, collect_sorted_rows
from volgauge.operators.cleaning import clean_bars, rejected_bars
from volgauge.schema import BAR_COLUMNS

BAR_VERSIONS = [
    bar(1, day(2)),
    bar(2, day(2), " AAA\t", close=11.0),
    bar(3, day(3)),
    bar(4, day(3), close=0.0),
    bar(5, day(4), open=NAN),
    bar(6, day(5), volume=None),
    bar(7, day(8), volume=-1.0),
    bar(8, day(9), high=9.0),
    bar(9, day(10), volume=0.0, adj_close=NAN),
    bar(10, day(11), close=50.0, high=12.0, low=10.0),
    bar(11, day(11, hour=16), close=INF),
    bar(12, day(2), "aaa"),
    bar(13, day(2), " "),
    bar(14, None),
    bar(15, day(2), None),
]


def test_deduplicates_to_latest_version_before_validation(spark):
    assert collect_sorted_rows(
        clean_bars(make_downloads_df(spark, BAR_VERSIONS[::-1])),
        "ticker",
        "date",
        "close",
        "adj_close",
    ) == [
        ("", day(2), 10.0, None),
        ("AAA", day(2), 11.0, None),
        ("AAA", day(10), 10.0, None),
        ("AAA", day(11), 50.0, None),
        ("AAA", day(11, hour=16), INF, None),
        ("aaa", day(2), 10.0, None),
    ]


def test_cleaning_is_idempotent(spark):
    cleaned_df = clean_bars(make_downloads_df(spark, BAR_VERSIONS))
    assert collect_sorted_rows(clean_bars(cleaned_df)) == collect_sorted_rows(
        cleaned_df
    )


def test_keeps_only_bar_columns(spark):
    df = make_downloads_df(spark, BAR_VERSIONS).withColumnRenamed(
        "adj_close", "dividends"
    )
    assert clean_bars(df).columns == [
        name for name in BAR_COLUMNS if name != "adj_close"
    ]


def test_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="high, volume"):
        clean_bars(make_downloads_df(spark, BAR_VERSIONS).drop("volume", "high"))


def test_rejected_rows_report_first_matching_reason(spark):
    assert dict(
        collect_sorted_rows(
            rejected_bars(make_downloads_df(spark, BAR_VERSIONS)), "row_id", "reason"
        )
    ) == {
        1: "superseded",
        3: "superseded",
        4: "bad_price",
        5: "bad_price",
        6: "bad_volume",
        7: "bad_volume",
        8: "high_below_low",
        14: "missing_key",
        15: "missing_key",
    }


def test_rejected_rows_keep_their_original_values(spark):
    padded_bar = bar(1, day(1), " AAA ", volume=-5.0)
    assert collect_sorted_rows(
        rejected_bars(make_downloads_df(spark, [padded_bar]))
    ) == [(*padded_bar, "bad_volume")]
