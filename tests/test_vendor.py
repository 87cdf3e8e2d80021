import datetime as dt
import json

import pandas as pd
import pytest

from tests.support import NAN, day, collect_sorted_rows
from volgauge.jobs.ingest import (
    ingest_vendor_records,
    load_quote_table,
    load_vendor_records,
)
from volgauge.jobs.update import update_clean_table
from volgauge.operators.normalise import VENDOR_FIELDS, normalise_quotes, wide_to_long
from volgauge.schema import BAR_COLUMNS
from volgauge.sources.literals import create_local_dataframe
from volgauge.sources.tables import VENDOR_RECORDS_SCHEMA
from volgauge.sources.vendor import check_download_columns
from volgauge.streaming.runner import Feed
from volgauge.streaming.streams import clean_bar_stream

ONE_SYMBOL = 1
TWO_SYMBOLS = 2
UNANSWERED = 3
UNKNOWN = 4
DATE_FIELD = {"Date": "2024-01-02"}

# Synthetic test records, including the malformed payloads.
RECORDS = [
    (
        1,
        TWO_SYMBOLS,
        json.dumps(
            DATE_FIELD
            | {
                "Open_A_B": 1,
                "Adj Close_A_B": "2.5",
                "Close_Ö ": None,
                "Dividends_X": 1,
            }
        ),
    ),
    (
        2,
        TWO_SYMBOLS,
        json.dumps(
            DATE_FIELD
            | {
                "level_1": "0",
                "Ticker": "T",
                "ticker": None,
                "Open": "1d",
                "Low": "n/a",
            }
        ),
    ),
    (
        3,
        ONE_SYMBOL,
        json.dumps(
            {
                "Date": None,
                "Datetime": "2024-01-02T09:30:00+09:00",
                "High": NAN,
                "Volume": 7,
            }
        ),
    ),
    (4, TWO_SYMBOLS, json.dumps(DATE_FIELD | {"Close": 1})),
    (5, UNKNOWN, json.dumps(DATE_FIELD | {"Close": 1})),
    (
        6,
        ONE_SYMBOL,
        json.dumps({"Date": "2024-02-30", "Datetime": "2024-01-02", "close": 1}),
    ),
    (7, ONE_SYMBOL, json.dumps(DATE_FIELD) + " and more"),
    (8, ONE_SYMBOL, json.dumps([DATE_FIELD])),
    (9, ONE_SYMBOL, json.dumps(DATE_FIELD)[:-1]),
    (10, ONE_SYMBOL, str(DATE_FIELD)),
    (11, ONE_SYMBOL, None),
    (12, ONE_SYMBOL, json.dumps([DATE_FIELD | {"Close": 1}] * 2)[1:]),
    (13, ONE_SYMBOL, json.dumps([DATE_FIELD, None])[1:]),
]


@pytest.fixture
def requests(spark):
    rows = [(ONE_SYMBOL, [" ONE"]), (TWO_SYMBOLS, ["A_B", "T"]), (UNANSWERED, ["T"])]
    return create_local_dataframe(spark, rows, "fetch_id long, tickers array<string>")


def run_ingest(spark, records, requests_df, folder):
    create_local_dataframe(spark, records, VENDOR_RECORDS_SCHEMA).write.parquet(
        f"{folder}/records"
    )
    requests_df.write.parquet(f"{folder}/requests")
    return ingest_vendor_records(
        spark,
        *(f"{folder}/{name}" for name in ("records", "requests", "bars", "quarantine")),
    )


def test_ingest_parses_all_layouts_and_quarantines_invalid_records(
    spark, requests, tmp_path
):
    result = run_ingest(spark, RECORDS, requests, tmp_path)
    assert collect_sorted_rows(result.table.drop("fetch_id")) == [
        (1, day(2), "A_B", 1.0, None, None, None, 2.5, None),
        (1, day(2), "Ö ", None, None, None, None, None, None),
        (2, day(2), "T", None, None, None, None, None, None),
        (3, day(2, 9, 30), " ONE", None, None, None, None, None, 7.0),
    ]
    assert result.report["quarantined"] == {
        "no_symbol": 2,
        "no_valid_stamp": 1,
        "unreadable_payload": 7,
    }
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/quarantine").drop("reason"))
        == RECORDS[3:]
    )


def test_empty_input_produces_empty_table(spark, requests, tmp_path):
    assert run_ingest(spark, [], requests, tmp_path).report["row_count"] == 0
    assert spark.read.parquet(f"{tmp_path}/bars").columns == [
        "record_id",
        "fetch_id",
        *BAR_COLUMNS,
    ]


def test_column_check_reports_incomplete_and_empty_downloads(spark, requests):
    assert collect_sorted_rows(
        check_download_columns(
            create_local_dataframe(spark, RECORDS, VENDOR_RECORDS_SCHEMA), requests
        )
    ) == [
        (ONE_SYMBOL, 9, 7, "open,low,close", "incomplete"),
        (TWO_SYMBOLS, 3, 0, "high,volume", "incomplete"),
        (UNANSWERED, 0, 0, None, "empty"),
    ]


def test_adj_close_identifies_ticker_but_does_not_count_as_close(spark, requests):
    records_df = create_local_dataframe(
        spark,
        [(1, TWO_SYMBOLS, json.dumps(DATE_FIELD | {"Adj Close_T": 1}))],
        VENDOR_RECORDS_SCHEMA,
    )
    assert (
        collect_sorted_rows(check_download_columns(records_df, requests))[1][3]
        == "open,high,low,close,volume"
    )


def test_deduplication_keeps_latest_record_in_batch_merge_and_stream(
    spark, requests, tmp_path
):
    def make_fields(price, suffix=""):
        return {field + suffix: price for field in VENDOR_FIELDS}

    payloads = [
        DATE_FIELD | make_fields(1) | {"Ticker": "ONE"},
        DATE_FIELD | make_fields(2),
        DATE_FIELD
        | make_fields(3, "_ TWO")
        | make_fields(4, "_TWO ")
        | make_fields(5, "_TWO"),
        {"Date": "2024-01-03"} | make_fields(6),
        {"Date": "2024-01-03"} | make_fields(7, "_ONE"),
    ]
    records = [
        (record_id, ONE_SYMBOL, json.dumps(payload))
        for record_id, payload in enumerate(payloads)
    ]
    run_ingest(spark, records, requests, tmp_path)
    result_dfs = [
        load_vendor_records(
            spark, f"{tmp_path}/records", f"{tmp_path}/requests", f"{tmp_path}/loaded"
        ).table,
        update_clean_table(spark, f"{tmp_path}/bars", f"{tmp_path}/merged").table,
        clean_bar_stream(
            spark, Feed(f"{tmp_path}/bars"), f"{tmp_path}/streamed"
        ).catch_up(),
    ]
    for df in result_dfs:
        assert collect_sorted_rows(df, "ticker", "date", "close") == [
            ("ONE", day(2), 2),
            ("ONE", day(3), 7),
            ("TWO", day(2), 4),
        ]


def test_loads_pandas_multiindex_files_with_different_schemas(spark, tmp_path):
    def write_quotes(filename, index_name, fields, symbols, price):
        dates = pd.DatetimeIndex(
            [day(2, 9, 30)], name=index_name, tz="America/New_York"
        )
        quotes_pdf = pd.DataFrame(
            price, dates, pd.MultiIndex.from_product([fields, symbols])
        )
        (quotes_pdf if index_name == "Date" else quotes_pdf.reset_index()).to_parquet(
            tmp_path / "quotes" / filename
        )

    (tmp_path / "quotes").mkdir()
    write_quotes("1.parquet", "Date", list(VENDOR_FIELDS), ["A.B", "O'C"], 1.0)
    write_quotes(
        "2.parquet", "Datetime", ["Open", "High", "Low", "Close", "Volume"], ["A.B"], 2
    )
    bars_df = load_quote_table(spark, f"{tmp_path}/quotes", f"{tmp_path}/bars").table
    expected = [("A.B", day(2, 9, 30), 2.0, None), ("O'C", day(2, 9, 30), 1.0, 1.0)]
    assert (
        collect_sorted_rows(bars_df, "ticker", "date", "close", "adj_close") == expected
    )
    write_quotes("3.parquet", "Date", ["Dividends"], ["A.B"], 1.0)
    with pytest.raises(ValueError, match="No symbol found.*3.parquet"):
        load_quote_table(spark, f"{tmp_path}/quotes", f"{tmp_path}/bars")


def make_quotes_df(spark, suffix="", **string_columns):
    fields = ", ".join(
        f"`{field}{suffix}` int" for field in ("Open", "High", "Low", "Close", "Volume")
    )
    schema = f"Date date, {fields}" + "".join(
        f", {name} string" for name in string_columns
    )
    return create_local_dataframe(
        spark, [(dt.date(2024, 1, 2), 1, 2, 3, 4, 5, *string_columns.values())], schema
    )


def test_normalises_all_quote_layouts_to_bars(spark):
    expected = [(day(2), "A.B", 1.0, 2.0, 3.0, 4.0, None, 5.0)]
    assert (
        collect_sorted_rows(normalise_quotes(make_quotes_df(spark, suffix="_A.B")))
        == expected
    )
    assert (
        collect_sorted_rows(
            normalise_quotes(make_quotes_df(spark, level_1="0", Symbols="A.B"))
        )
        == expected
    )
    assert (
        collect_sorted_rows(normalise_quotes(make_quotes_df(spark), symbol="A.B"))
        == expected
    )


def test_rejects_table_without_symbols(spark):
    with pytest.raises(ValueError, match="No symbol found"):
        normalise_quotes(make_quotes_df(spark))
    with pytest.raises(ValueError, match="No symbol found"):
        wide_to_long(make_quotes_df(spark), keep=["Date"])
