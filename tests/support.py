"""Shared assertion helpers and test data builders."""

import datetime as dt
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

from volgauge.operators.sizing import GROUP_LIMIT_SETTING
from volgauge.session import session_setting
from volgauge.sources.literals import create_local_dataframe
from volgauge.sources.tables import DAILY_BARS_SCHEMA

NAN = math.nan
INF = math.inf


def day(day_number, hour=0, minute=0):
    """Return the datetime for a day number, where day 1 is Monday, 1 January 2024."""
    return dt.datetime(2024, 1, 1, hour, minute) + dt.timedelta(days=day_number - 1)


def bar(row_id, date, ticker="AAA", close=10.0, **overrides):
    """Build a raw daily bar row whose open, high and low equal the close unless overridden."""
    defaults = {
        "open": close,
        "high": close,
        "low": close,
        "close": close,
        "adj_close": None,
        "volume": 100.0,
    }
    return (row_id, date, ticker, *(defaults | overrides).values())


def make_downloads_df(spark, bars):
    return create_local_dataframe(spark, bars, DAILY_BARS_SCHEMA)


def force_group_splitting(spark, limit=2):
    """Temporarily lower the group size limit so groups are treated as too large for one task."""
    return session_setting(spark, GROUP_LIMIT_SETTING, str(limit))


def run_sql(query, data_dir):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    result = connection.sql(query)
    return list(result.columns), result.fetchall()


def run_sql_to_pandas(query, data_dir):
    columns, rows = run_sql(query, data_dir)
    return pd.DataFrame(rows, columns=columns)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_file_scans(df):
    """Execute the DataFrame and count the file scans in its final plan. Scans under a reused shuffle count once."""
    df.collect()
    return physical_plan(df).partition("== Initial Plan ==")[0].count("FileScan")


def pairwise_auc(scores, is_positive):
    """Compute ROC AUC by comparing every positive example with every negative example."""
    signs = np.sign(scores[is_positive, None] - scores[~is_positive])
    return (signs.mean() + 1) / 2 if signs.size else None


def macro_f1(y_true, y_pred):
    class_masks = [
        (y_true == label, y_pred == label) for label in np.union1d(y_true, y_pred)
    ]
    return np.mean(
        [
            2 * np.sum(true_mask & pred_mask) / (true_mask.sum() + pred_mask.sum())
            for true_mask, pred_mask in class_masks
        ]
    )


def collect_sorted_rows(df, *columns):
    """Collect the rows as tuples in a deterministic order."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _sort_rows(rows):
    def sort_key(row):
        exact_key = [
            (value is not None, 0 if isinstance(value, float | list) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(left, right, tolerance):
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance / 1000)
    return type(left) is type(right) and left == right


def assert_rows(df, expected, tolerance=1e-9):
    """Assert that the DataFrame's rows match the expected rows, ignoring order."""
    actual, expected = collect_sorted_rows(df), _sort_rows(expected)
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not _values_match(left, right, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; the first is {mismatches[0][0]}, not {mismatches[0][1]}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, query, data_dir):
    columns, expected = run_sql(query, data_dir)
    assert df.columns == columns
    assert expected
    assert_rows(df, expected)
