"""Summaries of bar tables: row counts, date ranges and tickers."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volgauge.sources.literals import create_local_dataframe

PREVIEW_TICKERS = 10
SUMMARY_COLUMNS = ("row_count", "ticker_count", "first_date", "last_date")

_SUMMARY_RECORD_SCHEMA = (
    "row_count long, ticker_count long, first_date string, last_date string"
)


def _summarise_by_ticker(bars: DataFrame, by: Sequence[str]) -> DataFrame:
    return bars.groupBy(*by, "ticker").agg(
        F.count("*").alias("row_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def _total_aggregates() -> list[Column]:
    return [
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count("ticker").alias("ticker_count"),
    ]


def summarise_bars(bars: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``row_count``, ``first_date``, ``last_date`` and the exact ``ticker_count``, optionally per group."""
    return _summarise_by_ticker(bars, by).groupBy(*by).agg(*_total_aggregates())


def summarise_with_preview(bars: DataFrame) -> DataFrame:
    """Return the ``summarise_bars`` columns plus ``first_tickers`` (first ten in code point order) and ``has_more``."""
    ticker_stats = _summarise_by_ticker(bars, by=())
    # The preview and totals read the same rows and columns of ``ticker_stats``, so they share one scan and shuffle.
    preview = (
        ticker_stats.orderBy(F.asc_nulls_last("ticker"))
        .limit(PREVIEW_TICKERS)
        .select(F.struct("*").alias("listed"))
    )
    combined_df = ticker_stats.unionByName(preview, allowMissingColumns=True)
    first_tickers = F.array_compact(F.sort_array(F.collect_list("listed"))["ticker"])
    summary_df = combined_df.agg(
        *_total_aggregates(), first_tickers.alias("first_tickers")
    )
    return summary_df.withColumn("has_more", F.col("ticker_count") > PREVIEW_TICKERS)


def with_summary_record(summary_df: DataFrame) -> DataFrame:
    """Add an ``extent`` struct of the ``SUMMARY_COLUMNS``, with dates as strings so JSON preserves microseconds."""
    return summary_df.withColumn(
        "extent", F.struct(*SUMMARY_COLUMNS).cast(f"struct<{_SUMMARY_RECORD_SCHEMA}>")
    )


def summary_from_record(spark: SparkSession, record: Mapping[str, Any]) -> DataFrame:
    """Rebuild a ``summarise_bars`` result from a record produced by ``with_summary_record``."""
    summary_df = create_local_dataframe(
        spark, [tuple(record[name] for name in SUMMARY_COLUMNS)], _SUMMARY_RECORD_SCHEMA
    )
    return summary_df.withColumns(
        {
            name: F.col(name).cast("timestamp_ntz")
            for name in ("first_date", "last_date")
        }
    )


def union_named_tables(tables: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Union tables that have the same columns, prepending ``name_column`` with each row's source table name."""
    tagged_dfs = [
        df.select(F.lit(name).alias(name_column), "*") for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)
