"""Queries that ingest, clean, reshape and publish bars."""

from pyspark.sql import DataFrame, SparkSession

from volgauge.analysis.summary import summarise_bars
from volgauge.jobs.clean import clean_bar_table, clean_intraday_table
from volgauge.jobs.ingest import ingest_vendor_records, load_vendor_records
from volgauge.jobs.serve import answer_fetch_requests, publish_by_symbol
from volgauge.operators import adjustment
from volgauge.operators.normalise import wide_to_long
from volgauge.operators.resample import resample_bars
from volgauge.operators.trades import (
    aggregate_trades_to_bars,
    clean_trades,
    with_bar_date,
)
from volgauge.plans.stages import load_daily_bars
from volgauge.sources.scratch import scratch_folder
from volgauge.sources.tables import read_table, table_path


def ingest_vendor_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise wide, long and flat vendor responses into one bar table with source record IDs."""
    records_path = table_path(data_dir, "vendor_records")
    requests_path = table_path(data_dir, "fetch_requests")
    out_dir = scratch_folder(spark)
    return ingest_vendor_records(
        spark, records_path, requests_path, f"{out_dir}/bars", f"{out_dir}/quarantine"
    ).table


def vendor_to_clean_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and clean vendor responses, returning each bar with its latest source record ID."""
    records_path = table_path(data_dir, "vendor_records")
    requests_path = table_path(data_dir, "fetch_requests")
    return load_vendor_records(
        spark, records_path, requests_path, scratch_folder(spark)
    ).table


def wide_quotes_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the fixed basket's minute quotes from one column per field and symbol to one row per symbol."""
    quotes = read_table(spark, data_dir, "wide_quotes").withColumnRenamed(
        "datetime", "date"
    )
    return wide_to_long(quotes, keep=["row_id", "date"], ticker_of=str.upper)


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate daily bars to their latest version, then drop invalid bars."""
    return clean_bar_table(
        spark, table_path(data_dir, "raw_bars"), f"{scratch_folder(spark)}/bars"
    ).table


def clean_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate hourly bars to their latest version, then drop invalid bars. Timestamps are in local time."""
    out_dir = scratch_folder(spark)
    bars_path = table_path(data_dir, "hourly_bars")
    return clean_intraday_table(
        spark, bars_path, f"{out_dir}/bars", f"{out_dir}/quarantine"
    ).table


def adjust_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean daily bars with prices adjusted for splits and dividends."""
    return adjustment.adjust_prices(load_daily_bars(spark, data_dir))


def weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample clean daily bars to weeks starting on Monday."""
    return resample_bars(load_daily_bars(spark, data_dir), "week")


def ticks_to_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into hourly bars starting at half past the hour in exchange local time."""
    trades = clean_trades(read_table(spark, data_dir, "trade_ticks"))
    return aggregate_trades_to_bars(
        with_bar_date(trades, minutes=60, offset_minutes=30)
    )


def serve_fetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean bars matching each daily fetch request."""
    bars_path = table_path(data_dir, "raw_bars")
    requests_path = table_path(data_dir, "fetch_requests")
    out_dir = scratch_folder(spark)
    return answer_fetch_requests(
        spark, bars_path, requests_path, f"{out_dir}/answers", f"{out_dir}/report"
    ).table


def publish_bars_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish clean bars by path-safe symbol slug and return the counts and date range for each slug."""
    published = publish_by_symbol(
        spark, table_path(data_dir, "raw_bars"), f"{scratch_folder(spark)}/bars"
    ).table
    return summarise_bars(published, ["slug"]).select(
        "slug", "ticker_count", "row_count", "first_date", "last_date"
    )
