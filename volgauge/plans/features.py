"""Queries for index context and volatility features."""

from pyspark.sql import DataFrame, SparkSession

from volgauge.analysis.market import rank_most_volatile, compute_weekly_percentiles
from volgauge.jobs.label import build_feature_history
from volgauge.jobs.merge import build_index_context, merge_raw_tables
from volgauge.operators.context import attach_prior_day_context
from volgauge.operators.estimators import add_ewma_volatility, add_range_volatility
from volgauge.operators.features import add_features
from volgauge.operators.trades import (
    add_trade_features,
    daily_realized_volatility,
    clean_trades,
)
from volgauge.plans.stages import load_daily_bars, load_daily_context, hourly_bars
from volgauge.settings import FeatureSettings
from volgauge.sources.scratch import materialize, scratch_folder
from volgauge.sources.tables import read_table, table_path

LONG_WINDOWS = FeatureSettings(
    return_windows=(5, 126), volume_windows=(63,), horizon=21, annualization=365
)


def index_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volatility index's close, volume, log return and two trailing standard deviations per date."""
    out_dir = scratch_folder(spark)
    index_path = table_path(data_dir, "index_bars")
    return build_index_context(
        spark, index_path, f"{out_dir}/context", f"{out_dir}/contested"
    ).table


def merge_index_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join clean daily bars to the index context on date."""
    assets_path = table_path(data_dir, "raw_bars")
    index_path = table_path(data_dir, "index_bars")
    return merge_raw_tables(
        spark, assets_path, index_path, f"{scratch_folder(spark)}/merged"
    ).table


def hourly_prior_day_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each clean hourly bar to the latest daily context available at the start of its day."""
    bars = hourly_bars(spark, data_dir).select("date", "ticker", "close")
    return attach_prior_day_context(bars, load_daily_context(spark, data_dir))


def volatility_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add log returns, trailing volatility and volume features, and the forward label to clean daily bars."""
    return add_features(load_daily_bars(spark, data_dir))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest features as of each load date, along with its final revised volatility."""
    return build_feature_history(
        spark, table_path(data_dir, "raw_bars"), f"{scratch_folder(spark)}/history"
    ).table


def custom_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features with windows of up to 126 bars, a 21-bar horizon and 365-day annualisation."""
    return add_features(load_daily_bars(spark, data_dir), LONG_WINDOWS).select(
        "date", "ticker", *LONG_WINDOWS.columns
    )


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted volatility, which reacts faster than fixed-window estimates."""
    return add_ewma_volatility(
        load_daily_bars(spark, data_dir).select("date", "ticker", "close")
    ).drop("close")


def range_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 20-bar Parkinson and Garman-Klass volatility.

    Unlike close-to-close returns, these range-based estimators are not distorted by stock splits.
    """
    return add_range_volatility(load_daily_bars(spark, data_dir)).select(
        "date", "ticker", "parkinson_20", "garman_klass_20"
    )


def tick_rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing and forward volatility from tick-level returns."""
    trades = add_trade_features(
        clean_trades(read_table(spark, data_dir, "trade_ticks"))
    )
    return trades.drop("ts", "price", "volume")


def daily_tick_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily realised volatility per ticker from five-minute trade prices."""
    return daily_realized_volatility(
        clean_trades(read_table(spark, data_dir, "trade_ticks"))
    )


def most_volatile_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tickers by 20-bar volatility for each date."""
    features = materialize(
        add_features(load_daily_bars(spark, data_dir)).select(
            "date", "ticker", "rv_20", "rv_60"
        )
    )
    return rank_most_volatile(features, "rv_20").select(
        "date", "ticker", "place", "rv_20", "rv_60", "ranked_tickers"
    )


def approx_volatility_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate weekly percentiles of 20-bar volatility across all tickers."""
    return compute_weekly_percentiles(
        add_features(load_daily_bars(spark, data_dir)), "rv_20"
    )
