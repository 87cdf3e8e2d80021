"""Queries that update stored tables through resumable runs, upserts and streams. Each returns the final table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volgauge.incremental.bars import CleanBarTable, diff_snapshots
from volgauge.incremental.derived import feature_table
from volgauge.jobs.end_to_end import run_end_to_end
from volgauge.models.logistic import LogisticModel
from volgauge.models.predictions import probability_columns
from volgauge.operators.context import CONTEXT_COLUMNS
from volgauge.plans.stages import (
    INPUTS,
    TEST_START,
    TRAIN_END,
    load_daily_context,
    build_labelled_table,
    load_train_test,
)
from volgauge.schema import BAR_KEY
from volgauge.sources.parquet import write_table
from volgauge.sources.scratch import scratch_folder
from volgauge.sources.tables import read_table, table_path
from volgauge.streaming import streams
from volgauge.streaming.runner import Feed

FIRST_LOAD_END = "2023-12-31"


def _split_downloads_by_load(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    downloads_df = read_table(spark, data_dir, "raw_bars")
    is_initial_load = F.col("load_date") <= F.lit(FIRST_LOAD_END).cast("date")
    return downloads_df.filter(is_initial_load), downloads_df.filter(~is_initial_load)


def _build_feed(data_dir: str, table_name: str) -> Feed:
    return Feed(table_path(data_dir, table_name))


def raw_to_metrics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw bars to saved models and return each stage's row count, ticker count and date range."""
    assets_path = table_path(data_dir, "raw_bars")
    index_path = table_path(data_dir, "index_bars")
    return run_end_to_end(
        spark, assets_path, index_path, TRAIN_END, TEST_START, scratch_folder(spark)
    ).table


def upsert_clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the bars loaded by the end of 2023, upsert all later downloads, and return each bar's change type."""
    initial_df, incremental_df = _split_downloads_by_load(spark, data_dir)
    table = CleanBarTable(spark, scratch_folder(spark))
    table.merge(initial_df)
    before_df = table.read()
    table.merge(incremental_df)
    return diff_snapshots(before_df, table.read())


def refresh_stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the features as of the end of 2023, refresh them with all later downloads, and flag the new rows."""
    initial_df, incremental_df = _split_downloads_by_load(spark, data_dir)
    folder = scratch_folder(spark)
    table = feature_table(CleanBarTable(spark, f"{folder}/bars"), f"{folder}/features")
    table.merge(initial_df)
    initial_version = table.table.version()
    table.merge(incremental_df)
    return table.table.read_marking_new(initial_version, BAR_KEY, "is_new")


def stream_vendor_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all vendor responses and return the raw bar table."""
    records_feed = _build_feed(data_dir, "vendor_records")
    requests_path = table_path(data_dir, "fetch_requests")
    return streams.vendor_stream(
        spark, records_feed, requests_path, scratch_folder(spark)
    ).catch_up()


def stream_clean_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all downloads and return the clean bars, with the arrival sequence number of each retained version."""
    return streams.clean_bar_stream(
        spark, _build_feed(data_dir, "raw_bars"), scratch_folder(spark)
    ).catch_up()


def stream_context_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the asset and index feeds and return hourly closes joined with index context."""
    asset_feed = _build_feed(data_dir, "hourly_bars")
    index_feed = _build_feed(data_dir, "hourly_index_bars")
    joined_df = streams.context_stream(
        spark, asset_feed, index_feed, scratch_folder(spark)
    ).catch_up()
    return joined_df.select("date", "ticker", "close", *CONTEXT_COLUMNS)


def stream_five_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trade feed into five-minute bars, dropping trades reported more than ten minutes late."""
    return streams.trade_bar_stream(
        spark, _build_feed(data_dir, "trade_ticks"), scratch_folder(spark)
    ).catch_up()


def stream_latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all hourly bars and return the latest trailing features for each ticker."""
    return streams.latest_feature_stream(
        spark, _build_feed(data_dir, "hourly_bars"), scratch_folder(spark)
    ).catch_up()


def stream_matured_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all downloads and return the labels whose forward window is complete."""
    return streams.label_stream(
        spark, _build_feed(data_dir, "raw_bars"), scratch_folder(spark)
    ).catch_up()


def stream_regime_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the bin edges, then stream alerts for bars where 10-bar volatility enters or leaves the high regime."""
    folder = scratch_folder(spark)
    _, edges = build_labelled_table(spark, data_dir)
    edges.save(spark, f"{folder}/edges.json")
    return streams.alert_stream(
        spark, _build_feed(data_dir, "raw_bars"), f"{folder}/edges.json", folder
    ).catch_up()


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a logistic regression model, then use it to score the streamed test-period bars."""
    folder = scratch_folder(spark)
    context_path = f"{folder}/context"
    model_folder = f"{folder}/model"
    train_df, _ = load_train_test(spark, data_dir)
    LogisticModel.fit(train_df, INPUTS).save(spark, model_folder)
    write_table(load_daily_context(spark, data_dir), context_path)
    stream = streams.forecast_stream(
        spark,
        _build_feed(data_dir, "raw_bars"),
        context_path,
        model_folder,
        TEST_START,
        folder,
    )
    return stream.catch_up().select(
        "date", "ticker", "prediction", *probability_columns()
    )


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all model scores and return weekly accuracy and macro F1 for each run."""
    return streams.monitor_stream(
        spark, _build_feed(data_dir, "model_scores"), scratch_folder(spark)
    ).catch_up()
