"""Streaming job definitions.

Each job stores its tables and checkpoint in its own directory and resumes from there. Stored rows are recomputed
only when their bars change, so changing settings, regime edges or models requires a new directory. Feeds use a fixed
schema, so the exchange's ``zone`` must be provided when daily bars have timezone-aware timestamps.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volgauge.analysis.market import find_threshold_crossings
from volgauge.functions.stamps import TimestampLike
from volgauge.incremental.bars import CleanBarTable
from volgauge.incremental.derived import DerivedTable, LatestFeatureTable
from volgauge.incremental.merged import MergedBarTable, union_assets_and_index
from volgauge.incremental.scores import WeeklyMetricsTable
from volgauge.incremental.stored import BY_DAY, BY_MONTH, BY_WEEK, PartitionLayout
from volgauge.incremental.trades import TradeBarTable
from volgauge.incremental.vendor import VendorBarTable
from volgauge.models.logistic import LogisticModel
from volgauge.operators.cleaning import with_parsed_timestamps
from volgauge.operators.features import add_context_and_features, feature_series
from volgauge.operators.regimes import RegimeEdges
from volgauge.operators.splits import has_finite_inputs, since
from volgauge.schema import RECORD_ID_COLUMN
from volgauge.settings import DEFAULT_FEATURES, FeatureSettings
from volgauge.sources.parquet import read_parquet
from volgauge.sources.tables import (
    DAILY_BARS_SCHEMA,
    HOURLY_BARS_SCHEMA,
    MODEL_SCORES_SCHEMA,
    TRADE_TICKS_SCHEMA,
    VENDOR_RECORDS_SCHEMA,
)
from volgauge.streaming.runner import Feed, TableStream


def _build_daily_bars(
    spark: SparkSession, downloads: Feed, zone: str | None
) -> DataFrame:
    bars = downloads.read(spark, f"{DAILY_BARS_SCHEMA}, {RECORD_ID_COLUMN} long")
    return (
        bars.withColumn("date", F.convert_timezone(F.lit("UTC"), F.lit(zone), "date"))
        if zone
        else bars
    )


def vendor_stream(
    spark: SparkSession, records: Feed, requests_path: str, folder: str
) -> TableStream:
    """Normalise vendor responses and append their bars, using the requests as a static lookup table."""
    table = VendorBarTable(spark, folder, read_parquet(spark, requests_path))
    return TableStream(records.read(spark, VENDOR_RECORDS_SCHEMA), table, folder)


def clean_bar_stream(
    spark: SparkSession,
    downloads: Feed,
    folder: str,
    layout: PartitionLayout = BY_MONTH,
    zone: str | None = None,
) -> TableStream:
    """Maintain a table of clean daily bars, applying late corrections and deletions."""
    return TableStream(
        _build_daily_bars(spark, downloads, zone),
        CleanBarTable(spark, f"{folder}/bars", layout),
        folder,
    )


def context_stream(
    spark: SparkSession,
    assets: Feed,
    index: Feed,
    folder: str,
    layout: PartitionLayout = BY_WEEK,
) -> TableStream:
    """Incrementally join hourly asset bars with context from hourly index bars, regardless of arrival order."""
    downloads = union_assets_and_index(
        assets.read(spark, HOURLY_BARS_SCHEMA), index.read(spark, HOURLY_BARS_SCHEMA)
    )
    return TableStream(
        with_parsed_timestamps(downloads), MergedBarTable(spark, folder, layout), folder
    )


def trade_bar_stream(
    spark: SparkSession,
    ticks: Feed,
    folder: str,
    minutes: int = 5,
    grace_minutes: int = 10,
    layout: PartitionLayout = BY_DAY,
) -> TableStream:
    """Aggregate a trade feed into intraday bars, quarantining trades reported after the grace period."""
    table = TradeBarTable(spark, folder, minutes, grace_minutes, layout=layout)
    return TableStream(ticks.read(spark, TRADE_TICKS_SCHEMA), table, folder)


def latest_feature_stream(
    spark: SparkSession,
    downloads: Feed,
    folder: str,
    settings: FeatureSettings = DEFAULT_FEATURES,
    layout: PartitionLayout = BY_WEEK,
) -> TableStream:
    """Maintain the latest trailing features for each ticker as hourly bars arrive."""
    table = LatestFeatureTable(
        CleanBarTable(spark, f"{folder}/bars", layout), f"{folder}/latest", settings
    )
    return TableStream(
        with_parsed_timestamps(downloads.read(spark, HOURLY_BARS_SCHEMA)), table, folder
    )


def label_stream(
    spark: SparkSession,
    downloads: Feed,
    folder: str,
    settings: FeatureSettings = DEFAULT_FEATURES,
    layout: PartitionLayout = BY_MONTH,
    zone: str | None = None,
) -> TableStream:
    """Publish each forward label once all bars in its horizon arrive, and update or delete it when they change."""

    def compute_labels(bars: DataFrame) -> DataFrame:
        features = feature_series(bars, settings, label_dates=True).rows
        return features.select("date", "ticker", settings.label, "label_end").dropna(
            subset=settings.label
        )

    bar_table = CleanBarTable(spark, f"{folder}/bars", layout)
    table = DerivedTable(
        bar_table, f"{folder}/labels", compute_labels, after=settings.horizon
    )
    return TableStream(_build_daily_bars(spark, downloads, zone), table, folder)


def alert_stream(
    spark: SparkSession,
    downloads: Feed,
    edges_path: str,
    folder: str,
    return_window: int = 10,
    layout: PartitionLayout = BY_MONTH,
    zone: str | None = None,
) -> TableStream:
    """Maintain a table of alerts for bars where trailing volatility enters or leaves the highest saved regime."""
    _, threshold, _ = RegimeEdges.load(spark, edges_path).bins[-1]

    def compute_alerts(bars: DataFrame) -> DataFrame:
        return find_threshold_crossings(bars, threshold, return_window)

    bar_table = CleanBarTable(spark, f"{folder}/bars", layout)
    table = DerivedTable(
        bar_table, f"{folder}/alerts", compute_alerts, before=return_window + 1
    )
    return TableStream(_build_daily_bars(spark, downloads, zone), table, folder)


def forecast_stream(
    spark: SparkSession,
    downloads: Feed,
    context_path: str,
    model_folder: str,
    first_date: TimestampLike,
    folder: str,
    settings: FeatureSettings = DEFAULT_FEATURES,
    layout: PartitionLayout = BY_MONTH,
    zone: str | None = None,
) -> TableStream:
    """Score bars from ``first_date`` onward with the saved logistic regression, rescoring when their inputs change."""
    model = LogisticModel.load(spark, model_folder)
    context = read_parquet(spark, context_path)

    def compute_forecasts(bars: DataFrame) -> DataFrame:
        features = add_context_and_features(bars, context, settings)
        scored_df = model.predict(
            features.filter(since(first_date) & has_finite_inputs(model.scaler.inputs))
        )
        return scored_df.select("date", "ticker", "prediction", "probability")

    bar_table = CleanBarTable(spark, f"{folder}/bars", layout)
    table = DerivedTable(
        bar_table, f"{folder}/forecasts", compute_forecasts, before=settings.lookback
    )
    return TableStream(_build_daily_bars(spark, downloads, zone), table, folder)


def monitor_stream(spark: SparkSession, scores: Feed, folder: str) -> TableStream:
    """Maintain weekly accuracy and macro F1 for each run as scored rows arrive."""
    return TableStream(
        scores.read(spark, MODEL_SCORES_SCHEMA),
        WeeklyMetricsTable(spark, folder),
        folder,
    )
