"""Jobs that build model tables from bars, with features, a forward-looking label and regimes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volgauge.analysis.summary import union_named_tables, with_summary_record
from volgauge.functions.stamps import TimestampLike
from volgauge.jobs.result import JobResult, as_records, finish_job
from volgauge.operators.cleaning import clean_bars
from volgauge.operators.context import build_index_context
from volgauge.operators.features import (
    FEATURE_INPUT_COLUMNS,
    add_context_and_features,
    add_features,
    complete_rows,
    filter_model_rows,
)
from volgauge.operators.point_in_time import compute_point_in_time_features
from volgauge.operators.regimes import RegimeEdges
from volgauge.operators.splits import split_train_validation_test
from volgauge.schema import BAR_KEY
from volgauge.session import run_concurrently
from volgauge.settings import DEFAULT_FEATURES, DEFAULT_REGIME_COUNT, FeatureSettings
from volgauge.sources.parquet import read_bars, read_downloads, write_bars, write_table
from volgauge.sources.scratch import cached, scratch_scope

# Stored inside the output folder; Parquet readers skip file names that start with an underscore.
EDGES_FILE = "_regime_edges.json"


def write_labelled_table(
    features: DataFrame,
    output_path: str,
    train_end: TimestampLike,
    settings: FeatureSettings = DEFAULT_FEATURES,
    regime_count: int = DEFAULT_REGIME_COUNT,
) -> JobResult:
    """Drop incomplete rows, fit regime bin edges on the training period, and write the labelled table and edges."""
    with cached(filter_model_rows(features, settings)) as model_df:
        edges = RegimeEdges.fit_until(model_df, settings.label, train_end, regime_count)
        labelled = write_bars(edges.apply(model_df), output_path)
    edges.save(features.sparkSession, f"{output_path}/{EDGES_FILE}")

    regimes = {str(regime): regime for regime, _, _ in edges.bins} | {"missing": None}
    counts = [
        F.struct(F.lit(name), F.count_if(labelled.regime.eqNullSafe(regimes[name])))
        for name in sorted(regimes)
    ]
    metrics = labelled.agg(
        F.count("*").alias("row_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.map_filter(
            F.map_from_entries(F.array(*counts)), lambda _, count: count > 0
        ).alias("rows_per_regime"),
        F.count_distinct("ticker").alias("ticker_count"),
    )
    [summary] = as_records(with_summary_record(metrics).drop("ticker_count"))
    return finish_job(output_path, labelled, **summary, edges=list(edges.edges))


def label_merged_table(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    train_end: TimestampLike,
    horizon: int = DEFAULT_FEATURES.horizon,
    regime_count: int = DEFAULT_REGIME_COUNT,
    zone: str | None = None,
) -> JobResult:
    """Build the model table from clean bars already joined with their index context."""
    settings = FeatureSettings(horizon=horizon)
    features = add_features(
        read_bars(spark, input_path, FEATURE_INPUT_COLUMNS, zone), settings
    )
    return write_labelled_table(
        features, output_path, train_end, settings, regime_count
    )


def label_raw_tables(
    spark: SparkSession,
    assets_path: str,
    index_path: str,
    output_path: str,
    train_end: TimestampLike,
    horizon: int = DEFAULT_FEATURES.horizon,
    regime_count: int = DEFAULT_REGIME_COUNT,
    assets_zone: str | None = None,
    index_zone: str | None = None,
) -> JobResult:
    """Build the model table directly from raw asset and index bars, without writing intermediate tables."""
    settings = FeatureSettings(horizon=horizon)
    context = build_index_context(
        clean_bars(read_downloads(spark, index_path, index_zone), keep_arrival=True)
    )
    features = add_context_and_features(
        clean_bars(read_downloads(spark, assets_path, assets_zone)), context, settings
    )
    return write_labelled_table(
        features, output_path, train_end, settings, regime_count
    )


def build_feature_splits(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    train_end: TimestampLike,
    validation_end: TimestampLike | None = None,
    settings: FeatureSettings = DEFAULT_FEATURES,
    regime_count: int = DEFAULT_REGIME_COUNT,
    zone: str | None = None,
) -> JobResult:
    """Label clean bars without index context and write separate train, validation and test tables."""
    bars = read_bars(spark, input_path, FEATURE_INPUT_COLUMNS, zone)
    return write_feature_splits(
        bars, output_folder, train_end, validation_end, settings, regime_count
    )


def write_feature_splits(
    bars: DataFrame,
    output_folder: str,
    train_end: TimestampLike,
    validation_end: TimestampLike | None = None,
    settings: FeatureSettings = DEFAULT_FEATURES,
    regime_count: int = DEFAULT_REGIME_COUNT,
) -> JobResult:
    """Add features and regimes to clean bars, drop incomplete rows, and write the three splits and the bin edges."""
    spark = bars.sparkSession
    with cached(complete_rows(add_features(bars, settings), settings)) as model_df:
        edges = RegimeEdges.fit_until(model_df, settings.label, train_end, regime_count)
        splits = split_train_validation_test(
            edges.apply(model_df), train_end, validation_end
        )
        write_tasks = [
            partial(write_bars, split_df, f"{output_folder}/{name}")
            for name, split_df in splits.items()
        ]
        outputs = run_concurrently(spark, write_tasks)
    edges.save(spark, f"{output_folder}/{EDGES_FILE}")

    table = union_named_tables(dict(zip(splits, outputs, strict=True)), "split").select(
        *outputs[0].columns, "split"
    )
    row_counts = dict.fromkeys(splits, 0) | dict(
        table.groupBy("split").count().collect()
    )
    return finish_job(
        output_folder, table, rows_per_split=row_counts, edges=list(edges.edges)
    )


def build_feature_history(
    spark: SparkSession, input_path: str, output_path: str, zone: str | None = None
) -> JobResult:
    """Write each ticker's latest features as of every load date, for backtesting without look-ahead bias.

    ``final_rv_20`` is the same bar's 20-bar volatility after all corrections, or null if the bar was deleted.
    """
    downloads = read_downloads(spark, input_path, zone)
    with scratch_scope(spark):
        final_df = add_features(clean_bars(downloads)).select(
            *BAR_KEY, F.col("rv_20").alias("final_rv_20")
        )
        as_of_df = compute_point_in_time_features(downloads)
        joined_df = as_of_df.join(final_df, list(BAR_KEY), "left").select(
            *as_of_df.columns, "final_rv_20"
        )
        history = write_table(joined_df, output_path, order=["ticker", "load_date"])
    return finish_job(output_path, history, row_count=history.count())
