"""Queries that build and analyse regime labels."""

from pyspark.sql import DataFrame, SparkSession

from volgauge.analysis import labels, regimes
from volgauge.jobs.label import (
    EDGES_FILE,
    label_raw_tables,
    write_feature_splits,
    write_labelled_table,
)
from volgauge.operators.cleaning import clean_bars, with_parsed_timestamps
from volgauge.operators.context import attach_context, build_index_context
from volgauge.operators.features import (
    add_context_and_features,
    add_features,
    feature_series,
    filter_complete_history,
)
from volgauge.operators.regimes import add_regimes
from volgauge.operators.splits import is_at_or_before
from volgauge.plans.stages import (
    LABEL,
    TEST_START,
    TRAIN_END,
    VALIDATION_END,
    load_daily_bars,
    load_daily_context,
    hourly_bars,
    build_labelled_table,
    build_model_table,
)
from volgauge.sources.scratch import materialize, scratch_folder
from volgauge.sources.tables import read_table, table_path

SWEPT_HORIZONS = (5, 10, 21)
SWEPT_REGIME_COUNTS = (2, 3, 5)


def build_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model table: daily bars with context, features, the five-bar label and three regimes."""
    assets_path = table_path(data_dir, "raw_bars")
    index_path = table_path(data_dir, "index_bars")
    return label_raw_tables(
        spark, assets_path, index_path, f"{scratch_folder(spark)}/labelled", TRAIN_END
    ).table


def hourly_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model table from hourly bars. Rolling windows span overnight and weekend gaps."""
    index_df = clean_bars(
        with_parsed_timestamps(read_table(spark, data_dir, "hourly_index_bars")),
        keep_arrival=True,
    )
    features_df = add_context_and_features(
        hourly_bars(spark, data_dir), build_index_context(index_df)
    )
    return write_labelled_table(
        features_df, f"{scratch_folder(spark)}/labelled", TRAIN_END
    ).table


def library_feature_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a model table without index context, split into train, validation and test sets."""
    return write_feature_splits(
        load_daily_bars(spark, data_dir),
        scratch_folder(spark),
        TRAIN_END,
        VALIDATION_END,
    ).table


def trailing_volatility_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each daily bar's 20-bar volatility into quintiles fitted on the training period."""
    volatility_df = materialize(
        add_features(load_daily_bars(spark, data_dir)).select("date", "ticker", "rv_20")
    )
    return add_regimes(volatility_df, "rv_20", TRAIN_END, regime_count=5)


def regime_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save exact bin edges for the three regimes, and return them with training row counts."""
    labelled_df, edges = build_labelled_table(spark, data_dir)
    edges.save(spark, f"{scratch_folder(spark)}/{EDGES_FILE}")
    return regimes.describe_edges(labelled_df.filter(is_at_or_before(TRAIN_END)), edges)


def approx_regime_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the bin edges of the three regimes with a single-pass quantile sketch."""
    return labels.approximate_edges(
        build_model_table(spark, data_dir).filter(is_at_or_before(TRAIN_END)), LABEL
    )


def per_ticker_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit bin edges on each ticker's training labels, so regimes are relative to that asset."""
    train_df = materialize(
        build_model_table(spark, data_dir)
        .filter(is_at_or_before(TRAIN_END))
        .select("ticker", LABEL)
    )
    return labels.compute_edges_by_group(train_df, LABEL, "ticker")


def walk_forward_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit bin edges on the data preceding each quarter to assess their stability."""
    return labels.compute_walk_forward_edges(build_model_table(spark, data_dir), LABEL)


def regime_setting_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bin edges and class balance over a grid of three horizons and three regime counts."""
    features_df = feature_series(
        load_daily_bars(spark, data_dir), other_horizons=SWEPT_HORIZONS
    ).rows
    complete_df = filter_complete_history(
        attach_context(features_df, load_daily_context(spark, data_dir))
    )
    return labels.sweep_settings(
        complete_df, SWEPT_HORIZONS, SWEPT_REGIME_COUNTS, TRAIN_END, TEST_START
    )


def regime_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticker-days by regime, including null regimes, overall and per split."""
    labelled_df, _ = build_labelled_table(spark, data_dir)
    return regimes.count_rows_by_regime(labelled_df, TRAIN_END, TEST_START)


def regime_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regime transition probabilities one bar ahead and one label horizon ahead."""
    labelled_df, _ = build_labelled_table(spark, data_dir, "ticker")
    return regimes.count_regime_transitions(labelled_df, steps=(1, 5))


def regime_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each ticker's history into spells (runs of consecutive bars in the same regime)."""
    labelled_df, _ = build_labelled_table(spark, data_dir, "ticker")
    return regimes.find_regime_spells(labelled_df, LABEL)


def daily_regime_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tickers in each regime per date, alongside the index level."""
    labelled_df, _ = build_labelled_table(spark, data_dir, "vix_close")
    return regimes.compute_regime_breadth(labelled_df, LABEL)


def label_lookahead_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find training rows whose labels leak prices from after the training cutoff."""
    labelled_df, _ = build_labelled_table(
        spark, data_dir, "ticker", "label_dates", "label_end"
    )
    return labels.find_lookahead_rows(labelled_df, TRAIN_END, TEST_START)


def adjustment_label_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per ticker, how much splits and dividends distort labels computed from unadjusted closes."""
    return labels.compute_adjustment_impact(load_daily_bars(spark, data_dir))
