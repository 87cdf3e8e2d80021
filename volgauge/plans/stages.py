"""Split cutoff dates and shared input tables for the standard study."""

from pyspark.sql import DataFrame, SparkSession

from volgauge.operators.cleaning import clean_bars, with_parsed_timestamps
from volgauge.operators.context import (
    CONTEXT_COLUMNS,
    attach_context,
    build_index_context,
)
from volgauge.operators.features import feature_series, filter_model_rows
from volgauge.operators.regimes import RegimeEdges
from volgauge.operators.splits import (
    add_split,
    since,
    is_at_or_before,
    filter_usable_rows,
)
from volgauge.settings import DEFAULT_FEATURES
from volgauge.sources.scratch import materialize
from volgauge.sources.tables import read_table

TRAIN_END = "2023-12-29"
TEST_START = "2024-01-02"
VALIDATION_END = "2024-03-28"

LABEL = DEFAULT_FEATURES.label
INPUTS = (*CONTEXT_COLUMNS, *DEFAULT_FEATURES.trailing_columns)


def load_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the daily asset bars."""
    return clean_bars(read_table(spark, data_dir, "raw_bars"))


def hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the hourly asset bars."""
    return clean_bars(
        with_parsed_timestamps(read_table(spark, data_dir, "hourly_bars"))
    )


def load_daily_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build context features from the cleaned daily index bars."""
    return build_index_context(
        clean_bars(read_table(spark, data_dir, "index_bars"), keep_arrival=True)
    )


def build_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add features, label dates and index context to daily bars, keeping rows with a full history and a label."""
    features_df = feature_series(
        load_daily_bars(spark, data_dir), label_dates=True
    ).rows
    return filter_model_rows(
        attach_context(features_df, load_daily_context(spark, data_dir))
    )


def build_labelled_table(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[DataFrame, RegimeEdges]:
    """Return the model table with regimes, and the bin edges. Only date, ``columns`` and label are materialized."""
    model_df = materialize(
        build_model_table(spark, data_dir).select("date", *columns, LABEL)
    )
    edges = RegimeEdges.fit_until(model_df, LABEL, TRAIN_END)
    return edges.apply(model_df), edges


def select_usable_splits(labelled_df: DataFrame) -> DataFrame:
    """Add a ``split`` column and keep the train and test rows that have a regime and all input features."""
    return filter_usable_rows(add_split(labelled_df, TRAIN_END, TEST_START), INPUTS)


def input_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the usable train and test rows with their keys, input features, label and regime."""
    labelled_df, _ = build_labelled_table(spark, data_dir, "ticker", *INPUTS)
    return select_usable_splits(labelled_df)


def load_train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the usable rows as separate train and test DataFrames."""
    input_df = input_rows(spark, data_dir)
    return input_df.filter(is_at_or_before(TRAIN_END)), input_df.filter(
        since(TEST_START)
    )
