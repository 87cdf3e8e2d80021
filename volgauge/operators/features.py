"""Trailing volatility and volume features, and the forward volatility label.

Windows count each ticker's rows in date order, ignoring calendar gaps. Trailing features have no look-ahead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from volgauge.functions.numbers import finite
from volgauge.functions.rolling import (
    add_rolling_statistics,
    forward_stddev,
    log_return,
    trailing_stddev,
    trailing_mean,
)
from volgauge.functions.stamps import to_wall_clock_time
from volgauge.operators.cleaning import deduplicate_keep_last
from volgauge.operators.context import CONTEXT_COLUMNS, INDEX_DEVIATIONS, attach_context
from volgauge.operators.series import Series
from volgauge.operators.splits import has_finite_inputs
from volgauge.schema import present_columns, require_columns
from volgauge.settings import DEFAULT_FEATURES, FeatureSettings
from volgauge.sources.scratch import materialize

FEATURE_INPUT_COLUMNS = ("date", "ticker", "close", "volume")

# Number of recent bars to search for a ticker's latest valid bar before falling back to its full history.
_RECENT_BARS = 10


def ticker_series(bars: DataFrame) -> Series:
    """Build a date-ordered series per ticker, dropping rows with a null ticker or date."""
    normalised = bars.withColumn(
        "date", to_wall_clock_time("date", bars.schema["date"].dataType)
    )
    return Series.of(normalised.filter("ticker IS NOT NULL AND date IS NOT NULL"))


def return_series(bars: DataFrame) -> Series:
    """Build the per-ticker series, adding only ``log_return``."""
    require_columns(bars, ["date", "ticker", "close"])

    def add_log_return(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("log_return", log_return("close", window))

    return ticker_series(bars).rolling(add_log_return, before=1)


def feature_series(
    bars: DataFrame,
    settings: FeatureSettings = DEFAULT_FEATURES,
    other_horizons: Sequence[int] = (),
    label_dates: bool = False,
) -> Series:
    """Build the per-ticker series with ``settings.columns``. Further window operations can reuse its shuffle.

    ``other_horizons`` adds one label per extra horizon. ``label_dates`` adds two columns: ``label_dates``, the
    dates of the bars used by the label, and ``label_end``, the last of those dates.
    """
    require_columns(bars, FEATURE_INPUT_COLUMNS)
    horizons = [settings.horizon, *other_horizons]
    statistics = {
        f"rv_{window_size}": trailing_stddev(
            "log_return", window_size, settings.annualization
        )
        for window_size in settings.return_windows
    }
    for window_size in settings.volume_windows:
        statistics[f"vol_mean_{window_size}"] = trailing_mean("_volume", window_size)
        statistics[f"vol_std_{window_size}"] = trailing_stddev("_volume", window_size)
    for window_size in horizons:
        statistics[f"fwd_rv_{window_size}"] = forward_stddev(
            "log_return", window_size, settings.annualization
        )

    def add_feature_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        prepared = df.withColumn("log_return", log_return("close", window)).withColumn(
            "_volume", finite("volume")
        )
        features = add_rolling_statistics(prepared, window, statistics).drop("_volume")
        if not label_dates:
            return features
        future_dates = [
            F.lead("date", offset + 1).over(window)
            for offset in range(settings.horizon)
        ]
        return features.withColumns(
            {"label_dates": F.array(*future_dates), "label_end": future_dates[-1]}
        )

    return ticker_series(bars).rolling(
        add_feature_columns, settings.lookback, max(horizons)
    )


def add_features(
    bars: DataFrame, settings: FeatureSettings = DEFAULT_FEATURES
) -> DataFrame:
    """Add ``settings.columns`` to bars that are unique by ticker and date. Other columns pass through."""
    return feature_series(bars, settings).rows


def get_latest_inputs(
    bars: DataFrame,
    input_columns: Sequence[str],
    settings: FeatureSettings = DEFAULT_FEATURES,
) -> DataFrame:
    """Return the date and ``input_columns`` of each ticker's latest bar where all of those columns are finite.

    A feature is null unless its window is complete, so a valid row computed from recent bars matches the result
    from the full history. Only tickers with no such row fall back to computing features for all their bars. The
    input is read several times, so it should be materialized or cached.
    """
    require_columns(bars, FEATURE_INPUT_COLUMNS)
    tail_size = settings.lookback + _RECENT_BARS

    def flag_recent(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("_recent", F.lead("date", tail_size).over(window).isNull())

    def get_latest_valid_rows(df: DataFrame) -> DataFrame:
        features = add_features(df, settings)
        require_columns(features, input_columns)
        valid_rows = features.filter(has_finite_inputs(input_columns)).select(
            "ticker", "date", *input_columns
        )
        return materialize(deduplicate_keep_last(valid_rows, ["ticker"], "date"))

    projected = bars.select(
        *dict.fromkeys([*FEATURE_INPUT_COLUMNS, *present_columns(bars, input_columns)])
    )
    recent_bars = (
        ticker_series(projected)
        .rolling(flag_recent, after=tail_size)
        .rows.filter("_recent")
        .drop("_recent")
    )
    latest = get_latest_valid_rows(materialize(recent_bars))
    return latest.unionByName(
        get_latest_valid_rows(
            materialize(projected.join(latest.select("ticker"), "ticker", "anti"))
        )
    )


def add_context_and_features(
    bars: DataFrame, context: DataFrame, settings: FeatureSettings = DEFAULT_FEATURES
) -> DataFrame:
    """Add index context and features to bars. The context is joined last to keep its columns out of the shuffle."""
    joined = attach_context(add_features(bars, settings), context)
    return joined.select(*bars.columns, *CONTEXT_COLUMNS, *settings.columns)


def _drop_null_rows(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    return features.dropna(subset=present_columns(features, columns))


def complete_rows(
    features: DataFrame, settings: FeatureSettings = DEFAULT_FEATURES
) -> DataFrame:
    """Drop rows with a null in any computed column. Columns missing from the table are ignored."""
    return _drop_null_rows(features, settings.columns)


def filter_complete_history(
    features: DataFrame, settings: FeatureSettings = DEFAULT_FEATURES
) -> DataFrame:
    """Drop rows with a null in the return features or, if present, the index close and volatility columns."""
    return _drop_null_rows(
        features, [*settings.return_columns, "vix_close", *INDEX_DEVIATIONS]
    )


def filter_model_rows(
    features: DataFrame, settings: FeatureSettings = DEFAULT_FEATURES
) -> DataFrame:
    """Return the rows for the model table: those with a complete history and a non-null label."""
    return _drop_null_rows(
        filter_complete_history(features, settings), [settings.label]
    )
