"""Data quality checks for the completeness and consistency of ingested bars."""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from volgauge.functions.stamps import period_start
from volgauge.functions.symbols import strip_symbol
from volgauge.operators.cleaning import bar_versions, rejection_reason
from volgauge.operators.context import INDEX_DEVIATIONS
from volgauge.operators.features import feature_series
from volgauge.operators.normalise import with_default_adj_close
from volgauge.operators.resample import resample_bars
from volgauge.operators.series import Series
from volgauge.operators.sizing import broadcast_if_small
from volgauge.schema import ARRIVAL_COLUMN, BAR_KEY, PRICES, require_columns
from volgauge.settings import DEFAULT_FEATURES, FeatureSettings
from volgauge.sources.scratch import materialize

# HyperLogLog sketches with 2**14 registers estimate distinct counts with a standard error of 0.8%.
_SKETCH_SIZE_LOG2 = 14


def find_restated_bars(downloads: DataFrame) -> DataFrame:
    """Return bars whose prices or volume changed between versions, including invalid ones. Nulls compare as equal."""
    require_columns(downloads, [ARRIVAL_COLUMN, "load_date"])

    def flag_changes(df: DataFrame, window: WindowSpec) -> DataFrame:
        values = F.struct(*PRICES, "volume")
        return df.withColumn("changed", values != F.lag(values).over(window))

    versions = bar_versions(downloads).select(
        *BAR_KEY, *PRICES, "volume", ARRIVAL_COLUMN, "load_date"
    )
    flagged_df = (
        Series.of(versions, keys=BAR_KEY, order=[ARRIVAL_COLUMN])
        .rolling(flag_changes, before=1)
        .rows
    )
    bars = flagged_df.groupBy("date", "ticker").agg(
        F.count("*").alias("version_count"),
        F.count_if("changed").alias("change_count"),
        F.min_by("close", ARRIVAL_COLUMN).alias("first_close"),
        F.max_by("close", ARRIVAL_COLUMN).alias("last_close"),
        F.max_by("load_date", F.when(F.col("changed"), F.col(ARRIVAL_COLUMN))).alias(
            "last_changed"
        ),
    )
    return bars.filter("change_count > 0")


def summarise_monthly_loads(downloads: DataFrame) -> DataFrame:
    """Return the row count and approximate distinct counts of tickers, bars and cumulative bars per load month.

    Monthly HyperLogLog sketches are built in a single pass, then merged for the cumulative count.
    """
    require_columns(downloads, ["load_date"])
    by_month = bar_versions(downloads).groupBy(
        period_start("load_date", "month").alias("month_start")
    )
    sketches = by_month.agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64("ticker"), _SKETCH_SIZE_LOG2).alias("tickers"),
        F.hll_sketch_agg(F.xxhash64(*BAR_KEY), _SKETCH_SIZE_LOG2).alias("bars"),
    )
    bars_to_date = F.hll_union_agg("bars").over(Window.orderBy("month_start"))
    return sketches.select(
        "month_start",
        "row_count",
        F.hll_sketch_estimate("tickers").alias("ticker_estimate"),
        F.hll_sketch_estimate("bars").alias("bar_estimate"),
        F.hll_sketch_estimate(bars_to_date).alias("bars_to_date_estimate"),
    )


def compute_context_coverage(merged_df: DataFrame) -> DataFrame:
    """Report index context coverage per month.

    Includes counts of bars and dates with no context, the count of bars whose context is still in its warm-up
    period, and the fraction of bars with complete context.
    """
    is_missing = F.col("vix_close").isNull()
    is_incomplete = ~is_missing & reduce(operator.or_, map(F.isnull, INDEX_DEVIATIONS))
    counts_by_date = merged_df.groupBy("date").agg(
        F.count("*").alias("rows"),
        F.count_if(is_missing).alias("missing"),
        F.count_if(is_incomplete).alias("incomplete"),
    )
    return counts_by_date.groupBy(
        period_start("date", "month").alias("month_start")
    ).agg(
        F.sum("rows").alias("row_count"),
        F.sum("missing").alias("missing_rows"),
        F.count_if(F.col("missing") > 0).alias("missing_dates"),
        F.sum("incomplete").alias("incomplete_rows"),
        (
            F.sum(F.col("rows") - F.col("missing") - F.col("incomplete"))
            / F.sum("rows")
        ).alias("coverage"),
    )


def profile_ticker_history(
    bars: DataFrame, settings: FeatureSettings = DEFAULT_FEATURES
) -> DataFrame:
    """Profile the history of each ticker.

    Reports the bar count, date range, zero-volume bars, longest run of equal closes and rows with no null features.
    """
    features = feature_series(bars, settings).number_runs("run", F.col("close")).rows
    runs = features.groupBy("ticker", "run").agg(
        F.count("*").alias("bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.col("volume") == 0).alias("idle"),
        F.count_if(reduce(operator.and_, map(F.isnotnull, settings.columns))).alias(
            "complete"
        ),
    )
    return runs.groupBy("ticker").agg(
        F.sum("bars").alias("bar_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("idle").alias("zero_volume_bars"),
        F.max("bars").alias("longest_flat_run"),
        F.sum("complete").alias("complete_rows"),
    )


def detect_price_jumps(
    bars: DataFrame, min_ratio: float = 1.4, max_reversal_bars: int = 5
) -> DataFrame:
    """Return bars whose close rises or falls by a factor of at least ``min_ratio``, with the likely ``cause``.

    These bars pass cleaning but dominate every window that contains them. A jump is a ``bad_quote`` if the next
    jump occurs within ``max_reversal_bars`` and reverts to the previous level; that reversal is a ``rebound``.
    Any other jump is persistent: a ``split`` if the adjusted close does not jump, and ``unexplained`` otherwise.
    """
    require_columns(bars, ["date", "ticker", "close"])
    close = F.col("close")
    previous_close = F.col("previous_close")

    def is_jump(price: Column, reference_price: Column) -> Column:
        return F.abs(F.log(price) - F.log(reference_price)) >= math.log(min_ratio)

    def add_lag_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        is_steady = ~is_jump(F.col("adj_close"), F.lag("adj_close").over(window))
        return df.withColumns(
            {
                "previous_close": F.lag(close).over(window),
                "adjusted_is_steady": is_steady,
            }
        )

    def flag_reversals(df: DataFrame, window: WindowSpec) -> DataFrame:
        is_within_limit = (
            F.lead("step").over(window) - F.col("step") <= max_reversal_bars
        )
        is_reversed = ~is_jump(F.lead(close).over(window), previous_close)
        flagged_df = df.withColumn(
            "undone", F.coalesce(is_within_limit & is_reversed, F.lit(False))
        )
        return flagged_df.withColumn(
            "opens_chain", ~F.lag("undone", 1, False).over(window)
        )

    series = Series.of(
        with_default_adj_close(bars).select("date", "ticker", "close", "adj_close")
    )
    numbered_bars = (
        series.running_sum("step", F.lit(1)).rolling(add_lag_columns, before=1).rows
    )
    jumps = Series.of(
        materialize(numbered_bars.filter(is_jump(close, previous_close)))
    ).rolling(flag_reversals, before=1, after=1)
    # In a chain of consecutive reversals, jumps alternate between bad quotes and rebounds.
    chains = materialize(
        jumps.running_sum("chain", F.col("opens_chain").cast("long")).rows
    )
    numbered_jumps = (
        Series.of(chains, keys=("ticker", "chain")).running_sum("place", F.lit(1)).rows
    )
    cause = (
        F.when(F.col("place") % 2 == 0, "rebound")
        .when(F.col("undone"), "bad_quote")
        .when(F.col("adjusted_is_steady"), "split")
        .otherwise("unexplained")
    )
    return numbered_jumps.select(
        "date", "ticker", "close", "previous_close", cause.alias("cause")
    )


def reconcile_downloads(requests: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return row counts, the valid date range and a ``status`` per ``fetch_id`` and requested or delivered ticker.

    Tickers that are ``missing`` or ``unusable`` need to be fetched again. Each row is validated independently.
    """
    require_columns(requests, ["fetch_id", "tickers"])
    require_columns(downloads, ["fetch_id"])
    exploded_df = requests.select(
        "fetch_id", F.explode("tickers").alias("ticker")
    ).dropna(subset="ticker")
    requested_df = exploded_df.withColumns(
        {"ticker": strip_symbol("ticker"), "asked": F.lit(True)}
    )
    valid_date = F.when(rejection_reason().isNull(), F.col("date")).alias("valid_date")
    delivered_df = bar_versions(downloads).select(
        "fetch_id", "ticker", "date", valid_date
    )
    status = (
        F.when(F.count("asked") == 0, "unrequested")
        .when(F.count("date") == 0, "missing")
        .when(F.count("valid_date") == 0, "unusable")
        .otherwise("delivered")
    )
    return (
        requested_df.unionByName(delivered_df, allowMissingColumns=True)
        .groupBy("fetch_id", "ticker")
        .agg(
            F.count("date").alias("row_count"),
            F.count("valid_date").alias("valid_rows"),
            F.min("valid_date").alias("first_date"),
            F.max("valid_date").alias("last_date"),
            status.alias("status"),
        )
    )


def _build_session_calendar(context: DataFrame) -> DataFrame:
    """Build a calendar with each ``day``'s previous and next session, padding the session range by a day each side."""
    sessions = context.select(period_start("date", "day").alias("session")).distinct()
    date_range = F.sequence(
        F.date_sub(F.min("session"), 1), F.date_add(F.max("session"), 1)
    )
    days = sessions.agg(date_range.alias("days")).select(F.explode("days").alias("day"))
    preceding_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    following_window = Window.orderBy(F.desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return days.join(sessions, F.col("day") == F.col("session"), "left").select(
        "day",
        F.col("session").isNotNull().alias("is_session"),
        F.count("session").over(preceding_window).alias("sessions_before"),
        F.max("session").over(preceding_window).alias("previous_session"),
        F.min("session").over(following_window).alias("next_session"),
    )


def find_session_gaps(bars: DataFrame, context: DataFrame) -> DataFrame:
    """Find runs of consecutive missing sessions within each ticker's history. Sessions are the days in ``context``.

    Bars on non-session days can start or end a history but never split a gap. All windows operate on distinct
    calendar days, regardless of the number of bars per day.
    """
    calendar = broadcast_if_small(_build_session_calendar(context))
    min_day, max_day = (
        calendar.agg(agg_func("day")).scalar() for agg_func in (F.min, F.max)
    )
    clamped_day = F.least(F.greatest(period_start("date", "day"), min_day), max_day)
    ticker_window = Window.partitionBy("ticker").orderBy("day")
    is_endpoint = (
        F.lag("day").over(ticker_window).isNull()
        | F.lead("day").over(ticker_window).isNull()
    )
    ticker_days = (
        bars.select("ticker", clamped_day.alias("day")).distinct().join(calendar, "day")
    )
    boundary_days = ticker_days.withColumn("is_end", is_endpoint).filter(
        "is_session OR is_end"
    )
    cumulative_sessions = F.col("sessions_before") + F.col("is_session").cast("int")
    gaps = boundary_days.select(
        "ticker",
        F.col("next_session").alias("gap_start"),
        F.lead("previous_session").over(ticker_window).alias("gap_end"),
        (F.lead("sessions_before").over(ticker_window) - cumulative_sessions).alias(
            "session_count"
        ),
    )
    return gaps.filter("session_count > 0")


def reconcile_with_daily(intraday_bars: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Resample intraday bars to daily and compare them with ``daily_bars``, reporting the result in ``status``."""
    resampled_df = resample_bars(intraday_bars, "day")
    daily_df = daily_bars.select(
        *BAR_KEY,
        F.array(*PRICES).alias("daily_prices"),
        F.col("volume").alias("daily_volume")
    )
    status = (
        F.when(F.col("daily_prices").isNull(), "no_daily_bar")
        .when(F.array(*PRICES) != F.col("daily_prices"), "price_mismatch")
        .when(F.col("volume") != F.col("daily_volume"), "volume_mismatch")
        .otherwise("match")
    )
    return resampled_df.join(daily_df, list(BAR_KEY), "left").select(
        *resampled_df.columns, status.alias("status")
    )
