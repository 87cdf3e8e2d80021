"""Build market context from the volatility index and join it to asset bars by exact date or as of the prior day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from volgauge.functions.rolling import (
    add_rolling_statistics,
    log_return,
    trailing_stddev,
)
from volgauge.functions.stamps import period_start
from volgauge.operators.cleaning import deduplicate_keep_last
from volgauge.operators.series import Series
from volgauge.operators.sizing import broadcast_if_small
from volgauge.schema import ARRIVAL_COLUMN, require_columns

# The symbols under which the volatility index is quoted.
INDEX_SYMBOLS = ("^VIX", "VIX")
INDEX_WINDOWS = (10, 20)
INDEX_DEVIATIONS = {
    f"vix_rv_{window_size}": trailing_stddev("vix_log_return", window_size)
    for window_size in INDEX_WINDOWS
}
CONTEXT_COLUMNS = ("vix_close", "vix_volume", "vix_log_return", *INDEX_DEVIATIONS)


def _filter_index_bars(index_bars: DataFrame, symbols: Sequence[str]) -> DataFrame:
    require_columns(index_bars, ["date", "ticker", "close", "volume"])
    return index_bars.filter(F.col("ticker").isin(*symbols))


def build_index_context(
    index_bars: DataFrame, symbols: Sequence[str] = INDEX_SYMBOLS
) -> DataFrame:
    """Compute the close, volume, log return and trailing volatility (not annualised) per date from clean index bars.

    All ``symbols`` are treated as one series. Duplicate dates are resolved by keeping the latest arrival or, if
    there is no ``row_id`` column, the symbol that sorts last.
    """

    def add_return_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        returns = df.withColumn("vix_log_return", log_return("vix_close", window))
        return add_rolling_statistics(returns, window, INDEX_DEVIATIONS)

    order_column = ARRIVAL_COLUMN if ARRIVAL_COLUMN in index_bars.columns else "ticker"
    quotes = _filter_index_bars(index_bars, symbols).selectExpr(
        "date", "close AS vix_close", "volume AS vix_volume", order_column
    )
    deduplicated = deduplicate_keep_last(quotes, ["date"], order_column).drop(
        order_column
    )
    return (
        Series.of(deduplicated, keys=())
        .rolling(add_return_features, before=max(INDEX_WINDOWS))
        .rows
    )


def find_conflicting_dates(
    index_bars: DataFrame, symbols: Sequence[str] = INDEX_SYMBOLS
) -> DataFrame:
    """Return the dates on which more than one of ``symbols`` has a clean bar, with the conflicting ``tickers``."""
    by_date = _filter_index_bars(index_bars, symbols).groupBy("date")
    return by_date.agg(F.sort_array(F.collect_set("ticker")).alias("tickers")).filter(
        F.size("tickers") > 1
    )


def attach_context(bars: DataFrame, context: DataFrame) -> DataFrame:
    """Left join the context on the exact date. Unmatched bars get nulls; values are not forward-filled.

    The context is computed first and broadcast if it is small, to avoid shuffling the bars.
    """
    return bars.join(broadcast_if_small(context), "date", "left").select(
        *bars.columns, *CONTEXT_COLUMNS
    )


def attach_prior_day_context(bars: DataFrame, context: DataFrame) -> DataFrame:
    """As-of join each bar to the latest context from an earlier calendar day, adding its ``context_date``.

    There is no staleness limit. Each day's last context row is exploded over the days it applies to, so the lookup
    is an equi-join against a table with one row per calendar day.
    """
    renamed = context.withColumnRenamed("date", "context_date")
    daily = deduplicate_keep_last(
        renamed.withColumn("_day", period_start("context_date", "day")),
        ["_day"],
        "context_date",
    )
    valid_from = F.date_add("_day", 1)
    valid_to = F.coalesce(F.lead("_day").over(Window.orderBy("_day")), valid_from)
    with_valid_days = daily.withColumn("_day", F.sequence(valid_from, valid_to))
    lookup = broadcast_if_small(with_valid_days.withColumn("_day", F.explode("_day")))

    max_day = lookup.agg(F.max("_day")).scalar()
    joined = bars.withColumn(
        "_day", F.least(period_start("date", "day"), max_day)
    ).join(lookup, "_day", "left")
    return joined.select(*bars.columns, "context_date", *CONTEXT_COLUMNS)
