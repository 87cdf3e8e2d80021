"""Query previously ingested bars by symbol and date range.

Ranges are start-inclusive and end-exclusive. A range with no end extends through the latest bar.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volgauge.functions.stamps import (
    TimestampLike,
    timestamp_literal,
    truncate_to_period,
    period_start,
)
from volgauge.functions.symbols import strip_symbol
from volgauge.operators.adjustment import adjustment_factor
from volgauge.operators.normalise import with_default_adj_close
from volgauge.schema import BAR_COLUMNS, PRICES, require_columns

REQUEST_COLUMNS = ("fetch_id", "tickers", "start_date", "end_date", "auto_adjust")


def _adjust_prices_where(bars: DataFrame, condition: Column) -> DataFrame:
    """Adjust prices and set ``adj_close`` to null on rows where ``condition`` is true."""
    factor = F.when(condition, adjustment_factor()).otherwise(1.0)
    prices = {price: F.col(price) * factor for price in PRICES}
    return with_default_adj_close(bars).withColumns(
        {**prices, "adj_close": F.when(~condition, F.col("adj_close"))}
    )


def select_bars(
    bars: DataFrame,
    tickers: Sequence[str],
    start: TimestampLike,
    end: TimestampLike | None = None,
    adjusted: bool = False,
) -> DataFrame:
    """Select the bars for a single request, using filters that are pushed down to the file scan."""
    filtered = bars.filter(
        F.col("ticker").isin(*tickers) & (F.col("date") >= timestamp_literal(start))
    )
    if end is not None:
        filtered = filtered.filter(F.col("date") < timestamp_literal(end))
    return _adjust_prices_where(filtered, F.lit(adjusted)).select(*BAR_COLUMNS)


def select_requested_bars(bars: DataFrame, requests: DataFrame) -> DataFrame:
    """Select the bars for a table of requests, returning one row per ``fetch_id``, ticker and date.

    Requests are joined to bars on ticker and month. This reduces skew by spreading frequently requested symbols
    across months, and each request is compared with at most two months of bars outside its date range.
    """
    require_columns(requests, REQUEST_COLUMNS)
    bars_with_month = bars.withColumn("month", period_start("date", "month"))
    is_open_ended = F.col("end_date").isNull()

    def is_requested(month: Column) -> Column:
        return (month >= period_start("start_date", "month")) & (
            is_open_ended | (month < F.col("end_date"))
        )

    symbols = F.array_distinct(
        F.transform("tickers", lambda symbol: strip_symbol(symbol))
    )
    exploded_requests = (
        requests.withColumn(
            "landed_months", bars_with_month.agg(F.collect_set("month")).scalar()
        )
        .withColumn("months", F.filter("landed_months", is_requested))
        .withColumn("ticker", F.explode(symbols))
        .select(
            "fetch_id",
            "start_date",
            "end_date",
            "auto_adjust",
            "ticker",
            F.explode("months").alias("month"),
        )
    )
    after_start = F.col("date") >= truncate_to_period("start_date", "day")
    before_end = is_open_ended | (F.col("date") < truncate_to_period("end_date", "day"))
    matched_bars = bars_with_month.join(exploded_requests, ["ticker", "month"]).filter(
        after_start & before_end
    )
    return _adjust_prices_where(matched_bars, F.col("auto_adjust")).select(
        "fetch_id", *BAR_COLUMNS
    )
