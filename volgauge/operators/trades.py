"""OHLCV bars and volatility from trade ticks."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from volgauge.functions.numbers import is_finite
from volgauge.functions.rolling import (
    add_rolling_statistics,
    forward_stddev,
    log_return,
    trailing_stddev,
    trailing_mean,
)
from volgauge.functions.stamps import interval_start, to_local_time, period_start
from volgauge.functions.symbols import strip_symbol
from volgauge.operators.series import Series
from volgauge.schema import require_columns
from volgauge.settings import TRADING_DAYS_PER_YEAR

EXCHANGE_ZONE = "America/New_York"
TRADE_COLUMNS = ("tick_id", "ticker", "ts", "price", "volume")
TRADE_ORDER = ("ts", "tick_id")


def is_usable() -> Column:
    """Return a predicate matching ticks with a ticker, timestamp, finite positive price and non-negative volume."""
    return F.expr(
        "ticker IS NOT NULL AND ts IS NOT NULL AND price > 0 AND volume >= 0"
    ) & is_finite("price")


def clean_trades(ticks: DataFrame) -> DataFrame:
    """Drop invalid ticks, trim tickers and deduplicate replayed trades (exact duplicates)."""
    require_columns(ticks, TRADE_COLUMNS)
    return (
        ticks.filter(is_usable())
        .select(*TRADE_COLUMNS)
        .withColumn("ticker", strip_symbol("ticker"))
        .distinct()
    )


def with_bar_date(
    trades: DataFrame, minutes: int, offset_minutes: int = 0, zone: str = EXCHANGE_ZONE
) -> DataFrame:
    """Add ``date``, the start of each trade's bar in exchange local time."""
    localised_trades = trades.withColumn("date", to_local_time("ts", zone))
    return localised_trades.withColumn(
        "date", interval_start("date", minutes, offset_minutes)
    )


def aggregate_trades_to_bars(trades: DataFrame) -> DataFrame:
    """Build one OHLCV bar with ``trade_count`` per ticker and ``date``, breaking timestamp ties by ``tick_id``."""
    sort_key = F.struct(*TRADE_ORDER)
    return trades.groupBy("date", "ticker").agg(
        F.min_by("price", sort_key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", sort_key).alias("close"),
        F.sum(F.col("volume").cast("double")).alias("volume"),
        F.count("*").alias("trade_count"),
    )


def add_trade_features(
    trades: DataFrame,
    return_window: int = 60,
    volume_window: int = 20,
    horizon: int = 5,
) -> DataFrame:
    """Add log returns, trailing and forward volatility, and mean volume.

    Window sizes are measured in trades, and volatility is not annualised.
    """
    statistics = {
        f"rv_{return_window}": trailing_stddev("log_return", return_window),
        f"vol_mean_{volume_window}": trailing_mean("volume", volume_window),
        f"fwd_rv_{horizon}": forward_stddev("log_return", horizon),
    }

    def add_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        return add_rolling_statistics(
            df.withColumn("log_return", log_return("price", window)), window, statistics
        )

    series = Series.of(trades, order=TRADE_ORDER)
    return series.rolling(
        add_columns, before=max(return_window, volume_window), after=horizon
    ).rows


def daily_realized_volatility(
    trades: DataFrame,
    minutes: int = 5,
    zone: str = EXCHANGE_ZONE,
    annualization: float = TRADING_DAYS_PER_YEAR,
) -> DataFrame:
    """Compute realised volatility per ticker and day from squared intraday close-to-close returns.

    Empty intervals and overnight returns are excluded, so a window partition holds at most one day of intervals.
    """
    bars = aggregate_trades_to_bars(with_bar_date(trades, minutes, zone=zone))
    group_keys = ["ticker", "trade_day"]
    returns = bars.withColumn("trade_day", period_start("date", "day")).withColumn(
        "log_return",
        log_return("close", Window.partitionBy(group_keys).orderBy("date")),
    )
    return returns.groupBy(group_keys).agg(
        F.sum("trade_count").alias("trade_count"),
        F.count("log_return").alias("return_count"),
        F.sqrt(F.sum(F.col("log_return") ** 2) * annualization).alias("realized_vol"),
    )
