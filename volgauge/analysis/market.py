"""Market-wide screens based on trailing volatility."""

import math

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from volgauge.functions.rolling import (
    add_rolling_statistics,
    log_return,
    trailing_stddev,
)
from volgauge.functions.stamps import period_start
from volgauge.operators.features import ticker_series
from volgauge.settings import TRADING_DAYS_PER_YEAR

BAND_PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def rank_most_volatile(features: DataFrame, column: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` rows by ``column`` per date, with their rank (``place``) out of ``ranked_tickers``.

    Ties are broken by ticker. Spark applies the top-N limit within each partition before the shuffle.
    """
    non_null_df = features.dropna(subset=column)
    rank = F.row_number().over(
        Window.partitionBy("date").orderBy(F.desc(column), "ticker")
    )
    top_df = non_null_df.withColumn("place", rank).filter(F.col("place") <= count)
    return top_df.join(
        non_null_df.groupBy("date").agg(F.count("*").alias("ranked_tickers")), "date"
    )


def compute_weekly_percentiles(
    features: DataFrame, column: str, rank_error: float = 0.001
) -> DataFrame:
    """Return the non-missing count and approximate percentiles of ``column`` per week, within ``rank_error``."""
    percentiles = F.percentile_approx(
        column, list(BAND_PERCENTILES.values()), math.ceil(1 / rank_error)
    )
    by_week = features.dropna(subset=column).groupBy(
        period_start("date", "week").alias("week_start")
    )
    bands = by_week.agg(F.count("*").alias("value_count"), percentiles.alias("bands"))
    return bands.withColumns(
        {name: F.col("bands")[i] for i, name in enumerate(BAND_PERCENTILES)}
    ).drop("bands")


def find_threshold_crossings(
    bars: DataFrame,
    threshold: float,
    return_window: int = 10,
    annualization: float = TRADING_DAYS_PER_YEAR,
) -> DataFrame:
    """Return bars where trailing volatility rises above ``threshold`` (``enter``) or stops exceeding it (``leave``)."""
    volatility_column = f"rv_{return_window}"
    is_high = F.col(volatility_column) > threshold

    def flag_crossings(df: DataFrame, window: WindowSpec) -> DataFrame:
        returns = df.withColumn("log_return", log_return("close", window))
        statistics = {
            volatility_column: trailing_stddev(
                "log_return", return_window, annualization
            )
        }
        return add_rolling_statistics(returns, window, statistics).withColumn(
            "crosses", is_high != F.lag(is_high).over(window)
        )

    series = ticker_series(bars.select("date", "ticker", "close"))
    crossings = series.rolling(flag_crossings, before=return_window + 1).rows.filter(
        "crosses"
    )
    direction = F.when(is_high, "enter").otherwise("leave").alias("direction")
    return crossings.select(
        "date",
        "ticker",
        direction,
        volatility_column,
        F.lit(threshold).alias("threshold"),
    )
