"""Range-based and exponentially weighted alternatives to fixed-window close-to-close volatility."""

import math

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from volgauge.functions.numbers import finite
from volgauge.functions.rolling import add_rolling_statistics, trailing_mean
from volgauge.operators.features import return_series, ticker_series
from volgauge.schema import PRICES, require_columns
from volgauge.settings import TRADING_DAYS_PER_YEAR

# Exponential weights are rescaled each time they decay by this factor; applying it four times underflows to 0.
_BLOCK_DECAY_FACTOR = 1e-100
_BLOCKS_TO_UNDERFLOW = 4
_MAX_BLOCK_ROWS = 250_000


def add_range_volatility(
    bars: DataFrame, count: int = 20, annualization: float = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Add the Parkinson and Garman-Klass (1980) volatility estimates over the last ``count`` bars.

    Both only compare prices within a bar, so they are unaffected by stock splits or bars quoted in the wrong unit.
    A bar whose open or close is outside its high-low range is treated as missing.
    """
    require_columns(bars, ["date", "ticker", *PRICES])
    is_valid = F.expr("low <= least(open, close) AND greatest(open, close) <= high")
    log_hl, log_co = (
        F.when(is_valid, F.log(price) - F.log(base))
        for price, base in [("high", "low"), ("close", "open")]
    )
    variances = {
        f"parkinson_{count}": finite(log_hl**2 / (4 * math.log(2))),
        f"garman_klass_{count}": finite(
            log_hl**2 / 2 - (2 * math.log(2) - 1) * log_co**2
        ),
    }

    def add_means(df: DataFrame, window: WindowSpec) -> DataFrame:
        return add_rolling_statistics(
            df, window, {name: trailing_mean(name, count) for name in variances}
        )

    means = (
        ticker_series(bars.withColumns(variances))
        .rolling(add_means, before=count - 1)
        .rows
    )
    return means.withColumns(
        {name: F.sqrt(F.col(name) * annualization) for name in variances}
    )


def add_ewma_volatility(
    bars: DataFrame, decay: float = 0.94, annualization: float = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Add ``log_return`` and ``ewma_vol``, the exponentially weighted volatility over each ticker's full history.

    The variance is initialised to the first squared return and updated to ``decay * v + (1 - decay) * r**2`` at
    each non-null return. This recurrence unrolls to a cumulative sum with growing weights, so the history is split
    into blocks short enough to avoid overflow. Each block's final variance is carried into later blocks until its
    weight underflows a double.
    """
    if not 0 < decay < 1:
        raise ValueError("The decay must lie between 0 and 1")
    decay_steps = math.ceil(math.log(_BLOCK_DECAY_FACTOR) / math.log(decay))
    block_size = min(decay_steps, _MAX_BLOCK_ROWS)

    numbered = (
        return_series(bars)
        .running_sum("_returns", F.col("log_return").isNotNull().cast("long"))
        .rows
    )
    decay_weight = F.pow(F.lit(decay), F.col("_returns") % block_size)
    shock = F.col("log_return") ** 2 * F.when(F.col("_returns") == 1, 1.0).otherwise(
        1 - decay
    )
    terms = numbered.withColumns(
        {
            "_stretch": F.expr(f"_returns div {block_size}"),
            "_term": shock / decay_weight,
        }
    )

    block_keys = ["ticker", "_stretch"]
    block_offset = F.explode(
        F.sequence(
            F.lit(1), F.lit(math.ceil(_BLOCKS_TO_UNDERFLOW * decay_steps / block_size))
        )
    )
    carryover = (
        terms.groupBy(block_keys)
        .agg(F.sum("_term").alias("total"))
        .withColumn("later", block_offset)
        .groupBy("ticker", (F.col("_stretch") + F.col("later")).alias("_stretch"))
        .agg(
            F.sum(
                F.exp(F.log("total") + F.col("later") * block_size * math.log(decay))
            ).alias("_carried")
        )
    )
    cumsum = F.sum("_term").over(
        Window.partitionBy(block_keys)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    variance = F.when(
        F.col("_returns") > 0,
        (F.coalesce("_carried", F.lit(0.0)) + cumsum) * decay_weight,
    )
    volatility = F.sqrt(variance * annualization).alias("ewma_vol")
    return terms.join(carryover, block_keys, "left").select(
        *bars.columns, "log_return", volatility
    )
