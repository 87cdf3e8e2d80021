"""Price adjustment for splits and dividends."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volgauge.functions.numbers import is_finite
from volgauge.operators.normalise import with_default_adj_close
from volgauge.schema import PRICES


def adjustment_factor() -> Column:
    """Return ``adj_close / close`` if it is finite and positive, otherwise 1."""
    ratio = F.try_divide("adj_close", "close")
    return F.when(is_finite(ratio) & (ratio > 0), ratio).otherwise(1.0)


def adjust_prices(bars: DataFrame) -> DataFrame:
    """Scale the OHLC prices by ``factor``, which replaces the ``adj_close`` column. Volume is unchanged."""
    bars_with_factor = (
        with_default_adj_close(bars)
        .withColumn("factor", adjustment_factor())
        .drop("adj_close")
    )
    return bars_with_factor.withColumns(
        {price: F.col(price) * F.col("factor") for price in PRICES}
    )
