"""Resample bars to a lower frequency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volgauge.functions.stamps import truncate_to_period
from volgauge.schema import REQUIRED_BAR_COLUMNS, present_columns, require_columns


def resample_bars(bars: DataFrame, period: str) -> DataFrame:
    """Aggregate to one bar per ticker and non-empty calendar period, dated at the period start, with ``bar_count``."""
    require_columns(bars, REQUIRED_BAR_COLUMNS)
    renamed = bars.withColumnRenamed("date", "time")
    return renamed.groupBy(
        truncate_to_period("time", period).alias("date"), "ticker"
    ).agg(
        F.min_by("open", "time").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        *(
            F.max_by(name, "time").alias(name)
            for name in present_columns(bars, ["close", "adj_close"])
        ),
        F.sum("volume").alias("volume"),
        F.count("*").alias("bar_count"),
    )
