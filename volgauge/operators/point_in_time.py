"""Point-in-time features, computed from the data available on each load date and excluding later corrections."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volgauge.functions.numbers import finite
from volgauge.operators.cleaning import (
    bar_versions,
    rejection_reason,
    deduplicate_keep_last,
)
from volgauge.operators.series import Series
from volgauge.schema import ARRIVAL_COLUMN, BAR_KEY, require_columns
from volgauge.settings import DEFAULT_FEATURES, FeatureSettings
from volgauge.sources.scratch import materialize

_LOAD_KEY = ["ticker", "load"]


def compute_point_in_time_features(
    downloads: DataFrame, settings: FeatureSettings = DEFAULT_FEATURES
) -> DataFrame:
    """Compute each ticker's latest features and number of clean bars (``bar_count``) as of each ``load_date``.

    The history is not rebuilt for each day. Each bar version is exploded only over the loads where it is current and
    can still be among the latest bars, so the cost scales with the number of loads times the window size.
    """
    require_columns(downloads, [ARRIVAL_COLUMN, "load_date"])
    flagged = bar_versions(downloads).withColumn("valid", rejection_reason().isNull())
    daily_versions = flagged.select(
        *BAR_KEY, "load_date", ARRIVAL_COLUMN, "valid", "close", "volume"
    )
    daily_versions = materialize(
        deduplicate_keep_last(daily_versions, [*BAR_KEY, "load_date"], ARRIVAL_COLUMN)
    )
    load_window = Window.partitionBy("ticker").orderBy("load_date")
    load_columns = {
        "load": F.row_number().over(load_window),
        "loads": F.count("*").over(Window.partitionBy("ticker")),
    }
    loads = materialize(
        daily_versions.select("ticker", "load_date")
        .distinct()
        .withColumns(load_columns)
    )
    intervals = materialize(
        _build_validity_intervals(daily_versions.join(loads, ["ticker", "load_date"]))
    )

    count_deltas = intervals.groupBy(_LOAD_KEY).agg(F.sum("gain").alias("gain"))
    counts = loads.join(count_deltas, _LOAD_KEY, "left").withColumn(
        "bar_count", F.sum("gain").over(load_window)
    )
    latest = _compute_latest_features(
        _select_recent_bars(intervals, settings.lookback + 1), settings
    ).join(counts, _LOAD_KEY)
    return latest.select(
        "ticker", "load_date", "date", "close", "bar_count", *settings.trailing_columns
    )


def _build_validity_intervals(versions: DataFrame) -> DataFrame:
    """Return every version that was ever current, with its validity interval from ``load`` through ``last_load``.

    ``gain`` is the change that the version makes to the number of valid bars.
    """
    bar_window = Window.partitionBy(*BAR_KEY).orderBy("load")
    valid = F.col("valid").cast("int")
    effective = versions.withColumn(
        "newest", F.max(ARRIVAL_COLUMN).over(bar_window)
    ).filter(F.col(ARRIVAL_COLUMN) == F.col("newest"))
    return effective.withColumns(
        {
            "last_load": F.coalesce(F.lead("load").over(bar_window) - 1, "loads"),
            "gain": valid - F.lag(valid, 1, 0).over(bar_window),
        }
    )


def _select_recent_bars(intervals: DataFrame, window_size: int) -> DataFrame:
    """Return at least the latest ``window_size`` valid bars as of each load.

    Bars whose final version is valid are grouped into blocks of ``window_size``. Once every bar in a full block is
    permanently valid, the previous block expires, as its bars can never be among the latest again.
    """
    stable_from = F.when(
        F.max_by("valid", "load"), F.max(F.when(F.col("gain") > 0, F.col("load")))
    )
    bar_series = Series.of(
        intervals.groupBy(*BAR_KEY).agg(stable_from.alias("settled"))
    )
    ranked = bar_series.running_sum(
        "rank", F.col("settled").isNotNull().cast("long")
    ).rows
    blocks = materialize(ranked.withColumn("block", F.expr(f"rank div {window_size}")))
    expiry_load = F.when(F.count("settled") == window_size, F.max("settled")).alias(
        "outdated"
    )
    block_expiries = blocks.groupBy("ticker", (F.col("block") - 1).alias("block")).agg(
        expiry_load
    )
    joined = (
        intervals.filter("valid")
        .join(blocks, list(BAR_KEY))
        .join(block_expiries, ["ticker", "block"], "left")
    )
    end_load = F.least("last_load", F.col("outdated") - 1)
    exploded_load = F.explode(F.sequence("load", end_load)).alias("load")
    return joined.filter(F.col("load") <= end_load).select(
        *BAR_KEY, "close", "volume", exploded_load
    )


def _compute_latest_features(
    recent_bars: DataFrame, settings: FeatureSettings
) -> DataFrame:
    desc_window = Window.partitionBy(_LOAD_KEY).orderBy(F.desc("date"))
    recency_rank = F.col("age")
    log_close = F.log(finite("close"))
    ranked = recent_bars.withColumn("age", F.row_number().over(desc_window)).filter(
        recency_rank <= settings.lookback + 1
    )
    ranked = ranked.withColumns(
        {
            "log_return": log_close - F.lead(log_close).over(desc_window),
            "volume": finite("volume"),
        }
    )

    def aggregate_latest(statistic: str, name: str, window_size: int) -> Column:
        values = F.when(recency_rank <= window_size, F.col(name))
        return F.when(
            F.count(values) == window_size, F.call_function(statistic, values)
        )

    scale = math.sqrt(settings.annualization)
    return ranked.groupBy(_LOAD_KEY).agg(
        *(
            aggregate_latest("max", name, 1).alias(name)
            for name in ("date", "close", "log_return")
        ),
        *(
            (scale * aggregate_latest("std", "log_return", size)).alias(f"rv_{size}")
            for size in settings.return_windows
        ),
        *(
            aggregate_latest(statistic, "volume", size).alias(f"vol_{statistic}_{size}")
            for size in settings.volume_windows
            for statistic in ("mean", "std")
        ),
    )
