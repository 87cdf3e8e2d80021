"""Analysis of the forward volatility label and the bin edges that define its regimes."""

import math
from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from volgauge.functions.rolling import (
    add_rolling_statistics,
    forward_stddev,
    log_return,
)
from volgauge.functions.stamps import TimestampLike, timestamp_literal, period_start
from volgauge.operators.adjustment import adjustment_factor
from volgauge.operators.features import ticker_series
from volgauge.operators.quantiles import (
    even_fractions,
    exact_quantiles,
    quantiles_before,
)
from volgauge.operators.regimes import RegimeEdges, RegimeFitError
from volgauge.operators.sizing import broadcast_if_small
from volgauge.operators.splits import since, is_at_or_before
from volgauge.schema import require_columns
from volgauge.settings import DEFAULT_FEATURES, DEFAULT_REGIME_COUNT, FeatureSettings
from volgauge.sources.literals import create_local_dataframe
from volgauge.sources.scratch import materialize


def _select_edge_columns(
    quantiles_df: DataFrame, by: str, regime_count: int
) -> DataFrame:
    edge_columns = [
        F.col("quantiles")[i].alias(f"edge_{i}") for i in range(regime_count + 1)
    ]
    return quantiles_df.select(
        by, F.col("value_count").alias("train_rows"), *edge_columns
    )


def compute_edges_by_group(
    df: DataFrame, label: str, by: str, regime_count: int = DEFAULT_REGIME_COUNT
) -> DataFrame:
    """Return ``train_rows`` and exact quantiles (``edge_0``, ``edge_1``, ...) per group, keeping duplicate edges."""
    return _select_edge_columns(
        exact_quantiles(df, label, even_fractions(regime_count), [by]), by, regime_count
    )


def approximate_edges(
    train_df: DataFrame,
    label: str,
    regime_count: int = DEFAULT_REGIME_COUNT,
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate the regime edges in a single pass, returning one row per edge.

    The minimum and maximum are exact. Inner edges have a rank error of at most ``rank_error``.
    """
    inner_fractions = [
        float(fraction) for fraction in even_fractions(regime_count)[1:-1]
    ]
    inner_edges = F.percentile_approx(label, inner_fractions, math.ceil(1 / rank_error))
    edges = F.concat(F.array(F.min(label)), inner_edges, F.array(F.max(label)))
    edges_df = train_df.agg(edges.alias("edges"), F.count(label).alias("train_rows"))
    return edges_df.select(
        F.posexplode("edges").alias("edge_number", "edge"), "train_rows"
    )


def compute_walk_forward_edges(df: DataFrame, label: str) -> DataFrame:
    """For each quarter, fit three regimes on all earlier labels and count the quarter's labels in each regime."""
    labels = materialize(
        df.select(period_start("date", "quarter").alias("quarter_start"), label)
    )
    quantiles_df = quantiles_before(labels, label, even_fractions(3), "quarter_start")
    edges_df = broadcast_if_small(
        _select_edge_columns(quantiles_df, "quarter_start", 3)
    )

    value = F.col(label)
    min_edge, low_edge, high_edge, max_edge = (F.col(f"edge_{i}") for i in range(4))
    return (
        labels.join(edges_df, "quarter_start")
        .groupBy(*edges_df.columns)
        .agg(
            F.count_if(value.between(min_edge, low_edge)).alias("low_rows"),
            F.count_if((value > low_edge) & (value <= high_edge)).alias("mid_rows"),
            F.count_if((value > high_edge) & (value <= max_edge)).alias("high_rows"),
            F.count_if(~value.between(min_edge, max_edge)).alias("outside_rows"),
        )
    )


def sweep_settings(
    df: DataFrame,
    horizons: Sequence[int],
    regime_counts: Sequence[int],
    train_end: TimestampLike,
    test_start: TimestampLike,
) -> DataFrame:
    """Compute edges and class sizes for every combination of horizon and regime count.

    ``df`` must have a label column for each horizon. All combinations share one quantile computation and one
    counting pass. Combinations that cannot be fitted are omitted.
    """
    horizon_by_label = {
        FeatureSettings(horizon=horizon).label: horizon for horizon in horizons
    }
    labels = materialize(df.select("date", *horizon_by_label))
    fractions = sorted(
        {fraction for count in regime_counts for fraction in even_fractions(count)}
    )
    train_df = labels.filter(is_at_or_before(train_end)).unpivot(
        [], list(horizon_by_label), "name", "label"
    )

    edges_by_setting: dict[tuple[int, int], RegimeEdges] = {}
    for name, _, quantiles in exact_quantiles(
        train_df, "label", fractions, ["name"]
    ).collect():
        quantile_by_fraction = dict(zip(fractions, quantiles, strict=True))
        for count in regime_counts:
            with suppress(RegimeFitError):
                edges_by_setting[horizon_by_label[name], count] = (
                    RegimeEdges.from_quantiles(
                        name, [quantile_by_fraction[f] for f in even_fractions(count)]
                    )
                )

    keys = ["horizon", "n_regimes", "regime"]
    assignments = F.array(
        *(
            F.struct(*map(F.lit, setting), edges.regime())
            for setting, edges in edges_by_setting.items()
        )
    )
    counts = (
        labels.select(
            "date",
            F.inline(
                assignments.cast(
                    "array<struct<horizon int, n_regimes int, regime int>>"
                )
            ),
        )
        .groupBy(keys)
        .agg(
            F.count_if(is_at_or_before(train_end)).alias("train_rows"),
            F.count_if(since(test_start)).alias("test_rows"),
        )
    )
    bins = create_local_dataframe(
        df.sparkSession,
        [
            (*setting, *regime_bin)
            for setting, edges in edges_by_setting.items()
            for regime_bin in edges.bins
        ],
        "horizon int, n_regimes int, regime int, lower_edge double, upper_edge double",
    )
    return bins.join(counts, keys, "left").fillna(0, ["train_rows", "test_rows"])


def find_lookahead_rows(
    labelled_df: DataFrame, train_end: TimestampLike, test_start: TimestampLike
) -> DataFrame:
    """Return training rows whose label uses bars after the cut-off. Purging them removes look-ahead leakage."""
    require_columns(labelled_df, ["label_dates", "label_end"])
    cutoff = timestamp_literal(train_end)
    return labelled_df.filter(
        is_at_or_before(train_end) & (F.col("label_end") > cutoff)
    ).select(
        "date",
        "ticker",
        "regime",
        "label_end",
        F.size(F.filter("label_dates", lambda date: date > cutoff)).alias(
            "bars_after_cutoff"
        ),
        (F.col("label_end") >= timestamp_literal(test_start)).alias("reaches_test"),
    )


def compute_adjustment_impact(
    bars: DataFrame,
    settings: FeatureSettings = DEFAULT_FEATURES,
    tolerance: float = 0.05,
) -> DataFrame:
    """Compare labels from unadjusted and adjusted closes per ticker, counting differences above ``tolerance``."""
    closes = {"plain": F.col("close"), "adjusted": F.col("close") * adjustment_factor()}

    def add_labels(df: DataFrame, window: WindowSpec) -> DataFrame:
        returns = df.withColumns(
            {name: log_return(close, window) for name, close in closes.items()}
        )
        labels = {
            name: forward_stddev(name, settings.horizon, settings.annualization)
            for name in closes
        }
        return add_rolling_statistics(returns, window, labels)

    series = ticker_series(bars.select("date", "ticker", "close", "adj_close"))
    labelled_df = series.rolling(add_labels, after=settings.horizon).rows.dropna(
        subset=list(closes)
    )
    return labelled_df.groupBy("ticker").agg(
        F.count("*").alias("row_count"),
        *(F.avg(name).alias(f"mean_{name}") for name in closes),
        *(F.max(name).alias(f"max_{name}") for name in closes),
        F.count_if(F.abs(F.col("plain") - F.col("adjusted")) > tolerance).alias(
            "distorted_rows"
        ),
    )
