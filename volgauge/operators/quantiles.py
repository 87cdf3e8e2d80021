"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` collects each group in a single task, and its floating-point rank can miss a value that
should be exactly a bin edge. This module computes ranks with integer arithmetic and only sorts groups within the
group size limit. Larger groups use progressively finer histograms, keeping only the buckets that contain a target
rank, so their values are scanned a few times but never shuffled.
"""

import operator
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volgauge.functions.numbers import as_column, is_finite
from volgauge.operators.sizing import get_group_limit
from volgauge.sources.scratch import materialize

# Buckets per unit of log magnitude. Powers of two make the buckets nest; the finest holds under 2**16 distinct doubles.
_RESOLUTIONS = (2**10, 2**24, 2**38)
# Shifts the logarithm of the smallest positive double above 0.
_LOG_SHIFT = 746.0


def even_fractions(num_bins: int) -> list[Fraction]:
    """Return the fractions from 0 to 1 that split a sample into ``num_bins`` equal-frequency bins."""
    return [Fraction(i, num_bins) for i in range(num_bins + 1)]


def exact_quantiles(
    df: DataFrame,
    column: Column | str,
    fractions: Sequence[Fraction],
    keys: Sequence[str] = (),
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Compute ``value_count`` and ``quantiles``, in the order of ``fractions``, for each group with finite values.

    The quantile for a fraction is at position ``fraction * (value_count - 1)`` of the sorted values. The grouping
    ``keys`` must be non-null. The input is read several times, so it should be materialized or cached.
    If each group's ``count`` of finite values is already known, pass it as ``sizes`` to save a scan.
    """
    values = _select_finite_values(df, column, keys)
    group_sizes = (
        values.groupBy(*keys).count()
        if sizes is None
        else sizes.select(*keys, "count").filter("count > 0")
    )
    is_large = F.col("count") > get_group_limit(df)
    any_large, all_large = group_sizes.agg(
        F.bool_or(is_large), F.bool_and(is_large)
    ).first()
    if not any_large:
        return _quantiles_by_sorting(values, fractions, keys)
    if all_large:
        return _quantiles_by_histogram(values, fractions, keys)
    large_groups = materialize(group_sizes.filter(is_large))
    small_results = _quantiles_by_sorting(
        values.join(large_groups, list(keys), "anti"), fractions, keys
    )
    return small_results.unionByName(
        _quantiles_by_histogram(
            values.join(large_groups, list(keys), "semi"), fractions, keys
        )
    )


def quantiles_before(
    df: DataFrame, column: Column | str, fractions: Sequence[Fraction], period: str
) -> DataFrame:
    """Compute ``exact_quantiles`` over all earlier periods for each ``period`` except the first.

    Each period's histogram is computed once, and only the bucket counts are summed across periods.
    """
    return _quantiles_by_histogram(
        _select_finite_values(df, column, [period]),
        fractions,
        [period],
        of_earlier=True,
    )


def _select_finite_values(
    df: DataFrame, column: Column | str, keys: Sequence[str]
) -> DataFrame:
    return df.select(*keys, as_column(column).cast("double").alias("value")).filter(
        is_finite("value")
    )


def _bounding_ranks(fraction: Fraction) -> tuple[Column, Column]:
    """Return the floor and ceiling of the quantile's zero-based position."""
    numerator = f"(value_count - 1) * {fraction.numerator}"
    denominator = fraction.denominator
    return F.expr(f"{numerator} div {denominator}"), F.expr(
        f"({numerator} + {denominator - 1}) div {denominator}"
    )


def _interpolate(fraction: Fraction, lower: Column, upper: Column) -> Column:
    weight = F.expr(
        f"(value_count - 1) * {fraction.numerator} % {fraction.denominator} / {fraction.denominator}"
    )
    return lower + (upper - lower) * weight


def _quantiles_by_sorting(
    values: DataFrame, fractions: Sequence[Fraction], keys: Sequence[str]
) -> DataFrame:
    groups = values.groupBy(*keys).agg(
        F.count("*").alias("value_count"),
        F.sort_array(F.collect_list("value")).alias("sorted"),
    )
    quantiles = [
        _interpolate(
            fraction,
            *(F.get("sorted", rank.cast("int")) for rank in _bounding_ranks(fraction)),
        )
        for fraction in fractions
    ]
    return groups.filter("value_count > 0").select(
        *keys, "value_count", F.array(*quantiles).alias("quantiles")
    )


def _bucket_id(resolution: int) -> Column:
    """Return a bucket ID that is monotonically non-decreasing in ``value``."""
    magnitude = F.coalesce(F.log(F.abs("value")) + _LOG_SHIFT, F.lit(0.0))
    return F.floor(F.signum("value") * magnitude * resolution)


def _contains_rank(rank: Column) -> Column:
    return rank.between(F.col("below"), F.col("below") + F.col("count") - 1)


def _select_target_buckets(
    counts: DataFrame, fractions: Sequence[Fraction], keys: Sequence[str]
) -> DataFrame:
    """Keep the buckets that contain a target rank, updating ``below`` from the parent's starting rank to their own."""
    parent_window = Window.partitionBy(*keys, "below").orderBy("cell")
    ranked = counts.withColumn(
        "below", F.col("below") + F.sum("count").over(parent_window) - F.col("count")
    )
    return ranked.filter(
        reduce(
            operator.or_,
            (
                _contains_rank(rank)
                for fraction in fractions
                for rank in _bounding_ranks(fraction)
            ),
        )
    )


def _quantiles_by_histogram(
    values: DataFrame,
    fractions: Sequence[Fraction],
    keys: Sequence[str],
    of_earlier: bool = False,
) -> DataFrame:
    """Compute exact quantiles by iteratively refining a histogram.

    With ``of_earlier``, ``keys`` must be a single column, and each group uses the values of all preceding groups.
    """
    join_keys = ["cell"] if of_earlier else [*keys, "cell"]
    total_count = F.sum("count").alias("count")

    def refine_buckets(
        buckets: DataFrame, resolution: int, child_bucket: Column
    ) -> DataFrame:
        candidates = values.withColumn("cell", _bucket_id(resolution)).join(
            buckets, join_keys, "semi"
        )
        counts = candidates.groupBy(*keys, "cell", child_bucket.alias("finer")).count()
        if of_earlier:
            counts = counts.withColumnRenamed(*keys, "own").join(
                buckets.drop("count"), join_keys
            )
            counts = (
                counts.filter(F.col("own") < F.col(*keys))
                .groupBy(*keys, "value_count", "below", "finer")
                .agg(total_count)
            )
        else:
            counts = counts.join(buckets.drop("count"), join_keys)
        return _select_target_buckets(
            counts.selectExpr(*keys, "value_count", "below", "finer AS cell", "count"),
            fractions,
            keys,
        )

    resolution, *finer_resolutions = _RESOLUTIONS
    histogram = values.groupBy(*keys, _bucket_id(resolution).alias("cell")).count()
    if of_earlier:
        histogram = materialize(histogram)
        with_groups = histogram.withColumn(
            "groups", histogram.agg(F.collect_set(*keys)).scalar()
        )
        later_group = F.explode(
            F.filter("groups", lambda group: group > F.col(*keys))
        ).alias(*keys)
        histogram = (
            with_groups.select(later_group, "cell", "count")
            .groupBy(*keys, "cell")
            .agg(total_count)
        )
    histogram = histogram.withColumns(
        {
            "value_count": F.sum("count").over(Window.partitionBy(*keys)),
            "below": F.lit(0),
        }
    )
    buckets = materialize(_select_target_buckets(histogram, fractions, keys))
    for next_resolution in finer_resolutions:
        # Bucket 0 contains only zeros, so a finer resolution cannot split it.
        if buckets.filter(
            (F.col("count") > get_group_limit(values)) & (F.col("cell") != 0)
        ).isEmpty():
            break
        buckets, resolution = (
            materialize(
                refine_buckets(buckets, resolution, _bucket_id(next_resolution))
            ),
            next_resolution,
        )

    value_buckets = refine_buckets(buckets, resolution, F.col("value"))
    quantiles = [
        _interpolate(
            fraction,
            *(
                F.max(F.when(_contains_rank(rank), F.col("cell")))
                for rank in _bounding_ranks(fraction)
            ),
        )
        for fraction in fractions
    ]
    return value_buckets.groupBy(*keys, "value_count").agg(
        F.array(*quantiles).alias("quantiles")
    )
