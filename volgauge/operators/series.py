"""Skew-aware window computations over ordered series that may be too large for a single task.

A standard window processes an entire series in one task, so ``Series.of`` first detects skewed series. The rest
use standard windows that share one shuffle. Skewed series are range-partitioned, sorted and split into blocks of
consecutive rows. Each method computes within blocks, then combines the results using a few rows per block. Block
size scales with the square root of the longest series' length, which bounds the task size of both phases. Both
paths produce the same results.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from volgauge.operators.sizing import (
    estimate_parallelism,
    get_group_limit,
    get_shuffle_partitions,
    estimate_source_rows,
)
from volgauge.sources.scratch import materialize

_BLOCK = "_block"
_ROWS_BEFORE = "_rows_before"
_ROWS_AFTER = "_rows_after"

# Approximate number of rows sampled to estimate the length of a series at the group size limit.
_SAMPLE_ROWS = 200

WindowStep = Callable[[DataFrame, WindowSpec], DataFrame]


def _series_id(keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *keys)


def _find_skewed_series(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> dict[int, int]:
    """Return the estimated row count of each skewed series, keyed by series ID. Estimates only affect the query plan.

    A series is skewed if it exceeds both the group size limit and half the average partition size, so there are at
    most two per shuffle partition. Counts come from a hash-based sample. Spark pushes the sampling filter below any
    upstream deduplication, so very little data is shuffled.
    """
    group_limit = get_group_limit(df)
    max_skewed = 2 * get_shuffle_partitions(df)
    stride = max(1, group_limit // _SAMPLE_ROWS)
    sample = df.filter(F.hash(*keys, *order) < 2**32 // stride - 2**31)
    counts = sample.select(_series_id(keys).alias("series")).rollup("series").count()
    lengths = {
        series_id: count * stride
        for series_id, count in counts.orderBy(F.desc("count")).take(max_skewed + 1)
    }
    total_rows = lengths.pop(None, 0)
    return {
        series_id: length
        for series_id, length in lengths.items()
        if length > max(group_limit, total_rows / max_skewed)
    }


@dataclass(frozen=True)
class Series:
    """Ordered series partitioned by ``keys``. Keys must be non-null, and ``order`` must be unique within each series."""

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    in_blocks: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str] = ("ticker",),
        order: Sequence[str] = ("date",),
        block_rows: int | None = None,
    ) -> "Series":
        """Build a ``Series`` from ``df``. Blocks are materialized to keep their boundaries stable across task retries."""
        if (row_count := estimate_source_rows(df)) <= get_group_limit(df):
            # Spark would otherwise size partitions by bytes and leave most cores idle.
            num_partitions = estimate_parallelism(df.sparkSession, row_count)
            return cls(
                keys, order, df.repartition(num_partitions, *keys) if keys else df
            )
        skewed_lengths = _find_skewed_series(df, keys, order)
        if not skewed_lengths:
            return cls(keys, order, df)
        block_rows = block_rows or max(
            get_group_limit(df) // 16, 8 * math.isqrt(max(skewed_lengths.values()))
        )
        block_id = F.expr(f"monotonically_increasing_id() div {block_rows}")
        is_skewed = _series_id(keys).isin(*skewed_lengths)
        blocks = materialize(
            df.filter(is_skewed).orderBy(*keys, *order).withColumn(_BLOCK, block_id)
        )
        return cls(
            keys,
            order,
            df.filter(~is_skewed),
            blocks.repartition(get_shuffle_partitions(df), *keys, _BLOCK),
        )

    @property
    def rows(self) -> DataFrame:
        """All rows as a single DataFrame, including the columns added so far."""
        return (
            self.whole
            if self.in_blocks is None
            else self.whole.unionByName(self.in_blocks.drop(_BLOCK))
        )

    def rolling(
        self, transform: WindowStep, before: int = 0, after: int = 0
    ) -> "Series":
        """Apply ``transform``, which adds columns using at most ``before`` preceding and ``after`` following rows.

        Rows near a block boundary are computed in a second window over only the first and last rows of each block.
        """

        def apply_to_blocks(blocks: DataFrame, block_window: WindowSpec) -> DataFrame:
            row_number = F.row_number().over(block_window)
            block_size = F.count("*").over(
                block_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            )
            with_offsets = blocks.withColumns(
                {_ROWS_BEFORE: row_number - 1, _ROWS_AFTER: block_size - row_number}
            )
            is_interior = (F.col(_ROWS_BEFORE) >= before) & (
                F.col(_ROWS_AFTER) >= after
            )
            edge_rows = with_offsets.filter(
                F.least(_ROWS_BEFORE, _ROWS_AFTER) < before + after
            )
            edge_results = transform(edge_rows, self._window()).filter(~is_interior)
            return (
                transform(with_offsets, block_window)
                .filter(is_interior)
                .unionByName(edge_results)
                .drop(_ROWS_BEFORE, _ROWS_AFTER)
            )

        return self._apply(transform, apply_to_blocks)

    def running_sum(self, name: str, value: Column) -> "Series":
        """Set column ``name`` to the inclusive cumulative sum of ``value`` per series. ``value`` must be non-null."""

        def add_running_sum(df: DataFrame, window: WindowSpec) -> DataFrame:
            return df.withColumn(
                name,
                F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)),
            )

        def apply_to_blocks(blocks: DataFrame, block_window: WindowSpec) -> DataFrame:
            preceding_window = (
                Window.partitionBy(*self.keys)
                .orderBy(_BLOCK)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            block_totals = blocks.groupBy(*self.keys, _BLOCK).agg(
                F.sum(value).alias("_carried")
            )
            offsets = block_totals.withColumn(
                "_carried",
                F.coalesce(F.sum("_carried").over(preceding_window), F.lit(0)),
            )
            joined = add_running_sum(blocks, block_window).join(
                offsets, [*self.keys, _BLOCK]
            )
            return joined.withColumn(name, F.col("_carried") + F.col(name)).drop(
                "_carried"
            )

        return self._apply(add_running_sum, apply_to_blocks)

    def number_runs(self, name: str, value: Column) -> "Series":
        """Assign an ID to each run of consecutive rows with the same ``value`` (gaps and islands)."""

        def flag_changes(df: DataFrame, window: WindowSpec) -> DataFrame:
            return df.withColumn(name, ~value.eqNullSafe(F.lag(value).over(window)))

        return self.rolling(flag_changes, before=1).running_sum(
            name, F.col(name).cast("long")
        )

    def segments(self, columns: Sequence[str], segment_rows: int) -> DataFrame:
        """Collect each column into arrays of ``segment_rows`` consecutive values, one row per key and ``segment``.

        Segments are numbered from 0. Only the last segment of a series can be shorter.
        """
        numbered = self.running_sum("_place", F.lit(1)).rows
        segment_id = F.expr(f"(_place - 1) div {segment_rows}").alias("segment")
        sorted_rows = F.sort_array(F.collect_list(F.struct("_place", *columns))).alias(
            "_steps"
        )
        aggregated = numbered.groupBy(*self.keys, segment_id).agg(sorted_rows)
        return aggregated.select(
            *self.keys,
            "segment",
            *(F.col("_steps")[name].alias(name) for name in columns),
        )

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)

    def _apply(
        self, series_transform: WindowStep, block_transform: WindowStep
    ) -> "Series":
        in_blocks = (
            None
            if self.in_blocks is None
            else block_transform(self.in_blocks, self._window(_BLOCK))
        )
        return replace(
            self,
            whole=series_transform(self.whole, self._window()),
            in_blocks=in_blocks,
        )
