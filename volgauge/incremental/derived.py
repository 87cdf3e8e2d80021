"""Tables derived from a clean bar table with window functions, refreshed incrementally around changed bars.

Windows are row-based and histories have gaps, so dates alone do not determine which rows a change affects. The
range is computed from an auxiliary table of row counts per slice, where a slice is one ticker's bars in one period.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volgauge.incremental.bars import CleanBarTable
from volgauge.incremental.stored import BY_YEAR, StoredTable
from volgauge.operators.features import FEATURE_INPUT_COLUMNS, add_features
from volgauge.schema import BAR_KEY
from volgauge.settings import DEFAULT_FEATURES, FeatureSettings
from volgauge.sources.scratch import materialize, scratch_scope

_SLICE_KEY = ["ticker", "period_start"]


class _SliceSizes:
    """Tracks the row count of each slice of a clean bar table."""

    def __init__(self, bars: CleanBarTable, path: str) -> None:
        self.bars = bars
        self.sizes = StoredTable(
            bars.versions.spark, path, bars.versions.layout, time_column="period_start"
        )

    def around(self, changed_bars: DataFrame) -> DataFrame:
        """Refresh row counts for the changed partitions and return all slices of the affected tickers.

        A slice covers row offsets ``[start, end)`` of its ticker's history. Any changes in it fall within
        ``[changes_start, changes_end)``.
        """
        changes = self.tagged(changed_bars)
        partitions = self.sizes.partitions_of(changes)
        change_ranges = changes.groupBy(_SLICE_KEY).agg(
            F.min("date").alias("first"), F.max("date").alias("last")
        )
        slice_stats = materialize(
            change_ranges.join(
                self.tagged(self.bars.read(partitions)), _SLICE_KEY, "full"
            )
            .groupBy(_SLICE_KEY)
            .agg(
                F.expr("count(date) AS count"),
                F.expr("count(first) > 0 AS changed"),
                F.expr("count_if(date < first) AS lead_in"),
                F.expr("count_if(date > last) AS lead_out"),
            )
        )
        slice_counts = slice_stats.filter("count > 0").select(*_SLICE_KEY, "count")
        if self.sizes.exists():
            self.sizes.revise(slice_counts, self.sizes.read(partitions), _SLICE_KEY)
        else:
            remaining_bars = self.bars.read(
                self.bars.versions.partitions() - set(partitions)
            )
            self.sizes.replace(
                slice_counts.unionByName(
                    self.tagged(remaining_bars).groupBy(_SLICE_KEY).count()
                )
            )

        offsets = slice_stats.filter("changed").select(
            *_SLICE_KEY, "lead_in", "lead_out"
        )
        slices = (
            self.sizes.read()
            .join(offsets, "ticker", "semi")
            .join(offsets, _SLICE_KEY, "full")
            .fillna(0, ["count"])
        )
        cumulative = slices.withColumn(
            "end",
            F.sum("count").over(Window.partitionBy("ticker").orderBy("period_start")),
        )
        return cumulative.selectExpr(
            *_SLICE_KEY,
            "end - count AS start",
            "end",
            "end - count + lead_in AS changes_start",
            "end - lead_out AS changes_end",
        )

    def tagged(self, df: DataFrame) -> DataFrame:
        return df.withColumn("period_start", self.bars.versions.period_start())

    def join(self, df: DataFrame, slices: DataFrame, how: str) -> DataFrame:
        return self.tagged(df).join(slices, _SLICE_KEY, how).select(*df.columns)

    def bars_in(self, slices: DataFrame) -> DataFrame:
        return self.join(
            self.bars.read(self.sizes.partitions_of(slices)), slices, "semi"
        )


def _overlaps_range(
    start: Column, end: Column, earlier_bars: int, later_bars: int
) -> Column:
    """Check if a slice overlaps any ``[start, end)`` range of its ticker, padded by the given numbers of bars."""
    ticker_window = Window.partitionBy("ticker")
    previous_end = F.max(end).over(ticker_window.orderBy("period_start"))
    next_start = F.min(start).over(ticker_window.orderBy(F.desc("period_start")))
    is_in_range = (F.col("start") - previous_end < later_bars) | (
        next_start - F.col("end") < earlier_bars
    )
    return start.isNotNull() | F.coalesce(is_in_range, F.lit(False))


class DerivedTable:
    """Stores the output of ``derive``, where each row depends on ``before`` preceding and ``after`` following bars.

    An incremental refresh passes only the selected ``columns`` to ``derive``.
    """

    def __init__(
        self,
        bars: CleanBarTable,
        path: str,
        derive: Callable[[DataFrame], DataFrame],
        before: int = 0,
        after: int = 0,
        columns: Sequence[str] = ("*",),
    ) -> None:
        self.bars = bars
        self.table = StoredTable(bars.versions.spark, path, bars.versions.layout)
        self.derive = derive
        self.before = before
        self.after = after
        self.columns = columns
        self._slices = _SliceSizes(bars, f"{path}/slices")

    def merge(self, downloads: DataFrame) -> None:
        """Upsert the downloads into the bar table, then insert, update and delete the dependent rows.

        Both steps are idempotent, so a merge interrupted at any point can be retried with the same input.
        """
        self.bars.merge(downloads)
        with scratch_scope(self.table.spark):
            if self.table.exists():
                self._refresh_around(self.bars.changes_for(self.table))
            else:
                self.table.replace(
                    self.derive(self.bars.read()), source=self.bars.versions
                )

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self.table.read()

    def _refresh_around(self, changed_bars: DataFrame) -> None:
        slices = self._slices
        changed_range = F.col("changes_start"), F.col("changes_end")
        stale_range = (
            F.when(F.col("stale"), F.col(bound)) for bound in ("start", "end")
        )
        input_slices = materialize(
            slices.around(changed_bars)
            .withColumn(
                "stale",
                _overlaps_range(
                    *changed_range, earlier_bars=self.after, later_bars=self.before
                ),
            )
            .withColumn(
                "needed",
                _overlaps_range(
                    *stale_range, earlier_bars=self.before, later_bars=self.after
                ),
            )
            .filter("needed")
            .select(*_SLICE_KEY, "stale")
        )
        stale_slices = input_slices.filter("stale")
        partitions = slices.sizes.partitions_of(stale_slices)
        bars = materialize(slices.bars_in(input_slices).select(*self.columns))
        recomputed = slices.join(self.derive(bars), stale_slices, "semi")
        if set(partitions) - self.table.partitions():
            # Rows in new partitions skip the diff, so materialize to avoid evaluating the windows in both branches.
            recomputed = materialize(recomputed)
        existing = slices.join(self.table.read(partitions), stale_slices, "semi")
        self.table.revise(recomputed, existing, BAR_KEY, self.bars.versions, partitions)


def feature_table(
    bars: CleanBarTable, path: str, settings: FeatureSettings = DEFAULT_FEATURES
) -> DerivedTable:
    """Create a table of features and a label for each clean bar. Labels are backfilled as later bars arrive."""

    def compute_features(df: DataFrame) -> DataFrame:
        return add_features(df, settings).select("date", "ticker", *settings.columns)

    return DerivedTable(
        bars,
        path,
        compute_features,
        settings.lookback,
        settings.horizon,
        FEATURE_INPUT_COLUMNS,
    )


class LatestFeatureTable:
    """Stores each ticker's latest clean bar with its trailing features and ``bar_count``."""

    def __init__(
        self,
        bars: CleanBarTable,
        path: str,
        settings: FeatureSettings = DEFAULT_FEATURES,
    ) -> None:
        self.bars = bars
        self.table = StoredTable(bars.versions.spark, path, BY_YEAR)
        self.settings = settings
        self._slices = _SliceSizes(bars, f"{path}/slices")

    def merge(self, downloads: DataFrame) -> None:
        """Upsert the downloads into the bar table, then recompute changed tickers from their most recent bars."""
        self.bars.merge(downloads)
        window_size = self.settings.lookback + 1
        ticker_window = Window.partitionBy("ticker")
        with scratch_scope(self.table.spark):
            changed_bars = (
                self.bars.changes_for(self.table)
                if self.table.exists()
                else self.bars.read()
            )
            slices = self._slices.around(changed_bars).withColumn(
                "bar_count", F.max("end").over(ticker_window)
            )
            tail_slices = materialize(
                slices.filter(F.col("bar_count") - F.col("end") < window_size).select(
                    *_SLICE_KEY, "bar_count"
                )
            )
            ranked = self._slices.bars_in(tail_slices).withColumn(
                "age", F.row_number().over(ticker_window.orderBy(F.desc("date")))
            )
            features = add_features(
                ranked.filter(F.col("age") <= window_size), self.settings
            ).filter("age = 1")
            with_counts = features.join(
                tail_slices.select("ticker", "bar_count").distinct(), "ticker"
            )
            latest = with_counts.select(
                "ticker", "date", "close", "bar_count", *self.settings.trailing_columns
            )
            if self.table.exists():
                self.table.revise(
                    latest,
                    self.table.read().join(tail_slices, "ticker", "semi"),
                    BAR_KEY,
                    self.bars.versions,
                )
            else:
                self.table.replace(latest, source=self.bars.versions)

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self.table.read()
