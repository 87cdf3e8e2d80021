"""Rolling statistics over fixed-size row frames. A result is null unless every value in its frame is present.

Spark re-aggregates a sliding frame for every row, so the cost grows linearly with frame size. This module aggregates
only short subframes and merges their moments to cover the full frame (Chan, Golub and LeVeque, 1983). Unlike
subtracting running sums, this loses no precision after an outlier and gives a variance of exactly 0 for equal values.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from volgauge.functions.numbers import finite

_SUBFRAME_ROWS = 10


class _Part(NamedTuple):
    """A subframe of ``rows`` consecutive values of column ``value``, ending ``lag`` rows before the current row."""

    value: str
    rows: int
    lag: int

    @property
    def unshifted(self) -> "_Part":
        """The subframe of the same size that ends at the current row. Only unshifted subframes are aggregated."""
        return self._replace(lag=0)

    def column(self, agg_name: str) -> str:
        """Return the temporary column name for the given aggregate of this subframe."""
        return f"_{agg_name}_{self.value}_{self.rows}_{'back' if self.lag >= 0 else 'ahead'}_{abs(self.lag)}"

    def aggregates(self, window: WindowSpec) -> dict[str, Column]:
        """Return the count, mean and population variance of the subframe's non-null values."""
        frame = window.rowsBetween(1 - self.rows, 0)
        return {
            self.column(name): F.expr(f"{name}({self.value})").over(frame)
            for name in ("count", "avg", "var_pop")
        }

    def moments(self) -> dict[str, Column]:
        """Return the mean and variance, both null if the subframe is incomplete.

        If all values are equal, that value is used as the mean to avoid rounding error from summation.
        """
        count, mean, variance = map(self.column, ("count", "avg", "var_pop"))
        return {
            mean: F.expr(
                f"if({count} = {self.rows}, if({variance} = 0, {self.value}, {mean}), NULL)"
            ),
            variance: F.expr(f"if({count} = {self.rows}, {variance}, NULL)"),
        }

    def shifted_moments(self, window: WindowSpec) -> dict[str, Column]:
        """Return the moments from the row where the subframe ends, or an empty dict if ``lag`` is 0."""
        names = ("avg", "var_pop") if self.lag else ()
        return {
            self.column(name): F.lag(self.unshifted.column(name), self.lag).over(window)
            for name in names
        }


@dataclass(frozen=True)
class RollingStatistic:
    """A statistic over a frame of ``rows`` values that ends ``ahead`` rows after the current row.

    It is the mean if ``scale`` is None, and otherwise the sample standard deviation multiplied by ``scale``.
    """

    value: str
    rows: int
    ahead: int = 0
    scale: float | None = None

    @property
    def parts(self) -> list[_Part]:
        """The subframes, most recent first. Frames of over 400 rows use larger subframes to limit their number."""
        size = _SUBFRAME_ROWS * math.ceil(math.sqrt(self.rows) / (2 * _SUBFRAME_ROWS))
        return [
            _Part(self.value, min(size, self.rows - offset), offset - self.ahead)
            for offset in range(0, self.rows, size)
        ]

    def merged(self) -> Column:
        """Merge the subframe moments into the final statistic. Means are centred on the first subframe's mean."""
        first, *rest = subframes = self.parts
        mean_deltas = {
            subframe: f"({subframe.column('avg')} - {first.column('avg')})"
            for subframe in rest
        }
        delta_sum = (
            " + ".join(
                f"{subframe.rows} * {delta}" for subframe, delta in mean_deltas.items()
            )
            or "0D"
        )
        if self.scale is None:
            return F.expr(f"{first.column('avg')} + ({delta_sum}) / {self.rows}")
        within_sum_sq = " + ".join(
            f"{subframe.rows} * {subframe.column('var_pop')}" for subframe in subframes
        )
        delta_sum_sq = (
            " + ".join(
                f"{subframe.rows} * pow({delta}, 2)"
                for subframe, delta in mean_deltas.items()
            )
            or "0D"
        )
        total_sum_sq = (
            f"{within_sum_sq} + ({delta_sum_sq} - pow({delta_sum}, 2) / {self.rows})"
        )
        return F.expr(
            f"{self.scale}D * sqrt(try_divide({total_sum_sq}, {self.rows - 1}))"
        )


def trailing_mean(column: str, window_size: int) -> RollingStatistic:
    """Define the mean of the last ``window_size`` rows, including the current row."""
    return RollingStatistic(column, window_size)


def trailing_stddev(
    column: str, window_size: int, annualization: float = 1
) -> RollingStatistic:
    """Define the sample standard deviation of the last ``window_size`` rows, including the current row.

    The result is scaled by ``sqrt(annualization)``.
    """
    return RollingStatistic(column, window_size, scale=math.sqrt(annualization))


def forward_stddev(
    column: str, window_size: int, annualization: float = 1
) -> RollingStatistic:
    """Define the sample standard deviation of the next ``window_size`` rows, excluding the current row.

    The result is scaled by ``sqrt(annualization)``.
    """
    return RollingStatistic(
        column, window_size, ahead=window_size, scale=math.sqrt(annualization)
    )


def add_rolling_statistics(
    df: DataFrame, window: WindowSpec, statistics: Mapping[str, RollingStatistic]
) -> DataFrame:
    """Add a column for each named statistic over ``window``. Statistics on the same column share subframes."""
    subframes = dict.fromkeys(
        subframe for statistic in statistics.values() for subframe in statistic.parts
    )
    aggregates, moments, shifted_moments = {}, {}, {}
    for subframe in dict.fromkeys(subframe.unshifted for subframe in subframes):
        aggregates |= subframe.aggregates(window)
        moments |= subframe.moments()
    for subframe in subframes:
        shifted_moments |= subframe.shifted_moments(window)
    output_columns = {
        name: statistic.merged() for name, statistic in statistics.items()
    }
    moments_df = (
        df.withColumns(aggregates).withColumns(moments).withColumns(shifted_moments)
    )
    return moments_df.withColumns(output_columns).drop(*aggregates, *shifted_moments)


def log_return(price: Column | str, window: WindowSpec) -> Column:
    """Compute the log return from the previous row. The result is null unless both prices are finite and positive."""
    return F.log(finite(price)) - F.log(finite(F.lag(price).over(window)))
