"""Feature table settings."""

from dataclasses import dataclass

TRADING_DAYS_PER_YEAR = 252
DEFAULT_REGIME_COUNT = 3


@dataclass(frozen=True)
class FeatureSettings:
    """Rolling window sizes and label horizon, measured in bars. Column names are derived from these values."""

    return_windows: tuple[int, ...] = (10, 20, 60)
    volume_windows: tuple[int, ...] = (10, 20)
    horizon: int = 5
    annualization: float = TRADING_DAYS_PER_YEAR

    def __post_init__(self) -> None:
        if min((*self.return_windows, *self.volume_windows, self.horizon)) < 1:
            raise ValueError("Windows and the horizon must cover at least one bar")
        if self.annualization <= 0:
            raise ValueError("The annualization factor must be above 0")

    @property
    def label(self) -> str:
        return f"fwd_rv_{self.horizon}"

    @property
    def return_columns(self) -> list[str]:
        return ["log_return", *(f"rv_{window}" for window in self.return_windows)]

    @property
    def volume_columns(self) -> list[str]:
        return [
            f"vol_{statistic}_{window}"
            for window in self.volume_windows
            for statistic in ("mean", "std")
        ]

    @property
    def trailing_columns(self) -> list[str]:
        return [*self.return_columns, *self.volume_columns]

    @property
    def columns(self) -> list[str]:
        return [*self.trailing_columns, self.label]

    @property
    def lookback(self) -> int:
        """Number of preceding bars required to compute a bar's trailing features."""
        return max(
            (1, *self.return_windows, *(window - 1 for window in self.volume_windows))
        )


DEFAULT_FEATURES = FeatureSettings()
