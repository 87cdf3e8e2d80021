"""Column names and schema validation helpers for bar tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

BAR_KEY = ("ticker", "date")
PRICES = ("open", "high", "low", "close")
BAR_VALUES = (*PRICES, "adj_close", "volume")
BAR_COLUMNS = ("date", "ticker", *BAR_VALUES)
REQUIRED_BAR_COLUMNS = ("date", "ticker", *PRICES, "volume")

# Arrival sequence number that orders the versions of a bar; the highest value is the latest.
ARRIVAL_COLUMN = "row_id"
# Used instead of ARRIVAL_COLUMN for bars parsed from vendor records.
RECORD_ID_COLUMN = "record_id"
ARRIVAL_ORDER_COLUMNS = (ARRIVAL_COLUMN, RECORD_ID_COLUMN)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any ``columns`` missing from ``df``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"The input is missing required columns: {', '.join(missing)}")


def present_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` that exist in ``df``, in the order given."""
    return [name for name in columns if name in df.columns]


def require_arrival_column(df: DataFrame) -> None:
    """Raise ``ValueError`` if ``df`` has no arrival sequence column."""
    require_columns(df, present_columns(df, ARRIVAL_ORDER_COLUMNS) or [ARRIVAL_COLUMN])
