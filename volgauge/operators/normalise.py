"""Normalise wide, long and flat quote tables to the canonical bar schema, without a shuffle."""

import ast
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volgauge.functions.numbers import nan_to_null
from volgauge.functions.stamps import to_wall_clock_time
from volgauge.schema import (
    ARRIVAL_COLUMN,
    BAR_COLUMNS,
    BAR_VALUES,
    REQUIRED_BAR_COLUMNS,
    present_columns,
    require_columns,
)

# Vendor column names for the timestamp and symbol (in order of preference) and for the value fields.
VENDOR_TIMESTAMP_NAMES = ("Date", "Datetime")
VENDOR_SYMBOL_NAMES = ("ticker", "Ticker", "Symbols", "level_1")
VENDOR_FIELDS = {
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Adj Close": "adj_close",
    "Volume": "volume",
}

_FIELD_PREFIXES: Mapping[str, str] = {
    f"{alias}_": field
    for vendor_name, field in VENDOR_FIELDS.items()
    for alias in (vendor_name, field)
}


def _parse_double(name: str) -> Column:
    escaped = name.replace("`", "``")
    return nan_to_null(F.expr(f"try_cast(`{escaped}` AS double)"))


def with_canonical_types(bars: DataFrame, zone: str = "UTC") -> DataFrame:
    """Cast dates to wall-clock time, tickers to string and values to double (NaN to null). Other columns pass through."""
    casts = {name: _parse_double(name) for name in present_columns(bars, BAR_VALUES)}
    if "ticker" in bars.columns:
        casts["ticker"] = F.col("ticker").cast("string")
    casts["date"] = to_wall_clock_time("date", bars.schema["date"].dataType, zone)
    return bars.withColumns(casts)


def with_default_adj_close(bars: DataFrame) -> DataFrame:
    """Add a null ``adj_close`` column if it is missing."""
    return (
        bars
        if "adj_close" in bars.columns
        else bars.withColumn("adj_close", F.lit(None).cast("double"))
    )


def flat_name(name: str) -> str:
    """Flatten a pandas MultiIndex column name, e.g. ``('Close', 'SPY')`` to ``Close_SPY``. Other names are unchanged."""
    if name.startswith("("):
        with suppress(SyntaxError, TypeError, ValueError):
            field, symbol = ast.literal_eval(name)
            return f"{field}_{symbol}" if symbol else str(field)
    return name


def _group_columns_by_symbol(columns: Sequence[str]) -> dict[str, dict[str, str]]:
    """Group ``<field>_<symbol>`` column names into a ``{symbol: {field: column}}`` mapping."""
    columns_by_symbol: dict[str, dict[str, str]] = {}
    for name in columns:
        for prefix, field in _FIELD_PREFIXES.items():
            if name.startswith(prefix) and name != prefix:
                columns_by_symbol.setdefault(name.removeprefix(prefix), {})[
                    field
                ] = name
    return columns_by_symbol


def wide_to_long(
    quotes: DataFrame, keep: Sequence[str], ticker_of: Callable[[str], str] = str
) -> DataFrame:
    """Unpivot ``<field>_<symbol>`` columns to one row per input row and symbol, even if all its values are null."""
    columns_by_symbol = _group_columns_by_symbol(
        [name for name in quotes.columns if name not in keep]
    )
    if not columns_by_symbol:
        raise ValueError(
            f"No symbol found: none of the columns {quotes.columns} is named <field>_<symbol>"
        )
    null_value = F.lit(None).cast("double")
    bar_structs = [
        F.struct(
            F.lit(ticker_of(symbol)).alias("ticker"),
            *(
                (
                    _parse_double(columns[field]) if field in columns else null_value
                ).alias(field)
                for field in BAR_VALUES
            ),
        )
        for symbol, columns in columns_by_symbol.items()
    ]
    return quotes.select(*keep, F.inline(F.array(*bar_structs)))


def normalise_quotes(
    quotes: DataFrame, symbol: str | None = None, zone: str = "UTC"
) -> DataFrame:
    """Convert a quote table in any of the vendor's layouts to the canonical bar schema.

    A wide table is unpivoted, a long one has its symbol column renamed, and a flat one is tagged with ``symbol``.
    Wide tables may have two-level column names. ``row_id`` is preserved if present.
    """
    quotes = quotes.toDF(*map(flat_name, quotes.columns))
    arrival_columns = present_columns(quotes, [ARRIVAL_COLUMN])
    timestamp_columns = present_columns(quotes, VENDOR_TIMESTAMP_NAMES)
    with_date = (
        quotes.withColumnRenamed(timestamp_columns[0], "date")
        if timestamp_columns
        else quotes
    )
    require_columns(with_date, ["date"])

    if _group_columns_by_symbol(with_date.columns):
        bars = wide_to_long(with_date, [*arrival_columns, "date"])
    elif symbol_columns := present_columns(with_date, VENDOR_SYMBOL_NAMES):
        bars = with_date.withColumnsRenamed(
            {symbol_columns[0]: "ticker", **VENDOR_FIELDS}
        )
    elif symbol is not None:
        bars = with_date.withColumnsRenamed(VENDOR_FIELDS).withColumn(
            "ticker", F.lit(symbol)
        )
    else:
        raise ValueError(
            f"No symbol found among the columns {quotes.columns}, and none was given"
        )
    require_columns(bars, REQUIRED_BAR_COLUMNS)
    return with_canonical_types(with_default_adj_close(bars), zone).select(
        *arrival_columns, *BAR_COLUMNS
    )
