"""Deduplicate and validate overlapping, conflicting downloads to get one valid bar per ticker and date.

Deduplication runs before validation, so a bar is dropped if its latest version is invalid.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volgauge.functions.stamps import parse_stamp
from volgauge.functions.symbols import strip_symbol
from volgauge.operators.normalise import with_canonical_types
from volgauge.schema import (
    ARRIVAL_COLUMN,
    ARRIVAL_ORDER_COLUMNS,
    BAR_COLUMNS,
    BAR_KEY,
    PRICES,
    RECORD_ID_COLUMN,
    REQUIRED_BAR_COLUMNS,
    present_columns,
    require_arrival_column,
    require_columns,
)

# Conditions a valid bar must satisfy, keyed by rejection reason, in reporting priority order.
_VALIDATION_RULES = {
    "bad_price": " AND ".join(f"{price} > 0" for price in PRICES),
    "bad_volume": "volume >= 0",
    "high_below_low": "high >= low",
}
_PRECEDENCE = "_precedence"


def rejection_reason() -> Column:
    """Return the first failed validation rule, or null. Expects canonical types; a null value fails its rule."""
    cases = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN '{name}'"
        for name, rule in _VALIDATION_RULES.items()
    )
    return F.expr(f"CASE {cases} END")


def deduplicate_keep_last(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Keep the row with the highest ``order_col`` per key. Duplicates are combined map-side before the shuffle."""
    aggregations = [
        F.expr(f"max_by(`{name}`, `{order_col}`) AS `{name}`")
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*aggregations).select(*df.columns)


def _standardise(downloads: DataFrame) -> DataFrame:
    require_columns(downloads, REQUIRED_BAR_COLUMNS)
    missing_order_error = F.raise_error(
        f"A bar has neither a {ARRIVAL_COLUMN} nor a {RECORD_ID_COLUMN}, so its versions have no order"
    )
    order_cols = present_columns(downloads, ARRIVAL_ORDER_COLUMNS)
    arrival_order = (
        F.coalesce(*order_cols, missing_order_error)
        if order_cols
        else F.monotonically_increasing_id()
    )
    typed_df = with_canonical_types(downloads.withColumn(ARRIVAL_COLUMN, arrival_order))
    # One record can contain several spellings of a ticker; break ties with the spelling that sorts last.
    precedence = (
        F.struct(ARRIVAL_COLUMN, "ticker")
        if RECORD_ID_COLUMN in order_cols
        else F.col(ARRIVAL_COLUMN)
    )
    return typed_df.withColumns(
        {_PRECEDENCE: precedence, "ticker": strip_symbol("ticker")}
    )


def bar_versions(downloads: DataFrame) -> DataFrame:
    """Return all downloaded rows with a non-null ticker and date, in canonical types and with the ticker stripped.

    A missing ``row_id`` falls back to ``record_id``, and the job fails if both are null. If neither column exists,
    read order is used as the arrival order.
    """
    return _standardise(downloads).filter("ticker IS NOT NULL AND date IS NOT NULL")


def get_latest_versions(
    versions: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the latest of each bar's ``bar_versions``, valid or not: bar columns, ``extra_cols`` and ``row_id``."""
    selected_df = versions.select(
        *present_columns(versions, BAR_COLUMNS),
        *extra_cols,
        ARRIVAL_COLUMN,
        _PRECEDENCE,
    )
    return deduplicate_keep_last(selected_df, BAR_KEY, _PRECEDENCE).drop(_PRECEDENCE)


def filter_valid_bars(bars: DataFrame) -> DataFrame:
    """Keep bars with positive OHLC prices, non-negative volume and ``high >= low``."""
    return bars.filter(rejection_reason().isNull())


def clean_bars(
    downloads: DataFrame, keep_arrival: bool = False, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one valid bar per ticker and date. Keeps ``adj_close`` if present, other columns if in ``extra_cols``."""
    # Flag invalid bars with a null close, so columns needed only for validation can be pruned before the shuffle.
    flagged_df = bar_versions(downloads).withColumn(
        "close", F.when(rejection_reason().isNull(), F.col("close"))
    )
    bars = get_latest_versions(flagged_df, extra_cols).filter("close IS NOT NULL")
    return bars if keep_arrival else bars.drop(ARRIVAL_COLUMN)


def with_parsed_timestamps(downloads: DataFrame) -> DataFrame:
    """Parse the ``date`` strings of an intraday feed. Values that are not whole-second timestamps become null."""
    require_columns(downloads, REQUIRED_BAR_COLUMNS)
    return downloads.withColumn("date", parse_stamp("date"))


def find_unparseable_timestamps(downloads: DataFrame) -> DataFrame:
    """Return the original intraday rows for which ``with_parsed_timestamps`` gives a null date, with a ``reason``."""
    return downloads.filter(parse_stamp("date").isNull()).withColumn(
        "reason", F.lit("unreadable_stamp")
    )


def rejected_bars(downloads: DataFrame) -> DataFrame:
    """Return every row dropped by cleaning, with its original values and the first applicable ``reason``."""
    require_arrival_column(downloads)
    standardised_df = _standardise(
        downloads.withColumn("original", F.struct(*downloads.columns))
    )
    has_key = F.col("ticker").isNotNull() & F.col("date").isNotNull()
    latest_df = (
        standardised_df.filter(has_key)
        .groupBy(*BAR_KEY)
        .agg(F.max(_PRECEDENCE).alias(_PRECEDENCE))
    )
    # The arrival order is unique, so using it as the join key avoids skew even when one bar has many versions.
    flagged_df = standardised_df.select(
        _PRECEDENCE,
        "original",
        has_key.alias("has_key"),
        rejection_reason().alias("flaw"),
    ).join(
        latest_df.select(_PRECEDENCE, F.lit(True).alias("is_last")), _PRECEDENCE, "left"
    )
    reason = (
        F.when(~F.col("has_key"), "missing_key")
        .when(F.isnull("is_last"), "superseded")
        .otherwise(F.col("flaw"))
    )
    return flagged_df.select("original.*", reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )
