"""Ticker symbol normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from volgauge.functions.numbers import as_column

# (?U) makes \s match all Unicode whitespace, including non-breaking and full-width spaces.
_SURROUNDING_WHITE_SPACE = r"(?U)\A\s+|\s+\z"


def strip_symbol(symbol: Column | str) -> Column:
    """Trim leading and trailing whitespace, preserving case and inner characters."""
    symbol_col = as_column(symbol)
    # Fast path: nearly all symbols start and end with visible ASCII, which is much cheaper to check than the regex.
    is_trimmed = symbol_col.between("!", "~") & F.substring(symbol_col, -1, 1).between(
        "!", "~"
    )
    return F.when(is_trimmed, symbol_col).otherwise(
        F.regexp_replace(symbol_col, _SURROUNDING_WHITE_SPACE, "")
    )


def symbol_slug(symbol: Column | str) -> Column:
    """Make a symbol path-safe by replacing ``/`` with ``_`` and removing ``^`` and spaces."""
    return F.translate(symbol, "/^ ", "_")
