"""Numeric column helpers for missing values and safe division.

Spark sorts NaN above every number and treats it as non-null, so the operators convert it to null first.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None))


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinite values, and null for null."""
    return F.abs(value) < math.inf


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the named columns. Weights must be finite."""
    return F.expr(
        " + ".join(f"`{name}` * {weight}D" for name, weight in weights.items())
    )


def array_argmax(values: Column | str) -> Column:
    """Return the zero-based index of an array's maximum, taking the first occurrence on ties."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")
