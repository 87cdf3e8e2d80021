"""Shared DataFrame helpers for the text operators. All avoid concentrating a hot key in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volgauge.sources.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.volgauge.maxBroadcastKeys"

_DEFAULT_BROADCAST_LIMIT = 500_000
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(_WORD_PATTERN)).cast("long")


def has_words(text: Column) -> Column:
    """Check whether the text has at least one word, without computing ``word_count``."""
    return text.rlike(_WORD_PATTERN)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide using integer arithmetic, avoiding the precision loss of doubles."""
    return F.call_function("div", dividend, F.lit(divisor))


def unused_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that do not collide with the columns of ``df``."""
    existing_names, prefix = {column.lower() for column in df.columns}, "_"
    while any(prefix + name in existing_names for name in names):
        prefix += "_"
    return [prefix + name for name in names]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its row count is within the limit.

    Intended for tables with a few fixed-width columns. Larger tables fall back to a separate shuffle join, where
    adaptive query execution can split skewed partitions.
    """
    materialized = materialize(df)
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )
    return F.broadcast(materialized) if materialized.count() <= limit else materialized


def deduplicate_by_group(documents: DataFrame, group_key: Column) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) in each group, breaking ties by row hash."""
    row = F.struct("*")
    sort_key = F.struct(
        F.col("doc_id").isNull(), F.col("doc_id"), F.xxhash64(F.to_json(row))
    )
    keyed = documents.select(
        group_key.alias("group"), row.alias("row"), sort_key.alias("order")
    )
    return (
        keyed.groupBy("group")
        .agg(F.min_by("row", "order").alias("row"))
        .select("row.*")
    )


def with_prefix_sums(
    df: DataFrame,
    weight: Column,
    group_col: str,
    bucket_col: str,
    order_by: Sequence[Column | str],
    prefix_sum_col: str,
    total_col: str,
    weights_df: DataFrame | None = None,
) -> DataFrame:
    """Add the exclusive prefix sum of ``weight`` per group as ``prefix_sum_col`` and the group total as ``total_col``.

    Each group is ordered by ``bucket_col`` (nulls last), then by ``order_by``. Only its bucket totals are processed in
    a single task, so groups can be of any size. The totals are computed from ``df``, or from ``weights_df`` if given,
    which must hold the same rows but can be cheaper to scan.
    """
    key_col, offset_col = unused_column_names(df, "sum_place", "sum_base")
    # A struct key makes the join null-safe and lets the join and the window share one shuffle.
    join_key = F.struct(
        F.col(group_col).alias("by"), F.col(bucket_col).alias("section")
    )
    bucket_totals = (
        (df if weights_df is None else weights_df)
        .groupBy(join_key.alias(key_col))
        .agg(F.sum(weight).alias(offset_col))
    )
    group_window = Window.partitionBy(f"{key_col}.by")
    offset = F.sum(offset_col).over(
        group_window.orderBy(F.asc_nulls_last(f"{key_col}.section"))
    ) - F.col(offset_col)
    bucket_offsets = bucket_totals.select(
        key_col,
        offset.alias(offset_col),
        F.sum(offset_col).over(group_window).alias(total_col),
    )
    running_window = (
        Window.partitionBy(key_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = df.withColumn(key_col, join_key).join(bucket_offsets, key_col)
    return joined.withColumn(
        prefix_sum_col, F.col(offset_col) + F.sum(weight).over(running_window) - weight
    ).drop(key_col, offset_col)
