"""Time-based dataset splits and model input selection.

A cutoff without a time means midnight, so intraday bars later on that day fall after it.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from volgauge.functions.stamps import TimestampLike, as_datetime, timestamp_literal
from volgauge.schema import require_columns

# Model inputs are recognised by name. Neither ``volume`` nor the forward label matches.
INPUT_PREFIXES = ("rv_", "vol_", "vix_")
INPUT_NAMES = ("log_return",)


def input_columns(df: DataFrame) -> list[str]:
    """Return the model input column names in schema order."""
    return [
        name
        for name in df.columns
        if name.startswith(INPUT_PREFIXES) or name in INPUT_NAMES
    ]


def has_finite_inputs(input_cols: Sequence[str]) -> Column:
    """Return a predicate that checks whether all ``input_cols`` are finite. It never evaluates to null."""
    return F.expr(
        " AND ".join(f"(abs(`{name}`) < double('inf')) IS TRUE" for name in input_cols)
    )


def is_at_or_before(cutoff: TimestampLike) -> Column:
    """Return a predicate matching rows dated at or before the cutoff."""
    return F.col("date") <= timestamp_literal(cutoff)


def since(cutoff: TimestampLike) -> Column:
    """Return a predicate matching rows dated at or after the cutoff."""
    return F.col("date") >= timestamp_literal(cutoff)


def split_train_validation_test(
    df: DataFrame, train_end: TimestampLike, validation_end: TimestampLike | None = None
) -> dict[str, DataFrame]:
    """Split into ``train``, ``validation`` and ``test``. Without ``validation_end``, test is everything after train."""
    require_columns(df, ["date"])
    is_train = is_at_or_before(train_end)
    within_validation_end = is_at_or_before(validation_end or train_end)
    return {
        "train": df.filter(is_train),
        "validation": df.filter(~is_train & within_validation_end),
        "test": df.filter(~is_train & ~within_validation_end),
    }


def add_split(
    df: DataFrame, train_end: TimestampLike, test_start: TimestampLike
) -> DataFrame:
    """Add a ``split`` column (``train`` or ``test``) and drop rows between the cutoffs.

    Raises ``ValueError`` with the overlapping row count if any rows fall in both splits.
    """
    require_columns(df, ["date"])
    is_train = is_at_or_before(train_end)
    is_test = since(test_start)
    if as_datetime(test_start) <= as_datetime(train_end) and (
        overlap_count := df.filter(is_train & is_test).count()
    ):
        raise ValueError(
            f"Training up to {train_end} and testing from {test_start} overlap in {overlap_count} rows"
        )
    return df.filter(is_train | is_test).withColumn(
        "split", F.when(is_train, "train").otherwise("test")
    )


def filter_usable_rows(df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Keep rows usable for training or evaluation: those with a non-null regime and finite inputs."""
    require_columns(df, ["regime", *input_cols])
    return df.filter(F.col("regime").isNotNull() & has_finite_inputs(input_cols))


def _file_name(df: DataFrame) -> Column:
    """Return each row's source file name, or an empty string if ``df`` does not come from a single scan."""
    try:
        return F.coalesce(df.metadataColumn("_metadata")["file_name"], F.lit(""))
    except AnalysisException:
        return F.lit("")


def compute_split_stats(
    df: DataFrame, input_cols: Sequence[str], list_files: bool = False
) -> DataFrame:
    """Compute ``row_count`` and ``without_inputs`` per ``split`` and ``regime``, including null groups.

    ``without_inputs`` counts rows with a null or non-finite input.
    If ``list_files`` is set, add each group's source file names as ``files``.
    """
    file_aggs = [F.collect_set(_file_name(df)).alias("files")] if list_files else []
    return df.groupBy("split", "regime").agg(
        F.count("*").alias("row_count"),
        F.count_if(~has_finite_inputs(input_cols)).alias("without_inputs"),
        *file_aggs,
    )


def prune_files_for_split(
    split: str, df: DataFrame, split_stats: Sequence[Row]
) -> DataFrame:
    """Prune files in which ``compute_split_stats`` found only the other split, so they are never opened.

    Spark does not push filters on timezone-naive timestamps down to Parquet, so a cutoff alone prunes no files.
    """
    required_files = {
        file for group in split_stats if group.split == split for file in group.files
    }
    pruned_files = {
        file for group in split_stats for file in group.files
    } - required_files
    return df.filter(~_file_name(df).isin(sorted(pruned_files))) if pruned_files else df


def check_cutoffs(
    df: DataFrame, candidates: Sequence[tuple[TimestampLike, TimestampLike]]
) -> DataFrame:
    """Count train, test, overlapping and unused rows for every ``(train_end, test_start)`` pair in one pass."""

    def build_cutoff_stats(
        train_end: TimestampLike, test_start: TimestampLike
    ) -> Column:
        is_train = is_at_or_before(train_end)
        is_test = since(test_start)
        return F.struct(
            timestamp_literal(train_end).cast("date").alias("train_end"),
            timestamp_literal(test_start).cast("date").alias("test_start"),
            F.count_if(is_train).alias("train_rows"),
            F.count_if(is_test).alias("test_rows"),
            F.count_if(is_train & is_test).alias("overlap_rows"),
            F.count_if(~is_train & ~is_test).alias("unused_rows"),
        )

    stats_df = df.agg(
        F.array(*(build_cutoff_stats(*pair) for pair in candidates)).alias("outcomes")
    )
    return stats_df.select(F.inline("outcomes")).withColumn(
        "accepted", F.col("overlap_rows") == 0
    )
