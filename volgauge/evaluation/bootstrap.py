"""Cluster bootstrap standard errors. Whole tickers are resampled because their rows are not independent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volgauge.evaluation.classification import f1_score, label_counts
from volgauge.operators.series import Series
from volgauge.sources.scratch import materialize

_COUNT_COLUMNS = ("support", "predicted_rows", "hits")


def macro_f1_standard_error(
    predictions: DataFrame, by: Sequence[str], replicates: int = 500
) -> DataFrame:
    """Return ``ticker_count``, the exact ``f1_macro`` and its bootstrap ``standard_error`` for each group.

    Each replicate samples as many tickers as the group has, with replacement, using per-ticker label counts
    instead of individual rows. Sampling is hash-based, so it is deterministic across task retries and reruns.
    Replicate 0 is the original sample.
    """
    by_ticker = label_counts(predictions, [*by, "ticker"]).groupBy(*by, "ticker")
    ticker_label_counts = by_ticker.agg(
        F.collect_list(F.struct("label", *_COUNT_COLUMNS)).alias("tally")
    )
    indexed_tickers = materialize(
        Series.of(ticker_label_counts, keys=by, order=["ticker"])
        .running_sum("place", F.lit(1))
        .rows
    )
    group_sizes = indexed_tickers.groupBy(*by).agg(F.count("*").alias("ticker_count"))

    is_original = F.col("replicate") == 0
    sampled_index = (
        F.pmod(F.xxhash64(*by, "replicate", "place"), F.col("ticker_count")) + 1
    )
    samples = (
        indexed_tickers.select(*by, "place")
        .join(group_sizes, list(by))
        .withColumn("replicate", F.explode(F.sequence(F.lit(0), F.lit(replicates))))
        .withColumn(
            "place", F.when(is_original, F.col("place")).otherwise(sampled_index)
        )
    )
    group_keys = [*by, "ticker_count"]
    replicate_scores = (
        samples.join(indexed_tickers, [*by, "place"])
        .select(*group_keys, "replicate", F.inline("tally"))
        .groupBy(*group_keys, "replicate", "label")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .groupBy(*group_keys, "replicate")
        .agg(F.avg(f1_score()).alias("f1"))
    )
    standard_error = F.stddev_samp(F.when(~is_original, F.col("f1")))
    return replicate_scores.groupBy(*group_keys).agg(
        F.max(F.when(is_original, F.col("f1"))).alias("f1_macro"),
        F.when(F.col("ticker_count") > 1, standard_error).alias("standard_error"),
    )
