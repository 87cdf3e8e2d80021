"""Evaluation of archived model runs, based on the runs and scores tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volgauge.evaluation.auc import (
    approximate_auc,
    exact_auc,
    mean_auc,
    one_against_rest,
)
from volgauge.evaluation.classification import scorecard
from volgauge.evaluation.documents import evaluation_documents
from volgauge.functions.numbers import is_finite
from volgauge.functions.stamps import period_start
from volgauge.operators.cleaning import deduplicate_keep_last

SCORE_KEY = ("run_id", "ticker", "date")


def _class_labels() -> Column:
    class_count = F.col("class_count")
    return F.when(class_count > 0, F.sequence(F.lit(0), class_count - 1)).otherwise(
        F.array()
    )


def _filter_valid_scores(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep scores whose regime is a valid class for their run and that have one finite probability per class."""
    return scores.join(runs.select("run_id", "class_count"), "run_id").filter(
        (F.col("regime") >= 0)
        & (F.col("regime") < F.col("class_count"))
        & (F.size("probability") == F.col("class_count"))
        & F.forall("probability", lambda probability: is_finite(probability))
    )


def class_auc(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the exact one-vs-rest AUC per run and ``label``, including runs with no valid scores.

    Binary runs are evaluated on the positive class (label 1) only. Runs with fewer than two classes are omitted.
    """
    is_evaluated = (F.col("class_count") > 2) | (F.col("label") == 1)
    class_scores = one_against_rest(
        _filter_valid_scores(scores, runs), ["run_id", "class_count"]
    ).filter(is_evaluated)
    labels = (
        runs.withColumn("label", F.explode(_class_labels()))
        .filter(is_evaluated)
        .select("run_id", "label")
    )
    auc_df = labels.join(
        exact_auc(class_scores, ["run_id", "label"]), ["run_id", "label"], "left"
    )
    return auc_df.fillna(0, ["positives", "negatives"])


def binary_auc(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute ``class_auc`` for binary runs."""
    return class_auc(scores, runs.filter("class_count = 2")).drop("label")


def one_vs_rest_auc(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute ``class_auc`` for multiclass runs and add its mean as ``macro_auc``, null if any class AUC is null."""
    run_window = Window.partitionBy("run_id")
    macro_auc = F.when(
        F.bool_and(F.col("auc").isNotNull()).over(run_window),
        F.avg("auc").over(run_window),
    )
    return class_auc(scores, runs.filter("class_count > 2")).withColumn(
        "macro_auc", macro_auc
    )


def approximate_monthly_auc(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Estimate the one-vs-rest AUC per run, month and label, to within 0.006."""
    monthly_scores = _filter_valid_scores(scores, runs).withColumn(
        "month_start", period_start("date", "month")
    )
    group_keys = ["run_id", "month_start"]
    return approximate_auc(
        one_against_rest(monthly_scores, group_keys), [*group_keys, "label"]
    )


def compute_calibration(
    scores: DataFrame, runs: DataFrame, bins: int = 10
) -> DataFrame:
    """Return the mean predicted probability and observed frequency per run, label and probability ``bin``."""
    valid_scores = _filter_valid_scores(scores, runs).filter(
        "array_min(probability) >= 0 AND array_max(probability) <= 1"
    )
    bin_index = F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int")
    return (
        one_against_rest(valid_scores, ["run_id"])
        .groupBy("run_id", "label", bin_index.alias("bin"))
        .agg(
            F.count("*").alias("row_count"),
            F.avg("score").alias("mean_probability"),
            F.avg(F.col("positive").cast("double")).alias("observed_share"),
        )
    )


def build_run_documents(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Build one nested row with the full evaluation results for each run that has evaluated rows."""
    auc_df = class_auc(scores, runs).groupBy("run_id").agg(mean_auc().alias("roc_auc"))
    run_metadata = runs.select(
        "run_id", "model", _class_labels().cast("array<string>").alias("classes")
    )
    return run_metadata.join(evaluation_documents(scores, ["run_id"]), "run_id").join(
        auc_df, "run_id", "left"
    )


def compute_weekly_metrics(latest_scores: DataFrame) -> DataFrame:
    """Compute accuracy and macro F1 per run and week. Expects scores deduplicated by run, ticker and date."""
    weekly_scores = latest_scores.withColumn("week_start", period_start("date", "week"))
    return scorecard(weekly_scores, ["run_id", "week_start"]).drop("majority_share")


def compare_run_pairs(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare each pair of runs with the same class count and horizon on the ticker-days that both scored.

    To avoid a self-join on the scores, the runs' results for each ticker-day are collected into a sorted array
    and identical arrays are counted. Only the distinct arrays are exploded into run pairs.
    """
    latest_scores = deduplicate_keep_last(
        scores.select(*SCORE_KEY, "score_id", "regime", "prediction"),
        SCORE_KEY,
        "score_id",
    )
    run_result = F.struct(
        "run_id", "prediction", (F.col("prediction") == F.col("regime")).alias("right")
    )
    combination_counts = (
        latest_scores.dropna(subset=["regime", "prediction"])
        .join(runs, "run_id")
        .groupBy("class_count", "horizon", "ticker", "date")
        .agg(F.sort_array(F.collect_list(run_result)).alias("line_up"))
        .groupBy("line_up")
        .count()
    )
    pairs = combination_counts.select(
        "*", F.posexplode("line_up").alias("place", "a")
    ).withColumn(
        "b", F.explode(F.slice("line_up", F.col("place") + 2, F.size("line_up")))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    a_correct = F.col("a.right")
    b_correct = F.col("b.right")
    return pairs.groupBy(
        F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b")
    ).agg(
        F.sum("count").alias("shared_rows"),
        count_rows_where(a_correct & b_correct).alias("both_right"),
        count_rows_where(a_correct & ~b_correct).alias("only_a_right"),
        count_rows_where(~a_correct & b_correct).alias("only_b_right"),
        count_rows_where(~a_correct & ~b_correct).alias("both_wrong"),
        (
            count_rows_where(F.col("a.prediction") == F.col("b.prediction"))
            / F.sum("count")
        ).alias("agreement"),
    )
