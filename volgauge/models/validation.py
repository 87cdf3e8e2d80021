"""Out-of-sample logistic regression checks: penalty tuning, walk-forward validation and permutation importance."""

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volgauge.evaluation.classification import report_summary
from volgauge.functions.numbers import array_argmax
from volgauge.functions.stamps import timestamp_literal, period_start
from volgauge.models.logistic import LogisticModel, LogisticTrainer
from volgauge.operators.regimes import RegimeEdges, RegimeFitError
from volgauge.schema import BAR_KEY, require_columns
from volgauge.session import run_concurrently
from volgauge.settings import DEFAULT_REGIME_COUNT
from volgauge.sources.literals import create_local_dataframe

_PENALTY_SCHEMA = (
    "log10_c int, train_size long, validation_size long, test_size long, "
    "validation_f1 double, test_f1 double, chosen boolean"
)
_FOLD_SCHEMA = "quarter_start date, train_size long, test_size long, accuracy double, f1_macro double"

# Feature values are permuted within hash buckets of about this many rows.
_PERMUTATION_GROUP_ROWS = 2_000


class _Trial(NamedTuple):
    log10_c: int
    train_size: int
    validation_size: int
    test_size: int
    validation_f1: float | None
    test_f1: float | None


def tune_penalty(
    splits: Mapping[str, DataFrame], inputs: Sequence[str], log10_c: Sequence[int]
) -> tuple[DataFrame, LogisticModel]:
    """Fit one model per inverse regularisation strength ``10 ** log10_c``; return all scores and the best model.

    Selection uses validation macro F1, with ties broken by the strongest penalty. Test scores do not affect it.
    """
    spark = splits["train"].sparkSession
    trainer = LogisticTrainer(splits["train"], inputs)

    def run_trial(exponent: int) -> tuple[LogisticModel, _Trial]:
        model = trainer.fit(10.0**exponent)
        validation, test = (
            report_summary(model.predict(splits[name])).first()
            for name in ("validation", "test")
        )
        sizes = trainer.scaler.row_count, validation.support, test.support
        return model, _Trial(exponent, *sizes, validation.f1_macro, test.f1_macro)

    models, trials = zip(
        *run_concurrently(
            spark, [partial(run_trial, exponent) for exponent in sorted(log10_c)]
        ),
        strict=True,
    )
    best_trial = max(trials, key=lambda trial: trial.validation_f1 or 0.0)
    scores_df = create_local_dataframe(
        spark, [(*trial, trial is best_trial) for trial in trials], _PENALTY_SCHEMA
    )
    return scores_df, models[trials.index(best_trial)]


def walk_forward(
    df: DataFrame,
    inputs: Sequence[str],
    label: str,
    quarters: Sequence[dt.date],
    regime_count: int = DEFAULT_REGIME_COUNT,
) -> DataFrame:
    """Score each quarter after refitting the regime edges, scaler and model on rows whose label ends before it.

    ``df`` must have finite inputs and a ``label_end`` column. Quarters without enough history or test rows are skipped.
    """
    require_columns(df, ["date", "label_end", label, *inputs])

    def evaluate_fold(quarter: dt.date) -> tuple | None:
        train = df.filter(F.col("label_end") < timestamp_literal(quarter))
        try:
            edges = RegimeEdges.fit(train, label, regime_count)
        except RegimeFitError:
            return None
        test = edges.apply(
            df.filter(period_start("date", "quarter") == quarter)
        ).dropna(subset="regime")
        if test.isEmpty():
            return None
        model = LogisticModel.fit(edges.apply(train), inputs)
        metrics = report_summary(model.predict(test)).first()
        return (
            quarter,
            model.scaler.row_count,
            metrics.support,
            metrics.accuracy,
            metrics.f1_macro,
        )

    folds = run_concurrently(
        df.sparkSession, [partial(evaluate_fold, quarter) for quarter in quarters]
    )
    return create_local_dataframe(df.sparkSession, filter(None, folds), _FOLD_SCHEMA)


def permutation_importances(
    model: LogisticModel, test: DataFrame, repeats: int = 3
) -> DataFrame:
    """Return the drop in test accuracy when each feature is permuted, averaged over ``repeats`` permutations.

    Rows are bucketed and ordered by hashes of their keys, then values are cyclically shifted by one row per bucket.
    This gives a deterministic pseudo-random permutation without a global sort. All features share a single shuffle,
    and since the model is linear, permuting a feature only shifts the logits.
    """
    inputs = model.scaler.inputs
    test_size = test.count()
    bucket_count = max(1, test_size // _PERMUTATION_GROUP_ROWS)

    bucket_window = Window.partitionBy(
        "repeat", F.pmod(F.hash("repeat", *BAR_KEY), F.lit(bucket_count))
    )
    ordered_window = bucket_window.orderBy(F.xxhash64("repeat", *BAR_KEY), *BAR_KEY)
    features = F.struct(*inputs)
    permuted_df = test.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats)))
    ).withColumns(
        {
            "neighbour": F.coalesce(
                F.lead(features).over(ordered_window),
                F.first(features).over(ordered_window),
            ),
            "logits": F.array(*model.logits()),
            "truth": F.array_position(F.lit(model.regimes), F.col("regime")) - 1,
        }
    )

    def accuracy(logits: Column) -> Column:
        return F.try_divide(
            F.count_if(array_argmax(logits) == F.col("truth")), F.count("*")
        )

    def permuted_accuracy(name: str) -> Column:
        delta = F.col("neighbour")[name] - F.col(name)
        logits = [
            F.col("logits")[index] + delta * slopes[name]
            for index, slopes in enumerate(model.slopes)
        ]
        return accuracy(F.array(*logits)).alias(name)

    accuracies = permuted_df.agg(
        accuracy(F.col("logits")).alias("base_accuracy"),
        *map(permuted_accuracy, inputs),
    )
    return accuracies.unpivot(
        "base_accuracy", inputs, "feature", "shuffled_accuracy"
    ).select(
        "feature",
        F.lit(test_size).cast("long").alias("test_size"),
        "base_accuracy",
        (F.col("base_accuracy") - F.col("shuffled_accuracy")).alias("accuracy_drop"),
    )
