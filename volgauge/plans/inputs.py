"""Queries that prepare and profile model input data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volgauge.analysis.inputs import (
    compute_correlations,
    compute_monthly_drift,
    profile_by_regime,
)
from volgauge.evaluation.classification import class_report
from volgauge.jobs.train import describe_splits
from volgauge.models import forest
from volgauge.models.scaler import Scaler
from volgauge.operators.regimes import RegimeEdges
from volgauge.operators.splits import (
    add_split,
    check_cutoffs,
    has_finite_inputs,
    since,
    is_at_or_before,
)
from volgauge.plans.stages import (
    INPUTS,
    LABEL,
    TEST_START,
    TRAIN_END,
    input_rows,
    build_labelled_table,
    build_model_table,
    load_train_test,
    select_usable_splits,
)
from volgauge.sources.scratch import materialize, scratch_folder

logger = logging.getLogger(__name__)

# (train_end, test_start) pairs: a gap, a one-day overlap, reversed over a weekend, and a one-month overlap.
CANDIDATE_CUTOFFS = (
    ("2023-12-29", "2024-01-02"),
    ("2023-12-29", "2023-12-29"),
    ("2023-12-31", "2023-12-30"),
    ("2024-01-31", "2024-01-02"),
)


def model_input_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test rows with their 13 input features and regime, and log the dropped row counts."""
    labelled_df, _ = build_labelled_table(spark, data_dir, "ticker", *INPUTS)
    logger.info(
        "Rows per split: %s",
        describe_splits(add_split(labelled_df, TRAIN_END, TEST_START), INPUTS),
    )
    return select_usable_splits(labelled_df).select(
        "date", "ticker", "split", *INPUTS, "regime"
    )


def split_overlap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the candidate cutoffs for overlap between the train and test sets."""
    return check_cutoffs(build_model_table(spark, data_dir), CANDIDATE_CUTOFFS)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scaler on the training set, save it, and return train and test features as z-scores."""
    df = input_rows(spark, data_dir)
    scaler = Scaler.fit(df.filter(is_at_or_before(TRAIN_END)), INPUTS)
    scaler.save(spark, scratch_folder(spark))
    return scaler.transform(df).select("date", "ticker", "split", *INPUTS)


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights that give every regime equal total weight in training."""
    train_df = build_model_table(spark, data_dir).filter(is_at_or_before(TRAIN_END))
    labels = materialize(
        train_df.select(LABEL, has_finite_inputs(INPUTS).alias("usable"))
    )
    return forest.balanced_class_weights(
        RegimeEdges.fit(labels, LABEL).apply(labels).filter("usable").dropna()
    )


def feature_profile_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature's distribution by regime in the training set."""
    train_df, _ = load_train_test(spark, data_dir)
    return profile_by_regime(train_df, INPUTS)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and label in the training set."""
    train_df, _ = load_train_test(spark, data_dir)
    return compute_correlations(train_df, [*INPUTS, LABEL])


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift from the training distribution per test month."""
    train_df, test_df = load_train_test(spark, data_dir)
    return compute_monthly_drift(test_df, Scaler.fit(train_df, INPUTS))


def persistence_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classification report for predicting unchanged volatility, the baseline a trained model must beat."""
    labelled_df, edges = build_labelled_table(spark, data_dir, *INPUTS)
    test_df = select_usable_splits(labelled_df).filter(since(TEST_START))
    return class_report(
        test_df.withColumn("prediction", edges.nearest_regime(F.col("rv_20")))
    ).drop("hits")
