"""Evaluation queries over archived model runs and their scores."""

from pyspark.sql import DataFrame, SparkSession

from volgauge.evaluation import archive, bootstrap, classification
from volgauge.jobs.evaluate import document_runs
from volgauge.sources.scratch import scratch_folder
from volgauge.sources.tables import read_table, table_path


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def _read_scores_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _scores(spark, data_dir), read_table(spark, data_dir, "model_runs")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per run for every pair of actual and predicted regimes."""
    return classification.confusion_counts(_scores(spark, data_dir), ["run_id"])


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per run and regime."""
    return classification.class_report(_scores(spark, data_dir), ["run_id"]).drop(
        "predicted_rows", "hits"
    )


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy and its macro and support-weighted precision, recall and F1."""
    return classification.report_summary(_scores(spark, data_dir), ["run_id"])


def ticker_model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model performance with the majority-class baseline per run and ticker."""
    return classification.scorecard(_scores(spark, data_dir), ["run_id", "ticker"])


def macro_f1_standard_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute macro F1 and its bootstrap standard error per run, to assess whether differences are significant."""
    return bootstrap.macro_f1_standard_error(_scores(spark, data_dir), ["run_id"])


def binary_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each binary classification run."""
    return archive.binary_auc(*_read_scores_and_runs(spark, data_dir))


def one_vs_rest_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact one-vs-rest AUC per regime and its macro average for runs with three or more classes."""
    return archive.one_vs_rest_auc(*_read_scores_and_runs(spark, data_dir))


def approx_monthly_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate AUC per run, month and regime from sketches of the scores."""
    return archive.approximate_monthly_auc(*_read_scores_and_runs(spark, data_dir))


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed frequencies per run and regime."""
    return archive.compute_calibration(*_read_scores_and_runs(spark, data_dir))


def model_pair_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pairs of runs on only the ticker-days that both scored."""
    return archive.compare_run_pairs(*_read_scores_and_runs(spark, data_dir))


def metrics_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's evaluation metrics as a JSON document and read them back."""
    scores_path = table_path(data_dir, "model_scores")
    runs_path = table_path(data_dir, "model_runs")
    return document_runs(
        spark, scores_path, runs_path, f"{scratch_folder(spark)}/documents"
    ).table.drop("classification_report")
