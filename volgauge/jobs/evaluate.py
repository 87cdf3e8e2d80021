"""Evaluation reports for archived model runs, stored as JSON documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volgauge.evaluation.archive import build_run_documents
from volgauge.jobs.result import JobResult, finish_job
from volgauge.sources.filesystem import create_overwrite_writer
from volgauge.sources.parquet import read_parquet

DOCUMENT_SCHEMA = (
    "run_id long, model string, test_size long, accuracy double, f1_macro double, roc_auc double, "
    "classes array<string>, confusion_matrix array<array<long>>, classification_report map<string,variant>"
)


def read_run_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the evaluation documents in ``folder``, one row per document."""
    return (
        spark.read.schema(DOCUMENT_SCHEMA)
        .option("mode", "FAILFAST")
        .json(folder)
        .drop("run")
    )


def document_runs(
    spark: SparkSession, scores_path: str, runs_path: str, output_folder: str
) -> JobResult:
    """Write each archived run's evaluation metrics as a nested JSON document, partitioned by run."""
    scores = read_parquet(
        spark, scores_path, ["run_id", "regime", "prediction", "probability"]
    )
    runs = read_parquet(spark, runs_path, ["run_id", "model", "class_count"])
    writer = create_overwrite_writer(
        build_run_documents(scores, runs).withColumn("run", F.col("run_id")),
        output_folder,
    )
    writer.partitionBy("run").options(encoding="UTF-8", ignoreNullFields=False).json(
        output_folder
    )
    documents = read_run_documents(spark, output_folder)
    return finish_job(output_folder, documents, document_count=documents.count())
