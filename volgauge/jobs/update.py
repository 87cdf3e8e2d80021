"""Merge a batch of downloads into stored tables. Jobs are idempotent and safe to rerun after an interruption."""

from pyspark.sql import SparkSession

from volgauge.incremental.bars import CleanBarTable
from volgauge.incremental.derived import feature_table
from volgauge.incremental.stored import BY_MONTH, PartitionLayout
from volgauge.jobs.result import JobResult, finish_job
from volgauge.settings import DEFAULT_FEATURES, FeatureSettings
from volgauge.sources.parquet import read_parquet


def update_clean_table(
    spark: SparkSession,
    downloads_path: str,
    table_path: str,
    layout: PartitionLayout = BY_MONTH,
    zone: str | None = None,
) -> JobResult:
    """Apply upserts and deletes to the clean bar table, creating it on the first batch."""
    table = CleanBarTable(spark, table_path, layout)
    downloads = read_parquet(spark, downloads_path, zone=zone)
    table.merge(downloads)
    return finish_job(table_path, table.read(), merged_rows=downloads.count())


def update_feature_table(
    spark: SparkSession,
    downloads_path: str,
    folder: str,
    layout: PartitionLayout = BY_MONTH,
    settings: FeatureSettings = DEFAULT_FEATURES,
    zone: str | None = None,
) -> JobResult:
    """Recompute features affected by inserted, updated or deleted bars and backfill newly available labels."""
    table = feature_table(
        CleanBarTable(spark, f"{folder}/bars", layout), f"{folder}/features", settings
    )
    downloads = read_parquet(spark, downloads_path, zone=zone)
    table.merge(downloads)
    return finish_job(folder, table.read(), merged_rows=downloads.count())
