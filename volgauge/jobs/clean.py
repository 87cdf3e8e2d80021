"""Batch jobs that clean downloaded bars and quarantine rejected rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from volgauge.analysis.summary import summarise_with_preview, with_summary_record
from volgauge.jobs.result import JobResult, as_records, finish_job
from volgauge.operators.cleaning import (
    clean_bars,
    rejected_bars,
    find_unparseable_timestamps,
    with_parsed_timestamps,
)
from volgauge.sources.parquet import read_downloads, write_bars, write_table


def write_bar_table(bars: DataFrame, output_path: str, **metrics: int) -> JobResult:
    """Overwrite the table at ``output_path`` and report its row count, date range and a preview of its tickers."""
    written_bars = write_bars(bars, output_path)
    [summary] = as_records(with_summary_record(summarise_with_preview(written_bars)))
    return finish_job(output_path, written_bars, **summary, **metrics)


def clean_bar_table(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    keep_arrival: bool = False,
    zone: str | None = None,
    carried: Sequence[str] = (),
) -> JobResult:
    """Trim tickers, deduplicate to the latest version of each bar, then drop invalid bars.

    Set ``keep_arrival`` for index bars: arrival order breaks ties between index symbols on the same date. Columns
    outside the bar schema are dropped unless listed in ``carried``.
    """
    return write_bar_table(
        clean_bars(read_downloads(spark, input_path, zone), keep_arrival, carried),
        output_path,
    )


def clean_intraday_table(
    spark: SparkSession, input_path: str, output_path: str, quarantine_path: str
) -> JobResult:
    """Clean bars with string timestamps and quarantine rows whose timestamp cannot be parsed."""
    downloads = read_downloads(spark, input_path)
    quarantined = write_table(find_unparseable_timestamps(downloads), quarantine_path)
    return write_bar_table(
        clean_bars(with_parsed_timestamps(downloads)),
        output_path,
        unreadable_stamps=quarantined.count(),
    )


def quarantine_rejected_bars(
    spark: SparkSession, input_path: str, quarantine_path: str, zone: str | None = None
) -> JobResult:
    """Write every row dropped by cleaning, with its original values and the rejection reason."""
    rejected = write_table(
        rejected_bars(read_downloads(spark, input_path, zone)), quarantine_path
    )
    return finish_job(
        quarantine_path,
        rejected,
        rows_per_reason=dict(rejected.groupBy("reason").count().collect()),
    )
