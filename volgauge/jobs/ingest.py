"""Jobs that ingest vendor data formats into bar tables."""

from pyspark.sql import DataFrame, SparkSession

from volgauge.analysis.summary import summarise_with_preview
from volgauge.jobs.clean import clean_bar_table, write_bar_table
from volgauge.jobs.result import JobResult, as_records, finish_job
from volgauge.operators.cleaning import clean_bars
from volgauge.operators.normalise import normalise_quotes
from volgauge.schema import BAR_KEY, RECORD_ID_COLUMN
from volgauge.sources.parquet import read_parquet, with_file_order, write_table
from volgauge.sources.scratch import cached
from volgauge.sources.tables import VENDOR_RECORDS_SCHEMA
from volgauge.sources.vendor import extract_bars, parse_records, get_rejected_records


def ingest_vendor_records(
    spark: SparkSession,
    records_path: str,
    requests_path: str,
    output_path: str,
    quarantine_path: str,
) -> JobResult:
    """Parse vendor JSON responses into bars and quarantine records that yield none, with a rejection reason."""
    records = spark.read.schema(VENDOR_RECORDS_SCHEMA).parquet(records_path)
    requests = read_parquet(spark, requests_path)
    with cached(parse_records(records)) as parsed:
        bars = write_table(extract_bars(parsed, requests), output_path, BAR_KEY)
        quarantined = write_table(
            get_rejected_records(parsed, requests), quarantine_path
        )
    [summary] = as_records(summarise_with_preview(bars))
    return finish_job(
        output_path,
        bars,
        **summary,
        quarantined=dict(quarantined.groupBy("reason").count().collect()),
    )


def load_vendor_records(
    spark: SparkSession, records_path: str, requests_path: str, output_folder: str
) -> JobResult:
    """Ingest vendor responses and clean the bars, keeping the latest record for each bar.

    Writes the ``ingested``, ``quarantine`` and ``clean`` tables under ``output_folder``.
    """
    raw_path, quarantine_path, clean_path = (
        f"{output_folder}/{name}" for name in ("ingested", "quarantine", "clean")
    )
    ingestion = ingest_vendor_records(
        spark, records_path, requests_path, raw_path, quarantine_path
    )
    cleaning = clean_bar_table(
        spark, raw_path, clean_path, carried=[RECORD_ID_COLUMN, "fetch_id"]
    )
    return finish_job(
        output_folder,
        cleaning.table,
        **cleaning.report,
        quarantined=ingestion.report["quarantined"],
    )


def ingest_quote_table(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    symbol: str | None = None,
    zone: str | None = None,
) -> JobResult:
    """Normalise wide, long or flat Parquet files with vendor column names into bars, preserving arrival order."""
    return write_bar_table(_read_quotes(spark, input_path, symbol, zone), output_path)


def load_quote_table(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    symbol: str | None = None,
    zone: str | None = None,
) -> JobResult:
    """Load a folder of downloads as clean bars. Timestamp formats, fields and symbols may vary between files."""
    return write_bar_table(
        clean_bars(_read_quotes(spark, input_path, symbol, zone)), output_path
    )


def _read_quotes(
    spark: SparkSession, path: str, symbol: str | None, zone: str | None
) -> DataFrame:
    return read_parquet(
        spark,
        path,
        zone=zone,
        prepare=lambda df: normalise_quotes(with_file_order(df), symbol),
    )
