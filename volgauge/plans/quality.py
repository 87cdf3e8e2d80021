"""Data quality queries that check the completeness and consistency of ingested data."""

from pyspark.sql import DataFrame, SparkSession

from volgauge.analysis import quality
from volgauge.analysis.summary import summarise_with_preview, union_named_tables
from volgauge.jobs.clean import quarantine_rejected_bars
from volgauge.operators.cleaning import clean_bars
from volgauge.operators.context import attach_context
from volgauge.plans.stages import load_daily_bars, load_daily_context, hourly_bars
from volgauge.sources import vendor
from volgauge.sources.scratch import materialize, scratch_folder
from volgauge.sources.tables import read_table, table_path


def check_download_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the required bar columns missing from each download's vendor responses."""
    records_df = read_table(spark, data_dir, "vendor_records")
    return vendor.check_download_columns(
        records_df, read_table(spark, data_dir, "fetch_requests")
    )


def download_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile requested and delivered tickers for each download."""
    requests_df = read_table(spark, data_dir, "fetch_requests")
    parsed_df = materialize(
        vendor.parse_records(read_table(spark, data_dir, "vendor_records"))
    )
    ingested_df = vendor.extract_bars(parsed_df, requests_df)
    downloads_df = read_table(spark, data_dir, "raw_bars").unionByName(
        ingested_df, allowMissingColumns=True
    )
    return quality.reconcile_downloads(requests_df, downloads_df)


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the row count, date range and tickers of asset and index bars, before and after cleaning."""
    assets_df = read_table(spark, data_dir, "raw_bars")
    index_df = read_table(spark, data_dir, "index_bars")
    panels = {
        "raw_assets": assets_df,
        "raw_index": index_df,
        "clean_assets": clean_bars(assets_df),
        "clean_index": clean_bars(index_df),
    }
    return union_named_tables(
        {name: summarise_with_preview(df) for name, df in panels.items()}, "panel"
    )


def rejected_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw daily bars dropped during cleaning, with their rejection reasons."""
    result = quarantine_rejected_bars(
        spark, table_path(data_dir, "raw_bars"), f"{scratch_folder(spark)}/quarantine"
    )
    return result.table.select("row_id", "fetch_id", "reason")


def restated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily bars that the vendor restated between downloads."""
    return quality.find_restated_bars(read_table(spark, data_dir, "raw_bars"))


def approx_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ticker and bar counts per load month to measure duplication."""
    return quality.summarise_monthly_loads(read_table(spark, data_dir, "raw_bars"))


def context_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the asset bars per month that are missing the index context required for labelling."""
    return quality.compute_context_coverage(
        attach_context(
            load_daily_bars(spark, data_dir), load_daily_context(spark, data_dir)
        )
    )


def ticker_history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each ticker's history length, stale periods and row count after warm-up."""
    return quality.profile_ticker_history(load_daily_bars(spark, data_dir))


def price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect jumps in cleaned daily closes and classify them as bad quotes, rebounds, splits or unexplained."""
    return quality.detect_price_jumps(load_daily_bars(spark, data_dir))


def missing_session_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each ticker's trading sessions, which row-based windows silently span."""
    return quality.find_session_gaps(
        load_daily_bars(spark, data_dir), load_daily_context(spark, data_dir)
    )


def hourly_daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly bars by day and reconcile them with the vendor's daily bars."""
    return quality.reconcile_with_daily(
        hourly_bars(spark, data_dir), load_daily_bars(spark, data_dir)
    )
