"""Jobs that export downloaded bars by request, by symbol or resampled to longer intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volgauge.analysis.summary import summarise_bars, summarise_with_preview
from volgauge.functions.stamps import TimestampLike
from volgauge.jobs.result import JobResult, as_records, finish_job
from volgauge.operators.cleaning import clean_bars
from volgauge.operators.resample import resample_bars
from volgauge.operators.selection import (
    REQUEST_COLUMNS,
    select_requested_bars,
    select_bars,
)
from volgauge.schema import BAR_KEY
from volgauge.sources.by_symbol import read_by_symbol, write_by_symbol
from volgauge.sources.parquet import (
    read_downloads,
    read_parquet,
    write_bars,
    write_table,
)
from volgauge.sources.scratch import materialize, scratch_scope


def extract_bars(
    spark: SparkSession,
    bars_path: str,
    output_path: str,
    tickers: Sequence[str],
    start: TimestampLike,
    end: TimestampLike | None = None,
    period: str | None = None,
    adjusted: bool = False,
    zone: str | None = None,
) -> JobResult:
    """Write clean bars for the given tickers and dates, optionally adjusted and resampled to a calendar period."""
    selected_bars = select_bars(
        clean_bars(read_downloads(spark, bars_path, zone)),
        tickers,
        start,
        end,
        adjusted,
    )
    bars = write_bars(
        resample_bars(selected_bars, period) if period else selected_bars, output_path
    )
    [summary] = as_records(summarise_with_preview(bars))
    return finish_job(output_path, bars, **summary)


def answer_fetch_requests(
    spark: SparkSession,
    bars_path: str,
    requests_path: str,
    output_path: str,
    report_path: str,
    interval: str = "1d",
    zone: str | None = None,
) -> JobResult:
    """Serve all fetch requests for one bar interval from downloaded bars and write a per-request summary report.

    Responses are range-partitioned and sorted by request, so readers can skip data using Parquet statistics.
    """
    requests = read_parquet(spark, requests_path, [*REQUEST_COLUMNS, "bar_interval"])
    requests = requests.filter(F.col("bar_interval") == interval)
    order = ["fetch_id", *BAR_KEY]
    with scratch_scope(spark):
        bars = materialize(clean_bars(read_downloads(spark, bars_path, zone)))
        responses = write_table(
            select_requested_bars(bars, requests).repartitionByRange(*order),
            output_path,
            order,
        )
    summaries = requests.select("fetch_id").join(
        summarise_bars(responses, ["fetch_id"]), "fetch_id", "left"
    )
    write_table(
        summaries.fillna(0, ["row_count", "ticker_count"]),
        report_path,
        order=["fetch_id"],
    )
    return finish_job(
        output_path,
        responses,
        row_count=responses.count(),
        requests_reported_in=report_path,
    )


def read_fetch_response(
    spark: SparkSession, responses_path: str, fetch_id: int
) -> DataFrame:
    """Read the stored response for one fetch request."""
    return read_parquet(spark, responses_path).filter(F.col("fetch_id") == fetch_id)


def publish_by_symbol(
    spark: SparkSession, bars_path: str, output_path: str, zone: str | None = None
) -> JobResult:
    """Clean downloaded bars and write them partitioned by path-safe symbol."""
    write_by_symbol(clean_bars(read_downloads(spark, bars_path, zone)), output_path)
    published = read_by_symbol(spark, output_path)
    return finish_job(output_path, published, row_count=published.count())
