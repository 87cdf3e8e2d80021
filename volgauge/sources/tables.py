"""Access to the tables in a market data directory, and explicit schemas for those ingested as feeds."""

from pyspark.sql import DataFrame, SparkSession

from volgauge.sources.parquet import read_parquet

DAILY_BARS_SCHEMA = (
    "row_id long, date timestamp_ntz, ticker string, "
    "open double, high double, low double, close double, adj_close double, volume double"
)
HOURLY_BARS_SCHEMA = "row_id long, date string, ticker string, open double, high double, low double, close double, volume long"
TRADE_TICKS_SCHEMA = "tick_id long, ticker string, ts timestamp, price double, volume long, reported_at timestamp"
VENDOR_RECORDS_SCHEMA = "record_id long, fetch_id long, payload string"
MODEL_SCORES_SCHEMA = (
    "score_id long, run_id long, ticker string, date timestamp_ntz, "
    "regime int, prediction int, probability array<double>"
)


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir`` without cleaning it."""
    return read_parquet(spark, table_path(data_dir, name))
