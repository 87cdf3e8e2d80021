"""Intraday bars built incrementally from a trade feed with replayed and late-arriving trades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volgauge.incremental.stored import BY_DAY, BY_MONTH, PartitionLayout, StoredTable
from volgauge.operators.trades import (
    EXCHANGE_ZONE,
    aggregate_trades_to_bars,
    clean_trades,
    with_bar_date,
)
from volgauge.schema import BAR_KEY, require_columns
from volgauge.session import run_concurrently


class TradeBarTable:
    """Aggregates trades reported within ``grace_minutes`` into bars of ``minutes``; the rest go to ``late_trades``.

    Duplicates can arrive arbitrarily late, so no watermark could bound a streaming state store. Accepted trades
    are persisted in a table instead, and each incoming trade is deduplicated against its own period only.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        minutes: int = 5,
        grace_minutes: int = 10,
        zone: str = EXCHANGE_ZONE,
        layout: PartitionLayout = BY_DAY,
    ) -> None:
        self.minutes = minutes
        self.grace_minutes = grace_minutes
        self.zone = zone
        self.trades = StoredTable(spark, f"{folder}/trades", layout)
        self.late_trades = StoredTable(spark, f"{folder}/late_trades", BY_MONTH)
        self.table = StoredTable(spark, f"{folder}/bars", layout)

    def merge(self, ticks: DataFrame) -> None:
        """Append new trades and rebuild the affected bars. The merge is idempotent."""
        require_columns(ticks, ["ts", "reported_at"])
        is_late = (
            F.unix_micros("reported_at")
            > F.unix_micros("ts") + self.grace_minutes * 60_000_000
        )
        on_time_trades, late_trades = (
            with_bar_date(
                clean_trades(ticks.filter(condition)), self.minutes, zone=self.zone
            )
            for condition in (~is_late, is_late)
        )
        run_concurrently(
            self.table.spark,
            [
                lambda: self.trades.append_new(on_time_trades, ["tick_id"]),
                lambda: self.late_trades.append_new(late_trades, ["tick_id"]),
            ],
        )
        if not self.table.exists():
            self.table.replace(aggregate_trades_to_bars(self.trades.read()))
            return
        affected_keys = on_time_trades.select(*BAR_KEY).distinct()
        partitions = self.table.partitions_of(affected_keys)
        recomputed = aggregate_trades_to_bars(
            self.trades.read(partitions).join(affected_keys, list(BAR_KEY), "semi")
        )
        self.table.revise(
            recomputed,
            self.table.read(partitions).join(affected_keys, list(BAR_KEY), "semi"),
            BAR_KEY,
        )

    def read(self) -> DataFrame:
        """Read the current bars, including those whose interval is still open."""
        return self.table.read()
