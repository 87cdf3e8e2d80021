"""Test that streaming results match batch results despite out-of-order data, duplicates and restarts."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_matches_sql
from volgauge import cli
from volgauge.incremental.bars import CleanBarTable
from volgauge.incremental.stored import PartitionLayout
from volgauge.plans import bars_sql, stages, upkeep_sql
from volgauge.sources import filesystem
from volgauge.sources.tables import table_path
from volgauge.streaming import streams
from volgauge.streaming.runner import Feed


class MicroBatchSource:
    """Write a table's rows in three random batches. The last batch duplicates some rows from the first."""

    def __init__(self, data_dir, name, folder):
        self.table = pq.read_table(table_path(data_dir, name))
        indices = np.random.default_rng(7).permutation(len(self.table))
        first, second, third = np.split(indices, [len(indices) // 2, len(indices) - 6])
        self.parts = [first, second, np.append(third, first[:3])]
        self.folder = Path(folder, name)
        self.folder.mkdir()
        self.feed = Feed(str(self.folder))

    def land_next(self):
        pq.write_table(
            self.table.take(self.parts.pop(0)),
            self.folder / f"{len(self.parts)}.parquet",
        )


@pytest.fixture
def deliveries(small_data, tmp_path):
    return lambda name: MicroBatchSource(small_data, name, tmp_path)


@pytest.fixture
def folder(tmp_path):
    return f"{tmp_path}/stream"


@pytest.fixture
def run_with_a_stop(monkeypatch, folder):
    """Restart a stream for each batch, failing the second batch once just before it commits the given table."""
    original_publish = filesystem.publish_json

    def run(create_stream, failing_table, *sources):
        def publish_or_fail(spark, path, document):
            if path.startswith(f"{folder}/{failing_table}/"):
                raise InterruptedError("stopped for the test")
            original_publish(spark, path, document)

        for batch_index in range(3):
            for source in sources:
                source.land_next()
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="InterruptedError"
                ):
                    patch.setattr(filesystem, "publish_json", publish_or_fail)
                    create_stream().catch_up()
            result_df = create_stream().catch_up()
        return result_df

    return run


def test_vendor_stream_matches_batch(
    spark, medium_data, tmp_path, folder, run_with_a_stop
):
    source = MicroBatchSource(medium_data, "vendor_records", tmp_path)
    requests_path = table_path(medium_data, "fetch_requests")
    bars_df = run_with_a_stop(
        lambda: streams.vendor_stream(spark, source.feed, requests_path, folder),
        "bars",
        source,
    )
    assert_matches_sql(bars_df, bars_sql.VENDOR_BARS, medium_data)
    quarantine_sql = f"SELECT record_id FROM vendor_records ANTI JOIN ({bars_sql.VENDOR_BARS}) USING (record_id)"
    assert_matches_sql(
        spark.read.parquet(f"{folder}/quarantine").select("record_id"),
        quarantine_sql,
        medium_data,
    )


def test_clean_bar_stream_matches_batch(
    spark, small_data, deliveries, folder, run_with_a_stop
):
    source = deliveries("raw_bars")
    bars_df = run_with_a_stop(
        lambda: streams.clean_bar_stream(spark, source.feed, folder), "bars", source
    )
    assert_matches_sql(bars_df, upkeep_sql.CLEAN_BARS_WITH_ARRIVAL, small_data)


def test_context_stream_matches_batch(
    spark, small_data, deliveries, folder, run_with_a_stop
):
    assets = deliveries("hourly_bars")
    index = deliveries("hourly_index_bars")
    feeds = assets.feed, index.feed
    merged_df = run_with_a_stop(
        lambda: streams.context_stream(spark, *feeds, folder), "merged", assets, index
    )
    closes_df = merged_df.drop("open", "high", "low", "volume", "row_id")
    assert_matches_sql(closes_df, upkeep_sql.HOURLY_CLOSES_WITH_CONTEXT, small_data)


@pytest.mark.parametrize("order", [1, -1], ids=["assets_first", "index_first"])
def test_context_join_is_independent_of_arrival_order(
    spark, small_data, deliveries, folder, order
):
    sources = [deliveries("hourly_bars"), deliveries("hourly_index_bars")]
    for source in sources[::order]:
        while source.parts:
            source.land_next()
        merged_df = streams.context_stream(
            spark, *(src.feed for src in sources), folder, PartitionLayout("month", 2)
        ).catch_up()
    closes_df = merged_df.drop("open", "high", "low", "volume", "row_id")
    assert_matches_sql(closes_df, upkeep_sql.HOURLY_CLOSES_WITH_CONTEXT, small_data)


def test_trade_bar_stream_matches_batch(
    spark, small_data, deliveries, folder, run_with_a_stop
):
    source = deliveries("trade_ticks")
    bars_df = run_with_a_stop(
        lambda: streams.trade_bar_stream(spark, source.feed, folder), "bars", source
    )
    assert_matches_sql(bars_df, upkeep_sql.TIMELY_FIVE_MINUTE_BARS, small_data)
    late_trades_sql = f"SELECT tick_id FROM ({bars_sql.USABLE_TRADES}) WHERE reported_at > ts + INTERVAL 10 MINUTE"
    late_trades_table = streams.trade_bar_stream(
        spark, source.feed, folder
    ).target.late_trades
    assert_matches_sql(
        late_trades_table.read().select("tick_id"), late_trades_sql, small_data
    )


def test_latest_feature_stream_matches_batch(
    spark, small_data, deliveries, folder, run_with_a_stop
):
    source = deliveries("hourly_bars")
    latest_df = run_with_a_stop(
        lambda: streams.latest_feature_stream(spark, source.feed, folder),
        "latest",
        source,
    )
    assert_matches_sql(latest_df, upkeep_sql.LATEST_HOURLY_FEATURES, small_data)


def test_label_stream_matches_batch(
    spark, small_data, deliveries, folder, run_with_a_stop
):
    source = deliveries("raw_bars")
    labels_df = run_with_a_stop(
        lambda: streams.label_stream(spark, source.feed, folder), "labels", source
    )
    assert_matches_sql(labels_df, upkeep_sql.MATURED_LABELS, small_data)


def test_alert_stream_matches_batch(
    spark, small_data, deliveries, tmp_path, folder, run_with_a_stop
):
    source = deliveries("raw_bars")
    edges_path = f"{tmp_path}/edges.json"
    stages.build_labelled_table(spark, small_data)[1].save(spark, edges_path)
    alerts_df = run_with_a_stop(
        lambda: streams.alert_stream(spark, source.feed, edges_path, folder),
        "alerts",
        source,
    )
    assert_matches_sql(alerts_df, upkeep_sql.REGIME_ALERTS, small_data)


def test_monitor_stream_matches_batch(
    spark, small_data, deliveries, folder, run_with_a_stop
):
    source = deliveries("model_scores")
    metrics_df = run_with_a_stop(
        lambda: streams.monitor_stream(spark, source.feed, folder), "metrics", source
    )
    assert_matches_sql(metrics_df, upkeep_sql.WEEKLY_MODEL_METRICS, small_data)


def test_backlog_is_split_into_micro_batches(spark, small_data, deliveries, folder):
    source = deliveries("raw_bars")
    while source.parts:
        source.land_next()
    stream = streams.clean_bar_stream(
        spark, Feed(source.feed.path, max_bytes_per_batch=1), folder
    )
    query = stream.start()
    query.awaitTermination()
    assert query.lastProgress.batchId == 2
    assert_matches_sql(
        stream.target.read(), upkeep_sql.CLEAN_BARS_WITH_ARRIVAL, small_data
    )


def test_stream_runs_from_cli(spark, small_data, folder):
    cli.main(
        [
            "stream-bars",
            "--downloads",
            table_path(small_data, "raw_bars"),
            "--folder",
            folder,
        ]
    )
    assert_matches_sql(
        CleanBarTable(spark, f"{folder}/bars").read(),
        upkeep_sql.CLEAN_BARS_WITH_ARRIVAL,
        small_data,
    )
