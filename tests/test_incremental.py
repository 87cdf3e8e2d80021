import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.support import (
    assert_rows,
    bar,
    day,
    make_downloads_df,
    physical_plan,
    collect_sorted_rows,
)
from volgauge.incremental.bars import CleanBarTable, diff_snapshots
from volgauge.incremental.derived import LatestFeatureTable, feature_table
from volgauge.incremental.stored import PartitionLayout, StoredTable
from volgauge.jobs.update import update_clean_table, update_feature_table
from volgauge.operators.cleaning import clean_bars
from volgauge.operators.features import add_features
from volgauge.schema import BAR_KEY
from volgauge.settings import FeatureSettings

SHORT_WINDOW_SETTINGS = FeatureSettings(
    return_windows=(4,), volume_windows=(2,), horizon=3
)


@pytest.fixture
def bars(spark, tmp_path):
    return CleanBarTable(spark, f"{tmp_path}/bars")


def recompute_features(spark, rows):
    return collect_sorted_rows(
        add_features(clean_bars(make_downloads_df(spark, rows)), SHORT_WINDOW_SETTINGS),
        "date",
        "ticker",
        *SHORT_WINDOW_SETTINGS.columns,
    )


def test_merge_inserts_updates_and_deletes(spark, bars):
    bars.merge(make_downloads_df(spark, [bar(10 + i, day(i)) for i in (1, 2, 3, 4)]))
    before_df = bars.read()
    updates = [
        bar(21, day(1), close=11.0),
        bar(22, day(2), close=0.0),
        bar(23, day(3)),
        bar(4, day(4), close=5.0),
    ]
    for _ in range(2):
        bars.merge(make_downloads_df(spark, [*updates, bar(25, day(5))]))
        assert collect_sorted_rows(
            diff_snapshots(before_df, bars.read()), "date", "close", "change"
        ) == [
            (day(1), 11.0, "updated"),
            (day(2), None, "deleted"),
            (day(3), 10.0, "unchanged"),
            (day(4), 10.0, "unchanged"),
            (day(5), 10.0, "inserted"),
        ]


@pytest.mark.parametrize("follower", [feature_table, LatestFeatureTable])
def test_merge_writes_only_changed_data(spark, bars, tmp_path, follower):
    def merge_and_get_new_files(batch):
        existing_files = set(tmp_path.rglob("*.parquet"))
        table.merge(make_downloads_df(spark, batch))
        return set(tmp_path.rglob("*.parquet")) - existing_files

    table = follower(bars, f"{tmp_path}/derived", SHORT_WINDOW_SETTINGS)
    history = [bar(i, day(i // 4), f"T{i % 4}", 10.0 + i % 7) for i in range(240)]
    merge_and_get_new_files(history[:200])
    merge_and_get_new_files(history)
    active_files = set(bars.read().inputFiles() + table.read().inputFiles())
    assert not merge_and_get_new_files(history)
    (row_id_update_file,) = merge_and_get_new_files([(500, *history[-1][1:])])
    assert row_id_update_file.is_relative_to(tmp_path / "bars")
    correction_files = merge_and_get_new_files([bar(501, day(58), "T1", close=0.0)])
    assert {
        ticker
        for file in correction_files
        for ticker in pq.read_table(file)["ticker"].to_pylist()
    } == {"T1"}
    assert active_files < set(bars.read().inputFiles() + table.read().inputFiles())
    assert bars.read().count() == 239


def test_merge_fails_on_missing_row_id(spark, bars):
    with pytest.raises(PySparkException, match="neither a row_id nor a record_id"):
        bars.merge(make_downloads_df(spark, [bar(1, day(1)), bar(None, day(2))]))
    assert not bars.versions.exists()


def test_stale_update_does_not_restore_deleted_bar(spark, tmp_path):
    for row in (bar(2, day(1), close=0.0), bar(1, day(1))):
        make_downloads_df(spark, [row]).write.mode("overwrite").parquet(
            f"{tmp_path}/delivery"
        )
        assert update_clean_table(
            spark, f"{tmp_path}/delivery", f"{tmp_path}/bars"
        ).table.isEmpty()


@pytest.mark.parametrize(("seed", "shards"), [(1, 1), (2, 5)])
def test_incremental_refresh_matches_full_recompute_on_sparse_histories(
    spark, tmp_path, seed, shards
):
    rng = random.Random(seed)
    keys = [
        (day(day_number), ticker)
        for ticker in ("AAA", "BBB")
        for day_number in rng.sample(range(700), 45)
    ]
    batches = [keys[:35] + keys[45:80], *(rng.sample(keys, 4) for _ in range(5))]
    ingested_rows = []
    for batch_id, batch in enumerate(batches):
        closes = [0.0 if rng.random() < 0.3 else rng.uniform(5, 15) for _ in batch]
        rows = [bar(100 * batch_id + i, *key, closes[i]) for i, key in enumerate(batch)]
        make_downloads_df(spark, rows).write.parquet(f"{tmp_path}/{batch_id}")
        ingested_rows += rows
        result = update_feature_table(
            spark,
            f"{tmp_path}/{batch_id}",
            f"{tmp_path}/store",
            PartitionLayout(shards=shards),
            SHORT_WINDOW_SETTINGS,
        )
        assert_rows(result.table, recompute_features(spark, ingested_rows))


def test_refresh_skips_unaffected_partitions_and_recovers_from_interruption(
    spark, bars, tmp_path
):
    history = [bar(i, day(i), close=10.0 + i % 7) for i in range(1, 120)]
    correction = [bar(200, day(61), close=50.0)]
    features = feature_table(bars, f"{tmp_path}/features", SHORT_WINDOW_SETTINGS)
    features.merge(make_downloads_df(spark, history))
    unaffected_files = set(
        features.table.read(["2024-01-01_0", "2024-04-01_0"]).inputFiles()
    )

    # Simulate a merge interrupted after writing the bars but before refreshing the features.
    bars.merge(make_downloads_df(spark, correction))
    features.merge(make_downloads_df(spark, correction))
    assert_rows(features.read(), recompute_features(spark, history + correction))
    assert unaffected_files < set(features.read().inputFiles())


def test_refresh_reads_patched_bars_twice_and_evaluates_windows_once(
    spark, bars, tmp_path, monkeypatch
):
    history = [bar(i, day(i), close=10.0 + i % 7) for i in range(1, 120)]
    history += [bar(150, day(61), "GONE"), bar(151, day(61), "STILL")]
    updates = [
        bar(200, day(61), close=50.0),
        bar(201, day(61), "GONE", close=None),
        bar(202, day(130)),
    ] * 2
    updates += [bar(203, None), bar(204, day(61), None)]
    features = feature_table(bars, f"{tmp_path}/features", SHORT_WINDOW_SETTINGS)
    features.merge(make_downloads_df(spark, history))

    df_class, written_dfs = type(bars.read()), []
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: written_dfs.append(df) or original_write(df)),
    )
    features.merge(make_downloads_df(spark, updates))
    monkeypatch.undo()

    slice_counts_df = StoredTable(
        spark, f"{tmp_path}/features/slices", time_column="period_start"
    ).read()
    assert collect_sorted_rows(slice_counts_df, "ticker", "count") == [
        *(("AAA", count) for count in (1, 28, 29, 31, 31)),
        ("STILL", 1),
    ]
    assert_rows(features.read(), recompute_features(spark, history + updates))
    (latest_file,) = bars.read(["2024-05-01_0"]).inputFiles()
    _changed_keys_df, *downstream_dfs = (
        df for df in written_dfs if latest_file in df.inputFiles()
    )
    assert len(downstream_dfs) == 2
    window_expr_count = physical_plan(features.derive(bars.read())).count("var_pop(")
    assert (
        sum(physical_plan(df).count("var_pop(") for df in written_dfs)
        == window_expr_count
        > 0
    )


@pytest.mark.parametrize("most_folders", [1, 32])
def test_detects_changes_in_patches_and_compacted_partitions(
    spark, bars, tmp_path, most_folders
):
    bars.merge(make_downloads_df(spark, [bar(i, day(i)) for i in (1, 2, 3)]))
    downstream_table = StoredTable(spark, f"{tmp_path}/follower")
    downstream_table.replace(bars.read(), source=bars.versions)
    updates = [
        bar(11, day(1)),
        bar(12, day(2), close=None),
        bar(14, day(4)),
        bar(15, day(40)),
        bar(16, day(1), None),
    ]
    bars.versions.merge_last(
        make_downloads_df(spark, updates), BAR_KEY, "row_id", most_folders
    )
    assert collect_sorted_rows(bars.changes_for(downstream_table)) == [
        ("AAA", day(i)) for i in (2, 4, 40)
    ]


def test_latest_features_fall_back_when_bars_are_deleted(spark, bars, tmp_path):
    latest = LatestFeatureTable(bars, f"{tmp_path}/latest", SHORT_WINDOW_SETTINGS)
    latest.merge(
        make_downloads_df(
            spark,
            [bar(1, day(1)), bar(2, day(50)), bar(3, day(400)), bar(4, day(1), "BBB")],
        )
    )
    latest.merge(
        make_downloads_df(
            spark, [bar(5, day(400), close=0.0), bar(6, day(1), "BBB", close=0.0)]
        )
    )
    assert collect_sorted_rows(
        latest.read(), "ticker", "date", "bar_count", "log_return"
    ) == [("AAA", day(50), 2, 0.0)]
