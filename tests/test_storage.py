import datetime as dt
import os
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import NAN, bar, day, make_downloads_df, collect_sorted_rows
from volgauge.incremental.stored import BY_WEEK, StoredTable
from volgauge.operators.cleaning import clean_bars
from volgauge.session import session_setting
from volgauge.sources import filesystem
from volgauge.sources.by_symbol import read_by_symbol, write_by_symbol
from volgauge.sources.footers import MAX_DRIVER_FILES
from volgauge.sources.literals import create_local_dataframe
from volgauge.sources.parquet import (
    read_bar_folders,
    read_bars,
    read_downloads,
    write_bars,
    write_table,
)
from volgauge.sources.scratch import CHECKPOINT_SETTING, scratch_folder, scratch_scope

TIMESTAMP = dt.datetime(2024, 3, 10, 2, 30, 0, 123_456)


def write_file(path, date, **columns):
    defaults = dict.fromkeys(
        ["open", "high", "low", "close", "volume"], [1] * len(date)
    )
    pq.write_table(
        pa.table({"date": date, "ticker": ["AAA"] * len(date), **defaults, **columns}),
        path,
    )
    return str(path)


def test_reads_mixed_parquet_schemas_as_one_table(spark, tmp_path):
    tokyo_dates = [TIMESTAMP.replace(tzinfo=dt.timezone(dt.timedelta(hours=9)))]
    folders = {
        "nanos": write_file(
            tmp_path / "a", pa.array([TIMESTAMP], pa.timestamp("ns")), adj_close=[2.0]
        ),
        "text": write_file(
            tmp_path / "b", [f"{TIMESTAMP}-05:00"], adj_close=pa.nulls(1)
        ),
        "instant": write_file(tmp_path / "c", tokyo_dates, close=[NAN]),
        "zoned nanos": write_file(
            tmp_path / "d e", pa.array(tokyo_dates, pa.timestamp("ns", "Asia/Tokyo"))
        ),
    }
    assert collect_sorted_rows(
        read_bar_folders(spark, folders, zone="Asia/Tokyo"),
        "source",
        "date",
        "close",
        "adj_close",
    ) == [
        ("instant", TIMESTAMP, None, None),
        ("nanos", TIMESTAMP, 1.0, 2.0),
        ("text", TIMESTAMP, 1.0, None),
        ("zoned nanos", TIMESTAMP, 1.0, None),
    ]


@pytest.mark.parametrize(
    "plain_files", [1, MAX_DRIVER_FILES], ids=["few files", "many files"]
)
def test_reads_each_file_in_folder_with_its_own_schema(spark, tmp_path, plain_files):
    folder = tmp_path / "bars of 100%"
    folder.mkdir()
    for name, zone, unit in (
        ("a", "Asia/Tokyo", "ns"),
        ("b", "America/Phoenix", "us"),
        ("c", "+05:30", "us"),
    ):
        write_file(
            folder / name,
            pc.assume_timezone(pa.array([TIMESTAMP], pa.timestamp(unit)), zone),
        )
    write_file(folder / "d", [str(TIMESTAMP)], adj_close=[2.0])
    for i in range(plain_files):
        write_file(
            folder / f"e{i}", pa.array([TIMESTAMP], pa.timestamp("ns")), adj_close=[3]
        )
    expected = (
        [(TIMESTAMP, None)] * 3 + [(TIMESTAMP, 2.0)] + [(TIMESTAMP, 3.0)] * plain_files
    )
    assert (
        collect_sorted_rows(read_downloads(spark, str(folder)), "date", "adj_close")
        == expected
    )


def test_explicit_timezone_overrides_file_timezone(spark, tmp_path):
    path = write_file(tmp_path / "a", [TIMESTAMP.replace(tzinfo=dt.UTC)])
    assert collect_sorted_rows(read_bars(spark, path, zone="Asia/Tokyo"), "date") == [
        (TIMESTAMP + dt.timedelta(hours=9),)
    ]


def test_schema_mismatch_errors_include_file_names(spark, tmp_path):
    write_file(tmp_path / "first", [TIMESTAMP], row_id=[1])
    write_file(tmp_path / "second", [TIMESTAMP])
    with pytest.raises(
        ValueError, match="first has arrival numbers, but .*second has none"
    ):
        read_downloads(spark, str(tmp_path))
    pq.write_table(
        pq.read_table(tmp_path / "first").drop_columns("low"), tmp_path / "third"
    )
    with pytest.raises(ValueError, match="columns: low .*third"):
        read_bars(spark, str(tmp_path))


def test_fingerprint_detects_mtime_change_in_any_file(spark, tmp_path):
    files = [write_file(tmp_path / name, [TIMESTAMP]) for name in "abcd"]
    fingerprints = {filesystem.fingerprint(spark, str(tmp_path)) for _ in range(2)}
    for file in files:
        os.utime(file, (0, 1))
        fingerprints.add(filesystem.fingerprint(spark, str(tmp_path)))
    assert len(fingerprints) == 1 + len(files)


def test_write_bars_range_partitions_by_date(spark, tmp_path):
    bars_df = make_downloads_df(
        spark,
        [bar(0, day(day_num), ticker) for ticker in "ABC" for day_num in range(400)],
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        write_bars(bars_df.repartition("ticker"), str(tmp_path))
    dates_per_file = [
        pq.read_table(file)["date"].to_pylist() for file in tmp_path.glob("*.parquet")
    ]
    date_ranges = sorted((min(dates), max(dates)) for dates in dates_per_file)
    assert len(date_ranges) == 8 and all(
        prev[1] <= curr[0] for prev, curr in zip(date_ranges, date_ranges[1:])
    )


def test_rejects_file_missing_required_column(spark, tmp_path):
    make_downloads_df(spark, [bar(1, day(1))]).drop("low").write.parquet(
        f"{tmp_path}/bars"
    )
    with pytest.raises(ValueError, match="columns: low"):
        read_bars(spark, f"{tmp_path}/bars")


def test_deduplication_without_row_id_keeps_last_row_of_last_file(spark, tmp_path):
    write_file(tmp_path / "1.parquet", [TIMESTAMP], close=[1])
    write_file(tmp_path / "2.parquet", [TIMESTAMP] * 500, close=range(501, 1, -1))
    assert collect_sorted_rows(
        clean_bars(read_downloads(spark, str(tmp_path))), "close"
    ) == [(2.0,)]


def test_write_by_symbol_partitions_by_slug_and_removes_stale_partitions(
    spark, tmp_path
):
    path = f"{tmp_path}/bars"
    write_by_symbol(make_downloads_df(spark, [bar(1, day(1), "OLD")]), path)
    slugs = {
        "A/B": "A_B",
        "^A_B": "A_B",
        "^": "",
        "007": "007",
        "Ö=%*": "Ö=%*",
        "..": "..",
        "Ö" * 200: "Ö" * 200,
    }
    write_by_symbol(
        make_downloads_df(spark, [bar(1, day(1), ticker) for ticker in slugs]), path
    )

    assert (
        dict(collect_sorted_rows(read_by_symbol(spark, path), "ticker", "slug"))
        == slugs
    )
    for slug in set(slugs.values()):
        slug_df = read_by_symbol(spark, path, slug)
        assert {row.ticker for row in slug_df.collect()} == {
            ticker for ticker in slugs if slugs[ticker] == slug
        }
        assert len({file.rpartition("/")[0] for file in slug_df.inputFiles()}) == 1


@pytest.mark.parametrize("tickers", [[], ["7", "007"]], ids=["empty", "numeric"])
def test_slugs_are_always_read_as_strings(spark, tmp_path, tickers):
    write_by_symbol(
        make_downloads_df(spark, [bar(1, day(1), ticker) for ticker in tickers]),
        f"{tmp_path}/bars",
    )
    assert [
        row.ticker for row in read_by_symbol(spark, f"{tmp_path}/bars", "7").collect()
    ] == tickers[:1]


def test_scratch_folders_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_dir = scratch_folder(spark)
    with scratch_scope(spark):
        inner_dir = scratch_folder(spark)
        assert inner_dir.startswith(
            spark.conf.get(CHECKPOINT_SETTING, None)
            or spark.sparkContext.getCheckpointDir()
        )
    assert filesystem.exists(spark, outer_dir)
    assert not filesystem.exists(spark, inner_dir)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(yarn_session)


def test_publish_json_does_not_overwrite_existing_file(spark, tmp_path):
    filesystem.publish_json(spark, f"{tmp_path}/1.json", "first")
    with pytest.raises(FileExistsError):
        filesystem.publish_json(spark, f"{tmp_path}/1.json", "second")
    assert filesystem.read_json(spark, f"{tmp_path}/1.json") == "first"


def make_readings_df(spark, *rows):
    return create_local_dataframe(
        spark,
        [(day(day_num), value) for day_num, value in rows],
        "date timestamp_ntz, value int",
    )


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    stored_table.replace(make_readings_df(spark, (1, 1), (2, 2), (40, 3)))
    return stored_table


def test_upsert_modifies_only_affected_partitions(spark, table):
    snapshot_df = table.read()
    february_files = table.read(["2024-02-01_0"]).inputFiles()
    table.merge_last(make_readings_df(spark, (1, 0), (2, 9)), ["date"], "value")
    assert collect_sorted_rows(StoredTable(spark, table.path).read(), "value") == [
        (1,),
        (3,),
        (9,),
    ]
    assert table.read(["2024-02-01_0"]).inputFiles() == february_files
    assert collect_sorted_rows(snapshot_df, "value") == [(1,), (2,), (3,)]
    assert table.read([]).isEmpty()


def test_patches_upsert_and_delete_rows_and_are_compacted(spark, table):
    table.revise(
        make_readings_df(spark, (1, 1), (3, 5)), table.read(["2024-01-01_0"]), ["date"]
    )
    table.merge_last(make_readings_df(spark, (3, 6)), ["date"], "value")
    assert (
        collect_sorted_rows(table.read(), "value"),
        len(table.read().inputFiles()),
    ) == ([(1,), (3,), (6,)], 4)
    table.merge_last(
        make_readings_df(spark, (1, 7)).withColumn("note", F.lit("new")),
        ["date"],
        "value",
        most_folders=3,
    )
    assert collect_sorted_rows(table.read(), "value", "note") == [
        (3, None),
        (6, None),
        (7, "new"),
    ]
    assert len(table.read().inputFiles()) == 2


def test_append_skips_existing_keys(spark, table):
    original_files = set(table.read().inputFiles())
    table.append_new(make_readings_df(spark, (2, 2), (3, 4)), ["value"])
    assert collect_sorted_rows(table.read(), "value") == [(1,), (2,), (3,), (4,)]
    assert original_files < set(table.read().inputFiles())


def test_repeated_appends_trigger_partition_compaction(spark, table):
    for value in (4, 5):
        table.append_new(
            make_readings_df(spark, (value, value)), ["value"], most_folders=2
        )
    january_df = table.read(["2024-01-01_0"])
    assert (collect_sorted_rows(january_df, "value"), len(january_df.inputFiles())) == (
        [(1,), (2,), (4,), (5,)],
        1,
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn(
                "value", F.expr("if(value = 2, raise_error('stop'), 0)")
            )
        )
    assert collect_sorted_rows(table.read(), "value") == [(1,), (2,), (3,)]


def test_only_superseded_folders_expire(spark, table):
    table.replace(make_readings_df(spark, (2, 9)), ["2024-01-01_0"])
    assert table.expired_folders(versions_to_keep=2) == []
    [expired_dir] = table.expired_folders(versions_to_keep=1)
    assert Path(expired_dir).is_dir()
    assert not any(expired_dir in file for file in table.read().inputFiles())


def test_read_rejects_missing_table_or_mismatched_partition_layout(spark, table):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, f"{table.path}/other").read()
    with pytest.raises(ValueError, match="month"):
        StoredTable(spark, table.path, BY_WEEK).read()


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write_table(spark.range(3), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_write_table_overwrites_target_unless_it_is_an_input(spark, tmp_path):
    path = str(tmp_path / "daily bars")
    stored_df = write_table(spark.range(3), path)
    with pytest.raises(FileExistsError, match="also an input"):
        write_table(stored_df.filter("id > 0"), f"{path}/")
    sibling_df = write_table(stored_df.filter("id > 0"), f"{path} 2")
    assert collect_sorted_rows(write_table(sibling_df, path)) == [(1,), (2,)]
