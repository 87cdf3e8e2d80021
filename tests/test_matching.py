"""Tests for semi and anti joins when the key set is too large to broadcast."""

import pytest

from tests.support import collect_sorted_rows
from volgauge.incremental.stored import StoredTable
from volgauge.operators.matching import matching, anti_join, find_candidate_matches
from volgauge.schema import BAR_KEY
from volgauge.session import session_setting


@pytest.fixture(autouse=True)
def nothing_is_broadcast_unasked(spark):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


def make_readings_df(spark, ticker_range, month, value=0):
    date_expr = f"timestamp_ntz'2024-0{month}-01' AS date"
    return spark.range(*ticker_range).selectExpr(
        date_expr, "string(id) AS ticker", "sin(id) AS level", f"{value} AS value"
    )


def measure_shuffle_bytes(df):
    def get_total_shuffle_bytes():
        spark_context = df.sparkSession.sparkContext._jsc.sc()
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    df.write.format("noop").mode("append").save()
    return get_total_shuffle_bytes() - bytes_before


@pytest.mark.parametrize("masks", [1, 2**19])
@pytest.mark.parametrize("kind", ["int", "long"])
def test_joins_are_exact_despite_bitmask_collisions(spark, monkeypatch, masks, kind):
    monkeypatch.setattr("volgauge.operators.matching._MASKS", masks)
    left_df = spark.range(600).selectExpr("nullif(id % 500, 7) AS key", "id")
    right_df = spark.range(0, 40, 7).selectExpr(
        f"cast(nullif(id % 35, 7) AS {kind}) AS key"
    )
    assert collect_sorted_rows(
        matching(left_df, right_df, ["key"]), "id"
    ) == collect_sorted_rows(left_df.join(right_df, "key", "semi"), "id")
    assert collect_sorted_rows(
        anti_join(left_df, right_df, ["key"]), "id"
    ) == collect_sorted_rows(left_df.join(right_df, "key", "anti"), "id")
    assert (find_candidate_matches(left_df, right_df, ["key"]).count() < 60) == (
        kind == "long"
    )


def test_patched_table_read_avoids_full_shuffle(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(make_readings_df(spark, (0, 50_000), month=1))
    table.merge_last(
        make_readings_df(spark, (0, 100), 1, value=1).union(
            make_readings_df(spark, (0, 50_000), 2)
        ),
        BAR_KEY,
        "value",
    )
    assert collect_sorted_rows(table.read().groupBy("value").count()) == [
        (0, 99_900),
        (1, 100),
    ]
    assert 0 < measure_shuffle_bytes(table.read()) < 100_000


@pytest.mark.parametrize("most_folders", [1, 32])
def test_flags_new_keys_in_patches_and_compacted_partitions(
    spark, tmp_path, most_folders
):
    table = StoredTable(spark, str(tmp_path))
    table.replace(make_readings_df(spark, (0, 4), month=1))
    table.revise(make_readings_df(spark, (0, 3), month=1), table.read(), BAR_KEY)
    version = table.version()
    updates_df = make_readings_df(spark, (2, 5), month=1, value=1).union(
        make_readings_df(spark, (0, 1), month=2)
    )
    table.merge_last(updates_df, BAR_KEY, "value", most_folders)
    flagged_rows = collect_sorted_rows(
        table.read_marking_new(version, BAR_KEY, "is_new"), "date", "ticker", "is_new"
    )
    assert [row[1:] for row in flagged_rows] == list(
        zip("012340", [False] * 3 + [True] * 3, strict=True)
    )
