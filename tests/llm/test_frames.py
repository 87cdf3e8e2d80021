import random

from pyspark.sql import functions as F

from tests.llm.support import documents, disable_broadcast_joins
from tests.support import physical_plan, collect_sorted_rows
from volgauge.llm.components import connected_components
from volgauge.llm.frames import (
    deduplicate_by_group,
    broadcast_if_small,
    unused_column_names,
    with_prefix_sums,
)
from volgauge.llm.training import sample_labelled_documents
from volgauge.session import session_setting
from volgauge.sources.literals import create_local_dataframe


def test_unused_column_names_avoid_case_insensitive_collisions(spark):
    assert unused_column_names(spark.range(1).toDF("_Rank"), "rank", "lane") == [
        "__rank",
        "__lane",
    ]


def test_broadcasts_only_within_size_limit(spark):
    def get_join_plan():
        return physical_plan(
            spark.range(100).join(broadcast_if_small(spark.range(10)), "id")
        )

    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert "BroadcastHashJoin" in get_join_plan()
        with disable_broadcast_joins(spark):
            assert "SortMergeJoin" in get_join_plan()


def test_prefix_sums_accumulate_across_buckets_with_nulls_last(spark):
    rows = [
        ("a", 1, 5),
        ("a", 0, 2),
        ("a", None, 1),
        ("a", 0, 3),
        (None, 0, 7),
        (None, 4, 9),
    ]
    df = create_local_dataframe(spark, rows, "name string, part int, weight long")
    result_df = with_prefix_sums(
        df, F.col("weight"), "name", "part", ["weight"], "before", "total"
    )
    expected = [(1, 10, 11), (2, 0, 11), (3, 2, 11), (5, 5, 11), (7, 0, 16), (9, 7, 16)]
    assert collect_sorted_rows(result_df, "weight", "before", "total") == expected


def test_deduplicate_by_group_keeps_smallest_id_with_nulls_last(spark):
    rows = [(None, "x", "a"), (3, "y", "a"), (2, "z", "a"), (None, "w", "b")]
    assert collect_sorted_rows(
        deduplicate_by_group(documents(spark, rows), F.col("source"))
    ) == [(None, "w", "b"), (2, "z", "a")]


def test_sample_respects_limit_and_ignores_unmatched_labels(spark):
    labels_df = create_local_dataframe(
        spark,
        [(doc_id, 0) for doc_id in range(900)] + [(None, 1), (3, None)],
        "doc_id long, y int",
    )
    docs_df = documents(spark, [(doc_id, "text") for doc_id in range(30)])
    assert sample_labelled_documents(docs_df, labels_df, F.col("y"), 20).count() == 20


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(100, 140), 40)
    star_edges = [(999, leaf) for leaf in range(200, 500)]
    edges = [
        *zip(chain, chain[1:]),
        *star_edges,
        (1, 2),
        (2, 3),
        (3, 1),
        (3, 1),
        (7, 7),
    ]
    expected = (
        {node: 100 for node in range(101, 140)}
        | {node: 200 for node in [*range(201, 500), 999]}
        | {2: 1, 3: 1}
    )
    assert collect_sorted_rows(
        connected_components(create_local_dataframe(spark, edges, "a long, b long"))
    ) == sorted(expected.items())
