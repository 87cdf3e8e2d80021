import re
import zlib

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import physical_plan, collect_sorted_rows
from volgauge.llm.queries import read_corpus_table, shuffled_shards
from volgauge.llm.sharding import (
    communication_matrix,
    shuffle_into_shards,
    write_shards,
)


def expected_shard_slots(num_rows, num_shards):
    return sorted((i % num_shards, i // num_shards) for i in range(num_rows))


def test_query_fills_each_slot_once_using_only_native_spark_sql(spark, medium_data):
    sharded_df = shuffled_shards(spark, medium_data)
    assert not re.search("Python|Arrow|Pandas|RDD", physical_plan(sharded_df))
    texts = sorted(
        (row.doc_id, row.text.encode())
        for row in read_corpus_table(spark, medium_data).collect()
    )
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    ]
    assert (
        collect_sorted_rows(
            sharded_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
        )
        == expected
    )
    assert collect_sorted_rows(sharded_df, "shard", "slot") == expected_shard_slots(
        len(texts), 24
    )


def test_communication_matrix_has_exact_marginals_above_one_billion_rows():
    sizes = [0, 7, 3 * 10**9, 5 * 10**9 + 1]
    matrix = communication_matrix(sizes, 5, seed=1)
    assert (
        matrix.min() >= 0
        and matrix.sum(axis=1).tolist() == sizes
        and np.ptp(matrix.sum(axis=0)) == 1
    )
    assert 0 < np.abs(matrix[2] - 6 * 10**8).max() < 10**5


def test_communication_matrix_cells_are_hypergeometric():
    sizes = np.array([100, 300, 600])
    matrices = np.array(
        [communication_matrix(sizes.tolist(), 4, seed) for seed in range(1500)]
    )
    variances = sizes * 0.25 * 0.75 * (1000 - sizes) / 999
    np.testing.assert_allclose(
        matrices.mean(axis=0), np.outer(sizes, [0.25] * 4), rtol=0.02
    )
    np.testing.assert_allclose(
        matrices.var(axis=0), np.outer(variances, [1] * 4), rtol=0.15
    )


def test_assignments_depend_on_seed_but_not_id_order_or_partitioning(spark):
    def collect_assignments(df, seed):
        return np.array(
            collect_sorted_rows(
                shuffle_into_shards(df, 3, seed, ["id"]), "id", "shard", "slot"
            )
        )

    baseline = collect_assignments(spark.range(6000), 1)
    reseeded = collect_assignments(spark.range(6000), 2)
    assert (collect_assignments(spark.range(6000).repartition(13), 1) == baseline).all()
    correlations = np.corrcoef(np.hstack([baseline, reseeded[:, 1:]]).T)
    assert np.abs(correlations - np.eye(5)).max() < 0.05


@pytest.mark.parametrize("shards", [1, 5, 100])
def test_preserves_edge_case_and_duplicate_rows(spark, shards):
    df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS + [(9, "hot", "a")] * 30)
    )
    sharded_df = shuffle_into_shards(df, shards)
    assert collect_sorted_rows(sharded_df, "shard", "slot") == expected_shard_slots(
        len(EDGE_CASE_ROWS) + 30, shards
    )
    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == collect_sorted_rows(
        df.drop("shard", "slot")
    )


def test_shards_round_trip_through_parquet(spark, tmp_path):
    sharded_df = shuffle_into_shards(
        documents(spark, [(doc_id, str(doc_id)) for doc_id in range(50)]), 4
    )
    write_shards(sharded_df, f"{tmp_path}/shards")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/shards"), *sharded_df.columns
    ) == collect_sorted_rows(sharded_df)


def test_empty_input_returns_no_rows_and_zero_shard_count_is_rejected(spark):
    assert shuffle_into_shards(documents(spark, []), 24).isEmpty()
    with pytest.raises(ValueError, match="shards"):
        shuffle_into_shards(documents(spark, []), 0)
