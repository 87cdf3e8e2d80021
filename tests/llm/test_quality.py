import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns
from tests.support import physical_plan, collect_sorted_rows
from volgauge.llm.boosting import BoostedTrees, BoostingSettings, sigmoid
from volgauge.llm.quality import QualityModel
from volgauge.llm.queries import quality_scores, read_corpus_table
from volgauge.llm.statistics import STATISTIC_NAMES, text_statistics
from volgauge.llm.training import is_held_out
from volgauge.sources.literals import create_local_dataframe

LABELS = "doc_id long, quality int"


def junk(seed, words=60):
    """Generate synthetic low-quality text: uppercase words separated by exclamation marks."""
    return "!! ".join(prose(seed, words).upper().split())


@pytest.fixture
def model(spark):
    rows = [(doc_id, (junk, prose)[doc_id % 2](doc_id)) for doc_id in range(80)]
    return QualityModel.fit(
        documents(spark, rows),
        create_local_dataframe(spark, [(n, n % 2) for n in range(80)], LABELS),
    )


def test_text_statistics_match_hand_computed_values():
    stats, empty_stats, null_stats = text_statistics(
        pa.array(["go go 42\ngo go 42\nÉtude.", "", None])
    )
    expected = {
        "bytes": 25,
        "digit_share": 4 / 25,
        "non_ascii_share": 2 / 25,
        "words": 7,
        "short_word_share": 6 / 7,
        "letterless_word_share": 2 / 7,
        "distinct_word_share": 3 / 7,
        "top_word_share": 4 / 7,
        "distinct_trigram_share": 6 / 7,
        "lines": 3,
        "finished_line_share": 1 / 3,
        "repeated_line_byte_share": 8 / 23,
    }
    assert {
        name: stats[STATISTIC_NAMES.index(name)] for name in expected
    } == pytest.approx(expected)
    assert (
        len(stats) == len(STATISTIC_NAMES)
        and not empty_stats.any()
        and not null_stats.any()
    )


def test_trees_learn_xor_and_vectorized_predictions_match_tree_traversal():
    inputs = np.random.default_rng(0).uniform(-1, 2, (3000, 4))
    labels = (inputs[:, 0] > 0) ^ (inputs[:, 2] > 0)
    trees = BoostedTrees.fit(inputs[:2000], labels[:2000], BoostingSettings())
    assert np.mean((trees.probabilities(inputs[2000:]) > 0.5) == labels[2000:]) > 0.97

    def traverse_tree(row, features, thresholds, leaves):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    tree_arrays = list(zip(trees.features, trees.thresholds, trees.leaves))
    margins = np.array(
        [
            trees.prior + sum(traverse_tree(row, *tree) for tree in tree_arrays)
            for row in inputs[:50]
        ]
    )
    np.testing.assert_allclose(trees.probabilities(inputs[:50]), sigmoid(margins))


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, medium_data, tmp_path
):
    labels_df = read_corpus_table(spark, medium_data, "labels")
    scores = collect_sorted_rows(quality_scores(spark, medium_data))
    true_labels = dict(collect_sorted_rows(labels_df, "doc_id", "quality"))
    assert [row[1] for row in scores] == [
        zlib.crc32(str(row[0]).encode()) % 5 == 0 for row in scores
    ]
    assert all(
        predicted == (score >= 0.3) and 0 <= score <= 1
        for _, _, score, predicted in scores
    )
    assert (
        np.mean(
            [
                predicted == true_labels[doc_id]
                for doc_id, held_out, _, predicted in scores
                if held_out and doc_id in true_labels
            ]
        )
        > 0.97
    )

    read_corpus_table(spark, medium_data).repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert collect_sorted_rows(quality_scores(spark, str(tmp_path))) == scores


def test_scores_all_edge_case_rows_by_text_only(spark, model):
    df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    scored_df = model.score(df)
    assert scored_df.columns == df.columns and "Exchange" not in physical_plan(
        scored_df
    )
    scores = collect_sorted_rows(scored_df, "text", "score")
    assert len(scores) == len(EDGE_CASE_ROWS) and len(set(scores)) == len(dict(scores))
    assert dict(scores)[None] == dict(scores)[""]
    assert collect_sorted_rows(model.accepted(df), "doc_id") == collect_sorted_rows(
        scored_df.filter("predicted = 1"), "doc_id"
    )
    assert model.score(documents(spark, [])).isEmpty()


def test_rejects_long_low_quality_text_with_clean_prefix(spark, model):
    rows = [(1, prose(1, 2000) + " " + junk(2, 200_000)), (2, prose(1, 2000))]
    assert collect_sorted_rows(model.accepted(documents(spark, rows)), "doc_id") == [
        (2,)
    ]


def test_score_defaults_to_one_half_without_valid_labels(spark):
    df = documents(spark, EDGE_CASE_ROWS[:5])
    untrained_model = QualityModel.fit(
        df,
        create_local_dataframe(spark, [(1, None), (None, 1), (2, 7), (99, 0)], LABELS),
    )
    assert set(collect_sorted_rows(untrained_model.score(df), "score")) == {(0.5,)}


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/quality.json")
    df = documents(spark, [(1, prose(1)), (2, junk(2))])
    assert collect_sorted_rows(
        QualityModel.load(spark, f"{tmp_path}/quality.json").score(df)
    ) == collect_sorted_rows(model.score(df))
