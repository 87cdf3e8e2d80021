import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import INF, NAN, assert_rows, collect_sorted_rows
from volgauge.llm import neighbours
from volgauge.llm.graph import NO_EDGE, Graph, GraphSettings
from volgauge.llm.neighbours import GraphIndex
from volgauge.llm.queries import nearest_neighbours, read_corpus_table
from volgauge.sources.literals import create_local_dataframe

SCHEMA = "vec_id long, embedding array<double>"


def sample(kind, num_rows=3000):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(num_rows, 48))
    if kind == "uneven lengths":
        return vectors * rng.lognormal(0, 1, (num_rows, 1))
    if kind == "hot cluster":
        vectors[::3] = vectors[0] + 0.02 * vectors[::3]
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("kind", ["even", "uneven lengths", "hot cluster"])
def test_graph_search_has_high_recall(kind):
    vectors = sample(kind)
    graph = Graph.build(vectors, GraphSettings())
    for node, edges in enumerate(graph.edges):
        assert len({node, *edges[edges != NO_EDGE]}) == np.sum(edges != NO_EDGE) + 1
    ground_truth = np.argsort(vectors[-200:] @ vectors.T)[:, -20:]
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(
                    ground_truth, graph.search(vectors[-200:], 96)
                )
            ]
        )
        > 0.95
    )


def test_pruning_keeps_one_edge_per_arc_direction_and_relaxation_adds_long_edges():
    angles = np.array([-0.9, -0.22, -0.1, 0.11, 0.2, 0.9, 0.0])
    arc = np.column_stack([np.cos(angles), np.sin(angles)])
    strict, relaxed = (
        set(Graph.build(arc, GraphSettings(relaxation=factor)).edges[-1])
        for factor in (1.0, 1.2)
    )
    assert (strict - {NO_EDGE}, relaxed - {NO_EDGE}) == ({2, 3}, {0, 2, 3, 5})


def test_query_returns_ranked_neighbours_with_exact_scores_and_high_recall(
    spark, medium_data
):
    embeddings_df = read_corpus_table(spark, medium_data, "embeddings")
    ids, vectors = map(
        np.array, zip(*collect_sorted_rows(embeddings_df, "vec_id", "embedding"))
    )
    dot_products = vectors @ vectors.T - np.diag([INF] * len(ids))
    query_ids, ranks, neighbour_ids, scores = map(
        np.array, zip(*collect_sorted_rows(nearest_neighbours(spark, medium_data)))
    )
    assert (query_ids == ids[::20].repeat(20)).all() and (
        ranks.reshape(-1, 20) == np.arange(1, 21)
    ).all()
    np.testing.assert_allclose(
        scores, dot_products[query_ids, neighbour_ids], rtol=1e-12
    )
    assert (np.diff(scores.reshape(-1, 20)) <= 0).all()
    assert np.mean(scores >= np.sort(dot_products)[query_ids, -20] - 1e-12) > 0.95


def test_saved_index_measures_recall_across_query_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_BLOCK", 30)
    vectors = sample("hot cluster", 6000)
    df = create_local_dataframe(spark, enumerate(vectors.tolist()), SCHEMA)
    GraphIndex.build(df).save(f"{tmp_path}/index")
    index = GraphIndex.load(spark, f"{tmp_path}/index")
    queries_df = df.filter("vec_id < 100")
    exact_ids = [
        row[2] for row in collect_sorted_rows(index.search_exactly(queries_df, 10))
    ]
    assert exact_ids == np.argsort(-vectors[:100] @ vectors.T)[:, 1:11].ravel().tolist()
    assert 0.95 < index.recall(queries_df, 10) > index.recall(queries_df, 10, beam=1)


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    df = create_local_dataframe(
        spark,
        [(vec_id, [1.0, float(vec_id % 3 == 0)]) for vec_id in range(3000)],
        SCHEMA,
    )
    neighbours_df = GraphIndex.build(df).search(df.filter("vec_id IN (1, 3)"), 3)
    assert collect_sorted_rows(neighbours_df, "query_id", "vec_id") == [
        (1, 0),
        (1, 2),
        (1, 3),
        (3, 0),
        (3, 6),
        (3, 9),
    ]


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [NAN, 1.0], [1.0, -INF]]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 1e-300]),
        (3, [0.0, 1.0]),
        (3, [1e150, 1.0]),
        (4, [1.0] * 3),
    ]
    df = with_conflicting_columns(
        create_local_dataframe(
            spark,
            [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])],
            SCHEMA,
        )
    )
    nearest = [(1, 1, 3, 1e150), (2, 1, 1, -2.0), (3, 1, 1, 1e150)]
    expected = [*nearest, (1, 2, 2, -2.0), (2, 2, 3, -2e150), (3, 2, 2, -2e150)]
    assert_rows(GraphIndex.build(df).search(df, 20), expected)


def test_handles_empty_index_and_empty_queries(spark):
    empty_df = create_local_dataframe(spark, [], SCHEMA)
    single_row_df = create_local_dataframe(spark, [(1, [1.0])], SCHEMA)
    assert GraphIndex.build(empty_df).search(single_row_df, 5).isEmpty()
    assert GraphIndex.build(single_row_df).recall(empty_df, 5) is None
