from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import physical_plan, collect_sorted_rows
from volgauge.llm.apportionment import allocate_capped_shares, sainte_lague
from volgauge.llm.mixing import Mix, MixSettings
from volgauge.llm.queries import cycled_weights, read_corpus_table, source_mix

ROWS = [
    (doc_id, prose(doc_id, 5 + doc_id % 40), "aaaaaaabbc"[doc_id % 10])
    for doc_id in range(300)
]
WEIGHTS = {"a": 1, "b": 1, "c": 2}


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 50), min_size=1, max_size=6).filter(any), st.integers(0, 80)
)
def test_sainte_lague_matches_sequential_allocation(votes, seats):
    expected = [0] * len(votes)
    for _ in range(seats):
        expected[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * expected[party] + 1),
            )
        ] += 1
    assert sainte_lague(votes, seats) == expected


def test_excess_is_redistributed_until_no_cap_is_exceeded():
    weights = list(map(Fraction, (5, 2, 1, 1, 0)))
    assert allocate_capped_shares(Fraction(90), weights, [10, 30, 99, 99, 99]) == [
        10,
        30,
        25,
        25,
        0,
    ]
    assert allocate_capped_shares(Fraction(90), weights, [1, 2, 3, 4, 99]) == [
        1,
        2,
        3,
        4,
        0,
    ]


def test_query_meets_every_source_target(spark, medium_data):
    usage = source_mix(spark, medium_data).toPandas().sort_values("doc_id")
    texts = collect_sorted_rows(read_corpus_table(spark, medium_data), "doc_id", "text")
    assert usage["size"].tolist() == [len(split_words(text)) for _, text in texts]
    assert usage["taken"].between(0, 3 * usage["size"]).all()
    source_totals = usage.groupby("source").agg(
        {"size": "sum", "taken": "sum", "source_size": "max", "target": "max"}
    )
    assert source_totals["size"].equals(source_totals["source_size"])
    assert source_totals["target"].sum() == pytest.approx(usage["size"].sum())
    assert source_totals["taken"].tolist() == pytest.approx(
        source_totals["target"].tolist(), rel=0.005
    )
    weights = cycled_weights(source_totals.index)
    scale = (source_totals["target"] / weights).max()
    expected = [
        min(scale * weight, 3 * size)
        for weight, size in zip(weights, source_totals["size"])
    ]
    assert source_totals["target"].tolist() == pytest.approx(expected)


def test_spans_fill_shard_quotas_with_whole_blocks(spark):
    mix = Mix.plan(
        documents(spark, ROWS), WEIGHTS, MixSettings(shards=5, block_words=47)
    )
    blocks = defaultdict(list)
    sample_counts = Counter()
    for (
        shard,
        source,
        block,
        position,
        doc_id,
        first_word,
        num_words,
    ) in collect_sorted_rows(mix.spans()):
        blocks[source, shard, block] += range(position, position + num_words)
        sample_counts.update(
            (doc_id, word_index)
            for word_index in range(first_word, first_word + num_words)
        )
    assert all(
        positions == list(range(len(positions))) for positions in blocks.values()
    )
    assert [
        source for (source, _, _), positions in blocks.items() if len(positions) != 47
    ] == ["c"]
    quotas = {
        (source, shard): count
        for source, shard, count in collect_sorted_rows(mix.quotas())
    }
    assert Counter(key[:2] for key in blocks) == quotas
    assert all(
        abs(quotas[source, shard] - quotas[source, 0]) <= 2 for source, shard in quotas
    )
    assert Counter(doc_id for doc_id, _ in sample_counts.elements()) == Counter(
        dict(collect_sorted_rows(mix.usage(), "doc_id", "taken"))
    )
    assert max(sample_counts.values()) == 3 and all(
        word_index < 5 + doc_id % 40 for doc_id, word_index in sample_counts
    )


def test_whole_documents_round_block_usage_to_nearest_document(spark):
    mix = Mix.plan(documents(spark, ROWS), WEIGHTS)
    expected = {
        row.doc_id: int(row.taken / row.size + 0.5) for row in mix.usage().collect()
    }
    assert Counter(collect_sorted_rows(mix.whole_documents())) == Counter(
        {row: expected[row[0]] for row in ROWS}
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def collect_usage(df, seed):
        return collect_sorted_rows(
            Mix.plan(df, WEIGHTS, MixSettings(seed=seed)).usage(), "doc_id", "taken"
        )

    df = documents(spark, ROWS)
    assert (
        collect_usage(df.repartition(11), 1)
        == collect_usage(df, 1)
        != collect_usage(df, 2)
    )


def test_mixes_edge_case_rows_with_null_source_last(spark):
    df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    mix = Mix.plan(
        df, lambda sources: [1, 1, 1, 0] if sources == ["a", "b", "é", None] else []
    )
    usage = mix.usage().collect()
    assert sorted(row.size for row in usage) == sorted(
        len(split_words(row[1])) for row in EDGE_CASE_ROWS
    )
    assert all(
        row.taken == (3 * row.size if row.source else 0)
        for row in usage
        if row.source != "b"
    )
    mixed_df = mix.whole_documents()
    assert mixed_df.columns == df.columns and set(collect_sorted_rows(mixed_df)) <= set(
        collect_sorted_rows(df)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    mix = Mix.plan(documents(spark, rows), cycled_weights)
    assert collect_sorted_rows(mix.usage(), "target", "taken") == [(0.0, 0)] * len(rows)
    assert mix.spans().isEmpty() and mix.whole_documents().isEmpty()


def test_rejects_negative_weights_and_zero_block_size(spark):
    with pytest.raises(ValueError, match="negative"):
        Mix.plan(documents(spark, ROWS), {"a": -1})
    with pytest.raises(ValueError, match="at least 1"):
        MixSettings(block_words=0)


@pytest.mark.parametrize("repeats", [1, 7])
def test_whole_documents_match_rounded_usage_and_shuffle_only_for_duplicate_rows(
    spark, repeats
):
    rows = [
        (doc_id, prose(doc_id, doc_id % 11), ("a", "b", None)[doc_id % 3])
        for doc_id in range(60)
    ]
    df = with_conflicting_columns(documents(spark, rows * repeats))
    mix = Mix.plan(df, {"a": 5, "b": 2, None: 1})
    expected = Counter()
    for doc_id, size, sampled_words in collect_sorted_rows(
        mix.usage().where("size > 0"), "doc_id", "size", "taken"
    ):
        expected[doc_id] += (2 * sampled_words + size) // (2 * size)
    mixed_df = mix.whole_documents()
    assert ("Exchange hashpartitioning" in physical_plan(mixed_df)) == (repeats > 1)
    assert (
        Counter(doc_id for (doc_id,) in collect_sorted_rows(mixed_df, "doc_id"))
        == expected
    )
    assert mixed_df.columns == df.columns
