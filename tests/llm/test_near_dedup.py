import random
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    prose,
    with_conflicting_columns,
    disable_broadcast_joins,
    split_words,
)
from tests.support import assert_matches_sql, assert_rows, collect_sorted_rows
from volgauge.llm import near_dedup
from volgauge.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from volgauge.llm.queries import near_duplicates
from volgauge.llm.queries_sql import NEAR_DUPLICATE_CLUSTERS
from volgauge.llm.sketches import SimilaritySettings

TRIGRAM_SETTINGS = SimilaritySettings(words=3, threshold=Fraction(85, 100))
TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate(
        [
            "ONE",
            " one\n",
            "one two",
            "One\ttwo",
            "É x",
            "é x",
            "la la la la la la",
            "la la la la la la la",
        ],
        20,
    ),
    (None, prose(5) + " more"),
    (30, prose(60) + " more"),
    (31, LONG_TEXT + " and a new ending"),
    (32, LONG_TEXT[: len(LONG_TEXT) // 2]),
]


def shingles(text, width):
    words = split_words((text or "").translate(TO_LOWER))
    return {
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {""}


def brute_force_clusters(rows, settings):
    shingle_sets, labels = [shingles(row[1], settings.words) for row in rows], list(
        range(len(rows))
    )
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if (
            overlap
            and Fraction(
                overlap, len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
            )
            >= settings.threshold
        ):
            labels = [
                labels[left] if label == labels[right] else label for label in labels
            ]
    clusters = [
        [
            (row[0], len(row_shingles))
            for row, row_shingles, row_label in zip(rows, shingle_sets, labels)
            if row_label == label
        ]
        for label in set(labels)
    ]
    return [
        (
            min((doc_id for doc_id, _ in members if doc_id is not None), default=None),
            members,
        )
        for members in clusters
    ]


def expected_duplicate_flags(rows, settings):
    clusters = brute_force_clusters(rows, settings)
    return [
        (doc_id, size, min_id, doc_id == min_id, len(members))
        for min_id, members in clusters
        for doc_id, size in members
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_borderline_texts(seed):
    """Generate near-duplicate groups, edit chains and boilerplate, with many pairs on either side of the threshold."""
    rng, texts = random.Random(seed), []
    for length in (30, 150, 900):
        variants = [prose(f"{seed} {length}", length)]
        for _ in range(70):
            variants.append(
                apply_random_edits(
                    rng.choice(variants), rng.randint(0, length // 22 + 1), rng
                )
            )
        texts += variants[10:]
    texts += [
        f"{prose('notice', 80)} {prose(i, rng.randint(3, 40))}" for i in range(80)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_query_matches_reference_sql(spark, medium_data):
    assert_matches_sql(
        near_duplicates(spark, medium_data), NEAR_DUPLICATE_CLUSTERS, medium_data
    )


@pytest.mark.parametrize(
    ("seed", "resemblance"), [(1, TRIGRAM_SETTINGS), (2, SimilaritySettings())]
)
def test_finds_all_borderline_matches_with_small_block_size(
    spark, monkeypatch, seed, resemblance
):
    monkeypatch.setattr(near_dedup, "_BLOCK_TEXTS", 12)
    rows = make_borderline_texts(seed)
    with disable_broadcast_joins(spark):
        assert_rows(
            mark_near_duplicates(documents(spark, rows), resemblance),
            expected_duplicate_flags(rows, resemblance),
        )


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 2))

    texts = [
        make_text(prefix, count)
        for prefix, count in zip("aabbccdd", (17, 20, 84, 100, 1700, 2000, 1699, 2000))
    ]
    marked_df = mark_near_duplicates(
        documents(spark, enumerate(texts)), TRIGRAM_SETTINGS
    )
    assert [
        row[1] for row in collect_sorted_rows(marked_df, "doc_id", "component_id")
    ] == [0, 0, 2, 3, 4, 4, 6, 7]


def test_edge_case_rows_match_brute_force(spark):
    marked_df = mark_near_duplicates(
        with_conflicting_columns(documents(spark, ROWS)), TRIGRAM_SETTINGS
    )
    assert_rows(marked_df, expected_duplicate_flags(ROWS, TRIGRAM_SETTINGS))


def test_dedup_keeps_one_unmodified_row_per_cluster(spark):
    rows = [row for row in ROWS if len(row[1] or "") < 10_000]
    df = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(df)
    assert_rows(
        deduped_df.select("doc_id"),
        [(min_id,) for min_id, _ in brute_force_clusters(rows, SimilaritySettings())],
    )
    assert deduped_df.columns == df.columns and set(
        collect_sorted_rows(deduped_df)
    ) <= set(collect_sorted_rows(df))


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_union_sketch_keeps_similar_pairs_and_prunes_dissimilar_pairs():
    base_text = prose(1, 3000)
    texts = [
        base_text,
        *(
            apply_random_edits(base_text, num_edits, random.Random(num_edits))
            for num_edits in (5, 80, 600)
        ),
    ]
    sketches = TRIGRAM_SETTINGS.sketch(pa.array(texts))
    assert sketches.field("n_shingles").to_pylist() == [
        len(shingles(text, 3)) for text in texts
    ]
    pairs = np.array([[0, 1], [0, 2], [0, 3]])
    candidates = TRIGRAM_SETTINGS.plausible(
        sketches.field("sketch"), sketches.field("n_shingles").to_numpy(), pairs
    )
    assert candidates.tolist() == [[0, 1], [0, 2]]


@pytest.mark.parametrize(
    "settings", [{"words": 0}, {"threshold": 0}, {"threshold": 0.5, "sketch_size": 8}]
)
def test_rejects_settings_that_would_miss_matches(settings):
    with pytest.raises(ValueError):
        SimilaritySettings(**settings)
