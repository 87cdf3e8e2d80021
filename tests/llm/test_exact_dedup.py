import hashlib
import random
import re
from collections import defaultdict

import pytest

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
    disable_broadcast_joins,
)
from tests.support import assert_matches_sql, assert_rows, collect_sorted_rows
from volgauge.llm import exact_dedup
from volgauge.llm.cuckoo import CuckooFilter, RefCountedFilter
from volgauge.llm.exact_dedup import DigestIndex, drop_copies, mark_exact_duplicates
from volgauge.llm.queries import exact_duplicates
from volgauge.llm.queries_sql import EXACT_DUPLICATES

WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\tb",
    "a \r\n\x0b\x0c b",
    " a b",
    "\na b",
    "a b ",
    "a\u00a0b",
    "a\x1cb",
    "a\x85b",
]
WHITESPACE_VARIANTS += ["A b", "ab"]
ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate(WHITESPACE_VARIANTS, 100),
    (None, "a\nb"),
    (50, LONG_TEXT + "!"),
    (51, LONG_TEXT.replace(" ", "\n")),
]


def expected_duplicate_flags(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = []
    for text, ids in ids_by_text.items():
        min_id = min((doc_id for doc_id in ids if doc_id is not None), default=None)
        expected += [
            (
                doc_id,
                min_id,
                len(ids),
                doc_id == min_id,
                hashlib.sha256(text.encode()).hexdigest(),
            )
            for doc_id in ids
        ]
    return expected


def random_digests(seed, count):
    rng = random.Random(seed)
    return [rng.getrandbits(64) - 2**63 for _ in range(count)]


def test_filter_resizes_on_overflow_without_false_negatives():
    ref_counted = RefCountedFilter()
    keys = random_digests(1, 30_000)
    for key in keys:
        ref_counted.insert(key, 1)
    assert ref_counted.filter.buckets == 8192 and len(ref_counted.hits) < 30
    for key in keys[::2]:
        ref_counted.delete(key, 1)
    deserialized = CuckooFilter(bytes(ref_counted.filter))
    assert all(key in deserialized for key in keys[1::2])
    assert (
        sum(key in deserialized for key in keys[::2] + random_digests(2, 15_000)) < 15
    )


def test_delete_preserves_other_digest_with_same_fingerprint():
    ref_counted = RefCountedFilter()
    key = 12345
    colliding_key = 12345 + (1 << 50)
    ref_counted.insert(key, 1)
    ref_counted.insert(colliding_key, 2)
    ref_counted.delete(key, 1)
    ref_counted.delete(colliding_key, 1)
    assert ref_counted.hits == {colliding_key} and colliding_key in ref_counted.filter
    ref_counted.delete(colliding_key, 1)
    assert colliding_key not in ref_counted.filter and not ref_counted.rows


def test_query_matches_reference_sql(spark, medium_data):
    assert_matches_sql(
        exact_duplicates(spark, medium_data), EXACT_DUPLICATES, medium_data
    )


def test_marks_duplicates_in_edge_case_rows_and_whitespace_variants(spark):
    assert_rows(
        mark_exact_duplicates(with_conflicting_columns(documents(spark, ROWS))),
        expected_duplicate_flags(ROWS),
    )


def test_dedup_keeps_one_unmodified_row_per_group(spark):
    df = with_conflicting_columns(documents(spark, ROWS))
    with disable_broadcast_joins(spark):
        deduped_df = drop_copies(df)
        min_id_by_digest = {
            digest: min_id for _, min_id, _, _, digest in expected_duplicate_flags(ROWS)
        }
        assert_rows(deduped_df.select("doc_id"), zip(min_id_by_digest.values()))
        assert deduped_df.columns == df.columns and set(
            collect_sorted_rows(deduped_df)
        ) <= set(collect_sorted_rows(df))


def test_eliminates_false_positives_on_skewed_data(spark):
    df = spark.range(180_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS text"
    )
    index = DigestIndex.build(df)
    assert 60_000 < index.suspects().count() < 60_100
    assert collect_sorted_rows(
        index.groups().groupBy("group_size", "kept").count()
    ) == [
        (1, True, 120_000),
        (60_000, False, 59_999),
        (60_000, True, 1),
    ]


@pytest.mark.parametrize("shard_rows", [1, 250_000], ids=["resharded", "in place"])
def test_saved_index_supports_inserts_and_deletes(
    spark, tmp_path, monkeypatch, shard_rows
):
    monkeypatch.setattr(exact_dedup, "_SHARD_ROWS", shard_rows)
    initial_rows = [(1, "a b"), (2, "a  b"), (3, "gone")]
    new_rows = [(0, "new"), *((doc_id, "a\nb") for doc_id in range(10, 90))]
    DigestIndex.build(documents(spark, initial_rows)).save(str(tmp_path))
    index = DigestIndex.load(spark, str(tmp_path)).insert(documents(spark, new_rows))
    index = index.delete(documents(spark, [(1, ""), (3, ""), (3, ""), (999, "")]))
    assert_rows(index.groups(), expected_duplicate_flags([initial_rows[1], *new_rows]))
    queries_df = documents(
        spark, [(201, "a\tb"), (202, "gone"), (203, "new"), (204, None)]
    )
    assert collect_sorted_rows(index.matches(queries_df)) == [(201, 2), (203, 0)]


def test_empty_input_returns_no_rows(spark):
    assert (
        mark_exact_duplicates(documents(spark, [])).isEmpty()
        and drop_copies(documents(spark, [])).isEmpty()
    )
