import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns
from tests.support import collect_sorted_rows
from volgauge.llm.byte_pairs import TextEncoder
from volgauge.llm.perfect_hash import (
    compute_buckets,
    find_pilots,
    compute_fingerprints,
    compute_slots,
)
from volgauge.llm.queries import (
    BYTE_PAIR_TOKENIZER,
    read_corpus_table,
    stored_token_ids,
    tokenizer_file,
)
from volgauge.llm.token_store import TokenStore

FRAGMENTS = [
    *"a Z9\n\t.,'é梦🙂\x00\x1c\x85\u00a0\u2003\u3000\u0301",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


def read_tokenizer_definition(name):
    return Path.from_uri(tokenizer_file(name)).read_bytes()


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_buffer(read_tokenizer_definition(BYTE_PAIR_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(read_tokenizer_definition(BYTE_PAIR_TOKENIZER))


def write(df, store_dir, end_id=0):
    return TokenStore.write(
        df, str(store_dir), tokenizer_file(BYTE_PAIR_TOKENIZER), end_id, shards=3
    )


@settings(database=None, deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_cached_word_encoding_matches_reference_tokenizer(encoder, library, texts):
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(texts, pa.large_string()))
    ] == list(map(library, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    definition = read_tokenizer_definition("word_bpe_49k.json")
    text = "Two  Words, isn't it?"
    (ids,) = TextEncoder(definition).encode(pa.array([text], pa.large_string()))
    assert (
        ids.tolist()
        == Tokenizer.from_buffer(definition).encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("keys", [1, 2, 3, 7, 100, 50_000])
def test_hash_is_minimal_and_perfect(keys):
    fingerprints = compute_fingerprints((np.arange(keys) - keys // 2) << 32)
    pilots = find_pilots(fingerprints)
    assert sorted(
        compute_slots(fingerprints, pilots[compute_buckets(fingerprints, keys)], keys)
    ) == list(range(keys))


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        find_pilots(compute_fingerprints(np.array([1, 1])))


def test_stored_token_ids_match_reference_tokenizer(spark, medium_data, library):
    doc_ids, texts = zip(
        *collect_sorted_rows(read_corpus_table(spark, medium_data), "doc_id", "text")
    )
    token_ids = [np.array([*library(text), 0], "<u4") for text in texts]
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert collect_sorted_rows(stored_token_ids(spark, medium_data)) == list(expected)


@pytest.mark.parametrize(("end_id", "id_type"), [(50256, "<u2"), (70_000, "<u4")])
def test_shards_store_raw_ids_in_order_and_support_key_lookup(
    spark, library, tmp_path, end_id, id_type
):
    store_dir = tmp_path / "a b%20"
    texts = {i * 1000 - 7000: prose(i, 20) for i in range(60)}
    write(documents(spark, reversed(texts.items())), store_dir, end_id)
    (store_dir / "000001-failed-attempt.ids").write_bytes(b"left behind")
    store = TokenStore.open(spark, str(store_dir))
    stored_ids = np.concatenate(
        [np.fromfile(store_dir / name, id_type) for name, _ in store.shards]
    )
    assert stored_ids.tolist() == [
        token for text in texts.values() for token in (*library(text), end_id)
    ]
    assert all(
        store[doc_id].tolist() == [*library(text), end_id]
        for doc_id, text in texts.items()
    )
    for missing_id in range(1, 200):
        with pytest.raises(KeyError):
            store[missing_id]
    assert collect_sorted_rows(
        store.fetch(spark.range(-1500, 1500).toDF("doc_id")), "doc_id"
    ) == [(-1000,), (0,), (1000,)]


def test_writes_all_edge_case_rows_and_fetches_one_row_per_doc_id(
    spark, library, tmp_path
):
    store = write(with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), tmp_path)
    encoded = [
        (doc_id, np.array([*library(text), 0], "<u4").tobytes())
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert 2 * sum(file.stat().st_size for file in tmp_path.glob("*.ids")) == sum(
        len(payload) for _, payload in encoded
    )
    fetched = collect_sorted_rows(
        store.fetch(documents(spark, EDGE_CASE_ROWS)), "doc_id", "payload"
    )
    assert [doc_id for doc_id, _ in fetched] == sorted(
        {row[0] for row in EDGE_CASE_ROWS} - {None}
    )
    assert all(
        row in encoded and store[row[0]].astype("<u4").tobytes() == row[1]
        for row in fetched
    )


def test_empty_store_has_no_keys_and_cannot_be_overwritten(spark, tmp_path):
    store = write(documents(spark, []), tmp_path)
    assert store.fetch(documents(spark, [(1, "")])).isEmpty()
    with pytest.raises(KeyError):
        store[1]
    with pytest.raises(FileExistsError):
        write(documents(spark, [(1, "")]), tmp_path)
