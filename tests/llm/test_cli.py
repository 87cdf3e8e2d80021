import json

import pytest

from tests.llm.support import documents, prose
from tests.support import collect_sorted_rows
from volgauge.llm.cli import main
from volgauge.llm.queries import BYTE_PAIR_TOKENIZER, PIECE_MODEL, tokenizer_file
from volgauge.llm.token_store import TokenStore
from volgauge.sources.tables import table_path


@pytest.fixture
def run(spark, capsys):
    def run_command(name, *args, **options):
        main(
            [
                name,
                *args,
                *(
                    f"--{option.replace('_', '-')}={value}"
                    for option, value in options.items()
                ),
            ]
        )
        return json.loads(capsys.readouterr().out)

    return run_command


@pytest.fixture
def corpus(spark, tmp_path):
    rows = [
        (1, prose(1), "web"),
        (2, prose(1), "web"),
        (3, prose(1) + " more", "web"),
        (4, prose(4), "books"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "corpus"))
    return tmp_path / "corpus"


def test_commands_chain_from_raw_documents_to_shards(spark, run, corpus, tmp_path):
    exact_path, near_path, mixed_path, shards_path = (
        tmp_path / name for name in ("exact", "near", "mixed", "shards")
    )
    assert run("remove-copies", input_path=corpus, output_path=exact_path) == {
        "input_rows": 4,
        "output_rows": 3,
    }
    assert (
        run(
            "remove-near-copies",
            input_path=exact_path,
            output_path=near_path,
            threshold=0.9,
        )["output_rows"]
        == 2
    )
    weight_args = "--sources web books --weights 1 3".split()
    run(
        "mix",
        *weight_args,
        input_path=near_path,
        output_path=mixed_path,
        budget=2,
        block_words=10,
    )
    run("shard", input_path=mixed_path, output_path=shards_path, shards=2)
    sharded_df = spark.read.parquet(str(shards_path))
    assert collect_sorted_rows(sharded_df, "doc_id") == [(1,), (4,), (4,), (4,)]
    assert collect_sorted_rows(sharded_df, "shard", "slot") == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
    ]


def test_existing_output_is_not_overwritten(spark, run, corpus):
    with pytest.raises(FileExistsError):
        run("remove-copies", input_path=corpus, output_path=corpus)
    assert spark.read.parquet(str(corpus)).count() == 4


def test_writes_sentencepiece_and_bpe_encodings(spark, run, corpus, tmp_path):
    report = run(
        "encode",
        input_path=corpus,
        model_path=tokenizer_file(PIECE_MODEL),
        output_path=tmp_path / "ids",
    )
    assert report == {"input_rows": 4, "output_rows": 4, "altered_texts": 0}
    store_path = str(tmp_path / "store")
    tokenizer_path = tokenizer_file(BYTE_PAIR_TOKENIZER)
    report = run(
        "store-tokens",
        input_path=corpus,
        tokenizer_path=tokenizer_path,
        output_path=store_path,
        end_id=7,
        shards=2,
    )
    assert report["indexed_ids"] == 4 and TokenStore.open(spark, store_path)[4][-1] == 7


def test_saved_classifiers_are_applied(run, small_data, tmp_path):
    docs_path, labels_path = (
        table_path(small_data, name) for name in ("documents", "labels")
    )
    run(
        "train-quality",
        input_path=docs_path,
        labels_path=labels_path,
        model_path=tmp_path / "quality",
    )
    report = run(
        "filter-quality",
        input_path=docs_path,
        model_path=tmp_path / "quality",
        output_path=tmp_path / "kept",
    )
    assert 0 < report["output_rows"] < report["input_rows"]
    run(
        "train-toxicity",
        input_path=docs_path,
        labels_path=labels_path,
        model_path=tmp_path / "toxicity",
    )
    report = run(
        "score-toxicity",
        input_path=docs_path,
        model_path=tmp_path / "toxicity",
        output_path=tmp_path / "scored",
    )
    assert report["toxic_rows"] < report["output_rows"] == report["input_rows"]


def test_format_chat_applies_token_budget(spark, run, small_data, tmp_path):
    input_path = table_path(small_data, "conversations")
    output_path = str(tmp_path / "windows")
    report = run(
        "format-chat",
        input_path=input_path,
        output_path=output_path,
        tokens=200,
        history=20,
    )
    assert (
        spark.read.parquet(output_path).filter("n_tokens > 200").count()
        == report["oversized_windows"]
    )


def test_search_vectors_uses_saved_index(run, small_data, tmp_path):
    vectors_path = table_path(small_data, "embeddings")
    index_path = tmp_path / "index"
    run("index-vectors", input_path=vectors_path, output_path=index_path, degree=8)
    report = run(
        "search-vectors",
        input_path=vectors_path,
        index_path=index_path,
        output_path=tmp_path / "found",
        count=3,
    )
    assert report["output_rows"] == 3 * report["input_rows"]
