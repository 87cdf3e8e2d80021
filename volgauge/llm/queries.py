"""Predefined jobs over a directory containing the ``documents``, ``labels`` and ``embeddings`` tables."""

import os
from collections.abc import Sequence
from fractions import Fraction
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volgauge.llm.chat import format_conversations, parse_turns
from volgauge.llm.exact_dedup import mark_exact_duplicates
from volgauge.llm.frames import text_or_empty
from volgauge.llm.mixing import Mix
from volgauge.llm.near_dedup import mark_near_duplicates
from volgauge.llm.neighbours import GraphIndex
from volgauge.llm.pieces import encode_pieces
from volgauge.llm.quality import QualityModel
from volgauge.llm.sharding import shuffle_into_shards
from volgauge.llm.sketches import SimilaritySettings
from volgauge.llm.token_store import TokenStore
from volgauge.llm.toxicity import ToxicityModel
from volgauge.llm.training import is_held_out
from volgauge.sources.scratch import scratch_folder
from volgauge.sources.tables import table_path

BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the local directory in ``TOKENIZER_DIR``."""
    return (
        f"{folder}/{name}"
        if folder
        else f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"
    )


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the 20% holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def cycled_weights(sources: Sequence[str | None]) -> list[int]:
    """Return one weight per source, cycling through 5, 2 and 1."""
    return list(islice(cycle((5, 2, 1)), len(sources)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, prediction and holdout flag."""
    documents = read_corpus_table(spark, data_dir)
    scored = QualityModel.fit(documents, read_training_labels(spark, data_dir)).score(
        documents
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into 24 shards of equal row count; return their positions, post-shuffle sizes and checksums."""
    text_bytes = text_or_empty().cast("binary")
    return shuffle_into_shards(read_corpus_table(spark, data_dir), shards=24).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return GraphIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % 20 == 0), count=20
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, fetch each by key, and return its start offset, length and checksum."""
    documents = read_corpus_table(spark, data_dir)
    store = TokenStore.write(
        documents, scratch_folder(spark), tokenizer_file(BYTE_PAIR_TOKENIZER), end_id=0
    )
    return store.fetch(documents).select(
        "doc_id", "start", "n_tokens", F.crc32("payload").alias("ids_crc32")
    )


def piece_round_trips(documents: DataFrame, model_path: str) -> DataFrame:
    """Return each row's ``doc_id``, SentencePiece ``ids``, ``n_tokens`` and whether the ids decode to its text."""
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encode_pieces(documents, model_path).select(
        "doc_id", "ids", n_tokens, "round_trip"
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids with a round-trip check."""
    return piece_round_trips(
        read_corpus_table(spark, data_dir), tokenizer_file(PIECE_MODEL)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix, with source weights cycling 5, 2, 1."""
    return Mix.plan(read_corpus_table(spark, data_dir), cycled_weights).usage()


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations into windows, parse them back, and hash the turns and the text selected by the loss mask."""
    windows = parse_turns(format_conversations(turns))
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    part = F.struct(
        "position",
        F.array_join(lines, "").alias("turns"),
        F.array_join("loss_texts", "").alias("loss"),
    )
    conversations = windows.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sort_array(F.collect_list(part)).alias("parts"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    loss_text = F.array_join("parts.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        F.size("parts").alias("n_windows"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, after whitespace normalisation."""
    return mark_exact_duplicates(read_corpus_table(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.85."""
    return mark_near_duplicates(
        read_corpus_table(spark, data_dir),
        SimilaritySettings(words=3, threshold=Fraction(85, 100)),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity prediction, expected severity and holdout flag."""
    documents = read_corpus_table(spark, data_dir)
    scored = ToxicityModel.fit(documents, read_training_labels(spark, data_dir)).score(
        documents
    )
    return scored.select(
        "doc_id",
        "toxic",
        "toxicity",
        "severity",
        "grade",
        is_held_out().alias("held_out"),
    )
