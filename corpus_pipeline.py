"""Corpus pipeline from raw documents to token ids: quality filtering, deduplication, source mixing and encoding.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage processes texts
without truncation, treats null text as empty and returns no rows for empty input. All stages except the last leave
the rows they return unmodified, including any extra columns, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from volgauge.llm.exact_dedup import drop_copies
from volgauge.llm.mixing import Mix
from volgauge.llm.near_dedup import drop_near_duplicates
from volgauge.llm.quality import QualityModel
from volgauge.llm.queries import (
    PIECE_MODEL,
    cycled_weights,
    piece_round_trips,
    read_corpus_table,
    tokenizer_file,
    read_training_labels,
)
from volgauge.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the labels in ``sf_dir``. Keep all rows if no label applies.

    Predictions depend only on the text, so duplicate rows and null ids or sources get no special treatment.
    """
    return QualityModel.fit(docs, read_training_labels(spark, sf_dir)).accepted(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, including empty ones, by text after collapsing runs of whitespace.

    Keep the row with the smallest id, nulls last. Exactly one row is kept even for ties or identical rows.
    """
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, linked by Jaccard similarity >= 0.8 on five-word shingles.

    The row is selected as in ``remove_copies``. Texts without words never match, so they are all kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents, up to three times each, so word counts per source follow the cyclic weights 5, 2, 1.

    The null source sorts last, texts without words are dropped, and duplicate rows count as separate documents.
    """
    return Mix.plan(docs, cycled_weights).whole_documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as SentencePiece ids and verify by decoding. Empty texts have no ids."""
    return piece_round_trips(docs, tokenizer_file(PIECE_MODEL))


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_copies),
    ("minhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
