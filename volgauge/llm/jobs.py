"""Batch jobs that run the text operators on input and output paths. Each returns a JSON-serialisable report.

Tables are stored as Parquet. Jobs never overwrite: they raise ``FileExistsError`` up front if the output exists.
"""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from volgauge.llm.chat import WindowBudget, format_conversations
from volgauge.llm.exact_dedup import drop_copies
from volgauge.llm.graph import GraphSettings
from volgauge.llm.mixing import Mix, MixSettings
from volgauge.llm.near_dedup import drop_near_duplicates
from volgauge.llm.neighbours import GraphIndex
from volgauge.llm.pieces import encode_pieces
from volgauge.llm.quality import ACCEPTANCE_THRESHOLD, QualityModel
from volgauge.llm.sharding import shuffle_into_shards, write_shards
from volgauge.llm.sketches import SimilaritySettings
from volgauge.llm.token_store import TokenStore
from volgauge.llm.toxicity import ToxicityModel
from volgauge.sources.filesystem import exists

Report = dict[str, Any]


def train_quality(
    spark: SparkSession, input_path: str, labels_path: str, model_path: str
) -> Report:
    """Fit the quality classifier on documents whose ``quality`` label is 0 or 1, and save it."""
    _require_new_path(spark, model_path)
    QualityModel.fit(
        spark.read.parquet(input_path), spark.read.parquet(labels_path)
    ).save(spark, model_path)
    return {"model_path": model_path}


def filter_quality(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    threshold: float = ACCEPTANCE_THRESHOLD,
) -> Report:
    """Keep the documents that a saved quality classifier scores at or above the threshold."""
    model = QualityModel.load(spark, model_path)
    return _run_transform(
        spark,
        input_path,
        output_path,
        lambda documents: model.accepted(documents, threshold),
    )


def train_toxicity(
    spark: SparkSession,
    input_path: str,
    labels_path: str,
    model_path: str,
    label: str = "toxic",
) -> Report:
    """Fit the toxicity model on ordinal severity labels starting at 0, and save it."""
    _require_new_path(spark, model_path)
    model = ToxicityModel.fit(
        spark.read.parquet(input_path), spark.read.parquet(labels_path), label
    )
    model.save(spark, model_path)
    return {"model_path": model_path, "grades": model.grades.tolist()}


def score_toxicity(
    spark: SparkSession, input_path: str, model_path: str, output_path: str
) -> Report:
    """Score each document with a saved toxicity model, adding its expected severity, grade and ``toxic`` flag."""
    report = _run_transform(
        spark, input_path, output_path, ToxicityModel.load(spark, model_path).score
    )
    return report | {
        "toxic_rows": spark.read.parquet(output_path).filter("toxic").count()
    }


def remove_copies(spark: SparkSession, input_path: str, output_path: str) -> Report:
    """Deduplicate documents whose texts are identical after whitespace normalisation."""
    return _run_transform(spark, input_path, output_path, drop_copies)


def remove_near_copies(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    resemblance: SimilaritySettings = SimilaritySettings(),
) -> Report:
    """Keep one document per near-duplicate cluster, based on the Jaccard similarity of word shingles."""
    return _run_transform(
        spark,
        input_path,
        output_path,
        lambda documents: drop_near_duplicates(documents, resemblance),
    )


def mix_sources(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    sources: Sequence[str],
    weights: Sequence[float],
    settings: MixSettings = MixSettings(),
) -> Report:
    """Resample whole documents so that word counts per source match the weights. Unlisted sources are dropped."""
    source_weights = dict(zip(sources, weights, strict=True))
    return _run_transform(
        spark,
        input_path,
        output_path,
        lambda documents: Mix.plan(
            documents, source_weights, settings
        ).whole_documents(),
    )


def shard_documents(
    spark: SparkSession, input_path: str, output_path: str, shards: int, seed: int = 0
) -> Report:
    """Shuffle the documents uniformly into one directory per shard. Shard sizes differ by at most one row."""
    _require_new_path(spark, output_path)
    documents = spark.read.parquet(input_path)
    write_shards(shuffle_into_shards(documents, shards, seed), output_path)
    return {"input_rows": documents.count(), "shards": shards}


def format_chat(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    budget: WindowBudget = WindowBudget(),
) -> Report:
    """Format conversation turns as training windows with loss masks."""
    report = _run_transform(
        spark,
        input_path,
        output_path,
        lambda turns: format_conversations(turns, budget),
    )
    return report | {
        "oversized_windows": spark.read.parquet(output_path).filter("oversized").count()
    }


def encode_documents(
    spark: SparkSession, input_path: str, model_path: str, output_path: str
) -> Report:
    """Add SentencePiece token ids to each document and count the texts that fail an encode/decode round trip."""
    report = _run_transform(
        spark,
        input_path,
        output_path,
        lambda documents: encode_pieces(documents, model_path),
    )
    return report | {
        "altered_texts": spark.read.parquet(output_path)
        .filter("NOT round_trip")
        .count()
    }


def store_tokens(
    spark: SparkSession,
    input_path: str,
    tokenizer_path: str,
    output_path: str,
    end_id: int,
    shards: int | None = None,
) -> Report:
    """Write the documents' token ids as raw binary shards, indexed by ``doc_id``."""
    _require_new_path(spark, output_path)
    store = TokenStore.write(
        spark.read.parquet(input_path), output_path, tokenizer_path, end_id, shards
    )
    return {
        "indexed_ids": sum(key_count for _, key_count in store.parts),
        "id_type": store.id_type,
    }


def index_vectors(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    settings: GraphSettings = GraphSettings(),
) -> Report:
    """Build and save a graph index for a table of embeddings."""
    return _run_transform(
        spark,
        input_path,
        output_path,
        lambda embeddings: GraphIndex.build(embeddings, settings).nodes,
    )


def search_vectors(
    spark: SparkSession, input_path: str, index_path: str, output_path: str, count: int
) -> Report:
    """Search a saved index for the top ``count`` neighbours of each query embedding by inner product."""
    index = GraphIndex.load(spark, index_path)
    return _run_transform(
        spark, input_path, output_path, lambda queries: index.search(queries, count)
    )


def _require_new_path(spark: SparkSession, path: str) -> None:
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def _run_transform(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    transform: Callable[[DataFrame], DataFrame],
) -> Report:
    _require_new_path(spark, output_path)
    input_df = spark.read.parquet(input_path)
    transform(input_df).write.parquet(output_path)
    return {
        "input_rows": input_df.count(),
        "output_rows": spark.read.parquet(output_path).count(),
    }
