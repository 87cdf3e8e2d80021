"""Holdout splitting and sampling of labelled documents for training text classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volgauge.sources.scratch import materialize

_NUM_FOLDS = 5


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% of ids held out for evaluation. Null ids are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS == 0, F.lit(False)
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label: Column, max_ids: int
) -> DataFrame:
    """Return ``draw`` (the id hash), ``label`` and ``text`` for up to ``max_ids`` labelled ids with the lowest hashes.

    Null ids and labels are dropped. If an id has multiple labels, the maximum is used. The sampled labels are
    broadcast to avoid shuffling the text.
    """
    labelled = (
        labels.select("doc_id", label.alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    labelled = labelled.join(documents.select("doc_id").distinct(), "doc_id", "semi")
    labelled = materialize(labelled.withColumn("draw", F.xxhash64("doc_id")))
    # Hashes are uniform, so this cutoff keeps the lowest ones while sending few extra rows to the top-k task.
    cutoff = min(
        2**64 * (2 * max_ids + 100) // max(labelled.count(), 1) - 2**63, 2**63 - 1
    )
    sampled = labelled.filter(F.col("draw") <= cutoff).orderBy("draw").limit(max_ids)
    return (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled), "doc_id")
        .select("draw", "label", "text")
    )
