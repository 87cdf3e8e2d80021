"""Toxicity severity grading using ordinal (cumulative-link) regression on hashed words and word stems."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volgauge.llm.frames import unused_column_names, text_or_empty
from volgauge.llm.ordinal import SparseRows, exceedance_probabilities, fit_ordinal
from volgauge.llm.texts import (
    Terms,
    as_bytes,
    iter_text_chunks,
    hash_texts,
    splitmix64,
    count_row_code_pairs,
)
from volgauge.llm.training import sample_labelled_documents
from volgauge.llm.workers import prepare_workers
from volgauge.sources.filesystem import read_json, write_json
from volgauge.sources.scratch import materialize

_FEATURE_BITS = 21
_STEM_CHARACTERS = 5
_ENTRY_DTYPE = np.dtype([("column", np.int32), ("value", np.float32)])
# Smoothing pseudo-count, in documents, that shrinks the importance of rare features.
_PRIOR_DOCUMENTS = 10
_MIN_FEATURE_IMPORTANCE = 0.5
_MAX_ITERATIONS = 80


@dataclass(frozen=True)
class ToxicityModel:
    """Ordinal model with one weight per feature, shared across the ascending ``thresholds`` between ``grades``.

    Scores depend only on the text, so identical texts get identical scores. Null texts are scored as empty strings,
    and long texts are never truncated.
    """

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        max_rows: int = 20_000,
        max_entries: int = 6_000_000,
        penalty: float = 1.0,
    ) -> "ToxicityModel":
        """Fit the model to integer grades from 0 (non-toxic) upwards. A binary label is treated as two grades.

        Training data is sampled by hash and capped at ``max_rows`` documents and ``max_entries`` non-zero features. If
        the sample has only one grade, the model always predicts that grade. If it is empty, the model predicts 0.
        """
        sample = sample_labelled_documents(
            documents,
            labels.filter(F.col(label) >= 0),
            F.col(label).cast("int"),
            max_rows,
        )
        features, targets = _collect_training_data(sample, max_rows, max_entries)
        grades, ranks = np.unique(targets, return_inverse=True)
        if len(grades) < 2:
            return cls(
                np.array([grades.max(initial=0)]),
                np.zeros(0),
                np.zeros(0, np.int32),
                np.zeros(0),
            )
        importance = _compute_feature_importance(features, ranks)
        selected = importance > _MIN_FEATURE_IMPORTANCE
        weights, thresholds = fit_ordinal(
            features.only(selected),
            ranks,
            importance[selected],
            penalty,
            _MAX_ITERATIONS,
        )
        return cls(
            grades,
            thresholds,
            np.flatnonzero(selected).astype(np.int32),
            weights.astype(np.float32),
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``severity`` (expected grade), ``grade`` (median grade), ``toxicity`` (probability of a grade above 0)
        and ``toxic`` (whether the median grade is above 0) to each row. Does not require a shuffle.
        """
        prepare_workers(documents.sparkSession)

        @F.arrow_udf("severity double, grade int, toxicity double")
        def predict(texts: pa.Array) -> pa.Array:
            return self._judge(texts)

        (prediction_col,) = unused_column_names(documents, "judged")
        results = {
            name: F.col(prediction_col)[name]
            for name in ("severity", "grade", "toxicity")
        }
        scored = documents.withColumn(prediction_col, predict(text_or_empty()))
        return scored.withColumns(results | {"toxic": results["grade"] > 0}).drop(
            prediction_col
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one JSON file."""
        write_json(
            spark, path, {name: values.tolist() for name, values in vars(self).items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by ``save``."""
        return cls(
            **{
                name: np.array(values)
                for name, values in read_json(spark, path).items()
            }
        )

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        weights = np.zeros(1 << _FEATURE_BITS, np.float32)
        weights[self.features.astype(int)] = self.weights
        margins = np.concatenate(
            [
                _extract_features(chunk).times(weights)
                for chunk in iter_text_chunks(texts)
            ]
        )
        exceedance_probs = exceedance_probabilities(
            margins, np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        )
        grade_probs = -np.diff(exceedance_probs)
        median = self.grades[(exceedance_probs[:, 1:] > 0.5).sum(axis=1)].astype(
            np.int32
        )
        columns = [
            grade_probs @ self.grades + 0.0,
            median,
            exceedance_probs[:, int(self.grades[0] == 0)],
        ]
        return pa.StructArray.from_arrays(columns, ["severity", "grade", "toxicity"])


def _extract_features(texts: pa.LargeStringArray) -> SparseRows:
    """Compute sqrt(count per 100 words) for each hashed word and stem, adding 100 words to each text's length."""
    words = Terms.words(texts)
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pN]+", ""
    )
    term_hashes = (
        hash_texts(normalised),
        splitmix64(
            hash_texts(pc.utf8_slice_codeunits(normalised, 0, _STEM_CHARACTERS))
        ),
    )
    codes = np.concatenate(
        [
            (hashes >> 64 - _FEATURE_BITS).astype(np.int32)[words.codes]
            for hashes in term_hashes
        ]
    )
    rows, columns, counts = count_row_code_pairs(
        np.tile(words.rows, len(term_hashes)), codes
    )
    length_norms = np.bincount(words.rows, minlength=len(texts)) / 100 + 1
    return SparseRows(rows, columns, np.sqrt(counts / length_norms[rows]), len(texts))


def _extract_packed_features(texts: pa.Array) -> pa.Array:
    packed = []
    for features in map(_extract_features, iter_text_chunks(texts)):
        entries = np.empty(len(features.rows), _ENTRY_DTYPE)
        entries["column"], entries["value"] = features.columns, features.values
        packed += [
            row.tobytes()
            for row in np.split(
                entries, np.searchsorted(features.rows, range(1, features.height))
            )
        ]
    return pa.array(packed, pa.binary())


def _collect_training_data(
    sample: DataFrame, max_rows: int, max_entries: int
) -> tuple[SparseRows, np.ndarray]:
    """Collect features and labels from ``sample`` in ascending ``draw`` order, without exceeding either limit."""
    prepare_workers(sample.sparkSession)
    entries = F.arrow_udf(_extract_packed_features, "binary")(text_or_empty())
    features_df = materialize(sample.select("draw", "label", entries.alias("entries")))
    sizes = (
        features_df.groupBy("draw")
        .agg(F.count("*"), F.sum(F.length("entries")))
        .collect()
    )
    hashes, row_counts, byte_counts = np.array(sorted(sizes), np.int64).reshape(-1, 3).T
    excluded = hashes[
        (row_counts.cumsum() > max_rows)
        | (byte_counts.cumsum() > max_entries * _ENTRY_DTYPE.itemsize)
    ]
    capped_df = (
        features_df.filter(F.col("draw") < int(excluded[0]))
        if len(excluded)
        else features_df
    )
    table = capped_df.toArrow().sort_by(
        [("draw", "ascending"), ("entries", "ascending")]
    )
    data, offsets = as_bytes(table["entries"].cast(pa.large_binary()).combine_chunks())
    row_indices = np.arange(len(table), dtype=np.int32).repeat(
        np.diff(offsets) // _ENTRY_DTYPE.itemsize
    )
    features = SparseRows(
        row_indices,
        data.view(_ENTRY_DTYPE)["column"],
        data.view(_ENTRY_DTYPE)["value"],
        len(table),
    )
    return features, table["label"].to_numpy()


def _compute_feature_importance(features: SparseRows, ranks: np.ndarray) -> np.ndarray:
    """Return each feature's maximum squared log-count ratio across thresholds. Higher scores are regularised less."""
    total_counts = np.bincount(features.columns)
    importance = 0.0
    for rank in range(ranks.max()):
        pos_counts = np.bincount(
            features.columns[(ranks > rank)[features.rows]], minlength=len(total_counts)
        )
        pos_rate = (pos_counts.sum() + 1) / (total_counts.sum() + 2)
        ratios = (pos_counts / pos_rate + _PRIOR_DOCUMENTS) / (
            (total_counts - pos_counts) / (1 - pos_rate) + _PRIOR_DOCUMENTS
        )
        importance = np.maximum(importance, np.log(ratios) ** 2)
    return importance
