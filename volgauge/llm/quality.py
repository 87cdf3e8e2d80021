"""A quality classifier using gradient-boosted trees over document-level text statistics."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volgauge.llm.boosting import BoostedTrees, BoostingSettings
from volgauge.llm.frames import text_or_empty
from volgauge.llm.statistics import STATISTIC_NAMES, text_statistics
from volgauge.llm.training import sample_labelled_documents
from volgauge.llm.workers import prepare_workers
from volgauge.sources.filesystem import read_json, write_json

ACCEPTANCE_THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Scores a text from 0 (low quality) to 1 (suitable for training). The score depends only on the text.

    Null texts are treated as empty, texts are never truncated, and identical texts get the same score.
    """

    trees: BoostedTrees

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_rows: int = 50_000,
        settings: BoostingSettings = BoostingSettings(),
    ) -> "QualityModel":
        """Train on a hash-based sample of at most ``max_rows`` documents labelled 0 or 1 in ``labels``.

        Features are computed on the executors, so texts are never collected. With no labelled documents, every text
        scores 0.5.
        """
        prepare_workers(documents.sparkSession)

        @F.arrow_udf("array<double>")
        def extract_features(texts: pa.Array) -> pa.Array:
            values = text_statistics(texts)
            return pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * len(STATISTIC_NAMES), values.ravel()
            )

        sample = sample_labelled_documents(
            documents, labels.filter(F.col(label).isin(0, 1)), F.col(label), max_rows
        )
        features_df = sample.select(
            "draw", "label", extract_features(text_or_empty()).alias("inputs")
        )
        table = features_df.orderBy(*features_df.columns).limit(max_rows).toArrow()
        features = (
            pc.list_flatten(table["inputs"])
            .to_numpy()
            .reshape(-1, len(STATISTIC_NAMES))
        )
        return cls(BoostedTrees.fit(features, table["label"].to_numpy(), settings))

    def score(
        self, documents: DataFrame, threshold: float = ACCEPTANCE_THRESHOLD
    ) -> DataFrame:
        """Add ``score`` and ``predicted`` (1 if the score is at least ``threshold``, else 0). Requires no shuffle."""
        scored = documents.withColumn("score", self._score(documents.sparkSession))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def accepted(
        self, documents: DataFrame, threshold: float = ACCEPTANCE_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged."""
        return documents.filter(self._score(documents.sparkSession) >= threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one JSON file."""
        write_json(
            spark,
            path,
            {
                name: np.asarray(values).tolist()
                for name, values in vars(self.trees).items()
            },
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by ``save``."""
        return cls(
            BoostedTrees(
                **{
                    name: np.array(values)
                    for name, values in read_json(spark, path).items()
                }
            )
        )

    def _score(self, spark: SparkSession) -> Column:
        prepare_workers(spark)

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            return pa.array(self.trees.probabilities(text_statistics(texts)))

        return predict_quality(text_or_empty())
