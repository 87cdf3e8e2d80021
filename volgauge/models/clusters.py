"""Unsupervised market state clustering with k-means."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volgauge.models.vectors import as_vector
from volgauge.schema import require_columns
from volgauge.sources.filesystem import read_json, write_json

_MAX_ITERATIONS = 500
_STEP_TOLERANCE = 0.002
# A centroid has converged if it is within this distance of the mean of its assigned points.
_CONVERGENCE_DISTANCE = 0.01
_SEEDS = range(42, 52)


@dataclass(frozen=True)
class MarketStates:
    """Cluster centroids over the feature columns in ``coordinates``, indexed from 0."""

    coordinates: list[str]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        coordinates: Sequence[str],
        ordered_by: str,
        count: int = 3,
    ) -> "MarketStates":
        """Fit ``count`` centroids, or one per distinct point if there are fewer, sorted by ascending ``ordered_by``.

        MLlib may initialise too few centroids or leave a cluster empty, so each fit is validated.
        """
        require_columns(train, coordinates)
        features_df = train.select(as_vector(coordinates).alias("features"))
        axis = list(coordinates).index(ordered_by)
        for seed in _SEEDS:
            model = KMeans(
                k=count, maxIter=_MAX_ITERATIONS, tol=_STEP_TOLERANCE, seed=seed
            ).fit(features_df)
            centres = sorted(
                (centre.tolist() for centre in model.clusterCenters()),
                key=lambda c: (c[axis], c),
            )
            states = cls(list(coordinates), centres)
            if states._have_settled(train, count):
                return states
        raise RuntimeError(f"k-means did not settle from any of {len(_SEEDS)} starts")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MarketStates":
        return cls(**read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(spark, path, asdict(self))

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the nearest centroid's index as ``state`` (lowest on ties) and the Euclidean ``distance`` to it."""

        def distance_to(centre: list[float]) -> Column:
            offsets = [
                F.col(name) - value
                for name, value in zip(self.coordinates, centre, strict=True)
            ]
            return F.sqrt(sum(offset * offset for offset in offsets))

        distances = F.array(*map(distance_to, self.centres))
        nearest_index = (F.array_position(distances, F.col("distance")) - 1).cast("int")
        return rows.withColumn("distance", F.array_min(distances)).withColumn(
            "state", nearest_index
        )

    def _have_settled(self, train: DataFrame, count: int) -> bool:
        mean = F.array(*map(F.avg, self.coordinates)).alias("mean")
        cluster_stats = (
            self.assign(train)
            .groupBy("state")
            .agg(mean, F.max("distance").alias("radius"))
            .collect()
        )
        all_radii_zero = all(
            math.isclose(row.radius, 0, abs_tol=1e-9) for row in cluster_stats
        )
        return (
            len(cluster_stats) == len(self.centres)
            and (len(cluster_stats) == count or all_radii_zero)
            and all(
                math.dist(row.mean, self.centres[row.state]) <= _CONVERGENCE_DISTANCE
                for row in cluster_stats
            )
        )
