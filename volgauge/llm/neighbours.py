"""Approximate nearest neighbours by inner product, using beam search over one pruned graph per shard."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from volgauge.functions.numbers import is_finite
from volgauge.llm.graph import Graph, GraphSettings
from volgauge.llm.workers import prepare_workers
from volgauge.sources.scratch import materialize

_MIN_SHARDS = 4
_QUERIES_PER_BLOCK = 16_384

CandidateGenerator = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class GraphIndex:
    """A graph index with one row per node: ``shard``, ``dimensions``, ``node``, ``vec_ids``, ``vector``, ``edges``.

    ``vec_ids`` lists the ids that share the node's vector. Input rows need ``vec_id`` and ``embedding``; other columns
    are ignored. Rows are dropped if the id is null or the vector is null, empty, zero or has a null or non-finite
    component. For duplicate ids, the greatest vector is kept. Only vectors of the same dimension are compared. Empty
    inputs give empty results.
    """

    nodes: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        settings: GraphSettings = GraphSettings(),
        rows_per_shard: int = 10_000,
    ) -> "GraphIndex":
        """Index every vector. Sharding by id hash avoids skew from clustered or duplicate vectors."""
        prepare_workers(embeddings.sparkSession)
        n_shards = max(_MIN_SHARDS, embeddings.count() // rows_per_shard + 1)
        sharded = _prepare_vectors(embeddings).withColumn(
            "shard", _hash_bucket(n_shards)
        )
        groups = sharded.repartitionById(n_shards, "shard").groupBy(
            "shard", "dimensions"
        )
        schema = "shard int, dimensions int, node long, vec_ids array<long>, vector array<double>, edges array<int>"
        return cls(
            materialize(
                groups.applyInArrow(lambda rows: _build_shard(rows, settings), schema)
            )
        )

    def search(self, queries: DataFrame, count: int, beam: int = 96) -> DataFrame:
        """Find ``count`` approximate nearest neighbours per query, excluding its own id. Returns ``query_id``, 1-based
        ``rank``, ``vec_id`` and ``score`` (the double-precision inner product). Ties go to the smaller id.
        """

        def beam_search(
            nodes: pa.Table, vectors: np.ndarray, query_vectors: np.ndarray
        ) -> np.ndarray:
            return Graph(vectors, _to_matrix(nodes["edges"])).search(
                query_vectors, max(beam, count + 1)
            )

        return self._nearest(queries, count, beam_search)

    def search_exactly(self, queries: DataFrame, count: int) -> DataFrame:
        """Find the exact nearest neighbours by brute force. Used as the ground truth for ``recall``."""

        def select_all_nodes(
            _: pa.Table, vectors: np.ndarray, query_vectors: np.ndarray
        ) -> np.ndarray:
            return np.broadcast_to(
                np.arange(len(vectors)), (len(query_vectors), len(vectors))
            )

        return self._nearest(queries, count, select_all_nodes)

    def recall(self, queries: DataFrame, count: int, beam: int = 96) -> float | None:
        """Return the fraction of true nearest neighbours that ``search`` finds, or None if there are none to find."""
        exact = self.search_exactly(queries, count).drop("rank")
        approximate = self.search(queries, count, beam)
        joined = exact.join(approximate, ["query_id", "vec_id"], "left")
        return joined.agg(F.try_divide(F.count("rank"), F.count("*"))).first()[0]

    def save(self, path: str) -> None:
        """Write the index as a Parquet table at a new path."""
        self.nodes.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "GraphIndex":
        """Load an index written by ``save``."""
        return cls(spark.read.parquet(path))

    def _nearest(
        self, queries: DataFrame, count: int, get_candidates: CandidateGenerator
    ) -> DataFrame:
        """Search every shard with every query block, then merge the per-shard top-k results in one more shuffle."""
        prepare_workers(queries.sparkSession)
        n_shards = (self.nodes.agg(F.max("shard")).first()[0] or 0) + 1
        n_blocks = queries.count() // _QUERIES_PER_BLOCK + 1
        nodes = self.nodes.withColumn("block", _explode_buckets(n_blocks))
        query_blocks = (
            _prepare_vectors(queries)
            .withColumn("block", _hash_bucket(n_blocks))
            .withColumn("shard", _explode_buckets(n_shards))
        )
        key = ("shard", "block", "dimensions")
        nodes, query_blocks = (
            df.repartition(2 * n_shards * n_blocks, *key).groupBy(*key)
            for df in (nodes, query_blocks)
        )
        results = nodes.cogroup(query_blocks).applyInArrow(
            lambda shard, block: _search_shard(shard, block, count, get_candidates),
            "query_id long, vec_id long, score double",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return results.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            F.col("rank") <= count
        )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_valid = F.forall(vector, lambda value: is_finite(value)) & F.exists(
        vector, lambda value: value != 0
    )
    valid_rows = embeddings.filter(is_valid & F.col("vec_id").isNotNull())
    deduplicated = valid_rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(vector).alias("vector")
    )
    return deduplicated.withColumn("dimensions", F.size("vector"))


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _build_shard(rows: pa.Table, settings: GraphSettings) -> pa.Table:
    """Build one shard's graph. Identical vectors share a node, since duplicates would prune each other's edges."""
    ids = rows["vec_id"].to_numpy()
    vectors, nodes, counts = np.unique(
        _to_matrix(rows["vector"]), axis=0, return_inverse=True, return_counts=True
    )
    ids_by_node = pa.ListArray.from_arrays(
        np.append(0, counts.cumsum()), ids[np.lexsort((ids, nodes))]
    )
    order = np.random.default_rng(0).permutation(len(vectors))
    keys = {name: rows[name][: len(order)] for name in ("shard", "dimensions")}
    graph = {
        "vector": _to_list_array(vectors[order]),
        "edges": _to_list_array(Graph.build(vectors[order], settings).edges),
    }
    return pa.table(
        {
            **keys,
            "node": np.arange(len(order)),
            "vec_ids": ids_by_node.take(order),
            **graph,
        }
    )


def _search_shard(
    nodes: pa.Table, queries: pa.Table, count: int, get_candidates: CandidateGenerator
) -> pa.Table:
    """Return each query's top-k candidates. Ties go to the smaller id, so only each node's smallest ids are needed."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(nodes) and len(queries):
        nodes = nodes.sort_by("node")
        queries = queries.sort_by("vec_id")
        vectors = _to_matrix(nodes["vector"])
        query_vectors = _to_matrix(queries["vector"])
        ids_by_node = pc.list_slice(nodes["vec_ids"], 0, count + 1).to_numpy()
        all_candidates = get_candidates(nodes, vectors, query_vectors)
        for query_id, query, candidates in zip(
            queries["vec_id"].to_pylist(), query_vectors, all_candidates, strict=True
        ):
            scores = (vectors[candidates] * query).sum(axis=1)
            top_mask = scores >= np.sort(scores)[-count - 1 :][0]
            id_lists = ids_by_node[candidates[top_mask]]
            ids = np.concatenate(id_lists)
            scores = scores[top_mask].repeat(list(map(len, id_lists)))
            order = np.lexsort((ids, -scores))
            top_k = order[ids[order] != query_id][:count]
            results.append((np.full(len(top_k), query_id), ids[top_k], scores[top_k]))
    return pa.table(
        list(map(np.concatenate, zip(*results, strict=True))),
        ["query_id", "vec_id", "score"],
    )
