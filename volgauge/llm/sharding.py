"""Uniform shuffle into exactly sized shards, using a hypergeometric communication matrix (Gustedt, 2008).

Rows are hash-partitioned into blocks. The number of rows each block sends to each shard is sampled from its
distribution under a uniform permutation of all rows. Each block is then permuted and split by those counts, and each
shard permutes the rows it receives. The first permutation sorts only the row hashes, so the full rows are shuffled
just once. Only the count matrix is computed outside Spark SQL.
"""

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volgauge.llm.frames import (
    broadcast_if_small,
    unused_column_names,
    with_prefix_sums,
)
from volgauge.sources.scratch import materialize

# Maximum number of cells in the communication matrix, which limits its broadcast size.
_MAX_CELLS = 1 << 20


def shuffle_into_shards(
    df: DataFrame,
    shards: int,
    seed: int = 0,
    key_columns: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` within it. Shard sizes differ by at most 1.

    The assignment depends only on ``seed`` and ``key_columns``, so input partitioning and task retries do not affect
    it. Nulls and texts of any length are treated like any other value. Rows with duplicate keys are placed
    independently. If there are fewer rows than shards, the trailing shards are empty.
    """
    if not 1 <= shards <= _MAX_CELLS:
        raise ValueError(f"The number of shards must be from 1 to {_MAX_CELLS}")
    hash_col, block_col, splits_col, bucket_col, size_col = unused_column_names(
        df, "draw", "block", "cuts", "lane", "size"
    )
    hashed_df, hashes = _resolve_hash_collisions(
        df.withColumn(hash_col, F.xxhash64(F.lit(seed), *key_columns)), hash_col
    )
    num_blocks = min(math.isqrt(hashes.count()) + 1, _MAX_CELLS // shards)

    def rehash(salt: str) -> Column:
        return F.xxhash64(F.lit(salt), hash_col)

    block_id = F.pmod(rehash("block"), F.lit(num_blocks)).cast("int")
    splits = _cuts(
        hashes.select(block_id.alias("block"), F.col(hash_col).alias("draw")),
        num_blocks,
        shards,
        seed,
    )

    def assign_shards(input_df: DataFrame) -> DataFrame:
        """Assign each row a shard and a block-sized bucket within it, so that no task has to permute a whole shard."""
        shard = F.size(
            F.filter(
                F.coalesce(splits_col, F.array()),
                lambda split: split <= F.col(hash_col),
            )
        )
        joined = input_df.withColumn(block_col, block_id).join(
            F.broadcast(splits.toDF(block_col, splits_col)), block_col, "left"
        )
        return joined.withColumns(
            {
                "shard": shard,
                bucket_col: F.pmod(rehash("lane"), F.lit(num_blocks // shards + 1)),
            }
        )

    sharded = with_prefix_sums(
        assign_shards(hashed_df),
        F.lit(1),
        "shard",
        bucket_col,
        [rehash("slot")],
        "slot",
        size_col,
        assign_shards(hashes),
    )
    return sharded.drop(hash_col, block_col, splits_col, bucket_col, size_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``shuffle_into_shards`` to a new path, partitioned by shard with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def communication_matrix(
    block_sizes: Sequence[int], shards: int, seed: int
) -> np.ndarray:
    """Return the number of rows each block sends to each shard, sampling the free slots without replacement."""
    rng = np.random.default_rng(seed)
    base_size, remainder = divmod(sum(block_sizes), shards)
    capacity = [base_size + (shard < remainder) for shard in range(shards)]
    matrix = np.zeros((len(block_sizes), shards), np.int64)
    for block, unassigned in enumerate(block_sizes):
        remaining_capacity = sum(capacity)
        for shard in range(shards):
            remaining_capacity -= capacity[shard]
            matrix[block, shard] = assigned = _sample_hypergeometric(
                rng, capacity[shard], remaining_capacity, unassigned
            )
            capacity[shard] -= assigned
            unassigned -= assigned
    return matrix


def _resolve_hash_collisions(
    hashed_df: DataFrame, hash_col: str
) -> tuple[DataFrame, DataFrame]:
    """Rehash colliding rows, salted by row number. Return all rows and a materialized table of their hashes."""
    hashes = materialize(hashed_df.select(hash_col))
    duplicate_hashes = broadcast_if_small(
        hashes.groupBy(hash_col).count().filter("count > 1").select(hash_col)
    )
    if duplicate_hashes.isEmpty():
        return hashed_df, hashes
    partition_col, index_col, count_col = unused_column_names(
        hashed_df, "part", "number", "copies"
    )
    collisions = materialize(
        hashed_df.withColumn(partition_col, F.spark_partition_id()).join(
            duplicate_hashes, hash_col, "semi"
        )
    )
    numbered = with_prefix_sums(
        collisions, F.lit(1), hash_col, partition_col, [hash_col], index_col, count_col
    )
    rehashed = materialize(
        numbered.withColumn(hash_col, F.xxhash64(hash_col, index_col)).drop(
            partition_col, index_col, count_col
        )
    )
    return (
        hashed_df.join(duplicate_hashes, hash_col, "anti").unionByName(rehashed),
        hashes.join(duplicate_hashes, hash_col, "anti").union(
            rehashed.select(hash_col)
        ),
    )


def _cuts(hashes: DataFrame, num_blocks: int, shards: int, seed: int) -> DataFrame:
    """Return each block's split points: the hash values at which the next shard begins."""
    counts = dict(hashes.groupBy("block").count().collect())
    matrix = communication_matrix(
        [counts.get(block, 0) for block in range(num_blocks)], shards, seed
    )
    starts = F.from_json(
        F.lit(json.dumps((matrix.cumsum(axis=1) + 1).tolist())), "array<array<long>>"
    )
    start_ranks = hashes.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(starts).alias("block", "starts")
    )
    ranked = hashes.withColumn(
        "rank", F.row_number().over(Window.partitionBy("block").orderBy("draw"))
    )
    boundaries = ranked.join(
        F.broadcast(start_ranks.select("block", F.explode("starts").alias("rank"))),
        ["block", "rank"],
    )
    return materialize(
        boundaries.groupBy("block").agg(F.collect_list("draw").alias("cuts"))
    )


def _sample_hypergeometric(
    rng: np.random.Generator, num_good: int, num_bad: int, num_draws: int
) -> int:
    """Sample by inverting the CDF around the mean, since NumPy's sampler rejects populations of a billion or more."""
    mean = num_draws * num_good // max(num_good + num_bad, 1)
    half_width = 12 * math.isqrt(mean) + 40
    low = max(0, num_draws - num_bad, mean - half_width)
    high = min(num_draws, num_good, mean + half_width)
    k = np.arange(low, high, dtype=float)
    pmf_ratios = (
        (num_good - k) * (num_draws - k) / ((k + 1) * (num_bad - num_draws + k + 1))
    )
    log_weights = np.append(0.0, np.log(pmf_ratios).cumsum())
    cumulative = np.exp(log_weights - log_weights.max()).cumsum()
    return low + int(np.searchsorted(cumulative, rng.random() * cumulative[-1]))
