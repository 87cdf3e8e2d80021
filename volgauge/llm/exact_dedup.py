"""Exact deduplication using a sharded cuckoo filter index of text digests.

Texts are compared after collapsing each run of ASCII whitespace to a single space; null is treated as empty. A text
whose digest misses the filter is new, so its content is never shuffled. Only texts with a filter hit are grouped by
content and compared in full, which eliminates false positives.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volgauge.llm.cuckoo import CuckooFilter, RefCountedFilter
from volgauge.llm.frames import (
    deduplicate_by_group,
    broadcast_if_small,
    unused_column_names,
    text_or_empty,
)
from volgauge.llm.workers import prepare_workers
from volgauge.operators.sizing import get_shuffle_partitions
from volgauge.sources.filesystem import read_json, write_json
from volgauge.sources.literals import create_local_dataframe
from volgauge.sources.scratch import materialize

_SHARD_ROWS = 250_000
_FILTER_SCHEMA = (
    "shard long, slots binary, digests array<long>, rows array<long>, hits array<long>"
)
_TABLES = ("content", "entries", "filters")


def mark_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the exact-duplicate group of each document. See ``DigestIndex.groups`` for the output columns."""
    return DigestIndex.build(documents).groups()


def drop_copies(documents: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping one unchanged row with the smallest id per group, even if rows are identical."""
    candidate_ids = DigestIndex.build(documents).suspects()
    return _join_on_doc_id(documents, candidate_ids, "anti").union(
        deduplicate_by_group(
            _join_on_doc_id(documents, candidate_ids), _normalise_whitespace()
        )
    )


@dataclass(frozen=True)
class DigestIndex:
    """An index of document ``content``, digests (``entries``) and one cuckoo filter per digest shard.

    The index is immutable: ``insert`` and ``delete`` return a new instance.
    """

    content: DataFrame
    entries: DataFrame
    filters: DataFrame
    shards: int

    @classmethod
    def build(cls, documents: DataFrame) -> "DigestIndex":
        """Index all documents, using enough shards to keep each filter small."""
        return cls._sharded(
            documents.select("doc_id", "text"),
            materialize(_build_index_entries(documents)),
        )

    def insert(self, documents: DataFrame) -> "DigestIndex":
        """Return a new index with the documents added, resharding if the shards grow too large."""
        new_entries = materialize(_build_index_entries(documents))
        content = self.content.union(documents.select("doc_id", "text"))
        entries = self.entries.union(new_entries)
        if entries.count() > 2 * _SHARD_ROWS * self.shards:
            return self._sharded(content, entries)
        return DigestIndex(
            content,
            entries,
            _update_filters(self.filters, new_entries, self.shards, 1),
            self.shards,
        )

    def delete(self, ids: DataFrame) -> "DigestIndex":
        """Return a new index without the rows whose ``doc_id`` is in ``ids``. Unknown ids are ignored."""
        ids = broadcast_if_small(ids.select("doc_id").distinct())
        content, entries = (
            _join_on_doc_id(table, ids, "anti")
            for table in (self.content, self.entries)
        )
        filters = _update_filters(
            self.filters, _join_on_doc_id(self.entries, ids), self.shards, -1
        )
        return DigestIndex(content, entries, filters, self.shards)

    def suspects(self) -> DataFrame:
        """Return each ``doc_id`` whose digest had a filter hit: all duplicates plus a few false positives."""
        return _get_ids_for_digests(
            self.entries, self.filters.select(F.explode("hits").alias("digest"))
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each indexed row.

        The hash is computed on the normalised text. Each group keeps its smallest id, and keeps a null id only if it
        has no other. Null and empty texts form one group. Identical rows get the same result and each counts towards
        the group size. An empty index returns no rows.
        """
        verified_groups = _group_distinct_texts(self.content, self.suspects()).filter(
            "group_size > 1"
        )
        duplicate_groups = verified_groups.select(
            F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size"
        )
        keep_id = F.coalesce("keep_id", "doc_id")
        return self.entries.join(
            broadcast_if_small(duplicate_groups), "text_sha256", "left"
        ).select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
            "text_sha256",
        )

    def matches(self, documents: DataFrame) -> DataFrame:
        """Return the ``doc_id`` of each document whose text is already indexed, with the matching ``keep_id``.

        Probes the filter slots, then verifies the hits against the indexed content.
        """
        prepare_workers(documents.sparkSession)
        query_entries = materialize(_build_index_entries(documents))
        digests = (
            query_entries.select("digest", _shard_id(self.shards))
            .distinct()
            .groupBy("shard")
        )
        slots = self.filters.select("shard", "slots").groupBy("shard")
        hits = materialize(
            slots.cogroup(digests).applyInArrow(_probe_shard, "digest long")
        )
        indexed_texts = materialize(
            _group_distinct_texts(
                self.content, _get_ids_for_digests(self.entries, hits)
            )
        )
        candidates = _join_on_doc_id(
            documents, _get_ids_for_digests(query_entries, hits)
        ).select("doc_id", _normalise_whitespace().alias("content"))
        return candidates.join(indexed_texts, "content").select("doc_id", "keep_id")

    def save(self, folder: str) -> None:
        """Write the index to ``folder``, which must not already contain one."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        write_json(
            self.content.sparkSession, f"{folder}/index.json", {"shards": self.shards}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "DigestIndex":
        """Load an index written by ``save``."""
        tables = (spark.read.parquet(f"{folder}/{name}") for name in _TABLES)
        return cls(*tables, read_json(spark, f"{folder}/index.json")["shards"])

    @classmethod
    def _sharded(cls, content: DataFrame, entries: DataFrame) -> "DigestIndex":
        shards = max(
            4 * get_shuffle_partitions(entries), entries.count() // _SHARD_ROWS + 1
        )
        empty_filters = create_local_dataframe(entries.sparkSession, [], _FILTER_SCHEMA)
        return cls(
            content, entries, _update_filters(empty_filters, entries, shards, 1), shards
        )


def _normalise_whitespace() -> Column:
    """Collapse each run of whitespace to a single space. The pattern skips runs that are already a single space."""
    return F.regexp_replace(text_or_empty(), r"\s(?:\s+|(?<! ))", " ")


def _build_index_entries(documents: DataFrame) -> DataFrame:
    hashed = documents.select(
        "doc_id", F.sha2(_normalise_whitespace(), 256).alias("text_sha256")
    )
    return hashed.withColumn("digest", F.xxhash64("text_sha256"))


def _shard_id(shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard")


def _get_ids_for_digests(entries: DataFrame, digests: DataFrame) -> DataFrame:
    return broadcast_if_small(
        entries.join(broadcast_if_small(digests), "digest", "semi")
        .select("doc_id")
        .distinct()
    )


def _join_on_doc_id(rows: DataFrame, ids: DataFrame, how: str = "semi") -> DataFrame:
    (join_key,) = unused_column_names(rows, "listed")
    return rows.join(
        ids.toDF(join_key), F.col("doc_id").eqNullSafe(F.col(join_key)), how
    )


def _group_distinct_texts(content: DataFrame, ids: DataFrame) -> DataFrame:
    """Group the documents in ``ids`` by normalised text. Map-side aggregation allows groups of any size."""
    grouped = _join_on_doc_id(content, ids).groupBy(
        _normalise_whitespace().alias("content")
    )
    return grouped.agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )


def _update_filters(
    filters: DataFrame, entries: DataFrame, shards: int, sign: int
) -> DataFrame:
    """Return the filters with ``entries`` inserted (``sign`` 1) or deleted (-1), pre-aggregating digests per task."""
    prepare_workers(entries.sparkSession)

    def aggregate_changes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = Counter(
            digest
            for batch in batches
            for digest in batch["digest"].to_numpy().tolist()
        )
        if counts:
            yield pa.record_batch(
                {
                    "digest": list(counts),
                    "change": [sign * count for count in counts.values()],
                }
            )

    changes = (
        entries.select("digest")
        .mapInArrow(aggregate_changes, "digest long, change long")
        .select("*", _shard_id(shards))
    )
    cogrouped = filters.groupBy("shard").cogroup(changes.groupBy("shard"))
    return materialize(cogrouped.applyInArrow(_update_shard, _FILTER_SCHEMA))


def _update_shard(
    key: tuple[pa.Scalar], stored: pa.Table, changes: pa.Table
) -> pa.Table:
    shard_filter = RefCountedFilter()
    for row in stored.to_pylist():
        counts = dict(zip(row["digests"], row["rows"], strict=True))
        shard_filter = RefCountedFilter(
            CuckooFilter(row["slots"]), counts, set(row["hits"])
        )
    for digest, delta in sorted(
        zip(changes["digest"].to_pylist(), changes["change"].to_pylist(), strict=True)
    ):
        if delta > 0:
            shard_filter.insert(digest, delta)
        else:
            shard_filter.delete(digest, -delta)
    list_values = {
        "digests": shard_filter.rows,
        "rows": shard_filter.rows.values(),
        "hits": sorted(shard_filter.hits),
    }
    columns = {
        name: pa.array([list(values)], pa.list_(pa.int64()))
        for name, values in list_values.items()
    }
    return pa.table(
        {"shard": [key[0].as_py()], "slots": [bytes(shard_filter.filter)], **columns}
    )


def _probe_shard(stored: pa.Table, asked: pa.Table) -> pa.Table:
    filters = [CuckooFilter(slots) for slots in stored["slots"].to_pylist()]
    hits = [
        digest
        for shard_filter in filters
        for digest in asked["digest"].to_pylist()
        if digest in shard_filter
    ]
    return pa.table({"digest": pa.array(hits, pa.int64())})
