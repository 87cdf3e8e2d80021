"""Token ids stored in raw binary shards, with a minimal perfect hash index from ``doc_id`` to their location.

A store is a folder with three types of files. All binary data is little-endian:

- ``*.ids``: the token ids of consecutive documents, as uint16, or uint32 if the vocabulary requires it.
- ``*.index``: one index partition: the 32-bit perfect hash pilots, then one ``INDEX_RECORD_DTYPE`` record per slot.
- ``manifest.json``: the token id dtype and the ordered file lists. It is written last. Files that it does not list,
  such as the output of a failed task, are not part of the store.
"""

import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, chain, groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volgauge.llm.byte_pairs import text_encoder
from volgauge.llm.frames import integer_divide, text_or_empty
from volgauge.llm.perfect_hash import (
    bucket_count,
    compute_buckets,
    find_pilots,
    compute_fingerprints,
    compute_slots,
)
from volgauge.llm.texts import iter_text_chunks
from volgauge.llm.workers import prepare_workers
from volgauge.operators.sizing import get_shuffle_partitions
from volgauge.sources.filesystem import (
    exists,
    resolve_hadoop_path,
    publish_json,
    read_bytes,
    read_json,
)
from volgauge.sources.scratch import materialize

INDEX_RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("n_tokens", "<u4"), ("shard", "<i4")]
)

_PILOT_DTYPE = np.dtype("<i4")
_LOCATION_COLUMNS = ("shard", "offset", "n_tokens")
_KEYS_PER_PARTITION = 500_000
# Document ids are hashed modulo this prime before partitioning, so that evenly spaced ids do not cause skew.
_PARTITION_PRIME = 2_147_483_647
_PARTITION_MULTIPLIER = 1_327_217_885
_IDS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class TokenStore:
    """A persisted store. ``shards`` lists (file, starting token offset) pairs and ``parts`` (index file, key count)."""

    folder: str
    id_type: str
    shards: list[tuple[str | None, int]]
    parts: list[tuple[str | None, int]]

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        folder: str,
        tokenizer_path: str,
        end_id: int,
        shards: int | None = None,
    ) -> "TokenStore":
        """Tokenise each text in full, append ``end_id`` and write the token ids in ascending ``doc_id`` order.

        ``folder`` must not already contain a store, and must be accessible to PyArrow on every executor. A null or
        empty text is encoded as just ``end_id``. Every row is written, with duplicate document ids in a deterministic
        order and null ids last. The index points to the first row of each non-null ``doc_id``. Empty input produces
        an empty store. Other columns are ignored.
        """
        spark = documents.sparkSession
        if exists(spark, f"{folder}/manifest.json"):
            raise FileExistsError(f"{folder} already holds a token store")
        fs, path = resolve_hadoop_path(spark, folder)
        fs.mkdirs(path)
        folder = fs.makeQualified(path).toUri().toASCIIString()
        tokenizer_bytes = read_bytes(spark, tokenizer_path)
        id_type = (
            "<u2"
            if max(text_encoder(tokenizer_bytes).id_count - 1, end_id) < 1 << 16
            else "<u4"
        )
        shards = shards or get_shuffle_partitions(documents)
        prepare_workers(spark)

        locations = materialize(
            _write_shards(documents, folder, tokenizer_bytes, end_id, id_type, shards)
        )
        shard_stats = locations.groupBy("shard", "file").agg(
            F.sum("n_tokens").alias("size"), F.count("*").alias("rows")
        )
        by_shard = {row.shard: row for row in shard_stats.collect()}
        ordered_stats = map(by_shard.get, range(max(by_shard, default=0) + 1))
        shard_sizes = [
            (row.file, row.size) if row else (None, 0) for row in ordered_stats
        ]
        start_offsets = accumulate((size for _, size in shard_sizes[:-1]), initial=0)
        num_partitions = max(
            get_shuffle_partitions(documents),
            sum(row.rows for row in by_shard.values()) // _KEYS_PER_PARTITION + 1,
        )
        shard_files = [
            (name, start)
            for (name, _), start in zip(shard_sizes, start_offsets, strict=True)
        ]
        store = cls(
            folder,
            id_type,
            shard_files,
            _write_index(locations, folder, num_partitions),
        )
        manifest = {
            name: value for name, value in asdict(store).items() if name != "folder"
        }
        publish_json(spark, f"{path}/manifest.json", manifest)
        return store

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenStore":
        """Open the existing store in ``folder``."""
        fs, path = resolve_hadoop_path(spark, folder)
        return cls(
            fs.makeQualified(path).toUri().toASCIIString(),
            **read_json(spark, f"{folder}/manifest.json"),
        )

    def __getitem__(self, doc_id: int) -> np.ndarray:
        """Return a document's token ids in three reads (pilot, record, payload) without Spark, or raise ``KeyError``."""
        name, num_keys = self.parts[
            doc_id
            % _PARTITION_PRIME
            * _PARTITION_MULTIPLIER
            % _PARTITION_PRIME
            % len(self.parts)
        ]
        if not num_keys:
            raise KeyError(doc_id)
        fingerprint = compute_fingerprints(np.array([doc_id]))
        with _open_input_file(self.folder, name) as index:
            pilot = _read_array(
                index, _PILOT_DTYPE, compute_buckets(fingerprint, num_keys)[0], 1
            )
            (record,) = _read_array(
                index,
                INDEX_RECORD_DTYPE,
                compute_slots(fingerprint, pilot, num_keys)[0],
                1,
                _pilot_bytes(num_keys),
            )
        if record["fingerprint"] != fingerprint[0]:
            raise KeyError(doc_id)
        with _open_input_file(self.folder, self.shards[record["shard"]][0]) as shard:
            return _read_array(
                shard, np.dtype(self.id_type), record["offset"], record["n_tokens"]
            )

    def fetch(self, doc_ids: DataFrame) -> DataFrame:
        """Return one row per distinct ``doc_id`` in ``doc_ids`` that is in the index, with ``start`` (its global token
        offset), ``n_tokens`` and ``payload`` (its token ids as little-endian uint32).
        """
        prepare_workers(doc_ids.sparkSession)
        keys = (
            doc_ids.select(F.col("doc_id").cast("long"))
            .dropna()
            .distinct()
            .withColumn("part", _index_partition_id(len(self.parts)))
        )
        schema = "doc_id long, shard long, offset long, n_tokens long"
        locations = keys.groupBy("part").applyInArrow(
            lambda lookup_keys: self._look_up(lookup_keys), schema
        )
        partitioned = locations.repartition(
            len(self.shards), "shard", integer_divide(F.col("offset"), _IDS_PER_BATCH)
        )
        return partitioned.sortWithinPartitions("shard", "offset").mapInArrow(
            self._read_payloads,
            "doc_id long, start long, n_tokens long, payload binary",
        )

    def _look_up(self, lookup_keys: pa.Table) -> pa.Table:
        name, num_keys = self.parts[lookup_keys["part"][0].as_py()]
        doc_ids, records = np.zeros(0, np.int64), np.zeros(0, INDEX_RECORD_DTYPE)
        if num_keys:
            with _open_input_file(self.folder, name) as index:
                pilots = _read_array(index, _PILOT_DTYPE, 0, bucket_count(num_keys))
                hash_table = _read_array(
                    index, INDEX_RECORD_DTYPE, 0, num_keys, _pilot_bytes(num_keys)
                )
            doc_ids = lookup_keys["doc_id"].to_numpy()
            fingerprints = compute_fingerprints(doc_ids)
            records = hash_table[
                compute_slots(
                    fingerprints,
                    pilots[compute_buckets(fingerprints, num_keys)],
                    num_keys,
                )
            ]
        locations = pa.table(
            {"doc_id": doc_ids}
            | {field: records[field].astype(np.int64) for field in _LOCATION_COLUMNS}
        )
        return locations.filter(records["fingerprint"] == compute_fingerprints(doc_ids))

    def _read_payloads(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        locations = chain.from_iterable(batch.to_pylist() for batch in batches)
        for (shard, _), group in groupby(
            locations, lambda loc: (loc["shard"], loc["offset"] // _IDS_PER_BATCH)
        ):
            name, shard_start = self.shards[shard]
            with _open_input_file(self.folder, name) as file:
                rows = [
                    {
                        "doc_id": loc["doc_id"],
                        "start": shard_start + loc["offset"],
                        "n_tokens": loc["n_tokens"],
                        "payload": self._payload(file, loc["offset"], loc["n_tokens"]),
                    }
                    for loc in group
                ]
            yield pa.RecordBatch.from_pylist(rows)

    def _payload(self, file: pa.NativeFile, offset: int, count: int) -> bytes:
        return (
            _read_array(file, np.dtype(self.id_type), offset, count)
            .astype("<u4")
            .tobytes()
        )


def _index_partition_id(num_partitions: int) -> Column:
    return (
        F.pmod("doc_id", F.lit(_PARTITION_PRIME))
        * _PARTITION_MULTIPLIER
        % _PARTITION_PRIME
        % num_partitions
    )


def _pilot_bytes(num_keys: int) -> int:
    return bucket_count(num_keys) * _PILOT_DTYPE.itemsize


def _open_input_file(folder: str, name: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(f"{folder}/{name}")
    return fs.open_input_file(path)


def _open_output_stream(folder: str, name: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(f"{folder}/{name}")
    return fs.open_output_stream(path, compression=None)


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, byte_offset: int = 0
) -> np.ndarray:
    """Read ``count`` items from index ``start`` of the array at ``byte_offset``. Raise ``ValueError`` on early EOF."""
    return np.frombuffer(
        file.read_at(
            int(count) * dtype.itemsize, byte_offset + int(start) * dtype.itemsize
        ),
        dtype,
        int(count),
    )


def _write_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_bytes: bytes,
    end_id: int,
    id_type: str,
    shards: int,
) -> DataFrame:
    """Write the shards and return each row's ``doc_id`` and location. Each task attempt uses a unique file name."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        encoder = text_encoder(tokenizer_bytes)
        end_token = np.array([end_id], np.int32)
        offset = 0
        name = f"{first_batch['shard'][0].as_py():06}-{uuid.uuid4().hex}.ids"
        with _open_output_stream(folder, name) as file:
            for batch in chain([first_batch], batches):
                token_counts = []
                for encoded in map(encoder.encode, iter_text_chunks(batch["text"])):
                    file.write(
                        np.concatenate(
                            [part for ids in encoded for part in (ids, end_token)]
                        ).astype(id_type)
                    )
                    token_counts += [len(ids) + 1 for ids in encoded]
                *offsets, offset = accumulate(token_counts, initial=offset)
                columns = {
                    "offset": offsets,
                    "n_tokens": token_counts,
                    "file": [name] * len(token_counts),
                }
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "shard": batch["shard"], **columns}
                )

    df = documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_df = df.repartitionByRange(shards, *sort_keys).sortWithinPartitions(
        *sort_keys, "text"
    )
    return sorted_df.withColumn("shard", F.spark_partition_id()).mapInArrow(
        write_shard, "doc_id long, shard int, offset long, n_tokens long, file string"
    )


def _write_index(
    locations: DataFrame, folder: str, num_partitions: int
) -> list[tuple[str | None, int]]:
    def write_partition(entries: pa.Table) -> pa.Table:
        partition_id = entries["part"][0].as_py()
        num_keys = len(entries)
        fingerprints = compute_fingerprints(entries["doc_id"].to_numpy())
        pilots = find_pilots(fingerprints)
        slots = compute_slots(
            fingerprints, pilots[compute_buckets(fingerprints, num_keys)], num_keys
        )
        records = np.zeros(num_keys, INDEX_RECORD_DTYPE)
        records["fingerprint"][slots] = fingerprints
        for field in _LOCATION_COLUMNS:
            records[field][slots] = entries[field].to_numpy()
        name = f"{partition_id:06}-{uuid.uuid4().hex}.index"
        with _open_output_stream(folder, name) as file:
            file.write(pilots.astype(_PILOT_DTYPE).tobytes() + records.tobytes())
        return pa.table({"part": [partition_id], "file": [name], "keys": [num_keys]})

    first_locations = (
        locations.dropna()
        .groupBy("doc_id")
        .agg(F.min(F.struct(*_LOCATION_COLUMNS)).alias("place"))
    )
    entries = first_locations.select(
        "doc_id", "place.*", _index_partition_id(num_partitions).alias("part")
    )
    index_files = (
        entries.groupBy("part")
        .applyInArrow(write_partition, "part long, file string, keys long")
        .collect()
    )
    by_partition = {
        partition_id: (name, num_keys) for partition_id, name, num_keys in index_files
    }
    return [
        by_partition.get(partition_id, (None, 0))
        for partition_id in range(num_partitions)
    ]
