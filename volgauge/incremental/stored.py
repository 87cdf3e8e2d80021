"""A versioned Parquet table with atomic, partition-level updates.

A commit writes its partitions to a new folder, then publishes a small manifest listing the current folders of every
partition. Readers see the previous snapshot until then, so an interrupted commit is safe to retry. Files are never
overwritten or deleted; ``expired_folders`` lists what a retention policy may drop. Concurrent writers are unsupported.

Small updates are written as merge-on-read patches, whose rows override those with the same keys in the partition's
earlier folders. A partition is compacted once it exceeds the folder limit. Rows with the same key share a partition,
so new or unpatched partitions need no key comparison.
"""

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from volgauge.functions.stamps import period_start
from volgauge.operators.cleaning import deduplicate_keep_last
from volgauge.operators.matching import matching, anti_join, find_candidate_matches
from volgauge.sources import filesystem
from volgauge.sources.scratch import materialize, scratch_scope

MAX_FOLDERS = 32

_PARTITION_COLUMN = "part"
# Patch metadata columns: the version that wrote each row, and a tombstone flag for deleted keys.
_VERSION, _WITHDRAWN = "_version", "_withdrawn"


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning scheme with one partition per calendar ``period`` and ticker shard.

    A partition is the smallest unit that an update reads or compacts. Use short periods for appending bars across
    all tickers, and more ``shards`` for correcting long histories of a few tickers.
    """

    period: str = "month"
    shards: int = 1


BY_DAY = PartitionLayout("day")
BY_WEEK = PartitionLayout("week")
BY_MONTH = PartitionLayout("month")
BY_YEAR = PartitionLayout("year")


def _schema_from_manifest(manifest: dict[str, Any]) -> StructType:
    return StructType.fromJson(manifest["schema"])


class StoredTable:
    """A versioned table at ``path``, partitioned by the calendar period of ``time_column``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: PartitionLayout = BY_MONTH,
        time_column: str = "date",
    ) -> None:
        self.spark = spark
        self.path = path
        self.layout = layout
        self.time_column = time_column
        self._last_seen_version = 0

    def period_start(self) -> Column:
        """Return the first day of each row's partition period."""
        return period_start(self.time_column, self.layout.period)

    def partitions(self) -> set[str]:
        """Return the partition names in the current manifest."""
        return (
            set(self._manifest(self.version())["folders"]) if self.exists() else set()
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the partition names for ``df``. The result size is bounded by the number of periods and shards."""
        return df.agg(F.collect_set(self._partition_name())).first()[0]

    def partitions_during(self, df: DataFrame) -> list[str]:
        """Return the partition names for every shard of the periods present in ``df``."""
        periods = df.agg(
            F.collect_set(self.period_start()).cast("array<string>")
        ).first()[0]
        return [
            f"{period}_{shard}"
            for period in periods
            for shard in range(self.layout.shards)
        ]

    def version(self) -> int:
        """Return the latest manifest version, or 0 if none. Versions are contiguous, allowing exponential search."""
        step = 1
        while step:
            if filesystem.exists(
                self.spark, self._manifest_path(self._last_seen_version + step)
            ):
                self._last_seen_version += step
                step *= 2
            else:
                step //= 2
        return self._last_seen_version

    def exists(self) -> bool:
        """Return whether any version has been committed, even an empty one."""
        return self.version() > 0

    def read(
        self, partitions: Iterable[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read an immutable snapshot of ``partitions`` (default: all) at ``version`` (default: latest)."""
        if not self.exists():
            raise FileNotFoundError(f"No table has been committed at {self.path}")
        manifest = self._manifest(version or self.version())
        partition_folders = manifest["folders"]
        selected = (
            list(partition_folders)
            if partitions is None
            else sorted(partition_folders.keys() & set(partitions))
        )
        patched = {
            name
            for name in selected
            if len(partition_folders[name]) > 1 and manifest.get("keys")
        }
        unpatched_folders = [
            folder
            for name in selected
            if name not in patched
            for folder in partition_folders[name]
        ]
        if not patched:
            return self._scan(unpatched_folders, _schema_from_manifest(manifest))
        base_rows, patch_rows = self._layers(manifest, patched)
        df = patch_rows.unionByName(base_rows)
        return (
            df.unionByName(
                self._scan(unpatched_folders, _schema_from_manifest(manifest))
            )
            if unpatched_folders
            else df
        )

    def read_marking_new(
        self, version: int, keys: Sequence[str], flag_column: str
    ) -> DataFrame:
        """Read the current snapshot, flagging keys added after ``version`` in ``flag_column``. Keys must be non-null."""
        previous_folders = self._manifest(version)["folders"]
        manifest = self._manifest(self.version())
        current_folders = manifest["folders"]
        common = current_folders.keys() & previous_folders.keys()
        same_base = {
            name
            for name in common
            if current_folders[name][0] == previous_folders[name][0]
        }
        base_rows, patch_rows = self._layers(manifest, same_base)
        old_keys = self.read(common, version).select(
            *keys, F.lit(False).alias(flag_column)
        )
        flagged = (
            patch_rows.unionByName(self.read(common - same_base))
            .join(old_keys, list(keys), "left")
            .fillna({flag_column: True})
        )
        new_partition_rows = self.read(current_folders.keys() - common).withColumn(
            flag_column, F.lit(True)
        )
        return new_partition_rows.unionByName(flagged).unionByName(
            base_rows.withColumn(flag_column, F.lit(False))
        )

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[str] | None = None,
        source: "StoredTable | None" = None,
    ) -> None:
        """Atomically drop ``partitions`` (default: all) and append ``df``, recording the version of any ``source``."""
        self._commit(df, partitions, source)

    def revise(
        self,
        df: DataFrame,
        existing: DataFrame,
        keys: Sequence[str],
        source: "StoredTable | None" = None,
        partitions: Iterable[str] = (),
    ) -> None:
        """Replace the ``existing`` rows with ``df``, writing only the inserts, updates and deletes.

        Pass the ``partitions`` covered by ``df`` to skip the diff for rows in new partitions.
        """
        df, new_partition_rows = self._split_off_new(df, partitions)
        old, new = (
            side.select(*keys, F.struct(*df.columns).alias("row"))
            for side in (existing, df)
        )
        diff = (
            old.withColumnRenamed("row", "old")
            .join(new, list(keys), "full")
            .filter("row IS DISTINCT FROM old")
        )
        columns = [
            F.col(name if name in keys else f"row.{name}") for name in df.columns
        ]
        changes = diff.select(*columns, F.isnull("row").alias(_WITHDRAWN))
        self._patch(
            changes.unionByName(
                new_partition_rows.withColumn(_WITHDRAWN, F.lit(False))
            ),
            keys,
            MAX_FOLDERS,
            source,
        )

    def merge_last(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_column: str,
        most_folders: int = MAX_FOLDERS,
    ) -> None:
        """Upsert rows that have a new key or a higher ``order_column`` value. Keys in ``df`` must be unique."""
        if not self.exists():
            self.replace(df)
            return
        with scratch_scope(self.spark):
            df = materialize(df)
            partitions = self.partitions_of(df)
            existing = self.read(partitions)
            df, new_partition_rows = self._split_off_new(df, partitions)
            candidates = find_candidate_matches(
                existing.select(*keys, F.col(order_column).alias("_rival")), df, keys
            )
            stale_rows = df.join(candidates, list(keys)).filter(
                F.col("_rival") >= F.col(order_column)
            )
            upserts = df.join(stale_rows, list(keys), "anti").unionByName(
                new_partition_rows
            )
            aligned_upserts = existing.limit(0).unionByName(
                upserts, allowMissingColumns=True
            )
            self._patch(
                aligned_upserts.withColumn(_WITHDRAWN, F.lit(False)), keys, most_folders
            )

    def append_new(
        self, df: DataFrame, keys: Sequence[str], most_folders: int = MAX_FOLDERS
    ) -> None:
        """Append rows whose keys are not yet in the table. Rows with the same key must share a partition."""
        if self.exists():
            df = df.join(self.read(self.partitions_of(df)), list(keys), "anti").select(
                df.columns
            )
        self.replace(df, [])
        self._compact(most_folders)

    def changes_for(self, downstream: "StoredTable", ignored_column: str) -> DataFrame:
        """Return rows changed by ``merge_last`` since ``downstream`` last synced, excluding ``ignored_column``."""
        synced_version = downstream._manifest(downstream.version()).get(
            "source_version"
        )
        if not synced_version:
            return self.read().drop(ignored_column)
        previous_folders = self._manifest(synced_version)["folders"]
        manifest = self._manifest(self.version())
        added_folders = {
            name: set(folders) - set(previous_folders.get(name, []))
            for name, folders in manifest["folders"].items()
        }
        if not any(added_folders.values()):
            return self.read([]).drop(ignored_column)
        keys = manifest["keys"]
        modified = [
            name
            for name in added_folders
            if added_folders[name] and name in previous_folders
        ]
        new_partition_rows = (
            self.read(added_folders.keys() - previous_folders.keys())
            .dropna(subset=keys)
            .drop(ignored_column)
        )
        if not modified:
            return new_partition_rows
        written_rows = self._scan(
            sorted(folder for name in modified for folder in added_folders[name]),
            _schema_from_manifest(manifest),
        )
        # Rows written since the last sync are in patches, unless their whole partition has been rewritten.
        rewritten = {
            name
            for name in modified
            if manifest["folders"][name][0] in added_folders[name]
        }
        _, patch_rows = self._layers(manifest, set(modified) - rewritten)
        snapshots = (
            patch_rows.unionByName(self.read(rewritten)),
            self.read(modified, synced_version),
        )
        current, previous = (
            matching(snapshot, written_rows, keys).drop(ignored_column)
            for snapshot in snapshots
        )
        return current.exceptAll(
            current.limit(0).unionByName(previous, allowMissingColumns=True)
        ).unionByName(new_partition_rows)

    def expired_folders(self, versions_to_keep: int = 2) -> list[str]:
        """List data folders that no retained version references. Do not call while a write is in progress."""
        if versions_to_keep < 1:
            raise ValueError("The current version must be kept")
        latest = self.version()
        retained = [
            self._manifest(version)
            for version in range(latest, max(latest - versions_to_keep, 0), -1)
        ]
        in_use = {
            folder
            for manifest in retained
            for folders in manifest["folders"].values()
            for folder in folders
        }
        commit_ids = filesystem.list_child_names(self.spark, f"{self.path}/data")
        all_folders = [
            folder
            for commit_id in commit_ids
            for folder in self._folders_written_by(commit_id).values()
        ]
        return [
            f"{self.path}/data/{folder}"
            for folder in all_folders
            if folder not in in_use
        ]

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/data/{folder}" for folder in folders)
        )

    def _layers(
        self, manifest: dict[str, Any], partitions: Iterable[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the live rows from the partitions' base folders and from their later folders, as a pair."""
        folder_lists = [manifest["folders"][name] for name in sorted(partitions)]
        keys = manifest.get("keys")
        base_rows = self._scan(
            [folders[0] for folders in folder_lists], _schema_from_manifest(manifest)
        )
        patch_folders = [folder for folders in folder_lists for folder in folders[1:]]
        if not keys or not patch_folders:
            return base_rows, self._scan(patch_folders, _schema_from_manifest(manifest))
        patches = self._scan(
            patch_folders,
            _schema_from_manifest(manifest)
            .add(_VERSION, "long")
            .add(_WITHDRAWN, "boolean"),
        )
        patch_rows = (
            deduplicate_keep_last(patches, keys, _VERSION)
            .filter(~F.col(_WITHDRAWN))
            .select(base_rows.columns)
        )
        return anti_join(base_rows, patches, keys), patch_rows

    def _split_off_new(
        self, df: DataFrame, partitions: Iterable[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows that may match existing rows and rows in ``partitions`` that do not exist yet."""
        partition_folders = (
            self._manifest(self.version())["folders"] if self.exists() else {}
        )
        is_new = self._partition_name().isin(
            sorted(set(partitions) - partition_folders.keys())
        )
        return df.filter(~is_new), df.filter(is_new)

    def _commit(
        self,
        df: DataFrame,
        partitions_to_drop: Iterable[str] | None,
        source: "StoredTable | None",
        **metadata: Any,
    ) -> None:
        version = self.version()
        manifest = (
            self._manifest(version)
            if version and partitions_to_drop is not None
            else {"folders": {}}
        )
        for name in partitions_to_drop or ():
            manifest["folders"].pop(name, None)

        commit_id = uuid.uuid4().hex
        # Rebalance so that small partitions produce one file and large ones are split across tasks.
        rebalanced = df.withColumn(_PARTITION_COLUMN, self._partition_name()).hint(
            "rebalance", _PARTITION_COLUMN
        )
        rebalanced.write.partitionBy(_PARTITION_COLUMN).parquet(
            f"{self.path}/data/{commit_id}"
        )
        for name, folder in self._folders_written_by(commit_id).items():
            manifest["folders"].setdefault(name, []).append(folder)
        manifest |= {
            "layout": asdict(self.layout),
            "schema": df.drop(_VERSION, _WITHDRAWN).schema.jsonValue(),
        }
        if source:
            manifest["source_version"] = source.version()
        filesystem.publish_json(
            self.spark, self._manifest_path(version + 1), manifest | metadata
        )

    def _patch(
        self,
        df: DataFrame,
        keys: Sequence[str],
        most_folders: int,
        source: "StoredTable | None" = None,
    ) -> None:
        self._commit(
            df.withColumn(_VERSION, F.lit(self.version() + 1).cast("long")),
            [],
            source,
            keys=list(keys),
        )
        self._compact(most_folders)

    def _compact(self, most_folders: int) -> None:
        partition_folders = self._manifest(self.version())["folders"]
        if to_compact := [
            name
            for name, folders in partition_folders.items()
            if len(folders) > most_folders
        ]:
            self.replace(self.read(to_compact), to_compact)

    def _partition_name(self) -> Column:
        shard = (
            F.pmod(F.xxhash64("ticker"), F.lit(self.layout.shards))
            if self.layout.shards > 1
            else F.lit(0)
        )
        return F.concat_ws("_", self.period_start(), shard)

    def _folders_written_by(self, commit_id: str) -> dict[str, str]:
        prefix = f"{_PARTITION_COLUMN}="
        children = filesystem.list_child_names(
            self.spark, f"{self.path}/data/{commit_id}"
        )
        return {
            child.removeprefix(prefix): f"{commit_id}/{child}"
            for child in children
            if child.startswith(prefix)
        }

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/manifests/{version:010d}.json"

    def _manifest(self, version: int) -> dict[str, Any]:
        manifest = filesystem.read_json(self.spark, self._manifest_path(version))
        if (stored_layout := PartitionLayout(**manifest["layout"])) != self.layout:
            raise ValueError(f"{self.path} has {stored_layout}, not {self.layout}")
        return manifest
