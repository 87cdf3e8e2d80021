"""Stream incoming files into a stored table.

Corrections can arrive months late, so no watermark could safely close a window, and state is kept in tables rather
than in a state store. The stream's checkpoint tracks processed files. An interrupted micro-batch is replayed,
which is safe because every table's ``merge`` is idempotent.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from volgauge.sources.filesystem import resolve_hadoop_path
from volgauge.sources.scratch import scratch_scope


class MergeTarget(Protocol):
    """A stored table with idempotent merges, whose content does not depend on row order or batching."""

    def merge(self, rows: DataFrame, /) -> None: ...

    def read(self) -> DataFrame: ...


@dataclass(frozen=True)
class Feed:
    """A Parquet file source at ``path``. ``max_bytes_per_batch`` splits a backlog into several micro-batches."""

    path: str
    max_bytes_per_batch: int = 256 * 2**30

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the files as a streaming DataFrame with the given schema."""
        fs, hadoop_path = resolve_hadoop_path(spark, self.path)
        # File streams require a directory or glob, so wrap a single file in a glob that matches only that file.
        pattern = (
            f"{hadoop_path.getParent().toString()}/{{{hadoop_path.getName()}}}"
            if fs.isFile(hadoop_path)
            else self.path
        )
        return (
            spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", self.max_bytes_per_batch)
            .parquet(pattern)
        )


@dataclass(frozen=True)
class TableStream:
    """A stream that merges ``rows`` into ``target`` and stores its checkpoint under ``folder``."""

    rows: DataFrame
    target: MergeTarget
    folder: str

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``"1 minute"``), or with ``availableNow`` if omitted."""
        writer = self.rows.writeStream.foreachBatch(self._merge).options(
            checkpointLocation=f"{self.folder}/checkpoint"
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self) -> DataFrame:
        """Merge all files that have arrived since the last run and return the target table."""
        self.start().awaitTermination()
        return self.target.read()

    def _merge(self, batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            self.target.merge(batch_df)
