"""A persisted table of clean bars, maintained by upserting downloads."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volgauge.incremental.stored import BY_MONTH, PartitionLayout, StoredTable
from volgauge.operators.cleaning import (
    bar_versions,
    get_latest_versions,
    filter_valid_bars,
)
from volgauge.schema import (
    ARRIVAL_COLUMN,
    BAR_KEY,
    BAR_VALUES,
    present_columns,
    require_arrival_column,
)
from volgauge.sources.scratch import materialize


class CleanBarTable:
    """Stores the latest version of each bar, regardless of merge order.

    An invalid latest version is stored as a tombstone and filtered out on read. This prevents a late-arriving
    older version from restoring the deleted bar.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: PartitionLayout = BY_MONTH
    ) -> None:
        self.versions = StoredTable(spark, path, layout)

    def merge(self, downloads: DataFrame) -> None:
        """Insert, update and delete bars, writing only newer versions. Replayed rows are not written again."""
        require_arrival_column(downloads)
        self.versions.merge_last(
            get_latest_versions(bar_versions(downloads)), BAR_KEY, ARRIVAL_COLUMN
        )

    def changes_for(self, downstream: StoredTable) -> DataFrame:
        """Return the keys of bars whose values changed since ``downstream`` was last refreshed from this table."""
        return materialize(
            self.versions.changes_for(downstream, ARRIVAL_COLUMN).select(*BAR_KEY)
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current valid bars in ``partitions`` (default: all), each with its latest ``row_id``."""
        return filter_valid_bars(self.versions.read(partitions))


def diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each bar in either snapshot with its new values and ``change``: inserted, deleted, updated or unchanged."""
    values = F.struct(*present_columns(after, BAR_VALUES))
    old = before.select(*BAR_KEY, values.alias("old"))
    new = after.select(*BAR_KEY, values.alias("new"))
    joined = old.join(new, list(BAR_KEY), "full")
    change_type = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "deleted")
        .when(F.col("old") != F.col("new"), "updated")
        .otherwise("unchanged")
    )
    return joined.select("date", "ticker", "new.*", change_type.alias("change"))
