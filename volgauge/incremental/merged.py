"""Asset bars joined with index context, updated incrementally as either side changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volgauge.incremental.bars import CleanBarTable
from volgauge.incremental.stored import BY_MONTH, BY_YEAR, PartitionLayout, StoredTable
from volgauge.operators.context import attach_context, build_index_context
from volgauge.schema import BAR_KEY
from volgauge.session import run_concurrently
from volgauge.sources.scratch import materialize, scratch_scope

_IS_INDEX = "is_index"


def union_assets_and_index(assets: DataFrame, index: DataFrame) -> DataFrame:
    """Union asset and index downloads into the input expected by ``MergedBarTable.merge``."""
    return assets.withColumn(_IS_INDEX, F.lit(False)).unionByName(
        index.withColumn(_IS_INDEX, F.lit(True))
    )


class MergedBarTable:
    """Stores each clean asset bar joined with the index context for its date, regardless of arrival order."""

    def __init__(
        self, spark: SparkSession, folder: str, layout: PartitionLayout = BY_MONTH
    ) -> None:
        self.assets = CleanBarTable(spark, f"{folder}/assets", layout)
        self.index = CleanBarTable(spark, f"{folder}/index", layout)
        self.applied_context = StoredTable(spark, f"{folder}/context", BY_YEAR)
        self.table = StoredTable(spark, f"{folder}/merged", layout)

    def merge(self, downloads: DataFrame) -> None:
        """Upsert the downloads and recompute the join for partitions whose bars or index context changed.

        The applied context is committed last, so a retried merge detects the same changes.
        """
        assets = downloads.filter(~F.col(_IS_INDEX))
        index = downloads.filter(_IS_INDEX)
        run_concurrently(
            self.table.spark,
            [lambda: self.assets.merge(assets), lambda: self.index.merge(index)],
        )
        with scratch_scope(self.table.spark):
            context = materialize(build_index_context(self.index.read()))
            if not self.applied_context.exists():
                self.table.replace(
                    attach_context(self.assets.read(), context),
                    source=self.assets.versions,
                )
                self.applied_context.replace(context)
                return
            previous_context = self.applied_context.read()
            changed_context = (
                context.unionByName(previous_context)
                .groupBy(*context.columns)
                .count()
                .filter("count = 1")
            )
            changed_bars = self.assets.changes_for(self.table)
            partitions = self.table.partitions_during(
                changed_context
            ) + self.table.partitions_of(changed_bars)
            joined = attach_context(self.assets.read(partitions), context)
            self.table.revise(
                joined, self.table.read(partitions), BAR_KEY, self.assets.versions
            )
            self.applied_context.revise(context, previous_context, ["date"])

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self.table.read()
