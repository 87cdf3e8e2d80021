"""An append-only table of raw bars from vendor responses."""

from pyspark.sql import DataFrame, SparkSession

from volgauge.incremental.stored import BY_MONTH, PartitionLayout, StoredTable
from volgauge.sources import filesystem
from volgauge.sources.scratch import cached
from volgauge.sources.vendor import extract_bars, parse_records, get_rejected_records


class VendorBarTable:
    """Stores bars from valid vendor records. Rejected records are written to ``quarantine_path`` as Parquet."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        requests: DataFrame,
        layout: PartitionLayout = BY_MONTH,
    ) -> None:
        self.requests = requests
        self.table = StoredTable(spark, f"{folder}/bars", layout)
        self.quarantine_path = f"{folder}/quarantine"

    def merge(self, records: DataFrame) -> None:
        """Append the bars in ``records``, deduplicating redelivered records by ``record_id``."""
        with cached(parse_records(records)) as parsed:
            self.table.append_new(
                extract_bars(parsed, self.requests).distinct(), ["record_id"]
            )
            self._quarantine(get_rejected_records(parsed, self.requests).distinct())

    def read(self) -> DataFrame:
        """Read the current bars."""
        return self.table.read()

    def _quarantine(self, records: DataFrame) -> None:
        spark = self.table.spark
        if filesystem.exists(spark, self.quarantine_path):
            records = records.join(
                spark.read.schema(records.schema).parquet(self.quarantine_path),
                "record_id",
                "anti",
            )
        records.write.mode("append").parquet(self.quarantine_path)
