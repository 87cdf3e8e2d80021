"""Size estimates and limits for skewed groups, parallelism and broadcast joins."""

import math

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volgauge.sources.footers import MAX_DRIVER_FILES, read_footer
from volgauge.sources.scratch import materialize

GROUP_LIMIT_SETTING = "spark.volgauge.maxGroupRows"

_DEFAULT_GROUP_LIMIT = 250_000
_MIN_BYTES_PER_ROW = 8
_MIN_ROWS_PER_TASK = 10_000
_MAX_BROADCAST_ROWS = 200_000


def get_group_limit(df: DataFrame) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING, str(_DEFAULT_GROUP_LIMIT)))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _count_source_rows(spark: SparkSession, source: JavaObject) -> float:
    if source.nodeName() != "LogicalRelation":
        return source.stats().sizeInBytes() // _MIN_BYTES_PER_ROW
    if (
        source.relation().toString() != "parquet"
        or len(files := source.relation().inputFiles()) > MAX_DRIVER_FILES
    ):
        return math.inf
    return sum(read_footer(spark, file).num_rows for file in files)


def estimate_source_rows(df: DataFrame) -> float:
    """Return an upper bound on the source row count of ``df``, or infinity if that would require a Spark job.

    File row counts come from Parquet footers, since file size is unreliable for highly compressible data.
    """
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        _count_source_rows(df.sparkSession, sources.apply(index))
        for index in range(sources.size())
    )


def estimate_parallelism(spark: SparkSession, row_count: int) -> int:
    """Estimate how many cores a compute-intensive operation on ``row_count`` rows can use."""
    return max(
        1, min(spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK)
    )


def is_auto_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a narrow DataFrame for a join if its actual row count is small; otherwise materialize it.

    Spark's own estimate is based on input size, even when few rows remain.
    """
    head = df.limit(_MAX_BROADCAST_ROWS + 1).toArrow()
    if len(head) > _MAX_BROADCAST_ROWS:
        return materialize(df)
    return F.broadcast(df.sparkSession.createDataFrame(head, df.schema))
