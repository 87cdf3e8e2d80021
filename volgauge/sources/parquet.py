"""Read and write Parquet bar tables, including files produced by other tools.

Each file is read with its own schema. Timezone-aware dates are converted to local time using the ``zone`` argument,
falling back to the time zone in the file's metadata and then to UTC.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volgauge.functions.stamps import to_local_time, nanos_to_micros
from volgauge.operators.normalise import (
    VENDOR_TIMESTAMP_NAMES,
    flat_name,
    with_canonical_types,
    with_default_adj_close,
)
from volgauge.schema import (
    ARRIVAL_COLUMN,
    ARRIVAL_ORDER_COLUMNS,
    BAR_KEY,
    REQUIRED_BAR_COLUMNS,
    present_columns,
    require_columns,
)
from volgauge.session import session_setting
from volgauge.sources.filesystem import exists, create_overwrite_writer
from volgauge.sources.footers import group_files

# Spark does not support nanosecond timestamps; this setting reads them as longs instead of failing.
_NANOS_AS_LONG = "spark.sql.legacy.parquet.nanosAsLong"


def _with_local_timestamps(
    rows: DataFrame, column_zones: Mapping[str, str], zone: str | None
) -> DataFrame:
    for name, dtype in rows.dtypes:
        if flat_name(name) in ("date", *VENDOR_TIMESTAMP_NAMES) and (
            dtype == "timestamp" or name in column_zones
        ):
            timestamp = (
                F.timestamp_micros(nanos_to_micros(name))
                if dtype == "bigint"
                else F.col(name)
            )
            rows = rows.withColumn(
                name, to_local_time(timestamp, zone or column_zones.get(name, "UTC"))
            )
    return rows


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def read_parquet(
    spark: SparkSession,
    path: str,
    required_columns: Sequence[str] = (),
    zone: str | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read Parquet files and merge their schemas, applying ``prepare`` to each group of files that share a schema.

    Source types are preserved unless the date or ticker types differ between files, in which case canonical types are
    used. Raises ``ValueError`` naming a file that lacks a required column, or two with incompatible arrival columns.
    """
    dfs_by_file = {}
    with session_setting(spark, _NANOS_AS_LONG, "true"):
        full_df = spark.read.parquet(path)
        groups = group_files(spark, full_df.inputFiles())
        for group in groups:
            df = full_df
            if len(groups) > 1:
                reader = (
                    spark.read.option("basePath", path)
                    if exists(spark, path)
                    else spark.read
                )
                df = reader.parquet(*group.files)
            try:
                require_columns(df, required_columns)
                df = _with_local_timestamps(df, group.zones, zone)
                dfs_by_file[group.files[0]] = prepare(df) if prepare else df
            except ValueError as error:
                raise ValueError(f"{error} (in {group.files[0]})") from None
    if len(dfs_by_file) == 1:
        return _union_by_name(dfs_by_file.values())
    file_by_is_struct = {
        dict(df.dtypes).get(ARRIVAL_COLUMN, "").startswith("struct"): file
        for file, df in dfs_by_file.items()
    }
    if len(file_by_is_struct) > 1:
        raise ValueError(
            f"{file_by_is_struct[False]} has arrival numbers, but {file_by_is_struct[True]} has none"
        )
    key_types_differ = (
        len(
            {
                column
                for df in dfs_by_file.values()
                for column in df.dtypes
                if column[0] in BAR_KEY
            }
        )
        > 2
    )
    return _union_by_name(
        with_canonical_types(df) if key_types_differ else df
        for df in dfs_by_file.values()
    )


def with_file_order(rows: DataFrame) -> DataFrame:
    """Derive arrival order from file path and row index if absent. ``rows`` must come directly from a file scan."""
    if present_columns(rows, ARRIVAL_ORDER_COLUMNS):
        return rows
    return rows.withColumn(
        ARRIVAL_COLUMN, F.struct("_metadata.file_path", "_metadata.row_index")
    )


def read_downloads(
    spark: SparkSession, path: str, zone: str | None = None
) -> DataFrame:
    """Read raw downloaded bars, applying ``with_file_order``."""
    return read_parquet(spark, path, REQUIRED_BAR_COLUMNS, zone, with_file_order)


def read_bars(
    spark: SparkSession,
    path: str,
    required_columns: Sequence[str] = REQUIRED_BAR_COLUMNS,
    zone: str | None = None,
) -> DataFrame:
    """Read bars and cast them to the canonical types."""
    return read_parquet(spark, path, required_columns, zone, with_canonical_types)


def read_bar_folders(
    spark: SparkSession,
    folders: Mapping[int | str, str],
    source_column: str = "source",
    zone: str | None = None,
) -> DataFrame:
    """Union bars from several directories, storing each row's ``folders`` key in ``source_column``."""
    return _union_by_name(
        with_default_adj_close(read_bars(spark, path, zone=zone)).withColumn(
            source_column, F.lit(source)
        )
        for source, path in folders.items()
    )


def write_table(rows: DataFrame, path: str, order: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at ``path``, sorting each file by ``order``, and read it back."""
    create_overwrite_writer(
        rows.sortWithinPartitions(*order) if order else rows, path
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_bars(bars: DataFrame, path: str) -> DataFrame:
    """Overwrite the bar table at ``path`` and read it back.

    Files are range-partitioned by date so date filters can skip files. Each file is sorted by ticker and date.
    """
    return write_table(bars.repartitionByRange("date", "ticker"), path, BAR_KEY)
