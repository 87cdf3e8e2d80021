"""Bar table partitioned by symbol, so one symbol's history can be read without a full scan."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from volgauge.functions.symbols import symbol_slug
from volgauge.schema import BAR_KEY
from volgauge.sources.filesystem import (
    exists,
    read_json,
    create_overwrite_writer,
    write_json,
)

_PARTITION_COLUMN = "symbol"
_SCHEMA_FILE = "_schema.json"
_MAX_FOLDER_NAME_LENGTH = 100


def _folder_name(slug: Column) -> Column:
    """URL-encode the slug as a locale-independent ASCII name, falling back to its hash if empty or too long."""
    name = F.url_encode(slug)
    return F.when(F.length(name).between(1, _MAX_FOLDER_NAME_LENGTH), name).otherwise(
        F.concat(F.lit("~"), F.sha2(slug, 256))
    )


def write_by_symbol(bars: DataFrame, path: str) -> None:
    """Overwrite the table at ``path``, partitioned by symbol. Long histories span files with consecutive ranges."""
    sort_columns = [_PARTITION_COLUMN, *BAR_KEY]
    keyed_df = bars.withColumn("slug", symbol_slug("ticker")).withColumn(
        _PARTITION_COLUMN, _folder_name(F.col("slug"))
    )
    sorted_df = keyed_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    create_overwrite_writer(sorted_df, path).partitionBy(_PARTITION_COLUMN).parquet(
        path
    )
    write_json(bars.sparkSession, f"{path}/{_SCHEMA_FILE}", keyed_df.schema.jsonValue())


def read_by_symbol(
    spark: SparkSession, path: str, slug: str | None = None
) -> DataFrame:
    """Read the published bars with their ``slug`` column, optionally from a single slug's partition."""
    schema = StructType.fromJson(read_json(spark, f"{path}/{_SCHEMA_FILE}"))
    reader = spark.read.schema(schema)
    if slug is None:
        return reader.parquet(path).drop(_PARTITION_COLUMN)
    (partition_value,) = spark.range(1).select(_folder_name(F.lit(slug))).first()
    # Spark escapes "%" and "*" in partition paths, even though the slug is already URL-encoded.
    partition_path = f"{path}/{_PARTITION_COLUMN}={partition_value.replace('%', '%25').replace('*', '%2A')}"
    return (
        reader.parquet(partition_path)
        if exists(spark, partition_path)
        else reader.parquet()
    )
