"""Parquet footer inspection. Spark infers the schema from one file per directory and ignores time zone metadata."""

import hashlib
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from volgauge.sources.filesystem import resolve_hadoop_path
from volgauge.sources.literals import create_local_dataframe

# Up to this many files, reading footers on the driver is faster than launching a Spark job.
MAX_DRIVER_FILES = 64

_TAIL_BYTES = 8

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class FileGroup:
    """Files that share a Parquet schema, with the time zone of each timezone-aware column."""

    files: list[str]
    zones: dict[str, str]


def read_footer(spark: SparkSession, uri: str) -> pq.FileMetaData:
    """Read a Parquet file's footer from any file system accessible to Spark."""
    fs, hadoop_path = resolve_hadoop_path(spark, unquote(uri))
    footer_end = fs.getFileStatus(hadoop_path).getLen() - _TAIL_BYTES
    stream = fs.open(hadoop_path)
    try:
        stream.seek(max(footer_end, 0))
        tail = bytes(stream.readAllBytes())
        if not tail.endswith(b"PAR1"):
            raise ValueError(f"{uri} is not a whole Parquet file")
        stream.seek(footer_end - int.from_bytes(tail[:4], "little"))
        return pq.read_metadata(pa.BufferReader(bytes(stream.readAllBytes())))
    finally:
        stream.close()


def group_files(spark: SparkSession, uris: Sequence[str]) -> list[FileGroup]:
    """Group files by footer schema. For large file lists, footers are read on the executors where possible."""
    if len(uris) > MAX_DRIVER_FILES and _is_arrow_accessible(uris[0]):
        uris_df = create_local_dataframe(spark, zip(uris), "uri string").repartition(
            len(uris) // MAX_DRIVER_FILES
        )
        fingerprints = uris_df.mapInArrow(
            _fingerprint_files, "uri string, layout string"
        ).collect()
    else:
        fingerprints = [
            (uri, _schema_fingerprint(read_footer(spark, uri))) for uri in uris
        ]
    groups = defaultdict(list)
    for uri, fingerprint in sorted(fingerprints):
        groups[fingerprint].append(uri)
    return [
        FileGroup(
            list(map(unquote, files)), _get_time_zones(read_footer(spark, files[0]))
        )
        for files in groups.values()
    ]


def _get_time_zones(footer: pq.FileMetaData) -> dict[str, str]:
    return {
        field.name: field.type.tz
        for field in footer.schema.to_arrow_schema()
        if getattr(field.type, "tz", None)
    }


def _schema_fingerprint(footer: pq.FileMetaData) -> str:
    columns = sorted(
        (column.path, column.physical_type, str(column.logical_type))
        for column in footer.schema
    )
    return hashlib.sha256(
        repr((columns, sorted(_get_time_zones(footer).items()))).encode()
    ).hexdigest()


def _resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _is_arrow_accessible(uri: str) -> bool:
    try:
        fs, path = _resolve_arrow_path(uri)
        return fs.get_file_info(path).is_file
    except (OSError, pa.ArrowException):
        return False


def _fingerprint_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        resolved_paths = map(_resolve_arrow_path, batch["uri"].to_pylist())
        fingerprints = [
            _schema_fingerprint(pq.read_metadata(path, filesystem=fs))
            for fs, path in resolved_paths
        ]
        yield batch.append_column("layout", pa.array(fingerprints, pa.string()))
