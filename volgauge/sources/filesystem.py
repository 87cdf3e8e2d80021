"""Small-file I/O and directory listings for any Hadoop file system accessible to the cluster."""

import hashlib
import json
import re
import uuid
from typing import Any
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Entries Spark writes to a table directory: data files, partition directories, and hidden files that readers skip.
_TABLE_ENTRY_PATTERN = re.compile(r"part-|\w+=|_|\..+\.crc$|\.spark-staging-")


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that ``path`` is safe to overwrite.

    Spark deletes the target before reading any input, so this raises ``FileExistsError`` if ``path`` contains
    anything other than a Spark-written table, or contains an input file of ``rows``.
    """
    if names := list_child_names(rows.sparkSession, path):
        if unexpected_names := [
            name for name in names if not _TABLE_ENTRY_PATTERN.match(name)
        ]:
            raise FileExistsError(
                f"{path} is not replaced, because {unexpected_names[0]} is no part of a table"
            )
        fs, hadoop_path = resolve_hadoop_path(rows.sparkSession, path)
        target_prefix = _normalise_uri(fs.makeQualified(hadoop_path).toUri().toString())
        if any(
            _normalise_uri(file).startswith(target_prefix) for file in rows.inputFiles()
        ):
            raise FileExistsError(
                f"{path} is not replaced, because it is also an input"
            )
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")


def _normalise_uri(uri: str) -> str:
    """Return the URI's host and decoded path with a single trailing slash."""
    parts = urlsplit(uri)
    return f"{parts.netloc}{unquote(parts.path).rstrip('/')}/"


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a hash of the name, size and modification time of every file at or under ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)

    def hash_status(status: JavaObject) -> str:
        if status.isDirectory():
            state = sorted(map(hash_status, fs.listStatus(status.getPath())))
        else:
            state = [status.getLen(), status.getModificationTime()]
        return hashlib.sha256(
            json.dumps([status.getPath().getName(), state]).encode()
        ).hexdigest()

    return hash_status(fs.getFileStatus(hadoop_path))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a file's contents as bytes."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a UTF-8 JSON file."""
    return json.loads(read_bytes(spark, path))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to ``path``, overwriting any existing file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write ``document`` as UTF-8 JSON, overwriting any existing file."""
    write_bytes(
        spark, path, json.dumps(document, indent=2, ensure_ascii=False).encode()
    )


def publish_json(spark: SparkSession, path: str, document: Any) -> None:
    """Create a JSON file atomically. Raises ``FileExistsError`` if it already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_json(spark, temp_path, document)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"Another writer has already published {path}")
