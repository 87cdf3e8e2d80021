"""Setup of the executors' Python workers for text processing."""

import io
import zipfile
from contextvars import Context
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from volgauge.sources.filesystem import write_bytes
from volgauge.sources.scratch import scratch_folder

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 4_000_000
_PACKAGE_DIR = Path(__file__).parents[1]

_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_prepare_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the package sources to all current and future executors, once per application.

    Also cap the Arrow batch size unless the session already sets a limit. Spark's default suits short rows, and both
    the JVM and the worker hold several copies of a batch.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _MAX_BATCH_BYTES)
    with _prepare_lock:
        if spark.sparkContext not in _prepared_contexts:
            # Use an empty context so the archive outlives the caller's scratch scope; executors added later need it.
            path = f"{Context().run(scratch_folder, spark)}/{_PACKAGE_DIR.name}-sources.zip"
            write_bytes(spark, path, _zip_sources())
            spark.sparkContext.addPyFile(path)
            _prepared_contexts.add(spark.sparkContext)


def _zip_sources() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
