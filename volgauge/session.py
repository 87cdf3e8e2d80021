"""Helpers for building a SparkSession, temporarily overriding its config, and running jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_CONCURRENT_JOBS = 4

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Window functions and tree models are CPU-heavy per byte, so keep more partitions for small shuffles.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The JVM does not JIT-compile larger methods, so they run slower than with whole-stage codegen disabled.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Large enough for a micro-batch to reuse all the classes generated by the previous one.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def session_builder(app_name: str = "volgauge") -> SparkSession.Builder:
    """Return a builder for non-interactive runs. Master, memory and partition counts are left to the cluster.

    The library's results do not depend on these settings.
    """
    return SparkSession.builder.appName(app_name).config(map=_SESSION_SETTINGS)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set the Spark config ``key`` to ``value``, restoring its previous state on exit."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
