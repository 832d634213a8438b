"""SparkSession configuration and a helper for running Spark actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Performance tuning only; results never depend on these settings.
SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default encoding has no statistics, which prevents row group pruning on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM won't JIT-compile larger methods, so skip whole-stage codegen for wide stages.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The iterative jobs cycle through more generated classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds its own JARs, and per-session class loaders slow down compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing a call site per column expression dominates planning time for large rule sets.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with ``SPARK_CONFIG``, overridden by ``settings``."""
    builder = SparkSession.builder.appName("forecourt").config(
        map={**SPARK_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, action: Callable[[str], Result], names: Iterable[str]
) -> dict[str, Result]:
    """Run ``action`` for each name concurrently, so small tables don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), name
            )
            for name in names
        }
        return {name: future.result() for name, future in futures.items()}
