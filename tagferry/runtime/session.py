"""SparkSession creation, configuration and concurrent execution of actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance and operational settings only; job results do not depend on them.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Jobs generate more classes than the default codegen cache holds, and build many expressions.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
QUERY_DEFAULTS = {
    # Nested dumps expand about 6x when read, so use smaller input splits.
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.files.openCostInBytes": "1m",
    # Split skewed partitions aggressively, even at the cost of an extra shuffle.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "96m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Concurrent jobs share a session and must not revert each other's settings.
_SETTINGS_LOCK = RLock()


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Cluster settings take precedence over `QUERY_DEFAULTS`."""
    builder = SparkSession.builder.appName("tagferry")
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in QUERY_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Any]
) -> tuple[Any, ...]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return tuple(future.result() for future in futures)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply a group of related settings, skipping all of them if any is already set."""
    with _SETTINGS_LOCK:
        has_override = any(spark.conf.get(key, None) is not None for key in settings)
        applied_settings = {} if has_override else settings
        for key, value in applied_settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in applied_settings:
                spark.conf.unset(key)
