"""Helpers for configuring Spark sessions and running independent actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings are for performance only and never affect results.
_RUNTIME_SETTINGS = {
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing and scoring are expensive per shuffled byte, so even small shuffles benefit from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The JVM does not JIT-compile methods over 8000 bytes, which whole-stage codegen exceeds for a full payment row.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Tree evaluation is vectorized by column, so larger batches amortize per-step overhead over more rows.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "30000",
    # The JVM and its Python worker hold several off-heap copies of each batch of long strings.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Unlike the default INT96, this type has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
_STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # A micro-batch generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "txguard", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; ``settings`` override the recommended defaults."""
    startup_settings = {**_STARTUP_SETTINGS, **(settings or {})}
    return apply_runtime_settings(
        SparkSession.builder.appName(app_name)
        .config(map=startup_settings)
        .getOrCreate()
    )


def apply_runtime_settings(spark: SparkSession) -> SparkSession:
    """Apply the recommended runtime settings without overriding explicitly configured values."""
    for key, value in _RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the same configuration plus ``overrides``, leaving the original session unaffected."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    This lets other jobs use the cores left idle while one job's last tasks finish. Waits for all
    actions to complete before raising the first failure.
    """
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
