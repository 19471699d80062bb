"""Queries that build, maintain and audit the velocity lookup table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from txguard.plans import lookup
from txguard.queries.dates import AS_OF
from txguard.sources.catalog import read_table
from txguard.storage.scratch import create_scratch_folder
from txguard.storage.tables import VersionedTable, publish


def velocity_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish and return a snapshot of each active account's velocity features at ``as_of``."""
    return publish(
        lookup.build_snapshot(read_table(spark, data_dir, "transfers"), as_of),
        create_scratch_folder(spark, "lookup"),
    )


def snapshot_upsert_changed(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert changed accounts into a copy of the stored snapshot and return the result."""
    table = VersionedTable(spark, create_scratch_folder(spark, "lookup"))
    table.replace(
        lookup.flatten_snapshot(read_table(spark, data_dir, "stored_snapshot"))
    )
    return lookup.refresh_changed_accounts(
        table, read_table(spark, data_dir, "transfers"), as_of
    )


def snapshot_distinct_approx(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return approximate distinct counts of devices, IP addresses and locations per active account."""
    return lookup.estimate_distinct_counts(
        read_table(spark, data_dir, "transfers"), as_of
    )


def snapshot_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic ten-row sample of the stored snapshot for health checks."""
    return lookup.sample_snapshot(read_table(spark, data_dir, "stored_snapshot"))


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the snapshot rows that per-minute refreshes would have produced over the full history."""
    table = VersionedTable(spark, create_scratch_folder(spark, "lookup-history"))
    lookup.write_refresh_history(read_table(spark, data_dir, "transfers"), table)
    return table.read().drop("as_of_date")


def snapshot_staleness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Classify accounts as missing, expired, stale or current in the stored snapshot."""
    snapshot = read_table(spark, data_dir, "stored_snapshot")
    return lookup.audit_staleness(
        snapshot, read_table(spark, data_dir, "transfers"), as_of
    )


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew in the velocity features."""
    return lookup.measure_train_serve_skew(read_table(spark, data_dir, "transfers"))
