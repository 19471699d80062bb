"""Feature engineering and rule evaluation queries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from txguard.functions.times import timestamp, to_micros
from txguard.models.stores import ModelStore
from txguard.operators.measures import Measure
from txguard.plans import features, rules, training
from txguard.queries.dates import LAST_LOAD_START
from txguard.schemas import (
    CATEGORICAL_FEATURES,
    DERIVED_FEATURES,
    NUMERIC_COLUMNS,
    PAYLOAD_COLUMNS,
    VELOCITY_FEATURES,
)
from txguard.sources.catalog import read_table
from txguard.storage.scratch import create_scratch_folder
from txguard.storage.tables import VersionedTable


def row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment's row-level numeric features and nine cleaned categorical features."""
    engineered = features.with_row_features(read_table(spark, data_dir, "transfers"))
    return engineered.selectExpr(
        "row_id", *NUMERIC_COLUMNS, *DERIVED_FEATURES, *CATEGORICAL_FEATURES
    )


def velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payer's trailing-window sums, counts and distinct devices, IPs and locations for each payment."""
    return _compute_velocity(spark, data_dir, "source_account", features.PAYER_VELOCITY)


def velocity_long_windows(
    spark: SparkSession,
    data_dir: str,
    account: str = "source_account",
    measures: Sequence[Measure] = features.WEEKLY_VELOCITY,
) -> DataFrame:
    """Compute velocity with a configurable key, windows and columns; defaults to totals over up to a week."""
    return _compute_velocity(spark, data_dir, account, measures)


def payee_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payee's recent inflows and distinct payer and bank counts for each payment."""
    return _compute_velocity(
        spark, data_dir, "destination_account", features.PAYEE_VELOCITY
    )


def velocity_incremental_update(
    spark: SparkSession, data_dir: str, load_start: datetime = LAST_LOAD_START
) -> DataFrame:
    """Return the rows that the latest load upserts into a velocity table built from earlier payments."""
    payments = read_table(spark, data_dir, "transfers")
    is_before_load = f"indexed_at < {timestamp(to_micros(load_start))}"
    table = VersionedTable(spark, create_scratch_folder(spark, "velocity"))
    features.update_velocity_table(table, payments.filter(is_before_load))
    return features.update_velocity_table(
        table, payments.filter(f"NOT {is_before_load}")
    )


def feature_audit_table(
    spark: SparkSession, data_dir: str, version: str = "v3"
) -> DataFrame:
    """Write the feature audit table and return each payment's exact preprocessing inputs."""
    store = ModelStore(spark, create_scratch_folder(spark, "models"))
    audit_rows = training.write_feature_audit(
        read_table(spark, data_dir, "transfers"), store, version
    )
    return audit_rows.selectExpr(
        "row_id", "event_ts", *PAYLOAD_COLUMNS, *DERIVED_FEATURES, *VELOCITY_FEATURES
    )


def rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the bank's eight velocity rules against each payment."""
    return rules.with_rule_hits(velocity_features(spark, data_dir)).drop(
        *VELOCITY_FEATURES
    )


def rule_set_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments each candidate rule would have flagged and its marginal contribution to its set."""
    payments = features.with_velocity(read_table(spark, data_dir, "transfers"))
    return rules.backtest(payments, read_table(spark, data_dir, "rule_limits"))


def _compute_velocity(
    spark: SparkSession, data_dir: str, account: str, measures: Sequence[Measure]
) -> DataFrame:
    velocity = features.with_velocity(
        read_table(spark, data_dir, "transfers"), account, measures
    )
    return velocity.selectExpr("row_id", *(measure.name for measure in measures))
