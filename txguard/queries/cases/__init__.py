"""Case and review queue queries for fraud analysts."""

from pyspark.sql import DataFrame, SparkSession

from txguard.models.stores import ModelTables
from txguard.plans import cases
from txguard.plans.features import engineer_features, with_velocity
from txguard.plans.history import ScoredHistory
from txguard.plans.rules import with_rule_hits
from txguard.sources.catalog import read_table


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's rule hits, returning one case per session."""
    return cases.sessionize_rule_hits(_load_labelled_payments(spark, data_dir))


def account_review_queue(
    spark: SparkSession, data_dir: str, version: str = "v3"
) -> DataFrame:
    """Return the 20 most suspicious accounts per day, each with the payment to review first."""
    model = ModelTables(spark, data_dir).anomaly_model(version)
    features = engineer_features(
        read_table(spark, data_dir, "transfers"), cases.QUEUE_INPUTS
    )
    return cases.build_review_queue(
        ScoredHistory.of(features, model, cases.QUEUE_INPUTS).banded()
    )


def flagged_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by payments with rule hits."""
    return cases.find_linked_accounts(_load_labelled_payments(spark, data_dir))


def flagged_funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace downstream payments from accounts that were being drained."""
    return cases.trace_funds(_load_labelled_payments(spark, data_dir))


def _load_labelled_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_rule_hits(with_velocity(read_table(spark, data_dir, "transfers")))
