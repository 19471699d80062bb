"""Batch request scoring queries, by stage and end to end, and reports on the resulting decisions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from txguard.models.serving import OUTCOME_COLUMNS, ServingModel
from txguard.models.stores import ModelTables
from txguard.plans import audit, lookup, monitoring, serving
from txguard.plans.deployment import Deployment, set_up
from txguard.plans.serving import DOCUMENT_KEY
from txguard.queries.dates import AS_OF
from txguard.schemas import PAYLOAD_COLUMNS, VELOCITY_FEATURES
from txguard.sources.catalog import read_table
from txguard.sources.replies import load_replies
from txguard.sources.requests import load_requests
from txguard.storage.scratch import materialize, create_scratch_folder
from txguard.storage.tables import publish


def enrich_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each request document with account velocity from the stored snapshot, falling back to its own values."""
    return _load_enriched_documents(spark, data_dir).selectExpr(
        *DOCUMENT_KEY, *PAYLOAD_COLUMNS, "matched", *VELOCITY_FEATURES
    )


def enrich_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each request document with point-in-time velocity, assuming a lookup refreshed every minute."""
    documents = load_requests(read_table(spark, data_dir, "score_requests")).rows
    documents = materialize(
        documents.selectExpr(
            *DOCUMENT_KEY, "received_at", "source_account", *VELOCITY_FEATURES
        ),
        "documents",
    )
    enriched = lookup.enrich_as_of_arrival(
        documents, read_table(spark, data_dir, "transfers")
    )
    return enriched.selectExpr(
        *DOCUMENT_KEY, "source_account", "as_of", "matched", *VELOCITY_FEATURES
    )


def request_features(
    spark: SparkSession, data_dir: str, version: str = "v3"
) -> DataFrame:
    """Encode each request document as a feature vector using frozen parameters and the serving defaults."""
    preprocessor = ModelTables(spark, data_dir).preprocessor(version)
    encoded = serving.encode_documents(
        _load_enriched_documents(spark, data_dir), preprocessor
    )
    return encoded.selectExpr(*DOCUMENT_KEY, f"{preprocessor.full_vector} AS features")


def score_request_batch(
    spark: SparkSession, data_dir: str, version: str = "v3"
) -> DataFrame:
    """Write and return a table of all request documents with their velocity features, score and band."""
    return serving.score_batch(
        *_load_scoring_inputs(spark, data_dir, version),
        create_scratch_folder(spark, "scored"),
    ).drop("received_at")


def answer_requests(
    spark: SparkSession, data_dir: str, version: str = "v3"
) -> DataFrame:
    """Write and return the JSON reply to each scoring request."""
    replies = publish(
        serving.answer(*_load_scoring_inputs(spark, data_dir, version)),
        create_scratch_folder(spark, "replies"),
    )
    return replies.drop("received_at")


def deploy_scoring(
    spark: SparkSession, data_dir: str, version: str = "v3", as_of: datetime = AS_OF
) -> DataFrame:
    """Set up a deployment with a fresh lookup table and use it to score the requests."""
    deployment = Deployment(spark, create_scratch_folder(spark, "deployment"))
    model = ModelTables(spark, data_dir).serving_model(version)
    set_up(deployment, read_table(spark, data_dir, "transfers"), as_of, version, model)
    scored = deployment.score(read_table(spark, data_dir, "score_requests")).rows
    return scored.selectExpr(
        *DOCUMENT_KEY,
        "transfer_id",
        "source_account",
        "matched",
        *VELOCITY_FEATURES,
        *OUTCOME_COLUMNS,
    )


def band_distribution(
    spark: SparkSession, data_dir: str, version: str = "v3"
) -> DataFrame:
    """Count the documents that pass, need review or are blocked, per day and channel."""
    return monitoring.count_daily_bands(
        serving.score_requests(*_load_scoring_inputs(spark, data_dir, version)).rows
    )


def score_explanations(
    spark: SparkSession, data_dir: str, version: str = "v3"
) -> DataFrame:
    """Return the top three features that increase each flagged document's score."""
    return serving.explain_anomalies(
        _load_enriched_documents(spark, data_dir),
        ModelTables(spark, data_dir).serving_model(version),
    )


def stale_lookup_impact(
    spark: SparkSession, data_dir: str, version: str = "v3"
) -> DataFrame:
    """Count the decisions that differ between the stored snapshot and a lookup refreshed every minute."""
    requests, snapshot, model = _load_scoring_inputs(spark, data_dir, version)
    payments = read_table(spark, data_dir, "transfers")
    return monitoring.measure_lookup_staleness_impact(
        load_requests(requests).rows, snapshot, payments, model
    )


def reconcile_scored_payments(
    spark: SparkSession, data_dir: str, version: str = "v3"
) -> DataFrame:
    """Reconcile indexed and scored payments, reporting missing records and amount or account mismatches."""
    scored = serving.score_requests(
        *_load_scoring_inputs(spark, data_dir, version)
    ).rows
    return audit.reconcile(read_table(spark, data_dir, "transfers"), scored)


def reband_logged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate thresholds from each model's logged scores and report how past decisions would change."""
    return monitoring.recalibrate_bands(
        load_replies(read_table(spark, data_dir, "backend_replies")).rows
    )


def _load_enriched_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = load_requests(read_table(spark, data_dir, "score_requests")).rows
    return lookup.enrich(documents, read_table(spark, data_dir, "stored_snapshot"))


def _load_scoring_inputs(
    spark: SparkSession, data_dir: str, version: str
) -> tuple[DataFrame, DataFrame, ServingModel]:
    model = ModelTables(spark, data_dir).serving_model(version)
    return (
        read_table(spark, data_dir, "score_requests"),
        read_table(spark, data_dir, "stored_snapshot"),
        model,
    )
