"""Queries that score historical payments with a stored isolation forest and evaluate the model."""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from txguard.models.isolation import AnomalyModel
from txguard.models.stores import ModelStore, ModelTables
from txguard.operators.joins import lookup_join
from txguard.plans import audit, evaluation, training
from txguard.plans.features import engineer_features
from txguard.plans.history import REPORT_COLUMNS, ScoredHistory, score_given_velocity
from txguard.plans.serving import DOCUMENT_KEY
from txguard.schemas import DERIVED_FEATURES, PAYLOAD_COLUMNS, VELOCITY_FEATURES, to_ddl
from txguard.session import run_concurrently
from txguard.sources.catalog import read_table
from txguard.sources.requests import load_requests
from txguard.storage.scratch import create_scratch_folder
from txguard.storage.tables import publish

_METADATA_FIELDS = {
    "model_id": "string",
    "n_train": "bigint",
    "raw_min": "double",
    "raw_max": "double",
    "threshold_medium": "double",
    "threshold_p95": "double",
    "threshold_high": "double",
    "n_outliers_med": "bigint",
    "n_outliers_high": "bigint",
    "n_pos_label": "bigint",
    "calibrated_threshold": "double",
    "calibration_method": "string",
    "f1": "double",
}


def isolation_scores(
    spark: SparkSession, data_dir: str, version: str = "v3"
) -> DataFrame:
    """Return each payment's raw score and its score normalized to [0, 1]."""
    return _history(spark, data_dir, version).rows.drop("rule_hit")


def rescore_history(
    spark: SparkSession, data_dir: str, version: str = "v3"
) -> DataFrame:
    """Write and return a table of all payments with their score, rule label and percentile band."""
    model = ModelTables(spark, data_dir).anomaly_model(version)
    store = ModelStore(spark, create_scratch_folder(spark, "models"))
    return training.rescore(
        read_table(spark, data_dir, "transfers"), model, store
    ).drop("indexed_at")


def run_metadata(spark: SparkSession, data_dir: str, version: str = "v3") -> DataFrame:
    """Return a scoring run's thresholds, flagged counts, raw score range and calibration, and save them as JSON."""
    metadata = _history(spark, data_dir, version).metadata()
    ModelStore(spark, create_scratch_folder(spark, "models")).save_record(
        version, metadata
    )
    return spark.createDataFrame(
        pa.table({name: [metadata[name]] for name in _METADATA_FIELDS}),
        to_ddl(_METADATA_FIELDS),
    )


def export_run_csv(
    spark: SparkSession, data_dir: str, version: str = "v3"
) -> DataFrame:
    """Export scoring results and engineered features as two audit CSVs, then read them back and join them."""
    model = ModelTables(spark, data_dir).anomaly_model(version)
    payments = read_table(spark, data_dir, "transfers").drop("indexed_at")
    scored, features = audit.export_run(
        payments, model, ModelStore(spark, create_scratch_folder(spark, "models"))
    )
    joined = lookup_join(
        scored.read(),
        features.read().select("row_id", *DERIVED_FEATURES, *VELOCITY_FEATURES),
        ["row_id"],
        payments.count(),
    )
    return joined.select(
        "row_id",
        "event_ts",
        *PAYLOAD_COLUMNS,
        *DERIVED_FEATURES,
        *VELOCITY_FEATURES,
        "outlier_score",
        "rule_hit",
        "band",
    )


def score_with_given_velocity(
    spark: SparkSession, data_dir: str, version: str = "v3"
) -> DataFrame:
    """Score each request document on its own velocity features, using the forest and saved historical run metadata."""
    features, model = _load_features_and_models(spark, data_dir, version)
    store = ModelStore(spark, create_scratch_folder(spark, "models"))
    store.save_record(version, ScoredHistory.of(features, model).metadata())
    documents = load_requests(read_table(spark, data_dir, "score_requests")).rows
    scored = score_given_velocity(documents, model, store.record(version))
    results = scored.select(
        *DOCUMENT_KEY,
        "transfer_id",
        "n_given",
        "raw_score",
        "outlier_score",
        "band",
        "rule_hit",
    )
    return publish(results, create_scratch_folder(spark, "scored"))


def score_thresholds_approx(
    spark: SparkSession, data_dir: str, version: str = "v3"
) -> DataFrame:
    """Estimate the band thresholds in bounded memory, with an exact count of the payments each would flag."""
    return _history(spark, data_dir, version).estimated_thresholds()


def precision_recall_curve(
    spark: SparkSession, data_dir: str, version: str = "v3"
) -> DataFrame:
    """Compute precision and recall against the rule labels at every score threshold."""
    return _history(spark, data_dir, version).curve()


def calibrate_threshold(
    spark: SparkSession, data_dir: str, version: str = "v3"
) -> DataFrame:
    """Return the threshold that maximizes F1 against the rule labels, or the 95th percentile if no rule fires."""
    return _history(spark, data_dir, version).calibration()


def top_outliers(spark: SparkSession, data_dir: str, version: str = "v3") -> DataFrame:
    """Return the ten most anomalous payments."""
    return _history(spark, data_dir, version, REPORT_COLUMNS).strangest()


def rule_band_overlap(
    spark: SparkSession, data_dir: str, version: str = "v3"
) -> DataFrame:
    """Report the rule violations the model detects or misses, and the anomalies flagged only by the model."""
    return evaluation.measure_rule_overlap(
        *_load_features_and_models(spark, data_dir, version)
    )


def model_version_compare(
    spark: SparkSession, data_dir: str, old: str = "v2", new: str = "v3"
) -> DataFrame:
    """Summarize band transitions between two model versions, by default without and with velocity features."""
    transitions = evaluation.compare_versions(
        *_load_features_and_models(spark, data_dir, old, new)
    )
    return transitions.toDF(
        f"band_{old}",
        f"band_{new}",
        "n_rows",
        "n_rule_hits",
        f"mean_score_{old}",
        f"mean_score_{new}",
    )


def surrogate_fidelity(
    spark: SparkSession, data_dir: str, versions: Sequence[str] = ("v2", "v3")
) -> DataFrame:
    """Measure how closely each stored surrogate approximates its isolation forest on current payments."""
    features, *models = _load_features_and_models(spark, data_dir, *versions)
    model_tables = ModelTables(spark, data_dir)
    model_pairs = [
        (model, model_tables.serving_model(model.version).surrogate) for model in models
    ]
    return evaluation.measure_fidelity(features, model_pairs)


def surrogate_band_agreement(
    spark: SparkSession, data_dir: str, version: str = "v3"
) -> DataFrame:
    """Measure how often the stored surrogate and its isolation forest assign a payment to the same band."""
    surrogate = ModelTables(spark, data_dir).serving_model(version).surrogate
    return evaluation.compare_surrogate_bands(
        *_load_features_and_models(spark, data_dir, version), surrogate
    )


def _load_features_and_models(
    spark: SparkSession, data_dir: str, *versions: str, keep: Sequence[str] = ()
) -> list[DataFrame | AnomalyModel]:
    model_loaders = (
        partial(ModelTables(spark, data_dir).anomaly_model, version)
        for version in versions
    )
    return run_concurrently(
        spark,
        lambda: engineer_features(read_table(spark, data_dir, "transfers"), keep),
        *model_loaders,
    )


def _history(
    spark: SparkSession, data_dir: str, version: str, keep: Sequence[str] = ()
) -> ScoredHistory:
    return ScoredHistory.of(
        *_load_features_and_models(spark, data_dir, version, keep=keep), keep
    )
