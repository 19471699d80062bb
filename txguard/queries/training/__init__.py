"""Queries that train new models. Results depend on random sampling, so they have no SQL equivalent."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from txguard.models.bands import Bands
from txguard.models.isolation import AnomalyModel
from txguard.models.stores import IMPORTED_BANDS, ModelStore, ModelTables
from txguard.plans import evaluation, training
from txguard.plans.deployment import Deployment, retrain
from txguard.plans.features import engineer_features, select_model_inputs
from txguard.plans.serving import DOCUMENT_KEY
from txguard.queries.dates import AS_OF, HOLDOUT_START
from txguard.sources.catalog import read_table
from txguard.sources.csv_lines import load_csv_lines
from txguard.storage.scratch import materialize, create_scratch_folder


def fit_isolation_forest(
    spark: SparkSession, data_dir: str, version: str = "v4"
) -> DataFrame:
    """Fit an isolation forest on historical payments and return its saved node table for auditing."""
    features = materialize(
        select_model_inputs(
            engineer_features(read_table(spark, data_dir, "transfers"))
        ),
        "features",
    )
    folder = create_scratch_folder(spark, "model")
    AnomalyModel.fit(features, version, folder)
    return spark.read.parquet((folder / "forest").path).selectExpr(
        "tree_no",
        "node_no",
        "node_depth",
        "feature_name",
        "split_value",
        "left_no",
        "right_no",
        "int(n_rows) AS n_rows",
        "sample_row_ids",
    )


def train_anomaly_model(
    spark: SparkSession, data_dir: str, version: str = "v4"
) -> DataFrame:
    """Run the full training pipeline and return each payment's score, rule label and band under the new model."""
    run = training.train(
        read_table(spark, data_dir, "transfers"), _create_model_store(spark), version
    )
    return run.scored.selectExpr(
        "row_id", "transfer_id", "source_account", "outlier_score", "rule_hit", "band"
    )


def train_from_csv_extracts(
    spark: SparkSession, data_dir: str, version: str = "v4"
) -> DataFrame:
    """Run the full training pipeline on the raw CSV extracts instead of the payment index."""
    payments = load_csv_lines(read_table(spark, data_dir, "csv_lines")).rows.selectExpr(
        "line_id AS row_id", "*"
    )
    run = training.train(
        materialize(payments, "payments"), _create_model_store(spark), version
    )
    return run.scored.selectExpr(
        "line_id",
        "file_name",
        "transfer_id",
        "source_account",
        "outlier_score",
        "rule_hit",
        "band",
    )


def train_surrogate_model(
    spark: SparkSession, data_dir: str, version: str = "v3"
) -> DataFrame:
    """Distill a stored forest, publish the surrogate and return each payment's target and prediction."""
    model = ModelTables(spark, data_dir).anomaly_model(version)
    features = engineer_features(read_table(spark, data_dir, "transfers"))
    distilled = training.distil(
        features, model, _create_model_store(spark), IMPORTED_BANDS.get(version)
    )
    Deployment(spark, create_scratch_folder(spark, "deployment")).try_publish_model(
        distilled.model
    )
    return distilled.predictions


def holdout_scoring(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Train on payments before ``cutoff`` and score the holdout period with the frozen model."""
    return evaluation.score_holdout(
        engineer_features(read_table(spark, data_dir, "transfers"), ["event_ts"]),
        cutoff,
    )


def retrain_and_release(
    spark: SparkSession, data_dir: str, version: str = "v4", as_of: datetime = AS_OF
) -> DataFrame:
    """Train, distill and release a new model version, then use it to score the requests."""
    deployment = Deployment(spark, create_scratch_folder(spark, "deployment"))
    retrain(
        read_table(spark, data_dir, "transfers"),
        _create_model_store(spark),
        deployment,
        version,
        as_of,
    )
    thresholds = Bands.from_record(deployment.releases()[-1]).as_columns()
    scored = deployment.score(read_table(spark, data_dir, "score_requests")).rows
    return scored.selectExpr(
        *DOCUMENT_KEY, "transfer_id", "matched", "outlier_score", *thresholds, "band"
    )


def _create_model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, create_scratch_folder(spark, "models"))
