"""Two-stage training: fit an isolation forest on the payment history, then distil it for serving."""

import logging
from collections.abc import Sequence
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame

from txguard.functions.scalars import alias_exprs, quoted
from txguard.models.bands import Bands
from txguard.models.distillation import SurrogateSettings, fit_surrogate
from txguard.models.isolation import AnomalyModel, IsolationSettings
from txguard.models.preprocessing import VECTOR_COLUMNS
from txguard.models.serving import ServingModel
from txguard.models.stores import ModelStore
from txguard.models.surrogate import SurrogateForest
from txguard.plans.evaluation import FIT_METRICS
from txguard.plans.features import engineer_features
from txguard.plans.history import VERDICT_COLUMNS, ScoredHistory
from txguard.plans.rules import BANK_RULES, Rule
from txguard.session import run_concurrently
from txguard.storage.scratch import scratch_scope, write_and_read

log = logging.getLogger(__name__)


class TrainingResult(NamedTuple):
    """The trained model, scored input rows, run metadata and highest-scoring anomalies."""

    model: AnomalyModel
    scored: DataFrame
    metadata: dict
    strangest: list[dict]


class DistillationResult(NamedTuple):
    """The serving model, each row's ``target`` and ``prediction``, and goodness-of-fit metrics."""

    model: ServingModel
    predictions: DataFrame
    fit: dict


@scratch_scope()
def train(
    payments: DataFrame,
    store: ModelStore,
    version: str,
    settings: IsolationSettings = IsolationSettings(),
    rules: Sequence[Rule] = BANK_RULES,
) -> TrainingResult:
    """Engineer features, fit the preprocessor and forest, and assign every payment a score, label and band.

    The ``features``, ``preprocessing``, ``forest``, ``scored``, ``metadata.json`` and ``strangest.json``
    artifacts are committed to the version together, and only if every write succeeds.
    """
    output_dir = store.begin(version, "training")
    payments = payments.drop(*VERDICT_COLUMNS)
    features = write_and_read(
        engineer_features(payments, payments.columns), output_dir / "features"
    )
    model = AnomalyModel.fit(features, version, output_dir, settings)
    history = ScoredHistory.of(features, model, payments.columns, rules)
    if not history.n_rows:
        raise ValueError("there are no payments to train on")

    metadata = {**history.metadata(), "settings": asdict(settings)}
    scored, top_anomalies = run_concurrently(
        store.spark,
        lambda: write_and_read(
            _with_verdict(history, payments.columns), output_dir / "scored"
        ),
        lambda: [row.asDict() for row in history.strangest().collect()],
    )
    (output_dir / "metadata.json").create_json(metadata)
    (output_dir / "strangest.json").create_json(top_anomalies)
    store.complete(version, "training", output_dir)
    log.info("trained %s on %d payments: %s", version, history.n_rows, history.bands)
    return TrainingResult(model, scored, metadata, top_anomalies)


@scratch_scope()
def rescore(
    payments: DataFrame,
    model: AnomalyModel,
    store: ModelStore,
    rules: Sequence[Rule] = BANK_RULES,
) -> DataFrame:
    """Score a payment history with an existing forest and save it as the version's ``rescoring`` table."""
    output_dir = store.begin(model.version, "rescoring")
    payments = payments.drop(*VERDICT_COLUMNS)
    history = ScoredHistory.of(
        engineer_features(payments, payments.columns), model, payments.columns, rules
    )
    scored = write_and_read(_with_verdict(history, payments.columns), output_dir)
    store.complete(model.version, "rescoring", output_dir)
    return scored


def write_feature_audit(
    payments: DataFrame, store: ModelStore, version: str
) -> DataFrame:
    """Write the exact preprocessing inputs to the version's ``audit`` table."""
    output_dir = store.begin(version, "audit")
    features = write_and_read(
        engineer_features(payments, payments.columns).drop("as_received"), output_dir
    )
    store.complete(version, "audit", output_dir)
    return features


@scratch_scope()
def distil(
    features: DataFrame,
    model: AnomalyModel,
    store: ModelStore,
    bands: Bands | None = None,
    settings: SurrogateSettings = SurrogateSettings(),
) -> DistillationResult:
    """Fit a surrogate to the forest's scores on ``features`` and save it under the forest's version.

    If ``bands`` is omitted, thresholds are derived from the score percentiles. Fit metrics are computed
    on the surrogate as reloaded from storage.
    """
    output_dir = store.begin(model.version, "distillation")
    history = ScoredHistory.of(features, model, VECTOR_COLUMNS)
    surrogate = fit_surrogate(history.rows, "outlier_score", model, settings)
    serving_model = ServingModel(
        model.version, model.preprocessor, surrogate, bands or history.bands
    )
    serving_model.save(output_dir)

    predicted = history.rows.withColumn(
        "prediction", SurrogateForest.load(output_dir / "surrogate").prediction()
    )
    evaluation_rows = predicted.selectExpr(
        "row_id", "outlier_score AS target", "prediction"
    )
    predictions = write_and_read(evaluation_rows, output_dir / "predictions")
    metrics = predictions.selectExpr(*alias_exprs(FIT_METRICS)).first().asDict()
    (output_dir / "fit.json").create_json(metrics)
    store.complete(model.version, "distillation", output_dir)
    log.info(
        "distilled %s: mean absolute error %s, correlation %s",
        model.version,
        metrics["mae"],
        metrics["correlation"],
    )
    return DistillationResult(serving_model, predictions, metrics)


def distil_version(
    store: ModelStore, version: str, settings: SurrogateSettings = SurrogateSettings()
) -> DistillationResult:
    """Run :func:`distil` with the features, forest and thresholds saved by the version's training run."""
    training_dir = store.outputs(version, "training")
    features = store.spark.read.parquet((training_dir / "features").path)
    bands = Bands.from_record((training_dir / "metadata.json").read_json())
    return distil(
        features, AnomalyModel.load(version, training_dir), store, bands, settings
    )


def _with_verdict(history: ScoredHistory, input_columns: Sequence[str]) -> DataFrame:
    return history.banded().selectExpr(*map(quoted, input_columns), *VERDICT_COLUMNS)
