"""Manage a deployment's lookup table, model registry and release schedule."""

import json
import logging
import os
import time
from datetime import datetime
from functools import lru_cache, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from txguard.functions.scalars import literal
from txguard.functions.times import from_micros, timestamp, to_micros
from txguard.models.distillation import SurrogateSettings
from txguard.models.isolation import IsolationSettings
from txguard.models.serving import ServingModel
from txguard.models.stores import ModelNotFoundError, ModelStore
from txguard.plans.lookup import build_snapshot, enrich, publish_snapshot
from txguard.plans.serving import build_replies, score_documents
from txguard.plans.training import distil_version, train
from txguard.session import run_concurrently
from txguard.sources.documents import LoadResult
from txguard.sources.requests import load_requests
from txguard.storage.files import Location
from txguard.storage.scratch import materialize, scratch_scope
from txguard.storage.tables import VersionedDocument, VersionedTable

log = logging.getLogger(__name__)

_MODEL_CACHE_SIZE = 8

# Synthetic payment with an amount far larger than any real one.
_SMOKE_DOCUMENT = {
    "transferId": "smoke-test",
    "sourceAccount": "smoke-test",
    "amount": 500_000_000_000,
    "fee": 0,
}


class SmokeTestResult(NamedTuple):
    """Scoring result and elapsed time for the synthetic payment."""

    model_id: str
    outlier_score: float
    band: str | None
    seconds: float


class Deployment:
    """The folder read by scoring jobs. Each component is updated atomically, so jobs can keep running."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self.folder = Location(spark, path)
        self.lookup = VersionedTable(spark, self.folder / "lookup")
        self._lookup_progress = VersionedDocument(
            spark, self.folder / "lookup_progress"
        )
        self._registry = VersionedDocument(spark, self.folder / "registry")
        self._settings = VersionedDocument(spark, self.folder / "settings")
        self._model_in = lru_cache(_MODEL_CACHE_SIZE)(
            lambda name: ServingModel.load(self.folder / "models" / name)
        )

    def progress_folder(self) -> Location:
        """Return the checkpoint location of the lookup refresh job."""
        return (
            self._lookup_progress.folder
            / (self._lookup_progress.read() or {"folder": "initial"})["folder"]
        )

    def reset_progress(self) -> None:
        """Switch to a new checkpoint location so the lookup refresh job starts from scratch on its next run."""
        self._lookup_progress.write({"folder": self.folder.fresh("progress").name})

    def publish_model(self, model: ServingModel) -> None:
        """Save and register a model under its id, replacing any previous entry. It is not served until released."""
        folder = (self.folder / "models").fresh("model")
        model.save(folder)
        self._registry.write(
            {
                **self.published(),
                model.model_id: {**model.description(), "folder": folder.name},
            }
        )

    def try_publish_model(self, model: ServingModel) -> bool:
        """Call :meth:`publish_model`; on failure, log a warning, keep the previous model and return ``False``."""
        try:
            self.publish_model(model)
        except Exception:
            log.warning(
                "model %s could not be published to %s",
                model.model_id,
                self.folder,
                exc_info=True,
            )
            return False
        return True

    def published(self) -> dict[str, dict]:
        """Return the description of each published model, keyed by model id."""
        return self._registry.read() or {}

    def published_model(self, model_id: str) -> ServingModel:
        """Load the latest model published under ``model_id``."""
        return self._load(self._description(model_id))

    def release(self, model_id: str, effective_from: datetime | None = None) -> None:
        """Activate a published model for requests received from ``effective_from`` on, or for all if omitted.

        Requests received earlier are still scored by earlier releases, however late they are delivered.
        """
        start = effective_from and from_micros(to_micros(effective_from)).isoformat(
            timespec="microseconds"
        )
        prior_releases = [
            release
            for release in self.releases()
            if start and (release["effective_from"] or "") < start
        ]
        self._settings.write(
            {
                "releases": [
                    *prior_releases,
                    {**self._description(model_id), "effective_from": start},
                ]
            }
        )

    def releases(self) -> list[dict]:
        """Return the releases, oldest first, each with its model id, thresholds, folder and ``effective_from``."""
        return (self._settings.read() or {"releases": []})["releases"]

    def score_documents(self, enriched: DataFrame) -> DataFrame:
        """Score each document with the release in effect at its ``received_at``, defaulting to the first release."""
        releases = self._required_releases()
        if len(releases) == 1:
            return score_documents(enriched, self._load(releases[0]))
        starts = [
            timestamp(to_micros(datetime.fromisoformat(release["effective_from"])))
            for release in releases[1:]
        ]
        release_index = " + ".join(f"int(received_at >= {start})" for start in starts)
        assigned = materialize(
            enriched.selectExpr("*", f"{release_index} AS _release"), "documents"
        )
        used_indices = sorted(
            row[0] for row in assigned.select("_release").distinct().collect()
        ) or [len(releases) - 1]
        scored_dfs = (
            score_documents(
                assigned.filter(f"_release = {i}").drop("_release"),
                self._load(releases[i]),
            )
            for i in used_indices
        )
        return reduce(DataFrame.union, scored_dfs)

    def serve(self, documents: DataFrame) -> DataFrame:
        """Enrich and score documents using the currently published lookup table and releases."""
        return self.score_documents(enrich(documents, self.lookup.read()))

    def score(self, requests: DataFrame) -> LoadResult:
        """Parse requests and :meth:`serve` the valid documents; return the scored and rejected rows."""
        documents, rejected = load_requests(requests)
        return LoadResult(self.serve(documents), rejected)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Score requests with :meth:`serve` and return one JSON reply per request."""
        return build_replies(requests, self.serve)

    def smoke_test(
        self, model_id: str | None = None, snapshot: DataFrame | None = None
    ) -> SmokeTestResult:
        """Score one synthetic payment end to end, by default with the latest release and the published lookup.

        The test passes regardless of band, and raises ``RuntimeError`` if no score is returned.
        """
        start_time = time.perf_counter()
        model = (
            self.published_model(model_id)
            if model_id
            else self._load(self._required_releases()[-1])
        )
        body = literal(json.dumps({"docs": [_SMOKE_DOCUMENT]}))
        request = self.spark.sql(
            f"SELECT 0L AS request_id, {timestamp(0)} AS received_at, {body} AS body"
        )
        documents = load_requests(request).rows
        if snapshot is None and self.lookup.exists():
            snapshot = self.lookup.read()
        scored = score_documents(
            documents if snapshot is None else enrich(documents, snapshot), model
        )
        rows = scored.selectExpr("model_id", "outlier_score", "band").collect()
        if len(rows) != 1 or rows[0].outlier_score is None:
            raise RuntimeError(f"the smoke test of model {model.model_id} got no score")
        result = SmokeTestResult(*rows[0], time.perf_counter() - start_time)
        log.info("smoke test of %s passed: score %.6f, band %s, %.2f s", *result)
        return result

    def _description(self, model_id: str) -> dict:
        published = self.published()
        if model_id not in published:
            raise ModelNotFoundError(
                f"model {model_id!r} has not been published to {self.folder}"
            )
        return published[model_id]

    def _required_releases(self) -> list[dict]:
        releases = self.releases()
        if not releases:
            raise ModelNotFoundError(f"no model has been released in {self.folder}")
        return releases

    def _load(self, description: dict) -> ServingModel:
        return self._model_in(description["folder"])


@scratch_scope()
def set_up(
    deployment: Deployment,
    payments: DataFrame,
    as_of: datetime,
    model_id: str,
    model: ServingModel | None = None,
) -> SmokeTestResult:
    """Set up a scoring deployment from scratch. This operation is idempotent.

    If ``model`` is given, it is published first. If that fails, the model previously published under
    ``model_id`` is used. Any other failure aborts the setup. The new snapshot and the model must pass
    the smoke test before either goes live.
    """
    snapshot, _ = run_concurrently(
        deployment.spark,
        lambda: materialize(build_snapshot(payments, as_of), "snapshot"),
        lambda: model and deployment.try_publish_model(model),
    )
    smoke_test = deployment.smoke_test(model_id, snapshot)
    deployment.reset_progress()
    publish_snapshot(deployment.lookup, snapshot, as_of)
    deployment.release(model_id)
    return smoke_test


def deploy_model(
    deployment: Deployment, model: ServingModel, effective_from: datetime | None = None
) -> SmokeTestResult:
    """Publish a model under its id, and release it once it has passed the smoke test."""
    deployment.publish_model(model)
    smoke_test = deployment.smoke_test(model.model_id)
    deployment.release(model.model_id, effective_from)
    return smoke_test


def retrain(
    payments: DataFrame,
    store: ModelStore,
    deployment: Deployment,
    version: str,
    as_of: datetime,
    forest: IsolationSettings = IsolationSettings(),
    surrogate: SurrogateSettings = SurrogateSettings(),
) -> SmokeTestResult:
    """Train, distil and release a new model version.

    Each stage reads the previous stage's saved output, so it can also run independently. A failure aborts
    the pipeline before the active release is modified.
    """
    train(payments, store, version, forest)
    distil_version(store, version, surrogate)
    deployment.publish_model(store.serving_model(version))
    return set_up(deployment, payments, as_of, version)
