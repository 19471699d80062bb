"""Scheduled model training, distillation and deployment from the payment stream."""

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame

from txguard.functions.times import (
    MIN_TIME_MICROS,
    DAY,
    HOUR,
    MINUTE,
    from_micros,
    timestamp,
)
from txguard.models.distillation import SurrogateSettings
from txguard.models.isolation import IsolationSettings
from txguard.models.stores import ModelStore
from txguard.plans.deployment import Deployment, deploy_model
from txguard.plans.training import distil_version, train
from txguard.storage.scratch import scratch_scope
from txguard.storage.tables import VersionedDocument
from txguard.streaming.job import BatchLog, StreamingJob
from txguard.streaming.scoring import PointInTimeScorer

_NULL_OUTCOME_EXPRS = (
    "double(NULL) AS outlier_score",
    "boolean(NULL) AS is_anomaly",
    "string(NULL) AS band",
    "string(NULL) AS model_id",
)


@dataclass(frozen=True)
class RetrainingSchedule:
    """Schedule of training data cutoffs, in ``indexed_at`` time.

    The first cutoff is the next multiple of ``warm_up`` after the first payment, so that scoring starts early.
    Later cutoffs follow every ``period``, skipping periods without payments. A release takes effect ``lead``
    after its cutoff, which is how long training can run without delaying any request.
    """

    period: int = 7 * DAY
    warm_up: int = DAY
    lead: int = HOUR

    def __post_init__(self):
        if any(
            duration <= 0 or duration % MINUTE
            for duration in (self.period, self.warm_up, self.lead)
        ):
            raise ValueError(
                "the spans of a schedule must be positive numbers of whole minutes"
            )

    def cut_after(self, arrival: int, last_cutoff: int | None) -> int:
        origin, step = (
            (0, self.warm_up) if last_cutoff is None else (last_cutoff, self.period)
        )
        return origin + ((arrival - origin) // step + 1) * step


class Retrainer(StreamingJob):
    """Accumulate payments, which must arrive in ``indexed_at`` order, and release a model version at each cutoff.

    Each version is named after its cutoff and trained on all payments indexed before it. Scoring jobs that read
    the deployment run uninterrupted and pick up the release once it is ready.
    """

    def __init__(
        self,
        deployment: Deployment,
        path: str | os.PathLike,
        schedule: RetrainingSchedule = RetrainingSchedule(),
        forest: IsolationSettings = IsolationSettings(),
        surrogate: SurrogateSettings = SurrogateSettings(),
    ):
        super().__init__(deployment.spark, path)
        self.deployment = deployment
        self.schedule = schedule
        self.forest = forest
        self.surrogate = surrogate
        self.history = BatchLog(self.folder / "history")
        self.store = ModelStore(self.spark, self.folder / "models")
        self._progress = VersionedDocument(self.spark, self.folder / "schedule")

    def next_cut(self) -> int | None:
        """Return the earliest cutoff without a release, or None before the first payment."""
        return (self._progress.read() or {}).get("next_cut")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.history.append(batch, batch_id)
        cutoff = self.next_cut()
        while (
            arrival := _get_first_arrival(
                batch, MIN_TIME_MICROS if cutoff is None else cutoff
            )
        ) is not None:
            if cutoff is not None:
                self._release(cutoff)
            cutoff = self.schedule.cut_after(arrival, cutoff)
            self._progress.write({"next_cut": cutoff})

    @scratch_scope()
    def release_if_there_is_none(self) -> None:
        """Train and release a model on the available payments if the stream ended before its first cutoff."""
        if not self.deployment.releases() and (cutoff := self.next_cut()) is not None:
            self._release(cutoff)

    def _release(self, cutoff: int) -> None:
        version = from_micros(cutoff).strftime("%Y%m%dT%H%M")
        if any(
            release["model_id"] == version for release in self.deployment.releases()
        ):
            return
        train(
            self.history.read().filter(f"indexed_at < {timestamp(cutoff)}"),
            self.store,
            version,
            self.forest,
        )
        distilled = distil_version(self.store, version, self.surrogate)
        deploy_model(
            self.deployment, distilled.model, from_micros(cutoff + self.schedule.lead)
        )


class RetrainingScorer(PointInTimeScorer):
    """Score live requests alongside a :class:`Retrainer`, which runs as a separate stream.

    A request is scored by the release in effect when it was received, so results do not depend on how long
    training takes. Requests wait only for the first release, or for a training run that exceeds its lead time.
    """

    def __init__(self, retrainer: Retrainer, path: str | os.PathLike):
        super().__init__(retrainer.spark, path)
        self.retrainer = retrainer
        self.deployment = retrainer.deployment

    def decidable_until(self) -> int:
        cutoff = self.retrainer.next_cut()
        return (
            cutoff + self.retrainer.schedule.lead
            if cutoff is not None and self.deployment.releases()
            else MIN_TIME_MICROS
        )

    def decide(self, enriched: DataFrame) -> DataFrame:
        if self.deployment.releases():
            return self.deployment.score_documents(enriched)
        return enriched.selectExpr("*", *_NULL_OUTCOME_EXPRS)

    def finish(self) -> None:
        """Score pending documents; the retrainer must have stopped. No payments means no model and null outcomes."""
        self.retrainer.release_if_there_is_none()
        super().finish()


def _get_first_arrival(payments: DataFrame, since: int) -> int | None:
    return (
        payments.filter(f"indexed_at >= {timestamp(since)}")
        .selectExpr("unix_micros(min(indexed_at))")
        .first()[0]
    )
