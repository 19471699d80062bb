"""Queries that run the streaming jobs to completion over a replay of the stored tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from txguard.functions.times import MAX_TIME_MICROS, to_micros
from txguard.models.serving import OUTCOME_COLUMNS
from txguard.models.stores import ModelTables
from txguard.plans.deployment import Deployment
from txguard.plans.lookup import flatten_snapshot
from txguard.plans.serving import DOCUMENT_KEY
from txguard.queries.dates import AS_OF, LAST_CYCLE, ROLLOVER
from txguard.schemas import VELOCITY_FEATURES
from txguard.session import run_concurrently
from txguard.sources.catalog import read_table
from txguard.storage.scratch import create_scratch_folder
from txguard.streaming.ingest import PageIngestJob
from txguard.streaming.lookup import ChangedAccountRefresher, LookupRefresher
from txguard.streaming.monitors import DelayMonitor, ReplyMonitor
from txguard.streaming.replay import StreamReplay, replaying, run_to_completion
from txguard.streaming.retraining import Retrainer, RetrainingScorer, RetrainingSchedule
from txguard.streaming.scoring import (
    LiveScorer,
    RequestAnswerer,
    RequestScorer,
    PointInTimeScorer,
)
from txguard.streaming.velocity import RuleAlertJob, VelocityStream

_ARRIVAL_COLUMNS = {
    "transfers": "indexed_at",
    "export_pages": "fetched_at",
    "score_requests": "received_at",
    "backend_replies": "replied_at",
}


def stream_extract_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest export pages incrementally and return the latest version of each payment."""
    job = PageIngestJob(spark, create_scratch_folder(spark, "page-follower"))
    run_to_completion(job, _replay(spark, data_dir, "export_pages"))
    return job.payments.read()


def stream_velocity_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Maintain the lookup table from the payment stream and return it after a final refresh at ``as_of``."""
    job = LookupRefresher(
        Deployment(spark, create_scratch_folder(spark, "deployment")), stop_at=as_of
    )
    run_to_completion(job, _replay(spark, data_dir, "transfers", job.inputs))
    job.finish()
    return job.lookup.read()


def stream_snapshot_changed_accounts(
    spark: SparkSession, data_dir: str, stop_at: datetime = LAST_CYCLE
) -> DataFrame:
    """Refresh a copy of the stored snapshot every minute, updating only accounts with new payments."""
    deployment = Deployment(spark, create_scratch_folder(spark, "deployment"))
    job = ChangedAccountRefresher(
        deployment, stop_at, read_table(spark, data_dir, "stored_snapshot")
    )
    run_to_completion(job, _replay(spark, data_dir, "transfers", job.inputs))
    job.finish()
    return job.lookup.read()


def stream_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute velocity features, as defined in training, for each payment that arrived within 30 seconds."""
    job = VelocityStream(spark, create_scratch_folder(spark, "velocity-stream"))
    run_to_completion(job, _replay(spark, data_dir, "transfers", job.inputs))
    job.finish()
    return job.features.read()


def stream_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments that violated a rule, evaluated using only the data available on arrival."""
    job = RuleAlertJob(spark, create_scratch_folder(spark, "rule-alerts"))
    run_to_completion(job, _replay(spark, data_dir, "transfers", job.inputs))
    return job.alerts.read()


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payment stream's arrival delays per hour and channel."""
    job = DelayMonitor(spark, create_scratch_folder(spark, "delay-monitor"))
    run_to_completion(job, _replay(job.spark, data_dir, "transfers", job.inputs))
    return job.delays.read()


def stream_reply_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report live scoring metrics per day and model: volume by band, errors and approximate flagged account count."""
    job = ReplyMonitor(spark, create_scratch_folder(spark, "reply-monitor"))
    run_to_completion(job, _replay(spark, data_dir, "backend_replies"))
    return job.figures()


def stream_score_requests(
    spark: SparkSession, data_dir: str, version: str = "v3"
) -> DataFrame:
    """Score each request document once, on arrival, against the stored snapshot."""
    deployment, requests = _build_deployment_and_replay(spark, data_dir, version)
    job = RequestScorer(deployment, create_scratch_folder(spark, "request-scorer"))
    run_to_completion(job, requests)
    return job.scored.read()


def stream_answer_requests(
    spark: SparkSession, data_dir: str, version: str = "v3"
) -> DataFrame:
    """Emit one JSON reply per scoring request on arrival, including for failed requests."""
    deployment, requests = _build_deployment_and_replay(spark, data_dir, version)
    job = RequestAnswerer(deployment, create_scratch_folder(spark, "request-answerer"))
    run_to_completion(job, requests)
    return job.replies.read()


def stream_model_rollover(
    spark: SparkSession,
    data_dir: str,
    old: str = "v2",
    new: str = "v3",
    switch_at: datetime = ROLLOVER,
) -> DataFrame:
    """Score the request stream, switching the running job from version ``old`` to ``new`` at ``switch_at``."""
    deployment, requests = _build_deployment_and_replay(
        spark, data_dir, old, [to_micros(switch_at)]
    )
    job = RequestScorer(deployment, create_scratch_folder(spark, "request-scorer"))
    with replaying(job, requests) as replay_until:
        replay_until(to_micros(switch_at))
        _release(deployment, data_dir, new, switch_at)
        replay_until(MAX_TIME_MICROS)
    return job.scored.read().selectExpr(*DOCUMENT_KEY, "transfer_id", *OUTCOME_COLUMNS)


def stream_live_scoring(
    spark: SparkSession, data_dir: str, version: str = "v3"
) -> DataFrame:
    """Score the request stream against a lookup refreshed every minute from the payment stream."""
    job = LiveScorer(
        spark,
        create_scratch_folder(spark, "live-scorer"),
        ModelTables(spark, data_dir).serving_model(version),
    )
    _run_on_both_streams(job, data_dir)
    job.finish()
    return job.scored.read().selectExpr(
        *DOCUMENT_KEY,
        "source_account",
        "as_of",
        "matched",
        *VELOCITY_FEATURES,
        *OUTCOME_COLUMNS
    )


def stream_scheduled_retraining(
    spark: SparkSession,
    data_dir: str,
    schedule: RetrainingSchedule = RetrainingSchedule(),
) -> DataFrame:
    """Score the request stream with the latest model release while a second stream retrains on the payments."""
    retrainer = Retrainer(
        Deployment(spark, create_scratch_folder(spark, "deployment")),
        create_scratch_folder(spark, "retrainer"),
        schedule,
    )
    scorer = RetrainingScorer(
        retrainer, create_scratch_folder(spark, "retraining-scorer")
    )
    run_concurrently(
        spark,
        lambda: run_to_completion(retrainer, _replay(spark, data_dir, "transfers")),
        lambda: _run_on_both_streams(scorer, data_dir),
    )
    scorer.finish()
    return scorer.scored.read().selectExpr(
        *DOCUMENT_KEY,
        "received_at",
        "transfer_id",
        "matched",
        *VELOCITY_FEATURES,
        *OUTCOME_COLUMNS
    )


def _replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    inputs: Sequence[str] = ("*",),
    cuts: Sequence[int] | None = None,
) -> StreamReplay:
    return StreamReplay(
        read_table(spark, data_dir, table).selectExpr(*inputs),
        _ARRIVAL_COLUMNS[table],
        cuts,
    )


def _release(
    deployment: Deployment,
    data_dir: str,
    version: str,
    effective_from: datetime | None = None,
) -> None:
    deployment.publish_model(
        ModelTables(deployment.spark, data_dir).serving_model(version)
    )
    deployment.release(version, effective_from)


def _build_deployment_and_replay(
    spark: SparkSession, data_dir: str, version: str, cuts: Sequence[int] | None = None
) -> tuple[Deployment, StreamReplay]:
    """Return a deployment built from the stored snapshot and model version, and a replay of the scoring requests."""
    deployment = Deployment(spark, create_scratch_folder(spark, "deployment"))
    requests, *_ = run_concurrently(
        spark,
        lambda: _replay(spark, data_dir, "score_requests", cuts=cuts),
        lambda: deployment.lookup.replace(
            flatten_snapshot(read_table(spark, data_dir, "stored_snapshot"))
        ),
        lambda: _release(deployment, data_dir, version),
    )
    return deployment, requests


def _run_on_both_streams(job: PointInTimeScorer, data_dir: str) -> None:
    spark = job.spark
    replay_factories = (
        lambda: _replay(spark, data_dir, "transfers", job.inputs),
        lambda: _replay(spark, data_dir, "score_requests"),
    )
    run_to_completion(job, *run_concurrently(spark, *replay_factories))
