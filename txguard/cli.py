"""Command-line interface. Run with ``python -m txguard <command>`` or through ``spark-submit``."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from txguard.functions.times import DAY, HOUR
from txguard.models.importing import InvalidModelError, import_model
from txguard.models.isolation import IsolationSettings
from txguard.models.serving import ServingModel
from txguard.models.stores import ModelNotFoundError, ModelStore, open_models
from txguard.plans import audit, ingest, lookup, serving, training
from txguard.plans.deployment import Deployment, deploy_model, retrain, set_up
from txguard.plans.features import engineer_features
from txguard.plans.history import ScoredHistory, score_given_velocity
from txguard.queries.catalog import discover_queries
from txguard.schemas import DERIVED_FEATURES, NUMERIC_COLUMNS, NUMERIC_FEATURES
from txguard.session import build_session, apply_runtime_settings
from txguard.sources.catalog import read_input
from txguard.sources.csv_lines import load_csv_lines, read_csv_lines
from txguard.sources.pages import load_pages
from txguard.sources.requests import load_requests
from txguard.storage.files import Location
from txguard.storage.scratch import scratch_scope
from txguard.storage.tables import publish
from txguard.streaming.ingest import PageIngestJob
from txguard.streaming.job import StreamingJob, read_stream
from txguard.streaming.lookup import ChangedAccountRefresher, LookupRefresher
from txguard.streaming.monitors import DelayMonitor, ReplyMonitor
from txguard.streaming.retraining import Retrainer, RetrainingSchedule
from txguard.streaming.scoring import LiveScorer, RequestAnswerer, RequestScorer
from txguard.streaming.velocity import RuleAlertJob, VelocityStream

log = logging.getLogger("txguard")

Options = argparse.Namespace
Handler = Callable[[SparkSession, Options], object]

_OPTIONS = {
    "pages": {"help": "export pages, as Parquet"},
    "payments": {
        "help": "payments, as Parquet, as a published table or as CSV extracts"
    },
    "requests": {"help": "scoring requests, as Parquet"},
    "replies": {"help": "logged scoring replies, as Parquet"},
    "snapshot": {"help": "a velocity snapshot, as Parquet or as a published table"},
    "models": {
        "help": "a model store or a folder with imported model tables; for serving, also a deployment"
    },
    "documents": {
        "help": "scoring requests, or payments with velocity columns, as Parquet"
    },
    "parameters": {"help": "the JSON file with a foreign model's preprocessing"},
    "metadata": {"help": "the JSON file with a foreign model's id and thresholds"},
    "trees": {"help": "a foreign model's surrogate trees, as Parquet"},
    "records": {
        "help": "the model store with the version's run record; by default that at --models"
    },
    "deployment": {"help": "the folder of a deployment"},
    "output": {"help": "the folder to write to"},
    "data-dir": {"help": "a folder with the input tables"},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "version": {"help": "the model version"},
    "format": {
        "choices": ("parquet", "csv"),
        "default": "parquet",
        "help": "the format of the payments",
    },
    "as-of": {
        "type": datetime.fromisoformat,
        "help": "the moment of the snapshot; now by default, UTC unless stated",
    },
    "no-velocity": {
        "action": "store_true",
        "help": "train on the payments' own features only",
    },
    "approximate": {
        "action": "store_true",
        "help": "fit the scaling from sketches, in one pass",
    },
    "smoke-only": {"action": "store_true", "help": "only run the smoke test"},
    "reset": {
        "action": "store_true",
        "help": "forget the saved progress and start from the beginning",
    },
    "drain": {
        "action": "store_true",
        "help": "use up the input that has landed, complete the outputs and stop",
    },
    "interval": {"default": "10 seconds", "help": "the time between micro-batches"},
    "max-batch-bytes": {"type": int, "help": "the most input for one micro-batch"},
    "period-hours": {
        "type": int,
        "default": 168,
        "help": "the time between two trainings",
    },
}
_STREAM_OPTIONS = ("drain", "interval", "max-batch-bytes")
_COMMANDS: dict[str, tuple[Handler, Sequence[str], Sequence[str]]] = {}


class UsageError(Exception):
    """Raised for an invalid combination of command-line options."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print any result as JSON and return the exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    active_session = SparkSession.getActiveSession()
    try:
        with scratch_scope():
            report = options.handler(
                (
                    apply_runtime_settings(active_session)
                    if active_session
                    else build_session(f"txguard {options.command}")
                ),
                options,
            )
    except UsageError as error:
        parser.error(str(error))
    except (ModelNotFoundError, InvalidModelError) as error:
        log.error("%s", error)
        return 1
    if report is not None:
        print(json.dumps(report, indent=2, ensure_ascii=False, default=str))
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="txguard", description="Anomaly scoring for instant payments."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__.splitlines()[0], description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option}", required=option in required, **_OPTIONS[option]
            )
    return parser


def _command(
    name: str, *required: str, optional: Sequence[str] = ()
) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, required, optional)
        return handler

    return register


def _read_payments(spark: SparkSession, options: Options) -> DataFrame:
    return ingest.read_payments(spark, options.payments, options.format)


def _as_of(options: Options) -> datetime:
    return options.as_of or datetime.now(timezone.utc)


@_command("extract", "pages", "output")
def _extract(spark: SparkSession, options: Options) -> dict:
    """Parse export pages into a typed table, with CSV and JSON copies."""
    return {
        "payments": ingest.extract(
            read_input(spark, options.pages, "export_pages"), options.output
        ).count()
    }


@_command("load-csv", "payments", "output")
def _load_csv(spark: SparkSession, options: Options) -> dict:
    """Load CSV extracts into a typed table and quarantine malformed lines."""
    load_result = load_csv_lines(read_csv_lines(spark, options.payments), stored=True)
    return {"payments": ingest.land(load_result, options.output).count()}


@_command("merge", "pages", "output", optional=("payments", "format"))
def _merge(spark: SparkSession, options: Options) -> dict:
    """Upsert an export into the payment history.

    With --payments, the history is first rebuilt from those payments.
    """
    history = ingest.PaymentHistory(spark, options.output)
    if options.payments:
        history.rebuild(_read_payments(spark, options))
    elif not history.current.exists():
        raise UsageError(
            "there is no history yet; name the --payments to build it from"
        )
    merged_df = history.merge(
        load_pages(read_input(spark, options.pages, "export_pages")).rows
    )
    return dict(merged_df.groupBy("merge_action").count().collect())


@_command("snapshot", "payments", "output", optional=("format", "as-of"))
def _publish_snapshot(spark: SparkSession, options: Options) -> dict:
    """Publish a point-in-time velocity snapshot of all active accounts."""
    snapshot_df = lookup.build_snapshot(_read_payments(spark, options), _as_of(options))
    return {"accounts": publish(snapshot_df, options.output).count()}


@_command(
    "train",
    "payments",
    "models",
    "version",
    optional=("format", "no-velocity", "approximate"),
)
def _train(spark: SparkSession, options: Options) -> dict:
    """Train an isolation forest and use it to assign each payment a score, label and band."""
    numeric_features = (
        NUMERIC_COLUMNS + DERIVED_FEATURES if options.no_velocity else NUMERIC_FEATURES
    )
    settings = IsolationSettings(
        numeric_features=numeric_features, exact_scaling=not options.approximate
    )
    run = training.train(
        _read_payments(spark, options),
        ModelStore(spark, options.models),
        options.version,
        settings,
    )
    return {"metadata": run.metadata, "strangest": run.strangest}


@_command("rescore", "payments", "models", "version", "output", optional=("format",))
def _rescore(spark: SparkSession, options: Options) -> dict:
    """Score payments with an existing isolation forest and write them to the model store at --output."""
    model = open_models(spark, options.models).anomaly_model(options.version)
    scored_df = training.rescore(
        _read_payments(spark, options), model, ModelStore(spark, options.output)
    )
    return dict(scored_df.groupBy("band").count().collect())


@_command("record", "payments", "models", "version", "output", optional=("format",))
def _save_score_stats(spark: SparkSession, options: Options) -> dict:
    """Save a version's score range, thresholds and calibration on --payments to the model store at --output."""
    model = open_models(spark, options.models).anomaly_model(options.version)
    run_metadata = ScoredHistory.of(
        engineer_features(_read_payments(spark, options)), model
    ).metadata()
    ModelStore(spark, options.output).save_record(options.version, run_metadata)
    return run_metadata


@_command("export-csv", "payments", "models", "version", "output", optional=("format",))
def _export_csv(spark: SparkSession, options: Options) -> dict:
    """Export a version's scored payments and their features as CSV files to the model store at --output."""
    model = open_models(spark, options.models).anomaly_model(options.version)
    scored_table, features_table = audit.export_run(
        _read_payments(spark, options), model, ModelStore(spark, options.output)
    )
    return {"scored": scored_table.paths()[0], "features": features_table.paths()[0]}


@_command(
    "score-given", "documents", "models", "version", "output", optional=("records",)
)
def _score_precomputed(spark: SparkSession, options: Options) -> dict:
    """Score documents with the isolation forest, using precomputed velocity instead of payment history."""
    model = open_models(spark, options.models).anomaly_model(options.version)
    run_metadata = ModelStore(spark, options.records or options.models).record(
        options.version
    )
    documents_df = ingest.read_published(spark, options.documents)
    if "body" in documents_df.columns:
        documents_df = load_requests(documents_df).rows
    scored_df = publish(
        score_given_velocity(documents_df, model, run_metadata), options.output
    )
    return dict(scored_df.groupBy("band").count().collect())


@_command("import-model", "parameters", "metadata", "trees", "deployment")
def _import_model(spark: SparkSession, options: Options) -> dict:
    """Validate an externally trained model, publish it under its own ID and release it."""
    model_files = Location(spark, options.parameters), Location(spark, options.metadata)
    model = import_model(*model_files, read_input(spark, options.trees, "model_trees"))
    return deploy_model(Deployment(spark, options.deployment), model)._asdict()


@_command(
    "distil",
    "models",
    "version",
    optional=("payments", "format", "output", "deployment"),
)
def _distil(spark: SparkSession, options: Options) -> dict:
    """Fit a version's surrogate model and publish it if --deployment is set.

    Uses the features saved during training unless --payments is set. With --payments, the surrogate can be
    saved to a different model store at --output.
    """
    if options.payments:
        model = open_models(spark, options.models).anomaly_model(options.version)
        store = ModelStore(spark, options.output or options.models)
        distilled = training.distil(
            engineer_features(_read_payments(spark, options)), model, store
        )
    else:
        distilled = training.distil_version(
            ModelStore(spark, options.models), options.version
        )
    published = bool(options.deployment) and Deployment(
        spark, options.deployment
    ).try_publish_model(distilled.model)
    return {**distilled.fit, "published": published}


@_command(
    "deploy",
    "deployment",
    optional=("payments", "format", "version", "models", "as-of", "smoke-only"),
)
def _deploy(spark: SparkSession, options: Options) -> dict:
    """Set up scoring: build the lookup table, release a published model and run a smoke test.

    With --models, the version is first published from that store. With --smoke-only, nothing is changed.
    """
    deployment = Deployment(spark, options.deployment)
    if options.smoke_only:
        return deployment.smoke_test()._asdict()
    if not (options.payments and options.version):
        raise UsageError("a full set-up needs --payments and --version")
    model = None
    if options.models:
        try:
            model = open_models(spark, options.models).serving_model(options.version)
        except ModelNotFoundError as error:
            log.warning("%s; going on with the model that was published earlier", error)
    return set_up(
        deployment,
        _read_payments(spark, options),
        _as_of(options),
        options.version,
        model,
    )._asdict()


@_command(
    "retrain",
    "payments",
    "models",
    "version",
    "deployment",
    optional=("format", "as-of"),
)
def _retrain(spark: SparkSession, options: Options) -> dict:
    """Train, distil and release a new version in one run."""
    store = ModelStore(spark, options.models)
    deployment = Deployment(spark, options.deployment)
    return retrain(
        _read_payments(spark, options),
        store,
        deployment,
        options.version,
        _as_of(options),
    )._asdict()


@_command("status", "deployment")
def _show_status(spark: SparkSession, options: Options) -> dict:
    """Show a deployment's models, releases and lookup table."""
    deployment = Deployment(spark, options.deployment)
    report = {
        "published": deployment.published(),
        "releases": deployment.releases(),
        "lookup": None,
    }
    if deployment.lookup.exists():
        snapshot_df = deployment.lookup.read()
        sample = lookup.sample_snapshot(snapshot_df).toArrow().to_pylist()
        report["lookup"] = {
            **deployment.lookup.notes(),
            "accounts": snapshot_df.count(),
            "sample": sample,
        }
    return report


@_command("score", "requests", "snapshot", "models", "version", "output")
def _score(spark: SparkSession, options: Options) -> dict:
    """Score a batch of requests and quarantine invalid ones."""
    return dict(
        serving.score_batch(*_load_serving_inputs(spark, options), options.output)
        .groupBy("band")
        .count()
        .collect()
    )


@_command("answer", "requests", "snapshot", "models", "version", "output")
def _answer_requests(spark: SparkSession, options: Options) -> dict:
    """Write one JSON reply for each request in a batch."""
    replies_df = publish(
        serving.answer(*_load_serving_inputs(spark, options)), options.output
    )
    return dict(replies_df.groupBy("http_status").count().collect())


def _load_serving_model(spark: SparkSession, options: Options) -> ServingModel:
    deployment = Deployment(spark, options.models)
    if options.version in deployment.published():
        return deployment.published_model(options.version)
    return open_models(spark, options.models).serving_model(options.version)


def _load_serving_inputs(spark: SparkSession, options: Options) -> tuple:
    model = _load_serving_model(spark, options)
    return (
        read_input(spark, options.requests, "score_requests"),
        ingest.read_published(spark, options.snapshot),
        model,
    )


@_command("query", "name", "data-dir", optional=("output",))
def _run_query(spark: SparkSession, options: Options) -> None:
    """Run a named query, and publish its result or show the first rows."""
    result_df = discover_queries()[options.name](spark, options.data_dir)
    if options.output:
        publish(result_df, options.output)
    else:
        result_df.show()


@_command(
    "stream-lookup",
    "payments",
    "deployment",
    optional=("reset", "as-of", "drain", "max-batch-bytes"),
)
def _stream_lookup(spark: SparkSession, options: Options) -> None:
    """Start, resume or reset the job that fully refreshes the lookup table every minute.

    With --as-of, the job does not advance past that timestamp, and --drain ends with a refresh as of that time.
    """
    job = LookupRefresher(_deployment_to_refresh(spark, options), options.as_of)
    payments_df = read_stream(
        spark, options.payments, "transfers", options.max_batch_bytes
    )
    if options.drain:
        job.drain(payments_df)
    else:
        job.run_live(payments_df)


@_command(
    "stream-changes",
    "payments",
    "deployment",
    optional=("snapshot", "reset", "as-of", *_STREAM_OPTIONS),
)
def _stream_changes(spark: SparkSession, options: Options) -> None:
    """Start, resume or reset the job that incrementally refreshes accounts with new payments every minute.

    A fresh start seeds the lookup table from --snapshot, if set. With --as-of, no refresh cycle runs after
    that timestamp, and --drain completes all cycles up to it.
    """
    snapshot_df = (
        ingest.read_published(spark, options.snapshot) if options.snapshot else None
    )
    job = ChangedAccountRefresher(
        _deployment_to_refresh(spark, options), options.as_of, snapshot_df
    )
    _run_streaming_job(job, options, transfers=options.payments)


def _deployment_to_refresh(spark: SparkSession, options: Options) -> Deployment:
    deployment = Deployment(spark, options.deployment)
    if options.reset:
        deployment.reset_progress()
    return deployment


@_command("stream-answer", "requests", "deployment", "output", optional=_STREAM_OPTIONS)
def _stream_answer(spark: SparkSession, options: Options) -> None:
    """Start or resume writing one JSON reply for each request in the stream."""
    job = RequestAnswerer(Deployment(spark, options.deployment), options.output)
    _run_streaming_job(job, options, score_requests=options.requests)


@_command("stream-score", "requests", "deployment", "output", optional=_STREAM_OPTIONS)
def _stream_score(spark: SparkSession, options: Options) -> None:
    """Start or resume scoring the request stream against a deployment."""
    job = RequestScorer(Deployment(spark, options.deployment), options.output)
    _run_streaming_job(job, options, score_requests=options.requests)


@_command(
    "stream-live",
    "payments",
    "requests",
    "models",
    "version",
    "output",
    optional=_STREAM_OPTIONS,
)
def _stream_live(spark: SparkSession, options: Options) -> None:
    """Start or resume scoring the request stream against the payment stream."""
    job = LiveScorer(spark, options.output, _load_serving_model(spark, options))
    _run_streaming_job(
        job, options, transfers=options.payments, score_requests=options.requests
    )


@_command(
    "stream-retrain",
    "payments",
    "deployment",
    "output",
    optional=("period-hours", *_STREAM_OPTIONS),
)
def _stream_retrain(spark: SparkSession, options: Options) -> None:
    """Start or resume scheduled retraining, releasing each new version to a deployment."""
    period = options.period_hours * HOUR
    job = Retrainer(
        Deployment(spark, options.deployment),
        options.output,
        RetrainingSchedule(period, min(period, DAY)),
    )
    _run_streaming_job(job, options, transfers=options.payments)


@_command("stream-pages", "pages", "output", optional=_STREAM_OPTIONS)
def _stream_pages(spark: SparkSession, options: Options) -> None:
    """Start or resume ingesting export pages into a payments table."""
    _run_streaming_job(
        PageIngestJob(spark, options.output), options, export_pages=options.pages
    )


@_command("stream-velocity", "payments", "output", optional=_STREAM_OPTIONS)
def _stream_velocity(spark: SparkSession, options: Options) -> None:
    """Start or resume computing velocity features for each payment."""
    _run_streaming_job(
        VelocityStream(spark, options.output), options, transfers=options.payments
    )


@_command("stream-alerts", "payments", "output", optional=_STREAM_OPTIONS)
def _stream_alerts(spark: SparkSession, options: Options) -> None:
    """Start or resume raising alerts for payments that violate a rule."""
    _run_streaming_job(
        RuleAlertJob(spark, options.output), options, transfers=options.payments
    )


@_command("stream-delays", "payments", "output", optional=_STREAM_OPTIONS)
def _stream_delays(spark: SparkSession, options: Options) -> None:
    """Start or resume monitoring payment delays."""
    _run_streaming_job(
        DelayMonitor(spark, options.output), options, transfers=options.payments
    )


@_command("stream-replies", "replies", "output", optional=_STREAM_OPTIONS)
def _stream_replies(spark: SparkSession, options: Options) -> None:
    """Start or resume monitoring the scoring service's replies."""
    _run_streaming_job(
        ReplyMonitor(spark, options.output), options, backend_replies=options.replies
    )


def _run_streaming_job(job: StreamingJob, options: Options, **paths: str) -> None:
    streams = (
        read_stream(job.spark, path, table, options.max_batch_bytes)
        for table, path in paths.items()
    )
    if options.drain:
        job.drain(*streams)
    else:
        job.start(*streams, interval=options.interval).awaitTermination()
