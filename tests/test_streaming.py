"""Test streaming jobs on synthetic data, restarting after each micro-batch and injecting failures into one batch."""

import json
import random
import time
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path
from threading import Event, Thread

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    SqlReference,
    assert_same_rows,
    timestamp_at,
    create_df,
    page_body,
    payments,
    to_rows,
    count_scanned_rows,
    settings,
    generate_payments,
)
from txguard.functions.times import DAY, HOUR, to_micros
from txguard.models.distillation import SurrogateSettings
from txguard.models.isolation import IsolationSettings
from txguard.plans.deployment import Deployment, deploy_model
from txguard.plans.lookup import LOOKUP_INPUTS, build_snapshot, enrich_as_of_arrival
from txguard.plans.serving import answer, score_documents
from txguard.session import run_concurrently
from txguard.sources.requests import load_requests
from txguard.storage import tables
from txguard.storage.files import Location
from txguard.storage.tables import VersionedTable
from txguard.streaming import retraining
from txguard.streaming.ingest import PageIngestJob
from txguard.streaming.job import DeliveryDeduplicator, StreamingJob, read_stream
from txguard.streaming.lookup import ChangedAccountRefresher, LookupRefresher
from txguard.streaming.monitors import DelayMonitor, ReplyMonitor
from txguard.streaming.replay import DELIVERIES_SETTING, StreamReplay, run_to_completion
from txguard.streaming.retained import RetainedPayments
from txguard.streaming.retraining import Retrainer, RetrainingScorer, RetrainingSchedule
from txguard.streaming.scoring import LiveScorer, RequestAnswerer, RequestScorer

ARRIVALS = sorted(
    generate_payments(400), key=lambda row: (row["indexed_at"], row["row_id"])
)

# Place the batch boundaries between rows with the same indexed_at timestamp.
_TIES = [
    i
    for i in range(1, len(ARRIVALS))
    if ARRIVALS[i]["indexed_at"] == ARRIVALS[i - 1]["indexed_at"]
]
_FIRST_CUT = _TIES[len(_TIES) // 3]
_SECOND_CUT = _TIES[2 * len(_TIES) // 3]
MICRO_BATCHES = [
    ARRIVALS[:_FIRST_CUT],
    ARRIVALS[_FIRST_CUT:_SECOND_CUT],
    ARRIVALS[_SECOND_CUT:],
]

# The last micro-batches span far less than a day, so they use the hourly aggregates.
SHRINKING_MICRO_BATCHES = [
    ARRIVALS[:_FIRST_CUT],
    ARRIVALS[_FIRST_CUT:330],
    ARRIVALS[330:360],
    ARRIVALS[360:],
]


class StreamHarness:
    """Write micro-batches to one or more input tables and process each with a new job instance."""

    def __init__(
        self,
        spark,
        folder: Path,
        job_factory: Callable[[], StreamingJob],
        *table_names: str,
    ):
        self.spark, self.new_job = spark, job_factory
        self.folders = {table: folder / f"landed-{table}" for table in table_names}

    def land(self, *batches: Sequence[dict]) -> None:
        for (table, folder), rows in zip(self.folders.items(), batches):
            create_df(self.spark, rows, table).coalesce(1).write.mode("append").parquet(
                str(folder)
            )

    def streams(self) -> list:
        return [
            read_stream(self.spark, folder, table)
            for table, folder in self.folders.items()
        ]

    def deliver(self, *batches: Sequence[dict], crash: bool = False):
        """Write one batch per input table, process them with a new job instance and return the job.

        With ``crash``, the job first fails twice: before any table commit, then after processing the batch.
        """
        self.land(*batches)
        if crash:
            for allow_commits in (False, True):
                with pytest.MonkeyPatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="power cut"
                ):
                    job = self.new_job()
                    patch.setattr(
                        job,
                        "process",
                        lambda *args, process=job.process: (
                            process(*args),
                            power_cut(),
                        ),
                    )
                    if not allow_commits:
                        patch.setattr(VersionedTable, "_publish", power_cut)
                    job.start(*self.streams(), until_drained=True).awaitTermination()
        job = self.new_job()
        job.start(*self.streams(), until_drained=True).awaitTermination()
        return job

    def deliver_all(self, batches: Sequence[Sequence[dict]]):
        return [self.deliver(rows, crash=i == 1) for i, rows in enumerate(batches)][-1]


def power_cut(*_) -> None:
    raise RuntimeError("power cut")


def make_request(request_id: int, seconds: float, *documents) -> dict:
    return {
        "request_id": request_id,
        "received_at": timestamp_at(seconds),
        "body": json.dumps({"docs": documents}),
    }


def generate_requests() -> list[dict]:
    """Generate requests in arrival order, timed during the payment bursts plus one long after the last burst."""
    rng = random.Random(2)
    arrival_times = sorted(
        [
            *(4 * 3600 * rng.randrange(18) + rng.randrange(600) for _ in range(90)),
            400_000,
        ]
    )
    accounts = ["busy", "a1", "", "x", None]
    return [
        make_request(i, seconds, {"sourceAccount": rng.choice(accounts)})
        for i, seconds in enumerate(arrival_times)
    ]


def stored_snapshot(spark):
    rows = (
        {
            "source_account": key,
            "refreshed_at": timestamp_at(-1),
            "tx_count_1h": {"c": 9},
        }
        for key in ("busy", "idle")
    )
    return create_df(spark, rows, "stored_snapshot")


def small_retrainer(spark, folder: Path) -> Retrainer:
    model_settings = IsolationSettings(n_trees=5), SurrogateSettings(
        n_trees=2, max_depth=2
    )
    return Retrainer(
        Deployment(spark, folder / "live"),
        folder,
        RetrainingSchedule(2 * DAY, warm_up=6 * HOUR),
        *model_settings,
    )


@pytest.fixture(scope="module")
def expected(spark, tmp_path_factory) -> SqlReference:
    folder = tmp_path_factory.mktemp("arrivals")
    payments(spark, ARRIVALS).write.parquet(str(folder / "transfers.parquet"))
    stored_snapshot(spark).write.parquet(str(folder / "stored_snapshot.parquet"))
    return SqlReference(str(folder))


def test_small_batch_avoids_full_scan_of_retained_payments(spark, tmp_path):
    timestamp_expr = f"timestamp_micros({to_micros(timestamp_at(0))}L + id * 500000)"
    payments_df = spark.range(172_800, numPartitions=48).selectExpr(
        f"{timestamp_expr} AS indexed_at",
        f"{timestamp_expr} AS event_ts",
        "string(id % 200) AS source_account",
        "id / 100 AS amount",
    )
    payments_df = payments_df.unionByName(payments(spark, []), allowMissingColumns=True)
    retained = RetainedPayments(Location(spark, tmp_path), LOOKUP_INPUTS)
    as_of = timestamp_at(86_400 + 100)
    retained.add(payments_df, oldest=0)
    snapshot_df = build_snapshot(
        retained.history(to_micros(as_of), to_micros(as_of)), as_of
    )
    assert_same_rows(snapshot_df, build_snapshot(payments_df, as_of), 1e-12)
    assert count_scanned_rows(snapshot_df) < 0.2 * payments_df.count()


def test_deduplication_state_is_compacted_across_restarts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "_MAX_SEGMENTS", 3)
    batches = [
        create_df(spark, [make_request(i, 50_000 * i)], "score_requests")
        for i in range(9)
    ]
    for batch_id, batch_df in enumerate(batches[:-1]):
        deduplicator = DeliveryDeduplicator(
            Location(spark, tmp_path), "request_id", "received_at"
        )
        deduplicator.record(batch_df, batch_id)
    assert len(deduplicator.ids.paths()) <= 3
    assert [
        row.request_id
        for row in deduplicator.first_time(batches[0].union(batches[8]), 8).collect()
    ] == [8]


def test_delay_monitor(spark, tmp_path, expected):
    job = StreamHarness(
        spark, tmp_path, lambda: DelayMonitor(spark, tmp_path), "transfers"
    ).deliver_all(MICRO_BATCHES)
    assert_same_rows(job.delays.read(), expected["stream_late_arrivals"])


def test_streaming_lookup_matches_batch_and_rebuilds_after_reset(spark, tmp_path):
    deployment = Deployment(spark, tmp_path)
    as_of = timestamp_at(17 * 4 * 3600 + 200)
    harness = StreamHarness(
        spark, tmp_path, lambda: LookupRefresher(deployment, stop_at=as_of), "transfers"
    )
    job = harness.deliver_all(MICRO_BATCHES)
    expected_rows = to_rows(build_snapshot(payments(spark, ARRIVALS), as_of))
    assert_same_rows(deployment.lookup.read(), expected_rows)
    assert job.retained.payments().count() < len(ARRIVALS) / 2

    deployment.lookup.replace(deployment.lookup.read().limit(0))
    deployment.reset_progress()
    harness.deliver([])
    assert_same_rows(deployment.lookup.read(), expected_rows)


def test_lookup_is_correct_after_state_compaction_and_expiry(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_MAX_SEGMENTS", 2)
    as_of = timestamp_at(17 * 4 * 3600 + 200)
    job = LookupRefresher(Deployment(spark, tmp_path), stop_at=as_of)
    with settings(spark, {DELIVERIES_SETTING: "10"}):
        run_to_completion(job, StreamReplay(payments(spark, ARRIVALS), "indexed_at"))
    assert_same_rows(
        job.lookup.read(), build_snapshot(payments(spark, ARRIVALS), as_of)
    )
    assert len(list(Path(job.retained.table.folder).glob("segment-*"))) <= 5


def test_changed_accounts_refresh_once_per_cycle_and_rebuild_after_reset(
    spark, tmp_path, expected
):
    deployment = Deployment(spark, tmp_path)

    def create_job() -> ChangedAccountRefresher:
        return ChangedAccountRefresher(
            deployment, timestamp_at(500_000), stored_snapshot(spark)
        )

    harness = StreamHarness(spark, tmp_path, create_job, "transfers")
    job = harness.deliver_all(SHRINKING_MICRO_BATCHES)
    assert job.retained.payments().count() < len(ARRIVALS) / 2
    for _ in range(2):
        job.finish()
    assert_same_rows(
        deployment.lookup.read(), expected["stream_snapshot_changed_accounts"]
    )

    deployment.reset_progress()
    assert create_job().lookup.read().count() == 2
    harness.deliver([]).finish()
    assert_same_rows(
        deployment.lookup.read(), expected["stream_snapshot_changed_accounts"]
    )


def test_live_lookup_refreshes_while_stream_is_idle(spark, tmp_path):
    job = LookupRefresher(Deployment(spark, tmp_path))
    harness = StreamHarness(spark, tmp_path, lambda: job, "transfers")
    harness.land(
        [
            {
                "source_account": "a",
                "event_ts": timestamp_at(0),
                "indexed_at": timestamp_at(30),
            }
        ]
    )
    job_thread = Thread(target=job.run_live, args=(*harness.streams(), 1))
    job_thread.start()
    deadline = time.monotonic() + 120
    while (
        job.lookup.notes().get("as_of", "") < timestamp_at(1).isoformat()
        and time.monotonic() < deadline
    ):
        time.sleep(0.2)
    for query in spark.streams.active:
        query.stop()
    job_thread.join()
    assert job.lookup.notes()["as_of"] >= timestamp_at(1).isoformat()


def test_out_of_order_upserts_keep_latest_payment_version(spark, tmp_path):
    def make_page(page_id: int, *documents) -> dict:
        return {
            "page_id": page_id,
            "fetched_at": timestamp_at(0),
            "body": page_body(*documents) if documents else "{",
        }

    batches = [
        [
            make_page(
                5,
                {"transferId": "a", "fee": 1},
                {"transferId": "a", "amount": 5},
                {"transferId": "b", "amount": 5},
            )
        ],
        [
            make_page(2, {"transferId": "a", "amount": 2}, {"transferId": ""}),
            make_page(3),
        ],
        [make_page(9, {"transferId": "b"})],
    ]
    job = StreamHarness(
        spark, tmp_path, lambda: PageIngestJob(spark, tmp_path), "export_pages"
    ).deliver_all(batches)
    latest_df = job.payments.read().select(
        "transfer_id", "page_id", "hit_no", "amount", "fee"
    )
    assert sorted(latest_df.collect()) == [
        ("a", 5, 1, 5, None),
        ("b", 9, 0, None, None),
    ]
    assert (job.rejected.read().count(), job.without_id.read().count()) == (1, 1)


def test_reply_monitor_ignores_late_duplicates(spark, tmp_path):
    def make_reply(
        reply_id: int, account: str | None, band: str, score: float | None
    ) -> dict:
        result = {
            "sourceAccount": account,
            "ml": {"band": band, "outlier_score": score},
        }
        return {
            "reply_id": reply_id,
            "replied_at": timestamp_at(900 - reply_id),
            "http_status": 200,
            "body": json.dumps({"docs": [result]}),
        }

    replies = [
        make_reply(1, "", "HIGH", 1),
        make_reply(2, "a", "MEDIUM", None),
        make_reply(3, "a", "HIGH", 0.5),
        make_reply(4, "b", "LOW", 0),
    ]
    batches = [replies[:2] * 2, replies[1:3], [replies[0], replies[3]]]
    job = StreamHarness(
        spark, tmp_path, lambda: ReplyMonitor(spark, tmp_path), "backend_replies"
    ).deliver_all(batches)
    assert job.figures().collect() == [
        (timestamp_at(0).date(), "UNKNOWN", 4, 1, 2, 0, 0.5, 2)
    ]


def test_running_scorer_loads_new_lookup_and_release(
    spark, tmp_path, stored_models, serving_model
):
    def publish_lookup(amount: float) -> None:
        payments_df = payments(
            spark,
            [{"source_account": "a", "event_ts": timestamp_at(0), "amount": amount}],
        )
        publisher.lookup.replace(build_snapshot(payments_df, timestamp_at(0)))

    publisher = Deployment(spark, tmp_path)
    document = {"sourceAccount": "a"}
    publisher.publish_model(stored_models.serving_model("v2"))
    publisher.release("v2")
    publish_lookup(1.0)
    harness = StreamHarness(
        spark,
        tmp_path,
        lambda: RequestScorer(Deployment(spark, tmp_path), tmp_path / "job"),
        "score_requests",
    )
    harness.land([make_request(1, 0, document, "ping")])
    query = harness.new_job().start(*harness.streams())
    query.processAllAvailable()

    publisher.publish_model(serving_model)
    publisher.release("v3", timestamp_at(100))
    publish_lookup(2.0)
    harness.land(
        [
            make_request(2, 100, document),
            make_request(3, 99.999999, document),
            make_request(1, 0, document, "ping"),
        ]
    )
    query.processAllAvailable()
    query.stop()

    job = harness.deliver(
        [make_request(4, -(10**7), document), make_request(2, 100, document)],
        crash=True,
    )
    scored_df = job.scored.read().selectExpr(
        "request_id", "model_id", "amt_sum_1d", "band IS NULL"
    )
    assert sorted(scored_df.collect()) == [
        (1, "v2", 1, True),
        (2, "v3", 2, False),
        (3, "v2", 2, True),
        (4, "v2", 2, True),
    ]
    assert job.rejected.read().count() == 1


def test_replies_are_written_exactly_once_and_match_batch(
    spark, tmp_path, serving_model
):
    deployment = Deployment(spark, tmp_path)
    snapshot_df = stored_snapshot(spark)
    deployment.lookup.replace(snapshot_df)
    deploy_model(deployment, serving_model)
    requests = [
        make_request(1, 9, {"sourceAccount": "busy"}, "ping"),
        make_request(2, 0),
        {**make_request(3, -(10**7)), "body": None},
    ]
    harness = StreamHarness(
        spark,
        tmp_path,
        lambda: RequestAnswerer(deployment, tmp_path / "job"),
        "score_requests",
    )
    job = harness.deliver_all([requests[:1] * 2, requests[:2], requests])
    assert_same_rows(
        job.replies.read(),
        answer(
            create_df(spark, requests, "score_requests"), snapshot_df, serving_model
        ),
    )


def test_live_scores_are_independent_of_request_order_and_stream_lag(
    spark, tmp_path, serving_model
):
    requests = generate_requests()
    harness = StreamHarness(
        spark,
        tmp_path,
        lambda: LiveScorer(spark, tmp_path, serving_model),
        "transfers",
        "score_requests",
    )
    harness.deliver(MICRO_BATCHES[0], requests[20:55])
    harness.deliver(ARRIVALS[_FIRST_CUT:360], requests[54:60], crash=True)
    job = harness.deliver(
        ARRIVALS[360:], [*requests[60:], *requests[:21]]
    )  # The last slice is over two days late.
    assert job.scored.read().count() == len(requests) - 1
    job.finish()

    documents_df = load_requests(create_df(spark, requests, "score_requests")).rows
    expected_df = score_documents(
        enrich_as_of_arrival(documents_df, payments(spark, ARRIVALS)), serving_model
    )
    assert_same_rows(job.scored.read(), expected_df.drop("wrapped"))
    assert (
        job.retained.payments().count() < 0.6 * len(ARRIVALS)
        and job.rejected.read().isEmpty()
    )


def test_scoring_continues_during_retraining(spark, tmp_path, monkeypatch):
    def wait_then_train(*args):
        training_started.set()
        assert resume_training.wait(300)
        return original_train(*args)

    def get_model_ids(job: RetrainingScorer) -> list:
        return [
            model_id
            for _, model_id in sorted(
                job.scored.read().select("request_id", "model_id").collect()
            )
        ]

    second_cutoff = 54 * 3600
    training_started = Event()
    resume_training = Event()
    original_train = retraining.train
    earlier_rows = [
        row
        for row in ARRIVALS
        if timestamp_at(0) <= row["indexed_at"] < timestamp_at(second_cutoff)
    ]
    later_rows = [
        row for row in ARRIVALS if row["indexed_at"] >= timestamp_at(second_cutoff)
    ]
    training_harness = StreamHarness(
        spark, tmp_path / "a", lambda: small_retrainer(spark, tmp_path), "transfers"
    )
    table_names = "transfers", "score_requests"
    scoring_harness = StreamHarness(
        spark,
        tmp_path,
        lambda: RetrainingScorer(training_harness.new_job(), tmp_path / "b"),
        *table_names,
    )
    assert not get_model_ids(
        scoring_harness.deliver(earlier_rows, [make_request(1, 500, {})])
    )
    training_harness.deliver(earlier_rows, crash=True)

    monkeypatch.setattr(retraining, "train", wait_then_train)
    training_harness.land(later_rows)
    training_query = training_harness.new_job().start(
        *training_harness.streams(), until_drained=True
    )
    try:
        assert training_started.wait(300)
        job = scoring_harness.deliver(
            later_rows,
            [
                make_request(2, second_cutoff + 3599, {}),
                make_request(3, second_cutoff + 3600, {}),
            ],
        )
        assert get_model_ids(job) == ["20250310T0600"] * 2
    finally:
        resume_training.set()
        training_query.awaitTermination()
    job.finish()
    assert get_model_ids(job) == ["20250310T0600", "20250310T0600", "20250312T0600"]
    assert job.retrainer.store.record("20250312T0600")["n_train"] == len(earlier_rows)
    assert len(list(tmp_path.glob("models/*/training-*"))) == 2


def test_retraining_results_are_independent_of_micro_batch_count(spark, tmp_path):
    payments_df = payments(
        spark, [row for row in ARRIVALS if row["indexed_at"] >= timestamp_at(0)]
    )
    requests_df = create_df(spark, generate_requests(), "score_requests")

    def run_replay(n_batches: int) -> RetrainingScorer:
        boundaries = [
            to_micros(timestamp_at(260_000 * i / n_batches))
            for i in range(1, n_batches)
        ]
        retrainer = small_retrainer(spark, tmp_path / str(n_batches))
        scorer = RetrainingScorer(retrainer, tmp_path / f"scorer-{n_batches}")
        run_concurrently(
            spark,
            lambda: run_to_completion(
                retrainer, StreamReplay(payments_df, "indexed_at", boundaries)
            ),
            lambda: run_to_completion(
                scorer,
                StreamReplay(payments_df, "indexed_at", boundaries),
                StreamReplay(requests_df, "received_at", boundaries),
            ),
        )
        scorer.finish()
        return scorer

    scorers = run_concurrently(
        spark, *(partial(run_replay, n_batches) for n_batches in (1, 2, 15))
    )
    expected_rows = to_rows(
        scorers[0]
        .decide(enrich_as_of_arrival(load_requests(requests_df).rows, payments_df))
        .drop("wrapped")
    )
    for scorer in scorers:
        assert_same_rows(scorer.scored.read(), expected_rows)
