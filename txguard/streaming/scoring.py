"""Streaming jobs that score and respond to requests, using either a deployment or the payment stream itself."""

import os
from abc import abstractmethod
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txguard.functions.scalars import columns, replace_column_exprs
from txguard.functions.times import (
    MIN_TIME_MICROS,
    DAY,
    MAX_TIME_MICROS,
    MINUTE,
    period_start,
    timestamp,
    utc_date,
)
from txguard.models.serving import ServingModel
from txguard.plans.deployment import Deployment
from txguard.plans.lookup import LOOKUP_INPUTS, enrich_as_of_arrival
from txguard.plans.serving import SCORED_DOCUMENT_COLUMNS, score_documents
from txguard.session import run_concurrently
from txguard.sources.requests import load_requests
from txguard.storage.scratch import collect_if_small, scratch_scope
from txguard.storage.tables import StateTable
from txguard.streaming.job import (
    BatchLog,
    DeliveryDeduplicator,
    StreamingJob,
    has_batch,
    get_latest_arrival,
    max_timestamp,
)
from txguard.streaming.retained import RetainedPayments

_REQUEST_COLUMNS = ("request_id", "received_at", "body")
_EXPECTED_REQUEST_DELAY = 5 * MINUTE
_MAX_ACCOUNTS_IN_A_FILTER = 200


class RequestScorer(StreamingJob):
    """Append each valid document to ``scored`` exactly once, and invalid input to ``rejected``.

    The deployment is reloaded for each micro-batch, so a new lookup or release needs no restart.
    """

    def __init__(self, deployment: Deployment, path: str | os.PathLike):
        super().__init__(deployment.spark, path)
        self.deployment = deployment
        self.scored = BatchLog(self.folder / "scored")
        self.rejected = BatchLog(self.folder / "rejected")
        self._deliveries = DeliveryDeduplicator(
            self.folder / "deliveries", "request_id", "received_at"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_requests = self._deliveries.first_time(batch, batch_id)
        run_concurrently(
            self.spark,
            lambda: self._score(new_requests, batch_id),
            lambda: self._deliveries.record(batch, batch_id),
        )

    def _score(self, requests: DataFrame, batch_id: int) -> None:
        documents, rejected = load_requests(requests, stored=True)
        run_concurrently(
            self.spark,
            lambda: self.scored.append(
                self.deployment.serve(documents).selectExpr(*SCORED_DOCUMENT_COLUMNS),
                batch_id,
            ),
            lambda: self.rejected.append(rejected, batch_id),
        )


class RequestAnswerer(StreamingJob):
    """Append one complete JSON response per request to ``replies``, exactly once, in the request's micro-batch.

    An invalid element gets an error entry and an invalid request gets status 400. The deployment is reloaded for
    each micro-batch, so a new lookup or release needs no restart.
    """

    def __init__(self, deployment: Deployment, path: str | os.PathLike):
        super().__init__(deployment.spark, path)
        self.deployment = deployment
        self.replies = BatchLog(self.folder / "replies")
        self._deliveries = DeliveryDeduplicator(
            self.folder / "deliveries", "request_id", "received_at"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_requests = self._deliveries.first_time(batch, batch_id)
        run_concurrently(
            self.spark,
            lambda: self.replies.append(self.deployment.answer(new_requests), batch_id),
            lambda: self._deliveries.record(batch, batch_id),
        )


class PointInTimeScorer(StreamingJob):
    """Score requests, which may arrive in any order, against payments arriving in ``indexed_at`` order.

    Each document is scored with the lookup as of the minute it was received, and is buffered until the payment
    stream reaches that minute. The live state serves the last few minutes and evicts payments that have left
    every window. Requests delivered later than that are served from ``changes``, a change log of each past
    refresh's inputs, organized by date and account.
    """

    inputs = LOOKUP_INPUTS

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        super().__init__(spark, path)
        self.scored = BatchLog(self.folder / "scored")
        self.rejected = BatchLog(self.folder / "rejected")
        self.retained = RetainedPayments(self.folder / "retained", LOOKUP_INPUTS)
        self.changes = StateTable(
            spark, self.folder / "changes", _cluster_by_date_and_account
        )
        self._waiting = StateTable(spark, self.folder / "waiting")
        self._deliveries = DeliveryDeduplicator(
            self.folder / "deliveries", "request_id", "received_at"
        )

    @abstractmethod
    def decide(self, enriched: DataFrame) -> DataFrame:
        """Add the outcome columns to enriched documents."""

    def decidable_until(self) -> int:
        """Return the ``received_at`` time from which documents have no model yet and must stay buffered."""
        return MAX_TIME_MICROS

    def prepare(self, *streams: DataFrame) -> DataFrame:
        payments, requests = streams
        return payments.selectExpr(*self.inputs).unionByName(
            requests, allowMissingColumns=True
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if has_batch(self._waiting, batch_id):
            return
        previous_clock = self._waiting.notes().get("clock", MIN_TIME_MICROS)
        payments = batch.filter("request_id IS NULL").selectExpr(*LOOKUP_INPUTS)
        documents, latest_arrival, *_ = run_concurrently(
            self.spark,
            lambda: self._admit(
                batch.filter("request_id IS NOT NULL").selectExpr(*_REQUEST_COLUMNS),
                batch_id,
            ),
            lambda: get_latest_arrival(payments),
            lambda: self._retain(payments, batch_id, previous_clock),
            lambda: self._record_changes(payments, batch_id),
        )
        clock = max_timestamp(previous_clock, latest_arrival)
        is_ready = f"received_at < {timestamp(min((clock // MINUTE + 1) * MINUTE, self.decidable_until()))}"
        self.scored.append(self._score(documents.filter(is_ready)), batch_id)
        # A retried batch may find more documents ready than its first attempt appended.
        scored_ids = self.scored.read(batch_id).select("request_id")
        self._waiting.replace(
            documents.join(scored_ids, "request_id", "left_anti"),
            batch_id=batch_id,
            clock=clock,
        )

    @scratch_scope()
    def finish(self) -> None:
        """Score any pending documents with the available payments and models."""
        if self._waiting.exists() and not (documents := self._waiting.read()).isEmpty():
            self.scored.conclude(self._score(documents))

    def _admit(self, requests: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate and parse the batch's requests, and return the new documents plus those already pending."""
        documents, rejected = load_requests(
            self._deliveries.first_time(requests, batch_id), stored=True
        )
        run_concurrently(
            self.spark,
            lambda: self.rejected.append(rejected, batch_id),
            lambda: self._deliveries.record(requests, batch_id),
        )
        return (
            documents.unionByName(self._waiting.read())
            if self._waiting.exists()
            else documents
        )

    def _retain(self, payments: DataFrame, batch_id: int, clock: int) -> None:
        if not has_batch(self.retained.table, batch_id):
            live_from = (clock - _EXPECTED_REQUEST_DELAY) // MINUTE * MINUTE
            self.retained.add(
                payments, live_from - DAY, unsummed_from=live_from, batch_id=batch_id
            )

    def _record_changes(self, payments: DataFrame, batch_id: int) -> None:
        if not has_batch(self.changes, batch_id):
            minute_exprs = {
                name: period_start(name, MINUTE) for name in ("indexed_at", "event_ts")
            }
            changes = payments.selectExpr(
                *replace_column_exprs(
                    LOOKUP_INPUTS, {**minute_exprs, "date": utc_date("indexed_at")}
                )
            )
            affects_lookup = f"source_account IS NOT NULL AND unix_micros(event_ts) > unix_micros(indexed_at) - {DAY}L"
            self.changes.append(
                changes.filter(affects_lookup), partition_by=["date"], batch_id=batch_id
            )

    def _score(self, documents: DataFrame) -> DataFrame:
        live_from = self.retained.unsummed_from
        flagged = documents.selectExpr(
            "*", f"received_at >= {timestamp(live_from)} AS is_live"
        )
        range_aggs = {
            "first": "unix_micros(min(received_at))",
            "last": "unix_micros(max(received_at))",
        }
        enriched_dfs = []
        for is_live, first, last in flagged.groupBy("is_live").agg(
            *columns(range_aggs)
        ).collect() or [(True, 0, 0)]:
            subset = flagged.filter(f"is_live = {is_live}")
            payments = (
                self.retained.history(first, last)
                if is_live
                else self._past_changes(subset, first, last)
            )
            enriched_dfs.append(enrich_as_of_arrival(subset, payments))
        return self.decide(reduce(DataFrame.union, enriched_dfs)).selectExpr(
            *SCORED_DOCUMENT_COLUMNS, "as_of", "matched"
        )

    def _past_changes(
        self, late_documents: DataFrame, first: int, last: int
    ) -> DataFrame:
        """Read the refresh inputs from ``first`` to ``last``. With few accounts, an IN filter skips most data."""
        min_event_ts = timestamp(first - DAY - MINUTE)
        changes = self.changes.read().filter(
            f"date <= {utc_date(timestamp(last))} AND event_ts >= {min_event_ts}"
        )
        accounts = collect_if_small(
            late_documents.select("source_account").distinct(),
            _MAX_ACCOUNTS_IN_A_FILTER,
        )
        return (
            changes.filter(F.col("source_account").isin(accounts[0].to_pylist()))
            if accounts
            else changes
        )


class LiveScorer(PointInTimeScorer):
    """End-to-end live scoring with a single model. Start it with the payment stream and the request stream."""

    def __init__(
        self, spark: SparkSession, path: str | os.PathLike, model: ServingModel
    ):
        super().__init__(spark, path)
        self.model = model

    def decide(self, enriched: DataFrame) -> DataFrame:
        return score_documents(enriched, self.model)


def _cluster_by_date_and_account(changes: DataFrame) -> DataFrame:
    return changes.hint("rebalance", "date").sortWithinPartitions(
        "date", "source_account"
    )
