"""Streaming jobs that refresh a deployment's velocity lookup from the payment stream."""

import time
from datetime import datetime
from functools import reduce
from threading import RLock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txguard.functions.scalars import columns
from txguard.functions.times import (
    MIN_TIME_MICROS,
    DAY,
    MINUTE,
    SECOND,
    from_micros,
    period_start,
    timestamp,
    to_micros,
)
from txguard.operators.snapshots import window_start
from txguard.plans.deployment import Deployment
from txguard.plans.lookup import (
    ALLOWED_LATENESS,
    LOOKUP_INPUTS,
    build_snapshot,
    flatten_snapshot,
    publish_snapshot,
    build_snapshots_at_minutes,
)
from txguard.schemas import TABLE_SCHEMAS, VELOCITY_FEATURES
from txguard.session import run_concurrently
from txguard.storage.scratch import materialize, scratch_scope
from txguard.streaming.job import (
    StreamingJob,
    has_batch,
    get_latest_arrival,
    max_timestamp,
)
from txguard.streaming.retained import RetainedPayments

REFRESH_SECONDS = 60


class LookupRefresher(StreamingJob):
    """Retains one day of payments and publishes a full refresh after every micro-batch.

    The as-of time is the latest ``indexed_at`` minus 30 seconds of allowed lateness, so that payments made
    just before a refresh have time to arrive. It is capped at ``stop_at``. To start over, call the
    deployment's ``reset_progress`` and recreate the job.
    """

    inputs = LOOKUP_INPUTS

    def __init__(self, deployment: Deployment, stop_at: datetime | None = None):
        super().__init__(deployment.spark, deployment.progress_folder())
        self.lookup = deployment.lookup
        self.retained = RetainedPayments(self.folder / "retained", LOOKUP_INPUTS)
        self._stop_at = stop_at
        self._publishing = RLock()
        self._last_batch_at = time.monotonic()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._publishing:
            stream_time = max_timestamp(self._clock(), get_latest_arrival(batch_df))
            as_of_micros = self._as_of(stream_time or 0)
            tasks = []
            history_dfs = (
                [self.retained.history(as_of_micros, as_of_micros)]
                if self.retained.table.exists()
                else []
            )
            if not has_batch(self.retained.table, batch_id):
                history_dfs.append(batch_df.select(*LOOKUP_INPUTS))
                tasks.append(
                    lambda: self.retained.add(
                        batch_df,
                        window_start(as_of_micros, DAY),
                        batch_id=batch_id,
                        clock=stream_time,
                    )
                )
            if stream_time is not None:
                tasks.append(
                    lambda: self._publish(
                        reduce(DataFrame.union, history_dfs), from_micros(as_of_micros)
                    )
                )
            run_concurrently(self.spark, *tasks)
            self._last_batch_at = time.monotonic()

    def finish(self) -> None:
        """Refresh as of ``stop_at``, if set, even if stream time has not reached it."""
        if self._stop_at and self.retained.table.exists():
            self.refresh(self._stop_at)

    @scratch_scope()
    def refresh(self, as_of: datetime) -> None:
        """Publish a snapshot of the retained payments, inserting, updating and deleting accounts atomically."""
        with self._publishing:
            self._publish(
                self.retained.history(to_micros(as_of), to_micros(as_of)), as_of
            )

    def refresh_if_idle(self, min_idle_seconds: float = REFRESH_SECONDS) -> None:
        """Advance the windows by the time since the last micro-batch, as Spark triggers none without input."""
        with self._publishing:
            idle_seconds = time.monotonic() - self._last_batch_at
            stream_time = self._clock()
            if idle_seconds >= min_idle_seconds and stream_time is not None:
                self.refresh(
                    from_micros(self._as_of(stream_time + int(idle_seconds * SECOND)))
                )

    def run_live(
        self, payments_df: DataFrame, interval_seconds: int = REFRESH_SECONDS
    ) -> None:
        """Refresh every ``interval_seconds`` until the query is stopped, whether or not payments arrive."""
        query = self.start(payments_df, interval=f"{interval_seconds} seconds")
        while not query.awaitTermination(interval_seconds):
            self.refresh_if_idle(interval_seconds)

    def _publish(self, history_df: DataFrame, as_of: datetime) -> None:
        publish_snapshot(self.lookup, build_snapshot(history_df, as_of), as_of)

    def _clock(self) -> int | None:
        return self.retained.table.notes().get("clock")

    def _as_of(self, stream_time: int) -> int:
        as_of_micros = stream_time - ALLOWED_LATENESS
        return (
            as_of_micros
            if self._stop_at is None
            else min(as_of_micros, to_micros(self._stop_at))
        )


class ChangedAccountRefresher(StreamingJob):
    """Refreshes the lookup incrementally at each minute boundary, upserting only accounts with new payments.

    This writes far less than a full refresh, but the windows of idle accounts do not advance. The cycle at
    minute T reads the payments indexed before T, and refreshes the accounts with a payment in the minute
    ending 30 seconds before T. A payment that misses its cycle is only included in later ones.
    ``n_refreshes`` counts the cycles that have refreshed an account.

    The lookup is initialized from ``snapshot`` if given, otherwise from its published version. No cycle runs
    after ``stop_at``. To start over, call the deployment's ``reset_progress`` and recreate the job.
    """

    inputs = LOOKUP_INPUTS

    def __init__(
        self,
        deployment: Deployment,
        stop_at: datetime | None = None,
        snapshot: DataFrame | None = None,
    ):
        super().__init__(
            deployment.spark, deployment.progress_folder() / "changed-accounts"
        )
        self.lookup = deployment.lookup
        self.retained = RetainedPayments(self.folder / "retained", LOOKUP_INPUTS)
        self._stop_at = stop_at and to_micros(stop_at)
        self._progress = deployment.progress_folder().name
        if self.lookup.notes().get("progress") != self._progress:
            self._begin_with(snapshot)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not has_batch(self.retained.table, batch_id):
            next_cycle = self._last_cycle() + MINUTE
            self.retained.add(
                batch_df, next_cycle - DAY, unsummed_from=next_cycle, batch_id=batch_id
            )
        if (stream_time := get_latest_arrival(batch_df)) is not None:
            self._run_cycles(
                stream_time
                if self._stop_at is None
                else min(stream_time, self._stop_at)
            )

    @scratch_scope()
    def finish(self) -> None:
        """Run the cycles up to ``stop_at``, if set, even if stream time has not reached it."""
        if self._stop_at is not None and self.retained.table.exists():
            self._run_cycles(self._stop_at)

    def _begin_with(self, snapshot: DataFrame | None) -> None:
        if snapshot is None:
            empty_df = self.spark.createDataFrame([], TABLE_SCHEMAS["stored_snapshot"])
            snapshot = self.lookup.read() if self.lookup.exists() else empty_df
        initial_df = flatten_snapshot(snapshot).selectExpr("*", "0L AS n_refreshes")
        self.lookup.replace(
            initial_df, progress=self._progress, last_cycle=MIN_TIME_MICROS
        )

    def _last_cycle(self) -> int:
        return self.lookup.notes()["last_cycle"]

    def _run_cycles(self, stream_time: int) -> None:
        """Run all due cycles in one pass, since only an account's last cycle determines its feature values."""
        first_cycle = self._last_cycle() + MINUTE
        last_cycle = stream_time // MINUTE * MINUTE
        lag = MINUTE + ALLOWED_LATENESS
        if first_cycle > last_cycle:
            return
        cycle_expr = period_start(
            f"timestamp_micros(unix_micros(event_ts) + {lag}L)", MINUTE
        )
        changed_accounts_df = (
            self.retained.payments()
            .filter(
                f"event_ts >= {timestamp(first_cycle - lag)} AND event_ts < {timestamp(last_cycle - ALLOWED_LATENESS)}"
            )
            .filter(f"indexed_at < {cycle_expr}")
            .groupBy("source_account")
            .agg(
                *columns(
                    {
                        "as_of": f"max({cycle_expr})",
                        "n_cycles": f"count(DISTINCT {cycle_expr})",
                    }
                )
            )
        )
        changed_accounts_df = materialize(changed_accounts_df, "changed-accounts")
        refreshed_df = (
            flatten_snapshot(
                build_snapshots_at_minutes(
                    self.retained.history(first_cycle, last_cycle), changed_accounts_df
                )
            )
            .join(changed_accounts_df, "source_account")
            .join(
                self.lookup.read().select("source_account", "n_refreshes"),
                "source_account",
                "left",
            )
            .withColumn("n_refreshes", F.expr("coalesce(n_refreshes, 0) + n_cycles"))
            .select("source_account", "refreshed_at", *VELOCITY_FEATURES, "n_refreshes")
        )
        self.lookup.upsert(
            refreshed_df,
            ["source_account"],
            progress=self._progress,
            last_cycle=last_cycle,
        )
