"""Streaming per-payment velocity: final features after a short watermark delay, or immediate rule alerts."""

import os
from collections.abc import Sequence
from math import ceil, floor

from pyspark.sql import DataFrame, SparkSession

from txguard.functions.scalars import account_key, replace_column_exprs
from txguard.functions.times import (
    MIN_TIME_MICROS,
    DAY,
    MAX_TIME_MICROS,
    HOUR,
    MINUTE,
    period_index,
    timestamp,
)
from txguard.operators.joins import matching
from txguard.operators.on_arrival import measure_on_arrival
from txguard.operators.snapshots import window_start
from txguard.operators.trailing import with_trailing_measures
from txguard.plans.features import PAYER_VELOCITY, VELOCITY_INPUTS
from txguard.plans.lookup import ALLOWED_LATENESS
from txguard.plans.rules import BANK_RULES, Rule, hit_conditions
from txguard.schemas import VELOCITY_DISTINCTS
from txguard.session import run_concurrently
from txguard.storage.scratch import materialize, scratch_scope
from txguard.streaming.job import (
    BatchLog,
    StreamingJob,
    has_batch,
    get_latest_arrival,
    max_timestamp,
)
from txguard.streaming.retained import RetainedPayments, build_hour_filter

ARRIVAL_DELAY_EXPR = "(unix_micros(indexed_at) - unix_micros(event_ts))"

_IS_LATE_EXPR = f"coalesce({ARRIVAL_DELAY_EXPR} > {ALLOWED_LATENESS}L, false)"
_RETAINED_COLUMNS = (*VELOCITY_INPUTS, "indexed_at")
_KEYED_INPUT_EXPRS = replace_column_exprs(
    _RETAINED_COLUMNS, {"source_account": account_key("source_account")}
)
_RETENTION_CUTOFF_EXPR = (
    f"timestamp_micros({period_index('indexed_at', MINUTE)} * {MINUTE}L - {DAY}L)"
)


class VelocityStream(StreamingJob):
    """Append each payment's velocity to ``features``, with the same semantics as in training.

    Input must be in ``indexed_at`` order. Payments indexed over 30 seconds after their event time go to
    ``late`` and are excluded from all windows. The watermark therefore trails the latest arrival by 30 seconds,
    and the windows of payments before it are final. Future-dated payments are buffered until it passes them.
    """

    inputs = (*VELOCITY_INPUTS, "indexed_at", "transfer_id")

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        super().__init__(spark, path)
        self.features = BatchLog(self.folder / "features")
        self.late = BatchLog(self.folder / "late")
        self.retained = RetainedPayments(self.folder / "retained", _RETAINED_COLUMNS)

    @property
    def n_late(self) -> int:
        """The number of late payments so far."""
        return self.retained.table.notes().get("n_late", 0)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if has_batch(self.retained.table, batch_id):
            return
        time_aggs = (
            "unix_micros(max(indexed_at))",
            f"unix_micros(min(if({_IS_LATE_EXPR}, NULL, event_ts)))",
        )
        latest_arrival, min_event_ts, n_late = batch.selectExpr(
            *time_aggs, f"count_if({_IS_LATE_EXPR})"
        ).first()
        previous_watermark = self._settled()
        watermark = (
            previous_watermark
            if latest_arrival is None
            else max(previous_watermark, latest_arrival - ALLOWED_LATENESS)
        )
        on_time = batch.filter(f"NOT {_IS_LATE_EXPR}").selectExpr(*_KEYED_INPUT_EXPRS)

        payments = on_time.selectExpr("*", "true AS is_due")
        if self.retained.table.exists():
            payments = payments.union(
                self._history(
                    (
                        previous_watermark
                        if min_event_ts is None
                        else min(previous_watermark, min_event_ts)
                    ),
                    watermark,
                )
            )
        payments = payments.filter(
            f"event_ts IS NULL OR event_ts < {timestamp(watermark)}"
        )
        run_concurrently(
            self.spark,
            lambda: self.features.append(_compute_due_velocity(payments), batch_id),
            lambda: self.late.append(batch.filter(_IS_LATE_EXPR), batch_id),
        )
        self.retained.add(
            on_time,
            watermark - DAY,
            batch_id=batch_id,
            settled=watermark,
            n_late=self.n_late + n_late,
        )

    @scratch_scope()
    def finish(self) -> None:
        """Flush features for payments the watermark has not passed, assuming no more payments arrive."""
        if self.retained.table.exists():
            self.features.conclude(
                _compute_due_velocity(self._history(self._settled(), MAX_TIME_MICROS))
            )

    def _history(self, first: int, last: int) -> DataFrame:
        """Return the history for event times ``first`` to ``last``, flagging rows not yet emitted as ``is_due``."""
        return self.retained.history(first, last).selectExpr(
            "*", f"event_ts >= {timestamp(self._settled())} AS is_due"
        )

    def _settled(self) -> int:
        return self.retained.table.notes().get("settled", MIN_TIME_MICROS)


def _compute_due_velocity(payments: DataFrame) -> DataFrame:
    """Compute velocity for due rows. The join filters only history, to avoid shuffling and sorting the whole batch."""
    due = payments.filter("is_due")
    with_history = due.unionByName(
        matching(payments.filter("is_due IS NOT TRUE"), due, ["source_account"])
    )
    return with_trailing_measures(
        with_history,
        "source_account",
        "event_ts",
        "row_id",
        PAYER_VELOCITY,
        ["row_id"],
        "is_due",
    )


class RuleAlertJob(StreamingJob):
    """Evaluate each payment once, on arrival, and append those that violate a rule to ``alerts``.

    Input must be in ``(indexed_at, row_id)`` order. A payment's windows contain earlier arrivals whose event
    time is within the 24 hours before its own arrival. Late payments are evaluated like any other.
    """

    inputs = (*VELOCITY_INPUTS, "indexed_at", "transfer_id")

    def __init__(
        self,
        spark: SparkSession,
        path: str | os.PathLike,
        rules: Sequence[Rule] = BANK_RULES,
    ):
        super().__init__(spark, path)
        self.rules = rules
        self.alerts = BatchLog(self.folder / "alerts")
        self.retained = RetainedPayments(self.folder / "retained", _RETAINED_COLUMNS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if has_batch(self.retained.table, batch_id):
            return
        previous_clock = self.retained.table.notes().get("clock", MIN_TIME_MICROS)
        payments = arrived = batch.selectExpr(
            *_KEYED_INPUT_EXPRS, "transfer_id", "true AS is_new"
        )
        if self.retained.table.exists():
            payments = materialize(
                arrived.unionByName(
                    self._history(arrived, previous_clock), allowMissingColumns=True
                ),
                "known",
            )
        self.alerts.append(self._judge(payments), batch_id)

        clock = max_timestamp(previous_clock, get_latest_arrival(batch))
        self.retained.add(
            arrived, window_start(clock, DAY), batch_id=batch_id, clock=clock
        )

    def _history(self, arrived: DataFrame, clock: int) -> DataFrame:
        """Return each account's payments for the boundary hours of new payments' windows, and totals for the rest.

        A late payment's windows can fall anywhere in the day, so boundary hours are selected per account.
        The hour containing ``clock`` and all later hours share one bucket.
        """
        first_hour = window_start(clock, DAY) // HOUR
        last_hour = clock // HOUR
        event_hour = period_index("event_ts", HOUR)
        join_keys = ["source_account", "hour"]
        bounds = (
            event_hour,
            f"{event_hour} - 1",
            f"greatest({event_hour} - 24, {period_index(_RETENTION_CUTOFF_EXPR, HOUR)})",
        )
        explode_expr = f"explode(array({', '.join(f'least({bound}, {last_hour}L)' for bound in bounds)})) AS hour"
        boundary_hours = arrived.filter("event_ts IS NOT NULL").selectExpr(
            "source_account", explode_expr
        )
        boundary_hours = materialize(
            boundary_hours.filter(f"hour >= {first_hour}L").distinct(), "needed-hours"
        )
        hours = [hour for (hour,) in boundary_hours.select("hour").distinct().collect()]

        intervals = [
            *((hour * HOUR, hour * HOUR) for hour in hours),
            (clock, MAX_TIME_MICROS),
        ]
        hour_expr = f"least({event_hour}, {last_hour}L) AS hour"
        payments = (
            self.retained.payments()
            .filter(build_hour_filter(intervals))
            .selectExpr("*", hour_expr)
        )
        totals = matching(
            self.retained.totals(), boundary_hours, ["source_account"]
        ).selectExpr("*", hour_expr)
        return (
            payments.join(boundary_hours, join_keys, "left_semi")
            .unionByName(totals.join(boundary_hours, join_keys, "left_anti"))
            .drop("hour")
        )

    def _judge(self, payments: DataFrame) -> DataFrame:
        conditions = hit_conditions(self.rules)
        distinct_thresholds = [
            (
                ceil(rule.limit_value)
                if rule.comparison == ">="
                else floor(rule.limit_value) + 1
            )
            for rule in self.rules
            if rule.feature in VELOCITY_DISTINCTS
        ]
        alert_columns = ("row_id", "transfer_id", "source_account", "event_ts")
        features = measure_on_arrival(
            payments,
            "source_account",
            "event_ts",
            "indexed_at",
            "row_id",
            [measure for measure in PAYER_VELOCITY if measure.name in conditions],
            asks="is_new",
            oldest=_RETENTION_CUTOFF_EXPR,
            keep=alert_columns,
            count_distinct_to=max(distinct_thresholds, default=1),
        )
        hit_exprs = ", ".join(
            f"if({conditions[feature]}, '{feature}', NULL)"
            for feature in sorted(conditions)
        )
        return features.filter(" OR ".join(conditions.values())).selectExpr(
            *alert_columns, f"array_compact(array({hit_exprs})) AS rules_hit"
        )
