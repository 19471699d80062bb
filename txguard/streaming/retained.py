"""Streaming state for the last 24 hours of payments, laid out to minimize reads per micro-batch.

Only the one-day sum has a lookback longer than an hour, so the state stores hourly totals per account
alongside the time-sorted payments. A micro-batch reads individual payments for hours that contain a window
start or overlap a short window, and totals for the hours in between. Each total is represented as a payment
at the start of its hour, so the batch operators can consume it unchanged.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from txguard.functions.scalars import MIN_LONG, columns, finite_or_null, alias_exprs
from txguard.functions.times import DAY, MAX_TIME_MICROS, HOUR, period_start, timestamp
from txguard.storage.files import Location
from txguard.storage.tables import StateTable

# Sum integer and fractional parts separately to minimize rounding error from incremental aggregation.
_AMOUNT_EXPR = f"coalesce({finite_or_null('amount')}, 0D)"
_HOURLY_TOTAL_EXPRS = {
    "source_account": "source_account",
    "indexed_at": "indexed_at",
    "event_ts": period_start("event_ts", HOUR),
    "amount": f"rint({_AMOUNT_EXPR})",
    "fraction": f"{_AMOUNT_EXPR} - rint({_AMOUNT_EXPR})",
    "is_total": "true",
}
_HOURLY_TOTAL_AGGS = {
    "indexed_at": "min(indexed_at)",
    "amount": "sum(amount)",
    "fraction": "sum(fraction)",
}


class RetainedPayments:
    """Payment state whose columns must include ``source_account``, ``indexed_at``, ``event_ts`` and ``amount``."""

    def __init__(self, folder: Location, column_names: Sequence[str]):
        self.table = StateTable(folder.spark, folder, _prepare_for_write)
        self._names = column_names

    @property
    def unsummed_from(self) -> int:
        """The ``indexed_at`` time from which payments are not yet aggregated, so later refreshes can be replayed."""
        return self.table.notes().get("unsummed_from", MAX_TIME_MICROS)

    def add(
        self,
        payments: DataFrame,
        oldest: int,
        unsummed_from: int = MAX_TIME_MICROS,
        **metadata,
    ) -> None:
        """Atomically append payments, evict those with an event time before ``oldest``, and record the metadata."""
        payments = payments.filter("source_account IS NOT NULL").select(*self._names)
        unaggregated = payments
        if (previous_cutoff := self.unsummed_from) < unsummed_from:
            unaggregated = payments.union(
                self.payments().filter(f"indexed_at >= {timestamp(previous_cutoff)}")
            )
        totals = unaggregated.filter(
            f"indexed_at < {timestamp(unsummed_from)}"
        ).selectExpr(*alias_exprs(_HOURLY_TOTAL_EXPRS))
        combined = payments.selectExpr("*", "false AS is_total").unionByName(
            totals, allowMissingColumns=True
        )
        self.table.append(
            combined,
            f"event_ts >= {timestamp(oldest)}",
            unsummed_from=unsummed_from,
            **metadata,
        )

    def payments(self) -> DataFrame:
        return self.table.read().filter("NOT is_total").select(*self._names)

    def totals(self) -> DataFrame:
        """Return the hourly totals as payment rows, with a second row for any nonzero fractional part."""
        amount_expr = (
            "explode(if(fraction = 0, array(amount), array(amount, fraction)))"
        )
        overrides = {"amount": amount_expr, "row_id": MIN_LONG}
        return (
            self.table.read()
            .filter("is_total")
            .selectExpr(*alias_exprs({n: overrides.get(n, n) for n in self._names}))
        )

    def history(self, first: int, last: int) -> DataFrame:
        """Return payments and totals that preserve the velocity of every window ending from ``first`` to ``last``."""
        detail_filter = build_hour_filter(
            [(first - DAY, last - DAY), (first - HOUR, MAX_TIME_MICROS)]
        )
        payments = self.payments().filter(
            f"{detail_filter} OR indexed_at >= {timestamp(self.unsummed_from)}"
        )
        return payments.union(self.totals().filter(f"NOT {detail_filter}"))


def build_hour_filter(intervals: Iterable[tuple[int, int]]) -> str:
    """Build a pushdown-friendly predicate matching ``event_ts`` in any hour that overlaps one of the intervals."""
    bounds = (
        (timestamp(first // HOUR * HOUR), timestamp((last // HOUR + 1) * HOUR))
        for first, last in intervals
    )
    return f"({' OR '.join(f'event_ts >= {start} AND event_ts < {end}' for start, end in bounds)})"


def _prepare_for_write(rows: DataFrame) -> DataFrame:
    totals = (
        rows.filter("is_total")
        .groupBy("source_account", "event_ts", "is_total")
        .agg(*columns(_HOURLY_TOTAL_AGGS))
    )
    combined = rows.filter("NOT is_total").unionByName(totals, allowMissingColumns=True)
    return combined.sortWithinPartitions("is_total", "event_ts")
