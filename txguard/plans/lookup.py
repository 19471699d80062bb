"""Velocity lookup table: one row per account, used to enrich requests at serving time.

Requests have no event timestamp, so serving cannot compute the windows used in training. It reads them
from a snapshot instead, whose windows are anchored to wall-clock time and whose counts exclude missing values.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txguard.functions.scalars import (
    columns,
    finite_or_null,
    alias_exprs,
    replace_column_exprs,
    stack_rows,
)
from txguard.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_div,
    from_micros,
    period_index,
    period_start,
    timestamp,
    to_micros,
    utc_date,
)
from txguard.operators.joins import lookup_join, matching
from txguard.operators.measures import Count, Distinct, Sum
from txguard.operators.past_snapshots import compute_point_in_time_snapshots
from txguard.operators.snapshots import compute_snapshot, window_start
from txguard.plans.features import with_velocity
from txguard.schemas import VELOCITY_FEATURES
from txguard.storage.scratch import materialize
from txguard.storage.tables import VersionedTable

ALLOWED_LATENESS = 30 * SECOND
LOOKUP_INPUTS = (
    "indexed_at",
    "event_ts",
    "source_account",
    "amount",
    "device_id",
    "ip_address",
    "latitude",
    "longitude",
)

# Velocity values within half a cent of each other are treated as equal.
_TOLERANCE = 0.005

_LOCATION = (
    f"if({finite_or_null('latitude')} IS NULL OR {finite_or_null('longitude')} IS NULL, NULL, "
    "named_struct('y', latitude + 0D, 'x', longitude + 0D))"
)
_DISTINCT_COUNT_EXPRS = {
    "device": "device_id",
    "ip": "ip_address",
    "location": _LOCATION,
}

LOOKUP_VELOCITY = (
    Sum("amt_sum_2min", 2 * MINUTE, "amount"),
    Sum("amt_sum_5min", 5 * MINUTE, "amount"),
    Sum("amt_sum_1h", HOUR, "amount"),
    Sum("amt_sum_1d", DAY, "amount"),
    Count("tx_count_5min", 5 * MINUTE, finite_or_null("amount")),
    Count("tx_count_1h", HOUR, finite_or_null("amount")),
    *(
        Distinct(f"distinct_{name}_5min", 5 * MINUTE, expr)
        for name, expr in _DISTINCT_COUNT_EXPRS.items()
    ),
)


def build_snapshot(
    payments: DataFrame, as_of: datetime, include_future: bool = True
) -> DataFrame:
    """Compute velocity features at ``as_of`` for every account with a payment in the last 24 hours.

    Payments dated after ``as_of`` are included unless ``include_future`` is false.
    """
    if not include_future:
        payments = payments.filter(f"event_ts <= {timestamp(to_micros(as_of))}")
    return compute_snapshot(
        payments, "source_account", "event_ts", as_of, LOOKUP_VELOCITY
    )


def estimate_distinct_counts(payments: DataFrame, as_of: datetime) -> DataFrame:
    """Estimate distinct devices, IPs and locations per active account over 5 minutes and 1 day, in bounded memory."""
    measures = [
        Distinct(f"distinct_{name}_{suffix}", window_size, expr)
        for suffix, window_size in (("5min", 5 * MINUTE), ("1d", DAY))
        for name, expr in _DISTINCT_COUNT_EXPRS.items()
    ]
    return compute_snapshot(
        payments, "source_account", "event_ts", as_of, measures, estimate=True
    ).drop("as_of")


def flatten_snapshot(snapshot: DataFrame) -> DataFrame:
    """Normalize a snapshot to ``source_account``, ``refreshed_at`` and scalar features, unwrapping any structs."""
    types = {field.name: field.dataType for field in snapshot.schema}
    feature_exprs = {
        name: (
            f"{name}.{types[name].names[0]}"
            if isinstance(types[name], StructType)
            else name
        )
        for name in VELOCITY_FEATURES
    }
    refreshed_at = (
        "refreshed_at" if "refreshed_at" in types else "as_of AS refreshed_at"
    )
    return snapshot.selectExpr(
        "source_account", refreshed_at, *alias_exprs(feature_exprs)
    )


def sample_snapshot(snapshot: DataFrame, size: int = 10) -> DataFrame:
    """Return a deterministic sample: the first ``size`` rows ordered by ``source_account``."""
    return flatten_snapshot(snapshot).orderBy("source_account").limit(size)


def publish_snapshot(
    table: VersionedTable, snapshot: DataFrame, as_of: datetime
) -> None:
    """Overwrite the lookup table and record the watermark that :func:`refresh_changed_accounts` resumes from."""
    table.replace(snapshot, **_progress(as_of, to_micros(as_of) - ALLOWED_LATENESS))


def refresh_changed_accounts(
    table: VersionedTable, payments: DataFrame, as_of: datetime
) -> DataFrame:
    """Run one incremental refresh, recomputing only the accounts with payments since the last watermark.

    The last 30 seconds are deferred to the next refresh to allow for late-arriving payments. The
    watermark is committed atomically with the upserted rows. Returns the full snapshot with each
    account's ``merge_action``.
    """
    as_of_micros = to_micros(as_of)
    watermark = table.notes().get("processed_until")
    since = (
        to_micros(datetime.fromisoformat(watermark))
        if watermark
        else window_start(as_of_micros, DAY)
    )
    until = max(since, as_of_micros - ALLOWED_LATENESS)
    new_payments = payments.filter(
        f"event_ts >= {timestamp(since)} AND event_ts < {timestamp(until)}"
    )
    recomputed = build_snapshot(
        matching(payments, new_payments, ["source_account"]), as_of
    )

    existing = table.read()
    refreshed = recomputed.selectExpr("*", "as_of AS refreshed_at").selectExpr(
        *existing.columns
    )
    changes = materialize(refreshed, "changed-accounts")
    table.upsert(changes, ["source_account"], **_progress(as_of, until))
    existing_keys = existing.selectExpr("source_account", "'updated' AS merge_action")
    unchanged = existing.join(changes, "source_account", "left_anti").selectExpr(
        "*", "'kept' AS merge_action"
    )
    return (
        changes.join(existing_keys, "source_account", "left")
        .fillna({"merge_action": "inserted"})
        .unionByName(unchanged)
    )


def replay_refreshes(payments: DataFrame) -> DataFrame:
    """Rebuild the snapshot row that each payment's arrival would have triggered at the next minute boundary."""
    next_minute = f"timestamp_micros(({period_index('indexed_at', MINUTE)} + 1) * {MINUTE}L) AS as_of"
    refreshes = payments.filter("event_ts IS NOT NULL").selectExpr(
        "source_account", next_minute
    )
    return _build_past_snapshots(payments, refreshes).drop("matched")


def write_refresh_history(payments: DataFrame, table: VersionedTable) -> None:
    """Overwrite ``table`` with the output of :func:`replay_refreshes`, partitioned by ``as_of_date``."""
    history = replay_refreshes(payments).selectExpr(
        "*", f"{utc_date('as_of')} AS as_of_date"
    )
    table.replace(history, partition_by=["as_of_date"])


def enrich(documents: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Join velocity features by account, falling back to the document's value for any the snapshot lacks."""
    return _enrich_from_lookup(
        documents, flatten_snapshot(snapshot), ["source_account"]
    )


def enrich_as_of_arrival(documents: DataFrame, payments: DataFrame) -> DataFrame:
    """Like :func:`enrich`, but use the point-in-time snapshot for each document's arrival minute, ``as_of``.

    ``documents`` is scanned several times, so it should be materialized.
    """
    keyed_documents = documents.selectExpr(
        "*", f"{period_start('received_at', MINUTE)} AS as_of"
    )
    return _enrich_from_lookup(
        keyed_documents,
        build_snapshots_at_minutes(payments, keyed_documents),
        ["source_account", "as_of"],
    )


def build_snapshots_at_minutes(
    payments: DataFrame, lookup_keys: DataFrame
) -> DataFrame:
    """Build the snapshot row, if any, for each ``source_account`` and minute-aligned ``as_of`` in ``lookup_keys``.

    Only the payments visible to these refreshes are replayed.
    """
    time_ranges = lookup_keys.groupBy(*columns({"account": "source_account"})).agg(
        *columns({"first_asked": "unix_micros(min(as_of))", "last_asked": "max(as_of)"})
    )
    is_visible = f"source_account = account AND indexed_at < last_asked AND unix_micros(event_ts) >= first_asked - {DAY}L"
    visible_payments = payments.join(
        materialize(time_ranges, "request-spans"), F.expr(is_visible), "left_semi"
    )
    visible_payments = materialize(
        visible_payments.selectExpr(*LOOKUP_INPUTS), "visible-payments"
    )
    return (
        _build_past_snapshots(visible_payments, lookup_keys)
        .filter("matched")
        .drop("matched")
    )


def audit_staleness(
    published: DataFrame, payments: DataFrame, as_of: datetime
) -> DataFrame:
    """Compare a published lookup with a fresh one, classifying each account as missing, expired, stale or current."""

    def pack_snapshot(snapshot: DataFrame, alias: str) -> DataFrame:
        fields = ", ".join(
            alias_exprs(
                {name: finite_or_null(f"double({name})") for name in VELOCITY_FEATURES}
            )
        )
        return flatten_snapshot(snapshot).selectExpr(
            "source_account", f"struct(refreshed_at, {fields}) AS {alias}"
        )

    mismatch_count = " + ".join(
        f"if(abs(stored.{name} - fresh.{name}) <= {_TOLERANCE}D, 0, 1)"
        for name in VELOCITY_FEATURES
    )
    age = floor_div(f"({to_micros(as_of)}L - unix_micros(stored.refreshed_at))", SECOND)
    return (
        pack_snapshot(published, "stored")
        .join(
            pack_snapshot(build_snapshot(payments, as_of), "fresh"),
            "source_account",
            "full",
        )
        .selectExpr(
            "*",
            f"if(stored IS NULL OR fresh IS NULL, NULL, {mismatch_count}) AS n_different",
        )
        .selectExpr(
            "source_account",
            "CASE WHEN stored IS NULL THEN 'missing' WHEN fresh IS NULL THEN 'expired' "
            "WHEN n_different = 0 THEN 'current' ELSE 'stale' END AS finding",
            "n_different",
            f"{age} AS age_seconds",
            "stored.amt_sum_1d AS stored_sum_1d",
            "fresh.amt_sum_1d AS fresh_sum_1d",
        )
    )


def measure_train_serve_skew(payments: DataFrame) -> DataFrame:
    """Measure per-feature skew between training values and the lookup at each payment's event minute."""
    event_minute = f"{period_start('event_ts', MINUTE)} AS as_of"
    has_join_keys = "source_account IS NOT NULL AND event_ts IS NOT NULL"
    feature_struct = f"struct({', '.join(VELOCITY_FEATURES)})"
    training = (
        with_velocity(payments)
        .filter(has_join_keys)
        .selectExpr("source_account", event_minute, f"{feature_struct} AS training")
    )
    lookups = _build_past_snapshots(
        payments,
        payments.filter(has_join_keys).selectExpr("source_account", event_minute),
    )
    serving = lookups.filter("matched").selectExpr(
        "source_account", "as_of", f"{feature_struct} AS serving"
    )

    def build_metric_exprs(name: str) -> dict[str, str]:
        difference = f"abs(training.{name} - serving.{name})"
        return {
            "n_different": f"count_if({difference} > {_TOLERANCE}D)",
            "mean_training": f"avg(if(serving IS NULL, NULL, training.{name}))",
            "mean_serving": f"avg(serving.{name})",
            "mean_abs_difference": f"avg({difference})",
        }

    match_counts = {
        "n_matched": "count(serving)",
        "n_unmatched": "count_if(serving IS NULL)",
    }
    agg_exprs = {
        f"{name}_{metric}": expr
        for name in VELOCITY_FEATURES
        for metric, expr in build_metric_exprs(name).items()
    }
    feature_rows = [
        {
            "feature": f"'{name}'",
            **{count: count for count in match_counts},
            **{metric: f"{name}_{metric}" for metric in build_metric_exprs(name)},
        }
        for name in VELOCITY_FEATURES
    ]
    joined = lookup_join(
        training, serving, ["source_account", "as_of"], payments.count(), "left"
    )
    return joined.agg(*columns({**match_counts, **agg_exprs})).selectExpr(
        stack_rows(feature_rows)
    )


def _progress(as_of: datetime, processed_until: int) -> dict[str, str]:
    return {
        "as_of": as_of.isoformat(),
        "processed_until": from_micros(processed_until).isoformat(),
    }


def _build_past_snapshots(payments: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    return compute_point_in_time_snapshots(
        payments,
        "source_account",
        "event_ts",
        "indexed_at",
        LOOKUP_VELOCITY,
        lookup_keys,
    )


def _enrich_from_lookup(
    documents: DataFrame, lookup: DataFrame, key: list[str]
) -> DataFrame:
    """Left-join the lookup. No broadcast hint, as it grows with the account count; AQE handles skewed keys."""
    lookup_exprs = {
        f"_found_{name}": finite_or_null(f"double({name})")
        for name in VELOCITY_FEATURES
    }
    output_exprs = {
        "matched": "_found IS NOT NULL",
        **{name: f"coalesce(_found_{name}, {name})" for name in VELOCITY_FEATURES},
    }
    joined = documents.join(
        lookup.selectExpr(*key, "true AS _found", *alias_exprs(lookup_exprs)),
        key,
        "left",
    )
    return joined.selectExpr(*replace_column_exprs(documents.columns, output_exprs))
