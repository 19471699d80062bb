"""Feature engineering: row-level payment features and per-account velocity over trailing windows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txguard.functions.scalars import (
    account_key,
    category,
    finite_or_null,
    parse_number,
    replace_column_exprs,
)
from txguard.functions.times import MIN_TIME_MICROS, DAY, HOUR, MINUTE, period_index
from txguard.operators.joins import filter_by_keys
from txguard.operators.measures import Count, Distinct, Measure, Sum
from txguard.operators.trailing import with_trailing_measures
from txguard.schemas import (
    CATEGORICAL_FEATURES,
    NUMERIC_COLUMNS,
    NUMERIC_FEATURES,
    PAYLOAD_COLUMNS,
    VELOCITY_FEATURES,
)
from txguard.sources.catalog import conform_to_schema
from txguard.storage.scratch import collect_bounded, materialize
from txguard.storage.tables import VersionedTable

VELOCITY_INPUTS = (
    "row_id",
    "event_ts",
    "source_account",
    "amount",
    "device_id",
    "ip_address",
    "latitude",
    "longitude",
)
_ROW_FEATURE_INPUTS = (
    *NUMERIC_COLUMNS,
    *CATEGORICAL_FEATURES,
    "ip_address",
    "source_country_code",
    "destination_country_code",
)

_NULL_DAY_SENTINEL = MIN_TIME_MICROS // DAY
_MAX_DAYS_PER_LOAD = 100_000


def coalesce_to_empty(expr: str) -> str:
    """Return SQL that replaces null with an empty string, so distinct counts include missing values."""
    return f"coalesce({expr}, '')"


# Bucket coordinates into 0.01-degree grid cells. Adding zero normalises -0.0 to 0.0 so both share a cell.
_ROUNDED_LOCATION = f"named_struct('y', rint({finite_or_null('latitude')} * 100) + 0D, 'x', rint({finite_or_null('longitude')} * 100) + 0D)"

PAYER_VELOCITY = (
    Sum("amt_sum_2min", 2 * MINUTE, "amount"),
    Sum("amt_sum_5min", 5 * MINUTE, "amount"),
    Sum("amt_sum_1h", HOUR, "amount"),
    Sum("amt_sum_1d", DAY, "amount"),
    Count("tx_count_5min", 5 * MINUTE),
    Count("tx_count_1h", HOUR),
    Distinct("distinct_device_5min", 5 * MINUTE, coalesce_to_empty("device_id")),
    Distinct("distinct_ip_5min", 5 * MINUTE, coalesce_to_empty("ip_address")),
    Distinct("distinct_location_5min", 5 * MINUTE, _ROUNDED_LOCATION),
)

WEEKLY_VELOCITY = (
    Sum("amt_sum_6h", 6 * HOUR, "amount"),
    Sum("amt_sum_3d", 3 * DAY, "amount"),
    Sum("amt_sum_7d", 7 * DAY, "amount"),
    Count("tx_count_6h", 6 * HOUR),
    Count("tx_count_7d", 7 * DAY),
    Distinct("distinct_payee_1d", DAY, coalesce_to_empty("destination_account")),
    Distinct("distinct_ip_7d", 7 * DAY, coalesce_to_empty("ip_address")),
)

PAYEE_VELOCITY = (
    Sum("in_sum_5min", 5 * MINUTE, "amount"),
    Sum("in_sum_1h", HOUR, "amount"),
    Sum("in_sum_1d", DAY, "amount"),
    Count("in_count_5min", 5 * MINUTE),
    Count("in_count_1h", HOUR),
    Distinct("distinct_payer_1h", HOUR, coalesce_to_empty("source_account")),
    Distinct("distinct_bank_1h", HOUR, coalesce_to_empty("source_bic")),
)

_DERIVED_FEATURES = {
    "log_amount": "log1p(greatest(amount, 0D))",
    "log_fee": "log1p(greatest(fee, 0D))",
    "fee_ratio": "coalesce(try_divide(fee, amount), 0D)",
    "has_geo": "int(latitude IS NOT NULL)",
    "has_device": "int(device_id IS NOT NULL)",
    "has_ip": "int(ip_address IS NOT NULL)",
    "cross_bank": f"int({coalesce_to_empty('source_bic')} <> {coalesce_to_empty('destination_bic')})",
    "cross_country": "if(nullif(source_country_code, '') <> nullif(destination_country_code, ''), 1, 0)",
}


def with_velocity(
    payments: DataFrame,
    account_column: str = "source_account",
    measures: Sequence[Measure] = PAYER_VELOCITY,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add per-account trailing-window aggregates to each payment; ``row_id`` breaks timestamp ties."""
    return with_trailing_measures(
        payments, account_key(account_column), "event_ts", "row_id", measures, keep
    )


def with_row_features(payments: DataFrame) -> DataFrame:
    """Add derived features, replacing non-finite numbers with null and missing categories with ``UNKNOWN``.

    The original categorical values are preserved in the ``as_received`` struct. Payload columns missing
    from the input are treated as null.
    """
    conformed = conform_to_schema(payments)
    feature_exprs = {
        **_DERIVED_FEATURES,
        **{name: category(name) for name in CATEGORICAL_FEATURES},
        "as_received": f"struct({', '.join(CATEGORICAL_FEATURES)})",
    }
    cleaned = conformed.selectExpr(
        *replace_column_exprs(
            conformed.columns, {name: finite_or_null(name) for name in NUMERIC_COLUMNS}
        )
    )
    return cleaned.selectExpr(*replace_column_exprs(conformed.columns, feature_exprs))


def as_received_exprs(names: Sequence[str]) -> list[str]:
    """Return ``selectExpr`` arguments for the named columns, restoring categorical values from ``as_received``."""
    return replace_column_exprs(
        names,
        {name: f"as_received.{name}" for name in names if name in CATEGORICAL_FEATURES},
    )


def engineer_features(payments: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each payment's ``row_id``, the ``keep`` columns and all features required by preprocessing."""
    required_columns = list(dict.fromkeys(["row_id", *keep, *_ROW_FEATURE_INPUTS]))
    features = with_row_features(
        with_velocity(conform_to_schema(payments), keep=required_columns)
    )
    return features.drop(
        *(
            name
            for name in ("event_ts", *PAYLOAD_COLUMNS)
            if name not in required_columns
        )
    )


def engineer_features_with_given_velocity(payments: DataFrame) -> DataFrame:
    """Build features like :func:`engineer_features`, using precomputed velocity columns.

    Missing or unparseable velocity values default to 0, and ``n_given`` counts the valid ones.
    """
    parse_exprs = {
        name: parse_number(f"string({name})") if name in payments.columns else "NULL"
        for name in VELOCITY_FEATURES
    }
    parsed = payments.selectExpr(*replace_column_exprs(payments.columns, parse_exprs))
    fill_exprs = {name: f"coalesce({name}, 0D)" for name in VELOCITY_FEATURES}
    n_given = " + ".join(f"int({name} IS NOT NULL)" for name in VELOCITY_FEATURES)
    return with_row_features(
        parsed.selectExpr(
            *replace_column_exprs(parsed.columns, {**fill_exprs, "n_given": n_given})
        )
    )


def select_model_inputs(features: DataFrame) -> DataFrame:
    """Select ``row_id`` and the feature columns used to fit a model."""
    return features.selectExpr("row_id", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES)


def numeric_features_with_values(payments: DataFrame) -> list[str]:
    """Return the numeric features that fitting would retain. Velocity is never null, so it is not computed."""
    conditions = (
        "true" if name in VELOCITY_FEATURES else f"{finite_or_null(name)} IS NOT NULL"
        for name in NUMERIC_FEATURES
    )
    flags = (
        with_row_features(payments)
        .selectExpr(*(f"any({condition})" for condition in conditions))
        .first()
    )
    return [name for name, has_value in zip(NUMERIC_FEATURES, flags) if has_value]


def update_velocity_table(table: VersionedTable, batch: DataFrame) -> DataFrame:
    """Upsert a batch of payments into a velocity table and recompute existing rows whose windows include them.

    The table is partitioned by ``event_day``. Only partitions within a day of the batch are read, and only the
    batch's accounts are recomputed. Payments already in the table are skipped, so the update is idempotent.
    Returns the upserted rows with their ``merge_action``.
    """
    stored_columns = (*VELOCITY_INPUTS, "event_day")
    batch = batch.selectExpr(
        *VELOCITY_INPUTS,
        f"coalesce({period_index('event_ts', DAY)}, {_NULL_DAY_SENTINEL}L) AS event_day",
    )
    if not table.exists():
        table.replace(
            with_velocity(batch).hint("rebalance", "event_day"),
            partition_by=["event_day"],
        )
        return table.read().selectExpr(
            "row_id", "'inserted' AS merge_action", *VELOCITY_FEATURES
        )

    # A new row affects its own day and the next, and windows on its day look back into the previous day.
    day_range_expr = "explode(sequence(event_day - 1, event_day + 1)) AS event_day"
    days = collect_bounded(
        batch.selectExpr(day_range_expr).distinct(),
        _MAX_DAYS_PER_LOAD,
        "days in one load",
    )
    account_expr = f"{account_key('source_account')} AS account"
    existing = table.read().filter(
        F.col("event_day").isin(days["event_day"].to_pylist())
    )
    new_payments = materialize(
        filter_by_keys(batch, existing.select("row_id"), "left_anti").selectExpr(
            "*", account_expr
        ),
        "new-payments",
    )

    account_days = materialize(
        new_payments.selectExpr("account", day_range_expr).distinct(), "cells"
    )
    context_rows = filter_by_keys(
        existing.selectExpr(*stored_columns, account_expr), account_days, "left_semi"
    )
    combined = new_payments.selectExpr("*", "true AS is_new").unionByName(
        context_rows, allowMissingColumns=True
    )
    combined = materialize(combined, "nearby-payments")
    recomputed = with_velocity(
        combined, measures=(*PAYER_VELOCITY, Count("n_new", DAY, "is_new"))
    )
    changes = materialize(recomputed.filter("is_new OR n_new > 0"), "velocity-changes")
    table.upsert(
        changes.selectExpr(*stored_columns, *VELOCITY_FEATURES).hint(
            "rebalance", "event_day"
        ),
        ["event_day", "row_id"],
    )
    return changes.selectExpr(
        "row_id",
        "if(is_new, 'inserted', 'updated') AS merge_action",
        *VELOCITY_FEATURES,
    )
