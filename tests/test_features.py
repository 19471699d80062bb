import math

import pytest

from tests.support import (
    assert_same_rows,
    timestamp_at,
    create_df,
    index_by_key,
    payments,
    to_rows,
    generate_payments,
)
from txguard.functions.times import DAY, to_micros
from txguard.plans.features import (
    engineer_features_with_given_velocity,
    update_velocity_table,
    with_row_features,
    with_velocity,
)
from txguard.plans.rules import Rule, backtest, with_rule_hits
from txguard.schemas import DERIVED_FEATURES, VELOCITY_FEATURES
from txguard.storage.tables import VersionedTable

ROW_CASES = [
    ({}, {}),
    (
        {"amount": math.e - 1, "fee": -2.0},
        {"log_amount": 1, "fee_ratio": -2 / (math.e - 1)},
    ),
    ({"amount": 0.0, "fee": math.e - 1}, {"log_fee": 1}),
    ({"amount": math.inf, "latitude": math.nan, "longitude": 1.0}, {}),
    (
        {"latitude": 0.0, "device_id": "", "ip_address": ""},
        {"has_geo": 1, "has_device": 1, "has_ip": 1},
    ),
    (
        {"source_bic": "", "source_country_code": "XQ", "destination_country_code": ""},
        {},
    ),
    ({"source_bic": "UNKNOWN", "source_country_code": "XQ"}, {"cross_bank": 1}),
    (
        {"source_country_code": "XQ", "destination_country_code": "xq"},
        {"cross_country": 1},
    ),
]


def test_derived_features(spark):
    features_by_id = index_by_key(
        with_row_features(payments(spark, (payment for payment, _ in ROW_CASES))),
        "row_id",
    )
    for row_id, (_, expected_nonzero) in enumerate(ROW_CASES):
        derived = {name: features_by_id[row_id][name] for name in DERIVED_FEATURES}
        assert derived == pytest.approx(
            {**dict.fromkeys(DERIVED_FEATURES, 0), **expected_nonzero}
        )


def test_missing_columns_default_to_null_and_missing_velocity_to_zero(spark):
    (row,) = to_rows(
        engineer_features_with_given_velocity(
            spark.sql("SELECT 5 AS fee, '7' AS tx_count_1h, 'x' AS amt_sum_1h")
        )
    )
    assert (row["amount"], row["has_device"], row["channel"], row["n_given"]) == (
        None,
        0,
        "UNKNOWN",
        1,
    )
    assert {name: row[name] for name in VELOCITY_FEATURES} == {
        **dict.fromkeys(VELOCITY_FEATURES, 0),
        "tx_count_1h": 7,
    }


def test_distinct_counts_round_coordinates_half_even_and_include_missing_values(spark):
    coordinates = [
        (0.125, None),
        (0.12, math.nan),
        (-0.001, 1.0),
        (0.001, 1.0),
        (None, None),
        (9.0, 9.0),
    ]
    rows = [
        {
            "event_ts": timestamp_at(0),
            "source_account": "-1" if n % 2 else None,
            "device_id": "" if n % 2 else None,
        }
        | {"latitude": latitude, "longitude": longitude}
        for n, (latitude, longitude) in enumerate(coordinates)
    ]
    last_row = index_by_key(with_velocity(payments(spark, rows)), "row_id")[5]
    assert (
        last_row["tx_count_5min"],
        last_row["distinct_device_5min"],
        last_row["distinct_location_5min"],
    ) == (5, 1, 3)


def test_sum_equal_to_limit_triggers_rule_after_huge_amount_leaves_window(spark):
    amounts = {-200_000: 1e30, 0: 99_999_999.75, 1: 0.25, 2: 1e12}
    rows = [
        {"event_ts": timestamp_at(seconds), "amount": amount}
        for seconds, amount in amounts.items()
    ]
    labelled_by_id = index_by_key(
        with_rule_hits(with_velocity(payments(spark, rows))), "row_id"
    )
    assert [labelled_by_id[row_id]["rule_hit"] for row_id in range(4)] == [0, 0, 0, 1]
    assert [name for name, value in labelled_by_id[3].items() if value is True] == [
        "hit_amt_sum_5min"
    ]


def test_invalid_rule_raises_in_labelling_and_has_no_backtest_hits(spark):
    velocity_df = with_velocity(
        payments(spark, [{"event_ts": timestamp_at(seconds)} for seconds in range(4)])
    )
    with pytest.raises(ValueError, match="not valid"):
        with_rule_hits(velocity_df, [Rule("amount", ">=", 1)])

    limits = [(">=", 1.0), (">", 2.0), (">=", math.nan), ("<", 9.0)]
    candidate_rules = [
        dict(
            rule_id=rule_id,
            rule_set="s",
            feature="tx_count_1h",
            comparison=comparison,
            limit_value=limit,
        )
        for rule_id, (comparison, limit) in enumerate(limits)
    ]
    results_by_rule = index_by_key(
        backtest(velocity_df, create_df(spark, candidate_rules, "rule_limits")),
        "rule_id",
    )
    metrics = [
        [
            results_by_rule[n][name]
            for name in ("is_valid", "n_hits", "n_sole_hits", "n_set_hits")
        ]
        for n in range(4)
    ]
    assert metrics == [
        [True, 3, 2, 3],
        [True, 1, 0, 3],
        [False, 0, 0, 3],
        [False, 0, 0, 3],
    ]


def test_incremental_velocity_updates_match_full_recompute(spark, tmp_path):
    payments_df = payments(spark, generate_payments(300))
    table = VersionedTable(spark, tmp_path)
    update_velocity_table(table, payments_df.filter("row_id >= 20"))
    changes_df = update_velocity_table(table, payments_df.filter("row_id < 20"))
    assert {row.merge_action for row in changes_df.collect()} == {"inserted", "updated"}
    assert update_velocity_table(table, payments_df.filter("row_id < 20")).isEmpty()
    assert_same_rows(
        table.read().select("row_id", *VELOCITY_FEATURES),
        with_velocity(payments_df, keep=["row_id"]),
    )


def test_incremental_update_reads_only_affected_partitions(spark, tmp_path):
    payments_df = payments(
        spark,
        (
            {"event_ts": timestamp_at(86_400 * day), "amount": 1.0}
            for day in [*range(30), 20]
        ),
    )
    table = VersionedTable(spark, tmp_path)
    update_velocity_table(table, payments_df.filter("row_id BETWEEN 1 AND 29"))
    update_velocity_table(table, payments_df.filter("row_id = 0"))
    affected_partitions = {
        f"event_day={to_micros(timestamp_at(86_400 * day)) // DAY}"
        for day in (19, 20, 21)
    }
    for file in tmp_path.glob("segment-*/event_day=*/*.parquet"):
        if file.parent.name not in affected_partitions:
            file.write_text("made unreadable on purpose")
    changes_df = update_velocity_table(table, payments_df.filter("row_id = 30")).select(
        "row_id", "merge_action", "amt_sum_1d"
    )
    assert sorted(changes_df.collect()) == [(21, "updated", 2), (30, "inserted", 2)]
