"""Test reports on small synthetic datasets against hand-computed results, including ties, nulls and empty groups."""

import csv
import math
from dataclasses import dataclass, replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    timestamp_at,
    create_df,
    index_by_key,
    payments,
    requests,
    to_rows,
    generate_payments,
)
from txguard.models.bands import Bands
from txguard.models.scaler import ScaleParams, Scaler
from txguard.models.stores import ModelStore
from txguard.plans import audit, cases, evaluation, lookup, monitoring, quality
from txguard.plans.features import engineer_features, with_velocity
from txguard.plans.history import ScoredHistory, score_given_velocity
from txguard.schemas import VELOCITY_FEATURES
from txguard.sources.requests import load_requests

TODAY = timestamp_at(0).date()
TOMORROW = timestamp_at(86_400).date()


@dataclass
class StubIsolationForest:
    """Isolation forest stub that reads its normalised score (0 to 1) from the column named by ``version``."""

    version: str

    def with_raw_score(self, features, name: str = "raw_score"):
        return features.withColumn(name, -F.col(self.version))


def stub_predictor(expression: str) -> SimpleNamespace:
    return SimpleNamespace(prediction=lambda: F.expr(expression))


def table(spark, schema: str, *rows: tuple):
    column_names = [column.split()[0] for column in schema.split(", ")]
    return create_df(spark, (dict(zip(column_names, row)) for row in rows), schema)


def assert_rows(actual_df, expected: list[tuple]) -> None:
    actual = sorted(
        (tuple(row.values()) for row in to_rows(actual_df)),
        key=lambda row: str(row[:3]),
    )
    assert actual == [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in expected
    ]


@pytest.fixture(scope="module")
def ladder(spark):
    """Return scores 0, 0.1, ... 1, ascending in ``up`` and descending in ``down``.

    The first and last rows violate a velocity rule.
    The 90th percentile is 0.9 and the 98th 0.98, so one row is MEDIUM and one HIGH.
    """
    velocity = {
        **dict.fromkeys(VELOCITY_FEATURES, "0"),
        "tx_count_5min": "if(id IN (0, 10), 3, 2)",
    }
    score_exprs = "id AS row_id", "id / 10 AS up", "(10 - id) / 10 AS down"
    return spark.range(11).selectExpr(
        *score_exprs, *(f"{value} AS {name}" for name, value in velocity.items())
    )


def test_surrogate_fidelity(ladder):
    pairs = [
        (StubIsolationForest("up"), stub_predictor("up / 2")),
        (StubIsolationForest("down"), stub_predictor("0.5D")),
    ]
    assert_rows(
        evaluation.measure_fidelity(ladder, pairs),
        [("down", 11, 3 / 11, 0.5, 0.0, None), ("up", 11, 0.25, 0.5, -0.25, 1.0)],
    )


def test_surrogate_band_agreement(ladder):
    surrogate = stub_predictor("if(row_id = 0, 1D, least(up, 0.95D))")
    assert_rows(
        evaluation.compare_surrogate_bands(
            ladder, StubIsolationForest("up"), surrogate
        ),
        [
            ("HIGH", "MEDIUM", 1, 1, 1.0),
            ("LOW", "HIGH", 1, 1, 1 / 9),
            ("LOW", "LOW", 8, 0, 8 / 9),
            ("MEDIUM", "MEDIUM", 1, 0, 1.0),
        ],
    )


def test_model_version_comparison(ladder):
    assert_rows(
        evaluation.compare_versions(
            ladder, StubIsolationForest("up"), StubIsolationForest("down")
        ),
        [
            ("HIGH", "LOW", 1, 1, 1.0, 0.0),
            ("LOW", "HIGH", 1, 1, 0.0, 1.0),
            ("LOW", "LOW", 7, 0, 0.5, 0.5),
            ("LOW", "MEDIUM", 1, 0, 0.1, 0.9),
            ("MEDIUM", "LOW", 1, 0, 0.9, 0.1),
        ],
    )


def test_rule_band_overlap(ladder):
    overlap_df = evaluation.measure_rule_overlap(ladder, StubIsolationForest("up"))
    assert_rows(
        overlap_df.filter("rule_name RLIKE '_rule|tx_count'"),
        [
            ("any_rule", 1, 0, 1, 0.5, 0.5),
            ("no_rule", 8, 1, 0, 1 / 9, 0.5),
            ("tx_count_1h", 0, 0, 0, None, None),
            ("tx_count_5min", 1, 0, 1, 0.5, 0.5),
        ],
    )


def test_band_distribution(spark):
    scored_df = table(
        spark,
        "received_at timestamp, channel string, band string, amount double",
        (timestamp_at(0), None, "LOW", 1.0),
        (timestamp_at(5), "", "LOW", 2.5),
        (timestamp_at(86_399.999999), "UNKNOWN", "HIGH", None),
        (timestamp_at(86_400), "APP", "LOW", -4.0),
    )
    assert_rows(
        monitoring.count_daily_bands(scored_df),
        [
            (TODAY, "UNKNOWN", "HIGH", 1, 0.0, 1 / 3),
            (TODAY, "UNKNOWN", "LOW", 2, 3.5, 2 / 3),
            (TOMORROW, "APP", "LOW", 1, -4.0, 1.0),
        ],
    )
    assert monitoring.count_daily_bands(scored_df.limit(0)).isEmpty()


def test_recalibrate_bands_from_logged_scores(spark):
    rows = [
        ("a", "HIGH", None),
        ("a", None, 0.5),
        ("a", "LOW", 1.0),
        *[("tied", "LOW", 0.3)] * 2,
        (None, "LOW", 9.0),
    ]
    assert_rows(
        monitoring.recalibrate_bands(
            table(spark, "model_id string, band string, outlier_score double", *rows)
        ),
        [
            ("a", "HIGH", "LOW", 1, 0.9, 0.98),
            ("a", "LOW", "HIGH", 1, 0.9, 0.98),
            ("a", "UNKNOWN", "LOW", 1, 0.9, 0.98),
            ("tied", "LOW", "HIGH", 2, 0.3, 0.3),
        ],
    )


def test_account_review_queue(spark):
    banded_df = table(
        spark,
        "row_id bigint, source_account string, band string, outlier_score double, amount double",
        (7, "twice", "HIGH", 0.8, 1.0),
        (6, "twice", "HIGH", 0.8, None),
        (1, "twice", "LOW", 0.1, 100.0),
        (4, "later tie", "MEDIUM", 0.7, 1.0),
        (3, "earlier tie", "MEDIUM", 0.7, None),
        (9, "once", "HIGH", 1.0, 2.0),
        *((0, account, "HIGH", 1.0, 1.0) for account in (None, "", "-1")),
    ).withColumns(
        {"is_anomaly": F.expr("band <> 'LOW'"), "indexed_at": F.lit(timestamp_at(0))}
    )
    assert_rows(
        cases.build_review_queue(banded_df, accounts_per_day=3),
        [
            (TODAY, 1, "twice", 2, 0, 0.8, 6, 1.0),
            (TODAY, 2, "once", 1, 0, 1.0, 9, 2.0),
            (TODAY, 3, "earlier tie", 0, 1, 0.7, 3, 0.0),
        ],
    )


def test_transfer_quality_report(spark):
    rows = [
        {"amount": math.nan, "channel": ""},
        {"amount": -math.inf, "channel": " "},
        {"amount": 0.0},
    ]
    report_df = quality.profile_daily_field_quality(
        payments(spark, [*rows, {}, {"event_ts": timestamp_at(86_400)}])
    )
    assert report_df.count() == 2 * 24
    assert_rows(
        report_df.filter(
            "column_name = 'event_ts' OR column_name IN ('amount', 'channel') AND n_rows > 1"
        ),
        [
            (TODAY, "amount", 4, 1, 0, 2, 0.25),
            (TODAY, "channel", 4, 2, 1, 0, 0.25),
            (TODAY, "event_ts", 4, 4, 0, 0, 0.0),
            (TOMORROW, "event_ts", 1, 0, 0, 0, 1.0),
        ],
    )


def test_duplicate_transfers(spark):
    transfers = [
        ("a", 5.0),
        ("a", 5.0),
        ("a", 7.0),
        ("b", None),
        ("b", math.nan),
        ("c", 1.0),
    ]
    transfers += [("", 1.0), (None, 1.0)] * 2
    rows = (
        {"transfer_id": key, "amount": amount, "indexed_at": timestamp_at(-i)}
        for i, (key, amount) in enumerate(transfers)
    )
    duplicates_df = quality.find_duplicate_payments(payments(spark, rows))
    assert_rows(
        duplicates_df,
        [("a", 3, 2, 0, 12.0, timestamp_at(0)), ("b", 2, 1, 3, 0.0, timestamp_at(-3))],
    )


def test_unseen_categories(spark):
    rows = [
        {
            "channel": "NEW",
            "source_account": ["a", "b", None][i % 3],
            "indexed_at": timestamp_at(9 - i),
        }
        for i in range(10)
    ]
    known_df = table(
        spark,
        "feature string, category string",
        ("channel", "APP"),
        ("device_id", "NEW"),
    )
    unseen_df = monitoring.find_unseen_categories(
        payments(spark, [*rows, {"channel": "APP"}, {"channel": ""}]), known_df
    )
    assert_rows(
        unseen_df.filter("feature = 'channel'"),
        [
            ("channel", "NEW", 10, 2, timestamp_at(0), True),
            ("channel", "UNKNOWN", 1, 0, timestamp_at(0), False),
        ],
    )


def test_feature_drift(spark):
    rows = [
        *({"amount": amount} for amount in (1.0, 3.0, 3.0, 11.0, None)),
        {"indexed_at": timestamp_at(86_400)},
    ]
    assert_rows(
        monitoring.measure_daily_drift(
            payments(spark, rows), Scaler((ScaleParams("amount", 0.0, 2.0, 5.0),))
        ),
        [
            (TODAY, "amount", 4, 3.0, 0.2, 0.5),
            (TOMORROW, "amount", 0, None, None, None),
        ],
    )


def test_snapshot_staleness(spark):
    payments_df = payments(
        spark,
        (
            {"source_account": key, "event_ts": timestamp_at(-7200), "amount": 5.0}
            for key in "abc"
        ),
    )
    lookup_rows = [("a", 5.004, 0.0), ("b", 5.01, None), ("d", 1.0, 0.0)]
    lookup_df = table(
        spark,
        "source_account string, amt_sum_1d double, amt_sum_1h double",
        *lookup_rows,
    )
    lookup_df = lookup_df.withColumns(
        {name: F.lit(0) for name in VELOCITY_FEATURES if name not in lookup_df.columns}
    )
    assert_rows(
        lookup.audit_staleness(
            lookup_df.withColumn("refreshed_at", F.lit(timestamp_at(-1.5))),
            payments_df,
            timestamp_at(0),
        ),
        [
            ("a", "current", 0, 1, 5.004, 5.0),
            ("b", "stale", 2, 1, 5.01, 5.0),
            ("c", "missing", None, None, None, 5.0),
            ("d", "expired", None, 1, 1.0, None),
        ],
    )


def test_train_serve_skew(spark):
    """The first two payments miss the lookup. For the rest, the hourly sum is 3 in serving but 3 and 7 in training."""
    events = [(0, 1.0), (0, 2.0), (60, 4.0), (61, 8.0)]
    rows = [
        {"source_account": "a", "event_ts": timestamp_at(seconds), "amount": amount}
        for seconds, amount in events
    ]
    skew_df = lookup.measure_train_serve_skew(
        payments(spark, [*rows, {"event_ts": timestamp_at(0)}, {"source_account": "a"}])
    )
    assert_rows(
        skew_df.filter("feature IN ('amt_sum_1h', 'distinct_ip_5min')"),
        [
            ("amt_sum_1h", 2, 2, 1, 5.0, 3.0, 2.0),
            ("distinct_ip_5min", 2, 2, 2, 1.0, 0.0, 1.0),
        ],
    )


def test_stale_lookup_impact(spark, serving_model):
    model = replace(
        serving_model,
        surrogate=stub_predictor("coalesce(amt_sum_1d, 0) / 10"),
        bands=Bands(0.5, 0.9),
    )
    snapshot_df = create_df(
        spark, [{"source_account": "old", "amt_sum_1d": {"s": 9.0}}], "stored_snapshot"
    )
    payments_df = payments(
        spark, [{"source_account": "new", "event_ts": timestamp_at(-1), "amount": 5.0}]
    )
    documents = [
        {"sourceAccount": "old", "amount": 2},
        {"sourceAccount": "new"},
        {"amount": 1},
        {"amount": 3},
    ]
    assert_rows(
        monitoring.measure_lookup_staleness_impact(
            load_requests(requests(spark, [documents])).rows,
            snapshot_df,
            payments_df,
            model,
        ),
        [
            ("HIGH", "LOW", 1, 2.0, -0.9),
            ("LOW", "LOW", 2, 4.0, 0.0),
            ("LOW", "MEDIUM", 1, 0.0, 0.5),
        ],
    )


def test_reconcile_scored_payments(spark):
    transfers = [("close", 9.0), ("close", 1.0), ("blank", math.nan), ("lost", None)]
    transfers += [("zeros", 1.0), ("only", 1.0), ("", 1.0)]
    scored_df = table(
        spark,
        "transfer_id string, request_id bigint, doc_no int, amount double, source_account string, band string",
        ("close", 2, 0, 1.004, None, "LOW"),
        ("close", 1, 5, 9.0, None, "HIGH"),
        ("blank", 3, 0, None, None, "LOW"),
        ("lost", 4, 0, 0.0, None, "LOW"),
        ("zeros", 5, 0, 1.0, "007", "LOW"),
        ("unknown", 6, 0, 2.0, None, "HIGH"),
    ).withColumns(
        {
            "received_at": F.lit(timestamp_at(0)),
            "destination_account": F.expr("string(NULL)"),
        }
    )
    assert_rows(
        audit.reconcile(
            payments(
                spark,
                ({"transfer_id": key, "amount": amount} for key, amount in transfers),
            ),
            scored_df,
        ),
        [
            ("blank", "agrees", 1, 1, None, None, "LOW"),
            ("close", "agrees", 2, 2, 1.0, 1.004, "LOW"),
            ("lost", "differs", 1, 1, None, 0.0, "LOW"),
            ("only", "unscored", 1, 0, 1.0, None, None),
            ("unknown", "not_indexed", 0, 1, None, 2.0, "HIGH"),
            ("zeros", "differs", 1, 1, 1.0, 1.0, "LOW"),
        ],
    )


def test_export_round_trip_preserves_values(spark, stored_models, tmp_path):
    texts = [
        " 007 ",
        'a,"b"',
        '"',
        '""',
        "c\r\nd\re\nf",
        "x\r",
        "\\",
        '\\"',
        "#é́",
        "null",
        "y" * 5000,
        "",
    ]
    rows = [
        {"device_id": text, "amount": 0.1 + 0.2, "event_ts": timestamp_at(i + 1e-6)}
        for i, text in enumerate(texts)
    ]
    store = ModelStore(spark, tmp_path)
    scored_export, features_export = audit.export_run(
        payments(spark, rows), stored_models.anomaly_model("v3"), store
    )
    actual_rows = to_rows(
        scored_export.read().orderBy("row_id").select("device_id", "amount", "event_ts")
    )
    assert actual_rows == [
        {**row, "device_id": row["device_id"] or None} for row in rows
    ]

    records = []
    for path in Path(features_export.paths()[0]).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    assert sorted(record["device_id"] for record in records) == sorted(
        text or "UNKNOWN" for text in texts
    )
    assert features_export.paths()[0].startswith(store.outputs("v3", "export").path)


def test_scoring_with_precomputed_velocity_matches_scored_history(spark, stored_models):
    payments_df = payments(spark, generate_payments(200))
    model = stored_models.anomaly_model("v3")
    history = ScoredHistory.of(engineer_features(payments_df), model)
    velocity_df = with_velocity(payments_df).withColumn(
        "amt_sum_2min", F.expr("nullif(amt_sum_2min, 0)")
    )
    scored_df = score_given_velocity(velocity_df, model, history.metadata())
    assert index_by_key(
        scored_df.select(*history.banded().columns), "row_id"
    ) == index_by_key(history.banded(), "row_id")
    assert {row.n_given for row in scored_df.collect()} == {8, 9}
