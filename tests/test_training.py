"""Tests for thresholds, calibration and the training-to-release pipeline."""

import json
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    timestamp_at,
    create_df,
    index_by_key,
    payments,
    requests,
    to_rows,
    generate_payments,
)
from txguard.models.bands import ScoreRange
from txguard.models.distillation import SurrogateSettings
from txguard.models.isolation import IsolationSettings
from txguard.models.stores import ModelNotFoundError, ModelStore
from txguard.plans import deployment as releasing
from txguard.plans.deployment import Deployment, retrain
from txguard.plans.evaluation import score_holdout
from txguard.plans.features import engineer_features
from txguard.plans.history import ScoredHistory
from txguard.plans.training import rescore, train
from txguard.queries.training import train_from_csv_extracts

FOREST = IsolationSettings(n_trees=40)
SURROGATE = SurrogateSettings(n_trees=4, max_depth=3)
INJECTED_OUTLIER = {
    "row_id": -1,
    "event_ts": timestamp_at(400),
    "source_account": "busy",
    "amount": 9e14,
    "fee": 9e9,
    "latitude": 80.0,
    "longitude": -170.0,
    "source_bic": "ABROAD",
    "source_country_code": "XA",
    "destination_country_code": "XB",
    "charge_type": "ODD",
}


def history(spark, scores: list[float], rule_hits: list[int]) -> ScoredHistory:
    rows = [
        {"row_id": n, "raw_score": -score, "rule_hit": hit}
        for n, (score, hit) in enumerate(zip(scores, rule_hits))
    ]
    return ScoredHistory(
        create_df(spark, rows, "row_id bigint, raw_score double, rule_hit int"), "test"
    )


def test_calibration_picks_lower_threshold_on_f1_tie(spark):
    calibration = (
        history(spark, [1, 0.75, 0.5, 0.5, 0], [1, 0, 0, 1, 0]).calibration().first()
    )
    assert tuple(calibration) == pytest.approx(
        (0.5, "f1_max_vs_rules", 2 / 3, 0.5, 1, 2)
    )


def test_calibration_falls_back_to_p95_without_rule_hits(spark):
    metadata = history(spark, [0, 0.5, 1], [0, 0, 0]).metadata()
    assert (metadata["calibration_method"], metadata["f1"]) == ("fallback_p95", None)
    assert [
        metadata[name]
        for name in ("threshold_medium", "calibrated_threshold", "threshold_high")
    ] == [0.9, 0.95, 0.98]
    assert (metadata["n_outliers_med"], metadata["n_outliers_high"]) == (1, 1)


def test_identical_scores_normalise_to_zero_in_high_band(spark):
    assert {
        (row.outlier_score, row.band)
        for row in history(spark, [0.4] * 3, [0, 1, 0]).banded().collect()
    } == {(0, "HIGH")}


def test_estimated_thresholds_count_tied_scores_exactly(spark):
    thresholds_df = history(
        spark, [0] * 80 + [0.5] * 17 + [1] * 3, [0] * 100
    ).estimated_thresholds()
    assert thresholds_df.collect() == [
        (90, 0.5, 100, 20),
        (95, 0.5, 100, 20),
        (98, 1, 100, 3),
    ]


def test_holdout_payments_do_not_leak_into_training(spark):
    cutoff = timestamp_at(2 * 86_400)
    rows = generate_payments(300)
    holdout_ids = {
        row["row_id"] for row in rows if row["event_ts"] and row["event_ts"] >= cutoff
    }
    holdout_outlier = {**INJECTED_OUTLIER, "event_ts": cutoff, "source_account": "new"}
    baseline_scores, scores_with_outlier = (
        index_by_key(
            score_holdout(
                engineer_features(payments(spark, dataset), ["event_ts"]),
                cutoff,
                FOREST,
            ),
            "row_id",
        )
        for dataset in (rows, [holdout_outlier, *rows])
    )
    assert (
        0 <= scores_with_outlier.pop(INJECTED_OUTLIER["row_id"])["outlier_score"] <= 1
    )
    assert (
        baseline_scores == scores_with_outlier and baseline_scores.keys() == holdout_ids
    )


def test_scores_outside_fitted_range_are_clipped(spark):
    raw_scores_df = create_df(
        spark,
        ({"raw_score": score} for score in (-0.9, -0.5, -0.1)),
        "raw_score double",
    )
    assert [
        row[0]
        for row in raw_scores_df.selectExpr(
            ScoreRange(-0.7, -0.4).normalised()
        ).collect()
    ] == [1, 0.333333333, 0]


@pytest.fixture(scope="module")
def paid(spark):
    return payments(spark, [*generate_payments(400), INJECTED_OUTLIER]).selectExpr(
        "*", "'kept' AS `own column`"
    )


@pytest.fixture(scope="module")
def released(spark, paid, tmp_path_factory) -> tuple[ModelStore, Deployment]:
    release_dir = tmp_path_factory.mktemp("release")
    store = ModelStore(spark, release_dir / "models")
    deployment = Deployment(spark, release_dir / "deployment")
    assert (
        retrain(
            paid, store, deployment, "first", timestamp_at(200_000), FOREST, SURROGATE
        ).model_id
        == "first"
    )
    return store, deployment


def test_training_saves_all_artifacts_under_model_version(spark, paid, released):
    output_dir = Path(released[0].outputs("first", "training"))
    metadata, top_outliers = (
        json.loads((output_dir / name).read_text())
        for name in ("metadata.json", "strangest.json")
    )
    scored_df = spark.read.parquet(str(output_dir / "scored"))

    assert scored_df.columns == [
        *paid.columns,
        "outlier_score",
        "rule_hit",
        "is_anomaly",
        "band",
    ]
    assert_same_rows(
        scored_df.select("row_id", "channel", "own column"),
        paid.select("row_id", "channel", "own column"),
    )
    assert (
        metadata["n_train"]
        == spark.read.parquet(str(output_dir / "features")).count()
        == 401
    )
    assert metadata["n_outliers_high"] == scored_df.filter("band = 'HIGH'").count()
    assert (
        len(metadata["rules"]) == 8
        and metadata["bands"][1]["from"] == metadata["threshold_medium"]
    )
    assert len(top_outliers) == 10 and (
        top_outliers[0]["row_id"],
        top_outliers[0]["outlier_score"],
    ) == (INJECTED_OUTLIER["row_id"], 1)
    assert released[1].releases()[-1]["threshold_high"] == metadata["threshold_high"]


def test_reloaded_model_reproduces_training_scores(spark, paid, released):
    store, _ = released
    expected_df = spark.read.parquet(
        (store.outputs("first", "training") / "scored").path
    )
    assert_same_rows(rescore(paid, store.anomaly_model("first"), store), expected_df, 0)


def test_failed_stage_leaves_release_and_other_versions_unchanged(
    spark, paid, released, monkeypatch
):
    store, deployment = released
    request_df = requests(spark, [[{"amount": 5}]])
    state_before = (
        to_rows(deployment.score(request_df).rows),
        deployment.releases(),
        store.outputs("first", "training").path,
    )
    monkeypatch.setattr(releasing, "distil_version", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        retrain(
            paid.repartition(3),
            store,
            deployment,
            "second",
            timestamp_at(0),
            FOREST,
            SURROGATE,
        )

    assert (
        to_rows(deployment.score(request_df).rows),
        deployment.releases(),
        store.outputs("first", "training").path,
    ) == state_before
    first_df, second_df = (
        spark.read.parquet((store.outputs(v, "training") / "scored").path)
        for v in ("first", "second")
    )
    assert index_by_key(first_df, "row_id") == index_by_key(second_df, "row_id")


def test_retraining_forest_invalidates_previous_surrogate(spark, tmp_path):
    store = ModelStore(spark, tmp_path)
    for stage in ("training", "distillation", "training"):
        store.complete("v", stage, store.begin("v", stage))
    with pytest.raises(ModelNotFoundError, match="no completed distillation"):
        store.outputs("v", "distillation")


def test_training_succeeds_on_single_empty_payment(spark, tmp_path):
    run = train(
        payments(spark, [{}]),
        ModelStore(spark, tmp_path),
        "tiny",
        IsolationSettings(n_trees=2),
    )
    assert [(row.outlier_score, row.band) for row in run.scored.collect()] == [
        (0, "HIGH")
    ]
    assert "num__amount" not in run.model.preprocessor.scaler.slot_names


def test_training_from_csv_matches_training_from_typed_payments(spark, tmp_path):
    # Synthetic CSV lines, deliberately including one unparseable amount and a truncated last line.
    amounts = ["n/a", *(str(7**power) for power in range(12))]
    csv_lines = [
        "amount,sourceAccount,@timestamp",
        *(f"{amount},007,{timestamp_at(0).isoformat()}" for amount in amounts),
        '1,"0',
    ]
    line_rows = (
        {"line_id": line_id, "file_name": "a", "line_text": text}
        for line_id, text in enumerate(csv_lines, -1)
    )
    create_df(spark, line_rows, "csv_lines").write.parquet(
        str(tmp_path / "csv_lines.parquet")
    )
    typed_rows = (
        {
            "amount": float(x) if x.isdigit() else None,
            "source_account": "007",
            "event_ts": timestamp_at(0),
        }
        for x in amounts
    )

    output_columns = ("outlier_score", "rule_hit", "band")
    expected_df = train(
        payments(spark, typed_rows), ModelStore(spark, tmp_path), "v"
    ).scored.select("row_id", *output_columns)
    assert_same_rows(
        train_from_csv_extracts(spark, str(tmp_path)).selectExpr(
            "line_id AS row_id", *output_columns
        ),
        expected_df,
    )
