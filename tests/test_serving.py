"""Test enrichment, scoring and reply generation on synthetic requests, and deployment setup."""

import json
import math
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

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
from txguard.models.bands import Bands
from txguard.models.serving import ServingModel
from txguard.models.stores import ModelNotFoundError
from txguard.plans.deployment import Deployment, set_up
from txguard.plans.features import with_velocity
from txguard.plans.lookup import enrich
from txguard.plans.serving import answer, encode_documents, score_batch, score_documents
from txguard.sources.requests import load_requests
from txguard.storage.tables import VersionedTable


@pytest.fixture(scope="module")
def snapshot(spark):
    values = {
        "amt_sum_2min": {"s": 0.0},
        "amt_sum_5min": {"s": math.nan},
        "amt_sum_1h": {"s": None},
        "tx_count_1h": {"c": 4},
    }
    return create_df(
        spark,
        [
            {"source_account": key, "refreshed_at": timestamp_at(0), **values}
            for key in ("007", "")
        ],
        "stored_snapshot",
    )


@pytest.fixture(scope="module")
def paid(spark):
    return payments(
        spark, [{"source_account": "007", "event_ts": timestamp_at(0), "amount": 8.0}]
    )


def test_enrich_falls_back_to_document_value_per_velocity_feature(spark, snapshot):
    fallback_values = dict.fromkeys(
        ("amt_sum_2min", "amt_sum_5min", "amt_sum_1h", "amt_sum_1d"), 9
    )
    documents = [
        {"sourceAccount": account, **fallback_values}
        for account in ("007", "", 7, None)
    ]
    enriched = index_by_key(
        enrich(load_requests(requests(spark, [documents])).rows, snapshot), "doc_no"
    )
    actual = [
        [
            enriched[doc_no][name]
            for name in ("matched", *fallback_values, "tx_count_1h")
        ]
        for doc_no in range(4)
    ]
    assert actual == [[True, 0, 9, 9, 9, 4]] * 2 + [[False, 9, 9, 9, 9, None]] * 2


def test_missing_numeric_features_are_imputed_with_zero_or_median(spark, serving_model):
    documents_df = load_requests(requests(spark, [[{}]])).rows
    (row,) = to_rows(encode_documents(documents_df, serving_model.preprocessor))
    scales = {
        scale.feature: scale for scale in serving_model.preprocessor.scaler.scales
    }
    unscaled = {
        name: x * scale.scale_value + scale.center_value
        for (name, scale), x in zip(scales.items(), row["scaled"])
    }
    assert row["amount"] is None and row["channel"] is None
    assert [unscaled[name] for name in ("amount", "fee", "has_geo")] == pytest.approx(
        [0, 0, 0], abs=1e-6
    )
    assert [unscaled[name] for name in ("latitude", "amt_sum_1d")] == [
        scales[name].median_value for name in ("latitude", "amt_sum_1d")
    ]


def test_replies_preserve_all_keys_and_isolate_invalid_documents(
    spark, snapshot, serving_model
):
    document = {
        "sourceAccount": "007",
        "ml": "mine",
        "amt_sum_2min": "x",
        "amt_sum_1d": "x",
        "note": ["}", None],
        "n": None,
    }
    bodies = [
        [document, "ping", {"_source": document}, {}],
        [],
        '{"docs": 5}',
        '{"docs": [',
        None,
    ]
    replies = index_by_key(
        answer(requests(spark, bodies), snapshot, serving_model), "request_id"
    )

    unwrapped, error, wrapped, empty = json.loads(replies[0]["reply"])["docs"]
    assert (
        unwrapped
        == wrapped
        == {**document, "amt_sum_2min": 0, "tx_count_1h": 4, "ml": unwrapped["ml"]}
    )
    assert list(unwrapped["ml"]) == ["outlier_score", "is_anomaly", "band", "model_id"]
    assert (list(error), list(empty)) == (["error"], ["ml"])
    assert replies[0]["bands"] == [
        unwrapped["ml"]["band"],
        "ERROR",
        unwrapped["ml"]["band"],
        empty["ml"]["band"],
    ]
    for error_reply in (replies[request_id] for request_id in range(1, 5)):
        assert (
            error_reply["http_status"],
            error_reply["n_docs"],
            error_reply["bands"],
        ) == (400, 0, [])
        assert "error" in json.loads(error_reply["reply"])


def test_reply_preserves_numeric_literals(spark, snapshot, serving_model):
    json_fields = '"amount":1e999,"channel":1.50,"note":{"z":[1e-999],"a":1}'
    reply = (
        answer(
            requests(spark, [f'{{"docs": [{{{json_fields}}}]}}']),
            snapshot,
            serving_model,
        )
        .first()
        .reply
    )
    assert (
        reply.startswith(f'{{"docs":[{{{json_fields},"ml":')
        and len(json.loads(reply)["docs"][0]) == 4
    )


def test_score_batch_quarantines_invalid_records(
    spark, snapshot, serving_model, tmp_path
):
    scored_df = score_batch(
        requests(spark, [[{}, 7], "not JSON"]), snapshot, serving_model, tmp_path
    )
    assert scored_df.count() == 1 and not {"log_amount", "scaled"} & set(
        scored_df.columns
    )
    assert {
        row.raw_text
        for row in VersionedTable(spark, tmp_path / "rejected").read().collect()
    } == {"7", "not JSON"}


def test_published_model_scores_match_original(spark, serving_model, tmp_path):
    Deployment(spark, tmp_path).publish_model(serving_model)
    documents_df = with_velocity(payments(spark, generate_payments(100)))
    reloaded_model = Deployment(spark, tmp_path).published_model("v3")
    assert_same_rows(
        score_documents(documents_df, reloaded_model),
        score_documents(documents_df, serving_model),
        0,
    )


def test_repeated_setup_keeps_one_release_and_resets_progress(
    spark, paid, serving_model, tmp_path
):
    deployment = Deployment(spark, tmp_path)
    with pytest.raises(ModelNotFoundError, match="not been published"):
        set_up(deployment, paid, timestamp_at(10), "v3")
    assert not deployment.lookup.exists()

    first_result = set_up(deployment, paid, timestamp_at(10), "v3", serving_model)
    initial_progress_path = deployment.progress_folder().path
    second_result = set_up(deployment, paid, timestamp_at(10), "v3")
    assert (
        first_result[:3]
        == second_result[:3]
        == Deployment(spark, tmp_path).smoke_test()[:3]
    )
    assert (
        len(deployment.releases()) == 1
        and deployment.progress_folder().path != initial_progress_path
    )
    assert (
        deployment.score(requests(spark, [[{"sourceAccount": "007"}]]))
        .rows.first()
        .amt_sum_1d
        == 8
    )


def test_setup_warns_on_publish_failure_and_raises_on_snapshot_failure(
    spark, paid, serving_model, tmp_path, monkeypatch, caplog
):
    deployment = Deployment(spark, tmp_path)
    deployment.publish_model(serving_model)
    monkeypatch.setattr(ServingModel, "save", lambda *_: 1 / 0)
    set_up(
        deployment,
        paid,
        timestamp_at(10),
        "v3",
        replace(serving_model, bands=Bands(0.1, 0.2)),
    )
    assert "could not be published" in caplog.text
    assert Bands.from_record(deployment.releases()[-1]) == serving_model.bands

    failing_df = paid.repartition(2).selectExpr(
        "* EXCEPT (amount)", "double(raise_error('unreadable')) AS amount"
    )
    with pytest.raises(PySparkException):
        set_up(deployment, failing_df, timestamp_at(20), "v3")
    assert deployment.lookup.notes()["as_of"] == timestamp_at(10).isoformat()
