"""Test each named query on the sample tables against its reference SQL or, if it has none, its invariants."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
import pytest

from tests.support import assert_same_rows, index_by_key, rank_correlation
from txguard.models.serving import OUTCOME_COLUMNS
from txguard.plans.rules import BANK_RULES
from txguard.queries.catalog import (
    build_reference_sql,
    discover_queries,
    discover_sql_files,
)
from txguard.schemas import VELOCITY_FEATURES

DEFINED_IN_SQL = [name for name in discover_queries() if name in discover_sql_files()]


@pytest.fixture(scope="module")
def expected(definitions, data_dir):
    return definitions(data_dir)


def query_name(item: pytest.Item) -> str:
    """Derive the query name from the test's name or parameter ID."""
    return (
        item.name.removeprefix("test_")
        .removeprefix("query_equals_its_sql[")
        .removesuffix("]")
    )


@pytest.fixture(scope="module")
def running_queries(request, spark, data_dir):
    """Run the selected tests' queries concurrently, since one query on small tables leaves most cores idle."""
    queries = discover_queries()
    selected = [
        query_name(item)
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name: str) -> pa.Table:
        return queries[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_query, name)
        for name in reversed(selected)
        if name in queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, running_queries) -> pa.Table:
    return running_queries[query_name(request.node)].result()


def assert_approx_quantile(estimate: float, values, quantile: float) -> None:
    """Assert that the estimate's relative rank is within 0.001 of the quantile, allowing for rounding."""
    sorted_values = sorted(values)
    last_index = len(values) - 1
    low = math.floor((quantile - 0.001) * last_index) - 1
    high = math.ceil((quantile + 0.001) * last_index) + 1
    assert (
        sorted_values[max(low, 0)] <= estimate <= sorted_values[min(high, last_index)]
    )


def assert_score_bands(rows, medium: float, high: float) -> None:
    for row in rows:
        assert 0 <= row["outlier_score"] <= 1
        assert (
            row["band"]
            == ["LOW", "MEDIUM", "HIGH"][
                sum(row["outlier_score"] >= threshold for threshold in (medium, high))
            ]
        )


def test_reference_sql_runs_as_single_statement(expected):
    assert_same_rows(
        expected.connection.sql(build_reference_sql("alert_episodes")).to_arrow_table(),
        expected["alert_episodes"],
    )


def test_fit_numeric_scaler_approx(result, expected):
    exact = index_by_key(expected["fit_numeric_scaler"], "feature")
    values_pdf = expected["numeric_values"].to_pandas()
    estimated = index_by_key(result, "feature")
    assert estimated.keys() == exact.keys()
    for feature, values in values_pdf.groupby("feature").measure:
        row = estimated[feature]
        assert (row["feature_no"], row["n_missing"]) == (
            exact[feature]["feature_no"],
            exact[feature]["n_missing"],
        )
        assert_approx_quantile(row["median_value"], values.dropna(), 0.5)
        for name, quantile in {
            "lower_quartile": 0.25,
            "center_value": 0.5,
            "upper_quartile": 0.75,
        }.items():
            assert_approx_quantile(
                row[name], values.fillna(row["median_value"]), quantile
            )
        assert row["scale_value"] == (
            row["upper_quartile"] - row["lower_quartile"] or 1
        )


def test_score_thresholds_approx(result, expected):
    scores = expected["isolation_scores"]["outlier_score"].to_numpy()
    estimated = index_by_key(result, "percentile_no")
    assert estimated.keys() == {90, 95, 98}
    for percentile, row in estimated.items():
        assert_approx_quantile(row["threshold"], scores, percentile / 100)
        assert (row["n_rows"], row["n_flagged"]) == (
            len(scores),
            (scores >= row["threshold"]).sum(),
        )


def test_snapshot_distinct_approx(result, expected):
    estimated = index_by_key(result, "source_account")
    exact = index_by_key(expected["exact_distinct_counts"], "source_account")
    assert estimated.keys() == exact.keys()
    for account, counts in exact.items():
        for name in counts.keys() - {"source_account"}:
            assert estimated[account][name] == pytest.approx(counts[name], rel=0.05)


def test_stream_reply_monitor(result, expected):
    """Compare against exact metrics, since the sketches have no approximation error at this data size."""
    assert_same_rows(result, expected["exact_reply_figures"])


def test_answer_requests(result, expected):
    check_replies(result, expected)


def test_stream_answer_requests(result, expected):
    check_replies(result, expected)
    arrival_times = expected.connection.sql(
        "SELECT DISTINCT request_id, received_at FROM score_requests"
    ).to_arrow_table()
    assert_same_rows(result.select(["request_id", "received_at"]), arrival_times)


def test_score_with_given_velocity(result, expected):
    scored, (metadata,) = (
        index_by_key(result, "request_id", "doc_no"),
        expected["run_metadata"].to_pylist(),
    )
    documents = index_by_key(expected["unwrap_requests"], "request_id", "doc_no")
    assert scored.keys() == documents.keys()
    assert_score_bands(
        scored.values(), metadata["threshold_medium"], metadata["threshold_high"]
    )
    for key, row in scored.items():
        normalized_score = (metadata["raw_max"] - row["raw_score"]) / (
            metadata["raw_max"] - metadata["raw_min"]
        )
        assert row["outlier_score"] == pytest.approx(
            min(max(normalized_score, 0), 1), abs=1e-9
        )
        assert row["n_given"] == sum(
            documents[key][name] is not None for name in VELOCITY_FEATURES
        )
        assert row["rule_hit"] == any(
            (documents[key][rule.feature] or 0) >= rule.limit_value
            for rule in BANK_RULES
        )


def check_replies(result, expected) -> None:
    scored = index_by_key(expected["score_request_batch"], "request_id", "doc_no")
    elements = index_by_key(expected["request_elements"], "request_id", "element_no")
    replies = index_by_key(result, "request_id")
    assert replies.keys() == {
        row[0]
        for row in expected.connection.sql(
            "SELECT request_id FROM score_requests"
        ).fetchall()
    }
    assert sum(row["n_docs"] for row in replies.values()) == len(elements)
    for request_id, row in replies.items():
        reply = json.loads(row["reply"])
        assert (row["http_status"], list(reply)) == (
            (200, ["docs"]) if (request_id, 0) in elements else (400, ["error"])
        )
        for doc_no, (entry, band) in enumerate(
            zip(reply.get("docs", []), row["bands"], strict=True)
        ):
            if (document := scored.get((request_id, doc_no))) is None:
                assert band == "ERROR" and list(entry) == ["error"]
                continue
            velocity = {
                name: document[name]
                for name in VELOCITY_FEATURES
                if document[name] is not None
            }
            outcome = pytest.approx({name: document[name] for name in OUTCOME_COLUMNS})
            assert entry == {
                **json.loads(elements[request_id, doc_no]["document"]),
                **velocity,
                "ml": outcome,
            }
            assert band == document["band"]


def test_fit_isolation_forest(result, expected):
    nodes = index_by_key(result, "tree_no", "node_no")
    assert {
        len(set(nodes[tree_no, 0]["sample_row_ids"])) for tree_no in range(200)
    } == {256}
    assert max(node["node_depth"] for node in nodes.values()) == 8
    assert {node["feature_name"] for node in nodes.values()} <= {
        None,
        *expected["feature_names"]["feature_name"].to_pylist(),
    }


def test_train_anomaly_model(result, expected):
    scored = index_by_key(result, "row_id")
    labels = index_by_key(expected["rule_hits"], "row_id")
    scores = [row["outlier_score"] for row in scored.values()]
    assert {key: row["rule_hit"] for key, row in scored.items()} == {
        key: row["rule_hit"] for key, row in labels.items()
    }
    assert (min(scores), max(scores)) == (0, 1)
    assert_score_bands(scored.values(), *np.percentile(scores, [90, 98]))
    assert (
        rank_correlation(scored, index_by_key(expected["isolation_scores"], "row_id"))
        >= 0.7
    )


def test_train_from_csv_extracts(result, expected):
    scored = index_by_key(result, "line_id")
    assert (
        scored.keys() == index_by_key(expected["load_transfers_csv"], "line_id").keys()
    )
    assert_score_bands(
        scored.values(),
        *np.percentile([row["outlier_score"] for row in scored.values()], [90, 98]),
    )


def test_train_surrogate_model(result, expected):
    fitted = result.sort_by("row_id")
    target = fitted["target"].to_numpy()
    prediction = fitted["prediction"].to_numpy()
    assert target == pytest.approx(
        expected["isolation_scores"].sort_by("row_id")["outlier_score"].to_numpy(),
        abs=2e-9,
    )
    assert 0 <= prediction.min() and prediction.max() <= 1
    assert np.abs(prediction - target).mean() <= 0.07
    assert np.corrcoef(prediction, target)[0, 1] >= 0.85


def test_holdout_scoring(result, expected):
    scored = index_by_key(result, "row_id")
    holdout_ids = expected.connection.sql(
        "SELECT row_id FROM transfers WHERE event_ts >= TIMESTAMPTZ '2025-03-13 00:00:00Z'"
    )
    assert scored.keys() == {row[0] for row in holdout_ids.fetchall()}
    (thresholds,) = {
        (row["threshold_medium"], row["threshold_high"]) for row in scored.values()
    }
    assert_score_bands(scored.values(), *thresholds)
    assert (
        rank_correlation(scored, index_by_key(expected["isolation_scores"], "row_id"))
        >= 0.7
    )


def test_retrain_and_release(result, expected):
    scored = index_by_key(result, "request_id", "doc_no")
    deployed = index_by_key(expected["deploy_scoring"], "request_id", "doc_no")
    assert {key: row["matched"] for key, row in scored.items()} == {
        key: row["matched"] for key, row in deployed.items()
    }
    (thresholds,) = {
        (row["threshold_medium"], row["threshold_high"]) for row in scored.values()
    }
    assert_score_bands(scored.values(), *thresholds)
    assert rank_correlation(scored, deployed) >= 0.65


def test_stream_scheduled_retraining(result, expected):
    scored = index_by_key(result, "request_id", "doc_no")
    live_scores = index_by_key(expected["stream_live_scoring"], "request_id", "doc_no")
    enrichment_cols = ["request_id", "doc_no", "matched", *VELOCITY_FEATURES]
    assert_same_rows(
        result.select(enrichment_cols),
        expected["enrich_point_in_time"].select(enrichment_cols),
    )
    for row in scored.values():
        is_after_second_release = row["received_at"] >= datetime(
            2025, 3, 11, 1, tzinfo=timezone.utc
        )
        assert row["model_id"] == (
            "20250311T0000" if is_after_second_release else "20250304T0000"
        )
    assert rank_correlation(scored, live_scores) >= 0.6
