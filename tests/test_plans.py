"""Tests for the physical plan properties that keep the jobs efficient on a cluster."""

import re

from tests.support import explain_plan, settings
from txguard.plans import lookup
from txguard.plans.features import VELOCITY_INPUTS, with_velocity
from txguard.plans.lookup import build_snapshot, enrich
from txguard.plans.serving import score_documents
from txguard.queries import cases, features, preprocessing, snapshots
from txguard.queries.dates import AS_OF
from txguard.schemas import TABLE_SCHEMAS, VELOCITY_FEATURES
from txguard.sources.catalog import conform_to_schema, read_table
from txguard.storage.scratch import materialize


def get_scanned_columns(df) -> set[str]:
    return set(
        re.findall(
            r"(\w+):",
            " ".join(re.findall(r"ReadSchema: (.*)", explain_plan(df, "formatted"))),
        )
    )


def documents(spark, n_rows: int):
    """Generate skewed documents in which every third row has the same account."""
    null_features = (f"double(NULL) AS {name}" for name in VELOCITY_FEATURES)
    return spark.range(n_rows).selectExpr(
        "sha1(string(id)) AS id",
        "string(if(id % 3 = 0, 0, id)) AS source_account",
        *null_features,
    )


def test_velocity_scans_only_required_columns(spark, data_dir):
    assert get_scanned_columns(features.velocity_features(spark, data_dir)) == set(
        VELOCITY_INPUTS
    )
    with settings(
        spark,
        {"spark.txguard.minHotKeyRows": "1", "spark.sql.shuffle.partitions": "32"},
    ):
        hot_key_df = features.velocity_features(spark, data_dir)
    assert (
        "Union" in explain_plan(hot_key_df)
        and explain_plan(hot_key_df, "formatted").count("transfers.parquet") == 1
    )
    assert {
        name
        for name in get_scanned_columns(hot_key_df)
        if name in TABLE_SCHEMAS["transfers"].split()
    } == set(VELOCITY_INPUTS)


def test_rare_extreme_amounts_do_not_add_term_columns(spark):
    def count_terms(amount_expr: str) -> int:
        df = spark.range(5000).selectExpr(
            "id AS row_id",
            "timestamp_seconds(id) AS event_ts",
            f"{amount_expr} AS amount",
        )
        return len(
            set(
                re.findall(
                    r"_term\d+", explain_plan(with_velocity(conform_to_schema(df)))
                )
            )
        )

    # Expect two integer terms for a typical amount and one for the row count.
    assert (
        count_terms("if(id < 30, pow(10, 20 * id - 290), 1e9 + id)")
        == count_terms("1e9 + id")
        == 3
    )


def test_only_changed_accounts_are_aggregated(spark, data_dir, monkeypatch):
    def spy_materialize(df, label):
        plans.append(explain_plan(df))
        return materialize(df, label)

    plans = []
    monkeypatch.setattr(lookup, "materialize", spy_materialize)
    snapshots.snapshot_upsert_changed(spark, data_dir)
    assert plans[0].index("partial_sum") < plans[0].index("LeftSemi")


def test_feature_matrix_uses_one_shuffle_and_no_python_udfs(spark, data_dir):
    plan = explain_plan(preprocessing.feature_matrix(spark, data_dir))
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Join", plan)


def test_snapshot_pushes_time_filters_down_to_scan(spark, data_dir):
    pushed_filters = re.findall(
        r"PushedFilters: (.*)",
        explain_plan(
            build_snapshot(read_table(spark, data_dir, "transfers"), AS_OF), "formatted"
        ),
    )
    assert len(pushed_filters) == 2 and all(
        "GreaterThanOrEqual(event_ts" in filters for filters in pushed_filters
    )


def test_scoring_avoids_shuffle_and_evaluates_forest_once(spark, serving_model):
    plan = explain_plan(
        score_documents(conform_to_schema(documents(spark, 10)), serving_model)
    )
    assert "Exchange" not in plan and plan.count("evaluate(") == 1


def test_review_queue_applies_limit_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        explain_plan(cases.account_review_queue(spark, small_dir)),
    )


def test_enrich_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark):
    feature_exprs = (f"1D AS {name}" for name in VELOCITY_FEATURES)
    lookup_df = materialize(
        spark.range(1000).selectExpr(
            "string(id) AS source_account", "now() AS as_of", *feature_exprs
        ),
        "lookup",
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        enriched_df = enrich(documents(spark, 30_000), lookup_df)
        assert enriched_df.toArrow().num_rows == 30_000
        assert "skew=true" in explain_plan(enriched_df)
