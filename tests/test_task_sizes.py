"""Task count grows with table size while task size stays bounded. All payment data is synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import timestamp_at, create_df, payments, explain_plan, settings
from txguard.models.stores import ModelStore
from txguard.operators import components, hot_keys, percentiles, trailing
from txguard.plans import audit, lookup
from txguard.plans.features import (
    PAYEE_VELOCITY,
    WEEKLY_VELOCITY,
    update_velocity_table,
    with_velocity,
)
from txguard.queries.catalog import discover_queries
from txguard.sources.catalog import conform_to_schema, read_table
from txguard.storage import scratch
from txguard.storage.tables import VersionedTable
from txguard.streaming import velocity

ROWS_PER_TASK = 200
WINDOWED_QUERIES = [
    "rule_set_backtest",
    "rule_hits",
    "velocity_features",
    "velocity_long_windows",
    "flagged_account_groups",
    "payee_velocity",
    "alert_episodes",
    "velocity_incremental_update",
    "stream_velocity_features",
    "fit_numeric_scaler",
    "fit_numeric_scaler_approx",
]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(hot_keys, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("tables")
    rows = (
        {
            "event_ts": timestamp_at(n),
            "source_account": f"a{n // 4}",
            "destination_account": f"b{n // 3}",
            "amount": 1.0,
        }
        for n in range(6400)
    )
    payments(spark, rows).write.parquet(str(data_dir / "transfers.parquet"))
    rule = {
        "rule_id": 1,
        "rule_set": "one",
        "feature": "tx_count_1h",
        "comparison": ">",
        "limit_value": 1.0,
    }
    create_df(spark, [rule], "rule_limits").write.parquet(
        str(data_dir / "rule_limits.parquet")
    )
    return str(data_dir)


def get_partition_sizes(df) -> list[int]:
    return [
        size
        for _, size in df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]


@pytest.fixture
def shuffled_sizes(monkeypatch) -> list[int]:
    """Record the input row count of each trailing-window task, including context rows."""

    def spread_spy(*args):
        shuffled_df = hot_keys.spread(*args)
        sizes.extend(get_partition_sizes(shuffled_df))
        return shuffled_df

    sizes = []
    monkeypatch.setattr(trailing, "spread", spread_spy)
    return sizes


def generate_fixed_rate_payments(
    spark, n_rows: int, rows_per_second: int, *column_exprs: str
):
    event_ts_expr = f"timestamp_seconds(id div {rows_per_second}) AS event_ts"
    return conform_to_schema(
        spark.range(n_rows).selectExpr("id AS row_id", event_ts_expr, *column_exprs)
    )


@pytest.mark.parametrize("query", WINDOWED_QUERIES)
def test_trailing_window_partition_size_is_bounded(spark, tables, monkeypatch, query):
    def measure_spy(*args):
        measures_df = original_measure(*args)
        sizes.extend(get_partition_sizes(measures_df))
        return measures_df

    original_measure, sizes = trailing._measure, []
    monkeypatch.setattr(trailing, "_measure", measure_spy)
    discover_queries()[query](spark, tables)
    assert max(sizes) <= 2 * ROWS_PER_TASK


def test_account_exceeding_task_size_is_sliced_regardless_of_row_share(
    spark, monkeypatch
):
    monkeypatch.setattr(hot_keys, "ROWS_PER_TASK", 10_000)
    account_expr = "if(id % 20 = 0, 'busy', string(id % 50000)) AS source_account"
    df = spark.range(600_000).selectExpr(
        "id AS row_id", "timestamp_seconds(id) AS event_ts", account_expr
    )
    sizes = get_partition_sizes(with_velocity(conform_to_schema(df)))
    assert sum(sizes) == 600_000 and max(sizes) <= 20_000


def test_lookup_replay_and_skew_comparison_use_bounded_partitions(spark, tables):
    payments_df = read_table(spark, tables, "transfers")
    assert (
        max(get_partition_sizes(lookup.replay_refreshes(payments_df)))
        <= ROWS_PER_TASK / 2
    )
    skew_plan = explain_plan(lookup.measure_train_serve_skew(payments_df))
    partition_counts = re.findall(
        r"hashpartitioning\(source_account#\d+, as_of#\d+, (\d+)\)", skew_plan
    )
    assert (
        len(partition_counts) == 2
        and min(map(int, partition_counts)) >= payments_df.count() / ROWS_PER_TASK
    )
    assert "SortMergeJoin" not in skew_plan


def test_export_writes_payments_to_single_scratch_table(
    spark, tables, stored_models, tmp_path, monkeypatch
):
    def write_and_read_spy(df, directory):
        written_columns.append(df.columns)
        return original_write_and_read(df, directory)

    original_write_and_read = scratch.write_and_read
    written_columns = []
    monkeypatch.setattr(scratch, "write_and_read", write_and_read_spy)
    model = stored_models.anomaly_model("v3")
    audit.export_run(
        read_table(spark, tables, "transfers"), model, ModelStore(spark, tmp_path)
    )
    assert sum("transfer_id" in columns for columns in written_columns) == 1


def test_slice_context_rows_count_towards_task_size(spark, shuffled_sizes, monkeypatch):
    monkeypatch.setattr(hot_keys, "ROWS_PER_TASK", 10_000)
    with_velocity(
        generate_fixed_rate_payments(
            spark, 80_000, 10, "'busy' AS source_account", "string(id) AS device_id"
        )
    )
    assert sum(shuffled_sizes) > 240_000 and max(shuffled_sizes) <= 35_000


def test_account_near_task_size_limit_is_sliced(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "ROWS_PER_TASK", 40_000)
    df = generate_fixed_rate_payments(
        spark,
        320_000,
        1,
        "if(id % 10 = 0, 'busy', string(id % 50000)) AS source_account",
    )
    sizes = get_partition_sizes(with_velocity(df))
    assert sum(sizes) == 320_000 and max(sizes) <= 50_000


def test_hot_key_distinct_values_propagate_in_bounded_partitions(spark):
    df = generate_fixed_rate_payments(
        spark, 40_000, 1, "'busy' AS source_account", "string(id) AS ip_address"
    )
    physical_plan = explain_plan(with_velocity(df, measures=WEEKLY_VELOCITY))
    shuffles = re.findall(r"hashpartitioning\((.*), (\d+)\), [A-Z_]+", physical_plan)
    # Only the few totals carried between slices use the session's default shuffle partition count.
    partition_counts = [
        int(count) for key, count in shuffles if not re.search("_part|_stops", key)
    ]
    assert (
        len(partition_counts) >= 3 and min(partition_counts) >= 40_000 / ROWS_PER_TASK
    )


def test_multiple_hot_payees_do_not_cause_partition_skew(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "ROWS_PER_TASK", 40_000)
    df = generate_fixed_rate_payments(
        spark, 320_000, 1, "string(id % 11) AS destination_account"
    )
    sizes = get_partition_sizes(
        with_velocity(df, "destination_account", PAYEE_VELOCITY)
    )
    assert sum(sizes) == 320_000 and max(sizes) <= 40_000


def test_stream_joins_only_history_rows_with_due_accounts(spark, monkeypatch):
    def matching_spy(df, *args):
        join_input_counts.append(df.count())
        return original_matching(df, *args)

    original_matching = velocity.matching
    join_input_counts = []
    monkeypatch.setattr(velocity, "matching", matching_spy)
    payments_df = generate_fixed_rate_payments(
        spark, 1000, 1, "string(id % 10) AS source_account", "id >= 100 AS is_due"
    )
    counts = dict(
        velocity._compute_due_velocity(payments_df)
        .select("row_id", "tx_count_1h")
        .collect()
    )
    assert join_input_counts == [100] and counts == {
        row_id: row_id // 10 for row_id in range(100, 1000)
    }


def test_final_sketch_merge_does_not_grow_with_partition_count(spark, monkeypatch):
    def agg_spy(sketches_df, *args):
        merge_input_counts.append(sketches_df.count())
        return original_agg(sketches_df, *args)

    df = spark.range(0, 6400, numPartitions=64)
    original_agg = type(df).agg
    merge_input_counts = []
    monkeypatch.setattr(type(df), "agg", agg_spy)
    sketch_df = percentiles.quantile_sketches(df, ["id"])
    assert sketch_df.selectExpr(
        "n_rows", "kll_sketch_get_quantile_double(sketch_0, 0.5D)"
    ).first() == (6400, 3199)
    assert merge_input_counts == [16]


def test_connected_components_with_hub_node_uses_bounded_partitions(spark, monkeypatch):
    def unique_links_spy(relabelled_edges_df, *args):
        sizes.extend(get_partition_sizes(relabelled_edges_df))
        return original_unique_links(relabelled_edges_df, *args)

    original_unique_links = components.unique_links
    sizes = []
    monkeypatch.setattr(components, "unique_links", unique_links_spy)
    monkeypatch.setattr(hot_keys, "ROWS_PER_TASK", 1000)
    star_edges_df = spark.range(1, 6000).selectExpr("0L AS a", "id AS b")
    pair_edges_df = spark.range(6000, 8000, 2).selectExpr("id AS a", "id + 1 AS b")
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            hot_keys.MIN_HOT_ROWS_SETTING: "1",
        },
    ):
        components_df = components.connected_components(
            star_edges_df.union(pair_edges_df)
        )
        assert max(sizes) <= 1000 and max(get_partition_sizes(components_df)) <= 1000
        assert sorted(map(tuple, components_df.collect())) == [
            (0, 0, 6000, 5999),
            *((node, 0, 6000, 1) for node in range(1, 6000)),
            *((node, node - node % 2, 2, 1) for node in range(6000, 8000)),
        ]


def test_incremental_load_joins_in_bounded_partitions_without_sort_merge(
    spark, tmp_path, monkeypatch
):
    def write_and_read_spy(df, directory):
        plans.append(explain_plan(df))
        return original_write_and_read(df, directory)

    monkeypatch.setattr(hot_keys, "ROWS_PER_TASK", 1000)
    payments_df = generate_fixed_rate_payments(
        spark, 12_000, 1, "string(id % 2000) AS source_account"
    )
    table = VersionedTable(spark, tmp_path)
    update_velocity_table(table, payments_df.filter("row_id < 10000"))
    original_write_and_read = scratch.write_and_read
    plans = []
    monkeypatch.setattr(scratch, "write_and_read", write_and_read_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        changes_df = update_velocity_table(table, payments_df.filter("row_id >= 9000"))
    assert dict(changes_df.select("row_id", "tx_count_1h").collect()) == dict.fromkeys(
        range(10_000, 12_000), 1
    )
    assert "SortMergeJoin" not in "".join(plans)
    partition_counts = re.findall(r"hashpartitioning\(row_id#\d+L, (\d+)\)", plans[0])
    assert len(partition_counts) == 2 and min(map(int, partition_counts)) >= 10
