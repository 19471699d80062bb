"""Tests for preprocessing and both forest models, using brute-force references, round trips and holdout data."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    create_df,
    index_by_key,
    payments,
    to_rows,
    generate_payments,
)
from txguard.kernels import histograms
from txguard.kernels.trees import Tree
from txguard.models import distillation, vocabulary
from txguard.models.distillation import SurrogateSettings, fit_surrogate
from txguard.models.isolation import (
    AnomalyModel,
    IsolationSettings,
    expected_path_length,
    grow_forest,
)
from txguard.models.preprocessing import VECTOR_COLUMNS, Preprocessor
from txguard.models.scaler import ScaleParams, Scaler, estimate_scales, fit_scales
from txguard.models.stores import ModelNotFoundError, ModelStore
from txguard.models.vocabulary import Vocabulary, fit_vocabulary_table
from txguard.plans.features import engineer_features, with_row_features
from txguard.storage.files import Location
from txguard.storage.scratch import materialize

FOREST = IsolationSettings(n_trees=12, sample_size=64)
SURROGATE = SurrogateSettings(n_trees=8, max_depth=4)
AMOUNT_ONLY = Scaler((ScaleParams("amount", 0.0, 0.0, 1.0),))


@pytest.fixture(scope="module")
def features(spark):
    return materialize(
        engineer_features(payments(spark, generate_payments(1500))), "features"
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Location:
    return Location(spark, tmp_path_factory.mktemp("model"))


@pytest.fixture(scope="module")
def model(features, folder) -> AnomalyModel:
    return AnomalyModel.fit(features, "test", folder, FOREST)


@pytest.fixture(scope="module")
def vectors(features, model) -> dict[int, list[float]]:
    return collect_feature_vectors(model.preprocessor, features)


@pytest.fixture(scope="module")
def labelled(features, model):
    """Return encoded rows with a target derived from one numeric and one categorical feature."""
    target_expr = (
        "0.6D * least(log_amount / 20, 1) + if(channel = 'APP', 0.4D, 0D) AS target"
    )
    return materialize(
        model.preprocessor.encode(features).selectExpr(
            "row_id", *VECTOR_COLUMNS, target_expr
        ),
        "labelled",
    )


@pytest.fixture(scope="module")
def surrogate(labelled, model):
    return fit_surrogate(labelled.filter("row_id < 1000"), "target", model, SURROGATE)


def collect_feature_vectors(
    preprocessor: Preprocessor, features
) -> dict[int, list[float]]:
    return dict(
        preprocessor.encode(features)
        .selectExpr("row_id", preprocessor.full_vector)
        .collect()
    )


def path(nodes: dict, tree_no: int, vector: list[float]) -> list[dict]:
    visited = [nodes[tree_no, 0]]
    while (node := visited[-1])["vector_no"] is not None:
        visited.append(
            nodes[
                tree_no,
                node[
                    (
                        "left_no"
                        if vector[node["vector_no"]] <= node["split_value"]
                        else "right_no"
                    )
                ],
            ]
        )
    return visited


@pytest.mark.parametrize("fit", [fit_scales, estimate_scales])
def test_scales_are_fitted_on_imputed_values(spark, fit):
    rows = [
        {"gappy": value, "constant": 3.0}
        for value in (1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 64.0, None, math.nan)
    ]
    fitted = index_by_key(
        fit(
            create_df(spark, rows, "empty double, gappy double, constant double"),
            ["empty", "gappy", "constant"],
        ),
        "feature",
    )
    columns = ("feature_no", "n_missing", "median_value", "center_value", "scale_value")
    assert {
        feature: [row[column] for column in columns] for feature, row in fitted.items()
    } == {
        "gappy": [1, 2, 8, 8, 12],
        "constant": [2, 0, 3, 3, 1],
    }


def test_vocabulary_applies_min_frequency_and_sorts_by_code_point(spark):
    counts = {
        "😀": 10,
        "ｚ": 10,
        "a": 10,
        "Z": 11,
        "B": 9,
        "~": 1,
        None: 4,
        "": 3,
        "UNKNOWN": 3,
    }
    vocabulary_df = fit_vocabulary_table(
        payments(
            spark, ({"channel": value} for value, n in counts.items() for _ in range(n))
        )
    )
    slots = {
        row["category"]: row["slot_no"]
        for row in to_rows(vocabulary_df.filter("feature = 'channel'"))
    }
    assert slots == {"UNKNOWN": 0, "Z": 1, "a": 2, "ｚ": 3, "😀": 4, "B": 5, "~": 5}


@pytest.mark.parametrize(
    "max_broadcast_bytes", [0, 1 << 20], ids=["shuffled", "broadcast"]
)
def test_join_based_encoding_matches_inline_encoding(
    features, folder, vectors, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(vocabulary, "_MAX_INLINE_CATEGORIES", 2)
    monkeypatch.setattr(vocabulary, "_MAX_BROADCAST_BYTES", max_broadcast_bytes)
    reloaded = Preprocessor.load(folder / "preprocessing")
    assert any(feature.inline is None for feature in reloaded.vocabulary.features)
    assert collect_feature_vectors(reloaded, features) == vectors


def test_imported_vocabulary_matches_fitted_slots_and_names(spark, model):
    fitted = model.preprocessor
    imported, names = Vocabulary.from_entries(spark, to_rows(fitted.vocabulary.table))
    feature_names = [
        row["feature_name"] for row in to_rows(fitted.slots().orderBy("vector_no"))
    ]
    assert imported.features == fitted.vocabulary.features
    assert fitted.scaler.slot_names + names == feature_names
    assert (
        feature_names.count("cat__channel_WEB__OLD_") == 2
        and "cat__channel_TELLERS" in feature_names
    )


def test_preprocessor_imports_parameters_from_json_record(spark):
    record = {
        "num_cols": ["amount"],
        "medians": [1000],
        "center": [1000],
        "scale": [400],
        "cat_cols": ["deviceId", "chargeType"],
        "cat_categories": {"deviceId": ["A", "B", "C"], "chargeType": ["UNKNOWN"]},
        "infrequent": {"deviceId": ["A"], "chargeType": None},
    }
    rows = [
        {"amount": 1400.0, "device_id": "A"},
        {"device_id": "C"},
        {"amount": 0.0, "device_id": "new", "charge_type": "x"},
    ]
    encoded = collect_feature_vectors(
        Preprocessor.from_record(spark, record),
        with_row_features(payments(spark, rows)),
    )
    assert encoded == {0: [1, 0, 0, 1, 1], 1: [0, 0, 1, 0, 1], 2: [-2.5, 0, 0, 0, 0]}


def test_isolation_node_statistics_match_routed_samples(spark, model, folder, vectors):
    nodes = index_by_key(
        spark.read.parquet((folder / "forest").path), "tree_no", "node_no"
    )
    samples_by_node = {key: [] for key in nodes}
    for tree_no in range(FOREST.n_trees):
        sample_ids = nodes[tree_no, 0]["sample_row_ids"]
        assert (
            sample_ids == sorted(set(sample_ids))
            and len(sample_ids) == FOREST.sample_size
        )
        for row_id in sample_ids:
            for depth, node in enumerate(path(nodes, tree_no, vectors[row_id])):
                assert node["node_depth"] == depth
                samples_by_node[tree_no, node["node_no"]].append(tuple(vectors[row_id]))
    for key, node in nodes.items():
        assert node["n_rows"] == len(samples_by_node[key]) > 0
        assert (node["feature_name"] is None) == (
            node["node_depth"] == 6 or len(set(samples_by_node[key])) == 1
        )


def test_trees_sample_full_table_independently(features, model):
    settings = IsolationSettings(n_trees=60, sample_size=16)
    roots = (
        grow_forest(features, model.preprocessor, settings)
        .filter("node_no = 0")
        .collect()
    )
    sample_counts = Counter(row_id for root in roots for row_id in root.sample_row_ids)
    assert sample_counts.total() == 960
    assert len(sample_counts) == pytest.approx(
        1500 * (1 - (1 - 16 / 1500) ** 60), rel=0.07
    )
    assert np.histogram(list(sample_counts.elements()), 3, (0, 1500))[
        0
    ] == pytest.approx([320] * 3, rel=0.2)


def test_forest_is_independent_of_row_order(spark, features, model, folder):
    shuffled_df = features.repartition(3).sortWithinPartitions("amount")
    assert_same_rows(
        grow_forest(shuffled_df, model.preprocessor, FOREST),
        spark.read.parquet((folder / "forest").path),
        0,
    )


def test_reloaded_forest_scores_match_tree_traversal(features, model, folder, vectors):
    nodes = index_by_key(model.forest.nodes, "tree_no", "node_no")
    expected = {}
    for row_id, vector in vectors.items():
        paths = [path(nodes, tree_no, vector) for tree_no in range(FOREST.n_trees)]
        mean_length = np.mean(
            [
                len(tree_path) - 1 + expected_path_length(tree_path[-1]["n_rows"])
                for tree_path in paths
            ]
        )
        expected[row_id] = -(
            2
            ** (-mean_length / (2 * (math.log(63) + 0.5772156649015329) - 2 * 63 / 64))
        )
    scored_df = AnomalyModel.load("test", folder).with_raw_score(features)
    assert dict(scored_df.select("row_id", "raw_score").collect()) == pytest.approx(
        expected, rel=1e-12
    )


def test_surrogate_generalizes_to_holdout_rows(labelled, surrogate):
    holdout_df = labelled.filter("row_id >= 1000").withColumn(
        "prediction", surrogate.prediction()
    )
    mae, correlation = holdout_df.selectExpr(
        "avg(abs(prediction - target))", "corr(prediction, target)"
    ).first()
    assert mae < 0.03 and correlation > 0.98


def test_surrogate_nodes_match_child_totals_and_respect_min_leaf_rows(surrogate):
    nodes = index_by_key(surrogate.nodes, "tree_no", "node_no")
    assert (
        len({nodes[tree_no, 0]["mean_value"] for tree_no in range(SURROGATE.n_trees)})
        == SURROGATE.n_trees
    )
    for (tree_no, _), node in nodes.items():
        assert node["n_rows"] >= SURROGATE.min_leaf_rows
        if children := [
            nodes[tree_no, node[side]] for side in ("left_no", "right_no") if node[side]
        ]:
            assert sum(child["n_rows"] for child in children) == node["n_rows"]
            total = sum(child["n_rows"] * child["mean_value"] for child in children)
            assert total == pytest.approx(node["n_rows"] * node["mean_value"])


def test_surrogate_is_independent_of_partitioning_and_memory_limits(
    labelled, model, surrogate, monkeypatch
):
    monkeypatch.setattr(distillation, "MAX_BLOCK_ROWS", 50)
    monkeypatch.setattr(distillation, "_MAX_CELLS_HELD", 3000)
    monkeypatch.setattr(histograms, "_MAX_DENSE_CELLS", 300)
    refitted = fit_surrogate(
        labelled.filter("row_id < 1000").repartition(3), "target", model, SURROGATE
    )
    assert refitted.nodes.equals(surrogate.nodes)


def test_histograms_count_only_the_smaller_sibling(labelled, model, monkeypatch):
    def spy_count_block(block, requests, n_numeric):
        for histogram in original_count_block(block, requests, n_numeric):
            rows_counted.add(int(histogram[1].sum()) // n_features)
            yield histogram

    original_count_block = histograms.count_block
    rows_counted = labelled.sparkSession.sparkContext.accumulator(0)
    n_features = model.preprocessor.n_numeric + len(
        model.preprocessor.vocabulary.features
    )
    monkeypatch.setattr(distillation, "count_block", spy_count_block)
    nodes = index_by_key(
        fit_surrogate(labelled, "target", model, replace(SURROGATE, max_depth=2)).nodes,
        "tree_no",
        "node_no",
    )
    sizes = [
        [nodes[tree_no, node_no]["n_rows"] for node_no in range(3)]
        for tree_no in range(SURROGATE.n_trees)
    ]
    assert rows_counted.value == sum(root + min(children) for root, *children in sizes)


def test_bundled_feature_histogram_matches_per_feature_counts():
    rng = np.random.default_rng(0)
    bins = rng.integers([2, 3, 40, 40, 900], size=(3000, 5)) + 1000 * np.arange(5)
    targets = rng.integers(histograms.TARGET_STEPS + 1, size=3000)
    block = histograms.Block.of(
        np.zeros(3000, np.int64), targets, bins, np.ones(1, np.uint64)
    )
    root_request = histograms.HistogramRequest(
        Tree([None], [None], [None], [None], []), {0: 0}, 0
    )
    (histogram,) = histograms.count_block(
        histograms.Block.from_bytes(**block.to_bytes()), [root_request], 5
    )
    row_masks = {int(cell): (bins == cell).any(axis=1) for cell in np.unique(bins)}
    assert histogram.T.tolist() == [
        [cell, mask.sum(), targets[mask].sum()] for cell, mask in row_masks.items()
    ]
    assert block.combinations.shape == (3000, 3)


def test_surrogate_can_split_on_high_cardinality_slot_unused_by_forest(spark, model):
    devices = (
        dict(feature_no=0, feature="device_id", category=f"d{n:05}", infrequent=False)
        for n in range(70_000)
    )
    wide_model = replace(
        model,
        preprocessor=Preprocessor(
            AMOUNT_ONLY, Vocabulary.from_entries(spark, devices)[0]
        ),
    )
    device_expr = "format_string('d%05d', if(id % 50 = 0, 69999, 10 * id)) AS device_id"
    df = spark.range(6000).selectExpr(
        "id AS row_id", "1D AS amount", device_expr, "double(id % 50 = 0) AS target"
    )
    fitted = fit_surrogate(
        materialize(wide_model.preprocessor.encode(df), "wide"),
        "target",
        wide_model,
        SURROGATE,
    )
    assert set(fitted.nodes["feature_name"].to_pylist()) == {
        "cat__device_id_d69999",
        None,
    }


def test_surrogate_learns_step_function_in_extreme_tail(spark, model):
    """Only 40 of 200,000 amounts exceed the 1e9 threshold; another 400 lie within a factor of ten below it."""
    amount_model = replace(
        model,
        preprocessor=Preprocessor(AMOUNT_ONLY, Vocabulary.from_entries(spark, [])[0]),
    )
    amount_expr = "CASE WHEN id < 40 THEN 1.5e9 * (id + 1) WHEN id < 440 THEN 1e8 + 2e6 * id ELSE id END AS amount"
    df = (
        spark.range(200_000)
        .selectExpr("id AS row_id", amount_expr)
        .selectExpr("*", "double(amount > 1e9) AS target")
    )
    encoded_df = materialize(amount_model.preprocessor.encode(df), "tail")
    predictions_df = encoded_df.withColumn(
        "prediction",
        fit_surrogate(encoded_df, "target", amount_model, SURROGATE).prediction(),
    )
    assert predictions_df.filter("prediction <> target").isEmpty()


def test_surrogate_predicts_constant_target_exactly(labelled, model):
    constant_model = fit_surrogate(labelled, "0D", model, SURROGATE)
    assert constant_model.nodes.num_rows == SURROGATE.n_trees
    assert labelled.select(constant_model.prediction()).distinct().collect() == [(0.0,)]


def test_predictions_and_contributions_match_tree_traversal(
    labelled, surrogate, vectors
):
    nodes = index_by_key(surrogate.nodes, "tree_no", "node_no")
    for row_id, prediction, top_contributions in labelled.select(
        "row_id", surrogate.prediction(), surrogate.top_contributions(2)
    ).collect():
        paths = [
            path(nodes, tree_no, vectors[row_id])
            for tree_no in range(SURROGATE.n_trees)
        ]
        contributions = Counter()
        for parent, child in (
            edge for tree_path in paths for edge in zip(tree_path, tree_path[1:])
        ):
            contributions[parent["feature_name"], parent["vector_no"]] += (
                child["mean_value"] - parent["mean_value"]
            ) / len(paths)
        expected = [
            (name, pytest.approx(value, abs=1e-9))
            for (name, _), value in contributions.most_common(2)
            if value > 5e-10
        ]
        assert max(map(len, paths)) <= SURROGATE.max_depth + 1
        assert prediction == pytest.approx(
            np.mean([tree_path[-1]["mean_value"] for tree_path in paths])
        )
        assert top_contributions == expected


def test_model_store_raises_on_missing_version_or_unsafe_name(
    spark, stored_models, tmp_path
):
    for store in (stored_models, ModelStore(spark, tmp_path)):
        with pytest.raises(ModelNotFoundError, match="v9"):
            store.serving_model("v9")
    with pytest.raises(ValueError, match="not a usable name"):
        ModelStore(spark, tmp_path).begin("../elsewhere", "training")


@pytest.mark.parametrize("n_values", [(3, 20_000), (3, 7), (900, 20_000)])
def test_high_cardinality_feature_avoids_dense_allocation_per_leaf(
    monkeypatch, n_values
):
    def spy_zeros(shape, *args):
        allocation_sizes.append(np.prod(shape))
        return original_zeros(shape, *args)

    rng = np.random.default_rng(0)
    bins = rng.integers(n_values, size=(30_000, 2)) + [0, n_values[0]]
    targets = rng.choice([0, 5, histograms.TARGET_STEPS], len(bins))
    block = histograms.Block.of(
        np.zeros(len(bins), np.int64), targets, bins, np.ones(1, np.uint64)
    )
    stump = Tree([0, None, None], [1, None, None], [1, None, None], [2, None, None], [])
    cells = np.where(bins[:, :1] > 1, 7, 4) << 32 | bins
    expected = histograms.add_up(
        [np.array([column, np.ones_like(column), targets]) for column in cells.T]
    )

    original_zeros, allocation_sizes = np.zeros, []
    monkeypatch.setattr(np, "zeros", spy_zeros)
    (histogram,) = histograms.count_block(
        block, [histograms.HistogramRequest(stump, {1: 4, 2: 7}, 0)], 1
    )
    assert np.array_equal(histogram, expected) and sum(allocation_sizes) < 1000


def test_histogram_merge_cost_is_linear_in_cell_count(monkeypatch):
    def spy_add_up(partials):
        cell_counts.append(sum(partial.shape[1] for partial in partials))
        return original_add_up(partials)

    original_add_up = histograms.add_up
    cell_counts = []
    monkeypatch.setattr(histograms, "add_up", spy_add_up)
    partials = [
        np.array([[0, *range(10 * n + 1, 10 * n + 10)], [1] * 10, [n] * 10])
        for n in range(300)
    ]
    accumulator = histograms.HistogramAccumulator()
    for partial in partials:
        accumulator.add(partial)
    assert (
        np.array_equal(accumulator.total(), original_add_up(partials))
        and sum(cell_counts) <= 3 * 3000
    )


def test_pruning_slots_below_min_leaf_rows_preserves_best_split():
    bins = histograms.Bins([np.array([0.5, np.inf])])
    histogram = np.array([[0, 1, 3, 4, 5], [2, 18, 3, 4, 13], [70, 630, 300, 390, 10]])
    pruned = bins.without_rare_slots(histogram, 4)
    assert pruned[0].tolist() == [0, 1, 4, 5]
    np.testing.assert_equal(bins.best_splits(pruned, 4), bins.best_splits(histogram, 4))
