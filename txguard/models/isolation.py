"""Isolation forest (Liu, Ting and Zhou, ICDM 2008): anomalies take fewer random splits to isolate than normal rows."""

from dataclasses import dataclass
from math import isqrt, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from txguard.functions.scalars import hash_sample
from txguard.kernels.trees import Vectors, grow_isolation_tree
from txguard.models.forest import MAX_NODES, Forest, with_feature_names
from txguard.models.preprocessing import VECTOR_COLUMNS, Preprocessor
from txguard.models.vocabulary import MIN_FREQUENCY
from txguard.schemas import NUMERIC_FEATURES
from txguard.session import run_concurrently
from txguard.storage.files import Location
from txguard.storage.scratch import collect_bounded

_NODE_ARROW_SCHEMA = pa.schema(
    {
        "tree_no": pa.int32(),
        "node_no": pa.int32(),
        "node_depth": pa.int32(),
        "vector_no": pa.int32(),
        "split_value": pa.float64(),
        "left_no": pa.int32(),
        "right_no": pa.int32(),
        "n_rows": pa.int64(),
        "mean_value": pa.float64(),
        "sample_row_ids": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class IsolationSettings:
    """Isolation forest hyperparameters and preprocessing options."""

    n_trees: int = 200
    sample_size: int = 256
    seed: int = 42
    numeric_features: tuple[str, ...] = NUMERIC_FEATURES
    min_frequency: int = MIN_FREQUENCY
    exact_scaling: bool = True

    def __post_init__(self):
        if not 0 < 2 * self.n_trees * self.sample_size <= MAX_NODES:
            raise ValueError(
                f"a forest needs trees and samples, and can have at most {MAX_NODES:,} nodes"
            )


def expected_path_length(n_rows: int) -> float:
    """Return the mean number of random splits needed to isolate one of ``n_rows`` rows."""
    if n_rows <= 2:
        return max(n_rows - 1.0, 0.0)
    return 2 * (log(n_rows - 1) + np.euler_gamma) - 2 * (n_rows - 1) / n_rows


class IsolationForest(Forest):
    """Scores a row by its mean path length across the trees."""

    def node_values(self, tree: dict[str, list]) -> list[float]:
        """Return each node's depth plus the expected remaining path length for its rows."""
        depths = [0] * len(tree["n_rows"])
        stack = [0]
        while stack:
            node = stack.pop()
            for child in (tree["left_no"][node], tree["right_no"][node]):
                if child is not None:
                    depths[child] = depths[node] + 1
                    stack.append(child)
        return [
            depth + expected_path_length(n_rows)
            for depth, n_rows in zip(depths, tree["n_rows"])
        ]

    def raw_score(self) -> Column:
        """Return a column with each encoded row's score between -1 and 0; lower is more anomalous."""
        expected_length = (
            expected_path_length(self.nodes["n_rows"][0].as_py())
            if self.nodes.num_rows
            else 0
        )
        return (
            -F.pow(2.0, self.mean_leaf_value() / -expected_length)
            if expected_length
            else F.lit(-0.5)
        )


@dataclass(frozen=True)
class AnomalyModel:
    """An isolation forest and the preprocessor it was trained with."""

    version: str
    preprocessor: Preprocessor
    forest: IsolationForest

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        version: str,
        folder: Location,
        settings: IsolationSettings = IsolationSettings(),
    ) -> "AnomalyModel":
        """Fit on a materialized feature table, save the model to a new folder, and reload it."""
        preprocessor = Preprocessor.fit(
            features,
            folder / "preprocessing",
            settings.numeric_features,
            settings.min_frequency,
            settings.exact_scaling,
        )
        grow_forest(features, preprocessor, settings).write.parquet(
            (folder / "forest").path
        )
        return cls(version, preprocessor, IsolationForest.load(folder / "forest"))

    @classmethod
    def load(cls, version: str, folder: Location) -> "AnomalyModel":
        """Load a model from a folder written by :meth:`fit`."""
        loaders = (
            lambda: Preprocessor.load(folder / "preprocessing"),
            lambda: IsolationForest.load(folder / "forest"),
        )
        return cls(version, *run_concurrently(folder.spark, *loaders))

    def with_raw_score(
        self, features: DataFrame, output_col: str = "raw_score"
    ) -> DataFrame:
        """Add the encoded vector and its raw score to rows of engineered features."""
        return self.preprocessor.encode(features).withColumn(
            output_col, self.forest.raw_score()
        )


def grow_forest(
    features: DataFrame, preprocessor: Preprocessor, settings: IsolationSettings
) -> DataFrame:
    """Train a forest and return its node table, in which root nodes list their ``sample_row_ids``.

    The result is independent of row order and partitioning.
    """
    seed, schema = settings.seed, _NODE_ARROW_SCHEMA

    def fit_tree(sample: pa.Table) -> pa.Table:
        tree_no = sample["tree_no"][0].as_py()
        sample = sample.sort_by("row_id")
        vectors = Vectors.from_arrow(
            sample["scaled"].combine_chunks(), sample["active_slots"].combine_chunks()
        )
        nodes = grow_isolation_tree(vectors, np.random.default_rng([seed, 1, tree_no]))
        nodes[0]["sample_row_ids"] = sample["row_id"].to_pylist()
        return pa.Table.from_pylist(
            [{"tree_no": tree_no, **node} for node in nodes], schema
        )

    parallelism = features.sparkSession.sparkContext.defaultParallelism
    samples_df = preprocessor.encode(
        _sample_rows_per_tree(features, settings)
    ).selectExpr("tree_no", "row_id", *VECTOR_COLUMNS)
    samples_by_tree = samples_df.repartition(
        min(parallelism, settings.n_trees), "tree_no"
    ).groupBy("tree_no")
    return with_feature_names(
        samples_by_tree.applyInArrow(fit_tree, from_arrow_schema(schema)), preprocessor
    )


def _sample_rows_per_tree(
    features: DataFrame, settings: IsolationSettings
) -> DataFrame:
    """Draw an independent uniform sample without replacement for every ``tree_no``.

    Each tree samples row positions. The mapping from positions to rows is itself random, so the distinct
    sampled positions can be assigned to the rows with the lowest hashes. That pool has at most about
    ``n_trees * sample_size`` rows regardless of table size, and nothing else is shuffled.
    """
    n_rows = features.count()
    sample_size = min(settings.sample_size, n_rows)
    rng = np.random.default_rng([settings.seed, 0])
    sampled_positions = np.concatenate(
        [
            rng.choice(n_rows, sample_size, replace=False)
            for _ in range(settings.n_trees)
        ]
    )
    unique_positions, pool_ranks = np.unique(sampled_positions, return_inverse=True)

    # Oversample by ten standard deviations so that enough rows pass the filter with high probability.
    pool_size = len(unique_positions) + 10 * isqrt(len(unique_positions)) + 100
    hash_expr = f"xxhash64({settings.seed}L, row_id)"
    pool_df = features.where(hash_sample(hash_expr, pool_size / max(n_rows, 1)))
    ids = collect_bounded(
        pool_df.selectExpr("row_id", f"{hash_expr} AS hash"),
        2 * pool_size,
        "rows with these unique ids",
    )
    tree_assignments = pa.table(
        {
            "tree_no": np.repeat(range(settings.n_trees), sample_size),
            "row_id": ids.sort_by("hash")["row_id"].take(pool_ranks),
        }
    )
    return pool_df.join(
        F.broadcast(features.sparkSession.createDataFrame(tree_assignments)), "row_id"
    )
