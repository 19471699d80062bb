"""Distributed random forest regression on the full dataset, training one level of every tree per pass.

This follows PLANET (Panda et al., VLDB 2009): tasks aggregate their rows into histograms per node and
feature bin, and a shuffle merges the histograms and selects each node's best split, so only the best splits
are collected to the driver. MLlib's random forest works the same way, but scans every one-hot slot of every
row, which makes it several times slower here. This implementation uses sparse histograms, so a categorical
feature costs one step regardless of its cardinality.

Histograms are only computed for the smaller of two sibling nodes. Sums are exact, so the other sibling's is
derived by subtraction from the parent's; each level's histograms are stored in a scratch table for this.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from txguard.functions.scalars import columns, finite_or_null
from txguard.kernels.histograms import (
    MAX_BLOCK_ROWS,
    SPLIT_FIELDS,
    TARGET_STEPS,
    Bins,
    Block,
    HistogramRequest,
    HistogramAccumulator,
    count_block,
    propagate_parent_histogram,
    pack_histogram,
    smaller_child,
    unpack_histogram,
    derive_sibling_histograms,
)
from txguard.kernels.trees import Tree, as_matrix
from txguard.models.forest import MAX_NODES, with_feature_names
from txguard.models.isolation import AnomalyModel
from txguard.models.preprocessing import VECTOR_COLUMNS
from txguard.models.surrogate import SurrogateForest
from txguard.operators.percentiles import LOG_BUCKET_EXPR
from txguard.storage.scratch import materialize

_MAX_ROWS_PER_TASK = 1 << 23
_MAX_CELLS_HELD = 8_000_000
_MAX_MAGNITUDE_EDGES = 32

_LEVEL_SCHEMA = pa.schema(
    {
        "tree_no": pa.int64(),
        "part": pa.int64(),
        "cells": pa.binary(),
        "splits": pa.list_(pa.list_(pa.int64())),
    }
)


@dataclass(frozen=True)
class SurrogateSettings:
    """Surrogate forest hyperparameters. Every slot is a candidate at every split.

    Numeric features are split between ``quantile_bins`` bins of similar weight, with additional edges in the tails.
    """

    n_trees: int = 100
    max_depth: int = 8
    min_leaf_rows: int = 4
    quantile_bins: int = 32
    seed: int = 42

    def __post_init__(self):
        if min(self.n_trees, self.max_depth, self.min_leaf_rows) < 1:
            raise ValueError("trees, depth and rows per leaf must be at least 1")
        if self.n_trees * 2 ** (self.max_depth + 1) > MAX_NODES:
            raise ValueError(f"a forest can have at most {MAX_NODES:,} nodes")


def fit_surrogate(
    encoded_df: DataFrame,
    target: str,
    model: AnomalyModel,
    settings: SurrogateSettings = SurrogateSettings(),
) -> SurrogateForest:
    """Fit a forest to ``target``, a score in [0, 1], on materialized encoded rows. Row order does not matter."""
    spark = encoded_df.sparkSession
    train_df = encoded_df.selectExpr(
        f"xxhash64({settings.seed}L, row_id) AS hash",
        f"{target} AS target",
        *VECTOR_COLUMNS,
    )
    n_rows = train_df.count()
    if not n_rows:
        raise ValueError("there are no rows to learn from")
    bins = _choose_bins(train_df, model.preprocessor.n_numeric, settings)
    # Every task shuffles its own histograms, so make tasks as large as the cost of a retry allows.
    n_tasks = max(
        spark.sparkContext.defaultParallelism, -(-n_rows // _MAX_ROWS_PER_TASK)
    )
    multipliers = (
        np.random.default_rng(settings.seed).integers(
            2**64, size=settings.n_trees, dtype=np.uint64
        )
        | 1
    )
    blocks_df = materialize(
        _to_blocks(train_df, bins, multipliers), "binned-rows"
    ).coalesce(n_tasks)

    builders = [_TreeBuilder(tree_no, bins) for tree_no in range(settings.n_trees)]
    level_df = None
    for _ in range(settings.max_depth):
        if requests := [
            builder.question() for builder in builders if builder.open_leaves
        ]:
            level_df = materialize(
                _compute_next_level(
                    blocks_df, level_df, requests, bins, settings.min_leaf_rows
                ),
                "tree-level",
            )
            splits = [[] for _ in builders]
            for row in (
                level_df.where("splits IS NOT NULL")
                .select("tree_no", "splits")
                .toArrow()
                .to_pylist()
            ):
                splits[row["tree_no"]] += row["splits"]
            for builder, tree_splits in zip(builders, splits):
                builder.grow(sorted(tree_splits))

    trees = (builder.node_table() for builder in builders)
    indexed_trees = (
        tree.append_column("tree_no", [np.full(len(tree), n, np.int32)])
        for n, tree in enumerate(trees)
    )
    nodes_df = spark.createDataFrame(pa.concat_tables(indexed_trees))
    return SurrogateForest.from_table(with_feature_names(nodes_df, model.preprocessor))


def _choose_bins(df: DataFrame, n_numeric: int, settings: SurrogateSettings) -> Bins:
    """Compute candidate splits from a histogram of all rows over a bounded number of logarithmic buckets."""
    values_df = df.selectExpr("posexplode(scaled) AS (slot, _value)").where(
        f"{finite_or_null('_value')} IS NOT NULL"
    )
    agg_exprs = {"n": "count(*)", "low": "min(_value)", "high": "max(_value)"}
    buckets = (
        values_df.groupBy("slot", *columns({"band": LOG_BUCKET_EXPR}))
        .agg(*columns(agg_exprs))
        .toArrow()
        .sort_by("band")
    )
    slot_stats = (buckets.filter(pc.field("slot") == slot) for slot in range(n_numeric))
    return Bins(
        [
            _upper_edges(*(stats[name].to_numpy() for name in agg_exprs), settings)
            for stats in slot_stats
        ]
    )


def _upper_edges(
    counts: np.ndarray, lows: np.ndarray, highs: np.ndarray, settings: SurrogateSettings
) -> np.ndarray:
    """Return the upper edges of quantile bins, ending with infinity. A very frequent value takes only one bin.

    Anomalies lie in the tails, so the outermost bins are subdivided wherever the remaining row count halves
    and wherever the values double.
    """
    edge_indices = np.arange(len(counts) - 1)
    n_bins = settings.quantile_bins
    if len(counts) > n_bins:
        cumulative_weight = np.minimum(counts, counts.sum() / n_bins).cumsum()
        quantile_indices = np.searchsorted(
            cumulative_weight, np.arange(1, n_bins) * cumulative_weight[-1] / n_bins
        )
        tail_counts = counts.sum() / n_bins / 2 ** np.arange(1, 62)
        tail_counts = tail_counts[tail_counts >= settings.min_leaf_rows]
        tail_indices = np.searchsorted(
            counts.cumsum(), np.append(tail_counts, counts.sum() - tail_counts)
        )
        log2_indices = np.flatnonzero(np.diff(np.frexp(highs)[1]))
        log2_indices = log2_indices[
            (log2_indices < quantile_indices[0]) | (log2_indices > quantile_indices[-1])
        ]
        candidates = [
            *quantile_indices,
            *tail_indices,
            *log2_indices[:: len(log2_indices) // _MAX_MAGNITUDE_EDGES + 1],
        ]
        edge_indices = np.intersect1d(edge_indices, candidates)
    return np.append(highs[edge_indices] / 2 + lows[edge_indices + 1] / 2, np.inf)


def _to_blocks(df: DataFrame, bins: Bins, multipliers: np.ndarray) -> DataFrame:
    """Pack rows into compact blocks of bin indices that every pass can reuse without conversion."""

    def to_block(batch: pa.RecordBatch) -> pa.RecordBatch:
        block = Block.of(
            hashes=batch["hash"].to_numpy(),
            targets=np.rint(batch["target"].to_numpy() * TARGET_STEPS),
            bins=bins.assign(
                as_matrix(batch["scaled"]), as_matrix(batch["active_slots"])
            ),
            multipliers=multipliers,
        )
        return pa.RecordBatch.from_pylist([block.to_bytes()])

    def convert_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            while sum(map(len, buffer)) >= MAX_BLOCK_ROWS:
                combined = pa.concat_batches(buffer)
                yield to_block(combined.slice(0, MAX_BLOCK_ROWS))
                buffer = [combined.slice(MAX_BLOCK_ROWS)]
        if any(map(len, buffer)):
            yield to_block(pa.concat_batches(buffer))

    return df.mapInArrow(
        convert_partition, ", ".join(f"{name} binary" for name in Block._fields)
    )


def _compute_next_level(
    blocks_df: DataFrame,
    parents_df: DataFrame | None,
    requests: list[HistogramRequest],
    bins: Bins,
    min_leaf_rows: int,
) -> DataFrame:
    """Compute the next tree level in one pass over all rows, given the output of the previous pass.

    Each output row has either ``splits``, the ``SPLIT_FIELDS`` for a subset of a tree's nodes, or the histogram
    ``cells`` for the next pass.
    """

    def serialize_histograms(
        accumulators: list[HistogramAccumulator],
    ) -> Iterator[pa.RecordBatch]:
        for (*_, tree_no), acc in zip(requests, accumulators):
            if parts := dict(pack_histogram(acc.total())):
                yield pa.record_batch(
                    {
                        "tree_no": [tree_no] * len(parts),
                        "part": [*parts],
                        "cells": [*parts.values()],
                    }
                )

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accumulators = [HistogramAccumulator() for _ in requests]
        for block in (
            Block.from_bytes(**row) for batch in batches for row in batch.to_pylist()
        ):
            for acc, histogram in zip(
                accumulators, count_block(block, requests, bins.n_numbers), strict=True
            ):
                acc.add(histogram)
            if sum(acc.n_cells_held for acc in accumulators) > _MAX_CELLS_HELD:
                yield from serialize_histograms(accumulators)
                accumulators = [HistogramAccumulator() for _ in requests]
        yield from serialize_histograms(accumulators)

    def find_best_splits(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        node_acc = HistogramAccumulator()
        parent_acc = HistogramAccumulator()
        for batch in batches:
            for part in batch.select(["cells", "inherited"]).to_pylist():
                (parent_acc if part["inherited"] else node_acc).add(
                    unpack_histogram(part["cells"])
                )
        histogram = (
            derive_sibling_histograms(node_acc.total(), parent_acc.total())
            if parent_acc.n_cells_held
            else node_acc.total()
        )
        histogram = bins.without_rare_slots(histogram, min_leaf_rows)
        splits = bins.best_splits(histogram, min_leaf_rows)
        rows = [
            {"part": part, "cells": cells}
            for part, cells in pack_histogram(
                propagate_parent_histogram(histogram, splits)
            )
        ]
        rows.append(
            {
                "splits": np.column_stack(
                    [splits[name] for name in SPLIT_FIELDS]
                ).tolist()
            }
        )
        yield pa.RecordBatch.from_pylist(
            [{"tree_no": key[0].as_py(), **row} for row in rows], _LEVEL_SCHEMA
        )

    histograms_df = blocks_df.mapInArrow(
        build_histograms, "tree_no bigint, part bigint, cells binary"
    ).selectExpr("*", "false AS inherited")
    if parents_df is not None:
        histograms_df = histograms_df.union(
            parents_df.where("part IS NOT NULL").selectExpr(
                "tree_no", "part", "cells", "true"
            )
        )
    return histograms_df.groupBy("tree_no", "part").applyInArrow(
        find_best_splits, from_arrow_schema(_LEVEL_SCHEMA)
    )


@dataclass(slots=True)
class _Node:
    n_rows: int = 0
    target_sum: int = 0
    split_bin: int = -1
    left_no: int | None = None
    right_no: int | None = None


class _TreeBuilder:
    """Builds a tree level by level; ``open_leaves`` maps positions in the deepest level to node indices."""

    def __init__(self, tree_no: int, bins: Bins):
        self._tree_no = tree_no
        self._bins = bins
        self._nodes = [_Node()]
        self._places_to_count = [0]
        self.open_leaves = {0: 0}

    def question(self) -> HistogramRequest:
        """Build the next histogram request. As in blocks, bin indices represent both values and one-hot slots."""
        bins = np.array([node.split_bin for node in self._nodes])
        is_numeric = bins < self._bins.n_numeric_bins
        slots = np.where(
            bins < 0, None, np.where(is_numeric, self._bins.splits(bins)[0], bins)
        )
        children = [node.left_no for node in self._nodes], [
            node.right_no for node in self._nodes
        ]
        positions = {
            self.open_leaves[position]: position for position in self._places_to_count
        }
        return HistogramRequest(
            Tree(slots.tolist(), (bins * is_numeric).tolist(), *children, []),
            positions,
            self._tree_no,
        )

    def grow(self, splits: list[list[int]]) -> None:
        """Apply the splits computed for the last request, given as the ``SPLIT_FIELDS`` of each open leaf."""
        previous_leaves, self.open_leaves, self._places_to_count = (
            self.open_leaves,
            {},
            [],
        )
        for position, n_rows, target_sum, split_bin, n_left, left_sum in splits:
            children = (
                [len(self._nodes), len(self._nodes) + 1] if split_bin >= 0 else []
            )
            self._nodes[previous_leaves[position]] = _Node(
                n_rows, target_sum, split_bin, *children
            )
            if children:
                self._nodes += [
                    _Node(n_left, left_sum),
                    _Node(n_rows - n_left, target_sum - left_sum),
                ]
                self.open_leaves.update(enumerate(children, 2 * position))
                self._places_to_count.append(smaller_child(position, n_rows, n_left))

    def node_table(self) -> pa.Table:
        nodes = self._nodes
        bins = np.array([node.split_bin for node in nodes])
        slots, split_values = self._bins.splits(bins)
        return pa.table(
            {
                "node_no": pa.array(range(len(nodes)), pa.int32()),
                "vector_no": pa.array(slots, pa.int32(), mask=bins < 0),
                "split_value": pa.array(split_values, mask=bins < 0),
                "left_no": pa.array([node.left_no for node in nodes], pa.int32()),
                "right_no": pa.array([node.right_no for node in nodes], pa.int32()),
                "n_rows": [node.n_rows for node in nodes],
                "mean_value": [
                    node.target_sum / max(node.n_rows, 1) / TARGET_STEPS
                    for node in nodes
                ],
            }
        )
