"""Vectorized decision tree inference on batches of encoded rows, and isolation tree training."""

from collections.abc import Sequence
from math import ceil, log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_MAX_CACHED_SPLITS = 1024


class Tree(NamedTuple):
    """Parallel lists indexed by node number; node 0 is the root, and leaves have no slot."""

    slots: list[int | None]
    splits: list[float | None]
    lefts: list[int | None]
    rights: list[int | None]
    values: list[float]


class Vectors:
    """A columnar batch of feature vectors; one-hot columns are materialized lazily when a tree splits on them."""

    def __init__(self, numeric_values: np.ndarray, active_slots: np.ndarray):
        self.size = len(numeric_values)
        self._columns = dict(enumerate(np.ascontiguousarray(numeric_values.T)))
        self._active = np.ascontiguousarray(active_slots.T)
        self._n_numbers = numeric_values.shape[1]
        self._above: dict[tuple[int, float], np.ndarray] = {}

    @classmethod
    def from_arrow(cls, scaled_values: pa.Array, active_slots: pa.Array) -> "Vectors":
        return cls(as_matrix(scaled_values), as_matrix(active_slots))

    def column(self, slot: int) -> np.ndarray:
        """Return every row's value for the given slot."""
        if slot not in self._columns:
            self._columns[slot] = (self._active == slot).any(axis=0).view(np.uint8)
        return self._columns[slot]

    def above(self, slot: int, threshold: float) -> np.ndarray:
        """Return a 0/1 mask of rows above the threshold. Cached, as trees trained on bins reuse a few splits."""
        if slot >= self._n_numbers and 0 <= threshold < 1:
            return self.column(slot)
        if (mask := self._above.get((slot, threshold))) is None:
            mask = (self.column(slot) > threshold).view(np.uint8)
            if len(self._above) < _MAX_CACHED_SPLITS:
                self._above[slot, threshold] = mask
        return mask

    def occupied_slots(self) -> list[int]:
        """Return all numeric slots and the one-hot slots that are active in at least one row."""
        return [
            *range(self._n_numbers),
            *np.unique(self._active[self._active >= 0]).tolist(),
        ]


def as_matrix(lists: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    values = lists.flatten().to_numpy()
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def assign_leaves(tree: Tree, vectors: Vectors) -> tuple[list[int], np.ndarray]:
    """Return the tree's leaves from left to right, and each row's position in that list.

    Every split is evaluated on a whole column, which is several times faster than routing rows from node
    to node. Leaves to the right have higher positions, so an element-wise maximum selects the branch taken.
    """
    slots, splits, lefts, rights, _ = tree
    position_type = np.min_scalar_type(len(slots) // 2).type
    leaves: list[int] = []

    def get_leaf_positions(node: int) -> np.ndarray | None:
        if slots[node] is None:
            leaves.append(node)
            return None
        leaf_offset = len(leaves)
        left = get_leaf_positions(lefts[node])
        n_left = position_type(len(leaves) - leaf_offset)
        right = get_leaf_positions(rights[node])
        right_mask = vectors.above(slots[node], splits[node])
        if left is None and right is None:
            return right_mask
        subtree_positions = right_mask * (n_left if right is None else right + n_left)
        return (
            subtree_positions
            if left is None
            else np.maximum(subtree_positions, left, out=subtree_positions)
        )

    positions = get_leaf_positions(0)
    return leaves, np.zeros(vectors.size, np.uint8) if positions is None else positions


def mean_leaf_value(trees: Sequence[Tree], vectors: Vectors) -> np.ndarray:
    """Return each row's leaf value, averaged over all trees."""
    total = np.zeros(vectors.size)
    for tree in trees:
        leaves, positions = assign_leaves(tree, vectors)
        total += np.take(tree.values, leaves).take(positions)
    return total / len(trees)


def slot_contributions(
    trees: Sequence[Tree], vectors: Vectors, slots: Sequence[int]
) -> np.ndarray:
    """Return ``(n_rows, n_slots)`` contributions: node value changes at each slot's splits, averaged over trees."""
    column_by_slot = {slot: column for column, slot in enumerate(slots)}
    total = np.zeros((vectors.size, len(slots)))
    for tree in trees:
        contributions = np.zeros((len(tree.slots), len(slots)))
        stack = [0]
        while stack:
            node = stack.pop()
            if tree.slots[node] is not None:
                for child in (tree.lefts[node], tree.rights[node]):
                    contributions[child] = contributions[node]
                    contributions[child, column_by_slot[tree.slots[node]]] += (
                        tree.values[child] - tree.values[node]
                    )
                    stack.append(child)
        leaves, positions = assign_leaves(tree, vectors)
        total += contributions[leaves][positions]
    return total / len(trees)


def grow_isolation_tree(vectors: Vectors, rng: np.random.Generator) -> list[dict]:
    """Split a sample at random until its rows are isolated or the depth limit is reached (Liu, Ting, Zhou 2008)."""
    slots = vectors.occupied_slots()
    max_depth = ceil(log2(vectors.size))
    nodes: list[dict] = []

    def grow(sample: np.ndarray, depth: int) -> int:
        node = {"node_no": len(nodes), "node_depth": depth, "n_rows": len(sample)}
        nodes.append(node)
        if depth == max_depth:
            return node["node_no"]
        min_values = sample.min(axis=0)
        max_values = sample.max(axis=0)
        splittable_columns = np.flatnonzero(min_values < max_values)
        if splittable_columns.size:
            column = splittable_columns[rng.integers(splittable_columns.size)]
            low = min_values[column]
            high = max_values[column]
            fraction = rng.random()
            threshold = float(
                np.clip(
                    low * (1 - fraction) + high * fraction, low, np.nextafter(high, low)
                )
            )
            left_mask = sample[:, column] <= threshold
            node.update(vector_no=slots[column], split_value=threshold)
            node.update(
                left_no=grow(sample[left_mask], depth + 1),
                right_no=grow(sample[~left_mask], depth + 1),
            )
        return node["node_no"]

    grow(
        np.nan_to_num(
            np.column_stack([vectors.column(slot) for slot in slots]).astype(float)
        ),
        0,
    )
    return nodes
