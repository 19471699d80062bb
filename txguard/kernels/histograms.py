"""Row count and target sum histograms per tree node and feature bin, and split finding on those histograms.

A histogram is a sparse integer array of shape ``(3, n_cells)`` holding sorted cell keys, row counts and target
sums. A cell key is ``position << 32 | bin``, where position (the ``place`` field) is the node's index within its
level. The root has position 0, and the children of position ``p`` have ``2p`` and ``2p + 1``.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cache, reduce
from io import BytesIO
from itertools import batched
from typing import NamedTuple

import numpy as np

from txguard.kernels.trees import Tree

# Targets are quantized to multiples of 1 / TARGET_STEPS, so sums are exact regardless of summation order.
TARGET_STEPS = 1 << 20
MAX_BLOCK_ROWS = 1 << 17

# Exceeds a block's maximum target sum, so a count and a sum can be packed losslessly into one integer.
_COUNT_UNIT = 2 * TARGET_STEPS * MAX_BLOCK_ROWS

# Each tree trains on 1 - 1/e of the rows, the expected fraction of distinct rows in a bootstrap sample.
_IN_BAG_THRESHOLD = np.uint64(0.632 * 2**64)

SPLIT_FIELDS = ("place", "n_rows", "target_sum", "split_bin", "n_left", "left_sum")

# A leaf index, a bin and a target must fit together in one int64.
_TARGET_BITS = TARGET_STEPS.bit_length()
_MAX_LEAVES_PER_BATCH = 1 << (63 - 32 - _TARGET_BITS)

_MAX_DENSE_CELLS = 1 << 21
_MAX_COMBINATIONS = 512
_MAX_PENDING_RATIO = 4
_NODES_PER_PART = 32


class Bins:
    """Indexes candidate splits: each numeric slot's bins, one bin for no active slot, then the one-hot slots."""

    def __init__(self, upper_edges: list[np.ndarray]):
        self.n_numbers = len(upper_edges)
        self._upper_edges = upper_edges
        self._first_bins = np.cumsum([0, *map(len, upper_edges)])
        self.n_numeric_bins = int(self._first_bins[-1])

    def assign(
        self, numeric_values: np.ndarray, active_slots: np.ndarray
    ) -> np.ndarray:
        """Return each row's bin index for every numeric and categorical feature."""
        numeric_bins = [
            offset + np.searchsorted(edges[:-1], values)
            for offset, edges, values in zip(
                self._first_bins, self._upper_edges, numeric_values.T
            )
        ]
        return np.column_stack(
            [
                *numeric_bins,
                self.n_numeric_bins + (active_slots - self.n_numbers + 1).clip(min=0),
            ]
        )

    def splits(self, bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the slot and threshold of the split at each bin. Values at or below the threshold go left."""
        slots = (
            self._first_bins.searchsorted(bins, "right")
            - 1
            + (bins - self.n_numeric_bins - 1).clip(min=0)
        )
        return slots, np.concatenate([*self._upper_edges, [0.5]]).take(
            bins, mode="clip"
        )

    def without_rare_slots(
        self, histogram: np.ndarray, min_leaf_rows: int
    ) -> np.ndarray:
        """Prune one-hot slots with too few rows for a leaf, as they cannot split the node or its descendants."""
        is_one_hot = histogram[0] & 0xFFFFFFFF > self.n_numeric_bins
        return histogram.compress(
            ~is_one_hot | (histogram[1] >= min_leaf_rows) | (self.n_numbers == 0),
            axis=1,
        )

    def best_splits(
        self, histogram: np.ndarray, min_leaf_rows: int
    ) -> dict[str, np.ndarray]:
        """Return each node's totals, best split by squared error reduction (-1 if none) and left child totals."""
        nodes = histogram[0] >> 32
        bins = histogram[0] & 0xFFFFFFFF
        stats = histogram[1:]
        prefix_sums = np.pad(stats.cumsum(axis=1), [(0, 0), (1, 0)])
        features = self._first_bins.searchsorted(bins, "right")
        node_starts, node_sizes = _find_runs(nodes)
        feature_starts, feature_sizes = _find_runs(nodes << 32 | features)
        # Every row is in exactly one bin of the first feature, so those bins sum to the node totals.
        totals = np.add.reduceat(stats * (features == 1), node_starts, axis=1)
        n_rows, target_sum = node_stats = np.repeat(totals, node_sizes, axis=1)
        cumulative_stats = prefix_sums[:, 1:] - np.repeat(
            prefix_sums[:, feature_starts], feature_sizes, axis=1
        )
        n_left, left_sum = np.where(
            bins < self.n_numeric_bins, cumulative_stats, node_stats - stats
        )

        n_right = (n_rows - n_left).astype(float)
        is_allowed = (np.minimum(n_left, n_right) >= min_leaf_rows) & (
            bins != self.n_numeric_bins
        )
        gains = (
            is_allowed
            * (left_sum - n_left * (target_sum / n_rows)) ** 2
            / np.maximum(n_left * n_right, 1)
        )
        max_gain_indices = np.flatnonzero(
            gains == np.repeat(np.maximum.reduceat(gains, node_starts), node_sizes)
        )
        best = max_gain_indices[max_gain_indices.searchsorted(node_starts)]
        split_bins = np.where(gains[best] > 0, bins[best], -1)
        return dict(
            zip(
                SPLIT_FIELDS,
                (nodes[best], *totals, split_bins, n_left[best], left_sum[best]),
            )
        )


class Block(NamedTuple):
    """Up to ``MAX_BLOCK_ROWS`` training rows, preprocessed for reuse across training passes.

    ``bags`` holds one in-bag bitmap per tree, and ``bins`` one array of bin indices per feature. Features are bundled,
    and ``combinations`` encodes each row's bins as one code per bundle, so aggregation takes one step per bundle.
    ``members`` holds two parallel arrays: sorted bins, and the combinations that include them.
    """

    bags: np.ndarray
    targets: np.ndarray
    bins: np.ndarray
    combinations: np.ndarray
    members: np.ndarray

    @classmethod
    def of(
        cls,
        hashes: np.ndarray,
        targets: np.ndarray,
        bins: np.ndarray,
        multipliers: np.ndarray,
    ) -> "Block":
        """Build a block from row hashes, targets and bins, sampling rows with one odd hash multiplier per tree."""
        hashes, bins = hashes.astype(np.uint64), np.ascontiguousarray(_downcast(bins).T)
        bags = np.array(
            [
                np.packbits(hashes * multiplier < _IN_BAG_THRESHOLD)
                for multiplier in multipliers
            ]
        )
        combinations, members, offset = [], [], 0
        for features, codes in _bundle_features(bins):
            example_rows = np.empty(codes.max() + 1, np.int64)
            example_rows[codes] = np.arange(len(codes))
            members += [
                [bins[feature, example_rows], offset + np.arange(len(example_rows))]
                for feature in features
            ]
            combinations.append(offset + codes)
            offset += len(example_rows)
        members = np.hstack(members)
        combinations = _downcast(np.column_stack(combinations))
        return cls(
            bags,
            targets.astype(np.uint32),
            bins,
            combinations,
            members.take(members[0].argsort(), axis=1),
        )

    def to_bytes(self) -> dict[str, bytes]:
        buffers = {name: BytesIO() for name in self._fields}
        for buffer, values in zip(buffers.values(), self):
            np.save(buffer, values)
        return {name: buffer.getvalue() for name, buffer in buffers.items()}

    @classmethod
    def from_bytes(cls, **fields: bytes) -> "Block":
        return cls(
            **{name: np.load(BytesIO(content)) for name, content in fields.items()}
        )


def _bundle_features(bins: np.ndarray) -> list[tuple[list[int], np.ndarray]]:
    """Bundle features with low joint cardinality. Return each bundle's features and per-row combination codes."""
    bundles = []
    for feature, feature_bins in enumerate(bins):
        feature_codes = _to_dense_codes(feature_bins)
        cardinality = feature_codes.max() + 1
        for features, bundle_codes in bundles:
            if max(cardinality, bundle_codes.max()) <= _MAX_COMBINATIONS:
                joint_codes = bundle_codes * cardinality + feature_codes
                if np.count_nonzero(np.bincount(joint_codes)) <= _MAX_COMBINATIONS:
                    features.append(feature)
                    bundle_codes[:] = _to_dense_codes(joint_codes)
                    break
        else:
            bundles.append(([feature], feature_codes))
    return bundles


def _to_dense_codes(values: np.ndarray) -> np.ndarray:
    return ((np.bincount(values) > 0).cumsum() - 1).take(values)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


class HistogramRequest(NamedTuple):
    """A partially grown tree, the level positions of the leaves to aggregate (keyed by node), and the tree index."""

    tree: Tree
    places: dict[int, int]
    tree_no: int


def count_block(
    block: Block, questions: Sequence[HistogramRequest], n_numbers: int
) -> Iterator[np.ndarray]:
    """Yield one histogram per request. Only bins that occur in the block are materialized."""

    @cache
    def get_right_bitmap(slot: int, split: int) -> np.ndarray:
        return np.packbits(
            block.bins[slot] > split
            if slot < n_numbers
            else (block.bins[n_numbers:] == slot).any(0)
        )

    builder = _HistogramBuilder(block)
    for request in questions:
        leaves = _iter_leaf_bitmaps(
            request, block.bags[request.tree_no], get_right_bitmap
        )
        yield np.hstack(
            [
                builder.count(*zip(*leaf_batch))
                for leaf_batch in batched(leaves, builder.max_leaves)
            ]
        )


class _HistogramBuilder:
    """Builds a block's histograms for a batch of leaves.

    Low-cardinality bundles use a dense array per leaf. High-cardinality features, such as the device, use
    sort-based aggregation instead, so their cost scales with the row count rather than with leaves times bins.
    """

    def __init__(self, block: Block):
        cardinalities = np.diff(
            block.combinations.max(axis=0).astype(np.int64), prepend=-1
        )
        is_dense_bundle = cardinalities <= _MAX_COMBINATIONS
        is_dense_combination = is_dense_bundle.repeat(cardinalities)
        dense_codes = is_dense_combination.cumsum() - 1
        bin_by_combination = np.empty(cardinalities.sum(), block.bins.dtype)
        bin_by_combination[block.members[1]] = block.members[0]
        member_bins, member_combinations = block.members[
            :, is_dense_combination.take(block.members[1])
        ]

        self._targets = block.targets
        self._dense = _downcast(
            dense_codes.take(block.combinations[:, is_dense_bundle])
        )
        self._sparse = bin_by_combination.take(block.combinations.T[~is_dense_bundle])
        self._n_combinations = int(is_dense_combination.sum())
        self._members = dense_codes.take(member_combinations)
        self._starts = _find_runs(member_bins)[0]
        self._bins = member_bins.take(self._starts)
        self.max_leaves = min(
            max(_MAX_DENSE_CELLS // max(len(member_bins), 1), 1), _MAX_LEAVES_PER_BATCH
        )

    def count(
        self, positions: Sequence[int], leaf_bitmaps: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Build the histogram for up to ``max_leaves`` leaves from their row bitmaps."""
        rows, leaves = _decode_leaf_bitmaps(leaf_bitmaps)
        targets = self._targets[rows].astype(np.int64)
        partials = [
            _build_histogram_by_sorting(leaves << 32 | bins[rows], targets)
            for bins in self._sparse
        ]
        if self._n_combinations:
            partials.append(self._tally_in_full(rows, leaves, len(positions), targets))
        histogram = add_up(partials) if len(partials) > 1 else partials[0]
        histogram[0] = (
            np.take(positions, histogram[0] >> 32) << 32 | histogram[0] & 0xFFFFFFFF
        )
        return histogram

    def _tally_in_full(
        self, rows: np.ndarray, leaves: np.ndarray, n_leaves: int, targets: np.ndarray
    ) -> np.ndarray:
        totals = np.zeros((n_leaves, self._n_combinations), np.int64)
        offsets = leaves * self._n_combinations
        weights = targets + _COUNT_UNIT
        for bundle_codes in self._dense.take(rows, axis=0).T:
            np.add.at(totals.ravel(), offsets + bundle_codes, weights)
        packed = np.concatenate(
            [
                np.add.reduceat(leaf_totals[self._members], self._starts)
                for leaf_totals in totals
            ]
        )
        nonzero = np.flatnonzero(packed > 0)
        cells = (np.arange(n_leaves)[:, None] << 32 | self._bins).take(nonzero)
        packed = packed.take(nonzero)
        return np.array([cells, packed // _COUNT_UNIT, packed & _COUNT_UNIT - 1])


def _iter_leaf_bitmaps(
    request: HistogramRequest,
    in_bag_bitmap: np.ndarray,
    get_right_bitmap: Callable[[int, int], np.ndarray],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the level position and in-bag row bitmap of each requested leaf, from left to right."""
    slots, splits, lefts, rights, _ = request.tree
    stack = [(0, in_bag_bitmap)]
    while stack:
        node, bitmap = stack.pop()
        if node in request.places:
            yield request.places[node], bitmap
        elif slots[node] is not None:
            right_bitmap = bitmap & get_right_bitmap(slots[node], splits[node])
            stack += [
                (rights[node], right_bitmap),
                (lefts[node], bitmap ^ right_bitmap),
            ]


def _decode_leaf_bitmaps(
    leaf_bitmaps: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows set in any bitmap and their leaf indices. Unpacks once per index bit, not once per leaf."""
    row_mask = np.unpackbits(reduce(np.bitwise_or, leaf_bitmaps))
    leaf_indices = np.zeros_like(row_mask, np.min_scalar_type(len(leaf_bitmaps)))
    for bit in reversed(range((len(leaf_bitmaps) - 1).bit_length())):
        matching_bitmaps = (
            bitmap
            for leaf_index, bitmap in enumerate(leaf_bitmaps)
            if leaf_index >> bit & 1
        )
        leaf_indices += leaf_indices
        leaf_indices += np.unpackbits(reduce(np.bitwise_or, matching_bitmaps))
    rows = np.flatnonzero(row_mask.view(bool))
    return rows, leaf_indices[rows].astype(np.int64)


def _build_histogram_by_sorting(cells: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Build a histogram from per-row cell keys. Targets are packed into the low bits to sort with their keys."""
    packed = np.sort(cells << _TARGET_BITS | targets)
    cells = packed >> _TARGET_BITS
    starts, sizes = _find_runs(cells)
    prefix_sums = (packed & (1 << _TARGET_BITS) - 1).cumsum().take(starts + sizes - 1)
    return np.array([cells.take(starts), sizes, np.diff(prefix_sums, prepend=0)])


def smaller_child(
    position: int | np.ndarray, n_rows: int | np.ndarray, n_left: int | np.ndarray
) -> int | np.ndarray:
    """Return the smaller child's level position. Only it is aggregated; its sibling is derived by subtraction."""
    return 2 * position + (2 * n_left > n_rows)


def propagate_parent_histogram(
    histogram: np.ndarray, splits: dict[str, np.ndarray]
) -> np.ndarray:
    """Return the cells of the nodes being split, re-keyed to the level positions of their larger children."""
    sizes = _find_runs(histogram[0] >> 32)[1]
    larger_children = np.repeat(
        smaller_child(splits["place"], splits["n_rows"], splits["n_left"]) ^ 1, sizes
    )
    rekeyed = np.array(
        [larger_children << 32 | histogram[0] & 0xFFFFFFFF, *histogram[1:]]
    )
    return rekeyed[:, np.repeat(splits["split_bin"] >= 0, sizes)]


def derive_sibling_histograms(
    child_histogram: np.ndarray, parent_histogram: np.ndarray
) -> np.ndarray:
    """Return the histogram of both children by subtracting the smaller children from their propagated parents."""
    total = add_up(
        [
            child_histogram,
            parent_histogram,
            np.array([child_histogram[0] ^ 1 << 32, *-child_histogram[1:]]),
        ]
    )
    return total[:, total[1] > 0]


def add_up(histograms: Sequence[np.ndarray]) -> np.ndarray:
    combined = np.hstack(histograms)
    combined = combined.take(combined[0].argsort(kind="stable"), axis=1)
    starts, sizes = _find_runs(combined[0])
    prefix_sums = combined[1:].cumsum(axis=1).take(starts + sizes - 1, axis=1)
    return np.vstack([combined[0, starts], np.diff(prefix_sums, prepend=0)])


class HistogramAccumulator:
    """Accumulates sparse histograms that may have few cells in common.

    Inputs are buffered until they outgrow the running total, which keeps the merge cost proportional to their size.
    """

    def __init__(self):
        self._parts = [np.empty((3, 0), np.int64)]
        self.n_cells_held = 0

    def add(self, histogram: np.ndarray) -> None:
        self._parts.append(histogram)
        self.n_cells_held += histogram.shape[1]
        if self.n_cells_held > _MAX_PENDING_RATIO * max(
            part.shape[1] for part in self._parts[:2]
        ):
            self.total()

    def total(self) -> np.ndarray:
        """Merge all histograms added so far and return the result."""
        parts = [part for part in self._parts if part.size] or self._parts[:1]
        self._parts = [add_up(parts)] if len(parts) > 1 else parts
        self.n_cells_held = self._parts[0].shape[1]
        return self._parts[0]


def pack_histogram(histogram: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Serialize a histogram as ``(part_id, bytes)`` pairs, split by node range so separate tasks can merge them.

    Each part holds the byte widths of its positions, bins, counts and sums, then those arrays in their smallest dtypes.
    """
    arrays = [histogram[0] >> 32, histogram[0] & 0xFFFFFFFF, *histogram[1:]]
    arrays = list(map(_downcast, arrays))
    header = bytes(array.itemsize for array in arrays)
    part_ids = histogram[0] // (_NODES_PER_PART << 32)
    for start, size in zip(*_find_runs(part_ids)):
        yield int(part_ids[start]), b"".join(
            [header, *(array[start : start + size] for array in arrays)]
        )


def unpack_histogram(part: bytes) -> np.ndarray:
    n_cells = (len(part) - 4) // sum(part[:4])
    positions, bins, *stats = (
        np.frombuffer(part, f"u{part[i]}", n_cells, 4 + n_cells * sum(part[:i])).astype(
            np.int64
        )
        for i in range(4)
    )
    return np.array([positions << 32 | bins, *stats])


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))
    return starts, np.diff(starts, append=len(values))
