"""Point-in-time range aggregations that include only rows that arrived before the query row.

Rows are sorted by group and event time, and ``ranks`` gives their arrival order. Every routine is
vectorized over all rows and runs in O(n log n), without pairwise comparisons.
"""

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from txguard.kernels.groups import (
    grouped_lower_bound,
    group_numbers,
    align_batches_to_groups,
)

_GROUP_KEYS = ["_key", "_part"]
_EMPTY_SENTINEL = np.iinfo(np.int64).max
_CODE_MASK = (1 << 32) - 1


class PartialWindowAggregator(NamedTuple):
    """Computes window aggregates per ``_key, _part`` group over batches sorted by ``_key, _part, _at, _tie``.

    ``totals`` maps each output to the column to sum and its window start column; ``values`` maps each column
    to collect distinct values from to its window start column. A window ends just before the current row or, if
    ``_part`` is negative, before all rows with the same ``_at``. Only rows with a non-null ``_row`` are emitted.
    """

    totals: dict[str, tuple[str, str]]
    values: dict[str, str]
    enough_values: int

    def evaluate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, _GROUP_KEYS):
            results = pa.record_batch(
                {"_tie": batch["_tie"], "_row": batch["_row"], **self._answers(batch)}
            )
            yield results.filter(batch["_row"].is_valid())

    def _answers(self, batch: pa.RecordBatch) -> dict:
        groups = group_numbers(batch, _GROUP_KEYS)
        times = batch["_at"].to_numpy()
        ranks = np.lexsort(
            [batch["_tie"].to_numpy(), batch["_arrival"].to_numpy()]
        ).argsort()
        ends = np.where(
            batch["_part"].to_numpy() < 0,
            grouped_lower_bound(groups, times, times),
            np.arange(len(batch)),
        )

        @cache
        def get_starts(column: str) -> np.ndarray:
            return np.minimum(
                grouped_lower_bound(groups, times, batch[column].to_numpy()), ends
            )

        results = {}
        if self.totals:
            sum_columns, windows = (
                list(dict.fromkeys(names)) for names in zip(*self.totals.values())
            )
            weights = np.column_stack(
                [batch[sum_column].to_numpy() for sum_column in sum_columns]
            )
            sums = range_sums_on_arrival(
                ranks,
                weights,
                np.vstack([get_starts(window) for window in windows]),
                ends,
            )
            for name, (sum_column, window) in self.totals.items():
                results[name] = sums[
                    windows.index(window), :, sum_columns.index(sum_column)
                ]
        for name, window in self.values.items():
            results[name] = range_distinct_on_arrival(
                ranks, batch[name], get_starts(window), ends, self.enough_values
            )
        return results


def range_sums_on_arrival(
    ranks: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Sum the rows of ``weights`` in ``[start, end)`` that have a lower rank than the query row.

    ``starts`` has shape ``(n_windows, n_rows)``. Uses a wavelet matrix: rows are stably partitioned on each rank
    bit, and each bound follows the query row's bit, accumulating the low partition's prefix sum when it is set.
    """
    bounds = np.vstack([starts, ends])
    query_ranks = ranks
    bound_sums = np.zeros((*bounds.shape, weights.shape[1]), np.int64)
    for bit in reversed(range(len(ranks).bit_length())):
        is_low = (ranks >> bit) & 1 == 0
        low_prefix_counts = np.append(0, is_low.cumsum())
        order = np.argsort(~is_low, kind="stable")
        ranks = ranks[order]
        weights = weights.take(order, axis=0)
        prefix_sums = np.vstack([np.zeros_like(weights[:1]), weights.cumsum(axis=0)])
        low_bounds = low_prefix_counts.take(bounds)
        is_query_high = (query_ranks >> bit) & 1 == 1
        bound_sums += prefix_sums.take(low_bounds * is_query_high, axis=0)
        bounds = np.where(
            is_query_high, low_prefix_counts[-1] + bounds - low_bounds, low_bounds
        )
    return bound_sums[-1] - bound_sums[:-1]


def range_distinct_on_arrival(
    ranks: np.ndarray,
    values: pa.Array,
    starts: np.ndarray,
    ends: np.ndarray,
    limit: int,
) -> pa.Array:
    """Collect up to ``limit`` distinct values in ``[start, end)`` from rows with a lower rank than the query row.

    Uses a sparse table that summarises each range by its earliest-arriving distinct values. Summaries can be
    merged even if their ranges overlap, so any range is covered by two ranges of power-of-two length.
    """
    encoded = values.dictionary_encode()
    codes = encoded.indices.fill_null(-1).to_numpy().astype(np.int64)
    summaries = np.where(codes < 0, _EMPTY_SENTINEL, ranks << 32 | codes)[None, :]
    earliest = np.full((limit, len(ranks)), _EMPTY_SENTINEL)
    lengths = ends - starts
    span = 1
    while span <= lengths.max():
        queries = np.flatnonzero((span <= lengths) & (lengths < 2 * span))
        earliest[:, queries] = _merge_earliest(
            summaries[:, starts[queries]], summaries[:, ends[queries] - span], limit
        )
        summaries = _merge_earliest(summaries[:, :-span], summaries[:, span:], limit)
        span *= 2
    has_arrived = (earliest >> 32 < ranks).T
    offsets = np.append(0, has_arrived.sum(axis=1).cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, encoded.dictionary.take(earliest.T[has_arrived] & _CODE_MASK)
    )


def _merge_earliest(left: np.ndarray, right: np.ndarray, limit: int) -> np.ndarray:
    candidates = np.vstack([left, right])
    earliest = []
    for _ in range(limit):
        earliest.append(candidates.min(axis=0))
        candidates[(candidates ^ earliest[-1]) & _CODE_MASK == 0] = _EMPTY_SENTINEL
    return np.vstack(earliest)
