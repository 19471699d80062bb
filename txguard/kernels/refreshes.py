"""Window aggregates at each refresh, where every row contributes to an interval of consecutive refreshes."""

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


class RefreshAggregator(NamedTuple):
    """Computes aggregates per refresh over batches sorted by ``_key`` and ``_seen`` minute, refreshes last on ties.

    Refresh rows have a non-null ``_wanted``. Every other row contributes during the minutes
    ``[_seen, _dated + width)``. ``totals`` and ``distinct`` map each output to a column and a window width.
    """

    totals: dict[str, tuple[str, int]]
    distinct: dict[str, tuple[str, int]]

    def evaluate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(self._answers, align_batches_to_groups(batches, ["_key"]))

    def _answers(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        is_refresh = batch["_wanted"].is_valid()
        refresh_prefix_counts = np.append(
            0, is_refresh.to_numpy(zero_copy_only=False).cumsum()
        )
        starts = refresh_prefix_counts[:-1]
        n_refreshes = refresh_prefix_counts[-1]
        groups = group_numbers(batch, ["_key"])
        seen_at = batch["_seen"].to_numpy()
        event_times = batch["_dated"].fill_null(0).to_numpy()

        @cache
        def get_ends(width: int) -> np.ndarray:
            return np.maximum(
                starts,
                refresh_prefix_counts[
                    grouped_lower_bound(groups, seen_at, event_times + width)
                ],
            )

        results = {
            "_key": batch["_key"].filter(is_refresh),
            "_minute": batch["_seen"].filter(is_refresh),
        }
        for name, (column, width) in self.totals.items():
            results[name] = _sum_covering_intervals(
                batch[column].fill_null(0).to_numpy(),
                starts,
                get_ends(width),
                n_refreshes,
            )
        for name, (column, width) in self.distinct.items():
            results[name] = _sum_covering_intervals(
                1,
                *_trim_overlapping_intervals(batch[column], starts, get_ends(width)),
                n_refreshes
            )
        return pa.record_batch(results)


def _sum_covering_intervals(
    weights: np.ndarray | int, starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """For each position, sum the weights of the ``[start, end)`` intervals that cover it."""
    deltas = np.zeros(size + 1, np.int64)
    np.add.at(deltas, starts, weights)
    np.subtract.at(deltas, ends, weights)
    return deltas[:-1].cumsum()


def _trim_overlapping_intervals(
    values: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intervals of non-null values, trimmed so they do not overlap earlier intervals of the same value."""
    codes = values.dictionary_encode().indices.fill_null(-1).to_numpy().astype(np.int64)
    order = np.argsort(codes, kind="stable")[values.null_count :]
    # Offset each value's intervals past the previous value's, so a single running maximum works for all values.
    offsets = codes[order] * (len(codes) + 1)
    prior_max_ends = (
        np.append(0, np.maximum.accumulate(offsets + ends[order]))[:-1] - offsets
    )
    return np.clip(prior_max_ends, starts[order], ends[order]), ends[order]
