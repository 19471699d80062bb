"""Vectorized operations over many small groups, in batches that Spark has sorted by group and time."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def group_numbers(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Return a zero-based group ID for each row of a batch sorted by ``keys``."""
    key_changes = [
        pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
        for key in keys
    ]
    return np.append(0, np.logical_or.reduce(key_changes).cumsum())


def align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches so that no group spans batches. Each batch grows by at most one group."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        group_ids = group_numbers(batch, keys)
        last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def grouped_lower_bound(
    group_ids: np.ndarray, times: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """For each row, return the batch index of the first row in its group with a time at or after its bound."""
    unique_times, time_ranks = np.unique(times, return_inverse=True)
    offsets = group_ids * (len(unique_times) + 1)
    return np.searchsorted(
        offsets + time_ranks, offsets + np.searchsorted(unique_times, bounds)
    )
