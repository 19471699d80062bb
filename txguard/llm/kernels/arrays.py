"""Utilities for ragged arrays, stored as flat values plus offsets, and for size-limited batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of runs of consecutive equal values."""
    starts = np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))
    return starts, np.diff(starts, append=len(values))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment in double precision. Empty segments sum to 0."""
    non_empty = np.diff(offsets) > 0
    totals = np.zeros(len(non_empty))
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=np.float64
    )
    return totals


def segment_unique(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning new values and offsets. Reorders ``values`` in place."""
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], offsets - np.searchsorted(
        np.flatnonzero(~is_first), offsets
    )


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def as_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return a binary array containing the raw bytes of each segment."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def byte_strings(strings: pa.Array) -> np.ndarray:
    """Convert a string or binary array to a NumPy array of ``bytes`` objects."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def decode_utf8(strings: pa.Array) -> list[str]:
    """Decode to Python strings, substituting the replacement character for invalid UTF-8."""
    return [string.decode(errors="replace") for string in byte_strings(strings)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    values ^= values >> 31
    return values


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices covering all items, each exceeding ``limit`` by at most one item."""
    starts, lengths = find_runs(lengths_to_offsets(sizes)[:-1] // limit)
    return map(slice, starts.tolist(), (starts + lengths).tolist())


def text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``limit`` bytes of ``text`` each, so task memory does not depend on batch size settings."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch[row_slice]
            pa.default_memory_pool().release_unused()
