"""Detect hot keys that would overload a single task, and split their timelines into slices of equal size.

Detection uses a bounded sample and only affects partitioning: results are the same for any set of hot
keys and any slice boundaries.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import isqrt

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from txguard.functions.scalars import array_literal
from txguard.functions.times import floor_div

MIN_HOT_ROWS_SETTING = "spark.txguard.minHotKeyRows"

# Number of rows for a single key that still fit comfortably in a task's memory.
ROWS_IN_MEMORY = 2_000_000

# A task that sorts its rows several times holds all copies in memory at once, about 1 KB per row.
ROWS_PER_TASK = 200_000

_DEFAULT_MIN_HOT_ROWS = 20_000
_MAX_HOT_KEYS = 50_000
_SAMPLE_ROWS_PER_HOT_KEY = 250
_MAX_SAMPLE_ROWS = 1_000_000
_SLICES_PER_PARTITION = 8
_MAX_SLICES = 8192
_MAX_GRID_CELLS = 65_536


@dataclass(frozen=True)
class Cuts:
    """Sorted ``(time, tie)`` slice boundaries. The tiebreaker allows splitting rows with the same timestamp."""

    positions: tuple[tuple[int, int], ...]

    def transformed(self, factor: int, offsets: Collection[int]) -> "Cuts":
        """Return the same number of boundaries for rows replicated at ``factor * time + offset`` for each offset."""
        shifted = sorted(
            (factor * time + offset, tie)
            for offset in offsets
            for time, tie in self.positions
        )
        return Cuts(tuple(shifted[:: len(offsets)]))

    def slice_of(self, time: str, tie: str) -> str:
        """Build a SQL expression for a position's slice index: the number of boundaries at or before it.

        Most positions fall in a regular grid cell that contains no boundary, and use a direct lookup. Only
        the rest fall back to binary search, which Spark runs in interpreted mode.
        """
        steps = ", ".join(
            str(1 << bit) for bit in reversed(range(len(self.positions).bit_length()))
        )
        boundary_expr = f"get({array_literal(self.positions, 'array<array<bigint>>')}, _passed + _step - 1)"
        advance_expr = (
            f"if({boundary_expr} <= array({time}, {tie}), _passed + _step, _passed)"
        )
        return f"coalesce({self._looked_up(time)}, aggregate(array({steps}), 0, (_passed, _step) -> {advance_expr}))"

    def _looked_up(self, time: str) -> str:
        """Build a SQL expression that looks up the slice index in the grid, or is null if it cannot be resolved.

        The grid spans only the central boundaries plus a margin, so outlier timestamps do not reduce its resolution.
        """
        times = [boundary_time for boundary_time, _ in self.positions]
        low = times[len(times) // 10]
        high = times[-1 - len(times) // 10]
        n_cells = min(32 * len(times), _MAX_GRID_CELLS)
        origin = low - (high - low) // 4
        cell_width = 3 * (high - low) // (2 * n_cells) + 1
        boundaries_before = np.searchsorted(
            times, origin + cell_width * np.arange(n_cells + 1)
        ).tolist()
        slice_by_cell = [
            start if start == end else None
            for start, end in pairwise(boundaries_before)
        ]
        cell_expr = floor_div(f"({time} - ({origin}L))", cell_width)
        return f"get({array_literal(slice_by_cell, 'array<int>')}, try_cast({cell_expr} AS int))"


@dataclass(frozen=True)
class HotKeys:
    """Hot key hashes (``None`` if all keys are treated as hot) and slice boundaries for each requested ordering."""

    hashes: tuple[int, ...] | None
    cuts: tuple[Cuts, ...]

    def include(self, key: str) -> str:
        """Build a SQL predicate that matches hot keys. A hash collision only causes an extra key to be sliced."""
        if self.hashes is None:
            return "true"
        return f"(xxhash64({key}) IN ({', '.join(f'{key_hash}L' for key_hash in self.hashes)}))"


def spread(df: DataFrame, n_rows: int, *key: str) -> DataFrame:
    """Repartition about ``n_rows`` rows by key so that partition size does not grow with the input.

    The partition count is explicit because AQE coalesces partitions by compressed size and never adds any.
    """
    if fits_in_one_task(n_rows):
        return df.repartition(*key)
    return df.repartition(compute_task_count(df.sparkSession, n_rows), *key)


def fits_in_one_task(n_rows: int) -> bool:
    """Return whether ``n_rows`` is small enough that partitioning does not matter."""
    return n_rows <= ROWS_PER_TASK


def compute_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for at most ``ROWS_PER_TASK`` rows each, rounded up to a multiple of the core count."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * -(-n_rows // (n_cores * ROWS_PER_TASK))


def compute_hot_key_threshold(
    spark: SparkSession, n_rows: int, n_tasks: int = 0
) -> float:
    """Return the row count above which a key is hot: the mean shuffle partition size, capped at ``ROWS_IN_MEMORY``.

    A minimum applies because small keys are not worth splitting, and the threshold rises on very large tables
    to limit the number of hot keys. ``n_tasks`` overrides the shuffle partition count if it is greater.
    """
    min_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(_DEFAULT_MIN_HOT_ROWS)))
    return max(
        min(n_rows / _get_partition_count(spark, n_tasks), ROWS_IN_MEMORY),
        min_rows,
        n_rows / _MAX_HOT_KEYS,
    )


def find_hot_keys(
    df: DataFrame,
    n_rows: int,
    key: str,
    orderings: Sequence[tuple[str, str]],
    n_tasks: int = 0,
    held_in_memory: bool = False,
) -> HotKeys | None:
    """Return the keys whose estimated row count exceeds :func:`compute_hot_key_threshold`, or ``None`` if none do.

    Each ordering is a pair of ``bigint`` expressions, time and tiebreaker; rows with a null time are ignored.
    If non-hot keys will be ``held_in_memory`` and the table is so large that they might not fit, all keys are hot.
    """
    threshold = compute_hot_key_threshold(df.sparkSession, n_rows, n_tasks)
    if n_rows <= threshold:
        return None
    fraction = min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / threshold, _MAX_SAMPLE_ROWS / n_rows)
    select_exprs = [
        f"xxhash64({key})",
        *(expr for ordering in orderings for expr in ordering),
    ]
    projected_df = df.selectExpr(
        *(f"bigint({expr}) AS c{index}" for index, expr in enumerate(select_exprs))
    )
    sample = projected_df.sample(fraction=fraction, seed=0).dropna().toArrow()
    hashes, *ordering_arrays = (column.to_numpy() for column in sample.columns)

    candidates, counts = np.unique(hashes, return_counts=True)
    all_are_hot = held_in_memory and threshold > ROWS_IN_MEMORY
    hot_hashes = (
        candidates if all_are_hot else candidates[counts / fraction > threshold]
    )
    if not hot_hashes.size:
        return None
    # Slices exchange partial totals, so cap the slice count to keep those few relative to the input rows.
    max_slices = isqrt(n_rows // min(hot_hashes.size, _MAX_HOT_KEYS)) // 2 + 1
    hot_mask = np.isin(hashes, hot_hashes)
    n_partitions = _get_partition_count(df.sparkSession, int(n_tasks * hot_mask.mean()))
    n_slices = min(n_partitions * _SLICES_PER_PARTITION, _MAX_SLICES, max_slices)
    step = -(-int(hot_mask.sum()) // n_slices)
    cuts = (
        Cuts(
            tuple(
                sorted(zip(times[hot_mask].tolist(), tiebreakers[hot_mask].tolist()))[
                    ::step
                ]
            )
        )
        for times, tiebreakers in zip(ordering_arrays[::2], ordering_arrays[1::2])
    )
    return HotKeys(None if all_are_hot else tuple(hot_hashes.tolist()), tuple(cuts))


def _get_partition_count(spark: SparkSession, at_least: int) -> int:
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
        at_least,
    )
