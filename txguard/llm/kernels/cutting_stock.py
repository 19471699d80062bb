"""Cutting-stock solver using column generation (Gilmore and Gomory, 1961).

A pattern specifies how many items of each size go in one bin. The linear program that minimizes the number of
bins is solved with the revised simplex method, and a knapsack subproblem over the dual prices generates
improving patterns. Runtime depends on the bin capacity, not on the number of items.
"""

from collections.abc import Iterator

import numpy as np

_TOLERANCE = 1e-9
_RELATIVE_GAP = 5e-5
_MAX_PRICINGS = 2000

Pattern = dict[int, int]


def solve_cutting_stock(
    demand: dict[int, int], capacity: int
) -> list[tuple[Pattern, int]]:
    """Return (pattern, bin count) pairs that exactly meet the demand for each item size.

    The solution of the LP relaxation is rounded down, and the few remaining items are packed largest first.
    """
    if not demand:
        return []
    sizes = np.array(sorted(demand, reverse=True))
    remaining = np.array([demand[size] for size in sizes])
    plan = []

    def allocate_bins(pattern: np.ndarray, max_bins: float) -> None:
        nonzero = np.flatnonzero(pattern)
        n_bins = int(min(max_bins, (remaining[nonzero] // pattern[nonzero]).min()))
        if n_bins > 0:
            remaining[nonzero] -= n_bins * pattern[nonzero]
            plan.append(
                (dict(zip(sizes[nonzero].tolist(), pattern[nonzero].tolist())), n_bins)
            )

    for pattern, fractional_bins in zip(*solve_relaxation(sizes, remaining, capacity)):
        allocate_bins(pattern, fractional_bins + 1e-3)
    while remaining.any():
        allocate_bins(
            np.fromiter(_fill_largest_first(sizes, remaining, capacity), np.int64),
            np.inf,
        )
    return plan


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation, returning the basis patterns (one row per size) and their fractional bin counts.

    Stops when a lower bound shows the solution is within half a bin plus 0.005% of the optimum, or after
    2,000 pricing iterations. The solution is feasible at every iteration.
    """
    perturbed_demand = demand + 1e-6 * np.random.default_rng(0).random(
        len(sizes)
    )  # Perturb to prevent simplex cycling.
    basis = _greedy_basis(sizes, perturbed_demand, capacity)
    lower_bound = perturbed_demand @ sizes / capacity
    for _ in range(_MAX_PRICINGS):
        candidates = _best_patterns(sizes, basis.prices, capacity)
        values = candidates @ basis.prices
        lower_bound = max(lower_bound, basis.amounts.sum() / max(values.max(), 1))
        if basis.amounts.sum() <= lower_bound * (1 + _RELATIVE_GAP) + 0.5:
            break
        for candidate in candidates[np.argsort(-values, kind="stable")]:
            if candidate @ basis.prices > 1 + _TOLERANCE:
                basis.enter(candidate)
    return basis.patterns, basis.amounts


class _Basis:
    """A simplex basis: its patterns, their fractional bin counts, the dual price of each size, and the basis inverse."""

    def __init__(self, demand: np.ndarray):
        """Initialize to the identity basis, with one bin per item."""
        self.patterns = np.eye(len(demand), dtype=np.int64)
        self._inverse = np.eye(len(demand))
        self.amounts = demand.copy()
        self.prices = np.ones(len(demand))

    def enter(self, pattern: np.ndarray, leaving: int | None = None) -> None:
        """Pivot ``pattern`` into the basis at index ``leaving``, chosen by the minimum ratio test if omitted."""
        nonzero = np.flatnonzero(pattern)
        direction = self._inverse[:, nonzero] @ pattern[nonzero]
        if leaving is None:
            eligible = np.flatnonzero(direction > 1e-7)
            leaving = eligible[np.argmin(self.amounts[eligible] / direction[eligible])]
        step = self.amounts[leaving] / direction[leaving]
        pivot_row = self._inverse[leaving] / direction[leaving]
        affected_rows = np.flatnonzero(np.abs(direction) > 1e-13)
        self.prices -= (pattern @ self.prices - 1) * pivot_row
        self.amounts -= step * direction
        self._inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
        self.patterns[leaving], self.amounts[leaving], self._inverse[leaving] = (
            pattern,
            step,
            pivot_row,
        )


def _greedy_basis(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> _Basis:
    """Build an initial basis from largest-first patterns, using each until the demand for one of its sizes is met."""
    basis = _Basis(demand)
    has_demand = np.ones(len(sizes), bool)
    while has_demand.any():
        pattern = np.fromiter(
            _fill_largest_first(sizes, has_demand * capacity, capacity), np.int64
        )
        exhausted = np.where(
            pattern > 0, basis.amounts / pattern.clip(min=1), np.inf
        ).argmin()
        basis.enter(pattern, exhausted)
        has_demand[exhausted] = False
    return basis


def _best_patterns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the highest-value pattern containing each size, by solving an unbounded knapsack for all capacities."""
    values = np.zeros(capacity + 1)
    patterns = np.zeros((capacity + 1, len(sizes)), np.int64)
    for subcapacity in range(sizes.min(), capacity + 1):
        candidate_values = np.where(
            sizes <= subcapacity, prices + values[subcapacity - sizes], 0
        )
        best = candidate_values.argmax()
        if candidate_values[best] > 0:
            values[subcapacity], patterns[subcapacity] = (
                candidate_values[best],
                patterns[subcapacity - sizes[best]],
            )
            patterns[subcapacity, best] += 1
    return patterns[capacity - sizes] + np.eye(len(sizes), dtype=np.int64)


def _fill_largest_first(
    sizes: np.ndarray, demand: np.ndarray, remaining_capacity: int
) -> Iterator[int]:
    for size, available in zip(sizes.tolist(), demand.tolist()):
        count = min(available, remaining_capacity // size)
        remaining_capacity -= count * size
        yield count
