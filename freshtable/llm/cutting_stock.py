"""Select bin-packing patterns for a histogram of widths using column generation.

Follows Gilmore and Gomory, "A linear programming approach to the cutting-stock problem" (1961).
Runtime depends on the number of distinct widths, not on the number of pieces.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_OPTIMALITY_GAP = 5e-4
_MAX_PRICING_ROUNDS = 200
_POOL_PER_WIDTH = 3
_EPSILON = 1e-7


class Pattern(NamedTuple):
    """The piece count per width in one bin, and the number of bins that use this pattern."""

    pieces: dict[int, int]
    bins: int


def choose_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns with exactly one slot per piece, using a near-minimal number of bins.

    The LP solution is rounded down. The residual demand, less than one bin per pattern, is packed
    with first-fit decreasing.
    """
    if not histogram:
        return []
    widths = np.array(sorted(histogram))
    remaining = np.array([histogram[width] for width in widths], dtype=np.int64)
    columns, amounts = solve_relaxation(widths, remaining, capacity)
    rounded = [
        (column, _fill_bins(remaining, column, num_bins))
        for column, num_bins in zip(columns, amounts)
    ]
    return [
        Pattern(
            dict(zip(widths[column > 0].tolist(), column[column > 0].tolist())),
            num_bins,
        )
        for column, num_bins in [
            *rounded,
            *_first_fit_decreasing(widths, remaining, capacity),
        ]
        if num_bins
    ]


def solve_relaxation(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns (one per row) and fractional bin counts that meet the demand exactly.

    Solves the LP relaxation over a pool of patterns, then uses the dual prices in a knapsack
    subproblem to generate better ones. Converges once the bin count is within 0.05% of a proven
    lower bound.
    """
    basis = _Basis(capacity // widths, demand)
    pool = np.array(
        [column for column, _ in _first_fit_decreasing(widths, demand, capacity)],
        dtype=float,
    )
    lower_bound = float(widths @ demand) / capacity
    for _ in range(_MAX_PRICING_ROUNDS):
        new_columns = _price_columns(widths, basis.prices, capacity)
        num_bins = basis.amounts.sum()
        lower_bound = max(lower_bound, num_bins / (new_columns @ basis.prices).max())
        if num_bins <= lower_bound * (1 + _OPTIMALITY_GAP):
            break
        top_indices = np.argsort(pool @ basis.prices)[-_POOL_PER_WIDTH * len(widths) :]
        pool = np.vstack([pool[top_indices], new_columns])
        basis.optimize(pool)
    return basis.columns, basis.amounts


class _Basis:
    """A revised simplex basis, initialized with single-width patterns."""

    def __init__(self, pieces_per_bin: np.ndarray, demand: np.ndarray):
        self.columns = np.diag(pieces_per_bin)
        self.amounts = demand / pieces_per_bin
        self.prices = 1 / pieces_per_bin
        self._inverse = np.diag(1 / pieces_per_bin)

    def optimize(self, pool: np.ndarray) -> None:
        """Pivot until no pattern in the pool has a dual value above its cost of one bin."""
        for _ in range(2 * len(pool)):
            values = pool @ self.prices
            if values.max() <= 1 + _OPTIMALITY_GAP / 2:
                return
            self._bring_in(pool[values.argmax()])

    def _bring_in(self, column: np.ndarray) -> None:
        nonzero = np.flatnonzero(column)
        direction = self._inverse[:, nonzero] @ column[nonzero]
        candidates = np.flatnonzero(direction > _EPSILON)
        # The small offset breaks ties in favor of the largest pivot, for numerical stability.
        leaving = candidates[
            ((self.amounts[candidates] + 1e-9) / direction[candidates]).argmin()
        ]
        step = self.amounts[leaving] / direction[leaving]
        pivot_row = self._inverse[leaving] / direction[leaving]

        changed_rows = np.flatnonzero(np.abs(direction) > 1e-12)
        self._inverse[changed_rows] -= np.outer(direction[changed_rows], pivot_row)
        self._inverse[leaving] = pivot_row
        self.prices += (1 - direction.sum()) * pivot_row
        self.amounts = np.maximum(self.amounts - step * direction, 0)
        self.amounts[leaving] = step
        self.columns[leaving] = column


def _price_columns(widths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve one unbounded knapsack to find the highest-value pattern containing each width."""
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(widths)))
    for size in range(widths[0], capacity + 1):
        num_feasible = widths.searchsorted(size, side="right")
        candidate_values = (
            prices[:num_feasible] + best_values[size - widths[:num_feasible]]
        )
        best_idx = candidate_values.argmax()
        if candidate_values[best_idx] > 0:
            best_values[size] = candidate_values[best_idx]
            best_patterns[size] = best_patterns[size - widths[best_idx]]
            best_patterns[size, best_idx] += 1
    return best_patterns[capacity - widths] + np.eye(len(widths))


def _first_fit_decreasing(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield each first-fit decreasing pattern with its bin count."""
    remaining = demand.copy()
    while remaining.any():
        column = np.zeros_like(remaining)
        free_capacity = capacity
        while len(
            feasible := np.flatnonzero((widths <= free_capacity) & (column < remaining))
        ):
            widest = feasible[-1]
            column[widest] = min(remaining[widest], free_capacity // widths[widest])
            free_capacity -= column[widest] * widths[widest]
        yield column, _fill_bins(remaining, column, np.inf)


def _fill_bins(remaining: np.ndarray, column: np.ndarray, max_bins: float) -> int:
    """Fill up to ``max_bins`` whole bins with a pattern, decrementing ``remaining`` in place."""
    num_bins = int(
        min(max_bins + _EPSILON, (remaining[column > 0] // column[column > 0]).min())
    )
    remaining -= num_bins * column
    return num_bins
