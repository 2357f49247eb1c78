"""Solve the cutting-stock problem for a size histogram by column generation (Gilmore and Gomory, 1961).

A pattern specifies how many pieces of each size go into one bin. A linear program chooses how often
to use each pattern, and a knapsack subproblem over its dual prices finds improving patterns.
Runtime depends on the number of distinct sizes and on the capacity, but not on the number of pieces.
"""

import numpy as np

# Stop at this relative optimality gap or after the maximum number of pricing rounds. Every
# intermediate solution is feasible, so stopping early only adds padding.
_OPTIMALITY_GAP = 1e-4
_MAX_PRICING_ROUNDS = 100
_SMOOTHING = 0.9
_TOLERANCE = 1e-7


def solve(
    sizes: np.ndarray, counts: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return ``(pattern, n_bins)`` pairs that pack exactly ``counts`` pieces of each size; ``sizes`` must be ascending.

    The LP solution is rounded down, and the few remaining pieces are packed first-fit decreasing.
    """
    plan, remaining = [], counts.copy()

    def apply_pattern(pattern: np.ndarray, max_bins: float) -> None:
        nonlocal remaining
        n_bins = int(
            min(max_bins, (remaining[pattern > 0] // pattern[pattern > 0]).min())
        )
        if n_bins > 0:
            plan.append((pattern, n_bins))
            remaining = remaining - n_bins * pattern

    if counts.any():
        for pattern, n_bins in zip(*solve_lp_relaxation(sizes, counts, capacity)):
            apply_pattern(pattern, n_bins + _TOLERANCE)
    while remaining.any():
        apply_pattern(_pack_largest_first(sizes, remaining, capacity), np.inf)
    return plan


def solve_lp_relaxation(
    sizes: np.ndarray, counts: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation by the revised simplex method, returning patterns and their fractional bin counts."""
    patterns, basis_inverse, n_bins = _build_greedy_basis(sizes, counts, capacity)
    lower_bound = sizes @ counts / capacity
    for _ in range(_MAX_PRICING_ROUNDS):
        prices = basis_inverse.sum(axis=0)
        best_patterns = _solve_pricing_problem(sizes, prices, capacity)
        lower_bound = max(lower_bound, n_bins.sum() / (best_patterns @ prices).max())
        if n_bins.sum() <= np.ceil(lower_bound * (1 + _OPTIMALITY_GAP)):
            break
        # Dual prices oscillate. Smoothing them towards size / capacity yields patterns that stay in the basis longer.
        stabilized_patterns = _solve_pricing_problem(
            sizes, _SMOOTHING * sizes / capacity + (1 - _SMOOTHING) * prices, capacity
        )
        for candidates in (stabilized_patterns, best_patterns):
            for _ in sizes:
                pattern_values = candidates @ basis_inverse.sum(axis=0)
                if pattern_values.max() <= 1 + _TOLERANCE:
                    break
                entering = candidates[pattern_values.argmax()]
                patterns[_pivot(basis_inverse, n_bins, entering)] = entering
    return patterns, n_bins


def _build_greedy_basis(
    sizes: np.ndarray, counts: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build an initial feasible basis, returning its patterns, its inverse and the bin counts.

    Starts with one piece per bin, then pivots in greedy patterns, each exhausting one more size. The
    inverse is updated by pivoting because ``numpy.linalg.inv`` can deadlock once Spark has forked.
    """
    patterns = np.eye(len(sizes), dtype=np.int64)
    basis_inverse = np.eye(len(sizes))
    n_bins = counts.astype(float)
    is_available = np.ones(len(sizes), bool)
    for _ in sizes:
        pattern = _pack_largest_first(sizes, is_available * capacity, capacity)
        exhausted = _pivot(basis_inverse, n_bins, pattern)
        patterns[exhausted], is_available[exhausted] = pattern, False
    return patterns, basis_inverse, n_bins


def _pivot(basis_inverse: np.ndarray, n_bins: np.ndarray, entering: np.ndarray) -> int:
    """Pivot a pattern into the basis, updating ``basis_inverse`` and ``n_bins`` in place; return the leaving index."""
    direction = basis_inverse @ entering
    eligible_rows = np.flatnonzero(direction > _TOLERANCE)
    # The tolerance breaks ratio test ties in favour of the largest, most numerically stable pivot element.
    leaving = eligible_rows[
        ((n_bins[eligible_rows] + _TOLERANCE) / direction[eligible_rows]).argmin()
    ]
    step = n_bins[leaving] / direction[leaving]
    pivot_row = basis_inverse[leaving] / direction[leaving]
    affected_rows = np.flatnonzero(np.abs(direction) > _TOLERANCE**2)
    basis_inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
    np.maximum(n_bins - step * direction, 0, out=n_bins)
    basis_inverse[leaving], n_bins[leaving] = pivot_row, step
    return leaving


def _solve_pricing_problem(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, using a single unbounded knapsack table."""
    best_value = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for size_idx, (size, price) in enumerate(zip(sizes.tolist(), prices.tolist())):
        if price <= best_value[size]:
            continue
        # Binary decomposition: groups of 1, 2, 4, ... pieces can sum to any count.
        while size <= capacity:
            candidate_value = best_value[:-size] + price
            last_added[size:][candidate_value > best_value[size:]] = size_idx
            np.maximum(best_value[size:], candidate_value, out=best_value[size:])
            size, price = 2 * size, 2 * price
    patterns = np.zeros((capacity + 1, len(sizes)))
    for sub_capacity in np.flatnonzero(last_added >= 0):
        patterns[sub_capacity] = patterns[
            sub_capacity - sizes[last_added[sub_capacity]]
        ]
        patterns[sub_capacity, last_added[sub_capacity]] += 1
    return np.eye(len(sizes)) + patterns[capacity - sizes]


def _pack_largest_first(
    sizes: np.ndarray, counts: np.ndarray, free_capacity: int
) -> np.ndarray:
    pattern = np.zeros_like(counts)
    for size_idx in np.flatnonzero(counts)[::-1]:
        pattern[size_idx] = min(counts[size_idx], free_capacity // sizes[size_idx])
        free_capacity -= pattern[size_idx] * sizes[size_idx]
    return pattern
