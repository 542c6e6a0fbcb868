"""Plan sequence packing patterns and their repeat counts, following Krell, Kosec, Perez and Fitzgibbon (2021).

The plan is computed from a length histogram, so its cost does not grow with corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping

import numpy as np

# Number of most frequent lengths used to build patterns. Other lengths are packed with the residuals.
FITTED_LENGTHS = 2048
MAX_FIT_STEPS = 200
SWEEPS_PER_STEP = 3
# Convergence tolerances for the change in any pattern's count: in sequences, and as a fraction of the largest count.
ABSOLUTE_TOLERANCE = 0.02
RELATIVE_TOLERANCE = 1e-4
# Counts are rounded up by at most this much. Best-fit packing makes better use of the pieces of a fractional sequence.
ROUNDING = 0.25

# The ordered piece lengths in one sequence.
Pattern = tuple[int, ...]


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Pattern, int]]:
    """Return (pattern, repeat count) pairs that use each length exactly as often as it occurs in `histogram`."""
    remaining = Counter(histogram)
    plan = [((capacity,), remaining.pop(capacity))] if capacity in remaining else []
    frequent_lengths = sorted(
        remaining, key=lambda length: (-remaining[length], length)
    )[:FITTED_LENGTHS]
    target_counts = np.zeros(capacity + 1)
    target_counts[frequent_lengths] = [remaining[length] for length in frequent_lengths]
    fitted_counts = fit_counts(
        enumerate_full_patterns(np.flatnonzero(target_counts), capacity), target_counts
    )
    # Long pieces fit the fewest patterns, so their patterns take priority when rounding over-allocates a length.
    for pattern, count in sorted(fitted_counts.items(), reverse=True):
        length_counts = Counter(pattern)
        if count := min(
            int(count + ROUNDING),
            *(remaining[length] // copies for length, copies in length_counts.items()),
        ):
            plan.append((pattern, count))
            remaining.subtract(
                {length: copies * count for length, copies in length_counts.items()}
            )
    return plan + pack_residuals(+remaining, capacity)


def enumerate_full_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return all pairs and triples of `lengths` that sum to `capacity`, each longest first. Pairs are padded with 0."""
    first, second = (
        grid.ravel() for grid in np.meshgrid(lengths, lengths, indexing="ij")
    )
    third = capacity - first - second
    is_valid = (first >= second) & (second >= third) & np.isin(third, [0, *lengths])
    return np.column_stack([first[is_valid], second[is_valid], third[is_valid]])


def fit_counts(patterns: np.ndarray, target_counts: np.ndarray) -> dict[Pattern, float]:
    """Fit pattern repeat counts to the per-length `target_counts` using non-negative least squares.

    Coordinate descent runs over an active set. Each step groups patterns by their longest length, adds the one with
    the steepest gradient from each group, and drops patterns whose count fell to zero. The solution is sparse, so
    rounding introduces little error.
    """
    counts: dict[Pattern, float] = {}
    if not len(patterns):
        return counts
    residuals = target_counts.tolist()
    tolerance = max(ABSOLUTE_TOLERANCE, RELATIVE_TOLERANCE * target_counts.max())
    pattern_groups = np.split(
        np.arange(len(patterns)), np.flatnonzero(np.diff(patterns[:, 0])) + 1
    )
    first, second, third = patterns.T.copy()
    max_delta = 0.0
    for _ in range(MAX_FIT_STEPS):
        residual_array = np.array(residuals)
        neg_gradient = (
            residual_array[first] + residual_array[second] + residual_array[third]
        )
        if max(neg_gradient.max() / patterns.shape[1], max_delta) < tolerance:
            break
        for group in reversed(pattern_groups):
            if neg_gradient[steepest := group[neg_gradient[group].argmax()]] > 0:
                counts.setdefault(tuple(filter(None, patterns[steepest].tolist())), 0.0)
        for _ in range(SWEEPS_PER_STEP):
            max_delta = _coordinate_descent_sweep(counts, residuals)
        counts = {pattern: count for pattern, count in counts.items() if count > 0}
    return counts


def pack_residuals(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Pattern, int]]:
    """Pack lengths using best-fit decreasing, updating sequences with the same pattern in bulk."""
    groups: list[tuple[int, Pattern, int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_fit = bisect_left(groups, (length,))
            free_space, pattern, available = (
                groups.pop(best_fit)
                if best_fit < len(groups)
                else (capacity, (), remaining)
            )
            copies = min(free_space // length, remaining)
            used = min(available, remaining // copies)
            insort(
                groups,
                (free_space - copies * length, pattern + (length,) * copies, used),
            )
            if pattern and used < available:
                insort(groups, (free_space, pattern, available - used))
            remaining -= used * copies
    return [(pattern, count) for _, pattern, count in groups]


def _coordinate_descent_sweep(
    counts: dict[Pattern, float], residuals: list[float]
) -> float:
    """Update each count in place to its optimal non-negative value, and return the largest absolute change."""
    max_delta = 0.0
    for pattern, count in counts.items():
        squared_norm = sum(map(pattern.count, pattern))
        if delta := max(
            sum(map(residuals.__getitem__, pattern)) / squared_norm, -count
        ):
            counts[pattern] = count + delta
            max_delta = max(max_delta, abs(delta))
            for length in pattern:
                residuals[length] -= delta
    return max_delta
