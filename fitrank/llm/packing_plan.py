"""Plan sequence packing using only the histogram of piece lengths.

All combinations of a few lengths that fill a window exactly are enumerated, and non-negative least
squares finds the repeat counts that best match the histogram (Krell et al., 2021). The counts are
rounded, and the remaining pieces are packed with best-fit decreasing. Planning time and plan size
depend on the window size, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Layout(NamedTuple):
    """A pattern of (length, count) `runs` and `free` unused tokens, used by `repeats` sequences."""

    free: int
    runs: tuple[tuple[int, int], ...]
    repeats: int


class Slot(NamedTuple):
    """The placement of `pieces` same-length pieces with consecutive ranks from `first_rank`.

    The first starts at `position`, a global offset across all sequences. `per_sequence` pieces are
    placed contiguously, and the next group takes the same offsets in the following sequence.
    """

    length: int
    first_rank: int
    pieces: int
    position: int
    per_sequence: int

    def crosses(self, window: int) -> bool:
        return self.position % window + self.per_sequence * self.length > window


def plan_slots(
    histogram: np.ndarray, depth: int, max_padding_ratio: float
) -> list[Slot]:
    """Plan slots for all pieces. `histogram[n]` counts length n; the last index is the window size.

    If padding would exceed `max_padding_ratio` by at least one full sequence, layouts above that
    ratio are discarded. Their pieces are concatenated across sequence boundaries instead.
    """
    window = len(histogram) - 1
    exact_layouts, remaining = plan_exact_layouts(histogram, depth)
    layouts = [*exact_layouts, *best_fit_decreasing(remaining)]
    padding = sum(layout.free * layout.repeats for layout in layouts)
    if padding >= window + max_padding_ratio * (histogram @ np.arange(window + 1)):
        concat_counts = Counter()
        for free, runs, repeats in layouts:
            if free > max_padding_ratio * window:
                for length, count in runs:
                    concat_counts[length] += count * repeats
        layouts = [
            layout for layout in layouts if layout.free <= max_padding_ratio * window
        ]
        layouts.append(Layout(0, tuple(concat_counts.items()), 1))
    return list(_slots(layouts, window))


def plan_exact_layouts(
    histogram: np.ndarray, depth: int
) -> tuple[list[Layout], np.ndarray]:
    """Return layouts that need no padding, and the histogram of the remaining pieces.

    Repeat counts are rounded down, then up by largest fractional part while enough pieces remain.
    """
    combinations = find_exact_combinations(histogram > 0, depth)
    repeats = non_negative_least_squares(combinations, histogram.astype(float))
    combinations, repeats = combinations[repeats > 0], repeats[repeats > 0]
    runs = [
        tuple(Counter(filter(None, lengths)).items())
        for lengths in combinations.tolist()
    ]
    remaining = histogram.tolist()
    allocations = Counter()
    requests = [(row, int(repeats[row])) for row in np.argsort(-repeats, kind="stable")]
    requests += [(row, 1) for row in np.argsort(-(repeats % 1), kind="stable")]
    for row, requested in requests:
        allocated = min(
            requested, *(remaining[length] // count for length, count in runs[row])
        )
        allocations[row] += allocated
        for length, count in runs[row]:
            remaining[length] -= allocated * count
    return [
        Layout(0, runs[row], total) for row, total in allocations.items() if total
    ], np.array(remaining)


def find_exact_combinations(present: np.ndarray, depth: int) -> np.ndarray:
    """Return all ascending rows of `depth` present lengths that sum to the window (0 = no piece)."""
    window = len(present) - 1
    allowed = np.concatenate([[True], present[1:]])
    lengths = np.flatnonzero(allowed).astype(np.int32)
    prefixes = np.zeros((1, 1), np.int32)
    for remaining_depth in range(depth, 1, -1):
        max_length = (window - prefixes.sum(axis=1, keepdims=True)) // remaining_depth
        prefix_indices, length_indices = np.nonzero(
            (lengths >= prefixes[:, -1:]) & (lengths <= max_length)
        )
        prefixes = np.column_stack([prefixes[prefix_indices], lengths[length_indices]])
    last_lengths = window - prefixes.sum(axis=1, dtype=np.int32)
    return np.column_stack([prefixes[:, 1:], last_lengths])[allowed[last_lengths]]


def non_negative_least_squares(
    combinations: np.ndarray, target: np.ndarray, tolerance: float = 1e-3
) -> np.ndarray:
    """Find repeats x >= 0 minimizing |Ax - target|, where A counts the lengths in each combination.

    Uses an active-set method: each iteration adds, for every length, the combination that most
    reduces the error, solves over the active set, and drops entries at 0. This keeps the solution
    sparse, which limits rounding loss. Stops when the relative improvement in error, or the
    residual relative to the target, falls below `tolerance`.
    """
    repeats, residual = np.zeros(len(combinations)), target.copy()
    # Random weights prevent all lengths from being combined with the same few lengths.
    jitter = np.random.default_rng(0).uniform(0.1, 1, len(combinations))
    prev_error, error = np.inf, residual @ residual
    error_threshold = max(tolerance**2 * error, 0.25)
    while len(combinations) and error_threshold < error < (1 - tolerance) * prev_error:
        gains = sum(residual[column] for column in combinations.T) * jitter
        best_gains = np.full(len(target), 1e-9)
        for column in combinations.T:
            np.maximum.at(best_gains, column, gains)
        active = np.flatnonzero(
            (gains[:, None] >= best_gains[combinations]).any(axis=1) | (repeats > 0)
        )
        repeats[active], residual = _run_projected_gradient(
            combinations[active], repeats[active], target
        )
        prev_error, error = error, residual @ residual
    return repeats


def _run_projected_gradient(
    combinations: np.ndarray, repeats: np.ndarray, target: np.ndarray, steps: int = 100
) -> tuple[np.ndarray, np.ndarray]:
    """Run accelerated projected gradient descent and return the repeat counts and residual."""
    columns = np.ascontiguousarray(combinations.T, np.intp)

    def compute_histogram(weights: np.ndarray) -> np.ndarray:
        counts = sum(np.bincount(column, weights, len(target)) for column in columns)
        counts[0] = 0
        return counts

    # The row sums of A'A bound its eigenvalues, so their inverses are safe step sizes.
    row_sums = compute_histogram(np.ones(len(repeats)))[columns].sum(axis=0)
    lookahead = repeats
    for step in range(steps):
        updated = np.maximum(
            lookahead
            + (target - compute_histogram(lookahead))[columns].sum(axis=0) / row_sums,
            0,
        )
        lookahead = updated + step / (step + 3) * (updated - repeats)
        repeats = updated
    return repeats, target - compute_histogram(repeats)


def best_fit_decreasing(histogram: np.ndarray) -> list[Layout]:
    """Pack pieces, longest first, into the fullest sequence that fits, batching equal lengths."""
    window, layouts = len(histogram) - 1, []
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            index = bisect_left(layouts, (length,))
            best_fit = (
                layouts.pop(index)
                if index < len(layouts)
                else Layout(window, (), remaining)
            )
            per_sequence = min(best_fit.free // length, remaining)
            repeats = min(best_fit.repeats, remaining // per_sequence)
            runs = (*best_fit.runs, (length, per_sequence))
            insort(
                layouts, Layout(best_fit.free - per_sequence * length, runs, repeats)
            )
            if best_fit.runs and repeats < best_fit.repeats:
                insort(layouts, best_fit._replace(repeats=best_fit.repeats - repeats))
            remaining -= per_sequence * repeats
    return layouts


def _slots(layouts: list[Layout], window: int) -> Iterator[Slot]:
    next_rank, num_sequences = Counter(), 0
    for _, runs, repeats in layouts:
        position = num_sequences * window
        for length, count in runs:
            yield Slot(length, next_rank[length], count * repeats, position, count)
            next_rank[length] += count * repeats
            position += length * count
        num_sequences += repeats
