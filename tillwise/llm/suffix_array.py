"""Find maximal repeats in an integer sequence using a suffix array.

The sequence must end with a unique sentinel symbol.
"""

from collections.abc import Iterator

import numpy as np

from tillwise.llm.tasks import run_start_mask


def find_longest_maximal_repeats(symbols: np.ndarray, min_length: int) -> np.ndarray:
    """Return the length of the longest maximal repeat starting at each position, or 0 if below ``min_length``.

    Each longest common prefix (LCP) interval is a right-maximal repeat. It is maximal if its suffixes are not all
    preceded by the same symbol, in which case every enclosing interval is maximal too. Each maximal interval therefore
    adds to its suffixes only the difference between its prefix length and its parent's.
    """
    suffix_array = build_suffix_array(symbols)
    lcp = np.append(build_lcp_array(symbols, suffix_array), 0)
    lcp[lcp < min_length] = 0
    intervals = np.fromiter(_lcp_intervals(lcp), np.dtype((np.int64, 3)))
    left_context = np.cumsum(run_start_mask(symbols[suffix_array - 1]))
    lengths, starts, ends = intervals[
        left_context[intervals[:, 1]] != left_context[intervals[:, 2] - 1]
    ].T

    increments = lengths - np.maximum(lcp[starts], lcp[ends])
    deltas = np.zeros(len(lcp), np.int64)
    np.add.at(deltas, starts, increments)
    np.subtract.at(deltas, ends, increments)
    repeat_lengths = np.empty(len(suffix_array), np.int64)
    repeat_lengths[suffix_array] = np.cumsum(deltas[:-1])
    return repeat_lengths


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes in each round."""
    suffix_array = np.argsort(symbols)
    rank = np.empty(len(suffix_array), np.int64)
    pending = np.arange(len(suffix_array))
    keys = symbols[suffix_array]
    width = 1
    while len(pending):
        is_run_start = run_start_mask(keys)
        rank[suffix_array[pending]] = np.maximum.accumulate(
            np.where(is_run_start, pending, 0)
        )
        pending = pending[~(is_run_start & np.roll(is_run_start, -1))]
        tied_suffixes = suffix_array[pending]
        keys = rank[tied_suffixes] * len(suffix_array) + rank[tied_suffixes + width]
        key_order = np.argsort(keys)
        suffix_array[pending], keys, width = (
            tied_suffixes[key_order],
            keys[key_order],
            2 * width,
        )
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix length between each suffix in ``suffix_array`` and its predecessor.

    If both suffixes are preceded by the same symbol, their match ends where the previous position's match does. Only
    the remaining (irreducible) pairs are compared, and their match lengths sum to O(n log n) for any input.
    """
    positions = np.arange(len(suffix_array))
    predecessor = np.empty_like(suffix_array)
    predecessor[suffix_array] = np.roll(suffix_array, 1)
    match_end = positions.copy()
    pending = np.flatnonzero(symbols[positions - 1] != symbols[predecessor - 1])
    width = 1
    while len(pending):
        indices = match_end[pending, None] + np.arange(width)
        predecessor_indices = indices + (predecessor[pending] - pending)[:, None]
        is_equal = symbols.take(indices, mode="clip") == symbols.take(
            predecessor_indices, mode="clip"
        )
        all_equal = is_equal.all(axis=1)
        match_end[pending] += np.where(all_equal, width, is_equal.argmin(axis=1))
        pending, width = pending[all_equal], 2 * width
    return (np.maximum.accumulate(match_end) - positions)[suffix_array]


def _lcp_intervals(lcp: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Yield each maximal range of suffixes with a common prefix as (prefix length, start rank, exclusive end rank)."""
    open_intervals: list[tuple[int, int]] = []
    change_points = np.flatnonzero(np.diff(lcp, prepend=0))
    for rank, length in zip(
        change_points.tolist(), lcp[change_points].tolist(), strict=True
    ):
        start = rank - 1
        while open_intervals and open_intervals[-1][0] > length:
            prefix_length, start = open_intervals.pop()
            yield prefix_length, start, rank
        if length > (open_intervals[-1][0] if open_intervals else 0):
            open_intervals.append((length, start))
