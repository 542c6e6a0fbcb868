"""Repeat detection in integer sequences using suffix arrays. Memory use is linear regardless of repeat length."""

import numpy as np

from searchlake.llm.batches import run_starts

COMPARISON_BATCH_SIZE = 1 << 20


def maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending start and end offsets of repeat occurrences not contained in a longer repeat occurrence.

    The last symbol must be a unique sentinel. The longest repeat starting at a suffix has the depth of its innermost
    LCP interval, which is the larger of its two adjacent LCP values. That repeat is maximal unless the one starting
    one symbol earlier extends as far.
    """
    if len(symbols) < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    suffix_order = suffix_array(symbols)
    lcp = lcp_array(symbols, suffix_order)
    repeat_lengths = np.empty_like(suffix_order)
    repeat_lengths[suffix_order] = np.maximum(lcp, np.append(lcp[1:], 0))
    ends = repeat_lengths + np.arange(len(symbols))
    starts = np.flatnonzero(run_starts(ends) & (repeat_lengths > 0))
    return starts, ends[starts]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. `starts` and `ends` must both be sorted in ascending order."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes (Larsson and Sadakane, 2007)."""
    size = len(symbols)
    suffix_order = np.arange(size)
    rank = np.empty(size, np.int64)
    tied_indices = np.arange(size)
    keys, prefix_length = symbols, 1
    while len(tied_indices):
        key_order = np.argsort(keys)
        suffix_order[tied_indices] = suffixes = suffix_order[tied_indices[key_order]]
        is_group_start = run_starts(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(tied_indices * is_group_start)
        tied_indices = tied_indices[
            ~(is_group_start & np.append(is_group_start[1:], True))
        ]
        keys = (
            rank[suffix_order[tied_indices]] * size
            + rank[suffix_order[tied_indices] + prefix_length]
        )
        prefix_length *= 2
    return suffix_order


def lcp_array(symbols: np.ndarray, suffix_order: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix in `suffix_order` and its predecessor.

    Only irreducible pairs, those preceded by different symbols, are compared (Kärkkäinen, Manzini and Puglisi, 2009).
    Any other pair's match ends at the same offset as that of the pair starting one symbol earlier.
    """
    first_symbols = symbols[suffix_order]
    preceding_symbols = symbols[suffix_order - 1]
    irreducible = np.flatnonzero(
        ~run_starts(first_symbols) & run_starts(preceding_symbols)
    )
    suffixes = suffix_order[irreducible]
    deltas = suffix_order[irreducible - 1] - suffix_order[irreducible]
    ends, window_size = np.arange(len(symbols)), 1
    ends[suffixes] += 1
    while len(suffixes):
        window = ends[suffixes, None] + np.arange(window_size)
        matches = symbols.take(window, mode="clip") == symbols.take(
            window + deltas[:, None], mode="clip"
        )
        is_full_match = matches.all(axis=1)
        ends[suffixes] += np.where(is_full_match, window_size, matches.argmin(axis=1))
        suffixes = suffixes[is_full_match]
        deltas = deltas[is_full_match]
        window_size = min(
            2 * window_size, 1 + COMPARISON_BATCH_SIZE // (1 + len(suffixes))
        )
    return np.maximum.accumulate(ends)[suffix_order] - suffix_order
