"""Compute longest previous factors (LPF) from a suffix array (Crochemore and Ilie, 2008).

Among suffixes that start earlier, the one with the longest common prefix (LCP) is the nearest in
suffix order, on either side. Each suffix's longest earlier match can therefore be found from the
previous and next smaller positions in the suffix array.
"""

import numpy as np

from cratehouse.llm.arrays import run_bounds


def longest_previous_factors(suffixes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return each row's maximum LCP length with any row at a strictly smaller position.

    Each row holds the bytes of a suffix, truncated to the maximum match length of interest.
    Positions must be non-negative.
    """
    order, lcp = suffix_array(suffixes)
    suffix_positions = positions[order]
    prev_match = _match_with_previous_smaller(suffix_positions, lcp)
    next_match = _match_with_previous_smaller(
        suffix_positions[::-1], np.roll(lcp, -1)[::-1]
    )[::-1]
    factors = np.empty_like(lcp)
    factors[order] = np.maximum(prev_match, next_match)
    return factors


def suffix_array(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the rows and each sorted row's LCP length with its predecessor."""
    count, max_length = suffixes.shape
    padded = np.zeros((count, max_length // 8 * 8 + 8), np.uint8)
    padded[:, :max_length] = suffixes
    prefixes = padded.view(">u8")[:, 0].astype(np.uint64)
    order = np.argsort(prefixes)
    lcp = _common_prefixes(padded.take(order, axis=0), max_length)

    # Rows with the same 8-byte prefix are usually identical. Run the slower full-row sort only
    # on groups that differ after the prefix.
    tie_bounds = run_bounds(prefixes[order])
    needs_sort = np.logical_or.reduceat(
        (lcp >= 8) & (lcp < max_length), tie_bounds[:-1]
    )
    unsorted = np.flatnonzero(np.repeat(needs_sort, np.diff(tie_bounds)))
    rows = padded.take(order[unsorted], axis=0)
    tie_order = np.argsort(rows.view(f"V{rows.shape[1]}").ravel())
    order[unsorted] = order[unsorted[tie_order]]
    within_tie = lcp[unsorted] >= 8
    lcp[unsorted[within_tie]] = _common_prefixes(
        rows.take(tie_order, axis=0), max_length
    )[within_tie]
    return order, lcp


def _common_prefixes(rows: np.ndarray, max_length: int) -> np.ndarray:
    differs = np.ones(rows.shape, bool)
    np.not_equal(rows[1:], rows[:-1], out=differs[1:])
    differs[:, max_length] = True
    return differs.argmax(axis=1).astype(np.int32)


def _match_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return the range minimum of ``lcp`` back to the previous smaller position, or 0 if none.

    Uses binary lifting, vectorized over all rows: strides double until they overshoot, then halve.
    """
    positions, lcp = np.insert(positions, 0, -1), np.insert(lcp, 0, 0)
    match_lengths = lcp.copy()
    cursors = np.arange(len(positions)) - 1

    def jump_back(
        rows: np.ndarray, stride: int, min_pos: np.ndarray, min_lcp: np.ndarray
    ) -> np.ndarray:
        rows = rows[min_pos[cursors[rows]] >= positions[rows]]
        match_lengths[rows] = np.minimum(match_lengths[rows], min_lcp[cursors[rows]])
        cursors[rows] -= stride
        return rows

    rows, stride, min_pos, min_lcp = np.arange(1, len(positions)), 1, positions, lcp
    levels = []
    while len(rows := jump_back(rows, stride, min_pos, min_lcp)):
        levels.append((rows, stride, min_pos, min_lcp))
        min_pos, min_lcp = (
            np.concatenate(
                [minima[:stride], np.minimum(minima[stride:], minima[:-stride])]
            )
            for minima in (min_pos, min_lcp)
        )
        stride *= 2
    for level in reversed(levels):
        jump_back(*level)
    return match_lengths[1:]
