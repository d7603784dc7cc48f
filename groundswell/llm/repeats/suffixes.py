"""Longest previous factor (LPF) arrays (Crochemore and Ilie 2008), computed within one task.

Among the suffixes that start before a given suffix, the one with the longest common prefix (LCP)
is its nearest neighbour with a smaller position, either to the left or to the right in the suffix
array.
"""

import numpy as np
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from groundswell.llm.words import to_binary_array


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and source position of the longest earlier match at each position.

    Only the suffixes at `starts` are considered. Each must have at least `depth` bytes, and only
    the first `depth` are compared. The source position is undefined where the length is 0.
    """
    positions, lcp = build_suffix_array(data, starts, depth)
    left_sources, left_lcp = _previous_smaller_values(positions, lcp)
    right_sources, right_lcp = (
        array[::-1] for array in _previous_smaller_values(positions[::-1], lcp[::-1])
    )
    lengths, sources = np.zeros((2, len(data)), np.intp)
    lengths[positions] = np.maximum(left_lcp, right_lcp)
    sources[positions] = np.where(left_lcp >= right_lcp, left_sources, right_sources)
    return lengths, sources


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return `starts` sorted by suffix, and the LCP length of each suffix with the next."""
    prefixes = sliding_window_view(data, depth)
    sort_keys = to_binary_array(
        prefixes[starts].ravel(), np.arange(len(starts) + 1) * depth
    )
    positions = starts[pc.sort_indices(sort_keys).to_numpy()]
    sorted_prefixes = prefixes[positions]
    mismatches = np.ones((len(starts) - 1, depth + 1), bool)
    np.not_equal(sorted_prefixes[:-1], sorted_prefixes[1:], out=mismatches[:, :depth])
    return positions, mismatches.argmax(axis=1)


def _previous_smaller_values(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's nearest smaller position to the left, and the minimum `lcp` in between.

    Uses vectorised pointer jumping: a suffix that points at a larger position takes over that
    entry's pointer. A suffix stops searching once its common prefix length reaches 0.
    """
    nearest = np.arange(len(positions)) - 1
    min_lcp = np.append(0, lcp)
    active = np.flatnonzero(min_lcp)
    while len(active):
        is_larger = positions[nearest[active]] > positions[active]
        active = active[is_larger & (min_lcp[active] > 0)]
        skipped = nearest[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[skipped])
        nearest[active] = nearest[skipped]
    return positions[nearest], min_lcp
