"""Merge two arrays of token end offsets in independent, equal-sized segments (Odeh et al. 2012).

The merge is a path through the grid of A and B tokens. It has one move for each pair of overlapping
tokens, recording which of the two ends first. A group closes where both end at the same offset.
"""

import numpy as np

A_ENDS, B_ENDS = 1, 2
BOTH_END = A_ENDS | B_ENDS

PIECE_STEPS = 64


def merge_path(
    a_ends: np.ndarray, b_ends: np.ndarray, steps: int = PIECE_STEPS
) -> np.ndarray:
    """Return the merge moves for two ascending arrays of byte offsets with the same last value.

    Each segment merges exactly `steps` offsets, however they are distributed across sides or texts.
    All segments therefore advance in lockstep, and one long text is as fast as many short ones.
    """
    total = len(a_ends) + len(b_ends)
    diagonals = np.arange(0, total, steps)
    a_starts = split_diagonals(a_ends, b_ends, diagonals)
    ends, moves = _merge_pieces(a_ends, b_ends, a_starts, diagonals - a_starts, steps)
    path = _stitch_pieces(ends, moves)[:total]
    return path[path != 0]


def split_diagonals(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """Binary search each diagonal `d` for how many of the first `d` merged offsets come from A."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        is_a_first = a_ends[mid] <= b_ends[diagonals[active] - mid - 1]
        low[active[is_a_first]] = mid[is_a_first] + 1
        high[active[~is_a_first]] = mid[~is_a_first]
    return low


def _merge_pieces(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    a_pos: np.ndarray,
    b_pos: np.ndarray,
    steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the end offset and move of each overlap, with one column per segment."""
    # The last segment can overrun the inputs, so pad them with a value above any real offset.
    padding = np.full(steps, np.iinfo(np.int32).max, np.int32)
    a_ends, b_ends = np.append(a_ends, padding), np.append(b_ends, padding)
    ends, moves = (
        np.empty((steps, len(a_pos)), dtype) for dtype in (a_ends.dtype, np.uint8)
    )
    for step in range(steps):
        a_end = a_ends.take(a_pos)
        b_end = b_ends.take(b_pos)
        from_a = a_end <= b_end
        ends[step], moves[step] = np.minimum(a_end, b_end), B_ENDS - from_a.view(
            np.uint8
        )
        a_pos, b_pos = a_pos + from_a, b_pos + ~from_a
    _close_groups(ends[:-1] == ends[1:], moves[:-1], moves[1:])
    return ends, moves


def _stitch_pieces(ends: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Concatenate the segments, so that a group left open by one continues in the next.

    A diagonal can also split two equal offsets. Neither segment detects that tie, so the group is
    closed here.
    """
    _close_groups(ends[-1, :-1] == ends[0, 1:], moves[-1, :-1], moves[0, 1:])
    return moves.T.ravel()


def _close_groups(
    is_tie: np.ndarray, first_moves: np.ndarray, second_moves: np.ndarray
) -> None:
    """Resolve ties in place: the first move closes a group, and the second is zeroed (no link)."""
    first_moves |= is_tie * np.uint8(BOTH_END)
    second_moves *= ~is_tie
