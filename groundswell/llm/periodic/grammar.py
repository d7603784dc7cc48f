"""Re-Pair grammar compression (Larsson and Moffat 1999).

Re-Pair replaces the most frequent pair with a new symbol until no pair repeats. A pair that is more
frequent than every pair it overlaps remains so until it is replaced. All such pairs can therefore
be replaced in the same round, which builds the Re-Pair grammar in a few dozen vectorised passes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from groundswell.llm.words import enumerate_ranges, find_true_runs


class Grammar(NamedTuple):
    """Binary production rules and the positions where each occurs in the derivation.

    A rule expands to `lengths` words, the first `boundaries` of which come from its left symbol.
    `positions` is grouped in rule order, with `uses` entries for each rule.
    """

    lengths: np.ndarray
    boundaries: np.ndarray
    uses: np.ndarray
    positions: np.ndarray


def build_re_pair_grammar(word_ids: np.ndarray, sizes: np.ndarray) -> Grammar:
    """Build one grammar for sequences of the given `sizes`, at least one of which must be 2 or more.

    The sequences are concatenated in `word_ids`, and no rule spans two of them. The symbols left in
    each sequence after Re-Pair are merged into a balanced binary tree, so every gap between
    adjacent words is the boundary of some rule.
    """
    return Grammar(*map(np.concatenate, zip(*_iter_pairing_rounds(word_ids, sizes))))


def _iter_pairing_rounds(word_ids: np.ndarray, sizes: np.ndarray) -> Iterator[Grammar]:
    symbols, offsets = word_ids.astype(np.int64), np.arange(len(word_ids) + 1)
    has_predecessor = enumerate_ranges(sizes)[1] > 0
    next_symbol = symbols.max() + 1
    rng = np.random.default_rng(0)
    is_compressing = True
    while (can_pair := has_predecessor[offsets[1:-1]]).any():
        if is_compressing:
            indices, counts = _most_frequent_pairs(symbols, can_pair, rng)
            is_compressing = len(counts) > 0
        else:
            indices = _select_non_overlapping(can_pair)
            counts = np.ones(len(indices), np.intp)
        representatives = indices[np.cumsum(counts) - 1]
        starts, splits, ends = (offsets[representatives + step] for step in range(3))
        yield Grammar(ends - starts, splits - starts, counts, offsets[indices])
        symbols[indices] = next_symbol + enumerate_ranges(counts)[0]
        next_symbol += len(counts)
        symbols, offsets = np.delete(symbols, indices + 1), np.delete(
            offsets, indices + 1
        )


def _most_frequent_pairs(
    symbols: np.ndarray, can_pair: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and counts of repeated pairs that outrank every overlapping pair.

    Pairs are ranked by frequency. Ties are broken randomly, which keeps the rules of a long repeat
    balanced.
    """
    equals_next = can_pair & (symbols[:-1] == symbols[1:])
    indices = np.append(
        np.flatnonzero(can_pair & ~equals_next), _select_non_overlapping(equals_next)
    )
    pair_keys = symbols[indices] << 32 | symbols[indices + 1]
    order = np.argsort(pair_keys)
    indices = indices[order]
    group_starts = np.flatnonzero(np.diff(pair_keys[order], prepend=-1))
    counts = np.diff(group_starts, append=len(indices))

    ranks = counts * len(counts) + rng.permutation(len(counts))
    rank_at = np.zeros(len(symbols), np.int64)
    rank_at[indices] = ranks.repeat(counts)
    max_overlap_ranks = np.maximum.reduceat(
        np.maximum(rank_at[indices - 1], rank_at[indices + 1]), group_starts
    )
    is_selected = (counts > 1) & (ranks > max_overlap_ranks)
    return indices[is_selected.repeat(counts)], counts[is_selected]


def _select_non_overlapping(mask: np.ndarray) -> np.ndarray:
    """Return every other index in each run of true values, so the selected pairs do not overlap."""
    starts, ends = find_true_runs(mask)
    run_ids, steps = enumerate_ranges((ends - starts + 1) // 2)
    return starts[run_ids] + 2 * steps
