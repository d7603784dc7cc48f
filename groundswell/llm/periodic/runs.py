"""Find the maximal periodic runs in word sequences using their grammar.

Every run is fully contained in some lowest node of the derivation tree, so it crosses the boundary
between that rule's two symbols. Each rule is searched once, regardless of how often it occurs.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from groundswell.llm.periodic.grammar import Grammar, build_re_pair_grammar
from groundswell.llm.words import (
    TokenizedTexts,
    enumerate_ranges,
    lengths_to_offsets,
    slices_by_size,
    find_true_runs,
)

_PERIODS_PER_CHUNK = 1 << 18


@dataclass(frozen=True)
class RunRule:
    """Run thresholds: at least `min_words` words and `min_repeats` times the smallest period."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if min(self.min_words, self.min_repeats) < 2:
            raise ValueError("a run needs at least two words and two repeats")


class Runs(NamedTuple):
    """Half-open spans from `starts` to `ends` in which words `periods` apart are equal."""

    starts: np.ndarray
    ends: np.ndarray
    periods: np.ndarray

    def take(self, indexer: np.ndarray) -> "Runs":
        """Select runs by index array or boolean mask."""
        return Runs(*(column[indexer] for column in self))


def find_runs(tokens: TokenizedTexts, rule: RunRule) -> Runs:
    """Return all maximal runs, sorted by start and period, as offsets into the concatenated words."""
    starts, sizes = _find_candidate_spans(tokens, rule)
    if not len(sizes):
        return Runs(*np.empty((3, 0), np.intp))
    span_ids, offsets = enumerate_ranges(sizes)
    source_indices = starts[span_ids] + offsets
    codes = tokens.codes[source_indices]
    grammar = build_re_pair_grammar(codes, sizes)
    block_ids = _BlockIds(codes, sizes.max())
    max_periods = np.where(
        grammar.lengths < rule.min_words, 0, grammar.lengths // rule.min_repeats
    )
    rule_offsets = lengths_to_offsets(grammar.uses)
    results = []
    for chunk in slices_by_size(max_periods, _PERIODS_PER_CHUNK):
        rule_ids, shifts = enumerate_ranges(max_periods[chunk])
        rule_ids, runs = _find_crossing_runs(
            grammar, rule_offsets, block_ids, rule_ids + chunk.start, shifts + 1, rule
        )
        run_ids, occurrences = enumerate_ranges(grammar.uses[rule_ids])
        positions = source_indices[
            grammar.positions[rule_offsets[rule_ids[run_ids]] + occurrences]
        ]
        results.append(
            (
                positions + runs.starts[run_ids],
                positions + runs.ends[run_ids],
                runs.periods[run_ids],
            )
        )
    return _merge_maximal_runs(
        Runs(*map(np.concatenate, zip(*results))), len(tokens.codes)
    )


def _find_candidate_spans(
    tokens: TokenizedTexts, rule: RunRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and size of each span that could contain a run.

    Every bigram in a run occurs at least `min_repeats` - 1 times in its text. No run crosses a
    rarer bigram, so texts are split there, and spans too short for a run are filtered out.
    """
    rows = tokens.rows()
    vocab_size = len(tokens.vocabulary)
    bigram_keys = (
        rows[:-1] * vocab_size + tokens.codes[:-1]
    ) * vocab_size + tokens.codes[1:]
    _, bigram_ids, counts = np.unique(
        bigram_keys, return_inverse=True, return_counts=True
    )
    starts, ends = find_true_runs(
        (counts[bigram_ids] >= rule.min_repeats - 1) & (rows[:-1] == rows[1:])
    )
    sizes = ends - starts + 1
    return starts[sizes >= rule.min_words], sizes[sizes >= rule.min_words]


class _BlockIds:
    """Prefix-doubling ids for blocks of 1, 2, 4, ... words. Equal ids mean identical blocks."""

    def __init__(self, codes: np.ndarray, longest: int) -> None:
        self.names = [codes]
        while 2 * (half := 1 << len(self.names) - 1) < longest:
            half_ids = self.names[-1].astype(np.int64)
            _, ids = np.unique(
                half_ids[:-half] << 32 | half_ids[half:], return_inverse=True
            )
            self.names.append(ids.astype(np.int32))

    def agree(
        self,
        positions: np.ndarray,
        periods: np.ndarray,
        limits: np.ndarray,
        backwards: bool,
    ) -> np.ndarray:
        """Return the longest common extension of each position and the one a period later.

        Matches start at `positions`, or end just before them if `backwards`, and are capped at
        `limits`.
        """
        matched = np.zeros_like(limits)
        for level, ids in reversed(list(enumerate(self.names))):
            active = np.flatnonzero(matched + (size := 1 << level) <= limits)
            block_starts = positions[active] + (
                -matched[active] - size if backwards else matched[active]
            )
            matched[
                active[ids[block_starts] == ids[block_starts + periods[active]]]
            ] += size
        return matched


def _find_crossing_runs(
    grammar: Grammar,
    rule_offsets: np.ndarray,
    block_ids: _BlockIds,
    rule_ids: np.ndarray,
    periods: np.ndarray,
    rule: RunRule,
) -> tuple[np.ndarray, Runs]:
    """Test (rule, period) candidates and return the matching rule ids and their rule-relative runs.

    If a run crosses the boundary, either the word before the boundary recurs one period later, or
    the word after it occurs one period earlier. Each such seed is extended in both directions,
    within the rule's expansion.
    """
    boundaries = grammar.boundaries[rule_ids]
    seeds = np.append(boundaries - 1, boundaries - periods)
    rule_ids, periods = np.tile(rule_ids, 2), np.tile(periods, 2)
    limits, positions = (
        grammar.lengths[rule_ids] - periods - seeds,
        grammar.positions[rule_offsets[rule_ids]] + seeds,
    )
    valid = np.flatnonzero((seeds >= 0) & (limits > 0))
    valid = valid[
        block_ids.names[0][positions[valid]]
        == block_ids.names[0][positions[valid] + periods[valid]]
    ]
    rule_ids, periods, seeds, limits, positions = (
        column[valid] for column in (rule_ids, periods, seeds, limits, positions)
    )

    starts = seeds - block_ids.agree(positions, periods, seeds, backwards=True)
    ends = (
        seeds + periods + block_ids.agree(positions, periods, limits, backwards=False)
    )
    eligible = np.flatnonzero(
        ends - starts >= np.maximum(rule.min_repeats * periods, rule.min_words)
    )
    selected = eligible[
        _smallest_period_indices(
            periods[eligible], rule_ids[eligible], starts[eligible], ends[eligible]
        )
    ]
    return rule_ids[selected], Runs(starts, ends, periods).take(selected)


def _smallest_period_indices(periods: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Return the index of the smallest period per key, since its multiples match the same span."""
    order = np.lexsort((periods, *keys))
    return order[np.diff(np.stack(keys)[:, order], prepend=-1).any(axis=0)]


def _merge_maximal_runs(runs: Runs, num_words: int) -> Runs:
    """Keep only maximal runs, dropping duplicates and the truncated fragments from lower rules."""
    runs = runs.take(np.lexsort((-runs.ends, runs.starts, runs.periods)))
    running_max_end = np.maximum.accumulate(runs.periods * (num_words + 1) + runs.ends)
    runs = runs.take(np.diff(running_max_end, prepend=0) > 0)
    return runs.take(np.lexsort((runs.periods, runs.starts)))
