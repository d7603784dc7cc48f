"""Match thresholds for benchmark leaks, and the Smith-Waterman alignment that scores them."""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa

# Alignment scores for a matching word, a substituted word, and an inserted or deleted word.
MATCH, MISMATCH, GAP = 2, -1, -1


@dataclass(frozen=True)
class LeakRule:
    """Thresholds that decide whether a passage matches a benchmark item.

    The alignment must reach either `min_similarity` times the score of an exact match, or the score
    of `long_match_words` matching words, which catches excerpts of long items. Fewer than
    `seed_words` matching words are sufficient only if they make up the entire item.

    Seeds are n-grams of up to `seed_words` words. An n-gram is rare if its probability per
    position, estimated from corpus word frequencies, is at most `max_seed_chance`, or if it is
    expected at most once in the corpus. Its observed count is not used, because an item that has
    leaked a million times must remain detectable. A copy that contains no seed is missed.
    """

    seed_words: int = 3
    max_seed_chance: float = 1e-7
    min_similarity: float = 0.5
    long_match_words: int = 25

    def __post_init__(self) -> None:
        if (
            min(self.seed_words, self.long_match_words) < 1
            or not 0 < self.min_similarity <= 1
        ):
            raise ValueError(
                "lengths must be positive, and min_similarity above 0 and at most 1"
            )

    def needed(self, item_length: int) -> int:
        """Return the minimum alignment score to match an item of `item_length` words."""
        min_words = min(self.min_similarity * item_length, self.long_match_words)
        return ceil(MATCH * max(min_words, min(item_length, self.seed_words)))

    def reach(self, item_length: int) -> int:
        """Return the maximum word span of a match. Item lengths are bucketed by powers of two."""
        max_length = 1 << max(item_length - 1, 0).bit_length()
        return max_length + (MATCH * max_length - self.needed(max_length)) // -GAP


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment, and its start and end in `passage`.

    Each cell packs its score into the high bits and its path's start position into the low bits, so
    only one matrix row is kept in memory. Gaps within a row are resolved with a running maximum.
    """
    scale = 1 << 32
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = initial_row * (GAP * scale)
    row, best = initial_row, (0, 0, 0)
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH * scale, MISMATCH * scale)
        row = np.maximum(initial_row, row + GAP * scale)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        end = int((row >> 32).argmax())
        score, start = divmod(int(row[end]), scale)
        if score > best[0]:
            best = (score, start, end)
    return best


def alignment_score_upper_bounds(can_match: np.ndarray) -> np.ndarray:
    """Return, for each word, an upper bound on the score of any alignment that covers it.

    `can_match` is a boolean mask of the words that are allowed to match.
    """
    scores = np.where(can_match, MATCH, max(MISMATCH, GAP))
    prefix_sums = np.cumulative_sum(scores, include_initial=True)
    return np.maximum.accumulate(prefix_sums[:0:-1])[::-1] - np.minimum.accumulate(
        prefix_sums[:-1]
    )


def align_pairs(items: pa.Array, passages: pa.Array, needed: pa.Array) -> pa.Array:
    """Run `smith_waterman` on each pair, pruned to the span that could reach the `needed` score."""
    alignments = []
    for item, passage, min_score in zip(items, passages, needed.to_numpy()):
        item = item.values.to_numpy()
        passage = passage.values.to_numpy()
        candidates = np.flatnonzero(
            alignment_score_upper_bounds(np.isin(passage, item)) >= min_score
        )
        if len(candidates):
            score, start, end = smith_waterman(
                item, passage[candidates[0] : candidates[-1] + 1]
            )
            alignments.append((score, candidates[0] + start, candidates[0] + end))
        else:
            alignments.append((0, 0, 0))
    return pa.array(alignments, pa.list_(pa.int64()))
