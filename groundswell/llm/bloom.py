"""A size-bounded Bloom filter, built with Spark and probed from Python tasks."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from groundswell.frames import aggregate

# Capped at 32 MB. An overfull filter only passes more false positives to the exact join downstream.
MAX_BITS = 1 << 28
_BITS_PER_KEY = 128
_PROBE_SHIFTS = (0, 12, 24, 36)


@dataclass(frozen=True)
class BloomFilter:
    """A set of uniformly distributed 64-bit hashes whose lookups may return false positives."""

    words: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the set."""
        hashes, candidates = hashes.view(np.int64), np.arange(len(hashes))
        for shift in _PROBE_SHIFTS:
            bit_indices = hashes >> shift & 64 * len(self.words) - 1
            hits = np.flatnonzero(
                self.words[bit_indices >> 6] >> (bit_indices & 63) & 1
            )
            hashes = hashes[hits]
            candidates = candidates[hits]
        return candidates


def build_bloom_filter(
    keys: DataFrame, column: str, expected_items: int
) -> BloomFilter:
    """Build a Bloom filter from a column of hashes, sized for `expected_items` entries."""
    num_bits = min(1 << (_BITS_PER_KEY * (expected_items + 1)).bit_length(), MAX_BITS)
    probes = ", ".join(
        f"shiftright({column}, {shift}) & {num_bits - 1}" for shift in _PROBE_SHIFTS
    )
    bits = keys.selectExpr(f"explode(array({probes})) AS bit").selectExpr(
        "*", "bit div 64 AS at"
    )
    nonzero_words = aggregate(
        bits, ["at"], word="bit_or(shiftleft(1L, int(bit % 64)))"
    ).toArrow()
    words = np.zeros(num_bits // 64, np.int64)
    words[nonzero_words["at"].to_numpy()] = nonzero_words["word"].to_numpy()
    return BloomFilter(words)
