"""A hidden Markov model over integer symbols, trained on Spark with Baum-Welch.

The recursions are scaled at each step (Rabiner 1989) to avoid underflow on long sequences. Each
task splits its sequences into blocks and processes them together, one time step at a time. The
forward and backward vectors are first propagated across block boundaries, so the results match
those of the unsplit sequences.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from groundswell.llm.rows import sample_by_lowest_hash
from groundswell.llm.words import (
    enumerate_ranges,
    iter_chunks,
    lengths_to_offsets,
    slices_by_size,
)

SYMBOL_TYPE = np.dtype("<u2")

# These limit memory use per task and do not affect results.
_BLOCK_SYMBOLS = 1024
_SYMBOLS_AT_ONCE = 700_000

# Rescaling interval, short enough that the product of probabilities does not underflow.
_STEPS_PER_SCALING = 8

_WARM_START_SYMBOLS = 1024

# Pseudo-counts: per start and transition entry, and in total for each state's emissions.
_MOVE_SMOOTHING, _EMISSION_SMOOTHING = 0.1, 1000.0


class _SequenceBlocks(NamedTuple):
    """Blocks sorted by descending length, with `steps` holding their symbols at each time step.

    `entering` is the state distribution at a block's first symbol, given all preceding symbols.
    `leaving` is the scaled likelihood of the remaining symbols for each state just after the block,
    and is zero at the end of a sequence.
    """

    steps: list[np.ndarray]
    sequences: np.ndarray
    is_first: np.ndarray
    entering: np.ndarray
    leaving: np.ndarray


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM parameters: `start[state]`, `transition[state, next state]`, `emission[symbol, state]`."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence concatenated in `symbols`."""
        totals = np.zeros(len(lengths))
        for blocks in self._in_blocks(symbols, lengths):
            block_totals = np.zeros(len(blocks.sequences))
            for _, scale in self._forward(blocks):
                block_totals[: len(scale)] += np.log10(scale)
            totals += np.bincount(blocks.sequences, block_totals, len(lengths))
        return totals

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the Baum-Welch sufficient statistics as a matrix with one column per state.

        The first row holds the log10 likelihood, followed by the expected start, transition and
        emission counts. The statistics are additive over any partitioning of the sequences.
        """
        return sum(map(self._count, self._in_blocks(symbols, lengths)))

    def _count(self, blocks: _SequenceBlocks) -> np.ndarray:
        forward = list(self._forward(blocks))
        transitions = np.zeros_like(self.transition)
        messages = blocks.leaving.copy()
        is_last = ~blocks.leaving.any(axis=1, keepdims=True)
        num_active = 0
        for observed, (alpha, scale) in zip(reversed(blocks.steps), reversed(forward)):
            message = messages[: len(observed)]
            beta = message @ self.transition.T
            beta[num_active:] += is_last[num_active : len(observed)]
            transitions += alpha.T @ message
            np.multiply(
                self.emission.take(observed, axis=0), beta / scale[:, None], out=message
            )
            alpha *= beta
            num_active = len(observed)
        posteriors, scales = zip(*forward)
        observed, occupancy = np.concatenate(
            blocks.steps, dtype=np.intp
        ), np.concatenate(posteriors)
        emissions = [
            np.bincount(observed, weights, len(self.emission))
            for weights in occupancy.T
        ]
        log_likelihood = np.zeros_like(self.start)
        log_likelihood[0] = np.log10(np.concatenate(scales)).sum()
        starts = posteriors[0][blocks.is_first].sum(axis=0)
        return np.vstack(
            [
                log_likelihood,
                starts,
                transitions * self.transition,
                np.transpose(emissions),
            ]
        )

    def _forward(
        self, blocks: _SequenceBlocks
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each step's filtered state distribution and its symbol's conditional probability."""
        predicted = blocks.entering
        ones = np.ones(len(self.start))
        for observed in blocks.steps:
            alpha = predicted[: len(observed)] * self.emission.take(observed, axis=0)
            scale = alpha @ ones
            alpha /= scale[:, None]
            predicted = alpha @ self.transition
            yield alpha, scale

    def _in_blocks(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> Iterator[_SequenceBlocks]:
        sequence_ids, ordinals = enumerate_ranges(-(-lengths // _BLOCK_SYMBOLS))
        sizes = np.minimum(
            lengths[sequence_ids] - ordinals * _BLOCK_SYMBOLS, _BLOCK_SYMBOLS
        )
        offsets = lengths_to_offsets(sizes)
        continuations = np.flatnonzero(ordinals)

        def pack_blocks(indices: np.ndarray) -> tuple[np.ndarray, Iterator[np.ndarray]]:
            indices = indices[np.argsort(-sizes[indices], kind="stable")]
            batch_sizes = np.searchsorted(
                -sizes[indices], -np.arange(sizes[indices].max(initial=0))
            )
            starts = offsets[indices]
            return indices, (
                symbols.take(starts[:n] + step) for step, n in enumerate(batch_sizes)
            )

        linked_ids, steps = pack_blocks(np.union1d(continuations - 1, continuations))
        transfers = dict(zip(linked_ids, self._transfers(len(linked_ids), steps)))
        entering = np.tile(self.start, (len(sizes), 1))
        for block in continuations:
            message = entering[block - 1] @ transfers[block - 1]
            entering[block] = message / message.sum()
        leaving = np.zeros_like(entering)
        for block in continuations[::-1]:
            message = transfers[block] @ (leaving[block] + (not leaving[block].any()))
            leaving[block - 1] = message / (entering[block] @ message)

        for span in slices_by_size(sizes, _SYMBOLS_AT_ONCE):
            block_ids, steps = pack_blocks(np.arange(span.start, span.stop))
            fields = (
                field[block_ids]
                for field in (sequence_ids, ordinals == 0, entering, leaving)
            )
            yield _SequenceBlocks(list(steps), *fields)

    def _transfers(self, num_blocks: int, steps: Iterable[np.ndarray]) -> np.ndarray:
        """Return each block's transfer matrix: P(symbols, next state | first state), up to scale."""
        transfers = np.repeat(np.eye(len(self.start))[:, :, None], num_blocks, axis=2)
        emission = np.ascontiguousarray(self.emission.T)
        for step, observed in enumerate(steps):
            active = transfers[:, :, : len(observed)]
            np.matmul(
                self.transition.T, active * emission.take(observed, axis=1), out=active
            )
            if step % _STEPS_PER_SCALING == 0:
                active /= active.sum(axis=(0, 1))
        return np.moveaxis(transfers, 2, 0)


def baum_welch(
    sequences: DataFrame,
    symbol_probs: np.ndarray,
    num_states: int,
    tolerance: float,
    warm_start: int,
) -> HiddenMarkovModel:
    """Train an HMM on `sequences`, whose `symbols` column holds non-empty `SYMBOL_TYPE` bytes.

    Each iteration sums the expected counts over all partitions. Training stops when the log10
    likelihood per symbol improves by less than `tolerance`. Convergence from a random model is slow
    at first, so it is warm-started on the prefixes of `warm_start` sampled sequences. Emissions are
    smoothed towards the marginal distribution `symbol_probs`.
    """
    emission = symbol_probs[:, None] * np.random.default_rng(0).gamma(
        4, size=(len(symbol_probs), num_states)
    )
    transition = 0.9 * np.eye(num_states) + 0.1 / num_states
    model = HiddenMarkovModel(
        np.full(num_states, 1 / num_states), transition, emission / emission.sum(axis=0)
    )
    prefix_sql = (
        f"substr(symbols, 1, {_WARM_START_SYMBOLS * SYMBOL_TYPE.itemsize}) AS symbols"
    )
    sample = sample_by_lowest_hash(
        sequences.selectExpr(prefix_sql), "xxhash64(symbols)", warm_start
    ).toArrow()
    if len(sample):
        e_step = partial(_e_step, sample.combine_chunks().to_batches())
        model = _run_em(model, e_step, symbol_probs, tolerance / 10)
    elif sequences.isEmpty():
        return _m_step(
            np.zeros((2 + num_states + len(symbol_probs), num_states)), symbol_probs
        )
    return _run_em(
        model, partial(_distributed_e_step, sequences), symbol_probs, tolerance
    )


def _run_em(
    model: HiddenMarkovModel,
    e_step: Callable[[HiddenMarkovModel], np.ndarray],
    symbol_probs: np.ndarray,
    tolerance: float,
) -> HiddenMarkovModel:
    log_likelihood = -np.inf
    while True:
        counts = e_step(model)
        model = _m_step(counts, symbol_probs)
        previous = log_likelihood
        log_likelihood = counts[0, 0] / counts[-len(symbol_probs) :].sum()
        if log_likelihood - previous < tolerance:
            return model


def _m_step(counts: np.ndarray, symbol_probs: np.ndarray) -> HiddenMarkovModel:
    transitions = counts[1 : -len(symbol_probs)] + _MOVE_SMOOTHING
    transitions /= transitions.sum(axis=1, keepdims=True)
    emissions = (
        counts[-len(symbol_probs) :] + _EMISSION_SMOOTHING * symbol_probs[:, None]
    )
    return HiddenMarkovModel(
        transitions[0], transitions[1:], emissions / emissions.sum(axis=0)
    )


def _e_step(batches: Iterable[pa.RecordBatch], model: HiddenMarkovModel) -> np.ndarray:
    num_symbols, num_states = model.emission.shape
    counts = np.zeros((2 + num_states + num_symbols, num_states))
    for chunk in iter_chunks(
        batches, "symbols", _SYMBOLS_AT_ONCE * SYMBOL_TYPE.itemsize
    ):
        packed = chunk["symbols"].to_numpy(zero_copy_only=False)
        lengths = np.fromiter(map(len, packed), int) // SYMBOL_TYPE.itemsize
        counts += model.expected_counts(
            np.frombuffer(b"".join(packed), SYMBOL_TYPE), lengths
        )
    return counts


def _distributed_e_step(sequences: DataFrame, model: HiddenMarkovModel) -> np.ndarray:
    """Run the E-step per partition, collecting only the model-sized totals to the driver."""
    num_symbols, num_states = model.emission.shape
    state_cols = [f"state_{state}" for state in range(num_states)]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _e_step(batches, model)
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *counts[nonzero_rows].T], names=["entry", *state_cols]
        )

    schema = ", ".join(["entry bigint", *(f"{name} double" for name in state_cols)])
    totals = (
        sequences.mapInArrow(count_partition, schema)
        .groupBy("entry")
        .sum(*state_cols)
        .toArrow()
    )
    row_indices, *columns = (column.to_numpy() for column in totals.columns)
    counts = np.zeros((2 + num_states + num_symbols, num_states))
    counts[row_indices] = np.transpose(columns)
    return counts
