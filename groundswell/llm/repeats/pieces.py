"""Split texts into pieces so that identical fixed-width windows land in the same bucket.

A window's anchor is its minimiser (Roberts et al. 2004): the minimum hash over its substrings of
`width - slack` bytes. Identical windows have the same anchor regardless of position, and adjacent
windows usually do too. A text therefore splits into few pieces, each covering a run of consecutive
windows. Hashes are used only for bucketing, never to test equality.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from groundswell.frames import aggregate
from groundswell.llm.rows import column_ddl
from groundswell.llm.words import (
    enumerate_ranges,
    iter_chunks,
    flatten_to_bytes,
    slices_by_size,
)
from groundswell.operators.sieve import Sieve
from groundswell.operators.skew import lookup_join
from groundswell.sources.scratch import Stored, store

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_WORD_BYTES = 8

# Small enough for hashing to stay within the CPU cache.
_SUBSTRINGS_PER_CHUNK = 1 << 15
_PIECE_BYTES_PER_CHUNK = 4 << 20

# Below this many bytes of pieces, task startup and file write overhead outweigh the useful work.
MIN_TASK_BYTES = 4 << 20


def find_candidate_pieces(
    texts_df: DataFrame, width: int, slack: int, bucket_bytes: int
) -> Stored:
    """Return the pieces whose anchor occurs more than once, within one piece or across pieces.

    No other piece can contain a duplicate window. Both input and output have `row` (the document
    key), `start` (the offset in the document) and `text` (the bytes). The output adds `anchor` and
    `is_crowded`, which flags skewed anchors whose pieces total more than `bucket_bytes`. Anchors
    are counted first so that only texts with a repeated anchor are shuffled.
    """
    key_schema = f"{column_ddl(texts_df, 'row')}, start int"
    split_fn = partial(_split_into_pieces, width=width, slack=slack)
    splits_schema = (
        f"{key_schema}, offset int, length int, anchor bigint, loops boolean"
    )
    splits = store(
        texts_df.mapInArrow(split_fn, splits_schema), size="coalesce(sum(length), 0)"
    )
    num_partitions = splits.figures["size"] // MIN_TASK_BYTES + 1
    anchor_stats_df = aggregate(
        splits.frame, ["anchor"], uses="sum(1 + int(loops))", size="sum(length)"
    )
    repeated_anchors = store(
        anchor_stats_df.where("uses > 1")
        .selectExpr("anchor", f"size > {bucket_bytes} AS is_crowded")
        .coalesce(num_partitions),
        anchors="count(*)",
    )
    prefiltered_df = Sieve(
        repeated_anchors.frame, "anchor", repeated_anchors.figures["anchors"]
    ).caught(splits.frame, "anchor")
    candidates = store(
        aggregate(
            lookup_join(
                prefiltered_df,
                repeated_anchors.frame,
                ["anchor"],
                ["row", "offset"],
                keys_like=splits.frame,
            ),
            ["row", "start"],
            cuts="sort_array(collect_set(struct(offset, length, anchor, is_crowded)))",
        ).coalesce(num_partitions),
        texts="count(*)",
    )
    prefilter = Sieve(candidates.frame, "row, start", candidates.figures["texts"])
    pieces = store(
        prefilter.caught(texts_df, "row, start")
        .dropDuplicates(["row", "start"])
        .join(candidates.frame, ["row", "start"])
        .coalesce(num_partitions)
        .mapInArrow(
            _extract_pieces,
            f"{key_schema}, text binary, anchor bigint, is_crowded boolean",
        ),
        crowded="count_if(is_crowded)",
    )
    for table in (splits, repeated_anchors, candidates):
        table.discard()
    return pieces


def compute_anchors(
    data: np.ndarray, width: int, slack: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor of every full `width`-byte window, and the anchors that recur locally.

    An anchor recurs locally if it occurs twice within `slack` bytes, which is a necessary condition
    for a single piece to contain two identical windows.
    """
    anchors = hashes = _substring_hashes(data, width - slack)
    for step in _doubling_steps(1, slack + 1):
        anchors = np.minimum(anchors[:-step], anchors[step:])
    candidates = np.flatnonzero(hashes <= anchors.max())
    candidates = candidates[np.argsort(hashes[candidates], kind="stable")]
    repeat_positions = candidates[1:][
        (np.diff(hashes[candidates]) == 0) & (np.diff(candidates) <= slack)
    ]
    return anchors.view(np.int64), hashes[repeat_positions].view(np.int64)


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    seed_length = min(length, _WORD_BYTES)
    multiplier = _HASH_MULTIPLIER
    padded = np.append(data, np.zeros(_WORD_BYTES, np.uint8))
    words = np.ndarray(len(data) - seed_length + 1, "<u8", padded, strides=1)
    hashes = (words & np.uint64(256**seed_length - 1)) * np.uint64(multiplier)
    hashes ^= hashes >> np.uint64(32)
    for step in _doubling_steps(seed_length, length):
        hashes = hashes[:-step] * np.uint64(multiplier) + hashes[step:]
        multiplier = multiplier * multiplier % 2**64
    return hashes


def _doubling_steps(size: int, target: int) -> Iterator[int]:
    """Yield the increments that grow `size` to `target`, at most doubling it each time."""
    while size < target:
        yield (step := min(size, target - size))
        size += step


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], width: int, slack: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        data, bounds = flatten_to_bytes(chunk["text"])
        for block_start in range(0, len(data) - width + 1, _SUBSTRINGS_PER_CHUNK):
            block = data[block_start : block_start + _SUBSTRINGS_PER_CHUNK + width - 1]
            anchors, recurring_anchors = compute_anchors(block, width, slack)
            block_end = block_start + len(anchors)
            anchor_changes = (
                block_start + 1 + np.flatnonzero(anchors[1:] != anchors[:-1])
            )
            run_bounds = np.union1d(anchor_changes, bounds.clip(block_start, block_end))
            run_rows = np.searchsorted(bounds, run_bounds[:-1], side="right") - 1
            num_windows = (
                np.minimum(run_bounds[1:], bounds[run_rows + 1] - width + 1)
                - run_bounds[:-1]
            ).clip(0)
            # Periodic text produces long runs of one anchor, so cap pieces at `slack + 1` windows.
            run_ids, piece_indices = enumerate_ranges(-(-num_windows // (slack + 1)))
            offsets_in_run = piece_indices * (slack + 1)
            starts = run_bounds[run_ids] + offsets_in_run
            rows = run_rows[run_ids]
            lengths = (
                np.minimum(num_windows[run_ids] - offsets_in_run, slack + 1) + width - 1
            )
            yield pa.record_batch(
                {
                    "row": chunk["row"].take(rows),
                    "start": chunk["start"].take(rows),
                    "offset": (starts - bounds[rows]).astype(np.int32),
                    "length": lengths.astype(np.int32),
                    "anchor": anchors[starts - block_start],
                    "loops": np.isin(anchors[starts - block_start], recurring_anchors),
                }
            )


def _extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        data, bounds = flatten_to_bytes(chunk["text"])
        splits = chunk["cuts"].flatten()
        rows, _ = enumerate_ranges(chunk["cuts"].value_lengths().to_numpy())
        offsets, lengths = (
            splits.field(name).to_numpy() for name in ("offset", "length")
        )
        for piece_slice in slices_by_size(lengths, _PIECE_BYTES_PER_CHUNK):
            byte_ranges = zip(
                bounds[rows[piece_slice]] + offsets[piece_slice], lengths[piece_slice]
            )
            yield pa.record_batch(
                {
                    "row": chunk["row"].take(rows[piece_slice]),
                    "start": chunk["start"].to_numpy()[rows[piece_slice]]
                    + offsets[piece_slice],
                    "text": [
                        data[start : start + length].tobytes()
                        for start, length in byte_ranges
                    ],
                    "anchor": splits.field("anchor")[piece_slice],
                    "is_crowded": splits.field("is_crowded")[piece_slice],
                }
            )
