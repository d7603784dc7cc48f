"""Spark job that finds and removes duplicate substrings.

No global suffix array is built. Suffixes are partitioned so that any two with a long enough common
prefix land in the same bucket, and each bucket is sorted independently.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from groundswell.frames import aggregate, union_all
from groundswell.llm.repeats.pieces import MIN_TASK_BYTES, find_candidate_pieces
from groundswell.llm.repeats.suffixes import longest_previous_factors
from groundswell.llm.rows import ROW_STRUCT_SQL, TEXT_SQL, column_ddl
from groundswell.llm.words import (
    enumerate_ranges,
    iter_chunks,
    flatten_to_bytes,
    slices_by_size,
    find_true_runs,
)
from groundswell.operators.sieve import Sieve
from groundswell.session import get_shuffle_partitions
from groundswell.sources.scratch import materialize, store

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"

# Skewed buckets are repartitioned with the slack divided by this factor.
_SLACK_DIVISOR = 16
_SORT_BYTES_PER_CHUNK = 1 << 15
_MIN_SORT_BYTES = 1 << 19


@dataclass(frozen=True)
class RepeatRule:
    """Configuration for substring deduplication.

    A byte is removed if it lies in a substring of `min_bytes` bytes that also starts earlier in the
    corpus. If `keep_first` is false, the first occurrence is removed too. `bucket_bytes` caps the
    size of a bucket that a task sorts, which takes about `min_bytes` times as much memory; it does
    not affect the result.
    """

    min_bytes: int = 400
    keep_first: bool = True
    bucket_bytes: int = 1 << 17

    def __post_init__(self) -> None:
        if self.min_bytes < 2:
            raise ValueError("min_bytes must be at least 2")


def remove_repeats(docs_df: DataFrame, rule: RepeatRule = RepeatRule()) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the maximal removed `spans` and the `kept` bytes per input row.

    Texts are processed as UTF-8 bytes, so a span boundary may split a character. Spans are
    zero-based, half-open ranges [`start`, `end`). Occurrences may overlap or be in the same
    document, but never cross documents, and all are matched against the original input. Documents
    are ordered by id, with nulls last and ties broken by a hash of the text.

    Null text is treated as empty, and texts shorter than `min_bytes` are unchanged. Very long texts
    are split into pieces like any other. Rows with the same id and text count as one document, and
    each receives its result. Empty input gives empty output, and other columns are ignored.
    """
    texts_df = docs_df.selectExpr(
        f"{ROW_STRUCT_SQL} AS row", "0 AS start", f"binary({TEXT_SQL}) AS text"
    )
    span_dfs = _find_spans_to_remove(
        texts_df.where(f"length(text) >= {rule.min_bytes}"), rule
    )
    spans = store(_merge_spans(union_all(span_dfs)), texts="count(*)")

    prefilter = Sieve(spans.frame, "row", spans.figures["texts"])
    base_columns = ("row.doc_id", "bigint(length(text)) AS n_bytes")
    unchanged_df = prefilter.passed(texts_df, "row").selectExpr(
        *base_columns, f"cast(array() AS {_SPANS_SCHEMA}) AS spans", "text AS kept"
    )
    deduplicated_df = (
        prefilter.caught(texts_df, "row")
        .join(spans.frame, "row", "left")
        .selectExpr(*base_columns, "coalesce(spans, array()) AS spans", "text")
        .mapInArrow(
            _remove_spans,
            f"{column_ddl(docs_df, 'doc_id')}, n_bytes bigint, spans {_SPANS_SCHEMA}, kept binary",
        )
    )
    return unchanged_df.union(deduplicated_df)


def _find_spans_to_remove(texts: DataFrame, rule: RepeatRule) -> Iterator[DataFrame]:
    """Yield DataFrames with the `row`, `start` and `end` of spans to remove. Spans may overlap.

    Buckets too large to sort are deduplicated to the first occurrence of each piece, then
    repartitioned on longer anchors, until an anchor covers the whole window if necessary.
    """
    span_columns = ("row", "start", "start + length(text) AS end")
    slack = rule.min_bytes * 5 // 8
    while True:
        pieces = find_candidate_pieces(texts, rule.min_bytes, slack, rule.bucket_bytes)
        yield _sorted_matches(pieces.frame.where("NOT is_crowded"), rule)
        if not pieces.figures["crowded"]:
            return
        skewed_df = pieces.frame.where("is_crowded")
        first_last_aggs = {
            "first": "min(struct(row, start))",
            "last": "max(struct(row, start))",
        }
        distinct_df = aggregate(skewed_df, ["text"], **first_last_aggs)
        distinct_df = distinct_df.coalesce(
            pieces.figures["crowded"] * rule.min_bytes // MIN_TASK_BYTES + 1
        )
        first_seen_df = materialize(
            distinct_df.selectExpr("first.*", "text", "first <> last AS is_copied")
        )
        yield skewed_df.selectExpr(*span_columns).join(
            first_seen_df, ["row", "start"], "left_anti"
        )
        if not rule.keep_first:
            yield first_seen_df.where("is_copied").selectExpr(*span_columns)
        if not slack:
            return
        texts = first_seen_df.drop("is_copied")
        slack = slack // _SLACK_DIVISOR


def _sorted_matches(pieces: DataFrame, rule: RepeatRule) -> DataFrame:
    # Fix the partition count, since suffix sorting costs far more than the data size suggests.
    buckets_df = aggregate(
        pieces.repartition(get_shuffle_partitions(pieces.sparkSession), "anchor"),
        ["anchor"],
        pieces="sort_array(collect_list(struct(row, start, text)))",
        size="sum(length(text))",
    )
    # Later passes usually have too little data to justify one Python task per partition.
    buckets_df = buckets_df.coalesce(
        pieces.count() * rule.min_bytes // _MIN_SORT_BYTES + 1
    )
    match_fn = partial(_match_buckets, rule=rule)
    return buckets_df.mapInArrow(
        match_fn, f"{column_ddl(pieces, 'row')}, start int, end int"
    )


def _match_buckets(
    batches: Iterator[pa.RecordBatch], rule: RepeatRule
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bucket_slice in slices_by_size(
            batch["size"].to_numpy(), _SORT_BYTES_PER_CHUNK
        ):
            pieces = batch["pieces"][bucket_slice].flatten()
            piece_indices, starts, ends = _find_repeated_spans(
                pieces.field("text"), rule
            )
            piece_starts = pieces.field("start").to_numpy()[piece_indices]
            yield pa.record_batch(
                {
                    "row": pieces.field("row").take(piece_indices),
                    "start": (piece_starts + starts).astype(np.int32),
                    "end": (piece_starts + ends).astype(np.int32),
                }
            )


def _find_repeated_spans(pieces: pa.Array, rule: RepeatRule) -> np.ndarray:
    """Return a 3 x N array with the piece index, start and end of each span to remove.

    A bucket's pieces are in corpus order, so a smaller position is an earlier occurrence. Only the
    first of any identical pieces is sorted, since it is the previous factor of all the others.
    """
    width = rule.min_bytes
    encoded = pieces.dictionary_encode()
    data, bounds = flatten_to_bytes(encoded.dictionary)
    window_codes, offsets = enumerate_ranges(np.diff(bounds) - width + 1)
    lengths, sources = longest_previous_factors(
        data, bounds[window_codes] + offsets, width
    )
    is_repeated = lengths == width
    codes = encoded.indices.to_numpy()
    _, first_indices, counts = np.unique(codes, return_index=True, return_counts=True)
    is_duplicate = counts[codes] > 1
    if rule.keep_first:
        is_duplicate[first_indices] = False
    else:
        is_repeated[sources[is_repeated]] = True
    starts, ends = find_true_runs(is_repeated)
    run_codes = np.searchsorted(bounds, starts, side="right") - 1
    duplicates = np.flatnonzero(is_duplicate)
    partial_spans = (
        first_indices[run_codes],
        starts - bounds[run_codes],
        ends - bounds[run_codes] + width - 1,
    )
    return np.hstack(
        [
            partial_spans,
            (duplicates, np.zeros_like(duplicates), np.diff(bounds)[codes[duplicates]]),
        ]
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted `spans` array for each `row`."""
    window_sql = "PARTITION BY row ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    running_max_df = spans_df.selectExpr(
        "*", f"max(end) OVER ({window_sql}) AS reached"
    )
    collect_at_gaps_sql = (
        "sort_array(collect_list({}) FILTER (WHERE reached IS NULL OR reached < start))"
    )
    boundaries_df = aggregate(
        running_max_df,
        ["row"],
        start=collect_at_gaps_sql.format("start"),
        end=f"array_append({collect_at_gaps_sql.format('reached')}, max(end))",
    )
    return boundaries_df.selectExpr("row", "arrays_zip(start, end) AS spans")


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def remove_from_text(text: bytes, spans: list[dict]) -> bytes:
        bounds = [0, *(offset for span in spans for offset in span.values()), len(text)]
        return b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    for chunk in iter_chunks(batches):
        cleaned_texts = list(
            map(remove_from_text, chunk["text"].to_pylist(), chunk["spans"].to_pylist())
        )
        yield chunk.drop_columns("text").append_column("kept", pa.array(cleaned_texts))
