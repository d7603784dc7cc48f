"""Count aligned token pairs across a corpus, and score documents against those counts."""

from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.frames import aggregate
from groundswell.llm.alignment.aligning import LARGE_ROW_SETTINGS, Alignments
from groundswell.llm.rows import column_ddl
from groundswell.llm.words import (
    to_list_array,
    count_index_pairs,
    flatten_to_bytes,
    lengths_to_offsets,
)
from groundswell.operators.skew import lookup_join
from groundswell.session import default_settings
from groundswell.sources.scratch import materialize

COMMON_PAIRS = 1 << 21

_COUNT_COLUMNS = ("n_a", "n_b", "n_groups")

# Delimiters in serialized groups: between ids of one side, after the A ids, and after the B ids.
_SEPARATORS = ",|;"


def count_links(aligned: DataFrame) -> DataFrame:
    """Count the `links` for each (`a_id`, `b_id`) pair in the output of `align_tokens`.

    `is_best` marks the pair with the most links for each B token, including ties. Duplicate rows
    are each counted. Links are pre-aggregated within each task, so frequent pairs cause no skew.
    """
    partial_counts = aligned.mapInArrow(
        _count_links, "a_id bigint, b_id bigint, links bigint"
    )
    counts = aggregate(partial_counts, ["a_id", "b_id"], links="sum(links)")
    is_best = "links = max(links) OVER (PARTITION BY b_id) AS is_best"
    with default_settings(aligned.sparkSession, LARGE_ROW_SETTINGS):
        return materialize(counts.selectExpr("*", is_best))


def describe_alignments(
    aligned: DataFrame, counts: DataFrame, common_pairs: int = COMMON_PAIRS
) -> DataFrame:
    """Score each row of `align_tokens` against the link `counts` of this or another corpus.

    Returns `doc_id`, `n_a`, `n_b`, `n_groups`, `n_links`, `n_best` (links whose pair `is_best`),
    `count_sum` (the sum of pair counts over all its links), and `groups_sha256`. The digest covers
    the groups serialized as in `a1,a2|b1;a3|b2,b3`, and is empty for a text without tokens.

    Pairs that account for over 1/`common_pairs` of all links are sent to every task as a lookup
    table, so the setting bounds its size. The rest are joined, so it does not affect the result.
    """
    pairs = counts.selectExpr(
        "shiftleft(a_id, 32) + b_id AS pair", "links", "int(is_best) AS best"
    )
    (total_links,) = pairs.selectExpr("coalesce(sum(links), 0)").first()
    common = (
        pairs.where(f"links > {total_links // common_pairs}").toArrow().sort_by("pair")
    )
    schema = f"""{column_ddl(aligned, "doc_id")}, n_a bigint, n_b bigint, n_groups bigint,
        n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string, rare array<bigint>"""
    summaries = aligned.mapInArrow(
        partial(_summarize_alignments, common=common), schema
    )
    with default_settings(aligned.sparkSession, LARGE_ROW_SETTINGS):
        summaries = materialize(
            summaries.withColumn("row", F.monotonically_increasing_id())
        )
    rare_pairs = summaries.selectExpr("row", "explode(rare) AS pair")
    rare_totals = aggregate(
        lookup_join(rare_pairs, pairs, ["pair"], spread_by=["row"]),
        ["row"],
        best="sum(best)",
        links="sum(links)",
    )
    return summaries.join(rare_totals, "row", "left").selectExpr(
        "doc_id",
        *_COUNT_COLUMNS,
        "n_links",
        "n_best + coalesce(best, 0) AS n_best",
        "count_sum + coalesce(links, 0) AS count_sum",
        "groups_sha256",
    )


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in Alignments.of(batches):
        pair_counts = count_index_pairs(chunk.linked("a"), chunk.linked("b"))
        yield pa.record_batch(list(pair_counts), names=["a_id", "b_id", "links"])


def _summarize_alignments(
    batches: Iterator[pa.RecordBatch], common: pa.Table
) -> Iterator[pa.RecordBatch]:
    # Append a sentinel entry with zero links, used for every pair missing from `common`.
    common_keys = np.append(common["pair"].to_numpy(), np.iinfo(np.int64).max)
    link_counts, is_best = (
        np.append(common[name].to_numpy(), 0) for name in ("links", "best")
    )
    formatter = _GroupFormatter()
    for chunk in Alignments.of(batches):
        pairs = chunk.linked("a").astype(np.int64) << 32 | chunk.linked("b")
        encoded = pa.array(pairs).dictionary_encode()
        distinct_pairs = encoded.dictionary.to_numpy()
        indices = common_keys.searchsorted(distinct_pairs)
        indices = np.where(common_keys[indices] == distinct_pairs, indices, -1).take(
            encoded.indices.to_numpy()
        )
        rare_indices = np.flatnonzero(indices < 0)
        yield pa.record_batch(
            {
                **{name: chunk.rows[name] for name in ("doc_id", *_COUNT_COLUMNS)},
                "n_links": np.diff(chunk.bounds),
                "n_best": _segment_sums(is_best.take(indices), chunk.bounds),
                "count_sum": _segment_sums(link_counts.take(indices), chunk.bounds),
                "groups_sha256": formatter.digests(chunk),
                "rare": to_list_array(
                    pairs[rare_indices],
                    np.diff(rare_indices.searchsorted(chunk.bounds)),
                ),
            }
        )


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(
        np.cumulative_sum(values, dtype=np.int64, include_initial=True)[offsets]
    )


class _GroupFormatter:
    """Serializes groups using a lookup table of id-plus-separator strings that grows on demand."""

    def __init__(self) -> None:
        self._written = pa.array([], pa.string())

    def digests(self, chunk: Alignments) -> list[str]:
        sizes = np.column_stack([chunk.group_sizes(side) for side in "ab"]).ravel()
        is_a = np.repeat(np.arange(len(sizes)) & 1 == 0, sizes)
        codes = np.empty(len(is_a), np.int32)
        last_indices = np.cumsum(sizes) - 1
        codes[np.flatnonzero(is_a)], codes[np.flatnonzero(~is_a)] = chunk.ids(
            "a"
        ), chunk.ids("b")
        self._cover(int(codes.max(initial=0)))
        codes *= len(_SEPARATORS)
        codes[last_indices[0::2]] += 1
        codes[last_indices[1::2]] += 2
        data, offsets = flatten_to_bytes(self._written.take(codes))
        token_counts = chunk.rows["n_a"].to_numpy() + chunk.rows["n_b"].to_numpy()
        return [
            sha256(data[start : end - 1]).hexdigest() if start < end else ""
            for start, end in pairwise(offsets[lengths_to_offsets(token_counts)])
        ]

    def _cover(self, max_id: int) -> None:
        if max_id * len(_SEPARATORS) >= len(self._written):
            ids = range(1 << max_id.bit_length())
            self._written = pa.array(
                [f"{token_id}{sep}" for token_id in ids for sep in _SEPARATORS]
            )
