"""Near-duplicate detection with SimHash fingerprints and pivot distance tables.

By the triangle inequality, if two fingerprints differ in k bits, their distances to any third one
differ by at most k. Each fingerprint therefore gets a vector of Hamming distances to fixed pivots.
A pair is pruned when any coordinate differs by more than k, and only the rest are verified.

To avoid an all-pairs comparison, this filter runs within buckets of bounded size, built so that
any two fingerprints within k bits share at least one bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from groundswell.frames import aggregate, unique_column_name, union_all
from groundswell.llm.rows import ROW_KEY_SQL
from groundswell.llm.words import slices_by_size, make_text_udf
from groundswell.operators.graph.components import connected_components
from groundswell.operators.sieve import Sieve
from groundswell.operators.skew import lookup_join
from groundswell.sources.scratch import materialize, store

_SEED = 42
_SHINGLES_PER_CHUNK = 60_000
_FINGERPRINTS_PER_CHUNK = 100_000


@dataclass(frozen=True)
class SimHashConfig:
    """Near-duplicate matching settings. `pivots` and `bucket_size` affect only performance."""

    shingle_words: int = 4
    max_distance: int = 4
    pivots: int = 32
    bucket_size: int = 1024

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.pivots < 1 or self.max_distance < 0:
            raise ValueError(
                "shingle_words and pivots must be positive, max_distance at least 0"
            )
        if self.bucket_size < 2**self.max_distance:
            raise ValueError(
                "a bucket of up to 2 ** max_distance fingerprints cannot be split"
            )


def fingerprint(text: Column | str, shingle_words: int) -> Column:
    """Return the SimHash of a text as a signed 64-bit integer.

    Text is tokenised on ASCII whitespace, with A to Z lower-cased. A bit is set if it is set in
    the XXH64 of more than half the shingles, duplicates included. A text with fewer than
    `shingle_words` words is a single shingle. A null text or one without words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> np.ndarray:
        encoded_texts = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.array(
            [_compute_simhash(encoded, shingle_words) for encoded in encoded_texts],
            np.int64,
        )

    return make_text_udf(compute_fingerprints, "bigint")(text)


def group_near_duplicates(
    docs: DataFrame, rule: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each input row.

    Near-duplicates are grouped transitively, and `component_id` is the smallest id in the connected
    component. It is null only if all of the component's ids are null. Texts without words are
    matched like any other, and long texts are not truncated. Duplicate rows get the same result,
    empty input gives empty output, and other columns are ignored.
    """
    members_df = _assign_components(docs, rule)
    component_ids_df = materialize(
        aggregate(members_df, ["component"], component_id="min(doc_id)")
    )
    joined_df = lookup_join(
        members_df, component_ids_df, ["component"], spread_by=["row_key"]
    )
    return joined_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, rule: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, with columns unchanged.

    Rows in singleton components bypass the shuffle.
    """
    members_df = _assign_components(docs, rule)
    canonical_key_sql = "min(struct(doc_id IS NULL, doc_id, row_key)).row_key"
    duplicate_groups_df = aggregate(
        members_df, ["component"], winner=canonical_key_sql, rows="count(*)"
    ).where("rows > 1")
    duplicates = store(
        lookup_join(
            members_df, materialize(duplicate_groups_df), ["component"], ["row_key"]
        ).selectExpr("doc_id", "row_key", "row_key = winner AS wins"),
        ids="count(*)",
    )
    duplicate_filter = Sieve(duplicates.frame, "doc_id", duplicates.figures["ids"])
    key_col = unique_column_name(docs, "row_key")
    drop_key_col = unique_column_name(docs, "lost")
    drop_keys_df = (
        duplicates.frame.where("NOT wins")
        .select(F.col("row_key").alias(drop_key_col))
        .distinct()
    )
    candidates_df = (
        duplicate_filter.caught(docs, "doc_id")
        .withColumn(key_col, F.expr(ROW_KEY_SQL))
        .dropDuplicates([key_col])
    )
    deduplicated_df = candidates_df.join(
        drop_keys_df, F.col(key_col) == F.col(drop_key_col), "left_anti"
    )
    return duplicate_filter.passed(docs, "doc_id").union(deduplicated_df.drop(key_col))


def link_fingerprints(fingerprints: DataFrame, rule: SimHashConfig) -> DataFrame:
    """Return (`node`, `neighbour`) edges with the same connectivity as the near-duplicate pairs.

    Each bucket yields a spanning forest rather than all of its matching pairs.
    """
    buckets_df = _build_bounded_buckets(
        fingerprints.select("fingerprint").distinct(), rule
    )
    pivots = np.random.default_rng(_SEED).integers(
        2**64, size=rule.pivots, dtype=np.uint64
    )
    build_edges = partial(_link_buckets, pivots=pivots, reach=rule.max_distance)
    return buckets_df.mapInArrow(build_edges, "node bigint, neighbour bigint")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, shift, None) for shift in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), np.uint64)):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0]


def _assign_components(docs: DataFrame, rule: SimHashConfig) -> DataFrame:
    """Return each row's `doc_id`, `row_key`, `fingerprint` and an arbitrary `component` label."""
    fingerprints_df = materialize(
        docs.select(
            "doc_id",
            F.expr(ROW_KEY_SQL).alias("row_key"),
            fingerprint("text", rule.shingle_words).alias("fingerprint"),
        )
    )
    labels_df = connected_components(link_fingerprints(fingerprints_df, rule))
    labelled_df = lookup_join(
        fingerprints_df,
        labels_df.toDF("fingerprint", "label"),
        ["fingerprint"],
        ["row_key"],
        "left",
    )
    component_sql = "coalesce(label, fingerprint) AS component"
    return materialize(
        labelled_df.selectExpr("doc_id", "row_key", "fingerprint", component_sql)
    )


def _build_bounded_buckets(fingerprints: DataFrame, rule: SimHashConfig) -> DataFrame:
    """Return buckets of at most `bucket_size` `members`, such that each matching pair shares one.

    The bits that vary within a bucket are assigned round-robin to k + 1 blocks. A pair within k
    bits agrees on at least one whole block, so the bucket can be split into one child per block and
    value. This repeats for buckets that are still oversized, whether because the corpus is large or
    because it contains many near-duplicates.
    """
    num_blocks = rule.max_distance + 1
    varying_bits_sql = "filter(transform(sequence(0, 63), b -> varying & shiftleft(1L, b)), b -> b <> 0)"
    masks_sql = f"""transform(sequence(0, {num_blocks - 1}), block -> aggregate(
        filter({varying_bits_sql}, (b, nth) -> nth % {num_blocks} = block), 0L, (mask, b) -> mask | b))"""
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    initial_masks = F.lit(np.array(block_masks, np.uint64).view(np.int64))
    pending_df = fingerprints.withColumns(
        {"bucket": F.lit(b""), "masks": initial_masks}
    )
    # A bucket key encodes its full split path, so keys of different buckets never collide.
    child_key_sql = "concat(bucket, unhex(hex(block)), unhex(lpad(hex(fingerprint & mask), 16, '0')))"
    completed_dfs = []
    while True:
        exploded_df = pending_df.selectExpr(
            "bucket", "fingerprint", "posexplode(masks) AS (block, mask)"
        )
        members_df = materialize(
            exploded_df.selectExpr(f"{child_key_sql} AS bucket", "fingerprint")
        )
        bucket_stats_df = aggregate(
            members_df,
            ["bucket"],
            size="count(*)",
            varying="bit_or(fingerprint) ^ bit_and(fingerprint)",
        )
        oversized = store(
            bucket_stats_df.where(f"size > {rule.bucket_size}").selectExpr(
                "bucket", f"{masks_sql} AS masks"
            ),
            buckets="count(*)",
        )
        if not oversized.figures["buckets"]:
            completed_dfs.append(members_df)
            break
        joined_df = lookup_join(
            members_df, oversized.frame, ["bucket"], ["fingerprint"], "left"
        )
        completed_dfs.append(joined_df.where("masks IS NULL").drop("masks"))
        pending_df = joined_df.where("masks IS NOT NULL")
    buckets_df = aggregate(
        union_all(completed_dfs), ["bucket"], members="collect_list(fingerprint)"
    )
    return buckets_df.where("size(members) > 1").select("members")


def _link_buckets(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, reach: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bucket_sizes = batch["members"].value_lengths().to_numpy()
        for span in slices_by_size(bucket_sizes, _FINGERPRINTS_PER_CHUNK):
            members = batch["members"][span].flatten().to_numpy()
            bucket_ids = np.repeat(
                np.arange(len(bucket_sizes[span])), bucket_sizes[span]
            )
            roots = _find_bucket_components(
                members.view(np.uint64), bucket_ids, pivots, reach
            )
            is_non_root = roots != np.arange(len(roots))
            yield pa.record_batch(
                {"node": members[is_non_root], "neighbour": members[roots[is_non_root]]}
            )


def _find_bucket_components(
    fingerprints: np.ndarray, bucket_ids: np.ndarray, pivots: np.ndarray, reach: int
) -> np.ndarray:
    """Return, for each fingerprint, the smallest index in its component within its bucket.

    Sorting by distance to the first pivot lets the sweep stop once that coordinate alone differs by
    more than `reach`. Already connected pairs are skipped, which avoids most comparisons in large
    clusters of near-duplicates.
    """
    pivot_distances = np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)
    sort_keys = bucket_ids * 256 + pivot_distances[:, 0]
    order = np.argsort(sort_keys)
    sort_keys = np.append(sort_keys[order], np.iinfo(np.int64).max)
    roots = np.arange(len(fingerprints))
    active = np.arange(len(fingerprints))
    for offset in count(1):
        active = active[sort_keys[active + offset] - sort_keys[active] <= reach]
        if not len(active):
            return roots
        left = order[active]
        right = order[active + offset]
        is_disconnected = roots[left] != roots[right]
        left = left[is_disconnected]
        right = right[is_disconnected]
        is_candidate = (
            np.abs(pivot_distances.take(left, 0) - pivot_distances.take(right, 0)).max(
                axis=1
            )
            <= reach
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= reach
        roots = _union_roots(roots, left[is_match], right[is_match])


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of each pair, with full path compression."""
    while (is_disconnected := roots[left] != roots[right]).any():
        left = roots[left[is_disconnected]]
        right = roots[right[is_disconnected]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
