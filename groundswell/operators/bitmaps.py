"""Exact top-k trigram similarity join that avoids materializing a row per candidate pair.

Uses prefix filtering: with trigrams ordered from rare to common, a pair is scored exactly under
the first trigram it shares, and Spark groups rows by that key. Within a group, each trigram has a
bitmap with one bit per text, so summing a query's bitmaps computes its overlap with 64 texts per
machine word.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.frames import aggregate
from groundswell.operators.sieve import Sieve
from groundswell.session import get_shuffle_partitions
from groundswell.sources.scratch import store

# Pickle this module by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# These only affect performance. Keys with over `TILE_ROWS` queries or texts are split into tiles.
TILE_ROWS = 1 << 16
_ROWS_PER_TASK = 1 << 20

# Limits in 64-bit words: a tile's bitmaps, and the chunk summed at once (sized for the CPU cache).
MAX_BITMAP_WORDS = 1 << 23
_WORDS_PER_CHUNK = 1 << 13

# Tolerance on bounds, so that floating-point error cannot prune a pair exactly at the threshold.
_EPSILON = 1e-9

_MATCH_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "wanted": pa.int32(),
        "id": pa.int64(),
        "score": pa.float64(),
    }
)


def find_bitmap_matches(
    queries: DataFrame, texts: DataFrame, min_score: float
) -> DataFrame:
    """Return a superset of each query's top matches as `query_id`, `wanted`, `id` and `score`.

    Both inputs need `id`, ordered `trigrams` and `size`. Queries also need `wanted`, the number of
    matches to find, and `floor`, a score threshold of at least `min_score`. Ties are broken by the
    smaller `id`.

    A pair may reappear under a later key with an underestimated score, so take the maximum per
    pair. This never displaces a true match: anything that outranks a text with an underestimated
    score also outranks it on its true score.
    """
    active_queries = queries.where("wanted > 0")
    query_rows = _explode_prefix_keys(
        active_queries.selectExpr("id", "size", "trigrams", "int(wanted)", "floor"),
        "floor",
    )
    text_rows = _explode_prefix_keys(
        texts.select("id", "size", "trigrams"), f"{min_score!r}D"
    )
    rows = query_rows.unionByName(text_rows, allowMissingColumns=True)
    key_counts = aggregate(
        rows, ["key"], asked="count(wanted)", known="count_if(wanted IS NULL)"
    )
    join_keys = store(
        key_counts.where("asked > 0 AND known > 0"),
        keys="count(*)",
        rows="coalesce(sum(asked + known), 0)",
    )
    tile_grids = join_keys.frame.where(
        f"greatest(asked, known) > {TILE_ROWS}"
    ).selectExpr(
        "key",
        f"ceil(asked / {TILE_ROWS}) AS height",
        f"ceil(known / {TILE_ROWS}) AS width",
    )
    # Replicate each query across one row of its key's grid and each text down one column, so that
    # every pair lands in exactly one tile.
    tiles_expr = """if(wanted IS NULL,
                  sequence(pmod(xxhash64(id), width), height * width - 1, width),
                  sequence(first_tile, first_tile + width - 1))"""
    tiled = (
        Sieve(join_keys.frame, "key", join_keys.figures["keys"])
        .caught(rows, "key")
        .join(F.broadcast(tile_grids), "key", "left")
        .withColumn("first_tile", F.expr("pmod(xxhash64(id), height) * width"))
        .selectExpr(
            *rows.columns, f"explode(coalesce({tiles_expr}, array(0L))) AS tile"
        )
    )
    num_partitions = max(
        get_shuffle_partitions(rows.sparkSession),
        join_keys.figures["rows"] // _ROWS_PER_TASK + 1,
    )
    return (
        tiled.repartition(num_partitions, "key", "tile")
        .groupBy("key", "tile")
        .applyInArrow(
            _match_tile, "query_id bigint, wanted int, id bigint, score double"
        )
        .repartition("query_id")
    )


def _explode_prefix_keys(side: DataFrame, floor: str) -> DataFrame:
    """Emit one row per prefix trigram as `key`, with the trigrams after it in `rest`.

    The prefix ends where too few trigrams remain to reach the score threshold `floor`.
    """
    prefix = f"slice(trigrams, 1, greatest(size + 1 - int(ceil({floor} * size - {_EPSILON})), 0))"
    return (
        side.where("size > 0")
        .selectExpr("*", f"posexplode({prefix}) AS (skipped, key)")
        .withColumn("rest", F.expr("slice(trigrams, skipped + 2, size)"))
        .drop("trigrams", "skipped")
    )


class _Texts(NamedTuple):
    """Bit layout of texts, sorted by size and id. Texts in one 64-bit word have the same size."""

    ids: np.ndarray
    word_sizes: np.ndarray
    grams: np.ndarray
    gram_bits: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "_Texts":
        ids = rows["id"].to_numpy()
        sizes = rows["size"].to_numpy()
        unique_sizes, counts = np.unique(sizes, return_counts=True)
        num_words = -(-counts // 64)
        padding = 64 * num_words - counts
        bit_idx = np.empty(len(ids), np.int64)
        bit_idx[np.lexsort((ids, sizes))] = np.arange(len(ids)) + np.repeat(
            np.cumsum(padding) - padding, counts
        )
        ids_by_bit = np.full(64 * num_words.sum(), -1)
        ids_by_bit[bit_idx] = ids
        trigrams, lengths = _suffix_trigrams(rows)
        return cls(
            ids_by_bit.reshape(-1, 64),
            np.repeat(unique_sizes, num_words),
            trigrams,
            np.repeat(bit_idx, lengths),
        )

    def bitmaps(self, vocabulary: np.ndarray) -> np.ndarray:
        """Build a bitmap of texts per trigram in the sorted `vocabulary`, then an all-zero one."""
        bitmaps = np.zeros((len(vocabulary) + 1, len(self.word_sizes)), np.uint64)
        codes = np.searchsorted(vocabulary, self.grams)
        in_vocab = np.append(vocabulary, -1)[codes] == self.grams
        word_idx, bit_idx = np.divmod(self.gram_bits[in_vocab], 64)
        # No bit is set twice, so addition is equivalent to bitwise OR, and faster.
        np.add.at(
            bitmaps.ravel(),
            codes[in_vocab] * bitmaps.shape[1] + word_idx,
            1 << bit_idx.astype(np.uint64),
        )
        return bitmaps


def _suffix_trigrams(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened trigrams that follow the key, and their count per row."""
    suffixes = rows["rest"].combine_chunks()
    return suffixes.flatten().to_numpy(), suffixes.value_lengths().to_numpy()


def _match_tile(rows: pa.Table) -> pa.Table:
    queries = rows.filter(rows["wanted"].is_valid())
    texts = rows.filter(rows["wanted"].is_null())
    matches = (
        list(_iter_matches(queries, _Texts.of(texts)))
        if len(queries) and len(texts)
        else []
    )
    if not matches:
        return _MATCH_SCHEMA.empty_table()
    return pa.table(list(map(np.concatenate, zip(*matches))), schema=_MATCH_SCHEMA)


def _iter_matches(queries: pa.Table, texts: _Texts) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the top matches as column arrays, batching queries of similar length."""
    trigrams, lengths = _suffix_trigrams(queries)
    vocabulary, codes = np.unique(trigrams, return_inverse=True)
    if len(vocabulary) * len(texts.word_sizes) > MAX_BITMAP_WORDS and len(queries) > 1:
        yield from _iter_matches(queries[: len(queries) // 2], texts)
        yield from _iter_matches(queries[len(queries) // 2 :], texts)
        return
    bitmaps = texts.bitmaps(vocabulary)
    mask = np.arange(lengths.max()) < lengths[:, None]
    padded_codes = np.full(mask.shape, len(vocabulary))
    padded_codes[mask] = codes
    ids, sizes, wanted, floors = (
        queries[c].to_numpy() for c in ("id", "size", "wanted", "floor")
    )
    # Length filter: a larger text cannot reach the threshold even if all remaining trigrams match.
    max_sizes = (lengths + 1) * (1 + 1 / floors) - sizes + _EPSILON
    word_limits = np.searchsorted(texts.word_sizes, max_sizes, side="right")
    order = np.lexsort((word_limits, lengths))[::-1]
    start = 0
    order = order[word_limits[order] > 0]
    while start < len(order):
        batch = order[start : start + _WORDS_PER_CHUNK // word_limits[order[start]] + 1]
        batch_words = np.maximum.accumulate(word_limits[batch]) * np.arange(len(batch))
        batch = batch[batch_words < _WORDS_PER_CHUNK]
        start += len(batch)
        pruned = bitmaps[:, : word_limits[batch].max()]
        bit_slices = _bit_sliced_sum(
            [pruned[code] for code in padded_codes[batch, : lengths[batch[0]]].T]
        )
        bit_slices = bit_slices or [pruned[np.full(len(batch), -1)]]
        query_idx, *match_cols = _select_top_matches(
            bit_slices, texts, sizes[batch], wanted[batch], floors[batch]
        )
        yield ids[batch][query_idx], wanted[batch][query_idx], *match_cols


def _bit_sliced_sum(bits: list[np.ndarray]) -> list[np.ndarray]:
    """Count the arrays that have each bit set, returning bit slices, least significant first."""
    bit_slices = []
    while bits:
        total, carries = bits.pop(), []
        while len(bits) > 1:
            a, b = bits.pop(), bits.pop()
            half_sum = a ^ b
            carries.append(a & b | half_sum & total)
            total = total ^ half_sum
        if bits:
            carries.append(total & bits[0])
            total = total ^ bits[0]
        bit_slices.append(total)
        bits = carries
    return bit_slices


def _select_top_matches(
    bit_slices: list[np.ndarray],
    texts: _Texts,
    sizes: np.ndarray,
    wanted: np.ndarray,
    floors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, text id and Jaccard score of the top matches from overlap counts.

    A query's top k texts lie within its k best-scoring words, so only those words are unpacked.
    """
    best_mask = np.full_like(bit_slices[0], 2**64 - 1)
    max_overlap = np.zeros(bit_slices[0].shape, np.int32)
    for bit_slice in reversed(bit_slices):
        candidates = best_mask & bit_slice
        has_bit = candidates != 0
        best_mask = np.where(has_bit, candidates, best_mask)
        max_overlap = 2 * max_overlap + has_bit
    size_sums = sizes[:, None] + texts.word_sizes[: max_overlap.shape[1]]
    scores = (max_overlap + 1) / (size_sums - max_overlap - 1)
    query_idx, word_idx = np.nonzero(scores >= floors[:, None])
    best_mask = best_mask[query_idx, word_idx]
    scores = scores[query_idx, word_idx]
    best_ids = texts.ids[word_idx, np.bitwise_count(~best_mask & best_mask - 1)]
    top_idx, ranks = _top_k_per_group(query_idx, scores, best_ids, wanted)
    query_idx = query_idx[top_idx]
    word_idx = word_idx[top_idx]
    floors = floors.copy()
    is_kth = ranks == wanted[query_idx] - 1
    floors[query_idx[is_kth]] = scores[top_idx][is_kth]

    overlap = np.ones((len(query_idx), 64), np.int32)
    size_sums = size_sums[query_idx, word_idx]
    for shift, bit_slice in enumerate(bit_slices):
        bits = np.unpackbits(
            bit_slice[query_idx, word_idx].astype("<u8").view(np.uint8),
            bitorder="little",
        )
        overlap += bits.reshape(-1, 64).astype(np.int32) << shift
    min_overlap = np.ceil(
        size_sums * (floors / (1 + floors))[query_idx] - _EPSILON
    ).astype(np.int32)
    row_idx, bits = np.nonzero(overlap >= min_overlap[:, None])
    query_idx = query_idx[row_idx]
    ids = texts.ids[word_idx[row_idx], bits]
    overlap = overlap[row_idx, bits]
    scores = overlap / (size_sums[row_idx] - overlap)
    is_match = (ids >= 0) & (scores >= floors[query_idx])
    query_idx = query_idx[is_match]
    ids = ids[is_match]
    scores = scores[is_match]
    top_idx, _ = _top_k_per_group(query_idx, scores, ids, wanted)
    return query_idx[top_idx], ids[top_idx], scores[top_idx]


def _top_k_per_group(
    groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and zero-based ranks of the top `wanted` entries in each group."""
    order = np.lexsort((ids, -scores, groups))
    sorted_groups = groups[order]
    ranks = np.arange(len(order)) - np.searchsorted(sorted_groups, sorted_groups)
    in_top_k = ranks < wanted[sorted_groups]
    return order[in_top_k], ranks[in_top_k]
