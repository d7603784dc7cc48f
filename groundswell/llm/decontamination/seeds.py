"""Select the seed word n-grams used to search for each benchmark item.

Long seeds find copies that keep a few consecutive words, and short seeds find copies that are
edited throughout. Template text shared by many items, such as a question stem, is not used for
seeds unless it is enough for a match on its own. Otherwise, every document containing the stem
would be aligned with every item.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.frames import aggregate, union_all
from groundswell.llm.bloom import BloomFilter, build_bloom_filter
from groundswell.llm.decontamination.scoring import (
    LeakRule,
    alignment_score_upper_bounds,
)
from groundswell.llm.rows import VALID_TEXT_SQL, column_ddl
from groundswell.llm.words import to_list_array, iter_chunks, split_normalized_words
from groundswell.operators.skew import lookup_join
from groundswell.sources.scratch import Stored, store

# The rarest full-length n-gram in each window of this size is a seed, even if it is common.
SEED_WINDOW = 4

# An n-gram that appears in more than this many items is considered part of a template.
MIN_TEMPLATE_ITEMS = 4

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def ngram_hashes(words: np.ndarray, shifts: Sequence[int]) -> np.ndarray:
    """Hash the words at the given `shifts` from each position. A unigram keeps its word hash."""
    hashes = np.zeros(max(len(words) - shifts[-1], 0), np.uint64)
    for shift in shifts:
        hashes = hashes * _HASH_MULTIPLIER + words[shift : shift + len(hashes)].view(
            np.uint64
        )
    return hashes.view(np.int64)


def store_items(items: DataFrame, rule: LeakRule) -> Stored:
    """Tokenize and store the distinct items that contain at least one word.

    Each row has a surrogate key `item`, its `item_id`, and its word hashes in `item_words`.
    `needed` is the minimum score of a match and `reach` its maximum span in words. `grams` holds
    the item's n-gram hashes, ordered from shortest to longest n-gram.
    """
    columns = (
        "item_words array<bigint>, needed bigint, reach bigint, grams array<bigint>"
    )
    return store(
        items.selectExpr("item_id", f"{VALID_TEXT_SQL} AS text")
        .distinct()
        .mapInArrow(
            partial(_tokenize_items, rule=rule),
            f"{column_ddl(items, 'item_id')}, {columns}",
        )
        .where("size(item_words) > 0")
        .withColumn("item", F.monotonically_increasing_id()),
        words="coalesce(sum(size(item_words)), 0)",
    )


def store_seeds(texts: DataFrame, items: Stored, rule: LeakRule) -> Stored:
    """Store an (`item`, `reach`, `gram`) row per seed, selected by word frequencies in `texts`."""
    words = items.frame.selectExpr("explode(item_words) AS word")
    count_fn = partial(
        _count_words, wanted=build_bloom_filter(words, "word", items.figures["words"])
    )
    corpus_counts = texts.select("text").mapInArrow(
        count_fn, "gram bigint, uses bigint"
    )
    item_ngrams = items.frame.selectExpr(
        "item", "explode(array_distinct(grams)) AS gram"
    )
    occurrences = union_all([corpus_counts, item_ngrams], fill_missing=True)
    counts = store(
        aggregate(
            occurrences, ["gram"], uses="coalesce(sum(uses), 0)", holders="count(item)"
        ),
        total="greatest(sum(uses), 1)",
    )
    item_cols = ("item", "needed", "reach", "length")
    exploded = items.frame.selectExpr(
        "*", "size(item_words) AS length", "posexplode(grams) AS (place, gram)"
    ).select(*item_cols, "place", "gram")
    item_stats = aggregate(
        lookup_join(exploded, counts.frame, ["gram"], ["item", "place"]),
        item_cols,
        grams="sort_array(collect_list(struct(place, gram, uses, holders)))",
    )
    select_fn = partial(_select_seeds, total=counts.figures["total"], rule=rule)
    return store(
        item_stats.mapInArrow(select_fn, "item bigint, reach bigint, gram bigint"),
        n="count(*)",
    )


def _tokenize_items(
    batches: Iterator[pa.RecordBatch], rule: LeakRule
) -> Iterator[pa.RecordBatch]:
    shapes = [range(width + 1) for width in range(rule.seed_words)]
    for chunk in iter_chunks(batches):
        words = split_normalized_words(chunk["text"], split_unspaced=True)
        item_words = to_list_array(
            words.hashes()[words.codes].view(np.int64), words.lengths
        )
        ngrams = [
            np.concatenate(
                [ngram_hashes(item.values.to_numpy(), shape) for shape in shapes]
            )
            for item in item_words
        ]
        yield pa.record_batch(
            {
                "item_id": chunk["item_id"],
                "item_words": item_words,
                "needed": list(map(rule.needed, words.lengths.tolist())),
                "reach": list(map(rule.reach, words.lengths.tolist())),
                "grams": pa.array(ngrams, item_words.type),
            }
        )


def _count_words(
    batches: Iterator[pa.RecordBatch], wanted: BloomFilter
) -> Iterator[pa.RecordBatch]:
    """Count each word that passes the `wanted` filter, and total all others under a null key."""
    for chunk in iter_chunks(batches):
        words = split_normalized_words(chunk["text"], split_unspaced=True)
        hashes = words.hashes().view(np.int64)
        matched = wanted.find(hashes)
        counts = np.bincount(words.codes, minlength=len(hashes))[matched]
        yield pa.record_batch(
            {
                "gram": pa.concat_arrays(
                    [pa.array(hashes[matched]), pa.nulls(1, pa.int64())]
                ),
                "uses": np.append(counts, len(words.codes) - counts.sum()),
            }
        )


def _select_seeds(
    batches: Iterator[pa.RecordBatch], total: int, rule: LeakRule
) -> Iterator[pa.RecordBatch]:
    max_prob = max(rule.max_seed_chance, 1 / total)
    for batch in batches:
        seeds = []
        for min_score, length, ngrams in zip(
            batch["needed"].to_numpy(), batch["length"].to_numpy(), batch["grams"]
        ):
            _, hashes, counts, item_counts = (
                field.to_numpy() for field in ngrams.values.flatten()
            )
            widths = range(1, min(rule.seed_words, length) + 1)
            word_freqs = counts[:length] / total
            probs = [
                sliding_window_view(word_freqs, width).prod(axis=1) for width in widths
            ]
            item_counts = np.split(item_counts, np.cumsum(list(map(len, probs)))[:-1])
            threshold = _template_item_threshold(
                probs, item_counts, max_prob, min_score
            )
            probs = [
                np.where(n < threshold, p, np.inf) for p, n in zip(probs, item_counts)
            ]
            seeds.append(np.unique(hashes[_seed_mask(probs, max_prob)]))
        row_indices = np.repeat(np.arange(len(batch)), list(map(len, seeds)))
        seed_rows = batch.select(["item", "reach"]).take(row_indices)
        yield seed_rows.append_column("gram", pa.array(np.concatenate(seeds)))


def _template_item_threshold(
    probs: Sequence[np.ndarray],
    item_counts: Sequence[np.ndarray],
    max_prob: float,
    min_score: int,
) -> float:
    """Return the item count at which this item's n-grams are excluded as template text.

    This is the lowest count for which the words shared by at least that many items cannot reach
    `min_score` on their own, or infinity if there is none.
    """
    items_per_word = np.zeros(len(probs[0]), np.int64)
    for width, (prob, counts) in enumerate(zip(probs, item_counts), 1):
        eligible_counts = (
            counts if width == len(probs) else np.where(prob <= max_prob, counts, 0)
        )
        for shift in range(width):
            covered = items_per_word[shift : shift + len(counts)]
            np.maximum(covered, eligible_counts, out=covered)
    thresholds = [
        *np.unique(items_per_word[items_per_word > MIN_TEMPLATE_ITEMS]),
        np.inf,
    ]

    def is_below_min_score(threshold: float) -> bool:
        return (
            alignment_score_upper_bounds(items_per_word >= threshold).max() < min_score
        )

    return thresholds[bisect_left(thresholds, True, key=is_below_min_score)]


def _seed_mask(probs: Sequence[np.ndarray], max_prob: float) -> np.ndarray:
    """Return a mask selecting rare n-grams, plus enough others to detect items of common words."""
    masks = [prob <= max_prob for prob in probs]
    windows = sliding_window_view(probs[-1], min(SEED_WINDOW, len(probs[-1])))
    masks[-1][np.arange(len(windows)) + windows.argmin(axis=1)] = True
    # Edits just dense enough to break every long seed leave one strided series of bigrams intact.
    for offset in range(len(probs) if len(probs) > 2 else 0):
        series = slice(offset, None, len(probs))
        if len(probs[1][series]) > 1:
            masks[1][series][probs[1][series].argmin()] = True
    return np.concatenate(masks) & np.isfinite(np.concatenate(probs))
