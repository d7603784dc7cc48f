"""Spark job that joins passages to benchmark items on seed n-grams and aligns each candidate pair.

The full benchmark is never collected or broadcast. Tasks receive only a bounded-size Bloom filter,
which filters out nearly all text before the shuffle.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.frames import aggregate, unique_column_name
from groundswell.llm.bloom import BloomFilter, build_bloom_filter
from groundswell.llm.decontamination.scoring import MATCH, LeakRule, align_pairs
from groundswell.llm.decontamination.seeds import ngram_hashes, store_items, store_seeds
from groundswell.llm.rows import ROW_KEY_SQL, VALID_TEXT_SQL, column_ddl
from groundswell.llm.words import (
    iter_chunks,
    lengths_to_offsets,
    split_normalized_words,
)
from groundswell.operators.sieve import Sieve
from groundswell.operators.skew import lookup_join
from groundswell.session import get_shuffle_partitions
from groundswell.sources.scratch import materialize


def find_leaks(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Find passages in `docs` that match a row of `items`, which has `item_id` and `text` columns.

    Returns `doc_id`, `row_key`, `item_id`, `alignment_score`, `similarity` (0 to 1), and the
    zero-based word range [`first_word`, `end_word`) in the document. If several matches of one item
    are close together, only the best is returned. Words are case-insensitive runs of letters and
    digits, or single characters in scripts written without spaces. A template that makes up most
    of its items' text matches all of them; strip it from the items to avoid this.

    Null texts are treated as empty, and an item with no words matches nothing. Items of one or two
    words match every occurrence, so exclude short answers such as "yes". Very long texts are
    searched in full. For very long items, each seed hit takes time quadratic in the item length.
    Null ids are preserved, duplicate rows count once, other columns are ignored, and the result is
    empty if either input is empty.
    """
    max_matches_sql = "size(item_words) - size(array_except(item_words, words))"
    # Mark as nondeterministic so the optimizer does not duplicate the costly UDF into the filter.
    align_udf = F.arrow_udf(align_pairs, "array<bigint>").asNondeterministic()
    return materialize(
        find_candidate_pairs(docs, items, rule)
        .where(f"{MATCH} * ({max_matches_sql}) >= needed")
        .withColumn("best", align_udf("item_words", "words", "needed"))
        .where("best[0] >= needed")
        .selectExpr(
            "doc_id",
            "row_key",
            "item_id",
            "best[0] AS alignment_score",
            f"best[0] / ({MATCH} * size(item_words)) AS similarity",
            "start + best[1] AS first_word",
            "start + best[2] AS end_word",
        )
        .distinct()
    )


def mark_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the number of `leaks` for each input row.

    The remaining columns come from `find_leaks` and describe the most similar leak, with ties going
    to the earliest. They are null for clean documents, except for `similarity`, which is 0.
    """
    details_sql = "struct(item_id, alignment_score, first_word, end_word)"
    leak_summary = aggregate(
        find_leaks(docs, items, rule),
        ["row_key"],
        leaks="count(*)",
        similarity="max(similarity)",
        best=f"min_by({details_sql}, struct(-similarity, first_word, item_id, end_word))",
    )
    return (
        docs.selectExpr("doc_id", f"{ROW_KEY_SQL} AS row_key")
        .join(leak_summary, "row_key", "left")
        .selectExpr(
            "doc_id",
            "leaks IS NOT NULL AS contaminated",
            "coalesce(leaks, 0) AS leaks",
            "coalesce(similarity, 0D) AS similarity",
            "best.*",
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows in which `find_leaks` finds a leak, preserving the input columns."""
    leaks = find_leaks(docs, items, rule)
    key_col = unique_column_name(docs, "leaked")
    id_filter = Sieve(leaks, "doc_id", leaks.count())
    clean_candidates = id_filter.caught(docs, "doc_id").join(
        leaks.select(F.col("row_key").alias(key_col)),
        F.expr(f"{ROW_KEY_SQL} = {key_col}"),
        "left_anti",
    )
    return id_filter.passed(docs, "doc_id").union(clean_candidates)


def find_candidate_pairs(
    docs: DataFrame, items: DataFrame, rule: LeakRule
) -> DataFrame:
    """Pair each passage around a seed hit with every item that has that seed.

    `words` holds the passage's word hashes and `start` its word offset in the document.
    """
    texts = docs.selectExpr(
        "doc_id", f"{ROW_KEY_SQL} AS row_key", f"{VALID_TEXT_SQL} AS text"
    )
    stored_items = store_items(items, rule)
    seeds = store_seeds(texts, stored_items, rule)
    # XOR the reach into the join key so an item only joins passages extracted for its length.
    keys = seeds.frame.selectExpr("explode(array(gram, gram ^ reach)) AS key")
    extract_fn = partial(
        _extract_passages,
        keys=build_bloom_filter(keys, "key", 2 * seeds.figures["n"]),
        width=rule.seed_words,
        reaches=[
            reach
            for (reach,) in stored_items.frame.select("reach").distinct().collect()
        ],
    )
    columns = "row_key string, start bigint, words array<bigint>, keys array<bigint>"
    passages = texts.mapInArrow(extract_fn, f"{column_ddl(docs, 'doc_id')}, {columns}")
    passages = materialize(
        passages.withColumn("passage", F.monotonically_increasing_id())
    )
    passage_keys = passages.selectExpr("passage", "explode(keys) AS key")
    item_keys = seeds.frame.selectExpr("item", "gram ^ reach AS key")
    candidates = materialize(
        lookup_join(passage_keys, item_keys, ["key"], ["passage"])
        .drop("key")
        .distinct()
    )
    return (
        lookup_join(
            candidates, stored_items.frame.drop("reach", "grams"), ["item"], ["passage"]
        )
        .repartition(get_shuffle_partitions(docs.sparkSession), "passage")
        .join(passages.drop("keys"), "passage")
    )


def _extract_passages(
    batches: Iterator[pa.RecordBatch],
    keys: BloomFilter,
    width: int,
    reaches: Sequence[int],
) -> Iterator[pa.RecordBatch]:
    """Extract the passages around seed hits. Bigrams also match with one word inserted."""
    shapes = [*(range(words + 1) for words in range(width)), (0, 2)]
    for chunk in iter_chunks(batches):
        words = split_normalized_words(chunk["text"], split_unspaced=True)
        hashes, offsets = words.hashes()[words.codes].view(
            np.int64
        ), lengths_to_offsets(words.lengths)
        hits = np.concatenate(
            [_find_seed_hits(hashes, offsets, shape, keys) for shape in shapes], axis=1
        )
        positions, ngrams = hits[:, np.argsort(hits[0])]
        rows = []
        columns = {"start": [], "words": [], "keys": []}
        for reach in reaches:
            hit_indices = keys.find(ngrams ^ reach)
            for row, span, hit_slice in _iter_hit_windows(
                positions[hit_indices], offsets, reach
            ):
                rows.append(row)
                columns["start"].append(int(span.start - offsets[row]))
                columns["words"].append(hashes[span])
                columns["keys"].append(
                    np.unique(ngrams[hit_indices[hit_slice]] ^ reach)
                )
        if rows:
            doc_keys = chunk.select(["doc_id", "row_key"]).take(rows)
            yield pa.record_batch(
                dict(zip(doc_keys.column_names, doc_keys.columns)) | columns
            )


def _find_seed_hits(
    words: np.ndarray, offsets: np.ndarray, shape: Sequence[int], keys: BloomFilter
) -> np.ndarray:
    """Return the positions and hashes of the n-grams of one shape that pass the Bloom filter.

    N-grams that cross a document boundary are excluded.
    """
    ngrams = ngram_hashes(words, shape)
    positions = keys.find(ngrams)
    positions = positions[
        positions + shape[-1]
        < offsets[np.searchsorted(offsets, positions, side="right")]
    ]
    return np.stack([positions, ngrams[positions]])


def _iter_hit_windows(
    hits: np.ndarray, offsets: np.ndarray, reach: int
) -> Iterator[tuple[int, slice, slice]]:
    """Yield `(row, word span, hit slice)` for each group of hits within `reach` words.

    The span is padded by `reach` words on each side and clipped to the document.
    """
    first = 0
    while first < len(hits):
        row = np.searchsorted(offsets, hits[first], side="right") - 1
        start, end = offsets[row : row + 2]
        stop = np.searchsorted(hits, min(hits[first] + reach + 1, end))
        span = slice(max(hits[first] - reach, start), min(hits[stop - 1] + reach, end))
        yield row, span, slice(first, stop)
        first = stop
