"""Counting of terms (words and word stems), and selection of those that predict toxicity.

Terms are hashed into a fixed number of buckets, which bounds model size without dropping any term.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from groundswell.frames import aggregate
from groundswell.llm.words import count_index_pairs, iter_chunks, split_normalized_words

# A stem such as `idio*` matches every word with that prefix.
STEM_LENGTHS = (4, 5, 7)
TERM_BUCKETS = 1 << 24

# A term must occur in at least this many toxic examples to be considered.
MIN_SUPPORT = 2


class SparseEntries(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per text."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def bucket_of(term: str | int) -> int:
    """Return the hash bucket of a term. An integer is already a bucket and is returned as is."""
    return (
        xxh3_64_intdigest(term.encode()) % TERM_BUCKETS
        if isinstance(term, str)
        else term
    )


def count_terms(
    texts: pa.Array, buckets: Sequence[int] | None = None
) -> tuple[pa.Array, SparseEntries]:
    """Return the buckets and a sparse matrix of term counts per text and bucket.

    `buckets` must be distinct, and defaults to all buckets that occur in `texts`.
    """
    words = split_normalized_words(texts)
    term_buckets = [pa.array(words.hashes() % TERM_BUCKETS)]
    for stem_length in STEM_LENGTHS:
        stems = _extract_stems(
            words.vocabulary.cast(pa.string()), stem_length
        ).dictionary_encode()
        hashes = words._replace(vocabulary=stems.dictionary).hashes()
        term_buckets.append(pa.array(hashes % TERM_BUCKETS).take(stems.indices))
    term_buckets = pa.concat_arrays(term_buckets).cast(pa.int32())
    buckets = (
        term_buckets.unique().drop_null()
        if buckets is None
        else pa.array(buckets, pa.int32())
    )
    vocab_columns = pc.index_in(term_buckets, buckets).fill_null(-1).to_numpy()
    vocab_columns = vocab_columns.reshape(1 + len(STEM_LENGTHS), len(words.vocabulary))
    has_match = (vocab_columns >= 0).any(axis=0)[words.codes]
    columns = vocab_columns[:, words.codes[has_match]]
    rows = np.broadcast_to(words.rows()[has_match], columns.shape)
    return buckets, SparseEntries(
        *count_index_pairs(rows[columns >= 0], columns[columns >= 0])
    )


def select_predictive_buckets(examples: DataFrame) -> list[int]:
    """Return the buckets that occur mostly in `examples` with a high `label`, most predictive first."""
    partial_stats_df = examples.select("text", "label").mapInArrow(
        _aggregate_term_stats, "bucket int, toxic double, texts bigint"
    )
    totals_df = aggregate(
        partial_stats_df, ["bucket"], toxic="round(sum(toxic), 6)", texts="sum(texts)"
    )
    predictive_df = totals_df.where(
        f"toxic >= {MIN_SUPPORT} AND toxic > texts / 2"
    ).selectExpr("bucket", "pow(toxic / (texts + 1), 2) * toxic AS sureness")
    ranked = predictive_df.toArrow().sort_by(
        [("sureness", "descending"), ("bucket", "ascending")]
    )
    return ranked["bucket"].to_pylist()


def _extract_stems(words: pa.Array, stem_length: int) -> pa.Array:
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, stem_length), "*", ""
    )
    return pc.if_else(pc.greater_equal(pc.utf8_length(words), stem_length), stems, None)


def _aggregate_term_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        buckets, term_counts = count_terms(chunk["text"])
        labels = chunk["label"].to_numpy()[term_counts.rows]
        yield pa.record_batch(
            {
                "bucket": buckets,
                "toxic": np.bincount(term_counts.columns, labels, len(buckets)).astype(
                    float
                ),
                "texts": np.bincount(term_counts.columns, minlength=len(buckets)),
            }
        )
