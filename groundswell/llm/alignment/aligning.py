"""Compute token alignments within each partition, and decode the packed results."""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from groundswell.llm.alignment.merge_path import (
    A_ENDS,
    B_ENDS,
    BOTH_END,
    PIECE_STEPS,
    merge_path,
)
from groundswell.llm.alignment.tokenizing import (
    TokenizerPair,
    encode_with_both_tokenizers,
)
from groundswell.llm.rows import column_ddl
from groundswell.llm.words import (
    to_list_array,
    to_binary_array,
    iter_chunks,
    flatten_to_bytes,
    lengths_to_offsets,
)
from groundswell.session import default_settings
from groundswell.sources.scratch import Stored, store

# Alignments are larger than their texts, so use stronger compression and small read batches.
LARGE_ROW_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(12 << 20),
}

_TEXT_BYTES_PER_CHUNK = 16 << 20
_LINKS_PER_CHUNK = 1 << 19


def align_tokens(
    docs: DataFrame, tokenizers: TokenizerPair, piece_steps: int = PIECE_STEPS
) -> DataFrame:
    """Encode each space-prefixed text with both tokenizers and align the tokens by byte overlap.

    Returns `doc_id`, the counts `n_a`, `n_b` and `n_groups`, and three packed columns. `a_ids` and
    `b_ids` hold unsigned little-endian integers. `path` holds one byte per link, which is a pair
    of tokens whose bytes overlap: 1 if the A token ends first, 2 if the B token does, and 3 if
    both end, which closes a group. Use `unpack_alignments` to decode them into arrays. No shuffle
    is needed, and `piece_steps` does not affect the result.

    A text produces no tokens if it is null, empty, invalid UTF-8, or does not round-trip through
    both tokenizers. Long texts are not truncated, and use memory proportional to their length.
    Null ids and duplicate rows pass through, empty input gives an empty result, and other columns
    are ignored.
    """
    if piece_steps < 1:
        raise ValueError("piece_steps must be positive")
    texts = docs.selectExpr("doc_id", "coalesce(try_validate_utf8(text), '') AS text")
    return texts.mapInArrow(
        partial(_align_batches, tokenizers=tokenizers, steps=piece_steps),
        f"""{column_ddl(docs, "doc_id")}, n_a bigint, n_b bigint, n_groups bigint,
            a_ids binary, b_ids binary, path binary""",
    )


def store_alignments(docs: DataFrame, tokenizers: TokenizerPair) -> Stored:
    """Materialize the output of `align_tokens` for reuse when counting and scoring links."""
    with default_settings(docs.sparkSession, LARGE_ROW_SETTINGS):
        return store(align_tokens(docs, tokenizers))


def unpack_alignments(aligned: DataFrame) -> DataFrame:
    """Decode each row into `doc_id` and ordered `groups` and `links` of (`a`, `b`) id structs."""
    return aligned.mapInArrow(
        _unpack_alignments,
        f"""{column_ddl(aligned, "doc_id")}, groups array<struct<a: array<int>, b: array<int>>>,
            links array<struct<a: int, b: int>>""",
    )


class Alignments(NamedTuple):
    """A batch of `align_tokens` rows, with their concatenated `path` and row offsets (`bounds`)."""

    rows: pa.RecordBatch
    path: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, batches: Iterable[pa.RecordBatch]) -> Iterator["Alignments"]:
        """Yield a partition's rows in chunks with a bounded number of links."""
        for chunk in iter_chunks(batches, "path", _LINKS_PER_CHUNK):
            yield cls(chunk, *flatten_to_bytes(chunk["path"]))

    def ids(self, side: str) -> np.ndarray:
        """Return the token ids of side `a` or `b`."""
        packed, _ = flatten_to_bytes(self.rows[f"{side}_ids"])
        num_tokens = self.rows[f"n_{side}"].to_numpy().sum()
        return packed.view(
            f"<u{len(packed) // num_tokens if num_tokens else 1}"
        ).astype(np.int32)

    def linked(self, side: str) -> np.ndarray:
        """Return the given side's token id for each link."""
        is_token_end = self._ends(side)
        return self.ids(side).take(
            np.cumsum(is_token_end, dtype=np.int32) - is_token_end
        )

    def group_sizes(self, side: str) -> np.ndarray:
        """Return the given side's token count for each group."""
        cumulative_tokens = np.cumsum(self._ends(side), dtype=np.int32)
        return np.diff(
            cumulative_tokens.take(np.flatnonzero(self.path == BOTH_END)), prepend=0
        )

    def _ends(self, side: str) -> np.ndarray:
        return self.path != (B_ENDS if side == "a" else A_ENDS)


def _align_batches(
    batches: Iterator[pa.RecordBatch], tokenizers: TokenizerPair, steps: int
) -> Iterator[pa.RecordBatch]:
    """Align concatenated texts in one merge, since both sides end a token at each text boundary."""
    encoders = tokenizers.encoders()
    a_lengths, b_lengths = (
        pc.binary_length(encoder.spellings).to_numpy() for encoder in encoders
    )
    for chunk in iter_chunks(batches, max_bytes=_TEXT_BYTES_PER_CHUNK):
        for row_slice, encodings in encode_with_both_tokenizers(
            chunk["text"], encoders
        ):
            a_ids, b_ids = (encoding.values.to_numpy() for encoding in encodings)
            a_offsets, b_offsets = (
                encoding.offsets.to_numpy().astype(np.int64) for encoding in encodings
            )
            a_ends = lengths_to_offsets(a_lengths[a_ids])[1:]
            b_ends = lengths_to_offsets(b_lengths[b_ids])[1:]
            path = merge_path(a_ends, b_ends, steps)
            path_offsets = np.append(0, np.flatnonzero(path != B_ENDS) + 1)[a_offsets]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"][row_slice],
                    "n_a": np.diff(a_offsets),
                    "n_b": np.diff(b_offsets),
                    "n_groups": np.diff(
                        np.flatnonzero(path == BOTH_END).searchsorted(path_offsets)
                    ),
                    "a_ids": to_binary_array(a_ids, a_offsets),
                    "b_ids": to_binary_array(b_ids, b_offsets),
                    "path": to_binary_array(path, path_offsets),
                }
            )


def _unpack_alignments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    to_struct_array = partial(pa.StructArray.from_arrays, names=["a", "b"])
    for chunk in Alignments.of(batches):
        groups = to_struct_array(
            [to_list_array(chunk.ids(side), chunk.group_sizes(side)) for side in "ab"]
        )
        links = to_struct_array([chunk.linked(side) for side in "ab"])
        yield pa.record_batch(
            {
                "doc_id": chunk.rows["doc_id"],
                "groups": to_list_array(groups, chunk.rows["n_groups"].to_numpy()),
                "links": to_list_array(links, np.diff(chunk.bounds)),
            }
        )
