"""Vectorised word tokenization of text batches on executors, using Arrow and NumPy.

Words are dictionary-encoded, so expensive operations run once per distinct word in a chunk.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

# Approximate amount of text a task processes at a time, which bounds its memory usage.
CHUNK_BYTES = 3 << 20

_UNSPACED_CHARACTER = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\pM*"
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)


def enumerate_ranges(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and position within it, given the segment lengths."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy binary array of the slices of `data` between consecutive `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    _, offsets, data = (binary := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts in order, dictionary-encoded as `codes` into `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the row index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, entries), np.uint64, len(entries))

    def expand(self, lists: pa.ListArray) -> pa.ListArray:
        """Flat-map each text's words through `lists`, which has one list per vocabulary entry."""
        per_word = lists.take(self.codes)
        return pa.ListArray.from_arrays(
            per_word.offsets.take(lengths_to_offsets(self.lengths)), per_word.values
        )


def dictionary_encode_lists(lists: pa.ListArray) -> TokenizedTexts:
    """Dictionary-encode lists of strings, dropping empty strings."""
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    lengths = lists.value_lengths().to_numpy()
    empty_idx = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    row_idx = np.searchsorted(np.cumsum(lengths), empty_idx, side="right")
    lengths = lengths - np.bincount(row_idx, minlength=len(lengths))
    return TokenizedTexts(encoded.dictionary, np.delete(codes, empty_idx), lengths)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace, without normalization."""
    return dictionary_encode_lists(pc.ascii_split_whitespace(texts))


def split_normalized_words(
    texts: pa.Array, split_unspaced: bool = False
) -> TokenizedTexts:
    """Tokenize into lowercase runs of letters and digits, ignoring case and punctuation.

    With `split_unspaced`, each character of a script written without spaces is its own token.
    """
    raw_tokens = split_words(texts)
    lowercased = pc.utf8_lower(raw_tokens.vocabulary)
    if split_unspaced:
        lowercased = pc.replace_substring_regex(
            lowercased, _UNSPACED_CHARACTER, r" \0 "
        )
    subtokens = pc.split_pattern_regex(lowercased, r"[^\pL\pM\pN]+")
    normalized = dictionary_encode_lists(subtokens)
    codes = raw_tokens.expand(to_list_array(normalized.codes, normalized.lengths))
    return TokenizedTexts(
        normalized.vocabulary, codes.values.to_numpy(), codes.value_lengths().to_numpy()
    )


def count_index_pairs(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row, column) pairs and their counts."""
    packed_pairs, counts = np.unique(
        rows.astype(np.int64) << 32 | columns, return_counts=True
    )
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF, counts


def slices_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into consecutive slices whose total size exceeds `limit` by less than one row."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    boundaries = np.flatnonzero(np.diff(offsets // limit, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*boundaries, len(sizes)])]


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks of about `max_bytes` of `column`, which must be non-null."""
    for batch in batches:
        for row_slice in slices_by_size(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def make_text_udf(
    func: Callable[..., np.ndarray], return_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that calls `func` on chunks of a text column and any extra columns.

    Null texts are passed as empty strings, and invalid UTF-8 is replaced with U+FFFD.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        texts, *extra_cols = columns
        texts = texts.fill_null("")
        slices = slices_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)
        results = [
            func(texts[chunk], *(col[chunk] for col in extra_cols)) for chunk in slices
        ]
        return pa.array(np.concatenate(results))

    udf = F.arrow_udf(apply, return_type)
    return lambda text, *extra_cols: udf(F.make_valid_utf8(text), *extra_cols)
