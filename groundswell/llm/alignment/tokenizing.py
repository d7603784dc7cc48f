"""Encoding texts with a byte-level and a SentencePiece vocabulary, once per distinct word.

Neither tokenizer looks across a space that follows anything but white space. So a text is cut
before each such space, and its tokens are those of its words end to end.
"""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from groundswell.functions.names import WHITESPACE
from groundswell.llm.words import (
    TokenizedTexts,
    to_list_array,
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    slices_by_size,
)

_PIECE_SPACE = "▁"
_WORD_BYTES_PER_CHUNK = 1 << 16
_WORDS_PER_CHUNK = 1 << 16
_WORDS_PER_PHRASE = 64

# The bytes in which no white space ends. Leaving a cut out is harmless, so one byte is sign enough.
_IS_NON_WHITESPACE = ~np.isin(
    np.arange(256), [character.encode()[-1] for character in WHITESPACE]
)


class WordEncoder(NamedTuple):
    """A function from phrases, which start with a space, to ids, and the bytes of each id."""

    encode: Callable[[list[str]], Iterable[list[int]]]
    spellings: pa.Array

    def ids_of(self, words: pa.Array) -> pa.ListArray:
        """The ids of each word in the smallest type that fits; none if they do not spell it."""
        parts = []
        for span in slices_by_size(
            pc.binary_length(words).to_numpy(), _WORD_BYTES_PER_CHUNK
        ):
            data, bounds = flatten_to_bytes(words[span])
            is_last = ~_IS_NON_WHITESPACE[data[bounds[1:] - 1]]
            is_last[::-_WORDS_PER_PHRASE] = True
            parts.append(self._in_phrases(data, bounds, is_last))
        return pa.concat_arrays(parts)

    def _in_phrases(
        self, data: np.ndarray, bounds: np.ndarray, is_last: np.ndarray
    ) -> pa.Array:
        """Encode several words at a time, which is faster, and part their tokens by length."""
        cuts = np.append(0, np.flatnonzero(is_last) + 1)
        phrases = to_binary_array(data, bounds[cuts])
        lists = list(self.encode(phrases.cast(pa.string()).to_pylist()))
        flat = np.fromiter(
            chain.from_iterable(lists), np.min_scalar_type(len(self.spellings) - 1)
        )
        ids = to_list_array(flat, np.fromiter(map(len, lists), np.int32))
        spelt = self._spells(ids, phrases)
        is_spelt = spelt.repeat(np.diff(cuts))
        if not (is_spelt | is_last).all():
            return self._in_phrases(data, bounds, is_last | ~is_spelt)
        tokens = ids.filter(spelt).flatten()
        _, ends = flatten_to_bytes(self.spellings.take(tokens))
        return to_list_array(
            tokens,
            np.diff(ends.searchsorted(lengths_to_offsets(np.diff(bounds) * is_spelt))),
        )

    def _spells(self, ids: pa.ListArray, phrases: pa.Array) -> np.ndarray:
        data, offsets = flatten_to_bytes(self.spellings.take(ids.values))
        spelt = to_binary_array(data, offsets[ids.offsets.to_numpy()])
        return pc.equal(spelt, phrases).to_numpy(zero_copy_only=False)


class TokenizerPair:
    """A byte-level BPE in the tokenizers format (A), and a SentencePiece BPE model (B).

    The files are read here and travel with the job. A must split like GPT-2, and B must keep
    spaces as they are and have no piece that spans two words.
    """

    def __init__(self, byte_level_path: str, sentencepiece_path: str) -> None:
        self._byte_level = Path(byte_level_path).read_text(encoding="utf-8")
        self._sentencepiece = Path(sentencepiece_path).read_bytes()
        for encoder in self.encoders():
            if pc.any(pc.match_substring_regex(encoder.spellings, "[!-~] ")).as_py():
                raise ValueError(
                    "vocabularies with tokens that span words are not supported"
                )

    def encoders(self) -> tuple[WordEncoder, WordEncoder]:
        """Load A and B. Neither adds a special token, or finds one in a text."""
        return _build_byte_level_encoder(
            self._byte_level
        ), _build_sentencepiece_encoder(self._sentencepiece)


def encode_with_both_tokenizers(
    texts: pa.Array, encoders: tuple[WordEncoder, WordEncoder]
) -> Iterator[tuple[slice, list[pa.ListArray]]]:
    """For a few texts at a time: their rows, and the ids of a space and the text on each side.

    A text has no tokens if it is empty, or if either side does not spell it exactly.
    """
    words = _split_space_prefixed_words(texts)
    ids = [encoder.ids_of(words.vocabulary) for encoder in encoders]
    spelt = [of.value_lengths().to_numpy() > 0 for of in ids]
    bounds = lengths_to_offsets(words.lengths)
    usable = np.logical_and.reduceat(np.logical_and(*spelt)[words.codes], bounds[:-1])
    usable &= pc.binary_length(texts).to_numpy() > 0
    for span in slices_by_size(words.lengths, _WORDS_PER_CHUNK):
        codes = words.codes[bounds[span.start] : bounds[span.stop]]
        lengths = words.lengths[span]
        kept = TokenizedTexts(
            words.vocabulary,
            codes[usable[span].repeat(lengths)],
            lengths * usable[span],
        )
        yield span, [kept.expand(of) for of in ids]


def _split_space_prefixed_words(texts: pa.Array) -> TokenizedTexts:
    data, bounds = flatten_to_bytes(texts)
    data = np.insert(data, bounds[:-1], ord(" "))
    bounds = bounds + np.arange(len(bounds))
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = (data[1:] == ord(" ")) & _IS_NON_WHITESPACE[data[:-1]]
    is_cut[bounds] = True
    cuts = np.flatnonzero(is_cut)
    encoded = to_binary_array(data, cuts).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.diff(cuts.searchsorted(bounds)),
    )


def _build_byte_level_encoder(definition: str) -> WordEncoder:
    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_padding()
    tokenizer.no_truncation()

    # Visible Latin-1 characters stand for their own byte, and U+0100 onwards for the others.
    hidden = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    to_bytes = dict(enumerate(hidden, 256))
    entries = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    spellings = [
        entry.translate(to_bytes).encode("latin-1", "replace") for entry in entries
    ]

    def encode(words: list[str]) -> Iterator[list[int]]:
        return (
            word.ids
            for word in tokenizer.encode_batch_fast(words, add_special_tokens=False)
        )

    return WordEncoder(encode, pa.array(spellings))


def _build_sentencepiece_encoder(model: bytes) -> WordEncoder:
    processor = SentencePieceProcessor(model_proto=model)
    space = [processor.piece_to_id(_PIECE_SPACE)]

    def encode(words: list[str]) -> Iterator[list[int]]:
        # The model adds the leading space itself, unless nothing follows it.
        return (
            ids or space
            for ids in processor.encode([w[1:] for w in words], num_threads=1)
        )

    def spelling(token: int) -> bytes:
        piece = processor.id_to_piece(token)
        if processor.is_byte(token):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace(_PIECE_SPACE, " ").encode()

    return WordEncoder(encode, pa.array(list(map(spelling, range(len(processor))))))
