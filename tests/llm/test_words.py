"""Test vectorized word tokenization against per-string reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from groundswell.llm.words import (
    lengths_to_offsets,
    split_normalized_words,
    slices_by_size,
    split_words,
)

TEXTS = st.lists(st.text("aB É1-'! \t\n\x0b\xa0", max_size=12), max_size=6)


def to_word_lists(words):
    tokens = words.vocabulary.take(words.codes).to_pylist()
    offsets = lengths_to_offsets(words.lengths)
    return [tokens[start:end] for start, end in zip(offsets, offsets[1:])]


@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    actual = to_word_lists(split_words(pa.array(["skipped", *texts])[1:]))
    assert actual == [re.findall(r"[^ \t-\r]+", text) for text in texts]


@given(TEXTS)
def test_normalized_words_ignore_case_and_punctuation(texts):
    actual = to_word_lists(split_normalized_words(pa.array(texts, pa.string())))
    assert actual == [re.findall(r"\w+", text.lower()) for text in texts]


@given(st.lists(st.integers(0, 30)), st.integers(1, 20))
def test_slices_cover_all_rows_and_exceed_limit_by_less_than_one_row(sizes, limit):
    slices = slices_by_size(np.array(sizes, int), limit)
    assert [size for row_slice in slices for size in sizes[row_slice]] == sizes
    assert all(sum(sizes[row_slice][:-1]) < limit for row_slice in slices)
