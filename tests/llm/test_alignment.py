"""Test token alignment against a byte-level comparison of full-text encodings from both libraries."""

from collections import Counter
from functools import cache
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from groundswell.llm import alignment
from groundswell.llm.alignment.merge_path import merge_path, split_diagonals
from groundswell.llm.queries import ALIGNED_TOKENIZER_FILES
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, collect_row_counts, make_documents_df
from tests.llm.test_bpe import tokenizer_file

FRAGMENTS = [
    *"the The ing tion 's 'll 42 7 . ... é ß 漢字 🙂 <|endoftext|> <s> <unk> <0x41> Ġ".split(),
    *"      \t\n\n\r\x00\x1c\x85\xa0 　",
]


@cache
def libraries():
    a_file, b_file = map(tokenizer_file, ALIGNED_TOKENIZER_FILES)
    a = Tokenizer.from_file(a_file)
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=b_file)


def reference_alignment(text):
    """Compute a text's alignment groups and links by mapping each byte to its token in each encoding."""
    if not text or "▁" in text:
        return [], []
    a, b = libraries()
    a_ids = a.encode(f" {text}", add_special_tokens=False).ids
    b_ids = b.encode(text)
    b_bytes = [
        b"?" if b.is_byte(n) else b.id_to_piece(n).replace("▁", " ").encode()
        for n in b_ids
    ]
    a_byte_to_token = [
        idx for idx, token in enumerate(a_ids) for _ in a.id_to_token(token)
    ]
    b_byte_to_token = [
        idx for idx, token_bytes in enumerate(b_bytes) for _ in token_bytes
    ]
    overlaps = sorted(set(zip(a_byte_to_token, b_byte_to_token, strict=True)))
    groups = []
    for i, j in overlaps:
        if not groups or (i not in groups[-1][0] and j not in groups[-1][1]):
            groups.append(({}, {}))
        groups[-1][0][i], groups[-1][1][j] = a_ids[i], b_ids[j]
    token_id_groups = [tuple(list(side.values()) for side in group) for group in groups]
    return token_id_groups, [(a_ids[i], b_ids[j]) for i, j in overlaps]


def reference_descriptions(records):
    alignments = [(doc_id, *reference_alignment(text)) for doc_id, text in records]
    counts = Counter(link for *_, links in alignments for link in links)
    max_counts = {}
    descriptions = []
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts.get(b, 0), count)
    for doc_id, groups, links in alignments:
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        weights = sum(counts[a, b] == max_counts[b] for a, b in links), sum(
            map(counts.get, links)
        )
        digest = sha256(serialized.encode()).hexdigest() if groups else ""
        descriptions.append(
            (doc_id, *token_counts, len(groups), len(links), *weights, digest)
        )
    return Counter(descriptions)


@pytest.fixture(scope="module")
def tokenizers():
    return alignment.TokenizerPair(*map(tokenizer_file, ALIGNED_TOKENIZER_FILES))


@pytest.fixture(scope="module")
def pairs():
    random = Random(4)
    texts = [
        "".join(random.choices(FRAGMENTS, k=random.randint(1, 40))) for _ in range(1500)
    ]
    return [
        *enumerate([*texts, "a low▁line", "x" * 30_000, " " * 500]),
        *EDGE_CASE_DOCUMENTS,
    ]


@settings(deadline=None)
@given(st.sets(st.integers(1, 40)), st.sets(st.integers(1, 40)), st.integers(1, 9))
def test_merge_path_matches_sequential_merge_for_any_chunk_size(a, b, steps):
    a_ends, b_ends = (np.array(sorted(ends | {41}), np.int32) for ends in (a, b))
    expected = [(end in a_ends) + 2 * (end in b_ends) for end in sorted(a | b | {41})]
    assert merge_path(a_ends, b_ends, steps).tolist() == expected

    sides = [
        side
        for _, side in sorted([(n, "a") for n in a_ends] + [(n, "b") for n in b_ends])
    ]
    splits = split_diagonals(a_ends, b_ends, np.arange(len(sides) + 1))
    assert splits.tolist() == [
        sides[:diagonal].count("a") for diagonal in range(len(sides) + 1)
    ]


def test_groups_and_links_match_full_text_reference(spark, tokenizers, pairs):
    aligned_df = alignment.align_tokens(
        make_documents_df(spark, pairs), tokenizers, piece_steps=5
    )
    actual = [
        (row.doc_id, list(map(tuple, row.groups)), list(map(tuple, row.links)))
        for row in alignment.unpack_alignments(aligned_df).collect()
    ]
    expected = [(doc_id, *reference_alignment(text)) for doc_id, text in pairs]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("common_pairs", [1, 300, 1 << 21])
def test_link_weights_use_corpus_wide_counts(
    shuffling_spark, tokenizers, pairs, common_pairs
):
    aligned_df = alignment.store_alignments(
        make_documents_df(shuffling_spark, pairs), tokenizers
    ).frame
    summary_df = alignment.describe_alignments(
        aligned_df, alignment.count_links(aligned_df), common_pairs
    )
    assert collect_row_counts(summary_df) == reference_descriptions(pairs)


def test_handles_texts_without_tokens_and_empty_input(spark, tokenizers):
    # The first text is deliberately not valid UTF-8.
    docs_df = spark.sql(
        "SELECT * FROM VALUES (1, string(X'61FF')), (2, '') t(doc_id, text)"
    )
    for df, ids in ((docs_df, [1, 2]), (make_documents_df(spark, []), [])):
        aligned_df = alignment.store_alignments(df, tokenizers).frame
        summary_df = alignment.describe_alignments(
            aligned_df, alignment.count_links(aligned_df)
        )
        assert collect_row_counts(summary_df) == Counter(
            (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in ids
        )
