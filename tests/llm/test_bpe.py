"""Test the trie-based BPE encoder against naive pairwise merging and the tokenizers library."""

import json
import os
import tracemalloc
from collections import Counter
from itertools import pairwise, product
from pathlib import Path
from random import Random

import pytest
from tokenizers import Tokenizer

from groundswell.llm.bpe import MergeRules, Vocabulary, decode_tokens, encode_texts
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df
from tests.support import frame

FRAGMENTS = [
    *"'s 'RE ' '' <|endoftext|> <|startoftext|> <|ENDOFTEXT|> <|endof </w>".split(),
    *"2026 ½ ... !! aaaa the lowest".split(),
    *"Σ ς İ ß ǅ ﬁ e\u0301 \u0301 한 \u1112 \u1161 漢".split(),
    *"🙂 👩\u200d👩\u200d👧 \U000e0001 \U0010ffff".split(),
    *" \t\n\r\x00\x1c\x85\xa0\u2003\u200b\u3000",
]


def tokenizer_file(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder with the vocabulary files")
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_bpe_merge(symbols, ranks):
    while candidates := [
        (ranks[p], idx) for idx, p in enumerate(pairwise(symbols)) if p in ranks
    ]:
        _, idx = min(candidates)
        symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
    return symbols


@pytest.mark.parametrize("word_end", ["", "$"])
@pytest.mark.parametrize("seed", range(10))
def test_encoding_matches_reference_bpe_for_all_short_words(seed, word_end):
    random = Random(seed)
    tokens = sorted({"a", "b", "a" + word_end, "b" + word_end})
    ranks = {}
    while len(ranks) < 25:
        left, right = random.choices(tokens, k=2)
        if "$" not in left and left + right not in tokens and len(left + right) < 8:
            ranks[left, right] = len(ranks)
            tokens.append(left + right)
    random.shuffle(tokens)
    rules = MergeRules(
        {token: n for n, token in enumerate(tokens)}, list(ranks), word_end
    )
    words = [
        "".join(letters)
        for size in range(1, 10)
        for letters in product("ab", repeat=size)
    ]
    encoded = rules.encode_words(words)
    for word in words:
        expected = reference_bpe_merge([*word[:-1], word[-1] + word_end], ranks)
        assert [tokens[n] for n in encoded[word]] == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_tokenizers_library(spark, name):
    random = Random(8)
    texts = [
        "".join(random.choices(FRAGMENTS, k=random.randint(1, 12))) for _ in range(2000)
    ]
    texts += [f"{chr(code)} A{chr(code)}s 1{chr(code)}." for code in range(0x180)]
    records = [*enumerate(texts), (-1, "ab" * 20_000), *EDGE_CASE_DOCUMENTS]
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = Counter()
    for doc_id, text in records:
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        expected[
            doc_id,
            tuple(ids),
            reference_tokenizer.decode(ids, skip_special_tokens=False),
        ] += 1

    vocabulary = Vocabulary(tokenizer_file(name))
    actual = decode_tokens(
        encode_texts(make_documents_df(spark, records), vocabulary), vocabulary
    ).collect()
    assert (
        Counter((doc_id, tuple(ids), text) for doc_id, ids, text in actual) == expected
    )
    if name.startswith("byte"):
        assert Counter(row.decoded for row in actual) == Counter(
            text or "" for _, text in records
        )


def test_encoding_huge_words_uses_under_32_bytes_per_character():
    rules = MergeRules({"a": 0, "b": 1, "ab": 2}, [("a", "b")], "")
    prefix = "aab" * 10**6
    tracemalloc.start()
    actual = rules.encode_words([prefix + "ab", prefix + "ba"])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert actual == {
        prefix + "ab": [0, 2] * 10**6 + [2],
        prefix + "ba": [0, 2] * 10**6 + [1, 0],
    }
    assert peak_bytes < 32 * len(prefix)


def test_handles_empty_input_and_invalid_token_ids(spark):
    vocabulary = Vocabulary(tokenizer_file("word_bpe_49k.json"))
    assert decode_tokens(
        encode_texts(make_documents_df(spark, []), vocabulary), vocabulary
    ).isEmpty()
    assert encode_texts(
        make_documents_df(spark, [(1, None)]), vocabulary
    ).collect() == [(1, [])]
    records = [(1, None, "old"), (2, [0, None, -1, 10**6, 1], "old")]
    encoded_df = frame(spark, "n int, token_ids array<int>, decoded string", records)
    decoded_df = decode_tokens(encoded_df, vocabulary)
    assert dict(decoded_df.select("n", "decoded").collect()) == {1: "", 2: '! "'}
    invalid_utf8_df = frame(spark, "token_ids array<int>", [([0, 127, 1],)])
    byte_decoded_df = decode_tokens(
        invalid_utf8_df, Vocabulary(tokenizer_file("byte_bpe_50k.json"))
    )
    assert byte_decoded_df.first().decoded == '!\ufffd"'


def test_rejects_unsupported_vocabularies(tmp_path):
    spec = json.loads(Path(tokenizer_file("word_bpe_49k.json")).read_text("utf-8"))
    spec["model"]["ignore_merges"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="plain merges"):
        Vocabulary(str(tmp_path / "other.json"))
    with pytest.raises(ValueError, match="after its parts"):
        MergeRules({"a": 0, "aa": 1, "aaa": 2}, [("aa", "a"), ("a", "a")], "")
