"""Byte-pair encoding (BPE) that processes each shared word prefix once, plus decoding.

Dropping the last token of a BPE encoding leaves the encoding of the remaining prefix (Berglund and
van der Merwe 2023), so the last token of every prefix determines the full encoding. Each task
builds a trie of the distinct words in its texts and computes those last tokens in a depth-first
traversal. No text is shuffled.

Vocabularies are `tokenizers` JSON files. That library is used for normalization and
pre-tokenization; the merges are applied in this module.
"""

import json
import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from groundswell.llm.rows import VALID_TEXT_SQL, constant_array, column_ddl
from groundswell.llm.words import (
    TokenizedTexts,
    to_list_array,
    dictionary_encode_lists,
    iter_chunks,
    lengths_to_offsets,
    slices_by_size,
    split_words,
)

# Larger chunks deduplicate more words. These limits and the longest text bound per-task memory.
_TEXT_BYTES_PER_CHUNK = 16 << 20
_WORDS_PER_TRIE = 10_000
_TOKENS_PER_CHUNK = 250_000

# Byte-level words never contain a space, so a leading space can mark a special token.
_SPECIAL_TOKEN_MARKER = " "

# In the byte-level alphabet, printable Latin-1 bytes map to their own code points. The remaining
# bytes map, in order, to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(code): byte
    for code, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
}
_BYTE_TO_CHAR = {byte: char for char, byte in _CHAR_TO_BYTE.items()}

_NON_LATIN1_PATTERN = re.compile(r"[^\x21-\x7e\xa1-\xff]")


class MergeRules:
    """BPE merge rules. Internally, tokens are ranked base symbols first, then in merge order."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: Sequence[Sequence[str]],
        word_suffix: str,
    ):
        merged = [left + right for left, right in merges]
        self._word_end = word_suffix
        self._symbols = {
            text: n for n, text in enumerate(sorted(vocabulary.keys() - set(merged)))
        }
        self._ids = [vocabulary[text] for text in (*self._symbols, *merged)]
        self._length = [1] * len(self._symbols)
        self._right_part = [-1] * len(self._symbols)
        self._merged_after: list[dict[int, int]] = [{} for _ in self._ids]
        ranks = dict(self._symbols)
        for left, right in merges:
            if left + right in ranks or left not in ranks or right not in ranks:
                raise ValueError(
                    f"{left + right!r} must be made by one merge, after its parts"
                )
            self._merged_after[ranks[right]][ranks[left]] = len(ranks)
            self._length.append(self._length[ranks[left]] + self._length[ranks[right]])
            self._right_part.append(ranks[right])
            ranks[left + right] = len(ranks)

    def encode_words(self, words: Sequence[str]) -> dict[str, list[int]]:
        """Map each non-empty word to its token ids in one depth-first traversal of a trie."""
        encodings = {}
        symbols = self._symbols
        last_token = self._last_token
        last_tokens = [-1] * (max(map(len, words), default=0) + 1)
        stack = [(0, "", _build_trie(words))]
        while stack:
            depth, edge, node = stack.pop()
            for depth, char in enumerate(edge, depth + 1):
                last_tokens[depth] = last_token(last_tokens, depth, symbols[char])
            for word in node.pop(None, ()):
                end_symbol = symbols[word[-1] + self._word_end]
                last_tokens[depth + 1] = last_token(last_tokens, depth + 1, end_symbol)
                encodings[word] = self._read_back(last_tokens, depth + 1)
            stack += [(depth, *branch) for branch in node.values()]
        return encodings

    def _last_token(self, last_tokens: list[int], depth: int, token: int) -> int:
        """Return the last token of a prefix of `depth` symbols whose final symbol is `token`.

        As merges were applied, the text before `token` ended in each successive right part of its
        last token. `token` merges with the earliest such part for which that merge precedes the
        one that would consume the part. The search then repeats from the merged token's start.
        """
        length = self._length
        right_part = self._right_part
        merged_after = self._merged_after
        sentinel_rank = len(length)
        while True:
            merges, merged = merged_after[token], token
            part = last_tokens[depth - length[token]]
            consumed_at = sentinel_rank
            while part >= 0:
                if part in merges and merges[part] < consumed_at:
                    merged = merges[part]
                part, consumed_at = right_part[part], part
            if merged == token:
                return token
            token = merged

    def _read_back(self, last_tokens: list[int], depth: int) -> list[int]:
        ids = []
        while depth:
            ids.append(self._ids[last_tokens[depth]])
            depth -= self._length[last_tokens[depth]]
        return ids[::-1]


class PreTokenizer:
    """Splits text into special tokens and byte-level words as configured in a tokenizer file.

    `tokenizers` and Python use different Unicode versions, so the library normally applies the
    rules. There is a fast path for printable Latin-1 text under the common configuration that
    lowercases the text and keeps the matches of a regex. All Unicode versions agree on such text,
    and Python splits it several times faster.
    """

    def __init__(self, tokenizer: Tokenizer, spec: dict) -> None:
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        special = sorted((token["content"] for token in spec["added_tokens"]), key=len)[
            ::-1
        ]
        self._special = re.compile(f"({'|'.join(map(re.escape, special)) or '(?!)'})")
        normalizers = (spec["normalizer"] or {}).get("normalizers", [])
        match [*normalizers, *spec["pre_tokenizer"].get("pretokenizers", [])]:
            case [
                {"type": "NFC"},
                {"type": "Replace", "pattern": {"Regex": r"\s+"}},
                {"type": "Lowercase"},
                {
                    "pattern": {"Regex": word_pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ] if (
                "(" not in word_pattern
            ):
                self._pattern = regex.compile(word_pattern)
            case _:
                self._pattern = None

    def split(self, text: str) -> list[str]:
        """Split text into words, prefixing special tokens with `_SPECIAL_TOKEN_MARKER`."""
        words = []
        for index, part in enumerate(self._special.split(text)):
            if index % 2:
                words.append(_SPECIAL_TOKEN_MARKER + part)
            elif not self._pattern or _NON_LATIN1_PATTERN.search(part):
                part = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                words += [word for word, _ in self._splitter.pre_tokenize_str(part)]
            elif part.isascii():
                words += self._pattern.findall(part.lower())
            else:
                matches = self._pattern.findall(part.lower())
                words += [
                    word.encode().decode("latin-1").translate(_BYTE_TO_CHAR)
                    for word in matches
                ]
        return words


class Vocabulary:
    """A byte-level BPE vocabulary, loaded from a tokenizer file on the driver.

    `spellings` maps each id to its token, or to its hex-encoded bytes if `decodes_bytes` is true.
    """

    def __init__(self, path: str) -> None:
        source = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(source)
        spec = json.loads(source)
        model, added = spec["model"], spec["added_tokens"]
        word_suffix = model.get("end_of_word_suffix") or ""
        _validate_bpe_spec(spec, word_suffix)
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._rules = MergeRules(model["vocab"], merges, word_suffix)
        self._splitter = PreTokenizer(tokenizer, spec)
        self._fixed = {"": []} | {
            _SPECIAL_TOKEN_MARKER + token["content"]: [token["id"]] for token in added
        }
        self._drops_spaces = self._splitter.split(" a \n b ") == ["a", "b"]
        self.decodes_bytes = spec["decoder"] is not None
        tokens = map(
            tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1)
        )
        self.spellings = list(
            map(_token_to_hex, tokens) if self.decodes_bytes else tokens
        )

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text, in batches."""
        if self._drops_spaces:
            spans = split_words(texts)
        else:
            spans = dictionary_encode_lists(
                to_list_array(texts, np.ones(len(texts), int))
            )
        span_words = map(self._splitter.split, _iter_strings(spans.vocabulary))
        arrays = [
            pa.array(batch, pa.list_(pa.string()))
            for batch in batched(span_words, _WORDS_PER_TRIE)
        ]
        words = dictionary_encode_lists(pa.concat_arrays(arrays))
        span_ids = words.expand(self._encode_distinct(words.vocabulary))
        offsets = lengths_to_offsets(spans.lengths)
        for rows in slices_by_size(spans.lengths, _TOKENS_PER_CHUNK):
            codes = spans.codes[offsets[rows.start] : offsets[rows.stop]]
            yield TokenizedTexts(spans.vocabulary, codes, spans.lengths[rows]).expand(
                span_ids
            )

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        """Encode distinct words, sorting first so that shared prefixes land in the same trie."""
        order = pc.sort_indices(words).to_numpy()
        parts = [pa.array([], pa.list_(pa.int32()))]
        for batch in batched(_iter_strings(words.take(order)), _WORDS_PER_TRIE):
            regular_words = [word for word in batch if word not in self._fixed]
            ids = self._rules.encode_words(regular_words) | self._fixed
            parts.append(pa.array([ids[word] for word in batch], parts[0].type))
        return pa.concat_arrays(parts).take(np.argsort(order))


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id` and the `token_ids` of the full text for each input row.

    No tokens are added and there is no padding or truncation, but special tokens that appear
    literally in the text map to their ids. Null and empty texts produce no tokens. Merging a very
    long word uses under 32 bytes of memory per input byte. Null ids and duplicate rows pass
    through, empty input produces empty output, and other columns are ignored.
    """
    texts = docs.selectExpr("doc_id", f"{VALID_TEXT_SQL} AS text")
    schema = f"{column_ddl(docs, 'doc_id')}, token_ids array<int>"
    return texts.mapInArrow(partial(_encode_batches, vocabulary=vocabulary), schema)


def decode_tokens(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace a `decoded` column with the text of `token_ids`, including special tokens.

    If the vocabulary has no decoder, tokens are joined with spaces. A byte-level decoder restores
    the text, replacing invalid UTF-8 with U+FFFD. Null and unknown ids are skipped, and a null
    array decodes to an empty string.
    """
    id_to_token = constant_array(vocabulary.spellings, "string")
    tokens = F.transform(
        F.coalesce("token_ids", F.array()), lambda i: F.get(id_to_token, i)
    )
    if not vocabulary.decodes_bytes:
        return encoded.withColumn("decoded", F.array_join(tokens, " "))
    raw_text = F.unhex(F.array_join(tokens, "")).cast("string")
    return encoded.withColumn("decoded", F.make_valid_utf8(raw_text))


def _build_trie(words: Sequence[str]) -> dict:
    """Build a compressed trie (radix tree) of the words.

    Each node maps the first character of an edge to `(edge label, child node)`. The None key lists
    the words with exactly one character left, because a word's last character is a separate symbol.
    """
    root: dict = {}
    for word in words:
        node, pos, end = root, 0, len(word) - 1
        while pos < end:
            edge, child = node.get(word[pos]) or node.setdefault(
                word[pos], (word[pos:end], {})
            )
            if not word.startswith(edge, pos, end):
                split = len(commonprefix([edge, word[pos:end]]))
                edge, child = node[word[pos]] = edge[:split], {
                    edge[split]: (edge[split:], child)
                }
            node, pos = child, pos + len(edge)
        node.setdefault(None, []).append(word)
    return root


def _encode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, max_bytes=_TEXT_BYTES_PER_CHUNK):
        doc_ids = chunk.select(["doc_id"])
        for token_ids in vocabulary.encode(chunk["text"]):
            yield doc_ids[: len(token_ids)].append_column("token_ids", token_ids)
            doc_ids = doc_ids[len(token_ids) :]


def _iter_strings(array: pa.Array) -> Iterator[str]:
    for start in range(0, len(array), _WORDS_PER_TRIE):
        yield from array[start : start + _WORDS_PER_TRIE].to_numpy(zero_copy_only=False)


def _token_to_hex(token: str | None) -> str | None:
    if token and _CHAR_TO_BYTE.keys() >= set(token):
        return bytes(map(_CHAR_TO_BYTE.get, token)).hex()
    return token and token.encode().hex()


def _validate_bpe_spec(spec: dict, word_suffix: str) -> None:
    model, added = spec["model"], spec["added_tokens"]
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        raise ValueError(f"a {spec['decoder']['type']} decoder is not supported")
    if model["type"] != "BPE":
        raise ValueError(f"a {model['type']} vocabulary has no merges")
    unsupported = [
        model.get(key)
        for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in added:
        unsupported += [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        unsupported.append(re.search(r"\s", token["content"]))
    if any(unsupported):
        raise ValueError("only plain merges and literal special tokens are supported")
    symbols = {char + suffix for char in _CHAR_TO_BYTE for suffix in ("", word_suffix)}
    if not symbols <= model["vocab"].keys():
        raise ValueError("the vocabulary must have a token for every byte")
