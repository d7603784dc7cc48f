"""Score texts with a hidden Markov language model and a unigram baseline.

Texts are split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is appended.
The hidden states emit symbols: the most frequent words each have their own symbol, and all others
are hashed into buckets by suffix. A word's probability within its symbol comes from its exact count
in the full training corpus, with mass reserved for one unseen word. The counts stay in a table, and
only a bounded number of the most frequent words is sent to the tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log10
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.frames import aggregate
from groundswell.llm.hidden_markov import SYMBOL_TYPE, HiddenMarkovModel, baum_welch
from groundswell.llm.rows import VALID_TEXT_SQL, column_ddl
from groundswell.llm.words import (
    TokenizedTexts,
    to_list_array,
    to_binary_array,
    iter_chunks,
    lengths_to_offsets,
    split_words,
)
from groundswell.operators.skew import lookup_join
from groundswell.sources.scratch import materialize, store

# End-of-text token. It is whitespace, so it cannot collide with a word.
END_TOKEN = "\n"
PSEUDO_COUNT = 0.5

_SUFFIX_LENGTH = 3
_MAX_COMMON_WORD_BYTES = 64
_TEXT_BYTES_PER_CHUNK = 4 << 20


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model size and training hyperparameters.

    The top `common_words` words are looked up in memory by each task, and the first `word_symbols`
    of them get their own symbol. See `baum_welch` for `tolerance` and `warm_start`.
    """

    states: int = 8
    word_symbols: int = 8192
    ending_symbols: int = 4096
    common_words: int = 1 << 18
    tolerance: float = 0.002
    warm_start: int = 1000

    def __post_init__(self) -> None:
        if min(vars(self).values()) <= 0:
            raise ValueError("every setting of a model must be positive")
        if self.word_symbols + self.ending_symbols > np.iinfo(SYMBOL_TYPE).max:
            raise ValueError("the symbols must fit in 16 bits")


@dataclass(frozen=True)
class CommonWords:
    """The most frequent `words` in rank order, their `counts`, and the word-to-symbol mapping."""

    words: pa.Array
    counts: np.ndarray
    shape: LanguageModelConfig

    def look_up(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and count. The count is 0 unless it is a common word."""
        rank = pc.index_in(vocabulary, self.words).fill_null(len(self.words)).to_numpy()
        suffixes = pc.utf8_slice_codeunits(
            vocabulary, -_SUFFIX_LENGTH
        ).dictionary_encode()
        distinct_suffixes = suffixes.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        suffix_hashes = np.fromiter(map(crc32, distinct_suffixes), np.int64)[
            suffixes.indices.to_numpy()
        ]
        symbols = np.where(
            rank < min(self.shape.word_symbols, len(self.words)),
            self.shape.ending_symbols + rank,
            suffix_hashes % self.shape.ending_symbols,
        )
        return symbols.astype(SYMBOL_TYPE), np.append(self.counts, 0)[rank]

    def symbols(self, vocabulary: pa.Array) -> np.ndarray:
        """Return only each word's symbol, which needs a much smaller lookup table."""
        top = slice(self.shape.word_symbols)
        return CommonWords(self.words[top], self.counts[top], self.shape).look_up(
            vocabulary
        )[0]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: word counts (`word`, `uses`), smoothed symbol counts and the HMM."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    common: CommonWords
    symbol_masses: np.ndarray
    chain: HiddenMarkovModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each input row.

        Both scores are log10 probabilities of the whole text: `base_score` under the add-half
        unigram model and `score` under the HMM. A null or empty text is scored as just the end
        token. Null ids and duplicate rows are preserved, empty input gives empty output, and other
        columns are ignored.
        """
        score_partition = partial(
            _score_batches,
            common=self.common,
            masses=self.symbol_masses,
            chain=self.chain,
        )
        schema = f"""{column_ddl(docs, "doc_id")}, n_tokens bigint, symbol_score double,
            common_score double, rare_words array<string>"""
        texts = docs.selectExpr("doc_id", f"{VALID_TEXT_SQL} AS text")
        scored = materialize(
            texts.mapInArrow(score_partition, schema)
            .withColumn("row", F.monotonically_increasing_id())
            .withColumn("n_rare", F.size("rare_words"))
        )
        # A word that is rare in the training data may still be a hot join key in these texts.
        rare_words = scored.selectExpr("row", "explode(rare_words) AS word")
        rare_scores = aggregate(
            lookup_join(rare_words, self.counts, ["word"], spread_by=["row"]),
            ["row"],
            n_seen="count(*)",
            seen_score=f"sum(log10(uses + {PSEUDO_COUNT}D))",
        )
        n_unseen_sql = "(n_rare - coalesce(n_seen, 0))"
        log_counts_sql = f"common_score + coalesce(seen_score, 0) + {n_unseen_sql} * log10({PSEUDO_COUNT}D)"
        log_total = log10(self.train_tokens + PSEUDO_COUNT * (self.distinct_tokens + 1))
        return scored.join(rare_scores, "row", "left").selectExpr(
            "doc_id",
            "n_tokens",
            f"n_tokens - {n_unseen_sql} AS n_known",
            f"{log_counts_sql} - n_tokens * {log_total!r}D AS base_score",
            f"{log_counts_sql} + symbol_score AS score",
        )


def train_language_model(
    docs: DataFrame, config: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Count all tokens in the `text` column and train the HMM on the full texts.

    Null texts are treated as empty, and duplicate rows are each counted. Empty input gives a usable
    model with an empty vocabulary.
    """
    texts = docs.selectExpr(f"{VALID_TEXT_SQL} AS text")
    partial_counts = texts.mapInArrow(_count_tokens, "word string, uses bigint")
    counts = store(
        aggregate(partial_counts, ["word"], uses="sum(uses)"),
        tokens="coalesce(sum(uses), 0)",
        words="count(*)",
    )
    num_tokens = counts.figures["tokens"]
    # The threshold only keeps the long tail out of the sort; those words use the table lookup anyway.
    min_count = num_tokens // (32 * config.common_words)
    eligible = counts.frame.where(
        f"uses >= {min_count} AND octet_length(word) <= {_MAX_COMMON_WORD_BYTES}"
    )
    top_words = (
        eligible.orderBy(F.desc("uses"), "word").limit(config.common_words).toArrow()
    )
    common = CommonWords(
        top_words["word"].combine_chunks(), top_words["uses"].to_numpy(), config
    )

    masses = _smoothed_symbol_counts(counts.frame, common)
    sequences = store(
        texts.mapInArrow(partial(_encode_symbols, common=common), "symbols binary")
    )
    hmm = baum_welch(
        sequences.frame,
        masses / masses.sum(),
        config.states,
        config.tolerance,
        config.warm_start,
    )
    sequences.discard()
    return LanguageModel(
        counts.frame, num_tokens, counts.figures["words"], common, masses, hmm
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    vocabulary, codes, lengths = split_words(pc.ascii_lower(texts))
    return TokenizedTexts(
        pa.concat_arrays([vocabulary, pa.array([END_TOKEN], vocabulary.type)]),
        np.insert(codes, np.cumsum(lengths), len(vocabulary)),
        lengths + 1,
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, max_bytes=2 * _TEXT_BYTES_PER_CHUNK):
        tokens = _tokenize(chunk["text"])
        counts = np.bincount(tokens.codes)
        yield pa.record_batch({"word": tokens.vocabulary, "uses": counts}).filter(
            counts > 0
        )


def _smoothed_symbol_counts(word_counts: DataFrame, common: CommonWords) -> np.ndarray:
    """Sum the smoothed word counts per symbol, adding one unseen word to each suffix bucket."""

    def assign_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols = common.symbols(batch["word"]).astype(np.int32)
            yield pa.record_batch({"symbol": symbols, "uses": batch["uses"]})

    symbol_counts = word_counts.mapInArrow(assign_symbols, "symbol int, uses bigint")
    totals = aggregate(
        symbol_counts, ["symbol"], mass=f"sum(uses + {PSEUDO_COUNT}D)"
    ).toArrow()
    config = common.shape
    masses = np.zeros(
        config.ending_symbols + min(config.word_symbols, len(common.words))
    )
    masses[totals["symbol"].to_numpy()] = totals["mass"].to_numpy()
    masses[: config.ending_symbols] += PSEUDO_COUNT
    return masses


def _encode_symbols(
    batches: Iterator[pa.RecordBatch], common: CommonWords
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, max_bytes=_TEXT_BYTES_PER_CHUNK):
        tokens = _tokenize(chunk["text"])
        symbols = common.symbols(tokens.vocabulary)[tokens.codes]
        yield pa.record_batch(
            {"symbols": to_binary_array(symbols, lengths_to_offsets(tokens.lengths))}
        )


def _score_batches(
    batches: Iterator[pa.RecordBatch],
    common: CommonWords,
    masses: np.ndarray,
    chain: HiddenMarkovModel,
) -> Iterator[pa.RecordBatch]:
    """Compute each text's score terms, except rare-word counts, which need the full counts table."""
    for chunk in iter_chunks(batches, max_bytes=_TEXT_BYTES_PER_CHUNK):
        vocabulary, codes, lengths = _tokenize(chunk["text"])
        symbols, counts = common.look_up(vocabulary)
        starts = lengths_to_offsets(lengths)[:-1]
        is_rare = (counts == 0)[codes]
        log_counts = np.where(counts > 0, np.log10(counts + PSEUDO_COUNT), 0)
        log_normalizers = np.add.reduceat(np.log10(masses)[symbols][codes], starts)
        rare_counts = np.add.reduceat(is_rare, starts, dtype=np.int32)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": lengths,
                "symbol_score": chain.log10_likelihoods(symbols[codes], lengths)
                - log_normalizers,
                "common_score": np.add.reduceat(log_counts[codes], starts),
                "rare_words": to_list_array(
                    vocabulary.take(codes[is_rare]), rare_counts
                ),
            }
        )
