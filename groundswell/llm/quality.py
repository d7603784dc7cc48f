"""Quality scoring with a factorisation machine (Rendle 2010).

Each feature (hashed words, text statistics and metadata) has a linear weight and a latent vector.
Pairwise interactions are dot products of the latent vectors. Their total is computed in linear
time as half the difference between the square of the sum and the sum of squares.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundswell.llm.rows import mean_label_by_text, sample_texts
from groundswell.llm.words import (
    TokenizedTexts,
    to_list_array,
    count_index_pairs,
    dictionary_encode_lists,
    iter_chunks,
    lengths_to_offsets,
    split_words,
    make_text_udf,
)

WORD_BUCKETS = 1 << 15
METADATA_BUCKETS = 1 << 12

# The fraction of a text's words that match each pattern is used as a feature.
WORD_SHAPE_PATTERNS = {
    "upper case": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "capitalised": r"^\p{Lu}\p{Ll}",
    "without letters": r"^\PL*$",
    "with digits": r"\pN",
    "with symbols": r"""[^\pL\pM\pN.,;:!?'"()-]""",
    "with piled-up punctuation": r"[\pP\pS]{2}",
    "ending a sentence": r"[.!?]$",
}

# The other eight statistics are word count, mean word length, type-token ratio, top word
# frequency, consecutive duplicate words, duplicate bigrams, words per line and duplicate lines.
# Every statistic is encoded both as a continuous value and as a one-hot bin.
_STATISTICS = len(WORD_SHAPE_PATTERNS) + 8
_BINS = 8
_METADATA_OFFSET = WORD_BUCKETS + _STATISTICS * (1 + _BINS)
NUM_FEATURES = _METADATA_OFFSET + METADATA_BUCKETS

_BATCH_SIZE = 32
_LEARNING_RATE = 0.05
_RIDGE = 1e-4
_TOLERANCE = 1e-3


class SparseRows(NamedTuple):
    """A CSR-style sparse feature matrix with one row per text. No row is empty."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum `entries` within each row."""
        return np.add.reduceat(entries, lengths_to_offsets(self.lengths)[:-1])


@dataclass(frozen=True)
class FactorisationMachine:
    """Each row of `parameters` is a feature's weight and latent vector. The last holds the bias."""

    parameters: np.ndarray

    def margins(self, features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log odds and the sums of its scaled weights and latent vectors."""
        scaled = (
            self.parameters.take(features.columns, axis=0) * features.values[:, None]
        )
        sums = features.sums(scaled)
        sum_of_squares = features.sums(
            np.einsum("ij,ij->i", scaled[:, 1:], scaled[:, 1:])
        )
        pairwise = (
            np.einsum("ij,ij->i", sums[:, 1:], sums[:, 1:]) - sum_of_squares
        ) / 2
        return self.parameters[-1, 0] + sums[:, 0] + pairwise, sums

    def loss_and_gradient(
        self, features: SparseRows, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the total log loss and its gradient with respect to the parameters."""
        margins, sums = self.margins(features)
        errors = (1 + np.tanh(margins / 2)) / 2 - labels
        scaled = (
            self.parameters.take(features.columns, axis=0) * features.values[:, None]
        )
        entry_grads = np.repeat(sums, features.lengths, axis=0) - scaled
        entry_grads[:, 0] = 1
        entry_grads *= (np.repeat(errors, features.lengths) * features.values)[:, None]
        size = len(self.parameters)
        gradient = np.column_stack(
            [np.bincount(features.columns, grad, size) for grad in entry_grads.T]
        )
        gradient[-1, 0] = errors.sum()
        return np.sum(np.logaddexp(0, margins) - labels * margins), gradient

    def score(self, texts: pa.Array, metadata: pa.ListArray) -> np.ndarray:
        """Return the probability that each text is high quality."""
        return (1 + np.tanh(self.margins(extract_features(texts, metadata))[0] / 2)) / 2


@dataclass(frozen=True)
class QualityModel:
    """A trained factorisation machine and the metadata columns it uses as features."""

    machine: FactorisationMachine
    metadata: Sequence[Column | str]

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is high quality. Null is scored as empty."""
        return make_text_udf(self.machine.score, "double")(
            text, _hash_metadata(self.metadata)
        )

    def drop_poor(self, docs_df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows scoring at least `threshold`, preserving duplicates and the schema."""
        return docs_df.where(self.score() >= threshold)


def train_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    metadata: Sequence[Column | str] = (),
    rank: int = 8,
    max_examples: int = 10_000,
) -> QualityModel:
    """Train a quality model on at most `max_examples` labelled texts.

    `labels_df` has `doc_id` and `label` (1 for high quality). `metadata` lists columns of `docs_df`
    to use as categorical features, with null as its own category. Texts are deduplicated and their
    labels averaged. Null labels, null ids and other columns are ignored. With no training
    examples, every text scores 0.5.
    """
    extra_columns = [_hash_metadata(metadata).alias("metadata")]
    examples_df = sample_texts(
        docs_df, mean_label_by_text(docs_df, labels_df), max_examples, extra_columns
    ).mapInArrow(
        _featurize_examples,
        "text_key bigint, label double, columns array<int>, values array<float>",
    )
    return QualityModel(
        _fit_factorisation_machine(examples_df.toArrow().sort_by("text_key"), rank),
        metadata,
    )


def extract_features(texts: pa.Array, metadata: pa.ListArray) -> SparseRows:
    """Build sparse features: an L2-normalised bag of words, text statistics and hashed metadata."""
    words = split_words(texts)
    all_rows = np.arange(len(texts))
    lowercased = words._replace(vocabulary=pc.utf8_lower(words.vocabulary))
    buckets = (lowercased.hashes() % WORD_BUCKETS).astype(np.int32)
    rows, columns, counts = count_index_pairs(words.rows(), buckets[words.codes])
    parts = [(rows, columns, np.sqrt(counts / words.lengths[rows]))]
    for i, statistic in enumerate(_compute_text_statistics(texts, words)):
        column = np.full(len(texts), WORD_BUCKETS + i * (1 + _BINS))
        bin_offset = 1 + np.minimum(np.sqrt(statistic) * _BINS, _BINS - 1).astype(int)
        parts += [
            (all_rows, column, statistic),
            (all_rows, column + bin_offset, np.ones(len(texts))),
        ]
    metadata_rows = np.repeat(all_rows, metadata.value_lengths().to_numpy())
    metadata_columns = (
        _METADATA_OFFSET + metadata.flatten().to_numpy() % METADATA_BUCKETS
    )
    parts.append((metadata_rows, metadata_columns, np.ones(len(metadata_rows))))

    rows, columns, values = map(np.concatenate, zip(*parts))
    order = np.argsort(rows, kind="stable")
    return SparseRows(
        np.bincount(rows),
        columns[order].astype(np.int32),
        values[order].astype(np.float32),
    )


def _compute_text_statistics(
    texts: pa.Array, words: TokenizedTexts
) -> Iterator[np.ndarray]:
    """Yield one array per structural statistic, with a value in [0, 1] for each text."""
    num_texts = len(texts)
    rows = words.rows()
    num_words = np.maximum(words.lengths, 1)
    term_rows, term_codes, term_counts = count_index_pairs(rows, words.codes)

    def mean_over_words(vocab_values: pa.Array) -> np.ndarray:
        weights = vocab_values.to_numpy(zero_copy_only=False)[term_codes] * term_counts
        return np.bincount(term_rows, weights, num_texts) / num_words

    def saturate(values: np.ndarray, midpoint: int) -> np.ndarray:
        return values / (values + midpoint)

    for pattern in WORD_SHAPE_PATTERNS.values():
        yield mean_over_words(pc.match_substring_regex(words.vocabulary, pattern))
    yield saturate(words.lengths, 200)
    yield saturate(mean_over_words(pc.utf8_length(words.vocabulary)), 5)
    yield np.bincount(term_rows, minlength=num_texts) / num_words
    max_term_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_term_counts, term_rows, term_counts)
    yield max_term_counts / num_words

    bigram_starts = np.flatnonzero(rows[1:] == rows[:-1])
    first = words.codes[bigram_starts].astype(np.int64)
    second = words.codes[bigram_starts + 1]
    yield np.bincount(rows[bigram_starts], first == second, num_texts) / num_words
    bigram_codes = pa.array(first << 32 | second).dictionary_encode().indices.to_numpy()
    bigram_rows, _, bigram_counts = count_index_pairs(rows[bigram_starts], bigram_codes)
    yield np.bincount(bigram_rows, bigram_counts - 1, num_texts) / num_words

    lines = dictionary_encode_lists(pc.split_pattern(texts, "\n"))
    line_rows, _, line_counts = count_index_pairs(lines.rows(), lines.codes)
    yield saturate(words.lengths / np.maximum(lines.lengths, 1), 20)
    yield np.bincount(line_rows, line_counts - 1, num_texts) / np.maximum(
        lines.lengths, 1
    )


def _hash_metadata(metadata: Sequence[Column | str]) -> Column:
    hashes = [F.xxhash64(F.lit(i), column) for i, column in enumerate(metadata)]
    return F.array(*hashes).cast("array<bigint>")


def _featurize_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        lengths, columns, values = extract_features(chunk["text"], chunk["metadata"])
        yield pa.record_batch(
            {
                "text_key": chunk["text_key"],
                "label": chunk["label"],
                "columns": to_list_array(columns, lengths),
                "values": to_list_array(values, lengths),
            }
        )


def _fit_factorisation_machine(examples: pa.Table, rank: int) -> FactorisationMachine:
    """Run mini-batch AdaGrad until an epoch improves the mean loss by less than `_TOLERANCE`."""
    model = FactorisationMachine(np.zeros((NUM_FEATURES + 1, 1 + rank)))
    if not len(examples):
        return model
    rng = np.random.default_rng(0)
    parameters = model.parameters
    parameters[:-1, 1:] = rng.normal(scale=0.01, size=(NUM_FEATURES, rank))
    squared_grad_sums = np.full_like(parameters, 0.1)
    loss = np.inf
    while True:
        previous_loss, loss = loss, 0.0
        order = rng.permutation(len(examples))
        for start in range(0, len(order), _BATCH_SIZE):
            batch = examples.take(order[start : start + _BATCH_SIZE])
            columns, values = (
                batch[name].combine_chunks() for name in ("columns", "values")
            )
            arrays = (columns.value_lengths(), columns.flatten(), values.flatten())
            features = SparseRows(*(array.to_numpy() for array in arrays))
            # Sparse update: only the bias and the features present in this batch change.
            active, local_columns = np.unique(
                np.append(features.columns, NUM_FEATURES), return_inverse=True
            )
            submodel = FactorisationMachine(parameters[active])
            batch_loss, gradient = submodel.loss_and_gradient(
                features._replace(columns=local_columns[:-1]), batch["label"].to_numpy()
            )
            gradient += _RIDGE * len(batch) * submodel.parameters
            squared_grad_sums[active] += gradient**2
            parameters[active] -= (
                _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[active])
            )
            loss += batch_loss / len(examples)
        if previous_loss - loss < _TOLERANCE:
            return model
