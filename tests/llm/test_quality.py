"""Tests for the factorisation machine: agreement with its definition and held-out accuracy."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from groundswell.llm.quality import (
    _BINS,
    WORD_BUCKETS,
    WORD_SHAPE_PATTERNS,
    FactorisationMachine,
    QualityModel,
    SparseRows,
    train_quality_model,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    collect_retained_documents,
    make_labels_df,
    sample_zipf_words,
    vocabulary,
)

SPARSE_ROWS = SparseRows(
    np.array([4, 1]), np.array([0, 2, 3, 5, 2]), np.array([1, 0.5, -2, 0.3, 4])
)
FM_MODEL = FactorisationMachine(np.random.default_rng(0).normal(size=(7, 4)))


def test_linear_time_margin_matches_pairwise_sum():
    weights = FM_MODEL.parameters[:, 0]
    factors = FM_MODEL.parameters[:, 1:]
    entries = list(zip(SPARSE_ROWS.columns, SPARSE_ROWS.values))
    expected = [
        weights[-1]
        + sum(weights[i] * x for i, x in row)
        + sum(
            factors[i] @ factors[j] * x * y for (i, x), (j, y) in combinations(row, 2)
        )
        for row in (entries[:4], entries[4:])
    ]
    assert FM_MODEL.margins(SPARSE_ROWS)[0] == pytest.approx(expected)


def test_gradient_matches_finite_differences():
    targets = np.array([1.0, 0.0])
    loss, gradient = FM_MODEL.loss_and_gradient(SPARSE_ROWS, targets)
    for index in np.ndindex(gradient.shape):
        perturbed = FM_MODEL.parameters.copy()
        perturbed[index] += 1e-6
        numerical_gradient = (
            FactorisationMachine(perturbed).loss_and_gradient(SPARSE_ROWS, targets)[0]
            - loss
        ) / 1e-6
        assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


def make_corpus(seed, count):
    """Yield synthetic (doc_id, text) pairs, corrupting every third text to make it low quality."""
    rng, words = Random(seed), vocabulary(7)
    corruptions = [
        lambda w: f"{w.upper()}!!",
        lambda w: f"{w} |",
        lambda w: f"{w} " * 6,
    ]
    for doc_id in range(count):
        tokens = sample_zipf_words(rng, words, rng.randint(20, 200))
        yield doc_id, " ".join(
            tokens if doc_id % 3 else map(rng.choice(corruptions), tokens)
        ) + "."


def compute_accuracy(docs_df, model, is_high_quality):
    scores = docs_df.select("doc_id", model.score()).collect()
    return np.mean(
        [(score >= 0.5) == is_high_quality(doc_id) for doc_id, score in scores]
    )


def test_detects_low_quality_text_regardless_of_partitioning(spark):
    labels = [(n, int(n % 3 > 0)) for n in range(300)] + [
        (None, 1),
        (-6, None),
        (-4, 1),
        (-4, 0),
    ]
    pairs = [*make_corpus(1, 400), *EDGE_CASE_DOCUMENTS]
    model, repartitioned_model = (
        train_quality_model(
            make_documents_df(spark, pairs, num_partitions),
            make_labels_df(spark, labels),
            max_examples=250,
        )
        for num_partitions in (2, 5)
    )
    assert np.array_equal(
        model.machine.parameters, repartitioned_model.machine.parameters
    )
    assert (
        compute_accuracy(
            make_documents_df(spark, make_corpus(2, 300)), model, lambda n: n % 3 > 0
        )
        >= 0.98
    )

    edge_cases_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    scores = dict(edge_cases_df.select("text", model.score()).collect())
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[None] == scores[""]
    )
    expected = Counter(pair for pair in EDGE_CASE_DOCUMENTS if scores[pair[1]] >= 0.5)
    assert collect_retained_documents(model.drop_poor(edge_cases_df)) == expected


def reference_features(text):
    words = regex.findall(r"[^\x20\x09-\x0D]+", text)
    bigrams = list(pairwise(words))
    lines = regex.findall(r"[^\n]+", text)
    total = len(words) or 1
    mean_word_length = sum(map(len, words)) / total
    words_per_line = len(words) / (len(lines) or 1)
    statistics = [
        *(
            sum(bool(regex.search(pattern, w)) for w in words) / total
            for pattern in WORD_SHAPE_PATTERNS.values()
        ),
        len(words) / (len(words) + 200),
        mean_word_length / (mean_word_length + 5),
        len(set(words)) / total,
        max(Counter(words).values(), default=0) / total,
        sum(first == second for first, second in bigrams) / total,
        (len(bigrams) - len(set(bigrams))) / total,
        words_per_line / (words_per_line + 20),
        (len(lines) - len(set(lines))) / (len(lines) or 1),
    ]
    bucket_counts = Counter(
        xxh3_64_intdigest(word.lower().encode()) % WORD_BUCKETS for word in words
    )
    features = {
        bucket: (count / total) ** 0.5 for bucket, count in bucket_counts.items()
    }
    for index, value in enumerate(statistics):
        column = WORD_BUCKETS + index * (1 + _BINS)
        features |= {
            column: value,
            column + 1 + min(int(value**0.5 * _BINS), _BINS - 1): 1,
        }
    return features


def test_scores_match_pairwise_sum_over_reference_features(spark):
    pairs = [
        *make_corpus(3, 9),
        (9, None),
        (10, "Buy NOW!!\n\n2 for $1\nBuy NOW!!\né é é"),
    ]
    docs_df = make_documents_df(spark, pairs)
    shape = train_quality_model(
        docs_df, make_labels_df(spark, [])
    ).machine.parameters.shape
    parameters = np.random.default_rng(1).normal(scale=0.1, size=shape)
    model = QualityModel(FactorisationMachine(parameters), metadata=())
    scores = dict(docs_df.select("doc_id", model.score()).collect())
    weights = parameters[:, 0]
    factors = parameters[:, 1:]
    for doc_id, text in pairs:
        features = reference_features(text or "").items()
        margin = weights[-1] + sum(weights[i] * x for i, x in features)
        margin += sum(
            factors[i] @ factors[j] * x * y
            for (i, x), (j, y) in combinations(features, 2)
        )
        assert scores[doc_id] == pytest.approx(1 / (1 + np.exp(-margin)), abs=1e-5)


def test_learns_nonlinear_interaction_between_word_and_metadata(spark):
    def is_high_quality(doc_id):
        return doc_id % 2 == doc_id // 2 % 2

    pairs = [(n, f"{'yes' if n % 2 else 'non'} {n:04}") for n in range(4000)]
    docs_df = make_documents_df(spark, pairs).withColumn(
        "site", F.expr("if(doc_id div 2 % 2 = 1, 'a', NULL)")
    )
    labels_df = make_labels_df(
        spark, [(n, int(is_high_quality(n))) for n in range(3000)]
    )
    model = train_quality_model(docs_df, labels_df, metadata=["site"])
    assert (
        compute_accuracy(docs_df.where("doc_id >= 3000"), model, is_high_quality)
        >= 0.98
    )


def test_scores_default_to_one_half_without_training_examples(spark):
    model = train_quality_model(
        make_documents_df(spark, []), make_labels_df(spark, [(1, 1)])
    )
    assert not collect_retained_documents(model.drop_poor(make_documents_df(spark, [])))
    scores = (
        make_documents_df(spark, [(1, None), (2, "a")]).select(model.score()).collect()
    )
    assert scores == [(0.5,), (0.5,)]
