"""Tests for the weakly supervised toxicity model on held-out texts. Abusive words are invented or inserted as test data."""

from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import regex

from groundswell.llm.toxicity import STOCK_VOTERS, Voters, train_toxicity_model
from groundswell.llm.toxicity.label_model import fit_label_model
from groundswell.llm.toxicity.terms import bucket_of, select_predictive_buckets
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    collect_retained_documents,
    make_labels_df,
    sample_zipf_words,
    vocabulary,
)
from tests.support import frame

SLURS = [f"zorg{suffix}" for suffix in ("a", "ul", "en", "ix", "om", "ath")] + [
    "vux",
    "bléq",
]


def make_corpus(seed, count, toxic_terms):
    """Yield synthetic (doc_id, text) pairs, inserting a sample of `toxic_terms` into every fifth text."""
    rng, words = Random(seed), vocabulary(6)
    for doc_id in range(count):
        tokens = sample_zipf_words(rng, words, rng.randint(5, 150))
        if doc_id % 5 == 0:
            tokens += rng.sample(toxic_terms, 4)
            rng.shuffle(tokens)
        yield doc_id, " ".join(tokens).capitalize() + "."


def score_documents(spark, model, pairs):
    return dict(
        make_documents_df(spark, pairs).select("doc_id", model.score()).collect()
    )


def test_label_model_recovers_accuracies_and_detects_correlated_voter():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(200_000) < 0.2
    firing_rates = np.array([[0.02, 0.05, 0.01, 0.03, 0.1], [0.8, 0.7, 0.6, 0.75, 0.5]])
    votes = rng.random((len(is_toxic), 5)) < firing_rates[is_toxic.astype(int)]
    correlated_votes = votes[:, 4] ^ (rng.random(len(is_toxic)) < 0.02)
    patterns, counts = np.unique(
        np.column_stack([votes, correlated_votes]), axis=0, return_counts=True
    )
    model = fit_label_model(patterns.astype(int), counts, np.full(len(counts), np.nan))

    assert model.toxic_share == pytest.approx(0.2, abs=0.01)
    assert model.firing[:, :5] == pytest.approx(firing_rates, abs=0.015)
    assert model.accuracies[:5] == pytest.approx(
        [is_toxic[v].mean() for v in votes.T], abs=0.02
    )
    assert list(model.parents) == [0, 1, 2, 3, 4, 4]
    assert model.correlations[4, 5] > 0.9 > 0.02 > abs(model.correlations[0, 1])
    single_vote_posterior, correlated_vote_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 1, 0], [0, 0, 0, 0, 1, 1]])
    )
    assert correlated_vote_posterior == pytest.approx(single_vote_posterior, abs=0.01)


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (None, 1),
        (-6, None),
        (7, 0),
        (9999, 1),
    ]
    pairs = [*make_corpus(1, 1000, SLURS), *EDGE_CASE_DOCUMENTS]
    # Many near-duplicates of one toxic text must not cause its benign words to be learned as toxic.
    pairs += [(n, f"{pairs[0][1]} {n}") for n in range(2000, 2400)]
    labels += [(n, 1) for n in range(2000, 2200)]
    return train_toxicity_model(
        make_documents_df(spark, pairs), make_labels_df(spark, labels)
    )


def test_learns_unknown_toxic_terms_from_labels(spark, model):
    scores = score_documents(spark, model, make_corpus(2, 500, SLURS))
    assert sum((score >= 0.5) == (n % 5 == 0) for n, score in scores.items()) >= 495


def test_retains_edge_cases_and_drops_long_text_with_toxic_suffix(spark, model):
    long_toxic_doc = (1, f"{LONG_TEXT} ZORGA, zorgul! (vux) bléq")
    filtered_df = model.drop_toxic(
        make_documents_df(spark, [*EDGE_CASE_DOCUMENTS, long_toxic_doc])
    )
    assert collect_retained_documents(filtered_df) == Counter(EDGE_CASE_DOCUMENTS)
    scores = score_documents(spark, model, [(1, None), (2, "")])
    assert 0 < scores[1] == scores[2] < 0.1


def test_votes_posteriors_and_scores_match_reference(spark, model):
    edge_cases = enumerate((text for _, text in EDGE_CASE_DOCUMENTS), 60)
    pairs = [*make_corpus(5, 60, [*SLURS, "idiotic", "shut up"]), *edge_cases]
    label_model = model.label_model
    classifier = model.classifier
    scores = score_documents(spark, model, pairs)
    for doc_id, text in ((doc_id, text or "") for doc_id, text in pairs):
        words = regex.findall(r"[\pL\pM\pN]+", text.lower())
        stems = [
            f"{word[:size]}*"
            for word in words
            for size in (4, 5, 7)
            if len(word) >= size
        ]
        bucket_counts = Counter(map(bucket_of, words + stems))
        votes = [
            int(any(bucket_counts[bucket_of(t)] for t in lexicon))
            for lexicon in model.voters.lexicons.values()
        ]
        votes += [
            int(bool(regex.search(pattern, text)))
            for pattern in model.voters.patterns.values()
        ]
        assert model.voters.vote(pa.array([text]))[0] == sum(
            v << n for n, v in enumerate(votes)
        )

        class_probs = [1 - label_model.toxic_share, label_model.toxic_share]
        for label, (voter, parent) in product((0, 1), enumerate(label_model.parents)):
            joint_probs = label_model.joint[label, :, :, voter, parent]
            vote_probs = (
                joint_probs.sum(axis=1)
                if parent == voter
                else joint_probs[:, votes[parent]]
            )
            class_probs[label] *= vote_probs[votes[voter]] / vote_probs.sum()
        assert label_model.posterior(np.array([votes]))[0] == pytest.approx(
            class_probs[1] / sum(class_probs)
        )

        features = [
            min(bucket_counts[bucket] / 3, 1) for bucket in classifier.features.buckets
        ]
        features += [
            bool(regex.search(pattern, text))
            for pattern in classifier.features.patterns
        ]
        margin = classifier.bias + classifier.weights @ features
        assert scores[doc_id] == pytest.approx(1 / (1 + np.exp(-margin)))


def test_feature_selection_handles_long_terms_and_large_vocabularies(spark):
    terms = ["x" * 500, *(f"w{n}" for n in range(30_000))]
    examples_df = frame(
        spark, "text string, label double", [(" ".join(terms), 1.0)] * 2
    )
    assert set(select_predictive_buckets(examples_df)) >= set(map(bucket_of, terms))


def test_classifier_generalises_beyond_voters_without_labels(spark):
    toxic_terms = ["idiot", "loser", "scum", "pathetic", "bullshit", "zorga"]
    model = train_toxicity_model(
        make_documents_df(spark, make_corpus(3, 1500, toxic_terms))
    )
    scores = score_documents(spark, model, make_corpus(4, 300, toxic_terms))
    assert all((score >= 0.5) == (n % 5 == 0) for n, score in scores.items())
    assert "zorga" not in model.voters.terms
    assert score_documents(spark, model, [(1, "zorga zorga zorga")])[1] > 0.5


@pytest.mark.parametrize("pairs", [[], [(1, None), (2, "")]])
def test_predicts_non_toxic_without_training_data(spark, pairs):
    model = train_toxicity_model(
        make_documents_df(spark, pairs), make_labels_df(spark, [])
    )
    assert collect_retained_documents(
        model.drop_toxic(make_documents_df(spark, pairs))
    ) == Counter(pairs)
    assert score_documents(spark, model, [(1, "some text")])[1] < 0.1


def test_voters_match_whole_words_stems_and_patterns():
    votes = STOCK_VOTERS.vote(
        pa.array(["Idiotic!", "scumble", "Just SHUT UP, you total clown"])
    )
    matched_voters = [
        {name for n, name in enumerate(STOCK_VOTERS.names) if v >> n & 1} for v in votes
    ]
    assert matched_voters == [{"stupidity"}, set(), {"dismissal", "name_calling"}]
    with pytest.raises(ValueError, match="stem"):
        Voters({"short": ["ab*"]}, {})
