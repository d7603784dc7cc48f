"""Test the hidden Markov model against brute-force path enumeration and on held-out texts."""

import re
from collections import Counter
from dataclasses import replace
from itertools import pairwise, product
from math import log10, prod
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from groundswell.llm import hidden_markov
from groundswell.llm.hidden_markov import SYMBOL_TYPE, HiddenMarkovModel
from groundswell.llm.language_model import (
    END_TOKEN,
    LanguageModelConfig,
    train_language_model,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    sample_zipf_words,
    vocabulary,
)
from tests.support import frame, rows

SAMPLE_DIRICHLET = np.random.default_rng(0).dirichlet
HMM = HiddenMarkovModel(
    SAMPLE_DIRICHLET(np.ones(3)),
    SAMPLE_DIRICHLET(np.ones(3), 3),
    SAMPLE_DIRICHLET(np.ones(4), 3).T,
)
SEQUENCES = [[2, 0], [1], [3, 3, 0, 1, 2], [0, 2], [1, 1, 3]]
PACKED_SEQUENCES = np.concatenate(SEQUENCES), np.array(list(map(len, SEQUENCES)))

# Keep the common vocabulary small so that most words are looked up in the counts table.
MODEL_SHAPE = LanguageModelConfig(
    4, word_symbols=30, ending_symbols=200, common_words=100, warm_start=60
)


def enumerate_state_paths(sequence):
    for states in product(range(3), repeat=len(sequence)):
        transition_prob = prod(
            HMM.transition[state_pair] for state_pair in pairwise(states)
        )
        yield states, HMM.start[states[0]] * transition_prob * prod(
            HMM.emission[sequence, states]
        )


@pytest.mark.parametrize("block", [1, 2, 1024])
def test_likelihoods_and_expected_counts_match_path_enumeration(monkeypatch, block):
    monkeypatch.setattr(hidden_markov, "_BLOCK_SYMBOLS", block)
    monkeypatch.setattr(hidden_markov, "_SYMBOLS_AT_ONCE", 3 * block)
    likelihoods = [
        sum(prob for _, prob in enumerate_state_paths(sequence))
        for sequence in SEQUENCES
    ]
    assert HMM.log10_likelihoods(*PACKED_SEQUENCES) == pytest.approx(
        np.log10(likelihoods)
    )
    counts = np.zeros((9, 3))
    counts[0, 0] = np.log10(likelihoods).sum()
    for sequence, likelihood in zip(SEQUENCES, likelihoods):
        for states, prob in enumerate_state_paths(sequence):
            counts[1, states[0]] += prob / likelihood
            for prev_state, next_state in pairwise(states):
                counts[2 + prev_state, next_state] += prob / likelihood
            for symbol, state in zip(sequence, states):
                counts[5 + symbol, state] += prob / likelihood
    assert HMM.expected_counts(*PACKED_SEQUENCES) == pytest.approx(counts)


def test_long_sequence_counts_match_sequential_forward_backward():
    sticky_hmm = replace(HMM, transition=0.99 * np.eye(3) + 0.01 * HMM.transition)
    symbols = np.random.default_rng(1).integers(4, size=5000)
    forward = [sticky_hmm.start * sticky_hmm.emission[symbols[0]]]
    backward = [np.ones(3)]
    for forward_symbol, backward_symbol in zip(symbols[1:], symbols[:0:-1]):
        forward.append(
            forward[-1]
            / forward[-1].sum()
            @ sticky_hmm.transition
            * sticky_hmm.emission[forward_symbol]
        )
        scaled = backward[-1] / backward[-1].sum()
        backward.append(
            sticky_hmm.transition @ (sticky_hmm.emission[backward_symbol] * scaled)
        )
    backward.reverse()
    counts = np.zeros((9, 3))
    counts[0, 0] = np.log10(np.sum(forward, axis=1)).sum()
    for t, symbol in enumerate(symbols):
        counts[5 + symbol] += forward[t] * backward[t] / (forward[t] @ backward[t])
        if t:
            pair_weights = np.outer(
                forward[t - 1], sticky_hmm.emission[symbol] * backward[t]
            )
            counts[2:5] += (
                pair_weights
                * sticky_hmm.transition
                / np.sum(pair_weights * sticky_hmm.transition)
            )
        else:
            counts[1] = counts[5 + symbol]
    assert sticky_hmm.expected_counts(symbols, np.array([5000])) == pytest.approx(
        counts, rel=1e-9
    )


def test_distributed_e_step_matches_single_batch(spark):
    records = [(np.array(sequence, SYMBOL_TYPE).tobytes(),) for sequence in SEQUENCES]
    sequences_df = frame(spark, "symbols binary", records).repartition(7)
    actual = hidden_markov._distributed_e_step(sequences_df, HMM)
    assert actual == pytest.approx(HMM.expected_counts(*PACKED_SEQUENCES))


def make_bilingual_corpus(seed, count):
    random = Random(seed)
    vocabularies = [vocabulary(1, 900, "aeikl"), vocabulary(2, 900, "mnÖoRu")]
    return [
        (n, " ".join(sample_zipf_words(random, vocabularies[n % 2], n % 90)))
        for n in range(count)
    ]


def reference_tokenize(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowercased), END_TOKEN]


TRAINING_DOCUMENTS = make_bilingual_corpus(1, 400) + EDGE_CASE_DOCUMENTS[:-1]
TOKEN_COUNTS = Counter(
    token for _, text in TRAINING_DOCUMENTS for token in reference_tokenize(text)
)


@pytest.fixture(scope="module")
def model(shuffling_spark):
    return train_language_model(
        make_documents_df(shuffling_spark, TRAINING_DOCUMENTS), MODEL_SHAPE
    )


def test_scores_match_token_by_token_reference(shuffling_spark, model):
    assert (model.train_tokens, model.distinct_tokens) == (
        TOKEN_COUNTS.total(),
        len(TOKEN_COUNTS),
    )
    records = make_bilingual_corpus(2, 40) + EDGE_CASE_DOCUMENTS
    expected = []
    for doc_id, text in records:
        words = reference_tokenize(text)
        base_score = score = 0.0
        state_probs = model.chain.start
        for word, symbol in zip(words, model.common.look_up(pa.array(words))[0]):
            base_score += log10(
                (TOKEN_COUNTS[word] + 0.5)
                / (TOKEN_COUNTS.total() + 0.5 * (len(TOKEN_COUNTS) + 1))
            )
            word_given_symbol = (TOKEN_COUNTS[word] + 0.5) / model.symbol_masses[symbol]
            joint = state_probs * model.chain.emission[symbol] * word_given_symbol
            score += log10(joint.sum())
            state_probs = joint / joint.sum() @ model.chain.transition
        expected.append(
            (
                doc_id,
                len(words),
                sum(word in TOKEN_COUNTS for word in words),
                base_score,
                score,
            )
        )
    scored_df = model.score(make_documents_df(shuffling_spark, records))
    expected_rows = rows(pa.table(list(zip(*expected)), names=scored_df.columns))
    assert rows(scored_df) == [pytest.approx(row, abs=1e-6) for row in expected_rows]


def test_word_probabilities_sum_to_one_per_symbol(model):
    masses = np.zeros_like(model.symbol_masses)
    masses[: MODEL_SHAPE.ending_symbols] = 0.5
    symbols, _ = model.common.look_up(pa.array(TOKEN_COUNTS))
    np.add.at(masses, symbols, np.array(list(TOKEN_COUNTS.values())) + 0.5)
    assert model.symbol_masses == pytest.approx(masses)
    assert model.chain.emission.sum(axis=0) == pytest.approx(1)


def test_hmm_outperforms_unigram_baseline_on_held_out_texts(shuffling_spark, model):
    scored_df = model.score(
        make_documents_df(shuffling_spark, make_bilingual_corpus(3, 200))
    )
    assert (
        scored_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0] > 0.1
    )


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    model = train_language_model(make_documents_df(spark, []))
    assert model.score(make_documents_df(spark, [])).isEmpty()
    row = model.score(make_documents_df(spark, [(1, "two words")])).first()
    assert row[:4] == (1, 3, 0, pytest.approx(0)) and -99 < row.score < 0
