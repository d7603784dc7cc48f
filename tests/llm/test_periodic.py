"""Test periodic run detection against a brute-force search over all periods and positions."""

from collections import Counter
from fractions import Fraction
from hashlib import sha256
from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from groundswell.llm.periodic import RunRule, collapse_runs, describe_runs
from groundswell.llm.periodic.grammar import build_re_pair_grammar
from groundswell.llm.periodic.runs import find_runs
from groundswell.llm.words import split_words
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    make_documents_df,
)


def reference_runs(words, rule=RunRule()):
    codes = np.unique(words, return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(words) // rule.min_repeats + 1):
        breaks = np.flatnonzero(np.r_[True, codes[:-period] != codes[period:], True])
        lengths = np.diff(breaks) - 1 + period
        for idx in np.flatnonzero(
            lengths >= max(rule.min_words, rule.min_repeats * period)
        ):
            min_periods.setdefault((int(breaks[idx]), int(lengths[idx])), period)
    runs = [(*span, period) for span, period in min_periods.items()]
    return sorted(runs, key=lambda run: run[::2])


def reference_description(doc_id, words):
    runs = reference_runs(words)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    collapsed = b" ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    serialized = b"".join(b"%d,%d,%d\n" % run for run in runs)
    return (
        doc_id,
        len(runs),
        *top_run_stats,
        sha256(serialized).hexdigest(),
        sha256(collapsed).hexdigest(),
    )


def make_nested_repeats(random, depth):
    if not depth:
        return random.choices("abc", k=random.randint(0, 3))
    pattern = make_nested_repeats(random, depth - 1) + make_nested_repeats(
        random, random.randrange(depth)
    )
    return (pattern * 7)[: random.randint(0, 7 * len(pattern))]


def detect_runs(texts, rule):
    words = split_words(pa.array(list(map(" ".join, texts))))
    return [
        (start, end - start, period)
        for start, end, period in zip(*find_runs(words, rule))
    ]


@settings(deadline=None)
@given(st.integers(), st.integers(2, 7), st.integers(2, 4))
def test_runs_match_brute_force(seed, min_words, min_repeats):
    random = Random(seed)
    rule = RunRule(min_words, min_repeats)
    texts = [
        make_nested_repeats(random, 3) + make_nested_repeats(random, 2)
        for _ in range(3)
    ]
    texts.append(texts[-1])
    offsets = np.cumsum([0, *map(len, texts)])
    assert detect_runs(texts, rule) == [
        (offset + start, length, period)
        for offset, text in zip(offsets, texts)
        for start, length, period in reference_runs(text, rule)
    ]


def test_detects_overlapping_runs_in_fibonacci_word():
    prev_word, word = "b", "a"
    while len(word) < 2000:
        prev_word, word = word, word + prev_word
    expected = reference_runs(list(word), RunRule(2, 2))
    assert len(expected) > 1500 and detect_runs([word], RunRule(2, 2)) == expected


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=2, max_size=40), min_size=1, max_size=3
    )
)
def test_grammar_derives_input_texts(texts):
    words = np.concatenate(texts)
    sizes = np.array(list(map(len, texts)))
    grammar = build_re_pair_grammar(words, sizes)
    nodes = list(
        zip(np.repeat(np.arange(len(grammar.uses)), grammar.uses), grammar.positions)
    )
    for rule, occurrences in groupby(nodes, lambda node: node[0]):
        assert (
            len(
                {
                    tuple(words[pos : pos + grammar.lengths[rule]])
                    for _, pos in occurrences
                }
            )
            == 1
        )
    split_points = sorted(pos + grammar.boundaries[rule] for rule, pos in nodes)
    assert split_points == sorted(set(range(1, len(words))) - set(np.cumsum(sizes)))


def test_re_pair_replaces_most_frequent_pair_first_and_compresses_repeats():
    grammar = build_re_pair_grammar(
        np.array([0, 1, 2, 3, 0, 1, 2, 4, 1, 2]), np.array([10])
    )
    assert sorted(grammar.positions[: grammar.uses[0]]) == [1, 5, 8]
    assert (
        len(build_re_pair_grammar(np.arange(70_000) % 7, np.array([70_000])).uses) < 40
    )


def test_detects_huge_runs_with_single_word_and_long_periods():
    pattern = list(map(str, range(30_000)))
    texts = [["x"] * 200_000 + ["y"] + ["x"] * 200_000, pattern * 4, (pattern * 4)[1:]]
    expected = [(0, 200_000, 1), (200_001, 200_000, 1), (400_001, 120_000, 30_000)]
    assert detect_runs(texts, RunRule()) == expected


def test_collapse_runs_keeps_first_period(spark):
    text = "so\tla di la di la di la di la\n\nLa ho ho ho ho ho ho"
    (row,) = collapse_runs(make_documents_df(spark, [(1, text)])).collect()
    assert (row.runs, row.collapsed) == ([(1, 9, 2), (11, 6, 1)], "so la di La ho")


def test_describe_runs_matches_reference_on_generated_and_edge_case_rows(spark):
    random = Random(8)
    records = [
        (n, " ".join(make_nested_repeats(random, 3) + make_nested_repeats(random, 3)))
        for n in range(200)
    ]
    records += [(200, "a a a a a a b b b b b b"), *EDGE_CASE_DOCUMENTS]
    assert LONG_TEXT in dict(records).values()
    expected = Counter(
        reference_description(n, (text or "").encode().split()) for n, text in records
    )
    assert (
        collect_row_counts(
            describe_runs(collapse_runs(make_documents_df(spark, records)))
        )
        == expected
    )


@pytest.mark.parametrize("pairs", [[], [(1, None)], [(1, "one")]])
def test_handles_empty_null_and_single_word_input(spark, pairs):
    actual = collapse_runs(make_documents_df(spark, pairs)).collect()
    assert actual == [(doc_id, [], text or "") for doc_id, text in pairs]
