"""Tests for repeated passage removal against a brute-force substring enumeration."""

from collections import Counter
from itertools import groupby
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from groundswell.llm.repeats import RepeatRule, removal, remove_repeats
from groundswell.llm.repeats.pieces import compute_anchors
from groundswell.llm.repeats.suffixes import longest_previous_factors
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    sample_zipf_words,
    vocabulary,
)


def reference_remove_repeats(pairs, width, keep_first):
    """Return a Counter of (doc_id, size, removed spans, retained bytes). Rows must be in corpus order."""
    texts = {pair: (pair[1] or "").encode() for pair in pairs}
    substrings = {
        pair: [text[offset : offset + width] for offset in range(len(text) - width + 1)]
        for pair, text in texts.items()
    }
    counts = Counter(
        s for doc_substrings in substrings.values() for s in doc_substrings
    )
    seen = set()
    results = {}
    for pair, text in texts.items():
        removed = np.zeros(len(text), bool)
        for offset, substring in enumerate(substrings[pair]):
            if substring in seen if keep_first else counts[substring] > 1:
                removed[offset : offset + width] = True
            seen.add(substring)
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed.item)
            if is_removed
        ]
        retained = bytes(
            byte for byte, is_removed in zip(text, removed) if not is_removed
        )
        results[pair] = (
            pair[0],
            len(text),
            tuple((run[0], run[-1] + 1) for run in removed_runs),
            retained,
        )
    return Counter(results[pair] for pair in pairs)


def collect_removal_results(docs_df, rule):
    rows = remove_repeats(docs_df, rule).collect()
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in rows
    )


def make_overlapping_corpus():
    """Build a corpus of duplicates, near-duplicates, shared passages of varying length and repetitive texts."""
    rng = Random(3)
    words = vocabulary(3, letters="aeiké漢")
    base = sample_zipf_words(rng, words, 60)
    texts = [" ".join(base)] * 40 + [
        "ab" * 400,
        "a" * 3000,
        "abc" * 9 + "x" + "abc" * 90,
    ]
    for _ in range(80):
        edited = [rng.choice(words) if rng.random() < 0.05 else word for word in base]
        start = rng.randrange(50)
        with_excerpt = (
            sample_zipf_words(rng, words, 9) + base[start : start + rng.randint(1, 14)]
        )
        texts += [
            " ".join(edited),
            " ".join(with_excerpt + sample_zipf_words(rng, words, rng.randrange(9))),
        ]
    texts += ["".join(rng.choices("ab", [30, 1], k=200)) for _ in range(10)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@settings(deadline=None)
@given(st.text("ab", min_size=8, max_size=60), st.integers(1, 8))
def test_longest_previous_factors_match_brute_force(text, depth):
    data = text.encode()
    starts = np.arange(len(text) - depth + 1)
    lengths, sources = longest_previous_factors(
        np.frombuffer(data, np.uint8), starts, depth
    )
    for start in starts:
        lcp_lengths = [
            len(commonprefix([data[start : start + depth], data[earlier:]]))
            for earlier in range(start)
        ]
        assert lengths[start] == max(lcp_lengths, default=0)
        assert not lengths[start] or lcp_lengths[sources[start]] == lengths[start]


@settings(deadline=None)
@given(st.binary(max_size=40), st.binary(min_size=2, max_size=70), st.floats(0, 0.99))
def test_anchor_is_independent_of_surrounding_bytes(padding, substring, slack_fraction):
    width = len(substring)
    slack = int(slack_fraction * len(substring))
    (expected,), _ = compute_anchors(np.frombuffer(substring, np.uint8), width, slack)
    padded = np.frombuffer(padding + substring + padding, np.uint8)
    assert compute_anchors(padded, width, slack)[0][len(padding)] == expected


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("bucket_bytes", [600, 1 << 17])
def test_removal_matches_brute_force(shuffling_spark, keep_first, bucket_bytes):
    pairs = make_overlapping_corpus()
    rule = RepeatRule(40, keep_first, bucket_bytes)
    assert collect_removal_results(
        make_documents_df(shuffling_spark, pairs), rule
    ) == reference_remove_repeats(pairs, 40, keep_first)


@pytest.mark.parametrize("keep_first", [True, False])
def test_detects_short_self_overlapping_repeats(spark, keep_first):
    rng = Random(9)

    def make_periodic_text(period):
        prefix, repeat_unit, suffix = (
            "".join(rng.choices("abcdef", k=n)) for n in (300, period, 300)
        )
        return (
            prefix + (repeat_unit * 500)[: 400 + period + rng.randint(-1, 30)] + suffix
        )

    pairs = [(n, make_periodic_text(n)) for n in range(10, 300, 3)]
    rule = RepeatRule(keep_first=keep_first)
    assert collect_removal_results(
        make_documents_df(spark, pairs), rule
    ) == reference_remove_repeats(pairs, 400, keep_first)


def test_no_task_sorts_an_oversized_bucket(spark, monkeypatch):
    max_bucket_sizes = []
    original_sorted_matches = removal._sorted_matches

    def spy_sorted_matches(pieces, rule):
        bucket_sizes = Counter()
        for anchor, text in pieces.select("anchor", "text").collect():
            bucket_sizes[anchor] += len(text)
        max_bucket_sizes.append(max(bucket_sizes.values(), default=0))
        return original_sorted_matches(pieces, rule)

    monkeypatch.setattr(removal, "_sorted_matches", spy_sorted_matches)
    remove_repeats(
        make_documents_df(spark, make_overlapping_corpus()),
        RepeatRule(40, bucket_bytes=600),
    )
    assert len(max_bucket_sizes) > 1 and 0 < max(max_bucket_sizes) <= 600


def test_few_oversized_buckets_do_not_launch_a_task_per_partition(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    task_count = spark.sparkContext.accumulator(0)
    original_match_buckets = removal._match_buckets

    def spy_match_buckets(batches, rule):
        task_count.add(1)
        return original_match_buckets(batches, rule)

    monkeypatch.setattr(removal, "_match_buckets", spy_match_buckets)
    pairs = make_overlapping_corpus()
    rule = RepeatRule(40, False, 600)
    assert collect_removal_results(
        make_documents_df(session, pairs), rule
    ) == reference_remove_repeats(pairs, 40, False)
    assert 0 < task_count.value <= 3


def test_handles_edge_cases_and_excerpts_of_long_text(spark):
    excerpts = [(5, LONG_TEXT[70_000:70_400]), (6, LONG_TEXT[90_000:90_399])]
    split_excerpt = [(7, "x" + LONG_TEXT[:200]), (8, LONG_TEXT[200:500] + "y")]
    pairs = [
        *excerpts,
        *split_excerpt,
        *[(9, LONG_TEXT[::-1][:900])] * 3,
        *EDGE_CASE_DOCUMENTS,
    ]
    expected = reference_remove_repeats(pairs, 400, True)
    assert [spans for _, _, spans, _ in expected if spans] == [((70_000, 70_400),)]
    assert (
        collect_removal_results(make_documents_df(spark, pairs), RepeatRule())
        == expected
    )


def test_null_id_sorts_last_and_invalid_utf8_is_supported(spark):
    # The text is deliberately not valid UTF-8.
    docs_df = spark.sql(
        "SELECT doc_id, string(X'FF00FE80C3') AS text FROM VALUES NULL, 4 t(doc_id)"
    )
    assert collect_removal_results(docs_df, RepeatRule(4)) == {
        (4, 5, (), b"\xff\x00\xfe\x80\xc3"): 1,
        (None, 5, ((0, 5),), b""): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []
