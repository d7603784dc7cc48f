"""Tests for SimHash fingerprints and their connected components against an all-pairs comparison."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from groundswell.llm import simhash
from groundswell.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    make_documents_df,
    collect_retained_documents,
    sample_zipf_words,
    vocabulary,
)
from tests.support import frame


def signed(number):
    return number - (number >> 63 << 64)


def reference_fingerprint(text, width):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingle_starts = range(max(len(words) - width + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + width]).encode(), 42)
        for start in shingle_starts
    ]
    majority_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return signed(sum(1 << bit for bit in majority_bits))


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(fingerprints, reach):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= reach
    ]


def make_near_duplicate_corpus():
    rng, words = Random(3), vocabulary(3)
    texts = []
    for _ in range(25):
        tokens = sample_zipf_words(rng, words, rng.choice([2, 4, 60, 300]))
        for _ in range(rng.randint(1, 8)):
            texts.append(
                " ".join(tokens).upper() if rng.random() < 0.3 else "\n".join(tokens)
            )
            tokens[rng.randrange(len(tokens))] = rng.choice(words)
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_DOCUMENTS]


def test_grouping_and_deduplication_match_brute_force(shuffling_spark):
    pairs = make_near_duplicate_corpus()
    fingerprints = {text: reference_fingerprint(text, 4) for _, text in pairs}
    components = connected_components(
        fingerprints.values(), find_pairs_within_distance(set(fingerprints.values()), 4)
    )
    assert max(map(len, components.values())) > 2
    representatives = {}
    for doc_id, text in sorted(pairs, key=lambda pair: (pair[0] is None, pair[0] or 0)):
        representatives.setdefault(components[fingerprints[text]], (doc_id, text))

    docs_df = make_documents_df(shuffling_spark, pairs)
    assert collect_row_counts(group_near_duplicates(docs_df)) == Counter(
        (doc_id, fingerprints[text], representatives[components[fingerprints[text]]][0])
        for doc_id, text in pairs
    )
    assert collect_retained_documents(drop_near_duplicates(docs_df)) == Counter(
        representatives.values()
    )


def make_clustered_fingerprints(reach):
    """Generate a dense cluster, a chain with steps of Hamming distance `reach` or `reach + 1`, and outliers."""
    rng = Random(reach)

    def flip_bits(fingerprint, num_bits):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(300):
        chain.append(flip_bits(chain[-1], reach + (rng.random() < 0.2)))
    cluster = [flip_bits(centre, rng.randint(0, 7)) for _ in range(500)]
    return set(
        map(signed, [*cluster, *chain, *(rng.getrandbits(64) for _ in range(200))])
    )


@pytest.mark.parametrize(
    "rule",
    [
        SimHashConfig(),
        SimHashConfig(bucket_size=60),
        SimHashConfig(max_distance=0),
        SimHashConfig(1, 2, 1, bucket_size=30),
    ],
)
def test_bucket_splitting_preserves_connected_components(spark, rule):
    fingerprints = make_clustered_fingerprints(rule.max_distance)
    edges = link_fingerprints(
        frame(spark, "fingerprint bigint", zip(fingerprints)), rule
    ).collect()
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, rule.max_distance)
    )


def test_buckets_do_not_exceed_size_limit(shuffling_spark):
    fingerprints_df = frame(
        shuffling_spark, "fingerprint bigint", zip(make_clustered_fingerprints(4))
    )
    buckets_df = simhash._build_bounded_buckets(
        fingerprints_df, SimHashConfig(bucket_size=100)
    )
    assert 50 < buckets_df.selectExpr("max(size(members))").first()[0] <= 100


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    assert not collect_row_counts(
        group_near_duplicates(docs_df)
    ) and not collect_retained_documents(drop_near_duplicates(docs_df))


def test_rejects_bucket_size_too_small_to_split():
    with pytest.raises(ValueError, match="cannot be split"):
        SimHashConfig(bucket_size=15)
