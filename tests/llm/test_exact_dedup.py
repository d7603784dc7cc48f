"""Test exact deduplication against an in-memory reference, across heavy-hitter sketch sizes."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import pytest

from groundswell.llm import exact_dedup
from groundswell.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    make_documents_df,
    collect_retained_documents,
)
from tests.plans import get_executed_plan

WHITESPACE_VARIANTS = ["hot text", "hot  text", "hot\ttext", "hot \r\n\x0b\x0c text"]
NEAR_DUPLICATES = [
    " hot text",
    "hot text\n",
    "Hot text",
    "hot\xa0text",
    "hottext",
    "hot\x1ctext",
]


def make_corpus():
    random = Random(2)
    texts = (
        WHITESPACE_VARIANTS * 60
        + NEAR_DUPLICATES
        + [f"text {random.randint(0, 250)}" for _ in range(400)]
    )
    random.shuffle(texts)
    return [
        *enumerate(texts),
        (None, "hot text"),
        *[(-1, "hot text")] * 2,
        *EDGE_CASE_DOCUMENTS,
    ]


def group_duplicates(records):
    groups = defaultdict(list)
    for doc_id, text in sorted(
        records, key=lambda record: (record[0] is None, record[0] or 0)
    ):
        normalized = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        groups[sha256(normalized.encode()).hexdigest()].append((doc_id, text))
    return groups


@pytest.mark.parametrize("counters", [1, 5, 4096])
def test_deduplication_matches_reference(shuffling_spark, counters):
    docs_df = make_documents_df(shuffling_spark, make_corpus())
    groups = group_duplicates(make_corpus())
    assert collect_row_counts(mark_exact_duplicates(docs_df, counters)) == Counter(
        (doc_id, group[0][0], len(group), doc_id == group[0][0], digest)
        for digest, group in groups.items()
        for doc_id, _ in group
    )
    deduplicated_df = drop_exact_duplicates(docs_df, counters)
    assert "Python" not in get_executed_plan(deduplicated_df)
    assert collect_retained_documents(deduplicated_df) == Counter(
        group[0] for group in groups.values()
    )


def test_only_verified_heavy_hitters_are_broadcast(spark):
    digests = exact_dedup._store_digests(
        make_documents_df(spark, make_corpus(), partitions=7)
    )
    heavy_hitters_df = exact_dedup._find_heavy_hitters(digests, counters=5)
    assert collect_row_counts(heavy_hitters_df) == {
        (sha256(b"hot text").hexdigest(), -1, 243): 1
    }


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    assert not collect_row_counts(
        mark_exact_duplicates(docs_df)
    ) and not collect_retained_documents(drop_exact_duplicates(docs_df))
