"""Tests for the approximate membership filter that reduces the number of shuffled rows."""

import pytest

from groundswell.operators import sieve
from tests.support import rows


@pytest.mark.parametrize(
    ("max_words", "most_caught"), [(sieve.MAX_WORDS, 1200), (1, 10_000)]
)
def test_filter_splits_rows_into_disjoint_sets_without_false_negatives(
    spark, monkeypatch, max_words, most_caught
):
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    df = spark.range(10_000).selectExpr("nullif(id, 0) AS id", "1 AS slot", "2 AS Word")
    key_filter = sieve.Sieve(df.where("id IS NULL OR id % 10 = 0"), "id", 1000)
    matched, unmatched = (
        set(rows(filter_fn(df, "id"), "id"))
        for filter_fn in (key_filter.caught, key_filter.passed)
    )
    assert {(n or None,) for n in range(0, 10_000, 10)} <= matched and len(
        matched
    ) <= most_caught
    assert len(matched | unmatched) == len(matched) + len(unmatched) == 10_000
    assert rows(
        sieve.deduplicate_by_key(df.union(df.where("id % 7 = 0")), "id")
    ) == rows(df)
