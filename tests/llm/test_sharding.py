"""Tests for histogram-sort sharding: balance, contiguous slots, hot keys and a single shuffle."""

from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from groundswell.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, collect_row_counts, make_documents_df
from tests.plans import get_executed_plan


def make_variable_length_documents(count):
    rng = Random(1)
    return [(n, f"{n} " + "é" * rng.randint(0, 60)) for n in range(count)]


def validate_and_measure_shards(sharded_df, pairs, num_shards):
    """Assert the invariants that hold for any input and return each shard's size in bytes."""
    rows = sharded_df.select("doc_id", "text", "size", "shard", "slot").collect()
    assert Counter(row[:2] for row in rows) == Counter(pairs)
    sizes = [0] * num_shards
    slots_by_shard = defaultdict(list)
    for _, text, size, shard, slot in rows:
        assert size == len((text or "").encode()) + 1
        sizes[shard] += size
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


@pytest.mark.parametrize(
    ("shards", "tolerance"), [(1, 0.01), (8, 0), (8, 0.05), (50, 0.001)]
)
def test_shards_are_balanced_within_tolerance_or_one_document(spark, shards, tolerance):
    pairs = make_variable_length_documents(4000)
    sizes = validate_and_measure_shards(
        assign_shards(make_documents_df(spark, pairs), shards, tolerance), pairs, shards
    )
    mean = sum(sizes) / shards
    assert max(abs(size - mean) for size in sizes) <= max(tolerance * mean, 126)


def test_hot_key_is_split_across_shards_and_tasks(spark):
    pairs = make_variable_length_documents(2000) + [
        (n, "copy " * 20) for n in range(2000, 4000)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    sharded_df = assign_shards(make_documents_df(session, pairs), 8)
    sizes = validate_and_measure_shards(sharded_df, pairs, 8)
    assert max(sizes) - min(sizes) <= 2 * 126
    partition_counts = (
        sharded_df.groupBy(F.spark_partition_id()).agg(F.count("slot")).collect()
    )
    assert max(count for _, count in partition_counts) < 0.3 * len(pairs)


@pytest.mark.parametrize("tolerance", [0.05, 0.001])
def test_small_groups_are_not_split_across_shards(spark, tolerance):
    pairs = [(n, f"text {n % 500}") for n in range(2000)]
    sharded_df = assign_shards(make_documents_df(spark, pairs), 7, tolerance)
    assert len(collect_row_counts(sharded_df, "text", "shard")) == 500


def test_assignments_match_full_sort_with_prefix_sums(spark):
    texts = [
        text
        for n, text in make_variable_length_documents(1500)
        for _ in range(1 + n % 3)
    ] + ["hot"] * 9000
    docs_df = make_documents_df(spark, enumerate(texts))
    sorted_ids = (
        docs_df.orderBy(F.xxhash64("text"), F.xxhash64("doc_id"))
        .select("doc_id")
        .collect()
    )
    sorted_texts = [texts[doc_id] for (doc_id,) in sorted_ids]
    prefix_sums = list(
        accumulate((len(text.encode()) + 1 for text in sorted_texts), initial=0)
    )
    candidate_splits = [
        n for n, (a, b) in enumerate(pairwise(sorted_texts), 1) if a != b or a == "hot"
    ]
    boundaries = [
        min(
            candidate_splits,
            key=lambda n: abs(prefix_sums[n] - prefix_sums[-1] * k / 9),
        )
        for k in range(1, 9)
    ]
    assert collect_row_counts(
        assign_shards(docs_df, 9, tolerance=0), "doc_id", "shard", "slot"
    ) == Counter(
        (doc_id, shard, slot)
        for shard, (start, end) in enumerate(pairwise([0, *boundaries, len(texts)]))
        for slot, (doc_id,) in enumerate(sorted_ids[start:end])
    )


@pytest.mark.parametrize("pairs", [EDGE_CASE_DOCUMENTS, [], [(1, "same")] * 30])
def test_assigns_all_edge_case_rows_and_preserves_extra_columns(spark, pairs):
    sharded_df = assign_shards(make_documents_df(spark, pairs), 8)
    validate_and_measure_shards(sharded_df, pairs, 8)
    assert set(collect_row_counts(sharded_df, "key", "_key", "Cell", "`a.b`")) <= {
        ("key", "_key", "Cell", "a.b")
    }


def test_assignment_is_independent_of_partitioning_and_shuffles_once(spark, tmp_path):
    make_documents_df(spark, make_variable_length_documents(500), 5).write.parquet(
        str(tmp_path / "in")
    )
    sharded_df = assign_shards(spark.read.parquet(str(tmp_path / "in")), 3)
    assert get_executed_plan(sharded_df).count(
        "Exchange"
    ) == 1 and "Python" not in get_executed_plan(sharded_df)
    write_shards(
        make_documents_df(spark, make_variable_length_documents(500)[::-1], 2),
        str(tmp_path / "out"),
        3,
    )
    columns = ("doc_id", "text", "shard", "slot")
    assert collect_row_counts(
        spark.read.parquet(str(tmp_path / "out")), *columns
    ) == collect_row_counts(sharded_df, *columns)
