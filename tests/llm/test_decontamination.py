"""Test seeded alignment against brute-force alignment of every document and benchmark item."""

from collections import Counter
from itertools import batched
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from groundswell.llm import bloom
from groundswell.llm.decontamination import (
    LeakRule,
    drop_contaminated,
    find_leaks,
    mark_contaminated,
    smith_waterman,
)
from groundswell.llm.decontamination.leaks import find_candidate_pairs
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    make_documents_df,
    collect_retained_documents,
    sample_zipf_words,
    vocabulary,
)
from tests.support import frame

WORDS = vocabulary(4)
SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def reference_alignment(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for idx, passage_word in enumerate(passage):
            diagonal = prev_row[idx] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal, prev_row[idx + 1] - 1, row[-1] - 1))
        best_score, prev_row = max(best_score, *row), row
    return best_score


def make_items_df(spark, records):
    return frame(spark, "item_id bigint, text string", records).selectExpr(
        "*", "1 AS item"
    )


@given(SEQUENCES, SEQUENCES)
def test_smith_waterman_matches_reference(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment(item, passage)
        == reference_alignment(item, passage[start:end])
    )


def apply_random_edits(random, item, rate):
    result = []
    for word in item:
        edits = [[], [random.choice(WORDS)], [word, random.choice(WORDS)]]
        result += random.choice(edits) if random.random() < rate else [word]
    return result


@pytest.mark.parametrize("filter_bits", [bloom.MAX_BITS, 64])
def test_find_leaks_matches_brute_force_on_edited_copies(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(bloom, "MAX_BITS", filter_bits)
    random = Random(4)
    items = [sample_zipf_words(random, WORDS, random.randint(15, 60)) for _ in range(8)]
    texts = []
    for i in range(90):
        copy = (
            apply_random_edits(random, random.choice(items), i % 6 / 10)
            if i < 60
            else []
        )
        prefix = sample_zipf_words(random, WORDS, i % 7 * 40)
        texts.append(prefix + copy + sample_zipf_words(random, WORDS, i % 3))
    expected = {
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := reference_alignment(item, text)) >= min(len(item), 50)
    }
    assert 40 < len(expected) < 60

    docs_df = make_documents_df(
        spark, enumerate(",\n".join(text).title() for text in texts)
    )
    leaks = find_leaks(
        docs_df, make_items_df(spark, enumerate(map(" ".join, items)))
    ).collect()
    assert {
        (leak.doc_id, leak.item_id, leak.alignment_score) for leak in leaks
    } == expected
    for leak in leaks:
        passage = texts[leak.doc_id][leak.first_word : leak.end_word]
        assert reference_alignment(items[leak.item_id], passage) == leak.alignment_score


def test_handles_hot_items_common_words_excerpts_and_edge_cases(shuffling_spark):
    random = Random(5)
    hot_item, long_item = (
        " ".join(sample_zipf_words(random, WORDS, length)) for length in (20, 400)
    )
    common_words_item = " ".join(random.choices(WORDS[:3], k=40))
    long_text = EDGE_CASE_DOCUMENTS[-1][1]
    items = [
        (1, hot_item),
        (1, hot_item),
        (None, long_item),
        (3, common_words_item),
        (4, None),
        (5, "?!"),
    ]
    contaminated_docs = [
        *((n, f"{n} {hot_item}") for n in range(300)),
        (None, " ".join(long_item.split()[100:130])),
        (-3, common_words_item),
        *[(500, f"{long_text} {hot_item}")] * 2,
    ]
    docs_df = make_documents_df(
        shuffling_spark, contaminated_docs + EDGE_CASE_DOCUMENTS
    )
    benchmark_df = make_items_df(shuffling_spark, items)
    assert collect_retained_documents(
        drop_contaminated(docs_df, benchmark_df)
    ) == Counter(EDGE_CASE_DOCUMENTS)
    assert collect_row_counts(
        mark_contaminated(docs_df, benchmark_df),
        "contaminated",
        "item_id",
        "first_word",
    ) == {
        (True, 1, 1): 300,
        (True, None, 0): 1,
        (True, 3, 0): 1,
        (True, 1, 70_000): 2,
        (False, None, None): len(EDGE_CASE_DOCUMENTS),
    }


def make_periodic_edits(random, item):
    """Yield copies edited at regular intervals to break up the item's 3-, 4- or 5-grams."""
    for step in (3, 4, 5):
        yield [
            random.choice(WORDS) if n % step == 0 else word
            for n, word in enumerate(item, 1)
        ]
    yield [word for n, word in enumerate(item, 1) if n % 3]
    for step in (1, 2):
        yield [
            w for words in batched(item, step) for w in (*words, random.choice(WORDS))
        ]


def test_detects_copies_with_periodic_edits(spark):
    random = Random(7)
    items = [
        sample_zipf_words(random, WORDS, random.randint(12, 50)) for _ in range(30)
    ]
    copies = [
        (n, copy)
        for n, item in enumerate(items)
        for copy in make_periodic_edits(random, item)
    ]
    assert all(
        reference_alignment(items[n], copy) >= len(items[n]) for n, copy in copies
    )
    texts = (
        " ".join(sample_zipf_words(random, WORDS, 300) + copy) for _, copy in copies
    )
    leaks_df = find_leaks(
        make_documents_df(spark, enumerate(texts)),
        make_items_df(spark, enumerate(map(" ".join, items))),
    )
    assert set(collect_row_counts(leaks_df, "doc_id", "item_id")) == set(
        enumerate(n for n, _ in copies)
    )


def test_shared_prefix_does_not_explode_candidate_pairs(spark):
    random = Random(8)
    prefix = "which of the following statements is true"

    def make_prefixed_records(count):
        return [
            (n, f"{prefix} {' '.join(sample_zipf_words(random, WORDS, 16))}")
            for n in range(count)
        ]

    items = make_prefixed_records(400)
    clean_docs = make_prefixed_records(2000)
    docs_df = make_documents_df(spark, [*clean_docs, (-1, items[9][1])])
    benchmark_df = make_items_df(spark, items)
    assert find_candidate_pairs(docs_df, benchmark_df, LeakRule()).count() < 5 * (
        len(clean_docs) + len(items)
    )
    assert collect_row_counts(
        find_leaks(docs_df, benchmark_df), "doc_id", "item_id"
    ) == {(-1, 9): 1}


def test_detects_short_items_cjk_text_and_template_only_matches(spark):
    template = " ".join(WORDS[100:112])
    items = [(1, "Zugzwang"), (2, "blue whale"), (3, "世界上最高的山峰是哪一座？")]
    items += [(n, f"{template} {WORDS[n]}") for n in range(10, 20)]
    texts = [
        "He was in zugzwang.",
        "A blue whale!",
        "a blue sky and a whale",
        "问题：世界上最高的山是哪一座呢",
        "今天世界的天气很好",
        template,
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, enumerate(texts)), make_items_df(spark, items)
    )
    expected = {(0, 1), (1, 2), (3, 3), *((5, n) for n in range(10, 20))}
    assert set(collect_row_counts(leaks_df, "doc_id", "item_id")) == expected


def test_long_item_does_not_widen_short_item_passages(spark):
    random = Random(6)
    short_item, filler = (
        " ".join(random.choices(WORDS, k=length)) for length in (20, 1000)
    )
    long_item = " ".join(random.choices(WORDS, k=2000))
    docs_df = make_documents_df(
        spark,
        [(1, f"{short_item} {filler} {short_item}"), (2, f"{filler} {long_item}")],
    )
    leaks_df = find_leaks(
        docs_df, make_items_df(spark, [(1, short_item), (2, long_item)])
    )
    assert sorted(
        collect_row_counts(
            leaks_df, "doc_id", "item_id", "first_word", "end_word"
        ).elements()
    ) == [
        (1, 1, 0, 20),
        (1, 1, 1020, 1040),
        (2, 2, 1000, 3000),
    ]


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a b c d")]), ([(1, "a b c d")], [])]
)
def test_drops_nothing_when_either_input_is_empty(spark, docs, items):
    retained_df = drop_contaminated(
        make_documents_df(spark, docs), make_items_df(spark, items)
    )
    assert collect_retained_documents(retained_df) == Counter(docs)
