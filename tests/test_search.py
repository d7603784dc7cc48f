"""Tests for trigram similarity joins against a brute-force reference, and for search ranking."""

import re
from fractions import Fraction
from itertools import combinations
from math import ceil
from random import Random

import pytest

from groundswell.operators import bitmaps, near_duplicates, signatures, trigrams
from groundswell.operators.near_duplicates import near_duplicate_names
from groundswell.operators.trigrams import best_matches, index_texts
from groundswell.plans.models import Models
from groundswell.plans.requests import prepare_searches
from groundswell.queries import requests
from groundswell.queries.learning import near_duplicate_artist_names
from groundswell.settings import Settings
from tests import plain
from tests.plans import get_executed_plan
from tests.support import (
    artist,
    frame,
    make_request,
    rows,
    run_sql_statement,
    make_table_df,
    make_weekly_snapshots,
    write_tables,
)


@pytest.fixture(scope="module")
def texts():
    """Generate texts from a small alphabet so many pairs score at or near each threshold."""
    rng = Random(5)
    generated = (
        "".join(rng.choices("aab cé𠀀", k=rng.randint(0, 14))) for _ in range(500)
    )
    return sorted(set(generated))


def index(spark, queries, names):
    queries_df = frame(spark, "a string", zip(queries))
    names_df = frame(spark, "b string", zip(names))
    return index_texts(a=queries_df, b=names_df)


@pytest.fixture(scope="module")
def indexed(shuffling_spark, texts):
    return index(shuffling_spark, texts, texts)


def reference_ranking(queries, names, threshold, wanted):
    grams = {text: plain.trigrams(text) for text in (*queries, *names)}
    return [
        (a, rank, b, -score)
        for a in queries
        for rank, (score, b) in enumerate(
            sorted((-float(plain.score(grams[a], grams[b])), b) for b in names)[
                :wanted
            ],
            1,
        )
        if plain.score(grams[a], grams[b]) >= threshold
    ]


def joined(queries, names, threshold, wanted):
    queries = queries.selectExpr("*", f"{wanted} AS wanted")
    matches_df = best_matches(queries, names, float(threshold), ["b"], wanted)
    result_df = matches_df.join(
        queries.selectExpr("text_id AS query_id", "a"), "query_id"
    )
    return rows(result_df, "a", "rank", "b", "score")


@pytest.mark.parametrize(
    "threshold", [Fraction(3, 20), Fraction(3, 10), Fraction(7, 10), Fraction(1)]
)
@pytest.mark.parametrize("wanted", [3, 1000])
def test_trigram_join_matches_brute_force(texts, indexed, threshold, wanted):
    assert joined(*indexed, threshold, wanted) == reference_ranking(
        texts, texts, threshold, wanted
    )


@pytest.mark.parametrize(
    ("threshold", "wanted", "many_pairs"),
    [(Fraction(3, 20), 2, 0), (Fraction(1, 2), 30, trigrams.MANY_PAIRS)],
)
def test_matches_are_independent_of_join_key_length(
    texts, indexed, monkeypatch, threshold, wanted, many_pairs
):
    monkeypatch.setattr(signatures, "MAX_PAIRS", 8)
    monkeypatch.setattr(trigrams, "FEW_PAIRS", 0)
    monkeypatch.setattr(trigrams, "MANY_PAIRS", many_pairs)
    assert joined(*indexed, threshold, wanted) == reference_ranking(
        texts, texts, threshold, wanted
    )


@pytest.mark.parametrize("max_rows", [40, signatures._MAX_ROWS])
def test_extending_join_keys_before_or_after_shuffle_gives_same_matches(
    spark, texts, monkeypatch, max_rows
):
    monkeypatch.setattr(signatures, "MAX_PAIRS", 8)
    monkeypatch.setattr(signatures, "_MAX_ROWS", max_rows)
    monkeypatch.setattr(trigrams, "FEW_PAIRS", 0)
    monkeypatch.setattr(trigrams, "MANY_PAIRS", 0)
    fit_flags = []
    original_lengthened = signatures.Keys.lengthened
    monkeypatch.setattr(
        signatures.Keys,
        "lengthened",
        lambda keys: fit_flags.append(keys.fit_tasks) or original_lengthened(keys),
    )
    actual = joined(*index(spark, texts, texts), Fraction(3, 10), 4)
    assert actual == reference_ranking(texts, texts, Fraction(3, 10), 4)
    assert any(fit_flags) and all(fit_flags) == (max_rows > len(texts))


def test_extended_keys_are_joined_without_extra_shuffle(spark, texts, monkeypatch):
    indexed_dfs = index(spark, texts, texts)
    plans = []
    original_materialize = trigrams.materialize
    monkeypatch.setattr(
        trigrams,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or original_materialize(df),
    )
    joined(*indexed_dfs, Fraction(3, 10), 4)
    assert re.search(r"ShuffledHashJoin \[root#\d+, leaf#\d+\]", plans[-1])
    assert not re.search("Exchange .*leaf", plans[-1])
    assert all(
        spark.conf.get(setting, None) is None for setting in signatures.JOIN_SETTINGS
    )


@pytest.fixture
def joined_pairs(monkeypatch):
    """Record each join's pair count before filtering, with early exit from key counting disabled."""
    counts, original_scored = [], signatures._scored
    monkeypatch.setattr(
        signatures,
        "_scored",
        lambda df: counts.append(df.count()) or original_scored(df),
    )
    monkeypatch.setattr(trigrams, "FEW_PAIRS", 0)
    return counts


@pytest.mark.parametrize("max_rows", [300, signatures._MAX_ROWS])
def test_common_prefix_does_not_cause_cartesian_product(
    spark, joined_pairs, monkeypatch, max_rows
):
    monkeypatch.setattr(signatures, "_MAX_ROWS", max_rows)
    rng = Random(6)

    def make_prefixed_texts(letters, count):
        words = (rng.choices(letters, k=rng.randint(2, 4)) for _ in range(count))
        return {f"dj {''.join(word)}" for word in words}

    # The Cyrillic queries share only the prefix with the names.
    names = sorted(make_prefixed_texts("aeiouklmnrst", 2000))
    queries = sorted(
        make_prefixed_texts("aeiouklmnrst", 300)
        | make_prefixed_texts("абвгдежзик", 300)
    )
    indexed_dfs = index(spark, queries, names)
    assert joined(*indexed_dfs, Fraction(1, 4), 3) == reference_ranking(
        queries, names, Fraction(1, 4), 3
    )
    assert sum(joined_pairs) < len(queries) * len(names) / 10


def test_key_expansion_is_bounded_for_long_similar_texts(spark, joined_pairs):
    names = [f"the quick brown fox jumps over a lazy dog{'!' * n}" for n in range(20)]
    indexed_dfs = index(spark, names, names)
    assert joined(*indexed_dfs, Fraction(3, 10), 25) == reference_ranking(
        names, names, Fraction(3, 10), 25
    )
    assert sum(joined_pairs) < len(names) ** 2 * len(names[0])


def test_queries_resolved_by_likely_matches_skip_key_generation(spark, monkeypatch):
    rng = Random(7)
    names = sorted({"".join(rng.choices("aeiouklmnrst", k=14)) for _ in range(400)})
    # Half a name plus three unrelated letters scores about 0.35, which is a weak match.
    partial_queries = [f"{name[:7]}xyz" for name in names[:40]]
    unrelated_queries = ["kalimzzzzz", "жук"]
    query_counts = []
    original_of_one_trigram = signatures.Keys.of_one_trigram

    def spy_of_one_trigram(queries, *args):
        query_counts.append(queries.count())
        return original_of_one_trigram(queries, *args)

    monkeypatch.setattr(signatures.Keys, "of_one_trigram", spy_of_one_trigram)
    monkeypatch.setattr(trigrams, "MANY_TRIGRAMS", 0)
    queries_df, names_df = index(spark, partial_queries + unrelated_queries, names)
    queries_df = queries_df.selectExpr("*", "2 AS wanted")
    matches_df = trigrams.TextIndex(names_df, ["b"], queries_df).best_matches(
        queries_df, 0.05, 2, enough=0.3
    )
    result_df = matches_df.join(
        queries_df.selectExpr("text_id AS query_id", "a"), "query_id"
    )
    matches = rows(result_df, "a", "rank", "b", "score")
    assert {a for a, rank, _, score in matches if rank == 1 and score >= 0.3} == set(
        partial_queries
    )
    expected = reference_ranking(unrelated_queries, names, Fraction(1, 20), 2)
    assert (
        [match for match in matches if match[0] in unrelated_queries] == expected != []
    )
    assert query_counts == [len(unrelated_queries)]


@pytest.mark.parametrize(
    ("threshold", "wanted", "tile_rows"),
    [
        (Fraction(3, 20), 3, 40),
        (Fraction(3, 10), 1000, bitmaps.TILE_ROWS),
        (Fraction(1), 2, 40),
    ],
)
def test_bitmap_search_matches_brute_force_for_any_tile_size(
    texts, indexed, monkeypatch, threshold, wanted, tile_rows
):
    monkeypatch.setattr(trigrams, "MANY_TEXTS", 0)
    monkeypatch.setattr(bitmaps, "TILE_ROWS", tile_rows)
    monkeypatch.setattr(bitmaps, "MAX_BITMAP_WORDS", 10 * tile_rows)
    assert joined(*indexed, threshold, wanted) == reference_ranking(
        texts, texts, threshold, wanted
    )


def test_large_index_search_avoids_pairwise_join(spark, joined_pairs):
    rng = Random(8)
    words = [
        "".join(rng.choices("aeiklmn", k=rng.randint(2, 7))) for _ in range(20_000)
    ]
    names = sorted({f"dj {word}" for word in words})
    queries = sorted({*names[::400], *words[:20], "dj", "dj жук", "жук", "!!"})
    actual = joined(*index(spark, queries, names), Fraction(3, 20), 7)
    assert actual == reference_ranking(queries, names, Fraction(3, 20), 7)
    assert not joined_pairs


def test_search_ranks_exact_then_prefix_then_fuzzy_matches(
    spark, tmp_path, warehouse_of
):
    names = ["Night Owl", "Owlets of the Long Night", "Owl", "Ôwl", "Owl Badword"]
    folder = write_tables(
        tmp_path,
        artists=[artist(n, name) for n, name in enumerate(names, 1)],
        artist_snapshots=[
            row for n in range(1, 6) for row in make_weekly_snapshots(n, 10 * n)
        ],
    )
    warehouse = warehouse_of(folder)
    searches = [("OWL", None), ("o", None), ("o%l", None), ("owl", "26")]
    requests_df = make_table_df(
        spark,
        "web_requests",
        [
            make_request(n, route="search", q=q, row_limit=limit)
            for n, (q, limit) in enumerate(searches)
        ],
    )
    hits_df = prepare_searches(
        warehouse,
        Models(warehouse, Settings("badword")),
        requests_df,
        normalize_query=True,
    ).hits()
    assert rows(hits_df, "rank", "artist_id") == [(1, 4), (2, 3), (3, 2), (4, 1)]
    assert rows(warehouse.read("invalid_requests"), "request_id", "reason") == [
        (1, "query_too_short"),
        (2, "wildcard_in_query"),
        (3, "bad_limit"),
    ]


@pytest.mark.parametrize("many_trigrams", [0, trigrams.MANY_TRIGRAMS])
def test_hits_and_suggestions_match_brute_force(
    spark, tmp_path, texts, monkeypatch, many_trigrams
):
    monkeypatch.setattr(trigrams, "MANY_TRIGRAMS", many_trigrams)
    queries = {
        text.strip()
        for text in (*texts[::4], *(f"{t} zyxwv qrstu" for t in texts[::4]))
    }
    limits = {q: 1 + n % 25 for n, q in enumerate(sorted(queries)) if len(q) > 1}
    folder = write_tables(
        tmp_path,
        artists=[artist(n, text) for n, text in enumerate(texts, 1)],
        artist_snapshots=[
            row
            for n in range(1, len(texts) + 1)
            for row in make_weekly_snapshots(n, n % 7)
        ],
        web_requests=[
            make_request(n, route="search", q=q, row_limit=str(limits[q]))
            for n, q in enumerate(limits)
        ],
    )
    expected_hits, expected_suggestions = [], []
    for query, limit in limits.items():
        names = enumerate((text.strip().replace("é", "e") for text in texts), 1)
        grams = plain.trigrams(query)
        scored = [
            (plain.score(grams, plain.trigrams(name)), name, n) for n, name in names
        ]
        scored.sort(
            key=lambda s: (
                s[1] != query,
                not s[1].startswith(query),
                -s[0],
                -(s[2] % 7),
            )
        )
        matched_ids = [
            n for score, name, n in scored if 10 * score >= 3 or name.startswith(query)
        ]
        expected_hits += [
            (query, *match) for match in enumerate(matched_ids[:limit], 1)
        ]
        if not matched_ids:
            fallback_matches = list(
                enumerate((n for score, _, n in scored[:5] if 20 * score >= 3), 1)
            )
            expected_suggestions += [
                (query, *match) for match in fallback_matches or [(0, None)]
            ]
    assert len(expected_suggestions) > 50
    columns = ("query", "rank", "artist_id")
    assert rows(requests.search_artists(spark, folder), *columns) == expected_hits
    assert (
        rows(requests.suggest_artists(spark, folder), *columns) == expected_suggestions
    )


def test_near_duplicates_have_no_false_positives_and_high_recall(spark, sample_tables):
    names = rows(
        run_sql_statement("artist_names", sample_tables),
        "artist_id",
        "name_key",
        "name_norm",
    )
    artists = [(artist_id, key, plain.trigrams(norm)) for artist_id, key, norm in names]
    true_pairs = {
        (a, b, float(plain.score(a_grams, b_grams)))
        for (a, a_key, a_grams), (b, b_key, b_grams) in combinations(artists, 2)
        if a_key != b_key
        and 10 * len(a_grams & b_grams) >= 7 * len(a_grams | b_grams) > 0
    }
    actual = rows(near_duplicate_artist_names(spark, sample_tables))
    assert len(set(actual)) == len(actual) and set(actual) <= true_pairs
    assert len(true_pairs) - len(actual) <= ceil(0.05 * len(true_pairs)) < len(actual)


def test_artists_with_same_name_key_match_variants_but_not_each_other(shuffling_spark):
    names = ["Red Owl", "red owl ", "Owl, Réd", "!!!", "???", "Blue Jay"]
    artists_df = make_table_df(
        shuffling_spark, "artists", [artist(*pair) for pair in enumerate(names)]
    )
    assert rows(near_duplicate_names(artists_df)) == [(0, 2, 1.0), (1, 2, 1.0)]


def test_names_sharing_only_one_word_are_pruned_within_buckets(spark, monkeypatch):
    rng = Random(2)
    words = ["".join(rng.choices("bdfgijklmnpquvwxyz", k=7)) for _ in range(300)]
    names = [f"orchestra {word}" for word in words] + [
        f"{word}, orchestra" for word in words[:9]
    ]
    candidate_dfs = []
    original_candidates = near_duplicates._candidates

    def spy_candidates(distinct_names):
        candidate_dfs.append(original_candidates(distinct_names))
        return candidate_dfs[-1]

    monkeypatch.setattr(near_duplicates, "_candidates", spy_candidates)
    artists_df = make_table_df(
        spark, "artists", [artist(*pair) for pair in enumerate(names)]
    )
    assert rows(near_duplicate_names(artists_df)) == [
        (n, n + 300, 1.0) for n in range(9)
    ]
    assert candidate_dfs[0].count() < len(names)


def test_bucket_split_into_multiple_lists_returns_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NAMES_PER_LIST", 3)
    artists_df = make_table_df(
        spark, "artists", [artist(n, "Red Owl" + "!" * n) for n in range(10)]
    )
    assert rows(near_duplicate_names(artists_df)) == [
        (*p, 1.0) for p in combinations(range(10), 2)
    ]
