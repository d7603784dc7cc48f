"""Test graph algorithms against Python reference implementations.

The fixture graph has a hub, disconnected components, a chain and invalid edges.
"""

import logging
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations
from random import Random

import numpy as np
import pytest

from groundswell.operators.graph import communities
from groundswell.operators.graph.communities import find_first_level_communities
from groundswell.operators.graph.components import connected_components
from groundswell.operators.graph.spreading import MIN_NODES_TO_PRUNE
from groundswell.operators.learning.link_prediction import predict_similar_artists
from groundswell.plans.learning import publish_communities
from groundswell.queries import graph
from tests import plain
from tests.plans import get_executed_plan
from tests.support import (
    RUN_DATE,
    make_arrow_table,
    artist,
    make_chart_response,
    make_edge,
    frame,
    read_records,
    rows,
    run_sql_statement,
    make_table_df,
    make_weekly_snapshots,
    write_tables,
)

IDS = range(1, 121)
LARGE_ARTIST_IDS = (7, 9, 30, 101)
PRIMARY_GENRES = {3: "b", 8: "B", 12: "a", 20: "b", 21: "a", 102: "b", 104: "B"}


@pytest.fixture(scope="module")
def edges():
    rng = Random(11)
    scores = [0.1, 0.5, 1.0, 1.0, 0.0, -1.0, float("nan"), float("inf")]
    pairs = [
        *((source, 1) for source in range(2, 40)),
        *((rng.randint(1, 80), rng.randint(1, 80)) for _ in range(90)),
        *pairwise([5, *range(90, 97)]),
        *(
            (102, 103),
            (103, 102),
            (104, 103),
            (105, 106),
            (105, 106),
            (107, 107),
            (108, None),
        ),
    ]
    return [
        make_edge(*pair, rng.choice(scores), f"spelling {n}")
        for n, pair in enumerate(pairs)
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory, edges, watched_plans):
    return write_tables(
        tmp_path_factory.mktemp("graph"),
        artists=map(artist, IDS),
        artist_similarities=edges,
        artist_snapshots=[
            row
            for n in LARGE_ARTIST_IDS
            for row in make_weekly_snapshots(n, 250_000, 1)
        ]
        + make_weekly_snapshots(2, 5, 10**6),
        genres=[{"genre": genre, "fetched_at": RUN_DATE} for genre in "abB"],
        genre_artists=[
            {"genre_id": "abB".index(genre) + 1, "artist_id": n, "rank_in_genre": 1}
            for n, genre in PRIMARY_GENRES.items()
        ],
    )


def test_connected_components(shuffling_spark, folder, edges):
    members = plain.components(IDS, plain.build_adjacency(edges))
    expected = [(n, min(members[n]), len(members[n])) for n in IDS]
    assert rows(graph.similarity_components(shuffling_spark, folder)) == expected


def test_long_chain_is_one_component(spark):
    chain_df = frame(spark, "node bigint, neighbour bigint", pairwise(range(400)))
    assert rows(connected_components(chain_df).groupBy("label").count(), "count") == [
        (400,)
    ]


def test_hops_to_nearest_large_artist(spark, folder, edges):
    visited = plain.propagate_labels(
        {n: n for n in LARGE_ARTIST_IDS}, plain.build_adjacency(edges), min
    )
    expected = [
        (n, visited[n][1], visited[n][0]) if n in visited else (n, None, None)
        for n in IDS
    ]
    assert rows(graph.hops_to_large_artist(spark, folder)) == expected


def most_voted(votes):
    return min(votes, key=lambda genre: (-votes[genre], genre))


def test_genres_propagate_by_majority_vote(shuffling_spark, folder, edges):
    visited = plain.propagate_labels(
        PRIMARY_GENRES, plain.build_adjacency(edges), most_voted
    )
    expected = [(n, *visited.get(n, (None, None, None))) for n in IDS]
    assert rows(graph.spread_genres(shuffling_spark, folder)) == expected


def test_genre_propagation_with_edge_pruning_matches_reference(spark, sample_tables):
    seeds = dict(
        rows(
            run_sql_statement("artist_genres", sample_tables),
            "artist_id",
            "primary_genre",
        )
    )
    adjacency = plain.build_adjacency(
        read_records(sample_tables, "artist_similarities")
    )
    assert len(adjacency) > 1.2 * MIN_NODES_TO_PRUNE
    expected = sorted(
        (n, *state)
        for n, state in plain.propagate_labels(seeds, adjacency, most_voted).items()
    )
    assert (
        rows(graph.spread_genres(spark, sample_tables).dropna(subset="genre"))
        == expected
    )


def test_pagerank_is_within_one_percent_of_exact_solution(
    shuffling_spark, folder, edges
):
    weights = np.zeros((len(IDS), len(IDS)))
    for edge in edges:
        source = edge["artist_id"]
        target = edge["similar_artist_id"]
        score = edge["similarity_score"]
        if target not in (None, source) and 0 < score < float("inf"):
            weights[source - 1, target - 1] = max(
                weights[source - 1, target - 1], score
            )
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
    exact = np.linalg.solve(
        np.eye(len(IDS)) - 0.85 * transition_matrix, np.full(len(IDS), 0.15)
    )
    actual = rows(
        graph.similarity_pagerank(shuffling_spark, folder), "artist_id", "centrality"
    )
    assert dict(actual) == pytest.approx(dict(zip(IDS, exact, strict=True)), rel=0.01)


def test_names_cluster_transitively_by_mbid_and_normalized_name(
    shuffling_spark, tmp_path
):
    folder = write_tables(
        tmp_path,
        artists=[
            artist(1, "Bjørn", "m1"),
            artist(2, "bjørn "),
            artist(3, "Solo", ""),
            artist(4, " "),
        ],
        artist_similarities=[
            {**make_edge(1, None, name="BJORN"), "similar_mbid": "m2"}
        ],
        api_responses=[
            make_chart_response(
                1, 1, {"name": "Alias", "mbid": "m2"}, {"name": "Duo", "mbid": ""}
            )
        ],
    )
    assert rows(graph.artist_identity_clusters(shuffling_spark, folder)) == [
        ("alias", "alias", 3, 2, 2),
        ("bjorn", "alias", 3, 2, 2),
        ("bjørn", "alias", 3, 2, 2),
        ("duo", "duo", 1, 0, 0),
        ("solo", "solo", 1, 0, 1),
    ]


def test_identity_clusters_match_reference_on_sample_data(spark, sample_tables):
    artists = [
        (row["name"], row["mbid"]) for row in read_records(sample_tables, "artists")
    ]
    edges = read_records(sample_tables, "artist_similarities")
    mentions = [
        *artists,
        *((row["similar_name"], row["similar_mbid"]) for row in edges),
    ]
    mentions += rows(run_sql_statement("list_entries", sample_tables), "name", "mbid")
    keys = sorted({plain.name_key(name) for name, _ in mentions} - {""})
    artists_table = make_arrow_table("artists", [{"name": key} for key in keys])
    normalized = run_sql_statement("artist_names", sample_tables, artists=artists_table)
    identity_edges = [
        (key, ("norm", norm)) for key, norm in rows(normalized, "name_key", "name_norm")
    ]
    identity_edges += [
        (plain.name_key(name), ("mbid", mbid)) for name, mbid in mentions if mbid
    ]
    adjacency = defaultdict(set)
    for key, match_key in identity_edges:
        if key:
            adjacency[key].add(match_key)
            adjacency[match_key].add(key)
    artist_counts = Counter(plain.name_key(name) for name, _ in artists)

    expected = []
    for key, cluster in plain.components(keys, adjacency).items():
        if isinstance(key, str):
            names = {node for node in cluster if isinstance(node, str)}
            mbid_count = sum(kind == "mbid" for kind, _ in cluster - names)
            expected.append(
                (
                    key,
                    min(names),
                    len(names),
                    mbid_count,
                    sum(artist_counts[n] for n in names),
                )
            )
    assert rows(graph.artist_identity_clusters(spark, sample_tables)) == sorted(
        expected
    )


def test_two_cliques_with_a_bridge_are_two_communities(shuffling_spark, tmp_path):
    pairs = [
        *combinations(range(1, 6), 2),
        *combinations(range(6, 11), 2),
        (5, 6),
        (11, 12),
    ]
    edges = [make_edge(*pair) for pair in pairs]
    folder = write_tables(
        tmp_path, artists=map(artist, range(1, 14)), artist_similarities=edges
    )
    result_df = graph.similarity_communities(shuffling_spark, folder)
    assert Counter(rows(result_df.drop("artist_id"))) == {
        (1, 5): 5,
        (6, 5): 5,
        (11, 2): 2,
        (13, 1): 1,
    }


def test_local_moves_continue_until_modularity_converges(spark, caplog):
    rng = Random(3)
    pairs = {(a, a // 100 * 100 + rng.randrange(100)) for a in list(range(300)) * 5}
    edges = {edge for a, b in pairs if a != b for edge in ((a, b), (b, a))}
    with caplog.at_level(logging.INFO, "groundswell"):
        labels = dict(
            rows(
                find_first_level_communities(
                    frame(spark, "node bigint, neighbour bigint", edges)
                )
            )
        )
    sweep_count, unconverged_count = caplog.records[-1].args
    assert sweep_count > 8 and unconverged_count == 0

    volumes = Counter(labels[node] for node, _ in edges)
    for node, label in labels.items():
        edge_counts = Counter(labels[b] for a, b in edges if a == node)
        degree_fraction = edge_counts.total() / len(edges)
        current_gain = (
            edge_counts[label]
            - (volumes[label] - edge_counts.total()) * degree_fraction
        )
        assert all(
            edge_counts[other] - volumes[other] * degree_fraction <= current_gain + 1e-8
            for other in edge_counts
        )


def test_later_sweeps_skip_converged_communities(spark, monkeypatch):
    rng = Random(4)
    pairs = {(a, a + 1) for a in range(100, 900, 2)}
    pairs |= {(a, a // 20 * 20 + rng.randrange(20)) for a in list(range(40)) * 9}
    edges = {edge for a, b in pairs | {(0, 39)} if a != b for edge in ((a, b), (b, a))}
    nodes_per_sweep = []
    original_store = communities.store

    def store_spy(df, **metrics):
        stored = original_store(df, **metrics)
        nodes_per_sweep.extend([stored.frame.count()] if "restless" in metrics else [])
        return stored

    monkeypatch.setattr(communities, "store", store_spy)
    for name in ("FEW_NODES", "LINKS_PER_LIST", "LINKS_PER_PIECE"):
        monkeypatch.setattr(communities, name, 8)
    result = communities.find_communities(
        frame(spark, "node bigint, neighbour bigint", edges)
    )
    members = defaultdict(list)
    for node, label in rows(result.groups):
        members[label].append(node)
    isolated_pairs = ([a, a + 1] for a in range(100, 900, 2))
    assert list(members.values()) == [
        list(range(20)),
        list(range(20, 40)),
        *isolated_pairs,
    ]
    assert nodes_per_sweep[0] == 840 and nodes_per_sweep.count(840) <= 3


def test_sweeps_keep_edge_partition_size_bounded(shuffling_spark, monkeypatch):
    cliques = [range(start, start + 5) for start in range(0, 100, 5)]
    edges = [edge for clique in cliques for edge in permutations(clique, 2)]
    plans, original_store = [], communities.store

    def store_spy(df, **metrics):
        stored = original_store(df, **metrics)
        plans.extend([get_executed_plan(df)] if "restless" in metrics else [])
        return stored

    monkeypatch.setattr(communities, "store", store_spy)
    monkeypatch.setattr(communities, "LINKS_PER_TASK", 40, raising=False)
    edges_df = frame(shuffling_spark, "node bigint, neighbour bigint", edges)
    labels = dict(rows(find_first_level_communities(edges_df)))
    assert sorted(Counter(labels.values()).values()) == [5] * 20
    assert all(labels[a] == labels[b] for a, b in edges)
    assert re.search(r"Exchange hashpartitioning\(node#\w+, 13\)", plans[-1])
    assert re.search(
        r"ShuffledHashJoin \[neighbour.*\n(.*Filter.*\n)?.*InMemoryTable", plans[-1]
    )


def test_link_prediction_includes_communities_pruned_from_later_sweeps(
    spark, monkeypatch
):
    narrow_calls = []
    original_narrow = communities._LocalMoveState.narrow

    def narrow_spy(self, state):
        narrow_calls.append(state)
        return original_narrow(self, state)

    monkeypatch.setattr(communities._LocalMoveState, "narrow", narrow_spy)
    monkeypatch.setattr(communities, "FEW_NODES", 8)
    isolated_pairs = [(a, a + 1) for a in range(100, 300, 2)]
    edges = [
        make_edge(*pair) for pair in [*isolated_pairs, *combinations(range(12), 2)]
    ]
    predictions_df = predict_similar_artists(
        frame(spark, "artist_id bigint", [(0,), *((a,) for a, _ in isolated_pairs)]),
        make_table_df(spark, "artists", map(artist, range(300))),
        make_table_df(spark, "artist_similarities", edges),
        limit=1,
    )
    assert narrow_calls and rows(predictions_df, "artist_id", "similar_artist_id") == [
        (0, 11),
        *isolated_pairs,
    ]


def test_reported_modularity_matches_reference_on_sample_data(
    sample_tables, warehouse_of
):
    warehouse = warehouse_of(sample_tables)
    labels = dict(rows(publish_communities(warehouse), "artist_id", "community_id"))
    adjacency = plain.build_adjacency(
        read_records(sample_tables, "artist_similarities")
    )
    label_pairs = [
        (labels[a], labels[b])
        for a, neighbours in adjacency.items()
        for b in neighbours
    ]
    internal_fraction = sum(a == b for a, b in label_pairs) / len(label_pairs)
    expected_fraction = sum(
        (n / len(label_pairs)) ** 2 for n in Counter(a for a, _ in label_pairs).values()
    )

    assert internal_fraction - expected_fraction >= 0.7
    assert rows(warehouse.read("communities_quality")) == [
        (pytest.approx(internal_fraction - expected_fraction),)
    ]
    component_by_node = plain.components(labels, adjacency)
    assert all(
        community_id in component_by_node[node] for node, community_id in labels.items()
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (graph.similarity_components, (5, 5, 1)),
        (graph.similarity_communities, (5, 5, 1)),
        (graph.similarity_pagerank, (5, 1.0, None, None)),
        (graph.hops_to_large_artist, (5, None, None)),
        (graph.spread_genres, (5, None, None, None)),
    ],
)
def test_graph_without_edges(spark, tmp_path, query, expected):
    assert rows(query(spark, write_tables(tmp_path, artists=[artist(5)]))) == [expected]
