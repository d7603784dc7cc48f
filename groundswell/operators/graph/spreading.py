"""Breadth-first label propagation from seed artists."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.frames import aggregate
from groundswell.functions.bands import FIRST_LARGE_BAND
from groundswell.operators.graph.links import similarity_links
from groundswell.operators.keyed import first_per_key
from groundswell.operators.skew import SkewedRows, lookup_join
from groundswell.session import run_concurrently
from groundswell.sources.scratch import Stored, union_materialized, store

# With fewer remaining nodes than this, rewriting the edges costs more than rescanning them.
MIN_NODES_TO_PRUNE = 1000


class _OpenLinks:
    """Materialized edges that may still lead to an unlabelled node."""

    def __init__(self, links: DataFrame) -> None:
        self.stored = store(links, nodes="approx_count_distinct(neighbour)")
        self._by_node = SkewedRows(self.stored.frame, ["node"], spread_by=["neighbour"])

    def offers_from(self, frontier_df: DataFrame) -> DataFrame:
        """Return a candidate `label` for the target `node` of each edge from the frontier."""
        messages_df = self._by_node.join(frontier_df.select("node", "label"))
        return messages_df.selectExpr("neighbour AS node", "label")

    def is_worth_shrinking(self, frontiers: list[Stored]) -> bool:
        """Return whether enough target nodes remain to prune and at least half are visited."""
        visited_count = sum(frontier.figures["nodes"] for frontier in frontiers)
        return MIN_NODES_TO_PRUNE <= self.stored.figures["nodes"] <= 2 * visited_count

    def shrink(self, frontiers: list[Stored]) -> "_OpenLinks":
        """Return a copy without the edges into `frontiers`, and discard the current edges."""
        visited_df = union_materialized(frontiers).selectExpr("node AS neighbour")
        pruned_links = _OpenLinks(
            lookup_join(
                self.stored.frame, visited_df, ["neighbour"], ["node"], "left_anti"
            )
        )
        self.stored.discard()
        return pruned_links


def propagate_labels(
    links: DataFrame,
    seeds_df: DataFrame,
    reduce_labels: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Propagate each seed `node`'s `label`, one hop per `step`, until no new node is reached.

    `reduce_labels` reduces the current frontier's candidate labels to one row per node, with the
    columns of `seeds_df`. Each step joins and writes only the frontier, and edges are pruned as
    nodes are visited, so a long tail of iterations stays cheap.
    """
    open_links, frontier = run_concurrently(
        links.sparkSession,
        [lambda: _OpenLinks(links), lambda: _store_frontier(seeds_df, 0)],
    )
    frontiers, unpruned = [frontier], [frontier]
    while frontier.figures["nodes"]:
        if open_links.is_worth_shrinking(unpruned):
            open_links = open_links.shrink(unpruned)
            unpruned = []
        reached_df = reduce_labels(open_links.offers_from(frontier.frame))
        if unpruned:
            # A frontier's neighbours can only be in the previous, current or next frontier.
            recently_visited_df = union_materialized(unpruned[-2:])
            reached_df = reached_df.join(recently_visited_df, "node", "left_anti")
        frontier = _store_frontier(reached_df, len(frontiers))
        frontiers.append(frontier)
        unpruned.append(frontier)
    open_links.stored.discard()
    return union_materialized(frontiers)


def _store_frontier(nodes_df: DataFrame, step: int) -> Stored:
    return store(nodes_df.withColumn("step", F.lit(step)), nodes="count(*)")


def hops_to_large_artist(
    artists_df: DataFrame, similarities_df: DataFrame, bands_df: DataFrame
) -> DataFrame:
    """Return each artist's nearest large artist and hop count, breaking ties by smallest id."""
    large_artists_df = bands_df.where(f"size_band_sort >= {FIRST_LARGE_BAND}")
    reached_df = propagate_labels(
        similarity_links(similarities_df),
        large_artists_df.selectExpr("artist_id AS node", "artist_id AS label"),
        lambda candidates_df: aggregate(candidates_df, ["node"], label="min(label)"),
    ).selectExpr("node AS artist_id", "step AS hops", "label AS nearest_large_id")
    return artists_df.selectExpr("id AS artist_id").join(
        reached_df, "artist_id", "left"
    )


def propagate_genres(
    artists_df: DataFrame, similarities_df: DataFrame, artist_genres_df: DataFrame
) -> DataFrame:
    """Assign each untagged artist the most common genre among its earliest-labelled neighbours."""

    def select_most_common_label(candidates_df: DataFrame) -> DataFrame:
        votes_df = aggregate(
            candidates_df, ["node", "label"], votes="count(*)", order="-count(*)"
        )
        return first_per_key(votes_df, ["node"], ["order", "label"]).drop("order")

    seeds_df = artist_genres_df.selectExpr(
        "artist_id AS node", "primary_genre AS label", "bigint(NULL) AS votes"
    )
    reached_df = propagate_labels(
        similarity_links(similarities_df), seeds_df, select_most_common_label
    ).selectExpr(
        "node AS artist_id", "label AS genre", "step AS assigned_round", "votes"
    )
    return artists_df.selectExpr("id AS artist_id").join(
        reached_df, "artist_id", "left"
    )
