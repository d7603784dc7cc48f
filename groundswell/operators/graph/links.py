"""Helpers for building the undirected graph and labelling the groups that the algorithms find."""

from pyspark.sql import DataFrame

from groundswell.frames import aggregate
from groundswell.operators.similarity import symmetrize_edges
from groundswell.operators.skew import lookup_join


def similarity_links(similarities: DataFrame) -> DataFrame:
    """Return a (`node`, `neighbour`) row in each direction for every pair of adjacent artists."""
    return symmetrize_edges(similarities).selectExpr(
        "artist_id AS node", "similar_artist_id AS neighbour"
    )


def relabel_links(links: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace both endpoints of each link with their `label` in `groups`."""
    labelled = links
    for endpoint, opposite in (("node", "neighbour"), ("neighbour", "node")):
        labels = groups.selectExpr(f"node AS {endpoint}", f"label AS {endpoint}_label")
        labelled = lookup_join(
            labelled, labels, [endpoint], spread_by=[opposite], keys_like=links
        )
    other_cols = (name for name in links.columns if name not in ("node", "neighbour"))
    return labelled.selectExpr(
        "node_label AS node", "neighbour_label AS neighbour", *other_cols
    )


def resolve_final_labels(levels: list[DataFrame]) -> DataFrame:
    """Map each first-level `node` to its final `label`. Each level's labels are the next's nodes.

    Iterates backwards from the last level, which is the smallest, so each level is joined once.
    """
    groups = levels[-1].select("node", "label")
    for level in reversed(levels[:-1]):
        mapping = groups.selectExpr("node AS label", "label AS last_label")
        groups = lookup_join(
            level, mapping, ["label"], spread_by=["node"], how="left"
        ).selectExpr("node", "coalesce(last_label, label) AS label")
    return groups


def assign_group_ids(artists: DataFrame, groups: DataFrame, prefix: str) -> DataFrame:
    """Assign each artist its group's smallest id and size, as `<prefix>_id` and `<prefix>_size`.

    An artist missing from `groups` forms a singleton group.
    """
    group_stats = aggregate(groups, ["label"], smallest="min(node)", members="count(*)")
    memberships = lookup_join(groups, group_stats, ["label"], spread_by=["node"])
    return (
        artists.selectExpr("id AS node")
        .join(memberships, "node", "left")
        .selectExpr(
            "node AS artist_id",
            f"coalesce(smallest, node) AS {prefix}_id",
            f"coalesce(members, 1) AS {prefix}_size",
        )
    )
