"""Connected components for artist similarity and for entity resolution of artist names."""

from pyspark.sql import DataFrame

from groundswell.frames import aggregate
from groundswell.operators.graph.links import (
    resolve_final_labels,
    assign_group_ids,
    relabel_links,
)
from groundswell.operators.profiles import normalize_names
from groundswell.operators.skew import lookup_join
from groundswell.sources.scratch import Stored, materialize, store


def connected_components(links: DataFrame) -> DataFrame:
    """Assign each linked `node` a `label` that identifies its connected component.

    Uses randomised contraction (Bögeholz et al. 2020): each node is mapped to the lowest-hashing
    node among itself and its neighbours, and the resulting self-loops are dropped. The graph
    shrinks by a constant fraction per iteration, so even a long chain takes O(log n) iterations.
    """
    remaining = _store_distinct_pairs(links)
    levels = []
    while not levels or remaining.figures["pairs"]:
        symmetric_links = remaining.frame.selectExpr(
            "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
        )
        seed = len(levels)
        lowest = f"min_by(neighbour, xxhash64({seed}, neighbour))"
        label = (
            f"if(xxhash64({seed}, node) < xxhash64({seed}, {lowest}), node, {lowest})"
        )
        levels.append(materialize(aggregate(symmetric_links, ["node"], label=label)))
        contracted = _store_distinct_pairs(relabel_links(remaining.frame, levels[-1]))
        remaining.discard()
        remaining = contracted
    return materialize(resolve_final_labels(levels))


def _store_distinct_pairs(links: DataFrame) -> Stored:
    pairs = links.where("node <> neighbour").selectExpr(
        "least(node, neighbour) AS node", "greatest(node, neighbour) AS neighbour"
    )
    return store(pairs.distinct(), pairs="count(*)")


def similarity_components(artists: DataFrame, similarities: DataFrame) -> DataFrame:
    """Assign each artist its similarity graph component, identified by the smallest artist id."""
    links = similarities.selectExpr(
        "artist_id AS node", "similar_artist_id AS neighbour"
    )
    return assign_group_ids(artists, connected_components(links), "component")


def identity_clusters(artists: DataFrame, other_names: DataFrame) -> DataFrame:
    """Cluster name keys that are transitively linked by shared mbids or accent variants.

    `other_names` holds additional (`name`, `mbid`) records.
    """
    records = artists.selectExpr("name", "mbid", "1 AS stored").unionByName(
        other_names.selectExpr("name", "mbid", "0 AS stored")
    )
    normalized = normalize_names(records, "name").where("name_key <> ''")
    names = materialize(
        aggregate(
            normalized.selectExpr(
                "name_key", "name_norm", "nullif(mbid, '') AS mbid", "stored"
            ),
            ["name_key", "name_norm", "mbid"],
            stored="sum(stored)",
        )
    )
    match_keys = names.selectExpr(
        "name_key AS node", "posexplode(array(mbid, name_norm)) AS (kind, tie)"
    ).where("tie IS NOT NULL")
    # Link each name to the smallest name with the same match key to avoid generating all pairs.
    anchors = aggregate(
        match_keys, ["kind", "tie"], neighbour="min(node)", last="max(node)"
    )
    links = lookup_join(
        match_keys, anchors.where("neighbour < last"), ["kind", "tie"], ["node"]
    )
    labels = connected_components(links).withColumnRenamed("node", "name_key")

    labelled = lookup_join(names, labels, ["name_key"], ["mbid"], "left").selectExpr(
        "name_key", "mbid", "stored", "coalesce(label, name_key) AS label"
    )
    labelled = materialize(labelled)
    clusters = aggregate(
        labelled,
        ["label"],
        cluster_key="min(name_key)",
        cluster_names="count(DISTINCT name_key)",
        cluster_mbids="count(DISTINCT mbid)",
        cluster_artists="sum(stored)",
    )
    members = labelled.select("name_key", "label").distinct()
    joined = lookup_join(
        members, materialize(clusters), ["label"], ["name_key"], keys_like=labelled
    )
    return joined.drop("label")
