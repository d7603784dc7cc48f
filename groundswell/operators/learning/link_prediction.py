"""Link prediction for artists whose similarity lists have not been fetched yet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.frames import aggregate, count_occurrences
from groundswell.operators.graph.communities import find_first_level_communities
from groundswell.operators.graph.links import similarity_links
from groundswell.operators.ranking import top_per_group
from groundswell.operators.skew import lookup_join
from groundswell.sources.scratch import materialize, materialize_all, store


def predict_similar_artists(
    wanted: DataFrame, artists_df: DataFrame, similarities_df: DataFrame, limit: int
) -> DataFrame:
    """Predict the top `limit` similar artists for each artist_id in `wanted`.

    Incoming edges already place most of these artists in a community (`scene`), whose members
    tend to list the same artists. A candidate's score is the number of community members that
    list it, plus a fractional global popularity term that breaks ties and provides a fallback for
    artists with no edges. Rankings are computed once per community and are the exact top-k by
    that score over all artists.
    """
    edges_df = materialize(
        similarities_df.where("artist_id <> similar_artist_id")
        .select("artist_id", "similar_artist_id")
        .distinct()
    )
    communities_df = find_first_level_communities(
        similarity_links(similarities_df)
    ).selectExpr("node AS artist_id", "string(label) AS scene")
    artist_ids_df = artists_df.select("id")
    edge_targets_df = edges_df.select("similar_artist_id")
    in_degrees_df = count_occurrences(
        "similar_artist_id", stored=artist_ids_df, fans=edge_targets_df
    )
    stored_degrees = store(in_degrees_df, most="coalesce(max(fans), 0)")
    popularity_df = stored_degrees.frame.selectExpr(
        "similar_artist_id", f"fans / {stored_degrees.figures['most'] + 1} AS score"
    )
    assignments_df, community_counts_df = materialize_all(
        wanted.select("artist_id")
        .join(communities_df, "artist_id", "left")
        .fillna("none", "scene"),
        aggregate(
            lookup_join(
                edges_df, communities_df, ["artist_id"], spread_by=["similar_artist_id"]
            ),
            ["scene", "similar_artist_id"],
            listings="count(*)",
        ),
    )
    community_scores_df = lookup_join(
        community_counts_df, popularity_df, ["similar_artist_id"], ["scene"]
    ).selectExpr("scene", "similar_artist_id", "listings + score AS score")
    # Keep one extra candidate because self-matches are filtered out later.
    most_popular_df = popularity_df.orderBy(F.desc("score"), "similar_artist_id").limit(
        limit + 1
    )
    most_popular_col = most_popular_df.selectExpr("collect_list(struct(*))").scalar()
    fallback_df = (
        assignments_df.select("scene").distinct().withColumn("list", most_popular_col)
    )
    candidates_df = aggregate(
        community_scores_df.unionByName(
            fallback_df.selectExpr("scene", "inline(list)")
        ),
        ["scene", "similar_artist_id"],
        score="max(score)",
    )
    order_by = "score DESC, similar_artist_id"
    community_top_df = materialize(
        top_per_group(candidates_df, ["scene"], order_by, limit + 1).drop("rank")
    )
    predictions_df = lookup_join(
        assignments_df, community_top_df, ["scene"], spread_by=["artist_id"]
    )
    return top_per_group(
        predictions_df.where("artist_id <> similar_artist_id"),
        ["artist_id"],
        order_by,
        limit,
    ).select("artist_id", "rank", "similar_artist_id", "score")
