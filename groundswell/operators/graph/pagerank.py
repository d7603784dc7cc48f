"""Weighted PageRank of the directed similarity graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.frames import aggregate
from groundswell.operators.skew import SkewedRows, lookup_join
from groundswell.sources.scratch import materialize, store

DAMPING = 0.85

# Number of iterations chained into one Spark job, so that they share a single edge shuffle.
STEPS_PER_JOB = 5


def pagerank(
    artists: DataFrame, similarities: DataFrame, tolerance: float = 0.009
) -> DataFrame:
    """Compute each artist's `centrality`, scaled to a mean of 1 and accurate to `tolerance`.

    Every artist starts with a residual (`moving`) of 1. Each iteration adds the residual to the
    accumulated rank (`kept`) and propagates a damped copy along the outgoing edges. The maximum
    residual bounds the relative error of every score, which gives the convergence criterion.
    Dangling nodes would distribute their rank uniformly; that only scales the result, so the final
    normalization accounts for it.
    """
    initial_ranks = artists.selectExpr("id AS node", "0D AS kept", "1D AS moving")
    metrics = {"peak": "max(moving)", "mean": "avg(kept + moving)"}
    state = store(initial_ranks, **metrics)
    # Self-loops carry the accumulated rank forward, so each iteration reads the state only once.
    self_loops = artists.selectExpr("id AS node", "id AS target", "0D AS share")
    edges = store(_normalize_edge_weights(similarities).unionByName(self_loops))
    out_edges = SkewedRows(edges.frame, ["node"], spread_by=["target"])

    while (state.figures["peak"] or 0) > tolerance / (1 + tolerance):
        ranks = state.frame
        for _ in range(STEPS_PER_JOB):
            ranks = aggregate(
                out_edges.join(ranks),
                ["target"],
                kept="sum(if(node = target, kept + moving, 0))",
                moving=f"{DAMPING}D * sum(share * moving)",
            ).withColumnRenamed("target", "node")
        next_state = store(ranks, **metrics)
        state.discard()
        state = next_state
    edges.discard()
    centrality = F.expr("kept + moving") / (state.figures["mean"] or 1.0)
    return state.frame.select(
        F.expr("node AS artist_id"), centrality.alias("centrality")
    )


def _normalize_edge_weights(similarities: DataFrame) -> DataFrame:
    """Compute each valid edge's `share` of its source node's total outgoing weight."""
    valid_edges = similarities.where(
        "artist_id <> similar_artist_id"
        " AND similarity_score > 0 AND similarity_score < double('inf')"
    ).selectExpr("artist_id AS node", "similar_artist_id AS target", "similarity_score")
    weights = materialize(
        aggregate(valid_edges, ["node", "target"], weight="max(similarity_score)")
    )
    totals = aggregate(weights, ["node"], total="sum(weight)")
    return lookup_join(weights, totals, ["node"], spread_by=["target"]).selectExpr(
        "node", "target", "weight / total AS share"
    )
