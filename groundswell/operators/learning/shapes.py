"""K-means clustering of artists by growth curve shape, independent of listener count."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.frames import aggregate, literal_frame
from groundswell.operators.learning import UNBOUNDED_MAX_ITER
from groundswell.session import run_concurrently
from groundswell.sources.scratch import store

_DISTANCE_SQL = """sqrt(aggregate(zip_with(curve, centre, (a, b) -> (a - b) * (a - b)),
                              0D, (total, square) -> total + square))"""

_CENTROID_SCHEMA = "group int, cluster int, artists bigint, centre array<double>"

# Distances to a centroid up to this value are floating-point error from averaging.
_DISTANCE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class CurveClusters:
    """Each artist's `cluster` and `distance`, and each cluster's centroid (`centre`) and size."""

    members: DataFrame
    centres: DataFrame


def growth_curves(snapshots: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return the min-max scaled weekly `curve` of each artist with net growth and no gaps."""
    weekly_df = snapshots.where(
        f"snapshot_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
        f" AND datediff(snapshot_date, DATE '{start_date}') % 7 = 0"
    )
    counts_sql = "sort_array(collect_list(struct(snapshot_date, listeners))).listeners"
    return (
        aggregate(
            weekly_df,
            ["artist_id"],
            counts=counts_sql,
            low="min(listeners)",
            high="max(listeners)",
        )
        .where(f"size(counts) = {(end_date - start_date).days // 7 + 1}")
        .where("element_at(counts, -1) > counts[0]")
        .selectExpr(
            "artist_id", "transform(counts, n -> (n - low) / (high - low)) AS curve"
        )
    )


def cluster_curves(
    curves_df: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> CurveClusters:
    """Cluster `growth_curves` with k-means, numbering clusters from latest to earliest growth.

    Each fit runs to convergence, which may be a poor local optimum, so the model with the lowest
    training cost out of `num_runs` is kept.
    """
    stored_curves = store(curves_df, artists="count(*)")
    clustered_df = stored_curves.frame.withColumn("features", array_to_vector("curve"))
    if stored_curves.figures["artists"]:
        make_kmeans = partial(
            KMeans,
            k=num_clusters,
            maxIter=UNBOUNDED_MAX_ITER,
            tol=1e-3,
            predictionCol="group",
        )
        fit_tasks = (
            partial(make_kmeans(seed=seed).fit, clustered_df)
            for seed in range(num_runs)
        )
        models = run_concurrently(curves_df.sparkSession, fit_tasks)
        clustered_df = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(clustered_df)
    else:
        clustered_df = clustered_df.withColumn("group", F.lit(0))

    while True:
        centroids = _compute_centroids(clustered_df)
        centroids_df = literal_frame(
            curves_df.sparkSession, centroids, _CENTROID_SCHEMA
        )
        # Safe to broadcast: there is only one row per cluster.
        members_df = clustered_df.join(F.broadcast(centroids_df), "group")
        members_df = members_df.selectExpr(
            "artist_id", "cluster", f"{_DISTANCE_SQL} AS distance", "curve"
        )
        empty_clusters = set(range(num_clusters)) - {
            centroid["group"] for centroid in centroids
        }
        farthest_curve = _find_farthest_curve(members_df) if empty_clusters else None
        if farthest_curve is None:
            return CurveClusters(members_df.drop("curve"), centroids_df.drop("group"))
        # K-means can leave a cluster empty; reseed it with the curve farthest from its centroid.
        is_farthest = F.col("curve") == F.lit(farthest_curve)
        reassigned_group = F.when(is_farthest, min(empty_clusters)).otherwise(
            F.col("group")
        )
        clustered_df = clustered_df.withColumn("group", reassigned_group)


def _compute_centroids(clustered_df: DataFrame) -> list[dict]:
    """Return each cluster's size and centroid, numbered by ascending area under the curve."""
    mean_curve = vector_to_array(Summarizer.mean(F.col("features")))
    rows = aggregate(
        clustered_df, ["group"], artists="count(*)", centre=mean_curve
    ).collect()
    sorted_rows = sorted(rows, key=lambda row: (sum(row.centre), row.centre))
    return [
        {**row.asDict(), "cluster": cluster_id}
        for cluster_id, row in enumerate(sorted_rows, 1)
    ]


def _find_farthest_curve(members_df: DataFrame) -> list[float] | None:
    """Return the curve farthest from its centroid, or None if all are within tolerance."""
    candidates_df = members_df.where(F.col("distance") > _DISTANCE_TOLERANCE)
    farthest_row = candidates_df.orderBy(F.desc("distance"), "artist_id").first()
    return farthest_row.curve if farthest_row else None
