"""One-hop views of the artist similarity graph."""

from pyspark.sql import DataFrame

from groundswell.frames import aggregate, union_all
from groundswell.functions.bands import SIZE_BANDS
from groundswell.operators.ranking import top_per_group
from groundswell.operators.sieve import Sieve
from groundswell.operators.skew import is_hot_key_sql, hot_key_hashes, lookup_join
from groundswell.session import get_shuffle_partitions

NEIGHBOUR_COLUMNS = (
    "slug",
    "display_name",
    "size_band",
    "latest_listeners",
    "total_pct_growth",
    "weeks_tracked",
)

# Approximate cap on edges per task, since they are sorted together with their detail columns.
_LINKS_PER_TASK = 1 << 20


def symmetrize_edges(similarities: DataFrame) -> DataFrame:
    """Return every connected pair in both directions, with its highest score.

    Self-loops and edges with a null target are dropped. Each pair is shuffled once and mirrored
    afterwards.
    """
    undirected = similarities.where("artist_id <> similar_artist_id").selectExpr(
        "least(artist_id, similar_artist_id) AS low",
        "greatest(artist_id, similar_artist_id) AS high",
        "similarity_score",
    )
    pairs = aggregate(
        undirected, ["low", "high"], similarity_score="max(similarity_score)"
    )
    return pairs.selectExpr(
        "stack(2, low, high, high, low) AS (artist_id, similar_artist_id)",
        "similarity_score",
    )


def _ends(similarities: DataFrame, name: str) -> DataFrame:
    """Return both endpoints of each edge: a shuffle-free proxy for skew in symmetrized edges."""
    return similarities.selectExpr(
        f"stack(2, artist_id, similar_artist_id) AS ({name})"
    )


def _join_neighbours(
    similarities: DataFrame,
    neighbours: DataFrame,
    only: DataFrame | None = None,
    bloom_filter: Sieve | None = None,
) -> DataFrame:
    """Join the symmetrized edges to `neighbours`, which has one row per neighbour.

    `only` restricts the source artists. `bloom_filter` drops most edges with an endpoint outside
    its id set before any shuffle.
    """
    endpoints = _ends(similarities, "similar_artist_id")
    if bloom_filter is not None:
        for endpoint_col in ("artist_id", "similar_artist_id"):
            similarities = bloom_filter.caught(similarities, f"bigint({endpoint_col})")
    edges = symmetrize_edges(similarities)
    if only is not None:
        sources = endpoints.toDF("artist_id")
        edges = lookup_join(
            edges, only, ["artist_id"], ["similar_artist_id"], "left_semi", sources
        )
    return lookup_join(
        edges, neighbours, ["similar_artist_id"], ["artist_id"], keys_like=endpoints
    )


def artist_similarity_network(similarities: DataFrame, artists: DataFrame) -> DataFrame:
    """Return the directed edges between `artists`, labelled by whether they cross size bands."""
    sources = artists.selectExpr(
        "artist_id", "artist_name", "size_band AS artist_size_band"
    )
    targets = artists.selectExpr(
        "artist_id AS similar_artist_id", "size_band AS similar_artist_size_band"
    )
    edges = lookup_join(
        similarities, targets, ["similar_artist_id"], spread_by=["artist_id"]
    )
    edges = lookup_join(
        edges, sources, ["artist_id"], ["similar_name"], keys_like=similarities
    )
    return edges.selectExpr(
        "artist_id",
        "artist_name",
        "artist_size_band",
        "similar_artist_id",
        "similar_name",
        "similar_artist_size_band",
        "similarity_score",
        "if(artist_size_band = similar_artist_size_band, 'same_band', 'cross_band') AS pair_type",
    )


def artist_neighbours(
    similarities: DataFrame,
    profile: DataFrame,
    limit: int,
    only: DataFrame | None = None,
) -> DataFrame:
    """Return each display-safe artist's top `limit` display-safe neighbours, with their metrics.

    `only` restricts the computation to the given `artist_id`s. Ranking is range-partitioned by
    `artist_id`, so the result can be written without shuffling the detail columns again.
    """
    display_safe = profile.where("is_display_safe")
    details = display_safe.selectExpr(
        "artist_id AS similar_artist_id", *NEIGHBOUR_COLUMNS
    )
    order_by = (
        "similarity_score DESC, latest_listeners DESC NULLS FIRST, similar_artist_id"
    )
    bloom_filter = Sieve(display_safe, "bigint(artist_id)", display_safe.count())
    edges = _join_neighbours(similarities, details, only, bloom_filter)
    if hub_hashes := hot_key_hashes(
        _ends(similarities, "artist_id").dropna(), ["artist_id"]
    ):
        is_hub = is_hot_key_sql(["artist_id"], hub_hashes)
        top_hub_edges = top_per_group(
            edges.where(is_hub), ["artist_id"], order_by, limit
        ).drop("rank")
        edges = edges.where(f"NOT {is_hub}").unionByName(top_hub_edges)
    # Joining to the source artists would add a shuffle. Instead, add a sentinel row with a null
    # neighbour for each display-safe artist, sort it first, and drop groups that have no sentinel.
    entries = union_all([edges, display_safe.select("artist_id")], fill_missing=True)
    num_partitions = 2 * similarities.count() // _LINKS_PER_TASK + 1
    if num_partitions > get_shuffle_partitions(entries.sparkSession):
        entries = entries.repartitionByRange(num_partitions, "artist_id")
    else:
        entries = entries.repartitionByRange("artist_id")
    is_sentinel = "similar_artist_id IS NULL"
    cumulative_window = f"(PARTITION BY artist_id ORDER BY {is_sentinel} DESC, {order_by} ROWS UNBOUNDED PRECEDING)"
    return (
        entries.selectExpr(
            "*",
            f"int(count_if({is_sentinel}) OVER {cumulative_window}) AS heads",
            f"int(count(similar_artist_id) OVER {cumulative_window}) AS rank",
        )
        .where(f"rank BETWEEN 1 AND {limit}")
        .selectExpr("*", "explode(array_repeat(true, heads))")
        .selectExpr(
            "artist_id",
            "similar_artist_id",
            "similarity_score",
            *NEIGHBOUR_COLUMNS,
            "rank",
        )
    )


def with_larger_neighbours(
    artists: DataFrame, similarities: DataFrame, bands: DataFrame
) -> DataFrame:
    """Add each artist's count of distinct neighbours in a larger size band, based on `bands`."""
    edges = _join_neighbours(
        similarities,
        bands.selectExpr(
            "artist_id AS similar_artist_id", "size_band_sort AS neighbour_band"
        ),
    )
    # Pre-aggregating for every band leaves one row per artist, so hubs cannot skew the next join.
    count_exprs = (
        f"count_if(neighbour_band > {band})" for band in range(1, len(SIZE_BANDS) + 1)
    )
    counts = aggregate(
        edges, ["artist_id"], above_band=f"array({', '.join(count_exprs)})"
    )
    return artists.join(counts, "artist_id", "left").selectExpr(
        *artists.columns,
        "coalesce(above_band[size_band_sort - 1], 0) AS larger_neighbours",
    )
