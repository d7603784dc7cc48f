"""Questions that follow similarity links or shared identities to any depth."""

from pyspark.sql import DataFrame, SparkSession

from groundswell.operators.graph import components, spreading
from groundswell.operators.graph.pagerank import pagerank
from groundswell.operators.responses import list_entries
from groundswell.operators.series import endpoints_with_size_band
from groundswell.plans.learning import publish_communities
from groundswell.queries.context import open_models, create_scratch_warehouse
from groundswell.session import run_concurrently
from groundswell.sources.tables import Tables
from groundswell.sources.warehouse import open_tables


def _read_graph_tables(tables: Tables) -> tuple[DataFrame, DataFrame]:
    return tables.read("artists"), tables.read("artist_similarities")


def similarity_components(spark: SparkSession, location: str) -> DataFrame:
    """Each artist's connected group, which shows the islands that the crawl never joined up."""
    return components.similarity_components(
        *_read_graph_tables(open_tables(spark, location))
    )


def similarity_pagerank(spark: SparkSession, location: str) -> DataFrame:
    """Each artist's centrality in the similarity network, beside its size band and growth."""
    models = open_models(spark, location)
    centrality, growth = run_concurrently(
        spark,
        [
            lambda: pagerank(*_read_graph_tables(models.tables)),
            lambda: models.series_growth,
        ],
    )
    figures = growth.select("artist_id", "size_band", "total_pct_growth")
    return centrality.join(figures, "artist_id", "left")


def hops_to_large_artist(spark: SparkSession, location: str) -> DataFrame:
    """How many links separate each artist from the nearest large one."""
    tables = open_tables(spark, location)
    bands = endpoints_with_size_band(tables.read("artist_snapshots"))
    return spreading.hops_to_large_artist(*_read_graph_tables(tables), bands)


def spread_genres(spark: SparkSession, location: str) -> DataFrame:
    """A genre for untagged artists, passed along similarity links by majority vote."""
    models = open_models(spark, location)
    return spreading.propagate_genres(
        *_read_graph_tables(models.tables), models.artist_genres
    )


def artist_identity_clusters(spark: SparkSession, location: str) -> DataFrame:
    """The names that shared external ids or accent variants tie together, as merge candidates."""
    tables = open_tables(spark, location)
    artists, edges = _read_graph_tables(tables)
    listed = list_entries(tables.read("api_responses")).select("name", "mbid")
    sightings = listed.union(edges.select("similar_name", "similar_mbid"))
    return components.identity_clusters(artists, sightings)


def similarity_communities(spark: SparkSession, location: str) -> DataFrame:
    """Each artist's scene in the similarity graph: a peer cohort that needs no genre tags."""
    return publish_communities(
        create_scratch_warehouse(spark, location, "artists", "artist_similarities")
    )
