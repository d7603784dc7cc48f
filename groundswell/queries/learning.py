"""Machine learning and fuzzy matching queries."""

from pyspark.sql import DataFrame, SparkSession

from groundswell.operators.learning.regression import fit_growth_regression
from groundswell.operators.near_duplicates import near_duplicate_names
from groundswell.operators.similarity import with_larger_neighbours
from groundswell.plans import learning
from groundswell.queries.context import (
    open_models,
    parameters,
    read,
    create_scratch_warehouse,
)


def near_duplicate_artist_names(spark: SparkSession, location: str) -> DataFrame:
    """Find pairs of artists with near-duplicate names that exact-match deduplication misses."""
    return near_duplicate_names(read(spark, location, "artists"))


def growth_factor_regression(spark: SparkSession, location: str) -> DataFrame:
    """Regress growth on starting size, chart presence, links to larger artists and genre."""
    models = open_models(spark, location)
    profile = models.series_with_genres.join(
        models.chart_positions, "artist_id", "left"
    )
    edges = models.tables.read("artist_similarities")
    features = with_larger_neighbours(profile, edges, models.series_growth)
    return fit_growth_regression(features, parameters().settings.min_weeks)


def listener_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Forecast listeners four weeks after the cutoff for each artist with enough history."""
    warehouse = create_scratch_warehouse(spark, location, "artist_snapshots")
    params = parameters()
    return learning.publish_forecast(warehouse, params.settings, params.learning_cutoff)


def breakout_classifier(spark: SparkSession, location: str) -> DataFrame:
    """Predict each small artist's probability of growing 3% in the four weeks after the cutoff."""
    warehouse = create_scratch_warehouse(spark, location, "artist_snapshots")
    params = parameters()
    return learning.publish_breakouts(
        warehouse, params.settings, params.learning_cutoff
    )


def growth_shape_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Cluster artists by the shape of their growth curve, from late surge to early spike."""
    warehouse = create_scratch_warehouse(spark, location, "artist_snapshots")
    params = parameters()
    return learning.publish_growth_shapes(
        warehouse, params.settings, params.last_full_week
    )


def predict_similar_artists(spark: SparkSession, location: str) -> DataFrame:
    """Predict twenty similar artists for each tracked artist that has no similarity list yet."""
    warehouse = create_scratch_warehouse(spark, location)
    return learning.publish_predicted_similarities(warehouse, parameters().settings)
