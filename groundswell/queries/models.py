"""Queries for the published models. Each one builds a model, publishes it and reads it back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundswell.operators.profiles import with_public_names
from groundswell.plans import models
from groundswell.queries.context import build_warehouse_with_models, parameters
from groundswell.sources.tables import staged
from groundswell.sources.warehouse import open_tables


def _build_and_read_model(
    spark: SparkSession, location: str, model_name: str
) -> DataFrame:
    return build_warehouse_with_models(spark, location, model_name).read(model_name)


def rebuild_models(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild and publish all 16 models together and return one row per model with its size."""
    return models.model_sizes(
        build_warehouse_with_models(spark, location, *models.MODEL_NAMES)
    )


def artist_names(spark: SparkSession, location: str) -> DataFrame:
    """Return each artist's name key, search key, display name and slug, masking blocked names."""
    artists = staged(open_tables(spark, location), "artists")
    return with_public_names(artists, parameters().settings.checked_blocklist()).select(
        "artist_id", "name_key", "name_norm", "is_display_safe", "display_name", "slug"
    )


def artist_base(spark: SparkSession, location: str) -> DataFrame:
    """Return each snapshotted artist's names, full history, size band and listener percentile."""
    return _build_and_read_model(spark, location, "artist_base")


def artist_chart_position(spark: SparkSession, location: str) -> DataFrame:
    """Return each artist's best chart page and overall rank, or null if it never charted."""
    return _build_and_read_model(spark, location, "artist_chart_position")


def listener_growth(spark: SparkSession, location: str) -> DataFrame:
    """Return each artist's listener delta between consecutive snapshots, after the first run."""
    return _build_and_read_model(spark, location, "listener_growth")


def artist_growth_summary(spark: SparkSession, location: str) -> DataFrame:
    """Return each artist's total and mean weekly growth over the dates after the first run."""
    return _build_and_read_model(spark, location, "artist_growth_summary")


def weekly_growth_by_size_band(spark: SparkSession, location: str) -> DataFrame:
    """Return the total listeners of each size band and the week-over-week change."""
    return _build_and_read_model(spark, location, "weekly_growth_by_size_band")


def genre_stats(spark: SparkSession, location: str) -> DataFrame:
    """Return each genre's mean listeners, plays per listener, and small and large artist counts."""
    return _build_and_read_model(spark, location, "genre_stats")


def genre_growth(spark: SparkSession, location: str) -> DataFrame:
    """Return mean and median growth for genres with enough artists that have sufficient history."""
    return _build_and_read_model(spark, location, "genre_growth")


def artist_similarity_network(spark: SparkSession, location: str) -> DataFrame:
    """Return similarity edges between snapshotted artists, flagging those that cross size bands."""
    return _build_and_read_model(spark, location, "artist_similarity_network")


def artist_timeseries(spark: SparkSession, location: str) -> DataFrame:
    """Return each artist's weekly time series, with deltas and an index that starts at 100."""
    return _build_and_read_model(spark, location, "artist_timeseries")


def artist_profile(spark: SparkSession, location: str) -> DataFrame:
    """Return each artist's profile and growth ranks, with the genres array joined by '|'."""
    profiles = _build_and_read_model(spark, location, "artist_profile")
    return profiles.withColumn("genres", F.array_join("genres", "|"))


def artist_search_table(spark: SparkSession, location: str) -> DataFrame:
    """Return the narrow table of display-safe artists used by search."""
    return _build_and_read_model(spark, location, "artist_search_table")


def artist_neighbours(spark: SparkSession, location: str) -> DataFrame:
    """Return each artist's 20 nearest display-safe neighbours, treating edges as undirected."""
    return _build_and_read_model(spark, location, "artist_neighbours")


def cohort_weekly(spark: SparkSession, location: str) -> DataFrame:
    """Return a fixed panel's weekly listener index quartiles: overall, by band and by genre."""
    return _build_and_read_model(spark, location, "cohort_weekly")


def leaderboards(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 50 artists by growth, gain and listeners, overall and per size band."""
    return _build_and_read_model(spark, location, "leaderboards")


def genre_overview(spark: SparkSession, location: str) -> DataFrame:
    """Return each genre's listener metrics, with growth where there is enough data."""
    return _build_and_read_model(spark, location, "genre_overview")


def warehouse_health(spark: SparkSession, location: str) -> DataFrame:
    """Return a single row of data volume, coverage and freshness metrics."""
    return _build_and_read_model(spark, location, "warehouse_health")
