"""Intermediate results for previewing a job or tracing the lineage of a published metric."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundswell.operators import (
    cohorts,
    leaderboards,
    repairs,
    responses,
    series,
    similarity,
)
from groundswell.plans import maintenance
from groundswell.queries.context import open_models, parameters, read
from groundswell.sources.warehouse import open_tables


def list_entries(spark: SparkSession, location: str) -> DataFrame:
    """Return the raw chart, genre, country and similarity list entries, as parsed for loading."""
    return responses.list_entries(read(spark, location, "api_responses"))


def counter_answers(spark: SparkSession, location: str) -> DataFrame:
    """Return the distinct counter readings and dead-artist responses across all runs."""
    counter_responses = responses.parse_counter_responses(
        read(spark, location, "api_responses")
    )
    return (
        counter_responses.where("verdict <> 'unreadable'")
        .selectExpr(
            "seq",
            "artist_id",
            "run_date",
            "received_at",
            "verdict = 'dead' AS is_death",
            "listeners",
            "playcount",
        )
        .distinct()
    )


def duplicate_survivor_map(spark: SparkSession, location: str) -> DataFrame:
    """Map each artist that deduplication would remove to its surviving record."""
    return repairs.duplicate_survivor_map(read(spark, location, "artists"))


def find_orphans(spark: SparkSession, location: str) -> DataFrame:
    """Return the orphan artists that pruning would remove."""
    orphans = maintenance.find_orphans(open_tables(spark, location))
    return orphans.selectExpr("id AS artist_id", "name", "mbid")


def series_endpoints(spark: SparkSession, location: str) -> DataFrame:
    """Return each artist's first and latest snapshot."""
    return series.series_endpoints(read(spark, location, "artist_snapshots"))


def artist_genres(spark: SparkSession, location: str) -> DataFrame:
    """Return each tagged artist's primary genre and its genres in rank order, joined by '|'."""
    genres = open_models(spark, location).artist_genres
    return genres.withColumn("genres", F.array_join("genres", "|"))


def symmetrize_edges(spark: SparkSession, location: str) -> DataFrame:
    """Return each similarity edge in both directions, with the pair's highest score."""
    return similarity.symmetrize_edges(read(spark, location, "artist_similarities"))


def cohort_membership(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per fixed-panel artist and cohort it belongs to."""
    panel = cohorts.fixed_panel(open_models(spark, location).series_with_genres)
    return cohorts.explode_cohorts(panel).select(
        "artist_id", "cohort_type", "cohort_key"
    )


def leaderboard_scopes(spark: SparkSession, location: str) -> DataFrame:
    """Return each eligible artist's metric value per leaderboard, before the top-N cutoff."""
    series_growth = open_models(spark, location).series_growth
    min_listeners = parameters().settings.leaderboard_min_listeners
    candidates = leaderboards.leaderboard_candidates(series_growth, min_listeners)
    entries = leaderboards.expand_leaderboard_scopes(candidates)
    return entries.select("slice_type", "slice_key", "artist_id", "metric_value")
