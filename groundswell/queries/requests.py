"""Batch queries that replay and audit the read API's request log."""

from pyspark.sql import DataFrame, SparkSession

from groundswell.operators import estimates, lookups, quota
from groundswell.operators.search import NameSearch
from groundswell.operators.validation import valid_requests
from groundswell.plans import answers, requests
from groundswell.queries.context import (
    EXAMPLE_SITE_PARAMETERS,
    create_empty_warehouse,
    open_models,
    parameters,
    read,
    create_scratch_warehouse,
)
from groundswell.sources.scratch import materialize
from groundswell.sources.tables import STAGING_COLUMN_RENAMES


def _read_web_requests(spark: SparkSession, location: str) -> DataFrame:
    return read(spark, location, "web_requests")


def _read_snapshot_artist_ids(spark: SparkSession, location: str) -> DataFrame:
    return read(spark, location, "artist_snapshots").select("artist_id").distinct()


def search_artists(spark: SparkSession, location: str) -> DataFrame:
    """Return ranked fuzzy and prefix matches for each distinct logged search."""
    models = open_models(spark, location)
    request_log = _read_web_requests(spark, location)
    return requests.prepare_searches(
        create_empty_warehouse(spark), models, request_log
    ).hits()


def suggest_artists(spark: SparkSession, location: str) -> DataFrame:
    """Return looser matches for searches with no results, with each search's request count."""
    searches = valid_requests(_read_web_requests(spark, location), "search")
    return NameSearch(searches, open_models(spark, location).searchable).suggestions()


def lookup_profiles(spark: SparkSession, location: str) -> DataFrame:
    """Return the response to each logged profile request: ok, not found or invalid."""
    profiles = materialize(open_models(spark, location).artist_profile)
    return lookups.lookup_profiles(_read_web_requests(spark, location), profiles)


def lookup_timeseries(spark: SparkSession, location: str) -> DataFrame:
    """Return each requested slug's series, distinguishing empty series from unknown artists."""
    models = open_models(spark, location)
    artist_ids = _read_snapshot_artist_ids(spark, location)
    return lookups.lookup_timeseries(
        _read_web_requests(spark, location), artist_ids, models.timeseries_of
    )


def lookup_similar(spark: SparkSession, location: str) -> DataFrame:
    """Return each requested slug's neighbours, distinguishing empty lists from unknown artists."""
    models = open_models(spark, location)
    request_log = _read_web_requests(spark, location)
    return lookups.lookup_similar(
        request_log, models.series_growth, models.neighbours_of
    )


def leaderboard_slices(spark: SparkSession, location: str) -> DataFrame:
    """Return the rankings and request count for each distinct valid leaderboard request."""
    models = open_models(spark, location)
    return requests.answer_leaderboards(
        create_empty_warehouse(spark), models, _read_web_requests(spark, location)
    )


def lookup_genres(spark: SparkSession, location: str) -> DataFrame:
    """Return all genres, or one matched case-insensitively, for each distinct genre request."""
    overview = open_models(spark, location).genre_overview
    return lookups.lookup_genres(_read_web_requests(spark, location), overview)


def compare_to_cohort(spark: SparkSession, location: str) -> DataFrame:
    """Return each requested artist's time series with the quartiles of its genre or size band."""
    compare_requests = valid_requests(_read_web_requests(spark, location), "compare")
    return requests.cohort_comparisons(open_models(spark, location), compare_requests)


def compare_to_peers(spark: SparkSession, location: str) -> DataFrame:
    """Return each requested artist's time series with the quartiles of its similar artists."""
    compare_requests = valid_requests(_read_web_requests(spark, location), "compare")
    return requests.peer_comparisons(open_models(spark, location), compare_requests)


def request_quota_audit(spark: SparkSession, location: str) -> DataFrame:
    """Check each request against the sliding rate limit of 30 per minute, by hashed client key."""
    return quota.quota_audit(_read_web_requests(spark, location), parameters().quota)


def replay_request_statuses(spark: SparkSession, location: str) -> DataFrame:
    """Count throttled, rejected, not-found and served requests per day and route."""
    artist_ids = _read_snapshot_artist_ids(spark, location)
    return quota.summarize_daily_statuses(
        _read_web_requests(spark, location), artist_ids, parameters().quota
    )


def answer_request_log(spark: SparkSession, location: str) -> DataFrame:
    """Replay all routes with site-specific settings and return each request's status and result.

    The full responses are written as gzipped JSON Lines.
    """
    site_params = parameters(EXAMPLE_SITE_PARAMETERS)
    warehouse = create_scratch_warehouse(spark, location, *STAGING_COLUMN_RENAMES)
    return answers.answer_request_log(
        warehouse,
        _read_web_requests(spark, location),
        site_params.settings,
        site_params.quota,
        site_params.report_date,
        "gzip",
    ).drop("question")


def approx_client_reach(spark: SparkSession, location: str) -> DataFrame:
    """Return approximate distinct client counts per day and route, with totals over either."""
    return estimates.approx_distinct_clients(_read_web_requests(spark, location))
