"""Validation of read API request parameters. Invalid limits are rejected, never clamped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.functions.bands import SIZE_BANDS
from groundswell.functions.names import strip_whitespace
from groundswell.functions.requests import (
    is_valid_slug,
    parse_result_limit,
    parse_slug_artist_id,
)
from groundswell.operators.leaderboards import BOARD_METRICS

SLUG_ROUTES = ("profile", "timeseries", "similar", "compare")
ROUTES = (*SLUG_ROUTES, "search", "leaderboards", "genres", "stats")
COMPARISONS = ("genre", "size_band", "similar")

MIN_QUERY_LENGTH, MAX_QUERY_LENGTH = 2, 64
DEFAULT_SEARCH_RESULTS = 10
MAX_SEARCH_RESULTS = 25
DEFAULT_BOARD_ROWS, MAX_BOARD_ROWS = 20, 50

_INVALID_REASON_SQL = f"""
    CASE WHEN route = 'search' THEN
              CASE WHEN query IS NULL THEN 'no_query'
                   WHEN length(query) < {MIN_QUERY_LENGTH} THEN 'query_too_short'
                   WHEN length(query) > {MAX_QUERY_LENGTH} THEN 'query_too_long'
                   WHEN query RLIKE '[%_]' THEN 'wildcard_in_query'
                   WHEN result_limit IS NULL THEN 'bad_limit'
              END
         WHEN route = 'leaderboards' THEN
              CASE WHEN coalesce(slice_type, '') NOT IN {tuple(BOARD_METRICS)} THEN 'bad_slice_type'
                   WHEN slice_key NOT IN {("all", *SIZE_BANDS)} THEN 'bad_slice_key'
                   WHEN result_limit IS NULL THEN 'bad_limit'
              END
         WHEN route IN {SLUG_ROUTES} AND NOT has_valid_slug THEN 'bad_slug'
         WHEN route = 'compare' AND coalesce(vs, '') NOT IN {COMPARISONS} THEN 'bad_comparison'
    END"""


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add the parsed parameters of logged requests, and the `reason` if they are invalid.

    The parsed columns are `query`, `result_limit`, `slice_key` with its default filled in, and
    the slug's `artist_id`. Parameters that do not belong to the route are ignored.
    """
    search_limit = parse_result_limit(
        "row_limit", DEFAULT_SEARCH_RESULTS, MAX_SEARCH_RESULTS
    )
    leaderboard_limit = parse_result_limit(
        "row_limit", DEFAULT_BOARD_ROWS, MAX_BOARD_ROWS
    )
    parsed = requests.withColumns(
        {
            "query": strip_whitespace("q"),
            "result_limit": F.when(F.expr("route = 'search'"), search_limit).otherwise(
                leaderboard_limit
            ),
            "slice_key": F.expr("coalesce(slice_key, 'all')"),
            "has_valid_slug": is_valid_slug("slug"),
            "artist_id": parse_slug_artist_id("slug"),
        }
    )
    return parsed.withColumn("reason", F.expr(_INVALID_REASON_SQL)).drop(
        "has_valid_slug"
    )


def valid_requests(requests: DataFrame, route: str) -> DataFrame:
    """Return the requests for `route` that pass `validate_requests`."""
    return validate_requests(requests.where(F.col("route") == route)).where(
        "reason IS NULL"
    )


def invalid_requests(requests: DataFrame, *routes: str) -> DataFrame:
    """Return distinct invalid requests for `routes`, with parameters but no client address."""
    validated = validate_requests(requests.where(F.col("route").isin(*routes)))
    invalid = validated.where("reason IS NOT NULL")
    parameter_columns = ("slug", "q", "row_limit", "vs", "slice_type", "slice_key")
    return invalid.select(
        "request_id", "ts", "route", "reason", *parameter_columns
    ).distinct()
