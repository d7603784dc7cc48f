"""Jobs that process the read API's request log and write to the warehouse."""

from pyspark.sql import DataFrame

from groundswell.operators import cohorts, lookups
from groundswell.operators.profiles import normalize_names
from groundswell.operators.quota import quota_audit
from groundswell.operators.search import NameSearch
from groundswell.operators.validation import invalid_requests, valid_requests
from groundswell.plans.models import Models
from groundswell.session import run_concurrently
from groundswell.settings import Quota
from groundswell.sources.scratch import materialize, materialize_all
from groundswell.sources.warehouse import Replace, Warehouse, Write


def quarantine_invalid_requests(
    warehouse: Warehouse, requests: DataFrame, *routes: str
) -> Write:
    """Build a write that adds the routes' invalid requests, with reasons, to `invalid_requests`."""
    invalid = invalid_requests(requests, *routes)
    return warehouse.append_absent("invalid_requests", invalid, ["request_id"])


def prepare_searches(
    warehouse: Warehouse,
    models: Models,
    requests: DataFrame,
    normalize_query: bool = False,
) -> NameSearch:
    """Build a `NameSearch` for the valid search requests and quarantine the invalid ones.

    Queries are matched verbatim by default, so 'Ra' is not a prefix of 'radio'. Set
    `normalize_query` to apply the same case and accent folding that is used for artist names.
    """
    valid = valid_requests(requests, "search")
    if normalize_query:
        valid = normalize_names(valid, "query").selectExpr(
            "request_id", "name_norm AS query", "result_limit"
        )
    search, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: NameSearch(valid, models.artist_search_table),
            lambda: warehouse.commit(
                quarantine_invalid_requests(warehouse, requests, "search")
            ),
        ],
    )
    return search


def answer_searches(
    warehouse: Warehouse,
    models: Models,
    requests: DataFrame,
    normalize_query: bool = False,
) -> None:
    """Publish `search_hits`, and `search_suggestions` for queries with no hits."""
    search = prepare_searches(warehouse, models, requests, normalize_query)
    hits = materialize(search.hits())
    suggestions = search.suggestions(hits)
    warehouse.commit(
        Replace("search_hits", hits), Replace("search_suggestions", suggestions)
    )


def answer_leaderboards(
    warehouse: Warehouse, models: Models, requests: DataFrame
) -> DataFrame:
    """Return the leaderboard slices for valid requests and quarantine the invalid ones."""
    warehouse.commit(quarantine_invalid_requests(warehouse, requests, "leaderboards"))
    return lookups.leaderboard_slices(
        valid_requests(requests, "leaderboards"), models.leaderboards
    )


def cohort_comparisons(models: Models, comparisons: DataFrame) -> DataFrame:
    """Compare each `artist_id` in valid compare requests to its genre or size band, per `vs`."""
    models.keep("artist_timeseries")
    requested, weekly = materialize_all(
        comparisons.where("vs <> 'similar'").select("artist_id", "vs").distinct(),
        models.cohort_weekly,
    )
    profile = models.series_with_genres
    timeseries = models.artist_timeseries
    return cohorts.compare_to_cohort(requested, profile, timeseries, weekly)


def peer_comparisons(models: Models, comparisons: DataFrame) -> DataFrame:
    """Compare each requested `artist_id` to its peers, building series for only those artists."""
    requested = materialize(
        comparisons.where("vs = 'similar'").select("artist_id").distinct()
    )
    peers = materialize(
        models.neighbours_of(requested).select("artist_id", "similar_artist_id")
    )
    artist_ids = requested.union(peers.select("similar_artist_id")).distinct()
    return cohorts.compare_to_peers(
        requested, peers, materialize(models.timeseries_of(artist_ids))
    )


def publish_quota_audit(
    warehouse: Warehouse, requests: DataFrame, quota: Quota
) -> DataFrame:
    """Publish `quota_audit`: each request's hashed client, and whether it was within the limit."""
    warehouse.commit(Replace("quota_audit", quota_audit(requests, quota)))
    return warehouse.read("quota_audit")
