"""Responses to logged read requests, computed as joins against the models."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.frames import aggregate
from groundswell.functions.requests import is_valid_slug, parse_slug_artist_id
from groundswell.operators.cohorts import MIN_TREND_WEEKS
from groundswell.operators.keyed import first_per_key
from groundswell.operators.ranking import number_rows
from groundswell.operators.skew import lookup_join
from groundswell.sources.scratch import materialize

# Returns a model's rows for the given distinct `artist_id`s, so only those need to be computed.
ListProvider = Callable[[DataFrame], DataFrame]


def mask_blocked_search_keys(profile_df: DataFrame) -> DataFrame:
    """Null out the search key of blocked names, which would otherwise leak the redacted name."""
    return profile_df.withColumn(
        "name_norm", F.expr("if(is_display_safe, name_norm, NULL)")
    )


def _resolve_slugs(requests_df: DataFrame, artists_df: DataFrame) -> DataFrame:
    """Join distinct requests to artists by the id in `requested_slug`, and add a `status`."""
    parsed_df = requests_df.withColumns(
        {
            "artist_id": parse_slug_artist_id("requested_slug"),
            "is_valid": is_valid_slug("requested_slug"),
        }
    )
    known_df = artists_df.withColumn("is_known", F.lit(True))
    joined_df = lookup_join(
        parsed_df.distinct(),
        known_df,
        ["artist_id"],
        requests_df.columns,
        "left",
        parsed_df,
    )
    return joined_df.withColumns(
        {
            "status": F.expr(
                "if(is_known, 'ok', if(is_valid, 'not_found', 'invalid'))"
            ),
            "artist_id": F.expr("if(is_known, artist_id, NULL)"),
        }
    )


def lookup_profiles(requests_df: DataFrame, profile_df: DataFrame) -> DataFrame:
    """Return the response to each profile request, matching only on the slug's numeric prefix."""
    responses_df = mask_blocked_search_keys(profile_df).selectExpr(
        "artist_id",
        "slug",
        "display_name",
        "name_norm",
        "size_band",
        "primary_genre",
        "weeks_tracked",
        "latest_listeners",
        "total_pct_growth",
        "pct_rank_in_size_band",
        "pct_rank_in_genre",
        f"coalesce(weeks_tracked, 0) < {MIN_TREND_WEEKS} AS insufficient_data",
    )
    profile_requests_df = requests_df.where("route = 'profile'").selectExpr(
        "request_id", "slug AS requested_slug"
    )
    resolved_df = _resolve_slugs(profile_requests_df, responses_df)
    return resolved_df.select("request_id", "status", *responses_df.columns)


def _lookup_lists(
    requests_df: DataFrame,
    artists_df: DataFrame,
    get_lists: ListProvider,
    position_col: str,
) -> DataFrame:
    """Return the artist's list for each distinct slug, or one row at position 0 if it has none."""
    slugs_df = requests_df.selectExpr("coalesce(slug, '') AS requested_slug")
    resolved_df = materialize(_resolve_slugs(slugs_df, artists_df.select("artist_id")))
    lists_df = get_lists(resolved_df.select("artist_id").dropna().distinct())
    return lookup_join(
        resolved_df, lists_df, ["artist_id"], ["requested_slug"], "left"
    ).selectExpr(
        "requested_slug",
        "status",
        "artist_id",
        f"coalesce({position_col}, 0) AS {position_col}",
        *(name for name in lists_df.columns if name not in ("artist_id", position_col)),
    )


def lookup_timeseries(
    requests_df: DataFrame, artists_df: DataFrame, get_series: ListProvider
) -> DataFrame:
    """Return the time series per distinct requested slug. A known artist without one is 'ok'."""
    return _lookup_lists(
        requests_df.where("route = 'timeseries'"), artists_df, get_series, "week_number"
    )


def lookup_similar(
    requests_df: DataFrame, artists_df: DataFrame, get_neighbours: ListProvider
) -> DataFrame:
    """Return the neighbours per distinct requested slug. A known artist without any is 'ok'."""
    return _lookup_lists(
        requests_df.where("route = 'similar'"), artists_df, get_neighbours, "rank"
    )


def leaderboard_slices(
    valid_requests_df: DataFrame, leaderboards_df: DataFrame
) -> DataFrame:
    """Return the entries per distinct requested leaderboard and limit, or a rank 0 row if empty."""
    key_cols = ["slice_type", "slice_key", "result_limit"]
    request_counts_df = aggregate(
        valid_requests_df, key_cols, requests="count(DISTINCT request_id)"
    )
    return (
        request_counts_df.join(leaderboards_df, ["slice_type", "slice_key"], "left")
        .selectExpr(
            *key_cols,
            "coalesce(rank, 0) AS rank",
            "metric_value",
            "artist_id",
            "slug",
            "display_name",
            "requests",
        )
        .where("rank <= result_limit")
    )


def lookup_genres(requests_df: DataFrame, overview_df: DataFrame) -> DataFrame:
    """Look up each requested genre case-insensitively.

    If any request omits the genre, also return all genres ranked by average listeners.
    """
    output_cols = (
        "genre_id",
        "genre",
        "artist_count",
        "avg_listeners",
        "median_total_pct_growth",
    )
    order_by = [F.desc("avg_listeners"), "genre_id"]
    ranked_df = number_rows(overview_df.select(*output_cols), order_by, "rank").frame
    genre_requests_df = requests_df.where("route = 'genres'").selectExpr(
        "genre AS requested"
    )

    is_list_requested = genre_requests_df.selectExpr("any(requested IS NULL)").scalar()
    list_responses_df = ranked_df.where(is_list_requested).selectExpr(
        "'list' AS status", "'' AS requested", "int(rank)", *output_cols
    )
    genre_lookup_df = first_per_key(
        ranked_df.withColumn("lowered", F.lower("genre")), ["lowered"], ["rank"]
    )
    genre_responses_df = (
        genre_requests_df.dropna()
        .distinct()
        .withColumn("lowered", F.lower("requested"))
        .join(genre_lookup_df, "lowered", "left")
        .selectExpr(
            "if(rank IS NULL, 'not_found', 'ok') AS status",
            "requested",
            "int(coalesce(rank, 0)) AS rank",
            *output_cols,
        )
    )
    return list_responses_df.unionByName(genre_responses_df)
