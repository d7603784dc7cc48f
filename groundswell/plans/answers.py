"""Compute the read API's responses for a whole request log, across all routes in one batch.

Requests are deduplicated by their parameters, so each answer is computed and written only once.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.frames import aggregate, union_all
from groundswell.functions.dates import today
from groundswell.operators import lookups
from groundswell.operators.cohorts import MIN_TREND_WEEKS
from groundswell.operators.pages import COMPARISON_POINT
from groundswell.operators.quota import compute_request_statuses
from groundswell.operators.search import HIT_COLUMNS, SUGGESTION_COLUMNS, NameSearch
from groundswell.operators.skew import lookup_join
from groundswell.operators.validation import ROUTES, SLUG_ROUTES
from groundswell.plans.data_tests import SERVING_MODELS
from groundswell.plans.models import Models, get_build_info, rebuild_models
from groundswell.plans.requests import (
    cohort_comparisons,
    peer_comparisons,
    quarantine_invalid_requests,
)
from groundswell.session import run_concurrently
from groundswell.settings import Quota, Settings
from groundswell.sources.scratch import materialize, scratch_scope, store
from groundswell.sources.warehouse import Replace, Warehouse

# Output tables: one row per request, and one JSON line per answer. `question` is the join key.
ANSWERED_REQUESTS = "answered_requests"
ANSWERS = "answers"

# The parsed parameters that determine an answer, mapped to the routes that accept them.
_PARAMETER_ROUTES = {
    "query": ("search",),
    "result_limit": ("search", "leaderboards"),
    "artist_id": SLUG_ROUTES,
    "vs": ("compare",),
    "slice_type": ("leaderboards",),
    "slice_key": ("leaderboards",),
    "genre": ("genres",),
}

_SUMMARY_COLUMNS = ("result_rows", "found", "cohort_available", "listed_ids")


def answer_request_log(
    warehouse: Warehouse,
    requests: DataFrame,
    settings: Settings,
    quota: Quota,
    as_of: date | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Overwrite `answered_requests` and `answers`, and quarantine invalid requests.

    The published serving models are reused if they come from one build with these settings, and
    are rebuilt otherwise. Returns each request with its status and a summary of its answer.

    Every JSON array element repeats its field names, so set `compression` for large outputs.
    """
    as_of = as_of or today()
    builds = [get_build_info(warehouse, name) for name in SERVING_MODELS]
    if any(build != {**builds[0], "settings": settings.digest()} for build in builds):
        with scratch_scope():
            rebuild_models(warehouse, settings, as_of, SERVING_MODELS)
    models = Models(warehouse, settings, as_of)

    parameter_exprs = (
        f"if(route IN ({', '.join(map(repr, routes))}), {name}, NULL) AS {name}"
        for name, routes in _PARAMETER_ROUTES.items()
    )
    question_expr = f"struct(route, {', '.join(parameter_exprs)}) AS question"
    with scratch_scope():
        statuses = materialize(
            compute_request_statuses(
                requests, models.artist_profile, quota, [question_expr]
            )
        )
        statuses = statuses.withColumn(
            "question", F.expr("if(status = 200, question, NULL)")
        )
        distinct_questions = materialize(
            statuses.select("question").dropna().distinct()
        )

        def answer_route(route: str) -> DataFrame:
            asked = distinct_questions.select("question", "question.*").where(
                F.col("route") == route
            )
            return store(_ROUTE_HANDLERS[route](asked, models), "zstd").frame

        route_answers = run_concurrently(
            warehouse.spark, (partial(answer_route, route) for route in ROUTES)
        )
        answers = union_all(route_answers, fill_missing=True)
        answered_requests = lookup_join(
            statuses, answers.drop("line"), ["question"], ["request_id"], "left"
        )
        columns = (
            "request_id",
            "route",
            "client_key",
            "status",
            *_SUMMARY_COLUMNS,
            "question",
        )
        warehouse.commit(
            Replace(ANSWERED_REQUESTS, answered_requests.select(*columns)),
            Replace(
                ANSWERS,
                answers.select("line"),
                file_format="text",
                compression=compression,
            ),
            quarantine_invalid_requests(warehouse, requests, *ROUTES),
        )
    return warehouse.read(ANSWERED_REQUESTS)


def _with_sorted_list(
    asked: DataFrame,
    output_col: str,
    rows: DataFrame,
    join_keys: Sequence[str],
    fields: Sequence[str],
) -> DataFrame:
    """Add each question's matching `rows` as an array of structs, sorted by the first field."""
    sorted_list_expr = f"sort_array(collect_list(struct({', '.join(fields)})))"
    collected = aggregate(rows, join_keys, **{output_col: sorted_list_expr})
    return asked.join(collected, list(join_keys), "left").withColumn(
        output_col, F.coalesce(output_col, F.array())
    )


def _reorder_columns(model: DataFrame, first: str, *excluded: str) -> list[str]:
    return [first, *(name for name in model.columns if name not in (first, *excluded))]


def _written(
    answers: DataFrame,
    payload_columns: Sequence[str],
    row_count_expr: str,
    **summary_exprs: str,
) -> DataFrame:
    """Serialize each answer to a JSON `line`, with its `question` and route summary columns."""
    document_expr = f"struct(question, {', '.join(payload_columns)})"
    return answers.selectExpr(
        "question",
        f"to_json({document_expr}, map('ignoreNullFields', 'false')) AS line",
        f"bigint({row_count_expr}) AS result_rows",
        *(f"{expr} AS {name}" for name, expr in summary_exprs.items()),
    )


def _join_ids_sql(ids_expr: str) -> str:
    return f"array_join(cast({ids_expr} AS array<string>), ',')"


def _answer_search(asked: DataFrame, models: Models) -> DataFrame:
    search_requests = asked.selectExpr("query", "result_limit", "0 AS request_id")
    search = NameSearch(search_requests, models.artist_search_table)
    hits = materialize(search.hits())
    suggestions = search.suggestions(hits).where("rank > 0")
    answers = _with_sorted_list(
        asked, "results", hits, ["query", "result_limit"], ["rank", *HIT_COLUMNS]
    )
    answers = _with_sorted_list(
        answers, "suggestions", suggestions, ["query"], ["rank", *SUGGESTION_COLUMNS]
    )
    return _written(
        answers.withColumn("found", F.expr("size(results) > 0")),
        ["found", "results", "suggestions"],
        "size(results) + size(suggestions)",
        found="found",
        listed_ids=_join_ids_sql("concat(results.artist_id, suggestions.artist_id)"),
    )


def _answer_profile(asked: DataFrame, models: Models) -> DataFrame:
    profiles = lookups.mask_blocked_search_keys(models.artist_profile).selectExpr(
        "artist_id",
        "struct(*) AS profile",
        f"coalesce(weeks_tracked, 0) < {MIN_TREND_WEEKS} AS insufficient_data",
    )
    return _written(
        asked.join(profiles, "artist_id"), ["profile", "insufficient_data"], "1"
    )


def _answer_timeseries(asked: DataFrame, models: Models) -> DataFrame:
    series = models.timeseries_of(asked.select("artist_id"))
    fields = _reorder_columns(series, "snapshot_date", "artist_id")
    answers = _with_sorted_list(asked, "series", series, ["artist_id"], fields)
    return _written(answers, ["series"], "size(series)")


def _answer_similar(asked: DataFrame, models: Models) -> DataFrame:
    neighbours = models.neighbours_of(asked.select("artist_id"))
    fields = _reorder_columns(neighbours, "rank", "artist_id")
    answers = _with_sorted_list(asked, "neighbours", neighbours, ["artist_id"], fields)
    ids_expr = _join_ids_sql("neighbours.similar_artist_id")
    return _written(answers, ["neighbours"], "size(neighbours)", listed_ids=ids_expr)


def _answer_compare(asked: DataFrame, models: Models) -> DataFrame:
    peers = peer_comparisons(models, asked).withColumn("vs", F.lit("similar"))
    points = cohort_comparisons(models, asked).unionByName(peers)
    answers = _with_sorted_list(
        asked, "points", points, ["artist_id", "vs"], COMPARISON_POINT
    )
    flags = {
        "cohort_available": F.expr("array_max(points.median_indexed) IS NOT NULL"),
        "insufficient_data": F.expr(f"size(points) < {MIN_TREND_WEEKS}"),
    }
    return _written(
        answers.withColumns(flags),
        [*flags, "points"],
        "size(points)",
        cohort_available="cohort_available",
    )


def _answer_leaderboards(asked: DataFrame, models: Models) -> DataFrame:
    leaderboards = models.leaderboards
    join_keys = ["slice_type", "slice_key"]
    answers = _with_sorted_list(
        asked,
        "places",
        leaderboards,
        join_keys,
        _reorder_columns(leaderboards, "rank", *join_keys),
    )
    answers = answers.withColumn("places", F.expr("slice(places, 1, result_limit)"))
    return _written(
        answers,
        ["places"],
        "size(places)",
        listed_ids=_join_ids_sql("places.artist_id"),
    )


def _answer_genres(asked: DataFrame, models: Models) -> DataFrame:
    overview = models.genre_overview
    matched_genres = lookups.lookup_genres(asked, overview).selectExpr(
        "status = 'list' AS wants_all", "requested", "rank", "genre_id"
    )
    answers = _with_sorted_list(
        asked.selectExpr(
            "question", "genre IS NULL AS wants_all", "nvl(genre, '') AS requested"
        ),
        "genres",
        matched_genres.join(overview, "genre_id"),
        ["wants_all", "requested"],
        ["rank", *overview.columns],
    )
    return _written(answers, ["genres"], "size(genres)")


def _answer_stats(asked: DataFrame, models: Models) -> DataFrame:
    snapshot_age_days = F.datediff(F.lit(models.as_of), "latest_snapshot_date")
    health = models.warehouse_health.withColumn(
        "days_since_snapshot", snapshot_age_days
    )
    stats = health.selectExpr("struct(*)").scalar()
    return _written(asked.withColumn("stats", stats), ["stats"], "1")


_ROUTE_HANDLERS: dict[str, Callable[[DataFrame, Models], DataFrame]] = {
    "search": _answer_search,
    "profile": _answer_profile,
    "timeseries": _answer_timeseries,
    "similar": _answer_similar,
    "compare": _answer_compare,
    "leaderboards": _answer_leaderboards,
    "genres": _answer_genres,
    "stats": _answer_stats,
}
