"""Batch fuzzy search on artist names."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.frames import aggregate
from groundswell.operators.ranking import top_per_group
from groundswell.operators.skew import lookup_join
from groundswell.operators.trigrams import TextIndex, index_texts, with_jaccard_score
from groundswell.operators.validation import (
    MAX_QUERY_LENGTH,
    MAX_SEARCH_RESULTS,
    MIN_QUERY_LENGTH,
)
from groundswell.session import run_concurrently
from groundswell.sources.scratch import materialize

MIN_HIT_SCORE = 3 / 10
MIN_SUGGESTION_SCORE = 3 / 20
MAX_SUGGESTIONS = 5

SUGGESTION_COLUMNS = ("artist_id", "slug", "display_name", "latest_listeners")
HIT_COLUMNS = (
    "artist_id",
    "slug",
    "display_name",
    "size_band",
    "latest_listeners",
    "listener_percentile",
    "weeks_tracked",
    "score",
)

_POPULARITY_ORDER = "latest_listeners DESC, artist_id"
_RELEVANCE_ORDER = f"""name_norm = query DESC, startswith(name_norm, query) DESC, score DESC,
                {_POPULARITY_ORDER}"""


class NameSearch:
    """Match validated search requests (`request_id`, `query`, `result_limit`) to artist names.

    A name is a hit if it is a fuzzy match for the query or has the query as a literal prefix.
    """

    def __init__(self, searches: DataFrame, search_table: DataFrame) -> None:
        self._searches = searches
        # Artists with the same name tie on every query, so only the most popular can be returned.
        candidates = top_per_group(
            search_table, ["name_norm"], _POPULARITY_ORDER, MAX_SEARCH_RESULTS
        )
        self._queries, self._names = index_texts(
            query=aggregate(searches, ["query"], limits="collect_set(result_limit)"),
            name_norm=candidates.drop("rank"),
        )

    def hits(self) -> DataFrame:
        """Return the ranked hits for each distinct `query` and `result_limit`.

        Exact matches rank first, then prefix matches, then higher scores and listener counts.
        """
        queries = self._queries.withColumn("wanted", F.array_max("limits"))
        fuzzy_matches, prefix_matches = run_concurrently(
            queries.sparkSession,
            [
                lambda: self._index.best_matches(
                    queries, MIN_HIT_SCORE, MAX_SEARCH_RESULTS
                ),
                self._best_prefixed,
            ],
        )
        query_lookup = queries.selectExpr("text_id AS query_id", "query", "limits")
        fuzzy_only = fuzzy_matches.join(query_lookup, "query_id").where(
            "NOT startswith(name_norm, query)"
        )
        columns = ("query", "limits", "name_norm", *HIT_COLUMNS)
        matches = fuzzy_only.select(*columns).union(prefix_matches.select(*columns))
        ranked = top_per_group(matches, ["query"], _RELEVANCE_ORDER, MAX_SEARCH_RESULTS)
        exploded = ranked.selectExpr(
            "query", "explode(limits) AS result_limit", "rank", *HIT_COLUMNS
        )
        return exploded.where("rank <= result_limit")

    def suggestions(self, hits: DataFrame | None = None) -> DataFrame:
        """Return lower-scoring matches and the request count for each `query` with no hits.

        A query with no suggestions keeps one row, with rank 0. Pass materialized `hits` to avoid
        recomputing which queries have hits. Otherwise the suggestion search itself drops a query
        as soon as it finds a hit.
        """
        matched = (
            (self._prefix_matches() if hits is None else hits)
            .select("query")
            .distinct()
        )
        unmatched = self._queries.join(matched, "query", "left_anti")
        request_counts = aggregate(
            self._searches, ["query"], requests="count(DISTINCT request_id)"
        )
        with_counts = unmatched.join(request_counts, "query").withColumn(
            "wanted", F.lit(MAX_SUGGESTIONS)
        )
        queries, index = run_concurrently(
            with_counts.sparkSession,
            [lambda: materialize(with_counts), lambda: self._index],
        )
        fuzzy_matches = index.best_matches(
            queries, MIN_SUGGESTION_SCORE, MAX_SUGGESTIONS, enough=MIN_HIT_SCORE
        )
        return (
            queries.selectExpr("text_id AS query_id", "query", "requests")
            .join(fuzzy_matches, "query_id", "left")
            .withColumn("best_score", F.expr("max(score) OVER (PARTITION BY query_id)"))
            .where(F.coalesce("best_score", F.lit(0.0)) < MIN_HIT_SCORE)
            .selectExpr(
                "query", "coalesce(rank, 0) AS rank", *SUGGESTION_COLUMNS, "requests"
            )
        )

    @cached_property
    def _index(self) -> TextIndex:
        return TextIndex(
            self._names, [F.desc("latest_listeners"), "artist_id"], self._queries
        )

    def _prefix_matches(self) -> DataFrame:
        """Pair each `query` with the `text_id` of every name that starts with it."""
        lengths_sql = f"sequence({MIN_QUERY_LENGTH}, least(length(name_norm), {MAX_QUERY_LENGTH}))"
        prefixes = (
            self._names.where(f"length(name_norm) >= {MIN_QUERY_LENGTH}")
            .selectExpr("text_id", "name_norm", f"explode({lengths_sql}) AS length")
            .selectExpr("text_id", "left(name_norm, length) AS query")
        )
        queries = self._queries.select("query")
        return lookup_join(prefixes, queries, ["query"], ["text_id"], "left_semi")

    def _best_prefixed(self) -> DataFrame:
        """Return each query's top prefix matches, joining artist details only after ranking."""
        queries = self._queries.selectExpr("query", "limits", "trigrams AS typed")
        matches = lookup_join(
            materialize(self._prefix_matches()), queries, ["query"], ["text_id"]
        )
        ranking_columns = (
            "text_id",
            "name_norm",
            "trigrams",
            "latest_listeners",
            "artist_id",
        )
        candidates = matches.join(self._names.select(*ranking_columns), "text_id")
        scored = with_jaccard_score(candidates, "typed", "trigrams")
        ranked = top_per_group(scored, ["query"], _RELEVANCE_ORDER, MAX_SEARCH_RESULTS)
        top_matches = ranked.select("query", "limits", "text_id", "score")
        return materialize(top_matches.join(self._names.drop("trigrams"), "text_id"))
