"""Exact top-k trigram similarity search that avoids comparing every query with every text."""

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundswell.frames import aggregate, with_column_evaluated_once, union_all
from groundswell.functions.names import trigram_codes
from groundswell.operators.bitmaps import find_bitmap_matches
from groundswell.operators.ranking import top_per_group
from groundswell.operators.signatures import (
    JOIN_SETTINGS,
    Keys,
    Level,
    signature_columns,
)
from groundswell.operators.skew import lookup_join
from groundswell.session import (
    run_concurrently,
    default_settings,
    get_shuffle_partitions,
)
from groundswell.sources.scratch import materialize, materialize_all, store

# These affect performance only. Up to `FEW_PAIRS` per task, joining is cheaper than counting again.
# Above `MANY_PAIRS`, it pays to rank the matches found so far before shuffling more data.
FEW_PAIRS = 1 << 19
MANY_PAIRS = 1 << 22

# Texts that share a shingle of this many consecutive trigrams are likely to be similar. Scoring
# them first is worth the extra jobs once the queries exceed `MANY_TRIGRAMS` in total.
_SHINGLE_LENGTHS = (4, 7)
MANY_TRIGRAMS = 1 << 17

# Above this many texts, there are too many pairs to join as rows, so they are counted in bitmaps.
# Both strategies find the same matches, but the join starts no Python workers.
MANY_TEXTS = 1 << 13

# Sentinel threshold that no score can reach.
_CLOSED_THRESHOLD = 2


def with_jaccard_score(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Add the Jaccard similarity of two trigram arrays as `score`; 0 if both are empty."""
    with_overlap = with_column_evaluated_once(
        pairs, "shared", f"size(array_intersect({left_col}, {right_col}))"
    )
    score_expr = (
        f"shared / greatest(size({left_col}) + size({right_col}) - shared, 1) AS score"
    )
    return with_overlap.selectExpr(*pairs.columns, score_expr)


def index_texts(**frames: DataFrame) -> list[DataFrame]:
    """Materialize each DataFrame with `text_id` and `trigrams`; its keyword is the text column."""
    row_id = F.monotonically_increasing_id()
    return materialize_all(
        *(
            df.withColumns({"text_id": row_id, "trigrams": trigram_codes(text_col)})
            for text_col, df in frames.items()
        )
    )


class TextIndex:
    """Index over texts from `index_texts`. Signatures are built once and reused across searches.

    Ties are ordered by `tie_break`. The expected `queries` help identify rare trigrams.
    """

    def __init__(
        self, texts: DataFrame, tie_break: Sequence[Column | str], queries: DataFrame
    ) -> None:
        self._texts = texts
        self._tie_break = tie_break
        self._is_large = texts.count() > MANY_TEXTS
        self._signature = signature_columns(
            queries, texts, with_mask=not self._is_large
        )
        self._tasks = get_shuffle_partitions(texts.sparkSession)

    @cached_property
    def _signed(self) -> DataFrame:
        """Texts with signatures. `id` follows tie-break order, so ranking needs no extra column."""
        return materialize(
            self._texts.repartitionByRange(self._tasks, *self._tie_break)
            .sortWithinPartitions(*self._tie_break)
            .withColumns({"id": F.monotonically_increasing_id(), **self._signature})
        )

    def best_matches(
        self,
        queries: DataFrame,
        min_score: float,
        most: int,
        enough: float = _CLOSED_THRESHOLD,
    ) -> DataFrame:
        """Return each query's exact top matches that score at least `min_score`.

        Queries come from `index_texts`. Their `wanted` column is the number of matches to return,
        and must not exceed `most`. Returns `query_id`, `score`, `rank` and the columns of `texts`.

        A query may stop early once a match scores at least `enough`. Its first row is then only
        guaranteed to reach that score. Scoring a few likely candidates first resolves most such
        queries and raises the score threshold (`floor`) of the rest, so that few queries emit all
        the join keys that a low `min_score` requires.
        """
        if not 0 < min_score <= 1:
            raise ValueError("min_score must be above 0 and at most 1")
        query_signatures = (
            queries.selectExpr("text_id AS id", "wanted", "trigrams")
            .repartition(self._tasks, "id")
            .withColumns({"floor": F.lit(float(min_score)), **self._signature})
        )
        size_aggs = {
            "longest": "coalesce(max(size), 0)",
            "total": "coalesce(sum(size), 0)",
        }
        stored_queries, texts = run_concurrently(
            queries.sparkSession,
            [lambda: store(query_signatures, **size_aggs), lambda: self._signed],
        )
        max_text_size = stored_queries.figures["longest"] / min_score + 1
        candidates = texts.where(f"size <= {max_text_size}").select(
            "id", *self._signature
        )
        top_matches = _TopMatches(most, enough)
        if top_matches.can_close and stored_queries.figures["total"] > MANY_TRIGRAMS:
            top_matches.add(
                self._likely_matches(queries).where(F.col("score") >= min_score)
            )
            with_thresholds = stored_queries.frame.join(
                top_matches.floors(), "id", "left"
            )
            with_thresholds = with_thresholds.withColumn(
                "floor", F.greatest("floor", "raised")
            ).drop("raised")
            stored_queries = store(
                with_thresholds.where(f"floor < {_CLOSED_THRESHOLD}"), **size_aggs
            )
        if self._is_large:
            top_matches.add(
                find_bitmap_matches(stored_queries.frame, candidates, min_score)
            )
        else:
            keys = Keys.of_one_trigram(
                stored_queries.frame,
                candidates,
                min_score,
                stored_queries.figures["total"],
            )
            _search_level(top_matches, keys)
        ranked = top_matches.ranked().drop("wanted")
        text_details = texts.select("id", *self._texts.columns)
        return lookup_join(ranked, text_details, ["id"], spread_by=["query_id"]).drop(
            "id"
        )

    def _likely_matches(self, queries: DataFrame) -> DataFrame:
        """Score each query against the shortest text containing each of its shingles.

        This yields at most one pair per query shingle, however many texts share it.
        """
        shortest_texts = aggregate(
            _hash_shingles(self._texts), ["run"], text_id="min_by(text_id, size)"
        )
        query_shingles = _hash_shingles(queries).selectExpr(
            "text_id AS query_id", "run"
        )
        shingle_matches = lookup_join(
            query_shingles, shortest_texts, ["run"], spread_by=["query_id"]
        )
        pairs = materialize(shingle_matches.select("query_id", "text_id").distinct())
        texts = self._signed.select("text_id", "id", "trigrams")
        query_trigrams = queries.selectExpr(
            "text_id AS query_id", "wanted", "trigrams AS typed"
        )
        joined = lookup_join(pairs, texts, ["text_id"], ["query_id"]).join(
            query_trigrams, "query_id"
        )
        return with_jaccard_score(joined, "typed", "trigrams").select(
            "query_id", "wanted", "id", "score"
        )


def _hash_shingles(texts: DataFrame) -> DataFrame:
    """Hash each trigram shingle as `run`. A text shorter than the shingle is hashed whole."""
    return (
        texts.selectExpr("text_id", "trigrams", "size(trigrams) AS size")
        .where("size > 0")
        .selectExpr("*", f"explode(array{_SHINGLE_LENGTHS}) AS length")
        .selectExpr(
            "*", "explode(sequence(1, greatest(size - length + 1, 1))) AS start"
        )
        .selectExpr(
            "text_id", "size", "xxhash64(slice(trigrams, start, length)) AS run"
        )
    )


def best_matches(
    queries: DataFrame,
    texts: DataFrame,
    min_score: float,
    tie_break: Sequence[Column | str],
    most: int,
) -> DataFrame:
    """Run `TextIndex.best_matches` on texts that are searched only once."""
    return TextIndex(texts, tie_break, queries).best_matches(queries, min_score, most)


class _TopMatches:
    """Accumulates matches and derives the score thresholds that prune the remaining search."""

    def __init__(self, most: int, enough: float) -> None:
        self.most = most
        self.can_close = enough < _CLOSED_THRESHOLD
        self._enough = enough
        self._found: list[DataFrame] = []

    def add(self, matches: DataFrame) -> None:
        """Add scored pairs without evaluating them. Duplicate pairs keep their highest score."""
        self._found.append(matches)

    def ranked(self) -> DataFrame:
        """Evaluate all added matches and keep the top `wanted` for each query."""
        scores = aggregate(
            union_all(self._found), ["query_id", "wanted", "id"], score="max(score)"
        )
        ranked_scores = top_per_group(scores, ["query_id"], "score DESC, id", self.most)
        with default_settings(ranked_scores.sparkSession, JOIN_SETTINGS):
            top_matches = materialize(ranked_scores.where("rank <= wanted"))
        self._found = [top_matches.select(*scores.columns)]
        return top_matches

    def floors(self) -> DataFrame:
        """Return raised thresholds: with `wanted` matches, a query can skip any lower score."""
        early_stop_condition = f"score >= {self._enough!r}D"
        cutoff_rows = self.ranked().where(f"rank = wanted OR {early_stop_condition}")
        thresholds = aggregate(
            cutoff_rows,
            ["query_id"],
            raised=f"max(if({early_stop_condition}, {_CLOSED_THRESHOLD}, score))",
        )
        return thresholds.withColumnRenamed("query_id", "id")


def _search_level(
    top_matches: _TopMatches,
    keys: Keys,
    length: int = 1,
    best_level: Level | None = None,
) -> None:
    """Collect all relevant matches for join keys of `length` trigrams.

    Keys that fit in one task go first, so their matches raise the thresholds for the larger keys.
    """
    # Each extra trigram is less selective, so extending a key requires more pairs per row.
    for level in keys.counted(pairs_per_row=length**2):
        reset_best_level = level.keys.fit_tasks and not keys.fit_tasks
        _join_or_extend_keys(
            top_matches, level, length, None if reset_best_level else best_level
        )


def _join_or_extend_keys(
    top_matches: _TopMatches, level: Level, length: int, best_level: Level | None
) -> None:
    """Extend a level's hot keys (`is_crowded`) by one trigram, and join on all other keys.

    Longer keys cannot separate near-duplicate texts. When a level fails to halve the pair count of
    `best_level`, the best so far, each query first probes a few of those texts to get a threshold
    that prunes most keys. If the keys still come to outnumber the pairs of `best_level`, the search
    falls back to joining that level.
    """
    keys = level.keys
    max_join_pairs = FEW_PAIRS * (keys.least_tasks if keys.fit_tasks else 1)
    if level.spent_pairs > max_join_pairs:
        top_matches.add(keys.where("is_spent").joined_to_shortest(top_matches.most))
        keys = keys.where("NOT is_spent")
    if level.pairs <= max_join_pairs:
        top_matches.add((keys if keys.is_deep else keys.lengthened()).joined())
        return

    cold_keys = keys.where("NOT is_crowded")
    hot_keys = keys.where("is_crowded")
    if is_stalled := best_level is not None and 2 * level.pairs > best_level.pairs:
        top_matches.add(hot_keys.probed(top_matches.most))
        best_level = replace(best_level, offers=best_level.offers + level.offers)
    else:
        best_level = replace(level, keys=hot_keys)
    if best_level.offers > best_level.pairs:
        top_matches.add(cold_keys.joined())
        top_matches.add(
            best_level.keys.with_floors(top_matches.floors()).joined_in_tiles()
        )
        return
    is_large_shuffle = level.pairs > MANY_PAIRS and not keys.fit_tasks
    if (
        is_stalled
        or keys.is_deep
        or is_large_shuffle
        or (top_matches.can_close and length == 1)
    ):
        top_matches.add(cold_keys.joined())
        keys = hot_keys.with_floors(top_matches.floors())
    _search_level(top_matches, keys.lengthened(), length + 1, best_level)
