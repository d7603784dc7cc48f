"""Similarity join keys, extended one trigram at a time until none yields many candidate pairs.

With trigrams ordered from rare to common, two texts join on the key made of their first shared
trigrams (prefix filtering with adaptive signatures, after Wang, Li and Feng 2012). A text emits a
key only if enough trigrams remain, after those it skips, to reach the score threshold.

Extending keys multiplies rows, but an extended key only matches texts that share its parent key.
So rows are shuffled as soon as their key fits in a task, then extended and joined locally.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce
from math import ceil, factorial, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundswell.frames import aggregate, with_column_evaluated_once, union_all
from groundswell.operators.ranking import top_per_group
from groundswell.operators.skew import fits_broadcast, lookup_join, tiled_join
from groundswell.session import get_shuffle_partitions
from groundswell.sources.scratch import materialize, store

# Lets a join reuse partitioning on a subset of its join keys, which avoids another shuffle.
JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# A key yielding more than MAX_PAIRS pairs is extended by a trigram if that is worth the extra rows.
# A key with more than _MAX_ROWS rows is too large for one task and is always extended.
MAX_PAIRS = 128
_MAX_ROWS = 1 << 16

# Each task holds its query rows in memory, so the task count targets this many rows per task. A key
# fits in a task only if it cannot exceed this limit within the levels added by one query plan.
_ROWS_PER_TASK = 1 << 19
_LEVELS_PER_PLAN = 3

# Keys that fit in a task are counted on a 1-in-N sample of texts. Sampling cannot lose matches.
_SAMPLE_STRIDE = 8

# Columns holding the 64-bit words of the bit mask that trigrams are also hashed into.
_WORDS = ("word0", "word1", "word2", "word3")

# Hash buckets for counting trigram frequency. Any consistent ordering gives the same matches.
_FREQUENCY_BUCKETS = 1 << 16

# Tolerance on bounds, so that rounding errors cannot prune a pair exactly at the threshold.
_EPSILON = 1e-9

_OWNER_COLUMNS = ("asks", "id", "wanted", "size", "floor", "trigrams", *_WORDS)

# Each counted key's contribution to the metrics of its `Level`.
_LEVEL_METRICS = {
    "pairs": "if(all_spent, 0, pairs)",
    "offers": "if(all_spent OR pairs = 0, 0, offers)",
    "spent_pairs": "if(all_spent, pairs, 0)",
}


def signature_columns(*dfs: DataFrame, with_mask: bool = True) -> dict[str, Column]:
    """Build columns for `size`, the bit mask, and `trigrams` sorted rarest first across `dfs`."""
    bucket_sql = f"hash(gram) & {_FREQUENCY_BUCKETS - 1}"
    grams = union_all(df.selectExpr("explode(trigrams) AS gram") for df in dfs)
    bucket_counts = aggregate(
        grams.selectExpr(f"{bucket_sql} AS slot"), ["slot"], uses="count(*)"
    )
    log_frequencies = bytearray(_FREQUENCY_BUCKETS)
    for bucket, log_frequency in bucket_counts.selectExpr(
        "slot", "int(4 * log2(uses))"
    ).collect():
        log_frequencies[bucket] = log_frequency

    def build_sort_key(gram: Column) -> Column:
        log_frequency = F.substring(
            F.lit(log_frequencies),
            F.hash(gram).bitwiseAND(_FREQUENCY_BUCKETS - 1) + 1,
            1,
        )
        return F.struct(log_frequency.alias("grade"), gram.alias("gram"))

    bit_template = f"if(pmod(hash(gram) >> 6, {len(_WORDS)}) = {{}}, shiftleft(1L, hash(gram) & 63), 0)"
    mask_template = f"aggregate(trigrams, 0L, (word, gram) -> word | {bit_template})"
    return {
        "size": F.size("trigrams"),
        "trigrams": F.sort_array(F.transform("trigrams", build_sort_key))["gram"],
        **{
            word: F.expr(mask_template.format(index))
            for index, word in enumerate(_WORDS)
            if with_mask
        },
    }


@dataclass(frozen=True)
class Keys:
    """Signature `rows`, one per join key emitted by a query (`asks` is true) or an indexed text.

    `path` holds the full key and `key` its hash. Equal hashes only produce a candidate pair, which
    is then scored on its full trigram sets. The joins return `query_id`, `wanted`, `id` and
    `score`, and may contain duplicate pairs.

    In addition to the `signature_columns`, each row has its query or text `id`, the number of
    matches requested (`wanted`) and the score threshold (`floor`). `passed` counts the trigrams
    consumed, `room` is the maximum possible overlap under this key and `need` is the minimum
    required. `is_spent` marks a terminal key, which covers pairs that share no further trigrams.

    `rows` is the result of applying `steps` to `roots`; a join replays them after its shuffle.
    Steps are deferred this way only once `fit_tasks` is true. `most_rows` is an upper estimate of
    the query row count, and `levels` counts the trigrams added since the last materialization.
    """

    rows: DataFrame
    roots: DataFrame
    most_rows: int
    steps: tuple[Callable[[DataFrame], DataFrame], ...] = ()
    fit_tasks: bool = False
    levels: int = 0

    @classmethod
    def of_one_trigram(
        cls, queries: DataFrame, texts: DataFrame, floor: float, num_query_trigrams: int
    ) -> "Keys":
        """Build single-trigram keys, prefixed with a letter for the text's power-of-two size class.

        Each query has its own `floor` column, which is at least the `floor` argument.
        """
        min_size = f"ceil(floor * size - {_EPSILON})"
        max_size = f"floor(size / floor + {_EPSILON})"
        min_class, max_class = (
            _size_class(f"if(asks, {size}, size)") for size in (min_size, max_size)
        )
        sides = [
            queries.selectExpr("*", "true AS asks"),
            texts.selectExpr(
                "*", "false AS asks", "0 AS wanted", f"{floor!r}D AS floor"
            ),
        ]
        rows = _extend_keys(
            union_all(sides)
            .where("size > 0")
            .selectExpr("*", f"explode(sequence({min_class}, {max_class})) AS class")
            .selectExpr(
                *_OWNER_COLUMNS,
                "chr(65 + class) AS path",
                "bigint(class) AS key",
                "0 AS passed",
                "bigint(NULL) AS last_skipped",
                "size AS room",
                f"{_min_overlap_sql('floor', 'if(asks, shiftleft(1, class), 0)')} AS need",
                "true AS is_crowded",
                "true AS is_large",
            )
        )
        return cls(rows, rows, most_rows=num_query_trigrams * ceil(1 - 2 * log2(floor)))

    @property
    def is_deep(self) -> bool:
        """Whether `with_floors` must materialize the rows before keys are extended again."""
        return self.levels >= _LEVELS_PER_PLAN

    @property
    def least_tasks(self) -> int:
        """The minimum number of tasks needed to hold all query rows in memory."""
        return self.most_rows // _ROWS_PER_TASK + 1

    def where(self, condition: str) -> "Keys":
        """Filter the rows by a SQL condition."""
        return self._then(lambda rows: rows.where(condition))

    def counted(self, pairs_per_row: int) -> list["Level"]:
        """Flag new keys as hot if they yield over `pairs_per_row` pairs per row of their extension.

        Returns a level of keys that fit in a task, followed by a level of oversized keys, if any.
        Keys not yet known to fit are counted exactly. The exact count also drops large keys found
        on only one side, and tightens each row's bounds using the other side's actual sizes and
        score thresholds.
        """
        new_rows = self.rows.where("is_crowded")
        hot_keys = store(
            (
                _estimate_hot_keys(new_rows, pairs_per_row)
                if self.fit_tasks
                else _exact_hot_keys(new_rows, pairs_per_row)
            ),
            **{
                f"{name}_{fits_task}": f"coalesce(sum(if(fits_task = {fits_task}, {expr}, 0)), 0)"
                for name, expr in _LEVEL_METRICS.items()
                for fits_task in (True, False)
            },
        )
        keys = self._then(
            partial(_flag_hot_keys, crowded=hot_keys.frame, is_exact=not self.fit_tasks)
        )
        # A broadcast join is cheaper to recompute than to materialize, and preserves partitioning.
        keys = keys if fits_broadcast(hot_keys.frame) else keys._stored()

        def build_level(fits_task: bool) -> Level:
            metrics = {
                name: hot_keys.figures[f"{name}_{fits_task}"] for name in _LEVEL_METRICS
            }
            level_keys = (
                keys if self.fit_tasks else keys.where(f"is_large <> {fits_task}")
            )
            max_rows = self.most_rows + metrics["offers"]
            return Level(
                replace(level_keys, fit_tasks=fits_task, most_rows=max_rows), **metrics
            )

        has_large_keys = any(
            hot_keys.figures[f"{name}_False"] for name in _LEVEL_METRICS
        )
        return (
            [build_level(True), build_level(False)]
            if has_large_keys
            else [build_level(True)]
        )

    def with_floors(self, floors: DataFrame) -> "Keys":
        """Raise query score thresholds from `floors`, a materialized table of `id` and `raised`."""
        keys = self._then(partial(_raise_score_thresholds, floors=floors))
        can_defer = self.fit_tasks and not self.is_deep and fits_broadcast(floors)
        return keys if can_defer else keys._stored()

    def lengthened(self) -> "Keys":
        """Explode each row of a hot key into one row per trigram that could be shared next.

        A row that can skip all its remaining trigrams also emits a terminal (`is_spent`) key.
        """
        return replace(self._then(_extend_keys), levels=self.levels + 1)

    def joined(self) -> DataFrame:
        """Return the matches for keys that are not hot. Evaluate them under `JOIN_SETTINGS`."""
        num_partitions = max(
            get_shuffle_partitions(self.rows.sparkSession), self.least_tasks
        )
        # Sorting improves memory locality for rows that will be joined.
        partitioned = (
            self.roots.withColumn("root", F.hash("key"))
            .repartition(num_partitions, "root")
            .sortWithinPartitions("root")
        )
        rows = reduce(DataFrame.transform, self.steps, partitioned)
        # Spark packs two int join keys into one long, which is its fastest join path.
        queries, texts = _split_join_sides(
            rows.withColumn("leaf", F.hash("key")), "root", "leaf"
        )
        return _scored(queries.hint("shuffle_hash").join(texts, ["root", "leaf"]))

    def joined_in_tiles(self) -> DataFrame:
        """Return the matches using a tiled join, which handles keys of any size."""
        return _scored(
            tiled_join(*_split_join_sides(self.rows, "key"), "key", ["l_id"], ["r_id"])
        )

    def joined_to_shortest(self, most: int) -> DataFrame:
        """Match queries to the `most` shortest texts per key, breaking ties by lowest id.

        These outrank all other texts that share only the key's trigrams with a query.
        """
        return self._join_shortest(self.rows.where("asks"), most)

    def probed(self, most: int) -> DataFrame:
        """Run `joined_to_shortest` on only the highest-`room` key per query and size class."""
        query_rows = self.rows.where("asks")
        best_keys = top_per_group(
            query_rows, ["id", "left(path, 1)"], "room DESC, key", 1
        )
        return self._join_shortest(best_keys.drop("rank"), most)

    def _join_shortest(self, query_rows: DataFrame, most: int) -> DataFrame:
        shortest = top_per_group(
            self.rows.where("NOT asks"), ["path"], "size, id", most
        )
        queries, texts = _split_join_sides(
            materialize(query_rows.union(shortest.drop("rank"))), "key"
        )
        return _scored(lookup_join(queries, texts, ["key"], spread_by=["l_id"]))

    def _then(self, step: Callable[[DataFrame], DataFrame]) -> "Keys":
        rows = step(self.rows)
        if self.fit_tasks:
            return replace(self, rows=rows, steps=(*self.steps, step))
        return replace(self, rows=rows, roots=rows)

    def _stored(self) -> "Keys":
        materialized = materialize(self.rows)
        return replace(self, rows=materialized, roots=materialized, steps=(), levels=0)


@dataclass(frozen=True)
class Level:
    """Counted `keys`, with hot keys flagged in the `is_crowded` column.

    `pairs` is the number of candidate pairs under hot keys, and `offers` the number of rows that
    extending them would produce. Terminal keys cannot be extended; `spent_pairs` counts the pairs
    under the large ones.
    """

    keys: Keys
    pairs: float
    offers: int
    spent_pairs: float


def _size_class(size: str) -> str:
    return f"int(log2({size} + 0.5D))"


def _min_overlap_sql(floor: str, min_other_size: str) -> str:
    """Return SQL for the overlap needed to score `floor`, given the other text's minimum size."""
    union_size = f"greatest(size, (size + {min_other_size}) / (1 + {floor}))"
    return f"int(ceil({floor} * {union_size} - {_EPSILON}))"


def _aggregate_key_stats(rows: DataFrame, weight: int, **extra_aggs: str) -> DataFrame:
    return aggregate(
        rows,
        ["key"],
        pairs=f"{weight**2}D * count_if(asks) * count_if(NOT asks)",
        offers=f"{weight} * sum(room - need + 1)",
        all_spent="every(is_spent)",
        **extra_aggs,
    )


def _exact_hot_keys(rows: DataFrame, pairs_per_row: int) -> DataFrame:
    """Find hot keys and large one-sided keys, with their minimum sizes and score thresholds."""
    # A row that may skip s trigrams expands to at most (s + n choose n) rows in n levels.
    binomial_numerator = " * ".join(
        f"double(room - need + {n + 1})" for n in range(_LEVELS_PER_PLAN)
    )
    max_expanded_rows = (
        f"sum(if(asks, {binomial_numerator}, 0)) / {factorial(_LEVELS_PER_PLAN)}"
    )
    key_stats = _aggregate_key_stats(
        rows,
        weight=1,
        rows_under="count(*)",
        fits_task=f"count(*) <= {_MAX_ROWS} AND {max_expanded_rows} <= {_ROWS_PER_TASK}",
        query_size="min(if(asks, size, NULL))",
        text_size="min(if(asks, NULL, size))",
        least_floor="min(if(asks, floor, NULL))",
    )
    should_extend_or_drop = (
        f"pairs = 0 OR pairs > {pairs_per_row} * offers OR rows_under > {_MAX_ROWS}"
    )
    return key_stats.where(
        f"greatest(pairs, rows_under) > {MAX_PAIRS} AND ({should_extend_or_drop})"
    )


def _estimate_hot_keys(rows: DataFrame, pairs_per_row: int) -> DataFrame:
    """Estimate the hot keys from a sample of queries and texts."""
    sample = rows.where(f"xxhash64(id) % {_SAMPLE_STRIDE} = 0")
    key_stats = _aggregate_key_stats(sample, _SAMPLE_STRIDE, fits_task="true")
    return key_stats.where(f"pairs > greatest({MAX_PAIRS}, {pairs_per_row} * offers)")


def _flag_hot_keys(rows: DataFrame, crowded: DataFrame, is_exact: bool) -> DataFrame:
    with_stats = lookup_join(rows, crowded, ["key"], ["id"], "left")
    if is_exact:
        min_overlap = _min_overlap_sql(
            "greatest(floor, least_floor)", "if(asks, text_size, query_size)"
        )
        with_stats = with_stats.withColumns(
            {
                "need": F.expr(f"greatest(need, {min_overlap})"),
                "is_large": F.expr("fits_task IS FALSE"),
            }
        ).where("room >= need AND NOT pairs <=> 0")
    is_hot = F.expr("pairs IS NOT NULL AND NOT is_spent")
    return with_stats.withColumn("is_crowded", is_hot).selectExpr(*rows.columns)


def _raise_score_thresholds(rows: DataFrame, floors: DataFrame) -> DataFrame:
    return (
        rows.join(floors.withColumn("asks", F.lit(True)), ["id", "asks"], "left")
        .withColumn("floor", F.greatest("floor", "raised"))
        .withColumn("need", F.expr(f"greatest(need, {_min_overlap_sql('floor', '0')})"))
        .where("room >= need")
        .drop("raised")
    )


def _extend_keys(rows: DataFrame) -> DataFrame:
    num_extensions = "if(is_crowded, least(room - need, size - passed) + 1, 1)"
    next_gram = "get(trigrams, passed + skipped)"
    updated_columns = {
        "key": f"if(is_crowded, xxhash64(key, {next_gram}), key)",
        "path": f"if(is_crowded, path || ',' || coalesce(hex({next_gram}), ''), path)",
        "passed": "passed + skipped + int(is_crowded)",
        "is_spent": "passed + skipped + int(is_crowded) > size",
        "room": "room - skipped",
        "last_skipped": "if(skipped > 0, trigrams[passed + skipped - 1], last_skipped)",
    }
    exploded = rows.selectExpr(
        "*", f"posexplode(array_repeat(true, {num_extensions})) AS (skipped, _)"
    )
    return exploded.selectExpr(
        *(name for name in rows.columns if name not in updated_columns),
        *(f"{expr} AS {name}" for name, expr in updated_columns.items()),
    )


def _split_join_sides(rows: DataFrame, *key: str) -> tuple[DataFrame, ...]:
    """Split into query and text rows, prefixing their non-key columns with `l_` and `r_`."""
    columns = (*_OWNER_COLUMNS, "room", "last_skipped")
    return tuple(
        rows.where(condition).selectExpr(
            *key, *(f"{name} AS {prefix}_{name}" for name in columns)
        )
        for condition, prefix in (("asks", "l"), ("NOT asks", "r"))
    )


def _scored(pairs: DataFrame) -> DataFrame:
    """Prune pairs by overlap bounds and bit masks, then filter the rest by Jaccard score.

    Pairs whose rows skipped the same trigram are dropped, as they also join on an earlier key.
    """
    hamming_distance = " + ".join(f"bit_count(l_{word} ^ r_{word})" for word in _WORDS)
    max_overlap = (
        f"least(l_room, r_room, (l_size + r_size - ({hamming_distance})) >> 1)"
    )
    candidates = pairs.where(
        f"{max_overlap} * (1 + l_floor) >= l_floor * (l_size + r_size) - {_EPSILON}"
    )
    candidates = candidates.where("(l_last_skipped = r_last_skipped) IS NOT TRUE")
    return (
        with_column_evaluated_once(
            candidates, "shared", "size(array_intersect(l_trigrams, r_trigrams))"
        )
        .selectExpr("*", "shared / (l_size + r_size - shared) AS score")
        .where("score >= l_floor")
        .selectExpr("l_id AS query_id", "l_wanted AS wanted", "r_id AS id", "score")
    )
