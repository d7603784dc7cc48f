"""Skew-resistant exact deduplication that never shuffles the duplicates of a very common text.

A Misra-Gries summary finds candidate heavy-hitter digests, and an exact count verifies them. The id
to keep for each is broadcast, so those duplicates are resolved map-side. All other digests are
rare enough for a regular shuffle. Everything runs as Spark SQL.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
space. Null texts equal empty ones, and very long texts are hashed in full. The smallest `doc_id` is
kept, with null ids ordered last.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundswell.frames import aggregate, unique_column_name
from groundswell.llm.rows import TEXT_SQL
from groundswell.operators.sieve import Sieve
from groundswell.sources.scratch import Stored, materialize, store

# The regex skips single spaces, which avoids a replacement for nearly every word.
DIGEST_SQL = rf"sha2(regexp_replace({TEXT_SQL}, r'[ \t-\r]{{2,}}|[\t-\r]', ' '), 256)"

DEFAULT_COUNTERS = 4096

# Limits the input to the single task that merges the per-partition summaries.
_MAX_SUMMARIES = 512


def mark_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Rows with the same id and text each count towards `group_size` and get the same result. Empty
    input produces empty output, and other columns are ignored. `counters` (1 to 10,000) sets the
    size of the Misra-Gries summary and does not affect the result.
    """
    digests = _store_digests(docs)
    return _mark_duplicate_digests(
        digests.frame, _find_heavy_hitters(digests, counters)
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Keep exactly one row per distinct text, even among identical rows, preserving all columns.

    The stored digests identify the ids that have duplicates. All other rows pass through without
    being rehashed or shuffled.
    """
    digest_col, heavy_col, rank_col = (
        unique_column_name(docs, name) for name in ("digest", "winner", "place")
    )
    digests = _store_digests(docs)
    heavy_hitters = _find_heavy_hitters(digests, counters)
    duplicates = _mark_duplicate_digests(digests.frame, heavy_hitters).where(
        "group_size > 1"
    )
    duplicates = store(duplicates.select("doc_id"), ids="count(*)")
    digests.discard()
    id_filter = Sieve(duplicates.frame, "doc_id", duplicates.figures["ids"])

    keyed = id_filter.caught(docs, "doc_id").withColumn(digest_col, F.expr(DIGEST_SQL))
    is_duplicate = F.expr(
        f"{digest_col} = {heavy_col}.text_sha256 AND NOT doc_id <=> {heavy_col}.keep_id"
    )
    remaining = keyed.join(
        F.broadcast(heavy_hitters.select(F.struct("*").alias(heavy_col))),
        is_duplicate,
        "anti",
    )
    window = Window.partitionBy(digest_col).orderBy(F.asc_nulls_last("doc_id"))
    deduplicated = remaining.withColumn(rank_col, F.row_number().over(window)).where(
        F.col(rank_col) == 1
    )
    return id_filter.passed(docs, "doc_id").union(
        deduplicated.drop(digest_col, rank_col)
    )


def _mark_duplicate_digests(digests: DataFrame, heavy_hitters: DataFrame) -> DataFrame:
    heavy_hitters = F.broadcast(heavy_hitters)
    window = Window.partitionBy("text_sha256")
    infrequent = digests.join(heavy_hitters, "text_sha256", "left_anti").withColumns(
        {
            "keep_id": F.min("doc_id").over(window),
            "group_size": F.count("*").over(window),
        }
    )
    return (
        digests.join(heavy_hitters, "text_sha256")
        .unionByName(infrequent)
        .selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AS kept",
            "text_sha256",
        )
    )


def _store_digests(docs: DataFrame) -> Stored:
    return store(
        docs.selectExpr("doc_id", f"{DIGEST_SQL} AS text_sha256"), rows="count(*)"
    )


def _find_heavy_hitters(digests: Stored, counters: int) -> DataFrame:
    """Return `keep_id` and `group_size` for each duplicated digest in over 1/`counters` of rows.

    `freqItems` builds a Misra-Gries summary of `counters` entries per partition and merges them.
    The summary has no false negatives, and its size bounds both broadcasts.
    """
    if not 1 <= counters <= 10_000:
        raise ValueError("counters must be between 1 and 10,000")
    coalesced = digests.frame.coalesce(_MAX_SUMMARIES)
    summary = coalesced.freqItems(["text_sha256"], support=1 / counters).toDF(
        "candidates"
    )
    candidates = materialize(summary.selectExpr("explode(candidates) AS text_sha256"))
    counts = aggregate(
        digests.frame.join(F.broadcast(candidates), "text_sha256", "left_semi"),
        ["text_sha256"],
        keep_id="min(doc_id)",
        group_size="count(*)",
    )
    return materialize(
        counts.where(f"group_size > {max(digests.figures['rows'] // counters, 1)}")
    )
