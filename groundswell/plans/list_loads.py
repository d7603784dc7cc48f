"""Incremental loads of the landed artist lists: charts, genres, countries and similar artists.

Each load atomically commits its rows, the artists they reference and its rejected entries. Only
new rows are inserted, so loads are idempotent and safe to interrupt or rerun. Failed responses
yield no entries. Every load returns the rows it inserted or, in a dry run, would insert.
`marks` are committed with the load so that callers can checkpoint their progress.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.frames import aggregate
from groundswell.operators.identity import MENTION_ORDER, Resolution, resolve_mentions
from groundswell.operators.keyed import find_new_rows, first_per_key, upsert_rows
from groundswell.operators.ranking import with_sequential_ids
from groundswell.operators.responses import (
    CHART_LIST,
    COUNTRY_LIST,
    GENRE_LIMIT,
    GENRE_LIST,
    SIMILAR_LIST,
    genre_vocabulary,
    list_entries,
    resolve_lookups,
)
from groundswell.operators.skew import lookup_join
from groundswell.plans.worklists import artists_without_edges, similarity_worklist
from groundswell.session import run_concurrently
from groundswell.sources.schemas import NATURAL_KEYS
from groundswell.sources.scratch import materialize
from groundswell.sources.warehouse import Append, Replace, Warehouse, Write

CommitMarks = Mapping[str, Any] | None

SIMILAR_CLAIMS = "similar_mbid_claims"


@dataclass(frozen=True)
class _RankedListTables:
    """Table names for one kind of ranked list. Column names are derived from `kind`."""

    kind: str
    lists: str
    members: str


_GENRE_TABLES = _RankedListTables("genre", "genres", "genre_artists")
_COUNTRY_TABLES = _RankedListTables("country", "countries", "country_artists")


def resolve_entries(
    warehouse: Warehouse,
    entries: DataFrame,
    required: str | None = None,
    claims: DataFrame | None = None,
) -> Resolution:
    """Resolve parsed list entries to artists, first rejecting those with a null `required` field."""
    reason_expr = (
        f"if({required} IS NULL, 'bad_{required}', NULL)"
        if required
        else "string(NULL)"
    )
    mentions = entries.withColumn("reason", F.expr(reason_expr))
    artists = warehouse.read("artists")
    last_id = warehouse.last_id("artists")
    return resolve_mentions(mentions, artists, last_id, claims)


def record_rejections(
    warehouse: Warehouse, load_name: str, resolution: Resolution
) -> Write:
    """Return a write that appends a load's rejected entries, skipping any already recorded."""
    rejected = resolution.rejected.select(
        F.lit(load_name).alias("load"), *MENTION_ORDER, "name", "mbid", "reason"
    )
    return warehouse.append_absent(
        "rejected_entries", rejected, ["load", *MENTION_ORDER]
    )


def _commit_load(
    warehouse: Warehouse,
    load_name: str,
    resolution: Resolution,
    writes: list[Write],
    marks: CommitMarks,
) -> None:
    if not resolution.changed_artists.isEmpty():
        artists = upsert_rows(
            warehouse.read("artists"), resolution.changed_artists, ["id"]
        )
        writes = [*writes, Replace("artists", artists)]
    warehouse.commit(
        *writes, record_rejections(warehouse, load_name, resolution), marks=marks
    )


def upsert_artists(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Upsert the artists mentioned in any list and record each mention's resolved artist ID."""
    resolution = resolve_entries(warehouse, list_entries(responses))
    resolved_mentions = resolution.accepted.select(*MENTION_ORDER, "artist_id")
    writes = [
        warehouse.append_absent("artist_mentions", resolved_mentions, MENTION_ORDER)
    ]
    _commit_load(warehouse, "artists", resolution, writes, None)
    return resolution.changed_artists


def load_charts(
    warehouse: Warehouse,
    responses: DataFrame,
    pages: tuple[int, int] | None = None,
    dry_run: bool = False,
    marks: CommitMarks = None,
) -> DataFrame:
    """Load chart positions, optionally limited to an inclusive range of `pages`."""
    chart_responses = responses.where(f"method = '{CHART_LIST}' AND page IS NOT NULL")
    if pages is not None:
        chart_responses = chart_responses.where(F.col("page").between(*pages))
    resolution = resolve_entries(warehouse, list_entries(chart_responses))
    positions = resolution.accepted.selectExpr(
        *MENTION_ORDER,
        "artist_id",
        "stored_artist_id",
        "name_key",
        "page",
        "position AS rank",
        "run_date AS snapshot_date",
    )
    new_positions = _new_rows(warehouse, "weekly_charts", positions)
    if not dry_run:
        _commit_load(
            warehouse,
            "charts",
            resolution,
            [Append("weekly_charts", new_positions)],
            marks,
        )
    return new_positions.select(
        "name_key", "page", "rank", "snapshot_date", "stored_artist_id"
    )


def load_genres(
    warehouse: Warehouse,
    responses: DataFrame,
    genre_limit: int = GENRE_LIMIT,
    dry_run: bool = False,
    marks: CommitMarks = None,
) -> DataFrame:
    """Load each run's first `genre_limit` genres and their ranked artists."""
    vocabulary = materialize(
        genre_vocabulary(responses, genre_limit).selectExpr(
            "run_date", "genre AS subject"
        )
    )
    genre_responses = responses.where(f"method = '{GENRE_LIST}'")
    entries = lookup_join(
        list_entries(genre_responses),
        vocabulary,
        ["run_date", "subject"],
        MENTION_ORDER,
        keys_like=genre_responses,
    )
    return _load_ranked_lists(
        warehouse, _GENRE_TABLES, vocabulary, entries, dry_run, marks
    )


def load_countries(
    warehouse: Warehouse,
    responses: DataFrame,
    countries: Sequence[str] | None = None,
    dry_run: bool = False,
    marks: CommitMarks = None,
) -> DataFrame:
    """Load the requested countries and their ranked artists, optionally limited to `countries`."""
    country_responses = responses.where(
        f"method = '{COUNTRY_LIST}' AND subject IS NOT NULL"
    )
    if countries is not None:
        country_responses = country_responses.where(F.col("subject").isin(*countries))
    return _load_ranked_lists(
        warehouse,
        _COUNTRY_TABLES,
        country_responses,
        list_entries(country_responses),
        dry_run,
        marks,
    )


def _load_ranked_lists(
    warehouse: Warehouse,
    tables: _RankedListTables,
    subjects: DataFrame,
    entries: DataFrame,
    dry_run: bool,
    marks: CommitMarks,
) -> DataFrame:
    """Insert a list for each new `subject`, and the new list members found in `entries`."""
    kind = tables.kind
    existing_lists = warehouse.read(tables.lists)
    new_subjects = aggregate(
        subjects.withColumnRenamed("subject", kind), [kind], fetched_at="min(run_date)"
    ).join(existing_lists, kind, "left_anti")
    new_lists, resolution = run_concurrently(
        warehouse.spark,
        [
            lambda: with_sequential_ids(
                new_subjects, warehouse.last_id(tables.lists), [kind]
            ),
            lambda: resolve_entries(warehouse, entries, required="list_rank"),
        ],
    )
    list_ids = (
        existing_lists.withColumn("is_new", F.lit(False))
        .unionByName(new_lists.withColumn("is_new", F.lit(True)))
        .selectExpr(kind, f"id AS {kind}_id", f"is_new AS new_{kind}")
    )
    accepted = resolution.accepted.selectExpr(
        *MENTION_ORDER,
        "artist_id",
        "stored_artist_id",
        "name_key",
        f"subject AS {kind}",
        f"list_rank AS rank_in_{kind}",
        "run_date AS fetched_at",
    )
    subject_keys = resolution.mentions.selectExpr(f"subject AS {kind}")
    members = lookup_join(
        accepted, list_ids, [kind], MENTION_ORDER, keys_like=subject_keys
    )
    new_members = _new_rows(warehouse, tables.members, members)
    if not dry_run:
        writes = [Append(tables.lists, new_lists), Append(tables.members, new_members)]
        _commit_load(warehouse, tables.lists, resolution, writes, marks)
    return new_members.select(
        kind,
        "name_key",
        "stored_artist_id",
        f"new_{kind}",
        f"rank_in_{kind}",
        "fetched_at",
    )


def load_similar(
    warehouse: Warehouse,
    responses: DataFrame,
    limit: int | None = None,
    dry_run: bool = False,
    marks: CommitMarks = None,
) -> DataFrame:
    """Load similarity lists for tracked artists that have none, optionally only the first `limit`.

    Artists created by this load are not tracked; otherwise the crawl would grow without bound.
    Later runs skip lists that are already loaded, so the names those lists assigned to new MBIDs
    are persisted as claims. This ensures that an entry rejected for its MBID stays rejected.
    """
    if limit is None:
        pending_artists = artists_without_edges(warehouse)
    else:
        pending_artists = similarity_worklist(warehouse).where(
            f"fetch_order <= {limit}"
        )
    similar_responses = responses.where(f"method = '{SIMILAR_LIST}'")
    ok_lookups = (
        resolve_lookups(similar_responses)
        .where("outcome = 'ok'")
        .join(pending_artists, "artist_id")
    )
    entries = list_entries(similar_responses).join(
        materialize(ok_lookups.select("seq")), "seq", "left_semi"
    )
    claims = warehouse.read(SIMILAR_CLAIMS) if warehouse.has(SIMILAR_CLAIMS) else None
    resolution = resolve_entries(warehouse, entries, required="match", claims=claims)
    edges = resolution.accepted.selectExpr(
        *MENTION_ORDER,
        "source_id AS artist_id",
        "name AS similar_name",
        "mbid AS similar_mbid",
        "match AS similarity_score",
        "run_date AS fetched_at",
        "stored_artist_id AS stored_target_id",
        "artist_id AS similar_artist_id",
    )
    table = "artist_similarities"
    deduplicated_edges = first_per_key(edges, NATURAL_KEYS[table], MENTION_ORDER)
    new_edges = with_sequential_ids(
        deduplicated_edges, warehouse.last_id(table), MENTION_ORDER
    )
    if not dry_run:
        writes = [
            Append(table, new_edges),
            Append(SIMILAR_CLAIMS, resolution.new_claims),
        ]
        _commit_load(warehouse, "similar", resolution, writes, marks)
    return new_edges.drop(*MENTION_ORDER, "id", "similar_artist_id")


def _new_rows(warehouse: Warehouse, table: str, entries: DataFrame) -> DataFrame:
    """Return the first entry for each natural key not yet in the table, with a new ID."""
    new_entries = find_new_rows(
        warehouse.read(table), entries, NATURAL_KEYS[table], MENTION_ORDER
    )
    return with_sequential_ids(new_entries, warehouse.last_id(table), MENTION_ORDER)
