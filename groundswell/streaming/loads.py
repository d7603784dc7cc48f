"""Streaming loads into the stored tables, from API responses that arrive in `seq` order."""

from pyspark.sql.streaming import StreamingQuery

from groundswell.operators.keyed import find_new_rows, first_per_key
from groundswell.operators.responses import (
    LIST_FIELDS,
    parse_counter_responses,
    list_entries,
)
from groundswell.plans.list_loads import record_rejections, resolve_entries
from groundswell.plans.snapshot_load import (
    append_snapshots,
    mark_not_found,
    quarantine_unreadable_responses,
)
from groundswell.plans.worklists import active_artists
from groundswell.sources.schemas import NATURAL_KEYS
from groundswell.sources.scratch import Stored
from groundswell.sources.warehouse import Append, Upsert, Warehouse, Write
from groundswell.streaming.runner import LandingSource, start_stream

DEAD_ARTIST_EVENTS = "death_notices"
MBID_CLAIMS = "mbid_claims"


def stream_snapshot_load(
    warehouse: Warehouse, landing: LandingSource
) -> StreamingQuery:
    """Store the first reading per artist and run date, however old, and flag not-found artists.

    Readings after an artist's first not-found response are ignored. The stored tables are the
    only state, so the result does not depend on micro-batch boundaries.
    """
    responses_df = parse_counter_responses(
        landing.read(warehouse.spark, "api_responses")
    )

    def plan_writes(current_warehouse: Warehouse, batch: Stored) -> list[Write]:
        active_df = active_artists(current_warehouse.read("artists"))
        active_ids_df = active_df.selectExpr("id AS artist_id")
        not_found_df = batch.frame.where("verdict = 'dead'").selectExpr(
            "artist_id", "seq AS death_seq", "run_date", "received_at"
        )
        first_not_found_df = first_per_key(not_found_df, ["artist_id"], ["death_seq"])
        readings_df = batch.frame.where("verdict = 'reading'").selectExpr(
            "artist_id", "run_date AS snapshot_date", "seq", "listeners", "playcount"
        )
        existing_df = current_warehouse.read("artist_snapshots", batch.figures["dates"])
        new_snapshots_df = (
            find_new_rows(
                existing_df, readings_df, NATURAL_KEYS["artist_snapshots"], ["seq"]
            )
            .join(active_ids_df, "artist_id")
            .join(first_not_found_df, "artist_id", "left")
            .where("death_seq IS NULL OR seq < death_seq")
        )
        writes = [
            append_snapshots(current_warehouse, new_snapshots_df),
            Append(
                DEAD_ARTIST_EVENTS, first_not_found_df.join(active_ids_df, "artist_id")
            ),
            quarantine_unreadable_responses(current_warehouse, batch.frame),
        ]
        if batch.figures["deaths"]:
            writes.append(
                Upsert(
                    "artists",
                    mark_not_found(active_df, first_not_found_df, how="inner"),
                    ["id"],
                )
            )
        return writes

    return start_stream(
        warehouse,
        "snapshot_load",
        landing,
        responses_df,
        plan_writes,
        dates="collect_set(run_date)",
        deaths="count_if(verdict = 'dead')",
    )


def stream_artist_upserts(
    warehouse: Warehouse, landing: LandingSource
) -> StreamingQuery:
    """Upsert artists as list responses arrive. An id never changes once it is assigned."""
    responses_df = landing.read(warehouse.spark, "api_responses")

    def plan_writes(current_warehouse: Warehouse, batch: Stored) -> list[Write]:
        claims_df = (
            current_warehouse.read(MBID_CLAIMS)
            if current_warehouse.has(MBID_CLAIMS)
            else None
        )
        resolution = resolve_entries(
            current_warehouse, list_entries(batch.frame), claims=claims_df
        )
        return [
            Upsert("artists", resolution.changed_artists, ["id"]),
            Append(MBID_CLAIMS, resolution.new_claims),
            record_rejections(current_warehouse, "artists", resolution),
        ]

    list_responses_df = responses_df.where(f"method IN {tuple(LIST_FIELDS)}")
    return start_stream(
        warehouse, "artist_upserts", landing, list_responses_df, plan_writes
    )
