"""Load each artist's weekly listener and play counts."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.functions.dates import latest_sunday
from groundswell.operators.keyed import first_per_key
from groundswell.operators.ranking import with_sequential_ids
from groundswell.operators.responses import NOT_FOUND, parse_counter_responses
from groundswell.operators.skew import lookup_join
from groundswell.plans.worklists import snapshot_worklist
from groundswell.sources.scratch import materialize, store
from groundswell.sources.warehouse import Append, Replace, Warehouse, Write

log = logging.getLogger(__name__)

# Error code for an artist with no usable response. The artist stays on the worklist.
RETRY = -1


@dataclass(frozen=True)
class SnapshotLoadResult:
    """The result of a snapshot load: one row per worklist artist, and a count of each outcome."""

    outcomes: DataFrame
    written: int
    dead: int
    retry: int


def mark_not_found(
    artists: DataFrame, not_found: DataFrame, how: str = "left"
) -> DataFrame:
    """Flag artists as not found at the response's `received_at`; `how='inner'` drops the rest."""
    error_times = not_found.selectExpr("artist_id AS id", "received_at AS died_at")
    updates = {
        "last_error_code": F.expr(f"if(died_at IS NULL, last_error_code, {NOT_FOUND})"),
        "last_error_at": F.coalesce("died_at", "last_error_at"),
    }
    return artists.join(error_times, "id", how).withColumns(updates).drop("died_at")


def append_snapshots(warehouse: Warehouse, snapshots: DataFrame) -> Write:
    """Build a write that appends snapshots with new ids. The rows must not already be stored."""
    table = "artist_snapshots"
    order_by = ("snapshot_date", "artist_id")
    rows = snapshots.select(*order_by, "listeners", "playcount")
    return Append(table, with_sequential_ids(rows, warehouse.last_id(table), order_by))


def quarantine_unreadable_responses(warehouse: Warehouse, parsed: DataFrame) -> Write:
    """Build an idempotent write that quarantines unreadable rows from `parse_counter_responses`."""
    unreadable = parsed.where("verdict = 'unreadable'").select(
        "seq", "artist_id", "run_date", "received_at", "http_status", "body"
    )
    return warehouse.append_absent(
        "unreadable_responses", unreadable.distinct(), ["seq"]
    )


def load_snapshots(
    warehouse: Warehouse,
    responses: DataFrame,
    snapshot_date: date | None = None,
    marks: Mapping[str, Any] | None = None,
) -> SnapshotLoadResult:
    """Load counters for artists with no snapshot on the date, which defaults to the latest Sunday.

    An artist's first valid or not-found response determines its outcome. Artists with neither are
    retried on the next run, so a rerun completes an interrupted week without duplicating rows.
    """
    snapshot_date = snapshot_date or latest_sunday()
    parsed = materialize(
        parse_counter_responses(responses.where(f"run_date = DATE '{snapshot_date}'"))
    )
    readable = parsed.where("verdict <> 'unreadable'").select(
        "artist_id", "seq", "verdict", "listeners", "playcount", "received_at"
    )
    outcomes = store(
        snapshot_worklist(warehouse, snapshot_date)
        .join(first_per_key(readable, ["artist_id"], ["seq"]), "artist_id", "left")
        .selectExpr(
            "artist_id",
            "snapshot_date",
            "listeners",
            "playcount",
            f"""CASE verdict WHEN 'reading' THEN NULL WHEN 'dead' THEN {NOT_FOUND} ELSE {RETRY}
                END AS error_code""",
            "received_at",
        ),
        written="count_if(error_code IS NULL)",
        dead=f"count_if(error_code = {NOT_FOUND})",
        retry=f"count_if(error_code = {RETRY})",
    )
    result = SnapshotLoadResult(outcomes.frame.drop("received_at"), **outcomes.figures)

    worklist_ids = outcomes.frame.select("artist_id")
    matched = lookup_join(
        parsed, worklist_ids, ["artist_id"], spread_by=["seq"], how="left_semi"
    )
    writes = [quarantine_unreadable_responses(warehouse, matched)]
    if result.written:
        writes.append(
            append_snapshots(warehouse, outcomes.frame.where("error_code IS NULL"))
        )
    if result.dead:
        not_found = outcomes.frame.where(f"error_code = {NOT_FOUND}")
        writes.append(
            Replace("artists", mark_not_found(warehouse.read("artists"), not_found))
        )
    warehouse.commit(*writes, marks=marks)
    log.info("snapshot of %s: %s", snapshot_date, outcomes.figures)
    return result
